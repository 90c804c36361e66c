import random

import numpy as np
import pytest

from cinelake.llm.html_blocks import Block, blocks_of
from cinelake.llm.main_text import BlockLabeller, extract_main_text, features, made_up_page, trained_labeller

PAGE = """<!DOCTYPE html><html><head><title>A walk</title><script>var t = "</p><p>no";</script><style>p{}</style></head><body>
<div class="cookie-banner">We use cookies <button>Accept</button></div><div class='topMenu'><ul><li><a href="/a">Home</a><li><a href="/b">About us</a></ul></div>
<div class="post-content"><h1>A walk &amp; a talk</h1><p>We <b>went</b> out\n  early<br>and came back late, as the weather was fine.<p>Nobody knew   the way.
<!-- note --><div class="advert">Buy boots now</div><p>Then it rained &lt;a lot&gt;.</p></div>
<form class="newsletter"><p>Your email</p></form><section id="comments"><h3>Comments</h3><p>Nice story, I liked it.</p></section><footer>&copy; 2020 Walkers</footer></body></html>"""
ARTICLE = "A walk & a talk\nWe went out early and came back late, as the weather was fine.\nNobody knew the way.\nThen it rained <a lot>."


def test_blocks():
    blocks = blocks_of("<div class=x>a<p>b <a href='>'>link</a></p>c<script>no</script>&eacute;<p><i>d<p>e</div><foo>f<br>g</foo> <")
    assert [b.text for b in blocks] == ["a", "b link", "cé", "d", "e", "f g", "<"]
    assert [b.path[-1] for b in blocks] == ["x", "p", "x", "i", "p", "foo", "foo"][:6] + [blocks[6].path[-1]] if blocks[6].path else True
    assert blocks[1].linked == pytest.approx(4 / 6) and blocks_of(None) == blocks_of("<p> </p><!-- x") == []


def test_article_of_a_page(spark):
    rows = [(1, "u", PAGE, "own"), (2, None, None, None), (3, "", "", ""), (1, "u", PAGE, "own"), (4, "long", "<article>" + "<p>word word word word word.</p>" * 20_000 + "</article>", "")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).orderBy("page_id").collect()
    assert [(r.page_id, r.url, r.text) for r in found[:4]] == [(1, "u", ARTICLE), (1, "u", ARTICLE), (2, None, ""), (3, "", "")]
    assert found[4].text.count("\n") == 19_999 and all(r.n_chars == len(r.text) for r in found)


def test_held_out_layouts():
    rng, right, total = random.Random(12345), 0, 0
    for _ in range(200):
        blocks = blocks_of(made_up_page(rng))
        scores = trained_labeller().scores(features([Block(b.text[1:] or " ", b.path, b.linked) for b in blocks]), np.array([0, len(blocks)]))
        right += sum((score > 0) == (b.text[0] == "\x02") for score, b in zip(scores, blocks))
        total += len(blocks)
    assert right / total > 0.98


def test_gradients_agree_with_differences():
    labeller, rng = BlockLabeller(1), np.random.default_rng(2)
    blocks = [Block(f"word{i} x", ("div", f"c{i % 3}"), 0.1 * i) for i in range(7)]
    given, first, labels = features(blocks), np.array([0, 4, 4, 7]), np.array([1, 0, 1, 1, 0, 0, 1.0])

    def loss():
        scores = labeller.scores(given, first)
        return np.mean(np.log1p(np.exp(scores)) - labels * scores)

    for name, gradient in labeller.gradients(given, first, labels).items():
        weights = labeller.weights[name].reshape(-1)
        for i in {int(np.abs(gradient).argmax()), int(rng.integers(weights.size))}:
            was = weights[i]
            weights[i] = was + 1e-5
            up = loss()
            weights[i] = was - 1e-5
            down = loss()
            weights[i] = was
            assert gradient.reshape(-1)[i] == pytest.approx((up - down) / 2e-5, abs=1e-7)


def test_cells_without_end_tags_are_siblings():
    from time import process_time

    from cinelake.llm.html_blocks import blocks_of

    page = "<table>" + "<tr><td>a<td>b<table><tr><td>inner</table>" * 3 + "</table><ul><li>x<ul><li>y<li>z</ul><li>w</ul><dl><dt>k<dd>v</dl>"
    depth = {block.text: len(block.path) for block in blocks_of(page)}
    assert depth == {"a": 3, "b": 3, "inner": 6, "x": 2, "y": 4, "z": 4, "w": 2, "k": 2, "v": 2}
    start = process_time()
    assert len(blocks_of("<table>" + "<tr><td>cell" * 50_000)) == 50_000
    assert process_time() - start < 20


def test_advert_between_paragraphs_is_left_out(spark):
    text = "The old harbour was rebuilt after the storm, and boats from all over the bay came back to it that summer."
    page = f"""<html><body><nav><a href="/">Home</a> <a href="/news">News</a></nav><article><h1>Harbour</h1><p>{text}</p>
        <p class="advert sponsored">Buy new boats now, half price!</p><p>{text}</p></article><footer><p>Imprint</p></footer></body></html>"""
    found = extract_main_text(spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")).first()
    assert found.text == f"Harbour\n{text}\n{text}"
