"""The main text of HTML pages: a recurrent network tells the article's blocks from the rest.

A bidirectional LSTM reads a page's blocks in order, each as hashed vectors of its place
in the page's structure and of its words, and labels every block knowing the whole page.
It is trained on made-up pages whose parts are known.
"""

from __future__ import annotations

import functools
import random
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.html_blocks import PIECES, Block, blocks_of
from cinelake.llm.shingles import hashed_words
from cinelake.llm.text_arrays import LOWER, padded, word_bounds

PATH_BUCKETS, WORD_BUCKETS = 2048, 4096
PATH_SIZE, WORD_SIZE, HIDDEN = 16, 8, 16
TRAINING_PAGES, EPOCHS, BATCH, RATE = 1000, 4, 25, 0.01
#: Pages labelled together.
PAGES_AT_ONCE = 256

#: Elements, classes and ids that hold an article, and those that hold the rest of a page.
ARTICLE_PARTS = "article|main|div class=content|div class=post-content|div id=article|div class=entry|section class=story|div class=article-body|div class=text|div id=main-content|div"
OTHER_PARTS = (
    "nav|div class=menu|ul class=navigation|div id=navbar|div class=breadcrumbs|header|div class=header|div id=masthead|div class=top-bar|footer|div class=footer|div id=bottom|div class=copyright"
    "|aside|div class=sidebar|div class=widget|div class=related|div id=right-column|div class=notice|div class=cookie-banner|div role=alert|div class=consent|div class=ad|div class=advert"
    "|div class=ads|div class=sponsored|div class=promo|div class=banner|form|form class=search|div class=newsletter|div class=subscribe|div class=login|div class=share|div class=social|div class=tags"
    "|section class=comments|div id=comments|div class=comment-list|div class=replies|ol class=comments|div class=disqus|div"
)
OTHER_TEXTS = (
    "Home|About us|Contact|Sign in|Log in|Search|Subscribe|Menu|Next|Previous|Share|Read more|Advertisement|Sponsored|All rights reserved|© 2020|Privacy policy|Terms of use"
    "|We use cookies|Accept all cookies|Related articles|Most read|Follow us|Leave a reply|Reply|Comments|Posted by a reader|Your email|Tags"
)


def made_up_page(rng: random.Random) -> tuple[str, str]:
    """HTML of a page with a random layout; ``\\x02`` begins every text of the article, ``\\x03`` every other."""
    words = ["".join(rng.choices("ba de ti no ru sel mar ing on er".split(), k=rng.randint(1, 4))) for _ in range(60)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(words, k=n)).capitalize() + rng.choice(["", ".", ".", "!"])

    def part(opening: str, inner: str) -> str:
        return f"<{opening}>{inner}</{opening.split()[0]}>"

    def other(opening: str) -> str:
        def text() -> str:
            return "\x03" + (rng.choice(OTHER_TEXTS.split("|")) if rng.random() < 0.4 else prose(rng.choice([1, 2, 3, 8, 25])))

        kind = rng.random()
        if kind < 0.4:
            return part(opening, part("ul", "".join(part("li", f"<a href=/x>{text()}</a>") for _ in range(rng.randint(2, 8)))))
        if kind < 0.7:
            return part(opening, text())
        return part(opening, "".join(part(rng.choice(["p", "p", "div", "h3", "span", "button"]), text()) for _ in range(rng.randint(1, 5))))

    openings = [o for o in OTHER_PARTS.split("|") if o != "div" or rng.random() < 0.3]
    marks = [o.split(" ", 1)[1] for o in OTHER_PARTS.split("|") if " " in o]
    body = [part("h1", "\x02" + prose(6))] * (rng.random() < 0.8)
    for _ in range(rng.choice([1, 2, 5, 10, 25])):
        body.append(part(rng.choice(["p"] * 8 + ["h2", "blockquote", "li", "pre", "td"]), "\x02" + prose(rng.choice([1, 3, 10, 30, 80]))))
        if rng.random() < 0.15:
            body.append(other(rng.choice(openings)))
        if rng.random() < 0.1:
            body.append(part(f"p {rng.choice(marks)}", "\x03" + prose(rng.choice([2, 6, 15]))))
    before, after = ([other(rng.choice(openings)) for _ in range(rng.randint(0, 4))] for _ in range(2))
    article = part(rng.choice(ARTICLE_PARTS.split("|")), "".join(body))
    if rng.random() < 0.4:
        article = part(rng.choice(["div class=wrapper", "div id=page", "main", "div class=container"]), article)
    return part("html", part("head", part("title", "\x03" + prose(6))) + part("body", "".join([*before, article, *after])))


@functools.lru_cache(100_000)
def path_bucket(word: str) -> int:
    return zlib.crc32(word.encode()) % PATH_BUCKETS


def features(blocks: list[Block]) -> tuple[np.ndarray, ...]:
    """Path buckets and where each block's begin, word buckets and where each block's begin, and two plain numbers for each block."""
    paths = [[path_bucket(word) for word in block.path] or [0] for block in blocks]
    data, offsets = padded(pa.array([block.text for block in blocks], pa.string()))
    data = LOWER[data]
    starts, ends, first = word_bounds(data, offsets)
    plain = np.array([[np.log1p(len(block.text)) / 5, block.linked] for block in blocks])
    return np.concatenate(paths), np.cumsum([0, *map(len, paths)])[:-1], (hashed_words(data, starts, ends) % np.uint64(WORD_BUCKETS)).astype(np.int64), first[:-1], plain


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def steps(first: np.ndarray, backwards: bool) -> list[np.ndarray]:
    """Rows that all sequences read at each step, longest sequence first; sequence i has rows ``first[i]`` to ``first[i + 1]``."""
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    lengths, at = lengths[order], (first[1:] - 1 if backwards else first[:-1])[order]
    running = len(at) - np.searchsorted(lengths[::-1], np.arange(lengths[0] if len(lengths) else 0), "right")
    return [at[:n] + (-step if backwards else step) for step, n in enumerate(running)]


def lstm(x: np.ndarray, into: np.ndarray, own: np.ndarray, bias: np.ndarray, order: list[np.ndarray], trace: list | None = None) -> np.ndarray:
    """States after each row; ``trace`` collects what :func:`lstm_gradients` needs."""
    out, pushed = np.zeros((len(x), HIDDEN)), x @ into + bias
    state = cell = np.zeros((len(order[0]) if order else 0, HIDDEN))
    for rows in order:
        before, old = state[: len(rows)], cell[: len(rows)]
        gates = pushed[rows] + before @ own
        keep, add, show = np.split(sigmoid(gates[:, : 3 * HIDDEN]), 3, axis=1)
        new = np.tanh(gates[:, 3 * HIDDEN :])
        cell = keep * old + add * new
        seen = np.tanh(cell)
        out[rows] = state = show * seen
        if trace is not None:
            trace.append((rows, before, old, keep, add, show, new, seen))
    return out


def lstm_gradients(x: np.ndarray, into: np.ndarray, own: np.ndarray, trace: list, wanted: np.ndarray) -> tuple[np.ndarray, ...]:
    """Gradients of the input and of the three weights, from those of the states."""
    pushed, of_own = np.zeros((len(x), 4 * HIDDEN)), np.zeros_like(own)
    of_state = of_cell = np.zeros((0, HIDDEN))
    for rows, before, old, keep, add, show, new, seen in reversed(trace):
        state, cell = wanted[rows].copy(), np.zeros((len(rows), HIDDEN))
        state[: len(of_state)] += of_state
        cell[: len(of_cell)] += of_cell
        cell += state * show * (1 - seen**2)
        gates = np.concatenate([cell * old * keep * (1 - keep), cell * new * add * (1 - add), state * seen * show * (1 - show), cell * add * (1 - new**2)], axis=1)
        pushed[rows] = gates
        of_own += before.T @ gates
        of_state, of_cell = gates @ own.T, cell * keep
    return pushed @ into.T, x.T @ pushed, of_own, pushed.sum(axis=0)


class BlockLabeller:
    """The network's weights, and its output for pages."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        size = PATH_SIZE + WORD_SIZE + 2
        self.weights = {"path": rng.normal(0, 0.3, (PATH_BUCKETS, PATH_SIZE)), "word": rng.normal(0, 0.1, (WORD_BUCKETS, WORD_SIZE)), "out": rng.normal(0, 0.2, 2 * HIDDEN + size + 1)}
        for way in ("on", "back"):
            self.weights |= {f"{way}_into": rng.normal(0, 0.2, (size, 4 * HIDDEN)), f"{way}_own": rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)), f"{way}_bias": np.repeat([1.0, 0, 0, 0], HIDDEN)}

    def _lstm(self, way: str) -> tuple[np.ndarray, ...]:
        return tuple(self.weights[f"{way}_{name}"] for name in ("into", "own", "bias"))

    def scores(self, given: tuple[np.ndarray, ...], first: np.ndarray, trace: dict | None = None) -> np.ndarray:
        """Log-odds that each block belongs to the article; page i has blocks ``first[i]`` to ``first[i + 1]``."""
        paths, path_at, words, word_at, plain = given
        means = []
        for table, items, at in (("path", paths, path_at), ("word", words, word_at)):
            means.append(np.add.reduceat(self.weights[table][items], at, axis=0) / np.diff(at, append=len(items))[:, None])
        x = np.concatenate([*means, plain], axis=1)
        traces = {"on": [], "back": []} if trace is not None else {}
        states = [lstm(x, *self._lstm(way), steps(first, way == "back"), traces.get(way)) for way in ("on", "back")]
        read = np.concatenate([*states, x, np.ones((len(x), 1))], axis=1)
        if trace is not None:
            trace |= {"x": x, "read": read, **traces}
        return read @ self.weights["out"]

    def gradients(self, given: tuple[np.ndarray, ...], first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy."""
        trace: dict = {}
        wrong = (sigmoid(self.scores(given, first, trace)) - labels) / len(labels)
        of_read, x = wrong[:, None] * self.weights["out"], trace["x"]
        found, of_x = {"out": trace["read"].T @ wrong}, of_read[:, 2 * HIDDEN : -1].copy()
        for way, part in (("on", of_read[:, :HIDDEN]), ("back", of_read[:, HIDDEN : 2 * HIDDEN])):
            into, own, _ = self._lstm(way)
            more, found[f"{way}_into"], found[f"{way}_own"], found[f"{way}_bias"] = lstm_gradients(x, into, own, trace[way], part)
            of_x += more
        paths, path_at, words, word_at, _ = given
        for table, items, at, part in (("path", paths, path_at, of_x[:, :PATH_SIZE]), ("word", words, word_at, of_x[:, PATH_SIZE : PATH_SIZE + WORD_SIZE])):
            counts = np.diff(at, append=len(items))
            found[table] = np.zeros_like(self.weights[table])
            np.add.at(found[table], items, np.repeat(part / counts[:, None], counts, axis=0))
        return found


@functools.lru_cache(1)
def trained_labeller(pages: int = TRAINING_PAGES, seed: int = 0) -> BlockLabeller:
    """A labeller fitted to made-up pages (Adam). Some path words are hidden, so that the rest of the page must tell."""
    rng, labeller = random.Random(seed), BlockLabeller(seed)
    examples = []
    for _ in range(pages):
        blocks, hidden = blocks_of(made_up_page(rng)), rng.choice([0, 0, 0.3])
        labels = [block.text[0] == "\x02" for block in blocks]
        examples.append(([Block(b.text[1:] or " ", tuple(w for w in b.path if rng.random() >= hidden), b.linked) for b in blocks], labels))
    means, squares = ({name: np.zeros_like(w) for name, w in labeller.weights.items()} for _ in range(2))
    turn = 0
    for epoch in range(EPOCHS):
        rng.shuffle(examples)
        for at in range(0, pages, BATCH):
            some = examples[at : at + BATCH]
            turn += 1
            found = labeller.gradients(features([b for blocks, _ in some for b in blocks]), np.cumsum([0, *(len(b) for b, _ in some)]), np.array([x for _, labels in some for x in labels], float))
            for name, gradient in found.items():
                means[name] += 0.1 * (gradient - means[name])
                squares[name] += 0.01 * (gradient**2 - squares[name])
                step = means[name] / (1 - 0.9**turn) / (np.sqrt(squares[name] / (1 - 0.99**turn)) + 1e-8)
                labeller.weights[name] -= RATE * (0.5**epoch) * step
    return labeller


def main_texts(pages: list[str | None], labeller: BlockLabeller) -> list[str]:
    """The article of each page, a line for each of its blocks."""
    found = [blocks_of(page) for page in pages]
    blocks = [block for page in found for block in page]
    if not blocks:
        return [""] * len(pages)
    first = np.cumsum([0, *map(len, found)])
    scores = labeller.scores(features(blocks), first)
    # Pieces of one element with the same classes and ids are kept or left together.
    numbers: dict[tuple, int] = {}
    pages_of = np.repeat(np.arange(len(found)), np.diff(first)).tolist()
    element = np.array([numbers.setdefault((page, b.group, *(word for word in b.path if word not in PIECES)), len(numbers)) for page, b in zip(pages_of, blocks)])
    chosen = np.bincount(element, scores)[element] > 0
    return ["\n".join(blocks[i].text for i in range(a, b) if chosen[i]) for a, b in zip(first, first[1:])]


def extract_main_text(pages: DataFrame, labeller: BlockLabeller | None = None, id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``.

    ``text`` is the article: its blocks in page order, a line each, character references
    decoded and white space inside a block made one space. Pages that are null, empty or
    without an article have an empty text. Repeated rows give equal rows; other columns are ignored.
    """
    labeller = labeller or trained_labeller()

    def extract(batches):
        for batch in batches:
            for at in range(0, len(batch), PAGES_AT_ONCE):
                part = batch.slice(at, PAGES_AT_ONCE)
                texts = main_texts(part.column(2).to_pylist(), labeller)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())], names=["page_id", "url", "text", "n_chars"]
                )

    kind = pages.schema[id].dataType.simpleString()
    return pages.select(F.col(id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html")).mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars bigint")
