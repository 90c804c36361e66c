import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelake.llm.languages import best_path, fit_language_model, language_of

# Made-up words for the tests: syllables by language.
SYLLABLES = {"aa": "tha ing ock wer ess".split(), "bb": "çou éri eau ouf iez".split(), "cc": "дом сто ран ель".split()}


def sentence(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(sentence(rng, lang, 30), lang) for lang in SYLLABLES for _ in range(60)] + [(None, "aa"), ("eau", None)]
    return fit_language_model(spark.createDataFrame(rows, "text string, lang string"))


def label(spark, model, texts):
    df = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "i int, text string, lang string")
    return [r[0] for r in df.orderBy("i").select(language_of(F.col("text"), model)).collect()]


def test_held_out_accuracy(spark, model):
    rng = random.Random(2)
    cases = [(lang, sentence(rng, lang, 12)) for lang in SYLLABLES for _ in range(40)]
    found = label(spark, model, [t for _, t in cases])
    assert np.mean([r.lang == lang for r, (lang, _) in zip(found, cases)]) == 1


def test_spans_of_mixed_text(spark, model):
    rng = random.Random(3)
    parts = [("aa", sentence(rng, "aa", 20)), ("bb", sentence(rng, "bb", 15)), ("cc", sentence(rng, "cc", 9))]
    text = "\n".join(t for _, t in parts)
    (found,) = label(spark, model, [text])
    assert [(s.lang, text[s.start : s.end]) for s in found.spans] == parts
    assert found.lang == max(parts, key=lambda p: len(p[1].encode()))[0]


def test_texts_without_letters(spark, model):
    found = label(spark, model, [None, "", "  \n", "12 € — × 3", "日本", "th" * 100_000])
    assert [r.lang for r in found[:4]] == ["und"] * 4 and [r.score for r in found[:4]] == [0] * 4
    assert found[4].lang in SYLLABLES and found[5].lang == "aa" and found[5].score == 1


def test_model_without_labels(spark):
    model = fit_language_model(spark.createDataFrame([("eau", None)], "text string, lang string"))
    assert [r.lang for r in label(spark, model, ["eau", None])] == ["und", "und"]


def test_rare_languages_are_learned_and_copies_are_drawn_one_by_one(spark):
    rng = random.Random(5)
    rows = [(i, sentence(rng, "aa", 5), "aa") for i in range(3000)] + [(i, "eau", "bb") for i in range(3000, 6000)] + [(6000, sentence(rng, "cc", 5), "cc")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_language_model(docs, sample=100)
    assert model.languages == ["aa", "bb", "cc"]
    copies = docs.where("lang = 'bb'")
    eau = np.exp(fit_language_model(copies, sample=100).scores).max()
    # The share of the commonest n-gram is (n + 0.5) / (3 n + 0.5 * 2**15) for n documents.
    n = (eau * 2**14 - 0.5) / (1 - 3 * eau)
    assert 50 < n < 200


def test_best_path_is_optimal():
    rng = np.random.default_rng(4)
    first = np.array([0, 5, 5, 11])
    scores = rng.normal(0, 3, (11, 3))
    path = best_path(scores, first, 2.0)

    def worth(labels, at):
        return scores[at + np.arange(len(labels)), labels].sum() - 2.0 * (np.diff(labels) != 0).sum()

    for a, b in zip(first[:-1], first[1:]):
        every = np.stack(np.meshgrid(*[range(3)] * (b - a), indexing="ij"), -1).reshape(-1, b - a) if b > a else np.zeros((1, 0), int)
        assert worth(path[a:b], a) == pytest.approx(max(worth(p, a) for p in every))


def test_path_over_many_languages():
    from cinelake.llm.languages import best_path

    scores = np.zeros((6, 200), np.float32)
    scores[:, 150] = 5
    assert best_path(scores, np.array([0, 4, 6]), 1.0).tolist() == [150] * 6
