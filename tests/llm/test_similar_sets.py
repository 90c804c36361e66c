import random
import re

import numpy as np
import pytest

from cinelake.llm import similar_sets
from cinelake.llm.similar_sets import part_keys, similar_documents


def brute_force(texts):
    """Sizes of all sets, and the least position that each text reaches, by comparing every pair."""
    sets = []
    for text in texts:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    root = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return [(i, len(s), r) for i, (s, r) in enumerate(zip(sets, root))]


def made_up_texts(seed, frames, copies):
    """Random texts and chains of copies with a few changed words, many of them at the edge of a link."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", " \t", "One", "one", "one two", "One two", "a b c", "a b\x0bC", "x " * 4000, "x\x85y z"]
    for size in frames:
        now = rng.choices(words, k=size)
        for _ in range(copies):
            texts.append(" ".join(now))
            now = list(now)
            for _ in range(rng.choice([0, 1, 1, 2, size // 30])):
                now[rng.randrange(size)] = rng.choice(words)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("frames, copies", [([12, 60, 61, 62, 90, 120, 200, 300], 12), ([150], 200)])
def test_same_components_as_all_pairs(spark, frames, copies):
    texts = made_up_texts(len(frames), frames, copies)
    df = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)], "doc_id long, text string, node long, group string").repartition(5)
    assert sorted(map(tuple, similar_documents(df).collect())) == brute_force(texts)


def test_only_linked_sets_share_a_part():
    rng = np.random.default_rng(5)
    for size in [9, 10, 11, 12, 19, 40, 100, 333, 3000] * 30:
        # As many shingles replaced as a link allows, then half of them.
        changed = rng.integers(0, size // 19 + 1)
        own, new = rng.integers(0, 1 << 64, (2, size), np.uint64)
        linked, larger, unlike = np.append(own[changed:], new[:changed]), np.append(own, new[: size // 9]), np.append(own[size // 2 :], new[: size // 2])
        sets = [np.sort(s) for s in (own, linked, larger, unlike)]
        keys, at = part_keys(np.concatenate(sets), np.append(0, np.cumsum([len(s) for s in sets])))
        first, *others = (set(keys[a:b].tolist()) for a, b in zip(at, at[1:]))
        for other, found in zip(sets[1:3], others):
            assert first & found or np.array_equal(sets[0], other)
        assert size < 100 or len(first & others[2]) <= 3


def test_loosely_similar_documents_look_at_few_groups(spark, monkeypatch):
    # Made-up texts with a common first half: most pairs share a part, none is linked but two.
    rng = random.Random(3)
    words = [f"w{i}" for i in range(5000)]
    common = rng.choices(words, k=70)
    texts = [" ".join(common + rng.choices(words, k=40)) for _ in range(150)]
    texts.append(texts[70] + " end")
    written, saved = [], similar_sets.saved

    def counted(df, name):
        table = saved(df, name)
        written.append((name, table.count()))
        return table

    monkeypatch.setattr(similar_sets, "saved", counted)
    found = similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == brute_force(texts)
    assert sum(n for name, n in written if name == "looks") < len(texts)


@pytest.mark.parametrize("marks", [64, 1 << 24])
def test_rows_with_wanted_ids_stay(spark, monkeypatch, marks):
    monkeypatch.setattr(similar_sets, "MARKS", marks)
    rows = spark.createDataFrame([(i,) for i in [None, *range(2000)]], "doc_id long")
    wanted = {None, *range(0, 2000, 50)}
    left = {r[0] for r in similar_sets.rows_with_ids(rows, spark.createDataFrame([(i,) for i in wanted], "doc_id long"), "doc_id").collect()}
    assert wanted <= left and len(left) < (2000 if marks == 64 else 60)


def test_repeated_ids_and_empty_table(spark):
    schema = "doc_id long, text string"
    text = "one two three four five six"
    found = similar_documents(spark.createDataFrame([(4, text), (4, "other words here now"), (9, text), (3, "other words here now"), (None, None)], schema)).collect()
    assert sorted(map(tuple, found), key=repr) == sorted([(4, 4, 4), (4, 2, 3), (9, 4, 4), (3, 2, 3), (None, 0, None)], key=repr)
    assert similar_documents(spark.createDataFrame([], schema)).collect() == []
