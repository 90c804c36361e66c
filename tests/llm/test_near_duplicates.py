import random
import re

import numpy as np
import pytest

from cinelake.llm.near_duplicates import near_duplicates


def brute_force(texts):
    """Shingle set sizes and least reachable positions by comparing all pairs."""
    sets = []
    for text in texts:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [(a, b) for b in range(len(texts)) for a in range(b) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    root = list(range(len(texts)))
    for _ in texts:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return [(len(s), r) for s, r in zip(sets, root)]


def made_up_texts(seed):
    """Random words; copies with one to many words changed, chains of copies, short, empty and repeated texts."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n\t", "One", "one", "one two", "a b c d", "A b\nC d", "a b c d e", "x " * 3000, "x\x85y   z"]
    for _ in range(8):
        now = rng.choices(words, k=rng.randint(20, 120))
        for _ in range(6):
            texts.append(" ".join(now))
            now = list(now)
            for _ in range(rng.randint(0, 3)):
                now[rng.randrange(len(now))] = rng.choice(words)
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_same_classes_as_brute_force(spark, seed):
    texts = made_up_texts(seed)
    df = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)], "doc_id long, text string, node long, band string").repartition(5)
    found = {r.doc_id: r for r in near_duplicates(df).collect()}
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(texts))] == brute_force(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_repeated_rows_null_ids_and_empty_table(spark):
    schema = "doc_id long, text string"
    text = "one two three four five six"
    found = near_duplicates(spark.createDataFrame([(4, text), (4, text), (9, text), (None, text), (None, None)], schema)).collect()
    expected = [(4, 4, True), (4, 4, True), (9, 4, False), (None, 4, False), (None, None, True)]
    assert sorted(((r.doc_id, r.component_id, r.kept) for r in found), key=repr) == expected
    assert near_duplicates(spark.createDataFrame([], schema)).collect() == []


def test_sketch_coordinates_agree_as_often_as_sets_overlap():
    from cinelake.llm.near_duplicates import mix, sketches

    shingles = mix(np.arange(1, 3001, dtype=np.uint64))
    one, two = sketches(np.concatenate([shingles[:2000], shingles[1000:]]), np.array([0, 2000, 4000]), 2000)
    assert np.mean(one == two) == pytest.approx(1 / 3, abs=0.05)
    few = sketches(shingles[:2], np.array([0, 2]), 200)
    assert (few != np.iinfo(np.uint64).max).all()


def test_parity_bits_differ_in_no_more_places_than_the_sets():
    from cinelake.llm.near_duplicates import mix, parities

    shingles = mix(np.arange(1, 1001, dtype=np.uint64))
    for start, end in ((0, 600), (10, 610), (300, 1000), (0, 0)):
        one, two = parities(np.concatenate([shingles[:600], shingles[start:end]]), np.array([0, 600, 600 + end - start]))
        apart = len(set(range(600)) ^ set(range(start, end)))
        differing = sum(int(x).bit_count() for x in one ^ two)
        assert apart * 0.6 - 30 <= differing <= apart


def test_large_group_of_loosely_similar_texts(spark):
    """Made-up texts that share a frame: few pairs are links, though most share a band."""
    rng = random.Random(5)
    frame = [f"w{i}" for i in range(150)]
    texts = []
    for i in range(150):
        words = list(frame)
        for _ in range(rng.randint(1, 7)):
            words[rng.randrange(len(words))] = f"own{i}x{rng.random()}"
        texts.append(" ".join(words))
    found = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [found[i] for i in range(len(texts))] == [r for _, r in brute_force(texts)]


def test_long_patterned_words_are_told_apart(spark):
    """Words of two letters in an order that makes polynomial hashes of any base agree."""
    one = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    texts = [one, one.translate(str.maketrans("ab", "ba"))]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(0, 0), (1, 1)]
