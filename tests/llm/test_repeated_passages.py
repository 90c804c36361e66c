import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from cinelake.llm import repeated_passages
from cinelake.llm.jobs import cut_digests
from cinelake.llm.repeated_passages import cut_repeated_passages, ranks

SCHEMA = "doc_id long, text string, key string"


def brute_force(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - 199):
            if seen[d[i : i + 200]] > 1:
                gone[i : i + 200] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        edges = np.flatnonzero(np.diff(gone.astype(int), prepend=0)).tolist()
        digests = len(d), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()
        yield digests, kept, list(zip(edges[::2], edges[1::2]))


def made_up_texts(seed):
    """Random prose with passages of about the window's size copied around, periodic, empty and repeated texts."""
    rng = random.Random(seed)

    def prose(n):
        return "".join(rng.choices("abcdefg é\n", k=n))

    passages = [prose(n) for n in (150, 190, 199, 200, 201, 230, 400, 900)]
    texts = [None, "", "x" * 199, "y" * 200, "z" * 201, "ab" * 300, prose(3000)]
    texts += ["".join(rng.choice([rng.choice(passages), prose(rng.randint(0, 300))]) for _ in range(rng.randint(1, 6))) for _ in range(120)]
    changed = list(texts[6])
    for _ in range(6):
        changed[rng.randrange(3000)] = "!"
        texts.append("".join(changed))
    return texts


@pytest.mark.parametrize("block", [5000, 3])
def test_same_bytes_as_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(repeated_passages, "BLOCK", block)
    texts = made_up_texts(block)
    df = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], SCHEMA).repartition(5)
    cut = spark.createDataFrame(cut_repeated_passages(df).collect(), "doc_id long, kept binary, removed array<struct<start: long, end: long>>")
    found = {r.doc_id: (bytes(r.kept), [tuple(span) for span in r.removed]) for r in cut.collect()}
    digests = {r.doc_id: tuple(r)[1:] for r in cut_digests(cut).collect()}
    for i, (expected, kept, spans) in enumerate(brute_force(texts)):
        assert digests[i] == expected, i
        assert found[i] == (kept, spans), i


def test_repeated_rows_and_empty_table(spark):
    long, short = "0123456789" * 20 + "end", "short"
    rows = cut_digests(cut_repeated_passages(spark.createDataFrame([(1, long, ""), (1, long, ""), (None, short, ""), (None, short, "")], SCHEMA))).collect()
    assert sorted(r.n_removed for r in rows) == [0, 0, 203, 203]
    assert cut_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []


def test_ranks_order_suffixes():
    data = np.frombuffer(b"abracadabra abracadabra \x00\x00abra", np.uint8)
    for depth in (1, 2, 5, 7, 200):
        keys = [data[i : i + depth].tobytes() + b"" for i in range(len(data))]
        rank = ranks(data, depth)
        assert all((rank[i] < rank[j]) == (keys[i] < keys[j]) for i in range(len(data)) for j in range(len(data)))


@pytest.mark.parametrize("depth", [1, 5, 7, 8, 30, 200])
def test_ranks_order_suffixes_by_their_first_bytes(depth):
    rng = np.random.default_rng(depth)
    for data in (rng.integers(0, 2, 500), np.zeros(300), np.tile(rng.integers(0, 256, 90), 5), np.empty(0), np.array([0])):
        data = data.astype(np.uint8)
        heads = [bytes(data[i : i + depth]) for i in range(len(data))]
        assert ranks(data, depth).tolist() == [1 + sum(other < head for other in heads) for head in heads]
