import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelake.llm.jobs import ids_crc32
from cinelake.llm.packing import best_fit_decreasing, fewest_bins, pack, pack_documents

FOLDER = os.environ.get("TOKENIZER_DIR", "")


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names the folder of tokenizers")
def test_pieces_and_places(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    rng = random.Random(1)
    texts = [None, "", " ", "  a  b ", "it's\n\n two  words 　 日本 <|endoftext|>", "<|endoftext|>", "a<|endoftext|> b <|endoftext|><|endoftext|>c", "word " * 9000, "é" * 5000]
    texts += ["".join(rng.choices([" ", "  ", "\n", "\t", " ", "\x1c", "the", "é", "123", "!?", "日", "'ll"], k=rng.randint(1, 900))) for _ in range(150)]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(3)
    rows = pack_documents(df, os.path.join(FOLDER, "byte_bpe_50k.tiktoken")).withColumn("ids_crc32", ids_crc32(F.col("ids"))).collect()
    own, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        own[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted(own[i], key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(-(-len(ids) // 2048)))
        assert [id for r in pieces for id in r.ids] == ids.tolist() and all(len(r.ids) == r.length for r in pieces)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length]) for r in pieces)
        assert [r.start for r in pieces] == [0, *np.cumsum([r.length for r in pieces])[:-1]] and sum(r.length for r in pieces) == len(ids)
    for places in sequences.values():
        places.sort()
        ends = np.cumsum([length for _, length in places])
        assert [offset for offset, _ in places] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_rounds_lose_no_piece_and_pack_as_well_as_one_task(spark):
    rng = random.Random(2)
    lengths = [rng.choice([rng.randint(1, 100), rng.randint(300, 1000)]) for _ in range(3000)]
    df = spark.createDataFrame([(i % 7, n) for i, n in enumerate(lengths)], "doc_id int, length long")
    rows = pack(df, capacity=1000, task_pieces=400).collect()
    assert sorted(r.length for r in rows) == sorted(lengths)
    used = defaultdict(int)
    for r in rows:
        used[r.sequence_id] += r.length
    assert max(used.values()) <= 1000 and len(used) <= 1.03 * len(best_fit_decreasing(np.array(lengths), 1000)[2])
    assert pack(df.limit(0)).collect() == []


def test_bound_holds_against_every_packing():
    rng = np.random.default_rng(3)

    def fewest(items, free):
        if not items:
            return len(free)
        options = {f: i for i, f in enumerate(free) if f >= items[0]}.values()
        best = fewest(items[1:], [*free, 12 - items[0]])
        return min([best, *(fewest(items[1:], [f - items[0] * (i == k) for k, f in enumerate(free)]) for i in options)])

    for _ in range(60):
        lengths = rng.integers(1, 13, rng.integers(1, 8))
        bins = len(best_fit_decreasing(lengths, 12)[2])
        assert fewest_bins(lengths, 12) <= fewest(lengths.tolist(), []) <= bins
