"""Passages that occur more than once in a corpus, cut to the byte.

Documents are never compared whole. Every window of :data:`WINDOW` bytes names the least
hash among its short byte strings as its anchor, so equal windows have equal anchors, and
neighbouring windows mostly share one. Windows whose anchor occurs nowhere else are unique.
The others are dealt out by anchor, and each shard sorts its suffixes by repeated
refinement, far enough to tell whether two have a whole window in common.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.expressions import row_key
from cinelake.llm.shingles import mix
from cinelake.llm.tables import briefly_saved, saved
from cinelake.llm.text_arrays import slices, utf8_bytes

#: A running hash over all bytes: each byte's code times the base to the power of its place.
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

WINDOW = 200
#: Bytes of the strings that anchors are chosen from.
GRAM = 32
#: Bits that hold a position beside a hash: texts of up to a gigabyte.
POSITION_BITS = np.uint64(30)
#: Different stretches of one anchor that a shard compares at once; more are split into blocks that meet in pairs.
BLOCK = 5_000
#: Bytes that fit in one 64-bit sorting key, each with a code for the end of the data.
FIRST_BYTES = 7
SLICE_BYTES = 4 << 20
#: Groups are compared together until they have so many bytes; sorting takes about 100 times their size.
SHARD_BYTES = 1 << 20

STRETCHES = "key bigint, start bigint, n int, anchor bigint, content bigint"


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


def stretches(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text, first byte, number of windows, hash of the anchor, hash of all bytes."""
    data, offsets = utf8_bytes(texts)
    if len(data) < WINDOW:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    back = powers(INVERSE, len(data))
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[data] * powers(BASE, len(data)))])
    grams = mix((running[GRAM:] - running[:-GRAM]) * back[: len(data) - GRAM + 1])
    mask = (np.uint64(1) << POSITION_BITS) - np.uint64(1)
    least = grams & ~mask | np.arange(len(grams), dtype=np.uint64)
    span, width = WINDOW - GRAM + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(data) - WINDOW + 1], least[span - width :][: len(data) - WINDOW + 1])
    at = (least & mask).astype(np.int64)
    inside = np.zeros(len(data) + 1, np.int8)
    sizes = np.diff(offsets)
    long = np.flatnonzero(sizes >= WINDOW)
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - WINDOW + 1, -1)
    inside = np.cumsum(inside, dtype=np.int8)[: len(at)] > 0
    begins = inside.copy()
    begins[1:] &= (at[1:] != at[:-1]) | ~inside[:-1]
    begins[offsets[:-1][long]] = True
    first = np.flatnonzero(begins)
    breaks = np.append(np.flatnonzero(begins | ~inside), len(at))
    n = breaks[np.searchsorted(breaks, first, "right")] - first
    text = np.searchsorted(offsets, first, "right") - 1
    content = mix((running[first + n - 1 + WINDOW] - running[first]) * back[first] + n.astype(np.uint64))
    return text, first - offsets[text], n, grams[at[first]].view(np.int64), content.view(np.int64)


def _stretches(batches):
    for batch in batches:
        done = 0
        for texts in slices(batch.column(1), SLICE_BYTES):
            text, *columns = stretches(texts)
            keys = batch.column(0).slice(done, len(texts)).take(pa.array(text))
            yield pa.RecordBatch.from_arrays([keys, pa.array(columns[0]), pa.array(columns[1], pa.int32()), *map(pa.array, columns[2:])], names=["key", "start", "n", "anchor", "content"])
            done += len(texts)


def ranks(data: np.ndarray, depth: int) -> np.ndarray:
    """Rank of every suffix by its first ``depth`` bytes; equal ones have equal ranks.

    Larsson and Sadakane's refinement: the first ranks are by :data:`FIRST_BYTES` bytes at
    once, then ranks by h bytes, in pairs, order suffixes by 2h. Suffixes already alone in
    their rank are not sorted again. Past the end stand zeros.
    """
    done = min(FIRST_BYTES, depth)
    codes = np.append(data.astype(np.int64) + 1, np.zeros(done, np.int64))
    # A key is a suffix's rank so far, at first 1 for all, times ``base``, plus what follows.
    key, base = np.ones(len(data), np.int64), 257**done
    for k in range(done):
        key = key * 257 + codes[k : k + len(data)]
    rank, rows = np.empty(len(data), np.int64), np.arange(len(data))
    while len(rows):
        order = np.argsort(key)
        key = key[order]
        heads = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        old = key[heads] // base
        groups = heads[np.append(True, old[1:] != old[:-1])]
        # A rank is the number of suffixes that are certainly smaller, plus one.
        place = old + heads - groups[np.searchsorted(groups, heads, "right") - 1]
        rank[rows[order]] = np.repeat(place, np.diff(np.append(heads, len(key))))
        if done >= depth:
            break
        step, base = min(done, depth - done), len(data) + 1
        rows = np.flatnonzero(np.bincount(rank)[rank] > 1)
        later = np.append(rank[step:], np.zeros(min(step, len(rank)), np.int64))
        key = rank[rows] * base + later[rows]
        done += step
    return rank


def repeated_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text and start of each window that begins at more than one place in ``texts``."""
    data, offsets = utf8_bytes(texts)
    starts = np.ones(len(data), bool)
    for back in range(1, WINDOW):
        starts[np.maximum(offsets[1:] - back, offsets[:-1])[np.diff(offsets) > 0]] = False
    at = np.flatnonzero(starts)
    rank = ranks(data, WINDOW)[at]
    at = at[np.bincount(rank)[rank] > 1] if len(rank) else at
    text = np.searchsorted(offsets, at, "right") - 1
    return text, at - offsets[text]


def _compare_shard(batches):
    """Runs of repeated windows in each stretch, from rows sorted by group; groups are compared whole, several at a time."""

    def compared(table: pa.Table):
        # A stretch of a split anchor is in several groups, but there is only one of it.
        names = np.stack([table.column(name).to_numpy() for name in ("anchor", "content")], axis=1)
        table = table.take(np.sort(np.unique(names, axis=0, return_index=True)[1]))
        text, at = repeated_windows(table.column("bytes").combine_chunks())
        new = np.append(True, (np.diff(text) != 0) | (np.diff(at) != 1)) if len(at) else np.empty(0, bool)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(at)) - 1
        rows = pa.array(text[first])
        yield from pa.table(
            [table.column("anchor").take(rows), table.column("content").take(rows), pa.array(at[first]), pa.array(at[last] + WINDOW)], names=["anchor", "content", "a", "b"]
        ).to_batches()

    waiting: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        groups = np.stack([batch.column(name).to_numpy() for name in ("anchor", "pair")])
        ends = np.flatnonzero((np.diff(groups) != 0).any(axis=0)) + 1
        head = ends[0] if len(ends) else len(batch)
        if waiting and (groups[:, 0] != [waiting[-1].column(name)[-1].as_py() for name in ("anchor", "pair")]).any():
            head = 0
        if size > SHARD_BYTES and head < len(batch):
            yield from compared(pa.Table.from_batches([*waiting, batch.slice(0, head)]))
            waiting, size, batch = [], 0, batch.slice(head)
        waiting.append(batch)
        size += batch.nbytes
    if waiting:
        yield from compared(pa.Table.from_batches(waiting))


def _cut_stretches(batches):
    for batch in batches:
        texts = batch.column(0).cast(pa.binary())
        rows = {"anchor": [], "content": [], "bytes": []}
        for text, wanted in zip(texts, batch.column(1).to_pylist()):
            text = text.as_py()
            for one in wanted:
                rows["anchor"].append(one["anchor"])
                rows["content"].append(one["content"])
                rows["bytes"].append(text[one["start"] : one["start"] + one["n"] - 1 + WINDOW])
        yield pa.RecordBatch.from_arrays([pa.array(rows["anchor"], pa.int64()), pa.array(rows["content"], pa.int64()), pa.array(rows["bytes"], pa.binary())], names=list(rows))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``key, a, b``: bytes ``a`` to ``b`` of a text belong to repeated windows; spans may overlap."""
    with briefly_saved(texts.mapInArrow(_stretches, STRETCHES), "stretches") as found:
        anchors = found.groupBy("anchor").agg(F.count("*").alias("times"), (F.min("content") == F.max("content")).alias("same")).where("times > 1")
        # From a table of its own, so that Spark can split the rows of a common anchor over tasks.
        found = saved(found.join(saved(anchors.select("anchor", "same"), "anchors"), "anchor"), "recurring")
    whole = found.where("same").select("key", F.col("start").alias("a"), (F.col("start") + F.col("n") - 1 + WINDOW).alias("b"))

    # Of equal stretches, one stands for all; its windows are repeated anyway if there are several.
    kinds = found.where("not same").groupBy("anchor", "content").agg(F.count("*").alias("times"), F.min(F.struct("key", "start", "n")).alias("one"))
    kinds = saved(kinds, "kinds")
    wanted = kinds.groupBy("one.key").agg(F.collect_list(F.struct("anchor", "content", "one.start", "one.n")).alias("wanted"))
    cut = texts.join(wanted, "key").select("text", "wanted").mapInArrow(_cut_stretches, "anchor bigint, content bigint, bytes binary").dropDuplicates(["anchor", "content"])
    blocks = kinds.groupBy("anchor").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    cut = cut.join(blocks, "anchor").withColumn("block", F.pmod("content", "blocks").cast("int"))
    # Every two blocks of an anchor meet in one group.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cut = cut.select("anchor", "content", "bytes", "block", other.alias("other")).withColumn("pair", F.greatest("block", "other") * 100_000 + F.least("block", "other"))
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = cut.select("anchor", "pair", "content", "bytes").repartition(parts, "anchor", "pair").sortWithinPartitions("anchor", "pair")
    runs = saved(cut.mapInArrow(_compare_shard, "anchor bigint, content bigint, a bigint, b bigint").distinct(), "runs")

    several = kinds.where("times > 1").select("anchor", "content", F.lit(0).cast("bigint").alias("a"), (F.col("one.n").cast("bigint") - 1 + WINDOW).alias("b"))
    open_rows = found.where("not same").join(runs.union(several), ["anchor", "content"])
    return whole.union(open_rows.select("key", F.col("start") + F.col("a"), F.col("start") + F.col("b")))


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Spans in order, those that overlap or touch made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((span["a"], span["b"]) for span in spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _without_spans(batches):
    for batch in batches:
        done = 0
        for texts in slices(batch.column(1), SLICE_BYTES):
            kept, removed = [], []
            for text, spans in zip(texts.cast(pa.binary()), batch.column(2).slice(done, len(texts))):
                text, spans = text.as_py() or b"", merged(spans.as_py() or [])
                kept.append(b"".join(text[a:b] for a, b in zip([0, *(end for _, end in spans)], [*(start for start, _ in spans), len(text)])))
                removed.append([{"start": start, "end": end} for start, end in spans])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(done, len(texts)), pa.array(kept, pa.binary()), pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                names=["doc_id", "kept", "removed"],
            )
            done += len(texts)


def cut_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, kept, removed`` for every row of ``docs``.

    A byte is removed if it lies in a string of :data:`WINDOW` bytes that also starts elsewhere,
    in this document or another; all strings are judged on the input. ``kept`` is what is left,
    as binary because a cut may split a character; ``removed`` lists the stretches cut out, ``start``
    and ``end`` (exclusive) in bytes of the text. A null text is empty.
    Repeated rows count as documents of their own, so long ones are removed whole. Other columns are ignored.
    """
    rows = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text")).withColumn("key", row_key("doc_id", "text"))
    spans = saved(repeated_spans(rows.where("text is not null").select("key", "text")), "spans")
    spans = spans.groupBy("key").agg(F.collect_set(F.struct("a", "b")).alias("spans"))
    kind = docs.schema[id].dataType.simpleString()
    joined = rows.join(spans, "key", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(_without_spans, f"doc_id {kind}, kept binary, removed array<struct<start: bigint, end: bigint>>")
