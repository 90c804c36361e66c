"""Documents that share most of their five-word shingles, grouped into classes.

Fast similarity sketching fills every coordinate of a document's sketch: each round
drops all shingles into hashed bins and fills those still empty, and the last rounds
aim at one bin each. Documents that agree on a band of coordinates are candidates;
their whole shingle sets decide. Bits that count shingles modulo two rule out most
unlike candidates before any set is read, and never a link.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.components import connected_components
from cinelake.llm.shingles import FACTORS, mix, set_digests, shingle_sets
from cinelake.llm.tables import saved
from cinelake.llm.text_arrays import slices

SHINGLE_WORDS = 5
#: A pair at the threshold shares no band with a probability of (1 - 0.75**5)**40, or 2 in 100,000.
BANDS, ROWS = 40, 5
#: Links need 100 * intersection >= PERCENT * union.
PERCENT = 75
#: 64-bit words of parity bits kept for each set.
PARITY_WORDS = 16
PARITY_COLUMNS = [f"parity_{k}" for k in range(PARITY_WORDS)]
SLICE_BYTES = 2 << 20


#: Added to a set's hashes for each turn of sketching.
STEP = 0x9E3779B97F4A7C15


def set_keys(shingles: np.ndarray, at: np.ndarray) -> pa.Array:
    """16 bytes for each set, equal for equal sets; null for an empty one."""
    keys = np.stack(set_digests(shingles, at), axis=1)
    every = pa.BinaryArray.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer(np.arange(0, 16 * len(keys) + 1, 16, dtype=np.int32)), pa.py_buffer(keys)])
    return pc.if_else(pa.array(np.diff(at) > 0), every, pa.scalar(None, pa.binary()))


def parities(shingles: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A row of parity bits for each set: every shingle flips one.

    Two sets differ in at most as many bits as there are shingles in only one of them.
    """
    sets = np.repeat(np.arange(len(at) - 1), np.diff(at))
    bits = np.zeros((len(at) - 1, PARITY_WORDS), np.uint64)
    word = (shingles >> np.uint64(32)) * np.uint64(PARITY_WORDS) >> np.uint64(32)
    np.bitwise_xor.at(bits.reshape(-1), sets * PARITY_WORDS + word.astype(np.int64), np.uint64(1) << (shingles & np.uint64(63)))
    return bits


def sketches(shingles: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """A row of ``size`` coordinates for each set; two sets agree on one with the probability of their similarity."""
    sets = np.repeat(np.arange(len(at) - 1), np.diff(at))
    filled = np.full((len(at) - 1, size), np.iinfo(np.uint64).max)
    for turn in range(2 * size):
        value = mix(shingles + np.uint64((turn + 1) * STEP % (1 << 64)))
        bins = (value >> np.uint64(32)) * np.uint64(size) >> np.uint64(32) if turn < size else turn - size
        np.minimum.at(filled.reshape(-1), sets * size + np.asarray(bins).astype(np.int64), (value & np.uint64(0xFFFFFFFF)) | np.uint64(turn << 32))
        still = (filled == np.iinfo(np.uint64).max).any(axis=1)[sets]
        if not still.any():
            break
        shingles, sets = shingles[still], sets[still]
    return filled


def band_hashes(sketch: np.ndarray) -> np.ndarray:
    """A hash of each band of coordinates, different for equal bands at different places."""
    bands = sketch.reshape(len(sketch), BANDS, ROWS)
    return mix((bands * FACTORS[:ROWS]).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def _sketch_documents(batches):
    for batch in batches:
        done = 0
        for texts in slices(batch.column(1), SLICE_BYTES):
            shingles, at = shingle_sets(texts, SHINGLE_WORDS)
            sizes = np.diff(at)
            key = set_keys(shingles, at)
            full = np.flatnonzero(sizes)
            bands = band_hashes(sketches(shingles, np.append(at[:-1][full], at[-1]), BANDS * ROWS)).view(np.int64)
            ends = np.cumsum(sizes > 0) * BANDS
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(done, len(texts)),
                    pa.array(sizes, pa.int64()),
                    key,
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(bands.reshape(-1))),
                ],
                names=["doc_id", "n_shingles", "node", "bands"],
            )
            done += len(texts)


def _shingle_documents(batches):
    for batch in batches:
        for texts in slices(batch.column(0), SLICE_BYTES):
            shingles, at = shingle_sets(texts, SHINGLE_WORDS)
            bits = parities(shingles, at).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    set_keys(shingles, at),
                    pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(shingles.view(np.int64))),
                    *(pa.array(bits[:, k]) for k in range(PARITY_WORDS)),
                ],
                names=["node", "shingles", *PARITY_COLUMNS],
            )


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (``a``, ``b``) with the number of shingles each has and both share."""
    joined = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a")
    joined = joined.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b")
    return joined.select("a", "b", F.size("of_a").alias("n_a"), F.size("of_b").alias("n_b"), F.size(F.array_intersect("of_a", "of_b")).alias("shared"))


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Two documents are linked if their sets of five-word shingles have a Jaccard similarity
    of :data:`PERCENT` hundredths or more; ``component_id`` is the smallest id reachable
    over links, and ``kept`` marks the row that has it. A text of one to four words is one
    shingle. Null texts and texts without words have no shingles and no links. Rows that
    repeat an id are compared by their own texts. Other columns are ignored.
    """
    rows = saved(
        docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
            _sketch_documents, f"doc_id {docs.schema[id].dataType.simpleString()}, n_shingles bigint, node binary, bands array<bigint>"
        ),
        "sketches",
    )
    # Equal sets are one node from here on, so exact copies cost nothing more.
    nodes = rows.where("node is not null").dropDuplicates(["node"])
    members = nodes.select("node", F.col("n_shingles").alias("n"), F.explode("bands").alias("band"))
    leaders = members.groupBy("band").agg(F.min_by(F.struct("node", "n"), "node").alias("leader"), F.count("*").alias("size")).where("size > 1")
    members = saved(
        members.join(leaders, "band").select("band", "node", "n", F.col("leader.node").alias("leader"), F.col("leader.n").alias("leader_n")), "buckets"
    )

    named = members.select("node").distinct().join(rows.select("node", "doc_id"), "node").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    texts = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text")).join(named.select("doc_id").distinct(), "doc_id", "left_semi")
    schema = ", ".join(["node binary", "shingles array<bigint>", *(f"{name} bigint" for name in PARITY_COLUMNS)])
    sets = saved(texts.select("text").mapInArrow(_shingle_documents, schema).dropDuplicates(["node"]), "shingles")

    # First every member against the least member of its bucket.
    alike = f"100 * least(n, leader_n) >= {PERCENT} * greatest(n, leader_n)"
    first = members.where("node <> leader").where(alike).select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
    first = saved(_compared(first, sets), "compared")
    linked = f"100 * shared >= {PERCENT} * (n_a + n_b - shared)"
    roots = connected_components(first.where(linked))

    # Then the members of a bucket that are still apart. The distances to the bucket's leader
    # rule out pairs that the triangle inequality keeps further apart than a link allows,
    # and the parity bits those that differ in too many shingles.
    distance = first.select(F.col("a").alias("leader"), F.col("b").alias("node"), (1 - F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))).alias("d"))
    apart = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    open_bands = apart.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("band")
    apart = apart.join(open_bands, "band").join(distance, ["leader", "node"], "left")
    apart = apart.select(
        "band", "node", "n", "root",
        F.expr("if(node = leader, 0, coalesce(d, 1 - least(n, leader_n) / greatest(n, leader_n)))").alias("near"),
        F.expr("if(node = leader, 0, coalesce(d, 1))").alias("far"),
    )
    apart = apart.join(sets.select("node", *PARITY_COLUMNS), "node")
    one, two = apart.alias("x"), apart.alias("y")
    most = 1 - PERCENT / 100 + 1e-9
    unlike_bits = " + ".join(f"bit_count(x.{name} ^ y.{name})" for name in PARITY_COLUMNS)
    second = one.join(
        two,
        F.expr(
            f"x.band = y.band and x.root < y.root and x.near - y.far <= {most} and y.near - x.far <= {most}"
            f" and 100 * least(x.n, y.n) >= {PERCENT} * greatest(x.n, y.n)"
            f" and {100 + PERCENT} * ({unlike_bits}) <= {100 - PERCENT} * (x.n + y.n)"
        ),
    )
    second = second.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
    second = second.join(first, ["a", "b"], "left_anti")
    links = first.where(linked).select("a", "b").union(_compared(second, sets).where(linked).select("a", "b"))
    roots = connected_components(links)

    least = rows.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("least")).join(roots, "node", "left")
    least = saved(least.select("node", "least", F.coalesce("root", "node").alias("root")), "classes")
    classes = least.join(least.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("node", "component_id")
    found = rows.select("doc_id", "n_shingles", "node").join(classes, "node", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
