"""Nearest vectors, looked up along space-filling curves.

A Hilbert curve through a projection of the vectors puts near ones close to each other
in one order, though it separates some. Several curves, each through another projection
and shifted, seldom separate the same ones: the neighbours on all of them are merged and
ranked by true distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.tables import saved

#: Dimensions of each projection, and bits that a curve resolves in each.
DIMENSIONS, BITS = 8, 7
CURVES = 10
#: Share of all vectors that a query meets on each curve, half of it on either side. Vectors without
#: clusters have no order in which near ones are close; for them this share decides the recall.
WINDOW = 0.25
#: Vectors that one task compares queries with at a time.
BLOCK = 4096


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of ``cells`` (integers below ``2**bits``) on the Hilbert curve through their grid (Skilling's transform)."""
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        high, rest = 1 << bit, (1 << bit) - 1
        for row in x:
            inverted = (row & high) != 0
            swapped = np.where(inverted, 0, (x[0] ^ row) & rest)
            x[0] ^= np.where(inverted, rest, swapped)
            row ^= swapped
    for before, row in zip(x, x[1:]):
        row ^= before
    flips = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flips
    key = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | (row >> bit & 1)
    return key


def rows_of(column: pa.Array) -> np.ndarray:
    """The vectors of a list column, all of one length, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def usable_vectors(vectors: DataFrame, id: str, vector: str) -> DataFrame:
    """``vec_id, vector`` of rows with an id and a finite vector other than zero, of the commonest length."""
    rows = vectors.select(F.col(id).alias("vec_id"), F.col(vector).alias("vector")).where("vec_id is not null and vector is not null")
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)) & F.exists("vector", lambda x: x != 0)
    rows = rows.where(finite)
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (sizes["size"] if sizes else 0))


def on_curves(vectors: DataFrame, curves: int, seed: int = 0) -> DataFrame:
    """``curve, key, vec_id``: the place of every vector on each curve."""

    def sums(batches):
        for batch in batches:
            x = rows_of(batch.column(0))
            yield pa.RecordBatch.from_pydict({"i": np.arange(x.shape[1]), "total": x.sum(axis=0), "squares": (x**2).sum(axis=0), "n": np.full(x.shape[1], len(x))})

    moments = vectors.select("vector").mapInArrow(sums, "i bigint, total double, squares double, n bigint")
    moments = moments.groupBy("i").agg(F.sum("total").alias("total"), F.sum("squares").alias("squares"), F.sum("n").alias("n")).orderBy("i").toPandas()
    centre = (moments["total"] / moments["n"]).to_numpy(float)
    spread = np.sqrt(max(float((moments["squares"] / moments["n"]).sum() - (centre**2).sum()), 1e-30) / max(len(centre), 1))

    def place(batches):
        for batch in batches:
            x = rows_of(batch.column(1)) - centre
            for curve in range(curves):
                rng = np.random.default_rng([seed, curve])
                axes = np.linalg.qr(rng.normal(size=(x.shape[1], min(DIMENSIONS, x.shape[1]))))[0]
                # Four spreads on either side of the centre, and as much again for the shift.
                at = (x @ axes / spread + 4 + rng.uniform(0, 4, axes.shape[1])) / 12
                key = hilbert_keys(np.clip(at * (1 << BITS), 0, (1 << BITS) - 1), BITS)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(x), curve, np.int32)), pa.array(key), batch.column(0)], names=["curve", "key", "vec_id"])

    return vectors.mapInArrow(place, f"curve int, key bigint, vec_id {vectors.schema['vec_id'].dataType.simpleString()}")


def ranked(placed: DataFrame) -> DataFrame:
    """``curve, vec_id, rank``: each vector's position among those of its curve; no curve passes through one task."""
    parts = placed.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ordered = placed.repartitionByRange(int(parts), "curve", "key", "vec_id").sortWithinPartitions("curve", "key", "vec_id")
    ordered = saved(ordered.withColumn("line", F.monotonically_increasing_id()).withColumn("part", F.shiftright("line", 33)), "curves")
    counts = ordered.groupBy("curve", "part").agg(F.count("*").alias("n"), F.min("line").alias("first"))
    before = Window.partitionBy("curve").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("curve", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return ordered.join(counts, ["curve", "part"]).select("curve", "vec_id", (F.col("line") + F.col("shift")).alias("rank"))


def possibly_nearest(x: np.ndarray, squares: np.ndarray, y: np.ndarray, near: np.ndarray, k: int) -> np.ndarray:
    """Those of the rows ``near`` of ``x`` that may be among the ``k`` nearest to ``y``, from one matrix product.

    ``squares`` are the squared lengths of ``x``. The product rounds otherwise than the differences do, so each
    row within rounding of the ``k``-th stays, and so does one whose product is too large for a number.
    """
    if len(near) <= k:
        return near
    with np.errstate(over="ignore", invalid="ignore"):
        square = y @ y
        distance = (squares + square - 2 * (x @ y))[near]
        rounding = 8 * (len(y) + 2) * np.finfo(float).eps * (squares[near] + square) + np.finfo(float).tiny
        return near[~(distance - rounding > np.partition(distance + rounding, k - 1)[k - 1])]


def nearest(vectors: DataFrame, is_query, k: int = 10, id: str = "vec_id", vector: str = "embedding", curves: int = CURVES, window: float = WINDOW, block: int = BLOCK) -> DataFrame:
    """``query_id, rank, vec_id, score``: for every row where ``is_query`` holds, the ``k`` nearest others found.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller id. If there are ``k``
    others or fewer, all are returned. Rows without an id, and vectors that are null, zero or hold null, infinite or undefined
    components or have another length than most, take no part. Of rows that repeat an id, one takes part.
    """
    rows = saved(usable_vectors(vectors, id, vector).dropDuplicates(["vec_id"]), "vectors")
    n = rows.count()
    half = max(k, int(n * window / 2))
    reach = half // block + 1
    # Vectors are wide: they join their places only once these are known.
    places = saved(ranked(on_curves(rows, curves)).withColumn("block", F.floor(F.col("rank") / block)), "ranked")
    placed = places.join(rows, "vec_id")
    queries = placed.where(is_query(F.col("vec_id"))).select("curve", F.explode(F.sequence(F.col("block") - reach, F.col("block") + reach)).alias("block"), "vec_id", "vector", "rank")
    queries = queries.toDF(*queries.columns)  # columns of its own: both sides of the comparison read the same tables

    def compare(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(candidates) and len(queries):
            ids, ranks = (candidates.column(c).to_numpy() for c in ("vec_id", "rank"))
            x, asked = rows_of(candidates.column("vector").combine_chunks()), rows_of(queries.column("vector").combine_chunks())
            squares = (x**2).sum(axis=1)
            for query, rank, y in zip(queries.column("vec_id").to_pylist(), queries.column("rank").to_pylist(), asked):
                near = np.flatnonzero((np.abs(ranks - rank) <= half) & (ids != query))
                near = possibly_nearest(x, squares, y, near, k)
                score = np.sqrt(((x[near] - y) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], score))[:k]
                found["query_id"] += [query] * len(best)
                found["vec_id"] += ids[near][best].tolist()
                found["score"] += score[best].tolist()
        return pa.table(found, schema=pa.schema([("query_id", ids_type), ("vec_id", ids_type), ("score", pa.float64())]))

    id_type = rows.schema["vec_id"].dataType
    ids_type = pa.int32() if id_type.simpleString() == "int" else pa.int64()
    met = placed.groupBy("curve", "block").cogroup(queries.groupBy("curve", "block"))
    met = met.applyInArrow(compare, f"query_id {id_type.simpleString()}, vec_id {id_type.simpleString()}, score double")
    merged = met.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    order = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return merged.withColumn("rank", order).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
