"""First, last and sliced rows in a declared order with their positions, and dense row numbers.

The former use a bounded top-k (``TakeOrderedAndProject``): every partition keeps at
most ``stop`` rows, so no global sort of the table is needed. Positions are
assigned over that bounded result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.sources.run_tables import run_table


def _with_positions(bounded: DataFrame, order: str, start: int = 0) -> DataFrame:
    cols = bounded.columns
    packed = bounded.agg(F.sort_array(F.collect_list(F.struct(order, *[c for c in cols if c != order]))).alias("rows"))
    out = packed.select(F.posexplode("rows").alias("pos", "r"))
    return out.select((F.col("pos") + F.lit(start)).alias("pos"), *[F.col("r")[c].alias(c) for c in cols])


def head_rows(df: DataFrame, order: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest ``order``; ``pos`` from 0."""
    return _with_positions(df.orderBy(order).limit(n), order)


def tail_rows(df: DataFrame, order: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the largest ``order``, returned ascending; ``pos`` from 0."""
    return _with_positions(df.orderBy(F.col(order).desc()).limit(n), order)


def slice_rows(df: DataFrame, order: str, start: int, stop: int) -> DataFrame:
    """Rows at zero-based positions ``start <= pos < stop`` in ascending ``order``."""
    bounded = df.orderBy(order).offset(start).limit(max(stop - start, 0))
    return _with_positions(bounded, order, start)


def with_dense_numbers(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with a column ``name`` that counts them from 0, in no particular order.

    Each task counts its own rows; only the tasks' sizes, one row each, are added up in one place. The rows are
    written with their places, so that no later stage numbers them otherwise.
    """
    placed = run_table(rows.withColumn("_at", F.monotonically_increasing_id()), "numbered").rows
    split, within = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    sizes = placed.groupBy(split.alias("_split")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_split")) - F.col("_n")
    starts = F.broadcast(sizes.select("_split", before.alias("_start")))
    return placed.withColumn("_split", split).join(starts, "_split").withColumn(name, F.col("_start") + within).drop("_at", "_split", "_start")
