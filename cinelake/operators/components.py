"""Grouping rows that are tied to each other, directly or over any number of others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.operators.skew import parallelism
from cinelake.sources.run_tables import RunTable, run_table


def links_by_shared_value(rows: DataFrame, member: str, value: str) -> DataFrame:
    """Links ``a, b`` that tie together all members holding the same non-null ``value``.

    There is about one link per member, not one per pair. The members of a very common value
    are dealt over all tasks: each is tied to the least member of its part, and the parts' least
    members to each other.
    """
    rows = rows.where(F.col(value).isNotNull() & F.col(member).isNotNull()).select(F.col(value).alias("value"), F.col(member).alias("a")).distinct()
    part = F.pmod(F.xxhash64("a"), F.lit(parallelism(rows.sparkSession)))
    near = rows.withColumn("part", part).withColumn("b", F.min("a").over(Window.partitionBy("value", "part")))
    heads = near.select("value", F.col("b").alias("a")).distinct().withColumn("b", F.min("a").over(Window.partitionBy("value")))
    return near.select("a", "b").union(heads.select("a", "b")).where("a <> b").distinct()


def _tied_to_least(links: DataFrame, upward: bool) -> DataFrame:
    """Replace the links of each node by ties to the least node among its neighbours and itself.

    ``upward`` moves the ties of the larger neighbours, otherwise those of the smaller ones move.
    Neither changes which nodes hang together.
    """
    ends = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    if upward:
        ends = ends.union(links.select(F.col("low").alias("node"), F.col("high").alias("other")))
    least = ends.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    ties = ends.join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"), "node")
    if upward:
        ties = ties.where("high > node").select("high", "low")
    else:
        ties = ties.select("high", "low").union(least.select(F.col("node").alias("high"), F.col("least").alias("low")))
    return ties.where("high > low").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``node, root``: the least node that each node of ``links`` (``a``, ``b``) reaches, where that isn't itself.

    The number of passes grows with the logarithm of the longest chain. Each pass starts from
    a written table, which the next one removes; the driver sees two numbers of each.
    """
    start = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    now, state = run_table(start, "links"), None
    while True:
        seen = now.rows.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if seen == state or not seen[0]:
            return now.rows.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before, state = now, seen
        now: RunTable = run_table(_tied_to_least(_tied_to_least(before.rows, upward=True), upward=False), "links")
        before.remove()
