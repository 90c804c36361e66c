"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.tables import saved


def _relink(links: DataFrame, upward: bool) -> DataFrame:
    """Tie neighbours of every node to the smallest node among them and itself: those above it, or those below."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("next"))
    if upward:
        both = both.union(links.select(F.col("low").alias("node"), F.col("high").alias("next")))
    least = both.groupBy("node").agg(F.least(F.min("next"), F.col("node")).alias("least"))
    moved = both.join(least, "node")
    if upward:
        tied = moved.where("next > node").select(F.col("next").alias("high"), F.col("least").alias("low"))
    else:
        tied = moved.select(F.col("next").alias("high"), F.col("least").alias("low")).union(least.select(F.col("node").alias("high"), F.col("least").alias("low")))
    return tied.where("high > low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (``a``, ``b``) that is not the smallest of its component.

    Alternates two rewirings that keep the components (ties to the least neighbour,
    upward and downward) until every node hangs on its component's smallest one. A node
    with many links is never gathered in one row, and each pass starts from a written table.
    """
    now = saved(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links")
    state = None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if seen == state or not seen[0]:
            return now.select(F.col("high").alias("node"), F.col("low").alias("root"))
        state = seen
        now = saved(_relink(_relink(now, upward=True), upward=False), "links")
