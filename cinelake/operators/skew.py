"""Joins whose rows may mostly share one key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def parallelism(spark: SparkSession) -> int:
    """How many tasks a shuffle is dealt over."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def join_dealt(large: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join in which the rows of a frequent key of ``large`` are dealt over several tasks.

    A key with more than a task's fair share of the rows is split into as many parts as it has
    shares, and its rows of ``small`` are repeated for each part. With ``p`` tasks there are
    fewer than ``p`` such keys, so their list is small enough to send to every task. ``how`` is
    ``inner`` or ``left``. ``small`` may hold a key several times. A row's part follows from its values, so a
    task that runs again deals its rows alike.
    """
    keys, p = list(keys), parallelism(large.sparkSession)
    counts = large.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    fair = counts.select((F.sum("_n") / p).alias("_fair"))
    frequent = counts.join(F.broadcast(fair), F.col("_n") > F.col("_fair")).select(*keys, F.ceil(F.col("_n") / F.col("_fair")).cast("int").alias("_parts"))
    parts, frequent = F.coalesce("_parts", F.lit(1)), F.broadcast(frequent)
    dealt = large.join(frequent, keys, "left").withColumn("_part", F.pmod(F.xxhash64(*large.columns), parts).cast("int")).drop("_parts")
    repeated = small.join(frequent, keys, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
    return dealt.join(repeated, [*keys, "_part"], how).drop("_part")
