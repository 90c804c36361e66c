"""Keep-first deduplication and duplicate-group audits, safe under key skew.

Both operators are group-bys with map-side partial aggregation, so a hot key
(for example every record without an id, possibly a third of the input) never
lands whole in one task before it is reduced to one row per partition. The
surviving rows are found by a semi-join on the unique order column, which
partitions evenly whatever the key distribution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Smallest ``order`` value per key; NULL keys form one group of their own."""
    return df.groupBy(*keys).agg(F.min(order).alias(order))


def dedupe_keep_first(df: DataFrame, keys: Sequence[str], order: str, within: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row with the smallest ``order`` (which must be unique).

    With ``within``, rows are only compared to those of equal, non-null values there, and ``order`` needs to
    be unique only among them. Deterministic whatever the partitioning, and idempotent.
    """
    firsts = first_per_key(df, [*within, *keys], order).select(*within, order)
    return df.join(firsts, on=[*within, order], how="left_semi")


def duplicate_groups(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keys held by two or more rows: group size, kept ``order`` and the dropped ones ascending."""
    g = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min(order).alias("kept_" + order),
        F.sort_array(F.collect_list(order)).alias("_all"),
    )
    return g.filter(F.col("n_records") >= 2).select(
        *keys,
        "n_records",
        "kept_" + order,
        F.slice(F.col("_all"), 2, F.col("n_records").cast("int") - 1).alias("dropped_" + order + "s"),
    )


def dropped_duplicates(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per row that keep-first dedupe drops: ``key, kept_<order>, dropped_<order>``.

    The long form of :func:`duplicate_groups`, bounded per row however large a
    group is. Dropped rows are found by an anti-join on the unique order column
    (even partitioning). Rows with a NULL key, which may be a large share of
    the input, get their kept value from one global minimum instead of a key
    join; other keys are joined to their per-key minimum.
    """
    firsts = first_per_key(df, [key], order)
    dropped = df.join(firsts.select(order), on=order, how="left_anti")
    null_first = df.filter(F.col(key).isNull()).select(F.min(order)).scalar()
    keyed = dropped.filter(F.col(key).isNotNull()).join(
        firsts.filter(F.col(key).isNotNull()).withColumnRenamed(order, "kept_" + order), on=key
    )
    unkeyed = dropped.filter(F.col(key).isNull()).withColumn("kept_" + order, null_first)
    cols = [key, "kept_" + order, F.col(order).alias("dropped_" + order)]
    return keyed.select(*cols).unionByName(unkeyed.select(*cols))


def exact_duplicates(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows occurring more than once, with their number of copies (NULL equals NULL)."""
    cols = list(cols or df.columns)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2)
