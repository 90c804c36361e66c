"""Data-quality profiling operators.

Column profiles are computed in a single aggregation pass over the table and
then turned into one row per column with ``inline``; nothing is collected to the
driver. Global scalars (row counts, minimum and maximum) are scalar subqueries,
evaluated once and shipped to the tasks as constants.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BLANK = r"(?U)^\s*$"


def _spark_type_name(dt) -> str:
    return dt.simpleString().upper()


def profile_columns(df: DataFrame, type_names: Mapping[str, str] | None = None) -> DataFrame:
    """Per column: ``data_type``, ``n_null`` and ``n_non_null`` (one aggregation pass)."""
    type_names = dict(type_names or {})
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.lit(type_names.get(c, _spark_type_name(df.schema[c].dataType))).alias("data_type"),
                (F.col("_rows") - F.col(f"_nn{i}")).alias("n_null"),
                F.col(f"_nn{i}").alias("n_non_null"),
            )
            for i, c in enumerate(df.columns)
        ]
    )
    return one.select(F.inline(entries))


def missing_counts(df: DataFrame) -> DataFrame:
    """Per text column: ``rows``, ``n_missing`` (NULL or empty) and ``n_blank`` (only white space)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        col = F.col(f"`{c}`")
        aggs.append(F.count_if(col.isNull() | (col == "")).alias(f"_m{i}"))
        aggs.append(F.count_if(col.rlike(_BLANK)).alias(f"_b{i}"))
    one = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col("_rows").alias("rows"),
                F.col(f"_m{i}").alias("n_missing"),
                F.col(f"_b{i}").alias("n_blank"),
            )
            for i, c in enumerate(df.columns)
        ]
    )
    return one.select(F.inline(entries))


def value_counts(df: DataFrame, col: str, dropna: bool = False, name: str = "n") -> DataFrame:
    """Frequency of each value of ``col``; NULL is its own value unless ``dropna``."""
    src = df.filter(F.col(col).isNotNull()) if dropna else df
    return src.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def field_value_counts(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Frequency of each raw value per field, NULL included: ``field, value, n``."""
    pairs = df.select(
        F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields]))
    )
    return pairs.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))


def constant_columns(df: DataFrame) -> DataFrame:
    """Names of columns holding a single value over all rows, NULL counting as a value.

    All NULL is constant; one value plus NULLs is not; arrays compare whole. An
    empty input gives no rows. One aggregation pass with count, min and max.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    comparable = []
    for i, c in enumerate(df.columns):
        col = F.col(f"`{c}`")
        dt = df.schema[c].dataType.simpleString()
        if dt.startswith("map"):
            col = F.array_sort(F.map_entries(col))
        aggs += [F.count(col).alias(f"_n{i}"), F.min(col).alias(f"_lo{i}"), F.max(col).alias(f"_hi{i}")]
        comparable.append((i, c))
    one = df.agg(*aggs)
    rows = F.col("_rows")
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                (
                    (rows > 0)
                    & (
                        (F.col(f"_n{i}") == 0)
                        | ((F.col(f"_n{i}") == rows) & F.col(f"_lo{i}").eqNullSafe(F.col(f"_hi{i}")))
                    )
                ).alias("constant"),
            )
            for i, c in comparable
        ]
    )
    return one.select(F.inline(entries)).filter("constant").select("column")


def describe_numeric(df: DataFrame, col: str) -> DataFrame:
    """Count, mean, sample standard deviation, min, interpolated quartiles and max.

    Quartiles are exact (linear interpolation at ``p × (n - 1)``); Spark keeps one
    counter per distinct value, so memory follows the number of distinct values,
    not rows.
    """
    c = F.col(col)
    src = df.filter(c.isNotNull())
    q = F.percentile(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return src.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("stddev"),
        F.min(c).cast("double").alias("min"),
        q.alias("_q"),
        F.max(c).cast("double").alias("max"),
    ).select("n", "mean", "stddev", "min", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
             F.col("_q")[2].alias("q3"), "max")


def histogram(spark: SparkSession, df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Counts in ``bins`` equal-width bins over [min, max], the last bin closed; all bins listed.

    Bin ``i`` covers ``[min + (i-1) w, min + i w)``. When min equals max the range
    is widened to ``[min - 0.5, max + 0.5]``. The bin edges are computed once,
    as one scalar subquery holding the array of edges; each value's bin is the
    number of inner edges it reaches, so edges and membership agree exactly.
    """
    values = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    b = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    same = F.col("lo") == F.col("hi")
    lo = F.when(same, F.col("lo") - 0.5).otherwise(F.col("lo"))
    hi = F.when(same, F.col("hi") + 0.5).otherwise(F.col("hi"))
    width = (hi - lo) / F.lit(float(bins))
    edges = b.select(F.array(*[lo + width * F.lit(float(i)) for i in range(bins + 1)]).alias("e")).scalar()
    bin_no = F.lit(1)
    for i in range(2, bins + 1):
        bin_no = bin_no + F.when(F.col("v") >= F.element_at(edges, i), 1).otherwise(0)
    counts = values.groupBy(bin_no.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = all_bins.join(counts, on="bin", how="left")
    return out.select(
        "bin",
        F.element_at(edges, F.col("bin")).alias("lower"),
        F.element_at(edges, F.col("bin") + 1).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def pair_density(df: DataFrame, x: Column, y: Column, width: float) -> DataFrame:
    """2-D binned counts; NULL values count as 0; bins labelled by their lower bounds."""
    w = F.lit(float(width))
    xb = F.floor(F.coalesce(x.cast("double"), F.lit(0.0)) / w) * w
    yb = F.floor(F.coalesce(y.cast("double"), F.lit(0.0)) / w) * w
    return df.groupBy(xb.cast("double").alias("x_bin"), yb.cast("double").alias("y_bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
