"""Catalog typing and validation.

The catalog export arrives with every field as text, with a few broken lines
(shifted fields, prose in the ``adult`` flag) and repeated rows. These jobs
audit it, quarantine rows that cannot be typed, and type the rest. All are
narrow scans or single partially aggregated group-bys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.parsing import flag_is_true, is_decimal_text, is_integer_text
from cinelake.operators.audits import audit_domain, keep_flag_value
from cinelake.operators.profile import field_value_counts, missing_counts, profile_columns
from cinelake.session import new_run_dir
from cinelake.sources.sinks import parquet_target, read_target, write_replace
from cinelake.sources.tables import CATALOG_COLUMNS, film_catalog

CLEAN_CATALOG_COLUMNS = [
    ("id", "BIGINT"), ("imdb_id", "STRING"), ("title", "STRING"), ("original_title", "STRING"),
    ("tagline", "STRING"), ("belongs_to_collection", "STRING"), ("budget", "BIGINT"),
    ("revenue", "DOUBLE"), ("runtime", "DOUBLE"), ("release_date", "DATE"), ("popularity", "DOUBLE"),
    ("vote_average", "DOUBLE"), ("vote_count", "BIGINT"), ("video", "BOOLEAN"), ("genres", "STRING"),
    ("original_language", "STRING"), ("overview", "STRING"), ("spoken_languages", "STRING"),
    ("production_companies", "STRING"), ("production_countries", "STRING"), ("homepage", "STRING"),
    ("poster_path", "STRING"), ("status", "STRING"),
]

ADULT_VALUES = ("True", "False")
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def _typed(name: str, type_name: str) -> Column:
    c = F.col(name)
    if name in ("id", "budget"):
        return c.try_cast("bigint")
    if name == "popularity":
        return c.try_cast("double")
    if name == "video":
        return flag_is_true(c)
    if name == "release_date":
        return F.try_to_date(c, "yyyy-MM-dd")
    if type_name == "STRING":
        return c
    return c.try_cast(type_name.lower())


def _fits_bigint(col: Column) -> Column:
    """Integer text within the range of BIGINT; NULL for NULL."""
    return is_integer_text(col) & col.try_cast("bigint").isNotNull()


def _fits_double(col: Column) -> Column:
    return is_decimal_text(col) & col.try_cast("double").isNotNull()


def strict_load_failure(df: DataFrame) -> Column:
    """Why a kept row would make the strict load fail (bad id, NULL or bad budget, bad popularity), else NULL."""
    idc, budget, pop = F.col("id"), F.col("budget"), F.col("popularity")
    return (
        F.when(idc.isNotNull() & ~_fits_bigint(idc),
               F.concat(F.lit("cannot cast id to bigint: "), idc))
        .when(budget.isNull(), F.lit("cannot cast budget to bigint: NULL"))
        .when(~_fits_bigint(budget),
              F.concat(F.lit("cannot cast budget to bigint: "), budget))
        .when(pop.isNotNull() & ~_fits_double(pop),
              F.concat(F.lit("cannot cast popularity to double: "), pop))
    )


def require_strict_casts(kept: DataFrame) -> DataFrame:
    """Fail the job on the first row that cannot be cast strictly.

    The check is a filter, so it runs whatever columns a consumer reads; a
    check inside the projection would be pruned away by a consumer that does
    not read those columns.
    """
    failure = strict_load_failure(kept)
    return kept.filter(F.when(failure.isNotNull(), F.raise_error(failure)).otherwise(F.lit(True)))


def type_catalog(kept: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` and the catalog columns cast to their clean types (``try`` casts: validate first when strictness matters)."""
    return kept.select(*keep, *[_typed(n, t).alias(n) for n, t in CLEAN_CATALOG_COLUMNS])


def clean_catalog(catalog: DataFrame) -> DataFrame:
    """Non-adult rows (``adult`` exactly ``False``) with typed columns.

    ``id``, ``budget`` and ``popularity`` are cast strictly: bad text in a kept
    row, or a NULL budget, fails the job. Repeated rows stay.
    """
    kept = keep_flag_value(catalog, "adult", "False")
    return type_catalog(require_strict_casts(kept))


def bad_adult_flags(catalog: DataFrame) -> DataFrame:
    """Rows whose ``adult`` is neither ``True`` nor ``False`` (NULL included), raw text."""
    return audit_domain(catalog, "adult", ADULT_VALUES).select("id", "adult", "imdb_id", "title", "budget", "popularity")


def missing_values(catalog: DataFrame) -> DataFrame:
    """Per raw column: rows, missing (NULL or empty) and blank (only white space) counts."""
    return missing_counts(catalog.select(*CATALOG_COLUMNS))


def column_profile(catalog: DataFrame) -> DataFrame:
    """Type, NULL and non-NULL counts per column of the clean catalog."""
    return profile_columns(clean_catalog(catalog), dict(CLEAN_CATALOG_COLUMNS))


def flag_counts(catalog: DataFrame) -> DataFrame:
    """Frequency of each raw ``adult`` and ``video`` value, NULL included."""
    return field_value_counts(catalog, ["adult", "video"])


def cast_failures(catalog: DataFrame) -> DataFrame:
    """Non-adult rows and columns whose text would make the strict load fail."""
    kept = catalog.filter(F.col("adult") == "False")
    checks = F.array(
        F.struct(
            F.lit("id").alias("column"), F.col("id").alias("value"),
            (F.col("id").isNotNull() & ~_fits_bigint(F.col("id"))).alias("bad"),
        ),
        F.struct(
            F.lit("budget").alias("column"), F.col("budget").alias("value"),
            (F.col("budget").isNull() | ~_fits_bigint(F.col("budget"))).alias("bad"),
        ),
        F.struct(
            F.lit("popularity").alias("column"), F.col("popularity").alias("value"),
            (F.col("popularity").isNotNull() & ~_fits_double(F.col("popularity"))).alias("bad"),
        ),
    )
    long = kept.select("id", "imdb_id", F.inline(F.filter(checks, lambda c: c["bad"])))
    return long.select("id", "imdb_id", "column", "value")


QUARANTINE_REASONS = ["bad_flag", "bad_id", "bad_budget", "bad_popularity", "bad_date"]


def quarantine_reason(df: DataFrame) -> Column:
    """The first failing check of a raw catalog row, or NULL when the row can be typed."""
    adult, idc, budget, pop, date = (F.col(c) for c in ["adult", "id", "budget", "popularity", "release_date"])
    return (
        F.when(~F.coalesce(adult.isin(*ADULT_VALUES), F.lit(False)), F.lit("bad_flag"))
        .when(~F.coalesce(_fits_bigint(idc) & ~idc.startswith("+"), F.lit(False)), F.lit("bad_id"))
        .when(~F.coalesce(_fits_bigint(budget) & ~budget.startswith("+"), F.lit(False)), F.lit("bad_budget"))
        .when(~F.coalesce(_fits_double(pop), F.lit(False)), F.lit("bad_popularity"))
        .when(
            date.isNotNull() & (~date.rlike(ISO_DATE_PATTERN) | F.try_to_date(date, "yyyy-MM-dd").isNull()),
            F.lit("bad_date"),
        )
    )


def split_quarantine(catalog: DataFrame, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """``(quarantined, loaded)``: failing rows with their reason, and typed passing non-adult rows; both with ``keep``."""
    marked = catalog.withColumn("reason", quarantine_reason(catalog))
    bad = marked.filter(F.col("reason").isNotNull()).select(*keep, "id", "imdb_id", "adult", "reason")
    good = marked.filter(F.col("reason").isNull() & (F.col("adult") == "False"))
    return bad, type_catalog(good, keep)


def duplicate_keys(catalog: DataFrame) -> DataFrame:
    """Catalog ids and imdb ids on two or more clean rows, with row counts and the other keys.

    Whole rows are first counted once per distinct row (partial aggregation), so
    the per-key step sees distinct rows with their multiplicities.
    """
    clean = clean_catalog(catalog)
    rows = clean.groupBy(*clean.columns).agg(F.count(F.lit(1)).alias("_copies"))
    by_id = rows.select(
        F.lit("id").alias("key_type"), F.col("id").cast("string").alias("value"),
        F.col("imdb_id").alias("other"), "_copies",
    )
    by_imdb = rows.filter(F.col("imdb_id").isNotNull()).select(
        F.lit("imdb_id").alias("key_type"), F.col("imdb_id").alias("value"),
        F.col("id").cast("string").alias("other"), "_copies",
    )
    g = by_id.unionByName(by_imdb).groupBy("key_type", "value").agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.sort_array(F.collect_set("other")).alias("other_keys"),
    )
    return g.filter(F.col("n_rows") >= 2)


# ---------------------------------------------------------------- jobs over a table folder


def clean_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_catalog(film_catalog(spark, root))


def catalog_bad_adult_flags_job(spark: SparkSession, root: str) -> DataFrame:
    return bad_adult_flags(film_catalog(spark, root))


def catalog_missing_values_job(spark: SparkSession, root: str) -> DataFrame:
    return missing_values(film_catalog(spark, root))


def catalog_column_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return column_profile(film_catalog(spark, root))


def catalog_flag_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return flag_counts(film_catalog(spark, root))


def catalog_cast_failures_job(spark: SparkSession, root: str) -> DataFrame:
    return cast_failures(film_catalog(spark, root))


def catalog_duplicate_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_keys(film_catalog(spark, root))


def quarantine_catalog_job(
    spark: SparkSession, root: str, quarantine_dir: str | None = None, loaded_dir: str | None = None
) -> DataFrame:
    """Write failing raw rows to a quarantine table and the passing typed rows to a catalog table.

    Returns the quarantine table. Default locations are a fresh run folder under
    the shared work folder.
    """
    run = new_run_dir(spark, "quarantine")
    q_target = parquet_target(quarantine_dir or f"{run}/catalog_quarantine")
    l_target = parquet_target(loaded_dir or f"{run}/catalog")
    bad, good = split_quarantine(film_catalog(spark, root))
    write_replace(bad, q_target)
    write_replace(good, l_target)
    return read_target(spark, q_target)


# Reference SQL (DuckDB) for the audits above, over views named as the tables.
CATALOG_BAD_ADULT_FLAGS_SQL = """
SELECT id, adult, imdb_id, title, budget, popularity
FROM film_catalog
WHERE adult IS NULL OR adult NOT IN ('True', 'False')
"""

CATALOG_FLAG_COUNTS_SQL = """
SELECT 'adult' AS field, adult AS value, count(*) AS n FROM film_catalog GROUP BY adult
UNION ALL
SELECT 'video' AS field, video AS value, count(*) AS n FROM film_catalog GROUP BY video
"""

CATALOG_MISSING_VALUES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column, count(*) AS rows,
       count(*) FILTER (WHERE "{c}" IS NULL OR "{c}" = '') AS n_missing,
       count(*) FILTER (WHERE regexp_matches("{c}", '^[\\s\\p{{Z}}]*$')) AS n_blank
FROM film_catalog"""
    for c in CATALOG_COLUMNS
)

CATALOG_CAST_FAILURES_SQL = """
SELECT id, imdb_id, 'id' AS "column", id AS value FROM film_catalog
WHERE adult = 'False' AND id IS NOT NULL AND NOT regexp_matches(id, '^[+-]?[0-9]+$')
UNION ALL
SELECT id, imdb_id, 'budget', budget FROM film_catalog
WHERE adult = 'False' AND (budget IS NULL OR NOT regexp_matches(budget, '^[+-]?[0-9]+$'))
UNION ALL
SELECT id, imdb_id, 'popularity', popularity FROM film_catalog
WHERE adult = 'False' AND popularity IS NOT NULL
  AND NOT regexp_matches(popularity, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
"""

ORPHAN_RATINGS_SQL = """
SELECT movieId, count(*) AS n_ratings FROM user_ratings
WHERE movieId IS NOT NULL
  AND movieId NOT IN (
    SELECT TRY_CAST(id AS BIGINT) FROM film_catalog
    WHERE adult = 'False' AND regexp_full_match(id, '-?[0-9]+') AND TRY_CAST(id AS BIGINT) IS NOT NULL)
GROUP BY movieId
"""
