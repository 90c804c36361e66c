"""Ratings analytics over the large, skewed ratings table.

Every job here is one scan plus partially aggregated group-bys: each task
reduces its rows to one entry per key before anything is shuffled, so a film
holding a large share of all ratings costs no more than any other key. Distinct
counts shuffle on the (key, user) pair first, spreading a hot key's users over
all partitions. Time keys use epoch arithmetic, so results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.parsing import epoch_to_timestamp, epoch_to_utc_date
from cinelake.operators.audits import keep_flag_value
from cinelake.operators.dedupe import exact_duplicates
from cinelake.operators.profile import describe_numeric, histogram
from cinelake.operators.reshape import group_counts
from cinelake.session import new_run_dir
from cinelake.sources.sinks import parquet_target, read_target, write_replace
from cinelake.sources.tables import film_catalog, user_ratings

# Relative standard error targeted by the approximate distinct counts.
APPROX_RSD = 0.02
# Size of a film's sketch, as a power of two; 12 gives a relative standard error of 1.6 %.
SKETCH_BITS = 12
# Percentiles of per-user activity, and the accuracy of their approximation.
ACTIVITY_PERCENTILES = [0.5, 0.9, 0.99, 0.999]
PERCENTILE_ACCURACY = 10_000
TOP_FILMS = 100


def typed(ratings: DataFrame) -> DataFrame:
    """Every rating row with ``timestamp`` as a TIMESTAMP instant."""
    return ratings.select("userId", "movieId", "rating", epoch_to_timestamp(F.col("timestamp")).alias("timestamp"))


def utc_month(seconds) -> F.Column:
    return F.trunc(epoch_to_utc_date(seconds), "month")


def counts_long(ratings: DataFrame) -> DataFrame:
    """Non-null-user rating count per (film, value)."""
    return group_counts(ratings, ["movieId", "rating"], "userId")


def summary(ratings: DataFrame) -> DataFrame:
    """Count, mean, standard deviation, min, quartiles and max of the rating values."""
    return describe_numeric(ratings, "rating")


def value_histogram(spark: SparkSession, ratings: DataFrame) -> DataFrame:
    """Rating values counted in ten equal-width bins between the smallest and largest value."""
    return histogram(spark, ratings, "rating", 10)


def orphans(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rated films that no non-adult row of the raw catalog names, with all their rows counted.

    A catalog id that is no whole number names no film; other columns don't matter, so rows
    that the strict catalog load would refuse can't fail this audit.
    """
    per_film = ratings.filter(F.col("movieId").isNotNull()).groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n_ratings")
    )
    known = keep_flag_value(catalog, "adult", "False").filter(F.col("id").rlike(r"^-?[0-9]+\z"))
    return per_film.join(known.select(F.col("id").try_cast("bigint").alias("movieId")), on="movieId", how="left_anti")


def most_rated(ratings: DataFrame, k: int = TOP_FILMS) -> DataFrame:
    """The ``k`` films with most rows, ties by smaller id, ranked from 1.

    The per-film counts are reduced with a bounded top-k; ranks are assigned over
    those ``k`` rows only.
    """
    per_film = ratings.filter(F.col("movieId").isNotNull()).groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n_ratings")
    )
    top = per_film.orderBy(F.col("n_ratings").desc(), F.col("movieId")).limit(k)
    packed = top.agg(
        F.sort_array(F.collect_list(F.struct((-F.col("n_ratings")).alias("neg"), "movieId", "n_ratings"))).alias("t")
    )
    return packed.select(F.posexplode("t").alias("i", "r")).select(
        (F.col("i") + 1).cast("int").alias("rank"), F.col("r.movieId").alias("movieId"),
        F.col("r.n_ratings").alias("n_ratings"),
    )


def film_stats(ratings: DataFrame) -> DataFrame:
    """Per film: ratings, distinct raters, mean rating, first and last rating time."""
    src = ratings.filter(F.col("movieId").isNotNull() & F.col("rating").isNotNull())
    return src.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("userId").alias("n_users"),
        F.avg("rating").alias("mean_rating"),
        epoch_to_timestamp(F.min("timestamp")).alias("first_at"),
        epoch_to_timestamp(F.max("timestamp")).alias("last_at"),
    )


def user_profile(ratings: DataFrame) -> DataFrame:
    """Per user: ratings, distinct films, mean rating, first and last rating time, days active."""
    src = ratings.filter(F.col("rating").isNotNull())
    g = src.groupBy("userId").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("movieId").alias("n_films"),
        F.avg("rating").alias("mean_rating"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
    )
    return g.select(
        "userId", "n_ratings", "n_films", "mean_rating",
        epoch_to_timestamp(F.col("_first")).alias("first_at"),
        epoch_to_timestamp(F.col("_last")).alias("last_at"),
        ((F.col("_last") - F.col("_first")) / F.lit(86400.0)).alias("active_days"),
    )


def by_month(ratings: DataFrame) -> DataFrame:
    """Per UTC calendar month: ratings, distinct users, distinct films and mean rating."""
    src = ratings.filter(F.col("rating").isNotNull())
    src = src.select(utc_month(F.col("timestamp")).alias("month"), "userId", "movieId", "rating")
    # One pass per distinct count: both in one aggregation would repeat every rating row.
    users = src.groupBy("month", "userId").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    users = users.groupBy("month").agg(F.sum("n").alias("n_ratings"), F.count("userId").alias("n_users"), (F.sum("total") / F.sum("n")).alias("mean_rating"))
    films = src.select("month", "movieId").distinct().groupBy("month").agg(F.count("movieId").alias("n_films"))
    joined = users.alias("u").join(films.alias("f"), F.expr("u.month <=> f.month"))
    return joined.select("u.month", "n_ratings", "n_users", "n_films", "mean_rating")


def duplicate_rows(ratings: DataFrame) -> DataFrame:
    """Rating rows repeated exactly (same user, film, value and time), with how often each occurs."""
    return exact_duplicates(ratings, ["userId", "movieId", "rating", "timestamp"])


def latest_per_user_film(ratings: DataFrame) -> DataFrame:
    """Each user's current rating of each film: largest timestamp, then largest rating."""
    src = ratings.filter(F.col("movieId").isNotNull() & F.col("rating").isNotNull())
    g = src.groupBy("userId", "movieId").agg(
        F.max(F.struct("timestamp", "rating")).alias("best"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    return g.select(
        "userId", "movieId", F.col("best.rating").alias("rating"),
        epoch_to_timestamp(F.col("best.timestamp")).alias("rated_at"), "n_versions",
    )


def approx_raters_per_film(ratings: DataFrame) -> DataFrame:
    """Estimated distinct raters per film (HyperLogLog sketches, small for films with few raters).

    A task holds few sketches at a time, however many films it meets.
    """
    src = ratings.filter(F.col("movieId").isNotNull() & F.col("userId").isNotNull())
    return src.groupBy("movieId").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("userId", SKETCH_BITS)).cast("double").alias("n_users_est")
    )


def approx_users_by_month(ratings: DataFrame) -> DataFrame:
    """Estimated distinct users per UTC month (HyperLogLog++, fixed-size state per month)."""
    return ratings.groupBy(utc_month(F.col("timestamp")).alias("month")).agg(
        F.approx_count_distinct("userId", APPROX_RSD).cast("double").alias("n_users_est")
    )


def approx_activity_quantiles(ratings: DataFrame) -> DataFrame:
    """Approximate percentiles of ratings per user (rank error at most 1/10,000 of users)."""
    per_user = ratings.filter(F.col("rating").isNotNull()).groupBy("userId").agg(F.count(F.lit(1)).alias("c"))
    ps = F.array(*[F.lit(p) for p in ACTIVITY_PERCENTILES])
    q = per_user.agg(F.percentile_approx("c", ps, PERCENTILE_ACCURACY).alias("v"))
    return q.select(F.posexplode("v").alias("i", "value")).select(
        ps[F.col("i")].alias("p"), F.col("value").cast("bigint").alias("value")
    )


# ---------------------------------------------------------------- jobs over a table folder


def typed_ratings_job(spark: SparkSession, root: str, target_dir: str | None = None) -> DataFrame:
    """Write the ``ratings`` table (timestamps converted) and return it."""
    target = parquet_target(target_dir or f"{new_run_dir(spark, 'ratings')}/ratings")
    write_replace(typed(user_ratings(spark, root)), target)
    return read_target(spark, target)


def rating_counts_long_job(spark: SparkSession, root: str) -> DataFrame:
    return counts_long(user_ratings(spark, root))


def rating_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return summary(user_ratings(spark, root))


def rating_value_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return value_histogram(spark, user_ratings(spark, root))


def orphan_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    return orphans(user_ratings(spark, root), film_catalog(spark, root))


def most_rated_films_job(spark: SparkSession, root: str) -> DataFrame:
    return most_rated(user_ratings(spark, root))


def film_rating_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return film_stats(user_ratings(spark, root))


def user_activity_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return user_profile(user_ratings(spark, root))


def ratings_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return by_month(user_ratings(spark, root))


def duplicate_rating_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_rows(user_ratings(spark, root))


def latest_rating_per_user_film_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_per_user_film(user_ratings(spark, root))


def approx_distinct_raters_per_film_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_raters_per_film(user_ratings(spark, root))


def approx_distinct_users_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_users_by_month(user_ratings(spark, root))


def approx_user_activity_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_activity_quantiles(user_ratings(spark, root))


# Reference SQL (DuckDB) for the exact ratings queries, over views named as the tables.
RATING_COUNTS_LONG_SQL = """
SELECT movieId, rating, count(userId) AS n
FROM user_ratings
WHERE movieId IS NOT NULL AND rating IS NOT NULL
GROUP BY movieId, rating
"""

RATING_SUMMARY_SQL = """
SELECT count(*) AS n, avg(rating) AS mean, stddev_samp(rating) AS stddev, min(rating) AS min,
       quantile_cont(rating, 0.25) AS q1, quantile_cont(rating, 0.5) AS median,
       quantile_cont(rating, 0.75) AS q3, max(rating) AS max
FROM user_ratings WHERE rating IS NOT NULL
"""

MOST_RATED_FILMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, movieId) AS INTEGER) AS rank, movieId, n_ratings
FROM (SELECT movieId, count(*) AS n_ratings FROM user_ratings WHERE movieId IS NOT NULL GROUP BY movieId)
ORDER BY n_ratings DESC, movieId
LIMIT 100
"""

FILM_RATING_STATS_SQL = """
SELECT movieId, count(*) AS n_ratings, count(DISTINCT userId) AS n_users, avg(rating) AS mean_rating,
       to_timestamp(min("timestamp")) AS first_at, to_timestamp(max("timestamp")) AS last_at
FROM user_ratings WHERE movieId IS NOT NULL AND rating IS NOT NULL
GROUP BY movieId
"""

USER_ACTIVITY_PROFILE_SQL = """
SELECT userId, count(*) AS n_ratings, count(DISTINCT movieId) AS n_films, avg(rating) AS mean_rating,
       to_timestamp(min("timestamp")) AS first_at, to_timestamp(max("timestamp")) AS last_at,
       (max("timestamp") - min("timestamp")) / 86400.0 AS active_days
FROM user_ratings WHERE rating IS NOT NULL
GROUP BY userId
"""

RATINGS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', to_timestamp("timestamp") AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) AS n_ratings, count(DISTINCT userId) AS n_users, count(DISTINCT movieId) AS n_films,
       avg(rating) AS mean_rating
FROM user_ratings WHERE rating IS NOT NULL
GROUP BY 1
"""

DUPLICATE_RATING_ROWS_SQL = """
SELECT userId, movieId, rating, "timestamp", count(*) AS copies
FROM user_ratings
GROUP BY userId, movieId, rating, "timestamp"
HAVING count(*) >= 2
"""

LATEST_RATING_PER_USER_FILM_SQL = """
SELECT userId, movieId, arg_max(rating, ("timestamp", rating)) AS rating,
       to_timestamp(max("timestamp")) AS rated_at, count(*) AS n_versions
FROM user_ratings WHERE movieId IS NOT NULL AND rating IS NOT NULL
GROUP BY userId, movieId
"""

TYPED_RATINGS_SQL = """
SELECT userId, movieId, rating, to_timestamp("timestamp") AS "timestamp" FROM user_ratings
"""
