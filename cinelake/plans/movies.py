"""Reconciling infoboxes with the catalog, and joining ratings to the result.

Plan shape at scale:

- ``build_movies`` is an inner equi-join of two film-sized tables on
  ``imdb_id``; adaptive execution broadcasts a side whose measured size is
  under the broadcast threshold and otherwise shuffles both on the key.
- Everything that touches ratings (the big, skewed table: one film may hold a
  large share of all rows) first reduces ratings to one row per film with a
  partially aggregated group-by, and only then joins that film-sized result to
  the movies. No join ever sees raw rating rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.audits import drop_implausible_matches
from cinelake.operators.profile import constant_columns, pair_density, value_counts
from cinelake.operators.reconcile import differs, fill_from_fallback, join_sources
from cinelake.operators.reshape import fill_zero, pivot_count_columns, value_column_name
from cinelake.plans.catalog import clean_catalog
from cinelake.plans.wiki import clean_wiki
from cinelake.session import new_run_dir
from cinelake.sources.sinks import parquet_target, read_target, write_replace
from cinelake.sources.tables import film_catalog, user_ratings, wiki_records

# Columns both cleaned sources carry; they get a per-source suffix in the join.
SHARED_COLUMNS = ["title", "release_date", "budget", "production_companies"]

# Wrong-match rule: infobox released after this while the catalog says before the other.
WIKI_AFTER = "1996-01-01"
CATALOG_BEFORE = "1965-01-01"

MOVIES_COLUMNS = [
    "imdb_id", "kaggle_id", "title", "original_title", "tagline", "belongs_to_collection",
    "wikipedia_url", "imdb_link", "runtime", "budget", "revenue", "release_date", "popularity",
    "vote_average", "vote_count", "genres", "original_language", "overview", "spoken_languages",
    "country", "production_companies", "production_countries", "distributor", "producers",
    "director", "starring", "cinematography", "editors", "writers", "composers", "based_on",
]

# The rating scale: 0.5 to 5.0 in halves, one count column per value.
RATING_VALUES = [0.5 * i for i in range(1, 11)]
RATING_COLUMNS = [value_column_name("rating_", v) for v in RATING_VALUES]


def matched_pairs(wiki: DataFrame, catalog: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Every clean infobox row with every clean catalog row of equal, non-null ``imdb_id`` (and equal ``within``).

    Shared columns are suffixed ``_wiki`` / ``_kaggle``; catalog ``id`` becomes ``kaggle_id``.
    """
    return join_sources(wiki, catalog.withColumnRenamed("id", "kaggle_id"), [*within, "imdb_id"], SHARED_COLUMNS)


def implausible(pairs: DataFrame):
    """Infobox date after 1996-01-01 while the catalog date is before 1965-01-01 (NULL if unknown)."""
    return (F.col("release_date_wiki") > F.lit(WIKI_AFTER).cast("date")) & (
        F.col("release_date_kaggle") < F.lit(CATALOG_BEFORE).cast("date")
    )


def plausible_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs without the wrong-match sign; a NULL date keeps the pair."""
    return drop_implausible_matches(pairs, implausible(pairs))


def reconcile(pairs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Choose each competing field and project ``keep`` and the 31 movie columns in order."""
    return pairs.select(
        *keep,
        "imdb_id",
        "kaggle_id",
        F.col("title_kaggle").alias("title"),
        "original_title",
        "tagline",
        "belongs_to_collection",
        F.col("url").alias("wikipedia_url"),
        "imdb_link",
        fill_from_fallback(F.col("runtime"), F.col("running_time")).alias("runtime"),
        fill_from_fallback(F.col("budget_kaggle").cast("double"), F.col("budget_wiki")).alias("budget"),
        fill_from_fallback(F.col("revenue"), F.col("box_office")).alias("revenue"),
        F.col("release_date_kaggle").alias("release_date"),
        "popularity",
        "vote_average",
        "vote_count",
        "genres",
        "original_language",
        "overview",
        "spoken_languages",
        "country",
        F.col("production_companies_kaggle").alias("production_companies"),
        "production_countries",
        "distributor",
        "producers",
        "director",
        "starring",
        "cinematography",
        "editors",
        "writers",
        "composers",
        "based_on",
    )


def build_movies_from(wiki: DataFrame, catalog: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """The reconciled movies table from clean infobox and clean catalog rows.

    ``within`` names columns of both that keep several deliveries apart; each then has movies of its own.
    """
    return reconcile(plausible_pairs(matched_pairs(wiki, catalog, within)), within)


def build_movies(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """The reconciled movies table from raw infobox records and the raw catalog."""
    return build_movies_from(clean_wiki(records), clean_catalog(catalog))


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings with user, film and value all present."""
    return ratings.filter(F.col("userId").isNotNull() & F.col("movieId").isNotNull() & F.col("rating").isNotNull())


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """One row per film: ``kaggle_id`` and a count per rating value (one partial-aggregated pass)."""
    src = ratings.filter(F.col("movieId").isNotNull() & F.col("rating").isNotNull())
    return src.groupBy(F.col("movieId").alias("kaggle_id")).agg(
        *pivot_count_columns(F.col("rating"), F.col("userId"), RATING_VALUES, "rating_")
    )


def movies_with_ratings_from(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each movie row with its rating counts; films without ratings get zeros."""
    joined = movies.join(rating_distribution(ratings), on="kaggle_id", how="left")
    return fill_zero(joined.select(*MOVIES_COLUMNS, *RATING_COLUMNS), RATING_COLUMNS)


def per_film_rating_totals(ratings: DataFrame) -> DataFrame:
    """``kaggle_id, n, total``: valid ratings per film and their sum."""
    return valid_ratings(ratings).groupBy(F.col("movieId").alias("kaggle_id")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")
    )


def unrated(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Movie rows whose film has no valid rating.

    Ratings are first reduced to their distinct films (partial aggregation), so
    the anti-join never shuffles raw rating rows of a hot film.
    """
    rated = valid_ratings(ratings).select(F.col("movieId").alias("kaggle_id")).distinct()
    return movies.join(rated, on="kaggle_id", how="left_anti").select("imdb_id", "kaggle_id", "title")


def by_release_decade(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Films, ratings and mean rating per release decade (film counted once, earliest date)."""
    films = movies.groupBy("kaggle_id").agg(F.min("release_date").alias("release_date"))
    films = films.withColumn("decade", (F.floor(F.year("release_date") / 10) * 10).cast("int"))
    joined = films.join(per_film_rating_totals(ratings), on="kaggle_id", how="left")
    g = joined.groupBy("decade").agg(
        F.count(F.lit(1)).alias("n_films"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_ratings"),
        F.sum("total").alias("_total"),
    )
    return g.select(
        "decade", "n_films", "n_ratings",
        F.when(F.col("n_ratings") > 0, F.col("_total") / F.col("n_ratings")).alias("mean_rating"),
    )


def director_counts(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per director name: distinct films and the valid ratings they received."""
    credits = movies.select(F.explode("director").alias("director"), "kaggle_id").filter(
        F.col("director").isNotNull()
    ).distinct()
    joined = credits.join(per_film_rating_totals(ratings), on="kaggle_id", how="left")
    g = joined.groupBy("director").agg(
        F.count(F.lit(1)).alias("n_films"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_ratings"),
        F.sum("total").alias("_total"),
    )
    return g.select(
        "director", "n_films", "n_ratings",
        F.when(F.col("n_ratings") > 0, F.col("_total") / F.col("n_ratings")).alias("mean_rating"),
    )


# ---------------------------------------------------------------- matched-pair audits


def match_listing(pairs: DataFrame) -> DataFrame:
    """Matched pairs by id, with both titles and both release dates side by side for review."""
    return pairs.select(
        "imdb_id", "ordinal", "kaggle_id", "title_wiki", "title_kaggle", "release_date_wiki", "release_date_kaggle"
    )


def source_disagreement_counts(pairs: DataFrame) -> DataFrame:
    """Per competing field: pairs, pairs that differ (NULL differs), NULLs on each side."""
    fields = [
        ("title", F.col("title_wiki"), F.col("title_kaggle")),
        ("release_date", F.col("release_date_wiki"), F.col("release_date_kaggle")),
        ("runtime", F.col("running_time"), F.col("runtime")),
        ("budget", F.col("budget_wiki"), F.col("budget_kaggle").cast("double")),
        ("revenue", F.col("box_office"), F.col("revenue")),
    ]
    aggs = [F.count(F.lit(1)).alias("n_pairs")]
    for name, w, c in fields:
        aggs += [
            F.count_if(differs(w, c)).alias(f"{name}__d"),
            F.count_if(w.isNull()).alias(f"{name}__w"),
            F.count_if(c.isNull()).alias(f"{name}__c"),
        ]
    one = pairs.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("field"),
                F.col("n_pairs").alias("n_pairs"),
                F.col(f"{name}__d").alias("n_differ"),
                F.col(f"{name}__w").alias("n_wiki_null"),
                F.col(f"{name}__c").alias("n_catalog_null"),
            )
            for name, _, _ in fields
        ]
    )
    return one.select(F.inline(entries))


def title_differences(pairs: DataFrame) -> DataFrame:
    """Matched pairs whose two titles differ (a NULL title differs from any title)."""
    return pairs.filter(differs(F.col("title_wiki"), F.col("title_kaggle"))).select(
        "imdb_id", "ordinal", "kaggle_id", "title_wiki", "title_kaggle"
    )


def fill_counts(pairs: DataFrame) -> DataFrame:
    """Per reconciled numeric column: catalog kept, taken from wiki, zero without wiki, catalog NULL."""
    cols = [
        ("runtime", F.col("runtime"), F.col("running_time")),
        ("budget", F.col("budget_kaggle").cast("double"), F.col("budget_wiki")),
        ("revenue", F.col("revenue"), F.col("box_office")),
    ]
    aggs = []
    for name, c, w in cols:
        aggs += [
            F.count_if(c.isNotNull() & (c != 0)).alias(f"{name}__k"),
            F.count_if((c == 0) & w.isNotNull()).alias(f"{name}__w"),
            F.count_if((c == 0) & w.isNull()).alias(f"{name}__z"),
            F.count_if(c.isNull()).alias(f"{name}__n"),
        ]
    one = pairs.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("column"),
                F.col(f"{name}__k").alias("catalog_kept"),
                F.col(f"{name}__w").alias("from_wiki"),
                F.col(f"{name}__z").alias("zero_no_wiki"),
                F.col(f"{name}__n").alias("catalog_null"),
            )
            for name, _, _ in cols
        ]
    )
    return one.select(F.inline(entries))


def unmatched_wiki(wiki: DataFrame, catalog: DataFrame) -> DataFrame:
    """Clean infobox films without a catalog partner, with ``no_id`` or ``not_in_catalog``."""
    ids = catalog.select("imdb_id").filter(F.col("imdb_id").isNotNull()).distinct()
    lonely = wiki.join(ids, on="imdb_id", how="left_anti")
    return lonely.select(
        "ordinal", "imdb_id", "title",
        F.when(F.col("imdb_id").isNull(), F.lit("no_id")).otherwise(F.lit("not_in_catalog")).alias("reason"),
    )


def catalog_without_wiki(wiki: DataFrame, catalog: DataFrame) -> DataFrame:
    """Clean catalog rows whose imdb id is NULL or matches no clean infobox film."""
    ids = wiki.select("imdb_id").filter(F.col("imdb_id").isNotNull()).distinct()
    return catalog.join(ids, on="imdb_id", how="left_anti").select("id", "imdb_id", "title", "release_date")


# ---------------------------------------------------------------- jobs over a table folder


def _pairs(spark: SparkSession, root: str) -> DataFrame:
    return matched_pairs(clean_wiki(wiki_records(spark, root)), clean_catalog(film_catalog(spark, root)))


def movies_of(spark: SparkSession, root: str) -> DataFrame:
    return build_movies(wiki_records(spark, root), film_catalog(spark, root))


def build_movies_job(spark: SparkSession, root: str) -> DataFrame:
    """The 31-column movies table from the tables under ``root``."""
    return movies_of(spark, root)


def movies_with_ratings_of(spark: SparkSession, root: str) -> DataFrame:
    return movies_with_ratings_from(movies_of(spark, root), user_ratings(spark, root))


def movies_with_ratings_job(spark: SparkSession, root: str, target_dir: str | None = None) -> DataFrame:
    """Write ``movies_with_ratings`` (each movie with its ten rating counts) and return the table."""
    target = parquet_target(target_dir or f"{new_run_dir(spark, 'movies_with_ratings')}/movies_with_ratings")
    write_replace(movies_with_ratings_of(spark, root), target)
    return read_target(spark, target)


def wiki_catalog_matches_job(spark: SparkSession, root: str) -> DataFrame:
    return match_listing(_pairs(spark, root))


def implausible_matches_job(spark: SparkSession, root: str) -> DataFrame:
    pairs = _pairs(spark, root)
    return match_listing(pairs.filter(implausible(pairs)))


def source_disagreements_job(spark: SparkSession, root: str) -> DataFrame:
    return source_disagreement_counts(_pairs(spark, root))


def title_disagreements_job(spark: SparkSession, root: str) -> DataFrame:
    return title_differences(_pairs(spark, root))


def wiki_language_list_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return value_counts(_pairs(spark, root), "language")


def original_language_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return value_counts(_pairs(spark, root), "original_language")


def runtime_pair_density_job(spark: SparkSession, root: str) -> DataFrame:
    return pair_density(_pairs(spark, root), F.col("running_time"), F.col("runtime"), 10)


def budget_pair_density_job(spark: SparkSession, root: str) -> DataFrame:
    return pair_density(_pairs(spark, root), F.col("budget_wiki"), F.col("budget_kaggle"), 10_000_000)


def revenue_pair_density_job(spark: SparkSession, root: str) -> DataFrame:
    pairs = _pairs(spark, root).filter(F.col("box_office").isNotNull() & (F.col("box_office") < 1e9))
    return pair_density(pairs, F.col("box_office"), F.col("revenue"), 10_000_000)


def release_year_density(pairs: DataFrame) -> DataFrame:
    """Matched pairs counted by (infobox release year, catalog release year); NULL dates form their own bins."""
    return pairs.groupBy(
        F.year("release_date_wiki").alias("wiki_year"), F.year("release_date_kaggle").alias("catalog_year")
    ).agg(F.count(F.lit(1)).alias("n"))


def release_year_pair_density_job(spark: SparkSession, root: str) -> DataFrame:
    return release_year_density(_pairs(spark, root))


def reconcile_fill_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return fill_counts(plausible_pairs(_pairs(spark, root)))


def movies_constant_columns_job(spark: SparkSession, root: str) -> DataFrame:
    return constant_columns(movies_of(spark, root))


def unmatched_wiki_films_job(spark: SparkSession, root: str) -> DataFrame:
    return unmatched_wiki(clean_wiki(wiki_records(spark, root)), clean_catalog(film_catalog(spark, root)))


def catalog_films_without_wiki_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog_without_wiki(clean_wiki(wiki_records(spark, root)), clean_catalog(film_catalog(spark, root)))


def unrated_movies_job(spark: SparkSession, root: str) -> DataFrame:
    return unrated(movies_of(spark, root), user_ratings(spark, root))


def ratings_by_release_decade_job(spark: SparkSession, root: str) -> DataFrame:
    return by_release_decade(movies_of(spark, root), user_ratings(spark, root))


def director_film_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return director_counts(movies_of(spark, root), user_ratings(spark, root))
