"""Which catalog ids and infoboxes mean the same film.

The catalog lists some films under several ids, which fan out in joins and split their
ratings; :func:`film_identities` groups them. Infoboxes without a usable imdb id can't be
joined at all; :func:`title_links` proposes partners for them by name and year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.parsing import parse_release_date
from cinelake.operators.audits import keep_flag_value
from cinelake.operators.components import component_roots, links_by_shared_value
from cinelake.operators.skew import join_dealt
from cinelake.plans.wiki import field_text, kept_films
from cinelake.sources.tables import film_catalog, wiki_records

#: An imdb id that names a film; anything else, such as ``0``, names none.
IMDB_ID_TEXT = r"\Att[0-9]{7}\z"


def numbered_films(catalog: DataFrame) -> DataFrame:
    """Non-adult catalog rows whose id is a whole number in digits, with that number as ``kaggle_id``."""
    kept = keep_flag_value(catalog, "adult", "False").where(F.col("id").rlike(r"\A[0-9]+\z"))
    return kept.withColumn("kaggle_id", F.col("id").try_cast("bigint")).where("kaggle_id is not null")


def film_identities(catalog: DataFrame) -> DataFrame:
    """``kaggle_id, film_id, n_ids, n_imdb_ids`` for every distinct catalog id.

    Ids that share an imdb id name one film, as do ids that a chain of such pairs joins.
    ``film_id`` is the least id of that group, ``n_ids`` and ``n_imdb_ids`` count its members.
    """
    rows = numbered_films(catalog).select("kaggle_id", F.when(F.col("imdb_id").rlike(IMDB_ID_TEXT), F.col("imdb_id")).alias("imdb_id")).distinct()
    roots = component_roots(links_by_shared_value(rows, "kaggle_id", "imdb_id"))
    named = rows.join(roots.withColumnRenamed("node", "kaggle_id"), "kaggle_id", "left").withColumn("film_id", F.coalesce("root", "kaggle_id"))
    ids = named.select("kaggle_id", "film_id").distinct()
    sizes = ids.groupBy("film_id").agg(F.count(F.lit(1)).alias("n_ids"))
    imdb = named.select("film_id", "imdb_id").distinct().groupBy("film_id").agg(F.count("imdb_id").alias("n_imdb_ids"))
    return join_dealt(ids, sizes.join(imdb, "film_id"), ["film_id"]).select("kaggle_id", "film_id", "n_ids", "n_imdb_ids")


def comparable_name(name: Column) -> Column:
    """A name in lower case without outer spaces, inner white space as one space; NULL if nothing is left."""
    plain = F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))
    return F.when(plain != "", plain)


def _by_name(films: DataFrame, key: str) -> DataFrame:
    """``key, year, name``: one row per film and distinct comparable name, for films with a release year."""
    named = films.where("year is not null").select(key, "year", F.explode("names").alias("name"))
    return named.select(key, "year", comparable_name(F.col("name")).alias("name")).where("name is not null").distinct()


def title_links(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """``ordinal, kaggle_id, n_candidates``: catalog partners proposed for infobox films by name and release year.

    Only films whose imdb id is NULL or unknown to the other source take part. A film may have
    several names (alternate titles, the original title); one that agrees is enough.
    """
    kept, m = kept_films(records), F.col("m")
    wiki = kept.select("ordinal", "imdb_id", field_text(m, "title").alias("title"), "alt_titles", field_text(m, "Release date").alias("released"))
    wiki = wiki.withColumn("year", F.year(parse_release_date("released")))
    wiki = wiki.withColumn("names", F.concat(F.array("title"), F.coalesce(F.flatten(F.filter(F.map_values("alt_titles"), lambda v: v.isNotNull())), F.array())))
    films = numbered_films(catalog).select(
        "kaggle_id", "imdb_id", F.year(F.try_to_date("release_date", "yyyy-MM-dd")).alias("year"), F.array("title", "original_title").alias("names")
    )
    lone_wiki = wiki.join(films.select("imdb_id").distinct(), "imdb_id", "left_anti")
    lone_films = films.join(wiki.select("imdb_id").distinct(), "imdb_id", "left_anti")
    pairs = join_dealt(_by_name(lone_films, "kaggle_id"), _by_name(lone_wiki, "ordinal"), ["name", "year"]).select("ordinal", "kaggle_id").distinct()
    counts = pairs.groupBy("ordinal").agg(F.count(F.lit(1)).alias("n_candidates"))
    return pairs.join(counts, "ordinal").select("ordinal", "kaggle_id", "n_candidates")


# ---------------------------------------------------------------- jobs over a table folder


def resolve_film_identities_job(spark: SparkSession, root: str) -> DataFrame:
    return film_identities(film_catalog(spark, root))


def link_films_by_title_job(spark: SparkSession, root: str) -> DataFrame:
    return title_links(wiki_records(spark, root), film_catalog(spark, root))
