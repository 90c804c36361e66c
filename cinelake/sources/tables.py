"""Reading the input tables with declared schemas.

Every reader projects only the columns it declares, so Parquet scans read just
those columns, and filters written later are pushed into the scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WIKI_RECORDS_SCHEMA = "ordinal BIGINT, record STRING"

CATALOG_COLUMNS = [
    "id", "adult", "belongs_to_collection", "budget", "genres", "homepage", "imdb_id",
    "original_language", "original_title", "overview", "popularity", "poster_path",
    "production_companies", "production_countries", "release_date", "revenue", "runtime",
    "spoken_languages", "status", "tagline", "title", "video", "vote_average", "vote_count",
]
CATALOG_SCHEMA = ", ".join(f"{c} STRING" for c in CATALOG_COLUMNS)

RATINGS_SCHEMA = "userId BIGINT, movieId BIGINT, rating DOUBLE, timestamp BIGINT"

DELIVERY_FILES_SCHEMA = (
    "file_id BIGINT, delivery_id BIGINT, kind STRING, path STRING, arrived_at TIMESTAMP, n_bytes BIGINT"
)

DELIVERED_WIKI_SCHEMA = f"delivery_id BIGINT, {WIKI_RECORDS_SCHEMA}"
DELIVERED_CATALOG_SCHEMA = f"delivery_id BIGINT, {CATALOG_SCHEMA}"
DELIVERED_RATINGS_SCHEMA = f"delivery_id BIGINT, {RATINGS_SCHEMA}"

SCHEMAS = {
    "delivered_wiki": DELIVERED_WIKI_SCHEMA,
    "delivered_catalog": DELIVERED_CATALOG_SCHEMA,
    "delivered_ratings": DELIVERED_RATINGS_SCHEMA,
    "member_ratings": RATINGS_SCHEMA,
    "wiki_records": WIKI_RECORDS_SCHEMA,
    "film_catalog": CATALOG_SCHEMA,
    "user_ratings": RATINGS_SCHEMA,
    "delivery_files": DELIVERY_FILES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def schema_fields(ddl: str) -> list[tuple[str, str]]:
    """``"a BIGINT, b STRING"`` as ``[("a", "BIGINT"), ("b", "STRING")]``."""
    return [tuple(part.strip().split(" ", 1)) for part in ddl.split(",")]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a Parquet table with its declared schema (no footer inference) and project its columns."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    return df.select(*[F.col(c).cast(t.lower()).alias(c) for c, t in schema_fields(SCHEMAS[name])])


def stream_source(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """Where a stream finds the files of table ``name``: a folder, and a pattern of file names if it holds others too.

    A table is one Parquet file or a folder of them; a stream can only be pointed at folders.
    """
    location = table_path(root, name)
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    if path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(path).isDirectory():
        return location, None
    return root, os.path.basename(location)


def wiki_records(spark: SparkSession, root: str) -> DataFrame:
    """Scraped infobox records: ``ordinal`` (file order) and ``record`` (one JSON object)."""
    return read_table(spark, root, "wiki_records")


def film_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The catalog export, every field as text."""
    return read_table(spark, root, "film_catalog")


def user_ratings(spark: SparkSession, root: str) -> DataFrame:
    """User ratings: ``userId, movieId, rating, timestamp`` (epoch seconds)."""
    return read_table(spark, root, "user_ratings")


def delivery_files(spark: SparkSession, root: str) -> DataFrame:
    """Manifest of arriving input files."""
    return read_table(spark, root, "delivery_files")


def delivered_wiki(spark: SparkSession, root: str) -> DataFrame:
    """Infobox records of every delivery, with its ``delivery_id``."""
    return read_table(spark, root, "delivered_wiki")


def delivered_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows of every delivery, with its ``delivery_id``; every field as text."""
    return read_table(spark, root, "delivered_catalog")


def delivered_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Ratings of every delivery, with its ``delivery_id``."""
    return read_table(spark, root, "delivered_ratings")


def member_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Ratings of a second site, whose members are no users of the first."""
    return read_table(spark, root, "member_ratings")
