"""Streaming jobs over the table folder layout (``<root>/<table>.parquet``).

Each call uses a fresh run folder under the shared work folder for its
checkpoint and output table, runs until the available input is processed and
returns the output table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cinelake.session import new_run_dir
from cinelake.sources.sinks import archive_paths
from cinelake.sources.tables import RATINGS_SCHEMA, stream_source
from cinelake.streaming.ratings import (
    daily_rating_counts,
    ingest_ratings_once,
    merge_ratings_latest,
    ratings_stream,
    read_current_ratings,
    running_rating_counts,
)


def ratings_table_stream(spark: SparkSession, root: str) -> DataFrame:
    """The ratings table under ``root`` read as a stream of files."""
    folder, names = stream_source(spark, root, "user_ratings")
    return ratings_stream(spark, folder, file_glob=names)


def streaming_rating_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the ratings files into running per (film, rating value) counts; return the counts table."""
    run = new_run_dir(spark, "rating_counts")
    table = os.path.join(run, "rating_counts")
    running_rating_counts(ratings_table_stream(spark, root), table, os.path.join(run, "checkpoint"))
    return spark.read.parquet(table)


def daily_rating_counts_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the ratings files into per-day counts that late rows still update; return the table."""
    run = new_run_dir(spark, "daily_rating_counts")
    table = os.path.join(run, "daily_rating_counts")
    daily_rating_counts(ratings_table_stream(spark, root), table, os.path.join(run, "checkpoint"))
    return spark.read.parquet(table)


def merge_ratings_latest_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the ratings files into a current-ratings table upserted by (user, film); return it."""
    run = new_run_dir(spark, "current_ratings")
    table = os.path.join(run, "current_ratings")
    merge_ratings_latest(
        spark, ratings_table_stream(spark, root), table, os.path.join(run, "checkpoint"), os.path.join(run, "staging")
    )
    return read_current_ratings(spark, table)


def ingest_ratings_folder(spark: SparkSession, incoming: str, run: str | None = None) -> DataFrame:
    """Load every Parquet ratings file arriving in ``incoming`` once into a ratings table.

    Once all are loaded, the files are moved to ``<run>/archive``. One that arrives meanwhile
    is archived by the next run, whether this one has loaded it or not. Returns the ratings table.
    """
    run = run or new_run_dir(spark, "ingest_ratings")
    table = os.path.join(run, "ratings")
    jvm = spark.sparkContext._jvm
    there = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(f)).toString() for f in spark.read.schema(RATINGS_SCHEMA).parquet(incoming).inputFiles()]
    ingest_ratings_once(ratings_stream(spark, incoming), table, os.path.join(run, "checkpoint"))
    archive_paths(spark, there, os.path.join(run, "archive"))
    return spark.read.parquet(table)
