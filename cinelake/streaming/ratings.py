"""Structured Streaming jobs over arriving ratings files.

Each job reads a folder of rating files as a stream with a declared schema and
a checkpoint, so a restart resumes where it stopped and no file is applied
twice. ``trigger(availableNow=True)`` processes what has arrived and stops;
the same code runs continuously with a processing-time trigger.

Sinks that replace or merge tables go through ``foreachBatch`` and are written
so that replaying a batch (after a failure between the write and the commit
of the batch) gives the same table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.parsing import epoch_to_timestamp, epoch_to_utc_date
from cinelake.sources.tables import RATINGS_SCHEMA

# Hash buckets of the current-ratings table; a merge rewrites only touched buckets.
CURRENT_RATINGS_BUCKETS = 64


def ratings_stream(
    spark: SparkSession,
    source_dir: str,
    fmt: str = "parquet",
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Rating files under ``source_dir`` as a stream (declared schema, no inference), however old a file is."""
    r = spark.readStream.schema(RATINGS_SCHEMA).format(fmt).option("maxFileAge", "36500d")
    if fmt == "csv":
        r = r.option("header", True)
    if file_glob:
        r = r.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.load(source_dir)


def _run(writer) -> None:
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def ingest_ratings_once(stream: DataFrame, target_dir: str, checkpoint_dir: str) -> None:
    """Append every arriving rating row once to the Parquet table ``target_dir``.

    The file sink records committed batches in the table's own log and the
    checkpoint records consumed files, so reruns and restarts load no file twice.
    """
    typed = stream.select(
        "userId", "movieId", "rating", epoch_to_timestamp(F.col("timestamp")).alias("timestamp")
    )
    _run(
        typed.writeStream.format("parquet")
        .option("path", target_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )


def _replace_table(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def running_rating_counts(stream: DataFrame, table_dir: str, checkpoint_dir: str) -> None:
    """Keep per (film, rating value) counts in checkpointed state and write them to ``table_dir``.

    Rows with a NULL film, value or user count nowhere (a film and value seen
    only with NULL users keeps a count of 0). Each batch writes the
    full current counts (one row per film and value, a bounded table), so a
    replayed batch rewrites the same content.
    """
    valid = stream.filter(F.col("movieId").isNotNull() & F.col("rating").isNotNull())
    counts = valid.groupBy("movieId", "rating").agg(F.count("userId").alias("n"))
    _run(
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_replace_table(table_dir))
    )


def daily_rating_counts(stream: DataFrame, table_dir: str, checkpoint_dir: str) -> None:
    """Ratings per UTC day of the rating time, late and out-of-order rows included.

    No watermark is set: a row for any past day still counts. State holds one
    entry per calendar day, so it stays small however long the stream runs.
    """
    valid = stream.filter(F.col("rating").isNotNull())
    daily = valid.groupBy(epoch_to_utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating")
    )
    _run(
        daily.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_replace_table(table_dir))
    )


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("userId", "movieId"), F.lit(buckets))


def _latest(df: DataFrame, buckets: int = CURRENT_RATINGS_BUCKETS) -> DataFrame:
    """Latest rating per (user, film), with its bucket; rows are reduced before they are exchanged."""
    g = df.groupBy("userId", "movieId").agg(F.max(F.struct("timestamp", "rating")).alias("best"))
    return g.select("userId", "movieId", "best.rating", "best.timestamp", _bucket(buckets).alias("bucket"))


def merge_latest_batch(
    spark: SparkSession,
    batch: DataFrame,
    table_dir: str,
    staging_root: str,
    batch_id: int,
    buckets: int = CURRENT_RATINGS_BUCKETS,
) -> None:
    """Merge one batch into the current-ratings table, rewriting only the hash buckets it touches.

    A stored row is replaced only by a later rating (larger timestamp, or equal
    with a larger value), so applying a batch twice changes nothing. The merged
    buckets are staged in a folder named after the batch, then swapped in with
    a dynamic partition overwrite. ``buckets`` must stay fixed for a table: more
    buckets mean smaller rewrites for small batches.
    """
    incoming = _latest(batch.filter(F.col("movieId").isNotNull() & F.col("rating").isNotNull()), buckets)
    touched = incoming.select("bucket").distinct()
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    exists = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    if exists:
        current = spark.read.parquet(table_dir).join(touched, on="bucket", how="left_semi")
        merged = _latest(current.drop("bucket").unionByName(incoming.drop("bucket")), buckets)
    else:
        merged = incoming
    staging = os.path.join(staging_root, f"batch={batch_id}")
    # Tasks follow the data: a large bucket is written by several, small ones share one.
    merged.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(staging)
    (
        spark.read.parquet(staging)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(table_dir)
    )


def merge_ratings_latest(
    spark: SparkSession,
    stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    staging_root: str,
    buckets: int = CURRENT_RATINGS_BUCKETS,
) -> None:
    """Keep ``table_dir`` holding one current rating per (user, film) as rating files arrive."""
    _run(
        stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
            lambda batch, batch_id: merge_latest_batch(spark, batch, table_dir, staging_root, batch_id, buckets)
        )
    )


def read_current_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current-ratings table as ``userId, movieId, rating, rated_at``."""
    return spark.read.parquet(table_dir).select(
        "userId", "movieId", "rating", epoch_to_timestamp(F.col("timestamp")).alias("rated_at")
    )
