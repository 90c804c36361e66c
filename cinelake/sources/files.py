"""Readers for the raw delivery formats: a JSON array of records and two CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.sources.tables import CATALOG_SCHEMA, RATINGS_SCHEMA


def read_json_array_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read files each holding one top-level JSON array of objects, in order.

    Returns ``file, ordinal, record``: ``record`` is each object's JSON text and
    ``(file, ordinal)`` is its position (array index within the file). A JSON
    array must be read whole, so each file is one task; scale comes from many
    files. An element that is not an object fails the read.
    """
    raw = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("_text")
    )
    parsed = raw.select(
        "file", F.posexplode(F.from_json("_text", "array<variant>", {"mode": "FAILFAST"})).alias("pos", "v")
    )
    return parsed.select(
        "file",
        F.col("pos").cast("bigint").alias("ordinal"),
        F.when(F.schema_of_variant("v").startswith("OBJECT"), F.to_json("v"))
        .otherwise(F.raise_error(F.lit("record is not a JSON object")).cast("string"))
        .alias("record"),
    )


def read_json_lines_records(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files, one object per line: ``file, block, ordinal, record``; blank lines are skipped.

    Splittable, so large inputs are read in parallel. ``block`` is where a row's split
    starts in its file, and ``ordinal`` grows within the split.
    """
    df = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("ordinal"),
        F.col("value").alias("record"),
    )
    return df.filter(F.trim("record") != "")


def read_infobox_files(spark: SparkSession, path: str) -> DataFrame:
    """``ordinal, record`` of all infobox files in a file or folder, by file name and then by position.

    A file holds one JSON object per line, or one JSON array of objects, which begins with ``[`` on
    its first line. The driver sees the names of the latter files only. A line that is no JSON object fails the
    jobs that parse the records.
    """
    lines = read_json_lines_records(spark, path)
    first = lines.groupBy("file").agg(F.min_by("record", F.struct("block", "ordinal")).alias("record"))
    arrays = first.where(F.ltrim("record").startswith("[")).select("file")
    Path, URI = spark._jvm.org.apache.hadoop.fs.Path, spark._jvm.java.net.URI
    names = [Path(URI(row["file"])).toString() for row in arrays.collect()]
    if names:
        whole = read_json_array_records(spark, names).withColumn("block", F.lit(0).cast("bigint"))
        lines = lines.join(F.broadcast(arrays), "file", "left_anti").unionByName(whole)
    return numbered_records(lines)


def numbered_records(records: DataFrame) -> DataFrame:
    """``ordinal, record`` with one BIGINT order over all files, by file name and then by position.

    Splits are numbered in order; there is a row for each split here, not for each record.
    """
    if "block" not in records.columns:
        records = records.withColumn("block", F.lit(0).cast("bigint"))
    splits = records.select("file", "block").distinct().withColumn("split", F.row_number().over(Window.orderBy("file", "block")) - 1)
    joined = records.join(splits, ["file", "block"])
    return joined.select((F.shiftleft(F.col("split").cast("bigint"), 33) + F.col("ordinal")).alias("ordinal"), "record")


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalog CSV: header, quoted multi-line fields, every column as text.

    Only empty fields are NULL; text such as ``NA`` stays text.
    """
    return (
        spark.read.schema(CATALOG_SCHEMA)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("enforceSchema", False)
        .csv(path)
    )


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the ratings CSV with a declared schema; single-line rows, so files split."""
    return spark.read.schema(RATINGS_SCHEMA).option("header", True).option("enforceSchema", False).csv(path)
