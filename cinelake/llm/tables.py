"""Reading the corpus tables, and keeping intermediate results in the shared folder."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cinelake.session import new_run_dir


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    Later stages then start from that table instead of computing ``df`` again, and a
    lost executor costs only the tasks it was running.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def briefly_saved(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """As :func:`saved`, for a large table that is only needed inside the block; its folder is removed afterwards.

    Results that outlast the block must be written tables of their own.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
