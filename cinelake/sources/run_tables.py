"""Intermediate tables of one run, kept in the shared folder.

Later stages start from such a table instead of computing its rows again, and a lost
executor costs only the tasks it was running.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cinelake.session import new_run_dir


@dataclass(frozen=True)
class RunTable:
    """A table that this run wrote to a folder of its own."""

    rows: DataFrame
    folder: str

    def remove(self) -> None:
        """Remove the folder. ``rows``, and all that still reads them, can't be used afterwards."""
        spark = self.rows.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def run_table(df: DataFrame, name: str) -> RunTable:
    """Write ``df`` to a new folder and read it back."""
    spark: SparkSession = df.sparkSession
    folder = new_run_dir(spark, name)
    df.write.parquet(folder)
    return RunTable(spark.read.schema(df.schema).parquet(folder), folder)
