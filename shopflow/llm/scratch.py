"""Intermediate tables of a job, written to the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopflow.session import job_dir
from shopflow.streaming.sinks import remove_own


class Scratch:
    """A fresh folder for one run of a job.

    Writing a table cuts the lineage: a lost executor costs the tasks it ran, not the
    stages before the table.  The folder lies under ``spark.checkpoint.dir`` and, like
    checkpoints, may be emptied once the results that read from it have been written.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = job_dir(spark, name)

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return the table as read back."""
        path = f"{self.path}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self, name: str) -> None:
        """Remove a table that this run wrote, once nothing reads it any more."""
        remove_own(self.spark, f"{self.path}/{name}")

    def numbered(self, df: DataFrame, row: str, name: str = "numbered") -> DataFrame:
        """Write ``df`` with a number for each row in the column ``row``.

        Numbers made while reading follow the way files are split, which may change between two
        reads; written ones name the same row at every read.
        """
        return self.table(df.withColumn(row, F.monotonically_increasing_id()), name)
