"""Intermediate tables of a job, written to shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uptake.session import run_dir


class Steps:
    """Writes tables and reads them back, so that lost executors take no finished work with them.

    Unlike a checkpoint, small tables come back as few partitions and with their
    true size, by which Spark chooses joins."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder, self.count = spark, run_dir(spark, job), 0
        self.paths: dict[DataFrame, str] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{self.count}"
        df.write.parquet(path)
        kept = self.spark.read.schema(df.schema).parquet(path)
        self.paths[kept] = path
        return kept

    def drop(self, kept: DataFrame) -> None:
        """Delete a table that `keep` returned, once no later step reads it."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths.pop(kept))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
