"""Fixed-schema readers of the landed tables, batch or streaming."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from uptake import schemas
from uptake.session import prepare, table_path


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet table ``name`` at ``path`` with its declared schema."""
    prepare(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table that a job keeps for itself; empty before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` from a folder holding ``<name>.parquet`` tables."""
    return read_table(spark, table_path(tables_dir, name), name)


def read_targets(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "targets")


def read_responses(spark: SparkSession, path: str, streaming: bool = False,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed responses ``(url, fetched_at, body)``.

    With ``streaming`` the folder is read as a file stream: each new file is
    picked up once and progress is kept in the query's checkpoint.
    """
    prepare(spark)
    if not streaming:
        return spark.read.schema(schemas.RESPONSES).parquet(path)
    reader = spark.readStream.schema(schemas.RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_messages(spark: SparkSession, path: str, streaming: bool = False,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The message log ``(topic, payload, seq)``, batch or as a file stream."""
    prepare(spark)
    if not streaming:
        return spark.read.schema(schemas.MESSAGES).parquet(path)
    reader = spark.readStream.schema(schemas.MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_store(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """The series store, one row per field of each written point.

    A store written by ``write_series`` is partitioned by measurement and
    date; reading it back keeps those columns, so filters on them prune
    whole folders.
    """
    prepare(spark)
    if streaming:
        return spark.readStream.schema(schemas.SERIES).parquet(path)
    return spark.read.schema(schemas.SERIES).parquet(path)


def read_countme(spark: SparkSession, path: str, table: str = "countme_totals",
                 rows_per_partition: int = 1_000_000) -> DataFrame:
    """Weekly repository-hit totals, from a SQLite file or its columnar copy.

    A path ending in ``.db``, ``.sqlite`` or ``.sqlite3`` is opened read-only
    through the ``sqlite`` data source; anything else is read as Parquet.
    Only the nine declared columns are kept, with their declared types.
    """
    prepare(spark)
    if path.endswith((".db", ".sqlite", ".sqlite3")):
        from uptake.sources.sqlite import register
        register(spark)
        return (spark.read.format("sqlite").option("path", path)
                .option("table", table).option("rowsPerPartition", rows_per_partition)
                .schema(schemas.COUNTME).load())
    return spark.read.schema(schemas.COUNTME).parquet(path)
