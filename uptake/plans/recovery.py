"""Rebuild a lost series store from a backup and the message log since then.

The store is rebuilt in a folder of its own, and only when that is complete do
readers switch to it. So a run that is stopped leaves everything as it was.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake import schemas
from uptake.operators import messages as M
from uptake.operators import series as S
from uptake.session import run_dir
from uptake.sources.sinks import export_snapshot, write_quarantine, write_series
from uptake.sources.tables import load, read_store

DEFAULT_BACKUP_AT = dt.datetime(2026, 11, 20, tzinfo=dt.timezone.utc)
SWITCHES = "path string, switched_at bigint"


def switch_store(spark: SparkSession, path: str, switches: str) -> None:
    """Let readers of ``switches`` use the store at ``path`` from now on, by one appended row."""
    (spark.createDataFrame([(path, time.time_ns())], SWITCHES).coalesce(1)
     .write.mode("append").parquet(switches))


def current_store(spark: SparkSession, switches: str) -> str:
    """Path of the store that was switched to last."""
    return spark.read.schema(SWITCHES).parquet(switches).agg(F.max_by("path", "switched_at")).first()[0]


def recover_store(spark: SparkSession, backup: str, messages: DataFrame, store: str, switches: str,
                  quarantine: str, host: str = M.DEFAULT_HOST) -> DataFrame:
    """Rebuild the store at ``store``, a new folder, and switch to it.

    ``backup`` is a settled snapshot and ``messages`` what arrived since it was
    made. A replayed point replaces the one in the backup if it is a later write.
    Undecodable messages go to ``quarantine``. The backup is only read."""
    points = M.for_staging(M.points_with_errors(messages, host)).checkpoint()
    write_quarantine(M.rejects_of(points), quarantine)
    restored = read_store(spark, backup).unionByName(M.to_series_rows(points))
    write_series(restored, store, mode="error", settle=True)
    switch_store(spark, store, switches)
    return read_store(spark, store).select(*schemas.SERIES_COLUMNS)


def store_recovery_job(spark: SparkSession, tables_dir: str, backup_at: dt.datetime = DEFAULT_BACKUP_AT,
                       host: str = M.DEFAULT_HOST, root: str | None = None) -> DataFrame:
    """Back up the store as it was at ``backup_at``, lose it, and rebuild it from that and the log.

    Below ``root``: dated snapshots in ``backups``, rebuilt stores in ``stores``."""
    root = root or run_dir(spark, "recovery")
    since = F.unix_micros(F.lit(backup_at).cast("timestamp"))
    backup = export_snapshot(load(spark, tables_dir, "series").where(F.col("seq") < since),
                             f"{root}/backups", backup_at)
    return recover_store(spark, backup, load(spark, tables_dir, "messages").where(F.col("seq") >= since),
                         f"{root}/stores/{time.time_ns()}", f"{root}/switches", f"{root}/quarantine", host)


# Reference SQL (DuckDB) with the default backup time and host.
STORE_RECOVERY_SQL = (
    "WITH ing AS (" + M.INGEST_ROWS_SQL + "),\n"
    "u AS (SELECT measurement, host, platform, org, image, repo, field, value, time, seq FROM series\n"
    "      WHERE seq < 1795132800000000\n"
    "      UNION ALL SELECT measurement, host, platform, org, image, repo, field, value, time, seq FROM ing\n"
    "      WHERE seq >= 1795132800000000)\n"
    + S._settle_sql("SELECT * FROM u"))
