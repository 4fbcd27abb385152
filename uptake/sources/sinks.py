"""Writers: message log, series store, quarantine, snapshots and text lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake import schemas
from uptake.operators.series import resolve_by_time


def publish(messages: DataFrame, path: str) -> None:
    """Append ``(topic, payload, seq)`` messages to the message log at ``path``."""
    messages.select("topic", "payload", "seq").write.mode("append").parquet(path)


def write_series(rows: DataFrame, path: str, mode: str = "append", settle: bool = False) -> None:
    """Write series rows partitioned by measurement and date.

    Rows are range-partitioned on (measurement, date, time) first, so each
    task writes a contiguous slice: a folder gets few files even when late
    data spreads a batch over a year of dates (unclustered, every task would
    write a file into every date it touches), and a busy day of a hot
    measurement is split across tasks by time instead of landing in one.
    With ``settle``, each point is reduced to its last write on the way.
    """
    dealt = (resolve_by_time(rows) if settle else
             rows.select(*schemas.SERIES_COLUMNS).repartitionByRange("measurement", "date", "time"))
    (dealt.write.mode(mode).partitionBy("measurement", "date").parquet(path))


def write_tagged_rows(rows: DataFrame, path: str) -> None:
    """Append rows with a tag map to a store laid out as ``write_series`` does."""
    (rows.withColumn("date", F.to_date("time"))
     .repartitionByRange("measurement", "date", "time")
     .write.mode("append").partitionBy("measurement", "date").parquet(path))


def overwrite_partitions(rows: DataFrame, path: str) -> None:
    """Replace only the (measurement, date) folders that ``rows`` touch."""
    (rows.select(*schemas.SERIES_COLUMNS)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("measurement", "date").parquet(path))


def write_quarantine(rejects: DataFrame, path: str) -> None:
    """Append rejected rows, each with its ``error`` reason."""
    rejects.write.mode("append").parquet(path)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column ``line`` DataFrame as text files."""
    lines.select("line").write.mode("append").text(path)


def snapshot_name(as_of) -> str:
    """Folder name of a dated snapshot: the UTC date as ``YYYYMMDD``."""
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(dt.timezone.utc)
    return as_of.strftime("%Y%m%d")


def export_snapshot(series: DataFrame, root: str, as_of) -> str:
    """Write a full, settled copy of the store under ``root/YYYYMMDD``."""
    path = f"{root.rstrip('/')}/{snapshot_name(as_of)}"
    write_series(series, path, mode="overwrite", settle=True)
    return path
