"""Chart roll-ups kept beside the store and brought up to date where points have changed."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.operators.series import interval_micros, resolve_points
from uptake.schemas import SERIES_KEY
from uptake.session import run_dir
from uptake.sources.tables import load

DEFAULT_SINCE = dt.datetime(2026, 11, 25, tzinfo=dt.timezone.utc)
VALUES = ["mean", "min", "max", "last"]
COLUMNS = [*SERIES_KEY, "time", *VALUES]


def _bucket(every) -> Column:
    step = interval_micros(every)
    return F.timestamp_micros(F.floor(F.unix_micros("time") / step) * step)


def rollups(series: DataFrame, every="1 hour") -> DataFrame:
    """Mean, least, greatest and last settled value of each series and bucket."""
    return (resolve_points(series).withColumn("bucket", _bucket(every)).groupBy(*SERIES_KEY, "bucket")
            .agg(F.avg("value").alias("mean"), F.min("value").alias("min"), F.max("value").alias("max"),
                 F.max_by("value", "time").alias("last"))
            .withColumnRenamed("bucket", "time").select(COLUMNS))


def write_rollups(rows: DataFrame, path: str) -> None:
    """Replace the stored days that ``rows`` touch."""
    (rows.select(COLUMNS).withColumn("date", F.to_date("time")).repartitionByRange("date", "time")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path))


def refresh_rollups(spark: SparkSession, series: DataFrame, path: str, since: dt.datetime, every="1 hour") -> DataFrame:
    """Bring the roll-ups at ``path`` up to date with the rows written at or after ``since``.

    Only buckets that hold such a row are computed again, from all their rows, and
    only their days are written. Returns all roll-ups; ``refreshed`` tells the
    buckets computed again. If a call is stopped while writing, repeat it."""
    late = series.where(F.col("seq") >= F.unix_micros(F.lit(since).cast("timestamp")))
    touched = late.select(*SERIES_KEY, _bucket(every).alias("time")).distinct().checkpoint()
    days = touched.select(F.to_date("time").alias("date")).distinct()  # bounded by the calendar
    keys = touched.select(*(F.col(c).alias(f"touched_{c}") for c in [*SERIES_KEY, "time"]), F.lit(True).alias("refreshed"))

    def in_bucket(time: Column) -> Column:
        return reduce(and_, (F.col(c).eqNullSafe(F.col(f"touched_{c}")) for c in SERIES_KEY), time == F.col("touched_time"))

    renewed = rollups(series.join(keys, in_bucket(_bucket(every)), "left_semi"), every)
    stored = spark.read.parquet(path).join(F.broadcast(days), "date", "left_semi").select(COLUMNS)
    kept = stored.join(keys, in_bucket(F.col("time")), "left_anti")
    write_rollups(kept.unionByName(renewed).checkpoint(), path)
    return (spark.read.parquet(path).join(keys, in_bucket(F.col("time")), "left")
            .select(*COLUMNS, F.coalesce("refreshed", F.lit(False)).alias("refreshed")))


def chart_rollup_job(spark: SparkSession, tables_dir: str, since: dt.datetime = DEFAULT_SINCE, every="1 hour",
                     path: str | None = None) -> DataFrame:
    """Store the roll-ups of what was written before ``since``, then bring them up to date with the rest."""
    series, path = load(spark, tables_dir, "series"), path or run_dir(spark, "rollups")
    write_rollups(rollups(series.where(F.col("seq") < F.unix_micros(F.lit(since).cast("timestamp"))), every), path)
    return refresh_rollups(spark, series, path, since, every)
