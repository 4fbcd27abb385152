"""Weekly repository-hit reports over the ``countme`` and ``targets`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uptake.operators import weekly as W
from uptake.sources.tables import load


def weekly_hits(spark: SparkSession, tables_dir: str, as_of=W.DEFAULT_AS_OF) -> DataFrame:
    """Latest-week hits per release and in total for each distribution target."""
    return W.weekly_hits(load(spark, tables_dir, "countme"),
                         load(spark, tables_dir, "targets"), as_of)


def weekly_hits_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per release and in total for each target, for every week on file."""
    return W.weekly_hits_history(load(spark, tables_dir, "countme"),
                                 load(spark, tables_dir, "targets"))


def release_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each release in a target's latest-week hits."""
    return W.release_share(load(spark, tables_dir, "countme"),
                           load(spark, tables_dir, "targets"))


def os_match_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OS spellings each target's pattern matched in the latest week."""
    return W.os_match_audit(load(spark, tables_dir, "countme"),
                            load(spark, tables_dir, "targets"))


def release_totals_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per release and week across all OS names."""
    return W.release_totals_by_week(load(spark, tables_dir, "countme"))


def weekly_hits_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week-over-week change of each target's hits per release and in total."""
    return W.weekly_hits_trend(load(spark, tables_dir, "countme"),
                               load(spark, tables_dir, "targets"))


def market_share_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distribution target's share of all repository hits, per release and week."""
    return W.market_share_by_week(load(spark, tables_dir, "countme"),
                                  load(spark, tables_dir, "targets"))
