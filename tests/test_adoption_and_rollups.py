"""Adoption report against SQL and single levels; roll-ups against buckets computed from scratch."""

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import assert_same, rows_of
from uptake.operators import series as S
from uptake.operators.adoption import ADOPTION_REPORT_SQL
from uptake.plans import rollups, store
from uptake.schemas import SERIES_KEY
from uptake.sources.tables import load


def rows(df):
    return rows_of([r.asDict() for r in df.collect()], df.columns)


def test_adoption_report(spark, duck, tables_dir):
    report = store.adoption_report_job(spark, tables_dir)
    assert_same(report, duck, ADOPTION_REPORT_SQL)
    levels = S.latest_levels(load(spark, tables_dir, "series"))
    stars = levels.where("platform = 'github' AND field = 'stars' AND org IS NOT NULL AND repo IS NOT NULL")
    newest = stars.groupBy("org", "repo").agg(F.max(F.struct("time", "value"))["value"].alias("value"))
    assert rows(report.select("org", "repo_stars").where("repo_stars IS NOT NULL")) == rows(
        newest.groupBy("org").agg(F.sum("value").alias("repo_stars")))


def test_rollups_equal_buckets_from_scratch(spark, tables_dir, tmp_path):
    series = load(spark, tables_dir, "series")
    got = rollups.chart_rollup_job(spark, tables_dir, path=str(tmp_path)).collect()
    for fn in rollups.VALUES:
        assert rows_of([{**r.asDict(), "value": r[fn]} for r in got], [*SERIES_KEY, "time", "value"]) \
            == rows(S.downsample(series, "1 hour", fn))
    late = series.where("seq >= 1795564800000000").select(*SERIES_KEY, F.date_trunc("hour", "time").alias("time")).distinct()
    assert rows_of([r.asDict() for r in got if r.refreshed], [*SERIES_KEY, "time"]) == rows(late)
    again = rollups.refresh_rollups(spark, series, str(tmp_path), dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc))
    assert rows(again.drop("refreshed")) == rows_of([r.asDict() for r in got], rollups.COLUMNS)
    assert again.where("refreshed").count() == 0
