"""Adoption of distributions side by side: current levels and their change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.operators.series import DEFAULT_AS_OF
from uptake.schemas import SERIES_KEY

# Metric: measurement, platform, field, and the tag that tells an organisation's items apart.
METRICS = {
    "image_pulls": ("usage", "dockerhub", "pulls", "image"),
    "box_pulls": ("usage", "vagrantup", "pulls", "image"),
    "weekly_hits": ("usage", "epel", "hits", "image"),
    "repo_stars": ("social", "github", "stars", "repo"),
    "page_rank": ("social", "distrowatch", "rank", "org"),
}


def adoption_report(series: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                    period: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Per organisation, the summed levels of its items at ``as_of`` and their change over ``period``.

    Both levels of a series come from one pass over the store. Hosts that report
    the same item count once, by the latest level. Weekly hits are taken from
    the ``all`` totals only. A change covers the items that have both levels."""
    metric, item = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, (measurement, platform, field, tag) in METRICS.items():
        this = (F.col("measurement") == measurement) & (F.col("platform") == platform) & (F.col("field") == field)
        if name == "weekly_hits":
            this &= F.col("image") == "all"
        metric, item = F.when(this, name).otherwise(metric), F.when(this, F.col(tag)).otherwise(item)

    def last_before(time: dt.datetime):
        return F.max(F.when(F.col("time") < F.lit(time).cast("timestamp"), F.struct("time", "seq", "value")))

    levels = (series.where(F.col("org").isNotNull() & metric.isNotNull() & item.isNotNull())
              .groupBy(SERIES_KEY).agg(last_before(as_of).alias("now"), last_before(as_of - period).alias("before"))
              .groupBy("org", metric.alias("metric"), item.alias("item"))
              .agg(*(F.max(F.when(F.col(c).isNotNull(), F.struct(f"{c}.time", f"{c}.value")))["value"].alias(c)
                     for c in ("now", "before")))
              .where("now IS NOT NULL"))
    sums = [(F.sum(F.when(F.col("metric") == name, value))).alias(name + end) for name in METRICS
            for end, value in (("", F.col("now")), ("_change", F.col("now") - F.col("before")))]
    return levels.groupBy("org").agg(*sums)


def _adoption_sql() -> str:
    """Reference SQL (DuckDB) with the default time and period."""
    levels = """SELECT org, metric, item, arg_max(value, (time, value)) AS value FROM (
  SELECT measurement, host, platform, org, image, repo, field, metric, item, max(time) AS time,
         arg_max(value, (time, seq, value)) AS value FROM wanted
  WHERE time < TIMESTAMPTZ '{}' GROUP BY ALL) GROUP BY ALL"""
    cases = " ".join(f"WHEN measurement = '{m}' AND platform = '{p}' AND field = '{f}'"
                     f"{' AND image = ' + chr(39) + 'all' + chr(39) if name == 'weekly_hits' else ''} THEN '{name}'"
                     for name, (m, p, f, _) in METRICS.items())
    items = " ".join(f"WHEN '{name}' THEN {tag}" for name, (*_, tag) in METRICS.items())
    sums = ", ".join(f"sum(n.value) FILTER (metric = '{name}') AS {name}, "
                     f"sum(n.value - b.value) FILTER (metric = '{name}') AS {name}_change" for name in METRICS)
    return f"""WITH labelled AS (SELECT *, CASE {cases} END AS metric FROM series),
wanted AS (SELECT *, CASE metric {items} END AS item FROM labelled WHERE org IS NOT NULL AND item IS NOT NULL),
n AS ({levels.format('2026-12-01 00:00:00+00')}), b AS ({levels.format('2026-11-24 00:00:00+00')})
SELECT org, {sums} FROM n LEFT JOIN b USING (org, metric, item) GROUP BY org"""


ADOPTION_REPORT_SQL = _adoption_sql()
