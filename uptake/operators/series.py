"""The time-series store: settling, range reads, buckets and reports.

The store is written at least once, so one point (series, field, time) may
have several rows.  ``resolve_points`` settles them: the row with the
greatest ``seq`` wins, ties going to the greater value.  Its aggregations
run partially on the map side, so repeats collapse before the shuffle, and
the shuffle key includes ``time``, so a hot series spreads over all
reducers.

Reports that need order within a series (drops, growth) never put a whole
series into one task: they work per (series, day), where settled points are
bounded by the time resolution, and stitch days together over per-day
summaries, of which a series has at most one per calendar day.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake.schemas import POINT_KEY, SERIES_COLUMNS, SERIES_KEY, TAG_COLUMNS

DEFAULT_AS_OF = _dt.datetime(2026, 12, 1, tzinfo=_dt.timezone.utc)
MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000,
          "day": 86_400_000_000, "week": 604_800_000_000}


def interval_micros(every) -> int:
    """Microseconds of ``'1 minute'``, ``'10 seconds'``, ``'2 hours'`` or a timedelta."""
    if isinstance(every, _dt.timedelta):
        return int(every / _dt.timedelta(microseconds=1))
    m = re.fullmatch(r"\s*(\d+)\s*(second|minute|hour|day|week)s?\s*", str(every))
    if not m:
        raise ValueError(f"not an interval: {every!r}")
    return int(m.group(1)) * MICROS[m.group(2)]


def _ts(value) -> F.Column:
    return F.lit(value).cast("timestamp")


def resolve_points(series: DataFrame) -> DataFrame:
    """One row per (series, field, time): the last write wins.

    Two hash aggregations with fixed-width buffers: the greatest value per
    point and seq (exact repeats collapse on the map side), then per point
    the value of the greatest seq, which is unique by then.  A single
    ``max(struct(seq, value))`` would give the same rows but forces a
    sort-based aggregation.
    """
    per_seq = series.groupBy(*POINT_KEY, "seq").agg(F.max("value").alias("value"))
    return (per_seq.groupBy(*POINT_KEY)
            .agg(F.max_by("value", "seq").alias("value"), F.max("seq").alias("seq"))
            .withColumn("date", F.to_date("time"))
            .select(*SERIES_COLUMNS))


def resolve_by_time(series: DataFrame) -> DataFrame:
    """``resolve_points``, with each task holding a range of (measurement, time).

    For results that are written in that order. All rows of a point have the
    same measurement and time, so one shuffle serves both settling and writing.
    """
    return resolve_points(series.drop("date").repartitionByRange("measurement", "time"))


def read_series(series: DataFrame, measurement: str = "usage", start=None, stop=None,
                tags: dict | None = None, fields=None) -> DataFrame:
    """Settled points of one measurement in ``[start, stop)``, with tag
    equalities and a field list.

    Every filter is on a column of the point key, so it is applied before
    settling; on a store partitioned by measurement and date the time range
    also prunes date folders.
    """
    cond = F.col("measurement") == measurement
    if start is not None:
        cond &= (F.col("time") >= _ts(start)) & (F.col("date") >= F.to_date(_ts(start)))
    if stop is not None:
        cond &= (F.col("time") < _ts(stop)) & (F.col("date") <= F.to_date(_ts(stop)))
    for tag, value in (tags or {}).items():
        if tag not in TAG_COLUMNS:
            raise ValueError(f"not a tag: {tag}")
        cond &= F.col(tag) == value
    if fields:
        cond &= F.col("field").isin(*list(fields))
    return resolve_points(series.where(cond))


def _last(value="value") -> F.Column:
    """Value at the greatest time of a group of settled points."""
    return F.max(F.struct("time", value))[value]


def downsample(series: DataFrame, every="1 minute", fn: str = "last",
               settled: bool = False) -> DataFrame:
    """Per series and epoch-aligned bucket [b, b + every) holding points.

    ``last`` is read from raw rows directly (see ``_latest``); ``mean``,
    ``min`` and ``max`` settle the rows first unless ``settled`` says they
    already are.
    """
    step = interval_micros(every)
    bucket = F.timestamp_micros(F.floor(F.unix_micros("time") / step) * step)
    if fn not in ("last", "mean", "min", "max"):
        raise ValueError("fn must be one of last, mean, min, max")
    if fn == "last":
        return (series.withColumn("bucket", bucket)
                .groupBy(*SERIES_KEY, "bucket")
                .agg(_latest().alias("m"))
                .select(*SERIES_KEY, F.col("bucket").alias("time"),
                        F.col("m.value").alias("value")))
    points = series if settled else resolve_points(series)
    reducer = {"mean": F.avg("value"), "min": F.min("value"), "max": F.max("value")}[fn]
    return (points.withColumn("bucket", bucket)
            .groupBy(*SERIES_KEY, "bucket")
            .agg(reducer.alias("value"))
            .select(*SERIES_KEY, F.col("bucket").alias("time"), "value"))


def hourly_summary(settled: DataFrame) -> DataFrame:
    """Count, mean, min, max and last value per series and UTC hour."""
    return (settled.withColumn("hour", F.date_trunc("hour", "time"))
            .groupBy(*SERIES_KEY, "hour")
            .agg(F.count(F.lit(1)).alias("points"), F.avg("value").alias("mean"),
                 F.min("value").alias("min"), F.max("value").alias("max"),
                 _last().alias("last")))


def _latest() -> F.Column:
    """Per group of raw rows: ``max(struct(time, seq, value))``.

    The greatest time, then at that time the greatest seq, then the greatest
    value: exactly the settled value at the group's latest time, in one
    partially aggregated pass with no settling shuffle first.
    """
    return F.max(F.struct("time", "seq", "value"))


def latest_levels(series: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Settled value of every series at its latest time before ``as_of``."""
    rows = series if as_of is None else series.where(F.col("time") < _ts(as_of))
    return (rows.groupBy(*SERIES_KEY)
            .agg(_latest().alias("m"))
            .select(*SERIES_KEY, F.col("m.time").alias("time"),
                    F.col("m.value").alias("value")))


def daily_growth(series: DataFrame) -> DataFrame:
    """Last level per series and day, and its change from the previous day held.

    The day's last level comes straight from the raw rows (see ``_latest``);
    the window then runs over per-day rows, of which a series has at most one
    per calendar day.
    """
    daily = (series.groupBy(*SERIES_KEY, "date")
             .agg(_latest().alias("m"))
             .select(*SERIES_KEY, "date", F.col("m.value").alias("last")))
    w = Window.partitionBy(*SERIES_KEY).orderBy("date")
    return (daily.withColumn("prev_date", F.lag("date").over(w))
            .withColumn("growth", F.col("last") - F.lag("last").over(w))
            .select(*SERIES_KEY, "date", "last", "prev_date", "growth"))


def level_drops(settled: DataFrame) -> DataFrame:
    """Per series: settled points, drops, greatest drop and time of the last drop.

    Within a day, a window over (series, day) compares each point with the one
    before and each day is reduced to one row. The first point of a day is then
    compared with the last one of the previous day held.
    """
    def fallen(value):
        return F.when(F.col("drop") > 0, value)

    day = Window.partitionBy(*SERIES_KEY, "date").orderBy("time")
    days = (settled.withColumn("drop", F.lag("value").over(day) - F.col("value"))
            .groupBy(*SERIES_KEY, "date")
            .agg(F.count(F.lit(1)).alias("points"), F.count(fallen(F.lit(1))).alias("drops"),
                 F.max(fallen(F.col("drop"))).alias("max_drop"),
                 F.max(fallen(F.col("time"))).alias("last_drop_time"),
                 F.min(F.struct("time", "value")).alias("first"),
                 F.max(F.struct("time", "value")).alias("last")))
    across = Window.partitionBy(*SERIES_KEY).orderBy("date")
    return (days.withColumn("drop", F.lag("last.value").over(across) - F.col("first.value"))
            .groupBy(*SERIES_KEY)
            .agg(F.sum("points").alias("points"),
                 (F.sum("drops") + F.count(fallen(F.lit(1)))).alias("drops"),
                 F.max(F.greatest("max_drop", fallen(F.col("drop")))).alias("max_drop"),
                 F.max(F.greatest("last_drop_time", fallen(F.col("first.time")))).alias("last_drop_time"))
            .where(F.col("drops") > 0))


def stale_series(series: DataFrame, as_of=DEFAULT_AS_OF, quiet="24 hours") -> DataFrame:
    """Series whose latest point before ``as_of`` is older than ``quiet``.

    Settling never adds or removes a (series, time), so the latest time is
    taken from the raw rows directly.
    """
    cut = F.unix_micros(_ts(as_of))
    last = (series.where(F.col("time") < _ts(as_of))
            .groupBy(*SERIES_KEY).agg(F.max("time").alias("last_time")))
    return (last.where(F.unix_micros("last_time") < cut - F.lit(interval_micros(quiet)))
            .withColumn("silent_hours",
                        F.floor((cut - F.unix_micros("last_time")) / MICROS["hour"])
                        .cast("bigint")))


def series_cardinality(series: DataFrame) -> DataFrame:
    """Rows, distinct series and distinct points per measurement and day.

    Counted in stages (point, then series, then day) instead of with two
    distinct aggregates, which Spark would plan by duplicating every row.
    """
    ident = [c for c in SERIES_KEY if c != "measurement"]
    pts = series.groupBy("measurement", "date", *ident, "time").agg(
        F.count(F.lit(1)).alias("rows"))
    per_series = pts.groupBy("measurement", "date", *ident).agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("points"))
    return (per_series.groupBy("measurement", "date")
            .agg(F.sum("rows").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).alias("series"),
                 F.sum("points").cast("bigint").alias("points")))


def approx_series_cardinality(series: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct series per measurement and day."""
    ident = [c for c in SERIES_KEY if c != "measurement"]
    return (series.groupBy("measurement", "date")
            .agg(F.approx_count_distinct(F.struct(*ident), rsd).cast("double")
                 .alias("series_est")))


def approx_field_quantiles(settled: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median and 90th percentile per measurement,
    platform, field and day."""
    return (settled.groupBy("measurement", "platform", "field", "date")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("value", [0.5, 0.9], accuracy).alias("q"))
            .select("measurement", "platform", "field", "date", "n",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def overwrite_audit(series: DataFrame) -> DataFrame:
    """Points written with more than one distinct value, and the settled one."""
    per_value = series.groupBy(*POINT_KEY, "value").agg(
        F.count(F.lit(1)).alias("n"), F.max("seq").alias("seq"))
    return (per_value.groupBy(*POINT_KEY)
            .agg(F.sum("n").cast("bigint").alias("writes"),
                 F.count(F.lit(1)).alias("values"),
                 F.max(F.struct("seq", "value")).alias("w"))
            .where(F.col("values") > 1)
            .select(*POINT_KEY, "writes", "values",
                    F.col("w.value").alias("final"), F.col("w.seq").alias("final_seq")))


def current_by(levels: DataFrame, measurement: str, platforms, field: str,
               name_tag: str) -> DataFrame:
    """Current level per (platform, org, name) across hosts: the host series
    with the greatest time wins, ties going to the greater value."""
    rows = levels.where((F.col("measurement") == measurement)
                        & F.col("platform").isin(*platforms)
                        & (F.col("field") == field)
                        & F.col("org").isNotNull() & F.col(name_tag).isNotNull())
    return (rows.groupBy("platform", "org", name_tag)
            .agg(F.max(F.struct("time", "value")).alias("m"))
            .select("platform", "org", name_tag, F.col("m.value").alias("value"),
                    F.col("m.time").alias("time")))


def top_k(current: DataFrame, name_tag: str, value_name: str, k: int = 10) -> DataFrame:
    """Ranks 1 to ``k`` by value descending, then org and name ascending."""
    order = [F.col("value").desc(), F.col("org").asc(), F.col(name_tag).asc()]
    best = current.orderBy(*order).limit(k)
    # At most k rows reach this window.
    w = Window.orderBy(*order)
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "org", name_tag,
                       F.col("value").alias(value_name), "time")


def org_adoption(current: DataFrame) -> DataFrame:
    """Per platform and org: images, combined current pulls, latest time."""
    return (current.groupBy("platform", "org")
            .agg(F.count(F.lit(1)).alias("images"), F.sum("value").alias("pulls"),
                 F.max("time").alias("last_time")))


def reconcile(log_settled: DataFrame, store_settled: DataFrame) -> DataFrame:
    """Log-side settled points that the store lacks or holds with another value."""
    log = log_settled.alias("l")
    store = store_settled.alias("s")
    cond = [F.col(f"l.{c}").eqNullSafe(F.col(f"s.{c}")) for c in POINT_KEY]
    joined = log.join(store, cond, "left")
    present = F.col("s.measurement").isNotNull()
    status = (F.when(~present, F.lit("missing"))
              .when(~F.col("l.value").eqNullSafe(F.col("s.value")), F.lit("different")))
    return (joined.select(*[F.col(f"l.{c}").alias(c) for c in POINT_KEY],
                          F.col("l.value").alias("log_value"),
                          F.col("s.value").alias("store_value"),
                          status.alias("status"))
            .where(F.col("status").isNotNull()))


# Reference SQL (DuckDB) of the store reports, with default parameters.
_KEY_SQL = "measurement, host, platform, org, image, repo, field"
_SETTLED_SQL = f"""settled AS (
  SELECT {_KEY_SQL}, value, time, seq, CAST(time AS DATE) AS date FROM series
  QUALIFY row_number() OVER (PARTITION BY {_KEY_SQL}, time ORDER BY seq DESC, value DESC) = 1)"""

RESOLVE_POINTS_SQL = f"WITH {_SETTLED_SQL} SELECT * FROM settled"

READ_SERIES_SQL = f"""
WITH {_SETTLED_SQL}
SELECT * FROM settled WHERE measurement = 'usage' AND platform = 'dockerhub'
  AND time >= TIMESTAMPTZ '2026-11-10 00:00:00+00' AND time < TIMESTAMPTZ '2026-11-20 00:00:00+00'
"""

DOWNSAMPLE_SQL = f"""
WITH {_SETTLED_SQL}
SELECT {_KEY_SQL}, make_timestamp(CAST(floor(epoch_us(time) / 60000000) AS BIGINT) * 60000000) AS time,
       arg_max(value, time) AS value
FROM settled GROUP BY ALL
"""

CHART_READ_SQL = f"""
WITH {_SETTLED_SQL}
SELECT {_KEY_SQL}, make_timestamp(CAST(floor(epoch_us(time) / 60000000) AS BIGINT) * 60000000) AS time,
       arg_max(value, time) AS value
FROM settled WHERE measurement = 'usage' AND platform = 'dockerhub'
  AND time >= TIMESTAMPTZ '2026-11-10 00:00:00+00' AND time < TIMESTAMPTZ '2026-11-20 00:00:00+00'
GROUP BY ALL
"""

HOURLY_SUMMARY_SQL = f"""
WITH {_SETTLED_SQL}
SELECT {_KEY_SQL}, date_trunc('hour', time) AS hour, count(*) AS points, avg(value) AS mean,
       min(value) AS min, max(value) AS max, arg_max(value, time) AS last
FROM settled GROUP BY ALL
"""

LATEST_LEVELS_SQL = f"""
WITH {_SETTLED_SQL}
SELECT {_KEY_SQL}, max(time) AS time, arg_max(value, time) AS value
FROM settled WHERE time < TIMESTAMPTZ '2026-12-01 00:00:00+00' GROUP BY ALL
"""

DAILY_GROWTH_SQL = f"""
WITH {_SETTLED_SQL},
d AS (SELECT {_KEY_SQL}, date, arg_max(value, time) AS last FROM settled GROUP BY ALL)
SELECT {_KEY_SQL}, date, last,
       lag(date) OVER (PARTITION BY {_KEY_SQL} ORDER BY date) AS prev_date,
       last - lag(last) OVER (PARTITION BY {_KEY_SQL} ORDER BY date) AS growth
FROM d
"""

LEVEL_DROP_REPORT_SQL = f"""
WITH {_SETTLED_SQL},
p AS (SELECT {_KEY_SQL}, time,
             lag(value) OVER (PARTITION BY {_KEY_SQL} ORDER BY time) - value AS fall
      FROM settled)
SELECT {_KEY_SQL}, count(*) AS points, count(*) FILTER (WHERE fall > 0) AS drops,
       max(fall) FILTER (WHERE fall > 0) AS max_drop,
       max(time) FILTER (WHERE fall > 0) AS last_drop_time
FROM p GROUP BY ALL HAVING count(*) FILTER (WHERE fall > 0) > 0
"""

STALE_SERIES_REPORT_SQL = f"""
WITH l AS (SELECT {_KEY_SQL}, max(time) AS last_time FROM series
           WHERE time < TIMESTAMPTZ '2026-12-01 00:00:00+00' GROUP BY ALL)
SELECT *, CAST(floor((epoch_us(TIMESTAMPTZ '2026-12-01 00:00:00+00') - epoch_us(last_time))
                     / 3600000000) AS BIGINT) AS silent_hours
FROM l WHERE last_time < TIMESTAMPTZ '2026-11-30 00:00:00+00'
"""

SERIES_CARDINALITY_SQL = """
SELECT measurement, date, count(*) AS rows,
       count(DISTINCT (host, platform, org, image, repo, field)) AS series,
       count(DISTINCT (host, platform, org, image, repo, field, time)) AS points
FROM series GROUP BY measurement, date
"""

OVERWRITE_AUDIT_SQL = f"""
WITH s AS (SELECT *, row_number() OVER (PARTITION BY {_KEY_SQL}, time
                                        ORDER BY seq DESC, value DESC) AS rn FROM series)
SELECT {_KEY_SQL}, time, count(*) AS writes, count(DISTINCT value) AS values,
       max(value) FILTER (WHERE rn = 1) AS final, max(seq) FILTER (WHERE rn = 1) AS final_seq
FROM s GROUP BY ALL HAVING count(DISTINCT value) > 1
"""


def _current_sql(measurement: str, platforms: str, field: str, name: str) -> str:
    return f"""
WITH {_SETTLED_SQL},
lv AS (SELECT {_KEY_SQL}, max(time) AS time, arg_max(value, time) AS value
       FROM settled WHERE time < TIMESTAMPTZ '2026-12-01 00:00:00+00' GROUP BY ALL),
cur AS (SELECT platform, org, {name}, value, time FROM lv
        WHERE measurement = '{measurement}' AND platform IN ({platforms}) AND field = '{field}'
          AND org IS NOT NULL AND {name} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY platform, org, {name}
                                   ORDER BY time DESC, value DESC) = 1)"""


TOP_IMAGES_BY_PULLS_SQL = _current_sql("usage", "'dockerhub'", "pulls", "image") + """
SELECT CAST(row_number() OVER (ORDER BY value DESC, org, image) AS INTEGER) AS rank,
       org, image, value AS pulls, time
FROM cur ORDER BY value DESC, org, image LIMIT 10
"""

TOP_REPOS_BY_STARS_SQL = _current_sql("social", "'github'", "stars", "repo") + """
SELECT CAST(row_number() OVER (ORDER BY value DESC, org, repo) AS INTEGER) AS rank,
       org, repo, value AS stars, time
FROM cur ORDER BY value DESC, org, repo LIMIT 10
"""

ORG_ADOPTION_SUMMARY_SQL = _current_sql("usage", "'dockerhub', 'vagrantup'", "pulls", "image") + """
SELECT platform, org, count(*) AS images, sum(value) AS pulls, max(time) AS last_time
FROM cur GROUP BY platform, org
"""

LATEST_LEVELS_NO_CUTOFF_SQL = f"""
WITH {_SETTLED_SQL}
SELECT {_KEY_SQL}, max(time) AS time, arg_max(value, time) AS value
FROM settled GROUP BY ALL
"""


def _settle_sql(source: str) -> str:
    return f"""SELECT {_KEY_SQL}, value, time, seq, CAST(time AS DATE) AS date FROM ({source})
  QUALIFY row_number() OVER (PARTITION BY {_KEY_SQL}, time ORDER BY seq DESC, value DESC) = 1"""
