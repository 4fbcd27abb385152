"""The download cache: stale copies, orphaned copies, and sensor freshness."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.operators.requests import plan_requests

DEFAULT_AS_OF = _dt.datetime(2026, 12, 1, tzinfo=_dt.timezone.utc)
_DAY_MICROS = 86_400_000_000


def stale_snapshots(wanted: DataFrame, manifest: DataFrame, as_of=DEFAULT_AS_OF,
                    expire_days: float = 1) -> DataFrame:
    """Wanted URLs that must be downloaded again, with the reason.

    Checked in order: ``missing`` (no manifest row with that exact URL),
    ``empty`` (zero bytes), ``expired`` (strictly older than ``expire_days``
    at ``as_of``; a copy exactly that old, or modified after ``as_of``, is
    fresh).
    """
    at = F.array(F.lit(as_of).cast("timestamp"))
    return download_verdicts(wanted, manifest, at, expire_days).select("url", "reason").where("reason IS NOT NULL")


def download_verdicts(wanted: DataFrame, manifest: DataFrame, times: Column, expire_days: float = 1) -> DataFrame:
    """(run, url, reason) for each wanted URL and each of ``times``, an array of
    timestamps: why it had to be downloaded again then, NULL if it was fresh."""
    urls = wanted.select("url").distinct()
    listed = manifest.select("url", "size_bytes", "modified_at",
                             F.lit(True).alias("listed"))
    age = F.unix_micros("run") - F.unix_micros("modified_at")
    reason = (F.when(F.col("listed").isNull(), F.lit("missing"))
              .when(F.col("size_bytes") == 0, F.lit("empty"))
              .when(age > F.lit(int(expire_days * _DAY_MICROS)), F.lit("expired")))
    return (urls.join(listed, "url", "left").withColumn("run", F.explode(times))
            .select("run", "url", reason.alias("reason")))


def manifest_orphans(manifest: DataFrame, targets: DataFrame,
                     endpoints: dict | None = None) -> DataFrame:
    """Cached downloads whose URL no target's request plan wants."""
    wanted = plan_requests(targets, endpoints).select("url").distinct()
    return manifest.join(wanted, "url", "left_anti").select(
        "url", "size_bytes", "modified_at")


def last_seen(targets: DataFrame, responses: DataFrame, good_pairs: DataFrame,
              endpoints: dict | None = None) -> DataFrame:
    """Per polled target: its URL, last fetch and last good reading.

    ``good_pairs`` holds ``(target_id, fetched_at)`` of pairs that gave a
    reading.  Responses are reduced to their latest fetch per URL before
    meeting the targets, so the join sees one row per URL.
    """
    plan = (plan_requests(targets, endpoints).where(F.col("source") != "epel")
            .select("target_id", "source", "url"))
    last_fetch = responses.groupBy("url").agg(F.max("fetched_at").alias("last_fetch"))
    last_good = good_pairs.groupBy("target_id").agg(F.max("fetched_at").alias("last_good"))
    return plan.join(last_fetch, "url", "left").join(last_good, "target_id", "left")


def sensor_freshness(targets: DataFrame, responses: DataFrame, good_pairs: DataFrame,
                     as_of=DEFAULT_AS_OF, endpoints: dict | None = None) -> DataFrame:
    """``last_seen`` with the whole hours since the last good reading."""
    cut = F.unix_micros(F.lit(as_of).cast("timestamp"))
    return (last_seen(targets, responses, good_pairs, endpoints)
            .select("target_id", "source", "last_fetch", "last_good",
                    F.floor((cut - F.unix_micros("last_good")) / F.lit(3_600_000_000))
                    .cast("bigint").alias("hours_since_good")))


def freshness_alerts(targets: DataFrame, responses: DataFrame, good_pairs: DataFrame,
                     as_of=DEFAULT_AS_OF, max_age: _dt.timedelta = _dt.timedelta(hours=24),
                     endpoints: dict | None = None) -> DataFrame:
    """Targets still fetched within ``max_age`` of ``as_of`` but without a good
    reading since, and how many distinct responses have failed in a row.

    Responses are counted per URL and time first, by a digest of their bodies.
    """
    since = F.lit(as_of - max_age).cast("timestamp")
    stale = (last_seen(targets, responses, good_pairs, endpoints)
             .where((F.col("last_fetch") >= since)
                    & (F.col("last_good").isNull() | (F.col("last_good") < since))))
    fetches = (responses.select("url", "fetched_at", F.sha2("body", 256).alias("body")).distinct()
               .groupBy("url", "fetched_at").agg(F.count(F.lit(1)).alias("n")))
    return (stale.join(fetches, "url")
            .where(F.col("last_good").isNull() | (F.col("fetched_at") > F.col("last_good")))
            .groupBy("target_id", "source", "last_fetch", "last_good")
            .agg(F.sum("n").alias("failed_fetches")))


# Reference SQL (DuckDB) with the default endpoints, as_of and expiry.
_WANTED_SQL = """(SELECT DISTINCT url FROM (SELECT CASE source
  WHEN 'dockerhub' THEN 'https://registry.hub.test/v2/repositories/' || org || '/' || name || '/'
  WHEN 'github' THEN 'https://api.code.test/repos/' || org || '/' || name
  WHEN 'vagrantup' THEN 'https://boxes.vagrant.test/api/v1/user/' || org || '/'
  WHEN 'reddit' THEN 'https://forum.social.test/r/' || name || '/about.json'
  WHEN 'mattermost' THEN 'https://' || name || '/api/v4/analytics/old?name=standard'
  WHEN 'distrowatch' THEN 'https://rank.distros.test/index.php?dataspan=1'
  WHEN 'epel' THEN 'https://countme.stats.test/csv-reports/countme/totals.db' END AS url
  FROM targets) WHERE url IS NOT NULL)"""

DOWNLOAD_REFRESH_SQL = f"""
SELECT w.url, CASE WHEN m.url IS NULL THEN 'missing'
                   WHEN m.size_bytes = 0 THEN 'empty'
                   WHEN TIMESTAMPTZ '2026-12-01 00:00:00+00' - m.modified_at > INTERVAL 1 DAY
                   THEN 'expired' END AS reason
FROM {_WANTED_SQL} w LEFT JOIN manifest m ON m.url = w.url
WHERE m.url IS NULL OR m.size_bytes = 0
   OR TIMESTAMPTZ '2026-12-01 00:00:00+00' - m.modified_at > INTERVAL 1 DAY
"""

MANIFEST_ORPHANS_SQL = f"""
SELECT url, size_bytes, modified_at FROM manifest
WHERE url NOT IN {_WANTED_SQL}
"""
