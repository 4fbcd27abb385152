"""Weekly repository hits per distribution target, release and week.

The weekly-totals table holds one row per OS spelling, repository tag and
week (plus other columns that are ignored).  A target matches an OS name
when ``upper(os_name) LIKE upper(pattern)``, the pattern being its query or
its org; a backslash in the pattern is an ordinary character.

Plan shape: the latest week is a scalar subquery pushed into the scan; the
table is then pre-aggregated to one row per (OS name, release).  LIKE has no
join key, so patterns find names through an index of the names' fragments, and
only names that hold a pattern's rarest fragment are checked.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.functions.columns import (
    is_release_tag, like_pattern, release_version, target_pattern,
)

DEFAULT_AS_OF = _dt.datetime(2026, 12, 1, tzinfo=_dt.timezone.utc)
# Characters of the longest fragment in the index of OS names.
FRAGMENT = 3
# Tasks that share the names of one fragment, since most names may hold it.
FRAGMENT_SHARES = 16


def epel_targets(targets: DataFrame) -> DataFrame:
    """Distribution targets with their upper-cased LIKE pattern."""
    return (targets.where(F.col("source") == "epel")
            .select("target_id", "org",
                    like_pattern(target_pattern()).alias("like_pattern")))


def latest_week(countme: DataFrame) -> DataFrame:
    """Rows of the greatest week of the whole, unfiltered table."""
    newest = countme.agg(F.max("weeknum")).scalar()
    return countme.where(F.col("weeknum") == newest)


def release_rows(countme: DataFrame) -> DataFrame:
    """Rows of release repositories (``epel-<digits>``) with their ``version``."""
    return (countme.where(is_release_tag("repo_tag"))
            .withColumn("version", release_version("repo_tag")))


def week_start(weeknum) -> Column:
    """The Monday, 00:00 UTC, on which a week starts; week 0 starts on 1970-01-05."""
    return F.timestamp_seconds(F.col(weeknum) * 7 * 86400 + 4 * 86400)


def name_totals(rows: DataFrame, by=()) -> DataFrame:
    """Hits (NULL as 0) and row count per OS name and release."""
    return (rows.groupBy(*by, "os_name", "version")
            .agg(F.sum(F.coalesce("hits", F.lit(0))).alias("hits"),
                 F.count(F.lit(1)).alias("rows")))


def fragments(text: Column) -> Column:
    """The distinct pieces of a text of up to ``FRAGMENT`` characters, the empty one included."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    return F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(
        *[F.substring(text, i, F.lit(n)) for n in range(FRAGMENT + 1)]))))


def matching_names(names: DataFrame, patterns: DataFrame) -> DataFrame:
    """``(os_name, like_pattern)`` where the upper-cased name fits the pattern.

    A name that fits holds every fragment of the text between the pattern's
    wildcards.  The fragment that the fewest names hold selects the names to
    check; a pattern of wildcards only has the empty fragment, which all hold.
    """
    names = names.where("os_name IS NOT NULL").select("os_name").distinct()
    index = names.select("os_name", F.explode(fragments(F.upper("os_name"))).alias("fragment"))
    plain = F.split(F.replace("like_pattern", F.lit("\\\\"), F.lit("\\")), "[%_]+")
    parts = (patterns.where("like_pattern IS NOT NULL").select("like_pattern").distinct()
             .select("like_pattern", F.explode(F.array_distinct(F.flatten(
                 F.transform(plain, fragments)))).alias("fragment")))
    held = index.groupBy("fragment").agg(F.count(F.lit(1)).alias("names"))
    rarest = (parts.join(held, "fragment", "left").groupBy("like_pattern")
              .agg(F.min_by("fragment", F.coalesce("names", F.lit(0))).alias("fragment")))
    shares = F.sequence(F.lit(0), F.lit(FRAGMENT_SHARES - 1))
    share = F.pmod(F.hash("os_name"), F.lit(FRAGMENT_SHARES)).alias("share")
    return (index.select("*", share)
            .join(rarest.select("*", F.explode(shares).alias("share")), ["fragment", "share"])
            .where(F.expr("upper(os_name) LIKE like_pattern"))
            .select("os_name", "like_pattern"))


def match_os(totals: DataFrame, targets: DataFrame) -> DataFrame:
    """Join OS-name totals to every distribution target whose pattern fits.

    A row may match several targets; each counts it.
    """
    patterns = epel_targets(targets)
    found = matching_names(totals, patterns).join(patterns, "like_pattern").drop("like_pattern")
    return totals.join(found, "os_name")


def hits_by_release(matched: DataFrame) -> DataFrame:
    """Hits per target and release, summed over every matching OS name."""
    return (matched.groupBy("target_id", "org", "version")
            .agg(F.sum("hits").cast("bigint").alias("hits")))


def with_total(by_release: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each distribution target's ``all`` row: the sum of its releases,
    0 when nothing matched (a left join from the targets, so it is always
    there, unlike a rollup on empty input)."""
    sums = by_release.groupBy("target_id").agg(F.sum("hits").alias("total"))
    everyone = targets.where(F.col("source") == "epel").select("target_id", "org")
    all_rows = (everyone.join(sums, "target_id", "left")
                .select("target_id", "org", F.lit("all").alias("version"),
                        F.coalesce("total", F.lit(0)).cast("bigint").alias("hits")))
    return by_release.select("target_id", "org", "version", "hits").unionByName(all_rows)


def weekly_hits(countme: DataFrame, targets: DataFrame,
                as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Latest-week hits per release and in total (``all``) for each target."""
    totals = name_totals(release_rows(latest_week(countme)))
    by_release = hits_by_release(match_os(totals, targets))
    return (with_total(by_release, targets)
            .withColumn("ts", F.lit(as_of).cast("timestamp")))


def weekly_hits_history(countme: DataFrame, targets: DataFrame) -> DataFrame:
    """Hits per release and in total for each target and every week on file."""
    totals = name_totals(release_rows(countme), by=["weeknum"])
    matched = match_os(totals, targets)
    by_release = (matched.groupBy("target_id", "org", "weeknum", "version")
                  .agg(F.sum("hits").cast("bigint").alias("hits")))
    sums = by_release.groupBy("target_id", "weeknum").agg(F.sum("hits").alias("total"))
    # Weeks present are bounded by the calendar (52 a year), not by the data.
    weeks = countme.agg(F.array_sort(F.collect_set("weeknum"))).scalar()
    grid = (targets.where(F.col("source") == "epel")
            .select("target_id", "org", F.explode(weeks).alias("weeknum")))
    all_rows = (grid.join(sums, ["target_id", "weeknum"], "left")
                .select("target_id", "org", "weeknum", F.lit("all").alias("version"),
                        F.coalesce("total", F.lit(0)).cast("bigint").alias("hits")))
    return by_release.unionByName(all_rows)


def release_share(countme: DataFrame, targets: DataFrame) -> DataFrame:
    """Each release's share of a target's latest-week hits."""
    hits = weekly_hits(countme, targets)
    releases = hits.where(F.col("version") != "all")
    totals = (hits.where(F.col("version") == "all")
              .select("target_id", F.col("hits").alias("total")))
    return (releases.join(totals, "target_id")
            .select("target_id", "version", "hits",
                    F.when(F.col("total") != 0,
                           F.col("hits") / F.col("total")).alias("share")))


def os_match_audit(countme: DataFrame, targets: DataFrame) -> DataFrame:
    """Which OS spellings each target matched in the latest week, with rows and hits."""
    totals = name_totals(release_rows(latest_week(countme)))
    return (match_os(totals, targets)
            .groupBy("target_id", "os_name")
            .agg(F.sum("rows").cast("bigint").alias("rows"),
                 F.sum("hits").cast("bigint").alias("hits")))


def release_totals_by_week(countme: DataFrame) -> DataFrame:
    """Hits and distinct OS names per week and release across all OS names,
    plus an ``all`` row for every week on file."""
    per_name = (release_rows(countme)
                .groupBy("weeknum", "version", "os_name")
                .agg(F.sum(F.coalesce("hits", F.lit(0))).alias("hits")))
    by_release = (per_name.groupBy("weeknum", "version")
                  .agg(F.sum("hits").cast("bigint").alias("hits"),
                       F.count("os_name").alias("os_names")))
    per_week = (per_name.groupBy("weeknum", "os_name").agg(F.sum("hits").alias("hits"))
                .groupBy("weeknum")
                .agg(F.sum("hits").alias("hits"), F.count("os_name").alias("os_names")))
    weeks = countme.select("weeknum").distinct()
    all_rows = (weeks.join(per_week, "weeknum", "left")
                .select("weeknum", F.lit("all").alias("version"),
                        F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
                        F.coalesce("os_names", F.lit(0)).cast("bigint").alias("os_names")))
    return by_release.unionByName(all_rows)


def market_share_by_week(countme: DataFrame, targets: DataFrame) -> DataFrame:
    """Each target's share of the hits of all operating systems, per week and release.

    ``total_hits`` counts every OS name, also those that no target matches, and
    rows without one.  ``share`` is NULL where there are no hits.  Patterns may
    overlap or miss names, so the shares of a week needn't add up to 1.
    """
    everyone = release_totals_by_week(countme).select(
        "weeknum", "version", F.col("hits").alias("total_hits"))
    return (weekly_hits_history(countme, targets).join(everyone, ["weeknum", "version"])
            .select("target_id", "org", "weeknum", "version", "hits", "total_hits",
                    F.try_divide("hits", "total_hits").alias("share")))


# Reference SQL (DuckDB) over tables registered under their names, stating
# what the weekly reports return with the default as_of.  DuckDB's LIKE has
# no escape character, so a backslash is literal there as well.
_EPEL_TARGETS_SQL = """
t AS (SELECT target_id, org, coalesce(nullif(query, ''), org) AS pat
      FROM targets WHERE source = 'epel'),
rel AS (SELECT os_name, weeknum, regexp_extract(repo_tag, '^epel-([0-9]+)$', 1) AS version,
               coalesce(hits, 0) AS hits
        FROM countme WHERE regexp_full_match(repo_tag, 'epel-[0-9]+'))"""

WEEKLY_HITS_SQL = f"""
WITH {_EPEL_TARGETS_SQL},
m AS (SELECT t.target_id, t.org, rel.version, sum(rel.hits) AS hits
      FROM t JOIN rel ON upper(rel.os_name) LIKE upper(t.pat)
      WHERE rel.weeknum = (SELECT max(weeknum) FROM countme)
      GROUP BY t.target_id, t.org, rel.version)
SELECT target_id, org, version, CAST(hits AS BIGINT) AS hits,
       TIMESTAMPTZ '2026-12-01 00:00:00+00' AS ts FROM m
UNION ALL
SELECT t.target_id, t.org, 'all', CAST(coalesce(sum(m.hits), 0) AS BIGINT),
       TIMESTAMPTZ '2026-12-01 00:00:00+00'
FROM t LEFT JOIN m USING (target_id) GROUP BY t.target_id, t.org
"""

WEEKLY_HITS_HISTORY_SQL = f"""
WITH {_EPEL_TARGETS_SQL},
m AS (SELECT t.target_id, t.org, rel.weeknum, rel.version, sum(rel.hits) AS hits
      FROM t JOIN rel ON upper(rel.os_name) LIKE upper(t.pat)
      GROUP BY t.target_id, t.org, rel.weeknum, rel.version),
weeks AS (SELECT DISTINCT weeknum FROM countme)
SELECT target_id, org, weeknum, version, CAST(hits AS BIGINT) AS hits FROM m
UNION ALL
SELECT t.target_id, t.org, weeks.weeknum, 'all',
       CAST(coalesce((SELECT sum(m.hits) FROM m WHERE m.target_id = t.target_id
                      AND m.weeknum = weeks.weeknum), 0) AS BIGINT)
FROM t, weeks
"""

RELEASE_SHARE_SQL = f"""
WITH h AS ({WEEKLY_HITS_SQL})
SELECT r.target_id, r.version, r.hits,
       CASE WHEN a.hits <> 0 THEN r.hits / a.hits END AS share
FROM h r JOIN h a ON a.target_id = r.target_id AND a.version = 'all'
WHERE r.version <> 'all'
"""

OS_MATCH_AUDIT_SQL = f"""
WITH {_EPEL_TARGETS_SQL}
SELECT t.target_id, rel.os_name, count(*) AS rows, CAST(sum(rel.hits) AS BIGINT) AS hits
FROM t JOIN rel ON upper(rel.os_name) LIKE upper(t.pat)
WHERE rel.weeknum = (SELECT max(weeknum) FROM countme)
GROUP BY t.target_id, rel.os_name
"""

RELEASE_TOTALS_BY_WEEK_SQL = """
WITH rel AS (SELECT os_name, weeknum, regexp_extract(repo_tag, '^epel-([0-9]+)$', 1) AS version,
                    coalesce(hits, 0) AS hits
             FROM countme WHERE regexp_full_match(repo_tag, 'epel-[0-9]+'))
SELECT weeknum, version, CAST(sum(hits) AS BIGINT) AS hits, count(DISTINCT os_name) AS os_names
FROM rel GROUP BY weeknum, version
UNION ALL
SELECT w.weeknum, 'all', CAST(coalesce(sum(rel.hits), 0) AS BIGINT),
       count(DISTINCT rel.os_name)
FROM (SELECT DISTINCT weeknum FROM countme) w LEFT JOIN rel USING (weeknum)
GROUP BY w.weeknum
"""


def weekly_hits_trend(countme: DataFrame, targets: DataFrame) -> DataFrame:
    """Week-over-week change of each target's hits per release and in total.

    Built on ``weekly_hits_history``; the window runs per (target, version)
    over weeks, which the calendar bounds.  ``change`` is NULL for the first
    week a version appears, and releases missing in a week are bridged, not
    filled.
    """
    hist = weekly_hits_history(countme, targets)
    w = Window.partitionBy("target_id", "version").orderBy("weeknum")
    return (hist.withColumn("prev_weeknum", F.lag("weeknum").over(w))
            .withColumn("change", F.col("hits") - F.lag("hits").over(w)))

WEEKLY_HITS_TREND_SQL = f"""
WITH h AS ({WEEKLY_HITS_HISTORY_SQL})
SELECT target_id, org, weeknum, version, hits,
       lag(weeknum) OVER (PARTITION BY target_id, version ORDER BY weeknum) AS prev_weeknum,
       hits - lag(hits) OVER (PARTITION BY target_id, version ORDER BY weeknum) AS change
FROM h
"""

MARKET_SHARE_BY_WEEK_SQL = f"""
WITH h AS ({WEEKLY_HITS_HISTORY_SQL}), everyone AS ({RELEASE_TOTALS_BY_WEEK_SQL})
SELECT h.target_id, h.org, h.weeknum, h.version, h.hits, e.hits AS total_hits,
       CASE WHEN e.hits <> 0 THEN h.hits / e.hits END AS share
FROM h JOIN everyone e ON e.weeknum = h.weeknum AND e.version = h.version
"""
