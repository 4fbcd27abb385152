import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same
from uptake.operators import weekly as W
from uptake.plans import weekly as P

CASES = [
    (P.weekly_hits, W.WEEKLY_HITS_SQL),
    (P.weekly_hits_history, W.WEEKLY_HITS_HISTORY_SQL),
    (P.release_share, W.RELEASE_SHARE_SQL),
    (P.os_match_audit, W.OS_MATCH_AUDIT_SQL),
    (P.release_totals_by_week, W.RELEASE_TOTALS_BY_WEEK_SQL),
    (P.market_share_by_week, W.MARKET_SHARE_BY_WEEK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), duck, sql)


COUNTME = "os_name string, repo_tag string, weeknum bigint, hits bigint"
TARGETS = "target_id string, source string, org string, name string, query string"


def _hits(spark, countme, targets):
    c = spark.createDataFrame(countme, COUNTME)
    t = spark.createDataFrame(targets, TARGETS)
    return {(r.target_id, r.version): r.hits for r in W.weekly_hits(c, t).collect()}


def test_edge_cases(spark):
    # Weekly totals and targets made up for the test.
    countme = [
        ("Alpha Linux", "epel-8", 10, 1), ("ALPHA LINUX", "epel-8", 10, 2),
        ("Alpha Linux", "epel-08", 10, 4), ("Alpha Linux", "EPEL-8", 10, 100),
        ("Alpha Linux", "epel-8.1", 10, 100), ("Alpha Linux", "epel-", 10, 100),
        ("Alpha Linux", "xepel-8", 10, 100), ("Alpha Linux", None, 10, 100),
        ("Alpha Linux", "epel-9", 10, None), ("Alpha Linux", "epel-8", 10, 1),
        ("Alpha Linux", "epel-7", 9, 1000), ("Old OS", "epel-8", 9, 5),
        ("a\\b", "epel-8", 10, 7), (None, "epel-8", 10, 100),
    ]
    targets = [
        ("t1", "epel", "alpha", None, "alpha%"), ("t2", "epel", "alpha", None, "alpha%%"),
        ("t3", "epel", "alpha linux", None, ""), ("t4", "epel", "alpha", None, None),
        ("t5", "epel", "x", None, "a\\b"), ("t6", "epel", "old os", None, None),
        ("t7", "github", "alpha", "r", None),
    ]
    h = _hits(spark, countme, targets)
    # Repeated rows each count; NULL hits are 0; 08 stays apart from 8.
    assert h[("t1", "8")] == 4 and h[("t1", "08")] == 4 and h[("t1", "9")] == 0
    assert h[("t1", "all")] == 8 and h[("t2", "all")] == 8
    # An empty query falls back to the org; the pattern covers the whole name.
    assert h[("t3", "all")] == 8 and h[("t4", "all")] == 0
    assert h[("t5", "8")] == 7
    # Only the newest week of the whole table counts.
    assert h[("t6", "all")] == 0 and ("t6", "8") not in h
    assert not any(k[0] == "t7" for k in h)


def test_every_target_reports_all_on_empty_table(spark):
    h = _hits(spark, [], [("t1", "epel", "alpha", None, None)])
    assert h == {("t1", "all"): 0}


def test_newest_week_without_releases(spark):
    countme = [("Alpha", "epel-8", 1, 5), ("Alpha", "epel-testing-8", 2, 5)]
    h = _hits(spark, countme, [("t1", "epel", "alpha", None, None)])
    assert h == {("t1", "all"): 0}


def test_all_equals_sum_of_releases(spark, tables_dir):
    hits = P.weekly_hits(spark, tables_dir)
    rel = hits.where("version != 'all'").groupBy("target_id").agg(F.sum("hits").alias("s"))
    tot = hits.where("version = 'all'").select("target_id", "hits")
    joined = tot.join(rel, "target_id", "left").collect()
    assert all((r.s or 0) == r.hits for r in joined)
    assert {r.ts for r in hits.select("ts").distinct().collect()} == {
        dt.datetime(2026, 12, 1)}


def test_trend_matches_reference_sql(spark, duck, tables_dir):
    assert_same(P.weekly_hits_trend(spark, tables_dir), duck, W.WEEKLY_HITS_TREND_SQL)


@pytest.mark.parametrize("shares", [1, 16])
def test_patterns_find_the_names_that_like_finds(spark, monkeypatch, shares):
    """Against a plain LIKE of every pair, on made-up names and patterns."""
    monkeypatch.setattr(W, "FRAGMENT_SHARES", shares)
    names = ["Alpha Linux", "ALPHA LINUX", "alpha", "al", "a", "", " ", "Straße", "STRASSE", "a\\b", "a\\\\b", "50%", "x_y",
             "éclair OS", "😀 os", "Beta Linux 9", "beta", "aaa", "aaaa", None]
    patterns = ["%", "%%", "_", "__", "", "____%", "alpha%", "%linux", "%linux%", "%a%a%", "al", "a_pha", "strasse", "straße%",
                "a\\b", "a\\\\b", "%\\%", "_ os", "😀%", "É%", "nothing like it", "%9", "aaa", "%\\", None]
    rows = spark.createDataFrame([(n,) for n in names + names[:3]], "os_name string")
    likes = spark.createDataFrame([(p,) for p in patterns + patterns[:3]], "p string").select(
        W.like_pattern("p").alias("like_pattern"))
    want = rows.join(likes, F.expr("upper(os_name) LIKE like_pattern")).distinct()
    got = [tuple(r) for r in W.matching_names(rows, likes).collect()]
    assert sorted(got) == sorted(map(tuple, want.collect())) and len(got) > 60


def test_building_weekly_hits_starts_no_job(spark, tables_dir):
    countme, targets = (P.load(spark, tables_dir, t) for t in ("countme", "targets"))
    spark.sparkContext.setJobGroup("building", "weekly hits")
    df = W.weekly_hits(countme, targets)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("building")
    spark.sparkContext.setJobGroup("running", "weekly hits")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
