import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same
from uptake.operators import series as S
from uptake.plans import store as P

CASES = [
    (P.resolve_points, S.RESOLVE_POINTS_SQL),
    (P.backup_snapshot_job, S.RESOLVE_POINTS_SQL),
    (P.read_series, S.READ_SERIES_SQL),
    (P.downsample, S.DOWNSAMPLE_SQL),
    (P.chart_read_job, S.CHART_READ_SQL),
    (P.hourly_summary, S.HOURLY_SUMMARY_SQL),
    (P.latest_levels, S.LATEST_LEVELS_SQL),
    (P.daily_growth, S.DAILY_GROWTH_SQL),
    (P.level_drop_report, S.LEVEL_DROP_REPORT_SQL),
    (P.stale_series_report, S.STALE_SERIES_REPORT_SQL),
    (P.series_cardinality, S.SERIES_CARDINALITY_SQL),
    (P.overwrite_audit, S.OVERWRITE_AUDIT_SQL),
    (P.top_images_by_pulls, S.TOP_IMAGES_BY_PULLS_SQL),
    (P.top_repos_by_stars, S.TOP_REPOS_BY_STARS_SQL),
    (P.org_adoption_summary, S.ORG_ADOPTION_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), duck, sql)


def test_approx_cardinality_within_bound(spark, tables_dir):
    exact = {(r.measurement, r.date): r.series
             for r in P.series_cardinality(spark, tables_dir).collect()}
    est = {(r.measurement, r.date): r.series_est
           for r in P.approx_series_cardinality(spark, tables_dir).collect()}
    assert exact.keys() == est.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= max(1, 0.1 * n), (k, n, est[k])


def test_approx_quantiles_within_rank_bound(spark, tables_dir):
    settled = P.resolve_points(spark, tables_dir)
    keys = ["measurement", "platform", "field", "date"]
    values = {}
    for r in settled.groupBy(*keys).agg(F.sort_array(F.collect_list("value")).alias("v")).collect():
        values[tuple(r[k] for k in keys)] = r.v
    got = P.approx_field_quantiles(spark, tables_dir).collect()
    assert len(got) == len(values)
    for r in got:
        vs = values[tuple(r[k] for k in keys)]
        n = len(vs)
        assert r.n == n
        for q, x in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == x]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1
