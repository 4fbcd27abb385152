import pytest

from tests.conftest import assert_same
from uptake.operators import downloads as D
from uptake.operators import readings as X
from uptake.operators import requests as Q
from uptake.plans import sensors as P

CASES = [
    (P.image_stats, X.IMAGE_STATS_SQL),
    (P.repo_stats, X.REPO_STATS_SQL),
    (P.community_stats, X.COMMUNITY_STATS_SQL),
    (P.box_stats, X.BOX_STATS_SQL),
    (P.chat_stats, X.CHAT_STATS_SQL),
    (P.request_plan, Q.REQUEST_PLAN_SQL),
    (P.topics_for_targets, Q.TOPICS_FOR_TARGETS_SQL),
    (P.download_refresh_job, D.DOWNLOAD_REFRESH_SQL),
    (P.manifest_orphans, D.MANIFEST_ORPHANS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), duck, sql)


def test_fetch_list_has_one_row_per_url(spark, tables_dir, tmp_path):
    plan = P.request_plan(spark, tables_dir, fetches=str(tmp_path / "fetches"))
    fetches = spark.read.parquet(str(tmp_path / "fetches"))
    assert fetches.count() == plan.select("url").distinct().count()
    assert fetches.count() < plan.count()
