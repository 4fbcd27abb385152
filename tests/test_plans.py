"""Physical plans keep the properties the jobs rely on at scale."""

from uptake.operators import messages as M
from uptake.operators import readings as X
from uptake.operators import series as S
from uptake.operators import weekly as W
from uptake.sources.tables import load


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ingest_is_narrow_and_stays_in_the_jvm(spark, tables_dir):
    rows, _ = M.ingest(load(spark, tables_dir, "messages"))
    plan = _plan(rows)
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("parseJson") == 1


def test_extractors_run_no_python(spark, tables_dir):
    df = X.all_json_readings(load(spark, tables_dir, "targets"),
                             load(spark, tables_dir, "responses"))
    plan = _plan(df)
    assert "EvalPython" not in plan
    assert plan.count("parseJson") == 1
    assert "BroadcastHashJoin" in plan


def test_joins_without_broadcast_shuffle_no_body(spark, tables_dir):
    targets, responses = load(spark, tables_dir, "targets"), load(spark, tables_dir, "responses")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(X.all_json_readings(targets, responses))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("parseJson") == 1
    lines = plan.splitlines()
    join = next(i for i, line in enumerate(lines) if "SortMergeJoin" in line)
    # The projection above the join names every column that was shuffled for it.
    assert "body_id#" in lines[join - 1]
    assert "body#" not in lines[join - 1] and "doc#" not in lines[join - 1]


def test_weekly_hits_prunes_and_matches_by_key(spark, tables_dir):
    df = W.weekly_hits(load(spark, tables_dir, "countme"), load(spark, tables_dir, "targets"))
    plan = _plan(df)
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "EqualTo(weeknum,ScalarSubquery" in plan


def test_settling_uses_hash_aggregation(spark, tables_dir):
    plan = _plan(S.resolve_points(load(spark, tables_dir, "series")))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_settling_for_a_write_shuffles_once(spark, tables_dir):
    series = load(spark, tables_dir, "series")
    settled = S.resolve_by_time(series.unionByName(series))
    plan = _plan(settled)
    assert plan.count("Exchange") == 1 and "Exchange rangepartitioning(measurement" in plan
    assert settled.exceptAll(S.resolve_points(series)).isEmpty() and settled.count() == S.resolve_points(series).count()


def test_range_read_pushes_filters(spark, tables_dir):
    import datetime as dt
    df = S.read_series(load(spark, tables_dir, "series"), "usage",
                       dt.datetime(2026, 11, 10), dt.datetime(2026, 11, 20),
                       {"platform": "dockerhub"})
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(measurement), IsNotNull(time)" in plan
    assert "EqualTo(measureme" in plan


def test_each_reading_query_parses_once(spark, tables_dir):
    targets, responses = load(spark, tables_dir, "targets"), load(spark, tables_dir, "responses")
    for source in X.JSON_SOURCES:
        plan = _plan(X.readings(targets, responses, source))
        assert plan.count("parseJson") == 1, source
        plan = _plan(X.rejects_of(X.source_readings(targets, responses, source)))
        assert plan.count("parseJson") == 1, source
