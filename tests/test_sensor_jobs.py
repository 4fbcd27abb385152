"""Sensor runs against the readings they publish, on the sf0.01 tables."""

import json
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from uptake.operators import messages as M
from uptake.operators import readings as X
from uptake.operators import requests as Q
from uptake.plans import sensors as P
from uptake.sources.tables import load
from uptake.streaming.sensors import start_sensors

JOBS = [(P.dockerhub_sensor_job, "dockerhub"), (P.github_sensor_job, "github"),
        (P.reddit_sensor_job, "reddit"), (P.vagrant_sensor_job, "vagrantup"),
        (P.mattermost_sensor_job, "mattermost")]


def _payloads(df):
    return Counter((r.topic, json.dumps(json.loads(r.payload), sort_keys=True))
                   for r in df.collect())


@pytest.mark.parametrize("job,source", JOBS, ids=[s for _, s in JOBS])
def test_messages_carry_the_readings(spark, tables_dir, job, source):
    targets, responses = load(spark, tables_dir, "targets"), load(spark, tables_dir, "responses")
    msgs = job(spark, tables_dir)
    readings = X.readings(targets, responses, source)
    assert msgs.count() == readings.count()
    cols = X.COUNTERS[source]
    want = Counter()
    tops = {r.target_id: r.topic for r in Q.topics_for_targets(targets).collect()}
    for r in readings.collect():
        body = {c: r[c] for c in cols if r[c] is not None}
        body["ts"] = r.ts.strftime("%Y-%m-%dT%H:%M:%SZ")
        want[(tops[r.target_id], json.dumps(body, sort_keys=True))] += 1
    assert _payloads(msgs) == want
    decoded = M.decode(msgs).where("error is null or error = 'no_fields'")
    assert decoded.count() == msgs.count()


def test_readings_and_rejects_partition_the_pairs(spark, tables_dir):
    targets, responses = load(spark, tables_dir, "targets"), load(spark, tables_dir, "responses")
    pairs = P.all_pairs(targets, responses)
    good = pairs.where("error is null").count()
    bad = pairs.where("error is not null").count()
    assert good + bad == pairs.count()
    assert bad == P.split_rejects(spark, tables_dir).count()
    n_readings = sum(X.readings(targets, responses, s).count() for s in X.JSON_SOURCES)
    n_readings += P.page_rank_stats(spark, tables_dir).count()
    assert good == n_readings
    report = P.reject_report(spark, tables_dir).agg(F.sum("pairs")).first()[0]
    assert report == bad


def test_ranking_and_epel_messages(spark, tables_dir):
    ranks = P.page_rank_stats(spark, tables_dir).count()
    assert P.ranking_sensor_job(spark, tables_dir).count() == ranks
    from uptake.plans import weekly
    hits = weekly.weekly_hits(spark, tables_dir).collect()
    msgs = P.epel_sensor_job(spark, tables_dir).collect()
    got = Counter((m.topic, json.loads(m.payload)["hits"]) for m in msgs)
    assert got == Counter((f"stats/usage/epel/{h.org}/{h.version}", h.hits) for h in hits)
    assert {json.loads(m.payload)["ts"] for m in msgs} == {"2026-12-01T00:00:00Z"}


def test_all_sensors_is_the_union(spark, tables_dir):
    union = Counter()
    for job, _ in JOBS:
        union += _payloads(job(spark, tables_dir))
    union += _payloads(P.ranking_sensor_job(spark, tables_dir))
    union += _payloads(P.epel_sensor_job(spark, tables_dir))
    assert _payloads(P.all_sensors_job(spark, tables_dir)) == union


def test_stream_sensors_equal_batch_after_restart(spark, tables_dir):
    base = tempfile.mkdtemp(prefix="sensors-")
    responses = load(spark, tables_dir, "responses")
    targets = load(spark, tables_dir, "targets")
    bucket = F.pmod(F.xxhash64("url", "fetched_at"), F.lit(3))
    for i in range(3):
        responses.where(bucket == i).coalesce(1).write.mode("append").parquet(f"{base}/in")
        q = start_sensors(spark, f"{base}/in", targets, f"{base}/log", f"{base}/q",
                          f"{base}/cp", trigger="availableNow")
        q.awaitTermination()
    want = Counter()
    for job, _ in JOBS:
        want += _payloads(job(spark, tables_dir))
    assert _payloads(spark.read.parquet(f"{base}/log")) == want


def test_topics_parse_back(spark, tables_dir):
    targets = load(spark, tables_dir, "targets")
    topics = Q.topics_for_targets(targets).join(targets, "target_id")
    parsed = M.parse_topics(topics.select("topic")).select(
        "topic", *[F.col(t).alias(f"p_{t}") for t in M.TAGS])
    legal = r"\A[A-Za-z0-9_.-]+\z"
    rows = (topics.join(parsed, "topic")
            .where(F.coalesce(F.col("org").rlike(legal), F.lit(True)))
            .where(F.coalesce(F.col("name").rlike(legal), F.lit(True)))).collect()
    assert rows
    for r in rows:
        if r.source in ("dockerhub", "vagrantup"):
            assert (r.p_platform, r.p_org, r.p_image) == (r.source, r.org, r.name)
        elif r.source == "github":
            assert (r.p_platform, r.p_org, r.p_repo) == ("github", r.org, r.name)
        elif r.source == "reddit":
            assert (r.p_platform, r.p_org) == ("reddit", r.name)
        elif r.source == "distrowatch":
            assert (r.p_platform, r.p_org) == ("distrowatch", r.org)


def test_target_validation(spark):
    targets = spark.createDataFrame([
        ("a", "dockerhub", "o", None, None), ("b", "gitlab", "o", "n", None),
        ("c", "distrowatch", "x", None, "(bad"), ("d", "distrowatch", "x", None, "a|b"),
        ("e", "epel", "x", None, "(fine%"), ("f", "reddit", None, "s", None),
        ("g", "distrowatch", "(", None, ""),
    ], "target_id string, source string, org string, name string, query string")
    got = {r.target_id: r.reason for r in Q.validate_targets(targets).collect()}
    assert got == {"a": "no_url", "b": "unknown_source", "c": "bad_query", "g": "bad_query"}


def test_error_rate_adds_up(spark, tables_dir):
    rate = P.sensor_error_rate(spark, tables_dir).collect()
    targets, responses = load(spark, tables_dir, "targets"), load(spark, tables_dir, "responses")
    pairs = P.all_pairs(targets, responses)
    assert sum(r.pairs for r in rate) == pairs.count()
    assert sum(r.rejects for r in rate) == pairs.where("error is not null").count()
    assert all(0 <= r.reject_share <= 1 for r in rate)


def test_sensor_freshness_brute_force(spark, tables_dir):
    import datetime as dt
    targets, responses = load(spark, tables_dir, "targets"), load(spark, tables_dir, "responses")
    plan = {r.target_id: (r.source, r.url) for r in Q.request_plan(targets).collect()
            if r.source != "epel"}
    last_fetch = {}
    for r in responses.select("url", "fetched_at").collect():
        if r.url not in last_fetch or r.fetched_at > last_fetch[r.url]:
            last_fetch[r.url] = r.fetched_at
    last_good = {}
    for r in P.all_pairs(targets, responses).where("error is null").collect():
        if r.target_id not in last_good or r.fetched_at > last_good[r.target_id]:
            last_good[r.target_id] = r.fetched_at
    as_of = dt.datetime(2026, 12, 1)
    got = {r.target_id: r for r in P.sensor_freshness(spark, tables_dir).collect()}
    assert got.keys() == plan.keys()
    for tid, (source, url) in plan.items():
        r = got[tid]
        assert r.source == source and r.last_fetch == last_fetch.get(url)
        assert r.last_good == last_good.get(tid)
        if r.last_good is None:
            assert r.hours_since_good is None
        else:
            assert r.hours_since_good == (as_of - r.last_good) // dt.timedelta(hours=1)
