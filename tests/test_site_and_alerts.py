"""Ingest by a site's own settings, and alerts on targets without good readings."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from tests.conftest import data_dir
from uptake.operators import messages as M
from uptake.operators.requests import plan_requests
from uptake.plans import ingest, sensors
from uptake.sources.tables import load


def keyed(rows):
    return sorted((r.measurement, sorted(r.tags.items()), r.field, r.value, r.time, r.seq) for r in rows)


def test_default_settings_equal_the_plain_ingest(spark):
    folder = data_dir("sf0.001")
    site = ingest.site_ingest_job(spark, folder, subscriptions=M.SUBSCRIPTIONS, keep=("usage", "social"), global_tags={})
    plain = ingest.ingest_batch_job(spark, folder).withColumn("tags", M.tag_map())
    assert keyed(site.collect()) == keyed(plain.collect())


def test_site_settings(spark, tmp_path):
    good = '{"pulls":5,"ts":"2026-11-02T03:04:05Z"}'  # messages made up for the test
    topics = ["stats/usage/dockerhub/o/i", "stats/usage/vagrantup/o/b", "stats/social/reddit", "stats/other/x"]
    rows = [(t, good, n) for n, t in enumerate(topics)] + [(topics[0], "broken", 9), (topics[1], "broken", 10), (topics[0], good, 0)]
    spark.createDataFrame(rows, "topic string, payload string, seq bigint").write.parquet(f"{tmp_path}/messages.parquet")
    places = {"store": f"{tmp_path}/store", "quarantine": f"{tmp_path}/quarantine"}
    got = [(r.measurement, r.seq, r.tags) for r in ingest.site_ingest_job(spark, str(tmp_path), "h", **places).collect()]
    image = ("images", 0, {"host": "h", "site": "north", "platform": "dockerhub", "org": "o", "image": "i"})
    social = ("social", 2, {"host": "h", "site": "north", "platform": "reddit", "org": "unknown"})
    assert sorted(got, key=lambda r: r[1]) == [image, image, social]
    assert spark.read.parquet(places["store"]).count() == 3
    assert [(r.seq, r.error) for r in spark.read.parquet(places["quarantine"]).collect()] == [(9, "bad_json")]
    both = ingest.site_ingest_job(spark, str(tmp_path), keep=("images", "usage")).collect()
    assert sorted((r.measurement, r.seq) for r in both) == [("images", 0)] * 2 + [("usage", 0)] * 2 + [("usage", 1)]


def test_alerts_against_a_plain_count(spark, tables_dir):
    as_of, day = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc), dt.timedelta(hours=24)
    targets, responses = load(spark, tables_dir, "targets"), load(spark, tables_dir, "responses")
    seconds = F.unix_micros("fetched_at").alias("at")
    end, micros = int(as_of.timestamp()) * 10**6, int(day.total_seconds()) * 10**6
    fetched, good = defaultdict(set), defaultdict(list)
    for r in responses.select("url", seconds, "body").collect():
        if r.at < end:
            fetched[r.url].add((r.at, r.body))
    for r in sensors.all_pairs(targets, responses).where("error IS NULL").select("target_id", seconds).collect():
        if r.at < end:
            good[r.target_id].append(r.at)
    want = {}
    for t in plan_requests(targets).where("source <> 'epel'").collect():
        last = max(good[t.target_id], default=-1)
        if fetched[t.url] and max(fetched[t.url])[0] >= end - micros > last:
            want[t.target_id] = sum(at > last for at, _ in fetched[t.url])
    got = {r.target_id: r.failed_fetches for r in sensors.sensor_freshness_alerts(spark, tables_dir).collect()}
    assert got == want and want
