"""Scheduled runs over landed responses: nothing is lost or published twice."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from uptake.operators import weekly as W
from uptake.plans import collection, sensors
from uptake.sources.tables import load

HOUR = dt.timedelta(hours=1)
TABLES = ["targets", "responses", "countme", "manifest"]


@pytest.fixture(scope="module")
def tables(spark):
    return [load(spark, data_dir("sf0.001"), name) for name in TABLES]


def polled(rows):
    return Counter((r.topic, r.payload) for r in rows if not r.topic.startswith("stats/usage/epel/"))


@pytest.fixture(scope="module")
def everything(spark):
    return polled(sensors.all_sensors_job(spark, data_dir("sf0.001")).collect())


def test_one_call_over_the_history(spark, tables, everything, tmp_path):
    targets, responses, countme, manifest = tables
    rows = sorted(collection.collect_runs(spark, *tables, str(tmp_path)).collect(), key=lambda r: r.seq)
    assert polled(rows) == everything
    assert len({r.seq for r in rows}) == len(rows)
    assert [r.run for r in rows] == sorted(r.run for r in rows)
    fetched = {r[0] for r in responses.select("fetched_at").collect()}
    runs = {t.replace(minute=0, second=0, microsecond=0) + HOUR for t in fetched}
    assert {r.run for r in rows} == runs
    hits = Counter((r.org, r.version, r.hits) for r in W.weekly_hits(countme, targets).collect())
    kinds = spark.createDataFrame(rows).select("*", F.get_json_object("payload", "$.ts").alias("ts")).orderBy("seq").collect()
    for run in sorted(runs)[::50]:
        own = [r for r in kinds if r.run == run]
        weekly = [r.topic.startswith("stats/usage/epel/") for r in own]
        assert weekly == sorted(weekly) and sum(weekly) == sum(hits.values())
        assert [r.ts for r in own] == sorted(r.ts for r in own)  # weekly hits are stamped with the run
        assert all(run - HOUR <= dt.datetime.fromisoformat(r.ts[:-1]) < run for r, w in zip(own, weekly) if not w)
    stale = {r.run: r.reason for r in spark.read.parquet(f"{tmp_path}/downloads").collect()}
    assert stale.keys() == runs
    rejects = spark.read.parquet(f"{tmp_path}/quarantine").drop("run", "org", "name")
    assert rejects.count() == sensors.split_rejects(spark, data_dir("sf0.001"), f"{tmp_path}/all").count()


def test_late_responses_and_repeated_calls(spark, tables, everything, tmp_path):
    targets, responses, countme, manifest = tables
    late = F.pmod(F.xxhash64("url", "fetched_at"), F.lit(5)) == 0
    middle = F.col("fetched_at") < "2026-11-20"
    out, found, last = str(tmp_path), [], dt.datetime.min
    for landed in responses.where(middle & ~late), responses.where(~late), responses, responses:
        rows = collection.collect_runs(spark, targets, landed, countme, manifest, out).collect()
        assert all(r.run > last for r in rows)
        last = max((r.run for r in rows), default=last)
        found.append(rows)
    assert not found[-1] and all(found[:-1])
    assert polled(r for rows in found for r in rows) == everything
    log = spark.read.parquet(f"{out}/messages").collect()
    assert polled(log) == everything and len({r.seq for r in log}) == len(log)


def test_a_stopped_call_is_made_good(spark, tables, everything, tmp_path, monkeypatch):
    write = collection._write_runs

    def stop_before_record(rows, path):
        if path.endswith("published"):
            raise RuntimeError("stopped")
        write(rows, path)

    with monkeypatch.context() as stopped, pytest.raises(RuntimeError):
        stopped.setattr(collection, "_write_runs", stop_before_record)
        collection.collect_runs(spark, *tables, str(tmp_path))
    collection.collect_runs(spark, *tables, str(tmp_path))
    assert polled(spark.read.parquet(f"{tmp_path}/messages").collect()) == everything


def test_numbers_follow_the_order_across_parts(spark):
    rows = spark.range(5000).select(F.timestamp_seconds(F.col("id") % 3 * 3600).alias("run"), (F.col("id") % 700).alias("place"),
                                    F.col("id").cast("string").alias("topic"), F.lit("p").alias("payload"))
    got = sorted(collection.number_in_order(rows).collect(), key=lambda r: r.seq)
    for run in range(3):
        own = [r for r in got if r.seq // 3_600_000_000 == run]
        assert [r.seq % 3_600_000_000 for r in own] == list(range(len(own)))
        assert [int(r.topic) % 700 for r in own] == sorted(int(r.topic) % 700 for r in own)
