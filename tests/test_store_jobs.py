"""Store maintenance, streams and sources on rows and folders made here.

The points and weekly totals written here are made up for the tests.
"""

import datetime as dt
import os
import sqlite3
import tempfile
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import rows_of
from uptake import schemas
from uptake.operators import downloads as D
from uptake.operators import messages as M
from uptake.operators import series as S
from uptake.plans import ingest as I
from uptake.plans import store as P
from uptake.sources.sinks import write_series
from uptake.sources.tables import load, read_countme, read_store
from uptake.streaming.ingest import start_ingest
from uptake.streaming.levels import read_levels, start_latest_levels

T = dt.datetime(2026, 11, 2, 3, 4, 5)
ROW = "measurement string, host string, platform string, org string, image string, " \
      "repo string, field string, value double, time timestamp, seq bigint, date date"


def _rows(df):
    return rows_of([r.asDict() for r in df.collect()], df.columns)


def _point(field, value, seq, time=T, org="o"):
    return ("usage", "h", "dockerhub", org, "i", None, field, value, time, seq, time.date())


def test_resolve_last_write_wins(spark):
    df = spark.createDataFrame([_point("pulls", 1.0, 1), _point("stars", 2.0, 1),
                                _point("pulls", 3.0, 2), _point("pulls", 3.0, 2),
                                _point("pulls", 9.0, 2, org=None), _point("pulls", 8.0, 2, org=None),
                                _point("pulls", 5.0, 2, time=T.replace(year=2025))], ROW)
    got = {(r.org, r.field, r.time.year): (r.value, r.seq)
           for r in S.resolve_points(df).collect()}
    assert got == {("o", "pulls", 2026): (3.0, 2), ("o", "stars", 2026): (2.0, 1),
                   (None, "pulls", 2026): (9.0, 2), ("o", "pulls", 2025): (5.0, 2)}


point = st.tuples(st.sampled_from(["a", "b"]), st.sampled_from([None, "x"]),
                  st.integers(0, 3), st.integers(0, 4), st.integers(-3, 3))


@settings(max_examples=15, deadline=None)
@given(st.lists(point, min_size=1, max_size=30), st.randoms())
def test_resolve_ignores_replays_and_order(spark, points, rnd):
    rows = [("usage", "h", p, o, None, None, "f", float(v), T + dt.timedelta(seconds=t), s,
             T.date()) for p, o, t, s, v in points]
    shuffled = rows + rnd.sample(rows, len(rows) // 2)
    rnd.shuffle(shuffled)
    a = S.resolve_points(spark.createDataFrame(rows, ROW))
    b = S.resolve_points(spark.createDataFrame(shuffled, ROW))
    assert _rows(a) == _rows(b)


def test_read_range_is_half_open(spark):
    start, stop = dt.datetime(2026, 11, 10), dt.datetime(2026, 11, 20)
    df = spark.createDataFrame([_point("pulls", 1.0, 1, time=start),
                                _point("pulls", 2.0, 1, time=stop)], ROW)
    got = S.read_series(df, "usage", start, stop, {"platform": "dockerhub"}).collect()
    assert [r.time for r in got] == [start]


def test_downsample_reducers(spark):
    base = dt.datetime(2026, 11, 2, 3, 4)
    df = spark.createDataFrame([_point("pulls", v, 1, time=base + dt.timedelta(seconds=s))
                                for s, v in [(1, 5.0), (30, 1.0), (59, 3.0), (61, 7.0)]], ROW)
    for fn, want in [("last", [3.0, 7.0]), ("mean", [3.0, 7.0]), ("min", [1.0, 7.0]),
                     ("max", [5.0, 7.0])]:
        got = S.downsample(df, "1 minute", fn).orderBy("time").collect()
        assert [r.value for r in got] == want
        assert [r.time for r in got] == [base, base + dt.timedelta(minutes=1)]


def test_level_drops_across_days(spark):
    pts = [(dt.datetime(2026, 11, 1, 23), 10.0), (dt.datetime(2026, 11, 2, 1), 4.0),
           (dt.datetime(2026, 11, 2, 2), 6.0), (dt.datetime(2026, 11, 5), 5.0)]
    df = spark.createDataFrame([_point("pulls", v, 1, time=t) for t, v in pts], ROW)
    (r,) = S.level_drops(df).collect()
    assert (r.points, r.drops, r.max_drop, r.last_drop_time) == (4, 2, 6.0, pts[3][0])


def test_stale_snapshot_reasons(spark):
    as_of = dt.datetime(2026, 12, 1)
    manifest = spark.createDataFrame([
        ("empty", 0, as_of), ("fresh", 5, as_of - dt.timedelta(hours=24)),
        ("old", 5, as_of - dt.timedelta(hours=24, seconds=1)),
        ("future", 5, as_of + dt.timedelta(days=3)), ("unwanted", 5, as_of)],
        "url string, size_bytes bigint, modified_at timestamp")
    wanted = spark.createDataFrame([(u,) for u in ["missing", "empty", "fresh", "old",
                                                   "future", "Fresh"]], "url string")
    got = {r.url: r.reason for r in D.stale_snapshots(wanted, manifest, as_of).collect()}
    assert got == {"missing": "missing", "empty": "empty", "old": "expired", "Fresh": "missing"}


def test_merge_and_compaction_are_idempotent(spark, tables_dir):
    store = tempfile.mkdtemp(prefix="store-")
    write_series(load(spark, tables_dir, "series"), store, mode="overwrite")
    batch = load(spark, tables_dir, "messages").where(F.col("seq") % 3 == 0)
    once = _rows(P.merge_into_store(spark, store, batch))
    twice = _rows(P.merge_into_store(spark, store, batch))
    assert once == twice
    compacted = _rows(P.compact_store(spark, store))
    assert compacted == once == _rows(P.compact_store(spark, store))


def _files(store):
    return {(str(p.relative_to(store)), p.stat().st_mtime_ns) for p in Path(store).glob("measurement=*/*/*.parquet")}


def test_small_merge_leaves_other_folders_alone(spark, tables_dir, tmp_path):
    store = str(tmp_path / "store")
    write_series(load(spark, tables_dir, "series"), store)
    P.compact_store(spark, store)
    before = _files(store)
    P.compact_store(spark, store)
    assert _files(store) == before
    batch = load(spark, tables_dir, "messages").limit(40)
    rows, _ = M.ingest(batch)
    touched = {f"measurement={r.measurement}/date={r.date}" for r in rows.collect()}
    merged = _rows(P.merge_into_store(spark, store, batch))
    assert merged == _rows(S.resolve_points(load(spark, tables_dir, "series").unionByName(rows)))
    assert {f.rsplit("/", 1)[0] for f, _ in before ^ _files(store)} == touched
    # A writer that only appends leaves its folders to be settled by the next call.
    write_series(rows.withColumn("seq", F.col("seq") + 1), store)
    assert _rows(P.compact_store(spark, store).drop("seq")) == _rows(spark.createDataFrame([], ROW).drop("seq").unionByName(
        S.resolve_points(load(spark, tables_dir, "series").unionByName(rows).unionByName(
            rows.withColumn("seq", F.col("seq") + 1))).drop("seq")))


def test_stopped_merge_is_finished_by_the_next(spark, tables_dir, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    write_series(load(spark, tables_dir, "series"), store)
    old, batch = _rows(read_store(spark, store)), load(spark, tables_dir, "messages")

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopped, pytest.raises(RuntimeError):
        stopped.setattr(P, "overwrite_partitions", stop)
        P.merge_into_store(spark, store, batch)
    assert _rows(read_store(spark, store)) == old
    rows, _ = M.ingest(batch)
    assert _rows(P.compact_store(spark, store)) == _rows(S.resolve_points(load(spark, tables_dir, "series").unionByName(rows)))


def _land(df, folder, parts):
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    for i in range(parts):
        df.where(bucket == i).coalesce(1).write.mode("append").parquet(folder)
        yield i


def test_stream_ingest_equals_batch_across_restart(spark, tables_dir):
    base = tempfile.mkdtemp(prefix="stream-")
    log = load(spark, tables_dir, "messages")
    landing = f"{base}/log"
    steps = _land(log, landing, 3)
    next(steps)
    for _ in range(2):
        q = start_ingest(spark, landing, f"{base}/series", f"{base}/q", f"{base}/cp",
                         trigger="availableNow")
        q.awaitTermination()
        for _ in steps:
            pass
    batch, _ = M.ingest(log)
    assert _rows(read_store(spark, f"{base}/series").select(*schemas.SERIES_COLUMNS)) == \
        _rows(batch)


def test_latest_levels_stream_equals_batch(spark, tables_dir):
    base = tempfile.mkdtemp(prefix="levels-")
    series = load(spark, tables_dir, "series")
    landing = f"{base}/store"
    for _ in _land(series, landing, 3):
        q = start_latest_levels(spark, landing, f"{base}/out", f"{base}/cp",
                                trigger="availableNow")
        q.awaitTermination()
    want = S.latest_levels(series, dt.datetime(9999, 1, 1))
    assert _rows(read_levels(spark, f"{base}/out")) == _rows(want)


def test_sqlite_import_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="countme-")
    path = os.path.join(folder, "totals.db")
    rows = [("Nimbus Linux", "epel-9", 2969, 5, "9", "cloud", "x86_64", 1, "x86_64"),
            ("Nimbus Linux", "epel-9", 2969, 5, "9", "cloud", "x86_64", 1, "x86_64"),
            (None, None, 2968, None, None, None, None, None, None)]
    con = sqlite3.connect(path)
    con.execute("CREATE TABLE countme_totals (os_name TEXT, repo_tag TEXT, weeknum INT, "
                "hits INT, os_version TEXT, os_variant TEXT, os_arch TEXT, sys_age INT, "
                "repo_arch TEXT, extra TEXT)")
    con.executemany("INSERT INTO countme_totals VALUES (?,?,?,?,?,?,?,?,?,'x')", rows)
    con.commit()
    con.close()
    back = read_countme(spark, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    split = read_countme(spark, path, rows_per_partition=1)
    assert split.rdd.getNumPartitions() == 3
    assert sorted(map(tuple, split.collect()), key=repr) == sorted(rows, key=repr)
    out = I.import_countme(spark, path, os.path.join(folder, "parquet"))
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(rows, key=repr)


def test_level_drops_read_the_store_once(spark, tables_dir):
    plan = P.level_drop_report(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
