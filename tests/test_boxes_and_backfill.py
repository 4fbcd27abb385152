"""Unwatched boxes against plain Python, and the backfill of weekly hits against the history."""

import datetime as dt
import json

from tests.conftest import rows_of
from uptake.operators import boxes, weekly
from uptake.operators.requests import plan_requests
from uptake.plans import ingest, sensors
from uptake.sources.tables import load


def plain_unwatched(targets, plan, responses):
    watched = {(t.org, t.name) for t in targets if t.source == "vagrantup"}
    owners = {r.url: r.org for r in plan if r.source == "vagrantup"}
    seen = {}
    for r in responses:
        try:
            body = json.loads(r.body or "")
        except ValueError:
            continue
        if r.url not in owners or not isinstance(body, dict) or not isinstance(body.get("boxes"), list):
            continue
        names = {}
        for box in body["boxes"]:
            if isinstance(box, dict) and isinstance(box.get("name"), str):
                names.setdefault(box["name"], box.get("downloads"))
        for name, pulls in names.items():
            whole = type(pulls) is int and -2**63 <= pulls < 2**63
            seen.setdefault((owners[r.url], name), []).append((r.fetched_at, whole, pulls if whole else 0))
    return {(*key, min(at)[0], max(at)[0], max(at)[2] if max(at)[1] else None)
            for key, at in seen.items() if key not in watched}


def test_unwatched_boxes_of_landed_lists(spark, tables_dir):
    targets, responses = (load(spark, tables_dir, t) for t in ("targets", "responses"))
    want = plain_unwatched(targets.collect(), plan_requests(targets).collect(), responses.collect())
    got = [tuple(r) for r in sensors.unwatched_boxes(spark, tables_dir).collect()]
    assert want and len(got) == len(want) and set(got) == want


def test_unwatched_boxes_of_odd_lists(spark):
    # Box lists made up for the test.
    targets = spark.createDataFrame([("t1", "vagrantup", "alpha", "a8", None), ("t2", "vagrantup", "alpha", "a9", None),
                                     ("t3", "github", "alpha", "new", None), ("t4", "vagrantup", "beta", None, None)],
                                    "target_id string, source string, org string, name string, query string")
    url = {r.org: r.url for r in plan_requests(targets).where("source = 'vagrantup'").collect()}["alpha"]
    day = [dt.datetime(2026, 1, d) for d in range(1, 5)]

    def body(*boxes):
        return json.dumps({"boxes": boxes})

    rows = [(url, day[0], body({"name": "new", "downloads": 5}, {"name": "a8", "downloads": 1})),
            (url, day[2], body({"name": "new", "downloads": 7}, {"name": "new", "downloads": 99}, {"name": "A8", "downloads": "x"})),
            (url, day[2], body({"name": "new", "downloads": 6}, {"name": 4}, "text", {})), (url, day[3], "[1]"), (url, day[3], None),
            (url, day[3], '{"boxes": 3}'), ("https://example.org", day[3], body({"name": "other", "downloads": 1}))]
    responses = spark.createDataFrame(rows + rows[:2], "url string, fetched_at timestamp, body string")
    got = {tuple(r) for r in boxes.unwatched_boxes(targets, responses).collect()}
    assert got == {("alpha", "new", day[0], day[2], 7), ("alpha", "A8", day[2], day[2], None)}


def test_backfill_stores_the_whole_history(spark, tables_dir, tmp_path):
    store, log = str(tmp_path / "store"), str(tmp_path / "log")
    rows = ingest.weekly_hits_backfill_job(spark, tables_dir, store=store, log=log, quarantine=str(tmp_path / "quarantine"))
    history = weekly.weekly_hits_history(load(spark, tables_dir, "countme"), load(spark, tables_dir, "targets"))
    monday = dt.datetime(1970, 1, 5)
    want = [{"org": r.org, "image": r.version, "time": monday + dt.timedelta(weeks=r.weeknum), "value": float(r.hits)}
            for r in history.collect() if r.org is not None]
    columns = ["org", "image", "time", "value"]
    got = rows.where("org IS NOT NULL").select(columns).collect()
    # An org that no tag pattern takes leaves its points without tags.
    tagged = {r["org"] for r in got}
    assert tagged and rows_of(got, columns) == rows_of([r for r in want if r["org"] in tagged], columns)
    assert rows.count() == len(want) == spark.read.parquet(store).count() == spark.read.parquet(log).count()
    assert {r.field for r in rows.select("field").distinct().collect()} == {"hits"}
