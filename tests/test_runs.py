"""Repeated runs on one log and store; strict JSON; made-up inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from uptake.functions.json import parse_body
from uptake.functions.ranking_html import ranking_rows_of
from uptake.operators.messages import line_protocol
from uptake.plans import ingest, sensors
from uptake.session import prepare
from uptake.sources.sinks import snapshot_name


@pytest.mark.parametrize("body,good", [
    ('{"a":1}', True), (' [1, 2]\n', True), ('{"a":1,"a":2}', True), ('{"a":1} trailing', False), ('{"a":1}{"b":2}', False),
    ('{"a":1}}', False), ('{"a":1}<html>', False), ('{"a":1},{"b":2}', False), ("1],[2", False), ("", False), (None, False)])
def test_json_must_be_the_whole_body(spark, body, good):
    prepare(spark)
    row = spark.createDataFrame([(body,)], "body string").select(F.to_json(parse_body("body")).alias("v")).first()
    assert (row.v is not None) == good
    if body == '{"a":1,"a":2}':
        assert row.v == '{"a":2}'


def test_each_run_stores_its_own_messages_once(spark, tmp_path):
    places = {k: f"{tmp_path}/{k}" for k in ("log", "store", "quarantine")}
    first = ingest.collect_and_store_job(spark, data_dir("sf0.001"), **places).count()
    second = ingest.collect_and_store_job(spark, data_dir("sf0.001"), **places).count()
    assert first == second > 0
    assert spark.read.parquet(places["store"]).count() == 2 * first


def test_later_runs_count_as_later(spark, tmp_path):
    runs = [sensors.epel_sensor_job(spark, data_dir("sf0.001"), log=f"{tmp_path}/log") for _ in range(2)]
    (_, last), (first, _) = (r.agg(F.min("seq"), F.max("seq")).first() for r in runs)
    assert first > last


def test_stray_end_tag_stays_within_its_table():
    row = ('<tr><th class="phr1">1</th><td class="phr2"><a>nimbus</a></td><td class="phr3">9</td></tr>')
    table = f'<table class="News"><tr><th class="Invert" colspan="3">Page Hit Ranking</th></tr></tr>{row}</table>'
    alone = ranking_rows_of(table)
    assert ranking_rows_of(f"<table><tr><td>{table}</td></tr></table>") == alone


def test_exact_numbers_and_times(spark):
    points = spark.createDataFrame([("m", "t", {}, {"f": float(2**60)}, dt.datetime(1970, 1, 1))],
                                   "measurement string, topic string, tags map<string,string>, "
                                   "fields map<string,double>, time timestamp")
    assert line_protocol(points).first().line == "m,topic=t f=1152921504606846976 0"
    east = dt.timezone(dt.timedelta(hours=2))
    assert snapshot_name(dt.datetime(2026, 12, 1, 0, 30, tzinfo=east)) == "20261130"
