"""Routing, tagging, decoding and line protocol on messages built here.

Topics and payloads are made up for the tests, including the deliberately
broken ones (``{oops``, bad times).
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from uptake.functions.columns import number_text_sql
from uptake.operators import messages as M

SCHEMA = "topic string, payload string, seq bigint"
PAY = '{"pulls": 5, "ts": "2024-01-02T03:04:05Z"}'

TOPICS = [
    ("stats/usage/dockerhub/org1/img-1.0", "usage", ("dockerhub", "org1", "img-1.0", None)),
    ("stats/usage/epel/alpha/all", "usage", ("epel", "alpha", "all", None)),
    ("stats/social/chat.example.org", "social", ("chat.example.org", None, None, None)),
    ("stats/social/reddit/Sub_1", "social", ("reddit", "Sub_1", None, None)),
    ("stats/social/distrowatch/alpha", "social", ("distrowatch", "alpha", None, None)),
    ("stats/social/github/org1/repo1", "social", ("github", "org1", None, "repo1")),
    ("stats/social/chat.example.org:8065", "social", (None, None, None, None)),
    ("stats/usage/dockerhub//img", "usage", (None, None, None, None)),
    ("stats/social/other/x", None, None),
    ("stats/social/github/org1", None, None),
    ("stats/usage/a/b", None, None),
    ("Stats/usage/a/b/c", None, None),
    ("stats/usage/a/b/c/", None, None),
]


def test_route_and_tags(spark):
    msgs = spark.createDataFrame([(t, PAY, i) for i, (t, _, _) in enumerate(TOPICS)], SCHEMA)
    routed = {r.topic: r.measurement for r in M.route(msgs).collect()}
    tags = {r.topic: (r.platform, r.org, r.image, r.repo)
            for r in M.parse_topics(msgs).collect()}
    for topic, measurement, expected in TOPICS:
        assert routed.get(topic) == measurement, topic
        if measurement:
            assert tags[topic] == expected, topic


@pytest.mark.parametrize("payload,error,fields", [
    ('{"pulls": 5, "ts": "2024-01-02T03:04:05Z"}', None, {"pulls": 5.0}),
    ('{"a": 1, "b": "12", "c": true, "d": null, "e": {"x": 1}, "f": [1], "g": 2.5,'
     ' "ts": "2024-01-02T03:04:05Z"}', None, {"a": 1.0, "g": 2.5}),
    ('{"ts": "2024-01-02T03:04:05Z"}', "no_fields", None),
    ('{"pulls": 5}', "bad_ts", None),
    ('{"pulls": 5, "ts": "2024-01-02 03:04:05"}', "bad_ts", None),
    ('{"pulls": 5, "ts": "2024-01-02T03:04:05.5Z"}', "bad_ts", None),
    ('{"pulls": 5, "ts": "2024-02-30T03:04:05Z"}', "bad_ts", None),
    ('{"pulls": 5, "ts": 17}', "bad_ts", None),
    ("null", "bad_json", None), ("[]", "bad_json", None), ("{oops", "bad_json", None),
])
def test_decode(spark, payload, error, fields):
    msgs = spark.createDataFrame([("stats/usage/a/b/c", payload, 1)], SCHEMA)
    rows = M.decode_payloads(msgs).collect()
    if error:
        assert [(r.error, r.field, r.time) for r in rows] == [(error, None, None)]
    else:
        assert {r.field: r.value for r in rows} == fields
        assert {r.time for r in rows} == {dt.datetime(2024, 1, 2, 3, 4, 5)}


def test_points_keep_repeats_and_late_times(spark):
    late = '{"pulls": 1, "ts": "2023-01-02T03:04:05Z"}'
    msgs = spark.createDataFrame([("stats/usage/a/b/c", PAY, 1), ("stats/usage/a/b/c", PAY, 1),
                                  ("stats/usage/a/b/c", late, 2)], SCHEMA)
    pts = M.ingest_points(msgs).collect()
    assert len(pts) == 3
    assert pts[0].tags == {"host": M.DEFAULT_HOST, "platform": "a", "org": "b", "image": "c"}
    assert min(p.time for p in pts) == dt.datetime(2023, 1, 2, 3, 4, 5)


VALUES = [12345678.0, 1e22, -3.0, 0.1, 1.5e-7, 123.456, 2.82879384806159e17 + 0.5,
          1 / 3, -2.5e-10, 99999999999999.98, 5e-324]


def _plain(v: float) -> str:
    from decimal import Decimal
    if v == int(v) and abs(v) < 1e37:
        return str(int(v))
    return format(Decimal(repr(v)), "f")


def test_number_text_is_shortest_plain(spark):
    df = spark.createDataFrame([(v,) for v in VALUES], "v double")
    got = [r.t for r in df.select(F.expr(number_text_sql("v")).alias("t")).collect()]
    assert got == [_plain(v) for v in VALUES]
    assert all(float(t) == v for t, v in zip(got, VALUES))


def test_line_protocol(spark):
    msgs = spark.createDataFrame(
        [("stats/usage/dockerhub/org1/img", '{"stars": 2, "pulls": 12345678, "ts":'
          ' "2024-01-02T03:04:05Z"}', 1)], SCHEMA)
    (line,) = [r.line for r in M.export_lines(msgs).collect()]
    assert line == ("usage,host=monitor.example.org,image=img,org=org1,platform=dockerhub,"
                    "topic=stats/usage/dockerhub/org1/img pulls=12345678,stars=2 "
                    "1704164645000000000")


def test_line_protocol_escapes(spark):
    pts = spark.createDataFrame(
        [("m x,y", "t", {"k ey": "v,a=l"}, {"f=1": 0.5}, dt.datetime(1970, 1, 1))],
        "measurement string, topic string, tags map<string,string>, "
        "fields map<string,double>, time timestamp")
    (line,) = [r.line for r in M.line_protocol(pts).collect()]
    assert line == r"m\ x\,y,k\ ey=v\,a\=l,topic=t f\=1=0.5 0"


def _unescape_split(text, sep):
    parts, cur, i = [], "", 0
    while i < len(text):
        ch = text[i]
        if ch == "\\" and i + 1 < len(text):
            cur += text[i + 1]
            i += 2
            continue
        if ch == sep:
            parts.append(cur)
            cur = ""
        else:
            cur += ch
        i += 1
    parts.append(cur)
    return parts


def _split_raw(text, sep):
    """Split on unescaped ``sep``, keeping escapes for the next level."""
    parts, cur, i = [], "", 0
    while i < len(text):
        if text[i] == "\\" and i + 1 < len(text):
            cur += text[i:i + 2]
            i += 2
            continue
        if text[i] == sep:
            parts.append(cur)
            cur = ""
        else:
            cur += text[i]
        i += 1
    parts.append(cur)
    return parts


def test_line_protocol_round_trip(spark, tables_dir):
    from uptake.sources.tables import load
    log = load(spark, tables_dir, "messages")
    pts = M.points_with_errors(log).where("error is null")
    want = sorted((p.measurement, tuple(sorted(
        {"host": p.host, "topic": p.topic, **{t: p[t] for t in M.TAGS if p[t] is not None}}
        .items())), tuple(sorted(p.fields.items())), p.time) for p in pts.collect())
    got = []
    for (line,) in M.export_lines(log).collect():
        head, fields, nanos = _split_raw(line, " ")
        key = _split_raw(head, ",")
        tags = tuple(tuple(_unescape_split(t, "=")) for t in key[1:])
        assert [k for k, _ in tags] == sorted(k for k, _ in tags)
        tags = tuple(sorted(tags))
        pairs = [_unescape_split(f, "=") for f in _split_raw(fields, ",")]
        fs = tuple(sorted((k, float(v)) for k, v in pairs))
        assert all("e" not in v.lower() for _, v in pairs)
        t = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=int(nanos) // 1000)
        got.append((_unescape_split(key[0], ",")[0], tags, fs, t))
    assert sorted(got) == want
