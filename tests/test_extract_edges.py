"""Edge cases of the extractors on small rows built here (all values made up)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from uptake.operators import readings as X

T0 = dt.datetime(2026, 11, 2, 3, 4, 5, 678000)
TARGETS = "target_id string, source string, org string, name string, query string"
RESPONSES = "url string, fetched_at timestamp, body string"
HUB = "https://registry.hub.test/v2/repositories/o/i/"


def _pairs(spark, source, target, bodies, url):
    targets = spark.createDataFrame([target], TARGETS)
    responses = spark.createDataFrame(
        [(url, T0 + dt.timedelta(seconds=i), b) for i, b in enumerate(bodies)], RESPONSES)
    rows = X.source_readings(targets, responses, source).orderBy("fetched_at").collect()
    return rows


@pytest.mark.parametrize("body,error,pulls,stars", [
    ("not json", "bad_json", None, None),
    ("", "bad_json", None, None),
    (None, "bad_json", None, None),
    ("[1, 2]", "bad_json", None, None),
    ('{"pull_count": 1}', "missing_key", None, None),
    ('{"pull_count": 1, "star_count": null}', None, 1, None),
    ('{"pull_count": "x", "star_count": 1}', "bad_value", None, None),
    ('{"pull_count": true, "star_count": 1}', "bad_value", None, None),
    ('{"pull_count": 1.0, "star_count": 1}', "bad_value", None, None),
    ('{"pull_count": 1e3, "star_count": 1}', "bad_value", None, None),
    ('{"pull_count": 9223372036854775808, "star_count": 1}', "bad_value", None, None),
    ('{"pull_count": 5000000000, "star_count": 2, "other": "x"}', None, 5000000000, 2),
])
def test_image_counters(spark, body, error, pulls, stars):
    (r,) = _pairs(spark, "dockerhub", ("t", "dockerhub", "o", "i", None), [body], HUB)
    assert (r.error, r.pulls, r.stars) == (error, pulls, stars)
    assert r.ts == T0.replace(microsecond=0)


def test_identical_responses_count_once(spark):
    targets = spark.createDataFrame([("t", "dockerhub", "o", "i", None),
                                     ("u", "dockerhub", "o", "i", None)], TARGETS)
    body = '{"pull_count": 1, "star_count": 2}'
    responses = spark.createDataFrame([(HUB, T0, body), (HUB, T0, body),
                                       (HUB, T0, body.replace("2", "3"))], RESPONSES)
    rows = X.image_stats(targets, responses).collect()
    assert sorted((r.target_id, r.stars) for r in rows) == [
        ("t", 2), ("t", 3), ("u", 2), ("u", 3)]


@pytest.mark.parametrize("data,error,active", [
    ('{"subscribers": 10, "accounts_active_is_fuzzed": true, "active_user_count": 3}', None, None),
    ('{"subscribers": 10, "accounts_active_is_fuzzed": true}', None, None),
    ('{"subscribers": 10, "accounts_active_is_fuzzed": false, "active_user_count": 3}', None, 3),
    ('{"subscribers": 10, "accounts_active_is_fuzzed": null, "active_user_count": 3}', None, 3),
    ('{"subscribers": 10, "active_user_count": 3}', "missing_key", None),
    ('{"subscribers": 10, "accounts_active_is_fuzzed": false}', "missing_key", None),
    ('{"subscribers": 10, "accounts_active_is_fuzzed": "no", "active_user_count": 3}',
     "bad_value", None),
])
def test_community_fuzz_flag(spark, data, error, active):
    url = "https://forum.social.test/r/s/about.json"
    (r,) = _pairs(spark, "reddit", ("t", "reddit", None, "s", None),
                  ['{"data": ' + data + "}"], url)
    assert (r.error, r.active_users) == (error, active)
    if error is None:
        assert r.total_users == 10


@pytest.mark.parametrize("body,error,pulls", [
    ('{"boxes": [{"name": "b0", "downloads": 5}, {"name": "b1", "downloads": 7},'
     ' {"name": "b1", "downloads": -1}]}', None, 7),
    ('{"boxes": [{"name": "B1", "downloads": 5}]}', "not_found", None),
    ('{"other": 1}', "not_found", None),
    ('{"boxes": {"name": "b1"}}', "not_found", None),
    ('{"boxes": [{"name": "b1"}]}', "missing_key", None),
    ('{"boxes": [{"name": "b1", "downloads": "7"}]}', "bad_value", None),
    ('{"boxes": [{"name": "b1", "downloads": null}]}', None, None),
    ('[]', "bad_json", None),
])
def test_box_first_equal_name(spark, body, error, pulls):
    url = "https://boxes.vagrant.test/api/v1/user/o/"
    (r,) = _pairs(spark, "vagrantup", ("t", "vagrantup", "o", "b1", None), [body], url)
    assert (r.error, r.pulls) == (error, pulls)


@pytest.mark.parametrize("body,error,values", [
    ('[{"name": "unique_user_count", "value": -1}, {"name": "post_count", "value": 7},'
     ' {"name": "unique_user_count", "value": 12}, {"name": "daily_active_users", "value": 3},'
     ' {"name": "monthly_active_users", "value": 9}]', None, (12, 3, 9, None)),
    ("[]", None, (None, None, None, None)),
    ('[{"name": "unique_user_count"}]', "missing_key", None),
    ('[{"value": 3}]', "missing_key", None),
    ('[{"name": "unique_user_count", "value": 1.5}]', "bad_value", None),
    ('[{"name": "unique_user_count", "value": "x"}, {"name": "unique_user_count", "value": 4}]',
     None, (4, None, None, None)),
    ('[{"name": "post_count", "value": "x"}]', None, (None, None, None, None)),
    ('{"name": "x"}', "bad_json", None),
])
def test_chat_pivot(spark, body, error, values):
    url = "https://chat.test/api/v4/analytics/old?name=standard"
    (r,) = _pairs(spark, "mattermost", ("t", "mattermost", None, "chat.test", None), [body], url)
    assert r.error == error
    if values is not None:
        assert (r.total_users, r.active_users, r.monthly_active_users, r.banned_users) == values


def test_repo_ignores_look_alike_keys(spark):
    url = "https://api.code.test/repos/o/r"
    good = ('{"forks": 1, "open_issues_count": 2, "stargazers_count": 3, "subscribers_count": 4,'
            ' "watchers_count": -1, "forks_count": -1, "open_issues": -1, "watchers": -1}')
    rows = _pairs(spark, "github", ("t", "github", "o", "r", None),
                  [good, '{"message": "Not Found"}'], url)
    assert (rows[0].forks, rows[0].open_issues, rows[0].stars, rows[0].subscribers) == (1, 2, 3, 4)
    assert rows[1].error == "missing_key"


def _py_reason(source, body, name):
    """Reject reason of a pair by Python's json module (independent of Spark)."""
    import json
    try:
        doc = json.loads(body) if body else None
    except ValueError:
        doc = None

    def counter(obj, key):
        if not isinstance(obj, dict) or key not in obj:
            return "missing"
        v = obj[key]
        if v is None:
            return "null"
        if isinstance(v, int) and not isinstance(v, bool) and -(1 << 63) <= v < (1 << 63):
            return "ok"
        return "bad"

    def verdict(states):
        if "missing" in states:
            return "missing_key"
        return "bad_value" if "bad" in states else None

    if source == "mattermost":
        if not isinstance(doc, list):
            return "bad_json"
        if any(not isinstance(e, dict) or "name" not in e or "value" not in e for e in doc):
            return "missing_key"
        states = []
        for key in ("unique_user_count", "daily_active_users", "monthly_active_users",
                    "inactive_user_count"):
            last = [e for e in doc if e["name"] == key]
            if last:
                states.append(counter(last[-1], "value"))
        return "bad_value" if "bad" in states else None
    if not isinstance(doc, dict):
        return "bad_json"
    if source in X.FLAT_KEYS:
        return verdict([counter(doc, k) for _, k in X.FLAT_KEYS[source]])
    if source == "reddit":
        data = doc.get("data")
        flag_present = isinstance(data, dict) and "accounts_active_is_fuzzed" in data
        flag = data.get("accounts_active_is_fuzzed") if flag_present else None
        states = [counter(data, "subscribers")]
        if not flag_present:
            states.append("missing")
        elif not (flag is None or isinstance(flag, bool)):
            states.append("bad")
        elif not flag:
            states.append(counter(data, "active_user_count"))
        return verdict(states)
    if source == "vagrantup":
        boxes = doc.get("boxes")
        chosen = next((b for b in boxes if isinstance(b, dict) and b.get("name") == name
                       and isinstance(b.get("name"), str)), None) \
            if isinstance(boxes, list) else None
        if chosen is None:
            return "not_found"
        return verdict([counter(chosen, "downloads")])


@pytest.mark.parametrize("source", X.JSON_SOURCES)
def test_reasons_match_python_json(spark, tables_dir, source):
    from uptake.sources.tables import load
    targets, responses = load(spark, tables_dir, "targets"), load(spark, tables_dir, "responses")
    pairs = X.landed_pairs(targets, responses, [source]).select("target_id", "name", "url",
                                                                 "fetched_at", "body_id")
    bodies = responses.select("url", "fetched_at", "body",
                              F.sha2("body", 256).alias("body_id"))
    p, b = pairs.alias("p"), bodies.alias("b")
    joined = (p.join(b, (F.col("p.url") == F.col("b.url"))
                     & (F.col("p.fetched_at") == F.col("b.fetched_at"))
                     & F.col("p.body_id").eqNullSafe(F.col("b.body_id")))
              .select("p.target_id", "p.name", "p.fetched_at", "p.body_id", "b.body")
              .dropDuplicates(["target_id", "fetched_at", "body_id"]).collect())
    want = sorted((r.target_id, r.fetched_at, _py_reason(source, r.body, r.name)) for r in joined)
    got = sorted((r.target_id, r.fetched_at, r.error)
                 for r in X.source_readings(targets, responses, source).collect())
    assert got == want
