"""Readings of the five JSON sources, and their rejects.

A target and a distinct landed response at its URL form a *pair*.  Each
pair yields either a reading (counters plus ``ts``) or a reject reason.
Bodies are parsed once per response row and reduced to their counters
before the join to the fetch plan, so no shuffle carries a body: identical
response rows are told by a SHA-256 of it.

Reject reasons, first applicable wins: ``bad_json`` (NULL, empty or
malformed body, or the wrong top-level shape), ``missing_key`` (a required
key absent), ``bad_value`` (a required counter that is not a 64-bit JSON
integer or null), ``not_found`` (no matching box).
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.functions.json import (
    BAD, MISSING, array_of, counter_status, counter_value, get_as, get_variant,
    is_json_object, json_kind, parse_body,
)
from uptake.operators.filters import keep_rows
from uptake.operators.requests import is_url_of, plan_requests

JSON_SOURCES = ("dockerhub", "github", "reddit", "vagrantup", "mattermost")

# Reading columns of each source, in payload order.
COUNTERS = {
    "dockerhub": ["pulls", "stars"],
    "github": ["forks", "open_issues", "stars", "subscribers"],
    "reddit": ["total_users", "active_users"],
    "vagrantup": ["pulls"],
    "mattermost": ["total_users", "active_users", "monthly_active_users",
                   "banned_users"],
    "distrowatch": ["rank", "hits"],
}

# Flat objects: reading column <- required key of the body.
FLAT_KEYS = {
    "dockerhub": [("pulls", "pull_count"), ("stars", "star_count")],
    "github": [("forks", "forks"), ("open_issues", "open_issues_count"),
               ("stars", "stargazers_count"),
               ("subscribers", "subscribers_count")],
}

# Chat analytics names pivoted to reading columns.
CHAT_NAMES = [("total_users", "unique_user_count"),
              ("active_users", "daily_active_users"),
              ("monthly_active_users", "monthly_active_users"),
              ("banned_users", "inactive_user_count")]

PAIR_COLUMNS = ["target_id", "source", "org", "name", "url", "fetched_at"]


def _any(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(False))
    return out


def landed_pairs(targets: DataFrame, responses: DataFrame, sources,
                 endpoints: dict | None = None) -> DataFrame:
    """Targets of ``sources`` joined to the responses landed at their URL.

    Adds ``body_id`` (SHA-256 of the body, the identity of a response row
    together with url and fetched_at) and, for each source, a column of its
    name with what the body says (see ``reading_exprs``).
    """
    plan = (plan_requests(targets, endpoints)
            .where(F.col("source").isin(*sources))
            .select("target_id", "source", "org", "name", "url"))
    at = {s: is_url_of(F.col("url"), s, endpoints) for s in sources}
    # Only bodies that some source may want are hashed and parsed.
    landed = (responses.where(reduce(or_, at.values()))
              .select("url", "fetched_at",
                      F.sha2(F.col("body"), 256).alias("body_id"),
                      parse_body("body").alias("doc")))
    if "mattermost" in sources:
        landed = landed.withColumn("records", F.when(at["mattermost"], array_of("doc")))
    counts = landed.select("url", "fetched_at", "body_id",
                           *[F.when(at[s], _said(s)).alias(s) for s in sources])
    return counts.join(plan, "url")


def _flat(source: str, doc: Column):
    keys = FLAT_KEYS[source]
    status = [counter_status(doc, f"$.{k}") for _, k in keys]
    values = {col: counter_value(doc, f"$.{k}") for col, k in keys}
    error = (F.when(~is_json_object(doc), F.lit("bad_json"))
             .when(_any([s == MISSING for s in status]), F.lit("missing_key"))
             .when(_any([s == BAD for s in status]), F.lit("bad_value")))
    return values, error


def _community(doc: Column):
    subs = counter_status(doc, "$.data.subscribers")
    flag = get_variant(doc, "$.data.accounts_active_is_fuzzed")
    kind = json_kind(flag)
    fuzzed = (kind == "BOOLEAN") & get_as(flag, "$", "boolean")
    flag_ok = (kind == "BOOLEAN") | (kind == "VOID")
    needs_count = flag.isNotNull() & flag_ok & ~F.coalesce(fuzzed, F.lit(False))
    count = counter_status(doc, "$.data.active_user_count")
    missing = _any([subs == MISSING, flag.isNull(), needs_count & (count == MISSING)])
    bad = _any([subs == BAD, flag.isNotNull() & ~flag_ok,
                needs_count & (count == BAD)])
    values = {"total_users": counter_value(doc, "$.data.subscribers"),
              "active_users": F.when(needs_count,
                                     counter_value(doc, "$.data.active_user_count"))}
    error = (F.when(~is_json_object(doc), F.lit("bad_json"))
             .when(missing, F.lit("missing_key"))
             .when(bad, F.lit("bad_value")))
    return values, error


def _string_at(x: Column, path: str) -> Column:
    v = get_variant(x, path)
    return F.when(json_kind(v) == "STRING", get_as(v, "$", "string"))


def box_list(doc: Column) -> Column:
    """Name and downloads of each element of ``boxes``."""
    return F.transform(array_of(doc, "$.boxes"), lambda b: F.struct(
        _string_at(b, "$.name").alias("name"),
        counter_status(b, "$.downloads").alias("status"),
        counter_value(b, "$.downloads").alias("pulls")))


def _box(said: Column, chosen: Column):
    """Counters of the first box whose name equals the target's exactly."""
    error = (F.when(said["error"].isNotNull(), said["error"])
             .when(chosen.isNull(), F.lit("not_found"))
             .when(chosen["status"] == MISSING, F.lit("missing_key"))
             .when(chosen["status"] == BAD, F.lit("bad_value")))
    return {"pulls": chosen["pulls"]}, error


def _named(key: str):
    """Predicate on an array element: its ``name`` is ``key``."""
    return lambda e: get_as(e, "$.name", "string") == key


def _chat(records: Column):
    incomplete = F.exists(records, lambda e: get_variant(e, "$.name").isNull()
                          | get_variant(e, "$.value").isNull())
    values, bad = {}, []
    for col, key in CHAT_NAMES:
        last = F.try_element_at(F.filter(records, _named(key)), F.lit(-1))
        values[col] = F.when(last.isNotNull(), counter_value(last, "$.value"))
        bad.append(last.isNotNull() & (counter_status(last, "$.value") == BAD))
    error = (F.when(records.isNull(), F.lit("bad_json"))
             .when(F.coalesce(incomplete, F.lit(False)), F.lit("missing_key"))
             .when(_any(bad), F.lit("bad_value")))
    return values, error


def _said(source: str) -> Column:
    """What a body says, without regard to a target: the source's counters and
    ``error``, or all boxes of an owner."""
    doc = F.col("doc")
    if source == "vagrantup":
        return F.struct(box_list(doc).alias("boxes"),
                        F.when(~is_json_object(doc), F.lit("bad_json")).alias("error"))
    if source in FLAT_KEYS:
        values, error = _flat(source, doc)
    elif source == "reddit":
        values, error = _community(doc)
    elif source == "mattermost":
        values, error = _chat(F.col("records"))
    else:
        raise ValueError(f"not a JSON source: {source}")
    return F.struct(*[values[c].alias(c) for c in COUNTERS[source]], error.alias("error"))


def with_box(pairs: DataFrame) -> DataFrame:
    """Add the target's own box as ``box``, where the pairs have boxes."""
    if "vagrantup" not in pairs.columns:
        return pairs
    own = F.filter(F.col("vagrantup.boxes"), lambda b: b["name"] == F.col("name"))
    return pairs.withColumn("box", F.try_element_at(own, F.lit(1)))


def reading_exprs(source: str):
    """Counter columns and reject reason of one source, over the columns of
    ``landed_pairs`` and ``with_box``."""
    said = F.col(source)
    if source == "vagrantup":
        return _box(said, F.col("box"))
    return {c: said[c] for c in COUNTERS[source]}, said["error"]


def source_readings(targets: DataFrame, responses: DataFrame, source: str,
                    endpoints: dict | None = None) -> DataFrame:
    """All pairs of one source with counters, ``ts`` and ``error``.

    Identical response rows count once per target.
    """
    pairs = with_box(landed_pairs(targets, responses, [source], endpoints))
    values, error = reading_exprs(source)
    out = pairs.select(
        *PAIR_COLUMNS, "body_id",
        F.date_trunc("second", "fetched_at").alias("ts"),
        *[F.when(error.isNull(), values[c]).alias(c) for c in COUNTERS[source]],
        error.alias("error"))
    # Every column is a function of the target and the response row, so a
    # distinct over all of them removes exactly the identical response rows;
    # it plans as a hash aggregate, where a subset de-duplication would sort.
    return out.distinct()


def readings(targets: DataFrame, responses: DataFrame, source: str,
             endpoints: dict | None = None) -> DataFrame:
    """Good readings of one JSON source: one row per target and distinct response."""
    return (keep_rows(source_readings(targets, responses, source, endpoints),
                      F.col("error").isNull())
            .select("target_id", "fetched_at", "ts", *COUNTERS[source]))


def image_stats(targets, responses, endpoints=None):
    """Pull and star counts of container-image targets."""
    return readings(targets, responses, "dockerhub", endpoints)


def repo_stats(targets, responses, endpoints=None):
    """Fork, open-issue, star and subscriber counts of code repositories."""
    return readings(targets, responses, "github", endpoints)


def community_stats(targets, responses, endpoints=None):
    """Subscriber and (unless fuzzed) active-user counts of forum communities."""
    return readings(targets, responses, "reddit", endpoints)


def box_stats(targets, responses, endpoints=None):
    """Downloads of a box, from the first equal name in its owner's box list."""
    return readings(targets, responses, "vagrantup", endpoints)


def chat_stats(targets, responses, endpoints=None):
    """User counts of chat servers, pivoted from their analytics list."""
    return readings(targets, responses, "mattermost", endpoints)


def all_json_readings(targets: DataFrame, responses: DataFrame,
                      sources=JSON_SOURCES, endpoints: dict | None = None) -> DataFrame:
    """Every pair of several JSON sources in one pass over the responses.

    Returns the pair columns, ``ts``, ``error`` and ``payload``: the flat
    JSON object of the reading's counters (NULL ones left out) and ``ts``,
    so that all sources share one schema.
    """
    from uptake.functions.columns import format_ts
    pairs = with_box(landed_pairs(targets, responses, sources, endpoints))
    src = F.col("source")
    ts = F.date_trunc("second", "fetched_at")
    error, payload = None, None
    for s in sources:
        values, err = reading_exprs(s)
        doc = F.to_json(F.struct(*[values[c].alias(c) for c in COUNTERS[s]],
                                 format_ts(ts).alias("ts")))
        error = F.when(src == s, err) if error is None else error.when(src == s, err)
        payload = (F.when(src == s, doc) if payload is None
                   else payload.when(src == s, doc))
    out = pairs.select(
        *PAIR_COLUMNS, "body_id", ts.alias("ts"),
        error.alias("error"),
        F.when(error.isNull(), payload).alias("payload"))
    # Every column is a function of the target and the response row, so a
    # distinct over all of them removes exactly the identical response rows;
    # it plans as a hash aggregate, where a subset de-duplication would sort.
    return out.distinct()


def rejects_of(pairs: DataFrame) -> DataFrame:
    """Pairs that yield no reading, with their reason."""
    return (keep_rows(pairs, F.col("error").isNotNull())
            .select("target_id", "source", "url", "fetched_at", "error"))


# Reference SQL (DuckDB): the good readings of each JSON source, typed with
# DuckDB's own JSON reader.  A positive integer reads as UBIGINT there, so a
# counter is a BIGINT, or a UBIGINT within the signed 64-bit range.
def _kind_sql(doc: str, path: str) -> str:
    return f"json_type({doc}, '{path}')"


def _ok_sql(doc: str, path: str) -> str:
    k = _kind_sql(doc, path)
    return (f"({k} = 'BIGINT' OR ({k} = 'UBIGINT' AND "
            f"TRY_CAST(CAST(json_extract({doc}, '{path}') AS VARCHAR) AS HUGEINT) "
            f"<= 9223372036854775807))")


def _value_sql(doc: str, path: str) -> str:
    return (f"CASE WHEN {_ok_sql(doc, path)} THEN "
            f"TRY_CAST(CAST(json_extract({doc}, '{path}') AS VARCHAR) AS BIGINT) END")


def _bad_sql(doc: str, path: str) -> str:
    k = _kind_sql(doc, path)
    return f"({k} IS NOT NULL AND {k} <> 'NULL' AND NOT {_ok_sql(doc, path)})"


def _pairs_sql(source: str, url: str) -> str:
    return f"""
t AS (SELECT target_id, org, name, {url} AS url FROM targets WHERE source = '{source}'),
r AS (SELECT DISTINCT url, fetched_at, body FROM responses),
p AS (SELECT t.target_id, t.name, r.fetched_at,
             CASE WHEN json_valid(r.body) THEN CAST(r.body AS JSON) END AS doc
      FROM t JOIN r ON r.url = t.url)"""


def _flat_sql(source: str, url: str) -> str:
    keys = FLAT_KEYS[source]
    missing = " OR ".join(f"{_kind_sql('doc', '$.' + k)} IS NULL" for _, k in keys)
    bad = " OR ".join(_bad_sql("doc", "$." + k) for _, k in keys)
    cols = ", ".join(f"{_value_sql('doc', '$.' + k)} AS {c}" for c, k in keys)
    return f"""
WITH {_pairs_sql(source, url)}
SELECT target_id, fetched_at, date_trunc('second', fetched_at) AS ts, {cols}
FROM p
WHERE doc IS NOT NULL AND json_type(doc) = 'OBJECT' AND NOT ({missing}) AND NOT ({bad})
"""


IMAGE_STATS_SQL = _flat_sql(
    "dockerhub", "'https://registry.hub.test/v2/repositories/' || org || '/' || name || '/'")
REPO_STATS_SQL = _flat_sql("github", "'https://api.code.test/repos/' || org || '/' || name")

_FLAG = "json_type(doc, '$.data.accounts_active_is_fuzzed')"
_NEEDS_COUNT = (f"({_FLAG} = 'NULL' OR ({_FLAG} = 'BOOLEAN' AND "
                f"NOT CAST(json_extract(doc, '$.data.accounts_active_is_fuzzed') AS BOOLEAN)))")
COMMUNITY_STATS_SQL = f"""
WITH {_pairs_sql('reddit', "'https://forum.social.test/r/' || name || '/about.json'")}
SELECT target_id, fetched_at, date_trunc('second', fetched_at) AS ts,
       {_value_sql('doc', '$.data.subscribers')} AS total_users,
       CASE WHEN {_NEEDS_COUNT} THEN {_value_sql('doc', '$.data.active_user_count')} END
           AS active_users
FROM p
WHERE doc IS NOT NULL AND json_type(doc) = 'OBJECT'
  AND {_kind_sql('doc', '$.data.subscribers')} IS NOT NULL AND {_FLAG} IS NOT NULL
  AND NOT (coalesce({_NEEDS_COUNT}, false)
           AND {_kind_sql('doc', '$.data.active_user_count')} IS NULL)
  AND NOT {_bad_sql('doc', '$.data.subscribers')}
  AND {_FLAG} IN ('BOOLEAN', 'NULL')
  AND NOT (coalesce({_NEEDS_COUNT}, false) AND {_bad_sql('doc', '$.data.active_user_count')})
"""

BOX_STATS_SQL = f"""
WITH {_pairs_sql('vagrantup', "'https://boxes.vagrant.test/api/v1/user/' || org || '/'")},
c AS (SELECT target_id, fetched_at,
             CASE WHEN json_type(doc, '$.boxes') = 'ARRAY' THEN
               list_filter(CAST(json_extract(doc, '$.boxes[*]') AS JSON[]),
                           lambda b: json_type(b, '$.name') = 'VARCHAR'
                                AND json_extract_string(b, '$.name') = name)[1] END AS box
      FROM p WHERE doc IS NOT NULL AND json_type(doc) = 'OBJECT')
SELECT target_id, fetched_at, date_trunc('second', fetched_at) AS ts,
       {_value_sql('box', '$.downloads')} AS pulls
FROM c
WHERE box IS NOT NULL AND {_kind_sql('box', '$.downloads')} IS NOT NULL
  AND NOT {_bad_sql('box', '$.downloads')}
"""


def _chat_last(key: str) -> str:
    return (f"list_filter(arr, lambda e: json_extract_string(e, '$.name') = '{key}')[-1]")


CHAT_STATS_SQL = f"""
WITH {_pairs_sql('mattermost', "'https://' || name || '/api/v4/analytics/old?name=standard'")},
c AS (SELECT target_id, fetched_at, CAST(json_extract(doc, '$[*]') AS JSON[]) AS arr
      FROM p WHERE doc IS NOT NULL AND json_type(doc) = 'ARRAY'),
l AS (SELECT target_id, fetched_at,
             coalesce(list_bool_or(list_transform(arr, lambda e: json_extract(e, '$.name') IS NULL
                                               OR json_extract(e, '$.value') IS NULL)), false)
                 AS incomplete,
             {', '.join(f"{_chat_last(k)} AS {c}" for c, k in CHAT_NAMES)}
      FROM c)
SELECT target_id, fetched_at, date_trunc('second', fetched_at) AS ts,
       {', '.join(f"{_value_sql(c, '$.value')} AS {c}" for c, _ in CHAT_NAMES)}
FROM l
WHERE NOT incomplete
  AND NOT ({' OR '.join(f"coalesce({c} IS NOT NULL AND {_bad_sql(c, '$.value')}, false)"
                        for c, _ in CHAT_NAMES)})
"""
