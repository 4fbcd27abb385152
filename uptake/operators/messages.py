"""From the message log to stored points.

``route`` assigns each message a measurement by topic subscription,
``decode`` turns its JSON payload into numeric fields and an event time,
``topic_tags`` derives the series tags from the topic's levels and
``ingest`` chains them into points, then one series row per field.  Every
step is a narrow, per-row transformation: ingesting needs no shuffle, so it
runs unchanged on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake import schemas
from uptake.functions.columns import number_text_sql, parse_ts
from uptake.functions.json import (
    get_as, get_variant, is_json_number, json_kind, object_of, parse_body,
)
from uptake.operators.filters import keep_rows

DEFAULT_HOST = "monitor.example.org"

# Subscriptions per measurement, as topic filters: "+" is one topic level
# (any characters but "/", possibly none).
SUBSCRIPTIONS = {
    "usage": ["stats/usage/+/+/+"],
    "social": ["stats/social/+", "stats/social/distrowatch/+",
               "stats/social/reddit/+", "stats/social/github/+/+"],
}

# Topic patterns tried in order; the first that fits the whole topic gives
# the tags.  P is one or more of A-Z, a-z, 0-9, "_", "." and "-".
_P = "([A-Za-z0-9_.-]+)"
TOPIC_PATTERNS = [
    (rf"\Astats/usage/{_P}/{_P}/{_P}\z", ["platform", "org", "image"], {}),
    (rf"\Astats/social/{_P}\z", ["platform"], {}),
    (rf"\Astats/social/{_P}/{_P}\z", ["platform", "org"], {}),
    (rf"\Astats/social/github/{_P}/{_P}\z", ["org", "repo"], {"platform": "github"}),
]
TAGS = ["platform", "org", "image", "repo"]


def filter_regex(topic_filter: str) -> str:
    """Anchored Java regex of an MQTT-style topic filter with ``+`` levels."""
    levels = [("[^/]*" if lvl == "+" else _quote(lvl))
              for lvl in topic_filter.split("/")]
    return r"\A" + "/".join(levels) + r"\z"


def _quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def fits(topic: Column, filters: list[str]) -> Column:
    """Whether one of the topic filters fits the whole topic."""
    return topic.rlike("|".join(f"(?:{filter_regex(f)})" for f in filters))


def measurement_of(topic="topic", subscriptions: dict | None = None) -> Column:
    """The measurement whose subscription fits the whole topic; NULL if none."""
    subscriptions = subscriptions or SUBSCRIPTIONS
    topic = F.col(topic) if isinstance(topic, str) else topic
    return F.coalesce(*(F.when(fits(topic, filters), F.lit(name))
                        for name, filters in subscriptions.items()))


def route(messages: DataFrame, subscriptions: dict | None = None) -> DataFrame:
    """Messages whose topic a subscription takes, with their ``measurement``."""
    return (messages.withColumn("measurement", measurement_of("topic", subscriptions))
            .where(F.col("measurement").isNotNull()))


def topic_pattern(topic="topic") -> Column:
    """1-based index of the first topic pattern that fits; NULL if none."""
    topic = F.col(topic) if isinstance(topic, str) else topic
    expr = None
    for i, (regex, _, _) in enumerate(TOPIC_PATTERNS, start=1):
        expr = (F.when(topic.rlike(regex), F.lit(i)) if expr is None
                else expr.when(topic.rlike(regex), F.lit(i)))
    return expr


def topic_tags(topic="topic", pattern="_pattern") -> dict[str, Column]:
    """platform, org, image and repo of a topic by the first fitting pattern.

    ``pattern`` names a column holding ``topic_pattern(topic)``, so each
    topic is matched once and only the chosen pattern's groups are extracted.
    """
    topic = F.col(topic) if isinstance(topic, str) else topic
    idx = F.col(pattern)
    out = {}
    for tag in TAGS:
        expr = None
        for i, (regex, groups, constants) in enumerate(TOPIC_PATTERNS, start=1):
            if tag in groups:
                value = F.regexp_extract(topic, regex, groups.index(tag) + 1)
            elif tag in constants:
                value = F.lit(constants[tag])
            else:
                continue
            expr = (F.when(idx == i, value) if expr is None else expr.when(idx == i, value))
        out[tag] = (expr if expr is not None else F.lit(None).cast("string")).alias(tag)
    return out


def with_tags(df: DataFrame, topic: str = "topic") -> DataFrame:
    """Add the tag columns of ``topic``."""
    staged = df.withColumn("_pattern", topic_pattern(topic))
    return staged.select("*", *topic_tags(topic).values()).drop("_pattern")


def parse_topics(messages: DataFrame, subscriptions: dict | None = None) -> DataFrame:
    """One row per distinct routed topic with its measurement and tags."""
    topics = route(messages.select("topic").distinct(), subscriptions)
    return with_tags(topics).select("topic", "measurement", *TAGS)


def with_decoded(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``fields`` (map of numeric keys to double), ``time`` and ``error``.

    The payload is parsed once into a column and each later step reads that
    column: Spark does not inline a costly expression that is referenced more
    than once.  ``fields`` is NULL on a rejected message, so exploding it
    yields exactly the storable fields, with no filter on ``error`` (a filter
    would be pushed below these projections and re-parse every payload).
    """
    doc = parse_body(payload)
    staged = (messages.withColumn("_doc", doc)
              .withColumn("_obj", object_of("_doc"))
              .withColumn("_ts", get_variant("_doc", "$.ts")))
    time = parse_ts(F.when(json_kind("_ts") == "STRING", get_as("_ts", "$", "string")))
    numeric = F.map_filter("_obj", lambda k, v: (k != "ts") & is_json_number(v))
    staged = (staged.withColumn("time", time)
              .withColumn("_fields", F.transform_values(
                  numeric, lambda k, v: get_as(v, "$", "double"))))
    error = (F.when(F.col("_obj").isNull(), F.lit("bad_json"))
             .when(F.col("time").isNull(), F.lit("bad_ts"))
             .when(F.size("_fields") == 0, F.lit("no_fields")))
    return (staged.withColumn("error", error)
            .withColumn("fields", F.when(F.col("error").isNull(), F.col("_fields")))
            .drop("_doc", "_obj", "_ts", "_fields"))


def decode(messages: DataFrame) -> DataFrame:
    """Per message: ``fields``, ``time`` and ``error`` (NULL when storable)."""
    return with_decoded(messages)


def _no_field() -> Column:
    return F.array(F.struct(F.lit(None).cast("string").alias("key"),
                            F.lit(None).cast("double").alias("value")))


def decode_payloads(messages: DataFrame) -> DataFrame:
    """One row per message and numeric field; a failing message gives one row
    with its error and NULL field, value and time."""
    dec = decode(messages)
    entries = F.coalesce(F.map_entries("fields"), _no_field())
    return (dec.select("topic", "seq", "time", "error", F.explode_outer(entries).alias("e"))
            .select("topic", "seq", F.col("e.key").alias("field"),
                    F.col("e.value").alias("value"),
                    F.when(F.col("error").isNull(), F.col("time")).alias("time"), "error"))


def points_with_errors(messages: DataFrame, host: str = DEFAULT_HOST,
                       subscriptions: dict | None = None) -> DataFrame:
    """Routed messages with tags, fields, time and decode ``error``."""
    routed = route(messages, subscriptions).select(
        "topic", "payload", "seq", "measurement", F.lit(host).alias("host"))
    return with_decoded(with_tags(routed))


def site_points_with_errors(messages: DataFrame, subscriptions: dict, keep: list[str]) -> DataFrame:
    """As ``points_with_errors``, for measurements that may share topics.

    ``measurements`` lists those of ``keep`` with a filter that fits the topic, so
    a message is decoded once however many points it gives."""
    fitting = F.array(*(F.when(fits(F.col("topic"), filters), F.lit(name))
                        for name, filters in subscriptions.items() if name in keep and filters))
    routed = (messages.select("topic", "payload", "seq",
                              F.array_compact(fitting.cast("array<string>")).alias("measurements"))
              .where(F.size("measurements") > 0))
    return with_decoded(with_tags(routed))


def tag_map(cols=("host", *TAGS), defaults: dict[str, str] | None = None) -> Column:
    """Map of the non-NULL tag columns and, where a tag has no value, its default."""
    defaults = defaults or {}
    values = {c: F.coalesce(c, F.lit(defaults[c])) if c in defaults else F.col(c) for c in cols}
    values |= {k: F.lit(v) for k, v in defaults.items() if k not in values}
    tags = F.map_from_arrays(F.array(*map(F.lit, values)), F.array(*values.values()))
    return F.map_filter(tags, lambda _, value: value.isNotNull())


def site_rows(points: DataFrame, host: str, global_tags: dict[str, str]) -> DataFrame:
    """One row per measurement and field of ``site_points_with_errors``, tags as a map.
    Tags of the topic override global ones."""
    tags = tag_map(TAGS, {**global_tags, "host": host})
    return (points.select("measurements", tags.alias("tags"), F.explode_outer("fields").alias("field", "value"),
                          "time", "seq").where(F.col("field").isNotNull())
            .select(F.explode("measurements").alias("measurement"), "tags", "field", "value", "time", "seq"))


def ingest_points(messages: DataFrame, host: str = DEFAULT_HOST,
                  subscriptions: dict | None = None) -> DataFrame:
    """One point per storable routed message: measurement, tags, fields, time, seq."""
    pts = points_with_errors(messages, host, subscriptions)
    return (keep_rows(pts, F.col("fields").isNotNull())
            .select("measurement", tag_map().alias("tags"), "fields", "time", "seq"))


def to_series_rows(points: DataFrame) -> DataFrame:
    """Series rows (one per field) of points that carry tag columns; points
    whose ``fields`` is NULL (rejected messages) give none."""
    return (points.select("measurement", "host", *TAGS,
                          F.explode_outer("fields").alias("field", "value"), "time", "seq")
            .where(F.col("field").isNotNull())
            .withColumn("date", F.to_date("time"))
            .select(*schemas.SERIES_COLUMNS))


def for_staging(points: DataFrame) -> DataFrame:
    """Points trimmed for a checkpoint: the payload is kept only on rejected
    messages, the only rows that still need it."""
    return points.withColumn(
        "payload", F.when(F.col("error").isNotNull(), F.col("payload")))


def rejects_of(points: DataFrame) -> DataFrame:
    """Routed messages that fail decoding, with their error."""
    return (keep_rows(points, F.col("error").isNotNull())
            .select("topic", "payload", "seq", "measurement", "error"))


def ingest(messages: DataFrame, host: str = DEFAULT_HOST,
           subscriptions: dict | None = None):
    """``(rows, rejects)``: series rows of storable messages, and routed
    messages that fail decoding with their error.  When both are written,
    persist or checkpoint ``points_with_errors`` first and use
    ``to_series_rows`` and ``rejects_of`` on it."""
    pts = points_with_errors(messages, host, subscriptions)
    return to_series_rows(pts), rejects_of(pts)


def _escape(col: Column, chars: str) -> Column:
    for ch in chars:
        col = F.replace(col, F.lit(ch), F.lit("\\" + ch))
    return col


def number_texts(fields="fields") -> Column:
    """``map<string,double>`` to the same keys with values printed without
    exponent (see ``uptake.functions.columns.number_text_sql``)."""
    return F.expr(f"transform_values({fields}, (k, v) -> {number_text_sql('v')})")


def line_protocol(points_and_topics: DataFrame) -> DataFrame:
    """Render points (with their ``topic``) as line-protocol text lines.

    ``measurement,tag=v,... field=v,... <epoch ns>``: tags (with ``topic``)
    and fields sorted by key; commas and spaces escaped in the measurement,
    commas, spaces and equals signs in keys and tag values.
    """
    tags = F.map_concat(F.map_filter("tags", lambda k, v: k != "topic"),
                        F.create_map(F.lit("topic"), F.col("topic")))
    tag_text = F.array_join(F.transform(
        F.array_sort(F.map_entries(tags)),
        lambda e: F.concat(F.lit(","), _escape(e["key"], ", ="), F.lit("="),
                           _escape(e["value"], ", ="))), "")
    field_text = F.array_join(F.transform(
        F.array_sort(F.map_entries(number_texts("fields"))),
        lambda e: F.concat(_escape(e["key"], ", ="), F.lit("="), e["value"])), ",")
    nanos = (F.unix_micros("time").cast("decimal(38,0)") * 1000).cast("string")
    return points_and_topics.select(F.concat(
        _escape(F.col("measurement"), ", "), tag_text, F.lit(" "), field_text,
        F.lit(" "), nanos).alias("line"))


def export_lines(messages: DataFrame, host: str = DEFAULT_HOST,
                 subscriptions: dict | None = None) -> DataFrame:
    """Line-protocol text of every ingested point, tagged with its topic."""
    pts = points_with_errors(messages, host, subscriptions)
    return line_protocol(keep_rows(pts, F.col("fields").isNotNull())
                         .select("measurement", "topic", tag_map().alias("tags"),
                                 "fields", "time"))


# Reference SQL (DuckDB, RE2 regular expressions) of routing, tagging and
# decoding, with the default host.
_P_SQL = "([A-Za-z0-9_.-]+)"
_ROUTED_SQL = """routed AS (
  SELECT topic, payload, seq,
         CASE WHEN regexp_full_match(topic, 'stats/usage/[^/]*/[^/]*/[^/]*') THEN 'usage'
              WHEN regexp_full_match(topic, 'stats/social/([^/]*|distrowatch/[^/]*|reddit/[^/]*|github/[^/]*/[^/]*)')
              THEN 'social' END AS measurement
  FROM messages)"""


def _tag_sql(tag: str) -> str:
    u = f"stats/usage/{_P_SQL}/{_P_SQL}/{_P_SQL}"
    s1 = f"stats/social/{_P_SQL}"
    s2 = f"stats/social/{_P_SQL}/{_P_SQL}"
    gh = f"stats/social/github/{_P_SQL}/{_P_SQL}"
    ex = {
        "platform": [(u, "1"), (s1, "1"), (s2, "1"), (gh, "'github'")],
        "org": [(u, "2"), (s1, None), (s2, "2"), (gh, "1")],
        "image": [(u, "3"), (s1, None), (s2, None), (gh, None)],
        "repo": [(u, None), (s1, None), (s2, None), (gh, "2")],
    }[tag]
    arms = []
    for regex, group in ex:
        if group is None:
            value = "NULL"
        elif group.startswith("'"):
            value = group
        else:
            value = f"regexp_extract(topic, '^{regex}$', {group})"
        arms.append(f"WHEN regexp_full_match(topic, '{regex}') THEN {value}")
    return f"CASE {' '.join(arms)} END AS {tag}"


_TAGS_SQL = ", ".join(_tag_sql(t) for t in TAGS)

ROUTE_MESSAGES_SQL = f"""
WITH {_ROUTED_SQL}
SELECT topic, payload, seq, measurement FROM routed WHERE measurement IS NOT NULL
"""

PARSE_TOPICS_SQL = f"""
WITH {_ROUTED_SQL}
SELECT topic, measurement, {_TAGS_SQL}
FROM (SELECT DISTINCT topic, measurement FROM routed WHERE measurement IS NOT NULL)
"""

_DECODED_SQL = """docs AS (
  SELECT row_number() OVER () AS rid, topic, payload, seq,
         CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS doc
  FROM messages),
timed AS (
  SELECT *, coalesce(json_type(doc) = 'OBJECT', false) AS is_obj,
         CASE WHEN json_type(doc) = 'OBJECT' AND json_type(doc, '$.ts') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(doc, '$.ts'),
                       '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
              THEN try_strptime(json_extract_string(doc, '$.ts'), '%Y-%m-%dT%H:%M:%SZ')
         END AS time
  FROM docs),
fields AS (
  SELECT t.rid, e.key AS field,
         CAST(CASE WHEN e.type IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                   THEN CAST(e.value AS VARCHAR) END AS DOUBLE) AS value
  FROM timed t, json_each(t.doc) e
  WHERE t.is_obj AND e.key <> 'ts' AND e.type IN ('UBIGINT', 'BIGINT', 'DOUBLE')),
decoded AS (
  SELECT t.*, CASE WHEN NOT t.is_obj THEN 'bad_json' WHEN t.time IS NULL THEN 'bad_ts'
                   WHEN NOT EXISTS (SELECT 1 FROM fields f WHERE f.rid = t.rid)
                   THEN 'no_fields' END AS error
  FROM timed t)"""

DECODE_PAYLOADS_SQL = f"""
WITH {_DECODED_SQL}
SELECT d.topic, d.seq, f.field, f.value, d.time, NULL AS error
FROM decoded d JOIN fields f USING (rid) WHERE d.error IS NULL
UNION ALL
SELECT topic, seq, NULL, NULL, NULL, error FROM decoded WHERE error IS NOT NULL
"""

INGEST_ROWS_SQL = f"""
WITH {_DECODED_SQL},
routed AS (
  SELECT d.*, CASE WHEN regexp_full_match(topic, 'stats/usage/[^/]*/[^/]*/[^/]*') THEN 'usage'
              WHEN regexp_full_match(topic, 'stats/social/([^/]*|distrowatch/[^/]*|reddit/[^/]*|github/[^/]*/[^/]*)')
              THEN 'social' END AS measurement
  FROM decoded d)
SELECT measurement, 'monitor.example.org' AS host, {_TAGS_SQL}, f.field, f.value,
       r.time, r.seq, CAST(r.time AS DATE) AS date
FROM routed r JOIN fields f USING (rid)
WHERE r.measurement IS NOT NULL AND r.error IS NULL
"""

UNROUTED_TOPICS_SQL = f"""
WITH {_ROUTED_SQL}
SELECT topic, count(*) AS messages, max(seq) AS last_seq
FROM routed WHERE measurement IS NULL GROUP BY topic
"""

REDELIVERY_REPORT_SQL = """
SELECT topic, count(*) AS messages, count(DISTINCT (payload, seq)) AS distinct_messages,
       count(*) - count(DISTINCT (payload, seq)) AS repeats
FROM messages GROUP BY topic HAVING count(*) > count(DISTINCT (payload, seq))
"""

LATE_MESSAGE_REPORT_SQL = f"""
WITH {_DECODED_SQL},
l AS (SELECT topic, seq - epoch_us(time) AS lateness FROM decoded WHERE error IS NULL)
SELECT topic, count(*) AS messages, count(*) FILTER (WHERE lateness > 3600000000) AS late,
       CAST(floor(max(lateness) / 1000000) AS BIGINT) AS max_lag_seconds
FROM l GROUP BY topic HAVING count(*) FILTER (WHERE lateness > 3600000000) > 0
"""

UNTAGGED_POINT_COLLISIONS_SQL = f"""
WITH {_ROUTED_SQL},
t AS (SELECT topic, measurement, {_TAGS_SQL} FROM routed WHERE measurement IS NOT NULL)
SELECT topic, measurement, count(*) AS messages FROM t
WHERE platform IS NULL AND org IS NULL AND image IS NULL AND repo IS NULL
GROUP BY topic, measurement
"""

PAYLOAD_FIELD_CATALOG_SQL = f"""
WITH {_DECODED_SQL},
routed AS (
  SELECT d.*, CASE WHEN regexp_full_match(topic, 'stats/usage/[^/]*/[^/]*/[^/]*') THEN 'usage'
              WHEN regexp_full_match(topic, 'stats/social/([^/]*|distrowatch/[^/]*|reddit/[^/]*|github/[^/]*/[^/]*)')
              THEN 'social' END AS measurement
  FROM decoded d)
SELECT r.measurement, f.field, count(*) AS messages, count(DISTINCT r.topic) AS topics,
       min(r.time) AS first_time, max(r.time) AS last_time
FROM routed r JOIN fields f USING (rid)
WHERE r.measurement IS NOT NULL AND r.error IS NULL
GROUP BY r.measurement, f.field
"""
