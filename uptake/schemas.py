"""Declared schemas of every table; nothing is inferred."""

from pyspark.sql.types import (
    ArrayType, DateType, DoubleType, LongType, MapType, StringType,
    StructField, StructType, TimestampType,
)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


TARGETS = _s(("target_id", StringType()), ("source", StringType()),
             ("org", StringType()), ("name", StringType()),
             ("query", StringType()))

RESPONSES = _s(("url", StringType()), ("fetched_at", TimestampType()),
               ("body", StringType()))

COUNTME = _s(("os_name", StringType()), ("repo_tag", StringType()),
             ("weeknum", LongType()), ("hits", LongType()),
             ("os_version", StringType()), ("os_variant", StringType()),
             ("os_arch", StringType()), ("sys_age", LongType()),
             ("repo_arch", StringType()))

MANIFEST = _s(("url", StringType()), ("size_bytes", LongType()),
              ("modified_at", TimestampType()))

MESSAGES = _s(("topic", StringType()), ("payload", StringType()),
              ("seq", LongType()))

SERIES = _s(("measurement", StringType()), ("host", StringType()),
            ("platform", StringType()), ("org", StringType()),
            ("image", StringType()), ("repo", StringType()),
            ("field", StringType()), ("value", DoubleType()),
            ("time", TimestampType()), ("seq", LongType()),
            ("date", DateType()))

POINTS = _s(("measurement", StringType()),
            ("tags", MapType(StringType(), StringType())),
            ("fields", MapType(StringType(), DoubleType())),
            ("time", TimestampType()), ("seq", LongType()))

RANKING_ROW = StructType([
    StructField("position", LongType()), StructField("name", StringType()),
    StructField("rank_text", StringType()), StructField("hits_text", StringType()),
])
RANKING_ROWS = ArrayType(RANKING_ROW)

TABLES = {
    "targets": TARGETS, "responses": RESPONSES, "countme": COUNTME,
    "manifest": MANIFEST, "messages": MESSAGES, "series": SERIES,
}

# Tag columns of a stored point, in series-key order.
TAG_COLUMNS = ["host", "platform", "org", "image", "repo"]
# A series: measurement, its tags and one field.
SERIES_KEY = ["measurement", *TAG_COLUMNS, "field"]
# A stored point of one field: the series plus its time.
POINT_KEY = [*SERIES_KEY, "time"]
SERIES_COLUMNS = [f.name for f in SERIES.fields]
