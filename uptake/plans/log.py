"""Reports over the message log and the text export of ingested points."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.operators import messages as M
from uptake.operators.series import interval_micros
from uptake.session import run_dir
from uptake.sources.sinks import write_lines
from uptake.sources.tables import load


def _log(spark, tables_dir):
    return load(spark, tables_dir, "messages")


def route_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message whose topic a subscription takes, with its measurement."""
    return M.route(_log(spark, tables_dir))


def decode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric fields and event time of every message, or its decode error."""
    return M.decode_payloads(_log(spark, tables_dir))


def parse_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series tags of each distinct routed topic."""
    return M.parse_topics(_log(spark, tables_dir))


def ingest_points(spark: SparkSession, tables_dir: str, host: str = M.DEFAULT_HOST) -> DataFrame:
    """Tagged points of every storable routed message."""
    return M.ingest_points(_log(spark, tables_dir), host)


def line_protocol_export(spark: SparkSession, tables_dir: str, host: str = M.DEFAULT_HOST,
                         out: str | None = None) -> DataFrame:
    """Line-protocol text of every ingested point, written to a text sink."""
    lines = M.export_lines(_log(spark, tables_dir), host)
    path = out or run_dir(spark, "line_protocol")
    write_lines(lines, path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic with repeats: rows, distinct (payload, seq) and repeats.

    Payloads are compared through their SHA-256, so long payloads are not
    shuffled.
    """
    log = _log(spark, tables_dir)
    copies = (log.groupBy("topic", "seq", F.sha2("payload", 256).alias("p"))
              .agg(F.count(F.lit(1)).alias("n")))
    return (copies.groupBy("topic")
            .agg(F.sum("n").cast("bigint").alias("messages"),
                 F.count(F.lit(1)).alias("distinct_messages"))
            .withColumn("repeats", F.col("messages") - F.col("distinct_messages"))
            .where(F.col("repeats") > 0))


def late_message_report(spark: SparkSession, tables_dir: str,
                        lag=_dt.timedelta(hours=1)) -> DataFrame:
    """Per topic with a late message: decoded messages, late ones, worst lag.

    Undecodable messages are left out inside the aggregates rather than by a
    filter, which Spark would push below the decoding and so decode twice.
    """
    dec = M.decode(_log(spark, tables_dir))
    ok = F.col("error").isNull()
    lateness = F.when(ok, F.col("seq") - F.unix_micros("time"))
    limit = interval_micros(lag)
    return (dec.select("topic", ok.alias("ok"), lateness.alias("lateness"))
            .groupBy("topic")
            .agg(F.count(F.when(F.col("ok"), 1)).alias("messages"),
                 F.count(F.when(F.col("lateness") > limit, 1)).alias("late"),
                 F.floor(F.max("lateness") / 1_000_000).cast("bigint")
                 .alias("max_lag_seconds"))
            .where(F.col("late") > 0))


def unrouted_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topics no subscription takes: message count and last seq."""
    log = _log(spark, tables_dir)
    return (log.where(M.measurement_of("topic").isNull())
            .groupBy("topic")
            .agg(F.count(F.lit(1)).alias("messages"), F.max("seq").alias("last_seq")))


def untagged_point_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed topics whose points get no tag but host, so that they collide."""
    routed = M.route(_log(spark, tables_dir)).withColumn("_p", M.topic_pattern("topic"))
    return (routed.where(F.col("_p").isNull())
            .groupBy("topic", "measurement")
            .agg(F.count(F.lit(1)).alias("messages")))


def payload_field_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored field names per measurement with message and topic counts."""
    pts = M.points_with_errors(_log(spark, tables_dir))
    return (pts.select("measurement", "topic", "time",
                       F.explode_outer(F.map_keys("fields")).alias("field"))
            .where(F.col("field").isNotNull())
            .groupBy("measurement", "field")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.countDistinct("topic").alias("topics"),
                 F.min("time").alias("first_time"), F.max("time").alias("last_time")))
