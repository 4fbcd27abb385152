"""Hourly collection runs that publish only what is new.

A run takes the responses fetched in the hour before it. What it published is
on record, so a later call makes runs for new responses only, whether they are
recent or landed late. All tables of a call are partitioned by run and the record
is written last: a call that was stopped midway is made good by the next one,
which makes the same runs again and replaces what they had written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from uptake import schemas
from uptake.functions.columns import topic_for
from uptake.operators import downloads as D
from uptake.operators import requests as Q
from uptake.operators import weekly as W
from uptake.operators.filters import keep_rows
from uptake.operators.readings import PAIR_COLUMNS
from uptake.plans.sensors import all_pairs, weekly_messages
from uptake.session import run_dir
from uptake.sources.tables import load, read_or_empty

RESPONSE_KEY = ["url", "fetched_at", "body_id"]
RECORD = "run timestamp, url string, fetched_at timestamp, body_id string"


def _write_runs(rows: DataFrame, path: str) -> None:
    """Write rows under their runs' folders, replacing what a stopped call left there."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run").parquet(path))


def due_responses(responses: DataFrame, record: DataFrame) -> DataFrame:
    """(run, url, fetched_at, body_id) of distinct responses that no run has published.

    The run is the end of the hour in which a response was fetched. One that
    landed after that run goes into the next run to come. Bodies are told by
    their SHA-256, so they aren't shuffled."""
    landed = responses.select("url", "fetched_at", _body_id().alias("body_id")).distinct()
    hour = F.expr("interval 1 hour")
    last = record.agg(F.max("run")).scalar()
    return (landed.join(record.drop("run"), RESPONSE_KEY, "left_anti")
            .select(F.greatest(F.date_trunc("hour", "fetched_at") + hour, last + hour).alias("run"), *RESPONSE_KEY))


def _body_id() -> Column:
    return F.coalesce(F.sha2(F.col("body"), 256), F.lit(""))


def number_in_order(messages: DataFrame) -> DataFrame:
    """Replace ``place`` by ``seq``: microseconds of the run plus the message's place in it.

    Rows are dealt by ranges of (run, place), so no task sorts a whole run; only
    the sizes of the parts are added up to find where each part starts."""
    spread = F.xxhash64("topic", "payload")
    dealt = (messages.repartitionByRange("run", "place", spread).sortWithinPartitions("run", "place")
             .withColumn("id", F.monotonically_increasing_id()).withColumn("part", F.shiftright("id", 33))
             .checkpoint())
    parts = dealt.groupBy("run", "part").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("run").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("run", "part", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (dealt.join(starts, ["run", "part"])
            .withColumn("seq", F.unix_micros("run") + F.col("before") + F.col("id") - F.col("first"))
            .drop("id", "part", "first", "before", "place"))


def collect_runs(spark: SparkSession, targets: DataFrame, responses: DataFrame, countme: DataFrame,
                 manifest: DataFrame, out: str, expire_days: float = 1, since: dt.datetime | None = None) -> DataFrame:
    """Make all runs that are due and return their messages (run, topic, payload, seq).

    Each run publishes the readings of its responses in the order of their
    fetches, then the weekly hits. ``out`` gets the folders ``messages`` (the
    message log), ``quarantine`` (pairs without a reading), ``downloads`` (whether
    the weekly-totals download had to be renewed) and ``published`` (the record).
    ``since`` limits a call to responses fetched from then on, which spares regular
    calls the whole history. ``seq`` is unique as long as a run has fewer messages
    than an hour has microseconds."""
    record = read_or_empty(spark, f"{out}/published", RECORD)
    if since is not None:
        responses = responses.where(F.col("fetched_at") >= F.lit(since).cast("timestamp"))
    due = due_responses(responses, record).checkpoint()
    # Runs are bounded by the calendar, not by the data.
    runs = due.agg(F.array_sort(F.collect_set("run"))).scalar()

    pairs = (all_pairs(targets, responses).withColumn("body_id", F.coalesce("body_id", F.lit("")))
             .join(due, RESPONSE_KEY).select("run", *PAIR_COLUMNS, "payload", "error").checkpoint())
    readings = (keep_rows(pairs, F.col("error").isNull())
                .select("run", F.unix_micros("fetched_at").alias("place"), topic_for("source").alias("topic"), "payload"))
    hits = W.weekly_hits(countme, targets).withColumn("ts", F.explode(runs))
    weekly = weekly_messages(hits).select(F.timestamp_micros("seq").alias("run"), F.lit(2**63 - 1).alias("place"),
                                          "topic", "payload")
    _write_runs(number_in_order(readings.unionByName(weekly)), f"{out}/messages")
    _write_runs(keep_rows(pairs, F.col("error").isNotNull()).drop("payload"), f"{out}/quarantine")
    wanted = Q.request_plan(targets).where(F.col("source") == "epel")
    _write_runs(D.download_verdicts(wanted, manifest, runs, expire_days), f"{out}/downloads")
    _write_runs(due, f"{out}/published")
    log = spark.read.schema(f"run timestamp, {schemas.MESSAGES.toDDL()}").parquet(f"{out}/messages")
    return log.join(due.select("run").distinct(), "run", "left_semi").select("run", "topic", "payload", "seq")


def scheduled_collection_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Hourly runs over the landed responses, each publishing what no run before it has."""
    tables = (load(spark, tables_dir, name) for name in ("targets", "responses", "countme", "manifest"))
    return collect_runs(spark, *tables, out or run_dir(spark, "collection"))
