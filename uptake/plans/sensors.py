"""Sensor runs and reading reports over ``targets`` and ``responses``.

A sensor run turns the landed responses of its targets into messages on the
message log and quarantines the pairs that give no reading.  Pairs are
computed once and cut from their lineage with a reliable checkpoint, then
split into the two sinks, so the responses are scanned a single time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.functions.columns import encode_payload, format_ts, topic_for, topic_of
from uptake.operators import boxes as B
from uptake.operators import downloads as D
from uptake.operators import ranking as R
from uptake.operators import readings as X
from uptake.operators import requests as Q
from uptake.operators import weekly as W
from uptake.operators.filters import keep_rows
from uptake.session import run_dir
from uptake.sources.sinks import publish, write_quarantine
from uptake.sources.tables import load, read_messages

DEFAULT_AS_OF = W.DEFAULT_AS_OF


def _tables(spark, tables_dir, *names):
    return [load(spark, tables_dir, n) for n in names]


# ---------------------------------------------------------------- targets

def request_plan(spark: SparkSession, tables_dir: str, fetches: str | None = None) -> DataFrame:
    """URL and header names each target is polled with.

    Side output (``fetches``): the fetch list, one row per distinct URL, so
    targets sharing a URL cause a single fetch.
    """
    (targets,) = _tables(spark, tables_dir, "targets")
    plan = Q.request_plan(targets)
    Q.fetch_list(plan).write.mode("overwrite").parquet(fetches or run_dir(spark, "fetches"))
    return plan


def topics_for_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic each target publishes on."""
    (targets,) = _tables(spark, tables_dir, "targets")
    return Q.topics_for_targets(targets)


def target_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Targets that cannot run, with the reason."""
    (targets,) = _tables(spark, tables_dir, "targets")
    return Q.validate_targets(targets)


# ---------------------------------------------------------------- readings

def image_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.image_stats(*_tables(spark, tables_dir, "targets", "responses"))


def repo_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.repo_stats(*_tables(spark, tables_dir, "targets", "responses"))


def community_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.community_stats(*_tables(spark, tables_dir, "targets", "responses"))


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.box_stats(*_tables(spark, tables_dir, "targets", "responses"))


def chat_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.chat_stats(*_tables(spark, tables_dir, "targets", "responses"))


def page_rank_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.page_rank_stats(*_tables(spark, tables_dir, "targets", "responses"))


def ranking_table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    (responses,) = _tables(spark, tables_dir, "responses")
    return R.ranking_table_rows(responses)


def ranking_leaderboard(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    (responses,) = _tables(spark, tables_dir, "responses")
    return R.ranking_leaderboard(responses, k)


def ranking_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    (responses,) = _tables(spark, tables_dir, "responses")
    return R.ranking_movers(responses)


def all_pairs(targets: DataFrame, responses: DataFrame) -> DataFrame:
    """Every pair of the six polled sources: pair columns, ts, payload, error."""
    return X.all_json_readings(targets, responses).unionByName(
        ranking_pairs(targets, responses))


def split_rejects(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Pairs that yield no reading, with the reason; written to a quarantine table."""
    targets, responses = _tables(spark, tables_dir, "targets", "responses")
    rejects = X.rejects_of(all_pairs(targets, responses))
    path = quarantine or run_dir(spark, "quarantine")
    write_quarantine(rejects, path)
    return spark.read.parquet(path)


def reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected pairs per source and reason: pairs, targets, last fetch."""
    targets, responses = _tables(spark, tables_dir, "targets", "responses")
    rejects = X.rejects_of(all_pairs(targets, responses))
    return (rejects.groupBy("source", "error")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.countDistinct("target_id").alias("targets"),
                 F.max("fetched_at").alias("last_fetched_at")))


def sensor_freshness(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """When each polled target was last fetched and last gave a good reading."""
    targets, responses = _tables(spark, tables_dir, "targets", "responses")
    good = (keep_rows(all_pairs(targets, responses), F.col("error").isNull())
            .select("target_id", "fetched_at"))
    return D.sensor_freshness(targets, responses, good, as_of)


def sensor_freshness_alerts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                            max_age: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Targets that are still fetched but have given no good reading for ``max_age``:
    broken parsers, not dead endpoints."""
    targets, responses = _tables(spark, tables_dir, "targets", "responses")
    responses = responses.where(F.col("fetched_at") < F.lit(as_of).cast("timestamp"))
    good = (keep_rows(all_pairs(targets, responses), F.col("error").isNull())
            .select("target_id", "fetched_at"))
    return D.freshness_alerts(targets, responses, good, as_of, max_age)


def manifest_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    manifest, targets = _tables(spark, tables_dir, "manifest", "targets")
    return D.manifest_orphans(manifest, targets)


def download_refresh_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                         expire_days: float = 1) -> DataFrame:
    """Wanted downloads that are missing, empty or expired in the cache."""
    targets, manifest = _tables(spark, tables_dir, "targets", "manifest")
    wanted = Q.request_plan(targets)
    return D.stale_snapshots(wanted, manifest, as_of, expire_days)


# ---------------------------------------------------------------- sensor runs

def _with_topic(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("topic", topic_for("source"))


def publish_run(spark: SparkSession, messages: DataFrame, log: str) -> DataFrame:
    """Append a run's messages to ``log`` and return them.

    ``seq`` follows the given order within the run and starts after all that
    the log holds, so that what is published later also counts as later.
    """
    run = messages.select("topic", "payload", "seq").checkpoint()
    try:
        last = read_messages(spark, log).agg(F.max("seq")).first()[0]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    first = run.agg(F.min("seq")).first()[0]
    if last is not None and first is not None and first <= last:
        run = run.withColumn("seq", F.col("seq") + (last + 1 - first))
    publish(run, log)
    return run


def _check_weekly_download(targets: DataFrame, manifest: DataFrame, as_of, expire_days: float,
                           path: str) -> None:
    """Append the refresh verdict of the weekly-totals URL to ``path``: a row when
    the cached copy is missing, empty or expired, no row when it is fresh."""
    wanted = Q.request_plan(targets).where(F.col("source") == "epel")
    D.stale_snapshots(wanted, manifest, as_of, expire_days).write.mode("append").parquet(path)


def _run(spark: SparkSession, pairs: DataFrame, job: str, log: str | None,
         quarantine: str | None) -> DataFrame:
    """Checkpoint pairs, append messages to the log and rejects to quarantine."""
    log = log or run_dir(spark, f"{job}/messages")
    quarantine = quarantine or run_dir(spark, f"{job}/quarantine")
    staged = pairs.checkpoint()
    write_quarantine(X.rejects_of(staged), quarantine)
    return publish_run(spark, staged.where(F.col("error").isNull()), log)


def _polled_pairs(targets, responses, source):
    if source == "distrowatch":
        pairs = ranking_pairs(targets, responses)
    else:
        pairs = X.all_json_readings(targets, responses, sources=[source])
    return (_with_topic(pairs)
            .withColumn("seq", F.unix_micros("fetched_at"))
            .select(*X.PAIR_COLUMNS, "topic", "payload", "seq", "error"))


def ranking_pairs(targets: DataFrame, responses: DataFrame) -> DataFrame:
    """Ranking pairs in the shape of ``all_json_readings``."""
    ranked = R.page_rank_pairs(targets, responses)
    return ranked.select(
        *X.PAIR_COLUMNS, "body_id", "ts", "error",
        F.when(F.col("error").isNull(),
               F.to_json(F.struct("rank", "hits", format_ts("ts").alias("ts"))))
        .alias("payload"))


def sensor_job(spark: SparkSession, tables_dir: str, source: str,
               log: str | None = None, quarantine: str | None = None) -> DataFrame:
    """One polled sensor over all its targets: messages appended to ``log``."""
    targets, responses = _tables(spark, tables_dir, "targets", "responses")
    return _run(spark, _polled_pairs(targets, responses, source),
                f"{source}_sensor", log, quarantine)


def dockerhub_sensor_job(spark: SparkSession, tables_dir: str, log: str | None = None,
        quarantine: str | None = None) -> DataFrame:
    """Container-registry sensor run."""
    return sensor_job(spark, tables_dir, "dockerhub", log, quarantine)


def github_sensor_job(spark: SparkSession, tables_dir: str, log: str | None = None,
        quarantine: str | None = None) -> DataFrame:
    """Code-repository sensor run."""
    return sensor_job(spark, tables_dir, "github", log, quarantine)


def reddit_sensor_job(spark: SparkSession, tables_dir: str, log: str | None = None,
        quarantine: str | None = None) -> DataFrame:
    """Forum-community sensor run."""
    return sensor_job(spark, tables_dir, "reddit", log, quarantine)


def vagrant_sensor_job(spark: SparkSession, tables_dir: str, log: str | None = None,
        quarantine: str | None = None) -> DataFrame:
    """Box-catalogue sensor run."""
    return sensor_job(spark, tables_dir, "vagrantup", log, quarantine)


def mattermost_sensor_job(spark: SparkSession, tables_dir: str, log: str | None = None,
        quarantine: str | None = None) -> DataFrame:
    """Chat-server sensor run."""
    return sensor_job(spark, tables_dir, "mattermost", log, quarantine)


def ranking_sensor_job(spark: SparkSession, tables_dir: str, log: str | None = None,
        quarantine: str | None = None) -> DataFrame:
    """Distribution-ranking sensor run."""
    return sensor_job(spark, tables_dir, "distrowatch", log, quarantine)


def epel_messages(countme: DataFrame, targets: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """``stats/usage/epel/{org}/{version}`` messages of the weekly hits."""
    return weekly_messages(W.weekly_hits(countme, targets, as_of))


def weekly_messages(hits: DataFrame) -> DataFrame:
    """Messages of weekly hits, published at their ``ts``."""
    return hits.select(
        topic_of("epel", version="version").alias("topic"),
        encode_payload(["hits"], "ts").alias("payload"),
        F.unix_micros("ts").alias("seq"))


def epel_sensor_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                    log: str | None = None, verdicts: str | None = None,
                    expire_days: float = 1) -> DataFrame:
    """Check the weekly-totals download (``verdicts``), then publish weekly hits messages."""
    countme, targets, manifest = _tables(spark, tables_dir, "countme", "targets", "manifest")
    _check_weekly_download(targets, manifest, as_of, expire_days,
                           verdicts or run_dir(spark, "epel_sensor/verdict"))
    return publish_run(spark, epel_messages(countme, targets, as_of),
                        log or run_dir(spark, "epel_sensor/messages"))


def all_sensor_messages(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF):
    """``(pairs, epel)``: every polled pair with topic, payload, seq and error,
    and the EPEL messages, over one targets table."""
    targets, responses, countme = _tables(spark, tables_dir, "targets", "responses", "countme")
    pairs = (_with_topic(all_pairs(targets, responses))
             .withColumn("seq", F.unix_micros("fetched_at"))
             .select(*X.PAIR_COLUMNS, "topic", "payload", "seq", "error"))
    return pairs, epel_messages(countme, targets, as_of)


def all_sensors_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                    log: str | None = None, quarantine: str | None = None,
                    verdicts: str | None = None, expire_days: float = 1) -> DataFrame:
    """Check the weekly-totals download (``verdicts``), then merge all seven sensors
    into one message log, duplicates kept."""
    _check_weekly_download(*_tables(spark, tables_dir, "targets", "manifest"), as_of, expire_days,
                           verdicts or run_dir(spark, "all_sensors/verdict"))
    log = log or run_dir(spark, "all_sensors/messages")
    quarantine = quarantine or run_dir(spark, "all_sensors/quarantine")
    pairs, epel = all_sensor_messages(spark, tables_dir, as_of)
    staged = pairs.checkpoint()
    write_quarantine(X.rejects_of(staged), quarantine)
    return publish_run(spark, staged.where(F.col("error").isNull())
                        .select("topic", "payload", "seq").unionByName(epel), log)


def sensor_error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and UTC day of landing: pairs, rejected pairs and their share,
    the daily health line of every sensor."""
    targets, responses = _tables(spark, tables_dir, "targets", "responses")
    pairs = all_pairs(targets, responses)
    return (pairs.groupBy("source", F.to_date("fetched_at").alias("date"))
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.count("error").alias("rejects"))
            .withColumn("reject_share", F.col("rejects") / F.col("pairs")))


def unwatched_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boxes in the landed lists of monitored owners that no target watches yet."""
    return B.unwatched_boxes(*_tables(spark, tables_dir, "targets", "responses"))
