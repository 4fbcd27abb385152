"""Batch ingest of the message log into the series store, and the imports.

Ingest is narrow end to end (route, decode, tag, one row per field): no
shuffle.  The routed points are checkpointed once and then split into the
series store and the quarantine of undecodable messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake import schemas
from uptake.operators import messages as M
from uptake.operators import weekly as W
from uptake.operators.filters import keep_rows
from uptake.plans import sensors as P
from uptake.session import run_dir
from uptake.sources.sinks import write_quarantine, write_series, write_tagged_rows
from uptake.sources.tables import load, read_countme

DEFAULT_SEQ_FROM = 1794700800000000
DEFAULT_SEQ_TO = 1794787200000000
SITE_SUBSCRIPTIONS = {"images": ["stats/usage/dockerhub/+/+"], "usage": ["stats/usage/+/+/+"],
                      "social": ["stats/social/+", "stats/social/+/+"]}
SITE_TAGS = {"site": "north", "org": "unknown"}


def ingest_messages(spark: SparkSession, messages: DataFrame, store: str,
                    quarantine: str, host: str = M.DEFAULT_HOST) -> DataFrame:
    """Append the series rows of ``messages`` to ``store``; return those rows.

    Routed messages that fail decoding go to ``quarantine`` with their error.
    Nothing is merged or dropped for lateness; settling happens on read.
    """
    pts = M.for_staging(M.points_with_errors(messages, host)).checkpoint()
    rows = M.to_series_rows(pts)
    write_series(rows, store)
    write_quarantine(M.rejects_of(pts), quarantine)
    return rows


def ingest_batch_job(spark: SparkSession, tables_dir: str, host: str = M.DEFAULT_HOST,
                     store: str | None = None, quarantine: str | None = None) -> DataFrame:
    """The whole message log routed, decoded, tagged and appended to the store."""
    log = load(spark, tables_dir, "messages")
    return ingest_messages(spark, log, store or run_dir(spark, "ingest/series"),
                           quarantine or run_dir(spark, "ingest/quarantine"), host)


def ingest_backfill_job(spark: SparkSession, tables_dir: str,
                        seq_from: int = DEFAULT_SEQ_FROM, seq_to: int = DEFAULT_SEQ_TO,
                        host: str = M.DEFAULT_HOST, store: str | None = None,
                        quarantine: str | None = None) -> DataFrame:
    """Re-ingest the messages that arrived in ``[seq_from, seq_to)``.

    The arrival window filter reaches the Parquet scan; event times outside
    the window are kept.  Running it twice appends twice, which settling on
    read makes harmless.
    """
    log = load(spark, tables_dir, "messages")
    window = log.where((F.col("seq") >= seq_from) & (F.col("seq") < seq_to))
    return ingest_messages(spark, window, store or run_dir(spark, "backfill/series"),
                           quarantine or run_dir(spark, "backfill/quarantine"), host)


def site_ingest_job(spark: SparkSession, tables_dir: str, host: str = M.DEFAULT_HOST,
                    subscriptions: dict[str, list[str]] | None = None,
                    keep: tuple[str, ...] = ("images", "social"),
                    global_tags: dict[str, str] | None = None,
                    store: str | None = None, quarantine: str | None = None) -> DataFrame:
    """The message log ingested with a site's own settings.

    ``subscriptions`` maps measurements to topic filters, only those in ``keep``
    reach the store, and ``global_tags`` go on every point that has no such tag
    of its own. A message gives a point for each measurement that takes its topic.
    """
    subscriptions = SITE_SUBSCRIPTIONS if subscriptions is None else subscriptions
    global_tags = SITE_TAGS if global_tags is None else global_tags
    log = load(spark, tables_dir, "messages")
    points = M.for_staging(M.site_points_with_errors(log, subscriptions, keep)).checkpoint()
    rows = M.site_rows(points, host, global_tags)
    write_tagged_rows(rows, store or run_dir(spark, "site/series"))
    rejects = keep_rows(points, F.col("error").isNotNull())
    write_quarantine(rejects.select("topic", "payload", "seq", "measurements", "error"),
                     quarantine or run_dir(spark, "site/quarantine"))
    return rows


def collect_and_store_job(spark: SparkSession, tables_dir: str, as_of=P.DEFAULT_AS_OF,
                          host: str = M.DEFAULT_HOST, log: str | None = None,
                          store: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Targets, responses and weekly totals to messages, then to the store."""
    log = log or run_dir(spark, "collect/messages")
    quarantine = quarantine or run_dir(spark, "collect/quarantine")
    run = P.all_sensors_job(spark, tables_dir, as_of, log=log, quarantine=f"{quarantine}/pairs")
    return ingest_messages(spark, run,
                           store or run_dir(spark, "collect/series"),
                           f"{quarantine}/messages", host)


def weekly_hits_backfill_job(spark: SparkSession, tables_dir: str, host: str = M.DEFAULT_HOST,
                             log: str | None = None, store: str | None = None,
                             quarantine: str | None = None) -> DataFrame:
    """Publish and store each target's hits of every week on file, so that charts start with history.

    A week's points have the time at which it starts. Targets without an org have no topic.
    """
    countme, targets = load(spark, tables_dir, "countme"), load(spark, tables_dir, "targets")
    history = (W.weekly_hits_history(countme, targets).where("org IS NOT NULL")
               .withColumn("ts", W.week_start("weeknum")))
    run = P.publish_run(spark, P.weekly_messages(history), log or run_dir(spark, "hits_backfill/messages"))
    return ingest_messages(spark, run, store or run_dir(spark, "hits_backfill/series"),
                           quarantine or run_dir(spark, "hits_backfill/quarantine"), host)


def import_countme(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Copy the weekly-totals table once into a Parquet table partitioned by week.

    ``source`` is the SQLite file (opened read-only) or a columnar copy; the
    nine declared columns are kept unchanged, repeated rows and NULLs included.
    """
    rows = read_countme(spark, source).select(*[f.name for f in schemas.COUNTME.fields])
    rows.write.mode("overwrite").partitionBy("weeknum").parquet(out)
    return (spark.read.schema(schemas.COUNTME).parquet(out)
            .select(*[f.name for f in schemas.COUNTME.fields]))


def countme_import_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Import the weekly-totals table of ``tables_dir`` into a week-partitioned table."""
    return import_countme(spark, f"{tables_dir.rstrip('/')}/countme.parquet",
                          out or run_dir(spark, "countme"))


def refresh_countme(spark: SparkSession, download: DataFrame, table: str) -> DataFrame:
    """Bring the imported table at ``table`` up to date with a new download.

    Returns (weeknum, status, rows_before, rows_after, hits_before, hits_after) for
    every week of either. Weeks are compared by sums of two hashes of their rows, so
    no rows are matched. Only ``new`` and ``changed`` weeks are written and ``gone``
    ones emptied; files of the ``same`` weeks stay. The download is read to its end
    first, so a value that doesn't fit its column stops the refresh before any change.
    """
    columns = [f.name for f in schemas.COUNTME.fields]
    download = download.select(columns).checkpoint()

    def weeks(rows: DataFrame, when: str) -> DataFrame:
        text = F.to_json(F.struct(columns), {"ignoreNullFields": "false"})
        digest = [F.sum(F.xxhash64(F.lit(k), text).cast("decimal(20,0)")) for k in (1, 2)]
        return rows.groupBy("weeknum").agg(
            F.count("*").alias(f"rows_{when}"), F.coalesce(F.sum("hits"), F.lit(0)).alias(f"hits_{when}"),
            F.struct(*digest).alias(f"digest_{when}"))

    same = ((F.col("rows_before") == F.col("rows_after")) & (F.col("digest_before") == F.col("digest_after")))
    status = (F.when(F.col("rows_before").isNull(), "new").when(F.col("rows_after").isNull(), "gone")
              .when(same, "same").otherwise("changed"))
    counts = ["rows_before", "rows_after", "hits_before", "hits_after"]
    report = (weeks(read_countme(spark, table), "before").join(weeks(download, "after"), "weeknum", "full")
              .select("weeknum", status.alias("status"), *(F.coalesce(c, F.lit(0)).alias(c) for c in counts)).checkpoint())
    due = report.where(F.col("status").isin("new", "changed")).select("weeknum")
    (download.join(F.broadcast(due), "weeknum", "left_semi").repartition("weeknum")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("weeknum").parquet(table))
    for week in report.where("status = 'gone'").select("weeknum").collect():  # bounded by the calendar
        download.drop("weeknum").limit(0).write.mode("overwrite").parquet(f"{table}/weeknum={week.weeknum}")
    return report


# Reference SQL (DuckDB): the import keeps the table's rows unchanged.
COUNTME_IMPORT_SQL = """
SELECT os_name, repo_tag, weeknum, hits, os_version, os_variant, os_arch, sys_age, repo_arch
FROM countme
"""
