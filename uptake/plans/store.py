"""Reads, reports and maintenance jobs over the series store."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake import schemas
from uptake.operators import messages as M
from uptake.operators import series as S
from uptake.operators.adoption import adoption_report
from uptake.session import run_dir
from uptake.sources.sinks import (
    export_snapshot, overwrite_partitions, write_series,
)
from uptake.sources.tables import load, read_or_empty, read_store

DEFAULT_AS_OF = S.DEFAULT_AS_OF
DEFAULT_START = _dt.datetime(2026, 11, 10, tzinfo=_dt.timezone.utc)
FOLDER = ["measurement", "date"]
SETTLED_FILES = "measurement string, date date, file string"
SETTLING_NOTES = "staged string, done boolean"
DEFAULT_STOP = _dt.datetime(2026, 11, 20, tzinfo=_dt.timezone.utc)


def _series(spark, tables_dir):
    return load(spark, tables_dir, "series")


def _settled(spark, tables_dir):
    return S.resolve_points(_series(spark, tables_dir))


def resolve_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One settled value per series, field and time."""
    return _settled(spark, tables_dir)


def read_series(spark: SparkSession, tables_dir: str, measurement: str = "usage",
                start=DEFAULT_START, stop=DEFAULT_STOP, tags=None, fields=None) -> DataFrame:
    """Settled points of a measurement in [start, stop) with tag and field filters."""
    tags = {"platform": "dockerhub"} if tags is None else tags
    return S.read_series(_series(spark, tables_dir), measurement, start, stop, tags, fields)


def downsample(spark: SparkSession, tables_dir: str, every="1 minute",
               fn: str = "last") -> DataFrame:
    """Each settled series reduced to fixed time buckets."""
    return S.downsample(_series(spark, tables_dir), every, fn)


def chart_read_job(spark: SparkSession, tables_dir: str, measurement: str = "usage",
                   start=DEFAULT_START, stop=DEFAULT_STOP, tags=None, fields=None,
                   every="1 minute", fn: str = "last") -> DataFrame:
    """One chart: a settled range read, then bucketed."""
    tags = {"platform": "dockerhub"} if tags is None else tags
    rows = S.read_series(_series(spark, tables_dir), measurement, start, stop, tags, fields)
    return S.downsample(rows, every, fn, settled=True)


# Chart panels of the adoption dashboards: one measurement, tag filter and
# field list each, bucketed hourly over the whole store.
DASHBOARD_PANELS = [
    ("container pulls", "usage", {"platform": "dockerhub"}, ["pulls"], "1 hour", "last"),
    ("container stars", "usage", {"platform": "dockerhub"}, ["stars"], "1 hour", "last"),
    ("box downloads", "usage", {"platform": "vagrantup"}, ["pulls"], "1 hour", "last"),
    ("repository hits", "usage", {"platform": "epel"}, ["hits"], "1 hour", "last"),
    ("repository stars", "social", {"platform": "github"}, ["stars", "forks"], "1 hour", "last"),
    ("forum users", "social", {"platform": "reddit"}, ["total_users", "active_users"],
     "1 hour", "last"),
    ("ranking", "social", {"platform": "distrowatch"}, ["rank", "hits"], "1 hour", "last"),
]


def dashboard_queries(spark: SparkSession, tables_dir: str, panels=None) -> DataFrame:
    """The dashboard panels re-run over the store, one long table with ``panel``."""
    series = _series(spark, tables_dir)
    out = None
    for panel, measurement, tags, fields, every, fn in panels or DASHBOARD_PANELS:
        rows = S.downsample(S.read_series(series, measurement, None, None, tags, fields),
                            every, fn, settled=True).withColumn("panel", F.lit(panel))
        out = rows if out is None else out.unionByName(rows)
    return out.select("panel", *schemas.SERIES_KEY, "time", "value")


def hourly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.hourly_summary(_settled(spark, tables_dir))


def latest_levels(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return S.latest_levels(_series(spark, tables_dir), as_of)


def daily_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.daily_growth(_series(spark, tables_dir))


def level_drop_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.level_drops(_settled(spark, tables_dir))


def stale_series_report(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                        quiet="24 hours") -> DataFrame:
    return S.stale_series(_series(spark, tables_dir), as_of, quiet)


def series_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.series_cardinality(_series(spark, tables_dir))


def approx_series_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.approx_series_cardinality(_series(spark, tables_dir))


def approx_field_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.approx_field_quantiles(_settled(spark, tables_dir))


def overwrite_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.overwrite_audit(_series(spark, tables_dir))


def top_images_by_pulls(spark: SparkSession, tables_dir: str, k: int = 10,
                        as_of=DEFAULT_AS_OF) -> DataFrame:
    """Most-pulled container images by current pull level."""
    levels = S.latest_levels(_series(spark, tables_dir), as_of)
    current = S.current_by(levels, "usage", ["dockerhub"], "pulls", "image")
    return S.top_k(current, "image", "pulls", k)


def top_repos_by_stars(spark: SparkSession, tables_dir: str, k: int = 10,
                       as_of=DEFAULT_AS_OF) -> DataFrame:
    """Code repositories by current star level."""
    levels = S.latest_levels(_series(spark, tables_dir), as_of)
    current = S.current_by(levels, "social", ["github"], "stars", "repo")
    return S.top_k(current, "repo", "stars", k)


def org_adoption_summary(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Images or boxes per organisation and platform, with combined current pulls."""
    levels = S.latest_levels(_series(spark, tables_dir), as_of)
    current = S.current_by(levels, "usage", ["dockerhub", "vagrantup"], "pulls", "image")
    return S.org_adoption(current)


def adoption_report_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                        period: _dt.timedelta = _dt.timedelta(days=7)) -> DataFrame:
    """Each organisation's downloads, hits, stars and page rank side by side, with their change."""
    return adoption_report(_series(spark, tables_dir), as_of, period)


def backup_snapshot_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                        backup_root: str | None = None) -> DataFrame:
    """Dated, settled full copy of the store; the live store is left as is."""
    root = backup_root or run_dir(spark, "backups")
    path = export_snapshot(_series(spark, tables_dir), root, as_of)
    return read_store(spark, path).select(*schemas.SERIES_COLUMNS)


def store_reconcile(spark: SparkSession, tables_dir: str, host: str = M.DEFAULT_HOST) -> DataFrame:
    """Settled log-side points missing from the store or stored with another value."""
    rows, _ = M.ingest(load(spark, tables_dir, "messages"), host)
    return S.reconcile(S.resolve_points(rows), _settled(spark, tables_dir))


# ---------------------------------------------------------------- maintenance

def merge_into_store(spark: SparkSession, store: str, messages: DataFrame,
                     host: str = M.DEFAULT_HOST, quarantine: str | None = None) -> DataFrame:
    """Upsert a batch of messages into the store at ``store``, in place.

    Afterwards the store holds exactly the settled union of its rows and the
    batch: a later seq replaces a value at the same key and time, ties go to
    the greater value, and fields absent from the batch keep their old
    values.  Merging the same batch again changes nothing.
    """
    pts = M.for_staging(M.points_with_errors(messages, host)).checkpoint()
    if quarantine:
        M.rejects_of(pts).write.mode("append").parquet(quarantine)
    return settle_into_store(spark, store, M.to_series_rows(pts))


def compact_store(spark: SparkSession, store: str) -> DataFrame:
    """Bring the store at ``store`` to one settled row per key, in place."""
    return settle_into_store(spark, store, spark.createDataFrame([], schemas.SERIES))


def settle_into_store(spark: SparkSession, store: str, rows: DataFrame) -> DataFrame:
    """Add ``rows`` to the store and settle it, rewriting only the (measurement,
    date) folders that need it.

    Those are the folders that ``rows`` touch and those with a file that no
    earlier call has settled, by the record kept in ``store/_settled``. New
    contents are complete in a folder of their own before the first old one is
    replaced. If a call is stopped while replacing, the next one finishes it first.
    """
    finish_settling(spark, store)
    record = read_or_empty(spark, f"{store}/_settled/files", SETTLED_FILES)
    unsettled = _files_of(read_store(spark, store)).join(record, FOLDER + ["file"], "left_anti")
    # (measurement, date) pairs are bounded by the calendar, not the data.
    due = unsettled.select(FOLDER).union(rows.select(FOLDER)).distinct().checkpoint()
    if not due.isEmpty():
        existing = read_store(spark, store).join(F.broadcast(due), FOLDER, "left_semi")
        staged = run_dir(spark, "settled")
        write_series(existing.unionByName(rows), staged, settle=True)
        _note(spark, store, staged, done=False)
        finish_settling(spark, store)
    return read_store(spark, store).select(*schemas.SERIES_COLUMNS)


def finish_settling(spark: SparkSession, store: str) -> None:
    """Replace folders by staged contents that are complete but not yet noted as taken over."""
    notes = read_or_empty(spark, f"{store}/_settled/notes", SETTLING_NOTES)
    for note in notes.groupBy("staged").agg(F.bool_or("done").alias("done")).where("NOT done").collect():
        staged = read_store(spark, note.staged)
        overwrite_partitions(staged, store)
        replaced = _files_of(read_store(spark, store)).join(staged.select(FOLDER).distinct(), FOLDER, "left_semi")
        replaced.coalesce(1).write.mode("append").parquet(f"{store}/_settled/files")
        _note(spark, store, note.staged, done=True)


def _files_of(rows: DataFrame) -> DataFrame:
    return rows.select(*FOLDER, F.col("_metadata.file_name").alias("file")).distinct()


def _note(spark: SparkSession, store: str, staged: str, done: bool) -> None:
    (spark.createDataFrame([(staged, done)], SETTLING_NOTES).coalesce(1)
     .write.mode("append").parquet(f"{store}/_settled/notes"))


# Reference SQL (DuckDB) of the merge and the reconciliation: settling over
# the store plus the ingested log, and log-side against store-side points.
STORE_MERGE_SQL = (
    "WITH ing AS (" + M.INGEST_ROWS_SQL + "),\n"
    "u AS (SELECT measurement, host, platform, org, image, repo, field, value, time, seq FROM series"
    " UNION ALL SELECT measurement, host, platform, org, image, repo, field, value, time, seq FROM ing)\n"
    + S._settle_sql("SELECT * FROM u"))

STORE_RECONCILE_SQL = (
    "WITH ing AS (" + M.INGEST_ROWS_SQL + "),\n"
    "l AS (" + S._settle_sql("SELECT * FROM ing") + "),\n"
    "s AS (" + S._settle_sql("SELECT * FROM series") + ")\n"
    "SELECT l.measurement, l.host, l.platform, l.org, l.image, l.repo, l.field, l.time,\n"
    "       l.value AS log_value, s.value AS store_value,\n"
    "       CASE WHEN s.measurement IS NULL THEN 'missing' ELSE 'different' END AS status\n"
    "FROM l LEFT JOIN s ON l.measurement IS NOT DISTINCT FROM s.measurement\n"
    "  AND l.host IS NOT DISTINCT FROM s.host AND l.platform IS NOT DISTINCT FROM s.platform\n"
    "  AND l.org IS NOT DISTINCT FROM s.org AND l.image IS NOT DISTINCT FROM s.image\n"
    "  AND l.repo IS NOT DISTINCT FROM s.repo AND l.field IS NOT DISTINCT FROM s.field\n"
    "  AND l.time = s.time\n"
    "WHERE s.measurement IS NULL OR s.value IS DISTINCT FROM l.value")
