"""Session settings and the shared output folder of jobs."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC, as every time in the data model is, and let the
    last of repeated JSON keys count, as other JSON readers do."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a local master with no such setting (tests, a laptop) a fresh folder is
    made and registered as the checkpoint folder.  On a cluster the setting
    must be given, since a machine-local folder is not visible to executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        sc = spark.sparkContext
        root = sc.getCheckpointDir()
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_CONF} to a folder on shared storage")
            root = tempfile.mkdtemp(prefix="uptake-")
            sc.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/uptake-runs/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
