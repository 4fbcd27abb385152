"""Continuous ingest of the message log into the series store.

Each micro-batch runs the batch ingest unchanged: route, decode, tag, one
row per field, appended to the store partitioned by measurement and date,
with undecodable messages quarantined.  No state is kept across batches and
no watermark applies, so late messages are never dropped.  Progress lives in
the checkpoint: after a stop the query resumes from the last committed
batch; a batch interrupted mid-write is replayed, which can only add exact
repeats that settling removes on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uptake.operators import messages as M
from uptake.sources.sinks import write_quarantine, write_series
from uptake.sources.tables import read_messages
from uptake.streaming.common import DEFAULT_TRIGGER, with_trigger


def start_ingest(spark: SparkSession, log_dir: str, store: str, quarantine: str,
                 checkpoint: str, host: str = M.DEFAULT_HOST, trigger=DEFAULT_TRIGGER,
                 max_files_per_trigger: int | None = None):
    """Start the ingest query over the log folder ``log_dir``; returns the query."""
    stream = read_messages(spark, log_dir, streaming=True,
                           max_files_per_trigger=max_files_per_trigger)

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        pts = M.points_with_errors(batch, host).persist()
        try:
            write_series(M.to_series_rows(pts), store)
            write_quarantine(M.rejects_of(pts), quarantine)
        finally:
            pts.unpersist()

    writer = (stream.writeStream.foreachBatch(ingest_batch)
              .option("checkpointLocation", checkpoint)
              .queryName(f"ingest-{abs(hash(checkpoint)) % 10**8}"))
    return with_trigger(writer, trigger).start()
