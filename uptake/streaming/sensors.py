"""Continuous sensors: landed responses become messages as they arrive.

The responses folder is read as a file stream and joined, batch by batch, to
the static targets table (broadcast after a size check).  Each micro-batch
runs the batch extractors of the five JSON sources; identical responses
within a batch count once, and identical responses landing in separate
batches each give a message, which settling downstream makes harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.functions.columns import topic_for
from uptake.operators import readings as X
from uptake.sources.sinks import publish, write_quarantine
from uptake.sources.tables import read_responses
from uptake.streaming.common import DEFAULT_TRIGGER, with_trigger


def start_sensors(spark: SparkSession, responses_dir: str, targets: DataFrame, log: str,
                  quarantine: str, checkpoint: str, trigger=DEFAULT_TRIGGER,
                  max_files_per_trigger: int | None = None, sources=X.JSON_SOURCES):
    """Start the sensor query; returns the running query."""
    stream = read_responses(spark, responses_dir, streaming=True,
                            max_files_per_trigger=max_files_per_trigger)

    def sense_batch(batch: DataFrame, batch_id: int) -> None:
        pairs = (X.all_json_readings(targets, batch, sources)
                 .withColumn("topic", topic_for("source"))
                 .withColumn("seq", F.unix_micros("fetched_at"))
                 .persist())
        try:
            publish(pairs.where(F.col("error").isNull())
                    .select("topic", "payload", "seq"), log)
            write_quarantine(X.rejects_of(pairs), quarantine)
        finally:
            pairs.unpersist()

    writer = (stream.writeStream.foreachBatch(sense_batch)
              .option("checkpointLocation", checkpoint)
              .queryName(f"sensors-{abs(hash(checkpoint)) % 10**8}"))
    return with_trigger(writer, trigger).start()
