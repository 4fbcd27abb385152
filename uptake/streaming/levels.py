"""Continuously maintained current level of every series and field.

A streaming aggregation keeps, per series, ``max(struct(time, seq, value))``
in the state store (checkpointed): the greatest time, then at that time the
greatest seq, then the greatest value, which is exactly the settled value
at the series' latest time.  A late row changes the state only when it is at
or after the current greatest time.  Updated rows of each batch are appended
to the result table; ``read_levels`` folds them with the same maximum, so a
replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.schemas import SERIES_KEY
from uptake.sources.tables import read_store
from uptake.streaming.common import DEFAULT_TRIGGER, with_trigger


def current_state(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*SERIES_KEY).agg(
        F.max(F.struct("time", "seq", "value")).alias("m"))


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_latest_levels(spark: SparkSession, store_dir: str, out: str, checkpoint: str,
                        trigger=DEFAULT_TRIGGER, rocksdb_state: bool = True):
    """Start maintaining the levels of the store at ``store_dir`` into ``out``.

    The state holds one entry per series.  With ``rocksdb_state`` it lives in
    RocksDB on local disk (checkpointed to ``checkpoint``) instead of the
    executor heap, so the number of series is not bounded by memory.  The
    provider is fixed when the query first starts from a checkpoint.
    """
    state = current_state(read_store(spark, store_dir, streaming=True))

    def append_updates(batch: DataFrame, batch_id: int) -> None:
        (batch.select(*SERIES_KEY, F.col("m.time").alias("time"),
                      F.col("m.seq").alias("seq"), F.col("m.value").alias("value"))
         .write.mode("append").parquet(out))

    writer = (state.writeStream.outputMode("update").foreachBatch(append_updates)
              .option("checkpointLocation", checkpoint)
              .queryName(f"levels-{abs(hash(checkpoint)) % 10**8}"))
    key = "spark.sql.streaming.stateStore.providerClass"
    previous = spark.conf.get(key)
    if rocksdb_state:
        spark.conf.set(key, ROCKSDB)
    try:
        # The query copies the session's settings when it starts.
        return with_trigger(writer, trigger).start()
    finally:
        spark.conf.set(key, previous)


def read_levels(spark: SparkSession, out: str) -> DataFrame:
    """The current level table: per series, its latest time and settled value."""
    return (current_state(spark.read.parquet(out))
            .select(*SERIES_KEY, F.col("m.time").alias("time"),
                    F.col("m.value").alias("value")))
