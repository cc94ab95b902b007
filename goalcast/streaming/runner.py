"""Shared streaming utilities: triggers and rate limits, replay-safe sinks, and query lifecycle management."""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from goalcast.sources.scratch import cached
from goalcast.sources.tables import create_small_df, read_stream_with_schema

# These jobs use no watermark, so their state is unbounded and must be kept off-heap.
# Values already set on the session take precedence over these defaults.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_MAX_BACKLOG_BATCH = 100_000


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a stream.

    With an `interval` such as "1 minute", the query runs until stopped. Without one, it processes the
    available files and terminates. Each micro-batch reads at most `files_per_batch` files.
    """

    interval: str | None = None
    files_per_batch: int = 1_000

    @classmethod
    def in_halves(cls, file_count: int) -> "Pace":
        """Split a known backlog into at least two micro-batches so an interruption doesn't lose all progress."""
        return cls(
            files_per_batch=min(max((file_count + 1) // 2, 1), _MAX_BACKLOG_BATCH)
        )

    def read(self, spark: SparkSession, path: str, table: str) -> DataFrame:
        return read_stream_with_schema(spark, path, table, self.files_per_batch)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, pace: Pace
) -> StreamingQuery:
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = writer.option("checkpointLocation", checkpoint).trigger(**trigger)
    # A query copies the session config on start, so the original config can be restored immediately.
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        return writer.start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def append_to_table(
    df: DataFrame, output: str, partition_by: Sequence[str], checkpoint: str, pace: Pace
) -> StreamingQuery:
    """Append a stream to a Parquet table. Spark's file sink commits each micro-batch exactly once."""
    writer = (
        df.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", output)
    )
    return _start_query(df.sparkSession, writer, checkpoint, pace)


def for_each_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, str], None],
    checkpoint: str,
    pace: Pace,
    mode: str = "append",
) -> StreamingQuery:
    """Call `handler` with each non-empty micro-batch and a batch tag that is stable across replays."""
    spark = df.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            # count() evaluates the whole batch, which commits the stream's state even if `handler` skips a replay.
            if batch.count():
                # Spark disables adaptive query execution in a stateful stream's own session. Rebinding the batch
                # to the caller's session restores skew join handling.
                handler(
                    create_small_df(spark, [], batch.schema).union(batch),
                    f"batch{batch_id}",
                )

    return _start_query(
        spark,
        df.writeStream.outputMode(mode).foreachBatch(process_batch),
        checkpoint,
        pace,
    )


def await_termination(query: StreamingQuery) -> None:
    """Wait for a query to terminate and raise its error, if any. Stop the query if the wait is interrupted."""
    try:
        # Poll in Python so an interrupt can be handled without breaking an in-flight JVM call.
        while query.isActive:
            time.sleep(0.1)
        query.awaitTermination()
    finally:
        query.stop()
