"""Write a stream to stored tables with exactly-once semantics for each micro-batch."""

import contextlib
import dataclasses
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assaylake.sources.stored import CommitMarkers

# Default Spark configuration for streams. Values set on the session take precedence.
STREAM_SETTINGS = {
    # Use RocksDB because state has one entry per result and would outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Let Spark coalesce the partitions of a small batch even though the batch is cached.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Write small batches with few tasks to avoid producing one tiny file per partition.
_MIN_ROWS_PER_TASK = 20_000


@dataclasses.dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, `rows`, and the callbacks that process each micro-batch.

    Each batch is transformed by `reduce`, cached, and passed to `store` with the commit markers
    that identify it. `store` forwards them to every table it writes. After a restart Spark replays
    the last batch, and tables that have already committed its markers skip it.
    """

    rows: DataFrame
    store: Callable[[DataFrame, CommitMarkers], object]
    reduce: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df

    def start(self, checkpoint_dir: str, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every`. If unset, process available input and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.rows.writeStream.outputMode("update").foreachBatch(self._process)
        with _temporary_conf_defaults(self.rows.sparkSession, STREAM_SETTINGS):
            return writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir)

    def catch_up(self, checkpoint_dir: str) -> None:
        """Process all input that has arrived since the last run with this `checkpoint_dir`."""
        self.start(checkpoint_dir).awaitTermination()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so it has the same lifetime as the batch IDs.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        reduced_df = self.reduce(batch_df).persist()
        try:
            # Materializing the cache commits the streaming state, even if every table skips the batch.
            num_partitions = reduced_df.count() // _MIN_ROWS_PER_TASK + 1
            self.store(
                reduced_df.coalesce(num_partitions), {f"stream {query_id}": batch_id}
            )
        finally:
            reduced_df.unpersist()


@contextlib.contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of `keys` once, in the micro-batch where it first appears.

    `dropDuplicates` would send all duplicates of a row to one task, whereas an aggregation combines
    them before the shuffle. In a stream `current_timestamp` is the batch timestamp, so a key is
    new exactly when its earliest and latest batch timestamps are equal.
    """
    return (
        stream_df.withColumn("_batch", F.current_timestamp())
        .groupBy(*keys)
        .agg((F.min("_batch") == F.max("_batch")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
