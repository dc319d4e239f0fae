"""Shared streaming utilities: the job runner and stream deduplication."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hoptally.operators.partitioning import task_count
from hoptally.session import SHUFFLE_PARTITIONS, defaults, is_local
from hoptally.sources.filesystem import qualify_path
from hoptally.sources.scratch import scratch_scope

_STREAMING = "org.apache.spark.sql.execution.streaming"

# Jobs retain state for every key they have seen, so use RocksDB on a cluster to keep it off the heap.
CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On local disk a plain rename is atomic, and the default manager spawns shell commands for each file.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
}
# Without this setting, every micro-batch joined to a sorted bucketed table re-sorts the buckets.
_BUCKET_ORDERING_SETTING = "spark.sql.legacy.bucketedTableScan.outputOrdering"


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its micro-batch handler, and a `read` callback for the current output.

    Progress is checkpointed to `<folder>/checkpoint`, so a job recreated with the same folder resumes.
    Spark replays the last batch after a failure, so `handle_batch` must be idempotent.
    """

    updates: DataFrame
    folder: str
    handle_batch: Callable[[DataFrame, int], object]
    read: Callable[[], DataFrame]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every `interval` (e.g. '1 minute'); if omitted, process the available input and stop."""
        writer = self.updates.writeStream.outputMode("update").option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        # A streaming query copies the session config at startup.
        with defaults(self.updates.sparkSession, self._defaults()):
            return writer.foreachBatch(self._handle).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the query, and return the output."""
        self.start().awaitTermination()
        return self.read()

    def _defaults(self) -> dict[str, str]:
        spark = self.updates.sparkSession
        # The state partition count is fixed on the first run, and adaptive query execution cannot adjust it.
        conf = {
            SHUFFLE_PARTITIONS: str(task_count(spark)),
            _BUCKET_ORDERING_SETTING: "true",
        }
        if not is_local(spark):
            conf |= CLUSTER_DEFAULTS
        elif qualify_path(spark, self.folder).startswith("file:"):
            conf |= _LOCAL_DISK_DEFAULTS
        return conf

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            self.handle_batch(batch_df, batch_id)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Streaming `dropDuplicates` shuffles every duplicate, so a repeatedly redelivered row skews one
    task. Partial aggregation combines duplicates before the shuffle instead. All columns are kept
    in the state store, so select only those you need.
    """
    grouped = stream_df.withColumn("_batch_time", F.current_timestamp()).groupBy(
        *stream_df.columns
    )
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return grouped.agg(is_new.alias("_is_new")).where("_is_new").drop("_is_new")
