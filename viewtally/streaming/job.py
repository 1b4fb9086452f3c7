"""Base classes for streaming jobs, handling checkpoints, triggers and micro-batch ids."""

import logging
import time
from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from viewtally.session import run_concurrently, temporary_settings
from viewtally.sources.keyed_table import KeyedTable
from viewtally.sources.storage import BatchId, Folder
from viewtally.sources.table import TableLayout, Rewrite, Table
from viewtally.sources.warehouse import Warehouse
from viewtally.streaming.upkeep import BackgroundCompactor

DEFAULT_TRIGGER_INTERVAL = "1 minute"

_log = logging.getLogger(__name__)

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_BATCH_SETTINGS = {
    # Let adaptive query execution size the partitions of cached data too, and therefore the output files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Rows are cached for only one micro-batch, so compression is not worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The state row count metric would cost a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Updates are emitted with the data that triggers them, so an empty micro-batch has nothing to write.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
# On a mounted disk Hadoop already writes checksums, and the default file manager spawns subprocesses for renames.
_MOUNTED_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


class StreamJob(ABC):
    """Base class for jobs that pass each micro-batch of a stream to ``process``.

    After a crash, Spark retries the last micro-batch with the same rows and the same id.
    ``process`` must therefore be idempotent.
    """

    uses_state_store: ClassVar[bool] = False

    def __init__(self, spark: SparkSession, checkpoint: str):
        if not checkpoint:
            raise ValueError("a streaming job needs a checkpoint path")
        self.spark = spark
        self.checkpoint = checkpoint

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that are defined once, on the streaming DataFrame."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch: BatchId) -> None:
        """Write one micro-batch of the prepared stream to the outputs."""

    def tidy(self) -> None:
        """Run maintenance on the outputs and state between micro-batches."""

    def settle(self) -> None:
        """Complete any maintenance that ``tidy`` started or deferred, after the stream has stopped."""

    def start(
        self, stream_df: DataFrame, interval: str | None = DEFAULT_TRIGGER_INTERVAL
    ) -> StreamingQuery:
        """Start the query, triggering and checkpointing every ``interval``; with ``None``, stop once caught up."""
        writer = (
            self.prepare(stream_df)
            .writeStream.queryName(f"{type(self).__name__} at {self.checkpoint}")
            .outputMode("update" if self.uses_state_store else "append")
            .option("checkpointLocation", f"{self.checkpoint}/stream")
            .foreachBatch(self._process)
        )
        writer = (
            writer.trigger(availableNow=True)
            if interval is None
            else writer.trigger(processingTime=interval)
        )
        with temporary_settings(self.spark, self._settings()):
            return writer.start()

    def drain(self, stream_df: DataFrame) -> None:
        """Process all currently available data, then return."""
        self.start(stream_df, interval=None).awaitTermination()
        self.settle()

    def state_table(self, name: str, layout: TableLayout) -> Table:
        """Return a state table stored under the job's checkpoint directory."""
        return Table(self.spark, f"{self.checkpoint}/{name}", layout)

    def _process(self, batch_df: DataFrame, batch_number: int) -> None:
        start_time = time.monotonic()
        # The query id is stored in the checkpoint: restarts keep it, and a new checkpoint gets a new one.
        self.process(
            batch_df,
            BatchId(
                self.spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                batch_number,
            ),
        )
        self.tidy()
        _log.info(
            "%s finished micro-batch %d in %.1f s",
            type(self).__name__,
            batch_number,
            time.monotonic() - start_time,
        )

    def _settings(self) -> dict[str, str]:
        """Return the default Spark settings for this query, excluding any already set on the session."""
        settings = _BATCH_SETTINGS | (
            _STATE_STORE_SETTINGS if self.uses_state_store else {}
        )
        if Folder(self.spark, self.checkpoint).is_local():
            settings |= _MOUNTED_DISK_SETTINGS
        return {
            name: value
            for name, value in settings.items()
            if self.spark.conf.get(name, None) is None
        }


class WarehouseJob(StreamJob):
    """A job that writes to a warehouse and, by default, stores its checkpoint there under its ``name``."""

    name: ClassVar[str]

    def __init__(self, warehouse: Warehouse, checkpoint: str | None = None):
        super().__init__(warehouse.spark, checkpoint or warehouse.checkpoint(self.name))
        self.warehouse = warehouse
        self._upserted: list[KeyedTable] = []
        self._upkeep = BackgroundCompactor()

    def upserted(self, name: str) -> KeyedTable:
        """Return a warehouse table, registering it as an upsert target so the job merges its pending changes."""
        self._upserted.append(self.warehouse[name])
        return self._upserted[-1]

    def rewrites(self) -> list[Rewrite]:
        """Return the rewrites that are due to run in the background."""
        return [table.rewrite(table.crowded_days()) for table in self._upserted]

    def tidy(self) -> None:
        if self.warehouse.merge_every == 1:
            self._merge()
        if not self._upkeep.is_busy():
            self._upkeep.finish()
            self._upkeep.begin(self.rewrites())

    def settle(self) -> None:
        self._upkeep.finish()
        self._merge()

    def _merge(self) -> None:
        if self._upserted:
            run_concurrently(self.spark, *(table.merge for table in self._upserted))
