"""Consumer-group-style offset commits that track how far a job has read.

Spark stores offsets in its checkpoint and never commits them to the broker, so lag and rewinds are monitored here.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from viewtally.operators.event_time import BATCH_MS, arrival_batch_start
from viewtally.sources.keyed_table import KeyedTable
from viewtally.sources.literals import create_literal_df
from viewtally.sources.storage import BatchId

_OFFSET_SCHEMA = (
    "partition_id bigint, batch_ms bigint, next_offset bigint, records_read bigint"
)


@dataclass(frozen=True)
class OffsetLog:
    """Offset log for one consumer group, with one commit per non-empty partition at the end of each batch."""

    table: KeyedTable
    group: str

    def stage(self, records_df: DataFrame, batch: BatchId) -> list[str]:
        offsets_df = _aggregate_offsets(
            records_df, "partition_id", arrival_batch_start()
        )
        # Previously committed offsets have a null batch_ms, so they sort first in the window.
        previous_df = create_literal_df(
            records_df.sparkSession, self._positions(batch), _OFFSET_SCHEMA
        )
        running_window = "OVER (PARTITION BY partition_id ORDER BY batch_ms)"
        commits_df = offsets_df.union(previous_df).selectExpr(
            "partition_id",
            f"timestamp_millis(batch_ms + {BATCH_MS}) AS commit_time",
            f"max(next_offset) {running_window} AS next_offset",
            f"sum(records_read) {running_window} AS records_read",
        )
        return self.table.stage(
            commits_df.filter("commit_time IS NOT NULL").withColumn(
                "group_name", F.lit(self.group)
            )
        )

    def commit(
        self, staged_dirs: list[str], partition_offsets: list[Row], batch: BatchId
    ) -> None:
        """Commit the offsets, skipping replayed micro-batches. Call only after the micro-batch's outputs are stored."""
        if self.table.has(batch):
            self.table.unstage(staged_dirs)
            return
        positions = {
            position["partition_id"]: position for position in self._positions(batch)
        }
        for partition_id, next_offset, record_count in partition_offsets:
            previous = positions.get(partition_id, {})
            positions[partition_id] = {
                "partition_id": partition_id,
                "next_offset": max(
                    next_offset, previous.get("next_offset", next_offset)
                ),
                "records_read": record_count + previous.get("records_read", 0),
            }
        self.table.commit_upsert(
            staged_dirs, batch, {self.group: {batch.stream: list(positions.values())}}
        )

    def _positions(self, batch: BatchId) -> list[dict]:
        """Return the stream's committed positions. A job with a new checkpoint is a new stream and has none."""
        return self.table.notes().get(self.group, {}).get(batch.stream, [])


def collect_partition_offsets(records_df: DataFrame) -> list[Row]:
    """Collect the next offset and record count per partition. The result size is bounded by the partition count."""
    return _aggregate_offsets(records_df, "partition_id").collect()


def _aggregate_offsets(df: DataFrame, *group_cols: str | Column) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        F.expr("max(msg_offset) + 1 AS next_offset"), F.expr("count(*) AS records_read")
    )
