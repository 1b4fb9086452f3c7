"""Track event-time progress across micro-batches.

Records may be read out of arrival order: a rate-limited read lets partitions drift apart, and a timestamp may
simply be wrong. Arrival batches are therefore ordered within each micro-batch, after everything read earlier.
Progress is monotonic, and an arrival time cannot stall it, however far in the future it is.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.operators.event_time import (
    compute_batch_progress,
    compute_partition_progress,
    get_partition_max_event_times,
    min_active_progress,
)
from viewtally.sources.literals import create_literal_df

PROGRESS_ROW_BYTES = 32
_PARTITION_STATE_SCHEMA = "partition_id bigint, max_event_ms bigint, heard_ms bigint"


@dataclass(frozen=True)
class Progress:
    """Event-time progress as of the last arrival batch, which may continue into the next micro-batch.

    When progress follows the slowest partition, ``partitions`` lists each known partition with its maximum event
    time and the batch in which it was last seen. It is ``None`` when progress follows the fastest partition.
    """

    batch_ms: int | None = None
    before_ms: int | None = None
    through_ms: int | None = None
    partitions: list[dict] | None = None

    def as_clock(self, spark: SparkSession) -> DataFrame:
        return create_literal_df(
            spark,
            [asdict(self)],
            "batch_ms bigint, before_ms bigint, through_ms bigint",
        )

    def clock(
        self, views_df: DataFrame, idle_timeout_ms: int | None = None
    ) -> DataFrame:
        """Compute the progress for each arrival batch in a micro-batch, continuing from this state."""
        batch_window = Window.orderBy("batch_ms")
        if self.partitions is None:
            progress_df = compute_batch_progress(views_df)
        else:
            # Each partition's saved state is added with a null ``batch_ms``, which sorts first.
            state_df = create_literal_df(
                views_df.sparkSession, self.partitions, _PARTITION_STATE_SCHEMA
            )
            partition_progress_df = compute_partition_progress(
                get_partition_max_event_times(views_df).unionByName(
                    state_df, allowMissingColumns=True
                )
            )
            min_progress_df = partition_progress_df.groupBy("batch_ms").agg(
                min_active_progress(idle_timeout_ms).alias("slowest_ms")
            )
            progress_df = min_progress_df.filter("batch_ms IS NOT NULL").withColumn(
                "through_ms", F.max("slowest_ms").over(batch_window)
            )
        through_col = F.greatest("through_ms", F.lit(self.through_ms))
        initial_col = F.when(
            F.col("batch_ms") == self.batch_ms, self.before_ms
        ).otherwise(self.through_ms)
        before_col = F.coalesce(F.lag(through_col).over(batch_window), initial_col)
        return progress_df.select(
            "batch_ms", before_col.alias("before_ms"), through_col.alias("through_ms")
        )

    def advance(
        self, views_df: DataFrame, progress_df: DataFrame
    ) -> tuple["Progress", int]:
        """Return the progress after a micro-batch and the number of arrival batches it contains."""
        last_row, num_batches = progress_df.selectExpr(
            "max(struct(batch_ms, before_ms, through_ms))", "count(*)"
        ).first()
        if not num_batches:
            return self, 0
        if self.partitions is None:
            return Progress(*last_row), num_batches
        # This collects only one row per topic partition, as many as the stream already tracks offsets for.
        partition_states = {
            partition["partition_id"]: partition for partition in self.partitions
        }
        for partition_id, max_event_ms, last_seen_ms in (
            views_df.groupBy("partition_id").max("event_ms", "batch_ms").collect()
        ):
            max_event_ms = max(
                max_event_ms,
                partition_states.get(partition_id, {}).get(
                    "max_event_ms", max_event_ms
                ),
            )
            partition_states[partition_id] = {
                "partition_id": partition_id,
                "max_event_ms": max_event_ms,
                "heard_ms": last_seen_ms,
            }
        return Progress(*last_row, list(partition_states.values())), num_batches
