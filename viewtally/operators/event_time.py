"""Event-time progress tracking, which determines when a count is published and when a view is too late.

Progress is the maximum event time seen so far. It advances once per *batch*, a clock minute of arrival time, so
results depend only on the data and not on a stream's micro-batch boundaries.

A *progress table* has one row per batch: ``batch_ms``, and the progress before (``before_ms``) and after
(``through_ms``) it. That is about half a million rows a year regardless of traffic, so it is sorted in one task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtally.functions.times import (
    DAY_MS,
    MINUTE_MS,
    SECOND_MS,
    floor_to_multiple,
    is_valid_epoch_ms,
    slot,
)
from viewtally.operators.ordered import BLOCK_COLUMN, in_blocks, with_running_aggregates
from viewtally.schemas import OFFSET_KEY

BATCH_MS = MINUTE_MS
ARRIVAL_ORDER = ["arrival_time", *OFFSET_KEY]


@dataclass(frozen=True)
class LatenessPolicy:
    """Thresholds for publishing and closing event-time windows.

    A window is published ``out_of_order_ms`` after it ends, and accepts late views for another ``allowed_lateness_ms``.

    The predicates apply to the ``window_ms`` column. Their ``progress`` is a column name, a number, or ``None`` if
    there is no progress yet.
    """

    window_length_ms: int = MINUTE_MS
    out_of_order_ms: int = 20 * SECOND_MS
    allowed_lateness_ms: int = DAY_MS

    def __post_init__(self):
        if (
            self.window_length_ms <= 0
            or self.out_of_order_ms < 0
            or self.allowed_lateness_ms < 0
        ):
            raise ValueError(
                "the window length must be positive, and no delay may be negative"
            )

    @property
    def publish_after_ms(self) -> int:
        """Offset from the window start that progress must reach for the window to be published."""
        return self.window_length_ms + self.out_of_order_ms

    @property
    def close_after_ms(self) -> int:
        """Offset from the window start that progress must reach for further views to be too late."""
        return self.publish_after_ms + self.allowed_lateness_ms

    def is_published(self, progress: str | int | None) -> Column:
        return _has_passed(progress, self.publish_after_ms)

    def is_closed(self, progress: str | int | None) -> Column:
        return _has_passed(progress, self.close_after_ms)

    def watermark(self, progress: str) -> Column:
        """Return the last millisecond of event time that is considered complete."""
        return F.expr(f"{progress} - {self.out_of_order_ms + 1}")


DEFAULT_POLICY = LatenessPolicy()


def _has_passed(progress: str | int | None, margin_ms: int) -> Column:
    if progress is None:
        return F.lit(False)
    return F.expr(
        f"{progress} IS NOT NULL AND window_ms <= bigint({progress}) - {margin_ms}"
    )


def is_usable() -> Column:
    """Check that a decoded record has the postcode and valid event time needed to count it."""
    return (
        F.isnotnull("postcode")
        & F.isnotnull("event_ms")
        & is_valid_epoch_ms("event_ms")
    )


def is_near_arrival(tolerance_ms: int) -> Column:
    """Check that the event time is within ``tolerance_ms`` of the arrival time, at microsecond precision."""
    return is_valid_epoch_ms("event_ms") & F.expr(
        f"try_multiply(event_ms, 1000) BETWEEN unix_micros(arrival_time) - {tolerance_ms * 1000}"
        f" AND unix_micros(arrival_time) + {tolerance_ms * 1000}"
    )


def arrival_batch_start() -> Column:
    return floor_to_multiple("unix_millis(arrival_time)", BATCH_MS).alias("batch_ms")


def get_countable_views(
    records: DataFrame, policy: LatenessPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the usable records with their batch start (``batch_ms``) and window start (``window_ms``)."""
    window_start = floor_to_multiple("event_ms", policy.window_length_ms).alias(
        "window_ms"
    )
    return records.filter(is_usable()).select("*", arrival_batch_start(), window_start)


def compute_batch_progress(views: DataFrame) -> DataFrame:
    """Build the progress table across all partitions, with each batch's usable row count and maximum event time."""
    batches = views.groupBy("batch_ms").agg(
        F.count("event_ms").alias("usable_rows"),
        F.max("event_ms").alias("max_event_ms"),
    )
    return batches.selectExpr(
        "*",
        "max(max_event_ms) OVER (ORDER BY batch_ms ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_ms",
        "max(max_event_ms) OVER (ORDER BY batch_ms ROWS UNBOUNDED PRECEDING) AS through_ms",
    )


def get_partition_max_event_times(views: DataFrame) -> DataFrame:
    """Return each partition's maximum event time for every batch in which it has records."""
    max_event_times = views.groupBy("partition_id", "batch_ms").agg(
        F.max("event_ms").alias("max_event_ms")
    )
    return max_event_times.withColumn("heard_ms", F.col("batch_ms"))


def compute_partition_progress(max_event_times: DataFrame) -> DataFrame:
    """Return, per batch, the progress (``peak_ms``) and idle time (``idle_ms``) of every partition known so far.

    A partition that has never delivered a record has no progress and is treated as idle indefinitely.
    """
    batches = max_event_times.select("batch_ms").distinct()
    batches = batches.selectExpr(
        "*",
        "row_number() OVER (ORDER BY batch_ms) AS number",
        "count(*) OVER () AS batches",
    )
    over_clause = "OVER (PARTITION BY partition_id ORDER BY number)"
    numbered = max_event_times.withColumnRenamed("batch_ms", "own_ms").join(
        batches, F.expr("own_ms <=> batch_ms")
    )
    progress_ranges = numbered.selectExpr(
        "partition_id",
        "heard_ms",
        f"max(max_event_ms) {over_clause} AS peak_ms",
        f"sequence(number, coalesce(lead(number) {over_clause} - 1, int(batches))) AS numbers",
    )
    forward_filled = progress_ranges.withColumn("number", F.explode("numbers")).join(
        batches, "number"
    )
    return forward_filled.selectExpr(
        "batch_ms", "partition_id", "peak_ms", "batch_ms - heard_ms AS idle_ms"
    )


def min_active_progress(idle_timeout_ms: int | None) -> Column:
    """Build an aggregate over ``compute_partition_progress`` rows for the minimum progress of non-idle partitions.

    The result is null if any of those partitions has no progress yet.
    """
    is_active = "true" if idle_timeout_ms is None else f"idle_ms < {idle_timeout_ms}"
    return F.expr(f"(min(struct(peak_ms)) FILTER (WHERE {is_active})).peak_ms")


def compute_min_partition_progress(max_event_times: DataFrame) -> DataFrame:
    """Return, per batch, the slowest partition, its progress (``through_ms``) and the maximum progress (``fastest_ms``).

    ``through_ms`` is null until every partition has delivered a record. Idle partitions are not forward-filled
    into every batch. Partition progress is monotonic, so the current minimum equals the minimum of all values
    that are superseded later or never, which takes a single running minimum in reverse batch order.
    """
    window_sql = "PARTITION BY partition_id ORDER BY batch_ms"
    progress_updates = max_event_times.selectExpr(
        "*",
        f"max(max_event_ms) OVER ({window_sql} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS old_ms",
        f"max(max_event_ms) OVER ({window_sql} ROWS UNBOUNDED PRECEDING) AS new_ms",
        f"lead(batch_ms) OVER ({window_sql}) IS NULL AS is_last",
    )
    batches = progress_updates.groupBy("batch_ms").agg(
        F.expr("min(struct(old_ms AS progress, partition_id)) AS replaced"),
        F.expr(
            "min(struct(new_ms AS progress, partition_id)) FILTER (WHERE is_last) AS lasting"
        ),
        F.expr("max(new_ms) AS peak_ms"),
    )
    latest_first = Window.orderBy(F.desc("batch_ms"))
    slowest = F.least(
        F.min("replaced").over(latest_first.rowsBetween(Window.unboundedPreceding, -1)),
        F.min("lasting").over(
            latest_first.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        ),
    )
    return batches.withColumn("slowest", slowest).selectExpr(
        "batch_ms",
        "slowest.progress AS through_ms",
        "if(slowest.progress IS NULL, NULL, slowest.partition_id) AS slowest_partition_id",
        "max(peak_ms) OVER (ORDER BY batch_ms ROWS UNBOUNDED PRECEDING) AS fastest_ms",
    )


def with_record_progress(views: DataFrame) -> DataFrame:
    """Add ``max_seen_ms``, the maximum event time seen before each record in arrival order."""
    return with_running_aggregates(
        in_blocks(views, ARRIVAL_ORDER),
        ARRIVAL_ORDER,
        {"max_seen_ms": ("max", "event_ms")},
    )


def with_first_batch_reaching(
    targets: DataFrame, batch_progress: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``reached_in_ms``, the first batch whose ``through_ms`` is at least ``goal_ms``, or null if there is none.

    This is an as-of join intended for a few targets per window. Targets and batches are unioned and scanned in
    descending event-time order, in one-day blocks. With ``by``, progress is tracked separately for each group.
    """
    batches = batch_progress.selectExpr(
        *by, "-through_ms AS _axis", "false AS _is_goal", "batch_ms AS _batch"
    ).dropna()
    timeline = (
        targets.selectExpr("*", "-goal_ms AS _axis", "true AS _is_goal")
        .unionByName(batches, allowMissingColumns=True)
        .withColumn(BLOCK_COLUMN, slot("_axis", DAY_MS))
    )
    scanned = with_running_aggregates(
        timeline, ["_axis", "_is_goal"], {"reached_in_ms": ("min", "_batch")}, by
    )
    return scanned.filter("_is_goal").select(*targets.columns, "reached_in_ms")
