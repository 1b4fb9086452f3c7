"""Count jobs built on Spark's native watermark and state store, for cases that need no side output of late views."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.functions.times import DAY_MS, MINUTE_MS
from viewtally.operators.counts import sum_partial_counts, count_views
from viewtally.operators.event_time import (
    DEFAULT_POLICY,
    LatenessPolicy,
    is_near_arrival,
    is_usable,
)
from viewtally.operators.scaling import collect_distinct_days, materialise
from viewtally.schemas import COUNT_COLUMNS, COUNT_KEY, VIEW_COLUMNS
from viewtally.sources.storage import BatchId
from viewtally.sources.warehouse import Warehouse
from viewtally.streaming.job import WarehouseJob


def _apply_watermark(views: DataFrame, delay_ms: int) -> DataFrame:
    timestamped_views = views.withColumn("event_time", F.timestamp_millis("event_ms"))
    return timestamped_views.withWatermark("event_time", _format_interval(delay_ms))


def _format_interval(length_ms: int) -> str:
    return f"{length_ms} milliseconds"


def _filter_by_arrival_tolerance(stream: DataFrame, tolerance_ms: int) -> DataFrame:
    """Keep views within ``tolerance_ms`` of their arrival time, and apply a watermark that drops none of them.

    The delay covers twice the tolerance because one view may be a full tolerance ahead and the next equally far behind.
    """
    views = stream.filter(F.isnotnull("postcode") & is_near_arrival(tolerance_ms))
    return _apply_watermark(views, 2 * tolerance_ms + MINUTE_MS)


class LiveCountJob(WarehouseJob):
    """Upserts every changed count into ``live_view_count`` immediately, and drops views that arrive too late.

    Spark filters late rows using the watermark from before the previous micro-batch, so a view that has only just
    expired may still be counted. Watermarks start at the Unix epoch, so earlier views are excluded.
    """

    name = "live-counts"
    uses_state_store = True

    def __init__(
        self,
        warehouse: Warehouse,
        policy: LatenessPolicy = DEFAULT_POLICY,
        checkpoint: str | None = None,
    ):
        super().__init__(warehouse, checkpoint)
        self.policy = policy
        self.counts = self.upserted("live_view_count")

    @staticmethod
    def usable(views: DataFrame) -> DataFrame:
        return views.filter(is_usable()).filter("event_ms >= 0")

    def prepare(self, stream: DataFrame) -> DataFrame:
        views = _apply_watermark(
            self.usable(stream),
            self.policy.out_of_order_ms + self.policy.allowed_lateness_ms,
        )
        counts = views.groupBy(
            "postcode",
            F.window("event_time", _format_interval(self.policy.window_length_ms)),
        ).count()
        return counts.selectExpr(
            "postcode", "window.start AS window_start", "count AS view_count"
        )

    def process(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        # The counts are cumulative, so the upsert is idempotent.
        self.counts.stream_upsert(batch_df)


class SlidingCountJob(WarehouseJob):
    """Maintains per-postcode counts in ``sliding_view_count`` over windows of ``length_ms``, sliding by ``slide_ms``."""

    name = "sliding-counts"
    uses_state_store = True

    def __init__(
        self,
        warehouse: Warehouse,
        length_ms: int = 5 * MINUTE_MS,
        slide_ms: int = MINUTE_MS,
        tolerance_ms: int = DAY_MS,
        checkpoint: str | None = None,
    ):
        super().__init__(warehouse, checkpoint)
        self.window = F.window(
            "event_time", _format_interval(length_ms), _format_interval(slide_ms)
        )
        self.tolerance_ms = tolerance_ms
        self.counts = self.upserted("sliding_view_count")

    def prepare(self, stream: DataFrame) -> DataFrame:
        counts = (
            _filter_by_arrival_tolerance(stream, self.tolerance_ms)
            .groupBy("postcode", self.window)
            .count()
        )
        return counts.selectExpr(
            "postcode",
            "window.start AS window_start",
            "window.end AS window_end",
            "count AS view_count",
        )

    def process(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.counts.stream_upsert(batch_df)


class DistinctCountJob(WarehouseJob):
    """Maintains deduplicated counts in ``distinct_view_count``, so a redelivered view is counted only once.

    Deduplication uses an aggregation rather than ``dropDuplicates`` because only an aggregation combines duplicates
    before the shuffle; a burst of redeliveries would otherwise skew a single task. A view is new if all its copies
    arrived in one micro-batch, and the watermark evicts its state once no further duplicate can be accepted.
    """

    name = "distinct-counts"
    uses_state_store = True

    def __init__(
        self,
        warehouse: Warehouse,
        tolerance_ms: int = DAY_MS,
        checkpoint: str | None = None,
    ):
        super().__init__(warehouse, checkpoint)
        self.tolerance_ms = tolerance_ms
        self.counts = self.upserted("distinct_view_count")

    def prepare(self, stream: DataFrame) -> DataFrame:
        # In a streaming query, current_timestamp() is the micro-batch timestamp and stays the same on replay.
        views = _filter_by_arrival_tolerance(stream, self.tolerance_ms).withColumn(
            "seen_in", F.current_timestamp()
        )
        return views.groupBy(*VIEW_COLUMNS).agg(
            F.expr("min(seen_in) = max(seen_in) AS is_new")
        )

    def process(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        # Materialise to run the stateful operator exactly once. Replayed batches need this too, to commit Spark's state.
        new_counts = materialise(count_views(batch_df.filter("is_new")))
        days = collect_distinct_days(new_counts, "window_start")
        stored_counts = self.counts.read(
            days, lambda counts: counts.join(new_counts, COUNT_KEY, "left_semi")
        )
        self.counts.stream_upsert(
            sum_partial_counts(stored_counts.select(*COUNT_COLUMNS).union(new_counts)),
            batch_id,
        )
