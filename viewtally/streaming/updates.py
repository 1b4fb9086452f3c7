"""Jobs that consume a stream of count updates, which may be duplicated or out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.functions.times import (
    HOUR_MS,
    period_pruning_filter,
    epoch_ms,
    period_start,
    utc_day,
    utc_hour_of_day,
)
from viewtally.operators.counts import hourly_totals, get_latest_updates, written_by
from viewtally.operators.scaling import cached
from viewtally.schemas import COUNT_KEY
from viewtally.session import run_concurrently
from viewtally.sources.storage import BatchId
from viewtally.sources.warehouse import Warehouse
from viewtally.streaming.job import WarehouseJob


class _AffectedTimeRanges:
    """The days and hours affected by a set of updates, used to prune table scans when looking up their keys."""

    def __init__(self, updates: DataFrame):
        hours_by_day = (
            updates.groupBy(utc_day("window_start"))
            .agg(F.collect_set(utc_hour_of_day("window_start")))
            .collect()
        )
        self.days = [day for day, _ in hours_by_day]
        self._hours_ms = [
            epoch_ms(day) + hour * HOUR_MS
            for day, hours in hours_by_day
            for hour in hours
        ]

    def narrow(self, df: DataFrame) -> DataFrame:
        return df.filter(period_pruning_filter("window_start", self._hours_ms, HOUR_MS))


class UpdateMergeJob(WarehouseJob):
    """Applies updates to ``postcode_view_count``, one commit per micro-batch.

    The count table is last-write-wins across all jobs, so this job tracks the highest ``update_id`` applied to each
    key in ``applied_update`` and discards updates that are not newer. That table is stored in the warehouse and
    outlives any checkpoint, so a redelivered update never overwrites another job's write.
    """

    name = "merge-updates"

    def __init__(self, warehouse: Warehouse, checkpoint: str | None = None):
        super().__init__(warehouse, checkpoint)
        self.counts = self.upserted("postcode_view_count")
        self.applied = self.upserted("applied_update")
        self.counts.create()

    def process(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        if self.applied.has(batch_id):
            return
        time_ranges = _AffectedTimeRanges(batch_df)
        applied_ids = self.applied.read(
            time_ranges.days, time_ranges.narrow
        ).selectExpr(*COUNT_KEY, "update_id AS applied_id")
        new_updates = (
            get_latest_updates(batch_df)
            .join(applied_ids, COUNT_KEY, "left")
            .filter("(update_id <= applied_id) IS NOT TRUE")
        )
        with cached(new_updates):
            staged_ids, _ = run_concurrently(
                self.spark,
                lambda: self.applied.stage(new_updates),
                lambda: self._apply(new_updates, time_ranges, batch_id),
            )
        self.applied.commit_upsert(staged_ids, batch_id)

    def _apply(
        self, updates: DataFrame, time_ranges: _AffectedTimeRanges, batch_id: BatchId
    ) -> None:
        self.counts.stream_upsert(written_by("merge", updates), batch_id)


class HourlyTotalsJob(UpdateMergeJob):
    """Applies updates and keeps ``hourly_view_count`` in sync with them.

    Each affected hour is recomputed from its current per-minute counts. Stored totals are never incremented,
    so a revised minute cannot be double-counted.
    """

    name = "hourly-totals"

    def __init__(self, warehouse: Warehouse, checkpoint: str | None = None):
        super().__init__(warehouse, checkpoint)
        self.hours = self.upserted("hourly_view_count")
        if not self.hours.exists():
            self.hours.append(hourly_totals(self.counts.read()))

    def _apply(
        self, updates: DataFrame, time_ranges: _AffectedTimeRanges, batch_id: BatchId
    ) -> None:
        super()._apply(updates, time_ranges, batch_id)
        hour_start = period_start("window_start", HOUR_MS).alias("hour_start")
        keys = updates.select("postcode", hour_start).distinct()

        def filter_to_affected_hours(counts: DataFrame) -> DataFrame:
            return (
                time_ranges.narrow(counts)
                .select("*", hour_start)
                .join(keys, keys.columns, "left_semi")
                .drop("hour_start")
            )

        self.hours.stream_upsert(
            hourly_totals(self.counts.read(time_ranges.days, filter_to_affected_hours)),
            batch_id,
        )
