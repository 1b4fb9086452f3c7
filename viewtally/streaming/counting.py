"""Windowed view counts per postcode, with one deadline to publish a window and a later one to close it.

Spark's built-in watermark has a single deadline, depends on micro-batch boundaries, and silently drops late
rows. These jobs therefore track their own event-time progress and check every view against it.

The state is a table of partial counts for the open windows, sorted by window. Each micro-batch appends to it and
reads only the windows it updates or publishes. State and progress are committed together after all outputs, so a
retried micro-batch starts from the same state and writes the same rows.
The state is compacted in the background.
"""

from collections.abc import Iterable
from contextlib import ExitStack
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.functions.payloads import (
    decode,
    encode,
    filter_rejected,
    filter_valid,
    nullify_valid_payloads,
)
from viewtally.functions.times import DAY_MS, epoch_ms, period_pruning_filter_ms
from viewtally.operators.counts import written_by
from viewtally.operators.event_time import (
    DEFAULT_POLICY,
    LatenessPolicy,
    get_countable_views,
    with_first_batch_reaching,
)
from viewtally.operators.scaling import cached, join_lookup
from viewtally.session import run_concurrently
from viewtally.sources.catalog import CatalogTable
from viewtally.sources.offsets import OffsetLog, collect_partition_offsets
from viewtally.sources.quarantine import fail_on_rejected
from viewtally.sources.storage import BatchId
from viewtally.sources.table import TableLayout, Rewrite
from viewtally.sources.topics import Topic
from viewtally.sources.warehouse import Warehouse
from viewtally.streaming.job import WarehouseJob
from viewtally.streaming.progress import PROGRESS_ROW_BYTES, Progress

# Deadline filters use ``window_ms``. Storing it alongside ``window_start`` enables predicate pushdown.
_PARTIAL_COUNTS_LAYOUT = TableLayout(
    "postcode string, window_ms bigint, window_start timestamp, view_count bigint",
    day=("window_day", "window_start"),
    sorted_by="window_ms",
)
_WINDOW_KEY = ["postcode", "window_ms"]


@dataclass(frozen=True)
class _ClassifiedBatch:
    """A micro-batch whose views have been checked for lateness."""

    batch: BatchId
    counted: DataFrame
    clock: DataFrame
    before: Progress
    after: Progress

    def increments(self) -> DataFrame:
        return _sum_window_counts(self.counted.withColumn("view_count", F.lit(1)))


def _sum_window_counts(*partial_dfs: DataFrame) -> DataFrame:
    """Sum partial counts by postcode and window."""
    union_df, *other_dfs = (df.select(*_WINDOW_KEY, "view_count") for df in partial_dfs)
    for other_df in other_dfs:
        union_df = union_df.union(other_df)
    totals_df = union_df.groupBy(*_WINDOW_KEY).agg(
        F.sum("view_count").alias("view_count")
    )
    return totals_df.withColumn("window_start", F.timestamp_millis("window_ms"))


class LateViewJob(WarehouseJob):
    """Tracks event time and routes views that exceed the allowed lateness, unchanged, to ``late_topic``.

    The input can be raw topic records or already decoded records. Invalid payloads go to
    ``count_quarantine``, or fail the job in ``strict`` mode. The job's commits are logged to ``count_offsets``.

    Two options limit how fast event time advances. With ``partitions``, it follows the slowest partition, so a fast
    one cannot make the others late. Partitions are discovered from the data, so the list may be empty; it only names
    those to wait for from the start. A partition that has been idle for ``idle_timeout_ms`` is ignored until it
    produces records again. With ``max_lead_ms``, a view advances event time at most that far past its arrival time,
    so a single skewed clock cannot close every open window.
    """

    name = "late-views"

    def __init__(
        self,
        warehouse: Warehouse,
        late_topic: Topic,
        *,
        policy: LatenessPolicy = DEFAULT_POLICY,
        strict: bool = False,
        partitions: Iterable[int] | None = None,
        idle_timeout_ms: int | None = None,
        max_lead_ms: int | None = None,
        checkpoint: str | None = None,
    ):
        super().__init__(warehouse, checkpoint)
        if idle_timeout_ms is not None and (partitions is None or idle_timeout_ms <= 0):
            raise ValueError(
                "an idle timeout must be positive, and needs the slowest partition to set event time"
            )
        self.late_topic = late_topic
        self.policy = policy
        self.strict = strict
        self.max_lead_ms = max_lead_ms
        self.idle_timeout_ms = idle_timeout_ms
        self.quarantine = self.upserted("count_quarantine")
        self.offsets = OffsetLog(self.upserted("count_offsets"), self.name)
        self.open_windows = self.state_table("open_windows", _PARTIAL_COUNTS_LAYOUT)
        initial_partitions = (
            None
            if partitions is None
            else [{"partition_id": partition_id} for partition_id in partitions]
        )
        self._at_start = Progress(partitions=initial_partitions)
        if self.open_windows.notes().get("policy", asdict(policy)) != asdict(policy):
            raise ValueError(
                f"the checkpoint at {self.checkpoint} was made with other windows or deadlines"
            )

    def progress(self) -> Progress:
        saved_progress = self.open_windows.notes().get("progress")
        return Progress(**saved_progress) if saved_progress else self._at_start

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            nullify_valid_payloads(decode(stream_df))
            if "payload" in stream_df.columns
            else stream_df
        )

    def process(self, batch_df: DataFrame, batch: BatchId) -> None:
        if self.open_windows.has(batch):
            return
        progress_before = self.progress()
        extra_writes = []
        with ExitStack() as cache_stack:
            valid_df = batch_df
            if "payload" in batch_df.columns:
                valid_df = filter_valid(cache_stack.enter_context(cached(batch_df)))
                if self.strict:
                    fail_on_rejected(batch_df)
                extra_writes.append(
                    lambda: self.quarantine.stream_upsert(
                        filter_rejected(batch_df), batch
                    )
                )

            views_df = get_countable_views(valid_df, self.policy)
            capped_df = self._believed(views_df)
            progress_df = cache_stack.enter_context(
                cached(progress_before.clock(capped_df, self.idle_timeout_ms))
            )
            progress_after, num_batches = progress_before.advance(
                capped_df, progress_df
            )

            joined_df = join_lookup(
                views_df,
                progress_df,
                ["batch_ms"],
                lookup_bytes=num_batches * PROGRESS_ROW_BYTES,
            )
            is_too_late = self.policy.is_closed("before_ms")
            staged_state, staged_offsets, partition_offsets, *_ = run_concurrently(
                self.spark,
                lambda: self._count(
                    _ClassifiedBatch(
                        batch,
                        joined_df.filter(~is_too_late),
                        progress_df,
                        progress_before,
                        progress_after,
                    )
                ),
                lambda: self.offsets.stage(batch_df, batch),
                lambda: collect_partition_offsets(batch_df),
                lambda: self.late_topic.write(
                    joined_df.filter(is_too_late).select(encode()), batch
                ),
                *extra_writes,
            )
        self.offsets.commit(staged_offsets, partition_offsets, batch)
        self._commit_state(staged_state, progress_after, batch)

    def rewrites(self) -> list[Rewrite]:
        state = self.open_windows
        progress = self.progress()
        compaction = state.rewrite(
            state.crowded_days(),
            lambda df: _sum_window_counts(self._still_open(df, progress)),
        )
        return [compaction, *super().rewrites()]

    def _count(self, classified: _ClassifiedBatch) -> list[str]:
        """Write the counts due in this micro-batch and return the staged folders to add to the state."""
        return []

    def _believed(self, views_df: DataFrame) -> DataFrame:
        """Cap the event time used for progress at arrival time plus ``max_lead_ms``, if set."""
        if self.max_lead_ms is None:
            return views_df
        return views_df.withColumn(
            "event_ms",
            F.least("event_ms", F.unix_millis("arrival_time") + self.max_lead_ms),
        )

    def _still_open(self, counts_df: DataFrame, progress: Progress) -> DataFrame:
        """Filter to open windows, using the progress before the last arrival batch since it may be incomplete."""
        return counts_df.filter(~self.policy.is_closed(progress.before_ms))

    def _commit_state(
        self, staged_state: list[str], progress: Progress, batch: BatchId | None = None
    ) -> None:
        """Commit the staged partial counts and drop the day partitions whose last window has closed."""
        state, closed_days = self.open_windows, []
        if progress.before_ms is not None:
            latest_closed_ms = progress.before_ms - self.policy.close_after_ms
            closed_days = [
                day
                for day in state.days()
                if epoch_ms(day) + DAY_MS - 1 <= latest_closed_ms
            ]
        metadata = {"progress": asdict(progress), "policy": asdict(self.policy)}
        state.commit(staged_state, state.folders(closed_days), batch, metadata)


class CountJob(LateViewJob):
    """Upserts a window's count into ``postcode_view_count`` when it is published and on each later update.

    An optional ``mirror`` catalog table receives the same upserts.
    """

    name = "aggregate"

    def __init__(
        self,
        warehouse: Warehouse,
        late_topic: Topic,
        *,
        mirror: CatalogTable | None = None,
        **options,
    ):
        super().__init__(warehouse, late_topic, **options)
        self.counts = self.upserted("postcode_view_count")
        self.mirror = mirror
        self.counts.create()
        if mirror:
            mirror.create()

    def _count(self, classified: _ClassifiedBatch) -> list[str]:
        with cached(classified.increments()) as increments_df:
            state_df = self._stored_parts(classified, increments_df)
            due_df = _sum_window_counts(increments_df, state_df).filter(
                self.policy.is_published(classified.after.through_ms)
            )
            staged_state, _ = run_concurrently(
                self.spark,
                lambda: self.open_windows.stage(
                    self._still_open(increments_df, classified.after)
                ),
                lambda: self._publish(classified, due_df, state_df),
            )
        return staged_state

    def _stored_parts(
        self, classified: _ClassifiedBatch, increments_df: DataFrame
    ) -> DataFrame:
        """Read the partial counts for published keys this micro-batch updates and for windows it first publishes."""
        state_df = self.open_windows.read()
        was_published = self.policy.is_published(classified.before.through_ms)
        # The allowed lateness bounds this list. Collecting it materializes the cache, so Spark knows the increments' size.
        updated_windows = [
            row.window_ms
            for row in increments_df.filter(was_published)
            .select("window_ms")
            .distinct()
            .collect()
        ]
        pruned_df = state_df.filter(
            was_published
            & period_pruning_filter_ms(
                "window_ms", updated_windows, self.policy.window_length_ms
            )
        )
        newly_due_df = state_df.filter(
            ~was_published & self.policy.is_published(classified.after.through_ms)
        )
        return pruned_df.join(increments_df, _WINDOW_KEY, "left_semi").unionByName(
            newly_due_df
        )

    def _publish(
        self, classified: _ClassifiedBatch, due_df: DataFrame, state_df: DataFrame
    ) -> None:
        self.counts.stream_upsert(written_by("count", due_df), classified.batch)
        if self.mirror:
            self.mirror.upsert(due_df)


class LoggedCountJob(CountJob):
    """A ``CountJob`` that also logs to ``count_publication`` the arrival batch in which each key was first published."""

    def __init__(self, warehouse: Warehouse, late_topic: Topic, **options):
        super().__init__(warehouse, late_topic, **options)
        self.publications = warehouse["count_publication"]

    def _publish(
        self, classified: _ClassifiedBatch, due_df: DataFrame, state_df: DataFrame
    ) -> None:
        super()._publish(classified, due_df, state_df)
        union_df = classified.counted.select(*_WINDOW_KEY, "batch_ms").unionByName(
            state_df.select(*_WINDOW_KEY), allowMissingColumns=True
        )
        keys_df = union_df.groupBy(*_WINDOW_KEY).agg(
            F.expr("if(any(batch_ms IS NULL), NULL, min(batch_ms)) AS new_since_ms")
        )
        unpublished_df = keys_df.filter(
            F.isnotnull("new_since_ms")
            | ~self.policy.is_published(classified.before.through_ms)
        )
        deadlines_df = union_df.selectExpr(
            "window_ms", f"window_ms + {self.policy.publish_after_ms} AS goal_ms"
        ).distinct()
        published_df = join_lookup(
            unpublished_df,
            with_first_batch_reaching(deadlines_df, classified.clock).dropna(),
            ["window_ms"],
        )
        epoch_ms_cols = {
            "window_start": F.col("window_ms"),
            "published_in": F.greatest("new_since_ms", "reached_in_ms"),
        }
        log_df = published_df.withColumns(
            {name: F.timestamp_millis(ms) for name, ms in epoch_ms_cols.items()}
        )
        self.publications.append(log_df, classified.batch)


class FinalCountJob(LateViewJob):
    """Appends each count to ``final_view_count`` exactly once, after its window has closed.

    Views in the arrival batch that closes a window are still counted, so the window is emitted only when that
    batch is known to be complete: once a later one has started, or on ``finish``.
    """

    name = "final-counts"

    def __init__(self, warehouse: Warehouse, late_topic: Topic, **options):
        super().__init__(warehouse, late_topic, **options)
        self.final_counts = warehouse["final_view_count"]
        self.final_counts.create()

    def finish(self) -> None:
        """Emit the windows closed by the last arrival batch at the end of a bounded input."""
        progress = self.progress()
        final_progress = replace(progress, before_ms=progress.through_ms)
        self._emit(
            [self.open_windows.read()],
            final_progress.as_clock(self.spark),
            final_progress.before_ms,
        )
        self._commit_state([], final_progress)

    def _count(self, classified: _ClassifiedBatch) -> list[str]:
        with cached(classified.increments()) as increments_df:
            staged_state = self.open_windows.stage(
                self._still_open(increments_df, classified.after)
            )
            progress_df = classified.clock.union(classified.before.as_clock(self.spark))
            self._emit(
                [increments_df, self.open_windows.read()],
                progress_df,
                classified.after.before_ms,
            )
        return staged_state

    def _emit(
        self,
        partial_dfs: list[DataFrame],
        progress_df: DataFrame,
        progress_ms: int | None,
    ) -> None:
        """Append the windows closed by ``progress_ms``. A high-water mark in the output's metadata prevents duplicates."""
        emitted_ms = self.final_counts.notes().get("emitted_ms")
        if progress_ms is None or (
            emitted_ms is not None and progress_ms <= emitted_ms
        ):
            return
        newly_closed_df = _sum_window_counts(*partial_dfs).filter(
            self.policy.is_closed(progress_ms) & ~self.policy.is_closed(emitted_ms)
        )
        deadlines_df = newly_closed_df.selectExpr(
            "window_ms", f"window_ms + {self.policy.close_after_ms} AS goal_ms"
        ).distinct()
        final_df = join_lookup(
            newly_closed_df,
            with_first_batch_reaching(deadlines_df, progress_df),
            ["window_ms"],
        )
        self.final_counts.append(
            final_df.withColumn("closed_in", F.timestamp_millis("reached_in_ms")),
            notes={"emitted_ms": progress_ms},
        )
