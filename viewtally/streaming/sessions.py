"""Sessionization: groups each user's views into sessions separated by an inactivity gap.

Spark's session windows would collect a session's distinct pages into one row and emit nothing until the session
closes. This job stores its state in two tables instead: session *bounds* and visited *pages*. Even a bot's unbounded
session is then stored as many small rows, and pages are read only for the time ranges of changed sessions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtally.functions.times import DAY_MS, period_pruning_filter_ms, slot
from viewtally.operators.event_time import is_near_arrival
from viewtally.operators.journeys import SESSION_GAP_MS
from viewtally.operators.scaling import cached, join_lookup
from viewtally.session import run_concurrently
from viewtally.sources.storage import BatchId
from viewtally.sources.table import TableLayout, Rewrite
from viewtally.sources.warehouse import Warehouse
from viewtally.streaming.job import WarehouseJob

_SESSION_BOUNDS_LAYOUT = TableLayout(
    "user_id bigint, start_ms bigint, end_ms bigint, view_count bigint",
    sorted_by="end_ms",
)
_PAGE_VISITS_LAYOUT = TableLayout(
    "user_id bigint, webpage string, event_ms bigint", sorted_by="event_ms"
)
_SESSION_KEY = ["user_id", "start_ms"]


class SessionJob(WarehouseJob):
    """Maintains all sessions, including open ones, in ``user_session``. Late views extend or merge sessions.

    Micro-batches only append to the state tables. Periodic background compaction evicts sessions that can no longer
    receive views from the state.
    """

    name = "sessions"

    def __init__(
        self,
        warehouse: Warehouse,
        gap_ms: int = SESSION_GAP_MS,
        tolerance_ms: int = DAY_MS,
        checkpoint: str | None = None,
    ):
        super().__init__(warehouse, checkpoint)
        self.gap_ms = gap_ms
        self.tolerance_ms = tolerance_ms
        self.sessions = self.upserted("user_session")
        self.bounds = self.state_table("bounds", _SESSION_BOUNDS_LAYOUT)
        self.pages = self.state_table("pages", _PAGE_VISITS_LAYOUT)

    def prepare(self, stream: DataFrame) -> DataFrame:
        views = stream.filter(
            F.isnotnull("user_id") & is_near_arrival(self.tolerance_ms)
        )
        return views.select("user_id", "webpage", "event_ms", "arrival_time")

    def process(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        if self.bounds.has(batch_id):
            return
        now_ms, min_event_ms = batch_df.selectExpr(
            "max(unix_millis(arrival_time))", "min(event_ms)"
        ).first()
        if now_ms is None:
            return
        views = self._in_slots(batch_df.drop("arrival_time"))
        with cached(self._changed_sessions(views, min_event_ms)) as changed:
            pages = views.union(self._in_slots(self._stored_pages(changed)))
            staged_bounds, *_ = run_concurrently(
                self.spark,
                lambda: self.bounds.stage(changed),
                lambda: self.pages.append(
                    _get_first_page_views(views, "slot"), batch_id
                ),
                lambda: self.sessions.stream_upsert(
                    _build_session_changes(changed, self._in_sessions(pages, changed)),
                    batch_id,
                ),
            )
        self.bounds.commit(staged_bounds, batch=batch_id, notes={"now_ms": now_ms})

    def rewrites(self) -> list[Rewrite]:
        if not (days_to_compact := self.bounds.crowded_days()):
            return super().rewrites()
        eviction_cutoff_ms = (
            self.bounds.notes()["now_ms"] - self.tolerance_ms - self.gap_ms
        )
        active_sessions = _current(
            self.bounds.read().filter(F.col("end_ms") >= eviction_cutoff_ms)
        )
        return [
            *super().rewrites(),
            self.pages.rewrite(
                days_to_compact,
                lambda df: _get_first_page_views(
                    self._in_sessions(self._in_slots(df), active_sessions), "start_ms"
                ),
            ),
            self.bounds.rewrite(days_to_compact, lambda _: active_sessions),
        ]

    def _in_slots(self, views: DataFrame) -> DataFrame:
        """Assign each view to a time slot one gap long, so a user's views in the same slot share a session."""
        return views.withColumn("slot", slot("event_ms", self.gap_ms))

    def _slots_of(self, sessions: DataFrame) -> DataFrame:
        slots = F.sequence(slot("start_ms", self.gap_ms), slot("end_ms", self.gap_ms))
        return sessions.select(*_SESSION_KEY, F.explode(slots).alias("slot"))

    def _in_sessions(self, pages: DataFrame, sessions: DataFrame) -> DataFrame:
        """Return the page views that belong to the given sessions, each with its session's ``start_ms``."""
        return join_lookup(pages, self._slots_of(sessions), ["user_id", "slot"])

    def _stored_pages(self, changed: DataFrame) -> DataFrame:
        """Read stored pages in the time ranges of existing sessions that changed. Only slots are inlined in the plan."""
        slots = (
            self._slots_of(changed.filter("size(old_starts) > 0"))
            .select("slot")
            .distinct()
            .collect()
        )
        return self.pages.read().filter(
            period_pruning_filter_ms(
                "event_ms", [row.slot * self.gap_ms for row in slots], self.gap_ms
            )
        )

    def _changed_sessions(self, views: DataFrame, min_event_ms: int) -> DataFrame:
        """Return the sessions with new views, each with the ``old_starts`` of the stored sessions merged into it.

        Each user has one row per slot and per stored session, so window partitions stay small regardless of view count.
        """
        new_bounds = views.groupBy("user_id", "slot").agg(
            F.min("event_ms").alias("start_ms"),
            F.max("event_ms").alias("end_ms"),
            F.count("*").alias("view_count"),
        )
        merge_candidates = self.bounds.read().filter(
            F.col("end_ms") >= min_event_ms - self.gap_ms
        )
        stored_bounds = _current(
            merge_candidates.join(new_bounds, "user_id", "left_semi")
        ).selectExpr("*", "start_ms AS old_start_ms")

        user_window = Window.partitionBy("user_id").orderBy("start_ms", "old_start_ms")
        prev_max_end = F.max("end_ms").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        session_start = F.when(
            F.col("start_ms") - prev_max_end <= self.gap_ms, None
        ).otherwise(F.col("start_ms"))
        return (
            new_bounds.unionByName(stored_bounds, allowMissingColumns=True)
            .withColumn("begins_ms", session_start)
            .withColumn("start_ms", F.max("begins_ms").over(user_window))
            .groupBy(*_SESSION_KEY)
            .agg(
                F.max("end_ms").alias("end_ms"),
                F.sum("view_count").alias("view_count"),
                F.collect_list("old_start_ms").alias("old_starts"),
                F.count("slot").alias("new_slots"),
            )
            .filter("new_slots > 0")
        )


def _current(bounds: DataFrame) -> DataFrame:
    """Drop superseded bounds. Sessions only grow, so a row is stale if and only if another row's range contains it."""
    user_window = Window.partitionBy("user_id").orderBy(
        "start_ms", F.desc("end_ms"), F.desc("view_count")
    )
    prev_max_end = F.max("end_ms").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bounds.withColumn("covered_ms", prev_max_end)
        .filter("(end_ms <= covered_ms) IS NOT TRUE")
        .drop("covered_ms")
    )


def _get_first_page_views(views: DataFrame, period_col: str) -> DataFrame:
    """Return each user's first view of each page per value of ``period_col``."""
    views_with_page = views.filter("webpage IS NOT NULL")
    return views_with_page.groupBy("user_id", "webpage", period_col).agg(
        F.min("event_ms").alias("event_ms")
    )


def _build_session_changes(changed: DataFrame, pages: DataFrame) -> DataFrame:
    """Build upsert rows for the changed sessions, plus a zero-count tombstone for each superseded session start."""
    page_counts = pages.groupBy(*_SESSION_KEY).agg(
        F.count_distinct("webpage").alias("page_count")
    )
    starts = changed.join(page_counts, _SESSION_KEY).selectExpr(
        "*", "explode(array_union(old_starts, array(start_ms))) ms"
    )
    return starts.selectExpr(
        "user_id",
        "timestamp_millis(ms) AS session_start",
        "timestamp_millis(end_ms) AS session_end",
        "if(ms = start_ms, view_count, 0) AS view_count",
        "page_count",
    )
