"""Backfill the count table from the archive, which includes views that arrived too late to be counted.

Both jobs read the warehouse's ``page_view`` table unless externally archived ``views`` are provided. An optional
catalog ``mirror`` receives the same corrections. It is written first, so a retry after a failure cannot skip it.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.functions.payloads import decode, to_archive_rows
from viewtally.functions.times import DAY_MS, MINUTE_MS, at, within_days
from viewtally.jobs.archive import get_first_complete_day, read_days
from viewtally.operators.counts import count_views, select_window_keys, written_by
from viewtally.operators.reconcile import recount_from_archive
from viewtally.operators.scaling import cached, collect_distinct_days
from viewtally.schemas import COUNT_KEY
from viewtally.session import run_concurrently
from viewtally.sources.catalog import CatalogTable
from viewtally.sources.quarantine import quarantine_records
from viewtally.sources.warehouse import Warehouse


def backfill_late_windows(
    warehouse: Warehouse,
    late_records: DataFrame,
    window_length_ms: int = MINUTE_MS,
    views: DataFrame | None = None,
    mirror: CatalogTable | None = None,
) -> None:
    """Recount every window that has a record on the late topic, reading only the affected archive days.

    A recount overwrites the stored count rather than incrementing it, so duplicate late records and reruns
    cannot double-count. Counts are left unchanged for windows with no archived views and for windows on
    days that have expired from the archive.
    """
    _validate_window_length(window_length_ms)
    counts = warehouse.existing("postcode_view_count")
    decoded = decode(late_records)
    late_views = to_archive_rows(decoded).filter(
        F.col("event_time") >= at(get_first_complete_day(warehouse))
    )
    with cached(
        select_window_keys(late_views, window_length_ms=window_length_ms).distinct()
    ) as late_keys:
        days, _ = run_concurrently(
            warehouse.spark,
            lambda: collect_distinct_days(late_keys, "window_start"),
            lambda: quarantine_records(decoded, warehouse["late_quarantine"]),
        )
        if views is None:
            views = warehouse.existing("page_view").read(days)
        stored_counts = counts.read(
            days, lambda df: df.join(late_keys, COUNT_KEY, "left_semi")
        )
        comparison = recount_from_archive(
            late_keys, days, views, window_length_ms
        ).join(
            stored_counts.selectExpr(*COUNT_KEY, "view_count AS stored_count"),
            COUNT_KEY,
            "left",
        )
        corrections = written_by(
            "backfill", comparison.filter("view_count IS DISTINCT FROM stored_count")
        )
        if mirror:
            mirror.upsert(corrections)
        counts.upsert(corrections)


def rebuild_days(
    warehouse: Warehouse,
    first_day: date,
    last_day: date,
    window_length_ms: int = MINUTE_MS,
    views: DataFrame | None = None,
    mirror: CatalogTable | None = None,
) -> None:
    """Recompute the counts for an inclusive date range from the archive and overwrite them in one commit."""
    _validate_window_length(window_length_ms)
    if first_day > last_day:
        raise ValueError(f"the first day, {first_day}, is after the last, {last_day}")
    if first_day < get_first_complete_day(warehouse):
        raise ValueError(
            f"the days before {get_first_complete_day(warehouse)} have expired from the archive"
        )
    if views is None:
        views = read_days(warehouse, first_day, last_day)
    new_counts = count_views(
        views.filter(within_days("event_time", first_day, last_day)), window_length_ms
    )
    if mirror:
        mirror.replace_days(new_counts, first_day, last_day)
    counts = warehouse["postcode_view_count"]
    counts.replace(written_by("rebuild", new_counts), counts.days(first_day, last_day))


def _validate_window_length(window_length_ms: int) -> None:
    if DAY_MS % window_length_ms:
        raise ValueError("recounting by day needs windows that do not cross midnight")
