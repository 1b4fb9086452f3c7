"""Read, rebuild, repair and apply retention to the typed archive."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.functions.payloads import decode, to_archive_rows, nullify_valid_payloads
from viewtally.functions.times import as_utc, at, within_days
from viewtally.operators.audience import build_user_sketches
from viewtally.operators.reconcile import (
    find_days_with_archive_only_views,
    find_missing_views,
)
from viewtally.operators.scaling import cached, collect_distinct_days
from viewtally.schemas import VIEW_COLUMNS
from viewtally.session import run_concurrently
from viewtally.sources.quarantine import quarantine_lines
from viewtally.sources.warehouse import Warehouse


class IncompleteRawDataError(RuntimeError):
    """Raised when the raw files are missing archived views for the days being rebuilt."""


def get_first_complete_day(warehouse: Warehouse) -> date:
    """Return the archive's first complete day. Earlier days have expired and hold only late-arriving views, if any."""
    return date.fromisoformat(
        warehouse["page_view"].notes().get("first_kept_day", date.min.isoformat())
    )


def _filter_unexpired_views(warehouse: Warehouse, decoded: DataFrame) -> DataFrame:
    """Return the valid views of unexpired days. Expired views are already in the totals and must not be restored."""
    return to_archive_rows(decoded).filter(
        F.col("event_time") >= at(get_first_complete_day(warehouse))
    )


def read_days(warehouse: Warehouse, first_day: date, last_day: date) -> DataFrame:
    """Read the views in an inclusive date range, scanning only those day partitions."""
    archive = warehouse.existing("page_view")
    return archive.read(archive.days(first_day, last_day)).select(*VIEW_COLUMNS)


def read_range(warehouse: Warehouse, start: datetime, end: datetime) -> DataFrame:
    """Read the views in ``[start, end)``, scanning only the day partitions that overlap the range."""
    views = read_days(
        warehouse,
        as_utc(start).date(),
        (as_utc(end) - timedelta(microseconds=1)).date(),
    )
    return views.filter(
        (F.col("event_time") >= at(start)) & (F.col("event_time") < at(end))
    )


def rebuild_from_raw(
    warehouse: Warehouse,
    lines: DataFrame,
    first_day: date = date.min,
    last_day: date = date.max,
    force: bool = False,
) -> None:
    """Overwrite an inclusive range of event days with the valid raw lines, and quarantine the invalid ones.

    Raw files have a shorter retention period than the archive. Unless ``force`` is set, the job therefore raises
    ``IncompleteRawDataError`` without writing if an archived view in the range is missing from the lines. The lines
    are decoded again for each use, which is cheaper than caching an entire archive.
    """
    archive = warehouse["page_view"]
    decoded = decode(lines, "line")
    views = _filter_unexpired_views(warehouse, decoded).filter(
        within_days("event_time", first_day, last_day)
    )
    days = archive.days(first_day, last_day)
    if (
        days
        and not force
        and (
            incomplete_days := find_days_with_archive_only_views(
                archive.read(days), views
            )
        )
    ):
        raise IncompleteRawDataError(
            f"the raw files lack archived views of {', '.join(map(str, incomplete_days))}"
        )
    run_concurrently(
        warehouse.spark,
        lambda: archive.replace(views, days),
        lambda: quarantine_lines(decoded, warehouse["line_quarantine"]),
    )


def restore_lost_views(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Append the raw views that are missing from the archive, counting duplicates, and return the appended rows.

    The difference is computed against the current table and written in one commit, so the job is idempotent.
    """
    archive = warehouse.existing("page_view")
    with cached(nullify_valid_payloads(decode(lines, "line"), "line")) as decoded:
        quarantine_lines(decoded, warehouse["line_quarantine"])
        raw_views = _filter_unexpired_views(warehouse, decoded)
        staged = archive.stage(
            find_missing_views(
                raw_views, archive.read(collect_distinct_days(raw_views, "event_time"))
            )
        )
    return archive.scan(archive.commit(staged)).select(*VIEW_COLUMNS)


def remove_repeats(warehouse: Warehouse, views: DataFrame) -> None:
    """Deduplicate complete days of views into ``distinct_page_view``, with the occurrence count in ``copies``."""
    deduplicated = views.groupBy(*VIEW_COLUMNS).agg(F.count("*").alias("copies"))
    warehouse["distinct_page_view"].replace_written_days(deduplicated)


def store_user_sketches(warehouse: Warehouse, views: DataFrame) -> None:
    """Store a user sketch per day and postcode. ``views`` must contain complete days."""
    warehouse["daily_user_sketch"].replace_written_days(build_user_sketches(views))


def expire_days(warehouse: Warehouse, first_kept_day: date) -> None:
    """Roll up the days before ``first_kept_day`` into ``expired_day_total``, then drop them from the archive.

    Both tables record the latest expiry sequence number. If the totals are one ahead, a run was interrupted between
    the two commits, and its totals are replaced rather than added to. Views that arrive after their day has expired
    are added to that day's existing totals by the next run.
    """
    archive = warehouse.existing("page_view")
    totals = warehouse["expired_day_total"]
    expired_folders = archive.folders(
        day for day in archive.days() if day < first_kept_day
    )
    if not expired_folders:
        return
    expiry_seq = archive.notes().get("expiry", 0) + 1
    staged_totals = totals.stage(_compute_daily_totals(archive.scan(expired_folders)))
    totals.commit(
        staged_totals,
        _find_pending_expiry_folders(warehouse),
        notes={"expiry": expiry_seq},
    )
    first_kept_day = max(first_kept_day, get_first_complete_day(warehouse))
    archive.commit(
        remove=expired_folders,
        notes={"expiry": expiry_seq, "first_kept_day": first_kept_day.isoformat()},
    )


def daily_totals_by_tier(warehouse: Warehouse) -> DataFrame:
    """Count views per day, postcode and tier: ``detail`` for archived views, ``summary`` for expired ones."""
    totals = warehouse["expired_day_total"]
    final_folders = sorted(
        set(totals.folders()) - set(_find_pending_expiry_folders(warehouse))
    )
    summary = (
        totals.scan(final_folders)
        .groupBy("event_day", "postcode")
        .agg(F.sum("view_count").alias("view_count"))
    )
    detail = _compute_daily_totals(warehouse.existing("page_view").read())
    return detail.withColumn("tier", F.lit("detail")).union(
        summary.withColumn("tier", F.lit("summary"))
    )


def _compute_daily_totals(views: DataFrame) -> DataFrame:
    return views.groupBy("event_day", "postcode").agg(F.count("*").alias("view_count"))


def _find_pending_expiry_folders(warehouse: Warehouse) -> list[str]:
    """Return the latest totals folder if its days have not yet been dropped from the archive."""
    totals = warehouse["expired_day_total"]
    is_pending = totals.notes().get("expiry", 0) > warehouse["page_view"].notes().get(
        "expiry", 0
    )
    return totals.folders()[-1:] if is_pending else []
