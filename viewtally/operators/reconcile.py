"""Reconciliation of outputs derived from the same views."""

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.functions.text import format_partition_path
from viewtally.functions.times import MINUTE_MS, day_pruning_filter, utc_day
from viewtally.operators.counts import select_window_keys
from viewtally.operators.scaling import (
    collect_distinct_days,
    join_lookup,
    materialise,
    repeat_rows,
    size_in_bytes,
)
from viewtally.schemas import COUNT_KEY, VIEW_COLUMNS


def _count_by_source(keys: list[str], **sources: DataFrame) -> DataFrame:
    """Count rows per key, with one column per source. If a source has ``view_count``, sum that instead.

    The sources are unioned and aggregated together. That takes one shuffle of partial sums, whereas outer joins
    would shuffle every source.
    """
    aligned_dfs = []
    for source_name, df in sources.items():
        weight = "view_count" if "view_count" in df.columns else "1L"
        aligned_dfs.append(
            df.selectExpr(
                *keys,
                *(
                    f"{weight if name == source_name else '0L'} AS {name}"
                    for name in sources
                ),
            )
        )
    combined = reduce(lambda acc, df: acc.union(df), aligned_dfs)
    return combined.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in sources))


def recount_from_archive(
    keys: DataFrame,
    days: Iterable[date],
    archive: DataFrame,
    window_length_ms: int = MINUTE_MS,
) -> DataFrame:
    """Count archived views for the given keys, which must be distinct and should be materialised or cached.

    Only ``days`` are read, and other keys are filtered out before aggregation. Keys without views are omitted.
    """
    keys = keys.select(*COUNT_KEY)
    views = select_window_keys(
        archive.filter(day_pruning_filter("event_time", days)),
        window_length_ms=window_length_ms,
    )
    matched = join_lookup(views, keys, COUNT_KEY, lookup_bytes=size_in_bytes(keys))
    return matched.groupBy(*COUNT_KEY).agg(F.count("*").alias("view_count"))


def compute_corrections(
    late_counts: DataFrame, archive: DataFrame, counts: DataFrame
) -> DataFrame:
    """Return the stored count, the archive count and their difference for each key with late views."""
    late = materialise(late_counts.selectExpr(*COUNT_KEY, "view_count AS late_records"))
    days = collect_distinct_days(late, "window_start")
    stored = counts.filter(day_pruning_filter("window_start", days)).selectExpr(
        *COUNT_KEY, "view_count AS old_count"
    )
    return (
        late.join(stored, COUNT_KEY, "left")
        .join(
            recount_from_archive(late, days, archive).withColumnRenamed(
                "view_count", "new_count"
            ),
            COUNT_KEY,
            "left",
        )
        .selectExpr("*", "new_count - coalesce(old_count, 0) AS difference")
    )


def audit_counts(
    counts: DataFrame, archive: DataFrame, late_views: DataFrame
) -> DataFrame:
    """Return keys whose stored and archive counts differ, classified as ``excess``, ``late`` or ``shortfall``."""
    source_counts = _count_by_source(
        COUNT_KEY,
        stored_count=counts,
        archived_count=select_window_keys(archive),
        late_records=select_window_keys(late_views),
    )
    return source_counts.filter("stored_count != archived_count").selectExpr(
        "*",
        """CASE WHEN stored_count > archived_count THEN 'excess'
                WHEN stored_count + late_records = archived_count THEN 'late' ELSE 'shortfall' END AS finding""",
    )


def reconcile_days(
    raw_views: DataFrame, archive: DataFrame, raw_folders: DataFrame
) -> DataFrame:
    """Count one-to-one matches, raw-only and archive-only views per event day, and flag days with a raw folder.

    Raw files have a shorter retention than the archive. Days without raw views cannot match, so are only counted.
    """
    has_raw_views = day_pruning_filter(
        "event_time", collect_distinct_days(raw_views, "event_time")
    )
    source_counts = _count_by_source(
        VIEW_COLUMNS, in_raw=raw_views, in_table=archive.filter(has_raw_views)
    )
    unmatched = archive.filter(~has_raw_views).selectExpr(
        "event_time", "0L AS in_raw", "1L AS in_table"
    )
    daily_counts = (
        source_counts.select(*unmatched.columns)
        .union(unmatched)
        .groupBy(utc_day("event_time").alias("event_day"))
        .agg(
            F.expr("sum(least(in_raw, in_table)) AS matched_views"),
            F.expr("sum(greatest(in_raw - in_table, 0)) AS raw_only"),
            F.expr("sum(greatest(in_table - in_raw, 0)) AS table_only"),
        )
    )
    retained_folders = raw_folders.select("folder").distinct()
    return daily_counts.join(
        retained_folders,
        format_partition_path(F.col("event_day")) == F.col("folder"),
        "left",
    ).selectExpr(*daily_counts.columns, "folder IS NOT NULL AS has_folder")


def find_missing_views(raw_views: DataFrame, archive: DataFrame) -> DataFrame:
    """Return raw views missing from the archive, one row per missing occurrence, like ``EXCEPT ALL``."""
    source_counts = _count_by_source(VIEW_COLUMNS, in_raw=raw_views, in_table=archive)
    return repeat_rows(
        source_counts.selectExpr(*VIEW_COLUMNS, "in_raw - in_table AS lost"), "lost"
    )


def find_unarchived_views(late_views: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the distinct late views missing from the archive, each with its ``late_records`` count.

    Only days with late views are read, and only rows matching on user and event time are compared in full.
    """
    late = materialise(late_views)
    join_keys = ["user_id", "event_time"]
    pruned_archive = archive.filter(
        day_pruning_filter("event_time", collect_distinct_days(late, "event_time"))
    )
    candidates = join_lookup(
        pruned_archive, late.select(*join_keys).distinct(), join_keys
    )
    return (
        _count_by_source(VIEW_COLUMNS, late_records=late, in_table=candidates)
        .filter("in_table = 0")
        .drop("in_table")
    )


def find_days_with_archive_only_views(
    archive: DataFrame, raw_views: DataFrame
) -> list[date]:
    """Return the days on which the archive has a view that is missing from the raw files."""
    source_counts = _count_by_source(VIEW_COLUMNS, in_raw=raw_views, in_table=archive)
    return sorted(
        collect_distinct_days(source_counts.filter("in_raw = 0"), "event_time")
    )
