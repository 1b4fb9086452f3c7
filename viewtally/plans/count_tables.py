"""Queries that merge, log, audit and correct the count table."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from viewtally.functions.payloads import decode, to_archive_rows
from viewtally.jobs import backfill, count_logs
from viewtally.jobs.archive import restore_lost_views
from viewtally.operators import reconcile
from viewtally.operators.counts import (
    count_views,
    get_latest_updates,
    get_revisions_since,
)
from viewtally.plans import sql_parts as sql
from viewtally.plans.workspace import Workspace
from viewtally.schemas import COUNT_SCHEMA, COUNT_COLUMNS, COUNT_KEY, VIEW_SCHEMA
from viewtally.sources.datasets import load, load_stream
from viewtally.sources.raw_archive import files_to_lines
from viewtally.sources.topics import LATE_TOPIC
from viewtally.streaming.archiving import ArchiveJob
from viewtally.streaming.counting import CountJob
from viewtally.streaming.replay import replay_in_order
from viewtally.streaming.updates import HourlyTotalsJob, UpdateMergeJob

COMPACTION_CUTOFF = datetime(2025, 1, 1, tzinfo=UTC)
LOOK_BACK_TO = datetime(2024, 12, 31, 12, tzinfo=UTC)
FIRST_REBUILT_DAY = date(2024, 12, 20)
LAST_REBUILT_DAY = date(2024, 12, 24)
SHARED_REBUILT_DAY = date(2024, 12, 29)


def _replay_updates(spark: SparkSession, data_dir: str, job: UpdateMergeJob) -> None:
    replay_in_order(
        load(spark, data_dir, "count_updates"), job, instant="commit_time", min_pieces=3
    )


def _load_late_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_archive_rows(decode(load(spark, data_dir, "late_topic")))


def minute_view_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per postcode and minute over the whole archive, regardless of arrival time."""
    return count_views(load(spark, data_dir, "page_view"))


MINUTE_VIEW_TOTALS_SQL = f"FROM {sql.minute_counts('page_view')}"


def upsert_latest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest update per postcode and minute from the log of cumulative counts."""
    return get_latest_updates(
        load(spark, data_dir, "count_updates"), count_versions=True
    )


UPSERT_LATEST_COUNTS_SQL = f"""
SELECT postcode, window_start, view_count, update_id, commit_time,
       count(*) OVER (PARTITION BY postcode, window_start) AS versions
FROM {sql.UPDATES} QUALIFY update_id = max(update_id) OVER (PARTITION BY postcode, window_start)
"""


def count_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the update stream into the count table and label each row as kept, updated or inserted."""
    workspace = Workspace.holding(spark, data_dir, "postcode_view_count")
    _replay_updates(spark, data_dir, UpdateMergeJob(workspace))
    initial_keys = load(spark, data_dir, "postcode_view_count").selectExpr(
        *COUNT_KEY, "true AS was_stored"
    )
    origin = "CASE WHEN written_by = 'start' THEN 'kept' WHEN was_stored THEN 'updated' ELSE 'inserted' END AS origin"
    merged = (
        workspace["postcode_view_count"].read().join(initial_keys, COUNT_KEY, "left")
    )
    return merged.selectExpr(*COUNT_COLUMNS, origin)


COUNT_TABLE_MERGE_SQL = f"""
SELECT postcode, window_start, coalesce(latest.view_count, stored.view_count) AS view_count,
       CASE WHEN latest.view_count IS NULL THEN 'kept' WHEN stored.view_count IS NULL THEN 'inserted'
            ELSE 'updated' END AS origin
FROM {sql.COUNTS} AS stored FULL JOIN ({UPSERT_LATEST_COUNTS_SQL}) AS latest USING (postcode, window_start)
"""


def hourly_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly totals from the update stream without double-counting updated minutes."""
    job = HourlyTotalsJob(Workspace.holding(spark, data_dir, "postcode_view_count"))
    _replay_updates(spark, data_dir, job)
    return job.hours.read().drop("hour_day")


HOURLY_TOTALS_STREAM_SQL = f"""
SELECT postcode, date_trunc('hour', window_start) AS hour_start, sum(view_count)::BIGINT AS view_count,
       count(*) AS window_count
FROM ({COUNT_TABLE_MERGE_SQL}) GROUP BY ALL
"""


def count_delta_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative counts into a stored log of per-commit deltas that consumers can sum."""
    workspace = Workspace(spark)
    initial_counts = load(spark, data_dir, "postcode_view_count")
    count_logs.append_deltas(
        workspace, initial_counts, load(spark, data_dir, "count_updates")
    )
    return workspace["count_delta_log"].read().drop("commit_day")


COUNT_DELTA_LOG_SQL = f"""
SELECT postcode, window_start, commit_time, sum(step)::BIGINT AS delta
FROM (SELECT postcode, window_start, commit_time,
             u.view_count - coalesce(lag(u.view_count) OVER (PARTITION BY postcode, window_start ORDER BY update_id),
                                     stored.view_count, 0) AS step
      FROM {sql.UPDATES} AS u LEFT JOIN {sql.COUNTS} AS stored USING (postcode, window_start))
GROUP BY ALL
"""


def count_log_compaction(
    spark: SparkSession, data_dir: str, cutoff: datetime = COMPACTION_CUTOFF
) -> DataFrame:
    """Compact commits up to the cutoff into one row per key and return the update log."""
    workspace = Workspace(spark)
    count_logs.log_updates(workspace, load(spark, data_dir, "count_updates"))
    count_logs.compact_old_commits(workspace, cutoff)
    return workspace["count_update_log"].read().drop("commit_day")


COUNT_LOG_COMPACTION_SQL = f"""
SELECT *, commit_time <= TIMESTAMP '{COMPACTION_CUTOFF:%F %T}' AS in_base FROM {sql.UPDATES}
QUALIFY NOT in_base OR update_id = max(update_id) OVER (PARTITION BY postcode, window_start, in_base)
"""


def count_table_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = LOOK_BACK_TO
) -> DataFrame:
    """Return a point-in-time snapshot of the count table, with each count's current value and net change."""
    return get_revisions_since(
        load(spark, data_dir, "postcode_view_count"),
        load(spark, data_dir, "count_updates"),
        as_of,
    )


COUNT_TABLE_AS_OF_SQL = f"""
WITH updated AS (
    SELECT postcode, window_start, arg_max(view_count, update_id) AS view_count
    FROM {sql.UPDATES} WHERE commit_time <= TIMESTAMP '{LOOK_BACK_TO:%F %T}' GROUP BY ALL),
earlier AS (
    SELECT postcode, window_start, coalesce(updated.view_count, stored.view_count) AS count_then
    FROM {sql.COUNTS} AS stored FULL JOIN updated USING (postcode, window_start))
SELECT postcode, window_start, count_then, view_count AS count_now, view_count - count_then AS revision
FROM earlier JOIN ({COUNT_TABLE_MERGE_SQL}) USING (postcode, window_start)
"""


def backfill_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the backfill: return the stored count, recount and difference for each window with late views."""
    archive = load(spark, data_dir, "page_view")
    counts = load(spark, data_dir, "postcode_view_count")
    return reconcile.compute_corrections(
        count_views(_load_late_views(spark, data_dir)), archive, counts
    )


BACKFILL_CORRECTIONS_SQL = f"""
SELECT postcode, window_start, late.view_count AS late_records, stored.view_count AS old_count,
       archived.view_count AS new_count, new_count - coalesce(old_count, 0) AS difference
FROM {sql.minute_counts(sql.valid_records("late_topic"))} AS late
LEFT JOIN {sql.COUNTS} AS stored USING (postcode, window_start)
LEFT JOIN {sql.minute_counts("page_view")} AS archived USING (postcode, window_start)
"""


def late_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every window with late views from the archive and return the corrected count table."""
    workspace = Workspace.holding(spark, data_dir, "postcode_view_count")
    late_records = load(spark, data_dir, "late_topic")
    archive = load(spark, data_dir, "page_view")
    backfill.backfill_late_windows(workspace, late_records, views=archive)
    return workspace["postcode_view_count"].read().select(*COUNT_COLUMNS)


LATE_BACKFILL_JOB_SQL = f"""
SELECT postcode, window_start, coalesce(new_count, view_count) AS view_count
FROM {sql.COUNTS}
FULL JOIN (FROM ({BACKFILL_CORRECTIONS_SQL}) WHERE new_count IS NOT NULL) USING (postcode, window_start)
"""


def count_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the count table with the archive, separating mismatches caused by late views from real errors."""
    archive = load(spark, data_dir, "page_view")
    counts = load(spark, data_dir, "postcode_view_count")
    return reconcile.audit_counts(counts, archive, _load_late_views(spark, data_dir))


COUNT_TABLE_AUDIT_SQL = f"""
SELECT postcode, window_start, coalesce(stored.view_count, 0) AS stored_count,
       coalesce(archived.view_count, 0) AS archived_count, coalesce(late.view_count, 0) AS late_records,
       CASE WHEN stored_count > archived_count THEN 'excess'
            WHEN stored_count + late_records = archived_count THEN 'late' ELSE 'shortfall' END AS finding
FROM {sql.COUNTS} AS stored
FULL JOIN {sql.minute_counts("page_view")} AS archived USING (postcode, window_start)
LEFT JOIN {sql.minute_counts(sql.valid_records("late_topic"))} AS late USING (postcode, window_start)
WHERE stored_count <> archived_count
"""


def unarchived_late_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late views missing from the archive, which cannot be backfilled until the archive is repaired."""
    return reconcile.find_unarchived_views(
        _load_late_views(spark, data_dir), load(spark, data_dir, "page_view")
    )


UNARCHIVED_LATE_VIEWS_SQL = f"""
SELECT user_id, postcode, webpage, event_time, count(*) AS late_records
FROM {sql.valid_records("late_topic")} ANTI JOIN {sql.VIEWS} USING (user_id, postcode, webpage, event_time)
GROUP BY ALL
"""


def count_range_rebuild(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_REBUILT_DAY,
    last_day: date = LAST_REBUILT_DAY,
) -> DataFrame:
    """Recompute whole days of counts, e.g. after an outage or a duplicate run, and return the count table."""
    workspace = Workspace.holding(spark, data_dir, "postcode_view_count")
    backfill.rebuild_days(
        workspace, first_day, last_day, views=load(spark, data_dir, "page_view")
    )
    return workspace["postcode_view_count"].read().select(*COUNT_COLUMNS)


COUNT_RANGE_REBUILD_SQL = f"""
FROM {sql.COUNTS} WHERE window_start::DATE NOT BETWEEN '{FIRST_REBUILT_DAY}' AND '{LAST_REBUILT_DAY}'
UNION ALL
FROM {sql.minute_counts("page_view")} WHERE window_start::DATE BETWEEN '{FIRST_REBUILT_DAY}' AND '{LAST_REBUILT_DAY}'
"""


def shared_count_table_job(
    spark: SparkSession,
    data_dir: str,
    first_day: date = SHARED_REBUILT_DAY,
    last_day: date = SHARED_REBUILT_DAY,
) -> DataFrame:
    """Return the count table with each row's writer after a merge, streaming count, rebuild and update redelivery."""
    workspace = Workspace.holding(spark, data_dir, "postcode_view_count")
    UpdateMergeJob(workspace).drain(load_stream(spark, data_dir, "count_updates"))
    replay_in_order(
        load(spark, data_dir, "view_feed"),
        CountJob(workspace, workspace.topic(LATE_TOPIC)),
    )
    backfill.rebuild_days(
        workspace, first_day, last_day, views=load(spark, data_dir, "page_view")
    )
    redelivery_job = UpdateMergeJob(
        workspace.reopened(), workspace.checkpoint("merge-again")
    )
    redelivery_job.drain(load_stream(spark, data_dir, "count_updates"))
    return workspace["postcode_view_count"].read().drop("window_day")


SHARED_COUNT_TABLE_JOB_SQL = f"""
WITH writes AS (
    SELECT postcode, window_start, view_count, 'start' AS written_by, 0 AS turn FROM {sql.COUNTS}
    UNION ALL SELECT postcode, window_start, view_count, 'merge', 1 FROM ({UPSERT_LATEST_COUNTS_SQL})
    UNION ALL SELECT postcode, window_start, count(*), 'count', 2
              FROM {sql.FEED_WITH_LATENESS} WHERE published AND NOT too_late GROUP BY ALL)
SELECT * EXCLUDE (turn) FROM writes WHERE window_start::DATE <> '{SHARED_REBUILT_DAY}'
QUALIFY turn = max(turn) OVER (PARTITION BY postcode, window_start)
UNION ALL
SELECT *, 'rebuild' FROM {sql.minute_counts("page_view")} WHERE window_start::DATE = '{SHARED_REBUILT_DAY}'
"""


def open_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append, upsert, repair and backfill, then read both tables as plain Parquet, as an external engine would."""
    workspace = Workspace.holding(
        spark, data_dir, "page_view", "postcode_view_count", merge_every=1
    )
    ArchiveJob(workspace, workspace.raw_archive()).drain(
        load_stream(spark, data_dir, "view_topic")
    )
    UpdateMergeJob(workspace).drain(load_stream(spark, data_dir, "count_updates"))
    restore_lost_views(workspace, files_to_lines(load(spark, data_dir, "raw_files")))
    backfill.backfill_late_windows(workspace, load(spark, data_dir, "late_topic"))

    counts = (
        spark.read.schema(COUNT_SCHEMA)
        .parquet(workspace["postcode_view_count"].path)
        .select(*COUNT_COLUMNS)
    )
    archived_counts = count_views(
        spark.read.schema(VIEW_SCHEMA).parquet(workspace["page_view"].path)
    )
    joined = counts.join(
        archived_counts.withColumnRenamed("view_count", "archived_views"),
        COUNT_KEY,
        "full",
    )
    return joined.fillna(0, "archived_views")


OPEN_WAREHOUSE_JOB_SQL = f"""
WITH appended AS (
    FROM {sql.VIEWS} UNION ALL SELECT user_id, postcode, webpage, event_time FROM {sql.valid_records("view_topic")}),
repaired AS (
    FROM appended UNION ALL
    (SELECT user_id, postcode, webpage, event_time FROM {sql.valid_records(sql.RAW_LINES)} EXCEPT ALL FROM appended))
SELECT postcode, window_start,
       coalesce(if(late.view_count > 0, archived.view_count, NULL), merged.view_count) AS view_count,
       coalesce(archived.view_count, 0) AS archived_views
FROM ({COUNT_TABLE_MERGE_SQL}) AS merged
FULL JOIN {sql.minute_counts("repaired")} AS archived USING (postcode, window_start)
LEFT JOIN {sql.minute_counts(sql.valid_records("late_topic"))} AS late USING (postcode, window_start)
"""
