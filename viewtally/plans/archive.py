"""Queries that read, validate and maintain the raw files and the typed archive."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.payloads import decode, to_archive_rows
from viewtally.functions.times import HOUR_MS, at, is_valid_epoch_ms, slot
from viewtally.jobs import archive
from viewtally.jobs.erasure import erase_users
from viewtally.jobs.raw_compaction import compact_lines
from viewtally.jobs.table_compaction import (
    TARGET_BYTES,
    file_sizes_per_day,
    plan_compaction,
)
from viewtally.operators.file_groups import concatenate_small_files
from viewtally.operators.profiles import compute_daily_statistics
from viewtally.operators.reconcile import reconcile_days
from viewtally.plans import sql_parts as sql
from viewtally.plans.workspace import Workspace
from viewtally.schemas import OFFSET_KEY
from viewtally.sources.datasets import load
from viewtally.sources.literals import create_literal_df
from viewtally.sources.raw_archive import files_to_lines

SCAN_START = datetime(2024, 12, 20, 18, tzinfo=UTC)
SCAN_END = datetime(2024, 12, 23, 6, tzinfo=UTC)
FIRST_KEPT_DAY = date(2024, 12, 23)
ERASE_INACTIVE_SINCE = date(2024, 12, 28)


def raw_archive_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the typed, day-partitioned archive from the raw files, and read it back."""
    workspace = Workspace(spark)
    archive.rebuild_from_raw(
        workspace, files_to_lines(load(spark, data_dir, "raw_files"))
    )
    return workspace["page_view"].read()


RAW_ARCHIVE_REPLAY_SQL = f"""
SELECT user_id, postcode, webpage, event_time, event_time::DATE AS event_day FROM {sql.valid_records(sql.RAW_LINES)}
"""


def raw_compaction_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate small raw files, rolling over once a group reaches 1,024 bytes and at least every five checkpoints."""
    return concatenate_small_files(load(spark, data_dir, "raw_files"))


RAW_COMPACTION_GROUPS_SQL = f"""
WITH RECURSIVE files AS (
    SELECT *, {sql.floor_to("checkpoint_no", 5)} AS run, strlen(file_text) AS size,
           row_number() OVER (PARTITION BY folder, run ORDER BY checkpoint_no, file_id) AS place
    FROM raw_files),
walk AS (
    SELECT folder, run, place, file_id AS first_file_id, size AS fill FROM files WHERE place = 1
    UNION ALL
    SELECT f.folder, f.run, f.place, if(fill >= 1024, file_id, first_file_id), if(fill >= 1024, 0, fill) + size
    FROM walk AS w JOIN files AS f ON f.folder = w.folder AND f.run = w.run AND f.place = w.place + 1)
SELECT first_file_id, folder, count(*) AS file_count, sum(size)::BIGINT AS byte_count,
       string_agg(file_text, '' ORDER BY place) AS file_text
FROM walk JOIN files USING (folder, run, place) GROUP BY ALL
"""


def raw_day_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each day's small raw files, and report per-folder statistics before and after."""
    files = load(spark, data_dir, "raw_files")
    stats_after = compact_lines(files_to_lines(files), Workspace(spark).raw_archive())
    stats_before = files.groupBy("folder").agg(F.count("*").alias("files_before"))
    return stats_before.join(
        stats_after.withColumnRenamed("file_count", "files_after"), "folder", "left"
    ).fillna(0)


# Reference query for ``raw_day_compaction``. Omits the output file count, which depends on the target file size.
RAW_FOLDER_CONTENTS_SQL = f"""
SELECT folder, files_before, count(payload) AS line_count, coalesce(sum(strlen(payload) + 1), 0)::BIGINT AS byte_count
FROM (SELECT folder, count(*) AS files_before FROM raw_files GROUP BY folder)
LEFT JOIN {sql.RAW_LINES} USING (folder) GROUP BY folder, files_before
"""


def raw_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw files with the typed archive by day. Both are written from the same stream."""
    files = load(spark, data_dir, "raw_files")
    return reconcile_days(
        to_archive_rows(decode(files_to_lines(files), "line")),
        load(spark, data_dir, "page_view"),
        files,
    )


RAW_TABLE_RECONCILIATION_SQL = f"""
WITH raw AS (SELECT user_id, postcode, webpage, event_time FROM {sql.valid_records(sql.RAW_LINES)}),
stored AS {sql.VIEWS},
verdicts AS (
    SELECT event_time, 'both' AS side FROM (FROM raw INTERSECT ALL FROM stored)
    UNION ALL SELECT event_time, 'raw' FROM (FROM raw EXCEPT ALL FROM stored)
    UNION ALL SELECT event_time, 'table' FROM (FROM stored EXCEPT ALL FROM raw))
SELECT *, strftime(event_day, 'year=%Y/month=%m/day=%d') IN (SELECT folder FROM raw_files) AS has_folder
FROM (SELECT event_time::DATE AS event_day, count(*) FILTER (side = 'both') AS matched_views,
             count(*) FILTER (side = 'raw') AS raw_only, count(*) FILTER (side = 'table') AS table_only
      FROM verdicts GROUP BY ALL)
"""


def archive_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill views missing from the typed archive using the raw files, and return the restored views."""
    workspace = Workspace.holding(spark, data_dir, "page_view")
    return archive.restore_lost_views(
        workspace, files_to_lines(load(spark, data_dir, "raw_files"))
    )


ARCHIVE_REPAIR_SQL = f"""
SELECT user_id, postcode, webpage, event_time FROM {sql.valid_records(sql.RAW_LINES)} EXCEPT ALL FROM {sql.VIEWS}
"""


def archive_range_scan(
    spark: SparkSession,
    data_dir: str,
    start: datetime = SCAN_START,
    end: datetime = SCAN_END,
) -> DataFrame:
    """Write the archive partitioned by day, and read back a time range."""
    return archive.read_range(
        Workspace.holding(spark, data_dir, "page_view"), start, end
    )


ARCHIVE_RANGE_SCAN_SQL = f"""
FROM {sql.VIEWS} WHERE event_time >= '{SCAN_START:%F %T}' AND event_time < '{SCAN_END:%F %T}'
"""


def archive_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily archive statistics, to spot unexpected or oversized partitions and plan maintenance."""
    return compute_daily_statistics(load(spark, data_dir, "page_view"))


ARCHIVE_PARTITION_STATS_SQL = f"""
SELECT event_time::DATE AS event_day, count(*) AS row_count, min(event_time) AS first_event,
       max(event_time) AS last_event, count(DISTINCT postcode) AS postcode_count,
       sum(strlen(postcode) + strlen(webpage))::BIGINT AS text_bytes
FROM {sql.VIEWS} GROUP BY ALL
"""


def archive_repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive, removing copies caused by at-least-once delivery and duplicate commits."""
    workspace = Workspace(spark)
    archive.remove_repeats(workspace, load(spark, data_dir, "page_view"))
    return workspace["distinct_page_view"].read().drop("event_day")


ARCHIVE_REPEAT_REMOVAL_SQL = (
    f"SELECT *, count(*) AS copies FROM {sql.VIEWS} GROUP BY ALL"
)


def archive_retention(
    spark: SparkSession, data_dir: str, first_kept_day: date = FIRST_KEPT_DAY
) -> DataFrame:
    """Expire old days from a copy of the archive, and return daily totals for both expired and retained days."""
    workspace = Workspace.holding(spark, data_dir, "page_view")
    archive.expire_days(workspace, first_kept_day)
    return archive.daily_totals_by_tier(workspace)


ARCHIVE_RETENTION_SQL = f"""
SELECT event_time::DATE AS event_day, postcode, count(*) AS view_count,
       if(event_time::DATE < '{FIRST_KEPT_DAY}', 'summary', 'detail') AS tier
FROM {sql.VIEWS} GROUP BY ALL
"""


def archive_day_compaction(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Compact an archive of hourly files while the feed is appended to it, and report daily row and file statistics."""
    table = Workspace(spark)["page_view"]
    hour = slot("unix_millis(event_time)", HOUR_MS)
    table.commit(
        table.stage(load(spark, data_dir, "page_view"), regroup=True, write_each=hour)
    )
    sizes_before = file_sizes_per_day(table, table.folders())

    feed = (
        load(spark, data_dir, "view_feed")
        .dropna()
        .filter(is_valid_epoch_ms("event_ms"))
    )
    views = feed.withColumn("event_time", F.timestamp_millis("event_ms"))
    first_batch, second_batch, third_batch = (
        views.filter(F.pmod(F.xxhash64(*OFFSET_KEY), F.lit(3)) == bucket)
        for bucket in range(3)
    )

    compaction = plan_compaction(table, target_bytes=target_bytes)
    appended_folders = table.commit(table.stage(first_batch))
    compacted = compaction.stage() if compaction.old else []
    appended_folders += table.commit(table.stage(second_batch))
    table.commit(compacted, compaction.old)
    appended_folders += table.commit(table.stage(third_batch))

    base_folders = sorted(set(table.folders()) - set(appended_folders))
    file_stats = (
        {
            "event_day": str(day),
            "files_before": len(sizes_before[day]),
            "files_after": len(sizes),
            "bytes_after": sum(sizes),
        }
        for day, sizes in file_sizes_per_day(table, base_folders).items()
    )
    rows = (
        table.scan(base_folders)
        .selectExpr("*", "false AS is_new")
        .union(table.scan(appended_folders).selectExpr("*", "true"))
    )
    daily_stats = rows.groupBy("event_day").agg(
        F.expr("count_if(NOT is_new) AS compacted_rows"),
        F.expr("count_if(is_new) AS appended_rows"),
        F.expr("sum(octet_length(postcode) + octet_length(webpage)) AS text_bytes"),
    )
    file_stats_df = create_literal_df(
        spark,
        file_stats,
        "event_day date, files_before long, files_after long, bytes_after long",
    )
    return daily_stats.join(file_stats_df, "event_day", "left").fillna(0)


# Reference query for ``archive_day_compaction``. Omits the file statistics, which depend on Parquet encoding.
COMPACTED_DAY_CONTENTS_SQL = f"""
SELECT event_time::DATE AS event_day, count(*) FILTER (NOT is_new) AS compacted_rows,
       count(*) FILTER (is_new) AS appended_rows, sum(strlen(postcode) + strlen(webpage))::BIGINT AS text_bytes
FROM (SELECT postcode, webpage, event_time, false AS is_new FROM {sql.VIEWS}
      UNION ALL
      SELECT postcode, webpage, epoch_ms(event_ms), true FROM {sql.USABLE_FEED}
      WHERE user_id IS NOT NULL AND webpage IS NOT NULL)
GROUP BY ALL
"""


def user_erasure_job(
    spark: SparkSession, data_dir: str, inactive_since: date = ERASE_INACTIVE_SINCE
) -> DataFrame:
    """Erase users with no views since ``inactive_since`` from copies of both archives, and report by day and folder."""
    workspace = Workspace.holding(spark, data_dir, "page_view")
    files = load(spark, data_dir, "raw_files")
    raw_archive = workspace.raw_archive()
    raw_archive.write(files_to_lines(files), "start")
    last_views = (
        load(spark, data_dir, "page_view")
        .groupBy("user_id")
        .agg(F.max("event_time").alias("last_view"))
    )
    report = erase_users(
        workspace,
        raw_archive,
        last_views.filter(F.col("last_view") < at(inactive_since)),
    ).report
    # A folder containing only empty files has no lines, so it would otherwise be missing from the report.
    folders = files.selectExpr("'raw' AS store", "folder AS section").distinct()
    return report.join(folders, ["store", "section"], "full").fillna(0)


USER_ERASURE_JOB_SQL = f"""
WITH listed AS (SELECT user_id FROM {sql.VIEWS} GROUP BY ALL HAVING max(event_time) < '{ERASE_INACTIVE_SINCE}'),
records AS (
    SELECT 'table' AS store, strftime(event_time, '%Y-%m-%d') AS section, user_id, 1 AS record FROM {sql.VIEWS}
    UNION ALL
    SELECT 'raw', folder,
           if(json_type(doc, '$.userId') LIKE '%BIGINT', try_cast(doc ->> '$.userId' AS BIGINT), NULL), 1
    FROM {sql.with_json_doc(sql.RAW_LINES)}
    UNION ALL SELECT 'raw', folder, NULL, NULL FROM raw_files)
SELECT store, section, count(listed.user_id) AS erased_records, count(record) - erased_records AS kept_records,
       count(record) - count(records.user_id) AS ownerless_lines
FROM records LEFT JOIN listed ON records.user_id = listed.user_id GROUP BY store, section
"""
