"""Queries that run the streaming count jobs, including their side output for late views."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from viewtally.functions.payloads import FIELD_TO_COLUMN, decode
from viewtally.functions.times import MINUTE_MS, SECOND_MS, epoch_ms
from viewtally.jobs.backfill import backfill_late_windows
from viewtally.operators.event_time import is_usable
from viewtally.operators.scaling import materialise
from viewtally.plans import sql_parts as sql
from viewtally.plans.event_time import PARTITION_WATERMARKS_SQL
from viewtally.plans.workspace import Workspace
from viewtally.schemas import COUNT_COLUMNS, COUNT_KEY
from viewtally.sources.datasets import load
from viewtally.sources.topics import LATE_TOPIC
from viewtally.streaming.archiving import ArchiveJob
from viewtally.streaming.counting import (
    CountJob,
    FinalCountJob,
    LateViewJob,
    LoggedCountJob,
)
from viewtally.streaming.replay import Replay, assign_time_buckets, replay_in_order

RESTART_AT = datetime(2025, 1, 1, tzinfo=UTC)
MAX_LEAD_MS = 20 * SECOND_MS
IDLE_TIMEOUT_MS = 30 * MINUTE_MS


def postcode_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's views per postcode and minute and return the published counts."""
    workspace = Workspace(spark)
    job = CountJob(workspace, workspace.topic(LATE_TOPIC))
    replay_in_order(load(spark, data_dir, "view_topic"), job)
    return job.counts.read().select(*COUNT_COLUMNS)


POSTCODE_COUNT_JOB_SQL = f"""
SELECT postcode, window_start, count(*) AS view_count
FROM {sql.TOPIC_WITH_LATENESS} WHERE published AND NOT too_late GROUP BY ALL
"""


def late_event_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route views that exceed the allowed lateness to the late topic and return them decoded."""
    workspace = Workspace(spark)
    late_topic = workspace.topic(LATE_TOPIC)
    replay_in_order(
        load(spark, data_dir, "view_topic"), LateViewJob(workspace, late_topic)
    )
    return decode(late_topic.read()).select(*FIELD_TO_COLUMN.values())


LATE_EVENT_OUTPUT_SQL = f"SELECT user_id, postcode, webpage, event_ms FROM {sql.TOPIC_WITH_LATENESS} WHERE too_late"


def postcode_count_restart(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Stop the count job, restart it from its checkpoint, and return each count at the stop and at the end."""
    workspace = Workspace(spark)
    feed = load(spark, data_dir, "view_feed")
    count_table = workspace["postcode_view_count"]
    with Replay(
        feed, assign_time_buckets(feed, "arrival_time", min_pieces=1, cut_at=restart_at)
    ) as replay:
        replay.run(
            CountJob(workspace, workspace.topic(LATE_TOPIC)),
            stop_before=epoch_ms(restart_at),
        )
        counts_at_stop = materialise(
            count_table.read().selectExpr(*COUNT_KEY, "view_count AS count_at_stop")
        )
        replay.run(CountJob(workspace.reopened(), workspace.topic(LATE_TOPIC)))
    return (
        count_table.read()
        .join(counts_at_stop, COUNT_KEY, "left")
        .select(*COUNT_KEY, "count_at_stop", "view_count")
    )


POSTCODE_COUNT_RESTART_SQL = f"""
WITH views AS (SELECT *, arrival_time < TIMESTAMPTZ '{RESTART_AT}' AS before_stop FROM {sql.FEED_WITH_LATENESS}),
progress_at_stop AS (SELECT max(event_ms) FROM views WHERE before_stop)
SELECT postcode, window_start,
       nullif(count(*) FILTER (before_stop AND end_ms + 20000 <= (FROM progress_at_stop)), 0) AS count_at_stop,
       count(*) AS view_count
FROM views WHERE published AND NOT too_late GROUP BY postcode, window_start
"""


def partition_aware_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views using the minimum partition watermark, so a fast partition cannot make the others' views late."""
    workspace = Workspace(spark)
    feed = load(spark, data_dir, "view_feed")
    partitions = [
        row.partition_id
        for row in feed.filter(is_usable()).select("partition_id").distinct().collect()
    ]
    job = CountJob(workspace, workspace.topic(LATE_TOPIC), partitions=partitions)
    replay_in_order(feed, job)
    return job.counts.read().select(*COUNT_COLUMNS)


PARTITION_AWARE_COUNTS_STREAM_SQL = f"""
WITH clock AS (
    SELECT epoch_ms(batch_start) AS batch_ms, lag(watermark_ms) OVER (ORDER BY batch_start) + 20001 AS before_ms,
           max(watermark_ms) OVER () + 20001 AS last_ms
    FROM ({PARTITION_WATERMARKS_SQL}))
SELECT postcode, window_start, count(*) AS view_count
FROM {sql.with_window(sql.USABLE_FEED)} JOIN clock USING (batch_ms)
WHERE (end_ms + 86420000 <= before_ms) IS NOT TRUE AND end_ms + 20000 <= last_ms GROUP BY ALL
"""


def partition_discovery_job(
    spark: SparkSession, data_dir: str, idle_timeout_ms: int = IDLE_TIMEOUT_MS
) -> DataFrame:
    """Count views with dynamic partition discovery, using the minimum watermark across non-idle partitions."""
    workspace = Workspace(spark)
    job = LoggedCountJob(
        workspace,
        workspace.topic(LATE_TOPIC),
        partitions=[],
        idle_timeout_ms=idle_timeout_ms,
    )
    replay_in_order(load(spark, data_dir, "view_feed"), job)
    return (
        job.counts.read()
        .join(job.publications.read(), COUNT_KEY)
        .select(*COUNT_KEY, "published_in", "view_count")
    )


PARTITION_DISCOVERY_JOB_SQL = f"""
SELECT postcode, window_start, epoch_ms(published_ms) AS published_in, view_count
FROM {sql.keys_by_slowest_partition(IDLE_TIMEOUT_MS // SECOND_MS)} WHERE published_ms IS NOT NULL
"""


def clock_guarded_counts_stream(
    spark: SparkSession, data_dir: str, max_lead_ms: int = MAX_LEAD_MS
) -> DataFrame:
    """Count views with the watermark capped relative to arrival time, so clock skew cannot make other views late."""
    workspace = Workspace(spark)
    job = CountJob(workspace, workspace.topic(LATE_TOPIC), max_lead_ms=max_lead_ms)
    replay_in_order(load(spark, data_dir, "view_feed"), job)
    return job.counts.read().select(*COUNT_COLUMNS)


CLOCK_GUARDED_COUNTS_STREAM_SQL = f"""
WITH views AS (
    SELECT *, least(event_ms, epoch_us(arrival_time) // 1000 + {MAX_LEAD_MS}) AS believed_ms,
           max(believed_ms) OVER (ORDER BY batch_ms RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_ms,
           max(believed_ms) OVER () AS last_ms
    FROM {sql.with_window(sql.USABLE_FEED)})
SELECT postcode, window_start, count(*) AS view_count
FROM views WHERE (end_ms + 86420000 <= before_ms) IS NOT TRUE AND end_ms + 20000 <= last_ms GROUP BY ALL
"""


def final_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each count once, after its allowed lateness has expired, for append-only consumers."""
    workspace = Workspace(spark)
    job = FinalCountJob(workspace, workspace.topic(LATE_TOPIC))
    replay_in_order(load(spark, data_dir, "view_feed"), job)
    job.finish()
    return job.final_counts.read().select(*COUNT_COLUMNS, "closed_in")


FINAL_COUNTS_STREAM_SQL = f"""
WITH views AS {sql.FEED_WITH_LATENESS},
clock AS (SELECT DISTINCT batch_ms, through_ms FROM views)
SELECT postcode, window_start, view_count,
       (SELECT epoch_ms(min(batch_ms)) FROM clock WHERE through_ms >= end_ms + 86420000) AS closed_in
FROM (SELECT postcode, window_start, end_ms, count(*) AS view_count
      FROM views WHERE NOT too_late AND end_ms + 86420000 <= last_ms GROUP BY ALL)
"""


def archive_count_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and count one topic with separate checkpoints, and return the counts before and after a backfill."""
    workspace = Workspace(spark)
    late_topic = workspace.topic(LATE_TOPIC)
    counts = workspace["postcode_view_count"]
    jobs = ArchiveJob(workspace, workspace.raw_archive()), CountJob(
        workspace, late_topic
    )
    replay_in_order(load(spark, data_dir, "view_topic"), *jobs)
    snapshot = materialise(
        counts.read().selectExpr(*COUNT_KEY, "view_count AS streamed_count")
    )
    backfill_late_windows(workspace.reopened(), late_topic.read())
    return (
        counts.read()
        .join(snapshot, COUNT_KEY, "left")
        .select(*COUNT_KEY, "streamed_count", "view_count")
        .fillna(0)
    )


ARCHIVE_COUNT_BACKFILL_JOB_SQL = f"""
SELECT postcode, window_start, count(*) FILTER (NOT too_late) AS streamed_count, count(*) AS view_count
FROM {sql.TOPIC_WITH_LATENESS} WHERE published GROUP BY ALL
"""


def offset_commit_job(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Archive and count one topic, restarting the count job partway, and return both jobs' committed offsets."""
    workspace = Workspace(spark)
    records = load(spark, data_dir, "view_topic")
    late_topic = workspace.topic(LATE_TOPIC)
    with Replay(
        records,
        assign_time_buckets(records, "arrival_time", min_pieces=1, cut_at=restart_at),
    ) as replay:
        replay.run(CountJob(workspace, late_topic), stop_before=epoch_ms(restart_at))
        replay_in_order(records, ArchiveJob(workspace, workspace.raw_archive()))
        replay.run(CountJob(workspace.reopened(), late_topic))
    columns = [
        "group_name",
        "partition_id",
        "commit_time",
        "next_offset",
        "records_read",
    ]
    return workspace.consumer_offsets().select(*columns)


OFFSET_COMMIT_JOB_SQL = f"""
SELECT unnest(['raw-sink', 'aggregate']) AS group_name, *
FROM (SELECT DISTINCT partition_id, commit_time, max(msg_offset) OVER so_far + 1 AS next_offset,
             count(*) OVER so_far AS records_read
      FROM (SELECT *, {sql.truncate_to_minute("arrival_time")} + INTERVAL 1 MINUTE AS commit_time FROM view_topic)
      WINDOW so_far AS (PARTITION BY partition_id ORDER BY commit_time))
"""
