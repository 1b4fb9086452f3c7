"""Queries that run the publishing and archiving jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.payloads import decode, filter_rejected
from viewtally.operators.salvage import salvage_views
from viewtally.operators.scaling import materialise
from viewtally.operators.topic_health import get_committed_offsets
from viewtally.plans import sql_parts as sql
from viewtally.plans.workspace import Workspace
from viewtally.schemas import OFFSET_KEY
from viewtally.sources.datasets import load, load_stream
from viewtally.sources.quarantine import quarantine_records
from viewtally.sources.topics import VIEW_TOPIC
from viewtally.streaming.archiving import ArchiveJob, PublishJob, RawCopyJob
from viewtally.streaming.raw_files import FileRollingPolicy, file_start
from viewtally.streaming.replay import replay_in_order


def event_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the decoded feed as JSON messages and return the topic's payloads."""
    workspace = Workspace(spark)
    topic = workspace.topic(VIEW_TOPIC)
    PublishJob(topic, workspace.checkpoint("publish")).drain(
        load_stream(spark, data_dir, "view_feed")
    )
    return topic.read().select("payload")


EVENT_PUBLISH_JOB_SQL = """
SELECT json_object('userId', user_id, 'postcode', postcode, 'webpage', webpage, 'timestamp', event_ms)::VARCHAR
           AS payload
FROM view_feed
"""


def raw_sink_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic to raw files and a typed table, and return the table."""
    workspace = Workspace(spark)
    ArchiveJob(workspace, workspace.raw_archive()).drain(
        load_stream(spark, data_dir, "view_topic")
    )
    return workspace["page_view"].read()


RAW_SINK_JOB_SQL = f"""
SELECT user_id, postcode, webpage, event_time, event_time::DATE AS event_day FROM {sql.valid_records("view_topic")}
"""


def raw_sink_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume archiving from the consumer group's committed offsets and report the rows added per day."""
    workspace = Workspace.holding(spark, data_dir, "page_view")
    archive = workspace["page_view"]
    before_df = materialise(
        archive.read().groupBy("event_day").agg(F.count("*").alias("rows_before"))
    )
    committed_offsets = get_committed_offsets(
        load(spark, data_dir, "consumer_offsets"), ArchiveJob.name
    )
    job = ArchiveJob(
        workspace, workspace.raw_archive(), start_positions=committed_offsets
    )
    job.drain(load_stream(spark, data_dir, "view_topic"))
    after_df = archive.read().groupBy("event_day").agg(F.count("*").alias("rows_after"))
    daily_counts_df = before_df.join(after_df, "event_day", "full").fillna(0)
    return daily_counts_df.selectExpr(
        "event_day",
        "rows_before",
        "rows_after - rows_before AS rows_added",
        "rows_after",
    )


RAW_SINK_RESUME_SQL = f"""
WITH positions AS (
    SELECT partition_id, first(next_offset ORDER BY commit_time DESC, next_offset DESC) AS next_offset
    FROM consumer_offsets WHERE group_name = 'raw-sink' GROUP BY partition_id),
stored AS (
    SELECT event_time, false AS is_new FROM {sql.VIEWS}
    UNION ALL
    SELECT event_time, true FROM {sql.valid_records("view_topic")} LEFT JOIN positions USING (partition_id)
    WHERE next_offset IS NULL OR msg_offset >= next_offset)
SELECT event_time::DATE AS event_day, count(*) FILTER (NOT is_new) AS rows_before,
       count(*) FILTER (is_new) AS rows_added, count(*) AS rows_after
FROM stored GROUP BY ALL
"""


def raw_jsonl_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every message to date-partitioned JSON Lines files and return their lines."""
    workspace = Workspace(spark)
    raw_archive = workspace.raw_archive()
    RawCopyJob(raw_archive, workspace.checkpoint("raw-copy")).drain(
        load_stream(spark, data_dir, "view_topic")
    )
    return raw_archive.lines().select("folder", "line")


RAW_JSONL_ARCHIVE_SQL = f"""
SELECT strftime({sql.day("arrival_time")}, 'year=%Y/month=%m/day=%d') AS folder,
       unnest(string_split(payload, chr(10))) AS line
FROM view_topic WHERE payload IS NOT NULL
"""


def compacting_raw_sink_job(
    spark: SparkSession, data_dir: str, file_bytes: int = 1_024, checkpoints: int = 5
) -> DataFrame:
    """Archive every message to raw files, compacting them while the stream runs, and return each file's lines."""
    workspace = Workspace(spark)
    job = RawCopyJob(
        workspace.raw_archive(),
        workspace.checkpoint("raw-copy"),
        FileRollingPolicy(file_bytes, checkpoints),
    )
    replay_in_order(
        load(spark, data_dir, "view_topic").select("arrival_time", "payload"), job
    )
    job.finish()
    return job.raw.lines().select(
        "folder", file_start("file").alias("file_start"), "line"
    )


COMPACTING_RAW_SINK_JOB_SQL = f"""
WITH RECURSIVE messages AS (
    SELECT {sql.truncate_to_minute("arrival_time")} AS piece, payload FROM view_topic WHERE payload IS NOT NULL),
pieces AS (
    SELECT piece, {sql.floor_to("epoch_ms(piece)", 300000)} AS run, sum(strlen(payload) + 1) AS size,
           row_number() OVER (PARTITION BY run ORDER BY piece) AS place
    FROM messages GROUP BY piece),
walk AS (
    SELECT piece, run, place, piece AS file_start, size AS fill FROM pieces WHERE place = 1
    UNION ALL
    SELECT p.piece, p.run, p.place, if(fill >= 1024, p.piece, file_start), if(fill >= 1024, 0, fill) + size
    FROM walk AS w JOIN pieces AS p ON p.run = w.run AND p.place = w.place + 1)
SELECT strftime(file_start, 'year=%Y/month=%m/day=%d') AS folder, file_start,
       unnest(string_split(payload, chr(10))) AS line
FROM messages JOIN walk USING (piece)
"""


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every message and return the quarantined records with their rejection reasons."""
    quarantine = Workspace(spark)["archive_quarantine"]
    quarantine_records(decode(load(spark, data_dir, "view_topic")), quarantine)
    return quarantine.read().select(*OFFSET_KEY, "reason", "payload")


MESSAGE_QUARANTINE_SQL = f"""
SELECT partition_id, msg_offset, reason, payload FROM {sql.with_reject_reason("view_topic")} WHERE reason IS NOT NULL
"""


def quarantine_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the views that can be unambiguously recovered from rejected messages, ready to republish."""
    return salvage_views(filter_rejected(decode(load(spark, data_dir, "view_topic"))))
