"""Queries that run the additional streaming traffic analytics jobs."""

from pyspark.sql import DataFrame, SparkSession

from viewtally.functions.times import HOUR_MS, slot
from viewtally.plans import sql_parts as sql
from viewtally.plans.workspace import Workspace
from viewtally.schemas import COUNT_COLUMNS
from viewtally.sources.datasets import load
from viewtally.streaming.frequent import FrequentPagesJob
from viewtally.streaming.replay import Replay, replay_in_order
from viewtally.streaming.sessions import SessionJob
from viewtally.streaming.silence import InactivityAlertJob
from viewtally.streaming.watermarked import (
    DistinctCountJob,
    LiveCountJob,
    SlidingCountJob,
)


def _load_feed(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load only ``arrival_time`` and the given feed columns, since a replay copies its input."""
    return load(spark, data_dir, "view_feed").select("arrival_time", *columns)


def watermarked_counts_stream(
    spark: SparkSession, data_dir: str, batch_hours: int = 6
) -> DataFrame:
    """Count views per postcode and minute, using a watermark to bound state and drop views that are too late."""
    job = LiveCountJob(Workspace(spark))
    views_df = job.usable(_load_feed(spark, data_dir, "postcode", "event_ms"))
    with Replay(
        views_df, slot("unix_millis(arrival_time)", batch_hours * HOUR_MS)
    ) as replay:
        replay.run(job)
    return job.counts.read().select(*COUNT_COLUMNS)


def distinct_view_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per postcode and minute, deduplicating redelivered views."""
    job = DistinctCountJob(Workspace(spark))
    replay_in_order(
        _load_feed(spark, data_dir, "user_id", "postcode", "webpage", "event_ms"), job
    )
    return job.counts.read().select(*COUNT_COLUMNS)


DISTINCT_VIEW_COUNTS_STREAM_SQL = f"""
SELECT postcode, date_trunc('minute', epoch_ms(event_ms)) AS window_start, count(*) AS view_count
FROM (SELECT DISTINCT user_id, postcode, webpage, event_ms FROM view_feed
      WHERE postcode IS NOT NULL AND {sql.NEAR_ARRIVAL})
GROUP BY ALL
"""


def sliding_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per postcode in five-minute windows that slide every minute."""
    job = SlidingCountJob(Workspace(spark))
    replay_in_order(_load_feed(spark, data_dir, "postcode", "event_ms"), job)
    return job.counts.read().drop("window_day")


SLIDING_COUNTS_STREAM_SQL = f"""
SELECT postcode, epoch_ms(start_ms) AS window_start, epoch_ms(start_ms + 300000) AS window_end, count(*) AS view_count
FROM (SELECT postcode, {sql.floor_to("event_ms", 60000)} - 60000 * unnest(range(5)) AS start_ms FROM view_feed
      WHERE postcode IS NOT NULL AND {sql.NEAR_ARRIVAL})
GROUP BY ALL
"""


def user_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's views, allowing late views to extend or merge existing sessions."""
    job = SessionJob(Workspace(spark))
    replay_in_order(_load_feed(spark, data_dir, "user_id", "webpage", "event_ms"), job)
    return job.sessions.read().drop("start_day")


USER_SESSIONS_STREAM_SQL = f"""
WITH views AS (
    SELECT *, event_ms - lag(event_ms) OVER (PARTITION BY user_id ORDER BY event_ms) AS gap
    FROM view_feed WHERE user_id IS NOT NULL AND {sql.NEAR_ARRIVAL})
SELECT user_id, epoch_ms(min(event_ms)) AS session_start, epoch_ms(max(event_ms)) AS session_end,
       count(*) AS view_count, count(DISTINCT webpage) AS page_count
FROM (SELECT *, count(*) FILTER (gap > 1800000) OVER (PARTITION BY user_id ORDER BY event_ms) AS visit FROM views)
GROUP BY user_id, visit
"""


def silent_postcodes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on postcodes inactive for over two hours, which the count table shows only as missing rows."""
    job = InactivityAlertJob(Workspace(spark))
    replay_in_order(_load_feed(spark, data_dir, "postcode"), job)
    return job.alerts.read().drop("alert_day")


SILENT_POSTCODES_STREAM_SQL = f"""
WITH arrivals AS (SELECT DISTINCT postcode, {sql.to_utc("arrival_time")} AS last_seen FROM view_feed)
SELECT *, lead(last_seen) OVER (PARTITION BY postcode ORDER BY last_seen) AS resumed_at
FROM arrivals WHERE postcode IS NOT NULL
QUALIFY coalesce(resumed_at, (SELECT max(last_seen) FROM arrivals)) > last_seen + INTERVAL 2 HOUR
"""


def frequent_pages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter URLs (about 0.5% of all views or more) using bounded state."""
    job = FrequentPagesJob(Workspace(spark))
    replay_in_order(_load_feed(spark, data_dir, "webpage"), job)
    return job.pages.read()
