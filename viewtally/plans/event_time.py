"""Queries that explain the count job's watermark and lateness handling and compare alternative settings."""

from pyspark.sql import DataFrame, SparkSession

from viewtally.functions.payloads import decode
from viewtally.operators import lateness
from viewtally.plans import sql_parts as sql
from viewtally.sources.datasets import load

ALLOWED_LATENESS_SECONDS = [0, 60, 3_600, 21_600, 86_400, 172_800]
OUT_OF_ORDER_SECONDS = [0, 5, 10, 20, 60, 300]
IDLE_TIMEOUT_SECONDS = [60, 300, 1_800, 7_200, None]


def batch_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's watermarks, which determine when counts are published and which views are late."""
    return lateness.build_watermark_log(load(spark, data_dir, "view_feed"))


BATCH_WATERMARKS_SQL = f"""
SELECT *,
       max(max_event_ms) OVER (ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 20001
           AS watermark_before_ms,
       max(max_event_ms) OVER (ORDER BY batch_start) - 20001 AS watermark_after_ms
FROM (SELECT {sql.truncate_to_minute("arrival_time")} AS batch_start,
             count(usable_ms) AS usable_rows, max(usable_ms) AS max_event_ms
      FROM (SELECT *, if(postcode IS NOT NULL AND {sql.IN_TIMESTAMP_RANGE}, event_ms, NULL) AS usable_ms FROM view_feed)
      GROUP BY ALL)
"""


def partition_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum watermark across partitions per batch, and the slow or idle partition holding it back."""
    return lateness.build_partition_watermark_log(load(spark, data_dir, "view_feed"))


PARTITION_WATERMARKS_SQL = f"""
WITH peaks AS (
    SELECT partition_id, {sql.truncate_to_minute("arrival_time")} AS batch_start, max(event_ms) AS peak
    FROM {sql.USABLE_FEED} GROUP BY ALL),
grid AS (
    SELECT batch_start, unnest((SELECT list(DISTINCT partition_id) FROM peaks)) AS partition_id
    FROM (SELECT DISTINCT batch_start FROM peaks)),
batches AS (
    SELECT batch_start, first(progress ORDER BY progress NULLS FIRST) AS slowest, max(progress) AS fastest,
           first(partition_id ORDER BY progress, partition_id) AS partition_id
    FROM (SELECT *, max(peak) OVER (PARTITION BY partition_id ORDER BY batch_start) AS progress
          FROM grid LEFT JOIN peaks USING (partition_id, batch_start))
    GROUP BY batch_start)
SELECT batch_start, slowest - 20001 AS watermark_ms, if(slowest IS NULL, NULL, partition_id) AS slowest_partition_id,
       fastest - slowest AS held_back_ms
FROM batches
"""


def lateness_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each record as on time, a refinement of a published count, too late or unusable."""
    return lateness.classify_lateness(load(spark, data_dir, "view_feed"))


LATENESS_CLASSES_SQL = f"""
SELECT partition_id, msg_offset, window_start,
       CASE WHEN window_start IS NULL THEN 'unusable' WHEN too_late THEN 'too_late'
            WHEN end_ms + 20000 <= before_ms THEN 'refinement' ELSE 'on_time' END AS lateness
FROM view_feed LEFT JOIN {sql.FEED_WITH_LATENESS} USING (partition_id, msg_offset)
"""


def late_views_by_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find views that exceed the allowed lateness when the watermark advances per record instead of per batch."""
    return lateness.find_late_views_per_record(load(spark, data_dir, "view_feed"))


LATE_VIEWS_BY_RECORD_SQL = f"""
SELECT partition_id, msg_offset, postcode, event_ms, max_seen_ms
FROM {sql.FEED_WITH_LATENESS} WHERE end_ms + 86420000 <= max_seen_ms
"""


def count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of emitted counts: each window's first publication and every later update."""
    return lateness.build_changelog(load(spark, data_dir, "view_feed"))


COUNT_CHANGELOG_SQL = f"""
WITH views AS {sql.FEED_WITH_LATENESS},
clock AS (SELECT DISTINCT batch_ms, through_ms FROM views),
effects AS (
    SELECT postcode, window_start,
           epoch_ms(greatest(batch_ms, (SELECT min(batch_ms) FROM clock WHERE clock.through_ms >= end_ms + 20000)))
               AS batch_start
    FROM views WHERE published AND NOT too_late)
SELECT DISTINCT *, count(*) OVER (PARTITION BY postcode, window_start ORDER BY batch_start) AS view_count FROM effects
"""


def publication_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latency from each window's end to its first publication, and its completeness at that point."""
    return lateness.build_publication_log(load(spark, data_dir, "view_feed"))


PUBLICATION_LATENCY_SQL = f"""
WITH views AS {sql.FEED_WITH_LATENESS},
clock AS (SELECT DISTINCT batch_ms, through_ms FROM views)
SELECT window_start, epoch_ms(published_ms) AS published_in, published_ms + 60000 - end_ms AS latency_ms,
       count(*) FILTER (batch_ms <= published_ms) AS first_views, count(*) AS final_views
FROM (SELECT *, (SELECT min(batch_ms) FROM clock WHERE clock.through_ms >= end_ms + 20000) AS published_ms
      FROM views WHERE published AND NOT too_late)
GROUP BY ALL
"""


def open_window_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys that are pending, open to late views or final in each hour, for sizing the count job."""
    return lateness.build_window_timeline(load(spark, data_dir, "view_feed"))


OPEN_WINDOW_TIMELINE_SQL = f"""
WITH views AS (SELECT *, {sql.hour("arrival_time")} AS arrival_hour FROM {sql.FEED_WITH_LATENESS}),
hours AS (SELECT arrival_hour, max(through_ms) AS progress FROM views GROUP BY ALL),
keys AS (SELECT postcode, end_ms, min(arrival_hour) AS born FROM views WHERE NOT too_late GROUP BY ALL)
SELECT arrival_hour, count(*) FILTER (progress - end_ms < 20000) AS pending_keys,
       count(*) FILTER (progress - end_ms >= 20000 AND progress - end_ms < 86420000) AS open_keys,
       count(*) FILTER (progress - end_ms >= 86420000) AS final_keys
FROM hours LEFT JOIN keys ON born <= arrival_hour GROUP BY ALL
"""


def event_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's records by outcome: quarantined, too late, published or pending."""
    return lateness.summarise_record_outcomes(
        decode(load(spark, data_dir, "view_topic"))
    )


EVENT_ACCOUNTING_SQL = f"""
SELECT (SELECT count(*) FROM view_topic) AS input_records, (SELECT count(*) FROM view_topic) - count(*) AS quarantined,
       count(*) FILTER (v.too_late) AS too_late, count(*) FILTER (NOT v.too_late) AS counted,
       count(*) FILTER (NOT v.too_late AND v.published) AS published,
       count(*) FILTER (NOT v.too_late AND NOT v.published) AS pending
FROM {sql.TOPIC_WITH_LATENESS} AS v
"""


def allowed_lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare allowed lateness settings by the number of rejected views and undercounted windows."""
    return lateness.compare_allowed_lateness(
        load(spark, data_dir, "view_feed"), ALLOWED_LATENESS_SECONDS
    )


ALLOWED_LATENESS_TRADEOFF_SQL = f"""
WITH views AS {sql.FEED_WITH_LATENESS}
SELECT lateness_seconds, count(end_ms) AS late_views,
       count(DISTINCT (postcode, end_ms)) FILTER (end_ms IS NOT NULL) AS short_windows,
       count(end_ms) / (SELECT nullif(count(*), 0) FROM views) AS late_share
FROM (SELECT unnest({ALLOWED_LATENESS_SECONDS}) AS lateness_seconds)
LEFT JOIN views ON (lateness_seconds + 20) * 1000 <= before_ms - end_ms
GROUP BY lateness_seconds
"""


def publish_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare out-of-order bounds by how many views would miss their window's first publication."""
    return lateness.compare_publish_delays(
        load(spark, data_dir, "view_feed"), OUT_OF_ORDER_SECONDS
    )


PUBLISH_DELAY_TRADEOFF_SQL = f"""
WITH views AS {sql.FEED_WITH_LATENESS}
SELECT bound_seconds, count(end_ms) AS missed_views,
       count(DISTINCT (postcode, end_ms)) FILTER (end_ms IS NOT NULL) AS incomplete_keys,
       (SELECT count(DISTINCT (postcode, end_ms)) FROM views) - incomplete_keys AS complete_keys
FROM (SELECT unnest({OUT_OF_ORDER_SECONDS}) AS bound_seconds)
LEFT JOIN views ON bound_seconds * 1000 <= max_seen_ms - end_ms
GROUP BY bound_seconds
"""


def idle_partition_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare idle partition timeouts by late view count and the publication delay from the slowest partition."""
    return lateness.compare_idle_timeouts(
        load(spark, data_dir, "view_feed"), IDLE_TIMEOUT_SECONDS
    )


IDLE_PARTITION_TRADEOFF_SQL = " UNION ALL ".join(f"""
SELECT {seconds or "NULL"}::INTEGER AS timeout_seconds, coalesce(sum(late_count), 0)::BIGINT AS late_views,
       count(first_ms) - count(published_ms) AS pending_keys,
       avg((published_ms - first_ms) // 1000) AS mean_wait_seconds,
       max((published_ms - first_ms) // 1000) AS max_wait_seconds
FROM {sql.keys_by_slowest_partition(seconds)}""" for seconds in IDLE_TIMEOUT_SECONDS)
