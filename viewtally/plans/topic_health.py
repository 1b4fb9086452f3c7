"""Queries that monitor input topic health and producer clock skew."""

from pyspark.sql import DataFrame, SparkSession

from viewtally.operators import delays, topic_health
from viewtally.plans import sql_parts as sql
from viewtally.sources.datasets import load


def strict_ingest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset where a fail-fast consumer would stop in each partition, and count the blocked records."""
    return topic_health.find_first_invalid_records(load(spark, data_dir, "view_topic"))


STRICT_INGEST_CHECK_SQL = f"""
SELECT partition_id, count(*) AS record_count, count(reason) AS bad_records, first_bad_offset,
       count(*) FILTER (first_bad_offset IS NULL OR msg_offset < first_bad_offset) AS accepted_records,
       count(*) FILTER (msg_offset >= first_bad_offset) AS blocked_records
FROM (SELECT *, min(msg_offset) FILTER (reason IS NOT NULL) OVER (PARTITION BY partition_id) AS first_bad_offset
      FROM {sql.with_reject_reason("view_topic")})
GROUP BY partition_id, first_bad_offset
"""


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload field names and value types by arrival day to detect schema drift."""
    return topic_health.profile_payload_fields(load(spark, data_dir, "view_topic"))


PAYLOAD_FIELD_CENSUS_SQL = f"""
SELECT {sql.day("arrival_time")} AS arrival_day, field.key AS field_name,
       CASE WHEN field.type = 'VARCHAR' THEN 'string' WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type) END AS value_kind,
       count(*) AS record_count, field.key IN ('userId', 'postcode', 'webpage', 'timestamp') AS expected
FROM {sql.with_json_doc("view_topic")}, json_each(doc) AS field
GROUP BY ALL
"""


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate messages caused by at-least-once delivery, with the time since the first delivery."""
    return topic_health.find_redeliveries(load(spark, data_dir, "view_topic"))


REDELIVERED_MESSAGES_SQL = """
SELECT partition_id, msg_offset, first(partition_id) OVER copies AS first_partition_id,
       first(msg_offset) OVER copies AS first_msg_offset,
       epoch_us(arrival_time) // 1000 - epoch_us(first(arrival_time) OVER copies) // 1000 AS gap_ms
FROM view_topic WHERE payload IS NOT NULL
WINDOW copies AS (PARTITION BY payload ORDER BY arrival_time, partition_id, msg_offset)
QUALIFY row_number() OVER copies > 1
"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's offset lag at every commit."""
    return topic_health.compute_consumer_lag(
        load(spark, data_dir, "consumer_offsets"), load(spark, data_dir, "view_topic")
    )


CONSUMER_LAG_SQL = f"""
WITH commits AS (
    SELECT group_name, partition_id, commit_time, max(next_offset) AS next_offset FROM consumer_offsets GROUP BY ALL)
SELECT * REPLACE ({sql.to_utc("commit_time")} AS commit_time), greatest(end_offset - next_offset, 0) AS offset_lag
FROM (SELECT *, (SELECT max(msg_offset) + 1 FROM view_topic
                 WHERE partition_id = commits.partition_id AND arrival_time <= commit_time) AS end_offset
      FROM commits)
"""


def consumer_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits where a consumer group rewound its offset, which explain reprocessed offset ranges."""
    return topic_health.find_offset_rewinds(load(spark, data_dir, "consumer_offsets"))


CONSUMER_REWINDS_SQL = f"""
SELECT group_name, partition_id, {sql.to_utc("c.commit_time")} AS commit_time,
       lag(max(next_offset)) OVER (PARTITION BY group_name, partition_id ORDER BY c.commit_time) AS from_offset,
       max(next_offset) AS to_offset, from_offset - to_offset AS repeated_offsets
FROM consumer_offsets AS c GROUP BY group_name, partition_id, c.commit_time QUALIFY repeated_offsets > 0
"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in each partition, which indicate lost or skipped records."""
    return topic_health.find_offset_gaps(load(spark, data_dir, "view_topic"))


OFFSET_GAPS_SQL = f"""
SELECT partition_id, lag(msg_offset) OVER (PARTITION BY partition_id ORDER BY msg_offset) + 1 AS first_missing,
       msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing_count,
       {sql.to_utc("arrival_time")} AS resumed_at
FROM view_topic QUALIFY missing_count > 0
"""


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily distribution of views by delay class, such as on time, up to one day or up to two days late."""
    return delays.profile_delays(load(spark, data_dir, "view_feed"))


ARRIVAL_DELAY_PROFILE_SQL = f"""
SELECT arrival_day,
       CASE WHEN delay < 0 THEN 'ahead' WHEN delay <= 10000 THEN 'prompt' WHEN delay <= 86400000 THEN 'one_day'
            WHEN delay <= 172800000 THEN 'two_days' ELSE 'older' END AS delay_class,
       count(*) AS view_count, min(delay) AS min_delay_ms, max(delay) AS max_delay_ms,
       count(*) / sum(count(*)) OVER (PARTITION BY arrival_day) AS day_share
FROM (SELECT {sql.day("arrival_time")} AS arrival_day, epoch_us(arrival_time) // 1000 - event_ms AS delay
      FROM view_feed WHERE {sql.IN_TIMESTAMP_RANGE})
GROUP BY arrival_day, delay_class
"""


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of arrival delay per partition and day, for tuning lateness settings."""
    return delays.estimate_delay_quantiles(load(spark, data_dir, "view_feed"))


def clock_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event times with unit errors or clock skew, which land in the wrong day or advance the watermark too far."""
    return delays.find_timestamp_anomalies(load(spark, data_dir, "view_feed"))


CLOCK_ANOMALIES_SQL = f"""
SELECT partition_id, msg_offset, event_ms,
       CASE WHEN larger - arrived BETWEEN -172800000 AND 20000 THEN 'seconds'
            WHEN smaller - arrived BETWEEN -172800000 AND 20000 THEN 'microseconds'
            WHEN event_ms > arrived THEN 'ahead' ELSE 'stale' END AS anomaly,
       (CASE anomaly WHEN 'seconds' THEN larger WHEN 'microseconds' THEN smaller END)::BIGINT AS repaired_ms
FROM (SELECT *, (epoch_us(arrival_time) // 1000)::HUGEINT AS arrived, event_ms::HUGEINT * 1000 AS larger,
             {sql.floor_to("event_ms::HUGEINT", 1000)} // 1000 AS smaller
      FROM view_feed)
WHERE event_ms - arrived NOT BETWEEN -172800000 AND 20000
"""
