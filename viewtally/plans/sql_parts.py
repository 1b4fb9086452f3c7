"""DuckDB SQL fragments shared by the ``*_SQL`` constants. Output timestamps are timezone-naive UTC."""


def floor_to(expr: str, step: int) -> str:
    return f"(({expr}) - (({expr}) % {step} + {step}) % {step})"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def day(timestamp: str) -> str:
    return f"{to_utc(timestamp)}::DATE"


def hour(timestamp: str) -> str:
    return f"date_trunc('hour', {to_utc(timestamp)})"


def truncate_to_minute(timestamp: str) -> str:
    return f"date_trunc('minute', {to_utc(timestamp)})"


IN_TIMESTAMP_RANGE = "event_ms BETWEEN -62135596800000 AND 253402300799999"
NEAR_ARRIVAL = "abs(event_ms::HUGEINT * 1000 - epoch_us(arrival_time)) <= 86400000000"
DELAYED = "epoch_us(arrival_time) > (event_ms + 20000) * 1000"
PAGE = "regexp_extract(webpage, '^[^?#]*')"
USABLE_FEED = f"(FROM view_feed WHERE postcode IS NOT NULL AND {IN_TIMESTAMP_RANGE})"
RAW_LINES = r"""(
    SELECT folder, unnest(string_split(regexp_replace(file_text, '\n\z', ''), chr(10))) AS payload
    FROM raw_files WHERE file_text <> '')"""


def with_json_doc(records: str) -> str:
    """Build a subquery that adds ``doc``: the payload if it is a JSON object, otherwise null."""
    return f"""(
    SELECT *, CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS doc
    FROM {records})"""


def with_reject_reason(records: str) -> str:
    """Build a subquery that adds the decoded fields and a rejection ``reason`` (null for valid records)."""
    return f"""(
    SELECT *, CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN NOT list_has_all(['userId', 'postcode', 'webpage', 'timestamp'], json_keys(doc)) THEN 'unknown_field'
        WHEN list_count(kinds) < 4 OR list_contains(kinds, 'NULL') THEN 'missing_field'
        WHEN kinds[1] NOT LIKE '%BIGINT' OR kinds[2] <> 'VARCHAR' OR kinds[3] <> 'VARCHAR'
          OR kinds[4] NOT LIKE '%BIGINT' OR user_id IS NULL OR ({IN_TIMESTAMP_RANGE}) IS NOT TRUE THEN 'bad_type'
    END AS reason
    FROM (
        SELECT *, json_type(doc, ['$.userId', '$.postcode', '$.webpage', '$.timestamp']) AS kinds,
               try_cast(doc ->> '$.userId' AS INTEGER)::BIGINT AS user_id,
               doc ->> '$.postcode' AS postcode,
               doc ->> '$.webpage' AS webpage,
               try_cast(doc ->> '$.timestamp' AS BIGINT) AS event_ms
        FROM {with_json_doc(records)}))"""


def valid_records(records: str) -> str:
    return f"(SELECT *, try(epoch_ms(event_ms)) AS event_time FROM {with_reject_reason(records)} WHERE reason IS NULL)"


def with_window(views: str) -> str:
    return f"""(
    SELECT *, epoch_ms({truncate_to_minute("arrival_time")}) AS batch_ms,
           {floor_to("event_ms", 60000)} + 60000 AS end_ms,
           epoch_ms({floor_to("event_ms", 60000)}) AS window_start
    FROM {views})"""


def with_lateness(views: str) -> str:
    """Build a subquery that adds the window, event-time high-water marks, and ``too_late`` and ``published`` flags."""
    return f"""(
    SELECT *, coalesce(end_ms + 86420000 <= before_ms, false) AS too_late, end_ms + 20000 <= last_ms AS published
    FROM (
        SELECT *,
               max(event_ms) OVER (ORDER BY batch_ms RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_ms,
               max(event_ms) OVER (ORDER BY batch_ms) AS through_ms,
               max(event_ms) OVER () AS last_ms,
               max(event_ms) OVER (ORDER BY arrival_time, partition_id, msg_offset
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_ms
        FROM {with_window(views)}))"""


def keys_by_slowest_partition(timeout_seconds: int | None) -> str:
    """Build a subquery of the feed's keys with the batches in which they are first counted and published.

    The slowest active partition determines the watermark.
    """
    active_predicate = (
        f"batch.batch_ms - heard_ms < {timeout_seconds * 1000}"
        if timeout_seconds
        else "true"
    )
    return f"""(
    WITH views AS {with_window(USABLE_FEED)},
    heard AS (SELECT partition_id, batch_ms, max(event_ms) AS peak FROM views GROUP BY ALL),
    clock AS (
        SELECT batch_ms, max(min(peak)) OVER (ORDER BY batch_ms) AS through_ms,
               max(min(peak)) OVER (ORDER BY batch_ms ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_ms
        FROM (SELECT batch.batch_ms, max(peak) AS peak, max(heard.batch_ms) AS heard_ms
              FROM (SELECT DISTINCT batch_ms FROM heard) AS batch JOIN heard ON heard.batch_ms <= batch.batch_ms
              GROUP BY batch.batch_ms, partition_id HAVING {active_predicate})
        GROUP BY batch_ms),
    keys AS (
        SELECT postcode, window_start, end_ms, count(*) FILTER (too_late) AS late_count,
               count(*) FILTER (NOT too_late) AS view_count, min(batch_ms) FILTER (NOT too_late) AS first_ms
        FROM (SELECT *, (end_ms + 86420000 <= before_ms) IS TRUE AS too_late FROM views JOIN clock USING (batch_ms))
        GROUP BY ALL)
    SELECT *, (SELECT min(batch_ms) FROM clock WHERE batch_ms >= first_ms AND through_ms >= end_ms + 20000)
               AS published_ms
    FROM keys)"""


def minute_counts(views: str) -> str:
    return f"""(
    SELECT postcode, {truncate_to_minute("event_time")} AS window_start, count(*) AS view_count FROM {views} GROUP BY ALL)"""


FEED_WITH_LATENESS = with_lateness(USABLE_FEED)
TOPIC_WITH_LATENESS = with_lateness(valid_records("view_topic"))
VIEWS = f"(SELECT * REPLACE ({to_utc('event_time')} AS event_time) FROM page_view)"
COUNTS = f"(SELECT * REPLACE ({to_utc('window_start')} AS window_start) FROM postcode_view_count)"
UPDATES = f"""(
    SELECT DISTINCT * REPLACE ({to_utc("window_start")} AS window_start, {to_utc("commit_time")} AS commit_time)
    FROM count_updates)"""
