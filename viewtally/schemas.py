"""Schemas and key columns used throughout the library."""

# A raw record from the broker. Its arrival time is used as processing time.
TOPIC_RECORD_SCHEMA = (
    "partition_id bigint, msg_offset bigint, arrival_time timestamp, payload string"
)
DECODED_RECORD_SCHEMA = (
    "partition_id bigint, msg_offset bigint, arrival_time timestamp, "
    "user_id bigint, postcode string, webpage string, event_ms bigint"
)
OFFSET_COMMIT_SCHEMA = (
    "group_name string, partition_id bigint, next_offset bigint, commit_time timestamp"
)
RAW_FILE_SCHEMA = (
    "file_id bigint, folder string, checkpoint_no bigint, file_text string"
)
VIEW_SCHEMA = "user_id bigint, postcode string, webpage string, event_time timestamp"
COUNT_SCHEMA = "postcode string, window_start timestamp, view_count bigint"
# An upsert of a cumulative count. A larger update_id is newer.
COUNT_UPDATE_SCHEMA = f"update_id bigint, commit_time timestamp, {COUNT_SCHEMA}"

OFFSET_KEY = ["partition_id", "msg_offset"]
VIEW_COLUMNS = ["user_id", "postcode", "webpage", "event_time"]
COUNT_KEY = ["postcode", "window_start"]
COUNT_COLUMNS = [*COUNT_KEY, "view_count"]


def parse_column_types(schema: str) -> dict[str, str]:
    """Parse a flat DDL schema string into a mapping of column name to type."""
    return dict(column.split() for column in schema.split(","))
