"""Snapshot the topics into input tables, so that the named queries can inspect a running pipeline."""

from pyspark.sql import DataFrame

from viewtally.functions.payloads import decode, filter_valid
from viewtally.schemas import DECODED_RECORD_SCHEMA, parse_column_types
from viewtally.sources.datasets import load, table_path


def snapshot_topics(records: DataFrame, late_records: DataFrame, data_dir: str) -> None:
    """Write ``view_topic``, ``late_topic`` and ``view_feed`` (the valid records, decoded). None may already exist."""
    records.write.parquet(table_path(data_dir, "view_topic"))
    late_records.write.parquet(table_path(data_dir, "late_topic"))
    # Read from the snapshot, since the live topic has advanced in the meantime.
    feed = filter_valid(decode(load(records.sparkSession, data_dir, "view_topic")))
    feed.select(*parse_column_types(DECODED_RECORD_SCHEMA)).write.parquet(
        table_path(data_dir, "view_feed")
    )
