"""Handling of invalid page views: quarantine them with a rejection reason, or fail the job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.functions.payloads import filter_rejected
from viewtally.schemas import OFFSET_KEY
from viewtally.sources.keyed_table import KeyedTable


class InvalidMessageError(ValueError):
    """Raised in strict mode when a record is not a valid page view."""


def fail_on_rejected(decoded_df: DataFrame) -> None:
    """Raise ``InvalidMessageError`` for the first rejected record, if any."""
    record = (
        filter_rejected(decoded_df)
        .agg(F.min(F.struct(*OFFSET_KEY, "reason")))
        .first()[0]
    )
    if record:
        raise InvalidMessageError(
            f"{record.reason} at offset {record.msg_offset} of partition {record.partition_id}"
        )


def quarantine_records(decoded_df: DataFrame, quarantine: KeyedTable) -> None:
    """Upsert rejected records by partition and offset, so reprocessing them is idempotent."""
    quarantine.upsert(filter_rejected(decoded_df))


def quarantine_lines(decoded_df: DataFrame, quarantine: KeyedTable) -> None:
    """Upsert each raw file's rejected lines with their occurrence counts."""
    quarantine.upsert(
        filter_rejected(decoded_df)
        .groupBy("file", "line", "reason")
        .agg(F.count("*").alias("copies"))
    )
