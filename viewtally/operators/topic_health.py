"""Topic health checks: invalid messages, schema drift, redeliveries, consumer lag and offset gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.functions.payloads import (
    FIELD_TO_COLUMN,
    decode,
    filter_rejected,
    explode_top_level_fields,
)
from viewtally.functions.times import MINUTE_MS, SECOND_MS, period_start, slot, utc_day
from viewtally.operators.event_time import ARRIVAL_ORDER
from viewtally.operators.ordered import (
    BLOCK_COLUMN,
    with_running_aggregates,
    with_previous_row,
)
from viewtally.operators.scaling import join_lookup
from viewtally.schemas import OFFSET_KEY


def find_first_invalid_records(records: DataFrame) -> DataFrame:
    """Return each partition's first invalid offset and the number of records a fail-fast reader would accept.

    Payloads are decoded once. The second pass reads only partition IDs and offsets.
    """
    invalid_stats = (
        filter_rejected(decode(records))
        .groupBy("partition_id")
        .agg(
            F.count("*").alias("bad_records"),
            F.min("msg_offset").alias("first_bad_offset"),
        )
    )
    return (
        join_lookup(
            records.select(*OFFSET_KEY), invalid_stats, ["partition_id"], "left"
        )
        .groupBy("partition_id")
        .agg(
            F.expr("count(*) AS record_count"),
            F.expr("coalesce(max(bad_records), 0) AS bad_records"),
            F.expr("max(first_bad_offset) AS first_bad_offset"),
            F.expr(
                "count(*) - count_if(msg_offset >= first_bad_offset) AS accepted_records"
            ),
            F.expr("count_if(msg_offset >= first_bad_offset) AS blocked_records"),
        )
    )


def profile_payload_fields(records: DataFrame) -> DataFrame:
    """Count records by arrival day, top-level field name and value type."""
    fields = explode_top_level_fields(
        records.select(utc_day("arrival_time").alias("arrival_day"), "payload")
    )
    field_counts = fields.groupBy("arrival_day", "field_name", "value_kind").agg(
        F.count("*").alias("record_count")
    )
    return field_counts.withColumn(
        "expected", F.col("field_name").isin(*FIELD_TO_COLUMN)
    )


def find_redeliveries(records: DataFrame) -> DataFrame:
    """Return records that duplicate an earlier payload, with the first delivery's position and the time since it.

    Payloads are compared by their SHA-256 digest, so the text itself is never shuffled.
    """
    deliveries = records.filter("payload IS NOT NULL").selectExpr(
        "unhex(sha2(payload, 256)) AS digest", *ARRIVAL_ORDER
    )
    first_deliveries = (
        deliveries.groupBy("digest")
        .agg(
            F.min(F.struct(*ARRIVAL_ORDER)).alias("first"), F.count("*").alias("copies")
        )
        .filter("copies > 1")
        .selectExpr(
            "digest", *(f"first.{column} AS first_{column}" for column in ARRIVAL_ORDER)
        )
    )
    return (
        join_lookup(deliveries, first_deliveries, ["digest"])
        .filter("partition_id != first_partition_id OR msg_offset != first_msg_offset")
        .selectExpr(
            *OFFSET_KEY,
            "first_partition_id",
            "first_msg_offset",
            "unix_millis(arrival_time) - unix_millis(first_arrival_time) AS gap_ms",
        )
    )


def _positions(commits: DataFrame) -> DataFrame:
    """Return the highest committed offset per consumer group, partition and commit time."""
    return commits.groupBy("group_name", "partition_id", "commit_time").agg(
        F.max("next_offset").alias("next_offset")
    )


def compute_consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Compute each consumer group's lag behind the partition's end offset at every commit.

    This is an as-of join: commits and arrivals share one timeline per partition, scanned in one-minute blocks.
    Arrival order is irrelevant in a second without a commit, so that second is reduced to one row before the shuffle.
    """
    arrivals = records.select(
        *OFFSET_KEY,
        "arrival_time",
        period_start("arrival_time", SECOND_MS).alias("second"),
    )
    commit_seconds = commits.select(
        "partition_id", period_start("commit_time", SECOND_MS).alias("second")
    ).distinct()
    last_offsets = (
        join_lookup(
            arrivals,
            commit_seconds.withColumn("has_commit", F.lit(True)),
            commit_seconds.columns,
            "left",
        )
        .groupBy(
            "partition_id", F.expr("if(has_commit, arrival_time, second) AS moment")
        )
        .agg(F.max("msg_offset").alias("last_offset"))
    )
    committed_offsets = _positions(commits).withColumnRenamed("commit_time", "moment")
    timeline = last_offsets.unionByName(committed_offsets, allowMissingColumns=True)
    timeline = timeline.withColumn(BLOCK_COLUMN, slot("unix_millis(moment)", MINUTE_MS))
    # Arrivals have a null group_name, so they sort before commits with the same timestamp.
    running_offsets = with_running_aggregates(
        timeline,
        ["moment", "group_name"],
        {"seen": ("max", "last_offset")},
        by=["partition_id"],
    )
    return running_offsets.filter("group_name IS NOT NULL").selectExpr(
        "group_name",
        "partition_id",
        "moment AS commit_time",
        "next_offset",
        "seen + 1 AS end_offset",
        "greatest(seen + 1 - next_offset, 0) AS offset_lag",
    )


def find_offset_rewinds(commits: DataFrame) -> DataFrame:
    """Return commits that rewound a consumer group, causing it to reprocess the offsets in between."""
    return (
        with_previous_row(_positions(commits))
        .filter(
            "previous.group_name = group_name AND previous.partition_id = partition_id"
        )
        .filter("next_offset < previous.next_offset")
        .selectExpr(
            "group_name",
            "partition_id",
            "commit_time",
            "previous.next_offset AS from_offset",
            "next_offset AS to_offset",
            "from_offset - to_offset AS repeated_offsets",
        )
    )


def get_committed_offsets(commits: DataFrame, group: str) -> dict[int, int]:
    """Return the next offset to read per partition from the group's latest commit, even if that was a rewind."""
    group_commits = commits.filter(F.col("group_name") == group)
    return dict(
        group_commits.groupBy("partition_id")
        .agg(F.expr("max(struct(commit_time, next_offset)).next_offset"))
        .collect()
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return each range of missing offsets in a partition, with the arrival time of the next record."""
    return (
        with_previous_row(records.select(*OFFSET_KEY, "arrival_time"))
        .filter(
            "previous.partition_id = partition_id AND previous.msg_offset < try_subtract(msg_offset, 1)"
        )
        .selectExpr(
            "partition_id",
            "previous.msg_offset + 1 AS first_missing",
            "msg_offset - 1 AS last_missing",
            "msg_offset - 1 - previous.msg_offset AS missing_count",
            "arrival_time AS resumed_at",
        )
    )
