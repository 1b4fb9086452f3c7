"""Arrival delay statistics and event timestamp anomaly detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.functions.times import DAY_MS, SECOND_MS, is_valid_epoch_ms, utc_day
from viewtally.schemas import OFFSET_KEY

# Inclusive upper bound of each delay class, in milliseconds. Longer delays are classified as 'older'.
DELAY_CLASSES = {
    "ahead": -1,
    "prompt": 10 * SECOND_MS,
    "one_day": DAY_MS,
    "two_days": 2 * DAY_MS,
}


def _compute_delays(feed: DataFrame) -> DataFrame:
    return feed.filter(is_valid_epoch_ms("event_ms")).select(
        "partition_id",
        utc_day("arrival_time").alias("arrival_day"),
        F.expr("unix_millis(arrival_time) - event_ms AS delay_ms"),
    )


def profile_delays(feed: DataFrame) -> DataFrame:
    """Return the view count, min and max delay, and share of daily views per arrival day and delay class."""
    when_clauses = " ".join(
        f"WHEN delay_ms <= {upper_ms} THEN '{name}'"
        for name, upper_ms in DELAY_CLASSES.items()
    )
    profile = (
        _compute_delays(feed)
        .groupBy(
            "arrival_day",
            F.expr(f"CASE {when_clauses} ELSE 'older' END").alias("delay_class"),
        )
        .agg(
            F.count("*").alias("view_count"),
            F.min("delay_ms").alias("min_delay_ms"),
            F.max("delay_ms").alias("max_delay_ms"),
        )
    )
    return profile.selectExpr(
        "*", "view_count / sum(view_count) OVER (PARTITION BY arrival_day) AS day_share"
    )


def estimate_delay_quantiles(
    feed: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 10_000
) -> DataFrame:
    """Estimate delay percentiles per partition and arrival day, with a relative rank error of at most 1/``accuracy``."""
    quantiles = F.percentile_approx(
        "delay_ms", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        _compute_delays(feed)
        .groupBy("partition_id", "arrival_day")
        .agg(
            F.count("*").alias("view_count"),
            *(
                quantiles[index].alias(f"p{percentile}_ms")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def find_timestamp_anomalies(
    feed: DataFrame, max_delay_ms: int = 2 * DAY_MS, max_lead_ms: int = 20 * SECOND_MS
) -> DataFrame:
    """Return records whose event time is too far from their arrival time, with a repaired value for unit mismatches."""

    def is_plausible(ms_column: str) -> str:
        return f"{ms_column} BETWEEN arrival_ms - {max_delay_ms} AND arrival_ms + {max_lead_ms}"

    candidates = feed.selectExpr(
        *OFFSET_KEY,
        "event_ms",
        "unix_millis(arrival_time) AS arrival_ms",
        "try_multiply(event_ms, 1000) AS from_seconds",
        "event_ms div 1000 - if(event_ms % 1000 < 0, 1, 0) AS from_microseconds",
    )
    return candidates.filter(f"NOT ({is_plausible('event_ms')})").selectExpr(
        *OFFSET_KEY,
        "event_ms",
        f"""CASE WHEN {is_plausible("from_seconds")} THEN 'seconds'
                 WHEN {is_plausible("from_microseconds")} THEN 'microseconds'
                 WHEN event_ms > arrival_ms THEN 'ahead' ELSE 'stale' END AS anomaly""",
        f"""CASE WHEN {is_plausible("from_seconds")} THEN from_seconds
                 WHEN {is_plausible("from_microseconds")} THEN from_microseconds END AS repaired_ms""",
    )
