"""Reports over the count table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtally.functions.times import (
    DAY_MS,
    HOUR_MS,
    period_start,
    slot,
    utc_day,
    utc_hour_of_day,
)
from viewtally.operators.counts import hourly_totals
from viewtally.schemas import COUNT_COLUMNS


def rollup(counts: DataFrame) -> DataFrame:
    """Return hourly, daily and all-time totals, both per postcode and overall (null postcode).

    Minutes are pre-aggregated to hours, so only hourly rows are expanded into the six grouping sets.
    """
    hourly = hourly_totals(counts).withColumn(
        "day_start", period_start("hour_start", DAY_MS)
    )
    grouping_sets = [
        [*period, *location]
        for period in (["hour_start"], ["day_start"], [])
        for location in (["postcode"], [])
    ]
    totals = hourly.groupingSets(
        grouping_sets, "hour_start", "day_start", "postcode"
    ).agg(
        F.sum("view_count").alias("view_count"),
        F.sum("window_count").alias("window_count"),
    )
    return totals.selectExpr(
        "CASE WHEN hour_start IS NOT NULL THEN 'hour' WHEN day_start IS NOT NULL THEN 'day' ELSE 'all' END AS grain",
        "coalesce(hour_start, day_start) AS period_start",
        "postcode",
        "view_count",
        "window_count",
    )


def get_top_postcodes(counts: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each hour's ``top_n`` postcodes by view count, with their share of the hourly total."""
    hourly = hourly_totals(counts).drop("window_count")
    # Spark applies the rank limit in each task before the shuffle, so no task receives a whole hour's rows.
    top_postcodes = hourly.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY hour_start ORDER BY view_count DESC, postcode) AS hour_rank",
    ).filter(f"hour_rank <= {top_n}")
    hour_start = period_start("window_start", HOUR_MS).alias("hour_start")
    totals = counts.groupBy(hour_start).agg(F.sum("view_count").alias("total"))
    return top_postcodes.join(totals, "hour_start").selectExpr(
        "hour_start",
        "hour_rank",
        "postcode",
        "view_count",
        "try_divide(view_count, total) AS hour_share",
    )


def fill_missing_hours(counts: DataFrame) -> DataFrame:
    """Return all 24 hours of each postcode and day in ``counts``, zero-filled and with a daily running total."""
    running_totals_sql = ", ".join(
        f"sum(if(hour <= {hour}, view_count, 0))" for hour in range(24)
    )
    daily = (
        counts.withColumn("hour", utc_hour_of_day("window_start"))
        .groupBy("postcode", period_start("window_start", DAY_MS).alias("day_start"))
        .agg(F.expr(f"array({running_totals_sql}) AS totals"))
    )
    return daily.selectExpr(
        "*", "posexplode(totals) AS (hour, day_to_date)"
    ).selectExpr(
        "postcode",
        f"timestamp_millis(unix_millis(day_start) + hour * {HOUR_MS}) AS hour_start",
        "day_to_date - coalesce(get(totals, hour - 1), 0) AS view_count",
        "day_to_date",
    )


def detect_spikes(
    counts: DataFrame, min_views: int = 5, factor: float = 2, lookback_ms: int = HOUR_MS
) -> DataFrame:
    """Return windows that reach ``min_views`` and exceed ``factor`` times the postcode's peak in the lookback period.

    Each postcode's history is split into time buckets. Rows near the end of a bucket are replicated into the
    next, so each bucket can be evaluated independently.
    """
    lookback_us = lookback_ms * 1000
    bucket_us = 24 * lookback_us
    first_bucket = slot("unix_micros(window_start)", bucket_us)
    last_bucket = slot(f"unix_micros(window_start) + {lookback_us}", bucket_us)
    bucketed = counts.select(
        *COUNT_COLUMNS,
        F.posexplode(F.sequence(first_bucket, last_bucket)).alias("lent", "stretch"),
    )
    window_spec = Window.partitionBy("postcode", "stretch").orderBy(
        F.unix_micros("window_start")
    )
    previous_peak = F.coalesce(
        F.max("view_count").over(window_spec.rangeBetween(-lookback_us, -1)), F.lit(0)
    )
    return (
        bucketed.withColumn("previous_peak", previous_peak)
        .filter(
            f"lent = 0 AND view_count >= {min_views} AND view_count > {factor} * previous_peak"
        )
        .select(*COUNT_COLUMNS, "previous_peak")
    )


def build_daily_summary(counts: DataFrame) -> DataFrame:
    """Return each postcode's daily total, peak window (earliest on ties), and change from the previous calendar day."""
    daily = counts.groupBy("postcode", utc_day("window_start").alias("event_day")).agg(
        F.sum("view_count").alias("view_count"),
        F.count("*").alias("active_minutes"),
        F.expr(
            "max(struct(view_count, -unix_micros(window_start) AS earliness)) AS peak"
        ),
    )
    return daily.selectExpr(
        "postcode",
        "event_day",
        "view_count",
        "active_minutes",
        "peak.view_count AS peak_count",
        "timestamp_micros(-peak.earliness) AS peak_window",
        """coalesce(sum(view_count) OVER (PARTITION BY postcode ORDER BY unix_date(event_day)
                                          RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING), 0) AS previous_day_count""",
    ).selectExpr(
        "*",
        "try_divide(view_count - previous_day_count, previous_day_count) AS change_ratio",
    )
