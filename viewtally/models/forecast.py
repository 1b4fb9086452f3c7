"""Forecast each postcode's hourly views for one day."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.functions.times import (
    DAY_MS,
    HOUR_MS,
    at,
    epoch_ms,
    slot,
    utc_hour_of_day,
)
from viewtally.operators.counts import hourly_totals
from viewtally.operators.scaling import materialise

_WEIGHT_STEPS = 1_000_000


def forecast_day(
    counts: DataFrame, day: date, half_weight_days: float = 14, prior_views: float = 24
) -> DataFrame:
    """Return forecast and actual views for the 24 hours of ``day``, for every postcode seen before that day.

    The forecast is the site-wide baseline for the hour of day multiplied by the postcode's share of it.
    The baseline is a weighted median over days and the share is a ratio, so both are robust to periods of
    missing or duplicated data. Each postcode's hourly profile is smoothed towards the site-wide profile with
    ``prior_views`` pseudo-observations, which stabilises low-traffic postcodes.

    All earlier days contribute. A day that is ``half_weight_days`` old has half weight, and beyond that the weight
    decays with the square of its age.
    """
    hourly_counts = materialise(
        hourly_totals(
            counts.filter(F.col("window_start") < at(day + timedelta(days=1)))
        ).select(
            "postcode",
            (epoch_ms(day) // DAY_MS - slot("unix_millis(hour_start)", DAY_MS)).alias(
                "days_ago"
            ),
            utc_hour_of_day("hour_start").alias("hour"),
            "view_count",
        )
    )
    is_history = "days_ago > 0 AND view_count > 0"
    weight = f"(1 / (1 + pow(days_ago / {half_weight_days}D, 2)))"
    medians_sql = _hourly_aggregates_sql(
        f"percentile({{}}, 0.5, ceil({_WEIGHT_STEPS} * {weight}))", is_history
    )
    sums_sql = _hourly_aggregates_sql(f"sum({{}} * {weight})", is_history)
    total_sql = f"sum(view_count * {weight}) FILTER (WHERE {is_history})"

    site_counts = (
        hourly_counts.filter(is_history)
        .groupBy("days_ago", "hour")
        .agg(F.sum("view_count").alias("view_count"))
    )
    site_stats = site_counts.selectExpr(
        f"struct({medians_sql} AS usual, {sums_sql} AS seen, {total_sql} AS total)"
    )
    postcode_stats = hourly_counts.groupBy("postcode").agg(
        F.expr(f"{sums_sql} AS seen"),
        F.expr(f"{total_sql} AS total"),
        F.expr(_hourly_aggregates_sql("sum({})", "days_ago = 0")).alias("actual"),
        F.expr("max(days_ago) > 0 AS known"),
    )
    profile_sql = f"(seen[hour] + {prior_views}D * try_divide(site.seen[hour], site.total)) / (total + {prior_views}D)"
    return (
        postcode_stats.filter("known")
        .selectExpr("*", "posexplode(actual) AS (hour, actual_views)")
        .withColumn("site", site_stats.scalar())
        .selectExpr(
            "postcode",
            f"timestamp_millis({epoch_ms(day)}L + hour * {HOUR_MS}) AS hour_start",
            "actual_views",
            f"coalesce(site.usual[hour] * try_divide(total * {profile_sql}, site.seen[hour]), 0D) AS forecast_views",
        )
    )


def _hourly_aggregates_sql(agg_template: str, condition: str) -> str:
    """Build a SQL array with one aggregate per hour of day. ``{}`` in ``agg_template`` stands for ``view_count``."""
    exprs = (
        agg_template.format(f"if(hour = {hour} AND {condition}, view_count, NULL)")
        for hour in range(24)
    )
    return f"array({', '.join(f'coalesce({expr}, 0)' for expr in exprs)})"
