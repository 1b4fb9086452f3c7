"""Estimate an hour's final view count as soon as the hour ends."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.functions.times import DAY_MS, HOUR_MS, epoch_ms, floor_to_multiple
from viewtally.operators.event_time import DEFAULT_POLICY, is_usable
from viewtally.operators.scaling import materialise


def nowcast_day(
    feed: DataFrame,
    day: date,
    grace_ms: int = DEFAULT_POLICY.out_of_order_ms,
    prior_views: float = 30,
) -> DataFrame:
    """Return the predicted and actual final counts for each postcode and hour of ``day`` with early views.

    Early views arrive before the end of the hour plus ``grace_ms``. Late views are predicted by a linear
    regression on early views, fitted on the hours before ``day`` and scaled by a per-postcode correction
    factor. The factor is smoothed towards 1 with ``prior_views`` pseudo-observations.
    """
    views = feed.filter(is_usable()).filter(f"event_ms < {epoch_ms(day) + DAY_MS}")
    hourly_counts = materialise(
        views.withColumn("hour_ms", floor_to_multiple("event_ms", HOUR_MS))
        .groupBy("postcode", "hour_ms")
        .agg(
            F.expr(
                f"count_if(unix_millis(arrival_time) < hour_ms + {HOUR_MS + grace_ms}) AS early_views"
            ),
            F.count("*").alias("final_views"),
        )
        .filter("early_views > 0")
    )
    history = hourly_counts.filter(f"hour_ms < {epoch_ms(day)}").selectExpr(
        "*", "final_views - early_views AS late_views"
    )
    regression = history.selectExpr(
        "regr_slope(late_views, early_views)", "avg(early_views)", "avg(late_views)"
    ).first()
    slope, mean_early, mean_late = (value or 0.0 for value in regression)
    expected_late = F.greatest(
        (F.col("early_views") - mean_early) * slope + mean_late, F.lit(0.0)
    )
    factor = (F.sum("late_views") + prior_views) / (F.sum(expected_late) + prior_views)
    correction_factors = history.groupBy("postcode").agg(factor.alias("factor"))
    return (
        hourly_counts.filter(f"hour_ms >= {epoch_ms(day)}")
        .join(correction_factors, "postcode", "left")
        .select(
            "postcode",
            F.timestamp_millis("hour_ms").alias("hour_start"),
            "early_views",
            "final_views",
            (
                F.col("early_views") + expected_late * F.coalesce("factor", F.lit(1.0))
            ).alias("predicted_views"),
        )
    )
