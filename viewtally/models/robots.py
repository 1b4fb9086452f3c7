"""Bot detection: flag users who browse much faster than humans and are active for far more hours per day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.functions.times import DAY_MS, HOUR_MS, period_start
from viewtally.operators.counts import select_window_keys
from viewtally.operators.journeys import SESSION_GAP_MS
from viewtally.operators.ordered import with_previous_row
from viewtally.operators.scaling import join_lookup, materialise
from viewtally.schemas import COUNT_KEY

# Features are log-scaled and signed so that larger values are more robot-like.
_FEATURE_EXPRESSIONS = {
    "pace": "-ln(typical_gap_seconds)",
    "presence": "ln(active_hours / active_days)",
}
_IQR_PER_STDDEV = 1.349
_MIN_DEVIATION = 0.1


def compute_user_features(views: DataFrame) -> DataFrame:
    """Count each user's distinct view times, active hours and days, and compute the geometric mean in-session gap."""
    lagged_views = with_previous_row(views.select("user_id", "event_time")).selectExpr(
        "user_id",
        "event_time",
        "if(previous.user_id = user_id, previous.event_time, NULL) AS earlier",
    )

    def count_active_periods(period_ms: int):
        return F.count_if(
            ~period_start("event_time", period_ms).eqNullSafe(
                period_start("earlier", period_ms)
            )
        )

    gap = "(unix_micros(event_time) - unix_micros(earlier))"
    return lagged_views.groupBy("user_id").agg(
        F.count("*").alias("view_count"),
        count_active_periods(HOUR_MS).alias("active_hours"),
        count_active_periods(DAY_MS).alias("active_days"),
        F.expr(
            f"exp(avg(ln({gap} / 1e6)) FILTER (WHERE {gap} <= {SESSION_GAP_MS * 1000})) AS typical_gap_seconds"
        ),
    )


def score_users(
    views: DataFrame, min_views: int = 20, threshold: float = 3
) -> DataFrame:
    """Return each user's features with a ``robot_score`` and an ``is_robot`` flag.

    The baseline is unsupervised, estimated from the quartiles of users with at least ``min_views`` views;
    these are robust as long as robots are a minority of users. The score is the *minimum* of the robust
    z-scores for view rate and active hours per day, so neither fast browsing nor heavy usage alone flags a
    user. Users with fewer views have insufficient data and score 0.
    """
    user_features = materialise(compute_user_features(views))
    is_eligible = f"view_count >= {min_views} AND typical_gap_seconds IS NOT NULL"
    features = [F.expr(expr) for expr in _FEATURE_EXPRESSIONS.values()]
    quartiles = user_features.filter(is_eligible).select(
        *(F.percentile_approx(expr, [0.25, 0.5, 0.75]) for expr in features)
    )
    z_scores = []
    for expr, feature_quartiles in zip(features, quartiles.first(), strict=True):
        q1, median, q3 = feature_quartiles or (0, 0, 0)
        robust_stddev = max((q3 - q1) / _IQR_PER_STDDEV, _MIN_DEVIATION)
        z_scores.append((expr - median) / robust_stddev)
    score = F.greatest(F.when(F.expr(is_eligible), F.least(*z_scores)), F.lit(0.0))
    return user_features.withColumn("robot_score", score).withColumn(
        "is_robot", F.col("robot_score") >= threshold
    )


def count_views_excluding_robots(views: DataFrame, scores: DataFrame) -> DataFrame:
    """Count human views and excluded robot views per postcode and minute."""
    counts = (
        select_window_keys(views, "user_id")
        .groupBy(*COUNT_KEY, "user_id")
        .agg(F.count("*").alias("views"))
    )
    return (
        join_lookup(
            counts,
            scores.filter("is_robot").select("user_id", "is_robot"),
            ["user_id"],
            "left",
        )
        .groupBy(*COUNT_KEY)
        .agg(
            F.expr("sum(if(is_robot, 0, views)) AS view_count"),
            F.expr("sum(if(is_robot, views, 0)) AS robot_views"),
        )
    )
