"""Audience metrics: top pages, active users and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtally.functions.text import strip_query_and_fragment
from viewtally.functions.times import DAY_MS, period_start, utc_day

# 2**14 one-byte registers: at most 16 kB per sketch, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def get_top_pages(views: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` most viewed pages per postcode, with view and distinct user counts."""
    page_counts = views.groupBy(
        "postcode", strip_query_and_fragment("webpage").alias("page")
    ).agg(
        F.count("*").alias("view_count"),
        F.count_distinct("user_id").alias("user_count"),
    )
    # Spark applies the rank limit in each task before the shuffle, so no task receives all of a postcode's rows.
    return page_counts.selectExpr(
        "postcode",
        "row_number() OVER (PARTITION BY postcode ORDER BY view_count DESC, page) AS page_position",
        "page",
        "view_count",
        "user_count",
    ).filter(f"page_position <= {top_n}")


def _get_user_active_days(views: DataFrame) -> DataFrame:
    """Return distinct (user, day) pairs. This keeps per-user window partitions small, even for robots."""
    return views.select("user_id", utc_day("event_time").alias("event_day")).distinct()


def count_daily_users(views: DataFrame) -> DataFrame:
    """Count views, users, new users and users returning from the previous day, per day and postcode."""
    dated_views = views.select(
        "user_id", utc_day("event_time").alias("event_day"), "postcode"
    )
    visits = dated_views.groupBy("user_id", "event_day", "postcode").agg(
        F.count("*").alias("views")
    )
    previous_active_day = F.lag("event_day").over(
        Window.partitionBy("user_id").orderBy("event_day")
    )
    activity_gaps = _get_user_active_days(views).withColumn(
        "days_away", F.datediff("event_day", previous_active_day)
    )
    return (
        visits.join(activity_gaps, ["user_id", "event_day"])
        .groupBy("event_day", "postcode")
        .agg(
            F.expr("sum(views) AS view_count"),
            F.expr("count(*) AS user_count"),
            F.expr("count_if(days_away IS NULL) AS new_users"),
            F.expr("count_if(days_away = 1) AS back_from_yesterday"),
        )
    )


def compute_cohort_retention(views: DataFrame) -> DataFrame:
    """Compute day-N retention counts and rates, with cohorts defined by each user's first active day."""
    cohorts = _get_user_active_days(views).withColumn(
        "first_day", F.min("event_day").over(Window.partitionBy("user_id"))
    )
    retention = cohorts.groupBy(
        "first_day", F.datediff("event_day", "first_day").alias("days_later")
    ).agg(F.count("*").alias("user_count"))
    cohort_size = F.max("user_count").over(Window.partitionBy("first_day"))
    return retention.withColumn("cohort_share", F.col("user_count") / cohort_size)


def build_user_sketches(views: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of ``users`` per postcode and day. Sketches can be merged without double counting."""
    return views.groupBy(
        "postcode", period_start("event_time", DAY_MS).alias("day_start")
    ).agg(F.hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("users"))


def estimate_daily_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per day and postcode. Rows with a null postcode hold the overall daily estimate."""
    overall = sketches.groupBy("day_start").agg(F.hll_union_agg("users").alias("users"))
    return sketches.unionByName(overall, allowMissingColumns=True).select(
        utc_day("day_start").alias("event_day"),
        "postcode",
        F.hll_sketch_estimate("users").alias("approx_users"),
    )


def estimate_rolling_users(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct users over a trailing window of ``days`` calendar days, per postcode and day with views."""
    window_spec = f"PARTITION BY postcode ORDER BY unix_millis(day_start) RANGE {(days - 1) * DAY_MS} PRECEDING"
    return sketches.select(
        "postcode",
        utc_day("day_start").alias("event_day"),
        F.expr(
            f"hll_sketch_estimate(hll_union_agg(users) OVER ({window_spec})) AS approx_users"
        ),
    )
