"""Machine learning queries on the traffic. Supervised models are evaluated on a held-out day.

The predictions have no SQL equivalent, so the SQL constants define the expected rows and their ground truth values.
"""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.times import at
from viewtally.models.delay import DelayModel, label_delays
from viewtally.models.forecast import forecast_day
from viewtally.models.nowcast import nowcast_day
from viewtally.models.rhythms import cluster_hourly_profiles
from viewtally.models.robots import count_views_excluding_robots, score_users
from viewtally.plans import sql_parts as sql
from viewtally.schemas import OFFSET_KEY
from viewtally.sources.datasets import load

FORECAST_DAY = date(2024, 12, 29)
NOWCAST_DAY = date(2024, 12, 31)
CLASSIFY_FROM = datetime(2025, 1, 2, tzinfo=UTC)


def hourly_view_forecast(
    spark: SparkSession, data_dir: str, day: date = FORECAST_DAY
) -> DataFrame:
    """Forecast hourly views per postcode for ``day`` from earlier counts, and return them with the actuals."""
    return forecast_day(load(spark, data_dir, "postcode_view_count"), day)


ACTUAL_HOURLY_VIEWS_SQL = f"""
SELECT known.postcode, hour_start, coalesce(sum(view_count), 0)::BIGINT AS actual_views
FROM (SELECT postcode, TIMESTAMP '{FORECAST_DAY}' + to_hours(unnest(range(24))) AS hour_start
      FROM (SELECT DISTINCT postcode FROM {sql.COUNTS} WHERE window_start < '{FORECAST_DAY}')) AS known
LEFT JOIN {sql.COUNTS} AS c ON c.postcode = known.postcode AND date_trunc('hour', window_start) = hour_start
GROUP BY ALL
"""


def final_count_nowcast(
    spark: SparkSession, data_dir: str, day: date = NOWCAST_DAY
) -> DataFrame:
    """Estimate each hour's final count as of the end of the hour, based on late arrivals on earlier days."""
    return nowcast_day(load(spark, data_dir, "view_feed"), day)


EARLY_AND_FINAL_VIEWS_SQL = f"""
SELECT postcode, hour_start, count(*) FILTER (arrival_time < hour_start + INTERVAL 3620 SECOND) AS early_views,
       count(*) AS final_views
FROM (SELECT *, date_trunc('hour', try(epoch_ms(event_ms))) AS hour_start FROM {sql.USABLE_FEED})
WHERE hour_start::DATE = '{NOWCAST_DAY}' GROUP BY ALL HAVING early_views > 0
"""


def delayed_view_classifier(
    spark: SparkSession, data_dir: str, start: datetime = CLASSIFY_FROM
) -> DataFrame:
    """Train on views that arrived before ``start`` and predict the delay probability of the remaining views."""
    labeled_df = label_delays(load(spark, data_dir, "view_feed"))
    model = DelayModel.fit(labeled_df.filter(F.col("arrival_time") < at(start)))
    scored_df = model.predict(labeled_df.filter(F.col("arrival_time") >= at(start)))
    return scored_df.select(*OFFSET_KEY, "delayed", "delay_probability")


ACTUAL_DELAYS_SQL = f"""
SELECT partition_id, msg_offset, {sql.DELAYED} AS delayed
FROM {sql.USABLE_FEED} WHERE arrival_time >= '{CLASSIFY_FROM}'
"""


def delay_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the delay odds ratio for each host and postcode to identify sources of late data."""
    return DelayModel.fit(label_delays(load(spark, data_dir, "view_feed"))).sources()


def postcode_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster postcodes into four groups by hourly traffic profile, such as morning, office, evening or night."""
    return cluster_hourly_profiles(load(spark, data_dir, "page_view"))


def robot_traffic_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's view rate and active hours, and flag likely bots."""
    return score_users(load(spark, data_dir, "page_view"))


def robot_free_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per postcode and minute excluding bot traffic, and report the number of excluded views."""
    views_df = load(spark, data_dir, "page_view")
    return count_views_excluding_robots(views_df, score_users(views_df))
