"""Reports on traffic by postcode and time."""

from pyspark.sql import DataFrame, SparkSession

from viewtally.operators import dashboards, profiles
from viewtally.plans import sql_parts as sql
from viewtally.sources.datasets import load


def count_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up minute counts to hourly, daily and all-time totals, per postcode and overall."""
    return dashboards.rollup(load(spark, data_dir, "postcode_view_count"))


COUNT_ROLLUP_SQL = f"""
SELECT grain, period_start, postcode, sum(view_count)::BIGINT AS view_count, count(*) AS window_count
FROM (SELECT *, unnest(['hour', 'day', 'all']) AS grain,
             unnest([date_trunc('hour', window_start), window_start::DATE::TIMESTAMP, NULL]) AS period_start
      FROM {sql.COUNTS})
GROUP BY grain, period_start, ROLLUP (postcode)
"""


def top_postcodes_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five postcodes by view count for each hour."""
    return dashboards.get_top_postcodes(load(spark, data_dir, "postcode_view_count"))


TOP_POSTCODES_PER_HOUR_SQL = f"""
SELECT hour_start,
       (row_number() OVER (PARTITION BY hour_start ORDER BY view_count DESC, postcode))::INTEGER AS hour_rank,
       postcode, view_count, view_count / nullif(sum(view_count) OVER (PARTITION BY hour_start), 0) AS hour_share
FROM (SELECT date_trunc('hour', window_start) AS hour_start, postcode, sum(view_count)::BIGINT AS view_count
      FROM {sql.COUNTS} GROUP BY ALL)
QUALIFY hour_rank <= 5
"""


def filled_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the sparse count table to zero-filled hourly series with a running total per day, for charting."""
    return dashboards.fill_missing_hours(load(spark, data_dir, "postcode_view_count"))


FILLED_HOURLY_SERIES_SQL = f"""
WITH hours AS (
    SELECT postcode, date_trunc('hour', window_start) AS hour_start, sum(view_count) AS views
    FROM {sql.COUNTS} GROUP BY ALL),
grid AS (
    SELECT postcode, midnight + to_hours(unnest(range(24))) AS hour_start
    FROM (SELECT DISTINCT postcode, hour_start::DATE::TIMESTAMP AS midnight FROM hours))
SELECT postcode, hour_start, coalesce(views, 0)::BIGINT AS view_count,
       (sum(view_count) OVER (PARTITION BY postcode, hour_start::DATE ORDER BY hour_start))::BIGINT AS day_to_date
FROM grid LEFT JOIN hours USING (postcode, hour_start)
"""


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes in which a postcode has at least 5 views and over twice its peak of the previous 60 minutes."""
    return dashboards.detect_spikes(load(spark, data_dir, "postcode_view_count"))


TRAFFIC_SPIKES_SQL = f"""
SELECT own.postcode, own.window_start, own.view_count, coalesce(max(earlier.view_count), 0) AS previous_peak
FROM {sql.COUNTS} AS own LEFT JOIN {sql.COUNTS} AS earlier
  ON earlier.postcode = own.postcode AND earlier.window_start < own.window_start
 AND earlier.window_start >= own.window_start - INTERVAL 60 MINUTE
WHERE own.view_count >= 5 GROUP BY ALL HAVING own.view_count > 2 * previous_peak
"""


def daily_postcode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise total views, peak minute and day-over-day change per postcode and day."""
    return dashboards.build_daily_summary(load(spark, data_dir, "postcode_view_count"))


DAILY_POSTCODE_SUMMARY_SQL = f"""
WITH days AS (
    SELECT postcode, window_start::DATE AS event_day, sum(c.view_count)::BIGINT AS view_count,
           count(*) AS active_minutes, max(c.view_count) AS peak_count,
           first(window_start ORDER BY c.view_count DESC, window_start) AS peak_window
    FROM {sql.COUNTS} AS c GROUP BY ALL)
SELECT today.*, coalesce(yesterday.view_count, 0) AS previous_day_count,
       (today.view_count - previous_day_count) / nullif(previous_day_count, 0) AS change_ratio
FROM days AS today LEFT JOIN days AS yesterday
  ON yesterday.postcode = today.postcode AND yesterday.event_day = today.event_day - 1
"""


def postcode_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postcodes whose counts are split across spellings and map each variant to the most frequent one."""
    return profiles.find_spelling_variants(load(spark, data_dir, "page_view"))


POSTCODE_SPELLING_VARIANTS_SQL = """
SELECT *, first(postcode) OVER (PARTITION BY plain_form ORDER BY view_count DESC, postcode) AS usual_spelling
FROM (SELECT postcode,
             translate(postcode, 'abcdefghijklmnopqrstuvwxyz ' || chr(9) || chr(160), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
                 AS plain_form,
             count(*) AS view_count
      FROM page_view GROUP BY ALL)
WHERE plain_form <> '' QUALIFY count(*) OVER (PARTITION BY plain_form) > 1
"""


def postcode_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile data skew by postcode, the partitioning key for the count aggregation."""
    return profiles.profile_skew(load(spark, data_dir, "page_view"))


POSTCODE_SKEW_PROFILE_SQL = f"""
SELECT postcode, views AS view_count, row_number() OVER ranked AS load_rank, views / sum(views) OVER () AS view_share,
       sum(views) OVER ranked / sum(views) OVER () AS running_share, peak_minute_views
FROM (SELECT postcode, sum(view_count)::BIGINT AS views, max(view_count) AS peak_minute_views
      FROM {sql.minute_counts("page_view")} GROUP BY ALL)
WINDOW ranked AS (ORDER BY views DESC, postcode)
"""
