"""Reports on users, pages and navigation paths."""

from pyspark.sql import DataFrame, SparkSession

from viewtally.jobs.archive import store_user_sketches
from viewtally.operators import audience, catchments, journeys, page_rank
from viewtally.plans import sql_parts as sql
from viewtally.plans.workspace import Workspace
from viewtally.sources.datasets import load


def top_pages_per_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most viewed pages for each postcode."""
    return audience.get_top_pages(load(spark, data_dir, "page_view"))


TOP_PAGES_PER_POSTCODE_SQL = f"""
SELECT postcode, (row_number() OVER (PARTITION BY postcode ORDER BY view_count DESC, page))::INTEGER AS page_position,
       page, view_count, user_count
FROM (SELECT postcode, {sql.PAGE} AS page, count(*) AS view_count, count(DISTINCT user_id) AS user_count
      FROM page_view GROUP BY ALL)
QUALIFY page_position <= 3
"""


def daily_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct, new and returning users per postcode and day."""
    return audience.count_daily_users(load(spark, data_dir, "page_view"))


DAILY_AUDIENCE_SQL = f"""
WITH views AS (SELECT *, event_time::DATE AS event_day FROM {sql.VIEWS}),
users AS (SELECT user_id, list(DISTINCT event_day) AS seen_on FROM views GROUP BY ALL)
SELECT event_day, postcode, count(*) AS view_count, count(DISTINCT user_id) AS user_count,
       count(DISTINCT user_id) FILTER (event_day = list_min(seen_on)) AS new_users,
       count(DISTINCT user_id) FILTER (list_contains(seen_on, event_day - 1)) AS back_from_yesterday
FROM views JOIN users USING (user_id) GROUP BY ALL
"""


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N retention for each cohort of users first seen on the same day."""
    return audience.compute_cohort_retention(load(spark, data_dir, "page_view"))


USER_RETENTION_COHORTS_SQL = f"""
WITH users AS (
    SELECT user_id, min(event_time)::DATE AS first_day, count(*) OVER (PARTITION BY first_day) AS cohort_size
    FROM {sql.VIEWS} GROUP BY user_id)
SELECT first_day, (event_time::DATE - first_day)::INTEGER AS days_later, count(DISTINCT user_id) AS user_count,
       count(DISTINCT user_id) / max(cohort_size) AS cohort_share
FROM {sql.VIEWS} JOIN users USING (user_id) GROUP BY ALL
"""


def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct users, per postcode and overall, using bounded-memory sketches."""
    return audience.estimate_daily_users(
        audience.build_user_sketches(load(spark, data_dir, "page_view"))
    )


def rolling_week_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling seven-day users per postcode from stored daily sketches, without rescanning the archive."""
    workspace = Workspace(spark)
    store_user_sketches(workspace, load(spark, data_dir, "page_view"))
    return audience.estimate_rolling_users(workspace["daily_user_sketch"].read())


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page-to-page transition counts and probabilities from views in event-time order."""
    return journeys.compute_transition_probabilities(load(spark, data_dir, "page_view"))


PAGE_TRANSITIONS_SQL = f"""
WITH steps AS (
    SELECT lag(page) OVER path AS from_page, page AS to_page
    FROM (SELECT DISTINCT user_id, event_time, {sql.PAGE} AS page FROM {sql.VIEWS})
    WINDOW path AS (PARTITION BY user_id ORDER BY event_time, page)
    QUALIFY event_time <= lag(event_time) OVER path + INTERVAL 30 MINUTE)
SELECT from_page, to_page, count(*) AS move_count, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS move_share
FROM steps GROUP BY from_page, to_page
"""


def page_entries_and_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that start and end on each page, to identify landing and exit pages."""
    return journeys.count_entries_and_exits(load(spark, data_dir, "page_view"))


PAGE_ENTRIES_AND_EXITS_SQL = f"""
WITH steps AS (
    SELECT page, (event_time - lag(event_time) OVER path <= INTERVAL 30 MINUTE) IS NOT TRUE AS is_entry,
           (lead(event_time) OVER path - event_time <= INTERVAL 30 MINUTE) IS NOT TRUE AS is_exit
    FROM (SELECT DISTINCT user_id, event_time, {sql.PAGE} AS page FROM {sql.VIEWS})
    WINDOW path AS (PARTITION BY user_id ORDER BY event_time, page))
SELECT page, count(*) AS view_count, count(*) FILTER (is_entry) AS entries, count(*) FILTER (is_exit) AS exits,
       exits / view_count AS exit_share
FROM steps GROUP BY page
"""


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pages with PageRank over the observed page transitions."""
    return page_rank.rank_pages(load(spark, data_dir, "page_view"))


def postcode_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group postcodes into connected components by shared users, so user counts are additive across areas."""
    return catchments.assign_catchment_areas(load(spark, data_dir, "page_view"))


POSTCODE_CATCHMENTS_SQL = """
WITH RECURSIVE visits AS (SELECT DISTINCT user_id, postcode FROM page_view WHERE postcode <> ''),
homes AS (SELECT postcode, min(postcode) OVER (PARTITION BY user_id) AS home FROM visits),
links AS (SELECT postcode, home AS neighbour FROM homes UNION SELECT home, postcode FROM homes),
reach AS (
    SELECT postcode, postcode AS origin FROM visits
    UNION
    SELECT neighbour, origin FROM reach JOIN links USING (postcode) WHERE origin < neighbour),
members AS (SELECT postcode, min(origin) AS area FROM reach GROUP BY ALL),
sizes AS (
    SELECT area, count(DISTINCT postcode) AS area_postcodes, count(DISTINCT user_id) AS area_users
    FROM visits JOIN members USING (postcode) GROUP BY ALL)
SELECT postcode, area, area_postcodes, area_users FROM members JOIN sizes USING (area)
"""
