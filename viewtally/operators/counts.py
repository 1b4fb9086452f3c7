"""View counts per postcode and window, and their update logs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.functions.times import HOUR_MS, MINUTE_MS, at, period_start
from viewtally.operators.ordered import with_previous_row
from viewtally.schemas import COUNT_COLUMNS, COUNT_KEY


def select_window_keys(
    views: DataFrame, *extra_columns: str, window_length_ms: int = MINUTE_MS
) -> DataFrame:
    """Select the postcode and window start of each view, plus any extra columns."""
    return views.select(
        "postcode",
        period_start("event_time", window_length_ms).alias("window_start"),
        *extra_columns,
    )


def count_views(views: DataFrame, window_length_ms: int = MINUTE_MS) -> DataFrame:
    """Count views per postcode and window, regardless of arrival time."""
    keys = select_window_keys(views, window_length_ms=window_length_ms)
    return keys.groupBy(*COUNT_KEY).agg(F.count("*").alias("view_count"))


def written_by(writer: str, counts: DataFrame) -> DataFrame:
    """Project counts onto the count table schema, which records the job that last wrote each row."""
    return counts.select(*COUNT_COLUMNS, F.lit(writer).alias("written_by"))


def sum_partial_counts(counts: DataFrame) -> DataFrame:
    """Sum partial counts of the same postcode and window."""
    return counts.groupBy(*COUNT_KEY).agg(F.sum("view_count").alias("view_count"))


def hourly_totals(counts: DataFrame) -> DataFrame:
    """Return the total views and number of windows per postcode and hour."""
    return counts.groupBy(
        "postcode", period_start("window_start", HOUR_MS).alias("hour_start")
    ).agg(F.sum("view_count").alias("view_count"), F.count("*").alias("window_count"))


def get_latest_updates(updates: DataFrame, count_versions: bool = False) -> DataFrame:
    """Return the latest update per key by ``update_id``, optionally with the key's number of distinct updates."""
    return updates.groupBy(*COUNT_KEY).agg(
        F.expr("max_by(view_count, update_id) AS view_count"),
        F.expr("max(update_id) AS update_id"),
        F.expr("max_by(commit_time, update_id) AS commit_time"),
        *([F.count_distinct("update_id").alias("versions")] if count_versions else []),
    )


def get_revisions_since(
    counts: DataFrame, updates: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each count's value at ``as_of``, its current value, and the difference."""
    history = updates.withColumn(
        "id_then", F.when(F.col("commit_time") <= at(as_of), F.col("update_id"))
    ).unionByName(
        counts.selectExpr(*COUNT_KEY, "view_count AS starting_count"),
        allowMissingColumns=True,
    )
    comparison = history.groupBy(*COUNT_KEY).agg(
        F.expr(
            "coalesce(max_by(view_count, id_then), max(starting_count)) AS count_then"
        ),
        F.expr(
            "coalesce(max_by(view_count, update_id), max(starting_count)) AS count_now"
        ),
    )
    return comparison.filter("count_then IS NOT NULL").selectExpr(
        "*", "count_now - count_then AS revision"
    )


def increments(counts: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the view count delta per key and commit, using ``counts`` as the baseline."""
    lagged_updates = with_previous_row(
        updates.select(*COUNT_KEY, "update_id", "commit_time", "view_count")
    )
    same_key = "previous.postcode = postcode AND previous.window_start = window_start"
    commits = (
        lagged_updates.withColumn(
            "replaced", F.expr(f"if({same_key}, previous.view_count, NULL)")
        )
        .groupBy(*COUNT_KEY, "commit_time")
        .agg(
            F.expr("sum(view_count - coalesce(replaced, 0)) AS added"),
            F.expr("any(replaced IS NULL) AS is_first"),
        )
    )
    return commits.join(counts.select(*COUNT_COLUMNS), COUNT_KEY, "left").selectExpr(
        *COUNT_KEY,
        "commit_time",
        "added - if(is_first, coalesce(view_count, 0), 0) AS delta",
    )
