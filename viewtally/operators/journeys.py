"""Page transitions and session entry and exit pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.functions.text import strip_query_and_fragment
from viewtally.functions.times import MINUTE_MS
from viewtally.operators.ordered import with_previous_row
from viewtally.operators.scaling import join_lookup, materialise

SESSION_GAP_MS = 30 * MINUTE_MS


def _with_previous_page(views: DataFrame, max_gap_ms: int) -> DataFrame:
    """Pair each distinct view's page (``to_page``) with the user's previous one (``from_page``, null at session start)."""
    lagged_views = with_previous_row(
        views.select(
            "user_id", "event_time", strip_query_and_fragment("webpage").alias("page")
        )
    )
    gap_us = F.unix_micros("event_time") - F.unix_micros("previous.event_time")
    same_session = (F.col("previous.user_id") == F.col("user_id")) & (
        gap_us <= max_gap_ms * 1000
    )
    return lagged_views.select(
        F.when(same_session, F.col("previous.page")).alias("from_page"),
        F.col("page").alias("to_page"),
    )


def count_transitions(views: DataFrame, max_gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Count transitions from ``from_page`` to ``to_page``. A null ``from_page`` marks a session start."""
    return (
        _with_previous_page(views, max_gap_ms)
        .groupBy("from_page", "to_page")
        .agg(F.count("*").alias("move_count"))
    )


def summarise_page_traffic(transitions: DataFrame) -> DataFrame:
    """Count each page's views, session entries, outgoing transitions (``leaving``) and distinct next pages."""
    endpoints = transitions.selectExpr(
        "move_count",
        "from_page IS NULL AS is_entry",
        "stack(2, to_page, true, from_page, false) AS (page, arrives)",
    )
    return (
        endpoints.filter("page IS NOT NULL")
        .groupBy("page")
        .agg(
            F.expr("sum(if(arrives, move_count, 0)) AS view_count"),
            F.expr("sum(if(is_entry, move_count, 0)) AS entries"),
            F.expr("sum(if(arrives, 0, move_count)) AS leaving"),
            F.expr("count_if(NOT arrives) AS next_pages"),
        )
    )


def compute_transition_probabilities(
    views: DataFrame, max_gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Return each page transition with its share of all transitions from the same page."""
    transitions = materialise(
        count_transitions(views, max_gap_ms).filter("from_page IS NOT NULL")
    )
    outgoing_totals = transitions.groupBy("from_page").agg(
        F.sum("move_count").alias("leaving")
    )
    return join_lookup(transitions, outgoing_totals, ["from_page"]).selectExpr(
        *transitions.columns, "move_count / leaving AS move_share"
    )


def count_entries_and_exits(
    views: DataFrame, max_gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Return each page's distinct view count, session entries, session exits and exit rate."""
    return summarise_page_traffic(count_transitions(views, max_gap_ms)).selectExpr(
        "page",
        "view_count",
        "entries",
        "view_count - leaving AS exits",
        "exits / view_count AS exit_share",
    )
