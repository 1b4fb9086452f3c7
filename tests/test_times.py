"""Tests for UTC date and time functions, run with a non-UTC session time zone."""

from datetime import date

from tests.compare import get_query_plan, collect_sorted_rows
from tests.made_up import ms_to_datetime
from viewtally.functions.times import (
    DAY_MS,
    MIN_TIMESTAMP_MS,
    MAX_TIMESTAMP_MS,
    MAX_FILTER_RANGES,
    MINUTE_MS,
    day_pruning_filter,
    period_pruning_filter_ms,
    period_start,
    utc_day,
)
from viewtally.sources.datasets import load


def test_period_start_and_utc_day_round_down_before_and_after_epoch(frame):
    timestamps_df = frame(
        [(ms_to_datetime(ms),) for ms in (-1, 0, MINUTE_MS - 1)], "moment timestamp"
    )
    assert collect_sorted_rows(
        timestamps_df.select(period_start("moment", MINUTE_MS), utc_day("moment"))
    ) == [
        (ms_to_datetime(-MINUTE_MS), date(1969, 12, 31)),
        (ms_to_datetime(0), date(1970, 1, 1)),
        (ms_to_datetime(0), date(1970, 1, 1)),
    ]


def test_day_pruning_filter_includes_day_boundaries(frame):
    included_ms = [
        MIN_TIMESTAMP_MS,
        -DAY_MS,
        0,
        DAY_MS - 1,
        2 * DAY_MS,
        MAX_TIMESTAMP_MS,
    ]
    excluded_ms = [-DAY_MS - 1, DAY_MS, 2 * DAY_MS - 1, 3 * DAY_MS]
    timestamps_df = frame(
        [(ms_to_datetime(ms),) for ms in included_ms + excluded_ms], "moment timestamp"
    )
    days = [date(1970, 1, 3), date.max, date(1970, 1, 1), date(1969, 12, 31), date.min]
    assert collect_sorted_rows(
        timestamps_df.filter(day_pruning_filter("moment", days))
    ) == [(ms_to_datetime(ms),) for ms in included_ms]
    assert timestamps_df.filter(day_pruning_filter("moment", [])).isEmpty()


def test_day_pruning_filter_is_pushed_down(spark, odd_dir):
    days = [date(2024, 12, 20), date(2024, 12, 24)]
    views_df = load(spark, odd_dir, "page_view").filter(
        day_pruning_filter("event_time", days)
    )
    assert "Or(And(GreaterThanOrEqual(event_time," in get_query_plan(views_df)


def test_period_pruning_filter_covers_sparse_periods_within_range_limit(spark):
    squares = [number**2 for number in range(300)]
    predicate = period_pruning_filter_ms("id", squares, 1)
    assert str(predicate).count(" OR ") == MAX_FILTER_RANGES - 1
    assert (
        set(squares)
        < {
            number
            for (number,) in collect_sorted_rows(spark.range(90_000).filter(predicate))
        }
        < set(range(89_402))
    )
