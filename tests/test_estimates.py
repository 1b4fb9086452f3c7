"""Tests that compare sketch-based estimates with exact results."""

from collections import defaultdict

from tests.compare import connect, collect_sorted_rows
from viewtally.operators.audience import (
    HLL_LG_CONFIG_K,
    estimate_daily_users,
    estimate_rolling_users,
    build_user_sketches,
)
from viewtally.plans import sql_parts
from viewtally.plans.audience import approx_daily_users, rolling_week_users
from viewtally.plans.topic_health import approx_delay_quantiles


def users_by_day_and_postcode(data_dir: str) -> dict[tuple, set]:
    users = defaultdict(set)
    views = connect(data_dir).sql(
        "SELECT event_time::DATE, postcode, user_id FROM page_view"
    )
    for day, postcode, user in views.fetchall():
        users[day, postcode].add(user)
        users[day, None].add(user)
    return dict(users)


def assert_close(estimates: list[tuple], exact: dict[tuple, int]) -> None:
    assert len(estimates) == len(exact)
    for *key, estimate in estimates:
        assert estimate >= 1 and abs(estimate - exact[*key]) <= max(
            0.05 * exact[*key], 2
        )


def test_daily_user_estimates_are_within_tolerance(spark, data_dir):
    exact = {
        key: len(users) for key, users in users_by_day_and_postcode(data_dir).items()
    }
    assert_close(collect_sorted_rows(approx_daily_users(spark, data_dir)), exact)


def test_weekly_user_estimates_are_within_tolerance(spark, data_dir):
    by_postcode = defaultdict(dict)
    for (day, postcode), users in users_by_day_and_postcode(data_dir).items():
        by_postcode[postcode][day] = users
    exact = {
        (postcode, day): len(
            set().union(
                *(
                    users
                    for view_day, users in users_by_day.items()
                    if 0 <= (day - view_day).days < 7
                )
            )
        )
        for postcode, users_by_day in by_postcode.items()
        for day in users_by_day
        if postcode is not None
    }
    assert_close(collect_sorted_rows(rolling_week_users(spark, data_dir)), exact)


def test_sketch_size_and_error_are_bounded_at_high_cardinality(spark):
    views_df = spark.range(400_000).selectExpr(
        "id % 300000 AS user_id",
        "'A' AS postcode",
        "timestamp_seconds(id div 200000 * 86400) AS event_time",
    )
    sketches_df = build_user_sketches(views_df)
    assert all(
        len(sketch) < 2**HLL_LG_CONFIG_K + 100
        for (sketch,) in collect_sorted_rows(sketches_df, "users")
    )
    assert all(
        abs(estimate / 200_000 - 1) < 0.03
        for (estimate,) in collect_sorted_rows(
            estimate_daily_users(sketches_df), "approx_users"
        )
    )
    assert (
        abs(
            collect_sorted_rows(estimate_rolling_users(sketches_df))[-1][-1] / 300_000
            - 1
        )
        < 0.03
    )


def test_delay_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    groups = connect(data_dir).sql(
        f"""
        SELECT partition_id, arrival_time::DATE, list_sort(list(epoch_us(arrival_time) // 1000 - event_ms))
        FROM view_feed WHERE {sql_parts.IN_TIMESTAMP_RANGE} GROUP BY ALL ORDER BY ALL"""
    )
    for (*key, delays), row in zip(
        groups.fetchall(),
        collect_sorted_rows(approx_delay_quantiles(spark, data_dir)),
        strict=True,
    ):
        assert row[:3] == (*key, len(delays))
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            ranks = [rank for rank, delay in enumerate(delays, 1) if delay == estimate]
            assert any(
                abs(rank - quantile * len(delays)) <= 0.001 * len(delays) + 1
                for rank in ranks
            )
