"""Model accuracy on held-out days, and checks against data leakage."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, connect, collect_sorted_rows
from tests.made_up import ms_to_datetime
from viewtally.functions.times import DAY_MS, HOUR_MS, at, epoch_ms
from viewtally.models.forecast import forecast_day
from viewtally.models.nowcast import nowcast_day
from viewtally.models.rhythms import cluster_hourly_profiles
from viewtally.models.robots import score_users
from viewtally.plans import predictions, sql_parts
from viewtally.plans.predictions import CLASSIFY_FROM, FORECAST_DAY, NOWCAST_DAY
from viewtally.plans.sql_parts import DELAYED
from viewtally.schemas import COUNT_SCHEMA, VIEW_SCHEMA
from viewtally.sources.datasets import load

SAMPLE_BOT_USER_ID = 7


def mean_squared_error(predicted, actual) -> float:
    return float(
        np.mean((np.asarray(predicted, float) - np.asarray(actual, float)) ** 2)
    )


def test_forecast_covers_every_known_postcode_and_hour(spark, data_dir):
    forecast_df = predictions.hourly_view_forecast(spark, data_dir)
    assert_matches_sql(
        forecast_df.drop("forecast_views"),
        predictions.ACTUAL_HOURLY_VIEWS_SQL,
        data_dir,
    )
    assert all(
        0 <= views < float("inf")
        for (views,) in collect_sorted_rows(forecast_df, "forecast_views")
    )


def test_forecast_beats_previous_day_and_zero_baselines(spark, sample_dir):
    postcodes, hours, actual, forecast = zip(
        *collect_sorted_rows(predictions.hourly_view_forecast(spark, sample_dir))
    )
    previous_day_counts = Counter()
    for postcode, start, count in collect_sorted_rows(
        load(spark, sample_dir, "postcode_view_count")
    ):
        previous_day_counts[
            postcode, start.replace(minute=0) + timedelta(days=1)
        ] += count
    baseline = [previous_day_counts[key] for key in zip(postcodes, hours)]
    assert any(baseline)
    assert mean_squared_error(forecast, actual) < min(
        mean_squared_error(baseline, actual), mean_squared_error(0, actual)
    )


def test_forecast_does_not_use_target_day_data(spark, odd_dir):
    counts_df = load(spark, odd_dir, "postcode_view_count")
    history_df = counts_df.filter(F.col("window_start") < at(FORECAST_DAY))
    with_day, without_day = (
        collect_sorted_rows(forecast_day(df, FORECAST_DAY).drop("actual_views"))
        for df in (counts_df, history_df)
    )
    assert with_day == without_day


def test_forecast_uses_old_history_and_weights_recent_days_higher(frame):
    def make_count_rows(days_ago: range, views: int) -> list[tuple]:
        starts = (
            epoch_ms(FORECAST_DAY) - day * DAY_MS + hour * HOUR_MS
            for day in days_ago
            for hour in range(24)
        )
        return [("A", ms_to_datetime(start), views) for start in starts]

    def run_forecast(rows: list[tuple]) -> list[float]:
        return [
            views
            for (views,) in collect_sorted_rows(
                forecast_day(frame(rows, COUNT_SCHEMA), FORECAST_DAY), "forecast_views"
            )
        ]

    old_rows = make_count_rows(range(29, 60), 100)
    np.testing.assert_allclose(run_forecast(old_rows), [100] * 24)
    np.testing.assert_allclose(
        run_forecast(old_rows + make_count_rows(range(1, 3), 10)), [100] * 24
    )
    np.testing.assert_allclose(
        run_forecast(old_rows + make_count_rows(range(1, 8), 10)), [10] * 24
    )


def test_nowcast_covers_every_hour_with_early_views(spark, data_dir):
    nowcast_df = predictions.final_count_nowcast(spark, data_dir)
    assert_matches_sql(
        nowcast_df.drop("predicted_views"),
        predictions.EARLY_AND_FINAL_VIEWS_SQL,
        data_dir,
    )
    for early, predicted in collect_sorted_rows(
        nowcast_df, "early_views", "predicted_views"
    ):
        assert early <= predicted < float("inf")


def test_nowcast_beats_early_count_baseline(spark, sample_dir):
    *_, early, final, predicted = zip(
        *collect_sorted_rows(predictions.final_count_nowcast(spark, sample_dir))
    )
    assert mean_squared_error(predicted, final) <= 0.8 * mean_squared_error(
        early, final
    )


def test_nowcast_ignores_views_arriving_after_cutoff(spark, sample_dir):
    feed_df = load(spark, sample_dir, "view_feed")
    cutoff_sql = f"event_ms - pmod(event_ms, {HOUR_MS}) + {HOUR_MS + 20_000}"
    arrived_df = feed_df.filter(
        f"event_ms < {epoch_ms(NOWCAST_DAY)} OR unix_millis(arrival_time) < {cutoff_sql}"
    )
    with_late, without_late = (
        [row[-1] for row in collect_sorted_rows(nowcast_day(df, NOWCAST_DAY))]
        for df in (feed_df, arrived_df)
    )
    np.testing.assert_allclose(with_late, without_late, rtol=1e-12)


def test_classifier_scores_every_new_view_from_its_features_only(spark, data_dir):
    scored_df = predictions.delayed_view_classifier(spark, data_dir)
    assert_matches_sql(
        scored_df.drop("delay_probability"), predictions.ACTUAL_DELAYS_SQL, data_dir
    )
    probabilities_by_features = defaultdict(set)
    views_df = scored_df.join(
        load(spark, data_dir, "view_feed"), ["partition_id", "msg_offset"]
    )
    for *features, probability in collect_sorted_rows(
        views_df, "user_id", "postcode", "webpage", "delay_probability"
    ):
        assert 0 <= probability <= 1
        probabilities_by_features[*features].add(probability)
    assert all(
        len(probabilities) == 1 for probabilities in probabilities_by_features.values()
    )


def test_classifier_beats_base_rate(spark, sample_dir):
    *_, delayed, probability = zip(
        *collect_sorted_rows(predictions.delayed_view_classifier(spark, sample_dir))
    )
    base_rate_sql = f"SELECT avg(({DELAYED})::INTEGER) FROM {sql_parts.USABLE_FEED} WHERE arrival_time < '{CLASSIFY_FROM}'"
    (base_rate,) = connect(sample_dir).sql(base_rate_sql).fetchall()
    assert mean_squared_error(probability, delayed) <= 0.9 * mean_squared_error(
        base_rate, delayed
    )


def test_app_host_is_identified_as_main_delay_source(spark, sample_dir):
    sources_df = predictions.delay_sources(spark, sample_dir)
    assert collect_sorted_rows(
        sources_df.filter("feature = 'host'"), "odds_ratio", "value"
    )[-1][1].startswith("app.")
    totals = (
        connect(sample_dir)
        .sql(f"SELECT count(*), count_if({DELAYED}) FROM {sql_parts.USABLE_FEED}")
        .fetchall()[0]
    )
    feature_totals_df = sources_df.groupBy("feature").sum("view_count", "delayed_views")
    assert collect_sorted_rows(feature_totals_df) == [
        ("host", *totals),
        ("postcode", *totals),
    ]


def test_hourly_profile_clusters_are_compact_and_converged(spark, sample_dir):
    hourly_shares_sql = ", ".join(
        f"count_if(hour(event_time) = {hour}) / count(*)" for hour in range(24)
    )
    expected = (
        connect(sample_dir)
        .sql(
            f"""
        SELECT postcode, count(*), [{hourly_shares_sql}] FROM page_view GROUP BY 1 HAVING count(*) >= 50 ORDER BY 1"""
        )
        .fetchall()
    )
    actual = collect_sorted_rows(
        predictions.postcode_rhythm_clusters(spark, sample_dir)
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    profiles = np.array([row[2] for row in expected])
    clusters = np.array([row[2] for row in actual])
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert (
        np.mean(
            np.linalg.norm(profiles[:, None] - centroids, axis=2).argmin(axis=1)
            == clusters
        )
        >= 0.95
    )
    assert mean_squared_error(
        centroids[clusters], profiles
    ) <= 0.7 * mean_squared_error(profiles.mean(axis=0), profiles)


def test_identical_profiles_share_a_cluster_with_few_postcodes(frame):
    postcodes = [
        ("early", 6, 50),
        ("also early", 6, 100),
        ("late", 22, 50),
        ("small", 3, 49),
    ]
    views = [
        (1, postcode, "w", ms_to_datetime(hour * HOUR_MS))
        for postcode, hour, count in postcodes
        for _ in range(count)
    ]
    cluster_ids = dict(
        collect_sorted_rows(
            cluster_hourly_profiles(frame(views, VIEW_SCHEMA)), "postcode", "cluster_id"
        )
    )
    assert (
        cluster_ids["early"] == cluster_ids["also early"] != cluster_ids["late"]
        and "small" not in cluster_ids
    )


def test_bot_detection_requires_both_high_rate_and_constant_activity(frame):
    rng = random.Random(0)

    def make_user_views(user_id: int, hours_per_day: int, gap_ms: float) -> list[tuple]:
        starts = [
            day * DAY_MS + hour * HOUR_MS
            for day in range(4)
            for hour in rng.sample(range(24), hours_per_day)
        ]
        return [
            (user_id, "A", "w", ms_to_datetime(start + int(step * gap_ms)))
            for start in starts
            for step in range(6)
        ]

    bot_user = 1_000
    fast_user = 1_001
    always_active_user = 1_002
    redelivered_user = 1_003
    views = []
    for user_id in range(100):
        views += make_user_views(
            user_id, rng.randint(1, 3), rng.uniform(10_000, 30_000)
        )
    views += (
        make_user_views(bot_user, 24, 500)
        + make_user_views(fast_user, 1, 500)
        + make_user_views(always_active_user, 24, 20_000)
    )
    views += [(redelivered_user, "A", "w", ms_to_datetime(0))] * 500
    scores_df = score_users(frame(views, VIEW_SCHEMA))
    assert scores_df.count() == 104
    assert collect_sorted_rows(scores_df.filter("is_robot"), "user_id") == [(bot_user,)]


def test_sample_bot_is_excluded_from_counts(spark, sample_dir):
    expected = defaultdict(lambda: [0, 0])
    for user_id, postcode, _, event_time in collect_sorted_rows(
        load(spark, sample_dir, "page_view")
    ):
        expected[postcode, event_time.replace(second=0, microsecond=0)][
            user_id == SAMPLE_BOT_USER_ID
        ] += 1
    counts = collect_sorted_rows(predictions.robot_free_counts(spark, sample_dir))
    assert counts == sorted(
        (*key, human_views, bot_views)
        for key, (human_views, bot_views) in expected.items()
    )
