"""Tests for the other streaming jobs: restarts, state eviction and error bounds of approximate results."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, connect, collect_sorted_rows
from tests.crashes import replay_with_crashes
from tests.made_up import ms_to_datetime, corrupt_parquet_rows
from viewtally.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from viewtally.plans import count_tables, live, sql_parts
from viewtally.plans.workspace import Workspace
from viewtally.schemas import COUNT_UPDATE_SCHEMA, DECODED_RECORD_SCHEMA
from viewtally.sources import table as tables
from viewtally.sources.datasets import load
from viewtally.sources.storage import BatchId
from viewtally.streaming.frequent import FrequentPagesJob
from viewtally.streaming.replay import Replay, assign_time_buckets
from viewtally.streaming.sessions import SessionJob
from viewtally.streaming.silence import InactivityAlertJob
from viewtally.streaming.updates import HourlyTotalsJob, UpdateMergeJob
from viewtally.streaming.watermarked import (
    DistinctCountJob,
    LiveCountJob,
    SlidingCountJob,
)


@pytest.fixture
def deliver(frame):
    """Return a function that sends a job one micro-batch of (arrival time, user, text, event time) views."""
    batch_ids = iter(range(100))

    def process_batch(job, *views):
        records = [
            (0, 0, ms_to_datetime(arrival_ms), user, text, text, event_ms)
            for arrival_ms, user, text, event_ms in views
        ]
        job.process(
            job.prepare(frame(records, DECODED_RECORD_SCHEMA)),
            BatchId("test", next(batch_ids)),
        )

    return process_batch


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (DistinctCountJob, "distinct_view_count", live.DISTINCT_VIEW_COUNTS_STREAM_SQL),
        (SlidingCountJob, "sliding_view_count", live.SLIDING_COUNTS_STREAM_SQL),
        (SessionJob, "user_session", live.USER_SESSIONS_STREAM_SQL),
        (InactivityAlertJob, "silence_alert", live.SILENT_POSTCODES_STREAM_SQL),
    ],
    ids=["distinct", "sliding", "sessions", "silence"],
)
def test_job_output_is_unaffected_by_crashes(
    spark, workspace, odd_dir, job, table, sql
):
    replay_with_crashes(
        load(spark, odd_dir, "view_feed"), lambda: job(workspace.reopened()), at_most=2
    )
    assert_matches_sql(
        workspace[table].read().drop(workspace[table].layout.day[0]), sql, odd_dir
    )


def test_hourly_totals_are_unaffected_by_crashes(spark, odd_dir):
    workspace = Workspace.holding(spark, odd_dir, "postcode_view_count")
    updates_df = load(spark, odd_dir, "count_updates")
    replay_with_crashes(
        updates_df, lambda: HourlyTotalsJob(workspace.reopened()), instant="commit_time"
    )
    totals_df = workspace["hourly_view_count"].read().drop("hour_day")
    assert_matches_sql(totals_df, count_tables.HOURLY_TOTALS_STREAM_SQL, odd_dir)


def test_live_counts_deviate_only_for_newly_expired_views(spark, data_dir):
    batches = defaultdict(list)
    valid_views_sql = f"SELECT epoch_us(arrival_time), postcode, event_ms FROM {sql_parts.USABLE_FEED} WHERE event_ms >= 0"
    for arrival_us, postcode, event_ms in (
        connect(data_dir).sql(valid_views_sql).fetchall()
    ):
        batches[arrival_us // (6_000 * HOUR_MS)].append((postcode, event_ms))
    lower_bounds = Counter()
    upper_bounds = Counter()
    max_event_times = [0, 0]
    for _, views in sorted(batches.items()):
        for postcode, event_ms in views:
            start_ms = event_ms - event_ms % MINUTE_MS
            lower_bounds[postcode, ms_to_datetime(start_ms)] += (
                start_ms + 86_480_000 > max_event_times[-1]
            )
            upper_bounds[postcode, ms_to_datetime(start_ms)] += (
                start_ms + 86_480_000 > max_event_times[-2]
            )
        max_event_times.append(
            max(max_event_times[-1], *(event_ms for _, event_ms in views))
        )
    rows = collect_sorted_rows(live.watermarked_counts_stream(spark, data_dir))
    actual_counts = Counter(
        {(postcode, start): count for postcode, start, count in rows}
    )
    assert len(rows) == len(+actual_counts)
    assert lower_bounds <= actual_counts <= upper_bounds


@pytest.mark.parametrize("job_class", [LiveCountJob, SlidingCountJob, DistinctCountJob])
def test_state_store_evicts_expired_keys(spark, workspace, frame, job_class):
    days = enumerate([1, 9, 9])
    records = [
        (0, offset, ms_to_datetime(day * DAY_MS), 1, f"day {day}", "w", day * DAY_MS)
        for offset, day in days
    ]
    job = job_class(workspace)
    with Replay(frame(records, DECODED_RECORD_SCHEMA), F.col("msg_offset")) as replay:
        replay.run(job)
    state_df = spark.read.format("statestore").load(f"{job.checkpoint}/stream")
    assert set(collect_sorted_rows(state_df, "key.postcode")) == {("day 9",)}


def test_late_view_merges_sessions_and_expired_state_is_evicted(
    workspace, deliver, monkeypatch
):
    monkeypatch.setattr(tables, "CROWDED_FOLDERS", 3)
    job, now_ms = SessionJob(workspace), 2 * HOUR_MS
    columns = ["session_start", "session_end", "view_count", "page_count"]
    deliver(job, (now_ms, 1, "a", 1), (now_ms, 1, "b", HOUR_MS + 1))
    assert job.sessions.read().count() == 2
    deliver(job, (now_ms, 1, "a", 30 * MINUTE_MS + 1), (now_ms, 1, None, 0))
    assert collect_sorted_rows(job.sessions.read(), *columns) == [
        (ms_to_datetime(0), ms_to_datetime(HOUR_MS + 1), 4, 2)
    ]
    deliver(job, (2 * DAY_MS, 2, "a", 2 * DAY_MS))
    job.tidy()
    job.settle()
    assert (
        collect_sorted_rows(job.bounds.read(), "user_id")
        == collect_sorted_rows(job.pages.read(), "user_id")
        == [(2,)]
    )
    assert collect_sorted_rows(job.sessions.read(), "user_id", "view_count") == [
        (1, 4),
        (2, 1),
    ]


def test_page_state_is_read_only_for_updated_sessions(workspace, deliver):
    job, now_ms = SessionJob(workspace), 9 * HOUR_MS
    deliver(job, (now_ms, 1, "morning", 0))
    corrupt_parquet_rows(Path(job.pages.path, *job.pages.folders()))
    for page in "aba":
        deliver(job, (now_ms, 1, page, now_ms))
    assert collect_sorted_rows(job.sessions.read(), "view_count", "page_count") == [
        (1, 1),
        (3, 2),
    ]


@pytest.mark.parametrize("folded_at", [2, 100])
def test_sessions_are_unaffected_by_state_compaction_frequency(
    spark, workspace, odd_dir, monkeypatch, folded_at
):
    monkeypatch.setattr(tables, "CROWDED_FOLDERS", folded_at)
    feed_df = load(spark, odd_dir, "view_feed")
    job = SessionJob(workspace)
    with Replay(
        feed_df, assign_time_buckets(feed_df, "arrival_time", min_pieces=5)
    ) as replay:
        replay.run(job)
    assert_matches_sql(
        job.sessions.read().drop("start_day"), live.USER_SESSIONS_STREAM_SQL, odd_dir
    )


def test_alert_opens_on_inactivity_and_closes_when_views_resume(workspace, deliver):
    job = InactivityAlertJob(workspace)
    columns = ["postcode", "last_seen", "resumed_at"]
    deliver(job, (0, 1, "A", 0), (2 * HOUR_MS, 1, None, 0))
    assert job.alerts.read().isEmpty()
    deliver(job, (2 * HOUR_MS + 1, 1, None, 0), (-DAY_MS, 1, "A", 0))
    assert collect_sorted_rows(job.alerts.read(), *columns) == [
        ("A", ms_to_datetime(0), None)
    ]
    deliver(job, (3 * HOUR_MS, 1, "A", 0))
    assert collect_sorted_rows(job.alerts.read(), *columns) == [
        ("A", ms_to_datetime(0), ms_to_datetime(3 * HOUR_MS))
    ]


def assert_heavy_hitters(
    heavy_hitters: list[tuple], true_counts: Counter, shortfall: float, min_share: float
) -> None:
    total = true_counts.total()
    assert {page for page, *_ in heavy_hitters} >= {
        page for page, count in true_counts.items() if count >= min_share * total
    }
    for page, estimate, total_views in heavy_hitters:
        assert total_views == total
        assert true_counts[page] >= (min_share - shortfall) * total
        assert 0 <= true_counts[page] - estimate <= shortfall * total


def test_frequent_pages_are_within_error_bounds(spark, data_dir):
    page_counts = connect(data_dir).sql(
        "SELECT webpage, count(*) FROM view_feed WHERE webpage IS NOT NULL GROUP BY 1"
    )
    heavy_hitters = collect_sorted_rows(live.frequent_pages_stream(spark, data_dir))
    assert_heavy_hitters(
        heavy_hitters,
        Counter(dict(page_counts.fetchall())),
        shortfall=0.001,
        min_share=0.005,
    )


def test_frequent_pages_are_unaffected_by_crashes(spark, workspace, odd_dir):
    replay_with_crashes(
        load(spark, odd_dir, "view_feed"),
        lambda: FrequentPagesJob(workspace.reopened()),
        at_most=2,
    )
    assert collect_sorted_rows(
        workspace["frequent_page"].read()
    ) == collect_sorted_rows(live.frequent_pages_stream(spark, odd_dir))


def test_frequent_pages_are_within_error_bounds_with_far_more_urls_than_counters(
    workspace, deliver
):
    job = FrequentPagesJob(workspace, min_share=0.05, counters=49)
    true_counts = Counter()
    rng = random.Random(0)
    for batch in range(4):
        pages = (
            ["steady"] * 60
            + [f"burst {batch}"] * 200
            + [f"rare {rng.randrange(300)}" for _ in range(740)]
        )
        deliver(job, *((0, 1, page, 0) for page in pages))
        true_counts.update(pages)
        assert job.summary.read().count() <= 49
    assert_heavy_hitters(
        collect_sorted_rows(job.pages.read()),
        true_counts,
        shortfall=0.02,
        min_share=0.05,
    )


def test_small_update_batch_reads_applied_ids_only_for_affected_hours(workspace, frame):
    job = UpdateMergeJob(workspace)

    def merge_updates(batch_id: int, update_id: int, *hours: int) -> None:
        updates = [
            (
                update_id,
                ms_to_datetime(0),
                "A",
                ms_to_datetime(hour * HOUR_MS),
                update_id,
            )
            for hour in hours
        ]
        job.process(frame(updates, COUNT_UPDATE_SCHEMA), BatchId("run", batch_id))

    merge_updates(0, 1, *range(1, 23))
    (other_hours_folder,) = job.applied.folders()
    merge_updates(1, 5, 0)
    corrupt_parquet_rows(Path(job.applied.path, other_hours_folder))
    merge_updates(2, 3, 0, 23)
    assert collect_sorted_rows(
        job.counts.read().filter("view_count > 1"), "window_start", "view_count"
    ) == [
        (ms_to_datetime(0), 5),
        (ms_to_datetime(23 * HOUR_MS), 3),
    ]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        merge_updates(3, 9, 12)
