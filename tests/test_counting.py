"""Tests for the counting jobs: window deadlines, micro-batch boundaries and crash recovery."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.crashes import replay_with_crashes, run_with_crashes
from tests.made_up import ms_to_datetime, corrupt_parquet_rows
from viewtally.functions.payloads import FIELD_TO_COLUMN, decode
from viewtally.functions.times import DAY_MS, MINUTE_MS
from viewtally.operators.event_time import LatenessPolicy
from viewtally.plans import counting, ingestion
from viewtally.schemas import (
    COUNT_COLUMNS,
    DECODED_RECORD_SCHEMA,
    OFFSET_KEY,
    TOPIC_RECORD_SCHEMA,
)
from viewtally.sources import table as tables
from viewtally.sources.datasets import load
from viewtally.sources.storage import BatchId
from viewtally.streaming.counting import (
    CountJob,
    FinalCountJob,
    LateViewJob,
    LoggedCountJob,
)
from viewtally.streaming.replay import replay_in_order

FIRST_WINDOW_PUBLISH_MS = 80_000
FIRST_WINDOW_CLOSE_MS = 86_480_000


@pytest.fixture
def deliver(frame):
    """Return a function that sends a job one micro-batch of (arrival minute, event time[, partition]) views."""
    batch_ids = iter(range(100))

    def process_batch(job, *views):
        records = [
            (
                partition[0] if partition else 0,
                offset,
                ms_to_datetime(minute * MINUTE_MS),
                1,
                "A",
                "w",
                event_ms,
            )
            for offset, (minute, event_ms, *partition) in enumerate(views)
        ]
        job.process(
            job.prepare(frame(records, DECODED_RECORD_SCHEMA)),
            BatchId("test", next(batch_ids)),
        )

    return process_batch


def get_first_window_counts(job) -> list[int]:
    return [
        count
        for (count,) in collect_sorted_rows(
            job.counts.read().filter(F.unix_millis("window_start") == 0), "view_count"
        )
    ]


def get_late_event_times(job) -> list[int]:
    return [
        event_ms
        for (event_ms,) in collect_sorted_rows(
            decode(job.late_topic.read()), "event_ms"
        )
    ]


def test_window_is_published_updated_and_closed_with_millisecond_precision(
    workspace, deliver
):
    job = CountJob(workspace, workspace.topic("late"))
    deliver(job, (0, 0), (0, FIRST_WINDOW_PUBLISH_MS - 1))
    assert get_first_window_counts(job) == []
    deliver(job, (1, FIRST_WINDOW_PUBLISH_MS))
    assert get_first_window_counts(job) == [1]
    deliver(job)
    deliver(
        job,
        (2, FIRST_WINDOW_CLOSE_MS - 1),
        (3, 1),
        (4, FIRST_WINDOW_CLOSE_MS),
        (5, 59_999),
        (5, 60_000),
    )
    assert get_first_window_counts(job) == [2]
    assert get_late_event_times(job) == [59_999]


def test_arrival_minute_split_across_micro_batches_is_one_logical_batch(
    workspace, deliver
):
    job = CountJob(workspace, workspace.topic("late"))
    deliver(job, (0, 0), (1, 3 * DAY_MS))
    deliver(job, (1, 1))
    deliver(job, (1, 2), (2, 3))
    assert get_first_window_counts(job) == [3]
    assert get_late_event_times(job) == [3]


def test_state_is_evicted_and_late_event_cannot_reopen_window(workspace, deliver):
    job = CountJob(workspace, workspace.topic("late"))
    deliver(job, (0, 0), (0, 1))
    deliver(job, (1, 3 * DAY_MS), (2, 3 * DAY_MS))
    assert job.open_windows.days() == [date(1970, 1, 4)]
    deliver(job, (0, 2))
    assert get_first_window_counts(job) == [2]
    assert get_late_event_times(job) == [2]


def test_state_compaction_keeps_open_windows_and_drops_closed_windows(
    workspace, deliver, monkeypatch
):
    monkeypatch.setattr(tables, "CROWDED_FOLDERS", 2)
    job = CountJob(
        workspace, workspace.topic("late"), policy=LatenessPolicy(1_000, 0, 5_000)
    )
    deliver(job, (0, 0), (0, 8_000))
    deliver(job, (1, 8_001))
    job.tidy()
    job.settle()
    assert collect_sorted_rows(
        job.open_windows.read(), "window_start", "view_count"
    ) == [(ms_to_datetime(8_000), 2)]
    deliver(job, (2, 8_002), (2, 9_000))
    assert collect_sorted_rows(job.counts.read(), "window_start", "view_count") == [
        (ms_to_datetime(0), 1),
        (ms_to_datetime(8_000), 3),
    ]


def test_watermark_waits_for_slowest_partition(workspace, deliver):
    def restart_job():
        return CountJob(
            workspace.reopened(), workspace.topic("late"), partitions=[0, 1]
        )

    deliver(restart_job(), (0, 0, 0), (0, 5 * DAY_MS, 0))
    assert get_first_window_counts(restart_job()) == []
    deliver(restart_job(), (1, 1, 1), (2, FIRST_WINDOW_CLOSE_MS, 1))
    deliver(restart_job(), (3, 2, 0))
    assert get_first_window_counts(restart_job()) == [2]
    assert get_late_event_times(restart_job()) == [2]


def test_watermark_tracks_new_and_resumed_partitions_and_skips_idle_ones(
    workspace, deliver
):
    def restart_job():
        late_topic = workspace.topic("late")
        return LoggedCountJob(
            workspace.reopened(),
            late_topic,
            partitions=[],
            idle_timeout_ms=3 * MINUTE_MS,
        )

    deliver(restart_job(), (0, 0, 0), (1, DAY_MS, 1), (2, DAY_MS, 1))
    assert restart_job().progress().through_ms == 0
    deliver(restart_job(), (3, DAY_MS, 1))
    assert restart_job().progress().through_ms == DAY_MS
    deliver(restart_job(), (4, 1, 0), (4, 9 * DAY_MS, 1), (5, 2, 0), (6, MINUTE_MS, 2))
    assert restart_job().progress().through_ms == DAY_MS
    assert get_first_window_counts(restart_job()) == [3]
    published = collect_sorted_rows(
        restart_job().publications.read(), "window_start", "published_in"
    )
    assert published == [
        (ms_to_datetime(0), ms_to_datetime(3 * MINUTE_MS)),
        (ms_to_datetime(MINUTE_MS), ms_to_datetime(6 * MINUTE_MS)),
    ]


@pytest.mark.parametrize(
    ("partitions", "counted", "late"), [(None, 1, [1]), ([], 2, [])]
)
def test_partition_lagging_by_days_loses_no_views(
    workspace, deliver, partitions, counted, late
):
    job = CountJob(workspace, workspace.topic("late"), partitions=partitions)
    three_days = 3 * DAY_MS // MINUTE_MS
    deliver(job, (0, 0, 0), (three_days, 3 * DAY_MS, 1))
    deliver(job, (1, 1, 0), (three_days + 1, 3 * DAY_MS, 1))
    deliver(job, (three_days, 3 * DAY_MS, 0))
    assert (get_first_window_counts(job), get_late_event_times(job)) == (
        [counted],
        late,
    )


def test_future_arrival_time_does_not_disable_late_event_detection(workspace, deliver):
    job = CountJob(workspace, workspace.topic("late"))
    deliver(job, (0, 0), (365 * DAY_MS // MINUTE_MS, 1))
    deliver(job, (1, 3 * DAY_MS))
    deliver(job, (2, 2))
    assert (get_first_window_counts(job), get_late_event_times(job)) == ([2], [2])
    assert job.open_windows.days() == [date(1970, 1, 4)]


def test_small_micro_batch_reads_state_only_for_affected_windows(workspace, deliver):
    job = CountJob(workspace, workspace.topic("late"))
    deliver(job, *((0, minute * MINUTE_MS) for minute in range(1, 900)))
    (other_windows_folder,) = job.open_windows.folders()
    deliver(job, (1, 0), (1, 1_000 * MINUTE_MS))
    corrupt_parquet_rows(Path(job.open_windows.path, other_windows_folder))
    deliver(job, (2, 1), (2, 1_002 * MINUTE_MS))
    assert get_first_window_counts(job) == [2]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        deliver(job, (3, 500 * MINUTE_MS))


def test_max_lead_caps_watermark_advance_from_future_event(workspace, deliver):
    job = CountJob(workspace, workspace.topic("late"), max_lead_ms=20_000)
    deliver(job, (0, 0), (0, 1_000 * DAY_MS))
    assert job.progress().through_ms == 20_000
    deliver(job, (1, 1), (1, FIRST_WINDOW_PUBLISH_MS))
    assert collect_sorted_rows(job.counts.read(), "window_start", "view_count") == [
        (ms_to_datetime(0), 2)
    ]
    assert get_late_event_times(job) == []


def test_restart_with_different_lateness_policy_is_rejected(workspace, deliver):
    deliver(LateViewJob(workspace, workspace.topic("late")), (0, 0))
    with pytest.raises(ValueError, match="other windows or deadlines"):
        LateViewJob(
            workspace,
            workspace.topic("late"),
            policy=LatenessPolicy(allowed_lateness_ms=2 * DAY_MS),
        )


def test_final_count_is_emitted_only_after_closing_batch_ends(workspace, deliver):
    job = FinalCountJob(workspace, workspace.topic("late"))
    deliver(job, (0, 0), (7, FIRST_WINDOW_CLOSE_MS))
    assert job.final_counts.read().isEmpty()
    deliver(job, (7, 1))
    deliver(job, (8, 2))
    emitted = collect_sorted_rows(job.final_counts.read(), *COUNT_COLUMNS, "closed_in")
    assert emitted == [("A", ms_to_datetime(0), 2, ms_to_datetime(7 * MINUTE_MS))]


def test_count_job_is_exactly_once_across_crashes(spark, workspace, odd_dir):
    late_topic = workspace.topic("late")
    replay_with_crashes(
        load(spark, odd_dir, "view_topic"),
        lambda: CountJob(workspace.reopened(), late_topic),
    )
    counts_df = workspace["postcode_view_count"].read().select(*COUNT_COLUMNS)
    quarantined_df = (
        workspace["count_quarantine"].read().select(*OFFSET_KEY, "reason", "payload")
    )
    assert_matches_sql(counts_df, counting.POSTCODE_COUNT_JOB_SQL, odd_dir)
    assert_matches_sql(
        decode(late_topic.read()).select(*FIELD_TO_COLUMN.values()),
        counting.LATE_EVENT_OUTPUT_SQL,
        odd_dir,
    )
    assert_matches_sql(quarantined_df, ingestion.MESSAGE_QUARANTINE_SQL, odd_dir)
    commits_df = workspace.consumer_offsets()
    expected_sql = f"SELECT {', '.join(commits_df.columns)} FROM ({counting.OFFSET_COMMIT_JOB_SQL}) WHERE group_name = 'aggregate'"
    assert_matches_sql(commits_df, expected_sql, odd_dir)


def test_final_counts_are_emitted_exactly_once_across_crashes(
    spark, workspace, odd_dir
):
    def restart_job():
        return FinalCountJob(workspace.reopened(), workspace.topic("late"))

    replay_with_crashes(load(spark, odd_dir, "view_feed"), restart_job)
    run_with_crashes(lambda: restart_job().finish(), at_most=2)
    assert_matches_sql(
        restart_job().final_counts.read().drop("closing_day"),
        counting.FINAL_COUNTS_STREAM_SQL,
        odd_dir,
    )


def test_strict_mode_fails_on_malformed_message(workspace, frame):
    job = CountJob(workspace, workspace.topic("late"), strict=True)
    with pytest.raises(
        StreamingQueryException, match="malformed at offset 1 of partition 0"
    ):
        replay_in_order(
            frame([(0, 1, ms_to_datetime(0), None)], TOPIC_RECORD_SCHEMA), job
        )
