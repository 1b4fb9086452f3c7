"""Tests for the publish and archive jobs. All messages are synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.crashes import replay_with_crashes, run_with_crashes
from tests.made_up import LIVE_START, ms_to_datetime, make_payload
from viewtally.functions.payloads import decode, encode
from viewtally.functions.times import DAY_MS, MINUTE_MS
from viewtally.plans import ingestion, topic_health
from viewtally.schemas import OFFSET_KEY, TOPIC_RECORD_SCHEMA
from viewtally.session import temporary_settings
from viewtally.sources import table as tables
from viewtally.sources.datasets import load, table_path
from viewtally.sources.generated import generate_views
from viewtally.sources.storage import BatchId
from viewtally.streaming import archiving
from viewtally.streaming.archiving import ArchiveJob, PublishJob, RawCopyJob
from viewtally.streaming.raw_files import FileRollingPolicy, file_start
from viewtally.streaming.replay import Replay, replay_in_order


def test_archive_job_is_exactly_once_across_crashes(spark, workspace, odd_dir):
    records_df = load(spark, odd_dir, "view_topic")
    replay_with_crashes(
        records_df, lambda: ArchiveJob(workspace.reopened(), workspace.raw_archive())
    )
    quarantined_df = (
        workspace["archive_quarantine"].read().select(*OFFSET_KEY, "reason", "payload")
    )
    assert_matches_sql(
        workspace["page_view"].read(), ingestion.RAW_SINK_JOB_SQL, odd_dir
    )
    assert_matches_sql(
        workspace.raw_archive().lines().drop("file"),
        ingestion.RAW_JSONL_ARCHIVE_SQL,
        odd_dir,
    )
    assert_matches_sql(quarantined_df, ingestion.MESSAGE_QUARANTINE_SQL, odd_dir)


def test_publish_job_loses_no_records_across_crashes(spark, workspace, odd_dir):
    topic = workspace.topic("views")
    feed_df = load(spark, odd_dir, "view_feed")
    replay_with_crashes(
        feed_df, lambda: PublishJob(topic, workspace.checkpoint("publish"))
    )
    assert_matches_sql(
        topic.read().select("payload"), ingestion.EVENT_PUBLISH_JOB_SQL, odd_dir
    )
    assert topic.read().select(*OFFSET_KEY).distinct().count() == topic.read().count()


def test_raw_files_preserve_payload_bytes(workspace, frame):
    payloads = ["\N{ZERO WIDTH NO-BREAK SPACE}marked", " é\r", "", "two\nlines"]
    raw_archive = workspace.raw_archive()
    lines_df = frame(
        [("year=2024/month=12/day=30", text) for text in payloads],
        "folder string, line string",
    )
    raw_archive.write(lines_df.coalesce(1), "one")
    (file,) = Path(workspace.path, "raw").glob(
        "year=2024/month=12/day=30/raw-pageviews-*.jsonl"
    )
    expected_lines = sorted("\n".join(payloads).split("\n"))
    assert (
        sorted(file.read_bytes().decode().removesuffix("\n").split("\n"))
        == expected_lines
    )
    assert collect_sorted_rows(raw_archive.lines(), "line") == [
        (line,) for line in expected_lines
    ]


@pytest.mark.parametrize("other_lines", [0, 300])
def test_leading_byte_order_mark_is_preserved_on_read(
    spark, workspace, frame, other_lines
):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    lines = [f"{bom}{bom}first", *(f"{bom * (i % 2)}{i}" for i in range(other_lines))]
    raw_archive = workspace.raw_archive()
    raw_archive.write(
        frame(
            [("year=2024/month=12/day=30", "\n".join(lines))],
            "folder string, line string",
        ),
        "one",
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert collect_sorted_rows(raw_archive.lines(), "line") == [
            (line,) for line in sorted(lines)
        ]


def test_raw_files_roll_by_size_and_checkpoint_count_and_commit_atomically(
    workspace, frame
):
    job = RawCopyJob(
        workspace.raw_archive(),
        workspace.checkpoint("raw"),
        FileRollingPolicy(file_bytes=6, checkpoints=5),
    )

    def process_batch(batch_number: int, *messages: tuple[int, str | None]) -> None:
        records = [
            (0, 0, ms_to_datetime(minute * MINUTE_MS), payload)
            for minute, payload in messages
        ]
        job.process(frame(records, TOPIC_RECORD_SCHEMA), BatchId("test", batch_number))

    def read_files_by_minute() -> dict[str, list[str]]:
        files = Path(workspace.path, "raw").glob(
            "year=1970/month=01/day=01/raw-pageviews-*.jsonl"
        )
        return {
            file.name.split("-")[2][-3:-1]: sorted(file.read_text().splitlines())
            for file in files
        }

    process_batch(0, (0, "é"), (1, "a"), (2, ""), (3, "large enough"))
    assert read_files_by_minute() == {"00": ["", "a", "é"]}
    process_batch(1, (3, "same minute"), (4, "b"), (5, None), (6, "c"))
    assert read_files_by_minute() == {
        "00": ["", "a", "é"],
        "03": ["large enough", "same minute"],
        "04": ["b"],
    }
    job.finish()
    assert read_files_by_minute()["06"] == ["c"] and job.raw.lines().count() == 7


def test_raw_file_compaction_is_exactly_once_across_crashes(spark, workspace, odd_dir):
    def make_job():
        return ArchiveJob(
            workspace.reopened(), workspace.raw_archive(), file_rule=FileRollingPolicy()
        )

    replay_with_crashes(load(spark, odd_dir, "view_topic"), make_job)
    run_with_crashes(lambda: make_job().raw_copy.finish(), at_most=2)
    lines_df = (
        workspace.raw_archive().lines().withColumn("file_start", file_start("file"))
    )
    assert_matches_sql(
        lines_df.select("folder", "file_start", "line"),
        ingestion.COMPACTING_RAW_SINK_JOB_SQL,
        odd_dir,
    )
    assert (
        lines_df.select("file").distinct().count()
        == lines_df.select("file_start").distinct().count()
    )


def test_table_is_compacted_while_streaming_and_lag_report_reads_committed_offsets(
    spark, workspace, frame, monkeypatch
):
    monkeypatch.setattr(archiving, "COMPACT_EVERY", 2)
    monkeypatch.setattr(tables, "CROWDED_FOLDERS", 2)
    arrivals = [(4, 0), (7, 1), (9, MINUTE_MS), (20, MINUTE_MS + 1)]
    records_df = frame(
        [
            (0, offset, ms_to_datetime(ms), make_payload(offset, "A", "w", 0))
            for offset, ms in arrivals
        ],
        TOPIC_RECORD_SCHEMA,
    )
    job = ArchiveJob(workspace, workspace.raw_archive())
    with Replay(records_df, F.col("msg_offset")) as replay:
        replay.run(job, stop_before=20)
    assert len(job.views.folders()) == 2 and collect_sorted_rows(
        job.views.read(), "user_id"
    ) == [(4,), (7,), (9,)]

    records_df.write.parquet(table_path(workspace.path, "view_topic"))
    assert collect_sorted_rows(
        workspace.consumer_offsets(), "next_offset", "records_read"
    ) == [(8, 2), (10, 3)]
    assert collect_sorted_rows(topic_health.consumer_lag(spark, workspace.path)) == [
        ("raw-sink", 0, ms_to_datetime(MINUTE_MS), 8, 10, 2),
        ("raw-sink", 0, ms_to_datetime(2 * MINUTE_MS), 10, 21, 11),
    ]


def test_strict_mode_fails_before_writing(workspace, frame):
    records_df = frame(
        [(3, 10, LIVE_START, make_payload(1, "A", "w", 0)), (3, 11, LIVE_START, "{}")],
        TOPIC_RECORD_SCHEMA,
    )
    job = ArchiveJob(workspace, workspace.raw_archive(), strict=True)
    with pytest.raises(
        StreamingQueryException, match="missing_field at offset 11 of partition 3"
    ):
        replay_in_order(records_df, job)
    assert job.views.read().isEmpty() and job.raw.lines().isEmpty()


def test_resume_is_idempotent_without_original_checkpoint(workspace, frame):
    records_df = frame(
        [
            (
                partition,
                offset,
                LIVE_START,
                make_payload(offset, str(partition), "w", 0),
            )
            for partition in (0, 1)
            for offset in (4, 6)
        ],
        TOPIC_RECORD_SCHEMA,
    )
    for attempt in ("first", "second"):
        checkpoint = workspace.checkpoint(attempt)
        job = ArchiveJob(
            workspace.reopened(),
            workspace.raw_archive(),
            start_positions={0: 5},
            checkpoint=checkpoint,
        )
        replay_in_order(records_df, job)
        assert collect_sorted_rows(job.views.read(), "postcode", "user_id") == [
            ("0", 6),
            ("1", 4),
            ("1", 6),
        ]
        assert job.saved_positions() == {0: 7, 1: 7}
        assert job.raw.lines().count() == 3


def test_restart_keeps_starting_offsets_of_checkpoint(workspace, frame):
    records_df = frame(
        [
            (0, offset, LIVE_START, make_payload(offset, "A", "w", 0))
            for offset in (9, 7, 1)
        ],
        TOPIC_RECORD_SCHEMA,
    )
    with Replay(records_df, F.col("msg_offset") < 9) as replay:
        for stop_before in (1, 2):
            job = ArchiveJob(
                workspace.reopened(), workspace.raw_archive(), start_positions={0: 5}
            )
            replay.run(job, stop_before=stop_before)
    assert collect_sorted_rows(job.views.read(), "user_id") == [(7,), (9,)]


def test_generated_views_are_valid_and_match_delay_distribution(spark):
    views_df = generate_views(
        spark.range(20_000).selectExpr(
            "id AS value", "timestamp_millis(0) AS timestamp"
        )
    )
    invalid_count, on_time_ratio, over_day_late_ratio, max_delay_ms = (
        decode(views_df.select(encode()))
        .selectExpr(
            "count(reason)",
            "avg(int(-event_ms <= 10000))",
            f"avg(int(-event_ms > {DAY_MS}))",
            "max(-event_ms)",
        )
        .first()
    )
    assert invalid_count == 0 and max_delay_ms <= 2 * DAY_MS
    assert (on_time_ratio, over_day_late_ratio) == pytest.approx((0.8, 0.05), abs=0.01)
