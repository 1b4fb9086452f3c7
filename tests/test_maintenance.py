"""Tests for the batch jobs: partition pruning, crash recovery and idempotency."""

import random
from datetime import UTC, date, datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.crashes import run_until_crash, run_with_crashes
from tests.made_up import ms_to_datetime, make_payload
from viewtally.functions.times import DAY_MS, at
from viewtally.jobs import archive, count_logs, table_compaction
from viewtally.jobs.backfill import backfill_late_windows, rebuild_days
from viewtally.jobs.erasure import erase_users
from viewtally.jobs.raw_compaction import LineMismatchError, compact_lines
from viewtally.jobs.table_compaction import (
    RowMismatchError,
    compact_past_days,
    plan_compaction,
)
from viewtally.operators.counts import get_latest_updates
from viewtally.operators.file_groups import concatenate_small_files
from viewtally.plans import archive as archive_queries
from viewtally.plans import count_tables, sql_parts
from viewtally.plans.workspace import Workspace
from viewtally.schemas import (
    COUNT_COLUMNS,
    COUNT_UPDATE_SCHEMA,
    DECODED_RECORD_SCHEMA,
    RAW_FILE_SCHEMA,
    TOPIC_RECORD_SCHEMA,
    VIEW_SCHEMA,
    VIEW_COLUMNS,
)
from viewtally.session import temporary_settings
from viewtally.sources.datasets import load
from viewtally.sources.raw_archive import RawArchive, files_to_lines
from viewtally.sources.storage import BatchId
from viewtally.streaming.counting import CountJob
from viewtally.streaming.updates import UpdateMergeJob

LINE_SCHEMA = "folder string, file string, line string"
FOLDERS = [f"year=2024/month=12/day={day}" for day in (27, 28, 29)]


@pytest.fixture
def stored(spark, odd_dir) -> Workspace:
    return Workspace.holding(spark, odd_dir, "page_view", "postcode_view_count")


def read_counts(warehouse):
    return warehouse["postcode_view_count"].read().select(*COUNT_COLUMNS)


def test_backfill_is_idempotent(spark, stored, odd_dir):
    run_with_crashes(
        lambda: backfill_late_windows(
            stored.reopened(), load(spark, odd_dir, "late_topic")
        ),
        at_most=1,
    )
    folders_before = stored["postcode_view_count"].folders()
    backfill_late_windows(stored.reopened(), load(spark, odd_dir, "late_topic"))
    assert stored["postcode_view_count"].folders() == folders_before
    assert_matches_sql(read_counts(stored), count_tables.LATE_BACKFILL_JOB_SQL, odd_dir)
    rejected_sql = f"SELECT msg_offset, reason FROM {sql_parts.with_reject_reason('late_topic')} WHERE reason IS NOT NULL"
    assert_matches_sql(
        stored["late_quarantine"].read().select("msg_offset", "reason"),
        rejected_sql,
        odd_dir,
    )


def test_backfill_reads_only_affected_day_partitions(workspace, frame):
    workspace["postcode_view_count"].create()
    workspace["page_view"].append(
        frame([(1, "A", "w", ms_to_datetime(ms)) for ms in (0, 1, DAY_MS)], VIEW_SCHEMA)
    )
    (other_day_file,) = Path(workspace.path).glob(
        "**/event_day=1970-01-02/*/part-*.parquet"
    )
    other_day_file.write_text("made unreadable for the test")
    backfill_late_windows(
        workspace,
        frame(
            [(0, 0, ms_to_datetime(0), make_payload(1, "A", "w", 1))],
            TOPIC_RECORD_SCHEMA,
        ),
    )
    assert collect_sorted_rows(read_counts(workspace)) == [("A", ms_to_datetime(0), 2)]


def test_counts_are_last_write_wins_and_redelivered_updates_are_ignored(
    workspace, frame
):
    ids = iter(range(100))

    def count_views(*event_times: int) -> None:
        views_df = frame(
            [
                (0, 0, ms_to_datetime(0), 1, "A", "w", event_ms)
                for event_ms in event_times
            ],
            DECODED_RECORD_SCHEMA,
        )
        CountJob(workspace.reopened(), workspace.topic("late")).process(
            views_df, BatchId("count", next(ids))
        )

    def merge_update(update_id: int, view_count: int, postcode: str = "A") -> None:
        update_df = frame(
            [(update_id, ms_to_datetime(0), postcode, ms_to_datetime(0), view_count)],
            COUNT_UPDATE_SCHEMA,
        )
        UpdateMergeJob(workspace.reopened()).process(
            update_df, BatchId(f"new run {next(ids)}", 0)
        )

    def collect_counts() -> list[tuple]:
        return collect_sorted_rows(
            workspace["postcode_view_count"].read(),
            "postcode",
            "view_count",
            "written_by",
        )

    count_views(0, 80_000)
    merge_update(1, 1)
    assert collect_counts() == [("A", 1, "merge")]
    count_views(1, 2, 3)
    assert collect_counts() == [("A", 4, "count")]

    for update in [(9, 50), (5, 99), (6, 7, "B")]:
        merge_update(*update)
    assert collect_counts() == [("A", 50, "merge"), ("B", 7, "merge")]
    workspace["page_view"].append(
        frame([(1, "A", "w", ms_to_datetime(0))] * 2, VIEW_SCHEMA)
    )
    rebuild_days(workspace, date(1970, 1, 1), date(1970, 1, 1))
    for update in [(5, 99), (6, 7, "B")]:
        merge_update(*update)
    assert collect_counts() == [("A", 2, "rebuild")]

    merge_update(10, 8)
    backfill_late_windows(
        workspace,
        frame(
            [(0, 0, ms_to_datetime(0), make_payload(1, "A", "w", 1))],
            TOPIC_RECORD_SCHEMA,
        ),
    )
    merge_update(10, 8)
    assert collect_counts() == [("A", 2, "backfill")]


def test_rebuild_days_is_idempotent(stored, odd_dir):
    date_range = count_tables.FIRST_REBUILT_DAY, count_tables.LAST_REBUILT_DAY
    run_with_crashes(lambda: rebuild_days(stored.reopened(), *date_range), at_most=1)
    assert_matches_sql(
        read_counts(stored), count_tables.COUNT_RANGE_REBUILD_SQL, odd_dir
    )
    with pytest.raises(ValueError, match="after the last"):
        rebuild_days(stored, *reversed(date_range))


def test_read_range_prunes_partitions_and_adjacent_ranges_union_to_full_range(stored):
    start = datetime(2024, 12, 21, 1, tzinfo=timezone(timedelta(hours=2)))
    middle = datetime(2024, 12, 22, tzinfo=UTC)
    end = datetime(2024, 12, 25, 6, tzinfo=UTC)
    first_df = archive.read_range(stored, start, middle)
    scanned_partitions = {Path(file).parents[1].name for file in first_df.inputFiles()}
    assert scanned_partitions == {"event_day=2024-12-20", "event_day=2024-12-21"}
    second_df = archive.read_range(stored, middle, end)
    assert collect_sorted_rows(first_df.union(second_df)) == collect_sorted_rows(
        archive.read_range(stored, start, end)
    )


def test_rebuild_from_raw_overwrites_instead_of_appending(spark, stored, odd_dir):
    lines_df = files_to_lines(load(spark, odd_dir, "raw_files"))
    for force in (True, False):
        archive.rebuild_from_raw(stored.reopened(), lines_df, force=force)
    assert_matches_sql(
        stored["page_view"].read(), archive_queries.RAW_ARCHIVE_REPLAY_SQL, odd_dir
    )
    quarantined_count = stored["line_quarantine"].read().agg(F.sum("copies")).first()[0]
    assert stored["page_view"].read().count() + quarantined_count == lines_df.count()


def test_rebuild_from_raw_preserves_days_with_incomplete_raw_data(workspace, frame):
    views = [
        (user, "A", "w", day * DAY_MS)
        for user, day in [(1, 0), (2, 1), (3, 1), (4, 2), (4, 2), (5, 2)]
    ]
    workspace["page_view"].append(
        frame([(*view[:3], ms_to_datetime(view[3])) for view in views[:5]], VIEW_SCHEMA)
    )
    lines_df = frame(
        [
            (FOLDERS[0], "1", make_payload(*view))
            for view in (views[2], views[3], views[5])
        ],
        LINE_SCHEMA,
    )
    with pytest.raises(
        archive.IncompleteRawDataError, match="of 1970-01-01, 1970-01-02$"
    ):
        archive.rebuild_from_raw(workspace, lines_df)
    archive.rebuild_from_raw(workspace, lines_df, date(1970, 1, 3), date(1970, 1, 3))
    assert collect_sorted_rows(workspace["page_view"].read(), "user_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]


def test_erasure_recovers_from_crashes_and_preserves_remaining_line_order(
    workspace, frame, nothing_is_small
):
    erased_lines = [
        make_payload(2**40, "A", "w", 0),
        '{"userId":2,"userId":1}',
        ' {"x":[],"userId":1}\r',
    ]
    other_user_lines = ['{"userId":1,"userId":2}', make_payload(2, "A", "w", 0)]
    ownerless_lines = [
        "{",
        '"userId":1',
        "}",
        '{"userId":"1"}',
        '{"userId":1.0}',
        '{"userid":1}',
        '{"a":{"userId":1}}',
        "",
    ]
    file_contents = [
        (FOLDERS[0], "\n".join([*ownerless_lines, *erased_lines, *other_user_lines])),
        (FOLDERS[1], erased_lines[0]),
        (FOLDERS[2], other_user_lines[0]),
    ]
    workspace.raw_archive().write(
        frame(file_contents, "folder string, line string"), "earlier"
    )
    workspace["page_view"].append(
        frame(
            [(user, "A", "w", ms_to_datetime(user * DAY_MS)) for user in (1, 1, 2)],
            VIEW_SCHEMA,
        )
    )
    unaffected_folders = workspace["page_view"].folders([date(1970, 1, 3)])

    def run_erasure():
        users_df = frame([(1,), (1,), (2**40,), (None,)], "user_id bigint")
        return erase_users(workspace.reopened(), workspace.raw_archive(), users_df)

    run_with_crashes(run_erasure, at_most=3)
    rerun_result = run_erasure()
    assert collect_sorted_rows(rerun_result.report) == [
        ("raw", FOLDERS[0], 0, 10, 8),
        ("raw", FOLDERS[2], 0, 1, 0),
        ("table", "1970-01-03", 0, 1, 0),
    ]
    (rewritten_file,) = Path(workspace.path, "raw", FOLDERS[0]).glob("*.jsonl")
    assert rewritten_file.read_text().splitlines() == ownerless_lines + other_user_lines
    assert workspace["page_view"].folders() == unaffected_folders
    assert collect_sorted_rows(
        workspace["ownerless_line"].read(), "folder", "line_count"
    ) == [(FOLDERS[0], 8)]
    assert sum("_replaced" in path for path in rerun_result.left_to_delete) == 3


def test_erasure_deletes_files_created_by_current_run(workspace, frame):
    raw_archive = workspace.raw_archive()
    raw_archive.write(
        frame([(FOLDERS[0], "1", make_payload(1, "A", "w", 0))], LINE_SCHEMA), "own"
    )
    workspace["page_view"].append(
        frame([(1, "A", "w", ms_to_datetime(0))], VIEW_SCHEMA)
    )
    assert (
        erase_users(
            workspace, raw_archive, frame([(1,)], "user_id bigint")
        ).left_to_delete
        == []
    )
    assert [
        *Path(workspace.path).glob("**/*.jsonl"),
        *Path(workspace["page_view"].path).glob("**/*.parquet"),
    ] == []


def test_restore_lost_views_is_idempotent(spark, stored, odd_dir):
    lines_df = files_to_lines(load(spark, odd_dir, "raw_files"))
    count_before = stored["page_view"].read().count()
    restored_count = archive.restore_lost_views(stored, lines_df).count()
    assert restored_count > 0
    assert archive.restore_lost_views(stored.reopened(), lines_df).isEmpty()
    assert stored["page_view"].read().count() == count_before + restored_count


def test_deduplication_is_idempotent(spark, workspace, odd_dir):
    deduplicated_table = workspace["distinct_page_view"]
    archive.remove_repeats(workspace, load(spark, odd_dir, "page_view"))
    first_run_rows = collect_sorted_rows(deduplicated_table.read(), *VIEW_COLUMNS)
    archive.remove_repeats(workspace, deduplicated_table.read())
    assert collect_sorted_rows(deduplicated_table.read(), *VIEW_COLUMNS, "copies") == [
        (*view, 1) for view in first_run_rows
    ]


def test_expiry_preserves_totals_after_crash(stored, odd_dir):
    retention_start = archive_queries.FIRST_KEPT_DAY
    views_table = stored["page_view"]
    retained_folders = views_table.folders(views_table.days(retention_start))
    total_views = views_table.read().count()
    assert run_until_crash(
        lambda: archive.expire_days(
            stored.reopened(), retention_start + timedelta(days=2)
        )
    )
    assert (
        archive.daily_totals_by_tier(stored).agg(F.sum("view_count")).first()[0]
        == total_views
    )
    for _ in range(2):
        archive.expire_days(stored.reopened(), retention_start)
    assert views_table.folders() == retained_folders
    assert_matches_sql(
        archive.daily_totals_by_tier(stored),
        archive_queries.ARCHIVE_RETENTION_SQL,
        odd_dir,
    )


def test_late_view_for_expired_day_is_added_to_daily_total(workspace, frame):
    for _ in range(2):
        workspace["page_view"].append(
            frame([(1, "A", "w", ms_to_datetime(0))], VIEW_SCHEMA)
        )
        archive.expire_days(workspace, date(2000, 1, 1))
    assert collect_sorted_rows(archive.daily_totals_by_tier(workspace)) == [
        (date(1970, 1, 1), "A", 2, "summary")
    ]


def test_expired_day_is_not_recounted_or_restored(workspace, frame):
    views_df = frame([(1, "A", "w", ms_to_datetime(0))] * 3, VIEW_SCHEMA)
    payload = make_payload(1, "A", "w", 0)
    workspace["page_view"].append(views_df)
    rebuild_days(workspace, date(1970, 1, 1), date(1970, 1, 1))
    archive.expire_days(workspace, date(2000, 1, 1))
    assert archive.restore_lost_views(
        workspace, frame([(FOLDERS[0], "1", payload)], LINE_SCHEMA)
    ).isEmpty()

    workspace["page_view"].append(views_df.limit(1))
    backfill_late_windows(
        workspace, frame([(0, 0, ms_to_datetime(0), payload)], TOPIC_RECORD_SCHEMA)
    )
    with pytest.raises(ValueError, match="have expired"):
        rebuild_days(workspace, date(1970, 1, 1), date(1970, 1, 1))
    assert collect_sorted_rows(read_counts(workspace)) == [("A", ms_to_datetime(0), 3)]


def test_archive_compaction_preserves_duplicates_and_skips_recent_days(
    workspace, frame
):
    views_table = workspace["page_view"]
    for _ in range(2):
        views_table.append(
            frame(
                [
                    (1, "A", "w", ms_to_datetime(0)),
                    (1, "A", "w", ms_to_datetime(DAY_MS)),
                ],
                VIEW_SCHEMA,
            )
        )
    rows_before = collect_sorted_rows(views_table.read())
    assert compact_past_days(workspace, date(1970, 1, 2)) == {
        "page_view": [date(1970, 1, 1)]
    }
    assert (
        len(views_table.folders()) == 3
        and collect_sorted_rows(views_table.read()) == rows_before
    )


def test_compaction_with_concurrent_appends_reports_each_day(spark, data_dir):
    report_df = archive_queries.archive_day_compaction(spark, data_dir)
    metric_columns = ["files_before", "files_after", "bytes_after"]
    assert_matches_sql(
        report_df.drop(*metric_columns),
        archive_queries.COMPACTED_DAY_CONTENTS_SQL,
        data_dir,
    )
    daily_metrics = collect_sorted_rows(report_df, "compacted_rows", *metric_columns)
    assert all(
        files_before >= files_after == min(row_count, 1) == min(size, 1)
        for row_count, files_before, files_after, size in daily_metrics
    )
    assert any(files_before > 1 for _, files_before, *_ in daily_metrics)


def test_compaction_meets_target_size_and_keeps_old_files_on_row_mismatch(
    spark, workspace, monkeypatch
):
    views_table = workspace["page_view"]
    views_df = spark.range(0, 6_000, 1, 60).selectExpr(
        "id AS user_id",
        "'A' AS postcode",
        "md5(string(id)) AS webpage",
        "timestamp_millis(id) AS event_time",
    )
    views_table.append(views_df)
    with monkeypatch.context() as patch:
        patch.setattr(
            table_compaction,
            "_dealt_into_files",
            lambda *_: views_df.filter("user_id > 0").coalesce(1),
        )
        with pytest.raises(RowMismatchError):
            plan_compaction(views_table).run()
    assert views_table.unused_folders() == []

    run_with_crashes(
        lambda: plan_compaction(
            workspace.reopened()["page_view"], target_bytes=60_000
        ).run(),
        1,
    )
    (sizes,) = map(views_table.file_sizes, views_table.folders())
    assert len(sizes) > 2 and all(30_000 <= size <= 60_000 for size in sizes)
    assert collect_sorted_rows(
        views_table.read(), *VIEW_COLUMNS
    ) == collect_sorted_rows(views_df)


def test_deltas_from_overlapping_batches_sum_to_latest_counts(
    spark, workspace, sample_dir
):
    initial_counts_df = load(spark, sample_dir, "postcode_view_count")
    updates_df = load(spark, sample_dir, "count_updates")
    commit_time = F.col("commit_time")
    earlier_df = updates_df.filter(commit_time < at(date(2025, 1, 1)))
    later_df = updates_df.filter(commit_time >= at(date(2024, 12, 31)))
    for batch_df in (earlier_df, later_df, earlier_df):
        count_logs.append_deltas(workspace.reopened(), initial_counts_df, batch_df)
    deltas_df = workspace["count_delta_log"].read().drop("commit_day")
    assert_matches_sql(deltas_df, count_tables.COUNT_DELTA_LOG_SQL, sample_dir)
    expected_sql = (
        f"SELECT * EXCLUDE (origin) FROM ({count_tables.COUNT_TABLE_MERGE_SQL})"
    )
    assert_matches_sql(
        count_logs.rebuild_counts_from_deltas(workspace, initial_counts_df),
        expected_sql,
        sample_dir,
    )


def test_log_compaction_preserves_latest_counts_and_is_idempotent(
    spark, workspace, odd_dir
):
    updates_df = load(spark, odd_dir, "count_updates")
    log_table = workspace["count_update_log"]
    for _ in range(2):
        count_logs.log_updates(workspace, updates_df)
    cutoff = count_tables.COMPACTION_CUTOFF
    run_with_crashes(
        lambda: count_logs.compact_old_commits(workspace.reopened(), cutoff), at_most=1
    )
    assert collect_sorted_rows(
        get_latest_updates(log_table.read())
    ) == collect_sorted_rows(get_latest_updates(updates_df))
    assert_matches_sql(
        log_table.read().drop("commit_day"),
        count_tables.COUNT_LOG_COMPACTION_SQL,
        odd_dir,
    )


def test_raw_compaction_reports_each_folder(spark, data_dir):
    report_df = archive_queries.raw_day_compaction(spark, data_dir)
    assert_matches_sql(
        report_df.drop("files_after"), archive_queries.RAW_FOLDER_CONTENTS_SQL, data_dir
    )
    assert all(
        file_count == min(line_count, 1)
        for line_count, file_count in collect_sorted_rows(
            report_df, "line_count", "files_after"
        )
    )


def test_raw_compaction_meets_target_size_without_duplicating_lines_after_crashes(
    spark, frame, tmp_path
):
    lines_df = frame(
        [(FOLDERS[i % 3], str(i // 7), f"{i % 500:099d}") for i in range(3_000)],
        LINE_SCHEMA,
    )
    target = RawArchive(spark, str(tmp_path / "with space"), prefix="packed")
    run_with_crashes(
        lambda: compact_lines(
            lines_df.filter(F.col("folder") < FOLDERS[2]), target, 30_000
        ),
        at_most=3,
    )
    assert collect_sorted_rows(compact_lines(lines_df, target, 30_000)) == [
        (folder, 1_000, 100_000, 4) for folder in FOLDERS
    ]
    assert collect_sorted_rows(target.lines(), "folder", "line") == collect_sorted_rows(
        lines_df, "folder", "line"
    )
    sizes = [
        file.stat().st_size
        for file in tmp_path.glob("*/year=*/month=*/day=*/packed-*.jsonl")
    ]
    assert len(sizes) == 12 and max(sizes) < 33_000


def test_raw_compaction_raises_on_line_mismatch(workspace, frame):
    compact_lines(
        frame([(FOLDERS[0], "1", "ab")], LINE_SCHEMA), workspace.raw_archive()
    )
    with pytest.raises(LineMismatchError, match=FOLDERS[0]):
        compact_lines(
            frame([(FOLDERS[0], "1", "ba")], LINE_SCHEMA), workspace.raw_archive()
        )


@pytest.mark.parametrize(
    ("group_bytes", "sizes"),
    [(10, [3]), (64, [0, 0, 1, 7, 32, 64, 90]), (700, [0, 1, 2]), (1, [0, 1])],
)
def test_file_groups_match_sequential_reference_implementation(
    frame, group_bytes, sizes
):
    rng = random.Random(group_bytes)
    checkpoints = [-1, 0, 0, 0, 0, 4, 5]
    files = [
        (
            file_id,
            rng.choice("aaaaaab"),
            rng.choice(checkpoints),
            chr(97 + file_id % 26) * rng.choice(sizes),
        )
        for file_id in range(3_000)
    ]
    expected_groups, cycle_key = [], None
    for file_id, folder, checkpoint, text in sorted(
        files, key=lambda file: (file[1], file[2], file[0])
    ):
        if (
            cycle_key != (folder, checkpoint // 5)
            or expected_groups[-1][3] >= group_bytes
        ):
            expected_groups.append((file_id, folder, 0, 0, ""))
        cycle_key, (first_file_id, _, file_count, size, group_text) = (
            folder,
            checkpoint // 5,
        ), expected_groups[-1]
        expected_groups[-1] = (
            first_file_id,
            folder,
            file_count + 1,
            size + len(text),
            group_text + text,
        )
    assert collect_sorted_rows(
        concatenate_small_files(frame(files, RAW_FILE_SCHEMA), group_bytes)
    ) == sorted(expected_groups)


def test_file_groups_span_arrow_batches_and_treat_null_as_empty(spark, frame):
    file_contents = ["é", None, "", "ab", "a", None, "abcdef"] * 100
    files_df = frame(
        [(file_id, "folder", 0, text) for file_id, text in enumerate(file_contents)],
        RAW_FILE_SCHEMA,
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        groups = collect_sorted_rows(concatenate_small_files(files_df, group_bytes=4))
    assert [group[2:] for group in groups] == [(4, 4, "éab"), (3, 7, "aabcdef")] * 100
