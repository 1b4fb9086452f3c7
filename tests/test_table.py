"""Tests for table visibility, commit atomicity and concurrent writes."""

import shutil
from datetime import date
from pathlib import Path
from threading import Event

import duckdb
import pytest

from tests.compare import get_query_plan, collect_sorted_rows
from tests.crashes import run_until_crash
from tests.made_up import ms_to_datetime
from viewtally.functions.times import DAY_MS
from viewtally.operators.counts import written_by
from viewtally.plans.workspace import Workspace
from viewtally.schemas import COUNT_SCHEMA
from viewtally.sources.storage import BatchId, Folder
from viewtally.sources.table import ConcurrentModificationError
from viewtally.streaming.upkeep import BackgroundCompactor

COUNTS_TABLE = "postcode_view_count"
FIRST_DAY = date(1970, 1, 1)
SECOND_DAY = date(1970, 1, 2)


@pytest.fixture
def counts(frame):
    """Return a factory that builds a counts DataFrame from (postcode, days since epoch, count) tuples."""
    return lambda *rows: written_by(
        "test",
        frame(
            [(postcode, ms_to_datetime(day * DAY_MS), n) for postcode, day, n in rows],
            COUNT_SCHEMA,
        ),
    )


def content(table) -> list[tuple]:
    return collect_sorted_rows(table.read(), "postcode", "view_count")


def read_with_duckdb(table) -> list[tuple]:
    return duckdb.sql(
        f"SELECT postcode, view_count FROM '{table.path}/window_day=*/*/*.parquet' ORDER BY 1"
    ).fetchall()


def test_create_is_idempotent(workspace, counts):
    with pytest.raises(FileNotFoundError):
        workspace.existing(COUNTS_TABLE)
    workspace[COUNTS_TABLE].create()
    assert content(workspace.existing(COUNTS_TABLE)) == []
    workspace[COUNTS_TABLE].upsert(counts(("A", 0, 1)))
    workspace.reopened()[COUNTS_TABLE].create()
    assert content(workspace.reopened()[COUNTS_TABLE]) == [("A", 1)]


def test_last_write_wins_and_replayed_batch_is_ignored(workspace, counts):
    table = workspace[COUNTS_TABLE]
    table.stream_upsert(counts(("A", 0, 5), ("B", 1, 1)), BatchId("stream", 0))
    table.stream_upsert(counts(("A", 0, 2)), BatchId("stream", 1))
    workspace.reopened()[COUNTS_TABLE].stream_upsert(
        counts(("A", 0, 5)), BatchId("stream", 0)
    )
    table.stream_upsert(counts(("C", 0, 3)), BatchId("another", 0))
    assert content(table) == [("A", 2), ("B", 1), ("C", 3)]


def test_latest_commit_wins_regardless_of_staging_order(workspace, counts):
    table = workspace[COUNTS_TABLE]
    other_writer = workspace.reopened()[COUNTS_TABLE]
    staged_first = table.stage(counts(("A", 0, 1)))
    staged_second = other_writer.stage(counts(("A", 0, 2)))
    other_writer.commit_upsert(staged_second)
    table.commit_upsert(staged_first)
    assert content(table) == content(other_writer) == [("A", 1)]


def test_external_engine_sees_unique_keys_as_of_last_merge(workspace, counts):
    table = workspace[COUNTS_TABLE]
    workspace.reopened()[COUNTS_TABLE].upsert(counts(("A", 0, 1), ("B", 1, 1)))
    table.upsert(counts(("A", 0, 2)))
    table.stream_upsert(counts(("A", 0, 3), ("C", 2, 1)))
    assert read_with_duckdb(table) == [("A", 2), ("B", 1)]
    table.merge()
    assert read_with_duckdb(table) == content(table) == [("A", 3), ("B", 1), ("C", 1)]
    assert "Exchange" not in get_query_plan(table.read())


@pytest.mark.parametrize("moves", [0, 1, 3])
def test_interrupted_commit_is_atomic_for_readers(workspace, counts, moves):
    table = workspace[COUNTS_TABLE]
    reader = workspace.reopened()[COUNTS_TABLE]
    table.upsert(counts(("A", 0, 1), ("B", 1, 1)))
    staged = table.stage(counts(("C", 0, 9), ("D", 1, 9)))
    assert content(reader) == [("A", 1), ("B", 1)]
    assert run_until_crash(lambda: table.commit(staged, table.folders()), moves)
    assert content(reader) == read_with_duckdb(table) == [("C", 9), ("D", 9)]


def test_background_rewrite_preserves_concurrent_writes(workspace, counts):
    table = workspace[COUNTS_TABLE]
    compactor = BackgroundCompactor()
    resume_event = Event()
    table.stream_upsert(counts(("A", 0, 1), ("B", 0, 1), ("C", 1, 1)))

    def blocking_transform(df):
        resume_event.wait(timeout=60)
        return df

    compactor.begin(
        [
            table.rewrite([FIRST_DAY], blocking_transform),
            table.rewrite([SECOND_DAY], blocking_transform),
        ]
    )
    table.stream_upsert(counts(("A", 0, 2)))
    table.replace(counts(("C", 1, 5)), [SECOND_DAY])
    assert compactor.is_busy()
    resume_event.set()
    compactor.finish()
    assert read_with_duckdb(table) == [("A", 1), ("B", 1), ("C", 5)]
    assert content(table) == [("A", 2), ("B", 1), ("C", 5)]


def test_concurrent_rewrites_of_same_partition_conflict(workspace, counts):
    table = workspace[COUNTS_TABLE]
    table.upsert(counts(("A", 0, 1)))
    source_folders = table.folders()
    workspace.reopened()[COUNTS_TABLE].replace(counts(("A", 0, 2)))
    with pytest.raises(ConcurrentModificationError):
        table.commit(table.stage(counts(("A", 0, 3))), source_folders)
    assert content(table) == [("A", 2)]


def test_concurrent_writes_to_new_partition_conflict(workspace, counts):
    table = workspace[COUNTS_TABLE]
    staged = table.stage(counts(("A", 0, 1)))
    workspace.reopened()[COUNTS_TABLE].upsert(counts(("A", 0, 2)))
    with pytest.raises(ConcurrentModificationError):
        table.commit(staged)
    assert content(table) == [("A", 2)] and table.unused_folders() == []


def test_upsert_rewrites_only_affected_partitions(spark, counts):
    table = Workspace(spark, merge_every=2)[COUNTS_TABLE]
    table.upsert(counts(("A", 0, 9), ("B", 1, 1)))
    unaffected_folders = table.folders([SECOND_DAY])
    for count, expected_due_days in ((8, []), (7, [FIRST_DAY])):
        table.stream_upsert(counts(("A", 0, count)))
        assert table.crowded_days() == expected_due_days
    table.merge()
    assert len(table.folders([FIRST_DAY])) == 1
    assert table.folders([SECOND_DAY]) == unaffected_folders
    assert content(table) == [("A", 7), ("B", 1)]


def test_idle_partition_becomes_due_for_merge_as_stream_advances(spark, counts):
    table = Workspace(spark, merge_every=3)[COUNTS_TABLE]
    for day in (0, 1, 1):
        assert table.crowded_days() == []
        table.stream_upsert(counts(("A", day, 1)))
    assert table.crowded_days() == [FIRST_DAY, SECOND_DAY]


def test_recovery_completes_partial_object_store_move(workspace, counts):
    table = workspace[COUNTS_TABLE]
    (staged,) = table.stage(
        counts(*((postcode, 0, 1) for postcode in "ABC")).repartitionByRange(
            3, "postcode"
        )
    )
    assert run_until_crash(lambda: table.commit([staged]))
    moved_file, copied_file, _ = Path(table.path, staged).glob("*.parquet")
    target = Path(table.path, "window_day=1970-01-01/write=000000001-00000")
    target.mkdir(parents=True)
    shutil.move(moved_file, target)
    shutil.copy(copied_file, target)
    assert (
        content(workspace.reopened()[COUNTS_TABLE])
        == read_with_duckdb(table)
        == [("A", 1), ("B", 1), ("C", 1)]
    )


def test_cleanup_deletes_only_folders_written_by_current_run(spark, workspace, counts):
    workspace.reopened()[COUNTS_TABLE].upsert(counts(("A", 0, 1)))
    table = workspace[COUNTS_TABLE]
    for count in (2, 3):
        table.upsert(counts(("A", 0, count)))
    (unused_folder,) = table.unused_folders()
    assert collect_sorted_rows(
        spark.read.parquet(unused_folder), "postcode", "view_count"
    ) == [("A", 1)]
    assert content(table) == [("A", 3)]


def test_out_of_range_partition_dates_are_clamped(spark, workspace):
    table = workspace["page_view"]
    event_time_sql = "timestamp_millis((id - 1) * 1735600000000000) AS event_time"
    table.append(
        spark.range(3).selectExpr(
            "id AS user_id", "'A' AS postcode", "'w' AS webpage", event_time_sql
        )
    )
    assert table.days() == [date.min, FIRST_DAY, date.max]
    assert [
        collect_sorted_rows(table.read([day]), "user_id") for day in table.days()
    ] == [[(0,)], [(1,)], [(2,)]]


def test_read_requires_only_latest_commit_file(workspace, counts):
    stale_table = workspace[COUNTS_TABLE]
    stale_table.create()
    for postcode in "AB":
        workspace.reopened()[COUNTS_TABLE].upsert(counts((postcode, 0, 1)))
    for old_commit in sorted(Path(workspace.path).glob("**/_receipts/0*.json"))[:-1]:
        old_commit.unlink()
    assert (
        content(stale_table)
        == content(workspace.reopened()[COUNTS_TABLE])
        == [("A", 1), ("B", 1)]
    )


def test_commit_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    assert folder.create_json("a/1.json", "first")
    assert not folder.create_json("a/1.json", "second")
    assert folder.read_json("a/1.json") == "first"
