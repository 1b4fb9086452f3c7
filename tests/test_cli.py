"""CLI tests, from argument validation to end-to-end pipeline runs on file-based topics."""

import shlex
import shutil
from pathlib import Path

import pytest

from tests.compare import assert_matches_sql, collect_sorted_rows
from viewtally import cli
from viewtally.plans import (
    archive,
    count_tables,
    counting,
    dashboards,
    ingestion,
    sql_parts,
    topic_health,
)
from viewtally.plans.workspace import Workspace
from viewtally.schemas import COUNT_COLUMNS
from viewtally.sources.datasets import load
from viewtally.sources.raw_archive import RawArchive
from viewtally.sources.warehouse import Warehouse

REQUIRED_ARGS = {
    "publish": "--views v --destination d --checkpoint c",
    "archive": "--source s --warehouse w --raw-path r",
    "count": "--source s --warehouse w",
    "backfill": "--late-source s --warehouse w",
    "rebuild-counts": "--warehouse w --first-day 2024-01-01 --last-day 2024-01-02",
}
ALL_DAYS = "--first-day 0001-01-01 --last-day 9999-12-31"


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a function that runs a CLI command, expanding ``@`` to the test's temporary directory."""
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)
    return lambda command: cli.main(shlex.split(command.replace("@", f"{tmp_path}/")))


@pytest.fixture
def tables(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "tables"))


def place(source_file: Path, target_dir: Path) -> None:
    target_dir.mkdir(parents=True)
    shutil.copy(source_file, target_dir)


@pytest.mark.parametrize("name", REQUIRED_ARGS)
def test_command_fails_when_required_argument_is_missing(name):
    arguments = REQUIRED_ARGS[name].split()
    cli.parse_arguments([name, *arguments])
    for omitted_index in range(0, len(arguments), 2):
        with pytest.raises(SystemExit):
            cli.parse_arguments(
                [name, *arguments[:omitted_index], *arguments[omitted_index + 2 :]]
            )


@pytest.mark.parametrize("options", ["--catalog-path p", "--catalog lake --final-only"])
def test_rejects_invalid_option_combinations(options):
    with pytest.raises(SystemExit):
        cli.parse_arguments(f"count {REQUIRED_ARGS['count']} {options}".split())


def test_default_interval_window_and_lateness():
    args = cli.parse_arguments(["count", *REQUIRED_ARGS["count"].split()])
    assert args.interval == "1 minute"
    assert (args.window_length_ms, args.out_of_order_ms, args.allowed_lateness_ms) == (
        60_000,
        20_000,
        86_400_000,
    )


def test_pipeline_stages_are_idempotent(spark, run, tables, odd_dir, tmp_path, capsys):
    place(Path(odd_dir, "view_topic.parquet"), tmp_path / "topics/pageviews")
    counts_table = tables["postcode_view_count"]
    for _ in range(2):
        run(
            "archive --source @topics --warehouse @tables --raw-path @raw --until-caught-up"
        )
        run("count --source @topics --warehouse @tables --until-caught-up")
        folders_before_backfill = counts_table.folders()
        assert not any(folder.startswith("_") for folder in folders_before_backfill)
        run("backfill --late-source @topics --warehouse @tables --since 9999-01-01")
        assert counts_table.folders() == folders_before_backfill
        run("backfill --late-source @topics --warehouse @tables")
        backfilled_sql = f"SELECT * EXCLUDE (streamed_count) FROM ({counting.ARCHIVE_COUNT_BACKFILL_JOB_SQL})"
        assert_matches_sql(
            counts_table.read().select(*COUNT_COLUMNS), backfilled_sql, odd_dir
        )

    run("status --warehouse @tables")
    assert "days from 0001-01-01 to 2025-01-0" in capsys.readouterr().out
    run(f"repair-archive --warehouse @tables --raw-path @raw {ALL_DAYS}")
    assert "restored 0 views" in capsys.readouterr().out
    run(
        "compact-raw --raw-path @raw --target-path @packed --first-day 2024-12-31 --last-day 2025-01-01"
    )
    compacted_df = RawArchive(spark, str(tmp_path / "packed")).lines()
    assert set(collect_sorted_rows(compacted_df, "folder")) == {
        ("year=2024/month=12/day=31",),
        ("year=2025/month=01/day=01",),
    }
    run(
        "rebuild-archive --warehouse @tables --raw-path @raw --first-day 2030-01-01 --last-day 2030-01-01"
    )
    run(f"rebuild-counts --warehouse @tables {ALL_DAYS}")
    rebuilt_sql = (
        f"FROM {sql_parts.minute_counts(sql_parts.valid_records('view_topic'))}"
    )
    assert_matches_sql(counts_table.read().select(*COUNT_COLUMNS), rebuilt_sql, odd_dir)
    run("expire-archive --warehouse @tables --first-kept-day 2024-01-01")
    run("unused-folders --warehouse @tables")
    assert "event_day=1970-01-01" in capsys.readouterr().out
    run(
        f"erase-users --warehouse @tables --raw-path @raw --users {odd_dir}/page_view.parquet"
    )
    assert (
        tables["page_view"].read().isEmpty()
        and "to complete the erasure" in capsys.readouterr().out
    )


def test_live_job_consumes_published_views(run, tables, odd_dir, tmp_path):
    place(Path(odd_dir, "view_feed.parquet"), tmp_path / "views")
    run(
        "publish --views @views --destination @topics --topic other --checkpoint @published --until-caught-up"
    )
    run(
        "live live-counts --source @topics --topic other --warehouse @tables --until-caught-up"
    )
    counts_sql = sql_parts.minute_counts(
        sql_parts.valid_records(f"({ingestion.EVENT_PUBLISH_JOB_SQL})")
    )
    result_df = tables["live_view_count"].read().select(*COUNT_COLUMNS)
    assert_matches_sql(
        result_df, f"FROM {counts_sql} WHERE window_start >= '1970-01-01'", odd_dir
    )

    command = "live frequent-pages --argument min_share=0.9 --source @topics --topic other --warehouse @tables"
    run(f"{command} --until-caught-up")
    assert tables.existing("frequent_page").read().isEmpty()


def test_merges_and_logs_updates_from_directory(run, tables, odd_dir, tmp_path):
    place(Path(odd_dir, "count_updates.parquet"), tmp_path / "updates")
    run("merge-updates --updates @updates --warehouse @tables --until-caught-up")
    latest_counts_sql = f"SELECT {', '.join(COUNT_COLUMNS)} FROM ({count_tables.UPSERT_LATEST_COUNTS_SQL})"
    assert_matches_sql(
        tables["postcode_view_count"].read().select(*COUNT_COLUMNS),
        latest_counts_sql,
        odd_dir,
    )

    run(
        f"log-updates --updates @updates --warehouse @tables --increments-from {odd_dir}/postcode_view_count.parquet"
    )
    run("compact-log --warehouse @tables --cutoff 2025-01-01")
    update_log_df, delta_log_df = (
        tables[name].read().drop("commit_day")
        for name in ("count_update_log", "count_delta_log")
    )
    assert_matches_sql(update_log_df, count_tables.COUNT_LOG_COMPACTION_SQL, odd_dir)
    assert_matches_sql(delta_log_df, count_tables.COUNT_DELTA_LOG_SQL, odd_dir)


def test_deduplicates_and_sketches_archive_in_overlapping_date_ranges(
    spark, run, odd_dir
):
    warehouse = Workspace.holding(spark, odd_dir, "page_view")
    for date_range in (
        "--first-day 0001-01-01 --last-day 2024-12-25",
        "--first-day 2024-12-24 --last-day 9999-12-31",
    ):
        run(f"remove-repeats --warehouse {warehouse.path} {date_range}")
        run(f"sketch-users --warehouse {warehouse.path} {date_range}")
    distinct_df = warehouse["distinct_page_view"].read().drop("event_day")
    assert_matches_sql(distinct_df, archive.ARCHIVE_REPEAT_REMOVAL_SQL, odd_dir)
    assert warehouse["daily_user_sketch"].days() == warehouse["page_view"].days()


def test_named_query_runs_on_topic_snapshot(spark, run, odd_dir, tmp_path):
    place(Path(odd_dir, "view_topic.parquet"), tmp_path / "topics/pageviews")
    run("snapshot --source @topics --data-dir @inputs")
    run("query offset_gaps --data-dir @inputs --output @gaps")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "gaps")),
        topic_health.OFFSET_GAPS_SQL,
        odd_dir,
    )
    decoded_df = load(spark, str(tmp_path / "inputs"), "view_feed").select(
        "msg_offset", "postcode", "event_ms"
    )
    assert_matches_sql(
        decoded_df,
        f"SELECT msg_offset, postcode, event_ms FROM {sql_parts.valid_records('view_topic')}",
        odd_dir,
    )


def test_named_query_accepts_only_declared_arguments(spark, run, odd_dir, tmp_path):
    run(
        f"query count_table_as_of --argument moment=2030-01-01T00:00 --data-dir {odd_dir} --output @revisions"
    )
    assert set(
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "revisions")), "revision")
    ) == {(0,)}
    with pytest.raises(SystemExit, match="it takes moment"):
        run(f"query count_table_as_of --argument day=2030-01-01 --data-dir {odd_dir}")


def test_named_queries_and_sql_read_from_warehouse(spark, run, odd_dir, tmp_path):
    warehouse = Workspace.holding(spark, odd_dir, "page_view", "postcode_view_count")
    run(f"query count_rollup --data-dir {warehouse.path} --output @rollup")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "rollup")),
        dashboards.COUNT_ROLLUP_SQL,
        odd_dir,
    )
    statement = "SELECT postcode, count(*) AS views FROM page_view GROUP BY postcode"
    run(f"sql '{statement}' --warehouse {warehouse.path} --output @totals")
    assert_matches_sql(spark.read.parquet(str(tmp_path / "totals")), statement, odd_dir)
