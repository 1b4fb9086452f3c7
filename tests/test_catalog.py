"""Tests for catalog tables, limited to what can run without a table format on the classpath."""

from datetime import date
from unittest.mock import create_autospec

import pytest
from pyspark.errors import UnsupportedOperationException

from tests.compare import collect_sorted_rows
from viewtally.jobs.backfill import backfill_late_windows, rebuild_days
from viewtally.jobs.export import import_table
from viewtally.plans.workspace import Workspace
from viewtally.schemas import COUNT_COLUMNS, VIEW_COLUMNS
from viewtally.sources.catalog import (
    PUBLISHED_COLUMNS,
    CatalogTable,
    to_published_schema,
)
from viewtally.sources.datasets import load, load_stream
from viewtally.sources.warehouse import DATABASE
from viewtally.streaming.archiving import ArchiveJob
from viewtally.streaming.counting import CountJob
from viewtally.streaming.replay import replay_in_order


@pytest.mark.parametrize("name", PUBLISHED_COLUMNS)
def test_table_round_trips_through_published_schema(spark, workspace, odd_dir, name):
    source_df = Workspace.holding(spark, odd_dir, name)[name].read()
    import_table(workspace, name, to_published_schema(source_df, name))
    assert collect_sorted_rows(workspace[name].read()) == collect_sorted_rows(source_df)
    with pytest.raises(FileExistsError):
        import_table(workspace, name, to_published_schema(source_df, name))


@pytest.mark.parametrize("name", PUBLISHED_COLUMNS)
def test_ddl_is_valid_sql_and_partitions_by_day(spark, name):
    ddl = CatalogTable(spark, "lake", name).definition()
    assert (
        "days(timestamp)"
        in spark._jsparkSession.sessionState().sqlParser().parsePlan(ddl).toString()
    )


def test_merge_resolves_but_is_unsupported_on_parquet(spark, odd_dir):
    counts_df = load(spark, odd_dir, "postcode_view_count")
    table = CatalogTable(spark, "spark_catalog", "postcode_view_count")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
    to_published_schema(counts_df, table.name).write.saveAsTable(
        table.full_name, format="parquet"
    )
    with pytest.raises(UnsupportedOperationException, match="MERGE INTO"):
        table.upsert(counts_df)


def test_archive_job_appends_same_rows_to_mirror(spark, workspace, odd_dir):
    mirror = create_autospec(CatalogTable, instance=True)
    mirrored_rows = []
    mirror.append.side_effect = lambda df, batch: mirrored_rows.extend(
        collect_sorted_rows(to_published_schema(df, "page_view"))
    )
    job = ArchiveJob(workspace, workspace.raw_archive(), mirror=mirror)
    job.drain(load_stream(spark, odd_dir, "view_topic"))
    mirror.create.assert_called_once()
    assert sorted(mirrored_rows) == collect_sorted_rows(job.views.read(), *VIEW_COLUMNS)


def test_count_job_upserts_same_rows_to_mirror(spark, workspace, odd_dir):
    mirror = create_autospec(CatalogTable, instance=True)
    mirrored_by_key = {}

    def upsert(counts_df):
        mirrored_by_key.update(
            {
                row[:2]: row
                for row in collect_sorted_rows(
                    to_published_schema(counts_df, "postcode_view_count")
                )
            }
        )

    mirror.upsert.side_effect = upsert
    job = CountJob(workspace, workspace.topic("late"), mirror=mirror)
    replay_in_order(load(spark, odd_dir, "view_feed"), job)
    assert sorted(mirrored_by_key.values()) == collect_sorted_rows(
        job.counts.read(), *COUNT_COLUMNS
    )


def test_backfill_and_rebuild_write_same_corrections_to_mirror(spark, odd_dir):
    warehouse = Workspace.holding(spark, odd_dir, "page_view", "postcode_view_count")
    mirror = create_autospec(CatalogTable, instance=True)
    mirrored_writes = []
    mirror.upsert.side_effect = mirror.replace_days.side_effect = (
        lambda df, *days: mirrored_writes.append(
            collect_sorted_rows(df, *COUNT_COLUMNS)
        )
    )
    counts_table = warehouse["postcode_view_count"]
    day = date(2024, 12, 22)
    backfill_late_windows(warehouse, load(spark, odd_dir, "late_topic"), mirror=mirror)
    backfilled_rows = collect_sorted_rows(
        counts_table.read().filter("written_by = 'backfill'"), *COUNT_COLUMNS
    )
    rebuild_days(warehouse, day, day, mirror=mirror)
    rebuilt_rows = collect_sorted_rows(counts_table.read([day]), *COUNT_COLUMNS)
    assert (
        backfilled_rows
        and rebuilt_rows
        and mirrored_writes == [backfilled_rows, rebuilt_rows]
    )
