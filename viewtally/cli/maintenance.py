"""Commands that repair, compact, expire and copy the output of the streaming jobs."""

from argparse import Namespace
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from viewtally import schemas
from viewtally.cli import options
from viewtally.cli.options import (
    CATALOG_PATH_OPTION,
    DAY_RANGE_OPTIONS,
    MIRROR_CATALOG_OPTION,
    RAW_PATH_OPTION,
    WAREHOUSE_OPTION,
    WINDOW_OPTION,
    day,
    option,
    open_topic_from_args,
)
from viewtally.functions.times import at
from viewtally.jobs import archive, count_logs, erasure, export
from viewtally.jobs.backfill import backfill_late_windows, rebuild_days
from viewtally.jobs.raw_compaction import compact_lines
from viewtally.jobs.table_compaction import TARGET_BYTES, compact_past_days
from viewtally.sources.catalog import PUBLISHED_COLUMNS, CatalogTable
from viewtally.sources.raw_archive import RawArchive
from viewtally.sources.warehouse import Warehouse

CATALOG_TABLE = (
    option("table", choices=PUBLISHED_COLUMNS),
    option("--catalog", required=True, help="name of an Iceberg catalog"),
    CATALOG_PATH_OPTION,
)

commands = options.CommandGroup()


@commands.add(
    option("--late-source", required=True, help=options.ADDRESS_HELP),
    options.LATE_TOPIC_OPTION,
    options.CLIENT_SETTING_OPTION,
    WAREHOUSE_OPTION,
    WINDOW_OPTION,
    option(
        "--since",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="skip views diverted before this, in UTC",
    ),
    MIRROR_CATALOG_OPTION,
    CATALOG_PATH_OPTION,
)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Recompute counts from the archive for windows that missed late-arriving views."""
    late_records_df = open_topic_from_args(
        spark, args, args.late_source, args.late_topic
    ).read()
    if args.since:
        late_records_df = late_records_df.filter(
            F.col("arrival_time") >= at(args.since)
        )
    mirror = options.get_mirror_table(spark, args, "postcode_view_count")
    backfill_late_windows(
        Warehouse(spark, args.warehouse),
        late_records_df,
        args.window_length_ms,
        mirror=mirror,
    )


@commands.add(
    WAREHOUSE_OPTION,
    *DAY_RANGE_OPTIONS,
    WINDOW_OPTION,
    MIRROR_CATALOG_OPTION,
    CATALOG_PATH_OPTION,
)
def rebuild_counts(spark: SparkSession, args: Namespace) -> None:
    """Overwrite daily partitions of the count table with counts recomputed from the archive."""
    mirror = options.get_mirror_table(spark, args, "postcode_view_count")
    rebuild_days(
        Warehouse(spark, args.warehouse),
        args.first_day,
        args.last_day,
        args.window_length_ms,
        mirror=mirror,
    )


@commands.add(
    WAREHOUSE_OPTION,
    RAW_PATH_OPTION,
    *DAY_RANGE_OPTIONS,
    option("--force", action="store_true", help="even if views would be lost"),
)
def rebuild_archive(spark: SparkSession, args: Namespace) -> None:
    """Rebuild daily partitions of the typed archive from valid raw records, provided no views would be lost."""
    lines_df = RawArchive(spark, args.raw_path).lines()
    archive.rebuild_from_raw(
        Warehouse(spark, args.warehouse),
        lines_df,
        args.first_day,
        args.last_day,
        args.force,
    )


@commands.add(
    WAREHOUSE_OPTION,
    RAW_PATH_OPTION,
    options.FILE_PREFIX_OPTION,
    option("--users", required=True, help="Parquet with user_id"),
)
def erase_users(spark: SparkSession, args: Namespace) -> None:
    """Erase users from the typed archive and from the raw files."""
    raw_archive = RawArchive(spark, args.raw_path, args.file_prefix)
    result = erasure.erase_users(
        Warehouse(spark, args.warehouse), raw_archive, spark.read.parquet(args.users)
    )
    result.report.groupBy("store").sum().show()
    for path in result.left_to_delete:
        print(f"to complete the erasure, delete {path}")


@commands.add(WAREHOUSE_OPTION, RAW_PATH_OPTION, *DAY_RANGE_OPTIONS)
def repair_archive(spark: SparkSession, args: Namespace) -> None:
    """Restore views missing from the typed archive using the raw files for a date range."""
    lines_df = RawArchive(spark, args.raw_path).lines_between(
        args.first_day, args.last_day
    )
    restored_df = archive.restore_lost_views(Warehouse(spark, args.warehouse), lines_df)
    print(f"restored {restored_df.count()} views")


@commands.add(
    RAW_PATH_OPTION,
    *DAY_RANGE_OPTIONS,
    option("--target-path", required=True, help="root of the compacted files"),
    option(
        "--target-bytes",
        type=int,
        default=TARGET_BYTES,
        help="size of a file (default: %(default)s)",
    ),
    options.FILE_PREFIX_OPTION,
)
def compact_raw(spark: SparkSession, args: Namespace) -> None:
    """Write a compacted copy of the raw files for completed days."""
    lines_df = RawArchive(spark, args.raw_path).lines_between(
        args.first_day, args.last_day
    )
    report_df = compact_lines(
        lines_df,
        RawArchive(spark, args.target_path, args.file_prefix),
        args.target_bytes,
    )
    report_df.orderBy(F.desc("folder")).show(truncate=False)


@commands.add(WAREHOUSE_OPTION, day("--before", "compact the days before this one"))
def compact_tables(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in the daily partitions before a cutoff date."""
    for name, days in compact_past_days(
        Warehouse(spark, args.warehouse), args.before
    ).items():
        print(f"{name}: compacted {len(days)} days")


@commands.add(WAREHOUSE_OPTION, *DAY_RANGE_OPTIONS)
def remove_repeats(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate archived views for a date range and write them to distinct_page_view."""
    warehouse = Warehouse(spark, args.warehouse)
    archive.remove_repeats(
        warehouse, archive.read_days(warehouse, args.first_day, args.last_day)
    )


@commands.add(WAREHOUSE_OPTION, *DAY_RANGE_OPTIONS)
def sketch_users(spark: SparkSession, args: Namespace) -> None:
    """Store mergeable distinct-user sketches per postcode for a date range."""
    warehouse = Warehouse(spark, args.warehouse)
    archive.store_user_sketches(
        warehouse, archive.read_days(warehouse, args.first_day, args.last_day)
    )


@commands.add(
    WAREHOUSE_OPTION,
    day("--first-kept-day", "earlier days are reduced to totals per postcode"),
)
def expire_archive(spark: SparkSession, args: Namespace) -> None:
    """Drop expired partitions from the typed archive, keeping their daily totals."""
    archive.expire_days(Warehouse(spark, args.warehouse), args.first_kept_day)


@commands.add(
    WAREHOUSE_OPTION,
    option(
        "--updates",
        required=True,
        help="Parquet files of whole commits of count updates",
    ),
    option(
        "--increments-from",
        metavar="PATH",
        help="starting counts as Parquet; also log the increments on them",
    ),
)
def log_updates(spark: SparkSession, args: Namespace) -> None:
    """Append count updates to the update log."""
    warehouse = Warehouse(spark, args.warehouse)
    updates_df = spark.read.schema(schemas.COUNT_UPDATE_SCHEMA).parquet(args.updates)
    count_logs.log_updates(warehouse, updates_df)
    if args.increments_from:
        count_logs.append_deltas(
            warehouse,
            spark.read.schema(schemas.COUNT_SCHEMA).parquet(args.increments_from),
            updates_df,
        )


@commands.add(
    WAREHOUSE_OPTION,
    option(
        "--cutoff",
        required=True,
        type=datetime.fromisoformat,
        metavar="TIME",
        help="last commit to fold, in UTC",
    ),
)
def compact_log(spark: SparkSession, args: Namespace) -> None:
    """Compact old commits in the update log into one row per key."""
    count_logs.compact_old_commits(Warehouse(spark, args.warehouse), args.cutoff)


@commands.add(WAREHOUSE_OPTION)
def unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List unreferenced data folders for manual cleanup."""
    for table in Warehouse(spark, args.warehouse).tables().values():
        for folder in table.unused_folders():
            print(folder)


@commands.add(*CATALOG_TABLE, WAREHOUSE_OPTION, *DAY_RANGE_OPTIONS)
def export_table(spark: SparkSession, args: Namespace) -> None:
    """Export a table's rows for a date range to a catalog."""
    target = CatalogTable(spark, args.catalog, args.table)
    export.export_days(
        Warehouse(spark, args.warehouse), target, args.first_day, args.last_day
    )


@commands.add(*CATALOG_TABLE, WAREHOUSE_OPTION)
def import_table(spark: SparkSession, args: Namespace) -> None:
    """Initialize a warehouse table from the corresponding catalog table."""
    source = CatalogTable(spark, args.catalog, args.table)
    export.import_table(
        Warehouse(spark, args.warehouse), args.table, spark.table(source.full_name)
    )
