"""Compact the small files written by micro-batches into a few large files per day partition."""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.operators.scaling import join_lookup
from viewtally.session import run_concurrently
from viewtally.sources.keyed_table import KeyedTable
from viewtally.sources.literals import create_literal_df
from viewtally.sources.table import Rewrite, Table
from viewtally.sources.warehouse import Warehouse

TARGET_BYTES = 128 * 2**20
_PLAN_ROW_BYTES = 32


class RowMismatchError(RuntimeError):
    """Raised when compacted files do not contain the same rows as their source files."""


def plan_compaction(
    table: Table, days: Iterable[date] | None = None, target_bytes: int = TARGET_BYTES
) -> Rewrite:
    """Plan a rewrite of the folders with small files, for days that have more than one such file.

    Folders whose files average at least half the target size are skipped, to avoid repeatedly rewriting a growing
    partition. Rows appended after this call are unaffected, even on the same days.
    """
    candidates_by_day = defaultdict(list)
    for folder in table.folders(days):
        sizes = table.file_sizes(folder)
        if 2 * sum(sizes) < target_bytes * len(sizes):
            candidates_by_day[table.day_of(folder)] += [folder] * len(sizes)
    source_folders = sorted(
        {
            folder
            for files in candidates_by_day.values()
            if len(files) > 1
            for folder in files
        }
    )
    return Rewrite(
        table,
        source_folders,
        lambda: _stage_and_verify(table, source_folders, target_bytes),
    )


def compact_past_days(
    warehouse: Warehouse, before: date, target_bytes: int = TARGET_BYTES
) -> dict[str, list[date]]:
    """Compact the days earlier than ``before`` in every append-only table, and return the rewritten days per table.

    Compaction is a regular writer: see ``sources/table.py`` for where it can run concurrently with a streaming job.
    """
    rewritten = {}
    for name, table in warehouse.tables().items():
        if table.layout.day and not isinstance(table, KeyedTable):
            folders = plan_compaction(
                table, [day for day in table.days() if day < before], target_bytes
            ).run()
            if folders:
                rewritten[name] = sorted(set(map(table.day_of, folders)))
    return rewritten


def file_sizes_per_day(table: Table, folders: Iterable[str]) -> dict[date, list[int]]:
    sizes = defaultdict(list)
    for folder in folders:
        sizes[table.day_of(folder)] += table.file_sizes(folder)
    return dict(sizes)


def _stage_and_verify(table: Table, folders: list[str], target_bytes: int) -> list[str]:
    """Stage and verify compacted files. Small files inflate the size estimate, so retry if the output is too small."""
    sizes = file_sizes_per_day(table, folders)
    while True:
        files_per_day = {
            day: min(math.ceil(sum(files) / target_bytes), len(files))
            for day, files in sizes.items()
        }
        staged = table.stage(
            _dealt_into_files(table, folders, files_per_day), regroup=False
        )
        sizes = file_sizes_per_day(table, staged)
        if all(
            len(files) <= 1 + 2 * sum(files) / target_bytes for files in sizes.values()
        ):
            break
        table.unstage(staged)
    before, after = run_concurrently(
        table.spark,
        lambda: _checksum(table.scan(folders)),
        lambda: _checksum(table.scan(staged)),
    )
    if before != after:
        table.unstage(staged)
        raise RowMismatchError(
            f"the compacted files of {table.path} differ from their source, which was kept"
        )
    return staged


def _dealt_into_files(
    table: Table, folders: list[str], files_per_day: Mapping[date, int]
) -> DataFrame:
    """Repartition to one task per output file, hashing on source file and row index so that duplicates spread too."""
    plan, num_tasks = [], 0
    for day, num_files in files_per_day.items():
        plan.append(
            {"_day": day.isoformat(), "_first_task": num_tasks, "_files": num_files}
        )
        num_tasks += num_files
    day = f"greatest(least({table.layout.day[0]}, DATE '{date.max}'), DATE '{date.min}') AS _day"
    source_df = table.scan(
        folders, day, "xxhash64(_metadata.file_path, _metadata.row_index) AS _lot"
    )
    plan_df = create_literal_df(
        table.spark, plan, "_day date, _first_task int, _files int"
    )
    rows_with_plan = join_lookup(
        source_df, plan_df, ["_day"], lookup_bytes=len(plan) * _PLAN_ROW_BYTES
    )
    return rows_with_plan.repartitionById(
        num_tasks, F.expr("_first_task + int(pmod(_lot, _files))")
    )


def _checksum(df: DataFrame) -> tuple:
    """Return the row count and an order-independent checksum that is sensitive to duplicate rows."""
    return tuple(
        df.selectExpr("count(*)", "sum(CAST(xxhash64(*) AS decimal(28, 0)))").first()
    )
