"""Compact the raw archive's small files into a few large files per day."""

import json
import math
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.jobs.table_compaction import TARGET_BYTES
from viewtally.operators.scaling import join_lookup, materialise
from viewtally.sources.literals import create_literal_df
from viewtally.sources.raw_archive import RawArchive


class LineMismatchError(RuntimeError):
    """Raised when a compacted folder does not contain the same lines as its source."""


def compact_lines(
    lines: DataFrame, target: RawArchive, target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Compact lines into the matching folders of another archive, and verify each folder against its source.

    Returns ``line_count``, ``byte_count`` and ``file_count`` per folder, as read back from the target. The source
    is not modified. Folders already in the target are verified but not rewritten, so the job can be rerun after
    a failure or as more days close. Only one row per folder (one per day) is collected to the driver.
    """
    target.open_for_writing()
    source_stats = _collect_content_stats(_compute_folder_stats(lines))
    plan, num_tasks = [], 0
    for folder, (_, byte_count, _) in sorted(source_stats.items()):
        if not target.has_files(folder):
            plan.append(
                {
                    "folder": folder,
                    "first_task": num_tasks,
                    "files": math.ceil(byte_count / target_bytes),
                }
            )
            num_tasks += plan[-1]["files"]
    if plan:
        # Use one task per output file. If the input has line numbers, duplicate lines are also spread across tasks.
        plan_df = create_literal_df(
            lines.sparkSession, plan, "folder string, first_task int, files int"
        )
        lines_with_plan = join_lookup(
            lines, plan_df, ["folder"], lookup_bytes=len(json.dumps(plan))
        )
        partition_id = F.col("first_task") + F.pmod(
            F.xxhash64(*lines.columns), "files"
        ).cast("int")
        target.write(
            lines_with_plan.repartitionById(num_tasks, partition_id), uuid.uuid4().hex
        )
    target_stats = materialise(
        _compute_folder_stats(
            target.lines().filter(F.col("folder").isin(list(source_stats)))
        )
    )
    if mismatched := sorted(
        folder
        for folder, _ in source_stats.items()
        - _collect_content_stats(target_stats).items()
    ):
        raise LineMismatchError(
            f"the compacted files of {', '.join(mismatched)} differ from their source"
        )
    return target_stats.drop("checksum")


def _compute_folder_stats(lines: DataFrame) -> DataFrame:
    """Compute each folder's size and an order-independent checksum that is sensitive to duplicate lines."""
    return lines.groupBy("folder").agg(
        F.expr("count(*) AS line_count"),
        F.expr("sum(octet_length(line) + 1) AS byte_count"),
        F.expr("sum(CAST(xxhash64(line) AS decimal(28, 0))) AS checksum"),
        F.expr("count(DISTINCT file) AS file_count"),
    )


def _collect_content_stats(folder_stats: DataFrame) -> dict[str, tuple]:
    return {row.folder: row[1:] for row in folder_stats.drop("file_count").collect()}
