"""Compact small raw files into groups that roll over by size, and at least every few checkpoints.

A *cycle* is the set of files in one folder and one checkpoint range. Its files are appended to a group in order
until the group reaches the target size or the cycle ends. Each group boundary depends on all preceding files, and
one cycle may hold most of the archive, so the sorted files are split into blocks and processed in three steps:

1. for each block, compute the size of its trailing open group for every size that could be carried into it;
2. scan these summaries (one row per block) in order to find files whose group started in an earlier block;
3. shuffle each file to the block where its group starts, and concatenate each block's contents in one pass.

Only the last step shuffles file contents. The UDFs are nested so that Spark serialises them by value and executors
do not need this package installed.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.functions.times import slot
from viewtally.operators.ordered import BLOCK_COLUMN, in_blocks
from viewtally.operators.scaling import join_lookup

_ORDER = ["folder", "checkpoint_no", "file_id"]


def concatenate_small_files(
    files: DataFrame, group_bytes: int = 1_024, checkpoints_per_cycle: int = 5
) -> DataFrame:
    """Return one row per group with its first file, folder, file count, byte count and text concatenated in order.

    Files with null text are treated as empty.
    """
    if group_bytes < 1 or checkpoints_per_cycle < 1:
        raise ValueError(
            "the group size and the number of checkpoints must be positive"
        )
    cycle = F.concat_ws(" ", slot("checkpoint_no", checkpoints_per_cycle), "folder")
    file_size = F.expr("coalesce(octet_length(file_text), 0L)")
    files = in_blocks(files, _ORDER).withColumns({"cycle": cycle, "bytes": file_size})
    open_groups = _resolve_open_groups(
        _summarise_blocks(files.drop("file_text"), group_bytes), group_bytes
    )

    in_open_group = "last_cycle IS NULL OR cycle = last_cycle AND (checkpoint_no, file_id) <= (last_checkpoint, last_id)"
    assigned_files = join_lookup(files, open_groups, [BLOCK_COLUMN], "left").selectExpr(
        f"if(home IS NOT NULL AND ({in_open_group}), home, {BLOCK_COLUMN}) AS home",
        *_ORDER,
        "cycle",
        "bytes",
        "file_text",
    )
    return _concatenate_groups(
        assigned_files.repartition("home").sortWithinPartitions("home", *_ORDER),
        group_bytes,
    )


def _summarise_blocks(file_sizes: DataFrame, group_bytes: int) -> DataFrame:
    """Return one row per block listing the files that could close its first group.

    For each candidate, ``weight`` is the cumulative weight through that file and ``left_open`` is the resulting size
    of the block's trailing open group. A file's weight is its size capped at ``group_bytes``, except that the last
    file of a cycle always weighs ``group_bytes`` so that it closes its group.
    """

    def summarise_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([(column, "ascending") for column in _ORDER])
        cycles = block["cycle"]
        is_cycle_end = np.append(
            pc.not_equal(cycles[1:], cycles[:-1]).to_numpy(), False
        )
        weights = np.where(
            is_cycle_end,
            group_bytes,
            np.minimum(block["bytes"].to_numpy(), group_bytes),
        )
        end_offsets, row_indices = np.unique(np.cumsum(weights), return_index=True)
        # Use pointer jumping to map each possible group boundary to the last boundary it leads to in this block.
        next_boundary = np.searchsorted(end_offsets, end_offsets + group_bytes)
        last_boundary = np.where(
            next_boundary < len(end_offsets), next_boundary, np.arange(len(end_offsets))
        )
        for _ in range(len(end_offsets).bit_length()):
            last_boundary = last_boundary[last_boundary]
        num_candidates = np.searchsorted(end_offsets, group_bytes) + 1
        summary = {
            BLOCK_COLUMN: block[BLOCK_COLUMN][:1],
            "first_cycle": cycles[:1],
            "last_cycle": cycles[-1:],
            "total": end_offsets[-1:],
            "weight": [end_offsets[:num_candidates]],
            "left_open": [
                end_offsets[-1] - end_offsets[last_boundary[:num_candidates]]
            ],
            "checkpoint_no": [
                block["checkpoint_no"].to_numpy()[row_indices[:num_candidates]]
            ],
            "file_id": [block["file_id"].to_numpy()[row_indices[:num_candidates]]],
        }
        return pa.table(summary)

    array_fields = ", ".join(
        f"{name} array<bigint>"
        for name in ("weight", "left_open", "checkpoint_no", "file_id")
    )
    schema = f"{BLOCK_COLUMN} int, first_cycle string, last_cycle string, total bigint, {array_fields}"
    return file_sizes.groupBy(BLOCK_COLUMN).applyInArrow(summarise_block, schema)


def _resolve_open_groups(summaries: DataFrame, group_bytes: int) -> DataFrame:
    """For each block that continues an open group, return the group's starting block (``home``) and last file.

    The last file is null if the group does not close within the block. The summaries stream through a single task,
    which is safe because the number of blocks is bounded.
    """
    fields = {
        BLOCK_COLUMN: "int32",
        "home": "int32",
        "last_cycle": "string",
        "last_checkpoint": "int64",
        "last_id": "int64",
    }

    def scan_summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_groups = []
        start_block = None
        open_bytes = 0
        cycle = None
        for block in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            open_group = {BLOCK_COLUMN: block[BLOCK_COLUMN], "home": start_block}
            if start_block is not None and block["first_cycle"] == cycle:
                open_groups.append(open_group)
            else:
                start_block, open_bytes = block[BLOCK_COLUMN], 0
            close_index = np.searchsorted(block["weight"], group_bytes - open_bytes)
            cycle = block["last_cycle"]
            if close_index == len(block["weight"]):
                open_bytes += block["total"]
                continue
            last_file = {
                "last_checkpoint": block["checkpoint_no"][close_index],
                "last_id": block["file_id"][close_index],
            }
            open_group.update(last_file, last_cycle=block["first_cycle"])
            # A zero-byte open group has only empty files or no files yet. Either way it can start in this block.
            start_block = block[BLOCK_COLUMN]
            open_bytes = block["left_open"][close_index]
        yield pa.RecordBatch.from_pylist(open_groups, pa.schema(fields))

    schema = f"{BLOCK_COLUMN} int, home int, last_cycle string, last_checkpoint bigint, last_id bigint"
    return (
        summaries.repartition(1)
        .sortWithinPartitions(BLOCK_COLUMN)
        .mapInArrow(scan_summaries, schema)
    )


def _concatenate_groups(sorted_files: DataFrame, group_bytes: int) -> DataFrame:
    """Merge sorted files into groups, starting from one group per file.

    The last group of an Arrow batch may still be open, so it is prepended to the next batch.
    """

    def merge_groups(groups: pa.RecordBatch) -> pa.RecordBatch:
        key_changes = (
            pc.not_equal(groups[name][1:], groups[name][:-1])
            for name in ("home", "cycle")
        )
        must_close = np.append(
            pc.or_(*key_changes).to_numpy(zero_copy_only=False), True
        )
        weights = np.where(must_close, group_bytes, groups["byte_count"].to_numpy())
        end_offsets = np.cumsum(weights)
        next_boundary = (
            np.searchsorted(end_offsets, end_offsets - weights + group_bytes) + 1
        ).tolist()
        boundaries = [0]
        while boundaries[-1] < len(next_boundary):
            boundaries.append(next_boundary[boundaries[-1]])

        start_indices = np.array(boundaries[:-1])
        first_values = {
            name: groups[name].take(start_indices)
            for name in ("home", "cycle", "first_file_id", "folder")
        }
        sums = {
            name: np.add.reduceat(groups[name].to_numpy(), start_indices)
            for name in ("file_count", "byte_count")
        }
        texts = groups["file_text"]
        concatenated = pc.binary_join(
            pa.ListArray.from_arrays(boundaries, texts), pa.scalar("", texts.type)
        )
        return pa.record_batch(
            first_values | sums | {"file_text": concatenated}, schema=groups.schema
        )

    def merge_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in filter(len, batches):
            groups = merge_groups(pa.concat_batches([*carryover, batch]))
            yield groups[:-1]
            carryover = [groups[-1:]]
        yield from carryover

    single_file_groups = sorted_files.selectExpr(
        "home",
        "cycle",
        "file_id AS first_file_id",
        "folder",
        "1L AS file_count",
        "bytes AS byte_count",
        "coalesce(file_text, '') AS file_text",
    )
    return single_file_groups.mapInArrow(merge_batches, single_file_groups.schema).drop(
        "home", "cycle"
    )
