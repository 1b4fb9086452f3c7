r"""Format conversations for training using vectorized byte operations.

With the default template, a conversation is rendered as::

    <turn>user<says>What does <\/turn> mean?</turn>
    <turn>assistant<says>It ends a turn.</turn>

Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of any
marker. This prevents turn injection, and removing the escape characters restores the original text.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import batched, groupby, permutations
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.llm.arrays import (
    Batches,
    to_byte_buffer,
    from_byte_buffer,
    rebatch_by_size,
    rebatch_by_group,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
)
from viewtally.operators.ordered import BLOCK_COLUMN, with_running_aggregates
from viewtally.operators.scaling import join_lookup, materialise, size_in_bytes

PART_BYTES = 4 * 2**20

_FORMATTED_SCHEMA = "conv_id long, part long, n_turns long, text string, loss_spans array<struct<start long, end long>>"
_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_TURN_ORDER = ["unnumbered", "turn", "role", "text"]
_ESCAPE = "\\"
_SLICE_BYTES = 2**20
_TURN_OVERHEAD_BYTES = 32
_DIGESTS_PER_BATCH = 1_024


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, text, ``closing`` and a newline.

    All markers must start with the same character, which must not appear elsewhere in them. This prevents accidental
    markers at the boundary between a text and a marker. The loss mask covers the texts of ``trained_role``.
    """

    opening: str = "<turn>"
    separator: str = "<says>"
    closing: str = "</turn>"
    trained_role: str = "assistant"

    def __post_init__(self):
        prefix = re.escape(self.opening[:1])
        is_well_formed = all(
            re.fullmatch(rf"(?!\\|\n){prefix}[^{prefix}\\\n]+", marker)
            for marker in self.markers
        )
        has_prefix_conflict = any(
            marker.startswith(other) for marker, other in permutations(self.markers, 2)
        )
        if (
            not is_well_formed
            or has_prefix_conflict
            or not "".join(self.markers).isascii()
        ):
            raise ValueError(
                "markers must be distinct ASCII without backslashes, with a first character of their own"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.opening, self.separator, self.closing

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the original, unescaped role and text of each turn."""
        for turn in formatted.split(f"{self.closing}\n")[:-1]:
            role, text = turn.removeprefix(self.opening).split(self.separator)
            yield unescape(role), unescape(text)


def unescape(escaped: str) -> str:
    return re.sub(r"(?s)\\(.)", r"\1", escaped) if _ESCAPE in escaped else escaped


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one text and loss mask per conversation.

    Returns ``conv_id``, ``part``, ``n_turns``, ``text``, ``loss_spans`` (half-open code point ranges in the text) and
    ``is_whole``. Conversations larger than ``part_bytes`` are split at turn boundaries into parts of roughly that
    size and formatted in parallel. Concatenating them in ascending ``part`` order gives the full text.

    Turns are sorted by ``turn`` (nulls last), then by role and text. Duplicate rows count as separate turns. Null
    roles and texts are treated as empty, a single turn is never split, and rows with a null ``conv_id`` are dropped.
    Other columns are ignored regardless of name. Empty input produces an empty result.
    """
    turns_df = turns_df.filter("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn IS NULL AS unnumbered",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    size_expr = (
        f"bigint(octet_length(role)) + octet_length(text) + {_TURN_OVERHEAD_BYTES}"
    )
    conv_stats_df = turns_df.groupBy("conv_id").agg(
        F.expr(f"(sum({size_expr}) - 1) div {part_bytes} + 1 AS parts"),
        F.expr("double(min(turn)) AS first_turn"),
        F.expr("double(max(turn)) + 1 AS end_turn"),
    )
    oversized_df = materialise(conv_stats_df.filter("parts > 1"))
    lookup_bytes = size_in_bytes(oversized_df)

    single_part_df = join_lookup(
        turns_df, oversized_df, ["conv_id"], "left_anti", lookup_bytes
    ).withColumn("part", F.lit(0).cast("bigint"))
    formatted_df = _format_parts(single_part_df, template).withColumn(
        "is_whole", F.lit(True)
    )
    if lookup_bytes:
        block_id = F.expr(
            "coalesce(width_bucket(turn, first_turn, end_turn, parts), parts + 2)"
        )
        bucketed_df = join_lookup(
            turns_df, oversized_df, ["conv_id"], "inner", lookup_bytes
        ).withColumn(BLOCK_COLUMN, block_id)
        offsets_df = with_running_aggregates(
            bucketed_df,
            _TURN_ORDER,
            {"bytes_before": ("sum", size_expr)},
            by=["conv_id"],
        )
        multipart_df = offsets_df.selectExpr(
            *turns_df.columns, f"bytes_before div {part_bytes} AS part"
        )
        formatted_df = formatted_df.union(
            _format_parts(multipart_df, template).withColumn("is_whole", F.lit(False))
        )
    return formatted_df


def compute_round_trip_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse and hash formatted conversations to verify that formatting is lossless and the loss mask is correct.

    Returns, per conversation, ``n_turns``, ``turns_sha256`` (over role, newline, text, newline for each turn),
    ``loss_chars`` and ``loss_sha256`` (over the unescaped text in the loss spans) and ``formatted_chars``. SHA-256
    cannot be parallelized, so the parts of a split conversation are streamed sequentially through a single task.
    """

    def digest_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        parts = (
            part
            for batch in rebatch_by_size(batches, _SLICE_BYTES)
            for part in batch.to_pylist()
        )
        rows = (
            _compute_digest(conv_id, conv_parts, template)
            for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
        )
        for chunk in batched(rows, _DIGESTS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk))

    multipart_df = (
        formatted_df.filter("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return (
        formatted_df.filter("is_whole")
        .mapInArrow(digest_partition, _DIGEST_SCHEMA)
        .union(multipart_df.mapInArrow(digest_partition, _DIGEST_SCHEMA))
    )


def _compute_digest(
    conv_id: int, parts: Iterable[Mapping], template: ChatTemplate
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in template.parse(part["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }


def _format_parts(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    def format_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(
            rebatch_by_size(batches, _SLICE_BYTES), ["conv_id", "part"]
        ):
            yield _assemble_turns(batch, template)

    sorted_df = turns_df.repartition("conv_id", "part").sortWithinPartitions(
        "conv_id", "part", *_TURN_ORDER
    )
    return sorted_df.select("conv_id", "part", "role", "text").mapInArrow(
        format_partition, _FORMATTED_SCHEMA
    )


class _MarkerSegment:
    """A constant template segment, repeated in every turn."""

    def __init__(self, marker: str, n_turns: int):
        self._data = np.frombuffer(marker.encode(), np.uint8)
        self.bytes = self.chars = np.full(n_turns, len(marker))

    def scatter(self, output: np.ndarray, starts: np.ndarray) -> None:
        output[starts[:, None] + np.arange(len(self._data))] = self._data


class _ContentSegment:
    """A template segment populated from a column, with a mask of the bytes that need escaping."""

    def __init__(self, column: pa.Array, template: ChatTemplate):
        self._data, self._offsets = data, offsets = to_byte_buffer(column)
        self._escaped = data == ord(_ESCAPE)
        candidate_starts = np.flatnonzero(data == ord(template.opening[0]))
        remaining_bytes = (
            offsets[np.searchsorted(offsets, candidate_starts, "right")]
            - candidate_starts
        )
        for marker in template.markers:
            match_starts = candidate_starts[remaining_bytes >= len(marker)]
            for i, byte in enumerate(marker.encode()):
                match_starts = match_starts[data[match_starts + i] == byte]
            self._escaped[match_starts + 1] = True

        self._escapes_before = np.searchsorted(np.flatnonzero(self._escaped), offsets)
        self.bytes = np.diff(offsets + self._escapes_before)
        self.chars = pc.utf8_length(column).to_numpy() + np.diff(self._escapes_before)

    def scatter(self, output: np.ndarray, starts: np.ndarray) -> None:
        positions = concat_ranges(
            starts - self._escapes_before[:-1], np.diff(self._offsets)
        ) + np.cumsum(self._escaped)
        output[positions] = self._data
        output[positions[self._escaped] - 1] = ord(_ESCAPE)


def _assemble_turns(turns: pa.RecordBatch, template: ChatTemplate) -> pa.RecordBatch:
    """Compute the output offsets of each turn's segments and copy the segments into a single buffer."""
    segments = [
        _MarkerSegment(template.opening, len(turns)),
        _ContentSegment(turns["role"], template),
        _MarkerSegment(template.separator, len(turns)),
        text_segment := _ContentSegment(turns["text"], template),
        closing_segment := _MarkerSegment(f"{template.closing}\n", len(turns)),
    ]
    byte_offsets = lengths_to_offsets(
        np.column_stack([segment.bytes for segment in segments]).ravel()
    )
    buffer = pa.allocate_buffer(int(byte_offsets[-1]))
    output = np.frombuffer(buffer, np.uint8)
    for i, segment in enumerate(segments):
        segment.scatter(output, byte_offsets[i : -1 : len(segments)])

    part_starts = np.flatnonzero(
        mark_run_starts(turns["conv_id"].to_numpy(), turns["part"].to_numpy())
    )
    part_bounds = np.append(part_starts, len(turns))
    char_offsets = lengths_to_offsets(sum(segment.chars for segment in segments))
    text_ends = (
        char_offsets[1:]
        - closing_segment.chars
        - np.repeat(char_offsets[part_starts], np.diff(part_bounds))
    )
    is_trained_role = pc.equal(turns["role"], template.trained_role).to_numpy(
        zero_copy_only=False
    )
    loss_spans = pa.StructArray.from_arrays(
        [(text_ends - text_segment.chars)[is_trained_role], text_ends[is_trained_role]],
        ["start", "end"],
    )
    return pa.record_batch(
        {
            "conv_id": turns["conv_id"].take(part_starts),
            "part": turns["part"].take(part_starts),
            "n_turns": np.diff(part_bounds),
            "text": from_byte_buffer(
                buffer, byte_offsets[part_bounds * len(segments)], pa.string()
            ),
            "loss_spans": pa.ListArray.from_arrays(
                lengths_to_offsets(is_trained_role)[part_bounds], loss_spans
            ),
        }
    )
