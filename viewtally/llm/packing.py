"""Best-fit bin packing of documents into training sequences, planned from a histogram of their lengths.

Pieces of equal length are interchangeable, so best-fit decreasing only needs the count for each length.
The plan is a list of slot allocations whose size depends on the sequence length, not the corpus size. Each piece
is then assigned a slot by its rank among pieces of the same length.
"""

import json
import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtally.llm.arrays import (
    Batches,
    from_byte_buffer,
    rebatch_by_size,
    lengths_to_offsets,
    concat_ranges,
)
from viewtally.llm.frames import select_id_and_text
from viewtally.llm.tokenizing import SLICE_BYTES, broadcast_encoder
from viewtally.operators.scaling import materialise_as_parquet
from viewtally.sources.literals import create_literal_df

SEQUENCE_LENGTH = 2048
TOKENS_PER_SALT = 2**16
MAX_SALTS = 2**20

_PIECE = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_ID_TYPE = np.dtype("<u4")


class SlotAllocation(NamedTuple):
    """``pieces`` slots of one length in consecutive sequences, ``per_sequence`` each, starting at ``first_offset``."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _OpenSequences(NamedTuple):
    room: int
    first: int
    number: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize, split and pack documents. Returns ``cut_into_pieces`` rows with ``sequence_id`` and ``offset``."""
    return place_pieces(
        cut_into_pieces(docs, tokenizer_path, end_id, sequence_length), sequence_length
    )


def cut_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result into pieces of at most ``sequence_length`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). Only a document's first piece can be shorter than a sequence.

    Every row is treated as a document, including duplicates and rows with a null id. A null or empty text produces
    only the end id, and long texts are not truncated. Other columns are ignored regardless of name. Empty input
    produces empty output.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)

    def tokenize_and_split(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, SLICE_BYTES):
            ids, offsets = encoder.value.encode(batch["text"])
            token_counts = np.diff(offsets)
            piece_counts = -(-token_counts // sequence_length)
            doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            end = (
                token_counts[doc_idx]
                - (piece_counts[doc_idx] - 1 - piece_idx) * sequence_length
            )
            start = np.maximum(end - sequence_length, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": from_byte_buffer(
                        ids.astype(_ID_TYPE),
                        lengths_to_offsets(end - start) * _ID_TYPE.itemsize,
                        pa.binary(),
                    ),
                }
            )

    return select_id_and_text(docs).mapInArrow(tokenize_and_split, _PIECE)


def plan_slots(
    histogram: Mapping[int, int], sequence_length: int
) -> list[SlotAllocation]:
    """Build a best-fit decreasing packing plan for ``histogram[length]`` pieces of each length.

    Consecutive sequences with the same layout are filled as one run. The plan size is bounded because each length
    splits at most one run, into three, and a sequence holds fewer than ``sqrt(2 * sequence_length)`` distinct lengths.
    """
    if not all(0 < length <= sequence_length for length in histogram):
        raise ValueError(f"every piece must have from 1 to {sequence_length} tokens")
    plan, open_runs, total_sequences = [], [], 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while remaining := count - rank:
            best_fit_idx = bisect_left(open_runs, (length,))
            if best_fit_idx < len(open_runs):
                capacity, run_start, run_size = open_runs.pop(best_fit_idx)
            else:
                capacity = sequence_length
                run_start = total_sequences
                run_size = -(-remaining // (sequence_length // length))
                total_sequences += run_size
            # Once a sequence receives a piece, it remains the best fit for this length until it runs out of capacity.
            per_sequence = min(capacity // length, remaining)
            num_filled = min(run_size, remaining // per_sequence)
            plan.append(
                SlotAllocation(
                    length,
                    rank,
                    num_filled * per_sequence,
                    run_start,
                    per_sequence,
                    sequence_length - capacity,
                )
            )
            rank += num_filled * per_sequence
            insort(
                open_runs,
                _OpenSequences(capacity - per_sequence * length, run_start, num_filled),
            )
            if num_filled < run_size:
                insort(
                    open_runs,
                    _OpenSequences(
                        capacity, run_start + num_filled, run_size - num_filled
                    ),
                )
    return plan


def place_pieces(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``, preserving other columns.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Pieces of equal length are assigned slots
    in id hash order, which shuffles the corpus independently of the Spark configuration.
    """
    spark = pieces.sparkSession
    pieces = materialise_as_parquet(pieces.drop("sequence_id", "offset"))
    histogram = dict(pieces.groupBy("length").count().take(sequence_length + 1))
    plan = (
        allocation._asdict() for allocation in plan_slots(histogram, sequence_length)
    )
    allocations = create_literal_df(
        spark, plan, ", ".join(f"{field} bigint" for field in SlotAllocation._fields)
    )

    slot_idx = "(rank - first_rank)"
    return (
        _rank_within_length(pieces, histogram)
        .join(F.broadcast(allocations), "length")
        .filter(f"{slot_idx} BETWEEN 0 AND pieces - 1")
        .selectExpr(
            "row.*",
            f"first_sequence + {slot_idx} div per_sequence AS sequence_id",
            f"first_offset + {slot_idx} % per_sequence * length AS offset",
        )
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with concatenated ``ids`` plus ``doc_ids`` and ``lengths`` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank pieces within each length, returning ``length``, ``rank`` and the original columns as a ``row`` struct.

    To avoid skew, each length is salted in proportion to its token count. Even if full-length pieces make up most of
    the corpus, the salted groups are small enough to spread evenly across tasks.
    """
    token_counts = (
        length * histogram.get(length, 0)
        for length in range(max(histogram, default=0) + 1)
    )
    salts_by_length = [
        min(math.ceil(count / TOKENS_PER_SALT), MAX_SALTS) for count in token_counts
    ]
    num_salts = F.from_json(F.lit(json.dumps(salts_by_length)), "array<bigint>")[
        F.col("length").cast("int")
    ]
    piece_hash = F.xxhash64("doc_id", "piece")
    salted = pieces.select(
        "length",
        F.pmod(piece_hash, F.lit(num_salts)).alias("salt"),
        piece_hash.alias("lot"),
        F.expr("struct(*) row"),
    )
    salt_window = Window.partitionBy("length").orderBy("salt")
    rank_offset = F.sum("count").over(salt_window) - F.col("count")
    rank_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", rank_offset.alias("before"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("lot")
    )
    return (
        salted.withColumn("number", row_number)
        .join(rank_offsets, ["length", "salt"])
        .selectExpr("length", "before + number - 1 AS rank", "row")
    )
