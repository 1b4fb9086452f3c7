"""Deduplicate lines across documents, without shuffling any text to find the duplicates.

Only 128-bit line hashes are shuffled. They are range-partitioned and sorted by hash, document and position, so a
single pass sees each line's earliest document first, and hot keys are spread across many tasks. The result is a
small bitmap per document, which can be persisted and applied wherever the text is stored.

Texts are split on line feeds. A line's deduplication *key* is the line with leading and trailing ASCII whitespace
stripped and A-Z lowercased. Lines whose key has at least ``min_length`` code points are kept only in the smallest
``doc_id`` containing that key. Repeats within that document are preserved.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from viewtally.llm.arrays import Batches, rebatch_by_size, mark_run_starts
from viewtally.llm.frames import drop_null_ids, select_id_and_text, wrap_rows_in_struct
from viewtally.operators.scaling import join_lookup, materialise_as_parquet

MIN_LENGTH = 10
_SLICE_BYTES = 4 * 2**20
_MAX_CODE_POINT_BYTES = 4

_DOCUMENT_KEY = ["doc_id", "text_hash"]
_HASHED_DOCUMENT_SCHEMA = "doc_id long, text_hash long, n_lines long, lines array<struct<high long, low long, position int>>"
_VERDICT_SCHEMA = (
    "high long, low long, position int, doc_id long, text_hash long, at_edge boolean"
)


def build_keep_bitmaps(docs_df: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_lines``, ``n_dropped`` and ``keep`` (see ``encode_bitmap``) per document.

    A null or empty text counts as one empty line. Texts and lines may be any length. Rows with a null id are dropped.
    Rows that share an id are not deduplicated against each other, and each distinct text among them gets one bitmap.
    Other columns are ignored regardless of name. Empty input produces an empty result.
    """
    texts_df = drop_null_ids(select_id_and_text(docs_df)).withColumn(
        "text_hash", F.xxhash64("text")
    )
    hashed_df = materialise_as_parquet(
        texts_df.mapInArrow(
            lambda batches: _hash_lines(batches, min_length), _HASHED_DOCUMENT_SCHEMA
        )
    )
    duplicates_df = _find_duplicate_lines(
        hashed_df.select(F.inline("lines"), *_DOCUMENT_KEY)
    )

    # Union the document rows with their duplicate lines so that a single aggregation covers both.
    combined_df = duplicates_df.unionByName(
        hashed_df.drop("lines"), allowMissingColumns=True
    )
    per_document_df = combined_df.groupBy(*_DOCUMENT_KEY).agg(
        F.max("n_lines").alias("n_lines"),
        F.sort_array(F.collect_set("position")).alias("dropped"),
    )
    return per_document_df.select(
        *_DOCUMENT_KEY,
        "n_lines",
        F.size("dropped").cast("bigint").alias("n_dropped"),
        F.arrow_udf(_encode_bitmaps, "binary")("dropped", "n_lines").alias("keep"),
    )


def apply_bitmaps(docs_df: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each row with a non-null id as a ``row`` struct, plus ``n_lines``, ``n_dropped`` and ``kept_text``.

    A text with no matching bitmap, such as one modified after the bitmaps were built, is unchanged and has null counts.
    """
    text = F.col("row.text").cast("string")
    wrapped_df = wrap_rows_in_struct(docs_df).withColumn("text_hash", F.xxhash64(text))
    # Avoid serializing texts to Python when they have no lines to drop.
    filtered_text = F.arrow_udf(_filter_lines, "string")(
        F.when(F.col("n_dropped") > 0, text), "keep"
    )
    joined_df = join_lookup(wrapped_df, bitmaps, _DOCUMENT_KEY, "left")
    return joined_df.select(
        "row",
        "n_lines",
        "n_dropped",
        F.coalesce(filtered_text, text).alias("kept_text"),
    )


def drop_duplicate_lines(docs_df: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove cross-document duplicate lines and recompute ``n_chars``, if present, for modified documents.

    All rows with a non-null id are kept, including duplicate rows and rows left empty. Null texts stay null, and all
    other columns are unchanged.
    """
    deduplicated_df = apply_bitmaps(
        docs_df, build_keep_bitmaps(docs_df, min_length).filter("n_dropped > 0")
    )
    row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs_df.columns:
        row = row.withField("n_chars", _updated_char_count(docs_df))
    return deduplicated_df.select(row.alias("row")).select("row.*")


def encode_bitmap(dropped: Iterable[int], n_lines: int) -> bytes:
    """Encode a bitmap with 0s at the sorted ``dropped`` positions as alternating varint run lengths, 1s first."""
    run_lengths, next_position = [], 0
    for position in dropped:
        if run_lengths and position == next_position:
            run_lengths[-1] += 1
        else:
            run_lengths += [position - next_position, 1]
        next_position = position + 1
    encoded = bytearray()
    for run_length in [*run_lengths, n_lines - next_position]:
        while run_length >= 0x80:
            encoded.append(run_length & 0x7F | 0x80)
            run_length >>= 7
        encoded.append(run_length)
    return bytes(encoded)


def decode_kept_spans(bitmap: bytes) -> list[slice]:
    """Decode a run-length encoded bitmap into slices of the lines to keep."""
    run_lengths, run_length, shift = [], 0, 0
    for byte in bitmap:
        run_length = run_length | (byte & 0x7F) << shift
        shift = shift + 7
        if byte < 0x80:
            run_lengths.append(run_length)
            run_length = shift = 0
    offsets = list(accumulate(run_lengths, initial=0))
    return list(map(slice, offsets[::2], offsets[1::2]))


def _updated_char_count(docs_df: DataFrame) -> Column:
    length = F.char_length("kept_text").cast(docs_df.schema["n_chars"].dataType)
    return F.when(F.col("n_dropped") > 0, length).otherwise(F.col("row.n_chars"))


def _hash_lines(batches: Batches, min_length: int) -> Iterator[pa.RecordBatch]:
    fast_path_min_bytes = min_length * _MAX_CODE_POINT_BYTES
    for batch in rebatch_by_size(batches, _SLICE_BYTES):
        digests = []
        positions = []
        offsets = [0]
        n_lines = []
        for text in batch["text"].cast(pa.large_binary()).fill_null(b"").to_pylist():
            # bytes.lower and bytes.strip only affect ASCII characters.
            lines = text.lower().split(b"\n")
            for position, key in enumerate(map(bytes.strip, lines)):
                if (
                    len(key) >= fast_path_min_bytes
                    or len(key.decode(errors="replace")) >= min_length
                ):
                    digests.append(xxh3_128_digest(key))
                    positions.append(position)
            offsets.append(len(positions))
            n_lines.append(len(lines))
        hash_halves = np.frombuffer(b"".join(digests), "<i8")
        keys = pa.StructArray.from_arrays(
            [hash_halves[::2], hash_halves[1::2], pa.array(positions, pa.int32())],
            ["high", "low", "position"],
        )
        batch_with_counts = batch.select(_DOCUMENT_KEY).append_column(
            "n_lines", pa.array(n_lines, pa.int64())
        )
        yield batch_with_counts.append_column(
            "lines", pa.ListArray.from_arrays(offsets, keys)
        )


def _find_duplicate_lines(lines_df: DataFrame) -> DataFrame:
    """Return the document key and ``position`` of every line whose key also occurs in a smaller ``doc_id``."""
    sort_columns = ["high", "low", "doc_id", "position"]
    sorted_df = lines_df.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    candidates_df = materialise_as_parquet(
        sorted_df.mapInArrow(_scan_sorted_lines, _VERDICT_SCHEMA)
    )

    boundary_df = candidates_df.filter("at_edge")
    min_doc_ids_df = boundary_df.groupBy("high", "low").agg(
        F.min("doc_id").alias("owner")
    )
    boundary_duplicates_df = boundary_df.join(min_doc_ids_df, ["high", "low"]).filter(
        "doc_id > owner"
    )
    return (
        candidates_df.filter("NOT at_edge")
        .unionByName(boundary_duplicates_df.drop("owner"))
        .select(*_DOCUMENT_KEY, "position")
    )


def _scan_sorted_lines(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield lines whose key occurs in an earlier document within one sorted range partition.

    The first and last keys may span adjacent partitions. The first key's apparent non-duplicates and one row for the
    last key are therefore also emitted, flagged as ``at_edge``, to be resolved across partitions afterwards.
    """
    carryover, first_key = [], None
    for batch in filter(len, batches):
        batch = pa.concat_batches([*carryover, batch])
        high, low, doc_id = (
            batch[column].to_numpy() for column in ("high", "low", "doc_id")
        )
        first_key = first_key or (high[0], low[0])
        group_starts = np.maximum.accumulate(
            np.where(mark_run_starts(high, low), np.arange(len(batch)), 0)
        )
        is_duplicate = doc_id != doc_id[group_starts]
        should_emit = is_duplicate | ((high == first_key[0]) & (low == first_key[1]))
        yield batch.append_column("at_edge", pa.array(~is_duplicate)).filter(
            should_emit
        )
        carryover = [batch.take(group_starts[-1:])]
    for row in carryover:
        yield row.append_column("at_edge", pa.array([True]))


def _encode_bitmaps(dropped: pa.Array, n_lines: pa.Array) -> pa.Array:
    return pa.array(
        map(encode_bitmap, dropped.to_pylist(), n_lines.to_pylist()), pa.binary()
    )


def _filter_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    def filter_text(text: bytes | None, bitmap: bytes | None) -> bytes | None:
        if text is None:
            return None
        lines = text.split(b"\n")
        return b"\n".join(
            line for span in decode_kept_spans(bitmap) for line in lines[span]
        )

    text_iter = (text.as_py() for text in texts.cast(pa.large_binary()))
    return pa.array(map(filter_text, text_iter, bitmaps.to_pylist()), pa.binary()).view(
        pa.string()
    )
