"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

The *containment* of an item in a document is the fraction of the item's distinct word shingles found in the document.
Fixed-length sketches cannot estimate it when the document is a thousand times longer, so both sides keep their
minimum hashes up to the same *value* instead of the same *count*:

- Items are partitioned by size, in powers of two. Each partition has its own ``k``, and an item's sketch is its
  ``k`` smallest shingle hashes. A document's sketch for the partition is every hash up to the largest of those.
- An item that meets the threshold has a bounded number of missing shingles, so at most that many of its sketch hashes
  can be absent from the document's sketch. ``k`` is about twice that bound for the partition's largest size. There are
  no false negatives, and a common phrase shared with many documents produces few candidates.
- Candidates are verified against the actual words in the task that holds the document. No text is shuffled.

Words are lowercased runs of ASCII letters, digits and non-ASCII characters, so matching is insensitive to case,
whitespace and punctuation.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.llm.arrays import (
    Batches,
    to_byte_buffer,
    rebatch_by_size,
    lengths_to_offsets,
    concat_ranges,
    split_by_size,
    mark_run_starts,
)
from viewtally.llm.frames import (
    drop_null_ids,
    shared,
    select_id_and_text,
    wrap_rows_in_struct,
)
from viewtally.operators.scaling import join_lookup, materialise

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCK_BYTES = 16 * 2**20

_MATCH = "doc_id bigint, item_id bigint, shared_shingles bigint, item_shingles bigint"
_SLICE_BYTES = 2**18
_ITEM_OVERHEAD_BYTES = 32
_MULTIPLIER = 0x9E3779B97F4A7C15
_ONLY_WORDS = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


def find_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return all (document, item) pairs with a containment of at least ``threshold``.

    ``benchmark`` must have ``item_id`` and ``text``. Returns ``doc_id``, ``item_id``, ``shared_shingles``,
    ``item_shingles`` and ``containment``. Items are broadcast in blocks of roughly ``BLOCK_BYTES``, and the
    documents are scanned once per block.

    Texts are never truncated. On either side, texts that are null or shorter than one shingle never match. Documents
    with a null id are dropped, but items with a null id are still searched. Matches are deduplicated. Other columns
    are ignored regardless of name. The result is empty if either input is empty.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts_df = drop_null_ids(select_id_and_text(docs_df))
    match_dfs = [
        _search_block(texts_df, BenchmarkIndex(block, shingle_words, threshold))
        for block in _iter_benchmark_blocks(benchmark)
    ]
    return (
        reduce(DataFrame.union, match_dfs)
        .distinct()
        .selectExpr("*", "shared_shingles / item_shingles AS containment")
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Drop rows whose ``doc_id`` is flagged by ``find_contamination``, preserving all columns.

    Null texts, empty texts and duplicate rows are kept. Rows with a null id are dropped.
    """
    contaminated_ids_df = (
        find_contamination(docs_df, benchmark, shingle_words, threshold)
        .select("doc_id")
        .distinct()
    )
    return join_lookup(
        wrap_rows_in_struct(docs_df), contaminated_ids_df, ["doc_id"], "left_anti"
    ).select("row.*")


@dataclass(frozen=True)
class _SizePartition:
    """Inverted index over the sketches of similarly sized items: sorted hashes and the item index of each."""

    hashes: np.ndarray
    items: np.ndarray

    def hits(
        self, documents: np.ndarray, hashes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (document index, item indices, hit count per item) for each document that overlaps a sketch."""
        in_sketch = hashes <= self.hashes[-1]
        documents = documents[in_sketch]
        hashes = hashes[in_sketch]
        starts = np.searchsorted(self.hashes, hashes, "left")
        lengths = np.searchsorted(self.hashes, hashes, "right") - starts
        for doc_idx in np.unique(documents[lengths > 0]):
            doc_slice = slice(*np.searchsorted(documents, [doc_idx, doc_idx + 1]))
            yield doc_idx, *np.unique(
                self.items[concat_ranges(starts[doc_slice], lengths[doc_slice])],
                return_counts=True,
            )


class BenchmarkIndex:
    """MinHash index over a block of benchmark items. Retains their texts for exact verification."""

    def __init__(self, items: pa.Table, shingle_words: int, threshold: float):
        self._ids = items["item_id"].to_pylist()
        self._texts = items["text"].combine_chunks()
        self._shingle_words = shingle_words
        self._threshold = Fraction(str(threshold))

        item_indices, hashes = _deduplicate_hashes(
            *_hash_shingles(self._texts, shingle_words)
        )
        sizes = np.bincount(item_indices, minlength=len(items))
        ranks = concat_ranges(0, sizes)
        size_bounds = 2 ** np.ceil(np.log2(np.maximum(sizes, 1))).astype(int)
        self._hits_needed = -np.array(
            [self._may_lack(size) for size in sizes.tolist()], int
        )
        self.partitions = []
        for size_bound in np.unique(size_bounds[sizes > 0]).tolist():
            k = 2 * self._may_lack(size_bound) + 1
            in_partition = size_bounds == size_bound
            self._hits_needed[in_partition] += np.minimum(sizes[in_partition], k)
            sketch_indices = np.flatnonzero(in_partition[item_indices] & (ranks < k))
            sketch_indices = sketch_indices[np.argsort(hashes[sketch_indices])]
            self.partitions.append(
                _SizePartition(hashes[sketch_indices], item_indices[sketch_indices])
            )

        # Prefilter on the hash prefix: a single lookup rejects nearly all document hashes before the binary search.
        n_entries = sum(len(partition.hashes) for partition in self.partitions)
        self._table_shift = np.uint64(64 - max(n_entries.bit_length() + 3, 18))
        self._table = np.zeros(2 ** (64 - int(self._table_shift)), bool)
        for partition in self.partitions:
            self._table[partition.hashes >> self._table_shift] = True

    def candidates(self, texts: pa.Array) -> dict[int, list[int]]:
        """Map text indices to the items with enough sketch hits to be candidate matches."""
        doc_indices, hashes = _hash_shingles(texts, self._shingle_words)
        passes_prefilter = self._table[(hashes >> self._table_shift).view(np.int64)]
        doc_indices, hashes = _deduplicate_hashes(
            doc_indices[passes_prefilter], hashes[passes_prefilter]
        )
        candidates_by_doc = defaultdict(list)
        for partition in self.partitions:
            for doc_idx, item_indices, hit_counts in partition.hits(
                doc_indices, hashes
            ):
                if candidate_items := item_indices[
                    hit_counts >= self._hits_needed[item_indices]
                ].tolist():
                    candidates_by_doc[doc_idx] += candidate_items
        return candidates_by_doc

    def matches(
        self, docs: pa.RecordBatch
    ) -> Iterator[tuple[int, int | None, int, int]]:
        """Yield (document id, item id, shared shingle count, item shingle count) for each verified match."""
        for doc_idx, item_indices in self.candidates(docs["text"]).items():
            shingle_sets = [
                set(_iter_shingles(self._texts[item_idx], self._shingle_words))
                for item_idx in item_indices
            ]
            missing_shingles = set().union(*shingle_sets)
            missing_shingles.difference_update(
                _iter_shingles(docs["text"][doc_idx], self._shingle_words)
            )
            for item_idx, item_shingles in zip(item_indices, shingle_sets):
                if (
                    n_missing := len(item_shingles & missing_shingles)
                ) <= self._may_lack(len(item_shingles)):
                    yield docs["doc_id"][doc_idx].as_py(), self._ids[item_idx], len(
                        item_shingles
                    ) - n_missing, len(item_shingles)

    def _may_lack(self, size: int) -> int:
        return size - math.ceil(self._threshold * size)


def _iter_benchmark_blocks(benchmark: DataFrame) -> Iterator[pa.Table]:
    """Yield deduplicated items in blocks with a measured size of at most ``BLOCK_BYTES``, excluding the largest item."""
    items_df = materialise(
        benchmark.select(F.col("item_id").cast("bigint"), "text")
        .filter("text IS NOT NULL")
        .distinct()
    )
    item_bytes = F.octet_length("text") + _ITEM_OVERHEAD_BYTES
    item_hash = F.xxhash64("item_id", "text")
    n_blocks = 1
    while True:
        block_sizes_df = items_df.groupBy(F.pmod(item_hash, F.lit(n_blocks))).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("bytes")
        )
        largest_block_bytes = block_sizes_df.agg(F.max("bytes")).first()[0] or 0
        if largest_block_bytes <= BLOCK_BYTES:
            break
        n_blocks = math.ceil(n_blocks * largest_block_bytes / BLOCK_BYTES)
    for block_id in range(n_blocks):
        yield items_df.filter(F.pmod(item_hash, F.lit(n_blocks)) == block_id).toArrow()


def _search_block(texts_df: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Find matches for one block and materialise them so its broadcast can be unpersisted before the next block."""
    broadcast_index = shared(texts_df.sparkSession, index)

    def search_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, _SLICE_BYTES):
            if matches := list(broadcast_index.value.matches(batch)):
                columns = [pa.array(column, pa.int64()) for column in zip(*matches)]
                yield pa.record_batch(
                    columns,
                    names=["doc_id", "item_id", "shared_shingles", "item_shingles"],
                )

    matches_df = materialise(texts_df.mapInArrow(search_partition, _MATCH))
    broadcast_index.unpersist()
    return matches_df


def _iter_shingles(text: pa.Scalar, shingle_words: int) -> Iterator[tuple[bytes, ...]]:
    words = pc.utf8_lower(text).as_buffer().to_pybytes().translate(_ONLY_WORDS).split()
    return zip(
        *(islice(words, word_offset, None) for word_offset in range(shingle_words))
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and 64-bit hash of every shingle in ``texts``."""
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    data = np.insert(
        np.frombuffer(data.tobytes().translate(_ONLY_WORDS), np.uint8),
        offsets,
        ord(" "),
    ) - ord(" ")
    word_starts = np.flatnonzero((data[:-1] == 0) & (data[1:] != 0)) + 1
    first_word_indices = np.searchsorted(word_starts, offsets + np.arange(len(offsets)))
    text_indices = np.repeat(np.arange(len(texts)), np.diff(first_word_indices))

    word_hashes = _hash_words(data, word_starts)
    n_shingles = max(len(word_hashes) - shingle_words + 1, 0)
    hashes = np.zeros(n_shingles, np.uint64)
    for word_offset in range(shingle_words):
        hashes += word_hashes[word_offset : word_offset + n_shingles]
        hashes *= np.uint64(_MULTIPLIER)
    within_text = (
        text_indices[:n_shingles] == text_indices[len(text_indices) - n_shingles :]
    )
    return text_indices[:n_shingles][within_text], hashes[within_text]


def _hash_words(data: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of each word in a zero-delimited byte buffer."""
    lengths = np.diff(word_starts, append=len(data))
    powers = np.cumprod(np.full(lengths.max(initial=0), _MULTIPLIER, np.uint64))
    hashes = np.empty(len(word_starts), np.uint64)
    for span in split_by_size(lengths, _SLICE_BYTES):
        terms = powers[concat_ranges(0, lengths[span])]
        terms *= data[word_starts[span.start] :][: len(terms)]
        hashes[span] = np.add.reduceat(terms, lengths_to_offsets(lengths[span])[:-1])
    return hashes ^ (hashes >> np.uint64(29))


def _deduplicate_hashes(
    text_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate hashes within each text and sort by text index, then hash."""
    order = np.lexsort((hashes, text_indices))
    order = order[mark_run_starts(text_indices[order], hashes[order])]
    return text_indices[order], hashes[order]
