"""Near-duplicate detection with SimHash fingerprints and an anchor-point similarity join.

Anchors are the codewords of a covering code: every bit string is within the covering radius of one, its *home* anchor.
Each fingerprint is replicated to every anchor within that radius plus the distance threshold, so it can be compared
with each near duplicate at that one's home anchor (Afrati et al., "Fuzzy Joins Using MapReduce", 2012).

Covering all 64 bits would require ten thousand replicas per fingerprint. However, two fingerprints within Hamming
distance 3 differ in at most 1 bit in one of their halves. Each half is therefore covered separately by the Hamming
code of length 31 with one free bit, which has radius 1. This gives 2**28 anchors, 34 replicas and no false negatives.
"""

import json
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from viewtally.llm.arrays import (
    Batches,
    rebatch_by_size,
    rebatch_by_group,
    concat_ranges,
    split_by_size,
    mark_run_starts,
)
from viewtally.llm.frames import drop_null_ids, select_id_and_text, wrap_rows_in_struct
from viewtally.operators.components import find_connected_components
from viewtally.operators.scaling import join_lookup, materialise

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
ROWS_PER_SLICE = 1_024
COMMON_HALF_ROWS = 32

_LARGEST_DISTANCE = 5
_HALF_BITS = 32
_CHECK_BITS = 5
_COVERING_RADIUS = 1
_SLICE_BYTES = 4 * 2**20
_HASHES_AT_ONCE = 2**16 - 1
_COMPARISONS_AT_ONCE = 2**20


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash ``fingerprint`` for every row.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64 of more than half
    of the shingles, including duplicates, so a tie gives 0. A text with fewer than ``shingle_words`` words forms a
    single shingle. A text that is null or has no words gets fingerprint zero.
    """

    def fingerprint_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, _SLICE_BYTES):
            texts = batch["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
            bits = np.array([_majority_bits(text, shingle_words) for text in texts])
            packed = np.packbits(bits, bitorder="little").view("<i8")
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": packed})

    return select_id_and_text(docs).mapInArrow(
        fingerprint_batches, "doc_id bigint, fingerprint bigint"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the connected component.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``. Null, empty and very
    long texts get no special handling. Rows with a null id are dropped. All other rows are returned, including
    duplicates, and rows with the same id share a component. Other columns are ignored regardless of name. Empty
    input produces empty output.
    """
    return group_fingerprints(
        compute_fingerprints(drop_null_ids(docs), shingle_words), max_distance
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Add ``component_id`` to ``doc_id`` and ``fingerprint`` rows. Fingerprints are deduplicated before comparison."""
    if not 0 <= max_distance <= _LARGEST_DISTANCE:
        raise ValueError(f"the anchors serve distances from 0 to {_LARGEST_DISTANCE}")
    fingerprints = materialise(fingerprints.select("doc_id", "fingerprint"))
    distinct_fingerprints = materialise(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    exact_edges = (
        fingerprints.join(distinct_fingerprints, "fingerprint")
        .filter("doc_id > node")
        .selectExpr("doc_id AS node", "node AS root")
    )
    roots = find_connected_components(
        _build_edges(distinct_fingerprints, max_distance).union(exact_edges)
    ).withColumnRenamed("node", "doc_id")
    return fingerprints.join(roots, "doc_id", "left").selectExpr(
        "doc_id", "fingerprint", "coalesce(root, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Null and empty texts form one group. Ties on id are broken by keeping the smallest text. Rows with a null id
    are dropped.
    """
    groups = (
        find_near_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy("doc_id", "component_id")
        .count()
    )
    duplicates = materialise(groups.filter("doc_id != component_id OR count > 1"))
    rows = wrap_rows_in_struct(docs)
    deduplicated = join_lookup(
        rows, duplicates.select("doc_id"), ["doc_id"], "left_anti"
    )

    duplicate_root_ids = duplicates.filter("doc_id = component_id").select("doc_id")
    if duplicate_root_ids.count():
        first_row = F.min_by("row", F.struct("row.text")).alias("row")
        deduplicated = deduplicated.union(
            join_lookup(rows, duplicate_root_ids, ["doc_id"])
            .groupBy("doc_id")
            .agg(first_row)
        )
    return deduplicated.select("row.*")


def assign_to_cells(
    distinct_fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Replicate ``node``/``fingerprint`` rows so similar pairs share an ``anchor`` and ``cell``, one with ``is_home``.

    Most anchors have a single cell. A skewed anchor is split into a grid, with one cell for each pairing of a slice of
    its home fingerprints with a slice of all its fingerprints. This avoids further replicating a dense cluster at its
    non-home anchors. An anchor's radius covers a bounded number of halves, so skew can only come from frequent halves.
    """
    radius = _COVERING_RADIUS + max_distance // 2
    low = f"fingerprint & {2**_HALF_BITS - 1}"
    high = f"shiftrightunsigned(fingerprint, {_HALF_BITS}) + {2**_HALF_BITS}"
    halves = distinct_fingerprints.selectExpr(
        "node", "fingerprint", f"explode(array({low}, {high})) AS half"
    )

    frequent_halves = (
        halves.groupBy("half").count().filter(F.col("count") >= COMMON_HALF_ROWS)
    )
    slices = F.expr(f"ceil(sum(count) / {ROWS_PER_SLICE}) AS slices")
    home_slices = F.expr(
        f"greatest(ceil(sum(count) FILTER (WHERE is_home) / {ROWS_PER_SLICE}), 1) AS home_slices"
    )
    skewed_anchors = (
        _explode_anchors(frequent_halves, radius)
        .groupBy("anchor")
        .agg(slices, home_slices)
        .filter("slices > 1")
    )

    # Step 0 is the row's own cell. Negative steps probe other home slices; positive ones pair home rows with other slices.
    steps = "sequence(1 - home_slices, if(is_home, slices - 1, 0))"
    cell = "pmod(lot + least(step, 0), home_slices) * slices + pmod(lot + greatest(step, 0), slices)"
    return (
        join_lookup(
            _explode_anchors(halves, radius), skewed_anchors, ["anchor"], "left"
        )
        .fillna({"slices": 1, "home_slices": 1})
        .selectExpr("*", "hash(fingerprint) AS lot", f"explode({steps}) AS step")
        .selectExpr(
            "anchor",
            f"{cell} AS cell",
            "is_home AND step >= 0 AS is_home",
            "node",
            "fingerprint",
        )
    )


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    # bytes.lower() and bytes.split() only handle ASCII letters and whitespace.
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_AT_ONCE):
        bits = np.unpackbits(
            hashes[start : start + _HASHES_AT_ONCE].view(np.uint8), bitorder="little"
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > len(hashes)


def _syndrome_of_bit(bit: int) -> int:
    """Return the parity-check matrix column for ``bit``. It is zero for the last bit, which is free."""
    return (bit + 1) % _HALF_BITS


def _flips_by_syndrome(radius: int) -> list[list[int]]:
    """For each syndrome, list the XOR masks of at most ``radius`` set bits that give an anchor, lowest weight first."""
    flip_masks = [[] for _ in range(2**_CHECK_BITS)]
    for weight in range(radius + 1):
        for bits in combinations(range(_HALF_BITS), weight):
            flip_masks[reduce(xor, map(_syndrome_of_bit, bits), 0)].append(
                sum(1 << bit for bit in bits)
            )
    return flip_masks


def _explode_anchors(halves: DataFrame, radius: int) -> DataFrame:
    """Emit each row once per ``anchor`` within ``radius`` of its ``half``, flagging the nearest with ``is_home``."""
    parity_masks = [
        sum(1 << bit for bit in range(_HALF_BITS) if _syndrome_of_bit(bit) >> check & 1)
        for check in range(_CHECK_BITS)
    ]
    syndrome = " + ".join(
        f"bit_count(half & {mask}L) % 2 * {2**check}"
        for check, mask in enumerate(parity_masks)
    )
    flip_masks = F.from_json(
        F.lit(json.dumps(_flips_by_syndrome(radius))), "array<array<bigint>>"
    )
    exploded = halves.select(
        "*", F.posexplode(flip_masks[F.expr(syndrome)]).alias("number", "flip")
    )
    return exploded.selectExpr(
        *halves.drop("half").columns, "half ^ flip AS anchor", "number = 0 AS is_home"
    )


def _build_edges(distinct_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build enough edges from ``node`` to a smaller ``root`` to connect all fingerprints within ``max_distance``."""
    cells = (
        assign_to_cells(distinct_fingerprints, max_distance)
        .repartition("anchor", "cell")
        .sortWithinPartitions("anchor", "cell")
    )
    return cells.mapInArrow(
        lambda batches: _compare_in_cells(batches, max_distance),
        "node bigint, root bigint",
    )


def _compare_in_cells(batches: Batches, max_distance: int) -> Iterator[pa.RecordBatch]:
    """Compare each ``is_home`` fingerprint with the rest of its cell, yielding at most one edge per input row."""
    for batch in rebatch_by_group(batches, ["anchor", "cell"]):
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        nodes, node_idx = np.unique(batch["node"].to_numpy(), return_inverse=True)
        is_cell_start = mark_run_starts(
            batch["anchor"].to_numpy(), batch["cell"].to_numpy()
        )
        offsets = np.append(np.flatnonzero(is_cell_start), len(batch))
        home_rows = np.flatnonzero(batch["is_home"].to_numpy(zero_copy_only=False))
        cell_idx = np.cumsum(is_cell_start)[home_rows] - 1
        starts = offsets[cell_idx]
        sizes = np.diff(offsets)[cell_idx]

        roots = np.arange(len(nodes))
        for span in split_by_size(sizes, _COMPARISONS_AT_ONCE):
            home_idx = np.repeat(home_rows[span], sizes[span])
            candidate_idx = concat_ranges(starts[span], sizes[span])
            is_match = (
                np.bitwise_count(fingerprints[home_idx] ^ fingerprints[candidate_idx])
                <= max_distance
            )
            _union_sets(
                roots, node_idx[home_idx[is_match]], node_idx[candidate_idx[is_match]]
            )
        is_non_root = nodes[roots] != nodes
        yield pa.record_batch(
            {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each node pair in place (union-find). ``roots`` maps each node to its set's smallest member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
