import math
import random

import numpy as np
import pytest

from tests.compare import collect_sorted_rows
from viewtally.llm import top_k as search
from viewtally.llm.top_k import BlockIndex, quantize, top_k

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(
    vectors: list[tuple], queries: list[tuple], k: int
) -> list[tuple]:
    hits = []
    for query_id, query in queries:
        scored = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(hits)


def test_ties_and_negative_scores_across_many_shards_and_groups(table, monkeypatch):
    monkeypatch.setattr(search, "SHARD_BYTES", 4_000)
    rng = random.Random(0)
    vectors = [
        (i * 7, rng.choices(range(-2, 3), k=rng.choice([0, 3, 4, 4])))
        for i in range(-300, 300)
    ]
    vectors += [(vec_id, [2, 2, 2, 2]) for vec_id in range(9_000, 9_300)]
    queries = vectors[::4]
    result_df = top_k(
        table(vectors, VECTOR_SCHEMA), table(queries, VECTOR_SCHEMA), k=5, block_rows=4
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(vectors, queries, 5)


@pytest.mark.parametrize("shuffled", [False, True])
def test_prunes_most_blocks_of_clustered_vectors_regardless_of_id_order(shuffled):
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.integers(-100, 100, (100, 16)), 32, axis=0) + rng.integers(
        -5, 5, (3_200, 16)
    )
    ids = np.arange(len(vectors))
    vectors = rng.permutation(vectors) if shuffled else vectors
    index = BlockIndex(ids, vectors.astype(float), block_rows=32)
    result = index.search(ids[::64], vectors[::64].astype(float), k=5)
    rows = list(enumerate(vectors.tolist()))
    assert result["vec_id"].to_pylist() == [
        hit[2] for hit in brute_force_top_k(rows, rows[::64], 5)
    ]
    assert index.blocks_scored < 0.05 * 50 * 100


def test_prunes_blocks_of_duplicate_vectors_by_tie_breaker():
    ids = np.arange(3_200)
    duplicates = np.tile([3.0, -1.0], (3_200, 1))
    index = BlockIndex(ids, duplicates, block_rows=32)
    assert index.search(ids[[2, -1]], duplicates[:2], k=3)["vec_id"].to_pylist() == [
        0,
        1,
        3,
        0,
        1,
        2,
    ]
    assert index.blocks_scored < 0.06 * 2 * 100


def test_skewed_id_is_deduplicated_before_sharding(table, monkeypatch):
    original_as_matrix = search._as_matrix

    def as_matrix_rejecting_duplicates(rows, dimensions):
        if len(rows) != len(rows["vec_id"].unique()):
            raise ValueError("an id was dealt more than once")
        return original_as_matrix(rows, dimensions)

    monkeypatch.setattr(search, "_as_matrix", as_matrix_rejecting_duplicates)
    distinct_rows = [(vec_id, [vec_id, -vec_id]) for vec_id in range(20)]
    vectors_df = table(
        distinct_rows + [(7, [8, i]) for i in range(2_000)], VECTOR_SCHEMA
    )
    assert collect_sorted_rows(top_k(vectors_df, vectors_df, k=3)) == brute_force_top_k(
        distinct_rows, distinct_rows, 3
    )


@pytest.mark.parametrize("block_rows", [1, 32])
def test_scores_are_exact_beyond_double_precision(table, block_rows):
    vectors = [(1, [2**31, 1]), (2, [2**31, 2]), (3, [2**31, 3])]
    result_df = top_k(
        table(vectors, VECTOR_SCHEMA),
        table(vectors, VECTOR_SCHEMA),
        k=5,
        block_rows=block_rows,
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(vectors, vectors, 5)


def test_drops_invalid_and_duplicate_rows(table):
    invalid_rows = [
        (3, None),
        (4, [1.0, None]),
        (5, [math.nan, 1.0]),
        (6, [-math.inf, 1.0]),
        (None, [1.0, 1.0]),
    ]
    valid_rows = [
        (1, [0.5, -0.001]),
        (1, [0.5, -0.001]),
        (2, [1.0, 1.0]),
        (2, [2.0, 1.0]),
        (7, [3e38, 0.0]),
    ]
    vectors_df = quantize(
        table(valid_rows + invalid_rows, "vec_id bigint, embedding array<float>")
    )
    assert collect_sorted_rows(
        top_k(vectors_df, vectors_df.filter("vec_id = 1"), k=5)
    ) == [(1, 1, 7, 2**63 - 1), (1, 2, 2, 127 * 256)]


def test_empty_vectors_or_queries_return_no_rows(table):
    non_empty_df = table([(1, [1])], VECTOR_SCHEMA)
    empty_df = table([], VECTOR_SCHEMA)
    assert (
        collect_sorted_rows(top_k(non_empty_df, empty_df, k=5))
        == collect_sorted_rows(top_k(empty_df, non_empty_df, k=5))
        == []
    )
