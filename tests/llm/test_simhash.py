import random
from itertools import combinations

import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_ids,
    reference_fingerprint,
    generate_text,
)
from viewtally.llm import simhash
from viewtally.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    group_fingerprints,
    find_near_duplicate_groups,
)

FINGERPRINT_SCHEMA = "doc_id bigint, fingerprint bigint"


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def brute_force_components(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    labels = list(range(len(fingerprints)))
    for i, j in combinations(range(len(fingerprints)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance and labels[
            i
        ] != labels[j]:
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return list(enumerate(labels))


def assert_groups_match_brute_force(
    table, fingerprints: list[int], max_distance: int
) -> None:
    groups = group_fingerprints(
        table(list(enumerate(map(signed, fingerprints))), FINGERPRINT_SCHEMA),
        max_distance,
    )
    assert collect_sorted_rows(
        groups, "doc_id", "component_id"
    ) == brute_force_components(fingerprints, max_distance)


def flip_random_bits(
    rng: random.Random, value: int, num_bits: int, among: int = 64
) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(among), num_bits))


def test_fingerprint_is_bitwise_majority_of_shingle_hashes(table):
    texts = [
        *EDGE_CASE_TEXTS,
        "four words tie often",
        generate_text(1, 200),
        "a b c d " * 17_000,
    ]
    expected = [
        (doc_id, signed(reference_fingerprint(text)))
        for doc_id, text in with_ids(texts)
    ]
    assert collect_sorted_rows(compute_fingerprints(table(with_ids(texts)))) == expected


@pytest.mark.parametrize("max_distance", [1, 3, 4])
def test_anchor_bucketing_matches_brute_force(table, max_distance):
    rng = random.Random(max_distance)
    bases = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(600))]
    distances = [0, *[max_distance] * 4, max_distance + 1]
    fingerprints = bases + [
        flip_random_bits(rng, base, rng.choice(distances)) for base in bases
    ]
    rng.shuffle(fingerprints)
    assert_groups_match_brute_force(table, fingerprints, max_distance)


def test_splitting_hot_bucket_preserves_matches(table, monkeypatch):
    monkeypatch.setattr(simhash, "ROWS_PER_SLICE", 50)
    rng = random.Random(0)
    shared_prefix_bases = [0xDEADBEEF << 32 | rng.getrandbits(32) for _ in range(200)]
    fingerprints = (
        shared_prefix_bases
        + [flip_random_bits(rng, base, 3, among=32) for base in shared_prefix_bases]
        + [7] * 200
    )
    assert_groups_match_brute_force(table, fingerprints, 3)


def test_finds_matches_across_hot_buckets(table, monkeypatch):
    monkeypatch.setattr(simhash, "ROWS_PER_SLICE", 50)
    rng = random.Random(0)
    hot_bucket = [0xDEADBEEF << 32 | rng.getrandbits(32) for _ in range(330)]
    neighbours = [
        flip_random_bits(rng, base, 2, among=32) ^ 1 << rng.choice([33, 33, 40])
        for base in hot_bucket
    ]
    assert_groups_match_brute_force(table, hot_bucket + neighbours, 3)


def test_cell_size_and_replication_are_bounded_under_skew(table, monkeypatch):
    monkeypatch.setattr(simhash, "ROWS_PER_SLICE", 100)
    rng = random.Random(0)
    skewed_rows = with_ids([1 << 32 | rng.getrandbits(32) for _ in range(2_000)])
    cell_counts_df = (
        simhash.assign_to_cells(table(skewed_rows, "node bigint, fingerprint bigint"))
        .groupBy("anchor", "cell")
        .count()
    )
    [(max_cell_size, total_copies)] = collect_sorted_rows(
        cell_counts_df.selectExpr("max(count) AS largest", "sum(count) AS copies")
    )
    max_anchors, other_slices = 34, 19
    assert max_cell_size < 300 and total_copies <= len(skewed_rows) * (
        max_anchors + 2 * other_slices
    )


def test_transitive_matches_form_one_group(table):
    fingerprints = [(1 << num_bits) - 1 for num_bits in range(0, 64, 3)]
    assert_groups_match_brute_force(
        table, random.Random(0).sample(fingerprints, len(fingerprints)), 3
    )


def test_keeps_one_row_per_group(table, nothing_is_small):
    long_text = generate_text(1, 3_000)
    other_text = generate_text(2, 100)
    rows = [
        (5, long_text),
        (3, f"{long_text.upper()} more"),
        (3, f"{long_text.upper()} more"),
        (6, other_text),
        (None, generate_text(3, 50)),
    ]
    docs = table(
        [*rows, (7, None), (8, ""), (9, " \n"), (6, f"zz {generate_text(4, 50)}")]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (3, f"{long_text.upper()} more"),
        (6, other_text),
        (7, None),
    ]


def test_empty_input_returns_no_groups(table):
    assert collect_sorted_rows(find_near_duplicate_groups(table([]))) == []
