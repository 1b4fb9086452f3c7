import random

import pyarrow as pa
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, with_ids, generate_text, to_string_array
from viewtally.llm import decontamination
from viewtally.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    find_contamination,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def shingles(text: str) -> set[tuple[str, ...]]:
    words = text.split()
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def build_index(items: list[str], threshold: float = 0.8) -> BenchmarkIndex:
    return BenchmarkIndex(
        pa.table({"item_id": range(len(items)), "text": items}), 5, threshold
    )


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_sketch_index_matches_brute_force(threshold):
    rng = random.Random(0)
    items = [
        generate_text(seed, rng.choice([3, 5, 6, 9, 14, 20, 21, 37, 70, 300]))
        for seed in range(80)
    ]

    def add_noise(item: str) -> str:
        return " ".join(
            word if rng.random() > 0.04 else "noise" for word in item.split()
        )

    texts = [
        f"{add_noise(rng.choice(items))} {generate_text(n + 99, 60)} {add_noise(items[n % 80])}"
        for n in range(500)
    ]
    item_shingles = list(map(shingles, items))
    doc_shingles = list(map(shingles, texts))
    expected = [
        (doc_id, item_id, len(item & doc), len(item))
        for doc_id, doc in enumerate(doc_shingles)
        for item_id, item in enumerate(item_shingles)
        if item and len(item & doc) / len(item) >= threshold
    ]
    actual = build_index(items, threshold).matches(
        pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    )
    assert len(expected) > 200 and sorted(actual) == expected


def test_phrase_common_to_all_items_yields_no_candidates():
    index = build_index(
        [
            f"which of the following is true {generate_text(seed, 20 + seed)}"
            for seed in range(100)
        ]
    )
    assert len(index.partitions) == 3
    assert (
        index.candidates(
            to_string_array(
                [f"{generate_text(999, 500)} which of the following is true"]
            )
        )
        == {}
    )


def test_detects_items_at_threshold_and_at_end_of_long_text(table, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 400)
    words = generate_text(1, 14).split()
    null_id_item = generate_text(2, 9)
    item = " ".join(words)
    other_items = with_ids(
        [
            None,
            "",
            "too few words",
            *(generate_text(seed, 20) for seed in range(10, 14)),
        ],
        first=10,
    )
    benchmark = table(
        [(1, item), (1, item), (None, null_id_item), *other_items], BENCHMARK_SCHEMA
    )
    docs = table(
        [
            (1, f"{generate_text(3, 200_000)}\n{item}"),
            *[(2, " ".join(words[:12]))] * 2,
            *[(3, " ".join(words[:11]))] * 2,
            (4, " ".join(words[11:])),
            (5, ",\n".join(words).upper() + f" {null_id_item}"),
            (None, item),
            *with_ids(EDGE_CASE_TEXTS, first=10),
        ]
    )
    expected = [
        (1, 1, 10, 10, 1.0),
        (2, 1, 8, 10, 0.8),
        (5, None, 5, 5, 1.0),
        (5, 1, 10, 10, 1.0),
    ]
    assert collect_sorted_rows(find_contamination(docs, benchmark)) == expected

    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.dtypes == docs.dtypes
    assert [doc_id for (doc_id,) in collect_sorted_rows(clean_df, "doc_id")] == [
        3,
        3,
        4,
        *range(10, 10 + len(EDGE_CASE_TEXTS)),
    ]


def test_empty_documents_or_benchmark_returns_no_matches(table):
    assert (
        collect_sorted_rows(
            find_contamination(
                table([]), table([(1, generate_text(1, 9))], BENCHMARK_SCHEMA)
            )
        )
        == []
    )
    assert (
        collect_sorted_rows(
            find_contamination(
                table([(1, generate_text(1, 9)), (2, None)]),
                table([], BENCHMARK_SCHEMA),
            )
        )
        == []
    )
