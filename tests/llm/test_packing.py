import struct
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, with_ids, generate_text
from viewtally.llm import packing
from viewtally.llm.packing import (
    assemble_sequences,
    pack_documents,
    place_pieces,
    plan_slots,
)
from viewtally.llm.tokenizing import resolve_tokenizer_path
from viewtally.session import temporary_settings

VOCABULARY = "byte_bpe_50k.json"


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        if candidates := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidates))] += length
        else:
            loads.append(length)
    return sorted(loads)


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_packing_plan_matches_reference_best_fit(histogram):
    loads = Counter()
    for slots in plan_slots(histogram, 24):
        for slot_index in range(slots.pieces):
            sequence_id = slots.first_sequence + slot_index // slots.per_sequence
            assert (
                loads[sequence_id]
                == slots.first_offset + slot_index % slots.per_sequence * slots.length
            )
            loads[sequence_id] += slots.length
    assert sorted(loads.values()) == reference_best_fit(
        list(Counter(histogram).elements()), 24
    )


def test_packing_plan_stays_small_for_trillions_of_pieces():
    assert (
        len(
            plan_slots(
                {length: 10**12 // length + length for length in range(1, 2049)}, 2048
            )
        )
        < 20_000
    )


def test_rejects_piece_longer_than_sequence():
    with pytest.raises(ValueError):
        plan_slots({25: 1}, 24)


def test_packs_every_token_once_without_gaps(table, small_batches, monkeypatch):
    monkeypatch.setattr(packing, "TOKENS_PER_SALT", 100)
    boundary_length_texts = [" a" * num_words for num_words in (62, 63, 64, 127)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_length_texts,
        generate_text(0, 30_000),
        *(generate_text(seed, seed % 20) for seed in range(150)),
    ]
    docs = [*with_ids(texts), (3, "one"), (3, "another text"), (None, "no id")]
    pieces_df = pack_documents(
        table(docs), resolve_tokenizer_path(VOCABULARY), end_id=0, sequence_length=64
    )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(VOCABULARY))
    expected = Counter()
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(reversed(range(len(ids), 0, -64))):
            start = max(end - 64, 0)
            expected[
                doc_id,
                piece,
                start,
                end - start,
                struct.pack(f"<{end - start}I", *ids[start:end]),
            ] += 1
    rows = collect_sorted_rows(
        pieces_df, "sequence_id", "offset", "doc_id", "piece", "start", "length", "ids"
    )
    assert Counter(row[2:] for row in rows) == expected

    sequences = defaultdict(bytes)
    for sequence_id, offset, *_, ids in rows:
        assert len(sequences[sequence_id]) == 4 * offset
        sequences[sequence_id] += ids
    assert sorted(len(ids) // 4 for ids in sequences.values()) == reference_best_fit(
        [row[5] for row in rows], 64
    )
    assert (
        dict(collect_sorted_rows(assemble_sequences(pieces_df), "sequence_id", "ids"))
        == sequences
    )


def test_full_piece_placement_is_balanced_and_independent_of_partition_count(
    spark, small_batches
):
    pieces_df = spark.range(40_000).selectExpr(
        "id div 1000 AS doc_id", "int(id % 1000) AS piece", "2048L AS length"
    )
    baseline_rows = collect_sorted_rows(
        place_pieces(pieces_df), "sequence_id", "doc_id", "piece"
    )
    assert [row[0] for row in baseline_rows] == list(range(40_000))
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        repartitioned_rows = collect_sorted_rows(
            place_pieces(pieces_df).selectExpr(
                "sequence_id", "doc_id", "piece", "spark_partition_id()"
            )
        )
    assert [row[:3] for row in repartitioned_rows] == baseline_rows
    assert (
        max(Counter(row[3] for row in repartitioned_rows).values()) < 1.5 * 40_000 / 20
    )


def test_empty_input_returns_no_pieces(table):
    assert (
        collect_sorted_rows(
            pack_documents(table([]), resolve_tokenizer_path(VOCABULARY), end_id=0)
        )
        == []
    )
