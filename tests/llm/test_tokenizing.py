import json
from itertools import pairwise
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, to_string_array
from viewtally.llm import tokenizing
from viewtally.llm.tokenizing import Encoder, resolve_tokenizer_path

FRAGMENTS = [
    *" \n\t\r.,'asté1?\x85\xa0\N{EM SPACE}\N{COMBINING ACUTE ACCENT}Σ中",
    "  ",
    "ll",
    "<|endoftext|>",
    "the",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join),
    min_size=1,
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def vocabulary(request) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    return Encoder(tokenizer_json, end_id=7), Tokenizer.from_str(tokenizer_json)


def assert_same_ids(
    encoder: Encoder, tokenizer: Tokenizer, texts: list[str | None]
) -> None:
    ids, offsets = encoder.encode(to_string_array(texts))
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@settings(max_examples=300, deadline=None, database=None)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, texts):
    assert vocabulary[0].by_words
    assert_same_ids(*vocabulary, texts)


def test_ids_are_correct_after_cache_eviction(vocabulary, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 1_000)
    for texts in (
        EDGE_CASE_TEXTS,
        [generate_text(1, 900)],
        [None],
        [generate_text(1, 300), generate_text(2, 300)],
    ):
        assert_same_ids(*vocabulary, texts)


def test_falls_back_to_full_text_when_tokenizer_merges_across_spaces():
    tokenizer = Tokenizer(models.BPE({"e": 0, " ": 1, "e ": 2}, [("e", " ")]))
    encoder = Encoder(tokenizer.to_str(), end_id=7)
    assert not encoder.by_words
    assert_same_ids(encoder, tokenizer, ["e e e", None])


def test_allocations_do_not_grow_with_cache_size(vocabulary):
    encoder = Encoder(vocabulary[1].to_str(), end_id=7)
    pool = pa.default_memory_pool()

    def measure_allocated_bytes(text: str) -> int:
        before = pool.total_bytes_allocated()
        encoder.encode(to_string_array([text]))
        return pool.total_bytes_allocated() - before

    baseline_bytes = measure_allocated_bytes(generate_text(1, 100))
    measure_allocated_bytes(generate_text(2, 50_000))
    assert measure_allocated_bytes(generate_text(3, 100)) < 2 * baseline_bytes


def test_alphabetic_words_bypass_tokenizer_pipeline(vocabulary, monkeypatch):
    encoder, tokenizer = vocabulary
    tokenizer_spy = Mock(wraps=tokenizer, model=tokenizer.model)
    monkeypatch.setattr(encoder, "_tokenizer", tokenizer_spy)
    assert_same_ids(encoder, tokenizer, [generate_text(3, 500, letters="abcXYZéÜßΣжש")])
    tokenizer_spy.encode.assert_not_called()


def test_ids_match_for_each_character_in_any_word_position(vocabulary):
    assert_same_ids(
        *vocabulary,
        ["{0}e e{0} {0}{0} E{0}s\n{0}t".format(chr(code)) for code in range(0x900)],
    )


@pytest.mark.parametrize(
    "steps, added",
    [
        (
            {
                "normalizer": {
                    "type": "Replace",
                    "pattern": {"String": "ph"},
                    "content": "f",
                }
            },
            [],
        ),
        ({}, ["phan"]),
    ],
)
def test_applies_multi_character_normalizers_and_added_tokens(vocabulary, steps, added):
    tokenizer = Tokenizer.from_str(
        json.dumps(json.loads(vocabulary[1].to_str()) | steps)
    )
    tokenizer.add_tokens(added)
    assert_same_ids(
        Encoder(tokenizer.to_str(), end_id=7),
        tokenizer,
        ["an elephant in a photograph"],
    )
