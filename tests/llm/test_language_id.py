"""Language identification tests. Each synthetic language consists of random words drawn from its own alphabet."""

import numpy as np
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    with_ids,
    generate_text,
    to_string_array,
)
from viewtally.llm import language_id
from viewtally.llm.language_id import (
    NgramMatrix,
    identify_languages,
    train_language_model,
)

LABELLED_SCHEMA = f"{DOCUMENT_SCHEMA}, lang string"
ALPHABETS = {
    "aa": "aeiostnrlm",
    "bb": "aeiostnkwz",
    "cc": "αβγδεοστ",
    "rare": "aeiostnéçq",
}


def grams(text: str | None) -> set[bytes]:
    data = (text or "").encode()
    return {
        data[start : start + length]
        for length in range(1, 5)
        for start in range(len(data) - length + 1)
    }


@pytest.mark.parametrize("at_once", [2**20, 50])
def test_presence_matrix_product_counts_shared_ngrams(monkeypatch, at_once):
    monkeypatch.setattr(language_id, "_MATRIX_CELLS", at_once)
    texts = [*EDGE_CASE_TEXTS[:6], generate_text(1, 80), generate_text(2, 80)]
    shared_counts = sum(
        presence.T @ presence
        for _, presence in NgramMatrix(to_string_array(texts)).in_blocks()
    )
    assert np.array_equal(
        shared_counts,
        [[len(grams(left) & grams(right)) for right in texts] for left in texts],
    )


def test_classifies_unseen_and_edge_case_texts(table):
    languages = ["aa"] * 600 + ["bb", "cc"] * 60 + ["rare"] * 8
    labelled = [
        (seed, generate_text(seed, 40, ALPHABETS[lang]), lang)
        for seed, lang in enumerate(languages)
    ]
    invalid_rows = [
        (-1, None, "aa"),
        (-2, "123", "digits"),
        (-3, "words", None),
        (None, "words", "nameless"),
    ]
    model = train_language_model(
        table(labelled + labelled[:9] + invalid_rows, LABELLED_SCHEMA),
        max_documents=200,
        landmarks=32,
    )
    assert model.languages == sorted(ALPHABETS)

    unseen = [
        (generate_text(seed, 30, ALPHABETS[lang]), lang)
        for seed, lang in enumerate([*ALPHABETS] * 20, 5_000)
    ]
    mixed_language_text = f"{generate_text(1, 100, ALPHABETS['aa'])} {generate_text(2, 200_000, ALPHABETS['cc'])}"
    unseen += [
        (mixed_language_text, "cc"),
        (generate_text(3, 30, ALPHABETS["bb"]).upper(), "bb"),
    ]
    unseen += [(None, "und"), ("", "und"), ("12 + 3 😀", "und")]
    docs = [(None, "?"), (None, "?"), *with_ids([text for text, _ in unseen])]
    rows = collect_sorted_rows(identify_languages(table(docs), model))
    assert [row[1] for row in rows] == ["und", "und", *(lang for _, lang in unseen)]
    assert all(
        0 < score <= 1 if lang != "und" else score == 0 for _, lang, score in rows
    )


def test_model_without_training_data_predicts_undetermined(table):
    model = train_language_model(table([], LABELLED_SCHEMA))
    assert collect_sorted_rows(identify_languages(table([(1, "words")]), model)) == [
        (1, "und", 0.0)
    ]
    assert collect_sorted_rows(identify_languages(table([]), model)) == []
