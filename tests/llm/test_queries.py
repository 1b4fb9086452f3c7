"""Tests for the corpus queries, using the sample tables and synthetic edge-case tables."""

import math
import struct
import zlib
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    with_ids,
    reference_fingerprint,
    generate_text,
)
from viewtally.llm import queries
from viewtally.llm.queries import read_table
from viewtally.llm.tokenizing import resolve_tokenizer_path

BENCHMARK_TEXT = generate_text(1, 20)
TEXTS = [
    *EDGE_CASE_TEXTS,
    f"{BENCHMARK_TEXT}\n{generate_text(2, 30)}",
    f" {BENCHMARK_TEXT.upper()}\r",
    BENCHMARK_TEXT,
]


@pytest.fixture(scope="module")
def odd_corpus_dir(table, tmp_path_factory) -> str:
    vectors = [
        [0.5, -0.5],
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [0.5, -0.5],
        [0.5, -0.5],
        [-0.001, 0.0],
    ]
    urls = [
        None,
        "",
        "net/",
        "x://A.Example.NET/en/?/",
        "x://net",
        "x://net:80/",
        "x://example.com/de/#",
        "://org/fr/",
    ]
    tables = {
        "documents": table(
            [(*row, [None, "aa"][row[0] % 2]) for row in with_ids(TEXTS)],
            f"{DOCUMENT_SCHEMA}, lang string",
        ),
        "labels": table(with_ids([0, None, 0, 1, 1]), "doc_id bigint, quality int"),
        "benchmark": table(
            [(1, BENCHMARK_TEXT), (1, BENCHMARK_TEXT), (2, None), (3, "")],
            "item_id bigint, text string",
        ),
        "embeddings": table(
            with_ids(vectors * 30, first=-100), "vec_id bigint, embedding array<float>"
        ),
        "pages": table(with_ids(urls), "page_id bigint, url string").drop(
            "host", "path"
        ),
    }
    directory = tmp_path_factory.mktemp("odd corpus")
    for name, df in tables.items():
        pq.write_table(df.toArrow(), directory / f"{name}.parquet")
    return str(directory)


def expected_lengths_and_checksums(
    vocabulary: str, end_id: int
) -> list[tuple[int, int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
    encoded = (
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in TEXTS
    )
    return [
        (len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))) for ids in encoded
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_corpus_dir"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.contaminated_documents, queries.CONTAMINATED_DOCUMENTS_SQL),
        (queries.deduplicated_lines, queries.DEDUPLICATED_LINES_SQL),
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL),
        (queries.url_verdicts, queries.URL_VERDICTS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, request, tables, query, sql):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_short_documents_share_one_sequence(spark, odd_corpus_dir):
    pieces_df = queries.packed_pieces(spark, odd_corpus_dir).drop("offset")
    expected = enumerate(expected_lengths_and_checksums("byte_bpe_50k.json", end_id=0))
    assert collect_sorted_rows(pieces_df) == [
        (doc_id, 0, 0, length, checksum, 0) for doc_id, (length, checksum) in expected
    ]


def test_stored_token_ids_have_contiguous_offsets(spark, odd_corpus_dir):
    lengths, checksums = zip(
        *expected_lengths_and_checksums("word_bpe_49k.json", end_id=2)
    )
    expected = zip(
        range(len(TEXTS)), accumulate(lengths, initial=0), lengths, checksums
    )
    assert collect_sorted_rows(queries.stored_token_ids(spark, odd_corpus_dir)) == list(
        expected
    )


def test_near_duplicates_formats_fingerprints_as_16_hex_digits(spark, odd_corpus_dir):
    fingerprints = [f"{reference_fingerprint(text):016x}" for text in TEXTS]
    expected = zip(
        range(len(TEXTS)), fingerprints, [0, 0, 0, 3, 4, 5, 6, 7, 8, 8], strict=True
    )
    assert collect_sorted_rows(queries.near_duplicates(spark, odd_corpus_dir)) == list(
        expected
    )


@pytest.mark.parametrize(
    "query", [queries.document_languages, queries.document_quality]
)
def test_classifier_scores_all_documents_and_flags_held_out_rows(
    spark, odd_corpus_dir, query
):
    rows = collect_sorted_rows(
        query(spark, odd_corpus_dir).selectExpr(
            "doc_id", "held_out", "score BETWEEN 0 AND 1"
        )
    )
    assert rows == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0, True)
        for doc_id in range(len(TEXTS))
    ]


def test_language_id_accuracy_on_held_out_set(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir).filter("held_out")
    labelled_df = predictions_df.join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.97


def test_quality_per_class_accuracy_on_held_out_set(spark, sample_dir):
    predictions_df = queries.document_quality(spark, sample_dir).filter("held_out")
    labelled_df = predictions_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
    keep_rate_by_label = dict(labelled_df.groupBy("quality").avg("predicted").collect())
    assert keep_rate_by_label[0] < 0.2 and keep_rate_by_label[1] > 0.97
