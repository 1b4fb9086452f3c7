import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_sorted_rows
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, with_ids
from viewtally.llm.line_dedup import (
    drop_duplicate_lines,
    encode_bitmap,
    build_keep_bitmaps,
    decode_kept_spans,
)


@settings(deadline=None, database=None)
@given(st.sets(st.integers(0, 40) | st.integers(0, 19_999)))
def test_bitmap_round_trip_excludes_only_dropped_lines(dropped_lines):
    lines = range(20_000)
    kept_lines = [
        line
        for span in decode_kept_spans(encode_bitmap(sorted(dropped_lines), len(lines)))
        for line in lines[span]
    ]
    assert kept_lines == [line for line in lines if line not in dropped_lines]


def test_bitmap_size_depends_on_run_count_not_line_count():
    assert len(encode_bitmap(range(1_000, 900_000), 1_000_000)) == 8


def test_keeps_duplicate_line_only_in_first_document(table):
    cases = [
        (
            1,
            "ten chars!\nten chars!\nnine char\néééééééééé",
            "ten chars!\nten chars!\nnine char\néééééééééé",
        ),
        (
            2,
            "\t TEN Chars!\r\nnine char\nÉÉÉÉÉÉÉÉÉÉ\nééééééééé\n",
            "nine char\nÉÉÉÉÉÉÉÉÉÉ\nééééééééé\n",
        ),
        (
            3,
            "ééééééééé\néééééééééé\n\xa0ten chars!\nten chars!",
            "ééééééééé\n\xa0ten chars!",
        ),
        (4, "ten chars!", ""),
        (5, None, None),
        (6, "", ""),
        (7, "only in row seven\nten chars!", "only in row seven"),
        (7, "only in row seven\nten chars!", "only in row seven"),
        (7, "ten chars!\nother\nonly in row seven", "other\nonly in row seven"),
    ]
    rows = [(doc_id, text, -1) for doc_id, text, _ in cases]
    docs = table(
        [*rows, (None, "ten chars!", -1)], f"{DOCUMENT_SCHEMA}, n_chars bigint"
    )
    deduplicated_df = drop_duplicate_lines(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "text", "n_chars", "keep"
    ) == [
        (doc_id, after, -1 if after == before else len(after), "extra")
        for doc_id, before, after in cases
    ]
    expected_counts = [
        (1, 4, 0),
        (2, 5, 1),
        (3, 4, 2),
        (4, 1, 1),
        (5, 1, 0),
        (6, 1, 0),
        (7, 2, 1),
        (7, 3, 1),
    ]
    assert (
        collect_sorted_rows(build_keep_bitmaps(docs), "doc_id", "n_lines", "n_dropped")
        == expected_counts
    )


def test_deduplicates_lines_across_partitions(table, small_batches, nothing_is_small):
    rng = random.Random(0)
    line_pool = ["a line that is everywhere"] * 30 + [
        f"line number {number}" for number in range(40)
    ]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randint(1, 6))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "\n".join(f"line number {number}" for number in range(1_000)) + "x" * 1_000_000,
    ]

    seen, expected = set(), []
    for text in texts:
        lines = (text or "").split("\n")
        expected.append(text and "\n".join(line for line in lines if line not in seen))
        seen |= {line for line in lines if len(line) >= 10}
    assert collect_sorted_rows(
        drop_duplicate_lines(table(with_ids(texts)[::-1])), "doc_id", "text"
    ) == with_ids(expected)


def test_empty_input_returns_no_rows(table):
    assert collect_sorted_rows(drop_duplicate_lines(table([]))) == []
