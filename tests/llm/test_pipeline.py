"""End-to-end pipeline tests on a synthetic corpus with one targeted case per stage."""

import pytest

from corpus_pipeline import STAGES, main
from tests.compare import collect_sorted_rows
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text
from viewtally.llm.queries import read_table
from viewtally.operators.scaling import materialise_as_parquet

FOOTER = generate_text(900, 8)
BENCHMARK_TEXT = generate_text(901, 30)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 150) for doc_id in range(40)} | {
    40: generate_text(40, 5_000)
}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 100).replace(" ", "$$$ ")
    for doc_id in range(100, 120)
}
DOCS_WITH_FOOTER = {
    doc_id: f"{generate_text(doc_id, 150)}\n{FOOTER}" for doc_id in (200, 201)
}
NEAR_DUPLICATE_DOCS = {300: f"{CLEAN_DOCS[40]} more"}
CONTAMINATED_DOCS = {400: f"{generate_text(400, 150)} {BENCHMARK_TEXT}"}


@pytest.fixture(scope="module")
def corpus_dir(table, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("corpus")
    docs = [
        (doc_id, text, len(text))
        for doc_id, text in (
            CLEAN_DOCS
            | LOW_QUALITY_DOCS
            | DOCS_WITH_FOOTER
            | NEAR_DUPLICATE_DOCS
            | CONTAMINATED_DOCS
        ).items()
    ]
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
    ]
    table([*docs, docs[0]], f"{DOCUMENT_SCHEMA}, n_chars bigint").write.parquet(
        f"{directory}/documents.parquet"
    )
    table(labels, "doc_id bigint, quality int").write.parquet(
        f"{directory}/labels.parquet"
    )
    table([(1, BENCHMARK_TEXT)], "item_id bigint, text string").write.parquet(
        f"{directory}/benchmark.parquet"
    )
    return str(directory)


def test_each_stage_removes_only_its_target_cases(spark, corpus_dir):
    deduplicated_footer_docs = DOCS_WITH_FOOTER | {201: generate_text(201, 150)}
    expected_by_stage = [
        [
            *(
                CLEAN_DOCS | DOCS_WITH_FOOTER | NEAR_DUPLICATE_DOCS | CONTAMINATED_DOCS
            ).items(),
            (0, CLEAN_DOCS[0]),
        ],
        [
            *(
                CLEAN_DOCS
                | deduplicated_footer_docs
                | NEAR_DUPLICATE_DOCS
                | CONTAMINATED_DOCS
            ).items(),
            (0, CLEAN_DOCS[0]),
        ],
        [*(CLEAN_DOCS | deduplicated_footer_docs | CONTAMINATED_DOCS).items()],
        [*(CLEAN_DOCS | deduplicated_footer_docs).items()],
    ]
    docs = input_df = read_table(spark, corpus_dir, "documents")
    for (_, stage), expected in zip(STAGES, expected_by_stage):
        docs = materialise_as_parquet(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_df.dtypes
        assert collect_sorted_rows(docs, "doc_id", "text", "n_chars") == [
            (*row, len(row[1])) for row in sorted(expected)
        ]


def test_pipeline_packs_remaining_documents_despite_executor_loss(
    spark, corpus_dir, tmp_path, losses
):
    main(["--data-dir", corpus_dir, "--output", f"{tmp_path}/sequences"])
    packed_ids_df = (
        spark.read.parquet(f"{tmp_path}/sequences")
        .selectExpr("explode(doc_ids)")
        .distinct()
    )
    assert collect_sorted_rows(packed_ids_df) == [
        (doc_id,) for doc_id in CLEAN_DOCS | DOCS_WITH_FOOTER
    ]
    assert losses


@pytest.mark.parametrize(
    ("stage", "rows_kept"),
    list(zip(dict(STAGES).values(), [{0, 5}, {4}, {1}, {4}, {5}])),
)
def test_stage_handles_empty_input_and_blank_rows(
    spark, table, corpus_dir, stage, rows_kept
):
    blank_rows = [
        (1, None, None),
        (1, None, None),
        (2, "", 0),
        (3, "", None),
        (None, None, None),
    ]
    assert (
        stage(
            spark, table(blank_rows, f"{DOCUMENT_SCHEMA}, n_chars bigint"), corpus_dir
        ).count()
        in rows_kept
    )
    assert collect_sorted_rows(stage(spark, table([]), corpus_dir)) == []
