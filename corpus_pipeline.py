"""Corpus preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the input data directory. All stages except the
last preserve their input columns, regardless of name. Every stage processes texts of any length without truncation,
passes through nulls in other columns, and returns an empty result for empty input. The three stages that compare
documents by ID drop rows with a null ID.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.llm.decontamination import drop_contaminated
from viewtally.llm.line_dedup import drop_duplicate_lines
from viewtally.llm.packing import assemble_sequences, pack_documents
from viewtally.llm.quality import drop_low_quality
from viewtally.llm.queries import (
    PACKING_END_ID,
    PACKING_VOCABULARY,
    train_quality_model,
    read_table,
)
from viewtally.llm.simhash import drop_near_duplicates
from viewtally.llm.tokenizing import resolve_tokenizer_path
from viewtally.operators.scaling import materialise_as_parquet
from viewtally.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``.

    Rows are scored independently, and null text is treated as empty.
    """
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each line only in the first document that contains it.

    All rows with an ID are retained, including duplicate rows and rows with null or empty text.
    """
    return drop_duplicate_lines(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest ID. Null and empty texts form a single group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every document ID whose text contains an item from the benchmark in ``sf_dir``.

    Null texts, empty texts and duplicate rows are retained.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and its position in a sequence.

    Every input row is packed; null text produces only the end token.
    """
    pieces_df = pack_documents(
        docs, resolve_tokenizer_path(PACKING_VOCABULARY), PACKING_END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise_as_parquet(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Clean a corpus and write it as packed training sequences."
    )
    parser.add_argument(
        "--data-dir",
        required=True,
        help="folder with documents, labels and benchmark as NAME.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the sequences as Parquet"
    )
    args = parser.parse_args(argv)
    assemble_sequences(
        run(build_session("corpus pipeline"), args.data_dir)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
