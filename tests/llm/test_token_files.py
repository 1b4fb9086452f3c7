import struct
import zlib

import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.compare import get_query_plan, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, with_ids, generate_text
from viewtally.llm.token_files import (
    ROWS_PER_INDEX_ENTRY,
    read_tokens,
    with_checksums,
    write_tokens,
)
from viewtally.llm.tokenizing import resolve_tokenizer_path
from viewtally.session import temporary_settings

VOCABULARY = "word_bpe_49k.json"


def test_token_ids_round_trip_in_document_order(spark, table, tmp_path, small_batches):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        *(generate_text(seed, 9) for seed in range(60)),
    ]
    docs = [
        (None, "no id"),
        (-4, "again"),
        (-4, "again"),
        (-4, "other"),
        *with_ids(texts),
    ]
    write_tokens(
        table(docs[::-1]),
        str(tmp_path),
        resolve_tokenizer_path(VOCABULARY),
        end_id=2,
        shards=4,
    )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(VOCABULARY))
    expected = []
    start = 0
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    tokens = read_tokens(spark, str(tmp_path))
    assert collect_sorted_rows(tokens) == expected
    checksums = [
        (*row, zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))) for *row, ids in expected
    ]
    assert collect_sorted_rows(with_checksums(tokens)) == checksums

    files = sorted(tmp_path.glob("tokens/*.orc"))
    assert len(files) == 4
    assert [
        ids for file in files for ids in orc.read_table(file)["ids"].to_pylist()
    ] == [row[3] for row in expected]


def test_stripes_are_read_in_parallel_and_pruned_by_bloom_filters(
    spark, table, tmp_path
):
    even_id_docs = [(2 * seed, generate_text(seed % 50, 40)) for seed in range(3_000)]
    write_tokens(
        table(even_id_docs),
        str(tmp_path),
        resolve_tokenizer_path(VOCABULARY),
        end_id=2,
        shards=1,
        stripe_bytes=2**16,
    )
    orc_file = orc.ORCFile(next(tmp_path.glob("tokens/*.orc")))
    assert orc_file.nstripes > 1 and orc_file.row_index_stride == ROWS_PER_INDEX_ENTRY

    with temporary_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(orc_file.file_length // 3)}
    ):
        assert (
            read_tokens(spark, str(tmp_path))
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            > 1
        )

    # This odd-numbered ID is absent but within a stripe's min/max range, so only a Bloom filter can prune the scan.
    missing_id_df = spark.read.orc(str(tmp_path / "tokens")).filter("doc_id = 1001")
    assert missing_id_df.collect() == []
    scan = missing_id_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 0
    assert "EqualTo(doc_id,1000)" in get_query_plan(
        read_tokens(spark, str(tmp_path)).filter("doc_id = 1000")
    )


def test_empty_input_writes_empty_files_and_rejects_overwrite(spark, table, tmp_path):
    write_tokens(table([]), str(tmp_path), resolve_tokenizer_path(VOCABULARY), end_id=2)
    with pytest.raises(AnalysisException):
        write_tokens(
            table([(1, "text")]),
            str(tmp_path),
            resolve_tokenizer_path(VOCABULARY),
            end_id=2,
        )
    assert collect_sorted_rows(with_checksums(read_tokens(spark, str(tmp_path)))) == []
