"""Read and write token ids as ORC files sorted by document id.

::

    <path>/tokens/part-*.orc   doc_id, shard, shard_start, n_tokens, ids; one file per doc_id range
    <path>/shards/part-*.orc   one row per token file, with its global token offset; written last

ORC stores the ids with integer run-length encoding. Spark reads a file's stripes in parallel, and a filter on
``doc_id`` prunes files, stripes and row groups using their statistics, row indexes and Bloom filters.
"""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.llm.arrays import Batches, rebatch_by_size
from viewtally.llm.frames import select_id_and_text
from viewtally.llm.tokenizing import SLICE_BYTES, broadcast_encoder
from viewtally.operators.scaling import join_lookup, size_in_bytes

STRIPE_BYTES = 32 * 2**20
ROWS_PER_INDEX_ENTRY = 1_000

_TOKEN_SCHEMA = (
    "doc_id bigint, shard int, shard_start bigint, n_tokens bigint, ids array<int>"
)
_SHARD_SCHEMA = "shard int, first_doc_id bigint, last_doc_id bigint, documents bigint, tokens bigint, tokens_before bigint"


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shards: int | None = None,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    ``path`` must not already hold token files. ``shards`` is the file count, by default from Spark's shuffle settings.

    Every row is treated as a document. Null ids sort first, and ties on id are ordered by text. A null or empty text
    produces only the end id, and long texts are not truncated. Other columns are ignored regardless of name.
    Empty input produces files with no rows.
    """
    spark = docs.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_path, end_id)

    def tokenize_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        shard_offset = 0
        for batch in rebatch_by_size(batches, SLICE_BYTES):
            ids, offsets = encoder.value.encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "shard_start": shard_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.ListArray.from_arrays(offsets, ids),
                }
            )
            shard_offset += len(ids)

    texts = select_id_and_text(docs)
    partitioned = (
        texts.repartitionByRange(shards, "doc_id")
        if shards
        else texts.repartitionByRange("doc_id")
    )
    sorted_docs = partitioned.sortWithinPartitions("doc_id", "text").withColumn(
        "shard", F.spark_partition_id()
    )
    orc_options = {
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": ROWS_PER_INDEX_ENTRY // 10,
        "orc.row.index.stride": ROWS_PER_INDEX_ENTRY,
        "orc.bloom.filter.columns": "doc_id",
    }
    sorted_docs.mapInArrow(tokenize_batches, _TOKEN_SCHEMA).write.options(
        **orc_options
    ).orc(f"{path}/tokens", compression="zstd")

    per_shard = _read_token_rows(spark, path).groupBy("shard")
    shard_stats = per_shard.agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("documents"),
        F.sum("n_tokens").alias("tokens"),
    )
    tokens_before = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
    shard_stats.withColumn("tokens_before", tokens_before).write.orc(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""
    shards = (
        spark.read.schema(_SHARD_SCHEMA)
        .orc(f"{path}/shards")
        .select("shard", "tokens_before")
    )
    joined = join_lookup(
        _read_token_rows(spark, path),
        shards,
        ["shard"],
        lookup_bytes=size_in_bytes(shards),
    )
    return joined.selectExpr(
        "doc_id", "tokens_before + shard_start AS start", "n_tokens", "ids"
    )


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` in ``read_tokens`` output with ``ids_crc32``, their CRC-32 as little-endian uint32 values."""

    def compute_checksums(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"].values.to_numpy().astype("<i4", copy=False)
            checksums = [
                zlib.crc32(ids[start:end])
                for start, end in pairwise(batch["ids"].offsets.to_pylist())
            ]
            yield batch.drop_columns("ids").append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )

    projected = tokens.select("doc_id", "start", "n_tokens", "ids")
    return projected.mapInArrow(
        compute_checksums,
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    )


def _read_token_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKEN_SCHEMA).orc(f"{path}/tokens")
