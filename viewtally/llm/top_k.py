"""Exact top-k search by inner product, with block-max pruning.

Vectors are ordered by similarity and split into contiguous blocks. Each block stores the maximum and minimum of
every dimension, which give an upper bound on its scores for any query. Each query visits blocks in descending order
of bound, scores them using their forward index, and stops once the bounds fall below its k-th best score
(Mallia et al., "Faster Learned Sparse Retrieval with Block-Max Pruning", 2024). Pruning is effective for clustered
vectors, and less so for vectors spread uniformly over many dimensions.

Spark partitions the vectors into shards and the queries into groups, both of bounded size. Each task searches one
shard for one query group and emits at most k rows per query.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtally.llm.arrays import split_by_size

BLOCK_ROWS = 32
SHARD_BYTES = 32 * 2**20

_HIT = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)
_IDS_PER_RANGE = 256
_BOUNDS_AT_ONCE = 2**22
_WAVE_GROWTH = 4
_POWER_STEPS = 2
_NO_SCORE = np.iinfo(np.int64).min


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` with ``floor(scale * x)`` for each component x of ``embedding``.

    Embeddings that are null, or have a null or non-finite component, are dropped.
    """
    is_finite = F.expr(
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('infinity'))"
    )
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select(
        F.col("vec_id").cast("bigint"), vector.alias("vector")
    )


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``. A query never matches the vector with its own id.
    Ties are broken by ascending ``vec_id``, and a query with fewer than ``k`` candidates returns them all.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the smallest vector.
    Shorter vectors are zero-padded, and scores are clamped to the 64-bit range. Other columns are ignored
    regardless of name. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors = _drop_incomplete_vectors(vectors)
    queries = _drop_incomplete_vectors(queries)
    num_groups = _estimate_shard_count(queries)
    num_shards = max(
        _estimate_shard_count(vectors),
        math.ceil(vectors.sparkSession.sparkContext.defaultParallelism / num_groups),
    )

    shard = F.pmod(
        F.xxhash64(F.expr(f"vec_id div {_IDS_PER_RANGE}")), F.lit(num_shards)
    ).cast("int")
    group = F.pmod(F.xxhash64("vec_id"), F.lit(num_groups)).cast("int")
    keyed_vectors = _deduplicate_by_id(vectors).select(
        "*", shard.alias("shard"), _explode_partition_ids(num_groups).alias("group")
    )
    keyed_queries = _deduplicate_by_id(queries).select(
        "*", _explode_partition_ids(num_shards).alias("shard"), group.alias("group")
    )

    def search(shard_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _search_shard(shard_rows, query_rows, k, block_rows), _HIT
        )

    cogrouped = keyed_vectors.groupBy("shard", "group").cogroup(
        keyed_queries.groupBy("shard", "group")
    )
    hits = cogrouped.applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class BlockIndex:
    """Block-max index over one shard, storing each block's minimum id and per-dimension maximum and minimum."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_rows: int):
        order = _order_by_similarity(vectors.astype(np.float64, copy=False), block_rows)
        ids, vectors = ids[order], vectors[order]
        self._ids = ids
        self._forward = vectors
        self._block_rows = block_rows
        starts = np.arange(0, len(ids), block_rows)
        self._smallest_ids = np.minimum.reduceat(ids, starts)
        self._extremes = np.hstack(
            [np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)]
        )
        self.blocks_scored = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> pa.RecordBatch:
        """Return the top ``k`` hits for each query.

        Each query visits blocks in its own order, one batch at a time, so a single matrix product scores a block
        for all queries that have it in their current batch.
        """
        bounds = _inner_products(
            np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]), self._extremes
        )
        order = np.argsort(-bounds, axis=1)
        scores = np.full((len(queries), k), _NO_SCORE)
        ids = np.zeros_like(scores)

        offset = 0
        while offset < order.shape[1]:
            batch = order[:, offset : offset * _WAVE_GROWTH + 1]
            offset += batch.shape[1]
            is_candidate = np.zeros(bounds.shape[::-1], bool)
            np.put_along_axis(
                is_candidate.T,
                batch,
                np.take_along_axis(bounds, batch, 1) >= scores[:, -1:],
                1,
            )
            if not is_candidate.any():
                break
            for block in np.flatnonzero(is_candidate.any(axis=1)):
                active = np.flatnonzero(is_candidate[block])
                bound = bounds[active, block]
                kth_score = scores[active, -1]
                may_win_tie = (bound == kth_score) & (
                    self._smallest_ids[block] < ids[active, -1]
                )
                self._score_block(
                    block,
                    active[(bound > kth_score) | may_win_tie],
                    query_ids,
                    queries,
                    scores,
                    ids,
                )

        is_hit = scores != _NO_SCORE
        return pa.record_batch(
            [np.repeat(query_ids, is_hit.sum(axis=1)), ids[is_hit], scores[is_hit]],
            schema=_HIT,
        )

    def _score_block(
        self,
        block: int,
        active: np.ndarray,
        query_ids: np.ndarray,
        queries: np.ndarray,
        top_scores: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        """Score a block for the queries indexed by ``active``, updating ``top_scores`` and ``ids`` in place."""
        self.blocks_scored += len(active)
        rows = slice(block * self._block_rows, (block + 1) * self._block_rows)
        scores = _inner_products(queries[active], self._forward[rows])
        scores[query_ids[active, None] == self._ids[rows]] = _NO_SCORE
        can_improve = scores.max(axis=1) >= top_scores[active, -1]
        if can_improve.any():
            active = active[can_improve]
            all_scores = np.hstack([top_scores[active], scores[can_improve]])
            all_ids = np.hstack(
                [ids[active], np.tile(self._ids[rows], (len(active), 1))]
            )
            top_idx = np.lexsort((all_ids, ~all_scores))[:, : top_scores.shape[1]]
            top_scores[active], ids[active] = np.take_along_axis(
                all_scores, top_idx, 1
            ), np.take_along_axis(all_ids, top_idx, 1)


def _drop_incomplete_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return valid_df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep the smallest vector per id. Map-side aggregation prevents a skewed id from overloading its shard."""
    return df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _estimate_shard_count(df: DataFrame) -> int:
    padded_bytes = df.selectExpr("8 * count(*) * (1 + max(size(vector)))").first()[0]
    return math.ceil((padded_bytes or 1) / SHARD_BYTES)


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _search_shard(
    shard: pa.Table, group: pa.Table, k: int, block_rows: int
) -> Iterator[pa.RecordBatch]:
    if not len(shard) or not len(group):
        return
    dimensions = max(
        1,
        *(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (shard, group)
        ),
    )
    (ids, vectors), (query_ids, queries) = _as_matrix(shard, dimensions), _as_matrix(
        group, dimensions
    )
    # float64 is fast, and exact while all sums stay below 2**53. Otherwise fall back to Python integers.
    max_abs_values = [
        max(int(matrix.max()), -int(matrix.min())) for matrix in (vectors, queries)
    ]
    dtype = np.float64 if dimensions * math.prod(max_abs_values) < 2**53 else object

    index = BlockIndex(ids, vectors.astype(dtype), block_rows)
    for batch in split_by_size(
        np.full(len(queries), len(ids) // block_rows + block_rows + k), _BOUNDS_AT_ONCE
    ):
        yield index.search(query_ids[batch], queries[batch].astype(dtype), k)


def _as_matrix(rows: pa.Table, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and a matrix of their vectors, zero-padded to ``dimensions`` columns."""
    ids = rows["vec_id"].to_numpy()
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    matrix = np.zeros((len(ids), dimensions), np.int64)
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        rows["vector"]
    ).to_numpy()
    order = np.argsort(ids)
    return ids[order], matrix[order]


def _order_by_similarity(vectors: np.ndarray, block_rows: int) -> np.ndarray:
    """Return a row permutation that tightens the block bounds. It affects pruning efficiency, never the results.

    Rows are sorted along their principal axis and split at the largest gap in the middle half. Each side is then
    split in the same way until it fits in a block.
    """
    order = np.arange(len(vectors))
    stack = [(0, len(vectors))]
    while stack:
        start, end = stack.pop()
        if end - start <= block_rows:
            continue
        projections = _project_on_principal_axis(vectors[order[start:end]])
        sort_idx = np.argsort(projections, kind="stable")
        margin = (end - start) // 4
        order[start:end] = order[start:end][sort_idx]
        split = (
            start
            + margin
            + 1
            + int(
                np.diff(projections[sort_idx[margin : len(sort_idx) - margin]]).argmax()
            )
        )
        stack += [(start, split), (split, end)]
    return order


def _project_on_principal_axis(vectors: np.ndarray) -> np.ndarray:
    """Project rows onto the first principal axis, approximated by power iteration from the outermost row."""
    centred = vectors - vectors.mean(axis=0)
    direction = centred[np.einsum("ij,ij->i", centred, centred).argmax()]
    for _ in range(_POWER_STEPS):
        direction = (centred @ direction) @ centred
    return centred @ direction


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    products = queries @ vectors.T
    if products.dtype == object:
        products = np.clip(products, _NO_SCORE + 1, np.iinfo(np.int64).max)
    return products.astype(np.int64)
