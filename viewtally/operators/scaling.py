"""Utilities that keep query plans balanced under key skew."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.times import utc_day
from viewtally.session import create_temp_dir, get_shared_dir

BROADCAST_BYTES = 64 * 2**20
HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 10_000
HOT_BYTES = 256 * 2**20
COPIES_PER_TASK = 1_000_000


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint rows to shared storage so that they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialise_as_parquet(
    rows: DataFrame, target_session: SparkSession | None = None
) -> DataFrame:
    """Materialise rows as Parquet, which is smaller than a checkpoint, columnar and readable by another session."""
    path = f"{create_temp_dir(rows.sparkSession, 'rows')}/data"
    rows.write.parquet(path, compression="zstd")
    return (target_session or rows.sparkSession).read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist rows on the executors for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def size_in_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size of rows with a flat schema."""
    length_exprs = [
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    row_size = " + ".join([f"{8 * (len(rows.columns) + 1)}L", *length_exprs])
    return rows.selectExpr(f"coalesce(sum({row_size}), 0)").first()[0]


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join possibly skewed rows to a lookup table with one row per key. Supports inner, left and anti joins.

    The lookup is materialised and measured unless ``lookup_bytes`` is given. A small lookup is broadcast in full.
    For a large one, only the hot keys are broadcast, within ``MAX_HOT_KEYS`` and ``HOT_BYTES``. Rows with those
    keys then avoid the shuffle, and the rest go through a regular join that is no longer skewed.
    """
    join_keys = list(join_keys)
    if lookup_bytes is None:
        lookup = materialise(lookup)
        lookup_bytes = size_in_bytes(lookup)
    if lookup_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), join_keys, how)
    is_hot = _build_hot_key_predicate(rows, join_keys)
    hot_lookup = lookup.filter(is_hot)
    hot_joined = rows.filter(is_hot).join(
        (
            F.broadcast(hot_lookup)
            if size_in_bytes(hot_lookup) <= HOT_BYTES
            else hot_lookup
        ),
        join_keys,
        how,
    )
    return rows.filter(~is_hot).join(lookup, join_keys, how).union(hot_joined)


def _build_hot_key_predicate(rows: DataFrame, join_keys: list[str]) -> Column:
    """Build a predicate that matches the hot keys. Only their hashes are collected to the driver."""
    key_hash = f"xxhash64({', '.join(join_keys)})"
    key_counts = (
        rows.groupBy(F.expr(key_hash)).count().filter(F.col("count") >= HOT_KEY_ROWS)
    )
    hot_hashes = [
        f"{value}L"
        for value, _ in key_counts.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    ]
    return (
        F.expr(f"{key_hash} IN ({', '.join(hot_hashes)})")
        if hot_hashes
        else F.lit(False)
    )


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``. Very large counts are split across tasks."""
    chunks = rows.filter(f"{count_col} > 0").selectExpr(
        "*", f"explode(sequence(0L, {count_col} - 1, {COPIES_PER_TASK}L)) AS _done"
    )
    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    copies = chunks.repartition(num_partitions, *chunks.columns).selectExpr(
        "*",
        f"explode(sequence(1L, least({count_col} - _done, {COPIES_PER_TASK}L))) AS _copy",
    )
    return copies.drop(count_col, "_done", "_copy")


def collect_distinct_days(rows: DataFrame, instant: str) -> list[date]:
    """Collect a timestamp column's distinct UTC days for partition pruning. The date range bounds the list size."""
    return [row[0] for row in rows.select(utc_day(instant)).distinct().collect()]
