"""Skew-resistant running aggregates and lag over an ordering too large for one task.

A window partitioned by user or by topic partition would send all of a bot's views, or a hot partition's records,
to a single task. Instead, rows are range-partitioned into *blocks* of roughly equal size, regardless of key
boundaries. Each block is scanned independently, seeded with one row that aggregates the preceding blocks.
"""

import json
import math
from collections.abc import Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

BLOCK_COLUMN = "_block"
ROWS_PER_BLOCK = 2_000_000
MAX_BLOCKS = 2**16
MAX_BOUNDARY_BYTES = 16 * 2**20
_BLOCKS_PER_CORE = 4
_SAMPLES_PER_BLOCK = 16
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# SQL templates that merge an aggregate over preceding blocks with the same aggregate within a block.
_MERGE_TEMPLATES = {
    "max": "greatest({}, {})",
    "min": "least({}, {})",
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
}


def in_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``BLOCK_COLUMN``, an ID that increases with ``order_by`` and splits the rows into roughly equal ranges."""
    return _RangeBoundaries(df.select(*order_by)).assign(df)


def with_running_aggregates(
    df: DataFrame,
    order_by: Sequence[str],
    agg_specs: Mapping[str, tuple[str, str]],
    by: Sequence[str] = (),
    include_own: bool = False,
) -> DataFrame:
    """Add aggregates over all preceding rows. Requires a ``BLOCK_COLUMN`` that increases with ``order_by``.

    ``agg_specs`` maps each new column to ``max``, ``min`` or ``sum`` and the SQL expression to aggregate.
    With ``by``, each group is ordered and aggregated separately.
    """
    preceding_blocks = (
        Window.partitionBy(*by)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*by, BLOCK_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0 if include_own else -1)
    )
    aggregates = {
        name: F.expr(f"{func}({expr})") for name, (func, expr) in agg_specs.items()
    }
    agg_funcs = {name: func for name, (func, _) in agg_specs.items()}

    per_block = df.groupBy(*by, BLOCK_COLUMN).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    prefix_aggregates = per_block.select(
        *by,
        BLOCK_COLUMN,
        *(
            F.expr(f"{func}({name})").over(preceding_blocks).alias(f"_before_{name}")
            for name, func in agg_funcs.items()
        ),
    )
    within_block = df.withColumns(
        {name: aggregate.over(preceding_rows) for name, aggregate in aggregates.items()}
    )
    return within_block.join(prefix_aggregates, [*by, BLOCK_COLUMN]).selectExpr(
        *(column for column in df.columns if column != BLOCK_COLUMN),
        *(
            f"{_MERGE_TEMPLATES[func].format(f'_before_{name}', name)} AS {name}"
            for name, func in agg_funcs.items()
        ),
    )


def with_previous_row(df: DataFrame) -> DataFrame:
    """Deduplicate the rows and add each one's predecessor, ordered by all columns, as the struct ``previous``."""
    boundaries = _RangeBoundaries(df)
    row = F.struct(*df.columns)
    # A row with enough duplicates to overflow a block is a boundary, so its duplicates are dropped before the shuffle.
    blocks = (
        boundaries.assign(df)
        .filter(~row.eqNullSafe(boundaries.last_row_of(F.col(BLOCK_COLUMN))))
        .union(boundaries.as_rows())
    )
    lag_in_block = F.lag(row).over(
        Window.partitionBy(BLOCK_COLUMN).orderBy(*df.columns)
    )
    lagged = blocks.withColumn(
        "previous",
        F.coalesce(lag_in_block, boundaries.last_row_of(F.col(BLOCK_COLUMN) - 1)),
    )
    return lagged.filter(~row.eqNullSafe(F.col("previous"))).drop(BLOCK_COLUMN)


class _RangeBoundaries:
    """Approximate quantiles of a sort key. Each is the inclusive upper bound of a block.

    Boundaries come from a sample of bounded size, which affects block balance but never the result. They are
    embedded in the plan as literals, so a retried task assigns each row to the same block.
    ``repartitionByRange`` does not guarantee that across two reads of the same rows.
    """

    def __init__(self, keys: DataFrame):
        self._spark = keys.sparkSession
        self._schema = keys.schema
        row_count = keys.count()
        num_cores = self._spark.sparkContext.defaultParallelism
        num_blocks = min(
            max(math.ceil(row_count / ROWS_PER_BLOCK), _BLOCKS_PER_CORE * num_cores),
            MAX_BLOCKS,
        )

        key = F.struct(*keys.columns)
        is_json_round_trippable = (
            F.from_json(
                F.to_json(key, _TIMESTAMP_OPTIONS), self._schema, _TIMESTAMP_OPTIONS
            )
            == key
        )
        sample = keys.sample(
            min(1.0, num_blocks * _SAMPLES_PER_BLOCK / max(row_count, 1)), seed=0
        ).filter(is_json_round_trippable)
        key_json = F.to_json(key, _TIMESTAMP_OPTIONS)
        sort_window = Window.orderBy(*keys.columns)
        ranked = sample.select(
            key_json.alias("text"), F.row_number().over(sort_window).alias("rank")
        )
        # Long keys produce fewer, larger blocks, keeping the boundaries within roughly ``MAX_BOUNDARY_BYTES``.
        step = f"greatest(count(*) OVER () div {num_blocks}, sum(octet_length(text)) OVER () div {MAX_BOUNDARY_BYTES}) + 1"
        quantiles = (
            ranked.selectExpr("rank", "text", f"{step} AS step")
            .filter("rank % step = 0")
            .collect()
        )
        self._rows = [
            json.loads(key_json)
            for key_json, _duplicates in groupby(row.text for row in sorted(quantiles))
        ]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``BLOCK_COLUMN``, the number of boundaries below each row, by binary search with one column per step."""
        depth = len(self._rows).bit_length()
        levels = {
            f"_level_{level}": self._constant(
                self._rows[2 ** (depth - level - 1) - 1 :: 2 ** (depth - level)]
            )
            for level in range(depth)
        }
        search_steps = (
            f"2 * _half_{level} + if(get({level_col}, _half_{level}) < _key, 1, 0) AS _half_{level + 1}"
            for level, level_col in enumerate(levels)
        )
        return (
            df.withColumns(
                {"_key": F.struct(*self._schema.names), **levels}
            ).selectExpr("*", "0 AS _half_0", *search_steps)
            # The explode prevents predicate pushdown on the block column, which would repeat the search.
            .selectExpr(*df.columns, f"explode(array(_half_{depth})) AS {BLOCK_COLUMN}")
        )

    def last_row_of(self, block: Column) -> Column:
        return F.get(self._constant(self._rows), block)

    def as_rows(self) -> DataFrame:
        """Return one row per boundary, with its ``BLOCK_COLUMN``."""
        indexed = self._spark.range(0, 1, 1, 1).select(
            F.posexplode(self._constant(self._rows)).alias(BLOCK_COLUMN, "cut")
        )
        return indexed.select("cut.*", BLOCK_COLUMN)

    def _constant(self, rows: list[dict]) -> Column:
        return F.from_json(
            F.lit(json.dumps(rows)), ArrayType(self._schema), _TIMESTAMP_OPTIONS
        )
