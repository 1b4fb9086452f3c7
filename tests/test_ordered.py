"""Running aggregates and previous-row lookups over range-partitioned blocks."""

import random
from itertools import accumulate

from tests.compare import collect_sorted_rows
from viewtally.operators.ordered import (
    in_blocks,
    with_running_aggregates,
    with_previous_row,
)


def test_blocks_follow_sort_order_and_split_hot_key(spark):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 977)) AS user",
        "timestamp_micros(id % 2) AS moment",
        "id",
    )
    blocks = [block for *_, block in collect_sorted_rows(in_blocks(df, df.columns))]
    assert blocks == sorted(blocks)
    assert max(map(blocks.count, set(blocks))) < 3 * len(blocks) / len(set(blocks))
    assert len(set(blocks)) >= 3 * spark.sparkContext.defaultParallelism


def test_running_aggregates_cross_block_boundaries(frame):
    values = random.Random(0).choices(range(-1_000, 1_000), k=500)
    df = in_blocks(
        frame(list(enumerate(values)), "place bigint, value bigint"), ["place"]
    )
    aggregates = {
        "total": ("sum", "value"),
        "high": ("max", "value"),
        "low": ("min", "value"),
    }
    expected = list(
        zip(accumulate(values), accumulate(values, max), accumulate(values, min))
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(
            with_running_aggregates(df, ["place"], aggregates, include_own=True)
        )
    ] == expected
    assert [
        row[2:]
        for row in collect_sorted_rows(
            with_running_aggregates(df, ["place"], aggregates)
        )
    ] == [(0, None, None), *expected[:-1]]


def test_previous_row_deduplicates_and_orders_text_by_code_point(frame):
    texts = ["", "B", "a", "￮", "😀"]
    df = with_previous_row(frame([(text,) for text in texts * 50], "text string"))
    assert collect_sorted_rows(
        df.selectExpr("text", "previous.text AS earlier")
    ) == list(zip(texts, [None, *texts]))


def test_heavily_duplicated_row_ends_its_block_and_is_deduplicated(spark):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, 7777, id div 2) AS value")
    block_by_value = dict(collect_sorted_rows(in_blocks(df, ["value"])))
    assert block_by_value[7777] < block_by_value[7778]
    values = sorted(block_by_value)
    lagged_df = with_previous_row(df).selectExpr("value", "previous.value AS earlier")
    assert collect_sorted_rows(lagged_df) == list(zip(values, [None, *values]))
