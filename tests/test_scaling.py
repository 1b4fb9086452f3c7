"""Skewed joins, row replication, and checkpoints that survive executor loss."""

from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from tests.compare import get_query_plan, collect_sorted_rows
from viewtally.operators import scaling
from viewtally.operators.scaling import join_lookup, materialise, repeat_rows
from viewtally.session import get_shared_dir


def test_small_lookup_is_broadcast(spark):
    joined_df = join_lookup(
        spark.range(100), spark.range(10).selectExpr("id", "string(id) AS name"), ["id"]
    )
    assert "BroadcastHashJoin" in get_query_plan(
        joined_df
    ) and "hashpartitioning" not in get_query_plan(joined_df)


def test_large_lookup_join_keeps_hot_key_spread_across_partitions(
    spark, nothing_is_small
):
    df = spark.range(0, 3_000, 1, 6).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 != 1 THEN id END AS key"
    )
    lookup_df = spark.range(1_500).selectExpr("id AS key", "string(id) AS name")
    joined_df = join_lookup(df, lookup_df, ["key"], "left")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", "left")
    )
    hot_key_partitions = {
        partition_id
        for key, partition_id in collect_sorted_rows(
            joined_df.select("key", F.spark_partition_id())
        )
        if key == 0
    }
    assert len(hot_key_partitions) == 6
    assert "SortMergeJoin" in get_query_plan(joined_df)


def test_keys_beyond_hot_key_limit_are_still_joined(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(scaling, "MAX_HOT_KEYS", 2)
    df = spark.range(1_000).selectExpr("id % 5 AS key")
    joined_df = join_lookup(
        df, spark.range(5).selectExpr("id AS key", "-id AS value"), ["key"]
    )
    assert collect_sorted_rows(joined_df.groupBy("key", "value").count()) == [
        (key, -key, 200) for key in range(5)
    ]


def test_repeat_rows_distributes_large_repeat_counts_across_tasks(frame, monkeypatch):
    monkeypatch.setattr(scaling, "COPIES_PER_TASK", 10)
    df = frame(
        [("none", 0), ("fewer", -2), ("one", 1), ("even", 20), ("hot", 1_001)],
        "name string, times bigint",
    )
    repeated_df = repeat_rows(df, "times").withColumn("task", F.spark_partition_id())
    assert collect_sorted_rows(repeated_df.groupBy("name").count()) == [
        ("even", 20),
        ("hot", 1_001),
        ("one", 1),
    ]
    assert repeated_df.filter("name = 'hot'").select("task").distinct().count() > 1


def test_materialise_checkpoints_to_shared_dir_without_caching_on_executors(spark):
    def list_checkpoint_files() -> set[Path]:
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rdd-*/part-*"))

    files_before = list_checkpoint_files()
    cached_rdds_before = spark.sparkContext._jsc.getPersistentRDDs().size()
    materialised_df = materialise(spark.range(0, 100, 1, 3))
    assert len(list_checkpoint_files() - files_before) == 3
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= cached_rdds_before
    assert materialised_df.count() == 100


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)
