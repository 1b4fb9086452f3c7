"""Splitting stored records into micro-batches for replay."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.made_up import ms_to_datetime
from viewtally.functions.times import DAY_MS, MINUTE_MS
from viewtally.sources.storage import Folder
from viewtally.streaming.job import StreamJob
from viewtally.streaming.replay import assign_time_buckets, replay_in_order

ARRIVAL_SCHEMA = "arrival_time timestamp"


class BatchRecorder(StreamJob):
    def __init__(self, spark, checkpoint):
        super().__init__(spark, checkpoint)
        self.batches = []

    def process(self, batch_df, batch):
        self.batches.append(collect_sorted_rows(batch_df))


def test_time_buckets_are_balanced_despite_outlier(frame):
    df = frame(
        [
            (ms_to_datetime(-1_000 * DAY_MS),),
            *((ms_to_datetime(minute * MINUTE_MS),) for minute in range(98)),
        ],
        ARRIVAL_SCHEMA,
    )
    bucket_sizes_df = df.groupBy(
        assign_time_buckets(df, "arrival_time", min_pieces=4).alias("piece")
    ).count()
    assert [size for _, size in collect_sorted_rows(bucket_sizes_df)] == [
        25,
        25,
        25,
        24,
    ]


def test_time_bucket_starts_exactly_at_requested_boundary(frame):
    df = frame([(ms_to_datetime(ms),) for ms in (0, 29, 30, 31)], ARRIVAL_SCHEMA)
    bucket_col = assign_time_buckets(
        df, "arrival_time", min_pieces=1, cut_at=ms_to_datetime(30)
    )
    assert collect_sorted_rows(
        df.select(F.unix_millis("arrival_time"), bucket_col)
    ) == [(0, 0), (29, 0), (30, 30), (31, 30)]


@pytest.mark.parametrize("at_once", [True, False], ids=["file system", "object store"])
def test_replay_runs_one_micro_batch_per_bucket_in_order_and_removes_staged_files(
    spark, frame, tmp_path, monkeypatch, at_once
):
    monkeypatch.setattr(Folder, "moves_at_once", lambda folder: at_once)
    arrivals = [(ms_to_datetime(minute * MINUTE_MS),) for minute in range(-4, 4)]
    job = BatchRecorder(spark, str(tmp_path))
    replay_in_order(
        frame(arrivals[::-1], ARRIVAL_SCHEMA).repartition(3), job, min_pieces=3
    )
    assert job.batches == [arrivals[:3], arrivals[3:6], arrivals[6:]]
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("replay-*"))
