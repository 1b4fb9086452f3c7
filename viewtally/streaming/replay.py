"""Replay stored records to streaming jobs in order, simulating a message broker."""

import math
from collections.abc import Sequence
from contextlib import ExitStack
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewtally.functions.times import MINUTE_MS, epoch_ms, floor_to_multiple
from viewtally.session import new_scratch_path, temporary_settings
from viewtally.sources.storage import Folder
from viewtally.streaming.job import StreamJob

_ROWS_PER_CORE_PER_BATCH = 4_000_000
_BYTES_PER_STATE_PARTITION = 2 * 2**20


def assign_time_buckets(
    df: DataFrame, instant: str, min_pieces: int = 2, cut_at: datetime | None = None
) -> Column:
    """Assign rows to time buckets of roughly equal row count, returning each row's bucket start in epoch milliseconds.

    The number of buckets grows with the row count, so that each micro-batch fits the cluster's capacity.
    Buckets start on whole minutes, and at ``cut_at``.
    """
    max_batch_rows = (
        _ROWS_PER_CORE_PER_BATCH * df.sparkSession.sparkContext.defaultParallelism
    )
    millis_sql = f"unix_millis({instant})"
    minute_counts_df = df.groupBy(
        floor_to_multiple(millis_sql, MINUTE_MS).alias("minute_ms")
    ).agg(F.count("*").alias("size"))
    preceding_rows_sql = "sum(size) OVER (ORDER BY minute_ms) - size"
    bucket_size_sql = (
        f"least({max_batch_rows}L, sum(size) OVER () div {min_pieces} + 1)"
    )
    buckets_df = minute_counts_df.selectExpr(
        "minute_ms", f"({preceding_rows_sql}) div {bucket_size_sql} AS piece"
    )
    bucket_starts = [
        start for _, start in buckets_df.groupBy("piece").min("minute_ms").collect()
    ]
    if cut_at:
        bucket_starts.append(epoch_ms(cut_at))
    when_clauses = " ".join(
        f"WHEN {millis_sql} >= {start}L THEN {start}L"
        for start in sorted(bucket_starts, reverse=True)
    )
    return F.expr(f"CASE {when_clauses} END") if bucket_starts else F.lit(0)


class Replay:
    """Splits rows into numbered buckets by ``piece`` and delivers each to the jobs as exactly one micro-batch.

    A bucket is a directory with any number of files, so it is written and read in parallel. It is moved into the
    stream's source directory only after the previous one has been processed. Use this class as a context manager:
    its temporary copy of the rows is deleted on exit.
    """

    def __init__(self, df: DataFrame, piece: Column):
        self.spark = df.sparkSession
        self._schema = df.schema
        self._folder = Folder(self.spark, new_scratch_path(self.spark, "replay"))
        df.withColumn("piece", piece.cast("bigint")).write.partitionBy("piece").parquet(
            self._folder / "waiting"
        )
        self._folder.make("delivered")
        self.waiting = sorted(
            int(name.removeprefix("piece=")) for name in self._folder.names("waiting")
        )

    def __enter__(self) -> "Replay":
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove_own("")

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(self._folder / "delivered")

    def run(self, *jobs: StreamJob, stop_before: float = math.inf) -> None:
        """Start the jobs from their checkpoints, deliver the buckets below ``stop_before``, then stop the jobs."""
        with ExitStack() as query_stack:
            queries = self._start(jobs, query_stack)
            while True:
                # Call twice, because the first call may return based on a directory listing from before the move.
                for query in 2 * queries:
                    query.processAllAvailable()
                if not self.waiting or self.waiting[0] >= stop_before:
                    break
                if self._folder.moves_at_once():
                    self._deliver(self.waiting.pop(0))
                else:
                    # Without an atomic rename, a running query could see a partial bucket and read its rows out of order.
                    query_stack.close()
                    self._deliver(self.waiting.pop(0))
                    queries = self._start(jobs, query_stack)
        for job in jobs:
            job.settle()

    def _start(
        self, jobs: Sequence[StreamJob], query_stack: ExitStack
    ) -> list[StreamingQuery]:
        queries = []
        for job in jobs:
            with temporary_settings(
                self.spark, self._state_size() if job.uses_state_store else {}
            ):
                queries.append(job.start(self.stream(), interval="0 seconds"))
            query_stack.callback(queries[-1].stop)
        return queries

    def _deliver(self, piece: int) -> None:
        # Queries list the source directory constantly, so keep only the last processed bucket, which a restart reopens.
        for processed_bucket in sorted(self._folder.names("delivered"), key=int)[:-1]:
            self._folder.remove_own(f"delivered/{processed_bucket}")
        self._folder.move(f"waiting/piece={piece}", f"delivered/{piece}")

    def _state_size(self) -> dict[str, str]:
        """Return a shuffle partition setting sized to the replay, as each state partition writes files per micro-batch."""
        num_partitions = math.ceil(self._folder.size() / _BYTES_PER_STATE_PARTITION) + 1
        cores = self.spark.sparkContext.defaultParallelism
        if num_partitions > cores:
            num_partitions = math.ceil(num_partitions / cores) * cores
        conf_key = "spark.sql.shuffle.partitions"
        return {conf_key: str(min(num_partitions, int(self.spark.conf.get(conf_key))))}


def replay_in_order(
    df: DataFrame, *jobs: StreamJob, instant: str = "arrival_time", min_pieces: int = 2
) -> None:
    """Run the jobs over all rows, in micro-batches ordered by the ``instant`` timestamp column."""
    with Replay(df, assign_time_buckets(df, instant, min_pieces)) as replay:
        replay.run(*jobs)
