"""Maintain two changelogs of count updates: one of cumulative counts and one of deltas."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.functions.times import as_utc, at
from viewtally.operators.counts import (
    sum_partial_counts,
    increments,
    get_latest_updates,
)
from viewtally.schemas import COUNT_COLUMNS, COUNT_KEY
from viewtally.sources.warehouse import Warehouse


def log_updates(warehouse: Warehouse, updates: DataFrame) -> None:
    """Upsert updates into ``count_update_log``, deduplicating any that are redelivered."""
    warehouse["count_update_log"].upsert(
        updates.distinct().withColumn("in_base", F.lit(False))
    )


def compact_old_commits(warehouse: Warehouse, cutoff: datetime) -> None:
    """Compact the updates committed at or before ``cutoff`` to the latest per key, flagged ``in_base``.

    The base snapshot is fully written before it atomically replaces the old commits. Days after the
    cutoff are left unchanged.
    """
    log = warehouse.existing("count_update_log")

    def compact(updates: DataFrame) -> DataFrame:
        is_old = F.col("commit_time") <= at(cutoff)
        base = get_latest_updates(updates.filter(is_old)).withColumn(
            "in_base", F.lit(True)
        )
        return base.union(updates.filter(~is_old).select(*base.columns))

    log.rewrite(log.days(last=as_utc(cutoff).date()), compact).run()


def append_deltas(
    warehouse: Warehouse, initial_counts: DataFrame, updates: DataFrame
) -> None:
    """Write the deltas of complete commits to ``count_delta_log``. Commits must arrive in order.

    Deltas are computed against the log's state before the earliest commit in ``updates`` and stored by commit
    time, so replaying a commit is idempotent.
    """
    log = warehouse["count_delta_log"]
    if log.folders():
        prior_deltas = log.read().filter(
            F.col("commit_time") < updates.agg(F.min("commit_time")).scalar()
        )
        initial_counts = _apply_deltas(initial_counts, prior_deltas)
    log.upsert(increments(initial_counts, updates))


def rebuild_counts_from_deltas(
    warehouse: Warehouse, initial_counts: DataFrame
) -> DataFrame:
    """Return the current counts by applying all logged deltas to ``initial_counts``."""
    return _apply_deltas(initial_counts, warehouse["count_delta_log"].read())


def _apply_deltas(counts: DataFrame, deltas: DataFrame) -> DataFrame:
    return sum_partial_counts(
        counts.select(*COUNT_COLUMNS).union(deltas.select(*COUNT_KEY, "delta"))
    )
