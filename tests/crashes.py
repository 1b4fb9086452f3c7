"""Fault injection helpers that crash a job right after each step that modifies storage."""

from collections.abc import Callable
from threading import Lock, Semaphore
from unittest.mock import patch

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from viewtally.sources.storage import Folder
from viewtally.streaming.job import StreamJob
from viewtally.streaming.replay import Replay, assign_time_buckets


class SimulatedCrash(RuntimeError):
    pass


def run_until_crash(run_job: Callable[[], object], moves: int = 0) -> bool:
    """Allow ``run_job`` one commit marker write followed by ``moves`` file moves, and crash it if it attempts more.

    Returns True if the crash was triggered, or False if the job finished first.
    """
    write_lock = Lock()
    remaining_moves = Semaphore(moves)
    create_json = Folder.create_json
    move = Folder.move

    def create_json_or_crash(folder: Folder, name: str, value) -> bool:
        if folder.exists(name):
            return False
        if (
            write_lock.acquire(blocking=False)
            and create_json(folder, name, value)
            and moves
        ):
            return True
        raise SimulatedCrash("crash on purpose")

    def move_or_crash(folder: Folder, source: str, target: str) -> None:
        if (
            write_lock.locked()
            and not source.startswith("waiting/")
            and not remaining_moves.acquire(blocking=False)
        ):
            raise SimulatedCrash("crash on purpose")
        move(folder, source, target)

    with patch.multiple(Folder, create_json=create_json_or_crash, move=move_or_crash):
        try:
            run_job()
        except (SimulatedCrash, StreamingQueryException) as error:
            assert "crash on purpose" in str(error)
            return True
    return False


def run_with_crashes(run_job: Callable[[], object], at_most: int) -> None:
    """Crash ``run_job`` after each successive step, up to ``at_most`` times, then run it to completion."""
    crash_count = 0
    while crash_count < at_most and run_until_crash(run_job, moves=crash_count % 2):
        crash_count += 1
    assert crash_count
    run_job()


def replay_with_crashes(
    df: DataFrame,
    job_factory: Callable[[], StreamJob],
    at_most: int = 20,
    instant: str = "arrival_time",
) -> None:
    """Replay the first half of ``df`` normally and the second with injected crashes, using a new job for each run."""
    with Replay(df.coalesce(1), assign_time_buckets(df, instant)) as replay:
        replay.run(job_factory(), stop_before=replay.waiting[1])
        run_with_crashes(lambda: replay.run(job_factory()), at_most)
