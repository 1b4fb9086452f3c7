"""Runs table rewrites in the background so that they do not block micro-batches."""

from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor, wait

from viewtally.sources.table import Rewrite


class BackgroundCompactor:
    """Stages rewrites on a background thread. The job commits them between micro-batches, when it has no active reads.

    A rewrite interrupted by a shutdown leaves the table unchanged and is retried after the restart.
    """

    def __init__(self):
        self._begun: list[tuple[Rewrite, Future]] = []

    def is_busy(self) -> bool:
        return not all(future.done() for _, future in self._begun)

    def begin(self, rewrites: Iterable[Rewrite]) -> None:
        executor = ThreadPoolExecutor(1, thread_name_prefix="upkeep")
        self._begun += [
            (rewrite, executor.submit(rewrite.stage))
            for rewrite in rewrites
            if rewrite.old
        ]
        executor.shutdown(wait=False)

    def finish(self) -> None:
        """Wait for pending rewrites and commit them, discarding any whose source folders were since removed or replaced."""
        pending, self._begun = self._begun, []
        wait([future for _, future in pending])
        for rewrite, future in pending:
            if set(rewrite.old) <= set(rewrite.table.folders()):
                rewrite.table.commit(future.result(), rewrite.old)
            elif not future.exception():
                rewrite.table.unstage(future.result())
