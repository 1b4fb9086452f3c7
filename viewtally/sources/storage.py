"""File operations for any Hadoop-compatible file system, using Spark's Hadoop client."""

import json
import posixpath
import uuid
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from itertools import compress
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Hidden directories for the uncommitted and replaced data of a table or archive.
STAGING_DIR = "_staging"
REPLACED_DIR = "_replaced"

_FILES_PER_MOVE_WORKER = 16
_MAX_MOVE_WORKERS = 64


class BatchId(NamedTuple):
    """Identifies a micro-batch of a stream so that sinks can detect replays."""

    stream: str
    number: int

    def __str__(self) -> str:
        return f"{self.stream}-{self.number:09d}"


class Folder:
    """A directory on shared storage. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        if not path:
            raise ValueError("a folder needs a path")
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def __truediv__(self, rel_path: str) -> str:
        return posixpath.join(self.path, rel_path)

    def _at(self, rel_path: str):
        return self._hadoop_path(self / rel_path)

    def is_local(self) -> bool:
        return self._files.getUri().getScheme() == "file"

    def moves_at_once(self) -> bool:
        """Return whether directory renames are atomic. Object stores copy directories file by file."""
        return self._files.getUri().getScheme() in ("file", "hdfs", "viewfs")

    def exists(self, rel_path: str = "") -> bool:
        return self._files.exists(self._at(rel_path))

    def make(self, rel_path: str = "") -> None:
        self._files.mkdirs(self._at(rel_path))

    def size(self, rel_path: str = "") -> int:
        return self._files.getContentSummary(self._at(rel_path)).getLength()

    def names(self, rel_path: str = "") -> list[str]:
        """List a directory's non-hidden entries, or return an empty list if it does not exist."""
        if not self.exists(rel_path):
            return []
        entries = (
            status.getPath().getName()
            for status in self._files.listStatus(self._at(rel_path))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def matching(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, in sorted order."""
        return [
            _get_relative_path(status, pattern)
            for status in self._files.globStatus(self._at(pattern)) or ()
        ]

    def sizes(self, pattern: str) -> list[int]:
        return [
            status.getLen()
            for status in self._files.globStatus(self._at(pattern)) or ()
        ]

    def starting_with(self, rel_paths: Collection[str], prefix: bytes) -> set[str]:
        """Return the files whose contents start with ``prefix``."""

        def has_prefix(rel_path: str) -> bool:
            stream = self._files.open(self._at(rel_path))
            try:
                return bytes(stream.readNBytes(len(prefix))) == prefix
            finally:
                stream.close()

        return set(compress(rel_paths, self._for_each(has_prefix, rel_paths)))

    def last_matching(self, pattern: str) -> str | None:
        statuses = self._files.globStatus(self._at(pattern))
        return (
            _get_relative_path(statuses[len(statuses) - 1], pattern)
            if statuses
            else None
        )

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``. The target's parent directory must exist."""
        if not self._files.rename(self._at(source), self._at(target)):
            raise OSError(f"could not move {self / source} to {self / target}")

    def move_all(self, *phases: Mapping[str, str]) -> None:
        """Apply each phase of moves in order, ignoring moves that have already completed."""

        def apply_move(move: tuple[str, str]) -> None:
            try:
                self.move(*move)
            except (OSError, Py4JJavaError):
                if self.exists(move[0]):
                    raise

        for moves in phases:
            self._for_each(self.make, set(map(posixpath.dirname, moves.values())))
            self._for_each(apply_move, moves.items())

    def finish_moves(self, *phases: Mapping[str, str]) -> None:
        """Resume a possibly interrupted ``move_all``. Read-only if every move has already completed."""
        for moves in phases:
            for source, target in compress(
                moves.items(), self._for_each(self.exists, moves)
            ):
                if self.exists(target):
                    # Object stores rename by copy-then-delete, so an interruption can leave files at both paths.
                    missing = (
                        set(self.names(source)) - set(self.names(target))
                        if self._is_folder(source)
                        else ()
                    )
                    self.move_all(
                        {f"{source}/{file}": f"{target}/{file}" for file in missing}
                    )
                    target = f"{REPLACED_DIR}/{uuid.uuid4().hex}"
                self.move_all({source: target})

    def unused(self) -> list[str]:
        """Return the full paths of all remaining staged or replaced entries."""
        return [
            self / path
            for subdir in (REPLACED_DIR, STAGING_DIR)
            for path in self.matching(f"{subdir}/*")
        ]

    def remove_own(self, rel_path: str) -> None:
        """Recursively delete a path. Use only for randomly named paths that the caller created in this run."""
        self._files.delete(self._at(rel_path), True)

    def remove_own_at_exit(self) -> None:
        """Delete this directory on application exit. The caller must have just created it with a random name."""
        self._files.deleteOnExit(self._at(""))

    def read_json(self, rel_path: str):
        stream = self._files.open(self._at(rel_path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, rel_path: str, value) -> bool:
        """Write a JSON file atomically unless it already exists. Return whether this call created it."""
        temp_path = posixpath.join(
            posixpath.dirname(rel_path), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(self._at(temp_path), False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        created = not self.exists(rel_path) and self._files.rename(
            self._at(temp_path), self._at(rel_path)
        )
        if not created:
            self.remove_own(temp_path)
            if not self.exists(rel_path):
                raise OSError(f"could not create {self / rel_path}")
        return created

    def add_files_once(
        self,
        token: str,
        stage_fn: Callable[[str], dict[str, str]],
        moved_out: Mapping[str, str] | None = None,
    ) -> None:
        """Add a set of files exactly once per idempotency ``token``.

        ``stage_fn`` writes the files to the given staging directory and returns a mapping of staged to final paths.
        These moves, and the ``moved_out`` moves for the files they replace, are saved in a commit record before any
        is applied. A retry after a crash therefore completes the same set of files instead of writing a new one.
        """
        staging_dir = f"{STAGING_DIR}/{uuid.uuid4().hex}-{token}"
        is_new = not self.has_added(token) and self.create_json(
            self._receipt(token), [moved_out or {}, stage_fn(staging_dir)]
        )
        (self.move_all if is_new else self.finish_moves)(
            *self.read_json(self._receipt(token))
        )
        self.remove_own(staging_dir)

    def has_added(self, token: str) -> bool:
        return self.exists(self._receipt(token))

    def added_files(self, token: str) -> set[str]:
        return (
            set(self.read_json(self._receipt(token))[-1].values())
            if self.has_added(token)
            else set()
        )

    def finish_adding_files(self) -> None:
        """Roll forward any commits whose file moves were interrupted by a crash."""
        for staging_dir in self.names(STAGING_DIR):
            token = staging_dir.partition("-")[2]
            if self.has_added(token):
                self.finish_moves(*self.read_json(self._receipt(token)))

    def _is_folder(self, rel_path: str) -> bool:
        return self._files.getFileStatus(self._at(rel_path)).isDirectory()

    def _for_each(self, func: Callable, files: Collection) -> list:
        """Apply ``func`` to each file. Large remote batches run in parallel because each file costs a round trip."""
        if len(files) < _FILES_PER_MOVE_WORKER or self.is_local():
            return list(map(func, files))
        with ThreadPoolExecutor(
            min(len(files) // _FILES_PER_MOVE_WORKER, _MAX_MOVE_WORKERS)
        ) as pool:
            return list(pool.map(func, files))

    @staticmethod
    def _receipt(token: str) -> str:
        return f"_receipts/{token}.json"


def _get_relative_path(status, pattern: str) -> str:
    """Return the trailing components of a file's path, to the same depth as the glob pattern."""
    return "/".join(status.getPath().toString().split("/")[-len(pattern.split("/")) :])
