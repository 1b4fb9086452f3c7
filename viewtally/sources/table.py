"""Plain Parquet tables that any engine can read, updated by swapping whole directories::

    <day column>=<date>/write=<number>/part-*.parquet

Spark writes new rows to a hidden staging directory. A versioned commit record lists the directories to remove and
add before any are moved. The next client to open the table rolls the latest commit forward, so a commit interrupted
by a crash is still applied in full. Commit records also track micro-batch IDs to prevent duplicate writes.

Tables support one writer at a time. Concurrent writers require a rename that refuses to overwrite, as on HDFS.
"""

import posixpath
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import reduce
from itertools import groupby, takewhile

from pyspark.sql import Column, DataFrame, SparkSession

from viewtally.functions.times import utc_day
from viewtally.schemas import parse_column_types
from viewtally.sources.literals import create_literal_df
from viewtally.sources.storage import REPLACED_DIR, STAGING_DIR, BatchId, Folder

CROWDED_FOLDERS = 32

Transform = Callable[[DataFrame], DataFrame]


class ConcurrentModificationError(RuntimeError):
    """Raised when another writer has replaced the rows that a commit was computed from."""


@dataclass(frozen=True)
class TableLayout:
    """A table's schema and storage layout.

    ``day`` names the partition column and the timestamp column whose UTC date it holds. Setting ``key``, which must
    determine the partition, makes the table a ``KeyedTable``, where an upsert matching ``deleted_when`` deletes its key.

    By default, rows are written without a shuffle. Set ``regroup`` to rebalance first if that would produce many small
    files, either because each task has few rows or because its rows span all days. ``sorted_by`` names a sort column,
    so filters on it can skip most of each file.
    """

    schema: str
    day: tuple[str, str] | None = None
    key: Sequence[str] = ()
    deleted_when: str | None = None
    regroup: bool = False
    sorted_by: str | None = None


@dataclass(frozen=True)
class Rewrite:
    """Directories to rewrite and a callable that stages their replacement. Staging may overlap with other writes."""

    table: "Table"
    old: list[str]
    stage: Callable[[], list[str]]

    def run(self) -> list[str]:
        return self.table.commit(self.stage(), self.old) if self.old else []


@dataclass(frozen=True)
class _CommitRecord:
    number: int = 0
    moved_out: dict[str, str] = field(default_factory=dict)
    moved_in: dict[str, str] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class Table:
    """A Parquet table at a path. A query fails if a directory it is reading gets replaced, and can be retried."""

    # Locations of the data directories, relative to the table path.
    _AREAS: Sequence[str] = ("",)

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        self.spark = spark
        self.path = path
        self.layout = layout
        self._root = Folder(spark, path)
        self._receipt = _CommitRecord()
        self._folders: list[str] = []
        self._own: set[str] = set()

    def exists(self) -> bool:
        return self._newest().number > 0

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.commit()

    def notes(self) -> dict:
        """Return the small metadata values that writers committed with their rows, such as read offsets."""
        return self._newest().notes

    def has(self, batch: BatchId | None) -> bool:
        """Return whether this micro-batch, or a later one from the same stream, has been committed."""
        return (
            batch is not None
            and self._newest().batches.get(batch.stream, -1) >= batch.number
        )

    def folders(self, days: Iterable[date | None] | None = None) -> list[str]:
        """List the data directories for the given days, or for the whole table."""
        self._newest()
        day_filter = None if days is None else set(days)
        return [
            folder
            for folder in self._folders
            if day_filter is None or self.day_of(folder) in day_filter
        ]

    def day_of(self, folder: str) -> date | None:
        """Parse a directory's partition date. Dates outside years 1 to 9999 clamp to ``date.min`` or ``date.max``."""
        if not (day := self._day_folder(folder).partition("=")[2]):
            return None
        if day.startswith(("-", "0000")):
            return date.min
        return date.max if day.startswith("+") else date.fromisoformat(day)

    def days(self, first: date = date.min, last: date = date.max) -> list[date]:
        """List the stored partition dates from ``first`` to ``last``, inclusive."""
        return sorted(day for day in self.folders_per_day() if first <= day <= last)

    def folders_per_day(self) -> Counter[date | None]:
        """Count data directories per day. A table without date partitions uses the single key ``None``."""
        return Counter(map(self.day_of, self.folders()))

    def crowded_days(self) -> list[date | None]:
        return [
            day
            for day, dir_count in self.folders_per_day().items()
            if dir_count >= CROWDED_FOLDERS
        ]

    def file_sizes(self, folder: str) -> list[int]:
        return self._root.sizes(f"{folder}/*.parquet")

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the given date partitions, or the whole table."""
        return self._current(self.folders(days))

    def scan(self, folders: Sequence[str], *metadata_cols: str) -> DataFrame:
        """Read committed or staged directories. ``metadata_cols`` may select ``write`` and ``_metadata`` fields."""
        schema = self.layout.schema + (
            f", {self.layout.day[0]} date" if self.layout.day else ""
        )
        if not folders:
            return create_literal_df(self.spark, [], schema)

        def read_dirs(base_path: str, dirs: Iterable[str]) -> DataFrame:
            reader = self.spark.read.schema(f"{schema}, write string").option(
                "basePath", self._root / base_path
            )
            return reader.parquet(*(self._root / folder for folder in dirs)).selectExpr(
                *parse_column_types(schema), *metadata_cols
            )

        return reduce(
            DataFrame.union,
            (
                read_dirs(base_path, dirs)
                for base_path, dirs in groupby(sorted(folders), _get_base_path)
            ),
        )

    def append(
        self, df: DataFrame, batch: BatchId | None = None, notes: Mapping | None = None
    ) -> None:
        """Append rows unless this micro-batch has already been committed."""
        if not self.has(batch):
            self.commit(self.stage(df), batch=batch, notes=notes)

    def replace(self, df: DataFrame, days: Iterable[date] | None = None) -> None:
        """Overwrite the given date partitions, or the whole table, with ``df``."""
        old_dirs = self.folders(days)
        self.commit(self.stage(df), old_dirs)

    def replace_written_days(self, df: DataFrame) -> None:
        """Overwrite only the date partitions present in ``df`` (dynamic partition overwrite)."""
        staged_dirs = self.stage(df)
        self.commit(staged_dirs, self.folders(map(self.day_of, staged_dirs)))

    def rewrite(
        self, days: Iterable[date | None], transform: Transform = lambda df: df
    ) -> Rewrite:
        """Plan a rewrite that applies ``transform`` to these days' current rows and compacts each to one directory."""
        old_dirs = self.folders(days)
        return Rewrite(
            self,
            old_dirs,
            lambda: self.stage(transform(self._current(old_dirs)), regroup=True),
        )

    def stage(
        self,
        df: DataFrame,
        regroup: bool | None = None,
        write_each: Column | None = None,
    ) -> list[str]:
        """Write one staging directory per day and ``write_each`` value, and return their paths for ``commit``."""
        layout = self.layout
        day_partition = {layout.day[0]: utc_day(layout.day[1])} if layout.day else {}
        partition_cols = (
            day_partition
            if write_each is None
            else day_partition | {"write": write_each}
        )
        cast_exprs = (
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in parse_column_types(layout.schema).items()
        )
        df = df.selectExpr(*cast_exprs).withColumns(partition_cols)
        # Only adaptive query execution can split a large date partition across tasks, so skip the rebalance without it.
        aqe_enabled = df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        if aqe_enabled and (layout.regroup if regroup is None else regroup):
            df = df.hint("rebalance", *partition_cols)
        if layout.sorted_by:
            df = df.sortWithinPartitions(*partition_cols, layout.sorted_by)

        staging_dir = f"{STAGING_DIR}/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_cols).parquet(self._root / staging_dir)
        staged_dirs = self._root.matching(
            posixpath.join(staging_dir, *(f"{name}=*" for name in partition_cols))
        )
        if not staged_dirs:
            self._root.remove_own(staging_dir)
        self._own.update(staged_dirs)
        return staged_dirs

    def unstage(self, folders: Iterable[str]) -> None:
        """Clean up the staging directories that this instance created for ``folders``."""
        staged_dirs = {
            folder
            for folder in self._own.intersection(folders)
            if folder.startswith(STAGING_DIR)
        }
        self._own -= staged_dirs
        for staging_dir in set(map(_get_base_path, staged_dirs)):
            self._root.remove_own(staging_dir)

    def commit(
        self,
        add: Sequence[str] = (),
        remove: Sequence[str] = (),
        batch: BatchId | None = None,
        notes: Mapping | None = None,
        area: str = "",
    ) -> list[str]:
        """Add and remove directories in one commit, and return the final paths of those added.

        Removed directories written by this instance are deleted. The rest are retained in ``_replaced``.
        """
        while True:
            last_commit = self._newest()
            if not self._can_swap(add, remove, area):
                self.unstage(add)
                raise ConcurrentModificationError(
                    f"{self.path} was rewritten meanwhile; run the job again"
                )
            version = last_commit.number + 1
            write_dirs = (
                f"write={version:09d}-{index:05d}" for index in range(len(add))
            )
            commit_record = _CommitRecord(
                version,
                {
                    folder: f"{REPLACED_DIR}/{folder.replace('/', ',')}"
                    for folder in remove
                },
                {
                    folder: posixpath.join(area, self._day_folder(folder), write_dir)
                    for folder, write_dir in zip(add, write_dirs)
                },
                last_commit.batches | ({batch.stream: batch.number} if batch else {}),
                last_commit.notes | dict(notes or {}),
            )
            if self._root.create_json(
                _get_commit_record_path(version), asdict(commit_record)
            ):
                break
        self._root.move_all(commit_record.moved_out, commit_record.moved_in)
        self._receipt = commit_record
        self._folders = sorted(
            {*self._folders, *commit_record.moved_in.values()} - {*add, *remove}
        )

        self._own.update(
            commit_record.moved_in[folder] for folder in self._own.intersection(add)
        )
        self.unstage(add)
        for folder in self._own.intersection(remove):
            self._root.remove_own(commit_record.moved_out[folder])
        self._own -= {*add, *remove}
        return list(commit_record.moved_in.values())

    def unused_folders(self) -> list[str]:
        """List unreferenced paths: replaced data from other runs, data orphaned by a crash, and staged data."""
        self._newest()
        return self._root.unused()

    def _can_swap(self, add: Sequence[str], remove: Sequence[str], area: str) -> bool:
        return {
            *remove,
            *(folder for folder in add if not folder.startswith(STAGING_DIR)),
        } <= set(self._folders)

    def _current(self, folders: Sequence[str]) -> DataFrame:
        return self.scan(folders)

    def _day_folder(self, folder: str) -> str:
        day = self.layout.day
        return (
            next(part for part in folder.split("/") if part.startswith(f"{day[0]}="))
            if day
            else ""
        )

    def _newest(self) -> _CommitRecord:
        """Roll forward and return the latest commit. Directories are relisted only after another writer commits."""
        while self._is_behind() and (
            commit_path := self._root.last_matching("_receipts/[0-9]*.json")
        ):
            commit_record = _CommitRecord(**self._root.read_json(commit_path))
            self._root.finish_moves(commit_record.moved_out, commit_record.moved_in)
            write_glob = (
                f"{self.layout.day[0]}=*/write=*" if self.layout.day else "write=*"
            )
            listings = (
                self._root.matching(posixpath.join(area, write_glob))
                for area in self._AREAS
            )
            self._receipt, self._folders = commit_record, sorted(
                folder for folders in listings for folder in folders
            )
        return self._receipt

    def _is_behind(self) -> bool:
        cached_version = self._receipt.number
        return self._root.exists(
            _get_commit_record_path(cached_version + 1)
        ) or not self._root.exists(_get_commit_record_path(cached_version))


def _get_commit_record_path(version: int) -> str:
    return f"_receipts/{version:012d}.json"


def _get_base_path(folder: str) -> str:
    """Return the part of a path before its partition directories."""
    return "/".join(takewhile(lambda part: "=" not in part, folder.split("/")))
