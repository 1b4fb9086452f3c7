"""Last-write-wins upserts into a plain Parquet table.

Parquet files are immutable, so an upsert is *merged* by rewriting the affected day partitions. To avoid that cost in
every micro-batch, a stream can write its changes to the hidden ``_pending`` directory, to be merged periodically.
``read`` applies pending changes immediately (merge-on-read). Other engines see one row per key, as of the last merge.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.sources.storage import BatchId
from viewtally.sources.table import CROWDED_FOLDERS, TableLayout, Table, Transform

DEFAULT_MERGE_INTERVAL = CROWDED_FOLDERS
_PENDING_DIR = "_pending"


class KeyedTable(Table):
    """A table with one row per key. Changes are due for merging after ``merge_every`` commits."""

    _AREAS = ("", _PENDING_DIR)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        merge_every: int = DEFAULT_MERGE_INTERVAL,
    ):
        super().__init__(spark, path, layout)
        self.merge_every = merge_every

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows and merge immediately so all readers see them. Keys in ``df`` must be unique."""
        self.stream_upsert(df)
        self.merge()

    def stream_upsert(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Upsert rows, allowing the merge to be deferred. Skipped if this micro-batch is already committed."""
        if not self.has(batch_id):
            self.commit_upsert(self.stage(df), batch_id)

    def commit_upsert(
        self,
        staged: Sequence[str],
        batch_id: BatchId | None = None,
        metadata: dict | None = None,
    ) -> None:
        """Run the commit step of ``stream_upsert``, for jobs that stage several outputs before committing any."""
        self.commit(staged, batch=batch_id, notes=metadata, area=_PENDING_DIR)

    def merge(self) -> None:
        """Merge all pending changes. A partition's only folder is moved, not rewritten, unless deletes may apply."""
        days = set(map(self.day_of, self._pending()))
        folder_counts = self.folders_per_day()
        movable_folders = self.folders(
            day
            for day in days
            if folder_counts[day] == 1 and not self.layout.deleted_when
        )
        rewrite = self.rewrite(days.difference(map(self.day_of, movable_folders)))
        if days:
            self.commit(
                movable_folders + (rewrite.stage() if rewrite.old else []), rewrite.old
            )

    def crowded_days(self) -> list[date | None]:
        """Return all days with pending changes once the oldest change is due, so idle partitions are merged too."""
        versions = [
            int(folder.rpartition("write=")[2].partition("-")[0])
            for folder in self._pending()
        ]
        is_due = (
            versions and self._newest().number - min(versions) + 1 >= self.merge_every
        )
        return list(dict.fromkeys(map(self.day_of, self._pending()))) if is_due else []

    def read(
        self, days: Iterable[date] | None = None, key_filter: Transform = lambda df: df
    ) -> DataFrame:
        """Return the current rows for the given days, or for the whole table.

        ``key_filter`` selects rows by key. It runs before pending changes are applied, to keep lookups cheap.
        """
        return self._current(self.folders(days), key_filter)

    def _can_swap(self, add: Sequence[str], remove: Sequence[str], area: str) -> bool:
        """Also reject adding merged rows to a partition that retains merged data, which could expose duplicate keys."""
        retained = (
            folder
            for folder in {*self._folders} - {*remove}
            if not folder.startswith(_PENDING_DIR)
        )
        is_disjoint = area == _PENDING_DIR or set(
            map(self._day_folder, retained)
        ).isdisjoint(map(self._day_folder, add))
        return is_disjoint and super()._can_swap(add, remove, area)

    def _pending(self) -> list[str]:
        return [folder for folder in self.folders() if folder.startswith(_PENDING_DIR)]

    def _current(
        self, folders: Sequence[str], key_filter: Transform = lambda df: df
    ) -> DataFrame:
        pending = [folder for folder in folders if folder.startswith(_PENDING_DIR)]
        changed_days = set(map(self.day_of, pending))
        key_cols = list(self.layout.key)
        unchanged_df = key_filter(
            self.scan(
                [
                    folder
                    for folder in folders
                    if self.day_of(folder) not in changed_days
                ]
            )
        )
        if not pending:
            return unchanged_df

        changes_df = latest_df = key_filter(self.scan(pending, "write"))
        if len(pending) > len(changed_days):
            value_cols = (
                name for name in changes_df.columns if name not in (*key_cols, "write")
            )
            version = F.expr("bigint(substring_index(write, '-', 1))")
            latest_df = changes_df.groupBy(*key_cols).agg(
                *(F.max_by(name, version).alias(name) for name in value_cols)
            )
        if self.layout.deleted_when:
            latest_df = latest_df.filter(f"NOT ({self.layout.deleted_when})")
        if base_folders := [
            folder
            for folder in folders
            if self.day_of(folder) in changed_days and folder not in pending
        ]:
            unchanged_df = unchanged_df.unionByName(
                key_filter(self.scan(base_folders)).join(
                    changes_df, key_cols, "left_anti"
                )
            )
        return unchanged_df.unionByName(latest_df.drop("write"))
