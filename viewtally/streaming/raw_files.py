"""Compact small chunks from a low-volume topic into larger raw files while the stream runs.

A *chunk* holds the payloads of one checkpoint interval, i.e. one clock minute of arrival time. Chunks are buffered in
the job's state and archived only when their file closes, so readers never see both a chunk and its compacted file.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.functions.times import EPOCH
from viewtally.operators.event_time import BATCH_MS, arrival_batch_start
from viewtally.operators.scaling import cached, join_lookup
from viewtally.session import run_concurrently
from viewtally.sources.literals import create_literal_df
from viewtally.sources.raw_archive import RawArchive, records_to_lines
from viewtally.sources.storage import BatchId
from viewtally.sources.table import TableLayout, Table

PENDING_LINES_LAYOUT = TableLayout(
    "folder string, line string, batch_ms bigint", regroup=True
)
_ESTIMATED_ROW_BYTES = 48


@dataclass(frozen=True)
class FileRollingPolicy:
    """Rolls a file once it reaches ``file_bytes``, and at fixed boundaries every ``checkpoints`` checkpoint intervals."""

    file_bytes: int = 1_024
    checkpoints: int = 5

    def __post_init__(self):
        if self.file_bytes < 1 or self.checkpoints < 1:
            raise ValueError(
                "the file size and the number of checkpoints must be positive"
            )

    def file_starts(self, chunks: Iterable[tuple[int, int]]) -> dict[int, int]:
        """Given ``(start_ms, size_bytes)`` pairs, map each chunk's start to the start of its file's first chunk."""
        file_start_by_chunk = {}
        current_period = None
        file_start_ms = None
        current_bytes = 0
        for start_ms, size_bytes in sorted(chunks):
            period = start_ms // (self.checkpoints * BATCH_MS)
            if period != current_period or current_bytes >= self.file_bytes:
                current_period = period
                file_start_ms = start_ms
                current_bytes = 0
            file_start_by_chunk[start_ms], current_bytes = (
                file_start_ms,
                current_bytes + size_bytes,
            )
        return file_start_by_chunk


@dataclass(frozen=True)
class CompactingWriter:
    """Writes the files that a micro-batch closes, and buffers the latest file's chunks in the ``waiting`` table."""

    raw: RawArchive
    rule: FileRollingPolicy
    waiting: Table

    def write(self, batch_df: DataFrame, batch: BatchId) -> None:
        if self.waiting.has(batch):
            return
        if self.raw.has_written(self._last_token()):
            self.finish()
        pending_folders = self.waiting.folders()
        with cached(
            records_to_lines(batch_df, arrival_batch_start()).union(
                self.waiting.scan(pending_folders)
            )
        ) as lines_df:
            labelled_df, latest_label = self._labelled(lines_df)
            # The next micro-batch may have more records for the last minute, so its file stays open regardless of size.
            is_open = F.col("label") == latest_label
            staged_folders, _ = run_concurrently(
                self.raw.spark,
                lambda: self.waiting.stage(labelled_df.filter(is_open)),
                lambda: self._write_files(labelled_df.filter(~is_open), str(batch)),
            )
        self.waiting.commit(
            staged_folders, pending_folders, batch, {"last_batch": str(batch)}
        )

    def finish(self) -> None:
        """Flush the last open file at the end of a bounded input."""
        if pending_folders := self.waiting.folders():
            self._write_files(
                self._labelled(self.waiting.scan(pending_folders))[0],
                self._last_token(),
            )
            self.waiting.commit(remove=pending_folders)

    def _last_token(self) -> str:
        return f"{self.waiting.notes().get('last_batch')}-last"

    def _labelled(self, lines_df: DataFrame) -> tuple[DataFrame, str]:
        """Return the lines with their file's ``label``, and the latest label. The lookup has one row per minute."""
        chunk_sizes = (
            lines_df.groupBy("batch_ms")
            .agg(F.sum(F.octet_length("line") + 1))
            .collect()
        )
        label_rows = [
            {"batch_ms": chunk_ms, "label": _format_timestamp_label(file_start_ms)}
            for chunk_ms, file_start_ms in self.rule.file_starts(chunk_sizes).items()
        ]
        lookup_df = create_literal_df(
            lines_df.sparkSession, label_rows, "batch_ms bigint, label string"
        )
        labelled_df = join_lookup(
            lines_df,
            lookup_df,
            ["batch_ms"],
            lookup_bytes=len(label_rows) * _ESTIMATED_ROW_BYTES,
        )
        return labelled_df, label_rows[-1]["label"] if label_rows else ""

    def _write_files(self, labelled_df: DataFrame, token: str) -> None:
        self.raw.write(
            labelled_df.repartition(
                self.raw.spark.sparkContext.defaultParallelism, "label"
            ),
            token,
        )


def file_start(path_col: str) -> Column:
    """Parse the start minute of a compacted file's first chunk from its path."""
    return F.try_to_timestamp(
        F.regexp_extract(path_col, r"-(\d{8}T\d{4}Z)-[^/]*\z", 1),
        F.lit("yyyyMMdd'T'HHmmX"),
    )


def _format_timestamp_label(start_ms: int) -> str:
    start = EPOCH + timedelta(milliseconds=start_ms)
    return f"{start.year:04d}{start:%m%dT%H%M}Z"
