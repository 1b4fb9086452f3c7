"""Streaming jobs that publish messages to a topic and archive messages from it."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from viewtally.functions.payloads import (
    decode,
    encode,
    filter_rejected,
    to_archive_rows,
)
from viewtally.jobs.table_compaction import plan_compaction
from viewtally.operators.scaling import cached
from viewtally.session import run_concurrently
from viewtally.sources.catalog import CatalogTable
from viewtally.sources.literals import create_literal_df
from viewtally.sources.offsets import OffsetLog, collect_partition_offsets
from viewtally.sources.quarantine import fail_on_rejected
from viewtally.sources.raw_archive import RawArchive, records_to_lines
from viewtally.sources.storage import BatchId, Folder
from viewtally.sources.table import Rewrite
from viewtally.sources.topics import Topic
from viewtally.sources.warehouse import Warehouse
from viewtally.streaming.job import StreamJob, WarehouseJob
from viewtally.streaming.raw_files import (
    PENDING_LINES_LAYOUT,
    CompactingWriter,
    FileRollingPolicy,
)

COMPACT_EVERY = 32


class PublishJob(StreamJob):
    """Publishes each row as a JSON message with at-least-once delivery."""

    def __init__(self, topic: Topic, checkpoint: str):
        super().__init__(topic.spark, checkpoint)
        self.topic = topic

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(encode())

    def process(self, batch_df: DataFrame, batch: BatchId) -> None:
        self.topic.write(batch_df, batch)


class RawCopyJob(StreamJob):
    """Copies every non-null payload to the raw archive without parsing it.

    By default each task writes its own files, which suits a high-volume topic. If ``file_rule`` is set, files are
    compacted according to that rolling policy.
    """

    def __init__(
        self,
        raw_archive: RawArchive,
        checkpoint: str,
        file_rule: FileRollingPolicy | None = None,
    ):
        super().__init__(raw_archive.spark, checkpoint)
        self.raw = raw_archive
        self.file_rule = file_rule
        self._compacting = CompactingWriter(
            raw_archive,
            file_rule or FileRollingPolicy(),
            self.state_table("pieces", PENDING_LINES_LAYOUT),
        )
        raw_archive.open_for_writing()
        if not file_rule:
            self.finish()

    def process(self, batch_df: DataFrame, batch: BatchId) -> None:
        if self.file_rule:
            self._compacting.write(batch_df, batch)
        else:
            self.raw.write(records_to_lines(batch_df), str(batch))

    def finish(self) -> None:
        """Flush the lines buffered for the open file, e.g. at the end of a bounded input."""
        self._compacting.finish()


class ArchiveJob(WarehouseJob):
    """Reads the topic once and writes both unmodified raw files and typed ``page_view`` rows.

    Invalid records go to ``archive_quarantine``. In ``strict`` mode the first one fails the job instead, before
    its micro-batch writes anything. An optional ``mirror`` catalog table receives the same rows as ``page_view``, and
    ``file_rule`` enables raw file compaction. The table's small files are compacted in the background, and the job's
    commits are logged to ``archive_offsets``.

    Each partition's next offset is committed atomically with the table's rows. If ``start_positions`` is set,
    a new checkpoint starts from those saved offsets, falling back to the given ones for partitions that have none.
    This lets the job take over from another consumer, and keeps a lost checkpoint from duplicating rows in the table.
    """

    name = "raw-sink"

    def __init__(
        self,
        warehouse: Warehouse,
        raw_archive: RawArchive,
        *,
        strict: bool = False,
        start_positions: Mapping[int, int] | None = None,
        mirror: CatalogTable | None = None,
        file_rule: FileRollingPolicy | None = None,
        checkpoint: str | None = None,
    ):
        super().__init__(warehouse, checkpoint)
        self.raw = raw_archive
        self.strict = strict
        self.views = warehouse["page_view"]
        self.quarantine = self.upserted("archive_quarantine")
        self.offsets = OffsetLog(self.upserted("archive_offsets"), self.name)
        self.raw_copy = RawCopyJob(raw_archive, self.checkpoint, file_rule)
        self.start_positions = self._first_start(start_positions)
        self.mirror = mirror
        self._compaction_is_due = False
        self.views.create()
        if mirror:
            mirror.create()

    def saved_positions(self) -> dict[int, int]:
        """The offset after the last archived record of each partition."""
        return _parse_partition_keys(self.views.notes().get("positions", {}))

    def _first_start(
        self, fallback_offsets: Mapping[int, int] | None
    ) -> dict[int, int]:
        """Return this checkpoint's starting offsets. Restarts reuse them, since the checkpoint tracks later reads."""
        checkpoint_dir = Folder(self.spark, self.checkpoint)
        checkpoint_dir.create_json(
            "start.json",
            (
                {}
                if fallback_offsets is None
                else {**fallback_offsets, **self.saved_positions()}
            ),
        )
        return _parse_partition_keys(checkpoint_dir.read_json("start.json"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        if self.start_positions:
            start_offsets_df = create_literal_df(
                self.spark,
                (
                    {"partition_id": partition, "start": offset}
                    for partition, offset in self.start_positions.items()
                ),
                "partition_id bigint, start bigint",
            )
            unread_df = stream_df.join(start_offsets_df, "partition_id", "left").filter(
                "start IS NULL OR msg_offset >= start"
            )
            stream_df = unread_df.drop("start")
        return decode(stream_df)

    def process(self, batch_df: DataFrame, batch: BatchId) -> None:
        if self.offsets.table.has(batch):
            return
        self._compaction_is_due |= (batch.number + 1) % COMPACT_EVERY == 0
        with cached(batch_df):
            # This also materializes the cache, so the writers do not each re-read the topic.
            partition_offsets = collect_partition_offsets(batch_df)
            if self.strict:
                fail_on_rejected(batch_df)
            staged_offsets, staged_views, *_ = run_concurrently(
                self.spark,
                lambda: self.offsets.stage(batch_df, batch),
                lambda: (
                    []
                    if self.views.has(batch)
                    else self.views.stage(to_archive_rows(batch_df), regroup=True)
                ),
                lambda: self.raw_copy.process(batch_df, batch),
                lambda: self.quarantine.stream_upsert(filter_rejected(batch_df), batch),
            )
            if self.mirror:
                self.mirror.append(to_archive_rows(batch_df), batch)
        next_offsets = self.saved_positions()
        for partition, offset, _ in partition_offsets:
            next_offsets[partition] = max(offset, next_offsets.get(partition, offset))
        self.views.commit(staged_views, batch=batch, notes={"positions": next_offsets})
        # Commit the offset log last, because it marks the micro-batch as complete.
        self.offsets.commit(staged_offsets, partition_offsets, batch)

    def rewrites(self) -> list[Rewrite]:
        """Return the rewrites that are due. The small-file check needs a file listing, so it only runs periodically."""
        days, self._compaction_is_due = (
            self.views.crowded_days() if self._compaction_is_due else []
        ), False
        return [*super().rewrites(), plan_compaction(self.views, days)]


def _parse_partition_keys(stored_offsets: Mapping[str, int]) -> dict[int, int]:
    """Convert partition ids back to integers, since JSON keys are always strings."""
    return {int(partition): offset for partition, offset in stored_offsets.items()}
