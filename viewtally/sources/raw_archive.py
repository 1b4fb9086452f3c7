"""Raw archive that stores every message byte for byte in JSON Lines files partitioned by ``year=/month=/day=``."""

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.functions.text import format_partition_path
from viewtally.functions.times import utc_day
from viewtally.sources.literals import create_literal_df
from viewtally.sources.storage import REPLACED_DIR, Folder

# Default naming for raw files.
FILE_PREFIX = "raw-pageviews"
FILE_SUFFIX = ".jsonl"

_DATE_PARTITION_PATTERN = "year=([0-9]+)/month=([0-9]+)/day=([0-9]+)"
# Non-date directory names are hex-encoded to prevent path traversal outside the root.
_UNDATED_PREFIX = "undated="
# Text readers strip a leading byte order mark (BOM). A file name suffix flags files where it is part of a message.
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_BOM_FILE_SUFFIX = f"-bom{FILE_SUFFIX}"
_LINE_COLUMNS = ["folder", "file", "line"]


def records_to_lines(records_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return each non-null payload as ``line``, with its arrival date partition path as ``folder``."""
    return records_df.filter("payload IS NOT NULL").select(
        format_partition_path(utc_day("arrival_time")).alias("folder"),
        F.col("payload").alias("line"),
        *extra_cols,
    )


def files_to_lines(files_df: DataFrame) -> DataFrame:
    """Explode whole files into ``folder``, ``file``, ``number`` and ``line`` rows, splitting on line feeds only."""
    split_df = files_df.withColumn("pieces", F.split("file_text", "\n"))
    # Keep the text after the last line feed only if it is non-empty.
    lines = F.expr("slice(pieces, 1, size(pieces) - int(element_at(pieces, -1) = ''))")
    return split_df.select(
        "folder",
        F.expr("string(file_id) AS file"),
        F.posexplode(lines).alias("number", "line"),
    )


class RawArchive:
    """A date-partitioned archive of ``<prefix>-*.jsonl`` files under one root directory."""

    def __init__(self, spark: SparkSession, path: str, prefix: str = FILE_PREFIX):
        if not prefix or prefix.startswith(("_", ".")) or "/" in prefix:
            raise ValueError(f"readers would not find files with the prefix {prefix!r}")
        self.spark = spark
        self.prefix = prefix
        self._root = Folder(spark, path)
        self._own_tokens: set[str] = set()

    def open_for_writing(self) -> None:
        """Create the root directory if needed and complete any writes interrupted by a crash."""
        self._root.make()
        self._root.finish_adding_files()

    def has_files(self, folder: str) -> bool:
        subdir = (
            folder
            if re.fullmatch(_DATE_PARTITION_PATTERN, folder)
            else _UNDATED_PREFIX + folder.encode().hex().upper()
        )
        return bool(self._root.names(subdir))

    def has_written(self, token: str) -> bool:
        return self._root.has_added(token)

    def unused_paths(self) -> list[str]:
        """List unreferenced paths: replaced files from other runs, files orphaned by a crash, and staged files."""
        return self._root.unused()

    def write(self, lines_df: DataFrame, token: str) -> None:
        """Append lines to their partitions. Repeating a write with the same idempotency ``token`` adds nothing.

        Each task writes one file per ``folder`` and optional ``label``. The label becomes part of the file name.
        """
        self._write(lines_df, token)

    def _write(
        self,
        lines_df: DataFrame,
        token: str,
        sort_cols: Sequence[str] = (),
        moved_out: Mapping[str, str] | None = None,
    ) -> None:
        def stage_files(staging_dir: str) -> dict[str, str]:
            is_dated = F.col("folder").rlike(rf"\A{_DATE_PARTITION_PATTERN}\z")
            subdir = F.when(is_dated, F.col("folder")).otherwise(
                F.concat(F.lit(_UNDATED_PREFIX), F.hex("folder"))
            )
            label_suffix = [F.lit("-"), "label"] if "label" in lines_df.columns else []
            output_df = lines_df.withColumn(
                "stem", F.concat(subdir, F.lit(f"/{self.prefix}"), *label_suffix)
            )
            output_df = output_df.sortWithinPartitions("stem", *sort_cols).select(
                "stem", "line"
            )
            output_df.write.partitionBy("stem").text(
                self._root / staging_dir, lineSep="\n"
            )
            self._own_tokens.add(token)
            files = self._root.matching(f"{staging_dir}/stem=*/part-*")
            bom_files = self._root.starting_with(files, _BYTE_ORDER_MARK.encode())
            return {
                file: _build_final_name(file, token, index, file in bom_files)
                for index, file in enumerate(files)
            }

        self._root.add_files_once(token, stage_files, moved_out)

    def filter_files(
        self, files: Sequence[str], filter_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite ``files`` (values of the ``file`` column) with the lines ``filter_fn`` returns, preserving order.

        Old files written by this instance are deleted. The rest are retained in ``_replaced``.
        """
        rel_paths = [
            re.search(
                f"({_DATE_PARTITION_PATTERN}|{_UNDATED_PREFIX}[0-9A-F]*)/[^/]+$",
                unquote(file),
            )[0]
            for file in files
        ]
        filtered_df = filter_fn(self._read([self._root / path for path in rel_paths]))
        moved_out = {
            path: f"{REPLACED_DIR}/{path.replace('/', ',')}" for path in rel_paths
        }
        self._write(
            filtered_df.repartition("file"),
            uuid.uuid4().hex,
            ["file", "block", "number"],
            moved_out,
        )
        for token in self._own_tokens:
            for path in self._root.added_files(token) & moved_out.keys():
                self._root.remove_own(moved_out[path])

    def lines(self) -> DataFrame:
        """Read every archived line with its ``folder`` and ``file``."""
        return self._read([self._root.path]).select(*_LINE_COLUMNS)

    def lines_between(self, start_date: date, end_date: date) -> DataFrame:
        """Read lines that arrived in the inclusive date range. Other partitions are pruned before listing files."""
        start, end = ((day.year, day.month, day.day) for day in (start_date, end_date))
        matches = (
            re.fullmatch(_DATE_PARTITION_PATTERN, folder)
            for folder in self._root.matching("year=*/month=*/day=*")
        )
        paths = [
            self._root / match[0]
            for match in matches
            if match and start <= tuple(map(int, match.groups())) <= end
        ]
        if not paths:
            return create_literal_df(
                self.spark,
                [],
                ", ".join(f"{column} string" for column in _LINE_COLUMNS),
            )
        return self._read(paths)

    def _read(self, paths: list[str]) -> DataFrame:
        """Read lines with their file split offset (``block``) and a ``number`` that increases within each split."""
        path = F.col("_metadata.file_path")
        parent_dir = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
        undated_dir = F.unhex(F.substring_index(parent_dir, "=", -1)).cast("string")
        dated_dir = F.substring_index(F.substring_index(path, "/", -4), "/", 3)
        columns = [
            F.when(parent_dir.startswith(_UNDATED_PREFIX), undated_dir)
            .otherwise(dated_dir)
            .alias("folder"),
            path.alias("file"),
            F.col("value").alias("line"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("number"),
        ]
        text_df = self.spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
        has_bom = F.col("_metadata.file_name").endswith(_BOM_FILE_SUFFIX)

        first_in_block = F.min("number").over(Window.partitionBy("file", "block"))
        stripped_bom = F.when(
            (F.col("block") == 0) & (F.col("number") == first_in_block),
            _BYTE_ORDER_MARK,
        )
        bom_df = (
            text_df.filter(has_bom)
            .select(*columns)
            .withColumn("line", F.concat_ws("", stripped_bom, "line"))
        )
        return text_df.filter(~has_bom).select(*columns).union(bom_df)


def _build_final_name(staged_path: str, token: str, index: int, has_bom: bool) -> str:
    stem = unquote(staged_path.split("/")[-2].removeprefix("stem="))
    return f"{stem}-{token}-{index:05d}{_BOM_FILE_SUFFIX if has_bom else FILE_SUFFIX}"
