"""Erase users from the typed archive and from the raw files.

Only folders and files that contain their records are rewritten, in one atomic swap per store. An interrupted run
therefore loses no data, and the next run erases the remaining records.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.functions.payloads import with_user_id
from viewtally.operators.scaling import join_lookup, materialise, size_in_bytes
from viewtally.session import run_concurrently
from viewtally.sources.literals import create_literal_df
from viewtally.sources.raw_archive import RawArchive
from viewtally.sources.table import Table, Transform
from viewtally.sources.warehouse import Warehouse

_SECTION_SCHEMA = (
    "section string, erased_records bigint, kept_records bigint, ownerless_lines bigint"
)
_METRIC_COLUMNS = ["erased_records", "kept_records", "ownerless_lines"]


@dataclass(frozen=True)
class ErasureResult:
    """Erasure metrics and the paths that require manual cleanup.

    For each ``store`` and ``section`` (a day or a raw folder), ``report`` counts the erased records, the records read
    back afterwards, and how many of those have no user ID. ``left_to_delete`` lists the hidden paths that may still
    contain erased records. The library deletes only files written by the same run, so the erasure is not complete
    until the caller deletes these paths.
    """

    report: DataFrame
    left_to_delete: list[str]


def erase_users(
    warehouse: Warehouse, raw: RawArchive, users: DataFrame
) -> ErasureResult:
    """Remove the rows and lines of every ``user_id`` in ``users``, which can be arbitrarily large.

    Lines that are not JSON objects with an integer ``userId`` are retained, since they cannot be attributed to a
    user. Files that contain such lines are listed in the ``ownerless_line`` table for review.
    """
    user_lookup = materialise(
        users.selectExpr("bigint(user_id) AS user_id", "true AS is_listed").distinct()
    )
    lookup_bytes = size_in_bytes(user_lookup)
    archive = warehouse.existing("page_view")

    def flag_users(records: DataFrame) -> DataFrame:
        return join_lookup(records, user_lookup, ["user_id"], "left", lookup_bytes)

    row_stats, line_stats = run_concurrently(
        warehouse.spark,
        lambda: _erase_rows(archive, flag_users),
        lambda: _erase_lines(raw, flag_users, warehouse["ownerless_line"]),
    )
    stats = row_stats.withColumn("store", F.lit("table")).unionByName(
        line_stats.withColumn("store", F.lit("raw"))
    )
    report = stats.groupBy("store", "section").agg(
        *(F.sum(name).alias(name) for name in _METRIC_COLUMNS)
    )
    return ErasureResult(report, archive.unused_folders() + raw.unused_paths())


def _erase_rows(archive: Table, flag_users: Transform) -> DataFrame:
    if not (folders := archive.folders()):
        return create_literal_df(archive.spark, [], _SECTION_SCHEMA)
    match_counts = flag_users(archive.scan(folders, "write")).groupBy(
        "event_day", "write"
    )
    match_counts = materialise(match_counts.agg(F.count("is_listed").alias("erased")))
    affected_writes = {
        f"write={row.write}" for row in match_counts.filter("erased > 0").collect()
    }
    if old_folders := [
        folder for folder in folders if folder.rpartition("/")[2] in affected_writes
    ]:
        archive.commit(
            archive.stage(
                flag_users(archive.scan(old_folders)).filter("is_listed IS NULL")
            ),
            old_folders,
        )

    retained = materialise(archive.read().groupBy("event_day").count())
    erased = match_counts.selectExpr("string(event_day)", "erased", "0L", "0L")
    return erased.union(
        retained.selectExpr("string(event_day)", "0L", "count", "0L")
    ).toDF("section", *_METRIC_COLUMNS)


def _erase_lines(
    raw: RawArchive, flag_users: Transform, review_table: Table
) -> DataFrame:
    raw.open_for_writing()
    match_counts = flag_users(with_user_id(raw.lines(), "line")).groupBy(
        "folder", "file"
    )
    match_counts = materialise(match_counts.agg(F.count("is_listed").alias("erased")))
    # Collects one name per affected file, which is no more than the archive listing already fetched.
    if old_files := [row.file for row in match_counts.filter("erased > 0").collect()]:
        raw.filter_files(
            old_files,
            lambda lines: flag_users(with_user_id(lines, "line")).filter(
                "is_listed IS NULL"
            ),
        )

    retained = with_user_id(raw.lines(), "line").groupBy("folder", "file")
    retained = materialise(
        retained.agg(
            F.count("*").alias("lines"),
            F.expr("count_if(user_id IS NULL) AS line_count"),
        )
    )
    review_table.replace(retained.filter("line_count > 0"))
    erased = match_counts.selectExpr("folder", "erased", "0L", "0L")
    return erased.union(
        retained.selectExpr("folder", "0L", "lines", "line_count")
    ).toDF("section", *_METRIC_COLUMNS)
