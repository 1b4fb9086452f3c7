"""The tables that the jobs maintain, under one warehouse path."""

from pyspark.sql import DataFrame, SparkSession

from viewtally import schemas
from viewtally.schemas import COUNT_KEY, OFFSET_KEY
from viewtally.sources.keyed_table import DEFAULT_MERGE_INTERVAL, KeyedTable
from viewtally.sources.table import TableLayout, Table

# Database name, used both in warehouse paths and in the catalog.
DATABASE = "pageviews"

_WINDOW_DAY_PARTITION = ("window_day", "window_start")
_COMMIT_DAY_PARTITION = ("commit_day", "commit_time")
_VIEWS_LAYOUT = TableLayout(schemas.VIEW_SCHEMA, day=("event_day", "event_time"))
_COUNTS_LAYOUT = TableLayout(schemas.COUNT_SCHEMA, _WINDOW_DAY_PARTITION, COUNT_KEY)
_QUARANTINE_LAYOUT = TableLayout(
    f"{schemas.TOPIC_RECORD_SCHEMA}, reason string",
    ("arrival_day", "arrival_time"),
    OFFSET_KEY,
    regroup=True,
)
_OFFSETS_LAYOUT = TableLayout(
    f"{schemas.OFFSET_COMMIT_SCHEMA}, records_read bigint",
    _COMMIT_DAY_PARTITION,
    key=["group_name", "partition_id", "commit_time"],
)

LAYOUTS = {
    "page_view": _VIEWS_LAYOUT,
    "distinct_page_view": TableLayout(
        f"{schemas.VIEW_SCHEMA}, copies bigint", _VIEWS_LAYOUT.day, regroup=True
    ),
    "expired_day_total": TableLayout(
        "event_day date, postcode string, view_count bigint"
    ),
    "daily_user_sketch": TableLayout(
        "postcode string, day_start timestamp, users binary",
        day=("event_day", "day_start"),
        regroup=True,
    ),
    "postcode_view_count": TableLayout(
        f"{schemas.COUNT_SCHEMA}, written_by string", _WINDOW_DAY_PARTITION, COUNT_KEY
    ),
    "applied_update": TableLayout(
        "postcode string, window_start timestamp, update_id bigint",
        _WINDOW_DAY_PARTITION,
        COUNT_KEY,
        sorted_by="window_start",
    ),
    "count_publication": TableLayout(
        "postcode string, window_start timestamp, published_in timestamp",
        _WINDOW_DAY_PARTITION,
    ),
    "live_view_count": _COUNTS_LAYOUT,
    "distinct_view_count": _COUNTS_LAYOUT,
    "final_view_count": TableLayout(
        f"{schemas.COUNT_SCHEMA}, closed_in timestamp", ("closing_day", "closed_in")
    ),
    "sliding_view_count": TableLayout(
        "postcode string, window_start timestamp, window_end timestamp, view_count bigint",
        _WINDOW_DAY_PARTITION,
        COUNT_KEY,
    ),
    "hourly_view_count": TableLayout(
        "postcode string, hour_start timestamp, view_count bigint, window_count bigint",
        day=("hour_day", "hour_start"),
        key=["postcode", "hour_start"],
    ),
    "count_update_log": TableLayout(
        f"{schemas.COUNT_UPDATE_SCHEMA}, in_base boolean",
        _COMMIT_DAY_PARTITION,
        ["update_id"],
        regroup=True,
    ),
    "count_delta_log": TableLayout(
        "postcode string, window_start timestamp, commit_time timestamp, delta bigint",
        _COMMIT_DAY_PARTITION,
        key=[*COUNT_KEY, "commit_time"],
        regroup=True,
    ),
    "user_session": TableLayout(
        "user_id bigint, session_start timestamp, session_end timestamp, view_count bigint, page_count bigint",
        day=("start_day", "session_start"),
        key=["user_id", "session_start"],
        deleted_when="view_count = 0",
    ),
    "silence_alert": TableLayout(
        "postcode string, last_seen timestamp, resumed_at timestamp",
        day=("alert_day", "last_seen"),
        key=["postcode", "last_seen"],
    ),
    "frequent_page": TableLayout(
        "webpage string, approx_views bigint, total_views bigint"
    ),
    "archive_offsets": _OFFSETS_LAYOUT,
    "count_offsets": _OFFSETS_LAYOUT,
    "ownerless_line": TableLayout(
        "folder string, file string, line_count bigint", regroup=True
    ),
    "archive_quarantine": _QUARANTINE_LAYOUT,
    "count_quarantine": _QUARANTINE_LAYOUT,
    "late_quarantine": _QUARANTINE_LAYOUT,
    "line_quarantine": TableLayout(
        "file string, line string, reason string, copies bigint",
        key=["file", "line"],
        regroup=True,
    ),
}


class Warehouse:
    """Looks up tables by name: ``warehouse["page_view"]`` is the table at ``<path>/pageviews/page_view``.

    Streaming jobs merge their upserts in the background every ``merge_every`` micro-batches, making them visible to
    other engines. With ``merge_every=1``, each micro-batch merges its upserts synchronously.
    """

    def __init__(
        self, spark: SparkSession, path: str, merge_every: int = DEFAULT_MERGE_INTERVAL
    ):
        if not path:
            raise ValueError("a warehouse needs a path")
        self.spark = spark
        self.path = path.rstrip("/")
        self.merge_every = merge_every
        self._tables: dict[str, Table] = {}

    def __getitem__(self, name: str) -> Table:
        if name not in self._tables:
            table_args = (self.spark, f"{self.path}/{DATABASE}/{name}", LAYOUTS[name])
            self._tables[name] = (
                KeyedTable(*table_args, self.merge_every)
                if LAYOUTS[name].key
                else Table(*table_args)
            )
        return self._tables[name]

    def existing(self, name: str) -> Table:
        """Return a required input table. Raise if it is missing, so a wrong path is not treated as an empty table."""
        if not self[name].exists():
            raise FileNotFoundError(f"the warehouse at {self.path} has no table {name}")
        return self[name]

    def start_from(self, name: str, seed_df: DataFrame) -> None:
        """Seed an empty table with initial rows. Counts get ``written_by`` set to ``start``."""
        if self[name].folders():
            raise FileExistsError(
                f"the warehouse at {self.path} already has rows in {name}"
            )
        self[name].append(seed_df.selectExpr("*", "'start' AS written_by"))

    def tables(self) -> dict[str, Table]:
        """Return the existing tables, keyed by name."""
        return {name: self[name] for name in LAYOUTS if self[name].exists()}

    def has_consumer_offsets(self) -> bool:
        return self["archive_offsets"].exists() or self["count_offsets"].exists()

    def consumer_offsets(self) -> DataFrame:
        """Return the offsets committed by the archiving and counting jobs."""
        return (
            self["archive_offsets"]
            .read()
            .union(self["count_offsets"].read())
            .drop("commit_day")
        )

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job's offsets and state."""
        return f"{self.path}/_checkpoints/{job_name}"
