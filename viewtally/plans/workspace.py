"""An isolated, temporary workspace for the outputs of a single query."""

from functools import partial

from pyspark.sql import SparkSession

from viewtally.session import create_temp_dir, run_concurrently
from viewtally.sources.datasets import load
from viewtally.sources.keyed_table import DEFAULT_MERGE_INTERVAL
from viewtally.sources.raw_archive import RawArchive
from viewtally.sources.topics import Topic, open_topic
from viewtally.sources.warehouse import Warehouse


class Workspace(Warehouse):
    """A temporary warehouse in the shared directory, with its own raw archive and topics."""

    def __init__(self, spark: SparkSession, merge_every: int = DEFAULT_MERGE_INTERVAL):
        super().__init__(spark, create_temp_dir(spark, "workspace"), merge_every)

    @classmethod
    def holding(
        cls,
        spark: SparkSession,
        data_dir: str,
        *tables: str,
        merge_every: int = DEFAULT_MERGE_INTERVAL,
    ) -> "Workspace":
        """Create a workspace seeded with copies of the given input tables, for a job that modifies them."""
        workspace = cls(spark, merge_every)
        run_concurrently(
            spark,
            *(
                partial(workspace.start_from, name, load(spark, data_dir, name))
                for name in tables
            ),
        )
        return workspace

    def reopened(self) -> Warehouse:
        """Reopen the warehouse from storage with no in-memory state, as after a restart."""
        return Warehouse(self.spark, self.path, self.merge_every)

    def raw_archive(self) -> RawArchive:
        return RawArchive(self.spark, f"{self.path}/raw")

    def topic(self, name: str) -> Topic:
        return open_topic(self.spark, f"{self.path}/topics", name)
