"""Publish the two main tables as Apache Iceberg tables in a Spark catalog, so other engines can read them.

Requires the Iceberg Spark runtime on the classpath.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.times import day_pruning_filter, at
from viewtally.operators.scaling import collect_distinct_days
from viewtally.sources.storage import BatchId
from viewtally.sources.warehouse import DATABASE

# Column mappings for each table: (published name, data type, source column in the warehouse).
PUBLISHED_COLUMNS = {
    "page_view": [
        ("userId", "int", "user_id"),
        ("postCode", "string", "postcode"),
        ("webpage", "string", "webpage"),
        ("timestamp", "timestamp", "event_time"),
    ],
    "postcode_view_count": [
        ("postCode", "string", "postcode"),
        ("timestamp", "timestamp", "window_start"),
        ("count", "bigint", "view_count"),
    ],
}

_BATCH_PROPERTY = "micro-batch"


def build_file_system_catalog_config(catalog: str, path: str) -> dict[str, str]:
    """Return the session settings for a file-based Hadoop catalog, which needs no metastore."""
    prefix = f"spark.sql.catalog.{catalog}"
    return {
        prefix: "org.apache.iceberg.spark.SparkCatalog",
        f"{prefix}.type": "hadoop",
        f"{prefix}.warehouse": path,
    }


def to_published_schema(df: DataFrame, name: str) -> DataFrame:
    return df.select(
        *(
            F.col(source).cast(dtype).alias(column)
            for column, dtype, source in PUBLISHED_COLUMNS[name]
        )
    )


def from_published_schema(df: DataFrame, name: str) -> DataFrame:
    return df.select(
        *(F.col(column).alias(source) for column, _, source in PUBLISHED_COLUMNS[name])
    )


@dataclass(frozen=True)
class CatalogTable:
    """The Iceberg table ``<catalog>.pageviews.<name>``. Write methods expect the warehouse's column names."""

    spark: SparkSession
    catalog: str
    name: str

    @property
    def full_name(self) -> str:
        return f"{self.catalog}.{DATABASE}.{self.name}"

    def definition(self) -> str:
        columns = ", ".join(
            f"`{column}` {dtype} NOT NULL"
            for column, dtype, _ in PUBLISHED_COLUMNS[self.name]
        )
        return f"""
            CREATE TABLE IF NOT EXISTS {self.full_name} ({columns})
            USING iceberg PARTITIONED BY (days(`timestamp`))
            TBLPROPERTIES ('format-version' = '2', 'write.merge.mode' = 'merge-on-read')"""

    def create(self) -> None:
        """Create the table if it does not exist."""
        self.spark.sql(self.definition())

    def append(self, df: DataFrame, batch_id: BatchId) -> None:
        """Append rows idempotently, skipping the write if a snapshot is already tagged with this micro-batch."""
        snapshots_df = self.spark.table(f"{self.full_name}.snapshots")
        if snapshots_df.filter(
            F.col("summary")[_BATCH_PROPERTY] == str(batch_id)
        ).isEmpty():
            writer = to_published_schema(df, self.name).writeTo(self.full_name)
            writer.option(
                f"snapshot-property.{_BATCH_PROPERTY}", str(batch_id)
            ).append()

    def upsert(self, counts_df: DataFrame) -> None:
        """Upsert counts by postcode and window start, scanning only the affected day partitions."""
        key_match = F.expr(
            f"{self.name}.postCode = changed.postCode AND {self.name}.`timestamp` = changed.`timestamp`"
        )
        partition_filter = day_pruning_filter(
            f"{self.name}.`timestamp`", collect_distinct_days(counts_df, "window_start")
        )
        merge = (
            to_published_schema(counts_df, self.name)
            .alias("changed")
            .mergeInto(self.full_name, key_match & partition_filter)
        )
        merge.whenMatched().updateAll().whenNotMatched().insertAll().merge()

    def replace_days(self, df: DataFrame, first_day: date, last_day: date) -> None:
        """Atomically overwrite the partitions from ``first_day`` to ``last_day`` (inclusive) with ``df``."""
        in_range = (F.col("timestamp") >= at(first_day)) & (
            F.col("timestamp") < at(last_day + timedelta(days=1))
        )
        to_published_schema(df, self.name).writeTo(self.full_name).overwrite(in_range)
