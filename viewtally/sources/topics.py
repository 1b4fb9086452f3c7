"""JSON message topics, backed by Kafka or by a directory that emulates it."""

import json
import time
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.schemas import TOPIC_RECORD_SCHEMA
from viewtally.sources.datasets import stream_files
from viewtally.sources.storage import BatchId, Folder

# Default names of the input topic and the late-event topic.
VIEW_TOPIC = "pageviews"
LATE_TOPIC = "pageviews-late-events"

RECORDS_PER_CORE = 500_000

KAFKA_FORMAT = "kafka"
KAFKA_SCHEME = "kafka://"
_KAFKA_EARLIEST = -2
_KAFKA_CREATE_TIME, _KAFKA_LOG_APPEND_TIME = 0, 1
_ROWS_PER_TASK_ID_RANGE = 2**33


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with unkeyed, at-least-once writes. Requires Spark's Kafka connector on the classpath.

    Each micro-batch reads at most ``max_records``, which defaults to ``RECORDS_PER_CORE`` per core. Any remaining
    backlog is deferred to later micro-batches.
    """

    spark: SparkSession
    servers: str
    name: str
    client_settings: Mapping[str, str] = field(default_factory=dict)
    max_records: int | None = None

    def client_options(self) -> dict[str, str]:
        settings = {
            "security.protocol": "PLAINTEXT",
            **self.client_settings,
            "bootstrap.servers": self.servers,
        }
        return {f"kafka.{name}": value for name, value in settings.items()}

    def read_options(
        self, positions: Mapping[int, int | None] | None = None
    ) -> dict[str, str]:
        """Build source options. If given, ``positions`` must cover every partition; a ``None`` offset means earliest."""
        starting_offsets = "earliest"
        if positions:
            offsets = {
                str(partition): _KAFKA_EARLIEST if offset is None else offset
                for partition, offset in positions.items()
            }
            starting_offsets = json.dumps({self.name: offsets})
        # Spark defaults to one task per Kafka partition. minPartitions splits the larger ones into offset ranges.
        min_partitions = str(self.spark.sparkContext.defaultParallelism)
        return {
            **self.client_options(),
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "minPartitions": min_partitions,
        }

    def stream_options(
        self, group_prefix: str, positions: Mapping[int, int | None] | None = None
    ) -> dict[str, str]:
        limit = (
            self.max_records
            or RECORDS_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        return {
            **self.read_options(positions),
            "groupIdPrefix": group_prefix,
            "maxOffsetsPerTrigger": str(limit),
        }

    def stream(
        self, group_prefix: str, positions: Mapping[int, int | None] | None = None
    ) -> DataFrame:
        """Stream records for one job, using a consumer group ID that starts with ``group_prefix``."""
        options = self.stream_options(group_prefix, positions)
        return self._records(
            self.spark.readStream.format(KAFKA_FORMAT).options(**options).load()
        )

    def read(self) -> DataFrame:
        return self._records(
            self.spark.read.format(KAFKA_FORMAT).options(**self.read_options()).load()
        )

    def write(self, messages_df: DataFrame, batch: BatchId) -> None:
        writer = (
            messages_df.selectExpr("payload AS value")
            .write.format(KAFKA_FORMAT)
            .mode("append")
        )
        writer.options(**self.client_options(), topic=self.name).save()

    @staticmethod
    def _records(kafka_df: DataFrame) -> DataFrame:
        """Convert to topic records, keeping broker timestamps as is and capping producer timestamps at read time."""
        return kafka_df.selectExpr(
            "bigint(partition) AS partition_id",
            "offset AS msg_offset",
            f"""CASE timestampType WHEN {_KAFKA_LOG_APPEND_TIME} THEN timestamp
                WHEN {_KAFKA_CREATE_TIME} THEN least(timestamp, now()) ELSE now() END AS arrival_time""",
            "string(value) AS payload",
        )


class FolderTopic:
    """A Parquet-backed topic for one producer at a time. Each micro-batch is written exactly once."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = Folder(spark, path)
        self._root.make()

    def stream(
        self, group_prefix: str, positions: Mapping[int, int | None] | None = None
    ) -> DataFrame:
        """Stream all records. File sources cannot seek, so the caller must filter out records before ``positions``."""
        return stream_files(self.spark, self._root.path, TOPIC_RECORD_SCHEMA)

    def read(self) -> DataFrame:
        return self.spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(self._root.path)

    def write(self, messages_df: DataFrame, batch: BatchId) -> None:
        def stage_files(staging_dir: str) -> dict[str, str]:
            # Each task acts as a topic partition. Offsets start at the current time in nanoseconds, which the
            # previous write's offsets cannot have reached, so they increase across writes without tracking state.
            row_index = F.monotonically_increasing_id() % _ROWS_PER_TASK_ID_RANGE
            messages_df.select(
                F.spark_partition_id().cast("bigint").alias("partition_id"),
                (row_index + time.time_ns()).alias("msg_offset"),
                F.current_timestamp().alias("arrival_time"),
                "payload",
            ).write.parquet(self._root / staging_dir)
            return {
                f"{staging_dir}/{file}": file for file in self._root.names(staging_dir)
            }

        self._root.add_files_once(str(batch), stage_files)


Topic = KafkaTopic | FolderTopic


def open_topic(
    spark: SparkSession,
    address: str,
    name: str,
    client_settings: Mapping[str, str] | None = None,
    max_records: int | None = None,
) -> Topic:
    """Open topic ``name`` at a ``kafka://host:port[,host:port]`` address, or as a subdirectory of any other path."""
    if not address:
        raise ValueError("a topic needs the address of its brokers or a folder")
    if address.startswith(KAFKA_SCHEME):
        return KafkaTopic(
            spark,
            address.removeprefix(KAFKA_SCHEME),
            name,
            client_settings or {},
            max_records,
        )
    return FolderTopic(spark, f"{address.rstrip('/')}/{name}")
