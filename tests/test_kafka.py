"""Tests for the Kafka topic, using a fake connector with the real schema. Brokers and messages are synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from tests.compare import collect_sorted_rows
from tests.made_up import LIVE_START
from viewtally.schemas import TOPIC_RECORD_SCHEMA, parse_column_types
from viewtally.sources import topics
from viewtally.sources.storage import BatchId
from viewtally.sources.topics import FolderTopic, open_topic


@pytest.fixture
def sent(spark, tmp_path, monkeypatch) -> Path:
    """Register the fake Kafka connector and return the path of the file it logs writes to.

    Partition 3 has one record whose value is the reader's options. Partition 4 has one record with a far-future
    timestamp for each timestamp type.
    """
    log_path = tmp_path / "sent.json"
    arrival_time = LIVE_START

    class FakeKafkaClient(DataSourceReader, DataSourceWriter):
        def __init__(self, options):
            self.options = dict(options)

        def read(self, partition):
            yield None, json.dumps(self.options).encode(), self.options[
                "subscribe"
            ], 3, 2**40, arrival_time, 1
            for timestamp_type in (-1, 0, 1):
                yield None, None, self.options[
                    "subscribe"
                ], 4, timestamp_type, arrival_time.replace(year=9000), timestamp_type

        def write(self, rows):
            log_path.write_text(
                json.dumps([self.options, [row.asDict() for row in rows]])
            )
            return WriterCommitMessage()

    class FakeKafkaDataSource(DataSource):
        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int"
            )

        def reader(self, schema):
            return FakeKafkaClient(self.options)

        def writer(self, schema, overwrite):
            return FakeKafkaClient(self.options)

    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(topics, "KAFKA_FORMAT", FakeKafkaDataSource.name())
    return log_path


def test_open_topic_selects_kafka_or_folder_by_address(spark, tmp_path):
    assert isinstance(open_topic(spark, str(tmp_path), "views"), FolderTopic)
    topic = open_topic(
        spark, "kafka://one:9092,two:9092", "views", {"security.protocol": "SSL"}
    )
    assert topic.read_options() == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "kafka.security.protocol": "SSL",
        "subscribe": "views",
        "startingOffsets": "earliest",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
    }
    assert json.loads(topic.read_options({0: 12, 1: None})["startingOffsets"]) == {
        "views": {"0": 12, "1": -2}
    }


def test_records_are_read_as_text_and_messages_are_sent_without_a_key(
    spark, frame, sent
):
    topic = open_topic(spark, "kafka://one:9092", "views")
    assert dict(topic.stream("reader").dtypes) == parse_column_types(
        TOPIC_RECORD_SCHEMA
    )
    ((*metadata, payload),) = collect_sorted_rows(
        topic.read().filter("partition_id = 3")
    )
    assert metadata == [3, 2**40, LIVE_START]
    assert json.loads(payload)["kafka.security.protocol"] == "PLAINTEXT"

    topic.write(frame([("é",)], "payload string").coalesce(1), BatchId("test", 0))
    options, messages = json.loads(sent.read_text())
    assert (options["kafka.bootstrap.servers"], options["topic"], messages) == (
        "one:9092",
        "views",
        [{"value": "é"}],
    )


def test_rate_limit_applies_only_to_streaming_reads(spark):
    topic = open_topic(spark, "kafka://one:9092", "views")
    records_per_core = (
        int(topic.stream_options("reader")["maxOffsetsPerTrigger"])
        / spark.sparkContext.defaultParallelism
    )
    assert (
        records_per_core == topics.RECORDS_PER_CORE
        and "maxOffsetsPerTrigger" not in topic.read_options()
    )
    throttled_topic = open_topic(spark, "kafka://one:9092", "views", max_records=10)
    assert throttled_topic.stream_options("reader")["maxOffsetsPerTrigger"] == "10"


def test_future_arrival_time_is_allowed_only_for_broker_timestamps(spark, sent):
    records_df = (
        open_topic(spark, "kafka://one:9092", "views").read().filter("partition_id = 4")
    )
    assert collect_sorted_rows(
        records_df.selectExpr("msg_offset", "arrival_time > now()")
    ) == [(-1, False), (0, False), (1, True)]
