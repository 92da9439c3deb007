"""Tests for topics. Kafka tests check connector options and output columns without a broker."""

import json
from datetime import datetime

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from feedweir.operators.records import decode_payloads
from feedweir.schemas import MESSAGE_SCHEMA
from feedweir.sources.topics import FolderTopic, KafkaTopic, connector_options
from feedweir.streaming.runs import Destination
from feedweir.streaming.sinks import read_parquet_sink, stream_to_parquet
from tests.helpers import make_df, collect_tuples

PAYLOAD_SCHEMA = {"msg_key": "string", "msg_value": "string"}


def test_connector_options_add_kafka_prefix_to_client_properties():
    options = {
        "group.id": "g",
        "kafka.client.id": "c",
        "maxOffsetsPerTrigger": "9",
        "auto.offset.reset": "latest",
    }
    assert connector_options(options) == {
        "kafka.group.id": "g",
        "kafka.client.id": "c",
        "maxOffsetsPerTrigger": "9",
        "startingOffsets": "latest",
    }


@pytest.mark.parametrize(
    "name",
    [
        "key.deserializer",
        "kafka.value.deserializer",
        "enable.auto.commit",
        "auto.offset.reset",
    ],
)
def test_rejects_options_spark_would_ignore(name):
    for topic in (KafkaTopic(["broker.example:9092"], "t"), FolderTopic("folder", "t")):
        with pytest.raises(ValueError, match=name):
            topic.with_options({name: "none"})


def test_kafka_options_default_to_earliest_offset_and_include_all_brokers():
    topic = KafkaTopic(
        ["a.example:9092", " b.example:9092"],
        "patients",
        options={"acks": "all", "minPartitions": "64"},
    )
    client_options = {
        "kafka.bootstrap.servers": "a.example:9092,b.example:9092",
        "kafka.acks": "all",
    }
    assert topic.reader_options() == client_options | {
        "subscribe": "patients",
        "startingOffsets": "earliest",
        "minPartitions": "64",
        "maxOffsetsPerTrigger": "50000000",
        "maxRecordsPerPartition": "500000",
    }
    assert topic.writer_options() == client_options | {"topic": "patients"}
    assert "acks" not in repr(topic)
    with pytest.raises(ValueError, match="list"):
        KafkaTopic("a.example:9092", "patients")


@pytest.mark.parametrize(("reset", "marker"), [("earliest", -2), ("latest", -1)])
def test_kafka_starting_offsets_include_every_partition(spark, reset, marker):
    topic = KafkaTopic(
        ["a.example:9092"], "patients", 3, options={"auto.offset.reset": reset}
    )
    saved_offsets_df = make_df(
        spark, [(1, 2**33)], {"partition_no": "bigint", "next_offset": "bigint"}
    )
    starting_offsets = topic.reader_options(topic.start_offsets(saved_offsets_df))[
        "startingOffsets"
    ]
    assert json.loads(starting_offsets) == {
        "patients": {"0": marker, "1": 2**33, "2": marker}
    }


def test_kafka_records_map_to_message_schema(spark):
    kafka_df = spark.sql(
        "SELECT X'37' AS key, X'7B7D' AS value, 't' AS topic, 2 AS partition, 5L AS offset, "
        "TIMESTAMP '2025-03-09 02:30:00Z' AS timestamp, 0 AS timestampType"
    )
    messages_df = KafkaTopic.from_wire(kafka_df)
    assert dict(messages_df.dtypes) == MESSAGE_SCHEMA
    assert collect_tuples(messages_df) == [
        ("t", 2, 5, datetime(2025, 3, 9, 2, 30), b"7", b"{}")
    ]


def test_messages_round_trip_through_fake_kafka_connector(spark, tmp_path, monkeypatch):
    class FakeKafkaWriter(DataSourceWriter):
        def __init__(self, options):
            self.log = tmp_path / f"{options['kafka.client.id']}-{options['topic']}"

        def write(self, rows):
            self.log.write_text(json.dumps([(row.key, row.value) for row in rows]))
            return WriterCommitMessage()

    class FakeKafkaReader(DataSourceReader):
        def __init__(self, options):
            self.log = tmp_path / f"{options['kafka.client.id']}-{options['subscribe']}"

        def read(self, partition):
            for offset, (key, value) in enumerate(json.loads(self.log.read_text())):
                yield key and key.encode(), value.encode(), "t", 0, offset, datetime.now()

    class FakeKafkaStreamReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.records = list(FakeKafkaReader(options).read(None))
            self.limit = int(options["maxOffsetsPerTrigger"])

        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            batch = self.records[start["next"] :][: self.limit]
            return iter(batch), {"next": start["next"] + len(batch)}

    class Connector(DataSource):
        def schema(self):
            return (
                "key binary, value binary, topic string, "
                "partition int, offset bigint, timestamp timestamp"
            )

        def reader(self, schema):
            return FakeKafkaReader(self.options)

        def simpleStreamReader(self, schema):
            return FakeKafkaStreamReader(self.options)

        def writer(self, schema, overwrite):
            return FakeKafkaWriter(self.options)

    spark.dataSource.register(Connector)
    monkeypatch.setattr("feedweir.sources.topics.KAFKA_FORMAT", Connector.name())
    topic = KafkaTopic(["a.example:9092"], "t", options={"client.id": "test"})
    topic.publish(make_df(spark, [("1", "a"), (None, "b")], PAYLOAD_SCHEMA).coalesce(1))
    assert collect_tuples(decode_payloads(topic.read(spark)), *PAYLOAD_SCHEMA) == [
        (None, "b"),
        ("1", "a"),
    ]

    output = Destination.below(str(tmp_path / "copy"), every_seconds=0)
    rate_limited_topic = topic.with_options({"maxOffsetsPerTrigger": "1"})
    query = stream_to_parquet(rate_limited_topic.stream(spark), output)
    query.processAllAvailable()
    query.stop()
    assert [progress.numInputRows for progress in query.recentProgress[:2]] == [1, 1]
    sink_df = decode_payloads(read_parquet_sink(spark, output.folder))
    assert collect_tuples(sink_df, "msg_offset", *PAYLOAD_SCHEMA) == [
        (0, "1", "a"),
        (1, None, "b"),
    ]


def test_folder_topics_are_isolated_and_deduplicate_deliveries(spark, tmp_path):
    topic_a, topic_b = (
        FolderTopic.create(spark, str(tmp_path), name) for name in ("first", "second")
    )
    messages_df = make_df(spark, [("1", "a"), (None, "b")], PAYLOAD_SCHEMA)
    for delivery_id in ("one", "one", "two"):
        topic_a.publish(messages_df, delivery_id)
    topic_b.publish(messages_df)
    assert (
        collect_tuples(decode_payloads(topic_a.read(spark)), *PAYLOAD_SCHEMA)
        == [(None, "b")] * 2 + [("1", "a")] * 2
    )
    assert topic_b.read(spark).count() == 2


def test_stream_started_on_empty_folder_topic_receives_new_messages(spark, tmp_path):
    topic = FolderTopic.create(spark, str(tmp_path / "topic"), "t")
    output = Destination.below(str(tmp_path / "copy"), every_seconds=0)
    query = stream_to_parquet(topic.stream(spark), output)
    topic.publish(make_df(spark, [("1", "a")], PAYLOAD_SCHEMA))
    query.processAllAvailable()
    query.stop()
    assert collect_tuples(
        decode_payloads(read_parquet_sink(spark, output.folder)), *PAYLOAD_SCHEMA
    ) == [("1", "a")]
