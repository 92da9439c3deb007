"""Message topics backed by a Kafka cluster or a directory of Parquet files.

Both implementations expose `MESSAGE_SCHEMA` and accept the same consumer options, so a job that
is developed or replayed against a directory runs unchanged against a broker.
"""

import dataclasses
import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweir import storage
from feedweir.functions.messages import to_utc_ntz
from feedweir.schemas import MESSAGE_SCHEMA
from feedweir.sources.parquet import read_parquet, stream_parquet
from feedweir.tables.batches import append_batch

KAFKA_FORMAT = "kafka"

_OFFSET_RESET = "auto.offset.reset"
_STARTING_OFFSETS = "startingOffsets"
# Kafka's sentinel offsets for the start and end of a partition, keyed by offset reset policy.
_RESET_OFFSETS = {"earliest": -2, "latest": -1}
# The only client properties whose names have no dot; Spark's own options never have one.
_UNDOTTED_PROPERTIES = ("acks", "retries")
# Spark uses raw bytes and tracks offsets in the checkpoint, so these would be ignored or harmful.
_RESERVED_OPTIONS = (
    "key.deserializer",
    "value.deserializer",
    "key.serializer",
    "value.serializer",
    "enable.auto.commit",
    "auto.commit.interval.ms",
)
# Cap the micro-batch size when reading a backlog, and split skewed partitions across tasks.
_READ_LIMITS = {"maxOffsetsPerTrigger": "50000000", "maxRecordsPerPartition": "500000"}


def connector_options(options: Mapping[str, str]) -> dict[str, str]:
    """Translate Kafka client properties into Spark Kafka connector options.

    Client properties get the `kafka.` prefix, without which Spark ignores them. Spark's own
    options, such as `maxOffsetsPerTrigger`, pass through unchanged. The offset reset policy maps to
    `startingOffsets`, which defaults to `earliest`.
    """
    translated = {_STARTING_OFFSETS: "earliest"}
    for key, value in options.items():
        name = key.removeprefix("kafka.")
        if name.lower() in _RESERVED_OPTIONS:
            raise ValueError(
                f"{key} can't be set: Spark handles bytes and commits itself"
            )
        if name == _OFFSET_RESET:
            if value not in _RESET_OFFSETS:
                raise ValueError(f"{key} must be earliest or latest, not {value}")
            translated[_STARTING_OFFSETS] = value
        elif "." in name or name in _UNDOTTED_PROPERTIES:
            translated[f"kafka.{name}"] = value
        else:
            translated[key] = value
    return translated


@dataclass(frozen=True)
class Topic(ABC):
    """An append-only message log. `options` holds client properties and may contain secrets."""

    options: Mapping[str, str] = field(default_factory=dict, kw_only=True, repr=False)

    def __post_init__(self) -> None:
        connector_options(self.options)

    def with_options(self, options: Mapping[str, str]) -> Self:
        """Return a copy of this topic with `options` merged into its client properties."""
        return dataclasses.replace(self, options={**self.options, **options})

    @property
    def offset_reset(self) -> str:
        """The offset reset policy for partitions without a saved offset."""
        return connector_options(self.options)[_STARTING_OFFSETS]

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic as a batch DataFrame."""

    @abstractmethod
    def stream(
        self, spark: SparkSession, starting_offsets: DataFrame | None = None
    ) -> DataFrame:
        """Read the topic as a stream, optionally from the offsets returned by `start_offsets`."""

    @abstractmethod
    def start_offsets(self, saved_offsets: DataFrame) -> DataFrame:
        """Apply the offset reset policy to partitions missing from `saved_offsets`.

        The input and the result both have the columns `partition_no` and `next_offset`.
        """

    @abstractmethod
    def publish(self, messages: DataFrame, delivery_id: str | None = None) -> None:
        """Append the `msg_key` and `msg_value` of each row to the topic.

        `delivery_id` is an idempotency key: topics that support it ignore a repeated delivery.
        """


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A topic on a Kafka cluster. Requires the `spark-sql-kafka-0-10` package.

    Delivery is at least once. `partition_count` is required only to start from saved offsets.
    The `maxOffsetsPerTrigger` and `maxRecordsPerPartition` options control batch and task size.
    """

    brokers: Sequence[str]
    name: str
    partition_count: int | None = None

    def __post_init__(self) -> None:
        super().__post_init__()
        if isinstance(self.brokers, str) or not self.brokers:
            raise ValueError("brokers must be a list of host:port addresses")

    def _client_options(self) -> dict[str, str]:
        servers = ",".join(broker.strip() for broker in self.brokers)
        return connector_options(self.options) | {"kafka.bootstrap.servers": servers}

    def reader_options(
        self, starting_offsets: DataFrame | None = None
    ) -> dict[str, str]:
        """Build the Kafka source options, with any `starting_offsets` (one row per partition)."""
        options = _READ_LIMITS | self._client_options() | {"subscribe": self.name}
        if starting_offsets is not None:
            offsets = {
                str(row.partition_no): row.next_offset
                for row in starting_offsets.collect()
            }
            options[_STARTING_OFFSETS] = json.dumps(
                {self.name: offsets}, sort_keys=True
            )
        return options

    def writer_options(self) -> dict[str, str]:
        """Build the Kafka sink options."""
        options = self._client_options()
        return {
            name: options[name] for name in options if name.startswith("kafka.")
        } | {"topic": self.name}

    @staticmethod
    def from_wire(records: DataFrame) -> DataFrame:
        """Map the Kafka connector's columns to `MESSAGE_SCHEMA`."""
        return records.select(
            "topic",
            F.col("partition").cast("bigint").alias("partition_no"),
            F.col("offset").alias("msg_offset"),
            to_utc_ntz(F.col("timestamp")).alias("sent_at"),
            F.col("key").alias("msg_key"),
            F.col("value").alias("msg_value"),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        options = self.reader_options() | {_STARTING_OFFSETS: "earliest"}
        return self.from_wire(spark.read.format(KAFKA_FORMAT).options(**options).load())

    def stream(
        self, spark: SparkSession, starting_offsets: DataFrame | None = None
    ) -> DataFrame:
        options = self.reader_options(starting_offsets)
        return self.from_wire(
            spark.readStream.format(KAFKA_FORMAT).options(**options).load()
        )

    def start_offsets(self, saved_offsets: DataFrame) -> DataFrame:
        if self.partition_count is None:
            raise ValueError(
                "starting from saved offsets needs the topic's partition_count"
            )
        partitions = saved_offsets.sparkSession.range(self.partition_count).toDF(
            "partition_no"
        )
        reset_offset = _RESET_OFFSETS[self.offset_reset]
        return partitions.join(saved_offsets, "partition_no", "left").fillna(
            {"next_offset": reset_offset}
        )

    def publish(self, messages: DataFrame, delivery_id: str | None = None) -> None:
        records = messages.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        records.write.format(KAFKA_FORMAT).options(**self.writer_options()).mode(
            "append"
        ).save()


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A Parquet-backed topic, used to archive broker topics or pass messages between jobs.

    If `name` is None, reads include every topic in the directory. Archived messages keep their
    partition and offset; those published here have neither, because only a broker assigns them.
    Each delivery is atomic and idempotent. `tasks` sets the number of tasks per micro-batch.
    """

    path: str
    name: str | None = None
    tasks: int | None = None

    @classmethod
    def create(cls, spark: SparkSession, path: str, name: str) -> Self:
        """Return a topic at `path`, creating the directory so consumers can subscribe at once."""
        if not storage.exists(spark, path):
            storage.make_folder(spark, path)
        return cls(path, name)

    def _own_messages(self, records: DataFrame) -> DataFrame:
        messages = records.select(*MESSAGE_SCHEMA)
        return (
            messages
            if self.name is None
            else messages.filter(F.col("topic") == self.name)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._own_messages(read_parquet(spark, self.path, MESSAGE_SCHEMA))

    def stream(
        self, spark: SparkSession, starting_offsets: DataFrame | None = None
    ) -> DataFrame:
        if starting_offsets is None and self.offset_reset != "earliest":
            raise ValueError(
                "a folder is read from its start unless start offsets are given"
            )
        options = connector_options(self.options)
        records = stream_parquet(spark, self.path, MESSAGE_SCHEMA, self.tasks, options)
        messages = self._own_messages(records)
        if starting_offsets is None:
            return messages
        is_unread = F.col("next_offset").isNull() | (
            F.col("msg_offset") >= F.col("next_offset")
        )
        return (
            messages.join(starting_offsets, "partition_no", "left")
            .filter(is_unread)
            .select(*MESSAGE_SCHEMA)
        )

    def start_offsets(self, saved_offsets: DataFrame) -> DataFrame:
        if self.offset_reset == "earliest":
            return saved_offsets
        messages = self.read(saved_offsets.sparkSession)
        end_offsets = messages.groupBy("partition_no").agg(
            (F.max("msg_offset") + 1).alias("next_offset")
        )
        return saved_offsets.unionByName(
            end_offsets.join(saved_offsets, "partition_no", "left_anti")
        )

    def publish(self, messages: DataFrame, delivery_id: str | None = None) -> None:
        if self.name is None:
            raise ValueError("publishing needs the name of a topic")
        records = messages.select(
            F.lit(self.name).alias("topic"),
            F.lit(None).cast("bigint").alias("partition_no"),
            F.lit(None).cast("bigint").alias("msg_offset"),
            to_utc_ntz(F.current_timestamp()).alias("sent_at"),
            F.col("msg_key").cast("binary"),
            F.col("msg_value").cast("binary"),
        )
        append_batch(records, self.path, delivery_id or uuid.uuid4().hex)
