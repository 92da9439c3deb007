"""Streaming jobs that route, validate or deduplicate a topic's messages for downstream consumers.

A job with multiple outputs writes them as partition directories under one commit log, so each
message is parsed only once and written exactly once, to a single output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedweir.operators.readings import VALID_VERDICT, retry_messages, validate_messages
from feedweir.operators.resends import deduplicate_messages
from feedweir.operators.shapes import unpack_patient_bodies, with_shape
from feedweir.schemas import (
    MESSAGE_ID_COLUMNS,
    MESSAGE_SCHEMA,
    PATIENT_FIELDS,
    column_names,
)
from feedweir.sources.parquet import read_parquet
from feedweir.sources.topics import Topic
from feedweir.streaming.runs import Destination, get_checkpoint_id, state_on_disk
from feedweir.streaming.sinks import (
    read_parquet_sink,
    read_parquet_sink_stream,
    stream_to_parquet,
)
from feedweir.tables.batches import append_batch

_CLEAN, _QUARANTINE = "clean", "quarantine"


def route_by_shape(messages: DataFrame, destination: Destination) -> StreamingQuery:
    """Write each message unchanged to its `shape=<shape>` partition."""
    return stream_to_parquet(
        with_shape(messages), destination, "routing", split_by="shape"
    )


def unpack_relayed_bodies(
    messages: DataFrame, destination: Destination
) -> StreamingQuery:
    """Extract and write the patient records from messages that each contain a whole feed body."""
    return stream_to_parquet(unpack_patient_bodies(messages), destination, "unpacking")


def quarantine_invalid(
    messages: DataFrame, destination: Destination, strict: bool = False
) -> StreamingQuery:
    """Write valid patient messages to `output=clean` and the rest to `output=quarantine`.

    If `strict`, messages with a wrongly cased field name or a quoted number are also quarantined.
    """
    output = F.when(F.col("verdict") == VALID_VERDICT, _CLEAN).otherwise(_QUARANTINE)
    validated = validate_messages(messages, strict).withColumn("output", output)
    return stream_to_parquet(validated, destination, "validation", split_by="output")


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """Read the parsed fields of the messages accepted by `quarantine_invalid`."""
    clean = read_parquet_sink(spark, path).filter(F.col("output") == _CLEAN)
    return clean.select(*MESSAGE_ID_COLUMNS, "sent_at", *column_names(PATIENT_FIELDS))


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw bytes and validation result of the messages rejected by `quarantine_invalid`."""
    quarantined = read_parquet_sink(spark, path).filter(F.col("output") == _QUARANTINE)
    return quarantined.select(
        *MESSAGE_ID_COLUMNS, "sent_at", "verdict", "raw_key", "raw_value"
    )


def replay_quarantine(
    spark: SparkSession, quarantine_path: str, topic: Topic, destination: Destination
) -> StreamingQuery:
    """Publish quarantined messages that are valid after repair, and record each attempt's outcome.

    `quarantine_path` is never modified, and the checkpoint ensures no message is retried twice.
    """

    def process_batch(quarantined: DataFrame, batch_id: int) -> None:
        outcomes = append_batch(
            retry_messages(quarantined), destination.folder, batch_id
        )
        delivery_id = f"{get_checkpoint_id(spark, destination.checkpoint)}-{batch_id}"
        topic.publish(outcomes.filter("replayed"), delivery_id)

    stream = read_parquet_sink_stream(spark, quarantine_path).filter(
        F.col("output") == _QUARANTINE
    )
    raw_messages = stream.select(*MESSAGE_ID_COLUMNS, "raw_key", "raw_value")
    return destination.each_batch(raw_messages, "quarantine replay", process_batch)


def read_replay_attempts(spark: SparkSession, path: str) -> DataFrame:
    """Read the outcomes recorded by `replay_quarantine`, with the full schema even when empty."""
    column_types = MESSAGE_SCHEMA | {"replayed": "boolean"}
    columns = (*MESSAGE_ID_COLUMNS, "replayed", "msg_key", "msg_value")
    return read_parquet(spark, path, {name: column_types[name] for name in columns})


def drop_resends(messages: DataFrame, destination: Destination) -> StreamingQuery:
    """Write deduplicated messages to Parquet, with no limit on how late a duplicate can arrive."""
    with state_on_disk(messages.sparkSession):
        return stream_to_parquet(
            deduplicate_messages(messages), destination, "first sightings"
        )
