"""Consumers that write a topic to landing folders and expose them as tables.

Each starts at the topic's earliest offset and resumes from its checkpoint on restart. No message
is dropped: a malformed one is written as a row of nulls.
"""

import uuid
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedweir import schemas
from feedweir.operators.records import (
    parse_json_strings,
    parse_json_typed,
    preview,
    truncate_to_int,
)
from feedweir.operators.topic_audit import committed_offsets
from feedweir.schemas import Schema, string_schema
from feedweir.sources.topics import Topic
from feedweir.streaming.runs import Destination
from feedweir.streaming.sinks import (
    await_with_table_refresh,
    read_parquet_sink,
    require_disjoint_destinations,
    stream_to_csv,
    stream_to_parquet,
    stream_to_table,
)
from feedweir.tables.batches import write_if_absent
from feedweir.tables.catalog import (
    create_external_table,
    create_or_replace_view,
    read_table,
    cast_by_position,
)
from feedweir.workspace import Workspace

# Lineage columns that identify a row's source message and the run that wrote it.
TRACE_SCHEMA = {"partition_no": "bigint", "msg_offset": "bigint", "run_no": "int"}

# One batch size limit per source type; each source ignores the other's option.
_SMALL_BATCHES = {"maxOffsetsPerTrigger": "1000", "maxBytesPerTrigger": str(64 << 20)}


@dataclass(frozen=True)
class Consumer:
    """The schemas used to parse messages and cast their fields to table columns by position."""

    message_schema: Schema
    table_schema: Schema
    truncated: Sequence[str] = ()

    @classmethod
    def of_texts(cls, fields: Sequence[str]) -> Self:
        """Create a consumer that keeps every field as a string."""
        return cls(string_schema(fields), string_schema(fields))

    def decode(self, messages: DataFrame) -> DataFrame:
        """Parse each message into one row of output columns."""
        if set(self.message_schema.values()) == {"string"}:
            return parse_json_strings(messages, self.message_schema)
        return truncate_to_int(
            parse_json_typed(messages, self.message_schema), self.truncated
        )


PATIENT_TEXT = Consumer.of_texts(schemas.PATIENT_FIELDS)
PATIENT_TEXT_ID_FIRST = Consumer.of_texts(schemas.PATIENT_FIELDS_ID_FIRST)
PATIENT_FLOAT = Consumer(
    string_schema(schemas.PATIENT_FIELDS), schemas.PATIENT_FLOAT_TABLE_SCHEMA
)
PATIENT_INT = Consumer(
    schemas.PATIENT_FLOAT_MESSAGE_SCHEMA,
    schemas.PATIENT_INT_TABLE_SCHEMA,
    schemas.FRACTIONAL_MEASURES,
)
EMPLOYEE_TEXT = Consumer.of_texts(schemas.EMPLOYEE_FIELDS)


def topic_to_csv(
    spark: SparkSession,
    topic: Topic,
    destination: Destination,
    consumer: Consumer,
    show_rows: int = 0,
) -> StreamingQuery:
    """Stream a topic to headerless CSV files, printing `show_rows` parsed rows while it runs."""
    query = stream_to_csv(
        consumer.decode(topic.stream(spark)), destination, f"csv of {topic.name}"
    )
    if show_rows:
        consumer.decode(topic.read(spark)).show(show_rows)
    return query


def topic_to_csv_table(
    spark: SparkSession,
    topic: Topic,
    destination: Destination,
    consumer: Consumer,
    table: str,
    refresh_seconds: int = 60,
) -> DataFrame:
    """Stream a topic to a periodically refreshed external table; return the table when done."""
    create_external_table(spark, table, consumer.table_schema, destination.folder)
    await_with_table_refresh(
        spark, topic_to_csv(spark, topic, destination, consumer), table, refresh_seconds
    )
    return read_table(spark, table)


def topic_to_traced_csv(
    spark: SparkSession,
    topic: Topic,
    destination: Destination,
    fields: Sequence[str],
    run_no: int,
) -> StreamingQuery:
    """Write the `TRACE_SCHEMA` columns followed by `fields`, so that restarts can be audited."""
    rows = parse_json_strings(
        topic.stream(spark), fields, keep=("partition_no", "msg_offset")
    )
    traced = rows.withColumn("run_no", F.lit(run_no)).select(*TRACE_SCHEMA, *fields)
    return stream_to_csv(traced, destination, f"csv of {topic.name}")


def topic_to_table(
    spark: SparkSession,
    topic: Topic,
    destination: Destination,
    consumer: Consumer,
    table: str,
) -> StreamingQuery:
    """Append a topic to a Parquet table, which unlike CSV preserves padding and empty strings."""
    rows = cast_by_position(consumer.decode(topic.stream(spark)), consumer.table_schema)
    return stream_to_table(rows, table, destination, f"table of {topic.name}")


def fan_out(
    spark: SparkSession, topic: Topic, landings: Sequence[tuple[Consumer, Destination]]
) -> list[StreamingQuery]:
    """Run several CSV consumers on one topic, as queries that can be stopped independently."""
    require_disjoint_destinations(spark, [destination for _, destination in landings])
    queries = []
    with ExitStack() as cleanup_on_error:
        for consumer, destination in landings:
            queries.append(topic_to_csv(spark, topic, destination, consumer))
            cleanup_on_error.callback(queries[-1].stop)
        cleanup_on_error.pop_all()
    return queries


def preview_topic(
    spark: SparkSession, topic: Topic, fields: Sequence[str], count: int = 10
) -> DataFrame:
    """Return `count` arbitrary parsed messages from the topic, using a temporary checkpoint.

    The topic is streamed in small batches, and the query stops once it has enough rows.
    """
    destination = Destination.below(Workspace(spark, "preview").path("rows"))
    messages = preview(topic.with_options(_SMALL_BATCHES).stream(spark), count)
    rows = parse_json_strings(messages, fields, keep=("partition_no", "msg_offset"))
    query = stream_to_parquet(rows, destination)
    while not query.awaitTermination(1):
        if (
            query.lastProgress
            and read_parquet_sink(spark, destination.folder).count() == count
        ):
            query.stop()
    return read_parquet_sink(spark, destination.folder)


def catch_up(
    spark: SparkSession,
    topic: Topic,
    destination: Destination,
    offsets: DataFrame,
    consumer_name: str,
    options: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Stream raw messages to Parquet, starting at a consumer's commits in the `offsets` log.

    `options` are passed to the source; `auto.offset.reset` applies to partitions without a
    committed offset. Starting offsets are saved in the checkpoint and don't change on restart.
    """
    topic = topic.with_options(options or {})
    consumer_offsets = offsets.filter(
        (F.col("consumer") == consumer_name) & (F.col("topic") == topic.name)
    )
    committed = (
        committed_offsets(consumer_offsets)
        .select("partition_no", "next_offset")
        .dropna()
    )
    start_offsets = write_if_absent(
        topic.start_offsets(committed), destination.state("start")
    )
    return stream_to_parquet(
        topic.stream(spark, start_offsets), destination, f"catch-up of {consumer_name}"
    )


def rebuild_table(
    spark: SparkSession, topic: Topic, root: str, consumer: Consumer, table: str
) -> Destination:
    """Replay a topic from the beginning, then point the `table` view at the new files.

    Each build gets a new folder and checkpoint under `root`. Readers see the previous build until
    the view is replaced, and its files are left in place. Pass the returned destination to
    `topic_to_csv` to keep appending to the new build.
    """
    build_id = f"build_{uuid.uuid4().hex[:12]}"
    destination = Destination.below(f"{root}/{build_id}")
    topic_to_csv_table(spark, topic, destination, consumer, f"{table}_{build_id}")
    create_or_replace_view(spark, table, f"{table}_{build_id}")
    return destination
