"""Commands that consume from a topic."""

import functools
from argparse import Namespace

from pyspark.sql import SparkSession

from feedweir.cli.arguments import (
    add_command,
    add_destination_arguments,
    add_metastore_argument,
    add_topic_arguments,
    comma_list,
    destination_from_args,
    topic_from_args,
)
from feedweir.jobs import consumers
from feedweir.jobs.consumers import Consumer
from feedweir.streaming import monitors, patients, routing
from feedweir.tables.catalog import read_lines

_CONSUMERS = {
    "patient-text": consumers.PATIENT_TEXT,
    "patient-id-first": consumers.PATIENT_TEXT_ID_FIRST,
    "patient-float": consumers.PATIENT_FLOAT,
    "patient-int": consumers.PATIENT_INT,
    "employee": consumers.EMPLOYEE_TEXT,
}

# Streaming jobs that require only a topic and a destination.
_STREAMS = {
    "route": routing.route_by_shape,
    "unpack": routing.unpack_relayed_bodies,
    "quarantine": routing.quarantine_invalid,
    "quarantine-strict": functools.partial(routing.quarantine_invalid, strict=True),
    "drop-resends": routing.drop_resends,
    "ingest-rate": monitors.monitor_ingest_rate,
    "sessions": monitors.track_sessions,
    "late-messages": monitors.flag_late_messages,
    "current-patients": patients.upsert_current_patients,
    "cohorts": patients.summarise_cohorts,
    "glucose-alerts": patients.raise_glucose_alerts,
}
_ORDERED_STREAMS = ("late-messages", "glucose-alerts")


def _consumer_from_args(args: Namespace) -> Consumer:
    return Consumer.of_texts(args.fields) if args.fields else _CONSUMERS[args.records]


def _land(spark: SparkSession, args: Namespace) -> None:
    """Stream a topic to CSV files with checkpointing, optionally registering an external table."""
    topic = topic_from_args(spark, args)
    destination = destination_from_args(args)
    consumer = _consumer_from_args(args)
    if args.table:
        consumers.topic_to_csv_table(
            spark, topic, destination, consumer, args.table, args.refresh
        )
    else:
        consumers.topic_to_csv(
            spark, topic, destination, consumer, args.show
        ).awaitTermination()


def _land_table(spark: SparkSession, args: Namespace) -> None:
    """Stream a topic directly into an external Parquet table."""
    topic = topic_from_args(spark, args)
    destination = destination_from_args(args)
    consumer = _consumer_from_args(args)
    consumers.topic_to_table(
        spark, topic, destination, consumer, args.table
    ).awaitTermination()


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Reprocess a topic from the earliest offsets and point the table at the new files."""
    destination = consumers.rebuild_table(
        spark,
        topic_from_args(spark, args),
        args.root,
        _consumer_from_args(args),
        args.table,
    )
    print(
        f"Go on with: land --folder {destination.folder} --checkpoint {destination.checkpoint}"
    )


def _preview(spark: SparkSession, args: Namespace) -> None:
    """Show ten parsed messages without modifying any consumer's checkpoint."""
    fields = list(_consumer_from_args(args).message_schema)
    consumers.preview_topic(spark, topic_from_args(spark, args), fields).show()


def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Ingest raw messages, resuming from a consumer's saved offsets."""
    topic = topic_from_args(spark, args)
    offsets = spark.read.parquet(args.offsets)
    query = consumers.catch_up(
        spark, topic, destination_from_args(args), offsets, args.consumer
    )
    query.awaitTermination()


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a routing, monitoring or patient streaming job on a topic."""
    messages = topic_from_args(spark, args).stream(spark)
    job_kwargs = {"slice_rows": args.slice_rows} if args.job in _ORDERED_STREAMS else {}
    _STREAMS[args.job](
        messages, destination_from_args(args), **job_kwargs
    ).awaitTermination()


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Repair quarantined patient messages and publish those that pass validation to a topic."""
    topic = topic_from_args(spark, args)
    destination = destination_from_args(args)
    routing.replay_quarantine(
        spark, args.quarantine, topic, destination
    ).awaitTermination()


def _match(spark: SparkSession, args: Namespace) -> None:
    """For each message in a topic, count its matches in another topic within a time window."""
    left_df, right_df = (
        topic_from_args(spark, args, name).stream(spark)
        for name in (args.topic, args.against)
    )
    monitors.match_topics(
        left_df, right_df, destination_from_args(args), args.within
    ).awaitTermination()


def _enrich(spark: SparkSession, args: Namespace) -> None:
    """Enrich each patient message with that patient's labelled history and write the result."""
    messages = topic_from_args(spark, args).stream(spark)
    history = read_lines(spark, args.history)
    patients.enrich_readings(
        messages, history, destination_from_args(args)
    ).awaitTermination()


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score each patient message for diabetes risk with a trained model and write the result."""
    messages = topic_from_args(spark, args).stream(spark)
    patients.score_readings(
        messages, args.model, destination_from_args(args)
    ).awaitTermination()


def add_commands(subparsers) -> None:
    """Register the consumer subcommands."""
    land = add_command(subparsers, "land", _land)
    output_group = land.add_mutually_exclusive_group()
    output_group.add_argument(
        "--table", help="an external table to define over the folder"
    )
    output_group.add_argument(
        "--show", type=int, default=0, metavar="ROWS", help="show some parsed rows"
    )
    land.add_argument(
        "--refresh", type=int, default=60, help="seconds between table refreshes"
    )

    land_table = add_command(subparsers, "land-table", _land_table)
    land_table.add_argument("--table", required=True)

    rebuild = add_command(subparsers, "rebuild", _rebuild)
    rebuild.add_argument("--table", required=True)
    rebuild.add_argument(
        "--root", required=True, help="the folder that holds all builds"
    )

    preview = add_command(subparsers, "preview", _preview)

    catch_up = add_command(subparsers, "catch-up", _catch_up)
    catch_up.add_argument(
        "--offsets", required=True, help="the Parquet log of consumer offsets"
    )
    catch_up.add_argument(
        "--consumer", required=True, help="the consumer's name in that log"
    )
    catch_up.add_argument(
        "--partitions", type=int, help="the Kafka topic's number of partitions"
    )

    stream = add_command(subparsers, "stream", _stream)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--slice-rows",
        type=int,
        help="sort an archive into batches of this size, if order matters",
    )

    replay = add_command(subparsers, "replay-quarantine", _replay)
    replay.add_argument(
        "--quarantine", required=True, help="the folder of a quarantine stream"
    )
    add_topic_arguments(replay)
    add_destination_arguments(replay)

    match = add_command(subparsers, "match", _match)
    match.add_argument(
        "--against", required=True, help="the topic in which to look for copies"
    )
    match.add_argument("--within", type=int, default=600, metavar="SECONDS")

    enrich = add_command(subparsers, "enrich", _enrich)
    enrich.add_argument("--history", required=True, help="the folder of history files")

    score = add_command(subparsers, "score", _score)
    score.add_argument(
        "--model", required=True, help="a file written by the train command"
    )

    for parser in (land, land_table, rebuild):
        add_metastore_argument(parser)
    for parser in (land, land_table, rebuild, preview):
        schema_group = parser.add_mutually_exclusive_group()
        schema_group.add_argument(
            "--records", choices=_CONSUMERS, default="patient-text"
        )
        schema_group.add_argument(
            "--fields", type=comma_list, help="any other fields, kept as text"
        )
    for parser in (
        land,
        land_table,
        rebuild,
        preview,
        catch_up,
        stream,
        match,
        enrich,
        score,
    ):
        add_topic_arguments(parser)
    for parser in (land, land_table, catch_up, stream, match, enrich, score):
        add_destination_arguments(parser)
