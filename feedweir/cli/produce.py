"""Commands that publish to a topic."""

from argparse import Namespace

from pyspark.sql import SparkSession

from feedweir.cli.arguments import (
    add_command,
    add_feed_arguments,
    add_topic_arguments,
    add_transport_arguments,
    comma_list,
    feeds_from_args,
    topic_from_args,
)
from feedweir.jobs import changes, producers
from feedweir.schemas import HISTORY_FIELDS, ID, PATIENT_FIELDS


def _produce(spark: SparkSession, args: Namespace) -> None:
    """Continuously poll feeds and publish each record as a keyed JSON message (default command)."""
    feeds = feeds_from_args(spark, args, args.kind)
    topic = topic_from_args(spark, args)
    fields = args.fields or producers.FIELDS_BY_KIND[args.kind]
    poll_kwargs = {"pause_seconds": args.pause, "max_polls": args.polls}
    query = producers.feed_to_topic(
        spark,
        feeds,
        topic,
        args.report,
        args.checkpoint,
        fields,
        **poll_kwargs,
        previews=args.previews
    )
    query.awaitTermination()


def _produce_once(spark: SparkSession, args: Namespace) -> None:
    """Poll each patient feed once, publish its records and show ten of them."""
    feeds = feeds_from_args(spark, args, "patient")
    topic = topic_from_args(spark, args)
    producers.feed_to_topic_once(spark, feeds, topic, args.report, args.fields)


def _deliver(spark: SparkSession, args: Namespace) -> None:
    """Poll each feed at its pause_seconds interval and route records to topics by record_kind."""
    topic_names = {"patient": args.patient_topic, "employee": args.employee_topic}
    topics = {
        kind: topic_from_args(spark, args, name) for kind, name in topic_names.items()
    }
    feeds = feeds_from_args(spark, args)
    job = changes.publish_changes if args.changes_only else producers.deliver_feeds
    query = job(
        spark, feeds, topics, args.report, args.checkpoint, args.pause, args.polls
    )
    query.awaitTermination()


def _publish_field(spark: SparkSession, args: Namespace) -> None:
    """Poll each feed once and publish one field of every record, without a key."""
    polls = feeds_from_args(spark, args).poll_once(spark)
    producers.publish_field(
        polls, args.field, topic_from_args(spark, args), args.report
    )


def _relay(spark: SparkSession, args: Namespace) -> None:
    """Poll each feed once and forward its raw response body as a single message."""
    producers.relay_raw(
        feeds_from_args(spark, args).poll_once(spark),
        topic_from_args(spark, args),
        args.report,
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Publish every row of a Parquet table as a JSON message."""
    source_df = spark.read.parquet(args.source)
    topic = topic_from_args(spark, args)
    if args.no_key:
        producers.publish_values(source_df, args.fields, topic)
    else:
        producers.publish_keyed(source_df, args.fields, topic, args.key)


def add_commands(subparsers) -> None:
    """Register the producer subcommands."""
    produce = add_command(subparsers, "produce", _produce)
    produce.add_argument("--kind", choices=producers.FIELDS_BY_KIND, default="patient")
    produce.add_argument(
        "--fields", type=comma_list, help="the fields to publish, in order"
    )
    produce.add_argument(
        "--previews", help="a folder for the first ten records of every poll"
    )

    produce_once = add_command(subparsers, "produce-once", _produce_once)
    produce_once.add_argument(
        "--fields",
        type=comma_list,
        default=PATIENT_FIELDS,
        help="the fields to publish, in order",
    )

    deliver = add_command(subparsers, "deliver", _deliver)
    deliver.add_argument("--patient-topic", required=True)
    deliver.add_argument("--employee-topic", required=True)
    deliver.add_argument(
        "--changes-only",
        action="store_true",
        help="publish inserts, updates and tombstones only",
    )
    deliver.set_defaults(own_schedule=True)
    add_transport_arguments(deliver)

    publish_field = add_command(subparsers, "publish-field", _publish_field)
    publish_field.add_argument("--field", required=True)

    relay = add_command(subparsers, "relay", _relay)

    backfill = add_command(subparsers, "backfill", _backfill)
    backfill.add_argument("--source", required=True, help="the Parquet table")
    backfill.add_argument(
        "--fields",
        type=comma_list,
        default=HISTORY_FIELDS,
        help="the fields to publish, in order",
    )
    backfill.add_argument("--key", default=ID, help="the field that keys the messages")
    backfill.add_argument("--no-key", action="store_true", help="publish without keys")

    for parser in (produce, deliver):
        parser.add_argument(
            "--checkpoint", required=True, help="where progress is kept"
        )
        parser.add_argument(
            "--pause", type=float, default=10, help="seconds from one turn to the next"
        )
        parser.add_argument(
            "--polls", type=int, help="stop after this many turns in all"
        )
    for parser in (produce, produce_once, deliver, publish_field, relay):
        parser.add_argument(
            "--report", required=True, help="the folder that lists unusable polls"
        )
        add_feed_arguments(parser)
    for parser in (produce, produce_once, publish_field, relay, backfill):
        add_topic_arguments(parser)
