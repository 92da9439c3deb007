"""Shared CLI argument groups and helpers that build objects from the parsed arguments."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from feedweir.sources.feeds import Feeds, LiveFeeds, RecordedFeeds
from feedweir.sources.topics import FolderTopic, KafkaTopic, Topic
from feedweir.sources.web import FetchOptions
from feedweir.streaming.runs import Destination

Command = Callable[[SparkSession, Namespace], None]


def add_command(subparsers, name: str, handler: Command) -> ArgumentParser:
    """Register a subcommand, using the docstring of `handler` as its help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    return parser


def comma_list(text: str) -> list[str]:
    """Parse a comma-separated string into a list of trimmed items."""
    return [item.strip() for item in text.split(",")]


def name_and_value(text: str) -> tuple[str, str]:
    """Parse `name=value` into a tuple."""
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected NAME=VALUE")
    return name, value


def add_key_value_argument(parser: ArgumentParser, flag: str, help_text: str) -> None:
    """Add a repeatable `NAME=VALUE` argument."""
    parser.add_argument(
        flag,
        type=name_and_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def add_transport_arguments(parser: ArgumentParser) -> None:
    """Add arguments that select the topic transport: Kafka or a Parquet directory."""
    transport_group = parser.add_mutually_exclusive_group(required=True)
    transport_group.add_argument(
        "--brokers", type=comma_list, help="Kafka brokers, as host:port,host:port"
    )
    transport_group.add_argument(
        "--topic-folder", help="Parquet messages to use instead of Kafka"
    )
    add_key_value_argument(
        parser, "--option", "a Kafka client property or an option of Spark's source"
    )


def add_topic_arguments(parser: ArgumentParser) -> None:
    """Add the name and transport arguments for a single topic."""
    parser.add_argument("--topic", required=True, help="the topic's name")
    add_transport_arguments(parser)


def topic_from_args(
    spark: SparkSession, args: Namespace, name: str | None = None
) -> Topic:
    """Build a topic from the parsed arguments. If given, `name` overrides `--topic`."""
    if args.brokers:
        topic = KafkaTopic(
            args.brokers, name or args.topic, getattr(args, "partitions", None)
        )
    else:
        topic = FolderTopic.create(spark, args.topic_folder, name or args.topic)
    return topic.with_options(dict(args.option))


def add_feed_arguments(parser: ArgumentParser) -> None:
    """Add arguments that select the feeds and configure polling."""
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--feeds", help="a Parquet table with feed_id and url")
    source_group.add_argument(
        "--url", action="append", help="the address of one feed; can be repeated"
    )
    response_group = parser.add_mutually_exclusive_group(required=True)
    response_group.add_argument(
        "--archive", help="the folder that keeps every fetched answer"
    )
    response_group.add_argument(
        "--replay", help="recorded answers to use instead of fetching"
    )
    parser.add_argument(
        "--timeout", type=float, default=30, help="seconds to wait for a feed"
    )
    parser.add_argument(
        "--allow-files", action="store_true", help="follow file system addresses"
    )
    add_key_value_argument(parser, "--header", "a request header")


def feeds_from_args(
    spark: SparkSession, args: Namespace, record_kind: str | None = None
) -> Feeds:
    """Build feeds from the parsed arguments, filtered by `record_kind` if that column exists."""
    if args.feeds:
        feeds_df = spark.read.parquet(args.feeds)
    else:
        urls_df = spark.createDataFrame([(url,) for url in args.url], "url string")
        feeds_df = urls_df.withColumn("feed_id", F.xxhash64("url"))
    if record_kind and "record_kind" in feeds_df.columns:
        feeds_df = feeds_df.filter(F.col("record_kind") == record_kind)
    if args.replay:
        return RecordedFeeds(feeds_df, args.replay)
    options = FetchOptions(
        dict(args.header), args.timeout, allow_files=args.allow_files
    )
    return LiveFeeds(
        feeds_df, args.archive, options, getattr(args, "own_schedule", False)
    )


def add_destination_arguments(parser: ArgumentParser) -> None:
    """Add arguments for a stream's output path, checkpoint location and trigger interval."""
    parser.add_argument("--folder", required=True, help="where the output goes")
    parser.add_argument("--checkpoint", required=True, help="where progress is kept")
    parser.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="run until stopped, instead of catching up once",
    )


def destination_from_args(args: Namespace) -> Destination:
    """Build a stream destination from the parsed arguments."""
    return Destination(args.folder, args.checkpoint, args.every)


def add_metastore_argument(parser: ArgumentParser) -> None:
    """Add the argument for the Hive metastore in which a command registers its table."""
    parser.add_argument(
        "--metastore",
        metavar="URI",
        help="the Hive metastore, such as thrift://host:9083",
    )
