"""Command-line interface with one subcommand per job. Defaults to the main producer."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

import feedweir
from feedweir.cli import consume, load, produce
from feedweir.session import create_session
from feedweir.tables.catalog import has_metastore

log = logging.getLogger(__name__)

DEFAULT_COMMAND = "produce"


def parse_arguments(argv: Sequence[str]) -> argparse.Namespace:
    """Parse CLI arguments. The result's `run` handler takes a session and the parsed arguments."""
    parser = argparse.ArgumentParser(
        "feedweir", description=feedweir.__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for module in (produce, consume, load):
        module.add_commands(subparsers)
    if argv and argv[0].startswith("--") and argv[0] != "--help":
        argv = [DEFAULT_COMMAND, *argv]
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, creating a Spark session if none is provided."""
    args = parse_arguments(sys.argv[1:] if argv is None else argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = spark or create_session(args.command, getattr(args, "metastore", None))
    if "metastore" in args and args.table and not has_metastore(spark):
        log.warning(
            "without --metastore the name %s ends with this command; its files stay",
            args.table,
        )
    args.run(spark, args)
