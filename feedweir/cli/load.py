"""Commands that operate on files, tables and archived datasets."""

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from feedweir import schemas
from feedweir.cli.arguments import (
    add_command,
    add_destination_arguments,
    add_feed_arguments,
    add_metastore_argument,
    add_topic_arguments,
    comma_list,
    destination_from_args,
    feeds_from_args,
    topic_from_args,
)
from feedweir.jobs import flows, loads
from feedweir.models.risk import RiskModel
from feedweir.operators.readings import parse_history_records
from feedweir.plans.index import all_plans
from feedweir.sources.csv_files import read_files
from feedweir.streaming.intake import ingest_files
from feedweir.tables import catalog

_TABLE_SCHEMAS = {
    "patient-text": schemas.string_schema(schemas.PATIENT_FIELDS),
    "patient-float": schemas.PATIENT_FLOAT_TABLE_SCHEMA,
    "patient-int": schemas.PATIENT_INT_TABLE_SCHEMA,
    "patient-int-age": schemas.PATIENT_INT_AGE_TABLE_SCHEMA,
    "history": schemas.HISTORY_TABLE_SCHEMA,
    "source": schemas.SOURCE_TABLE_SCHEMA,
    "employee": schemas.string_schema(schemas.EMPLOYEE_FIELDS),
}
_SCHEMA_HELP = f"a column list such as 'id int, name string', or one of {', '.join(_TABLE_SCHEMAS)}"


def _schema_from_args(args: Namespace) -> schemas.Schema:
    if args.schema in _TABLE_SCHEMAS:
        return _TABLE_SCHEMAS[args.schema]
    return {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(args.schema)
    }


def _load_csv(spark: SparkSession, args: Namespace) -> None:
    """Overwrite an external table from a directory of CSV files, matching columns by position."""
    loads.csv_to_table(
        spark, args.source, args.table, _schema_from_args(args), args.location
    )


def _save_csv(spark: SparkSession, args: Namespace) -> None:
    """Create or replace a table from a directory of CSV files, using headers as column names."""
    loads.csv_save_as_table(
        spark, args.source, args.table, args.location, args.fields, args.infer_types
    )


def _intake(spark: SparkSession, args: Namespace) -> None:
    """Append new CSV files in a directory to a table, evolving its schema from their headers."""
    ingest_files(
        spark, args.source, args.table, destination_from_args(args)
    ).awaitTermination()


def _serve_csv(spark: SparkSession, args: Namespace) -> None:
    """Write each CSV file as the JSON body of a feed, and list those feeds in a Parquet table."""
    flows.serve_files_as_feeds(read_files(spark, args.source), args.site).write.parquet(
        args.feeds
    )


def _define_table(spark: SparkSession, args: Namespace) -> None:
    """Create an external table over a directory of comma-separated text and show its first rows."""
    catalog.create_external_table(
        spark,
        args.table,
        _schema_from_args(args),
        args.location,
        catalog.TextFormat(args.layout),
    )
    catalog.read_table(spark, args.table).show()


def _register_text(spark: SparkSession, args: Namespace) -> None:
    """Register a delimited text table in the metastore so Hive and Impala can also query it."""
    catalog.create_delimited_table(
        spark, args.table, _schema_from_args(args), args.location
    )


def _print_ddl(spark: SparkSession, args: Namespace) -> None:
    """Print the Hive/Impala DDL for a delimited text table."""
    print(
        catalog.build_delimited_table_ddl(
            args.table, _schema_from_args(args), args.location
        )
    )


def _patient_flow(spark: SparkSession, args: Namespace) -> None:
    """Load CSV files into an integer-typed table via feeds, a topic and landing files."""
    files = read_files(spark, args.source)
    topic = topic_from_args(spark, args)
    flows.csv_to_int_table(files, topic, args.root, args.table).show()


def _employee_flow(spark: SparkSession, args: Namespace) -> None:
    """Run the employee producer and consumer together, from feeds to a table."""
    feeds = feeds_from_args(spark, args, "employee")
    topic = topic_from_args(spark, args)
    employees_df = flows.employee_feed_to_table(
        spark,
        feeds,
        topic,
        args.root,
        args.table,
        args.pause,
        land_every_seconds=args.pause,
    )
    employees_df.show()


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train a diabetes risk model on a directory of history files and save it."""
    history = parse_history_records(catalog.read_lines(spark, args.history))
    RiskModel.train(history).save(spark, args.model)


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run a plan on an archived dataset, and show its result or write it as Parquet."""
    result = all_plans()[args.plan](spark, args.dataset)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _list_plans(spark: SparkSession, args: Namespace) -> None:
    """List the plans available to the run command."""
    for name, plan in all_plans().items():
        print(f"{name}: {plan.__doc__.splitlines()[0]}")


def add_commands(subparsers) -> None:
    """Register the file, table and dataset subcommands."""
    load = add_command(subparsers, "load-csv", _load_csv)
    load.add_argument("--schema", default="source", help=_SCHEMA_HELP)

    save = add_command(subparsers, "save-csv", _save_csv)
    save.add_argument("--fields", type=comma_list, help="keep only these columns")
    save.add_argument(
        "--infer-types", action="store_true", help="make number columns numeric"
    )
    save.add_argument("--location", help="the table's folder, if not in the warehouse")

    intake = add_command(subparsers, "intake", _intake)
    add_destination_arguments(intake)

    serve = add_command(subparsers, "serve-csv", _serve_csv)
    serve.add_argument("--site", required=True, help="the folder for the bodies")
    serve.add_argument(
        "--feeds", required=True, help="a new folder for the list of feeds"
    )

    define = add_command(subparsers, "define-table", _define_table)
    define.add_argument(
        "--layout", choices=[fmt.value for fmt in catalog.TextFormat], default="csv"
    )

    register = add_command(subparsers, "register-text", _register_text)

    ddl = add_command(subparsers, "print-ddl", _print_ddl)

    patient_flow = add_command(subparsers, "patient-flow", _patient_flow)

    employee_flow = add_command(subparsers, "employee-flow", _employee_flow)
    employee_flow.add_argument(
        "--pause", type=float, default=10, help="seconds between polls"
    )
    add_feed_arguments(employee_flow)

    train = add_command(subparsers, "train", _train)
    train.add_argument("--history", required=True, help="the folder of history files")
    train.add_argument("--model", required=True, help="a new file for the model")

    run = add_command(subparsers, "run", _run)
    run.add_argument(
        "plan", choices=all_plans(), metavar="plan", help="see the plans command"
    )
    run.add_argument("dataset", help="the folder of the dataset's Parquet tables")
    run.add_argument("--output", help="a new folder for the result")

    add_command(subparsers, "plans", _list_plans)

    for parser in (load, save, intake, serve, patient_flow):
        parser.add_argument("--source", required=True, help="the folder of CSV files")
    ddl.add_argument("--table", required=True)
    for parser in (load, save, intake, define, register, patient_flow, employee_flow):
        parser.add_argument("--table", required=True)
        add_metastore_argument(parser)
    for parser in (load, define, register, ddl):
        parser.add_argument("--location", required=True, help="the table's folder")
    for parser in (define, register, ddl):
        parser.add_argument("--schema", required=True, help=_SCHEMA_HELP)
    for parser in (patient_flow, employee_flow):
        parser.add_argument(
            "--root", required=True, help="the folder for all that the flow writes"
        )
        add_topic_arguments(parser)
