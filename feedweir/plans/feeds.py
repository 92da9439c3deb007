"""Reports on a dataset's recorded polls."""

from pyspark.sql import DataFrame, SparkSession

from feedweir.functions.json_values import array_texts
from feedweir.jobs.producers import FIELDS_BY_KIND, store_records
from feedweir.operators import feed_audit
from feedweir.operators.polls import (
    infer_poll_schemas,
    parse_polls,
    select_rejected,
    filter_usable,
)
from feedweir.operators.records import lower_case_columns
from feedweir.operators.snapshots import build_poll_snapshots, snapshot_changes
from feedweir.schemas import PATIENT_FEED_SCHEMA, PATIENT_FIELDS
from feedweir.sources.dataset import Dataset
from feedweir.workspace import Workspace


def feed_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the field names and types of each valid poll."""
    polls = Dataset(spark, data_dir).table("feed_polls", parsed=True)
    return infer_poll_schemas(polls).drop("feed_id", "poll_no")


def feed_records_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load patient feed records with one explicit schema to prevent type drift."""
    workspace = Workspace(spark, "records")
    polls = Dataset(spark, data_dir).polls("patient")
    records = store_records(
        polls, PATIENT_FEED_SCHEMA, workspace.path("records"), workspace.path("report")
    )
    return lower_case_columns(records.drop("feed_id", "poll_no"))


def feed_change_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive inserts, updates and deletes from the patient feeds' consecutive full snapshots."""
    snapshots = build_poll_snapshots(
        Dataset(spark, data_dir).polls("patient"), PATIENT_FIELDS
    )
    return snapshot_changes(filter_usable(snapshots)).select(
        "feed_id", "poll_id", "id", "change"
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's usable poll count and longest outage."""
    dataset = Dataset(spark, data_dir)
    return feed_audit.feed_health(
        dataset.table("feeds"), dataset.table("feed_polls", parsed=True)
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added fields, removed fields and inferred type changes between a feed's polls."""
    return feed_audit.schema_drift(
        Dataset(spark, data_dir).table("feed_polls", parsed=True)
    )


def feed_poll_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feed's actual and configured poll intervals, and count unchanged polls."""
    dataset = Dataset(spark, data_dir)
    return feed_audit.poll_cadence(dataset.table("feeds"), dataset.table("feed_polls"))


def feed_rejected_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every poll that its producer can't publish, with the rejection reason."""
    dataset = Dataset(spark, data_dir)
    patient_rejects, employee_rejects = (
        select_rejected(parse_polls(dataset.polls(kind), fields, array_texts))
        for kind, fields in FIELDS_BY_KIND.items()
    )
    return patient_rejects.union(employee_rejects)
