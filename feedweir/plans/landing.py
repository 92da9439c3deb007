"""External tables and audits for a dataset's landed and historical text files."""

from pyspark.sql import DataFrame, SparkSession

from feedweir.jobs.loads import compact_landing
from feedweir.operators.landing_audit import (
    cast_loss,
    audit_commits,
    committed_lines,
    restore_field_order,
    find_shifted_rows,
)
from feedweir.schemas import (
    HISTORY_TABLE_SCHEMA,
    PATIENT_FIELDS,
    PATIENT_FIELDS_ID_FIRST,
    PATIENT_INT_AGE_TABLE_SCHEMA,
    PATIENT_TEXT_FIELDS,
    Schema,
    string_schema,
)
from feedweir.sources.dataset import Dataset
from feedweir.tables.catalog import (
    TextFormat,
    create_external_table,
    read_table,
    write_lines,
)
from feedweir.workspace import Workspace


def _read_landing_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    dataset = Dataset(spark, data_dir)
    return dataset.table("landing_lines"), dataset.table("landing_commits")


def _load_text_table(lines: DataFrame, name: str, schema: Schema) -> DataFrame:
    """Write archived lines to a directory and query them through a delimited text table."""
    spark = lines.sparkSession
    workspace = Workspace(spark, name)
    table_dir = workspace.path("files")
    table = workspace.table(name)
    write_lines(lines, table_dir)
    create_external_table(spark, table, schema, table_dir, TextFormat.PLAIN)
    return read_table(spark, table)


def history_text_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled history through a typed, delimited text table."""
    return _load_text_table(
        Dataset(spark, data_dir).table("history_lines"), "history", HISTORY_TABLE_SCHEMA
    )


def landing_text_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landed files, committed or not, as strings, the way an external SQL engine would."""
    return _load_text_table(
        Dataset(spark, data_dir).table("landing_lines"),
        "landing",
        string_schema(PATIENT_FIELDS),
    )


def landing_committed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create all-string and typed (integer age) tables on committed files; return the typed one."""
    workspace = Workspace(spark, "landing")
    table_dir = workspace.path("files")
    typed_table = workspace.table("patients")
    write_lines(committed_lines(*_read_landing_tables(spark, data_dir)), table_dir)
    create_external_table(
        spark,
        f"{typed_table}_text",
        string_schema(PATIENT_FIELDS),
        table_dir,
        TextFormat.CSV_LINES,
    )
    create_external_table(
        spark,
        typed_table,
        PATIENT_INT_AGE_TABLE_SCHEMA,
        table_dir,
        TextFormat.CSV_LINES,
    )
    return read_table(spark, typed_table)


def landing_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small committed files into a few large files per day."""
    return compact_landing(
        *_read_landing_tables(spark, data_dir),
        Workspace(spark, "compaction").path("files"),
    )


def landing_commit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit landed files against the commit log for missing files and failed-batch orphans."""
    return audit_commits(*_read_landing_tables(spark, data_dir))


def landing_shifted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find committed lines that a delimited text table would parse incorrectly."""
    return find_shifted_rows(
        committed_lines(*_read_landing_tables(spark, data_dir)), PATIENT_FIELDS
    )


def landing_order_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse committed lines into the correct columns, including lines written with the ID first."""
    field_orders = {"alphabetical": PATIENT_FIELDS, "id_first": PATIENT_FIELDS_ID_FIRST}
    return restore_field_order(
        committed_lines(*_read_landing_tables(spark, data_dir)),
        field_orders,
        PATIENT_TEXT_FIELDS,
    )


def history_cast_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values silently nulled or truncated when cast to the history table's declared types."""
    return cast_loss(
        Dataset(spark, data_dir).table("history_lines"), HISTORY_TABLE_SCHEMA
    )
