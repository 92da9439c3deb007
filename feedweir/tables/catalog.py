"""Create, write and read catalog tables backed by folders of comma-separated text.

Table names may be qualified by a database, which is created when needed. Column names are
lowercased to match metastore behavior. Only `create_delimited_table` requires a metastore.
"""

import json
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweir import sql, storage
from feedweir.functions.binding import evaluate_once
from feedweir.functions.delimited import LANDING_CSV_OPTIONS, LINE_OPTIONS
from feedweir.functions.text import typed_cell_sql
from feedweir.schemas import Schema, string_schema, column_names
from feedweir.tables.batches import VersionedTable

_RAW_SUFFIX = "_raw"
_LINE_COLUMN = "line_text"
_NULL_MARKER = "\\N"


class TextFormat(Enum):
    """How text files are parsed into fields."""

    CSV = "csv"
    """Landing CSV; a quoted value may span lines."""

    CSV_LINES = "csv-lines"
    """Landing CSV, one record per line: files are splittable and a truncated line stays one row."""

    PLAIN = "plain"
    """Delimited text split on every comma, with no quote handling."""


def _lowercase_schema(schema: Schema) -> dict[str, str]:
    return dict(zip(column_names(schema), schema.values()))


def _get_source_config(
    schema: Schema, layout: TextFormat
) -> tuple[str, Schema, dict[str, str]]:
    """Return the data source, all-string schema and reader options for `layout`."""
    if layout is TextFormat.CSV:
        return "csv", string_schema(column_names(schema)), LANDING_CSV_OPTIONS
    return "text", {_LINE_COLUMN: "string"}, LINE_OPTIONS


def _build_split_sql(schema: Schema, layout: TextFormat) -> str:
    """Build the SQL expression for a raw row's fields: a struct, or an array for `PLAIN`."""
    if layout is TextFormat.PLAIN:
        return f"split({_LINE_COLUMN}, ',')"
    if layout is TextFormat.CSV_LINES:
        return f"from_csv({_LINE_COLUMN}, {sql.quote_literal(sql.ddl(string_schema(column_names(schema))))})"
    return "struct(*)"


def _build_typed_columns_sql(schema: Schema, layout: TextFormat) -> list[str]:
    """Build SQL expressions that cast the fields of `cells` to `schema` by position."""
    select_exprs = []
    for position, (name, sql_type) in enumerate(_lowercase_schema(schema).items()):
        if layout is TextFormat.PLAIN:
            field_sql = (
                f"nullif(get(cells, {position}), {sql.quote_literal(_NULL_MARKER)})"
            )
        else:
            field_sql = f"cells.{sql.quote_identifier(name)}"
        select_exprs.append(
            f"{typed_cell_sql(field_sql, sql_type)} AS {sql.quote_identifier(name)}"
        )
    return select_exprs


def parse_lines(lines: DataFrame, schema: Schema, layout: TextFormat) -> DataFrame:
    """Parse `line_text` as a table with this schema and layout would, adding the typed columns."""
    split_df = evaluate_once(lines, cells=F.expr(_build_split_sql(schema, layout)))
    return split_df.selectExpr("*", *_build_typed_columns_sql(schema, layout)).drop(
        "cells"
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each physical line of the text files in `folder` as `line_text`."""
    return (
        spark.read.options(**LINE_OPTIONS)
        .text(folder)
        .withColumnRenamed("value", _LINE_COLUMN)
    )


def write_lines(lines: DataFrame, folder: str) -> None:
    """Append the `line_text` column to `folder` as text files."""
    lines.select(_LINE_COLUMN).write.mode("append").options(**LINE_OPTIONS).text(folder)


def read_typed(
    spark: SparkSession,
    location: str,
    schema: Schema,
    layout: TextFormat = TextFormat.CSV,
) -> DataFrame:
    """Read the typed rows that `create_external_table` would expose, bypassing the catalog."""
    source, raw_schema, options = _get_source_config(schema, layout)
    raw_df = spark.read.load(location, source, sql.ddl(raw_schema), **options)
    return raw_df.selectExpr(f"{_build_split_sql(schema, layout)} AS cells").selectExpr(
        *_build_typed_columns_sql(schema, layout)
    )


def ensure_database(spark: SparkSession, table: str) -> None:
    """Create the database of a qualified table name if it doesn't exist."""
    database = table.rpartition(".")[0]
    if database and not spark.catalog.databaseExists(database):
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {sql.quote_table_identifier(database)}"
        )


def create_table(
    spark: SparkSession,
    name: str,
    location: str,
    source: str,
    schema: Schema,
    options: dict[str, str],
) -> None:
    """Create an external data source table if it doesn't exist. `location` must be a folder."""
    if storage.is_file(spark, location):
        raise ValueError(f"a table lies over a folder, but {location} is a single file")
    storage.make_folder(spark, location)
    ensure_database(spark, name)
    options_sql = ", ".join(
        f"{key} {sql.quote_literal(value)}" for key, value in options.items()
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {sql.quote_table_identifier(name)} ({sql.ddl(_lowercase_schema(schema))}) "
        f"USING {source} {options_sql and f'OPTIONS ({options_sql})'} "
        f"LOCATION {sql.quote_literal(storage.absolute_path(spark, location))}"
    )


def add_missing_columns(spark: SparkSession, name: str, schema: Schema) -> None:
    """Add any columns of `schema` missing from the table; they are null for existing rows."""
    existing = set(read_table(spark, name).columns)
    if missing := {
        column: sql_type
        for column, sql_type in schema.items()
        if column not in existing
    }:
        spark.sql(
            f"ALTER TABLE {sql.quote_table_identifier(name)} ADD COLUMNS ({sql.ddl(missing)})"
        )


def create_external_table(
    spark: SparkSession,
    name: str,
    schema: Schema,
    location: str,
    layout: TextFormat = TextFormat.CSV,
) -> None:
    """Create an external table over a folder of text, mapping fields to columns by position.

    Fields are cast on read: `62.0` becomes the int 62, and invalid values become null. Spark's CSV
    reader returns null for both, so a typed table is a view over an all-string external table,
    `<name>_raw`. Creating a table again is a no-op, but reusing its name for another folder raises.
    """
    raw_table = name + _RAW_SUFFIX
    if spark.catalog.tableExists(sql.quote_table_identifier(name)):
        require_table_location(spark, name, location)
        require_table_location(spark, raw_table, location)
        return
    source, raw_schema, options = _get_source_config(schema, layout)
    if raw_schema == _lowercase_schema(schema):
        create_table(spark, name, location, source, raw_schema, options)
        return
    create_table(spark, raw_table, location, source, raw_schema, options)
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS {sql.quote_table_identifier(name)} AS "
        f"SELECT {', '.join(_build_typed_columns_sql(schema, layout))} "
        f"FROM (SELECT {_build_split_sql(schema, layout)} AS cells FROM {sql.quote_table_identifier(raw_table)})"
    )


def build_delimited_table_ddl(name: str, schema: Schema, location: str) -> str:
    """Build the Hive/Impala DDL for a comma-delimited text table with no quote handling."""
    return (
        f"CREATE EXTERNAL TABLE IF NOT EXISTS {sql.quote_table_identifier(name)} "
        f"({sql.ddl(_lowercase_schema(schema))}) "
        f"ROW FORMAT DELIMITED FIELDS TERMINATED BY ',' "
        f"STORED AS TEXTFILE LOCATION {sql.quote_literal(location)}"
    )


def has_metastore(spark: SparkSession) -> bool:
    """Return whether the session uses a Hive metastore, which persists tables across sessions."""
    return spark.conf.get("spark.sql.catalogImplementation") == "hive"


def create_delimited_table(
    spark: SparkSession, name: str, schema: Schema, location: str
) -> None:
    """Register a delimited text table in the metastore for later sessions and external engines."""
    if not has_metastore(spark):
        raise ValueError("a delimited text table needs a session with a Hive metastore")
    require_table_location(spark, name, location)
    ensure_database(spark, name)
    spark.sql(
        build_delimited_table_ddl(name, schema, storage.absolute_path(spark, location))
    )


def _describe_table(spark: SparkSession, name: str) -> dict | None:
    if not spark.catalog.tableExists(sql.quote_table_identifier(name)):
        return None
    return json.loads(
        spark.sql(
            f"DESCRIBE EXTENDED {sql.quote_table_identifier(name)} AS JSON"
        ).first()[0]
    )


def get_table_location(spark: SparkSession, name: str) -> str | None:
    """Where a table keeps its files; None if there is no such table."""
    return (_describe_table(spark, name) or {}).get("location")


def require_table_location(spark: SparkSession, name: str, folder: str) -> None:
    """Fail if the table `name` exists and keeps its files anywhere but in `folder`."""
    location = get_table_location(spark, name)
    if location and storage.to_url(spark, location) != storage.to_url(spark, folder):
        raise ValueError(f"{name} keeps its files in {location}, not in {folder}")


def drop_external_table(spark: SparkSession, name: str) -> None:
    """Undo `create_external_table`, keeping the files. Reject managed tables to avoid data loss."""
    table_types = {
        table: (_describe_table(spark, table) or {}).get("type")
        for table in (name, name + _RAW_SUFFIX)
    }
    if "MANAGED" in table_types.values():
        raise ValueError(
            f"{name} is a managed table; dropping it would delete its files"
        )
    for table, table_type in table_types.items():
        spark.sql(
            f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} IF EXISTS {sql.quote_table_identifier(table)}"
        )


def create_or_replace_view(spark: SparkSession, view: str, table: str) -> None:
    """Create or replace `view` to expose all rows and columns of `table`.

    An existing view is replaced atomically. An external table with the same name must be dropped
    first, which is a one-time, non-atomic step.
    """
    if get_table_location(spark, view) is not None:
        drop_external_table(spark, view)
    spark.sql(
        f"CREATE OR REPLACE VIEW {sql.quote_table_identifier(view)} "
        f"AS SELECT * FROM {sql.quote_table_identifier(table)}"
    )


def refresh_table(spark: SparkSession, name: str) -> None:
    """Refresh the table's cached metadata so that new files become visible."""
    spark.catalog.refreshTable(sql.quote_table_identifier(name))


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table as a DataFrame."""
    return spark.table(sql.quote_table_identifier(name))


def create_temp_view(df: DataFrame, name: str) -> None:
    """Register `df` as a session-scoped temporary view."""
    df.createOrReplaceTempView(sql.quote_identifier(name))


def cast_by_position(cells: DataFrame, schema: Schema) -> DataFrame:
    """Cast `cells` to `schema` by position, parsing each value as a text table would."""
    if len(schema) != len(cells.columns):
        raise ValueError(
            f"the table has {len(schema)} columns, but the input {len(cells.columns)}"
        )
    string_exprs = (
        f"string({sql.quote_identifier(column)})" for column in cells.columns
    )
    typed_df = cells.selectExpr(*map(typed_cell_sql, string_exprs, schema.values()))
    return typed_df.toDF(*column_names(schema))


def insert_overwrite(cells: DataFrame, table: str) -> None:
    """Overwrite `table` with `cells`, cast to the table's schema by position."""
    schema = dict(read_table(cells.sparkSession, table).dtypes)
    cast_by_position(cells, schema).write.insertInto(
        sql.quote_table_identifier(table), overwrite=True
    )


def get_default_location(spark: SparkSession, table: str) -> str:
    """Return the default warehouse folder for the versions of a saved table."""
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/saved/{table.lower()}"


def save_as_table(df: DataFrame, table: str, location: str) -> None:
    """Create or replace a Parquet table, overwriting both its data and its schema.

    Data is written to a new version under `location` before the catalog entry is repointed. A
    failed write therefore leaves the table unchanged, and a missing catalog entry is harmless.
    """
    spark = df.sparkSession
    versioned_table = VersionedTable(location)
    if versioned_table.foreign_names(spark):
        raise ValueError(f"{location} holds files that no save wrote")
    version = versioned_table.next_version(spark)
    versioned_table.replace(df, version)
    spark.sql(f"DROP TABLE IF EXISTS {sql.quote_table_identifier(table)}")
    create_table(
        spark,
        table,
        versioned_table.version_folder(version),
        "parquet",
        dict(df.dtypes),
        {},
    )
