"""Streaming sinks for files and tables.

These use Spark's file sink, whose commit log gives Spark readers exactly-once semantics across
retries and restarts.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedweir import sql, storage
from feedweir.functions.delimited import LINE_OPTIONS
from feedweir.functions.text import trim_text
from feedweir.sources.parquet import batch_limit_options
from feedweir.streaming.runs import Destination, DestinationMismatchError
from feedweir.tables.catalog import (
    ensure_database,
    refresh_table,
    require_table_location,
)

# Multiline CSV is not splittable (one task reads each file), so cap the records per file.
_RECORDS_PER_CSV_FILE = 2_000_000
_SCHEMA_SIDECAR = "_schema"


def _trim_line_breaks(text: Column) -> Column:
    """Trim values containing line breaks; the CSV writer only trims after deciding to quote."""
    return F.when(text.contains("\n") | text.contains("\r"), trim_text(text)).otherwise(
        text
    )


def stream_to_csv(
    stream_df: DataFrame, destination: Destination, job: str = "csv"
) -> StreamingQuery:
    """Append `stream_df` to the destination folder as headerless landing CSV."""
    trimmed_columns = {
        name: _trim_line_breaks(F.col(sql.quote_identifier(name)))
        for name, sql_type in stream_df.dtypes
        if sql_type == "string"
    }
    writer = destination.writer(stream_df.withColumns(trimmed_columns), job).options(
        **LINE_OPTIONS
    )
    return writer.start(
        destination.folder, "csv", maxRecordsPerFile=_RECORDS_PER_CSV_FILE
    )


def stream_to_parquet(
    stream_df: DataFrame,
    destination: Destination,
    job: str = "parquet",
    split_by: str | None = None,
) -> StreamingQuery:
    """Append `stream_df` to the destination as Parquet, optionally partitioned by `split_by`."""
    writer = destination.writer(stream_df, job)
    storage.write_text(
        stream_df.sparkSession,
        f"{destination.folder}/{_SCHEMA_SIDECAR}",
        stream_df.schema.toDDL(),
    )
    return writer.start(destination.folder, "parquet", partitionBy=split_by)


def read_parquet_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows committed by `stream_to_parquet`, preserving the schema of an empty sink."""
    return spark.read.schema(
        storage.read_text(spark, f"{folder}/{_SCHEMA_SIDECAR}")
    ).parquet(folder)


def read_parquet_sink_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Like `read_parquet_sink`, but stream existing and new rows in bounded micro-batches."""
    reader = spark.readStream.schema(
        storage.read_text(spark, f"{folder}/{_SCHEMA_SIDECAR}")
    )
    return reader.options(**batch_limit_options(spark)).parquet(folder)


def stream_to_table(
    stream_df: DataFrame, table: str, destination: Destination, job: str = "table"
) -> StreamingQuery:
    """Append `stream_df` to an external Parquet table at the destination, creating it if needed."""
    spark = stream_df.sparkSession
    require_table_location(spark, table, destination.folder)
    ensure_database(spark, table)
    writer = destination.writer(stream_df, job)
    location = storage.absolute_path(spark, destination.folder)
    return writer.toTable(
        sql.quote_table_identifier(table), format="parquet", path=location
    )


def require_disjoint_destinations(
    spark: SparkSession, destinations: Sequence[Destination]
) -> None:
    """Raise if any output or checkpoint paths are identical or nested."""
    paths = [path for dest in destinations for path in (dest.folder, dest.checkpoint)]
    for first, second in itertools.combinations(paths, 2):
        if storage.paths_overlap(spark, first, second):
            raise DestinationMismatchError(
                f"{first} and {second} overlap; each consumer needs its own"
            )


def await_with_table_refresh(
    spark: SparkSession, query: StreamingQuery, table: str, interval_seconds: int = 60
) -> None:
    """Wait for `query` to terminate, refreshing `table` periodically and on completion."""
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(interval_seconds)
        refresh_table(spark, table)
