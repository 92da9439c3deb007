"""Streaming ingestion of CSV files with arbitrary headers into a table with schema evolution."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedweir import storage
from feedweir.schemas import string_schema
from feedweir.sources.csv_files import (
    SOURCE_FILE,
    read_cells_by_name,
    rebalance_files,
    read_header_names,
    watch_files,
)
from feedweir.streaming.runs import Destination
from feedweir.tables import catalog
from feedweir.tables.batches import append_batch


def ingest_files(
    spark: SparkSession, source_dir: str, table: str, destination: Destination
) -> StreamingQuery:
    """Append each new file under `source_dir` to `table` exactly once, using the file's own header.

    Each lower-cased header name becomes a string column, null for files that lack it, and
    `SOURCE_FILE` records each row's origin. Existing rows are never rewritten. The checkpoint also
    stores the column list, so the table is registered again if it is missing from the catalog.
    """
    catalog.require_table_location(spark, table, destination.folder)
    for path in (destination.folder, destination.checkpoint):
        if storage.paths_overlap(spark, source_dir, path):
            raise ValueError(
                f"{path} must lie apart from the watched folder {source_dir}"
            )
    schema_dir = destination.state("columns")

    def read_saved_columns() -> list[str]:
        version = max(
            filter(str.isdigit, storage.list_names(spark, schema_dir)),
            key=int,
            default=None,
        )
        return (
            json.loads(storage.read_text(spark, f"{schema_dir}/{version}"))
            if version
            else []
        )

    def create_or_update_table(columns: list[str]) -> None:
        schema = string_schema([SOURCE_FILE, *columns])
        options = {"recursiveFileLookup": "true"}
        catalog.create_table(
            spark, table, destination.folder, "parquet", schema, options
        )
        catalog.add_missing_columns(spark, table, schema)
        catalog.refresh_table(spark, table)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        files = rebalance_files(batch)
        columns = list(
            dict.fromkeys([*read_saved_columns(), *read_header_names(files)])
        )
        if SOURCE_FILE in columns:
            raise ValueError(
                f"a header names {SOURCE_FILE}, which the table keeps for itself"
            )
        storage.write_text(spark, f"{schema_dir}/{len(columns)}", json.dumps(columns))
        append_batch(
            read_cells_by_name(files, columns, any_case=True),
            destination.folder,
            batch_id,
        )
        create_or_update_table(columns)

    writer = destination.writer(watch_files(spark, source_dir), "intake")
    create_or_update_table(read_saved_columns())
    return writer.foreachBatch(process_batch).start()
