"""Operators on whole source CSV files, given as rows of `file_id` and `csv_text`.

Headers vary by site, so each file is parsed with its own header and types are inferred per file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedweir import sql
from feedweir.functions import inference
from feedweir.functions.binding import evaluate_once, let
from feedweir.functions.delimited import source_cells, split_csv_records
from feedweir.functions.json_values import json_array, json_object, json_string
from feedweir.functions.text import is_bigint_literal, parse_number
from feedweir.operators.ordered import with_group_min
from feedweir.workspace import materialize


def _split_header_and_records(files: DataFrame) -> DataFrame:
    """Replace `csv_text` with its `header` names (null for an empty file) and its `records`."""
    lines = F.col("lines")
    with_lines = evaluate_once(files, lines=split_csv_records(F.col("csv_text"))).drop(
        "csv_text"
    )
    header = source_cells(F.get(lines, 0))
    records = F.slice(lines, 2, F.size(lines))
    return evaluate_once(with_lines, header=header, records=records).drop("lines")


def _cell_type_rank(cell: Column) -> Column:
    return inference.rank(cell, is_bigint_literal(cell), parse_number(cell).isNotNull())


def _with_cells(parsed_files: DataFrame) -> DataFrame:
    """Explode to one row per record and parse each record into a `cells` array."""
    records = parsed_files.withColumn("record", F.explode("records")).drop("records")
    return evaluate_once(records, cells=source_cells(F.col("record")))


def records_by_name(files: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Select `fields` from each record by exact header name; fields not in the header are null."""
    positions = F.transform(
        F.lit(list(fields)), lambda field: F.array_position("header", field) - 1
    )
    with_positions = evaluate_once(
        _split_header_and_records(files), places=positions.cast("array<int>")
    )
    columns = (
        F.get("cells", F.get("places", index)).alias(field.lower())
        for index, field in enumerate(fields)
    )
    return _with_cells(with_positions).select(*columns)


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the narrowest type that fits all its values, in two passes."""
    columns = [F.col(sql.quote_identifier(name)) for name in df.columns]
    types = df.agg(
        *(inference.type_name(F.max(_cell_type_rank(column))) for column in columns)
    ).first()
    return df.select(
        *(column.try_cast(data_type) for column, data_type in zip(columns, types))
    )


def infer_folder_schema(files: DataFrame) -> DataFrame:
    """Infer one type per column name across all files, with supporting file and cell counts."""
    # The outer explode emits a null record for a header-only file, so its header is still counted.
    indexed_records = F.posexplode_outer("records").alias("record_no", "record")
    records = _split_header_and_records(files).select("header", indexed_records)
    cells = evaluate_once(records, cells=source_cells(F.col("record"))).select(
        "*", F.posexplode("header").alias("place", "column_name")
    )
    cell = F.get("cells", F.col("place"))
    counts_by_rank = cells.groupBy(
        "column_name", _cell_type_rank(cell).alias("rank")
    ).agg(
        F.count_if(F.zeroifnull("record_no") == 0).alias("files"),
        F.count(cell).alias("cells"),
    )
    non_numeric_count = F.when(
        F.col("rank") == inference.STRING, F.col("cells")
    ).otherwise(0)
    return counts_by_rank.groupBy("column_name").agg(
        inference.type_name(F.max("rank")).alias("inferred_type"),
        F.sum("files").alias("file_count"),
        F.sum("cells").alias("filled_cells"),
        F.sum(non_numeric_count).alias("non_number_cells"),
    )


def _json_cell(cell: Column, column_type: Column) -> Column:
    return (
        F.when(cell.isNull(), "null")
        .when(column_type == inference.BIGINT, cell.try_cast("bigint").cast("string"))
        .when(column_type == inference.DOUBLE, cell.try_cast("double").cast("string"))
        .otherwise(json_string(cell))
    )


def _json_body(rows: Column) -> Column:
    """Serialize a file's `rows` of cells as a JSON array of objects keyed by its `header` names."""

    def describe_column(name: Column, index: Column) -> Column:
        values = F.array_distinct(F.transform(rows, lambda cells: F.get(cells, index)))
        return F.struct(
            name.alias("name"),
            index.alias("place"),
            F.concat(json_string(F.coalesce(name, F.lit(""))), F.lit(":")).alias(
                "label"
            ),
            inference.widest_type(F.transform(values, _cell_type_rank)).alias("type"),
        )

    def encode_row(columns: Column, cells: Column) -> Column:
        def encode_field(column: Column) -> Column:
            value = _json_cell(F.get(cells, column["place"]), column["type"])
            return F.concat(column["label"], value)

        return json_object(F.transform(columns, encode_field))

    return let(
        F.sort_array(F.transform("header", describe_column)),
        lambda columns: json_array(
            F.transform(rows, lambda cells: encode_row(columns, cells))
        ),
    )


def build_feed_bodies(files: DataFrame) -> DataFrame:
    """Convert each file to the JSON array its feed serves, returning `file_id, record_count, body`.

    Objects contain every header name in sorted order, with types inferred per file and JSON null
    for empty cells. Each input row maps to one output row, so no shuffle is needed.
    """
    return _split_header_and_records(files).select(
        "file_id",
        F.size("records").cast("bigint").alias("record_count"),
        let(F.transform("records", source_cells), _json_body).alias("body"),
    )


def validate_files(files: DataFrame, expected_header: Sequence[str]) -> DataFrame:
    """Validate files for a positional load: check headers, record lengths and duplicate content.

    `copy_of` identifies the first file with the same content, matched on a hash of the full text.
    """
    hashed = files.select(
        "file_id", "csv_text", F.sha2("csv_text", 256).alias("digest")
    )
    length_diffs = F.transform(
        "records", lambda record: F.size(source_cells(record)) - F.size("header")
    )
    file_stats = evaluate_once(
        _split_header_and_records(hashed), surplus=length_diffs
    ).select(
        "file_id",
        F.col("header").eqNullSafe(F.lit(list(expected_header))).alias("header_ok"),
        F.size("surplus").cast("bigint").alias("record_count"),
        F.size(F.filter("surplus", lambda diff: diff < 0))
        .cast("bigint")
        .alias("short_records"),
        F.size(F.filter("surplus", lambda diff: diff > 0))
        .cast("bigint")
        .alias("long_records"),
        "digest",
    )
    with_first_id = with_group_min(
        materialize(file_stats), "digest", "file_id", "copy_of"
    )
    original_id = F.when(F.col("copy_of") < F.col("file_id"), F.col("copy_of"))
    return with_first_id.withColumn("copy_of", original_id).drop("digest")
