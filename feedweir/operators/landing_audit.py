"""Audits of landing text files, given as `file_id, line_no, line_text`, and their commit logs."""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedweir.functions.binding import evaluate_once
from feedweir.functions.text import (
    INTEGRAL_TYPES,
    empty_as_null,
    has_no_fraction,
    parse_number,
    parse_integer,
)
from feedweir.schemas import Schema, string_schema, column_names
from feedweir.tables.catalog import TextFormat, parse_lines

_CAST_OUTCOMES = ("missing", "rejected", "truncated", "intact")


def committed_lines(lines: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the lines of committed files. Repeated log entries don't duplicate lines."""
    return lines.join(commits, "file_id", "left_semi")


def with_commit_day(lines: DataFrame, commits: DataFrame) -> DataFrame:
    """Return each committed line with its file's commit date."""
    days = commits.select(
        "file_id", F.col("committed_at").cast("date").alias("commit_day")
    )
    return lines.join(days.distinct(), "file_id").select("commit_day", "line_text")


def audit_commits(lines: DataFrame, commits: DataFrame) -> DataFrame:
    """Classify files as `committed`, `orphan` (left by a failed batch) or logged but `missing`."""
    line_counts = lines.groupBy("file_id").agg(F.count("*").alias("line_count"))
    logged_files = commits.groupBy("file_id").agg(F.min("batch_no").alias("batch_no"))
    state = (
        F.when(F.col("line_count").isNull(), "missing")
        .when(F.col("batch_no").isNull(), "orphan")
        .otherwise("committed")
    )
    return line_counts.join(logged_files, "file_id", "full").select(
        "file_id",
        state.alias("file_state"),
        F.zeroifnull("line_count").alias("line_count"),
        "batch_no",
    )


def _with_parsed_cells(
    lines: DataFrame, fields: Sequence[str], layout: TextFormat, name: str
) -> DataFrame:
    """Parse each line using `layout` into the array column `name`, with empty cells as null."""
    cells = F.array(*(empty_as_null(F.col(column)) for column in column_names(fields)))
    return parse_lines(lines, string_schema(fields), layout).select(
        *lines.columns, cells.alias(name)
    )


def find_shifted_rows(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Find lines that parse differently as delimited text and as CSV, with the first mismatch."""
    text = F.col("line_text")
    # The two parsers can only disagree on lines that contain a quote or a backslash.
    candidates = lines.filter(text.contains('"') | text.contains("\\"))
    csv_parsed = _with_parsed_cells(
        candidates, fields, TextFormat.CSV_LINES, "csv_value"
    )
    parsed = _with_parsed_cells(csv_parsed, fields, TextFormat.PLAIN, "split_value")
    pairs = F.arrays_zip(
        F.lit(list(fields)).alias("field_name"), "csv_value", "split_value"
    )
    mismatches = F.filter(
        pairs, lambda pair: ~pair["csv_value"].eqNullSafe(pair["split_value"])
    )
    return parsed.select("file_id", "line_no", F.inline(F.slice(mismatches, 1, 1)))


def cast_loss(lines: DataFrame, schema: Schema) -> DataFrame:
    """Count the cast outcomes for each numeric column of a delimited text table."""
    outcomes = []
    for field, sql_type in schema.items():
        if sql_type == "string":
            continue
        cell = F.col(field.lower())
        is_integral = sql_type in INTEGRAL_TYPES
        value = (
            parse_integer(cell, sql_type)
            if is_integral
            else parse_number(cell, sql_type)
        )
        outcome = (
            F.when(empty_as_null(cell).isNull(), "missing")
            .when(value.isNull(), "rejected")
            .when(F.lit(is_integral) & ~has_no_fraction(cell), "truncated")
            .otherwise("intact")
        )
        outcomes.append(outcome.alias(field))
    classified = parse_lines(lines, string_schema(schema), TextFormat.PLAIN).select(
        *outcomes
    )
    counts = (
        F.struct(
            F.lit(field).alias("field_name"),
            *(
                F.count_if(F.col(field) == outcome).alias(outcome)
                for outcome in _CAST_OUTCOMES
            ),
        )
        for field in classified.columns
    )
    return classified.agg(F.array(*counts).alias("fields")).select(F.inline("fields"))


def restore_field_order(
    lines: DataFrame,
    field_orders: Mapping[str, Sequence[str]],
    text_fields: Sequence[str],
) -> DataFrame:
    """Parse each landing CSV line using the best match among the named `field_orders`.

    If two consumers write different field orders to one folder, a table that maps by position
    misaligns their columns. A cell matches if it is numeric, or non-numeric for `text_fields`.
    The first order wins ties and names the output columns; `field_order` records the order used.
    """
    fields = next(iter(field_orders.values()))
    is_text = F.transform(
        "csv_cells", lambda cell: F.when(cell.isNotNull(), parse_number(cell).isNull())
    )

    def score_order(rank: int, name: str) -> Column:
        expected_is_text = F.lit([field in text_fields for field in field_orders[name]])
        mismatches = F.filter(
            F.zip_with(
                "is_text", expected_is_text, lambda actual, expected: actual != expected
            ),
            lambda is_mismatch: is_mismatch,
        )
        return F.struct(
            F.size(mismatches).alias("misfits"),
            F.lit(rank).alias("rank"),
            F.lit(name).alias("field_order"),
            F.lit([field_orders[name].index(field) for field in fields]).alias(
                "places"
            ),
        )

    parsed = evaluate_once(
        _with_parsed_cells(lines, fields, TextFormat.CSV_LINES, "csv_cells"),
        is_text=is_text,
    )
    with_best_order = evaluate_once(
        parsed,
        best=F.array_min(
            F.array(*itertools.starmap(score_order, enumerate(field_orders)))
        ),
    )
    cells = (
        F.get("csv_cells", F.get("best.places", index)).alias(name)
        for index, name in enumerate(column_names(fields))
    )
    return with_best_order.select("file_id", "line_no", "best.field_order", *cells)
