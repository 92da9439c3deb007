"""Column expressions shared by the operators."""

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedweir.functions.binding import let


def split_on_whitespace(text: Column) -> Column:
    """Split text into tokens on ASCII whitespace. Null input returns an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\S+"), 0)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array in log2(n) passes with a doubling stride."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda value, index: F.when(index < stride, value).otherwise(
                combine(F.get(acc, index - stride), value)
            ),
        )

    def scan(items: Column) -> Column:
        last_step = F.floor(F.log2(F.size(items) + 1)).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), items, scan_step)

    return let(values, scan)


def sorted_contains(sorted_values: Column, value: Column) -> Column:
    """Check for `value` using binary search. The array must be ascending and have no nulls."""

    def search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            probe = index + F.call_function("shiftleft", F.lit(1), step)
            return F.when(F.get(sorted_values, probe) <= target, probe).otherwise(index)

        steps = F.sequence(F.floor(F.log2(F.size(sorted_values))).cast("int"), F.lit(0))
        return F.get(sorted_values, F.aggregate(steps, F.lit(0), advance)) == target

    return F.coalesce(let(value, search), F.lit(False))


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that doesn't collide with any column in `df`."""
    existing = {name.lower() for name in df.columns}
    candidates = (f"_{base_name}_{suffix}" for suffix in itertools.count())
    return next(name for name in candidates if name not in existing)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once regardless of downstream filters."""
    temp_column = unused_column_name(df, "record")
    exploded = df.select("*", F.explode(F.array(struct)).alias(temp_column))
    fields = exploded.schema[temp_column].dataType.names
    return exploded.withColumns(
        {field: F.col(temp_column)[field] for field in fields}
    ).drop(temp_column)


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, plus one byte per document."""
    return docs.agg(F.zeroifnull(F.sum(F.octet_length("text"))) + F.count("*")).first()[
        0
    ]
