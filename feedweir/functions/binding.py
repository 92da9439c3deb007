"""Helpers that ensure an expensive expression is evaluated only once.

Catalyst inlines a projected expression into every filter that uses it and into the bodies of array
lambdas, so a message could be parsed once per field and a file once per record.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Add columns via a single-row generator, which acts as a Catalyst optimisation barrier."""
    struct_col = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(struct_col)))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once regardless of how often `func` uses it."""
    return F.get(F.transform(F.array(value), func), 0)
