"""Type inference helpers. Types are ranked for widening: bigint < double < string."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BIGINT, DOUBLE, STRING = 1, 2, 3
_TYPE_NAMES = ["bigint", "double", "string"]


def rank(value: Column, is_bigint: Column, is_number: Column) -> Column:
    """Return the narrowest type rank for `value`. Nulls return null and don't affect inference."""
    return (
        F.when(is_bigint, BIGINT)
        .when(is_number, DOUBLE)
        .when(value.isNotNull(), STRING)
    )


def widest_type(ranks: Column) -> Column:
    """Return the widest of a field's type ranks, defaulting to string if it has no values."""
    return F.coalesce(F.array_max(ranks), F.lit(STRING))


def type_name(type_rank: Column) -> Column:
    """Return the SQL type name for a rank, defaulting to string if the rank is null."""
    return F.element_at(F.lit(_TYPE_NAMES), F.coalesce(type_rank, F.lit(STRING)))
