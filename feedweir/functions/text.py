"""Parse strings into categorical and numeric values.

Spark's casts accept padding and `NaN` but reject `62.0` as an integer, and raise under ANSI mode.
These parsers follow delimited text table semantics instead and return null for invalid input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedweir import sql

INTEGRAL_TYPES = ("int", "bigint")
FRACTIONAL_TYPES = ("float", "double")

_DIGITS = r"^[+-]?[0-9]++\z"
_WHOLE_NUMBER = r"^[+-]?[0-9]++(?:\.[0-9]*+)?\z"
_ZERO_FRACTION = r"^[+-]?[0-9]++(?:\.0*+)?\z"
_NUMBER = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_SPACE_AND_CONTROLS = "".join(map(chr, range(0x21)))
_BIGINT_LIMIT = 2.0**63


def trim_text(text: Column) -> Column:
    """Strip leading and trailing spaces and control characters from `text`."""
    return F.btrim(text, F.lit(_SPACE_AND_CONTROLS))


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def category(text: Column) -> Column:
    """Normalise a categorical value by trimming and lowercasing it. Empty values become null."""
    return F.lower(empty_as_null(trim_text(text)))


def _integer_part(text: Column, sql_type: str) -> Column:
    return F.substring_index(text, ".", 1).try_cast(sql_type)


def parse_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse an integer, truncating any fractional part: `62.0` becomes 62 and `-6.9` becomes -6."""
    return F.when(text.rlike(_WHOLE_NUMBER), _integer_part(text, sql_type))


def parse_number(text: Column, sql_type: str = "double") -> Column:
    """Parse decimal or scientific notation, returning null unless it is finite in `sql_type`."""
    value = text.try_cast(sql_type)
    return F.when(text.rlike(_NUMBER) & (F.abs(value) < float("inf")), value)


def exact_integer(text: Column) -> Column:
    """Parse a 64-bit integer without truncating: `007`, `7.0` and `7e0` are 7, `7.5` is null."""
    value = parse_number(text)
    is_integer = (value == F.rint(value)) & (F.abs(value) < _BIGINT_LIMIT)
    return F.when(has_no_fraction(text), _integer_part(text, "bigint")).when(
        is_integer, value.try_cast("bigint")
    )


def has_no_fraction(text: Column) -> Column:
    """Check whether `text` is an integer literal with an optional all-zero fractional part."""
    return text.rlike(_ZERO_FRACTION)


def is_bigint_literal(text: Column) -> Column:
    """Check whether `text` is an optionally signed string of digits that fits in 64 bits."""
    return text.rlike(_DIGITS) & text.try_cast("bigint").isNotNull()


def typed_cell_sql(cell: str, sql_type: str) -> str:
    """Build the SQL equivalent of `parse_integer` or `parse_number` for use in a view definition.

    `cell` is the SQL expression to parse. It is returned unchanged if `sql_type` is string.
    """
    if sql_type == "string":
        return cell
    if sql_type in INTEGRAL_TYPES:
        cast_expr = f"try_cast(substring_index({cell}, '.', 1) AS {sql_type})"
        return f"CASE WHEN {cell} RLIKE {sql.quote_literal(_WHOLE_NUMBER)} THEN {cast_expr} END"
    if sql_type in FRACTIONAL_TYPES:
        cast_expr = f"try_cast({cell} AS {sql_type})"
        is_valid = f"{cell} RLIKE {sql.quote_literal(_NUMBER)} AND abs({cast_expr}) < double('Infinity')"
        return f"CASE WHEN {is_valid} THEN {cast_expr} END"
    raise ValueError(f"a text cell can't be read as {sql_type}")
