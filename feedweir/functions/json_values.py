"""Parse and serialise JSON records with Spark's built-in functions.

Messages are parsed field by field. Feed bodies are parsed into maps from name to value, which,
unlike structs, preserve which fields are present in each record. Values have two representations:

* A **text** is a string's content, a number as formatted by Spark, or compact JSON for other types.
* A **token** is a text that also encodes whether it was quoted, for readers that distinguish `6.5`
  from `"6.5"`. Tokens need an extra pass over the input and are read with the `token_` functions.

Feeds emit an unquoted `NaN` for a missing value. It parses to null as text and to NaN as a double.
This is the only extension to JSON: an unquoted `Infinity` makes a message or body malformed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedweir.functions import inference
from feedweir.functions.binding import let
from feedweir.functions.text import FRACTIONAL_TYPES, INTEGRAL_TYPES, exact_integer

_OBJECT = "map<string,string>"
_OBJECT_START = r"^\s*+\{"

# Matches everything up to the next NaN outside a string.
_UP_TO_BARE_NAN = r'\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+")*+)NaN'

# Outside strings, a capital I appears only in the infinity literals that Spark accepts.
_BARE_INFINITY = r'^(?:[^"I]++|"(?:[^"\\]++|\\.)*+")*+I'

_NO_CONTROL_CHARACTER = r"^[ -\x{10FFFF}]*\z"
_WELL_FORMED_STRINGS = r'^(?:[^"]++|"(?:[^"\\\x00-\x1f]++|\\.)*+")*+\z'

# Prefix for string values that could be mistaken for a number, a nested value or a marked string.
# In valid JSON none of these characters can follow a closing quote, so only opening quotes match.
_STRING_MARKER = "~"
_AMBIGUOUS_STRING_START = r':\s*+"(?=[-+./0-9\\{\[~])'

# Spark quotes non-finite numbers when reading them as strings.
_NAN_TOKEN = '"NaN"'


def _nan_as_null(json: Column) -> Column:
    replaced = F.regexp_replace(json, _UP_TO_BARE_NAN, "$1null")
    return F.when(json.contains("NaN"), replaced).otherwise(json)


def _mark_strings(json: Column) -> Column:
    return F.regexp_replace(json, _AMBIGUOUS_STRING_START, "$0" + _STRING_MARKER)


def _normalise_json(json: Column) -> Column:
    """Normalise `json` for `json_tuple`, which rejects NaN but allows raw line breaks in strings."""
    has_valid_strings = json.rlike(_NO_CONTROL_CHARACTER) | json.rlike(
        _WELL_FORMED_STRINGS
    )
    return F.when(has_valid_strings, _nan_as_null(json))


def _parse(json: Column, sql_type: str) -> Column:
    """Parse with `from_json`, rejecting the unquoted infinities it would accept along with NaN."""
    has_infinity = (json.contains("Infinity") | json.contains("INF")) & json.rlike(
        _BARE_INFINITY
    )
    return F.when(~has_infinity, F.from_json(json, sql_type))


def _parse_array(json: Column) -> Column:
    return let(json, lambda text: _parse(text, f"array<{_OBJECT}>"))


def _parse_object(json: Column) -> Column:
    return let(_nan_as_null(json), lambda text: _parse(text, _OBJECT))


def extract_field_texts(json: Column, fields: Sequence[str]) -> Column:
    """Extract `fields` as text columns, which are all null unless `json` is a single object.

    Other fields are skipped. The result is a single-row generator, so it is evaluated only once.
    """
    return F.json_tuple(_normalise_json(json), *fields).alias(*fields)


def extract_field_tokens(json: Column, fields: Sequence[str]) -> Column:
    """Like `extract_field_texts`, but extract tokens. An unquoted NaN also becomes null."""
    return F.json_tuple(_mark_strings(_normalise_json(json)), *fields).alias(*fields)


def field_names(json: Column) -> Column:
    """Return the keys of a JSON object, or null for any other input."""
    return F.json_object_keys(_normalise_json(json))


def object_texts(json: Column) -> Column:
    """Parse a JSON object into a map of text values, or return null for any other input."""
    return _parse_object(json)


def object_tokens(json: Column) -> Column:
    """Like `object_texts`, but return a map of tokens. An unquoted NaN also becomes null."""
    return _parse_object(_mark_strings(json))


def array_texts(json: Column) -> Column:
    """Parse a JSON array into maps of text values. Validate the result with `is_record_array`."""
    return _parse_array(_nan_as_null(json))


def array_tokens(json: Column) -> Column:
    """Parse a JSON array into maps of tokens. Validate the result with `is_record_array`."""
    return _parse_array(_mark_strings(json))


def ensure_json_array(json: Column) -> Column:
    """Wrap a top-level JSON object in an array, leaving other input unchanged."""
    return F.when(
        json.rlike(_OBJECT_START), F.concat(F.lit("["), json, F.lit("]"))
    ).otherwise(json)


def is_record_array(records: Column) -> Column:
    """Check whether an array was parsed from valid JSON and contains only objects."""
    return records.isNotNull() & F.forall(records, lambda record: record.isNotNull())


def contains_any_field(names: Column, fields: Sequence[str]) -> Column:
    """Check whether an array of field names contains any of `fields`."""
    return F.arrays_overlap(names, F.lit(list(fields)))


def token_text(token: Column) -> Column:
    """Convert a token to its text value."""
    is_nested = token.startswith("{") | token.startswith("[")
    return (
        F.when(token.startswith(_STRING_MARKER), F.substr(token, F.lit(2)))
        .when(is_nested, F.replace(token, F.lit(':"' + _STRING_MARKER), F.lit(':"')))
        .when(token != _NAN_TOKEN, token)
    )


def is_finite_number(token: Column) -> Column:
    """Check for a leading minus sign or digit. Unmarked string tokens sort outside this range."""
    return (token >= "-") & (token < ":")


def _is_number(token: Column) -> Column:
    return is_finite_number(token) | token.startswith('"')


def token_to_number(token: Column, sql_type: str = "double") -> Column:
    """Cast an unquoted number or NaN to float or double. Return null for any other token."""
    return F.when(_is_number(token), F.replace(token, F.lit('"')).try_cast(sql_type))


def get_token_reader(sql_type: str) -> Callable[[Column], Column]:
    """Return a function that converts a token to `sql_type`, or to null if it is incompatible."""
    if sql_type == "string":
        return token_text
    if sql_type in FRACTIONAL_TYPES:
        return lambda token: token_to_number(token, sql_type)
    if sql_type in INTEGRAL_TYPES:
        return lambda token: exact_integer(token).try_cast(sql_type)
    raise ValueError(f"a JSON field can't be declared as {sql_type}")


def token_rank(token: Column) -> Column:
    """Return the rank of the narrowest inferred type that can represent a token."""
    is_integer = is_finite_number(token) & ~token.contains(".")
    return inference.rank(
        token, is_integer & token.try_cast("bigint").isNotNull(), _is_number(token)
    )


def inferred_text(token: Column, field_type: Column) -> Column:
    """Format a token as text using its field's inferred type: `62` in a double field is `62.0`."""
    return (
        F.when(field_type == inference.STRING, token_text(token))
        .when((field_type == inference.BIGINT) | token.contains("."), token)
        .otherwise(token_to_number(token).cast("string"))
    )


def inferred_json(token: Column, field_type: Column) -> Column:
    """Serialise `inferred_text` as a JSON value, quoting strings and NaN and preserving nulls."""
    text = inferred_text(token, field_type)
    is_json_number = (field_type != inference.STRING) & is_finite_number(token)
    return F.when(is_json_number, text).when(text.isNotNull(), json_string(text))


def json_string(text: Column) -> Column:
    """Serialise `text` as a quoted, escaped JSON string. SQL null becomes JSON `null`."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def json_object(members: Column) -> Column:
    """Build a JSON object from an array of `"name":value` strings, skipping null members."""
    return F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))


def json_array(items: Column) -> Column:
    """Build a JSON array from an array of serialised JSON values."""
    return F.concat(F.lit("["), F.array_join(items, ","), F.lit("]"))
