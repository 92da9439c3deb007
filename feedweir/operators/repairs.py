"""Repair unambiguous formatting errors in patient messages.

Field names are normalized to their canonical case, unless several case variants match. Quoted
numbers in numeric fields are unquoted and trimmed. The message key is trimmed.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedweir.functions.binding import evaluate_once, let
from feedweir.functions.json_values import (
    is_finite_number,
    json_object,
    json_string,
    object_tokens,
    token_text,
)
from feedweir.functions.messages import decode_payload
from feedweir.functions.text import exact_integer, parse_number, trim_text
from feedweir.operators.records import message_json
from feedweir.schemas import PATIENT_FIELDS, PATIENT_TEXT_FIELDS

# Spark's JSON readers accept both single and double quotes.
_QUOTE = "[\"']"
_NUMERIC_NAMES = "|".join(
    field for field in PATIENT_FIELDS if field not in PATIENT_TEXT_FIELDS
)

# A string value that starts with a letter is never a number.
_MAYBE_NUMBER = rf":\s*+{_QUOTE}\PL"
_MAYBE_NUMBER_IN_NUMERIC_FIELD = (
    rf"{_QUOTE}(?:{_NUMERIC_NAMES}){_QUOTE}\s*+{_MAYBE_NUMBER}"
)

# A regex on the raw JSON misses field names with a Unicode-escaped letter, digit or underscore.
_ESCAPED_NAME_CHARACTER = r"\\u00[3-7]"


def _resolve_field_name(field: Column, names: Column) -> Column:
    """Find `field` in `names` by exact match, then by unique case-insensitive match; else null."""

    def is_case_variant(name: Column) -> Column:
        return F.translate(
            name, string.ascii_uppercase, string.ascii_lowercase
        ) == F.lower(field)

    return F.when(F.array_contains(names, field), field).otherwise(
        let(
            F.filter(names, is_case_variant),
            lambda matches: F.when(F.size(matches) == 1, matches[0]),
        )
    )


def _repair_field(field: Column, source_name: Column, token: Column) -> Column:
    """Return a struct of the repaired `"name":value` pair as `json`, and a `changed` flag."""

    def normalize_number(text: Column) -> Column:
        return F.coalesce(
            exact_integer(text).cast("string"), parse_number(text).cast("string")
        )

    def build_result(unquoted: Column) -> Column:
        value = F.coalesce(
            unquoted,
            F.when(is_numeric & is_finite_number(token), token),
            F.when(token_text(token).isNotNull(), json_string(token_text(token))),
        )
        changed = unquoted.isNotNull() | F.coalesce(source_name != field, F.lit(False))
        member = F.concat(F.lit('"'), field, F.lit('":'), value)
        return F.struct(member.alias("json"), changed.alias("changed"))

    is_numeric = ~field.isin(*PATIENT_TEXT_FIELDS)
    is_quoted = is_numeric & ~is_finite_number(token)
    return let(
        F.when(is_quoted, let(trim_text(token_text(token)), normalize_number)),
        build_result,
    )


def _repair_message(tokens: Column) -> Column:
    def repair_member(field: Column) -> Column:
        return let(
            _resolve_field_name(field, F.map_keys(tokens)),
            lambda name: let(
                tokens[name], lambda token: _repair_field(field, name, token)
            ),
        )

    def build_message(members: Column) -> Column:
        key = decode_payload(F.col("msg_key"))
        changed = F.array_contains(members["changed"], True) | ~key.eqNullSafe(
            trim_text(key)
        )
        return F.struct(
            trim_text(key).cast("binary").alias("msg_key"),
            json_object(members["json"]).cast("binary").alias("msg_value"),
            changed.alias("changed"),
        )

    return let(F.transform(F.lit(list(PATIENT_FIELDS)), repair_member), build_message)


def value_may_need_repair() -> Column:
    """Return a cheap pre-filter that is false only if a repair would change no field.

    Requires `msg_value` and each patient field as a string, as returned by `parse_json_strings`.
    """
    json = message_json()
    # Run the cheaper regex first so that most messages skip the second.
    may_need_repair = json.rlike(_MAYBE_NUMBER) & json.rlike(
        _MAYBE_NUMBER_IN_NUMERIC_FIELD
    )
    for field in PATIENT_FIELDS:
        has_case_variant = json.rlike(f"{_QUOTE}(?!{field})(?i:{field}){_QUOTE}")
        may_need_repair |= F.col(field).isNull() & has_case_variant
    return may_need_repair | json.rlike(_ESCAPED_NAME_CHARACTER)


def with_repair(messages: DataFrame, only: Column | None = None) -> DataFrame:
    """Add a `repair` struct with the repaired `msg_key` and `msg_value`, and a `changed` flag.

    The repaired value has only the patient fields, in alphabetical order, or is `{}` if unreadable.
    If the predicate `only` is given, messages that fail it aren't parsed and get a null `repair`.
    """
    repair = let(object_tokens(message_json()), _repair_message)
    return evaluate_once(
        messages, repair=repair if only is None else F.when(only, repair)
    )
