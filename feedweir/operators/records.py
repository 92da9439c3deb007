"""Projections and conversions between typed rows and JSON messages.

All of these are narrow transformations that work on both batch and streaming DataFrames.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedweir import sql
from feedweir.functions.json_values import (
    extract_field_texts,
    extract_field_tokens,
    get_token_reader,
)
from feedweir.functions.messages import message_key, decode_payload
from feedweir.schemas import Schema, column_names


def select_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Select `fields` case-insensitively, in the given order and case. Raise if any is missing."""
    column_lookup = {name.lower(): name for name in df.columns}
    missing = [field for field in fields if field.lower() not in column_lookup]
    if missing:
        raise ValueError(f"the input lacks the fields {', '.join(missing)}")
    return pick_nested(
        df,
        {field: sql.quote_identifier(column_lookup[field.lower()]) for field in fields},
    )


def pick_nested(df: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Select columns using `paths`, which maps each output name to a path such as `data.Age`."""
    return df.select(*(F.col(path).alias(name) for name, path in paths.items()))


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace `struct_col` with its fields, preserving column order."""
    return df.select(
        *(
            sql.quote_identifier(name) + (".*" if name == struct_col else "")
            for name in df.columns
        )
    )


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Rename each column to its lowercase table column name."""
    return df.toDF(*column_names(df.columns))


def preview(df: DataFrame, limit: int = 20) -> DataFrame:
    """Return up to `limit` arbitrary rows. On a stream, the limit applies across all batches."""
    return df.limit(limit)


def encode_json(df: DataFrame, key: str | None = None) -> DataFrame:
    """Encode each row as a JSON message keyed by `key`, in column order and omitting nulls."""
    key_value = F.lit(None) if key is None else F.col(sql.quote_identifier(key))
    return df.select(
        message_key(key_value).alias("msg_key"),
        F.to_json(F.struct("*")).alias("msg_value"),
    )


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Decode each message's key and value to strings."""
    return messages.withColumns(
        {name: decode_payload(F.col(name)) for name in ("msg_key", "msg_value")}
    )


def message_json() -> Column:
    """Cast the message value to a string for JSON parsing."""
    return F.col("msg_value").cast("string")


def parse_json_strings(
    messages: DataFrame, fields: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns, followed by JSON `fields` as strings, matched by exact name.

    No messages are dropped: a value that isn't a JSON object yields null in every field.
    """
    return messages.select(*keep, extract_field_texts(message_json(), list(fields)))


def parse_json_typed(
    messages: DataFrame, schema: Schema, keep: Sequence[str] = ()
) -> DataFrame:
    """Like `parse_json_strings`, but typed by `schema`. A type mismatch nulls only that field."""
    typed_cols = {
        field: get_token_reader(sql_type)(F.col(sql.quote_identifier(field)))
        for field, sql_type in schema.items()
    }
    return messages.select(
        *keep, extract_field_tokens(message_json(), list(schema))
    ).withColumns(typed_cols)


def truncate_to_int(
    df: DataFrame, fields: Sequence[str], suffix: str = "Int"
) -> DataFrame:
    """Truncate `fields` toward zero and add `suffix` to their names. NaN and overflow give null."""
    truncated = {
        field: F.when(~F.isnan(field), F.col(field).try_cast("int")) for field in fields
    }
    return df.withColumns(truncated).withColumnsRenamed(
        {field: field + suffix for field in fields}
    )
