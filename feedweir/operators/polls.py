"""Convert feed responses to records and messages.

A poll is **good** if it has status 200 and its body is a JSON array of objects, or one object. It
is **complete** if, in addition, each required field appears in at least one of its records.

Each poll has its own schema. Because a body is a single row, type inference runs within that row,
so any number of polls can be inferred and encoded in a single pass, without a shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedweir.functions import inference
from feedweir.functions.binding import evaluate_once, let
from feedweir.functions.json_values import (
    array_tokens,
    ensure_json_array,
    inferred_json,
    inferred_text,
    is_record_array,
    json_object,
    json_string,
    token_rank,
    get_token_reader,
)
from feedweir.functions.messages import message_key
from feedweir.operators.records import flatten_struct
from feedweir.schemas import POLL_ID_COLUMNS, Schema

_HTTP_OK = 200


def fetch_error() -> Column:
    """Return the reason a poll's fetch failed, or null if it succeeded with a body."""
    status = F.col("http_status")
    return (
        F.when(status.isNull(), "no answer")
        .when(status != _HTTP_OK, F.concat(F.lit("status "), status.cast("string")))
        .when(F.col("body").isNull(), "no body")
    )


def filter_by_feeds(polls: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return the polls that belong to `feeds`."""
    return polls.join(feeds.select("feed_id"), "feed_id", "left_semi")


def _content_error(records: Column, required_fields: Sequence[str]) -> Column:
    missing = F.filter(
        F.lit(list(required_fields)).cast("array<string>"),
        lambda field: ~F.exists(
            records, lambda record: F.map_contains_key(record, field)
        ),
    )
    error = F.when(
        F.size(missing) > 0, F.concat(F.lit("lacks "), F.array_join(missing, ", "))
    )
    return F.when(is_record_array(records), error).otherwise("not JSON records")


def parse_polls(
    polls: DataFrame,
    required_fields: Sequence[str] = (),
    parse: Callable[[Column], Column] = array_tokens,
    convert: Callable[[Column], Column] = lambda records: records,
) -> DataFrame:
    """Replace `body` with parsed `content` for usable polls, or a `problem` for rejected ones.

    A poll is usable if it is good and contains all `required_fields`. Its content is an array of
    records, as maps of JSON tokens, or of text values if `parse` is `array_texts`. `convert`
    transforms that array within the same expression, before it has to be copied into a row.
    """

    def validate(records: Column) -> Column:
        def build_result(problem: Column) -> Column:
            content = F.when(problem.isNull(), convert(records))
            return F.struct(problem.alias("problem"), content.alias("content"))

        return let(
            F.coalesce(fetch_error(), _content_error(records, required_fields)),
            build_result,
        )

    validated = evaluate_once(
        polls, outcome=let(parse(ensure_json_array(F.col("body"))), validate)
    )
    return flatten_struct(validated.drop("body"), "outcome")


def filter_usable(df: DataFrame) -> DataFrame:
    """Keep the rows with a null `problem` and drop that column."""
    return df.filter(F.col("problem").isNull()).drop("problem")


def select_rejected(df: DataFrame) -> DataFrame:
    """Return the ID columns and `problem` of each rejected poll."""
    return df.filter(F.col("problem").isNotNull()).select(*POLL_ID_COLUMNS, "problem")


def _explode_content(parsed: DataFrame) -> DataFrame:
    """Explode `content` into `item` and a 1-based `item_no`, keeping one row per rejected poll."""
    items = F.posexplode_outer("content").alias("position", "item")
    exploded = parsed.select(*POLL_ID_COLUMNS, "problem", items)
    filtered = exploded.filter(
        F.col("problem").isNotNull() | F.col("position").isNotNull()
    )
    return filtered.withColumn("item_no", F.col("position") + 1)


def _infer_field_type(records: Column, field: Column) -> Column:
    """Infer the type of `field`, given by name or index, across all `records`."""
    tokens = F.transform(records, lambda record: record[field])
    return inference.widest_type(F.transform(tokens, token_rank))


def _distinct_field_names(records: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.transform(records, F.map_keys))))


def inferred_fields(records: Column) -> Column:
    """Return the `field_name` and `inferred_type` of each field in `records`, sorted by name."""

    def describe_field(name: Column) -> Column:
        inferred_type = inference.type_name(_infer_field_type(records, name))
        return F.struct(name.alias("field_name"), inferred_type.alias("inferred_type"))

    return F.transform(_distinct_field_names(records), describe_field)


def infer_poll_schemas(polls: DataFrame) -> DataFrame:
    """Return one row per good poll and field, with its position in name order and inferred type."""
    return filter_usable(
        _explode_content(parse_polls(polls, convert=inferred_fields))
    ).select(
        *POLL_ID_COLUMNS,
        "item.field_name",
        F.col("item_no").alias("field_no"),
        "item.inferred_type",
    )


def infer_common_schema(
    polls: DataFrame, max_fields: int | None = None
) -> dict[str, str]:
    """Infer a merged schema for all good polls, sorted by name, using each field's widest type.

    A stream needs a fixed schema, which this infers from an initial sample of its feeds. Exceeding
    `max_fields` raises an error, so records that use data as field names can't exhaust memory.
    """
    records = filter_usable(parse_polls(polls)).select(
        F.explode("content").alias("record")
    )
    tokens = records.select(F.explode("record").alias("field", "token"))
    types = tokens.groupBy("field").agg(
        inference.type_name(F.max(token_rank(F.col("token"))))
    )
    fields = types.collect() if max_fields is None else types.take(max_fields + 1)
    if max_fields is not None and len(fields) > max_fields:
        raise ValueError(
            f"the records name over {max_fields} fields; declare those to keep"
        )
    return dict(sorted(fields))


def parse_json_records(polls: DataFrame, schema: Schema | None = None) -> DataFrame:
    """Parse each good poll's records into typed rows, with a `problem` row per rejected poll.

    Without a declared `schema`, `infer_common_schema` makes an extra pass over the polls.
    """
    typed_cols = (
        let(F.col("item")[field], get_token_reader(sql_type)).alias(field)
        for field, sql_type in (schema or infer_common_schema(polls)).items()
    )
    records = _explode_content(parse_polls(polls))
    return records.select(
        *POLL_ID_COLUMNS, "problem", F.col("item_no").alias("record_no"), *typed_cols
    )


def _bind_record_layout(
    records: Column, fields: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Call `func(layout, rows)` with each field's `label` and `type`, and each record's tokens."""

    def bind_layout(rows: Column) -> Column:
        def describe_field(name: Column, index: Column) -> Column:
            label = F.concat(json_string(name), F.lit(":"))
            return F.struct(
                label.alias("label"), _infer_field_type(rows, index).alias("type")
            )

        return let(
            F.transform(fields, describe_field), lambda layout: func(layout, rows)
        )

    def extract_tokens(record: Column) -> Column:
        return F.transform(fields, lambda field: record[field])

    return let(F.transform(records, extract_tokens), bind_layout)


def _json_record(layout: Column, row: Column) -> Column:
    def encode_field(field: Column, token: Column) -> Column:
        return F.concat(field["label"], inferred_json(token, field["type"]))

    return json_object(F.zip_with(layout, row, encode_field))


def encode_records(records: Column, fields: Column, limit: int | None = None) -> Column:
    """Encode `fields` of up to `limit` records as JSON, with types inferred from the whole poll."""

    def encode(layout: Column, rows: Column) -> Column:
        selected = rows if limit is None else F.slice(rows, 1, limit)
        return F.transform(selected, lambda row: _json_record(layout, row))

    return _bind_record_layout(records, fields, encode)


def encode_polls(
    polls: DataFrame, fields: Sequence[str], key: str | None = None
) -> DataFrame:
    """Encode each complete poll's records as JSON messages, with a `problem` row per rejected poll.

    Each message contains `fields` in order, uses the types inferred for its own poll and omits
    nulls. It is keyed by the field `key`, which must be one of `fields`.
    """
    if key is not None and key not in fields:
        raise ValueError(f"the key {key} must be one of the published fields")

    def build_message(layout: Column, row: Column) -> Column:
        key_text = F.lit(None)
        if key is not None:
            key_index = fields.index(key)
            key_text = inferred_text(row[key_index], layout[key_index]["type"])
        value = _json_record(layout, row)
        return F.struct(
            message_key(key_text).alias("msg_key"), value.alias("msg_value")
        )

    def encode(records: Column) -> Column:
        return _bind_record_layout(
            records,
            F.lit(list(fields)),
            lambda layout, rows: F.transform(
                rows, lambda row: build_message(layout, row)
            ),
        )

    messages = _explode_content(parse_polls(polls, fields, convert=encode))
    return messages.select(*POLL_ID_COLUMNS, "problem", "item.*")


def preview_polls(
    polls: DataFrame, fields: Sequence[str], limit: int = 10
) -> DataFrame:
    """Return each poll's first `limit` records: its ID columns and `stage, record_no, record_json`.

    Good polls appear at stage `fetched` with all their fields. Complete polls also appear at stage
    `selected` with only `fields`, as they are published.
    """

    def encode_stages(records: Column) -> Column:
        fetched = let(
            _distinct_field_names(records),
            lambda names: encode_records(records, names, limit),
        )
        is_complete = _content_error(records, fields).isNull()
        selected = F.when(
            is_complete, encode_records(records, F.lit(list(fields)), limit)
        )
        return F.create_map(F.lit("fetched"), fetched, F.lit("selected"), selected)

    by_stage = parse_polls(polls, convert=encode_stages).select(
        *POLL_ID_COLUMNS, F.explode("content").alias("stage", "records")
    )
    exploded = by_stage.select(
        "*", F.posexplode("records").alias("record_no", "record_json")
    )
    return exploded.drop("records").withColumn("record_no", F.col("record_no") + 1)


def relay_polls(polls: DataFrame) -> DataFrame:
    """Pass each raw body through as one unkeyed message; a failed fetch yields a `problem` row."""
    return polls.select(
        *POLL_ID_COLUMNS,
        fetch_error().alias("problem"),
        message_key(F.lit(None)).alias("msg_key"),
        F.col("body").alias("msg_value"),
    )
