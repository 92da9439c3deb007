"""Parse messages and history lines into typed patient records.

A **reading** is a message whose ID field is an integer. Its measures are parsed leniently: both
quoted and unquoted numbers are accepted, and anything else becomes null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedweir.functions.binding import let
from feedweir.functions.json_values import field_names
from feedweir.functions.messages import decode_payload
from feedweir.functions.text import exact_integer, parse_number, parse_integer
from feedweir.operators.ordered import last_per_key
from feedweir.operators.records import message_json, parse_json_strings
from feedweir.operators.repairs import value_may_need_repair, with_repair
from feedweir.schemas import (
    HISTORY_FIELDS,
    ID,
    MEASURES,
    MESSAGE_ID_COLUMNS,
    MESSAGE_ORDER,
    PATIENT_FIELDS,
    PATIENT_FLAGS,
    PATIENT_TEXT_FIELDS,
    PLAUSIBLE_RANGES,
    string_schema,
)
from feedweir.tables.catalog import TextFormat, parse_lines

VALID_VERDICT = "ok"

_READING_FIELDS = (*PATIENT_TEXT_FIELDS, *MEASURES, *PATIENT_FLAGS)
_HISTORY_TYPES = (
    dict.fromkeys(HISTORY_FIELDS, "bigint")
    | dict.fromkeys(MEASURES, "double")
    | string_schema(PATIENT_TEXT_FIELDS)
)


def readings(messages: DataFrame, fields: Sequence[str] = _READING_FIELDS) -> DataFrame:
    """Return each reading's message position, timestamp, `id` and `fields` as lowercase columns."""

    def parse_field(field: str) -> Column:
        if field in MEASURES:
            return parse_number(F.col(field))
        return (
            parse_integer(F.col(field), "int")
            if field in PATIENT_FLAGS
            else F.col(field)
        )

    parsed = parse_json_strings(messages, [ID, *fields], keep=MESSAGE_ORDER)
    typed_cols = (parse_field(field).alias(field.lower()) for field in fields)
    record_id = exact_integer(F.col(ID)).alias("id")
    return parsed.select(*MESSAGE_ORDER, record_id, *typed_cols).filter(
        F.col("id").isNotNull()
    )


def latest_per_patient(rows: DataFrame) -> DataFrame:
    """Return each patient's latest reading by send time, regardless of arrival order."""
    return last_per_key(rows, ["id"], MESSAGE_ORDER)


def parse_history_records(lines: DataFrame) -> DataFrame:
    """Parse history lines into the same columns as readings, plus the `diabetes` label."""
    return parse_lines(lines, _HISTORY_TYPES, TextFormat.PLAIN).drop("line_text")


def _validation_verdict() -> Column:
    # Only the few messages without an ID are parsed again, to check whether they are JSON objects.
    verdict = (
        F.when(F.col(ID).isNull() & field_names(message_json()).isNull(), "unreadable")
        .when(exact_integer(F.col(ID)).isNull(), "no_id")
        .when(~decode_payload(F.col("msg_key")).eqNullSafe(F.col(ID)), "key_mismatch")
    )
    for measure, bounds in PLAUSIBLE_RANGES.items():
        text = F.col(measure)
        in_range = let(
            parse_number(text), lambda value: value.between(*bounds)
        ).eqNullSafe(True)
        verdict = verdict.when((text != "NaN") & ~in_range, "bad_measure")
    for flag in PATIENT_FLAGS:
        is_valid_flag = parse_number(F.col(flag)).isin(0, 1)
        verdict = verdict.when(
            F.col(flag).isNotNull() & ~is_valid_flag.eqNullSafe(True), "bad_flag"
        )
    return verdict.otherwise(VALID_VERDICT)


def validate_messages(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Return each message's `verdict`, with parsed fields if valid or raw bytes if invalid.

    The verdict is the first failed check: `unreadable`, `no_id`, `key_mismatch`, `bad_measure` or
    `bad_flag`. Missing measures and flags are allowed. If `strict`, an otherwise valid message is
    `irregular` if a repair would change it, because typed consumers would lose one of its fields.
    """
    parsed = parse_json_strings(messages, PATIENT_FIELDS, keep=messages.columns)
    validated = parsed.withColumn("verdict", _validation_verdict())
    is_valid = F.col("verdict") == VALID_VERDICT
    if strict:
        # A valid message's key is an unpadded number, so only its value can need repair.
        repaired = with_repair(validated, only=is_valid & value_may_need_repair())
        irregular = F.when(F.col("repair.changed"), "irregular")
        validated = repaired.withColumn(
            "verdict", irregular.otherwise(F.col("verdict"))
        )
    return validated.select(
        *MESSAGE_ID_COLUMNS,
        "sent_at",
        "verdict",
        *(
            F.when(is_valid, F.col(field)).alias(field.lower())
            for field in PATIENT_FIELDS
        ),
        F.when(~is_valid, F.col("msg_key")).alias("raw_key"),
        F.when(~is_valid, F.col("msg_value")).alias("raw_value"),
    )


def retry_messages(quarantined: DataFrame) -> DataFrame:
    """Repair and revalidate each quarantined message's `raw_key` and `raw_value`.

    `replayed` is true if the message is now valid. `msg_key` and `msg_value` hold the repaired
    bytes in that case, and the raw bytes otherwise.
    """
    raw_cols = {"msg_key": "raw_key", "msg_value": "raw_value"}
    repaired = with_repair(
        quarantined.withColumns({name: F.col(raw) for name, raw in raw_cols.items()})
    )
    repaired = repaired.withColumns({name: F.col("repair")[name] for name in raw_cols})
    parsed = parse_json_strings(repaired, PATIENT_FIELDS, keep=repaired.columns)
    payloads = (
        F.when(F.col("replayed"), F.col(name)).otherwise(F.col(raw)).alias(name)
        for name, raw in raw_cols.items()
    )
    validated = parsed.withColumn("replayed", _validation_verdict() == VALID_VERDICT)
    return validated.select(*MESSAGE_ID_COLUMNS, "replayed", *payloads)
