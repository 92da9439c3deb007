"""Classify the payloads in a topic shared by multiple producers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedweir.functions.binding import evaluate_once, let
from feedweir.functions.json_values import (
    array_texts,
    field_names,
    is_record_array,
    contains_any_field,
)
from feedweir.operators.employees import EMPLOYEE_DETAILS
from feedweir.operators.records import message_json
from feedweir.schemas import ID, MESSAGE_ID_COLUMNS, PATIENT_FIELDS

_PATIENT_DETAILS = [field for field in PATIENT_FIELDS if field != ID]
_ENVELOPE_FIELD = "response"
_ARRAY_START_PATTERN = r"^\s*+\["


def with_shape(messages: DataFrame) -> DataFrame:
    """Add `shape`: tombstone, employee, patient, wrapped, other, body or unreadable."""
    names, value = F.col("names"), message_json()
    shape = (
        F.when(value.isNull(), "tombstone")
        .when(contains_any_field(names, EMPLOYEE_DETAILS), "employee")
        .when(contains_any_field(names, _PATIENT_DETAILS), "patient")
        .when(contains_any_field(names, [_ENVELOPE_FIELD]), "wrapped")
        .when(names.isNotNull(), "other")
        .when(let(array_texts(value), is_record_array), "body")
        .otherwise("unreadable")
    )
    parsed = evaluate_once(messages, names=field_names(value))
    return parsed.select(*messages.columns, shape.alias("shape"))


def unpack_patient_bodies(messages: DataFrame) -> DataFrame:
    """Explode feed response bodies relayed as single messages into one row per patient record."""
    value, record = message_json(), F.col("record")
    parsed = evaluate_once(
        messages.filter(value.rlike(_ARRAY_START_PATTERN)), records=array_texts(value)
    )
    bodies = parsed.filter(is_record_array(F.col("records")))
    records = bodies.select(
        *MESSAGE_ID_COLUMNS, F.posexplode("records").alias("position", "record")
    )
    return records.filter(
        contains_any_field(F.map_keys(record), _PATIENT_DETAILS)
    ).select(
        *MESSAGE_ID_COLUMNS,
        (F.col("position") + 1).alias("record_no"),
        *(record[field].alias(field.lower()) for field in PATIENT_FIELDS),
    )
