"""Record types, their field orders and the corresponding table schemas."""

from collections.abc import Iterable, Mapping

# Ordered mapping of column names to SQL types.
Schema = Mapping[str, str]

ID = "ID"
LABEL = "Diabetes"

# The fields that patient producers publish, in alphabetical order. The label is excluded.
PATIENT_FIELDS = (
    "Age",
    "BMI",
    "BloodGlucose_Level",
    "Gender",
    "HbA1c_Level",
    "Heart_Disease",
    "Hypertension",
    "ID",
    "Name",
    "Smoking_History",
)

# The same fields in the order used by the main producer.
PATIENT_FIELDS_ID_FIRST = (
    "ID",
    "Name",
    "Age",
    "Gender",
    "Hypertension",
    "Heart_Disease",
    "Smoking_History",
    "BMI",
    "HbA1c_Level",
    "BloodGlucose_Level",
)

# The expected header of the CSV files supplied by sites.
SOURCE_HEADER = (
    "ID",
    "Name",
    "Gender",
    "Age",
    "Hypertension",
    "Heart_Disease",
    "Smoking_History",
    "BMI",
    "HbA1c_Level",
    "BloodGlucose_Level",
    "Diabetes",
)

# The fields of a history line: the patient fields and the label, in alphabetical order.
HISTORY_FIELDS = tuple(sorted((*PATIENT_FIELDS, LABEL)))

# The fields that employee producers publish, in order.
EMPLOYEE_FIELDS = ("DOB", "ID", "dept", "email", "gender", "jobtitle", "name", "salary")

PATIENT_TEXT_FIELDS = ("Gender", "Name", "Smoking_History")
PATIENT_FLAGS = ("Hypertension", "Heart_Disease")
FRACTIONAL_MEASURES = ("Age", "BMI", "HbA1c_Level")

# The physiologically plausible (min, max) range of each measure.
PLAUSIBLE_RANGES = {
    "Age": (0, 120),
    "BMI": (10, 100),
    "BloodGlucose_Level": (20, 1000),
    "HbA1c_Level": (2, 20),
}
MEASURES = tuple(PLAUSIBLE_RANGES)


def column_names(fields: Iterable[str]) -> list[str]:
    """Return the lowercase table column names for `fields`."""
    return [field.lower() for field in fields]


def string_schema(fields: Iterable[str]) -> dict[str, str]:
    """Return a schema in which every field is a string."""
    return dict.fromkeys(fields, "string")


def _patient_schema(
    fields: Iterable[str], fractional_type: str, default_type: str
) -> dict[str, str]:
    type_overrides = dict.fromkeys(
        FRACTIONAL_MEASURES, fractional_type
    ) | string_schema(PATIENT_TEXT_FIELDS)
    return {field: type_overrides.get(field, default_type) for field in fields}


PATIENT_FEED_SCHEMA = _patient_schema(HISTORY_FIELDS, "double", "bigint")
PATIENT_FLOAT_MESSAGE_SCHEMA = _patient_schema(PATIENT_FIELDS, "float", "string")
PATIENT_FLOAT_TABLE_SCHEMA = _patient_schema(PATIENT_FIELDS, "float", "int")
PATIENT_INT_TABLE_SCHEMA = _patient_schema(PATIENT_FIELDS, "int", "int")
PATIENT_INT_AGE_TABLE_SCHEMA = PATIENT_FLOAT_TABLE_SCHEMA | {"Age": "int"}
HISTORY_TABLE_SCHEMA = _patient_schema(HISTORY_FIELDS, "float", "int") | {"Age": "int"}
SOURCE_TABLE_SCHEMA = _patient_schema(SOURCE_HEADER, "float", "int")

# The message schema used by all jobs, for both broker-backed and folder-backed topics.
MESSAGE_SCHEMA = {
    "topic": "string",
    "partition_no": "bigint",
    "msg_offset": "bigint",
    "sent_at": "timestamp_ntz",
    "msg_key": "binary",
    "msg_value": "binary",
}
PARTITION_KEYS = ("topic", "partition_no")
MESSAGE_ID_COLUMNS = (*PARTITION_KEYS, "msg_offset")
MESSAGE_ORDER = ("sent_at", *MESSAGE_ID_COLUMNS)

# One row per feed response. Retries reuse `poll_no`; `poll_id` is unique within a feed.
POLL_SCHEMA = {
    "feed_id": "bigint",
    "poll_no": "bigint",
    "poll_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "body": "string",
}
POLL_ORDER = ("poll_no", "poll_id")
POLL_ID_COLUMNS = ("feed_id", *POLL_ORDER)
