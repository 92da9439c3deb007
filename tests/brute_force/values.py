"""Pure-Python reference implementations for parsing and formatting text, JSON and CSV values."""

import csv
import io
import json
import math
import re
from decimal import Decimal

import numpy as np

# Field order for each record layout, and the plausible range of each measure.
PATIENT_FIELDS = (
    "Age BMI BloodGlucose_Level Gender HbA1c_Level Heart_Disease "
    "Hypertension ID Name Smoking_History"
).split()
ID_FIRST_FIELDS = (
    "ID Name Age Gender Hypertension Heart_Disease "
    "Smoking_History BMI HbA1c_Level BloodGlucose_Level"
).split()
CSV_HEADER = (
    "ID Name Gender Age Hypertension Heart_Disease "
    "Smoking_History BMI HbA1c_Level BloodGlucose_Level Diabetes"
).split()
HISTORY_FIELDS = sorted([*PATIENT_FIELDS, "Diabetes"])
EMPLOYEE_FIELDS = "DOB ID dept email gender jobtitle name salary".split()
TEXT_FIELDS = ["Gender", "Name", "Smoking_History"]
FRACTIONAL_FIELDS = ["Age", "BMI", "HbA1c_Level"]
PLAUSIBLE_RANGES = {
    "Age": (0, 120),
    "BMI": (10, 100),
    "BloodGlucose_Level": (20, 1000),
    "HbA1c_Level": (2, 20),
}


def trim(value):
    return None if value is None else value.strip("".join(map(chr, range(33))))


def landed(value):
    """Return a string's value after a round trip through the landing CSV."""
    return trim(value) or None


def normalize_category(value):
    return (trim(value) or "").lower() or None


def null_if_overflow(value, bits):
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def parse_int(value, bits=64):
    if value is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?", value):
        return None
    return null_if_overflow(int(value.split(".")[0]), bits)


def to_float32(value):
    with np.errstate(over="ignore"):
        return float(np.float32(value))


def parse_float(value, bits=64):
    if value is None or not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", value
    ):
        return None
    result = float(value) if bits == 64 else to_float32(value)
    return result if math.isfinite(result) else None


def null_if_implausible(measure, value):
    low, high = PLAUSIBLE_RANGES[measure]
    return value if value is not None and low <= value <= high else None


def format_float(value: float) -> str:
    if math.isnan(value):
        return "NaN"
    if value == 0 or 0.001 <= abs(value) < 1e7:
        return repr(value)
    mantissa, exponent = np.format_float_scientific(value, trim="0").split("e")
    return f"{mantissa}E{int(exponent)}"


def decode(payload):
    return None if payload is None else payload.decode(errors="replace")


def parse_json(raw_json):
    try:
        return json.loads(raw_json, parse_constant={"NaN": math.nan}.__getitem__)
    except (TypeError, ValueError, KeyError):
        return None


def parse_json_object(payload):
    value = parse_json(decode(payload))
    return value if isinstance(value, dict) else None


def parse_json_array(raw_json):
    value = parse_json(raw_json)
    return (
        value
        if isinstance(value, list) and all(isinstance(item, dict) for item in value)
        else None
    )


def is_number(value):
    return isinstance(value, int | float) and not isinstance(value, bool)


def compact(value) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{compact(key)}:{compact(item)}" for key, item in value.items())
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    if isinstance(value, float):
        return '"NaN"' if math.isnan(value) else format_float(value)
    return json.dumps(value, ensure_ascii=False)


def encode_record(record) -> str:
    return compact(
        {field: value for field, value in record.items() if value is not None}
    )


def text(record, field):
    value = (record or {}).get(field)
    if value is None or value != value:
        return None
    return value if isinstance(value, str) else compact(value)


def record_id(record):
    value = text(record, "ID")
    if parse_float(value) is None or Decimal(value) != int(Decimal(value)):
        return None
    return null_if_overflow(int(Decimal(value)), 64)


def truncated(value):
    """Cast an unquoted JSON number to a 32-bit float, then truncate it to an integer."""
    if not is_number(value) or not math.isfinite(to_float32(value)):
        return None
    return null_if_overflow(int(to_float32(value)), 32)


def parse_poll_records(poll):
    """Return the records in a poll response, or None if the poll failed or its body is invalid."""
    if poll["http_status"] != 200:
        return None
    value = parse_json(poll["body"])
    return [value] if isinstance(value, dict) else parse_json_array(poll["body"])


def infer_json_type(records, field):
    values = [record[field] for record in records if record.get(field) is not None]
    if not values or not all(map(is_number, values)):
        return "string"
    return (
        "bigint"
        if all(
            isinstance(value, int) and null_if_overflow(value, 64) is not None
            for value in values
        )
        else "double"
    )


def cast_records(records, fields):
    types = {field: infer_json_type(records, field) for field in fields}

    def cast_field(record, field):
        if types[field] == "string" or record.get(field) is None:
            return text(record, field)
        return float(record[field]) if types[field] == "double" else record[field]

    return [
        {field: cast_field(record, field) for field in fields} for record in records
    ]


def to_text(value):
    if value is None:
        return None
    return format_float(value) if isinstance(value, float) else str(value)


def parse_source_csv(content):
    """Parse the contents of a source CSV file into its header and data rows."""
    rows = [
        row
        for row in csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
        if row
    ]
    return (
        (rows[0], [[cell or None for cell in row] for row in rows[1:]])
        if rows
        else ([], [])
    )


def map_by_position(cells, fields):
    return {
        field: cells[index] if index < len(cells) else None
        for index, field in enumerate(fields)
    }


def infer_csv_type(cells):
    cells = [cell for cell in cells if cell is not None]
    if not cells or any(parse_float(cell) is None for cell in cells):
        return "string"
    return (
        "bigint"
        if all("." not in cell and parse_int(cell) is not None for cell in cells)
        else "double"
    )


def parse_landing_line(line):
    cells = []
    for quoted, unquoted in re.findall(r'(?:"((?:[^"\\]|\\.)*)"|([^,]*)),', line + ","):
        cells.append(re.sub(r'\\(["\\])', r"\1", quoted) or unquoted or None)
    return map_by_position(cells, PATIENT_FIELDS)


def format_landing_line(values):
    def format_cell(value):
        if value is None:
            return ""
        if value and not re.search(r'[,"\r\n]', value):
            return value
        return '"' + re.sub(r'(["\\])', r"\\\1", value) + '"'

    return ",".join(format_cell(trim(value)) for value in values)


def split_cells(line, fields):
    return map_by_position(
        [None if cell == "\\N" else cell for cell in line.split(",")], fields
    )


def cast_table_row(cells, float_fields=()):
    """Cast string cells to table types: text unchanged, `float_fields` to float, others to int."""
    return {
        field.lower(): (
            cell
            if field in TEXT_FIELDS
            else parse_float(cell, 32) if field in float_fields else parse_int(cell, 32)
        )
        for field, cell in cells.items()
    }
