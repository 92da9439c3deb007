"""Brute-force reference implementations for the topic ingestion and landing file queries."""

from collections import Counter

from tests.brute_force import values as v
from tests.brute_force.archive import LIVE, TRIAL, select_fields, texts


def _extract_text_cells(message):
    return {
        field: v.landed(v.text(message["record"], field)) for field in v.PATIENT_FIELDS
    }


def _extract_int_cells(message):
    record = message["record"] or {}
    return _extract_text_cells(message) | {
        field: v.to_text(v.truncated(record.get(field)))
        for field in v.FRACTIONAL_FIELDS
    }


def _lowercase_keys(cells):
    return {field.lower(): cell for field, cell in cells.items()}


def patient_topic_to_csv(data):
    return [
        _lowercase_keys(_extract_text_cells(message)) for message in data.messages(LIVE)
    ]


def patient_topic_to_float_table(data):
    return [
        v.cast_table_row(_extract_text_cells(message), v.FRACTIONAL_FIELDS)
        for message in data.messages(TRIAL)
    ]


def patient_topic_to_int_table(data):
    return [
        v.cast_table_row(_extract_int_cells(message)) for message in data.messages(LIVE)
    ]


def patient_topic_to_csv_id_first(data):
    records = (
        v.format_landing_line(texts(message["record"], v.ID_FIRST_FIELDS).values())
        for message in data.messages(LIVE)
    )
    return [{"line_text": line} for record in records for line in record.split("\n")]


def employee_topic_to_csv(data):
    return [
        texts(message["record"], v.EMPLOYEE_FIELDS, v.landed)
        for message in data.staff_messages()
    ]


def employee_topic_to_table(data):
    return [
        texts(message["record"], v.EMPLOYEE_FIELDS) for message in data.staff_messages()
    ]


def topic_fan_out(data):
    for message in data.messages(LIVE):
        yield {"consumer": "csv_text"} | _lowercase_keys(_extract_text_cells(message))
        yield {"consumer": "csv_int"} | _lowercase_keys(_extract_int_cells(message))


def landing_rebuild(data):
    return [
        texts(message["record"], [*v.PATIENT_FIELDS, "Site"], v.landed)
        for message in data.messages(TRIAL)
    ]


def history_text_table(data):
    return [v.cast_table_row(cells, ["BMI", "HbA1c_Level"]) for cells in data.history()]


def landing_text_table(data):
    return [
        _lowercase_keys(v.split_cells(line["line_text"], v.PATIENT_FIELDS))
        for line in data.table("landing_lines")
    ]


def landing_committed_table(data):
    return [
        v.cast_table_row(
            v.parse_landing_line(line["line_text"]), ["BMI", "HbA1c_Level"]
        )
        for line in data.committed_lines()
    ]


def landing_compaction(data):
    return [
        {"commit_day": line["committed_at"].date(), "line_text": line["line_text"]}
        for line in data.committed_lines()
    ]


def landing_commit_audit(data):
    line_counts = Counter(line["file_id"] for line in data.table("landing_lines"))
    batch_by_file = {
        commit["file_id"]: commit["batch_no"]
        for commit in data.table("landing_commits")
    }
    for file_id in line_counts.keys() | batch_by_file.keys():
        state = (
            "missing"
            if file_id not in line_counts
            else "orphan" if file_id not in batch_by_file else "committed"
        )
        yield {
            "file_id": file_id,
            "file_state": state,
            "line_count": line_counts[file_id],
            "batch_no": batch_by_file.get(file_id),
        }


def landing_shifted_rows(data):
    for line in data.committed_lines():
        csv_cells = v.parse_landing_line(line["line_text"])
        split_cells = v.split_cells(line["line_text"], v.PATIENT_FIELDS)
        for field in v.PATIENT_FIELDS:
            comparison = {
                "field_name": field,
                "csv_value": csv_cells[field],
                "split_value": split_cells[field] or None,
            }
            if comparison["csv_value"] != comparison["split_value"]:
                yield select_fields(line, "file_id", "line_no") | comparison
                break


def history_cast_loss(data):
    def classify_cast(field, cell):
        is_float = field in ("BMI", "HbA1c_Level")
        if not cell:
            return "missing"
        if (v.parse_float(cell, 32) if is_float else v.parse_int(cell, 32)) is None:
            return "rejected"
        return (
            "truncated"
            if not is_float and cell.partition(".")[2].strip("0")
            else "intact"
        )

    for field in set(v.HISTORY_FIELDS) - set(v.TEXT_FIELDS):
        counts = Counter(classify_cast(field, cells[field]) for cells in data.history())
        yield {"field_name": field} | select_fields(
            counts, "missing", "rejected", "truncated", "intact"
        )


def landing_order_repair(data):
    def count_type_mismatches(cells):
        return sum(
            (v.parse_float(cell) is None) != (field in v.TEXT_FIELDS)
            for field, cell in cells.items()
            if cell
        )

    for line in data.committed_lines():
        alphabetical = v.parse_landing_line(line["line_text"])
        id_first = dict(zip(v.ID_FIRST_FIELDS, alphabetical.values()))
        field_order, best_match = (
            ("id_first", id_first)
            if count_type_mismatches(id_first) < count_type_mismatches(alphabetical)
            else ("alphabetical", alphabetical)
        )
        yield (
            select_fields(line, "file_id", "line_no")
            | {"field_order": field_order}
            | _lowercase_keys(select_fields(best_match, *v.PATIENT_FIELDS))
        )
