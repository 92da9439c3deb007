"""Brute-force reference implementations for the feed poll and source file queries."""

import itertools

from tests.brute_force import values as v
from tests.brute_force.archive import group_by, mean, select_fields


def has_required_fields(poll, fields):
    return bool(poll["records"]) and all(
        any(field in record for record in poll["records"]) for field in fields
    )


def _extract_typed_records(polls, fields):
    return [
        record
        for poll in polls
        if has_required_fields(poll, fields)
        for record in v.cast_records(poll["records"], fields)
    ]


def published(polls, fields):
    return [
        {"msg_key": v.to_text(record.get("ID")), "msg_value": v.encode_record(record)}
        for record in _extract_typed_records(polls, fields)
    ]


def _group_by_feed(polls):
    return group_by(polls, lambda poll: poll["feed_id"])


def patient_feed_to_topic_once(data):
    return published(
        [polls[0] for polls in _group_by_feed(data.polls("patient")).values()],
        v.PATIENT_FIELDS,
    )


def patient_feed_to_topic_ten_polls(data):
    return published(
        [poll for poll in data.polls("patient") if poll["poll_no"] <= 10],
        v.PATIENT_FIELDS,
    )


def patient_feed_to_topic_endless(data):
    return published(data.polls("patient"), v.ID_FIRST_FIELDS)


def employee_feed_to_topic(data):
    return published(data.polls("employee"), v.EMPLOYEE_FIELDS)


def feed_field_to_topic(data):
    return published(data.polls(), ["response"])


def feed_relay_to_topic(data):
    successful_polls = (
        poll
        for poll in data.polls()
        if poll["http_status"] == 200 and poll["body"] is not None
    )
    return [{"msg_key": None, "msg_value": poll["body"]} for poll in successful_polls]


def employee_feed_to_table_end_to_end(data):
    records = _extract_typed_records(data.polls("employee"), v.EMPLOYEE_FIELDS)
    return [
        {field.lower(): v.to_text(value) for field, value in record.items()}
        for record in records
    ]


def _schema(poll):
    names = sorted({name for record in poll["records"] or [] for name in record})
    return {name: v.infer_json_type(poll["records"], name) for name in names}


def feed_schema_inference(data):
    for poll in data.polls():
        for field_no, (name, data_type) in enumerate(_schema(poll).items(), start=1):
            yield {
                "poll_id": poll["poll_id"],
                "field_name": name,
                "field_no": field_no,
                "inferred_type": data_type,
            }


def feed_records_declared(data):
    def cast_to_declared_type(record, field):
        value = record.get(field)
        if field in v.TEXT_FIELDS:
            return v.text(record, field)
        if not v.is_number(value):
            return None
        if field in v.FRACTIONAL_FIELDS:
            return float(value)
        return v.null_if_overflow(int(value), 64) if float(value).is_integer() else None

    for poll in data.polls("patient"):
        for record_no, record in enumerate(poll["records"] or [], start=1):
            fields = {
                field.lower(): cast_to_declared_type(record, field)
                for field in v.HISTORY_FIELDS
            }
            yield {"poll_id": poll["poll_id"], "record_no": record_no} | fields


def _detect_changes(polls, fields):
    """Yield (poll, id, change type, typed record) per change; the record is None for deletes."""
    numeric_fields = {*v.PLAUSIBLE_RANGES, "Heart_Disease", "Hypertension", "salary"}

    def normalize_values(record):
        texts = {field: v.text(record, field) for field in fields if field != "ID"}
        return [
            v.parse_float(text) if field in numeric_fields else text
            for field, text in texts.items()
        ]

    for feed_polls in _group_by_feed(
        poll for poll in polls if has_required_fields(poll, fields)
    ).values():
        previous = {}
        for poll in feed_polls:
            ids = list(map(v.record_id, poll["records"]))
            current = dict(zip(ids, map(normalize_values, poll["records"])))
            typed_records = dict(zip(ids, v.cast_records(poll["records"], fields)))
            for key in (previous.keys() | current.keys()) - {None}:
                if previous.get(key) != current.get(key):
                    change_type = (
                        "insert"
                        if key not in previous
                        else "delete" if key not in current else "update"
                    )
                    yield poll, key, change_type, typed_records.get(key)
            previous = current


def feed_change_capture(data):
    for poll, key, change_type, _ in _detect_changes(
        data.polls("patient"), v.PATIENT_FIELDS
    ):
        yield select_fields(poll, "feed_id", "poll_id") | {
            "id": key,
            "change": change_type,
        }


def feed_changes_to_topic(data):
    for kind, fields in (
        ("patient", v.PATIENT_FIELDS),
        ("employee", v.EMPLOYEE_FIELDS),
    ):
        for _, key, _, record in _detect_changes(data.polls(kind), fields):
            value = record and v.encode_record(record)
            yield {"record_kind": kind, "msg_key": str(key), "msg_value": value}


def feed_poll_preview(data):
    for poll in data.polls("patient"):
        stages = {
            "fetched": v.cast_records(poll["records"] or [], _schema(poll)),
            "selected": _extract_typed_records([poll], v.ID_FIRST_FIELDS),
        }
        for stage, records in stages.items():
            for record_no, record in enumerate(records[:10], start=1):
                preview = {
                    "stage": stage,
                    "record_no": record_no,
                    "record_json": v.encode_record(record),
                }
                yield select_fields(poll, "poll_id") | preview


def feed_health(data):
    polls_by_feed = _group_by_feed(data.polls())
    for feed in data.table("feeds"):
        polls = polls_by_feed[feed["feed_id"]]
        successful_polls = [poll for poll in polls if poll["records"] is not None]
        runs = itertools.groupby(polls, lambda poll: poll["records"] is None)
        yield {
            "feed_id": feed["feed_id"],
            "polls": len(polls),
            "good_polls": len(successful_polls),
            "record_count": sum(len(poll["records"]) for poll in successful_polls),
            "longest_outage": max(
                (len(list(run)) for failed, run in runs if failed), default=0
            ),
            "last_good_at": max(
                (poll["fetched_at"] for poll in successful_polls), default=None
            ),
        }


def feed_schema_drift(data):
    for polls in _group_by_feed(
        poll for poll in data.polls() if poll["records"]
    ).values():
        for previous, poll in itertools.pairwise(polls):
            old_schema = _schema(previous)
            new_schema = _schema(poll)
            for name in old_schema.keys() | new_schema.keys():
                if old_schema.get(name) != new_schema.get(name):
                    schema_change = {
                        "field_name": name,
                        "old_type": old_schema.get(name),
                        "new_type": new_schema.get(name),
                    }
                    yield select_fields(poll, "feed_id", "poll_id") | schema_change


def _cast_csv_records(header, records):
    rows = [v.map_by_position(record, header) for record in records]
    parsers_by_type = {"bigint": int, "double": float, "string": str}
    parsers = {
        name: parsers_by_type[v.infer_csv_type([row[name] for row in rows])]
        for name in header
    }
    return [
        {
            name: None if row[name] is None else parsers[name](row[name])
            for name in sorted(header)
        }
        for row in rows
    ]


def csv_to_feed_bodies(data):
    for file_id, header, records in data.files():
        yield {
            "file_id": file_id,
            "record_count": len(records),
            "body": v.compact(_cast_csv_records(header, records)),
        }


def csv_to_table(data):
    for _, _, records in data.files():
        for record in records:
            cells = v.map_by_position(record, v.CSV_HEADER)
            yield v.cast_table_row(
                cells | {field: v.landed(cells[field]) for field in v.TEXT_FIELDS},
                v.FRACTIONAL_FIELDS,
            )


def csv_save_as_table(data):
    for _, header, records in data.files():
        for record in records:
            yield {
                field.lower(): v.map_by_position(record, header).get(field)
                for field in v.CSV_HEADER
            }


def csv_to_int_table_end_to_end(data):
    for _, header, records in data.files():
        for record in (
            _cast_csv_records(header, records)
            if set(v.PATIENT_FIELDS) <= set(header)
            else []
        ):
            record |= {
                field: v.truncated(record[field]) for field in v.FRACTIONAL_FIELDS
            }
            yield v.cast_table_row(
                {
                    field: v.landed(v.to_text(record[field]))
                    for field in v.PATIENT_FIELDS
                }
            )


def csv_schema_inference(data):
    files = data.files()
    for name in {name for _, header, _ in files for name in header}:
        matching_files = [
            (header, records) for _, header, records in files if name in header
        ]
        cells = [
            v.map_by_position(record, header)[name]
            for header, records in matching_files
            for record in records
        ]
        non_null_cells = [cell for cell in cells if cell is not None]
        yield {
            "column_name": name,
            "inferred_type": v.infer_csv_type(cells),
            "file_count": len(matching_files),
            "filled_cells": len(non_null_cells),
            "non_number_cells": sum(
                v.parse_float(cell) is None for cell in non_null_cells
            ),
        }


def csv_file_validation(data):
    for identical_files in group_by(
        data.table("patient_files"), lambda file: file["csv_text"]
    ).values():
        header, records = v.parse_source_csv(identical_files[0]["csv_text"])
        canonical_id = min(file["file_id"] for file in identical_files)
        for file in identical_files:
            yield {
                "file_id": file["file_id"],
                "header_ok": header == v.CSV_HEADER,
                "record_count": len(records),
                "short_records": sum(len(record) < len(header) for record in records),
                "long_records": sum(len(record) > len(header) for record in records),
                "copy_of": canonical_id if canonical_id < file["file_id"] else None,
            }


def feed_poll_cadence(data):
    def get_body_if_ok(poll):
        return poll["body"] if poll["http_status"] == 200 else None

    polls_by_feed = _group_by_feed(data.polls())
    for feed in data.table("feeds"):
        pairs = list(itertools.pairwise(polls_by_feed[feed["feed_id"]]))
        intervals = [
            (poll["fetched_at"] - previous["fetched_at"]).total_seconds()
            for previous, poll in pairs
        ]
        yield select_fields(feed, "feed_id", "pause_seconds") | {
            "polls": len(polls_by_feed[feed["feed_id"]]),
            "overdue_polls": sum(
                interval > 2 * feed["pause_seconds"] for interval in intervals
            ),
            "unchanged_polls": sum(
                get_body_if_ok(poll) == get_body_if_ok(previous) is not None
                for previous, poll in pairs
            ),
            "mean_pause_seconds": mean(intervals),
            "longest_pause_seconds": max(intervals, default=None),
        }


def feed_rejected_polls(data):
    for kind, fields in (
        ("patient", v.ID_FIRST_FIELDS),
        ("employee", v.EMPLOYEE_FIELDS),
    ):
        for poll in data.polls(kind):
            schema = _schema(poll)
            missing_fields = [field for field in fields if field not in schema]
            errors = {
                "no answer": poll["http_status"] is None,
                f"status {poll['http_status']}": poll["http_status"] != 200,
                "no body": poll["body"] is None,
                "not JSON records": poll["records"] is None,
                "lacks " + ", ".join(missing_fields): missing_fields,
            }
            if any(errors.values()):
                yield select_fields(poll, "feed_id", "poll_no", "poll_id") | {
                    "problem": next(filter(errors.get, errors))
                }
