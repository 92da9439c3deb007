"""Brute-force reference implementations for the employee queries."""

import contextlib
import statistics
from collections import Counter
from datetime import datetime
from decimal import Decimal

from tests.brute_force import values as v
from tests.brute_force.archive import group_by, select_fields, texts
from tests.brute_force.topics import has_non_id_field

DETAIL_FIELDS = [field for field in v.EMPLOYEE_FIELDS if field != "ID"]


def table_export_pages(data):
    pages = group_by(
        data.table("employees"),
        lambda row: None if row["id"] is None else row["id"] // 1000,
    )
    for page_no, rows in pages.items():
        records = sorted(
            (
                row["id"] or 0,
                v.compact({field: row[field.lower()] for field in v.EMPLOYEE_FIELDS}),
            )
            for row in rows
        )
        yield {
            "page_no": page_no,
            "record_count": len(rows),
            "body": "[" + ",".join(text for _, text in records) + "]",
        }


def _extract_changes(data):
    """Yield (id, sent_at, fields) for each change in message order; fields is None for deletes."""
    for message in data.staff_messages():
        key = v.parse_int(v.decode(message["msg_key"]))
        if key is not None and message["msg_value"] is None:
            yield key, message["sent_at"], None
        elif key is not None and has_non_id_field(message["record"], v.EMPLOYEE_FIELDS):
            fields = texts(message["record"], DETAIL_FIELDS)
            yield key, message["sent_at"], fields | {
                "salary": v.parse_int(fields["salary"])
            }


def employee_table_merge(data):
    latest = {key: fields for key, _, fields in _extract_changes(data)}
    existing_ids = {row["id"] for row in data.table("employees")}
    yield from (
        row | {"origin": "kept"}
        for row in data.table("employees")
        if row["id"] not in latest
    )
    for key, fields in latest.items():
        if fields:
            yield {
                "id": key,
                **fields,
                "origin": "updated" if key in existing_ids else "inserted",
            }


def employee_versions(data):
    for key, changes in group_by(
        _extract_changes(data), lambda change: change[0]
    ).items():
        versions, previous_state = [], None
        for _, changed_at, fields in changes:
            state = fields and select_fields(fields, "dept", "jobtitle", "salary")
            if previous_state and state != previous_state:
                versions[-1]["valid_to"] = changed_at
            if state and state != previous_state:
                versions.append(
                    {
                        "id": key,
                        "version_no": len(versions) + 1,
                        **state,
                        "valid_from": changed_at,
                        "valid_to": None,
                    }
                )
            previous_state = state
        yield from versions


def employee_pay_summary(data):
    def get_positive_salaries(employees):
        return [row["salary"] for row in employees if (row["salary"] or 0) > 0]

    distinct_rows = {repr(row): row for row in data.table("employees")}.values()
    for dept, dept_rows in group_by(
        distinct_rows, lambda row: v.normalize_category(row["dept"])
    ).items():
        for jobtitle, job_rows in group_by(
            dept_rows, lambda row: v.normalize_category(row["jobtitle"])
        ).items():
            salaries = get_positive_salaries(job_rows)
            yield {
                "dept": dept,
                "jobtitle": jobtitle,
                "headcount": len(job_rows),
                "paid_count": len(salaries),
                "total_salary": Decimal(sum(salaries)),
                "median_salary": (
                    float(statistics.median(salaries)) if salaries else None
                ),
                "dept_pay_share": (
                    sum(salaries) / sum(get_positive_salaries(dept_rows))
                    if get_positive_salaries(dept_rows)
                    else None
                ),
            }


def employee_identity_groups(data):
    rows = [row for row in data.table("employees") if row["id"] is not None]
    parents = {row["id"]: row["id"] for row in rows}

    def find_root(key):
        while parents[key] != key:
            key = parents[key]
        return key

    for email, email_rows in group_by(
        rows, lambda row: v.normalize_category(row["email"])
    ).items():
        if email:
            roots = {find_root(row["id"]) for row in email_rows}
            parents |= dict.fromkeys(roots, min(roots))
    sizes = Counter(map(find_root, parents))
    return [
        {"id": key, "group_id": find_root(key), "group_size": sizes[find_root(key)]}
        for key in parents
    ]


def employee_birth_dates(data):
    for row in data.table("employees"):
        dob_text, dates = v.trim(row["dob"]) or "", {}
        for format_name, pattern in (
            ("iso", "%Y-%m-%d"),
            ("day_first", "%d/%m/%Y"),
            ("month_first", "%m/%d/%Y"),
        ):
            with contextlib.suppress(ValueError):
                dates[format_name] = datetime.strptime(dob_text, pattern).date()
        dob_format = next(iter(dates), "invalid" if dob_text else "missing")
        if len(dates) == 2:
            dob_format = "either" if len(set(dates.values())) == 1 else "ambiguous"
        yield select_fields(row, "id", "dob") | {
            "dob_format": dob_format,
            "earliest_date": min(dates.values(), default=None),
            "latest_date": max(dates.values(), default=None),
        }
