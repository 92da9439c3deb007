"""An in-memory dataset with the base queries shared by the reference implementations."""

import functools
from collections import defaultdict

import pyarrow.parquet as pq

from tests.brute_force import values as v

LIVE, TRIAL = "patients_live", "patients_trial"


def group_by(rows, key_func):
    groups = defaultdict(list)
    for row in rows:
        groups[key_func(row)].append(row)
    return groups


def select_fields(row, *fields):
    return {field: row[field] for field in fields}


def place(message):
    return select_fields(message, "partition_no", "msg_offset")


def get_message_position(message):
    return select_fields(message, "topic", "partition_no", "msg_offset")


def decode_message_payloads(message):
    return {field: v.decode(message[field]) for field in ("msg_key", "msg_value")}


def texts(record, fields, transform=lambda text: text):
    return {field.lower(): transform(v.text(record, field)) for field in fields}


def mean(numbers):
    numbers = [number for number in numbers if number is not None]
    return sum(numbers) / len(numbers) if numbers else None


class Archive:
    def __init__(self, folder):
        self.folder = folder

    @functools.cache
    def table(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    @functools.cache
    def polls(self, record_kind=None):
        """Return polls in order, each with its parsed `records` (None if failed or malformed)."""
        feed_ids = {
            feed["feed_id"]
            for feed in self.table("feeds")
            if feed["record_kind"] == record_kind
        }
        polls = [
            poll
            for poll in self.table("feed_polls")
            if record_kind is None or poll["feed_id"] in feed_ids
        ]
        polls.sort(key=lambda poll: (poll["poll_no"], poll["poll_id"]))
        return [poll | {"records": v.parse_poll_records(poll)} for poll in polls]

    @functools.cache
    def messages(self, topic=None, table="patient_messages"):
        """Return messages in send order, each with its parsed `record` (None if unparseable)."""
        messages = [row for row in self.table(table) if topic in (None, row["topic"])]
        messages.sort(
            key=lambda row: (row["sent_at"], *get_message_position(row).values())
        )
        return [
            row | {"record": v.parse_json_object(row["msg_value"])} for row in messages
        ]

    def staff_messages(self):
        return self.messages(table="employee_messages")

    @functools.cache
    def readings(self, topic=None):
        """Return messages with a valid `id`, adding each measure as a float keyed by field name."""
        return [
            row
            | {"id": v.record_id(row["record"])}
            | {
                field: v.parse_float(v.text(row["record"], field))
                for field in v.PLAUSIBLE_RANGES
            }
            for row in self.messages(topic)
            if v.record_id(row["record"]) is not None
        ]

    def latest(self, topic=None):
        return {reading["id"]: reading for reading in self.readings(topic)}

    def files(self):
        """Return the ID, header and records of each source file."""
        return [
            (file["file_id"], *v.parse_source_csv(file["csv_text"]))
            for file in self.table("patient_files")
        ]

    def history(self):
        lines = sorted(
            self.table("history_lines"),
            key=lambda line: (line["file_id"], line["line_no"]),
        )
        return [v.split_cells(line["line_text"], v.HISTORY_FIELDS) for line in lines]

    def committed_lines(self):
        commits_by_file = {
            commit["file_id"]: commit for commit in self.table("landing_commits")
        }
        return [
            line | commits_by_file[line["file_id"]]
            for line in self.table("landing_lines")
            if line["file_id"] in commits_by_file
        ]
