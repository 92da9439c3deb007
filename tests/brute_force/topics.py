"""Brute-force reference implementations for the topic and consumer queries."""

import itertools
from collections import Counter
from datetime import timedelta
from decimal import Decimal

from tests.brute_force import values as v
from tests.brute_force.archive import (
    LIVE,
    TRIAL,
    get_message_position,
    group_by,
    decode_message_payloads,
    select_fields,
    place,
    texts,
)

TEN_MINUTES = timedelta(minutes=10)


def _group_by_partition(messages):
    sorted_messages = sorted(messages, key=lambda message: message["msg_offset"])
    return group_by(
        sorted_messages, lambda message: (message["topic"], message["partition_no"])
    )


def _get_committed_offsets(data):
    commits = [
        row for row in data.table("consumer_offsets") if row["committed_at"] is not None
    ]
    commits.sort(key=lambda row: row["batch_no"])
    return {
        (row["consumer"], row["topic"], row["partition_no"]): row["next_offset"]
        for row in commits
    }


def topic_resume_from_offsets(data):
    committed_offsets = _get_committed_offsets(data)
    for message in data.messages(LIVE):
        start_offset = committed_offsets.get(
            ("csv_text", LIVE, message["partition_no"])
        )
        if start_offset is None or message["msg_offset"] >= start_offset:
            yield place(message) | decode_message_payloads(message)


def consumer_lag(data):
    committed_offsets = _get_committed_offsets(data)
    partitions = _group_by_partition(data.messages())
    for consumer, topic in {
        (row["consumer"], row["topic"]) for row in data.table("consumer_offsets")
    }:
        for partition_no in (
            partition for topic_name, partition in partitions if topic_name == topic
        ):
            start_offset = committed_offsets.get((consumer, topic, partition_no))
            pending_timestamps = [
                row["sent_at"]
                for row in partitions[topic, partition_no]
                if start_offset is None or row["msg_offset"] >= start_offset
            ]
            yield {
                "consumer": consumer,
                "topic": topic,
                "partition_no": partition_no,
                "next_offset": start_offset,
                "pending": len(pending_timestamps),
                "oldest_pending_at": min(pending_timestamps, default=None),
            }


def has_non_id_field(record, fields):
    return any(field in (record or {}) for field in fields if field != "ID")


def mixed_topic_routing(data):
    for message in data.staff_messages():
        record = message["record"]
        shape_checks = {
            "tombstone": message["msg_value"] is None,
            "body": v.parse_json_array(v.decode(message["msg_value"])) is not None,
            "unreadable": record is None,
            "employee": has_non_id_field(record, v.EMPLOYEE_FIELDS),
            "patient": has_non_id_field(record, v.PATIENT_FIELDS),
            "wrapped": has_non_id_field(record, ["response"]),
            "other": True,
        }
        yield get_message_position(message) | {
            "shape": next(filter(shape_checks.get, shape_checks))
        } | decode_message_payloads(message)


def relayed_bodies_unpack(data):
    for message in data.staff_messages():
        for record_no, record in enumerate(
            v.parse_json_array(v.decode(message["msg_value"])) or [], start=1
        ):
            if has_non_id_field(record, v.PATIENT_FIELDS):
                yield get_message_position(message) | {"record_no": record_no} | texts(
                    record, v.PATIENT_FIELDS
                )


def _classify_record(key, record):
    text_values = {field: v.text(record, field) for field in v.PATIENT_FIELDS}
    checks = {
        "unreadable": record is None,
        "no_id": v.record_id(record) is None,
        "key_mismatch": key != text_values["ID"],
        "bad_measure": any(
            text_values[name] not in (None, "NaN")
            and v.null_if_implausible(name, v.parse_float(text_values[name])) is None
            for name in v.PLAUSIBLE_RANGES
        ),
        "bad_flag": any(
            text_values[name] is not None
            and v.parse_float(text_values[name]) not in (0, 1)
            for name in ("Hypertension", "Heart_Disease")
        ),
        "ok": True,
    }
    return next(filter(checks.get, checks))


def patient_message_quarantine(data):
    for message in data.messages():
        status = _classify_record(v.decode(message["msg_key"]), message["record"])
        yield get_message_position(message) | {
            "verdict": status,
            "raw_value": None if status == "ok" else v.decode(message["msg_value"]),
        }


def _repair_record(record):
    record = dict(record)
    for field in v.PATIENT_FIELDS:
        matching_names = [
            name for name in record if name.encode().lower() == field.encode().lower()
        ]
        if len(matching_names) == 1:
            record[field] = record.pop(matching_names[0])
        if field not in v.TEXT_FIELDS and isinstance(record.get(field), str):
            if v.parse_float(text := v.trim(record[field])) is not None:
                int_value = int(Decimal(text))
                record[field] = int_value if int_value == Decimal(text) else float(text)
    return record


def quarantine_replay(data):
    for message in data.messages():
        key = v.decode(message["msg_key"])
        record = message["record"]
        trimmed_key, repaired = v.trim(key), record and _repair_record(record)
        if _classify_record(trimmed_key, repaired) != "ok":
            yield get_message_position(message) | {
                "replayed": False
            } | decode_message_payloads(message)
        elif _classify_record(key, record) != "ok" or (trimmed_key, repaired) != (
            key,
            record,
        ):
            payload = {
                field: (
                    repaired[field]
                    if field not in v.TEXT_FIELDS and v.is_number(repaired[field])
                    else text
                )
                for field in v.PATIENT_FIELDS
                if (text := v.text(repaired, field)) is not None
            }
            replayed = {
                "replayed": True,
                "msg_key": trimmed_key,
                "msg_value": v.encode_record(payload),
            }
            yield get_message_position(message) | replayed


def consumer_delivery_latency(data):
    offsets = sorted(data.table("consumer_offsets"), key=lambda row: row["batch_no"])
    for (consumer, topic), rows in group_by(
        offsets, lambda r: (r["consumer"], r["topic"])
    ).items():
        commits = group_by(
            (row for row in rows if row["committed_at"]), lambda r: r["partition_no"]
        )
        for day, messages in group_by(
            data.messages(topic), lambda row: row["sent_at"].date()
        ).items():
            latencies = []
            for message in messages:
                partition_commits = commits[message["partition_no"]]
                covering_commits = (
                    row
                    for row in partition_commits
                    if row["next_offset"] > message["msg_offset"]
                )
                if commit := next(covering_commits, None):
                    latencies.append(
                        (commit["committed_at"] - message["sent_at"]).total_seconds()
                    )
            p50, p95, max_latency = (
                (
                    sorted(latencies)[(percentile * len(latencies) - 1) // 100]
                    if latencies
                    else None
                )
                for percentile in (50, 95, 100)
            )
            yield {
                "consumer": consumer,
                "topic": topic,
                "sent_day": day,
                "messages": len(messages),
                "delivered": len(latencies),
                "p50_seconds": p50,
                "p95_seconds": p95,
                "max_seconds": max_latency,
            }


def message_field_profile(data):
    field_entries = [
        (row["topic"], name, v.text(row["record"], name))
        for row in data.messages()
        for name in row["record"] or {}
    ]
    for (topic, name), entries in group_by(
        field_entries, lambda entry: entry[:2]
    ).items():
        non_null_values = [text for _, _, text in entries if text is not None]
        yield {
            "topic": topic,
            "field_name": name,
            "declared": name in v.PATIENT_FIELDS,
            "named_count": len(entries),
            "text_count": len(non_null_values),
            "number_count": sum(
                v.parse_float(text) is not None for text in non_null_values
            ),
            "distinct_texts": len(set(non_null_values)),
            "max_length": max(map(len, non_null_values), default=None),
        }


def topic_offset_gaps(data):
    for messages in _group_by_partition(data.messages()).values():
        for previous_offset, offset in itertools.pairwise(
            row["msg_offset"] for row in messages
        ):
            if offset > previous_offset + 1:
                gap = {
                    "gap_start": previous_offset + 1,
                    "gap_end": offset - 1,
                    "missing_count": offset - previous_offset - 1,
                }
                yield select_fields(messages[0], "topic", "partition_no") | gap


def topic_partition_load(data):
    for messages in _group_by_partition(data.messages()).values():
        key_counts = Counter(
            row["msg_key"] for row in messages if row["msg_key"] is not None
        )
        top_key = min(key_counts, key=lambda key: (-key_counts[key], key), default=None)
        yield select_fields(messages[0], "topic", "partition_no") | {
            "messages": len(messages),
            "value_bytes": sum(len(row["msg_value"] or b"") for row in messages),
            "distinct_keys": len(key_counts),
            "resends": len(messages)
            - len({(row["msg_key"], row["msg_value"]) for row in messages}),
            "top_key": v.decode(top_key),
            "top_key_messages": key_counts[top_key],
        }


def stream_drop_resends(data):
    duplicate_groups = group_by(
        data.messages(), lambda row: (row["topic"], row["msg_key"], row["msg_value"])
    )
    return [
        select_fields(first, "topic") | decode_message_payloads(first)
        for first, *_ in duplicate_groups.values()
    ]


def stream_ingest_rate(data):
    def get_window_key(message):
        sent_at = message["sent_at"]
        return (
            message["topic"],
            sent_at.replace(minute=sent_at.minute // 5 * 5, second=0, microsecond=0),
        )

    for (topic, window_start), messages in group_by(
        data.messages(), get_window_key
    ).items():
        yield {
            "topic": topic,
            "window_start": window_start,
            "messages": len(messages),
            "unreadable": sum(row["record"] is None for row in messages),
            "keyless": sum(row["msg_key"] is None for row in messages),
            "value_bytes": sum(len(row["msg_value"] or b"") for row in messages),
        }


def stream_publish_sessions(data):
    keyed_messages = (row for row in data.messages() if row["msg_key"] is not None)
    for (topic, key), messages in group_by(
        keyed_messages, lambda row: (row["topic"], row["msg_key"])
    ).items():
        sessions = []
        for sent_at in (row["sent_at"] for row in messages):
            if not sessions or sent_at - sessions[-1][-1] > timedelta(seconds=300):
                sessions.append([])
            sessions[-1].append(sent_at)
        for timestamps in sessions:
            yield {
                "topic": topic,
                "msg_key": v.decode(key),
                "first_at": timestamps[0],
                "last_at": timestamps[-1],
                "messages": len(timestamps),
            }


def stream_topic_match(data):
    live_index = group_by(
        data.messages(LIVE), lambda row: (row["msg_key"], row["msg_value"])
    )
    for message in data.messages(TRIAL):
        join_key = (message["msg_key"], message["msg_value"])
        candidates = [] if None in join_key else live_index[join_key]
        match_times = [
            row["sent_at"]
            for row in candidates
            if abs(row["sent_at"] - message["sent_at"]) <= TEN_MINUTES
        ]
        yield place(message) | {
            "matches": len(match_times),
            "first_match_at": min(match_times, default=None),
        }


def stream_late_messages(data):
    for messages in _group_by_partition(data.messages()).values():
        max_sent_at = messages[0]["sent_at"]
        for message in messages:
            delay = max_sent_at - message["sent_at"]
            if delay > TEN_MINUTES:
                lateness = {
                    "newest_before": max_sent_at,
                    "late_seconds": delay // timedelta(seconds=1),
                }
                yield get_message_position(message) | select_fields(
                    message, "sent_at"
                ) | lateness
            max_sent_at = max(max_sent_at, message["sent_at"])


def topic_split_keys(data):
    for (topic, key), messages in group_by(
        data.messages(), lambda row: (row["topic"], row["msg_key"])
    ).items():
        partition_counts = Counter(row["partition_no"] for row in messages)
        if key is not None and len(partition_counts) > 1:
            main_partition = max(sorted(partition_counts), key=partition_counts.get)
            yield {
                "topic": topic,
                "msg_key": v.decode(key),
                "partitions": len(partition_counts),
                "main_partition_no": main_partition,
                "messages": len(messages),
                "stray_messages": len(messages) - partition_counts[main_partition],
            }


def consumer_progress(data):
    key_fields = ("consumer", "topic", "partition_no")
    offsets = sorted(data.table("consumer_offsets"), key=lambda row: row["batch_no"])
    for batches in group_by(
        offsets, lambda row: tuple(select_fields(row, *key_fields).values())
    ).values():
        commits = [row for row in batches if row["committed_at"] is not None]
        max_offset = max((row["next_offset"] for row in commits), default=None)
        commit_times = [
            row["committed_at"] for row in commits if row["next_offset"] == max_offset
        ]
        yield select_fields(batches[0], *key_fields) | {
            "furthest_offset": max_offset,
            "reached_at": min(commit_times, default=None),
            "idle_batches": len(commit_times[1:]),
            "unfinished_batches": len(batches) - len(commits),
            "rewound": bool(commits) and commits[-1]["next_offset"] < max_offset,
        }
