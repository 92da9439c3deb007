"""Brute-force reference implementations for the patient queries."""

import itertools
import math
from collections import Counter

import numpy as np

from tests.brute_force import values as v
from tests.brute_force.archive import LIVE, group_by, mean, select_fields, place, texts


def table_backfill_to_topic(data):
    for row in data.table("patients"):
        yield {
            "msg_key": v.to_text(row["id"]),
            "msg_value": v.encode_record(
                {field: row[field.lower()] for field in v.HISTORY_FIELDS}
            ),
        }


def patient_current_upsert(data):
    for reading in data.latest().values():
        yield (
            select_fields(reading, "id", "sent_at")
            | texts(reading["record"], ["Name", "Gender", "Smoking_History"])
            | {name.lower(): reading[name] for name in v.PLAUSIBLE_RANGES}
            | texts(
                reading["record"],
                ["Hypertension", "Heart_Disease"],
                lambda text: v.parse_int(text, 32),
            )
        )


def history_live_merge(data):
    history = {v.parse_int(cells["ID"]): cells for cells in data.history()}
    live = data.latest(LIVE)
    for key in (history.keys() | live.keys()) - {None}:
        history_row, reading = history.get(key, {}), live.get(key, {})
        measures = {
            name.lower(): (
                v.parse_float(history_row.get(name))
                if reading.get(name) is None
                else reading[name]
            )
            for name in v.PLAUSIBLE_RANGES
        }
        yield {
            "id": key,
            "origin": (
                "both"
                if history_row and reading
                else "history" if history_row else "live"
            ),
            **measures,
            "diabetes": v.parse_int(history_row.get("Diabetes"), 32),
            "last_sent_at": reading.get("sent_at"),
        }


def patient_id_reconciliation(data):
    counts_by_stage = {
        "file_records": Counter(
            v.parse_int(v.map_by_position(record, header).get("ID"))
            for _, header, records in data.files()
            for record in records
        ),
        "feed_records": Counter(
            v.record_id(record)
            for poll in data.polls("patient")
            for record in poll["records"] or []
        ),
        "messages": Counter(reading["id"] for reading in data.readings()),
        "landed_lines": Counter(
            v.parse_int(v.parse_landing_line(line["line_text"])["ID"])
            for line in data.committed_lines()
        ),
    }
    for key in set().union(*counts_by_stage.values()) - {None}:
        yield {"id": key} | {
            stage: counts[key] for stage, counts in counts_by_stage.items()
        }


def diabetes_prevalence(data):
    rows = {
        repr(row): row for row in data.table("patients") if row["diabetes"] in (0, 1)
    }.values()

    def get_cube_key(pair):
        grouping_id, row = pair
        age = v.null_if_implausible("Age", row["age"])
        dimensions = (
            v.normalize_category(row["gender"]),
            None if age is None else int(age // 10 * 10),
            v.normalize_category(row["smoking_history"]),
        )
        return (
            grouping_id,
            *(
                None if grouping_id & bit else value
                for bit, value in zip((4, 2, 1), dimensions)
            ),
        )

    for key, pairs in group_by(itertools.product(range(8), rows), get_cube_key).items():
        labels = [row["diabetes"] for _, row in pairs]
        yield dict(zip(("rolled_up", "gender", "age_band", "smoking_history"), key)) | {
            "patient_count": len(labels),
            "cases": sum(labels),
            "prevalence": mean(labels),
            "mean_hba1c": mean(
                v.null_if_implausible("HbA1c_Level", row["hba1c_level"])
                for _, row in pairs
            ),
        }


def _bins(measure, values, width=1):
    return Counter(
        math.floor(value / width)
        for value in values
        if v.null_if_implausible(measure, value) is not None
    )


def live_measure_histograms(data):
    for measure in v.PLAUSIBLE_RANGES:
        buckets = _bins(
            measure, (reading[measure] for reading in data.latest(LIVE).values())
        )
        for bucket, count in buckets.items():
            share = (
                sum(buckets[lower] for lower in buckets if lower <= bucket)
                / buckets.total()
            )
            yield {
                "measure": measure,
                "bucket_value": bucket,
                "patient_count": count,
                "cumulative_share": share,
            }


def measure_drift(data):
    for measure, width in zip(v.PLAUSIBLE_RANGES, (10, 5, 25, 1)):
        baseline_counts = _bins(
            measure, (row[measure.lower()] for row in data.table("patients")), width
        )
        for sent_day, readings in group_by(
            data.readings(), lambda reading: reading["sent_at"].date()
        ).items():
            daily_counts = _bins(
                measure, (reading[measure] for reading in readings), width
            )
            if daily_counts and baseline_counts:
                bins = list(daily_counts.keys() | baseline_counts.keys())
                actual, expected = (
                    np.array([counts[key] + 0.5 for key in bins])
                    / (counts.total() + 0.5 * len(bins))
                    for counts in (daily_counts, baseline_counts)
                )
                psi = float(np.sum((actual - expected) * np.log(actual / expected)))
                yield {
                    "sent_day": sent_day,
                    "measure": measure,
                    "value_count": daily_counts.total(),
                    "psi": psi,
                }


def stream_history_lookup(data):
    history = group_by(data.history(), lambda cells: v.parse_int(cells["ID"]))
    history_stats = {
        key: {
            "history_count": len(history[key]),
            "known_diabetes": max(
                {v.parse_int(cells["Diabetes"]) for cells in history[key]} & {0, 1},
                default=None,
            ),
            "history_hba1c": mean(
                v.null_if_implausible(
                    "HbA1c_Level", v.parse_float(cells["HbA1c_Level"])
                )
                for cells in history[key]
            ),
        }
        for key in data.latest(LIVE)
    }
    for reading in data.readings(LIVE):
        yield (
            place(reading)
            | {"id": reading["id"], "hba1c_level": reading["HbA1c_Level"]}
            | history_stats[reading["id"]]
        )


def stream_glucose_alerts(data):
    previous_levels = {}
    for reading in sorted(
        data.readings(LIVE), key=lambda reading: reading["msg_offset"]
    ):
        level = v.null_if_implausible(
            "BloodGlucose_Level", reading["BloodGlucose_Level"]
        )
        key = (reading["partition_no"], reading["id"])
        if level is not None:
            if level >= 200 > previous_levels.get(key, 0):
                yield place(reading) | {
                    "id": reading["id"],
                    "bloodglucose_level": level,
                    "previous_level": previous_levels.get(key),
                }
            previous_levels[key] = level


def stream_cohort_summary(data):
    def get_cohort_key(reading):
        level = v.null_if_implausible("HbA1c_Level", reading["HbA1c_Level"])
        band = (
            "unknown"
            if level is None
            else "normal" if level < 5.7 else "raised" if level < 6.5 else "high"
        )
        return (
            v.normalize_category(v.text(reading["record"], "Gender")) or "unknown",
            band,
        )

    for (gender, band), readings in group_by(
        data.latest(LIVE).values(), get_cohort_key
    ).items():
        yield {
            "gender": gender,
            "hba1c_band": band,
            "patient_count": len(readings),
            "mean_bmi": mean(
                v.null_if_implausible("BMI", row["BMI"]) for row in readings
            ),
            "mean_glucose": mean(
                v.null_if_implausible("BloodGlucose_Level", row["BloodGlucose_Level"])
                for row in readings
            ),
        }


def plausible_patients(data):
    return [
        row
        for row in data.table("patients")
        if all(
            v.null_if_implausible(name, row[name.lower()]) is not None
            for name in v.PLAUSIBLE_RANGES
        )
    ]


def diabetes_odds_ratios(data):
    rows = [
        row
        for row in plausible_patients(data)
        if {row["hypertension"], row["heart_disease"], row["diabetes"]} <= {0, 1}
    ]
    labels = np.array([row["diabetes"] for row in rows])
    if len(set(labels)) < 2:
        return []
    terms = [
        *(name.lower() for name in v.PLAUSIBLE_RANGES),
        "hypertension",
        "heart_disease",
    ]
    features = np.array([[row[term] for term in terms] for row in rows], dtype=float)
    stddev = np.where(
        np.ptp(features, axis=0) > 0, features.std(axis=0, ddof=1), np.inf
    )
    design_matrix = np.column_stack(
        [(features - features.mean(axis=0)) / stddev, np.ones(len(rows))]
    )
    ridge, weights = np.diag([0.01] * len(terms) + [0]), np.zeros(len(terms) + 1)
    for _ in range(50):
        probs = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = design_matrix.T @ (probs - labels) / len(rows) + ridge @ weights
        weights -= np.linalg.solve(
            (design_matrix.T * probs * (1 - probs)) @ design_matrix / len(rows) + ridge,
            gradient,
        )
    return [
        {"term": term, "odds_ratio": math.exp(weight), "row_count": len(rows)}
        for term, weight in zip([*terms, "intercept"], weights)
    ]
