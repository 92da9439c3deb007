"""Check approximate and model-based plans against the accuracy bounds that users rely on."""

import bisect
import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from feedweir.models.anomalies import build_age_profiles, score_anomalies
from feedweir.models.odds import odds_ratios
from feedweir.models.risk import RiskModel, area_under_roc, cross_validate
from feedweir.models.segments import segment_patients
from feedweir.plans import consumers, patients, streams, topics
from feedweir.sources.dataset import TABLE_SCHEMAS
from tests.brute_force import values as v
from tests.brute_force.archive import LIVE, group_by, place, texts
from tests.brute_force.patients import plausible_patients
from tests.helpers import collect_column, make_df, collect_tuples

MEASURES = [name.lower() for name in v.PLAUSIBLE_RANGES]


def auc(scores, labels) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    is_case = np.array(labels) == 1
    cases, controls = is_case.sum(), (~is_case).sum()
    return (ranks[is_case].sum() - cases * (cases + 1) / 2) / (cases * controls)


def simulate_patients(size: int, seed: int = 0) -> list[dict]:
    """Generate synthetic patients with BMI rising with age and glucose correlated with HbA1c."""
    rng = random.Random(seed)
    rows = []
    for record_id in range(size):
        age = rng.uniform(0, 90)
        glycemic_factor = rng.gauss(0, 1)
        rows.append(
            {
                "id": record_id,
                "gender": rng.choice(["Female", "Male"]),
                "age": age,
                "hypertension": int(rng.random() < (age / 130) ** 2),
                "heart_disease": 0,
                "bmi": (16 + min(age, 30) / 2.5) * math.exp(rng.gauss(0, 0.1)),
                "hba1c_level": 5.6 * math.exp(0.15 * glycemic_factor),
                "bloodglucose_level": int(
                    120 * math.exp(0.25 * glycemic_factor + rng.gauss(0, 0.08))
                ),
                "diabetes": int(glycemic_factor + age / 30 + rng.gauss(0, 0.5) > 3),
            }
        )
    return rows


def test_preview_returns_ten_distinct_source_messages(spark, archive):
    source_rows = [
        place(row) | texts(row["record"], v.PATIENT_FIELDS)
        for row in archive.messages(LIVE)
    ]
    preview = consumers.stream_preview(spark, archive.folder).collect()
    assert len(set(preview)) == len(preview) == min(10, len(source_rows))
    assert all(row.asDict() in source_rows for row in preview)


def test_approx_distinct_patients_is_within_five_percent(spark, archive):
    periods = group_by(
        archive.readings(), lambda row: (row["topic"], str(row["sent_at"].date()))
    )
    periods |= group_by(archive.readings(), lambda row: (row["topic"], "all"))
    estimates = topics.approx_distinct_patients(spark, archive.folder).collect()
    assert sorted(row[:2] for row in estimates) == sorted(periods)
    for topic, period, reading_count, estimate in estimates:
        exact = len({row["id"] for row in periods[topic, period]})
        assert reading_count == len(periods[topic, period])
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, archive):
    series = {
        (topic, name): sorted(
            row[name]
            for row in rows
            if v.null_if_implausible(name, row[name]) is not None
        )
        for topic, rows in group_by(
            archive.readings(), lambda row: row["topic"]
        ).items()
        for name in v.PLAUSIBLE_RANGES
    }
    actual = group_by(
        collect_tuples(topics.approx_measure_quantiles(spark, archive.folder)),
        lambda row: row[:2],
    )
    assert set(actual) == {key for key, values in series.items() if values}
    for key, rows in actual.items():
        values, estimates = series[key], [row[-1] for row in rows]
        assert [row[2] for row in rows] == [5, 25, 50, 75, 95, 99]
        assert estimates == sorted(estimates)
        for _, _, pct, count, estimate in rows:
            assert count == len(values)
            assert (
                bisect.bisect_left(values, estimate) <= (pct / 100 + 0.005) * count + 1
            )
            assert (
                bisect.bisect_right(values, estimate) >= (pct / 100 - 0.005) * count - 1
            )


def test_approx_hot_keys_includes_frequent_keys_and_excludes_rare_keys(spark, archive):
    actual = group_by(
        topics.approx_hot_keys(spark, archive.folder).collect(), lambda row: row.topic
    )
    for topic, messages in group_by(
        archive.messages(), lambda row: row["topic"]
    ).items():
        exact = Counter(
            row["msg_key"] for row in messages if row["msg_key"] is not None
        )
        tolerance = 0.005 * exact.total()
        required = {
            v.decode(key) for key, count in exact.items() if count >= 2 * tolerance
        }
        allowed = {
            v.decode(key): count for key, count in exact.items() if count >= tolerance
        }
        assert required <= {row.msg_key for row in actual[topic]}
        for row in actual[topic]:
            assert abs(row.message_estimate - allowed[row.msg_key]) <= tolerance
            assert row.keyed_messages == exact.total()


def test_segments_have_lower_inertia_than_age_bands(spark, archive):
    result = patients.patient_segments(spark, archive.folder).collect()
    expected = [
        tuple(row[name] for name in ("id", *MEASURES))
        for row in plausible_patients(archive)
    ]
    assert Counter(row[:-1] for row in result) == Counter(expected)
    distinct_points = {row[1:-1] for row in result}
    assert len({row[1:] for row in result}) == len(distinct_points)
    if len(distinct_points) < 100:
        return

    points, segments = (
        np.array([row[1:-1] for row in result]),
        np.array([row.segment for row in result]),
    )
    bands = np.digitize(points[:, 0], [20, 40, 60, 80])
    points /= points.std(axis=0)

    def squared_distances(groups):
        return np.stack(
            [
                ((points - points[groups == group].mean(axis=0)) ** 2).sum(axis=1)
                for group in range(5)
            ]
        )

    indices = np.arange(len(points))
    assert set(segments) == set(range(5))
    assert np.mean(squared_distances(segments).argmin(axis=0) == segments) >= 0.95
    assert (
        squared_distances(segments)[segments, indices].sum()
        <= 0.85 * squared_distances(bands)[bands, indices].sum()
    )


def test_identical_patients_form_a_single_segment(spark):
    patients_df = make_df(spark, simulate_patients(1) * 3, TABLE_SCHEMAS["patients"])
    assert collect_column(segment_patients(patients_df), "segment") == [0, 0, 0]


def test_odds_ratios_are_empty_for_single_class_input(spark):
    controls = [row | {"diabetes": 0} for row in simulate_patients(20)]
    assert odds_ratios(make_df(spark, controls, TABLE_SCHEMAS["patients"])).isEmpty()


def test_out_of_fold_risk_scores_outperform_hba1c_baseline(spark, archive):
    rows = [
        row
        for row in archive.table("patients")
        if row["id"] is not None and row["diabetes"] in (0, 1)
    ]
    scored = patients.diabetes_cross_validation(spark, archive.folder).collect()
    assert sorted(row[:3] for row in scored) == sorted(
        (row["id"], row["id"] % 5, row["diabetes"]) for row in rows
    )
    assert all(0 <= row.risk <= 1 for row in scored)
    if len(rows) < 1000:
        return

    assert abs(np.mean([row.risk - row.diabetes for row in scored])) <= 0.02
    risks = {row.id: row.risk for row in scored}
    id_counts = Counter(row["id"] for row in rows)
    eval_rows = [
        row
        for row in rows
        if id_counts[row["id"]] == 1
        and v.null_if_implausible("HbA1c_Level", row["hba1c_level"])
    ]
    labels = [row["diabetes"] for row in eval_rows]
    assert (
        auc([risks[row["id"]] for row in eval_rows], labels)
        >= auc([row["hba1c_level"] for row in eval_rows], labels) + 0.02
    )


def test_cross_validation_does_not_leak_held_out_labels_or_categories(spark):
    patient_rows = simulate_patients(400)
    flipped = [
        row | {"diabetes": 1 - row["diabetes"]} if row["id"] % 2 == 0 else row
        for row in patient_rows
    ]
    new_category_rows = [
        patient_rows[0] | {"id": 1000 + 2 * n, "gender": f"new {n % 12}"}
        for n in range(3000)
    ]
    before, after = (
        collect_tuples(
            cross_validate(make_df(spark, rows, TABLE_SCHEMAS["patients"]), folds=2)
            .where("fold = 0 AND id < 400")
            .select("id", "risk")
        )
        for rows in (patient_rows, flipped + new_category_rows)
    )
    assert np.allclose(before, after, rtol=1e-6)


def test_risk_model_learns_weight_for_rare_category(spark):
    patient_rows = simulate_patients(600)
    common = [
        row | {"smoking_history": f"level {row['id'] % 12}"} for row in patient_rows
    ]
    rare = [
        row | {"smoking_history": "thirteenth", "diabetes": 1}
        for row in patient_rows[:20]
    ]
    model = RiskModel.train(make_df(spark, common + rare, TABLE_SCHEMAS["patients"]))
    eval_rows = [
        {"id": 0, "smoking_history": "unseen"},
        {"id": 1, "smoking_history": "Thirteenth "},
    ]
    scored_df = model.score(make_df(spark, eval_rows, TABLE_SCHEMAS["patients"]))
    (_, unseen_risk), (_, rare_risk) = collect_tuples(scored_df, "id", "risk")
    assert unseen_risk < 0.3 < 0.7 < rare_risk


def test_area_under_roc_gives_ties_half_weight(spark):
    rng = random.Random(1)
    rows = [
        (index % 2, rng.randrange(2), rng.randrange(20) / 20) for index in range(200)
    ]
    scored_df = make_df(
        spark,
        [*rows, (2, 1, 0.5)],
        {"fold": "int", "diabetes": "bigint", "risk": "double"},
    )
    expected = {
        fold: auc([row[2] for row in rows[fold::2]], [row[1] for row in rows[fold::2]])
        for fold in (0, 1)
    }
    assert dict(collect_tuples(area_under_roc(scored_df))) == pytest.approx(
        expected | {2: None}
    )


def test_streaming_risk_scores_outperform_hba1c_baseline(spark, archive):
    scored = {
        row[:3]: row.risk
        for row in streams.stream_diabetes_scoring(spark, archive.folder).collect()
    }
    readings = {
        (*place(row).values(), row["id"]): row for row in archive.readings(LIVE)
    }
    assert scored.keys() == readings.keys()
    assert all(0 <= risk <= 1 for risk in scored.values())

    training_rows = (
        fields
        for fields in archive.history()
        if v.parse_int(fields["Diabetes"]) in (0, 1)
    )
    history_by_id = group_by(training_rows, lambda fields: v.parse_int(fields["ID"]))
    eval_rows = {
        key: row
        for key, row in readings.items()
        if len(history_by_id[row["id"]]) == 1
        and v.null_if_implausible("HbA1c_Level", row["HbA1c_Level"])
    }
    if len({row["id"] for row in eval_rows.values()}) >= 500:
        labels = [
            v.parse_int(history_by_id[row["id"]][0]["Diabetes"])
            for row in eval_rows.values()
        ]
        baseline_auc = auc([row["HbA1c_Level"] for row in eval_rows.values()], labels)
        assert auc([scored[key] for key in eval_rows], labels) >= baseline_auc + 0.02


def test_risk_model_round_trips_and_scores_missing_or_invalid_features(spark, tmp_path):
    model = RiskModel.train(
        make_df(spark, simulate_patients(300), TABLE_SCHEMAS["patients"])
    )
    path = str(tmp_path / "model.json")
    with pytest.raises(FileNotFoundError):
        RiskModel.load(spark, path)
    model.save(spark, path)
    with pytest.raises(FileExistsError):
        model.save(spark, path)
    assert RiskModel.load(spark, path) == model

    edge_cases_df = make_df(
        spark,
        [{}, {"age": math.nan, "bmi": 1e300, "gender": "unseen", "hypertension": 9}],
        TABLE_SCHEMAS["patients"],
    )
    empty_row_risk, invalid_row_risk = collect_column(
        model.score(edge_cases_df), "risk"
    )
    assert 0 < empty_row_risk == invalid_row_risk < 1


def test_anomaly_scores_detect_unusual_combinations_of_in_range_values(spark):
    profiles = build_age_profiles(
        make_df(spark, simulate_patients(3000), TABLE_SCHEMAS["patients"])
    )
    adult = {
        "age": 50.0,
        "bmi": 28.0,
        "hba1c_level": 5.6,
        "bloodglucose_level": 120,
        "hypertension": 0,
    }
    injected_rows = [
        adult | {"id": -1, "age": 3.0, "bmi": 36.0},
        adult | {"id": -2, "hba1c_level": 4.6, "bloodglucose_level": 180},
        adult | {"id": -3, "hba1c_level": 7.0, "bloodglucose_level": 180},
        adult | {"id": -4, "age": 4.0, "bmi": 18.0, "hypertension": 1},
        {"id": -5, "bmi": math.nan},
        {"id": -6, "age": 119.0, "bmi": 350.0},
    ]
    patients_df = make_df(
        spark,
        [*simulate_patients(500, seed=1), *injected_rows],
        TABLE_SCHEMAS["patients"],
    )
    scored = {row.id: row for row in score_anomalies(patients_df, profiles).collect()}
    baseline_percentiles = np.percentile(
        [row.anomaly_score for row in scored.values() if row.id >= 0], [90, 100]
    )

    assert (
        min(scored[key].anomaly_score for key in (-1, -2, -6)) > baseline_percentiles[1]
    )
    assert scored[-3].anomaly_score < baseline_percentiles[0] < scored[-4].anomaly_score
    assert [scored[key].suspect_field for key in (-1, -4, -5, -6)] == [
        "BMI",
        "Hypertension",
        None,
        "BMI",
    ]
    assert scored[-5].anomaly_score == 0


def test_anomaly_score_is_half_the_squared_mahalanobis_distance(spark):
    patient_rows = [
        row | {"age": 55.0, "hypertension": 0} for row in simulate_patients(200)
    ]
    log_values = np.log([[row[name] for name in MEASURES[1:]] for row in patient_rows])
    z_scores = (log_values - log_values.mean(axis=0)) / log_values.std(axis=0)
    precision = np.linalg.inv(0.99 * np.corrcoef(log_values.T) + 0.01 * np.eye(3))

    df = make_df(spark, patient_rows, TABLE_SCHEMAS["patients"])
    actual = [
        score
        for _, score in collect_tuples(
            score_anomalies(df, build_age_profiles(df)), "id", "anomaly_score"
        )
    ]
    assert np.allclose(
        actual, np.einsum("ij,jk,ik->i", z_scores, precision, z_scores) / 2
    )


def test_every_reading_gets_an_anomaly_score(spark, archive):
    scores = collect_column(
        patients.patient_anomaly_scores(spark, archive.folder), "anomaly_score"
    )
    assert len(scores) == len(archive.readings())
    assert all(0 <= score < math.inf for score in scores)
