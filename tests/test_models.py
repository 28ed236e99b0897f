"""Tests for model accuracy on holdout data, temporal data leakage, and edge-case handling."""

import math
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.awkward import generate_edge_case_tables, write_dataset
from tests.support import (
    LARGE_SCALE_CONF,
    make_admission,
    assert_same_rows,
    parametrize_query,
    frame,
    run_sql,
    settings,
    values,
)
from wardlight.models import audit, forecasts, linear, queries, segments
from wardlight.models.predictions import PREDICTORS
from wardlight.models.queries import CUTOFF
from wardlight.plans.readmissions import with_patient_history

PROBABILITY_COLUMNS = {
    "Normal": "p_normal",
    "Abnormal": "p_abnormal",
    "Inconclusive": "p_inconclusive",
}
TRAINING_ROWS = f"admissions WHERE admission_date < '{CUTOFF}'"

# Only the realistic dataset contains a learnable signal.
with_realistic_dataset = pytest.mark.parametrize(
    "dataset", ["realistic"], indirect=True
)


def query_scalar(data_dir, sql):
    return float(run_sql(data_dir, sql)[0][0].as_py())


def is_completed_stay(row):
    return (
        row["discharge_date"] is not None
        and row["discharge_date"] >= row["admission_date"]
    )


@with_realistic_dataset
@parametrize_query("predict_length_of_stay")
def test_length_of_stay_model_beats_median_baseline(dataset, result):
    stay_expr = "discharge_date - admission_date"
    median = query_scalar(
        dataset.folder,
        f"SELECT median({stay_expr}) FROM {TRAINING_ROWS} AND {stay_expr} >= 0",
    )
    holdout = result.where("actual_stay >= 0").toPandas()
    errors = (holdout.actual_stay - holdout.predicted_stay).abs()
    assert errors.mean() <= 0.8 * (holdout.actual_stay - median).abs().mean()


@with_realistic_dataset
@parametrize_query("predict_billing_amount")
def test_billing_model_beats_median_baseline(dataset, result):
    valid_filter = "billing_amount > 0 AND discharge_date >= admission_date"
    median = query_scalar(
        dataset.folder,
        f"SELECT median(billing_amount) FROM {TRAINING_ROWS} AND {valid_filter}",
    )
    holdout = result.where("billing_amount > 0").toPandas()
    bills = holdout.billing_amount.astype(float)
    assert (bills - holdout.predicted_bill).abs().median() <= 0.6 * (
        bills - median
    ).abs().median()


@with_realistic_dataset
@parametrize_query("predict_test_result")
def test_result_classifier_beats_class_prior_log_loss(dataset, result):
    class_counts = Counter(
        run_sql(dataset.folder, f"SELECT test_results FROM {TRAINING_ROWS}")[
            0
        ].to_pylist()
    )
    num_labelled = sum(class_counts[label] for label in PROBABILITY_COLUMNS)
    holdout = [
        row for row in result.collect() if row.test_results in PROBABILITY_COLUMNS
    ]
    log_loss = -sum(
        math.log(row[PROBABILITY_COLUMNS[row.test_results]]) for row in holdout
    )
    assert log_loss <= 0.98 * -sum(
        math.log(class_counts[row.test_results] / num_labelled) for row in holdout
    )


@with_realistic_dataset
@parametrize_query("predict_readmission")
def test_readmission_model_meets_minimum_auc(result):
    holdout = result.toPandas()
    num_positive = holdout.readmitted.sum()
    num_negative = (~holdout.readmitted).sum()
    rank_sum = holdout.readmission_risk.rank()[holdout.readmitted].sum()
    assert (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    ) >= 0.6


@parametrize_query("predict_readmission")
def test_all_holdout_discharges_are_scored_with_correct_labels(dataset, result):
    admission_dates = defaultdict(set)
    for row in dataset.admissions:
        admission_dates[row["name"]].add(row["admission_date"])
    expected = [
        (
            row["name"],
            discharge,
            any(
                1 <= (day - discharge).days <= 30
                for day in admission_dates[row["name"]]
            ),
        )
        for row in dataset.admissions
        if is_completed_stay(row) and (discharge := row["discharge_date"]) >= CUTOFF
    ]
    assert sorted(values(result, "name", "discharge_date", "readmitted")) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "session_settings", [{}, LARGE_SCALE_CONF], ids=["ordinary", "at scale"]
)
def test_patient_history(spark, session_settings):
    rows = generate_edge_case_tables()["admissions"]
    with settings(spark, session_settings):
        actual = with_patient_history(frame(spark, rows)).collect()
    assert Counter(row[:14] for row in actual) == Counter(
        tuple(row.values()) for row in rows
    )
    for row in actual:
        patient_rows = [other for other in rows if other["name"] == row["name"]]
        discharges = [
            other["discharge_date"]
            for other in patient_rows
            if is_completed_stay(other)
        ]
        gaps = [
            (other["admission_date"] - row.discharge_date).days
            for other in patient_rows
            if is_completed_stay(row)
        ]
        assert row.previous_discharge == max(
            (day for day in discharges if day < row.admission_date), default=None
        )
        assert row.readmitted == any(1 <= gap <= 30 for gap in gaps)


@pytest.mark.parametrize(
    ("model", "is_scored", "is_sane"),
    [
        (
            "length-of-stay",
            lambda row: row["admission_date"] >= CUTOFF,
            lambda row: 0 <= row.predicted_stay < 1e4,
        ),
        (
            "billing-amount",
            lambda row: is_completed_stay(row) and row["admission_date"] >= CUTOFF,
            lambda row: 0 < row.predicted_bill < 1e9,
        ),
        (
            "test-result",
            lambda row: row["admission_date"] >= CUTOFF,
            lambda row: min(row[-3:]) > 0 and math.isclose(sum(row[-3:]), 1),
        ),
        (
            "readmission",
            lambda row: is_completed_stay(row) and row["discharge_date"] >= CUTOFF,
            lambda row: 0 < row.readmission_risk < 1,
        ),
    ],
    ids=PREDICTORS,
)
def test_scores_edge_cases_without_temporal_leakage(
    spark, tmp_path, model, is_scored, is_sane
):
    unseen = make_admission(
        admission_date=CUTOFF,
        medical_condition="Unseen",
        admission_type="?",
        medication=None,
    )
    rows = [*generate_edge_case_tables()["admissions"], unseen, unseen]
    train, predict, prepare = PREDICTORS[model]
    full_df = prepare(frame(spark, rows))
    pre_cutoff_df = prepare(
        frame(spark, [row for row in rows if row["admission_date"] < CUTOFF])
    )
    train(full_df, CUTOFF, str(tmp_path / "everything"))
    train(pre_cutoff_df, CUTOFF, str(tmp_path / "past"))

    scored_df = predict(full_df, CUTOFF, str(tmp_path / "everything"))
    assert sorted(values(scored_df, "name")) == sorted(
        row["name"] for row in rows if is_scored(row)
    )
    assert all(map(is_sane, scored_df.collect()))
    assert_same_rows(scored_df, predict(full_df, CUTOFF, str(tmp_path / "past")))


@pytest.mark.parametrize(
    "query", [queries.predict_billing_amount, queries.predict_test_result]
)
def test_empty_training_set_warns_and_predicts_constant(spark, tmp_path, query):
    data_dir = write_dataset(
        tmp_path, {"admissions": [make_admission(admission_date=CUTOFF)]}
    )
    with pytest.warns(UserWarning, match="too few rows to train on"):
        (row,) = query(spark, data_dir).collect()
    assert 0 < row[-1] <= 1


def test_model_learns_high_cardinality_and_rare_categories(spark, tmp_path):
    stays = {f"Condition {i}": 30 if i % 2 else 2 for i in range(2400)}
    rows = [
        make_admission(medical_condition=name, stay=stay)
        for name, stay in stays.items()
    ] * 12
    rows += [make_admission(medical_condition="Rare", stay=300)] * 2
    rows += [
        make_admission(admission_date=CUTOFF, name=name, medical_condition=name)
        for name in [*stays, "Rare"]
    ]
    train, predict, _ = PREDICTORS["length-of-stay"]
    train(frame(spark, rows), CUTOFF, str(tmp_path / "model"))
    predicted = dict(
        values(
            predict(frame(spark, rows), CUTOFF, str(tmp_path / "model")),
            "name",
            "predicted_stay",
        )
    )
    assert 50 < predicted.pop("Rare") < 200
    assert predicted == pytest.approx(stays, rel=0.3)


def test_training_raises_on_non_convergence(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(linear, "_MOST_ITERATIONS", 2)
    monkeypatch.setattr(segments, "_MOST_PASSES", 1)
    admissions = frame(spark, generate_edge_case_tables()["admissions"])
    for model in ("length-of-stay", "test-result"):
        with pytest.raises(RuntimeError, match="did not settle"):
            PREDICTORS[model].train(admissions, CUTOFF, str(tmp_path / model))
    with pytest.raises(RuntimeError, match="did not settle"):
        segments.patient_clusters(admissions)


def test_patient_totals_clamp_ages_and_sum_only_positive_days_and_bills(spark):
    rows = [
        make_admission(age=-5, stay=3, bill=10),
        make_admission(age=130, stay=-2, bill=-7),
        make_admission(stay=None, bill=None),
    ]
    assert values(segments.patient_clusters(frame(spark, rows))) == [
        ("Pat One", 3, 50.0, 3, 10, 0)
    ]


@parametrize_query("patient_clusters")
def test_clusters_are_compact_and_converged(dataset, result):
    rows = dataset.admissions
    patients = result.toPandas()
    assert dict(zip(patients.name, patients.admissions)) == Counter(
        row["name"] for row in rows
    )
    assert patients.charges.sum() == sum(
        max(row["billing_amount"] or 0, 0) for row in rows
    )
    if rows:
        log_features = np.log(
            [
                patients.admissions,
                1 + patients.bed_days,
                1 + patients.charges.astype(float),
            ]
        )
        features = np.column_stack([patients.mean_age, *log_features])
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        centroids = pd.DataFrame(features).groupby(patients.cluster).mean()
        distances = ((features[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
        assert list(centroids.index) == [0, 1, 2, 3, 4]
        assert (distances.argmin(axis=1) == patients.cluster).mean() >= 0.95
        assert (
            distances[np.arange(len(features)), patients.cluster].sum()
            <= 0.45 * (features**2).sum()
        )


@pytest.mark.parametrize("ages", [[40], [40, 41, 42], [0, 0, 0, 1, 2, 3, 120]])
def test_assigns_one_cluster_per_distinct_point_up_to_k(spark, ages):
    rows = [make_admission(name=str(index), age=age) for index, age in enumerate(ages)]
    assert set(values(segments.patient_clusters(frame(spark, rows)), "cluster")) == set(
        range(len(set(ages)))
    )


@pytest.mark.parametrize(("scale", "allowed"), [("sf0.001", 1.5), ("sf0.1", 0.75)])
def test_forecast_error_relative_to_monthly_mean_baseline(
    spark, data_root, scale, allowed
):
    data_dir = f"{data_root}/{scale}"
    sql = f"SELECT medical_condition, count(*) / 48 FROM {TRAINING_ROWS} AND year(admission_date) > 2020 GROUP BY 1"
    means = dict(zip(*run_sql(data_dir, sql).to_pydict().values()))
    report = queries.forecast_monthly_admissions(spark, data_dir).toPandas()
    assert Counter(report.medical_condition) == dict.fromkeys(means, 11)
    baseline_error = (
        (report.actual_admissions - report.medical_condition.map(means)).abs().sum()
    )
    assert (
        report.actual_admissions - report.forecast_admissions
    ).abs().sum() <= allowed * baseline_error


def test_forecast_recovers_synthetic_trend_and_seasonality(spark):
    def expected_count(month):
        return 200 * (1 + 0.1 * month / 12) * (1 + 0.4 * math.cos(math.pi * month / 6))

    months = [date(2021 + month // 12, month % 12 + 1, 15) for month in range(48)]
    rows = [
        make_admission(admission_date=day)
        for month, day in enumerate(months)
        for _ in range(int(expected_count(month)))
    ]
    rows += [make_admission(admission_date=CUTOFF)] * 5000
    report = forecasts.forecast_monthly_admissions(frame(spark, rows), CUTOFF).orderBy(
        "month_start"
    )
    assert values(report, "actual_admissions") == [5000] + [0] * 10
    assert values(report, "forecast_admissions") == pytest.approx(
        list(map(expected_count, range(48, 59))), rel=0.08
    )


@parametrize_query("forecast_monthly_admissions")
def test_forecasts_are_finite_and_non_negative(result):
    forecast = values(result, "forecast_admissions")
    assert all(0 <= value < math.inf for value in forecast)


def test_injected_anomalies_score_highest_with_correct_reason(spark):
    rng = random.Random(0)

    def make_typical_row(condition, **overrides):
        age, stay, drug = {"Asthma": (10, 2, "Drug 1"), "Cancer": (60, 16, "Drug 2")}[
            condition
        ]
        fields = {
            "age": age + rng.randrange(5),
            "stay": stay,
            "bill": stay * rng.randrange(900, 1100),
        }
        return make_admission(
            medical_condition=condition, **(fields | {"medication": drug} | overrides)
        )

    # Each value is anomalous for Asthma but typical for Cancer.
    anomalies = {"age": 62, "medication": "Drug 2", "stay": 16, "bill": 16_000}
    normal_rows = [
        make_typical_row(condition)
        for condition in ("Asthma", "Cancer")
        for _ in range(400)
    ]
    anomalous_rows = [
        make_typical_row("Asthma", name=feature, **{feature: value})
        for feature, value in anomalies.items()
    ]
    top_rows = (
        audit.unusual_admission_scores(frame(spark, normal_rows + anomalous_rows))
        .orderBy("unusual_score")
        .tail(len(anomalous_rows))
    )
    assert {row.name: row.main_reason for row in top_rows} == {
        feature: feature for feature in anomalies
    }

    model = audit.train_anomaly_model(frame(spark, normal_rows))
    scored_df = audit.unusual_admission_scores(
        frame(spark, [*anomalous_rows, make_typical_row("Asthma")]), model
    ).orderBy("unusual_score")
    assert values(scored_df, "name")[0] == "Pat One"


@parametrize_query("unusual_admission_scores")
def test_every_admission_gets_an_anomaly_score(dataset, result):
    rows = dataset.admissions
    scores = values(result, "unusual_score")
    assert len(scores) == len(rows) and all(0 <= score < math.inf for score in scores)
