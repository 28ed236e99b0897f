"""Tests that approximate reports stay within their error bounds and effect estimates adjust for confounding."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import make_admission, parametrize_query, frame, values
from wardlight.plans import estimates, medications
from wardlight.schema import DOMAINS


def group_bills_by(rows, column):
    bills = defaultdict(list)
    for row in rows:
        if row["billing_amount"] is not None:
            bills[row[column]].append(row["billing_amount"])
    return {key: sorted(amounts) for key, amounts in bills.items()}


@parametrize_query("approx_distinct_patients")
def test_distinct_patients(dataset, result):
    rows = dataset.admissions
    names = defaultdict(list)
    for row in rows:
        for period in (
            f"{row['admission_date']:%Y-%m}",
            f"{row['admission_date']:%Y}",
            "all",
        ):
            names[row["insurance_provider"], period].append(row["name"])
    report = values(result)
    assert len(report) == len(names)
    for insurer, period, admission_count, patient_count in report:
        assert admission_count == len(names[insurer, period])
        assert patient_count >= 1 and patient_count == pytest.approx(
            len(set(names[insurer, period])), rel=0.05, abs=2
        )


def test_distinct_patients_when_cardinality_exceeds_sketch_exact_range(spark):
    admissions_df = spark.range(600_000).select(
        (F.col("id") % 250_000).cast("string").alias("name"),
        F.lit("Payer 1").alias("insurance_provider"),
        F.date_from_unix_date((F.col("id") % 701).cast("int")).alias("admission_date"),
    )
    report_df = estimates.approx_distinct_patients(
        estimates.monthly_patient_sketches(admissions_df)
    )
    assert values(report_df.filter("period = 'all'"), "approx_patients") == [
        pytest.approx(250_000, rel=0.03)
    ]


@parametrize_query("approx_billing_quantiles")
def test_billing_quantiles(dataset, result):
    rows = dataset.admissions
    bills = group_bills_by(rows, "hospital")
    report = sorted(values(result))
    assert [row[:2] for row in report] == [
        (hospital, p) for hospital in sorted(bills) for p in (50, 90, 99)
    ]
    assert report == sorted(report, key=lambda row: (row[0], row[3]))
    for hospital, percentile, count, bill in report:
        assert count == len(bills[hospital]) and bill in bills[hospital]
        assert (
            bisect_left(bills[hospital], bill) <= (percentile / 100 + 0.005) * count + 1
        )
        assert (
            bisect_right(bills[hospital], bill)
            >= (percentile / 100 - 0.005) * count - 1
        )


@parametrize_query("approx_busiest_providers")
def test_busiest_providers(dataset, result):
    rows = dataset.admissions
    exact_counts = Counter(
        (column, row[column]) for row in rows for column in ("doctor", "hospital")
    )
    approx_counts = {row[:2]: row[2] for row in values(result)}
    assert {
        provider
        for provider, count in exact_counts.items()
        if count >= 0.004 * len(rows)
    } <= approx_counts.keys()
    for provider, estimate in approx_counts.items():
        assert (
            exact_counts[provider]
            >= 0.002 * len(rows)
            >= abs(estimate - exact_counts[provider])
        )


def test_busiest_providers_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    provider = (
        F.when(row_id % 250 == 0, "just busy")
        .when(row_id % 503 == 1, "not busy")
        .otherwise(F.hex(row_id))
    )
    admissions_df = spark.range(0, 1_000_000, 1, 7).select(
        provider.alias("doctor"), F.lit("North").alias("hospital")
    )
    approx_counts = dict(
        values(
            estimates.approx_busiest_providers(admissions_df),
            "provider",
            "approx_admissions",
        )
    )
    assert approx_counts == pytest.approx(
        {"just busy": 4000, "North": 1_000_000}, abs=500
    )


@parametrize_query("approx_doctor_percentiles")
def test_doctor_percentiles(dataset, result):
    rows = dataset.admissions
    bills = group_bills_by(rows, "doctor")
    means = {
        doctor: (sum(b) / len(b)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for doctor, b in bills.items()
    }
    sorted_means = sorted(means.values())
    report = sorted(values(result), key=lambda row: (row[2], -row[3]))
    assert len(report) == len(means)
    assert [row[3] for row in report] == sorted(row[3] for row in report)
    for doctor, count, mean, percentile in report:
        assert (count, mean) == (len(bills[doctor]), means[doctor])
        pct_below, pct_at_or_below = (
            100 * bisect(sorted_means, mean) / len(sorted_means)
            for bisect in (bisect_left, bisect_right)
        )
        assert max(pct_below - 1, 0) <= percentile <= min(pct_at_or_below + 1, 100)


def make_treatment_rows(medication, age, normal_count, abnormal_count, **overrides):
    row = make_admission(medication=medication, age=age, **overrides)
    return [row] * normal_count + [row | {"test_results": "Abnormal"}] * abnormal_count


def test_adjustment_reverses_effect_confounded_by_age(spark):
    # Drug 1 is ten percentage points better in both age groups, but is mostly prescribed to older patients.
    rows = make_treatment_rows("Drug 1", 20, 90, 10) + make_treatment_rows(
        "Drug 2", 20, 720, 180
    )
    rows += make_treatment_rows("Drug 1", 80, 360, 540) + make_treatment_rows(
        "Drug 2", 80, 30, 70
    )
    rows += make_treatment_rows("Drug 3", 80, 5, 5, medical_condition="Cancer")
    report = {
        row.medication: row
        for row in medications.medication_effect_estimates(frame(spark, rows)).collect()
    }
    assert (
        report["Drug 1"].crude_effect,
        report["Drug 1"].adjusted_effect,
    ) == pytest.approx((-0.3, 0.1))
    assert [report[drug].verdict for drug in sorted(report)] == [
        "better",
        "worse",
        "too few",
    ]
    assert (
        report["Drug 3"].adjusted_effect,
        report["Drug 3"].compared_prescriptions,
    ) == (None, 0)


def test_single_stratum_standard_error_matches_two_proportion_formula(spark):
    rows = make_treatment_rows("Drug 1", 20, 30, 10) + make_treatment_rows(
        "Drug 2", 20, 45, 45
    )
    std_errors = values(
        medications.medication_effect_estimates(frame(spark, rows)), "std_error"
    )
    assert std_errors == pytest.approx(
        [math.sqrt(0.75 * 0.25 / 40 + 0.5 * 0.5 / 90)] * 2
    )


def test_confidence_interval_coverage_is_close_to_nominal(spark):
    rng, rows = random.Random(0), []
    for trial in range(300):
        for age, base_rate, treated_count in (
            (20, 0.7, 10),
            (60, 0.5, 25),
            (80, 0.3, 40),
        ):
            for drug, patient_count, effect in (
                ("Drug 1", treated_count, 0.1),
                ("Drug 2", 50 - treated_count, 0),
            ):
                normal_count = sum(
                    rng.random() < base_rate + effect for _ in range(patient_count)
                )
                rows += make_treatment_rows(
                    drug,
                    age,
                    normal_count,
                    patient_count - normal_count,
                    medical_condition=str(trial),
                )
    report_df = medications.medication_effect_estimates(frame(spark, rows)).filter(
        "medication = 'Drug 1'"
    )
    assert (
        0.91
        <= report_df.filter(
            F.lit(0.1).between(F.col("ci_low"), F.col("ci_high"))
        ).count()
        / 300
        <= 0.98
    )


@parametrize_query("medication_effect_estimates")
def test_effect_estimates_include_all_prescriptions_with_valid_results(dataset, result):
    rows = dataset.admissions
    eligible_rows = [
        row
        for row in rows
        if row["medication"] is not None
        and row["test_results"] in DOMAINS["test_results"]
    ]
    report = result.collect()
    expected = Counter(
        (row["medical_condition"], row["medication"]) for row in eligible_rows
    )
    assert {row[:2]: row.prescriptions for row in report} == expected
    assert all(
        row.std_error is None or row.ci_low < row.adjusted_effect < row.ci_high
        for row in report
    )
