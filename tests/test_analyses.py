"""Hand-computed cases that catch errors shared by a plan and its SQL, plus sort order checks."""

from datetime import date
from decimal import Decimal as D

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import make_admission, frame, values
from wardlight.functions.scoring import AgeBands, RiskRules
from wardlight.jobs.publishing import ANALYSES
from wardlight.plans import (
    anomalies,
    billing,
    conditions,
    medications,
    patients,
    providers,
    readmissions,
    risk,
    trends,
)


def make_billing_df(spark, *bills):
    return frame(spark, [make_admission(bill=bill) for bill in bills])


def test_anomaly_group_statistics_include_the_outlier(spark):
    anomalies_df = anomalies.billing_anomalies(
        make_billing_df(spark, 100, 100, 100, 100, 100, 700, None)
    )
    assert values(anomalies_df, "condition_avg", "condition_stddev", "z_score") == [
        (D("200"), D("244.95"), D("2.04"))
    ]


def test_no_anomalies_for_mild_low_constant_or_single_bills(spark):
    groups = {
        "mild": [100] * 4 + [700],
        "low": [700] * 5 + [100],
        "constant": [100] * 6,
        "lone": [100],
    }
    rows = [
        make_admission(bill=bill, medical_condition=name)
        for name, bills in groups.items()
        for bill in bills
    ]
    assert anomalies.billing_anomalies(frame(spark, rows)).isEmpty()


def test_anomaly_z_score_threshold_is_exclusive(spark):
    # These values have mean 0 and sample standard deviation 1.
    z_scores = [2, -1, -1, 0, 0, 0, 0]
    stddevs = [D(cents) / 100 for cents in (1, 7, 33, 123_457, 987_654_321)]
    rows = [
        make_admission(bill=D("1234.56") + z * stddev, medical_condition=str(stddev))
        for stddev in stddevs
        for z in z_scores
    ]
    assert anomalies.billing_anomalies(frame(spark, rows)).isEmpty()
    assert anomalies.billing_anomalies(frame(spark, rows), z=1.999).count() == len(
        stddevs
    )


def test_risk_thresholds(spark):
    cases = {
        (75, 26, "Abnormal", "Emergency"): (10, "CRITICAL"),
        (74, 25, "Abnormal", "Emergency"): (8, "CRITICAL"),
        (55, 16, "Abnormal", "Urgent"): (7, "HIGH RISK"),
        (54, 15, "Abnormal", "Urgent"): (5, "HIGH RISK"),
        (35, 8, "Inconclusive", "Urgent"): (4, "MODERATE"),
        (34, 7, "Inconclusive", "Emergency"): (3, "MODERATE"),
        (34, None, None, "Emergency"): (2, "LOW RISK"),
        (-1, -9, "abnormal", "emergency"): (0, "LOW RISK"),
    }
    rows = [
        make_admission(age=age, stay=stay, test_results=result, admission_type=kind)
        for age, stay, result, kind in cases
    ]
    assert values(
        risk.risk_segments(frame(spark, rows)), "total_risk_score", "risk_tier"
    ) == list(cases.values())


def test_risk_rules_and_age_bands_are_configurable(spark):
    admissions_df = frame(spark, [make_admission(age=30)])
    rules = RiskRules(age_at_least=[(30, 9)], tiers=[(9, "WATCH")])
    assert values(
        risk.risk_segments(admissions_df, rules), "total_risk_score", "risk_tier"
    ) == [(9, "WATCH")]
    assert values(
        conditions.age_gender_matrix(
            admissions_df, AgeBands([(0, 17, "minor")], "adult")
        ),
        "age_band",
    ) == ["adult"]


def test_doctor_ranks_allow_ties_use_unrounded_means_and_put_nulls_first(spark):
    bills = {
        "a": [10, 20],
        "b": [15, 15],
        "c": [None],
        "d": ["10.00", "10.00", "10.01"],
        "e": [10],
    }
    rows = [
        make_admission(doctor=doctor, bill=bill)
        for doctor, amounts in bills.items()
        for bill in amounts
    ]
    scorecard_df = providers.doctor_scorecard(frame(spark, rows))
    assert values(
        scorecard_df, "doctor", "avg_billing_per_patient", "volume_rank", "billing_rank"
    ) == [
        ("d", D("10.00"), 1, 4),
        ("a", D("15.00"), 2, 2),
        ("b", D("15.00"), 2, 2),
        ("c", None, 4, 1),
        ("e", D("10.00"), 4, 5),
    ]


def test_insurer_coverage_groups_null_insurers_and_ignores_null_bills(spark):
    rows = [
        make_admission(insurance_provider=None, bill=bill) for bill in (-10, 30, None)
    ]
    assert values(billing.insurer_coverage(frame(spark, rows))) == [
        (None, "Asthma", 3, 10, -10, 30, 20, 0, 3, 0)
    ]


def test_monthly_growth_uses_previous_non_empty_month(spark):
    rows = [make_admission(admission_date=date(2023, 12, 31))] * 2 + [
        make_admission(admission_date=date(2024, 2, 29))
    ] * 3
    trend = values(
        trends.monthly_trend(frame(spark, rows)),
        "month_name",
        "prev_month_admissions",
        "mom_growth_pct",
    )
    assert trend == [("Dec", None, None), ("Feb", 2, 50)]


def test_repeat_patients_matches_exact_name_and_counts_unbilled_visits(spark):
    rows = [
        make_admission(day=0, medical_condition="Cancer", medication=None, bill=100),
        make_admission(day=60, medical_condition="Asthma", medication=None, bill=None),
        make_admission(name="PAT ONE"),
    ]
    assert values(patients.repeat_patients(frame(spark, rows))) == [
        (
            "Pat One",
            2,
            "Asthma, Cancer",
            None,
            date(2024, 1, 1),
            date(2024, 3, 1),
            60,
            100,
            50,
        )
    ]


def test_billing_per_day_is_a_ratio_of_means(spark):
    rows = [
        make_admission(bill=bill, stay=stay)
        for bill, stay in ((100, 1), (300, 4), (None, 7))
    ]
    rows += [
        make_admission(hospital="Day Clinic", stay=0),
        make_admission(hospital="Open", stay=None),
    ]
    rows += [make_admission(hospital="Swapped", stay=-8, bill="0.04")]
    report_df = providers.hospital_efficiency(frame(spark, rows))
    assert values(
        report_df, "hospital", "billing_per_day", "los_efficiency_quartile"
    ) == [
        ("North", D("50.00"), 3),
        ("Day Clinic", None, 2),
        ("Open", None, 4),
        ("Swapped", D("-0.01"), 1),
    ]


def test_tied_hospitals_are_split_with_remainder_in_first_quartiles(spark):
    report_df = providers.hospital_efficiency(
        frame(spark, [make_admission(hospital=f"H{index}") for index in range(10)])
    )
    assert values(report_df, "outcome_quality_quartile") == [
        1,
        1,
        1,
        2,
        2,
        2,
        3,
        3,
        4,
        4,
    ]


def test_rate_denominator_includes_null_results_and_means_are_rounded_once(spark):
    rows = [make_admission()] + [make_admission(test_results=None)] * 15
    rows += [make_admission(medication="Drug 2", bill=50)] + [
        make_admission(medication="Drug 2", bill=0)
    ] * 10_000
    report_df = medications.medication_outcomes(frame(spark, rows))
    assert values(report_df, "normal_rate_pct", "avg_billing") == [
        (D("100.0"), D("0.00")),
        (D("6.3"), D("100.00")),
    ]


def test_age_band_bounds(spark):
    bounds = {
        "0-17 (Pediatric)": (0, 17),
        "18-34 (Young Adult)": (18, 34),
        "35-54 (Middle Aged)": (35, 54),
        "55-74 (Senior)": (55, 74),
        "75+ (Elderly)": (75, -1),
    }
    band_by_age = {age: band for band, ages in bounds.items() for age in ages}
    report_df = conditions.age_gender_matrix(
        frame(spark, [make_admission(age=age, gender=str(age)) for age in band_by_age])
    )
    assert {
        int(age): band for age, band in values(report_df, "gender", "age_band")
    } == band_by_age


def test_concentration_flag_uses_rounded_percentage(spark):
    rows = []
    for blood_type, (cancer_count, total_count) in {
        "A+": (401, 2000),
        "B+": (501, 2500),
        "O+": (3, 20),
    }.items():
        rows += [
            make_admission(blood_type=blood_type, medical_condition="Cancer")
        ] * cancer_count
        rows += [make_admission(blood_type=blood_type)] * (total_count - cancer_count)
    report_df = conditions.blood_type_concentration(frame(spark, rows)).filter(
        "medical_condition = 'Cancer'"
    )
    assert values(report_df, "pct_within_blood_type", "concentration_flag") == [
        (D("20.1"), "HIGH CONCENTRATION"),
        (D("20.0"), "MODERATE"),
        (D("15.0"), "NORMAL"),
    ]


def test_readmission_window_is_1_to_30_days_inclusive(spark):
    rows = []
    for gap in (0, 1, 30, 31):
        rows.append(
            make_admission(name=f"Gap {gap}", hospital=f"From {gap:02d}", stay=2)
        )
        rows.append(
            make_admission(
                name=f"Gap {gap}", hospital="From 30", day=2 + gap, stay=None
            )
        )
    rates_df = readmissions.readmission_rates(frame(spark, rows)).orderBy("hospital")
    assert values(rates_df, "discharges", "readmitted", "readmitted_here") == [
        (1, 0, 0),
        (1, 1, 0),
        (1, 1, 1),
        (1, 0, 0),
    ]


def test_care_episodes_merge_only_overlapping_stays(spark):
    rows = [
        make_admission(0, 10),
        make_admission(2, 1),
        make_admission(10, 2, hospital="South"),
        make_admission(13, None),
    ]
    episodes_df = readmissions.care_episodes(frame(spark, rows)).orderBy(
        "episode_start"
    )
    assert values(episodes_df, "episode_end", "admissions", "hospitals") == [
        (date(2024, 1, 13), 3, 2),
        (date(2024, 1, 14), 1, 1),
    ]


def test_credits_are_classified_as_reversal_adjustment_or_unmatched(spark):
    matches_df = billing.negative_bill_matches(
        make_billing_df(spark, 100, 50, -100, -150, "-150.01")
    ).orderBy("credit_amount")
    assert values(matches_df, "verdict") == ["unmatched", "adjustment", "reversal"]


# The sort columns of each analysis; a minus sign means descending.
SORT_ORDERS = {
    "billing_anomalies": ["-z_score"],
    "risk_segments": ["-total_risk_score", "-billing_amount"],
    "doctor_scorecard": ["-total_patients"],
    "insurer_coverage": ["insurance_provider", "-total_billed"],
    "monthly_trend": ["admission_year", "admission_month"],
    "repeat_patients": ["-total_admissions", "-lifetime_billing"],
    "hospital_efficiency": ["-total_patients"],
    "medication_outcomes": ["medical_condition", "-normal_rate_pct"],
    "age_gender_matrix": ["age_band", "gender", "-patient_count"],
    "blood_type_concentration": ["blood_type", "-pct_within_blood_type"],
}


@pytest.mark.parametrize("name", ANALYSES)
def test_analysis_is_sorted_with_null_as_the_largest_value(spark, name):
    rows = (
        ANALYSES[name]
        .build(frame(spark, generate_edge_case_tables()["admissions"]))
        .collect()
    )
    expected = list(rows)
    for key in reversed(SORT_ORDERS[name]):
        column = key.lstrip("-")
        expected.sort(
            key=lambda row: (row[column] is None, row[column] or 0),
            reverse=key.startswith("-"),
        )
    assert len(rows) > 1 and rows == expected
