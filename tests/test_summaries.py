"""Tests for the dashboard reports and KPIs against hand-computed results for four admissions."""

from collections import Counter
from datetime import date
from decimal import Decimal as D

import pytest

from tests.support import make_admission, frame, values
from wardlight.plans import (
    billing,
    conditions,
    medications,
    overview,
    patients,
    providers,
    risk,
    trends,
)

ROWS = [
    make_admission(
        -1,
        stay=26,
        bill=300,
        age=80,
        admission_type="Emergency",
        test_results="Abnormal",
    ),
    make_admission(0, stay=3, bill="100.01"),
    make_admission(
        1,
        stay=None,
        bill=None,
        medical_condition="Cancer",
        medication=None,
        test_results=None,
    ),
    make_admission(
        60,
        stay=0,
        bill=-50,
        name="Pat Two",
        hospital="South",
        insurance_provider=None,
        medication="Drug 2",
    ),
]

EXPECTED = {
    overview.kpi_summary: [(4, 2, D("350.01"), D("116.67"), D("9.7"), 25)],
    risk.risk_distribution: [("CRITICAL", 1, 25), ("LOW RISK", 3, 75)],
    trends.monthly_revenue: [
        (date(2023, 12, 1), 1, 300, None, None),
        (date(2024, 1, 1), 2, D("100.01"), 100, D("-66.7")),
        (date(2024, 3, 1), 1, -50, -50, -150),
    ],
    medications.medication_outcome_mix: [
        ("Drug 1", "Abnormal", 1, 50),
        ("Drug 1", "Normal", 1, 50),
        ("Drug 2", "Normal", 1, 100),
        (None, None, 1, 100),
    ],
    providers.hospital_stay_cost: [
        ("North", 3, D("14.50"), D("13.79")),
        ("South", 1, 0, None),
    ],
    billing.insurer_billing: [("Payer 1", 3, D("400.01")), (None, 1, -50)],
    billing.negative_bills: [tuple(ROWS[3].values())],
    trends.yearly_emergency_share: [(2023, 1, 1, 100), (2024, 3, 0, 0)],
    patients.readmission_summary: [(3, "multiple", 1)],
    overview.group_leaders: [
        ("condition_by_demographic", "18-34 (Young Adult) / Female", "Asthma", 2),
        ("condition_by_demographic", "75+ (Elderly) / Female", "Asthma", 1),
        ("medication_by_condition", "Asthma", "Drug 2", 100),
        ("insurer_by_condition", "Asthma", "Payer 1", D("400.01")),
    ],
    conditions.condition_totals: [("Asthma", 3), ("Cancer", 1)],
}


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report_matches_expected_rows(spark, report):
    assert Counter(values(report(frame(spark, ROWS)))) == Counter(EXPECTED[report])
