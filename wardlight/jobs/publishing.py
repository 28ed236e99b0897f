"""Publish the ten standard analyses and the six dashboard panels, each set from a single table snapshot."""

from collections.abc import Callable, Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.plans import (
    anomalies,
    billing,
    conditions,
    medications,
    overview,
    patients,
    providers,
    risk,
    trends,
)
from wardlight.schema import TOTAL_TYPE
from wardlight.sources import catalog, editions


class Analysis(NamedTuple):
    """A report and the integer column summed as its control total, which recipients use to verify their copy."""

    build: Callable[[DataFrame], DataFrame]
    control_column: str


class Panel(NamedTuple):
    """A dashboard table and the columns that supply its chart's values, categories and series."""

    build: Callable[[DataFrame], DataFrame]
    measure: str
    label: str | None = None
    series: str | None = None


ANALYSES = {
    "doctor_scorecard": Analysis(providers.doctor_scorecard, "billing_rank"),
    "hospital_efficiency": Analysis(providers.hospital_efficiency, "num_doctors"),
    "billing_anomalies": Analysis(anomalies.billing_anomalies, "age"),
    "repeat_patients": Analysis(patients.repeat_patients, "days_as_patient"),
    "risk_segments": Analysis(risk.risk_segments, "total_risk_score"),
    "insurer_coverage": Analysis(billing.insurer_coverage, "emergency_count"),
    "monthly_trend": Analysis(trends.monthly_trend, "prev_month_admissions"),
    "medication_outcomes": Analysis(medications.medication_outcomes, "normal_outcomes"),
    "age_gender_matrix": Analysis(conditions.age_gender_matrix, "patient_count"),
    "blood_type_concentration": Analysis(
        conditions.blood_type_concentration, "observed_count"
    ),
}

PANELS = {
    "kpi_summary": Panel(overview.kpi_summary, "total_billing"),
    "risk_distribution": Panel(risk.risk_distribution, "pct_of_total", "risk_tier"),
    "monthly_revenue": Panel(trends.monthly_revenue, "total_billing", "month_start"),
    "medication_outcome_mix": Panel(
        medications.medication_outcome_mix,
        "pct_of_medication",
        "medication",
        "test_results",
    ),
    "hospital_stay_cost": Panel(
        providers.hospital_stay_cost, "billing_per_day", "hospital"
    ),
    "insurer_billing": Panel(
        billing.insurer_billing, "total_billed", "insurance_provider"
    ),
}


def write_reports(
    admissions_df: DataFrame, reports: Mapping[str, Analysis | Panel], output_path: str
) -> dict[str, DataFrame]:
    """Publish `reports` to `output_path`, replacing the previous versions only after all writes complete."""
    builders = {
        name: partial(report.build, admissions_df) for name, report in reports.items()
    }
    return editions.publish_tables(admissions_df.sparkSession, output_path, builders)


def publish_analyses(spark: SparkSession, table: str, output_path: str) -> DataFrame:
    """Write all ten analyses of the stored `table` to `output_path`, and return their control totals."""
    return control_totals(
        write_reports(catalog.scan_table(spark, table), ANALYSES, output_path)
    )


def refresh_dashboard(spark: SparkSession, table: str, output_path: str) -> DataFrame:
    """Write all six panels of the stored `table` to `output_path`, and return their chart points."""
    return chart_points(
        write_reports(catalog.scan_table(spark, table), PANELS, output_path)
    )


def control_totals(report_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return (report, row_count, control_total) for each published analysis, including empty ones."""

    def compute_totals(name: str) -> DataFrame:
        return report_dfs[name].agg(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            F.coalesce(F.sum(ANALYSES[name].control_column), F.lit(0)).alias(
                "control_total"
            ),
        )

    return reduce(DataFrame.union, map(compute_totals, report_dfs))


def chart_points(panel_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the published panels into a common schema: (panel, label, series, admissions, measure)."""

    def select_points(name: str) -> DataFrame:
        panel = PANELS[name]
        return panel_dfs[name].select(
            F.lit(name).alias("panel"),
            (F.col(panel.label) if panel.label else F.lit("all"))
            .cast("string")
            .alias("label"),
            (F.col(panel.series) if panel.series else F.lit(None))
            .cast("string")
            .alias("series"),
            "admissions",
            F.col(panel.measure).cast(TOTAL_TYPE).alias("measure"),
        )

    return reduce(DataFrame.union, map(select_points, panel_dfs))
