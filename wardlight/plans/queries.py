"""Report entry points that take a dataset directory. See the underlying plans for the exact business rules."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.plans import (
    anomalies,
    billing,
    cleaning,
    conditions,
    estimates,
    identity,
    medications,
    networks,
    overview,
    patients,
    providers,
    quality,
    readmissions,
    risk,
    trends,
    updates,
)
from wardlight.schema import DATE_COLUMNS, TEXT_COLUMNS
from wardlight.sources.dataset import read_admissions, read_table


def billing_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bills more than two standard deviations above their peer group mean as possible overbilling."""
    return anomalies.billing_anomalies(read_admissions(spark, data_dir))


def anomalies_by_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate billing anomalies by hospital."""
    return anomalies.anomalies_by_hospital(read_admissions(spark, data_dir))


def robust_billing_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high and low billing outliers using each peer group's interquartile range (IQR)."""
    return anomalies.robust_billing_outliers(read_admissions(spark, data_dir))


def insurer_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billing statistics and admission type counts per insurer and condition."""
    return billing.insurer_coverage(read_admissions(spark, data_dir))


def insurer_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the admission count and total billed per insurer."""
    return billing.insurer_billing(read_admissions(spark, data_dir))


def billing_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, 90th and 99th percentile bill per insurer and condition."""
    return billing.billing_percentiles(read_admissions(spark, data_dir))


def negative_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admissions with a negative billing amount."""
    return billing.negative_bills(read_admissions(spark, data_dir))


def negative_bill_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each negative bill as a reversal, an adjustment or unmatched, based on charges for the same stay."""
    return billing.negative_bill_matches(read_admissions(spark, data_dir))


def billing_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute totals and distinct patient counts for every combination of the dashboard's four filters."""
    return billing.billing_cube(read_admissions(spark, data_dir))


def patient_cost_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient cost decile's share of total billing."""
    return billing.patient_cost_deciles(read_admissions(spark, data_dir))


def risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each admission a risk score from 0 to 10 and a risk tier."""
    return risk.risk_segments(read_admissions(spark, data_dir))


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of admissions across risk tiers."""
    return risk.risk_distribution(read_admissions(spark, data_dir))


def critical_tier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down critical-tier admissions by combination of risk component scores."""
    return risk.critical_tier_profile(read_admissions(spark, data_dir))


def doctor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each doctor's volume, revenue, length of stay and outcomes, with overall volume and billing ranks."""
    return providers.doctor_scorecard(read_admissions(spark, data_dir))


def hospital_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's length of stay, daily billing and outcomes, with its quartiles among all hospitals."""
    return providers.hospital_efficiency(read_admissions(spark, data_dir))


def hospital_stay_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's mean length of stay and billing per day."""
    return providers.hospital_stay_cost(read_admissions(spark, data_dir))


def top_doctors_per_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's three highest-billing doctors."""
    return providers.top_doctors_per_hospital(read_admissions(spark, data_dir))


def case_mix_adjusted_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hospital's observed bed days and billing with the values expected for its case mix."""
    return providers.case_mix_adjusted_hospitals(read_admissions(spark, data_dir))


def risk_adjusted_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each doctor's abnormal result count with the count expected for their case mix."""
    return providers.risk_adjusted_doctors(read_admissions(spark, data_dir))


def provider_billing_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hospital and doctor effects on billing, each controlling for the other."""
    return providers.provider_billing_effects(read_admissions(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admissions and billing per month, with the growth in admissions."""
    return trends.monthly_trend(read_admissions(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admissions and revenue per month, with the growth in both."""
    return trends.monthly_revenue(read_admissions(spark, data_dir))


def yearly_emergency_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of emergency admissions per year."""
    return trends.yearly_emergency_share(read_admissions(spark, data_dir))


def seasonality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the admissions seasonality index per condition and calendar month, where 1 is average."""
    return trends.seasonality_index(read_admissions(spark, data_dir))


def admission_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a condition's admissions were at least twice their trailing mean as possible outbreaks."""
    return trends.admission_spikes(read_admissions(spark, data_dir))


def monthly_bed_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's bed days and peak occupancy day per month, for capacity planning."""
    return trends.monthly_bed_census(read_admissions(spark, data_dir))


def condition_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions per condition."""
    return conditions.condition_totals(read_admissions(spark, data_dir))


def age_gender_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize admissions and outcomes by age band, gender and condition."""
    return conditions.age_gender_matrix(read_admissions(spark, data_dir))


def blood_type_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each condition's share of a blood type's admissions and flag high concentrations."""
    return conditions.blood_type_concentration(read_admissions(spark, data_dir))


def blood_type_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between blood type and condition."""
    return conditions.blood_type_chi_square(read_admissions(spark, data_dir))


def medication_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize test results, billing and length of stay per medication and condition."""
    return medications.medication_outcomes(read_admissions(spark, data_dir))


def medication_outcome_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of test results for each medication."""
    return medications.medication_outcome_mix(read_admissions(spark, data_dir))


def medication_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each medication's normal result rate differs significantly from that of the alternatives."""
    return medications.medication_significance(read_admissions(spark, data_dir))


def medication_effect_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate medication effects on the normal result rate among comparable patients, with confidence intervals."""
    return medications.medication_effect_estimates(read_admissions(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs as a single row."""
    return overview.kpi_summary(read_admissions(spark, data_dir))


def group_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top condition per demographic, and the top medication and insurer per condition."""
    return overview.group_leaders(read_admissions(spark, data_dir))


def repeat_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize conditions, medications and billing for each patient admitted more than once."""
    return patients.repeat_patients(read_admissions(spark, data_dir))


def readmission_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repeat patients by number of admissions and whether all were for the same condition."""
    return patients.readmission_summary(read_admissions(spark, data_dir))


def comorbidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of conditions that co-occur in the same patients."""
    return patients.comorbidity_pairs(read_admissions(spark, data_dir))


def condition_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count condition transitions between a patient's consecutive visits, with the mean gap in days."""
    return patients.condition_transitions(read_admissions(spark, data_dir))


def frequent_treatment_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of conditions and medications among repeat patients."""
    return patients.frequent_treatment_sets(read_admissions(spark, data_dir))


def readmission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hospital's 30-day readmission rate."""
    return readmissions.readmission_rates(read_admissions(spark, data_dir))


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each patient's overlapping stays and transfers into episodes of care."""
    return readmissions.care_episodes(read_admissions(spark, data_dir))


def name_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names stored with multiple spellings, which fragment a patient's history."""
    return identity.name_variant_groups(read_admissions(spark, data_dir))


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each combination of name, gender and blood type to a probable patient identity."""
    return identity.patient_identity_clusters(read_admissions(spark, data_dir))


def similar_patient_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar names within each hospital for manual review as possible duplicate patients."""
    return identity.similar_patient_names(read_admissions(spark, data_dir))


def hospital_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of hospitals linked by shared doctors."""
    return networks.hospital_networks(read_admissions(spark, data_dir))


def hospital_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each hospital's centrality in the flow graph of returning patients."""
    return networks.hospital_flow_rank(read_admissions(spark, data_dir))


def referral_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of hospitals that mostly exchange patients with each other."""
    return networks.referral_communities(read_admissions(spark, data_dir))


def approx_billing_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hospital's approximate median, 90th and 99th percentile bill."""
    return estimates.approx_billing_quantiles(read_admissions(spark, data_dir))


def approx_busiest_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find doctors and hospitals with a large share of all admissions (heavy hitters), with estimated counts."""
    return estimates.approx_busiest_providers(read_admissions(spark, data_dir))


def approx_doctor_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each doctor's approximate percentile rank by mean bill."""
    return estimates.approx_doctor_percentiles(read_admissions(spark, data_dir))


def implausible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored values that satisfy the table constraints but fail plausibility checks."""
    return quality.implausible_values(read_admissions(spark, data_dir))


def near_duplicate_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stays stored in conflicting versions, which exact deduplication misses."""
    return quality.near_duplicate_admissions(read_admissions(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each clean file awaiting load against the stored admissions table."""
    return quality.load_reconciliation(
        read_table(spark, data_dir, "clean_extract"), read_admissions(spark, data_dir)
    )


def feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving and duplicate updates per hospital."""
    return updates.feed_delays(read_table(spark, data_dir, "admission_updates"))


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize validation failures in each raw file by column and violation."""
    return quality.rejection_summary(_read_raw_admissions(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column's missing values, cardinality and value lengths for review before loading."""
    return quality.raw_column_profile(_read_raw_admissions(spark, data_dir))


def raw_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of raw records that cleaning would treat as duplicates."""
    return quality.raw_duplicate_groups(_read_raw_admissions(spark, data_dir))


def cast_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each raw record's age, billing amount and dates, and list the fields that fail."""
    return cleaning.cast_raw_fields(_read_raw_admissions(spark, data_dir))


def clean_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full cleaning pipeline on the raw records and return the accepted rows."""
    return cleaning.clean_admissions(_read_raw_admissions(spark, data_dir)).accepted


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the room number column from the raw records."""
    return cleaning.drop_columns(_read_raw_admissions(spark, data_dir))


def cast_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing-value markers in the raw text columns with nulls, leaving other values unchanged."""
    return cleaning.nullify_missing_markers(
        _read_raw_admissions(spark, data_dir)
    ).select("row_id", *TEXT_COLUMNS)


def cast_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw ages to integers, keeping the original text of unparseable values."""
    return cleaning.cast_integer(
        _read_raw_admissions(spark, data_dir).select("row_id", "age")
    )


def cast_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw billing amounts to floats without rounding, keeping the original text of unparseable values."""
    return cleaning.cast_float(
        _read_raw_admissions(spark, data_dir).select("row_id", "billing_amount")
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw date columns, keeping the original text of unparseable values."""
    return cleaning.parse_dates(
        _read_raw_admissions(spark, data_dir).select("row_id", *DATE_COLUMNS)
    )


def dedupe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows with exact duplicates removed."""
    return cleaning.dedupe_rows(read_admissions(spark, data_dir))


def _read_raw_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_admissions")
