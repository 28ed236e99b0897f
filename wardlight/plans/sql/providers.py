"""Reference queries for doctors, hospitals and hospital networks."""

from wardlight.functions.sql import (
    ABNORMAL_RATE,
    AGE_BAND,
    BILLING_PER_DAY,
    CENTS,
    MEAN_BILL,
    STAY_DAYS,
    TOTAL_BILLED,
    count_result,
    count_type,
    mean_stay,
)

DOCTOR_SCORECARD = f"""
SELECT doctor, count(*) AS total_patients, {MEAN_BILL} AS avg_billing_per_patient, {TOTAL_BILLED} AS total_revenue_generated,
       {mean_stay(1)} AS avg_length_of_stay_days, {count_result("Normal")} AS normal_results,
       {count_result("Abnormal")} AS abnormal_results, {count_result("Inconclusive")} AS inconclusive_results,
       {ABNORMAL_RATE} AS abnormal_rate_pct, {count_type("Emergency")} AS emergency_cases,
       rank() OVER (ORDER BY -count(*)) AS volume_rank,
       rank() OVER (ORDER BY -sum({CENTS}) * {10**18} // count(billing_amount) NULLS FIRST) AS billing_rank
FROM admissions GROUP BY doctor
"""

HOSPITAL_EFFICIENCY = f"""
SELECT hospital, count(*) AS total_patients, {mean_stay(2)} AS avg_los_days, {MEAN_BILL} AS avg_billing,
       {BILLING_PER_DAY} AS billing_per_day, {ABNORMAL_RATE} AS abnormal_rate_pct,
       count(DISTINCT doctor) AS num_doctors,
       ntile(4) OVER (ORDER BY avg_los_days NULLS LAST, hospital)::INT AS los_efficiency_quartile,
       ntile(4) OVER (ORDER BY abnormal_rate_pct, hospital)::INT AS outcome_quality_quartile
FROM admissions GROUP BY hospital
"""

HOSPITAL_STAY_COST = f"""
SELECT hospital, count(*) AS admissions, {mean_stay(2)} AS avg_los_days, {BILLING_PER_DAY} AS billing_per_day
FROM admissions GROUP BY hospital
"""

TOP_DOCTORS_PER_HOSPITAL = f"""
SELECT hospital, doctor, count(*) AS admissions, {TOTAL_BILLED} AS revenue,
       rank() OVER (PARTITION BY hospital ORDER BY revenue DESC)::INT AS revenue_rank
FROM admissions GROUP BY hospital, doctor HAVING revenue IS NOT NULL QUALIFY revenue_rank <= 3
"""

CASE_MIX_ADJUSTED_HOSPITALS = f"""
WITH cases AS (
    SELECT *, avg({STAY_DAYS}) OVER mix AS usual_days, avg(billing_amount) OVER mix AS usual_bill
    FROM admissions WHERE billing_amount > 0 AND {STAY_DAYS} >= 0
    WINDOW mix AS (PARTITION BY medical_condition, admission_type, {AGE_BAND}))
SELECT hospital, count(*) AS cases, sum({STAY_DAYS})::BIGINT AS observed_days, sum(usual_days) AS expected_days,
       observed_days / nullif(expected_days, 0) AS stay_ratio, {TOTAL_BILLED} AS observed_billing,
       sum(usual_bill) AS expected_billing, observed_billing / expected_billing AS billing_ratio
FROM cases GROUP BY hospital
"""

RISK_ADJUSTED_DOCTORS = f"""
WITH cases AS (
    SELECT *, {count_result("Abnormal")} OVER mix / count(*) OVER mix AS p FROM admissions
    WINDOW mix AS (PARTITION BY medical_condition, admission_type, {AGE_BAND}))
SELECT doctor, count(*) AS cases, {count_result("Abnormal")} AS observed_abnormal, sum(p) AS expected_abnormal,
       sqrt(sum(p * (1 - p))) AS std_error,
       CASE WHEN abs(observed_abnormal - expected_abnormal) <= 1.96 * std_error THEN 'as expected'
            WHEN observed_abnormal > expected_abnormal THEN 'worse' ELSE 'better' END AS verdict
FROM cases GROUP BY doctor
"""

HOSPITAL_NETWORKS = """
WITH RECURSIVE practices AS (SELECT DISTINCT doctor, hospital FROM admissions),
links AS (SELECT DISTINCT a.hospital, b.hospital AS other FROM practices a JOIN practices b USING (doctor)),
labels (hospital, network) USING KEY (hospital) AS (
    SELECT DISTINCT hospital, hospital FROM practices
    UNION ALL
    SELECT links.other, min(labels.network)
    FROM labels JOIN links USING (hospital) JOIN recurring.labels known ON known.hospital = links.other
    WHERE labels.network < known.network GROUP BY links.other),
networks AS (
    SELECT network, count(DISTINCT hospital) AS network_hospitals, count(DISTINCT doctor) AS network_doctors,
           count(*) AS network_admissions
    FROM admissions JOIN labels USING (hospital) GROUP BY network)
SELECT * FROM labels JOIN networks USING (network)
"""
