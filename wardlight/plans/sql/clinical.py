"""Reference queries for risk tiers, conditions, medications and KPIs."""

from wardlight.functions.sql import (
    ABNORMAL_RATE,
    AGE_BAND,
    MEAN_BILL,
    RISK_COMPONENTS,
    RISK_TIER,
    STAY_DAYS,
    TOTAL_BILLED,
    count_result,
    mean_stay,
    percent,
)

RISK_SEGMENTS = f"""
SELECT name, age, medical_condition, admission_type, test_results, {STAY_DAYS}::INT AS length_of_stay,
       billing_amount, total_risk_score, {RISK_TIER} AS risk_tier
FROM (SELECT *, {RISK_COMPONENTS} FROM admissions)
"""

RISK_DISTRIBUTION = f"""
SELECT risk_tier, count(*) AS admissions, {percent("count(*)", "sum(count(*)) OVER ()")} AS pct_of_total
FROM ({RISK_SEGMENTS}) GROUP BY risk_tier
"""

CRITICAL_TIER_PROFILE = f"""
SELECT age_score, los_score, test_score, admission_score, count(*) AS admissions,
       {percent("count(*)", "sum(count(*)) OVER ()")} AS pct_of_critical, {MEAN_BILL} AS avg_billing
FROM (SELECT *, {RISK_COMPONENTS} FROM admissions) WHERE total_risk_score >= 8 GROUP BY 1, 2, 3, 4
"""

CONDITION_TOTALS = "SELECT medical_condition, count(*) AS total_condition_patients FROM admissions GROUP BY ALL"

AGE_GENDER_MATRIX = f"""
SELECT age_band, gender, medical_condition, count(*) AS patient_count, {MEAN_BILL} AS avg_billing,
       {mean_stay(1)} AS avg_los_days, {ABNORMAL_RATE} AS abnormal_rate_pct,
       {percent("count(*)", "max(demographic)")} AS pct_of_demographic
FROM (SELECT *, {AGE_BAND} AS age_band, count(*) OVER (PARTITION BY age_band, gender) AS demographic FROM admissions)
GROUP BY ALL
"""

BLOOD_TYPE_CONCENTRATION = f"""
SELECT blood_type, medical_condition, count(*) AS observed_count,
       {percent("count(*)", "max(same_type)")} AS pct_within_blood_type,
       {MEAN_BILL} AS avg_billing, {ABNORMAL_RATE} AS abnormal_rate_pct,
       CASE WHEN pct_within_blood_type > 20 THEN 'HIGH CONCENTRATION' WHEN pct_within_blood_type > 15 THEN 'MODERATE'
            ELSE 'NORMAL' END AS concentration_flag
FROM (SELECT *, count(*) OVER (PARTITION BY blood_type) AS same_type FROM admissions) GROUP BY 1, 2
"""

BLOOD_TYPE_CHI_SQUARE = """
WITH margins AS (
    SELECT blood_type, count(*) AS row_total,
           unnest((SELECT list(DISTINCT medical_condition) FROM admissions)) AS medical_condition
    FROM admissions GROUP BY blood_type),
cells AS (
    SELECT blood_type, medical_condition, count(name) AS observed,
           row_total * sum(observed) OVER (PARTITION BY medical_condition) / sum(observed) OVER () AS expected
    FROM margins NATURAL LEFT JOIN admissions GROUP BY blood_type, medical_condition, row_total)
SELECT *, sum((observed - expected) ^ 2 / expected) OVER () AS chi_square,
       (count(DISTINCT blood_type) OVER () - 1) * (count(DISTINCT medical_condition) OVER () - 1) AS degrees_of_freedom,
       sqrt(chi_square / sum(observed) OVER ()
            / nullif(least(count(DISTINCT blood_type) OVER (), count(DISTINCT medical_condition) OVER ()) - 1, 0))
           AS cramers_v
FROM cells
"""

MEDICATION_OUTCOMES = f"""
SELECT medication, medical_condition, count(*) AS total_prescriptions, {count_result("Normal")} AS normal_outcomes,
       {count_result("Abnormal")} AS abnormal_outcomes, {count_result("Inconclusive")} AS inconclusive_outcomes,
       {percent("normal_outcomes")} AS normal_rate_pct, {MEAN_BILL} AS avg_billing, {mean_stay(1)} AS avg_los_days
FROM admissions GROUP BY 1, 2
"""

MEDICATION_OUTCOME_MIX = f"""
SELECT medication, test_results, count(*) AS admissions,
       {percent("count(*)", "sum(count(*)) OVER (PARTITION BY medication)")} AS pct_of_medication
FROM admissions GROUP BY 1, 2
"""

MEDICATION_SIGNIFICANCE = f"""
WITH cells AS (
    SELECT medical_condition, medication, count(*) AS n1, {count_result("Normal")} AS x1,
           sum(n1) OVER same - n1 AS n2, sum(x1) OVER same - x1 AS x2, (x1 + x2) / (n1 + n2) AS p
    FROM admissions WHERE medication IS NOT NULL GROUP BY 1, 2 WINDOW same AS (PARTITION BY medical_condition))
SELECT medical_condition, medication, n1 AS prescriptions, x1 / n1 AS normal_rate, n2::BIGINT AS other_prescriptions,
       x2 / nullif(n2, 0) AS other_normal_rate,
       CASE WHEN n2 > 0 AND p > 0 AND p < 1 THEN (x1 / n1 - x2 / n2) / sqrt(p * (1 - p) * (1 / n1 + 1 / n2)) END
           AS z_score,
       coalesce(abs(z_score) > 1.96, false) AS significant
FROM cells
"""

KPI_SUMMARY = f"""
SELECT count(*) AS admissions, count(DISTINCT name) AS distinct_patients, {TOTAL_BILLED} AS total_billing,
       {MEAN_BILL} AS avg_billing, {mean_stay(1)} AS avg_los_days, {ABNORMAL_RATE} AS abnormal_rate_pct
FROM admissions
"""

GROUP_LEADERS = f"""
SELECT * FROM (
    SELECT 'condition_by_demographic' AS board, age_band || ' / ' || gender AS group_label,
           medical_condition AS leader, patient_count::DECIMAL(20,2) AS measure
    FROM ({AGE_GENDER_MATRIX})
    UNION ALL
    SELECT 'medication_by_condition', medical_condition, medication, normal_rate_pct FROM ({MEDICATION_OUTCOMES})
    UNION ALL
    SELECT 'insurer_by_condition', medical_condition, insurance_provider, {TOTAL_BILLED} FROM admissions GROUP BY ALL)
WHERE leader IS NOT NULL QUALIFY measure = max(measure) OVER (PARTITION BY board, group_label)
"""
