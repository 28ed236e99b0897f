"""Reference queries for billing anomalies, insurers, credits and totals."""

from wardlight.functions.sql import (
    CENTS,
    MEAN_BILL,
    STAY_KEY_COLUMNS,
    TOTAL_BILLED,
    count_type,
    count_where,
    percent,
)

PEER_STATISTICS = f"""(
    SELECT medical_condition, admission_type, {MEAN_BILL} AS condition_avg, avg(billing_amount) AS mean,
           count(billing_amount)::HUGEINT AS n, sum({CENTS}) AS total,
           n * sum({CENTS} * {CENTS}) - total * total AS scatter, sqrt(scatter / (n * (n - 1))) / 100 AS deviation
    FROM admissions GROUP BY medical_condition, admission_type)"""

IS_ANOMALY = f"scatter > 0 AND (n * {CENTS} - total) * abs(n * {CENTS} - total) * (n - 1) > 4 * n * scatter"

BILLING_ANOMALIES = f"""
SELECT name, age, medical_condition, admission_type, insurance_provider, billing_amount, condition_avg,
       deviation::DECIMAL(12,2) AS condition_stddev, ((billing_amount - mean) / deviation)::DECIMAL(12,2) AS z_score,
       'BILLING ANOMALY' AS flag
FROM admissions NATURAL JOIN {PEER_STATISTICS} WHERE {IS_ANOMALY}
"""

ANOMALIES_BY_HOSPITAL = f"""
SELECT hospital, count(billing_amount) AS billed_admissions, {count_where("anomalous")} AS anomalies,
       {percent("anomalies", "billed_admissions")} AS anomaly_rate_pct,
       count(DISTINCT CASE WHEN anomalous THEN doctor END) AS doctors_involved,
       sum(CASE WHEN anomalous THEN billing_amount - mean END) AS excess_billing
FROM (SELECT *, {IS_ANOMALY} AS anomalous FROM admissions NATURAL JOIN {PEER_STATISTICS})
GROUP BY hospital HAVING anomalies > 0
"""

ROBUST_BILLING_OUTLIERS = f"""
WITH quartiles AS (
    SELECT medical_condition, admission_type, list(billing_amount ORDER BY billing_amount) AS bills,
           bills[ceil(len(bills) / 4)::INT] AS q1, bills[ceil(3 * len(bills) / 4)::INT] AS q3
    FROM admissions WHERE billing_amount IS NOT NULL GROUP BY medical_condition, admission_type)
SELECT {STAY_KEY_COLUMNS}, medical_condition, admission_type, billing_amount, q1, q3,
       CASE WHEN billing_amount > q3 THEN 'HIGH' ELSE 'LOW' END AS side
FROM admissions NATURAL JOIN quartiles
WHERE billing_amount NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
"""

INSURER_COVERAGE = f"""
SELECT insurance_provider, medical_condition, count(*) AS patient_count, {MEAN_BILL} AS avg_billing,
       min(billing_amount) AS min_billing, max(billing_amount) AS max_billing, {TOTAL_BILLED} AS total_billed,
       {count_type("Emergency")} AS emergency_count, {count_type("Elective")} AS elective_count,
       {count_type("Urgent")} AS urgent_count
FROM admissions GROUP BY ALL
"""

INSURER_BILLING = f"""
SELECT insurance_provider, count(*) AS admissions, {TOTAL_BILLED} AS total_billed FROM admissions GROUP BY ALL
"""

BILLING_PERCENTILES = """
SELECT insurance_provider, medical_condition, count(*) AS bills, quantile_cont(billing_amount::DOUBLE, 0.5) AS p50,
       quantile_cont(billing_amount::DOUBLE, 0.9) AS p90, quantile_cont(billing_amount::DOUBLE, 0.99) AS p99
FROM admissions WHERE billing_amount IS NOT NULL GROUP BY ALL
"""

NEGATIVE_BILLS = "SELECT * FROM admissions WHERE billing_amount < 0"

NEGATIVE_BILL_MATCHES = f"""
WITH credits AS (
    SELECT {STAY_KEY_COLUMNS}, billing_amount AS credit_amount, count(*) AS credit_rows
    FROM admissions WHERE billing_amount < 0 GROUP BY ALL)
SELECT {STAY_KEY_COLUMNS}, credit_amount, credit_rows, count(billing_amount) AS charge_rows, {TOTAL_BILLED} AS charged_total,
       CASE WHEN bool_or(billing_amount = -credit_amount) THEN 'reversal'
            WHEN charged_total >= -credit_amount THEN 'adjustment' ELSE 'unmatched' END AS verdict
FROM credits LEFT JOIN (SELECT * FROM admissions WHERE billing_amount > 0) USING ({STAY_KEY_COLUMNS})
GROUP BY {STAY_KEY_COLUMNS}, credit_amount, credit_rows
"""

BILLING_CUBE = f"""
SELECT grouping(admission_year, insurance_provider, medical_condition, admission_type)::INT AS rolled_up,
       admission_year, insurance_provider, medical_condition, admission_type,
       count(*) AS admissions, count(DISTINCT name) AS patients, {TOTAL_BILLED} AS total_billed
FROM (SELECT *, year(admission_date)::INT AS admission_year FROM admissions)
GROUP BY CUBE (admission_year, insurance_provider, medical_condition, admission_type) HAVING count(*) > 0
"""

PATIENT_COST_DECILES = f"""
WITH patients AS (
    SELECT {TOTAL_BILLED} AS billing_amount, ntile(10) OVER (ORDER BY sum(billing_amount) DESC)::INT AS decile
    FROM admissions WHERE billing_amount IS NOT NULL GROUP BY name)
SELECT decile, count(*) AS patients, min(billing_amount) AS min_billing, max(billing_amount) AS max_billing,
       {TOTAL_BILLED} AS total_billing, {percent(f"sum({CENTS})", f"sum(sum({CENTS})) OVER ()", 20)} AS pct_of_billing
FROM patients GROUP BY decile
"""
