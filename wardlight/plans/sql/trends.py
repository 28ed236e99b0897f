"""SQL queries for admission trends over time."""

from wardlight.functions.sql import (
    CENTS,
    MEAN_BILL,
    MONTH,
    STAY_DAYS,
    TOTAL_BILLED,
    count_type,
    count_where,
    percent,
)

_MONTHLY_TOTALS = f"""(
    SELECT {MONTH} AS month_start, count(*) AS n, sum({CENTS}) AS cents, {TOTAL_BILLED} AS total_billing,
           {MEAN_BILL} AS avg_billing, {count_type("Emergency")} AS emergency_admissions,
           lag(n) OVER (ORDER BY month_start) AS n_before, lag(cents) OVER (ORDER BY month_start) AS cents_before
    FROM admissions GROUP BY month_start)"""

MONTHLY_TREND = f"""
SELECT year(month_start)::INT AS admission_year, month(month_start)::INT AS admission_month,
       strftime(month_start, '%b') AS month_name, n AS total_admissions, total_billing, avg_billing,
       emergency_admissions, n_before AS prev_month_admissions,
       {percent("n - n_before", "n_before", 20)} AS mom_growth_pct
FROM {_MONTHLY_TOTALS}
"""

MONTHLY_REVENUE = f"""
SELECT month_start, n AS admissions, total_billing, {percent("n - n_before", "n_before", 20)} AS admissions_growth_pct,
       {percent("cents - cents_before", "cents_before", 20)} AS billing_growth_pct
FROM {_MONTHLY_TOTALS}
"""

YEARLY_EMERGENCY_SHARE = f"""
SELECT year(admission_date)::INT AS admission_year, count(*) AS admissions,
       {count_type("Emergency")} AS emergency_admissions, {percent("emergency_admissions")} AS emergency_pct
FROM admissions GROUP BY 1
"""

SEASONALITY_INDEX = f"""
SELECT medical_condition, admission_month::INT AS admission_month, {count_where("in_month")} AS admissions,
       {count_where("in_month AND admission_type = 'Emergency'")} AS emergency_admissions,
       {count_where("in_month")} / [31, 28.25, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][admission_month]
           / (count(*) / 365.25) AS seasonal_index
FROM (
    SELECT *, month(admission_date) = admission_month AS in_month
    FROM (SELECT *, unnest(range(1, 13)) AS admission_month FROM admissions))
GROUP BY medical_condition, admission_month
"""

ADMISSION_SPIKES = """
WITH days AS (SELECT medical_condition, admission_date, count(*) AS n FROM admissions GROUP BY ALL)
SELECT today.medical_condition, today.admission_date, today.n AS admissions,
       coalesce(sum(earlier.n), 0)::BIGINT AS prior_admissions, 28 * today.n / sum(earlier.n) AS spike_ratio
FROM days today LEFT JOIN days earlier
  ON earlier.medical_condition = today.medical_condition
 AND today.admission_date - earlier.admission_date BETWEEN 1 AND 28
GROUP BY 1, 2, 3 HAVING today.n >= 3 AND 14 * today.n >= prior_admissions
"""

MONTHLY_BED_CENSUS = f"""
WITH census AS (
    SELECT hospital, admission_date + nights::INT AS day, count(*) AS beds
    FROM (SELECT *, unnest(range({STAY_DAYS})) AS nights FROM admissions) GROUP BY ALL)
SELECT hospital, date_trunc('month', day)::DATE AS month_start, sum(beds)::BIGINT AS bed_days,
       max(beds) AS peak_census, first(day ORDER BY beds DESC, day) AS peak_date
FROM census GROUP BY ALL
"""
