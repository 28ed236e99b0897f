"""DuckDB reference queries for the expected output of the batch jobs. Tests compare the dry runs against them."""

from wardlight.functions.sql import (
    ALL_COLUMNS,
    LATEST_UPDATES,
    MEAN_BILL,
    MONTH,
    STAY_KEY_COLUMNS,
    TOTAL_BILLED,
    with_violations,
    cleaned_records,
    count_type,
    count_where,
    loadable_rows,
    null_if_missing,
    readable,
    nullify_missing_markers,
)
from wardlight.plans.sql import billing, clinical, patients, providers, trends
from wardlight.schema import RAW_COLUMNS, TEXT_COLUMNS

_CSV_DATA_LINES = r"(SELECT * FROM raw_csv_lines WHERE line_no > 1 AND regexp_matches(line_text, '[^ \t\n\v\f\r]'))"

_ANALYSES = {
    "billing_anomalies": (billing.BILLING_ANOMALIES, "age"),
    "risk_segments": (clinical.RISK_SEGMENTS, "total_risk_score"),
    "doctor_scorecard": (providers.DOCTOR_SCORECARD, "billing_rank"),
    "insurer_coverage": (billing.INSURER_COVERAGE, "emergency_count"),
    "monthly_trend": (trends.MONTHLY_TREND, "prev_month_admissions"),
    "repeat_patients": (patients.REPEAT_PATIENTS, "days_as_patient"),
    "hospital_efficiency": (providers.HOSPITAL_EFFICIENCY, "num_doctors"),
    "medication_outcomes": (clinical.MEDICATION_OUTCOMES, "normal_outcomes"),
    "age_gender_matrix": (clinical.AGE_GENDER_MATRIX, "patient_count"),
    "blood_type_concentration": (clinical.BLOOD_TYPE_CONCENTRATION, "observed_count"),
}

_NAMED_FIELDS = ", ".join(
    f"{null_if_missing(f'fields[{index}]')} AS {name}"
    for index, name in enumerate(RAW_COLUMNS, 1)
)

READ_RAW_CSV = f"""
SELECT file_id, {_NAMED_FIELDS}
FROM (
    SELECT file_id, list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END) AS fields
    FROM {_CSV_DATA_LINES})
WHERE len(fields) <= 15
"""

CLEAN_RAW_CSV = f"SELECT * FROM {cleaned_records(f'({READ_RAW_CSV})')}"

WRITE_CLEAN_CSV = f"SELECT * FROM {loadable_rows('admissions')}"

READ_CLEAN_CSV = f"""
SELECT * EXCLUDE (file_id) REPLACE (nullif(billing_amount, 'NaN'::DOUBLE) AS billing_amount)
FROM {nullify_missing_markers("clean_extract", TEXT_COLUMNS)}
"""

ENFORCE_SCHEMA = f"""
SELECT file_id, {STAY_KEY_COLUMNS}, unnest(broken)[1] AS column_name, unnest(broken)[2] AS violation
FROM {with_violations("clean_extract")}
"""

SCAN_TABLE = "SELECT * FROM admissions"

RECREATE_TABLE = f"SELECT * FROM {loadable_rows('clean_extract')}"

LOAD_CLEAN_CSV = (
    f"SELECT * FROM admissions UNION ALL SELECT * FROM {loadable_rows('clean_extract')}"
)

LOAD_FILES_ALL_OR_NOTHING = f"""
SELECT file_id, count(*) AS row_count, {count_where("len(broken) > 0")} AS bad_rows,
       CASE WHEN bad_rows = 0 THEN 'loaded' ELSE 'refused' END AS status,
       CASE WHEN bad_rows = 0 THEN count(*) ELSE 0 END AS rows_loaded,
       CASE WHEN bad_rows = 0 THEN {TOTAL_BILLED} END AS billed_loaded
FROM {with_violations("clean_extract")} GROUP BY file_id
"""

APPEND_NEW_ADMISSIONS = (
    f"SELECT * FROM {loadable_rows('clean_extract')} EXCEPT SELECT * FROM admissions"
)

REBUILD_ADMISSIONS_TABLE = f"SELECT * FROM {loadable_rows(f'({CLEAN_RAW_CSV})')}"

PUBLISH_ANALYSES = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count, coalesce(sum({column}), 0)::BIGINT AS control_total "
    f"FROM ({sql})"
    for name, (sql, column) in _ANALYSES.items()
)

RAW_CSV_TO_REPORTS = f"""
WITH admissions AS MATERIALIZED ({REBUILD_ADMISSIONS_TABLE}),
sizes AS (
    SELECT (SELECT count(*) FROM {_CSV_DATA_LINES}) AS records,
           (SELECT count(*) FROM {readable(f"({READ_RAW_CSV})")}) AS readable,
           (SELECT count(*) FROM ({CLEAN_RAW_CSV})) AS clean,
           (SELECT count(*) FROM admissions) AS stored)
SELECT unnest(['raw_records', 'clean_rejects', 'duplicates_removed', 'clean_rows', 'load_rejects', 'stored_rows'])
           AS item,
       unnest([records, records - readable, readable - clean, clean, clean - stored, stored]) AS row_count
FROM sizes
UNION ALL SELECT report, row_count FROM ({PUBLISH_ANALYSES})
"""

DASHBOARD_REFRESH = f"""
SELECT 'kpi_summary' AS panel, 'all' AS label, NULL AS series, admissions, total_billing AS measure
FROM ({clinical.KPI_SUMMARY})
UNION ALL SELECT 'risk_distribution', risk_tier, NULL, admissions, pct_of_total FROM ({clinical.RISK_DISTRIBUTION})
UNION ALL SELECT 'monthly_revenue', month_start::VARCHAR, NULL, admissions, total_billing
FROM ({trends.MONTHLY_REVENUE})
UNION ALL SELECT 'medication_outcome_mix', medication, test_results, admissions, pct_of_medication
FROM ({clinical.MEDICATION_OUTCOME_MIX})
UNION ALL SELECT 'hospital_stay_cost', hospital, NULL, admissions, billing_per_day FROM ({providers.HOSPITAL_STAY_COST})
UNION ALL SELECT 'insurer_billing', insurance_provider, NULL, admissions, total_billed FROM ({billing.INSURER_BILLING})
"""

UPSERT_ADMISSION_UPDATES = f"""
SELECT {ALL_COLUMNS} FROM admissions ANTI JOIN admission_updates USING ({STAY_KEY_COLUMNS})
UNION ALL SELECT {ALL_COLUMNS} FROM {LATEST_UPDATES} WHERE change_type <> 'void'
"""

REMOVE_DOUBLE_LOADS = f"""
SELECT {MONTH} AS month_start, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
       sum(copies * billing_amount)::DECIMAL(20,2) AS billed_before, {TOTAL_BILLED} AS billed_after
FROM (SELECT *, count(*) AS copies FROM admissions GROUP BY ALL) GROUP BY 1
"""

STAY_VERSION_HISTORY = f"""
SELECT update_id, {STAY_KEY_COLUMNS},
       row_number() OVER (PARTITION BY {STAY_KEY_COLUMNS} ORDER BY recorded_at, update_id)::INT AS version,
       recorded_at AS valid_from, valid_to, discharge_date, billing_amount, test_results
FROM (
    SELECT *, lead(recorded_at) OVER (PARTITION BY {STAY_KEY_COLUMNS} ORDER BY recorded_at, update_id) AS valid_to
    FROM (SELECT DISTINCT * FROM admission_updates))
WHERE change_type <> 'void'
"""

REFRESH_MONTHLY_SUMMARY = f"""
SELECT hospital, {MONTH} AS month_start, count(*) AS admissions, {count_type("Emergency")} AS emergency_admissions,
       {TOTAL_BILLED} AS total_billing, {MEAN_BILL} AS avg_billing
FROM ({LOAD_CLEAN_CSV}) GROUP BY 1, 2
"""

EXPIRE_TABLE_VERSIONS = f"""
WITH merged AS ({UPSERT_ADMISSION_UPDATES}),
versions AS (
    SELECT 1 AS version, count(*) AS n, {TOTAL_BILLED} AS billed FROM admissions
    UNION ALL SELECT 2, count(*), {TOTAL_BILLED} FROM merged
    UNION ALL SELECT 3, count(*), {TOTAL_BILLED} FROM (SELECT DISTINCT * FROM merged))
SELECT stage, version, version >= oldest AS readable,
       CASE WHEN readable THEN n END AS row_count, CASE WHEN readable THEN billed END AS total_billing
FROM (VALUES ('written', 1), ('expired', 2), ('dropped', 4)) stages(stage, oldest), versions
"""

MONTH_END_RESTATEMENTS = f"""
WITH feed AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS arrival FROM admission_updates),
closes AS (SELECT DISTINCT arrival AS close_month FROM feed UNION ALL SELECT '-infinity'::DATE),
known AS (
    SELECT * FROM closes JOIN feed ON arrival <= close_month
    QUALIFY row_number() OVER (PARTITION BY close_month, {STAY_KEY_COLUMNS} ORDER BY recorded_at DESC, update_id DESC) = 1),
states AS (
    SELECT close_month, hospital, {MONTH} AS month_start, 1 AS n, billing_amount
    FROM (SELECT * FROM closes, admissions) ANTI JOIN known USING (close_month, {STAY_KEY_COLUMNS})
    UNION ALL SELECT close_month, hospital, {MONTH}, 1, billing_amount FROM known WHERE change_type <> 'void'
    UNION ALL SELECT close_month, hospital, {MONTH}, 0, 0 FROM closes, feed)
SELECT close_month, hospital, month_start,
       lag(n) OVER along AS admissions_before, n AS admissions_after,
       lag(billed) OVER along AS billed_before, billed AS billed_after
FROM (
    SELECT close_month, hospital, month_start, sum(n)::BIGINT AS n,
           coalesce(sum(billing_amount), 0)::DECIMAL(20,2) AS billed
    FROM states GROUP BY ALL)
WINDOW along AS (PARTITION BY hospital, month_start ORDER BY close_month)
QUALIFY admissions_before <> admissions_after OR billed_before <> billed_after
"""
