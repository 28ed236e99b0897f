"""DuckDB reference queries over the full input. Tests compare their results with the streaming jobs' final output."""

from wardlight.functions.sql import (
    ALL_COLUMNS,
    LATEST_UPDATES,
    MONTH,
    RISK_COMPONENTS,
    STAY_KEY_COLUMNS,
    TOTAL_BILLED,
    count_type,
    loadable_rows,
    percent,
)
from wardlight.plans.sql.billing import IS_ANOMALY, PEER_STATISTICS
from wardlight.plans.sql.quality import CLEAN_ADMISSIONS

CLEAN_AND_LOAD = f"SELECT * FROM {loadable_rows(f'({CLEAN_ADMISSIONS})')}"

CURRENT_STAYS = (
    f"SELECT update_id, {ALL_COLUMNS} FROM {LATEST_UPDATES} WHERE change_type <> 'void'"
)

MONTHLY_REVENUE = f"""
SELECT {MONTH} AS month_start, insurance_provider, count(*) AS admissions,
       {count_type("Emergency")} AS emergency_admissions, {TOTAL_BILLED} AS total_billing
FROM ({CURRENT_STAYS}) GROUP BY 1, 2
"""

OPEN_STAYS = f"""
SELECT hospital, count(*) AS open_stays,
       min(admission_date) AS oldest_admission, max(admission_date) AS newest_admission
FROM (
    SELECT {STAY_KEY_COLUMNS} FROM ({CURRENT_STAYS}) WHERE discharge_date IS NULL
    UNION ALL
    SELECT {STAY_KEY_COLUMNS} FROM admissions ANTI JOIN admission_updates USING ({STAY_KEY_COLUMNS})
    GROUP BY {STAY_KEY_COLUMNS} HAVING max(discharge_date) IS NULL)
GROUP BY hospital
"""

EMERGENCY_WINDOWS = f"""
SELECT make_timestamp(epoch_us(recorded_at))::DATE - days_back::INT AS window_start, medical_condition,
       count(*) AS admissions, {count_type("Emergency")} AS emergency_admissions,
       {percent("emergency_admissions")} AS emergency_pct
FROM (SELECT DISTINCT *, unnest(range(7)) AS days_back FROM admission_updates WHERE change_type = 'admit') GROUP BY 1, 2
"""

CRITICAL_ALERTS = f"""
SELECT {STAY_KEY_COLUMNS}, update_id, recorded_at, total_risk_score
FROM (SELECT *, {RISK_COMPONENTS} FROM admission_updates) WHERE change_type <> 'void' AND total_risk_score >= 8
QUALIFY row_number() OVER (PARTITION BY {STAY_KEY_COLUMNS} ORDER BY recorded_at, update_id) = 1
"""

BILLING_ALERTS = f"""
SELECT DISTINCT update_id, name, hospital, medical_condition, admission_type, billing_amount,
       (billing_amount - mean) / deviation AS z_score
FROM admission_updates NATURAL JOIN {PEER_STATISTICS} WHERE change_type <> 'void' AND {IS_ANOMALY}
"""

READMISSION_ALERTS = """
SELECT admit.update_id, admit.name, admit.hospital, admit.admission_date,
       max(earlier.discharge_date) AS previous_discharge, (admit.admission_date - previous_discharge)::INT AS gap_days
FROM admission_updates admit JOIN admission_updates earlier
  ON admit.name = earlier.name AND admit.admission_date - earlier.discharge_date BETWEEN 1 AND 30
WHERE admit.change_type = 'admit' AND earlier.change_type = 'discharge'
  AND earlier.discharge_date >= earlier.admission_date
GROUP BY 1, 2, 3, 4
"""
