"""Reference queries for patient histories, readmissions and name variants."""

from wardlight.functions.sql import (
    CENTS,
    NORMALIZED_NAME,
    STAY_KEY_COLUMNS,
    TOTAL_BILLED,
    count_where,
    percent,
    ratio,
)

REPEAT_PATIENTS = f"""
SELECT name, count(*) AS total_admissions,
       list_aggregate(list_sort(list_distinct(list(medical_condition))), 'string_agg', ', ') AS conditions_seen,
       list_aggregate(list_sort(list_distinct(list(medication))), 'string_agg', ', ') AS medications_prescribed,
       min(admission_date) AS first_admission, max(admission_date) AS last_admission,
       (last_admission - first_admission)::INT AS days_as_patient, {TOTAL_BILLED} AS lifetime_billing,
       {ratio(f"sum({CENTS})", "100 * count(*)", 10, 2)} AS avg_billing_per_visit
FROM admissions GROUP BY name HAVING total_admissions >= 2
"""

READMISSION_SUMMARY = """
SELECT total_admissions, condition_pattern, count(*) AS patients
FROM (
    SELECT count(*) AS total_admissions,
           CASE WHEN min(medical_condition) = max(medical_condition) THEN 'same' ELSE 'multiple' END
               AS condition_pattern
    FROM admissions GROUP BY name)
WHERE total_admissions >= 2 GROUP BY ALL
"""

COMORBIDITY_PAIRS = """
WITH has AS (
    SELECT name, medical_condition, count(*) OVER (PARTITION BY medical_condition) AS patients
    FROM admissions GROUP BY name, medical_condition)
SELECT a.medical_condition AS condition_a, b.medical_condition AS condition_b, count(*) AS patients_both,
       a.patients AS patients_a, b.patients AS patients_b,
       count(*) * (SELECT count(DISTINCT name) FROM admissions) / (a.patients * b.patients) AS lift
FROM has a JOIN has b ON a.name = b.name AND a.medical_condition < b.medical_condition GROUP BY 1, 2, 4, 5
"""

CONDITION_TRANSITIONS = """
WITH visits AS (
    SELECT DISTINCT name, admission_date, medical_condition,
           dense_rank() OVER (PARTITION BY name ORDER BY admission_date) AS visit
    FROM admissions)
SELECT a.medical_condition AS from_condition, b.medical_condition AS to_condition, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY a.medical_condition) AS share,
       avg(b.admission_date - a.admission_date) AS avg_gap_days
FROM visits a JOIN visits b ON a.name = b.name AND a.visit + 1 = b.visit GROUP BY 1, 2
"""

FREQUENT_TREATMENT_SETS = """
WITH RECURSIVE returning_rows AS (SELECT * FROM admissions QUALIFY count(*) OVER (PARTITION BY name) >= 2),
items AS (
    SELECT name, 'condition:' || medical_condition AS item FROM returning_rows
    UNION SELECT name, 'medication:' || medication FROM returning_rows WHERE medication IS NOT NULL),
everyone AS (SELECT count(DISTINCT name) AS n FROM returning_rows),
held AS (
    SELECT name, [item] AS item_set FROM items
    UNION ALL
    SELECT name, list_append(item_set, item) FROM held JOIN items USING (name) WHERE item > item_set[-1]
    QUALIFY 100 * count(*) OVER (PARTITION BY item_set, item) >= greatest(500, (SELECT n FROM everyone)))
SELECT item_set, count(*) AS patients, count(*) / (SELECT n FROM everyone) AS support
FROM held WHERE len(item_set) >= 2 GROUP BY item_set
"""

READMISSION_RATES = f"""
WITH discharges AS (
    SELECT d.hospital, count(later.name) > 0 AS anywhere, bool_or(later.hospital = d.hospital) AS here
    FROM (SELECT DISTINCT {STAY_KEY_COLUMNS}, discharge_date FROM admissions WHERE discharge_date >= admission_date) d
    LEFT JOIN admissions later ON later.name = d.name AND later.admission_date - d.discharge_date BETWEEN 1 AND 30
    GROUP BY d.name, d.hospital, d.admission_date, d.discharge_date)
SELECT hospital, count(*) AS discharges, {count_where("anywhere")} AS readmitted,
       {count_where("here")} AS readmitted_here, {percent("readmitted")} AS readmission_rate_pct
FROM discharges GROUP BY hospital
"""

CARE_EPISODES = f"""
WITH stays AS (SELECT *, greatest(admission_date, discharge_date) AS last_day FROM admissions),
starts AS (
    SELECT DISTINCT name, admission_date AS episode_start FROM stays s
    WHERE NOT EXISTS (
        SELECT 1 FROM stays earlier
        WHERE earlier.name = s.name AND earlier.admission_date < s.admission_date
          AND earlier.last_day >= s.admission_date))
SELECT stays.name, episode_start, max(last_day) AS episode_end, count(*) AS admissions,
       count(DISTINCT hospital) AS hospitals, {TOTAL_BILLED} AS total_billing
FROM stays ASOF JOIN starts ON stays.name = starts.name AND admission_date >= episode_start GROUP BY 1, 2
"""

NAME_VARIANT_GROUPS = f"""
SELECT {NORMALIZED_NAME} AS normalized_name, count(DISTINCT name) AS spellings, count(*) AS admissions,
       first(name ORDER BY uses DESC, name) AS usual_spelling, {TOTAL_BILLED} AS lifetime_billing
FROM (SELECT *, count(*) OVER (PARTITION BY name) AS uses FROM admissions) GROUP BY 1 HAVING spellings >= 2
"""
