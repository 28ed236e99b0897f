"""Reference queries for cleaning steps and data quality reports."""

from wardlight.functions.sql import (
    STAY_KEY_COLUMNS,
    with_violations,
    cleaned_records,
    count_where,
    day,
    number,
    percent,
    readable,
    whole_number,
    nullify_missing_markers,
)
from wardlight.schema import COLUMNS, RAW_COLUMNS, STAY_KEY, TEXT_COLUMNS

_RAW = nullify_missing_markers("raw_admissions")
_TEXT_COLUMNS_SQL = ", ".join(TEXT_COLUMNS)

DROP_COLUMNS = "SELECT * EXCLUDE (room_number) FROM raw_admissions"

CAST_TEXT = f"SELECT row_id, {_TEXT_COLUMNS_SQL} FROM {_RAW}"


def _build_cast_query(cast_fn, *columns: str) -> str:
    cast_exprs = {column: cast_fn(f"raw.{column}") for column in columns}
    select_exprs = [f"{expr} AS {column}" for column, expr in cast_exprs.items()]
    select_exprs += [
        f"if({expr} IS NULL, raw.{column}, NULL) AS unreadable_{column}"
        for column, expr in cast_exprs.items()
    ]
    return f"SELECT row_id, {', '.join(select_exprs)} FROM {_RAW} raw"


CAST_INTEGER = _build_cast_query(whole_number, "age")

CAST_FLOAT = _build_cast_query(number, "billing_amount")

PARSE_DATES = _build_cast_query(day, "admission_date", "discharge_date")

DEDUPE_ROWS = "SELECT DISTINCT * FROM admissions"

CLEAN_ADMISSIONS = f"SELECT * FROM {cleaned_records(_RAW)}"

CAST_RAW_FIELDS = f"""
SELECT row_id, ages.age, dates.admission_date, bills.billing_amount, dates.discharge_date,
       nullif(concat_ws(',',
           CASE WHEN ages.age IS NULL THEN 'age' END,
           CASE WHEN dates.admission_date IS NULL AND raw.admission_date IS NOT NULL THEN 'admission_date' END,
           CASE WHEN bills.billing_amount IS NULL AND raw.billing_amount IS NOT NULL THEN 'billing_amount' END,
           CASE WHEN dates.discharge_date IS NULL AND raw.discharge_date IS NOT NULL THEN 'discharge_date' END), '')
           AS failed_columns
FROM {_RAW} raw
JOIN ({CAST_INTEGER}) ages USING (row_id)
JOIN ({CAST_FLOAT}) bills USING (row_id)
JOIN ({PARSE_DATES}) dates USING (row_id)
"""

_PARSEABLE_ROWS = f"(SELECT * REPLACE ({number('billing_amount')} AS billing_amount) FROM {readable(_RAW)})"

REJECTION_SUMMARY = f"""
SELECT file_id, stage, column_name, violation, count(*) AS records, min(row_id) AS first_row_id
FROM (
    SELECT file_id, row_id, 'cleaning' AS stage, column_name,
           CASE WHEN column_name = 'age' AND age IS NULL THEN 'null' ELSE 'unreadable' END AS violation
    FROM (SELECT row_id, unnest(split(failed_columns, ',')) AS column_name FROM ({CAST_RAW_FIELDS}))
    JOIN {_RAW} USING (row_id)
    UNION ALL
    SELECT file_id, row_id, 'loading', unnest(broken)[1], unnest(broken)[2] FROM {with_violations(_PARSEABLE_ROWS)})
GROUP BY ALL
"""

FEED_DELAYS = f"""
SELECT hospital, count(DISTINCT update_id) AS updates, count(*) - updates AS repeated_deliveries,
       count(DISTINCT CASE WHEN hours > 1 THEN update_id END) AS late_updates,
       {percent("late_updates", "updates")} AS late_pct, max(hours) AS longest_delay_hours
FROM (SELECT *, (epoch_us(received_at) - epoch_us(recorded_at)) / 3.6e9 AS hours FROM admission_updates)
GROUP BY hospital
"""

RAW_DUPLICATE_GROUPS = f"""
SELECT min(row_id) AS first_row_id, count(*) AS copies, count(DISTINCT file_id) AS files,
       count(DISTINCT room_number) AS rooms
FROM (SELECT *, {number("age")} AS years, {number("billing_amount")} AS dollars FROM {_RAW})
GROUP BY {_TEXT_COLUMNS_SQL}, admission_date, discharge_date, years, dollars,
         CASE WHEN years IS NULL THEN age END, CASE WHEN dollars IS NULL THEN billing_amount END
HAVING copies >= 2
"""

RAW_COLUMN_PROFILE = f"WITH raw AS {_RAW} " + " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, count(*) - count(v) AS missing_rows, count(v) AS present_rows,
           count(DISTINCT v) AS distinct_values, min(length(v))::INT AS min_length, max(length(v))::INT AS max_length,
           first(v ORDER BY uses DESC, v) AS top_value, nullif(max(uses), 0) AS top_rows
    FROM (SELECT {column} AS v, count({column}) OVER (PARTITION BY {column}) AS uses FROM raw)"""
    for column in RAW_COLUMNS
)

IMPLAUSIBLE_VALUES = " UNION ALL ".join(
    f"SELECT {STAY_KEY_COLUMNS}, '{column}' AS column_name, {column}::VARCHAR AS found_value FROM admissions WHERE {predicate}"
    for column, predicate in {
        "gender": "gender NOT IN ('Male', 'Female')",
        "blood_type": "NOT regexp_full_match(blood_type, '(A|B|AB|O)[+-]')",
        "admission_type": "admission_type NOT IN ('Emergency', 'Urgent', 'Elective')",
        "test_results": "test_results NOT IN ('Normal', 'Abnormal', 'Inconclusive')",
        "age": "age < 0 OR age > 120",
        "discharge_date": "discharge_date < admission_date",
    }.items()
)

_DIFFERING_COLUMNS = ", ".join(
    f"CASE WHEN count(DISTINCT [{column}]) > 1 THEN '{column}' END"
    for column in sorted(set(COLUMNS) - set(STAY_KEY))
)

NEAR_DUPLICATE_ADMISSIONS = f"""
SELECT {STAY_KEY_COLUMNS}, count(*) AS stored_rows, count(DISTINCT stored) AS versions,
       concat_ws(',', {_DIFFERING_COLUMNS}) AS differing_columns
FROM admissions stored GROUP BY {STAY_KEY_COLUMNS} HAVING versions >= 2
"""


def _stored_match_exists(columns: tuple[str, ...]) -> str:
    match_condition = " AND ".join(
        f"stored.{column} IS NOT DISTINCT FROM delivered.{column}" for column in columns
    )
    return f"EXISTS (SELECT 1 FROM admissions stored WHERE {match_condition})"


LOAD_RECONCILIATION = f"""
SELECT file_id, {count_where("outcome = 1")} AS rejected_rows, {count_where("outcome = 2")} AS already_stored,
       {count_where("outcome = 3")} AS changed_rows, {count_where("outcome = 4")} AS new_rows
FROM (
    SELECT file_id, CASE WHEN len(broken) > 0 THEN 1 WHEN {_stored_match_exists(COLUMNS)} THEN 2
                         WHEN {_stored_match_exists(STAY_KEY)} THEN 3 ELSE 4 END AS outcome
    FROM {with_violations("clean_extract")} delivered)
GROUP BY file_id
"""
