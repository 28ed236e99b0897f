"""SQL fragments for the DuckDB reference queries that independently verify the reports."""

from collections.abc import Iterable

from wardlight.functions.scoring import DEFAULT_AGE_BANDS, DEFAULT_RISK_RULES
from wardlight.schema import COLUMNS, FIELDS, MISSING_MARKERS, RAW_COLUMNS, TEXT_COLUMNS

ALL_COLUMNS = ", ".join(COLUMNS)
STAY_KEY_COLUMNS = "name, hospital, admission_date"

CENTS = "(billing_amount * 100)::HUGEINT"
STAY_DAYS = "(discharge_date - admission_date)"
MONTH = "date_trunc('month', admission_date)::DATE"
TOTAL_BILLED = "sum(billing_amount)::DECIMAL(20,2)"
NORMALIZED_NAME = (
    r"trim(regexp_replace(lower(nfc_normalize(name)), '[ \t\n\v\f\r]+', ' ', 'g'), ' ')"
)


def first_match(
    cases: Iterable[tuple[str, int | str]], otherwise: int | str = 0
) -> str:
    return f"CASE {' '.join(f'WHEN {condition} THEN {value!r}' for condition, value in cases)} ELSE {otherwise!r} END"


AGE_BAND = first_match(
    (
        (f"age BETWEEN {min_age} AND {max_age}", label)
        for min_age, max_age, label in DEFAULT_AGE_BANDS.bounded
    ),
    DEFAULT_AGE_BANDS.otherwise,
)

RISK_COMPONENTS = f"""
    {first_match((f"age >= {age}", points) for age, points in DEFAULT_RISK_RULES.age_at_least)} AS age_score,
    {first_match((f"{STAY_DAYS} > {days}", points) for days, points in DEFAULT_RISK_RULES.stay_above)} AS los_score,
    {first_match((f"test_results = {test!r}", points) for test, points in DEFAULT_RISK_RULES.test_results)} AS test_score,
    {first_match((f"admission_type = {kind!r}", points) for kind, points in DEFAULT_RISK_RULES.admission_types)}
        AS admission_score,
    age_score + los_score + test_score + admission_score AS total_risk_score"""

RISK_TIER = first_match(
    (
        (f"total_risk_score >= {min_score}", tier)
        for min_score, tier in DEFAULT_RISK_RULES.tiers
    ),
    DEFAULT_RISK_RULES.lowest_tier,
)


def ratio(numerator: str, denominator: str, precision: int, scale: int) -> str:
    """Build SQL for a ratio of integers, rounded half away from zero using integer arithmetic."""
    n = f"(({numerator})::HUGEINT * {10**scale})"
    d = f"nullif(({denominator})::HUGEINT, 0)"
    scaled_quotient = (
        f"sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    )
    return f"(({scaled_quotient})::DECIMAL(30,0) * {10**-scale:.{scale}f})::DECIMAL({precision},{scale})"


def percent(part: str, total: str = "count(*)", precision: int = 4) -> str:
    return ratio(f"100 * ({part})", total, precision, 1)


def count_where(condition: str) -> str:
    return f"count(CASE WHEN {condition} THEN 1 END)"


def count_result(test_result: str) -> str:
    return count_where(f"test_results = '{test_result}'")


def count_type(admission_type: str) -> str:
    return count_where(f"admission_type = '{admission_type}'")


def mean_stay(scale: int) -> str:
    return ratio(f"sum({STAY_DAYS})", f"count({STAY_DAYS})", 10, scale)


MEAN_BILL = ratio(f"sum({CENTS})", "100 * count(billing_amount)", 10, 2)
ABNORMAL_RATE = percent(count_result("Abnormal"))
BILLING_PER_DAY = ratio(
    f"sum({CENTS}) * count({STAY_DAYS})",
    f"100 * count(billing_amount) * sum({STAY_DAYS})",
    20,
    2,
)


def null_if_missing(text: str) -> str:
    return (
        f"CASE WHEN NOT list_contains({list(MISSING_MARKERS)}, {text}) THEN {text} END"
    )


def number(text: str) -> str:
    matches_format = (
        rf"regexp_full_match({text}, ' *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *')"
    )
    return f"CASE WHEN {matches_format} AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"


def whole_number(text: str) -> str:
    return f"try_cast(trunc({number(text)}) AS INT)"


def day(text: str) -> str:
    matches_format = rf"regexp_full_match({text}, '\d{{4}}-\d\d-\d\d')"
    return f"CASE WHEN {matches_format} AND {text} > '0001' THEN try_cast({text} AS DATE) END"


def nullify_missing_markers(source: str, columns: tuple[str, ...] = RAW_COLUMNS) -> str:
    return f"(SELECT * REPLACE ({', '.join(f'{null_if_missing(column)} AS {column}' for column in columns)}) FROM {source})"


def readable(source: str) -> str:
    """Build a subquery for the raw records that pass cleaning. Missing-value markers must already be null."""
    return f"""(
        SELECT * FROM {source}
        WHERE {whole_number("age")} IS NOT NULL
          AND (billing_amount IS NULL OR {number("billing_amount")} IS NOT NULL)
          AND (admission_date IS NULL OR {day("admission_date")} IS NOT NULL)
          AND (discharge_date IS NULL OR {day("discharge_date")} IS NOT NULL))"""


def cleaned_records(source: str) -> str:
    return f"""(
        SELECT * REPLACE (trunc(age)::INT AS age) FROM (
            SELECT DISTINCT * REPLACE (
                {number("age")} AS age, {number("billing_amount")} AS billing_amount,
                {day("admission_date")} AS admission_date, {day("discharge_date")} AS discharge_date)
            FROM (SELECT {ALL_COLUMNS} FROM {readable(source)})))"""


def with_violations(source: str) -> str:
    """Build a subquery that rounds each clean row's billing amount and lists its constraint violations in `broken`."""
    amount = "try_cast(billing_amount::VARCHAR AS DECIMAL(18,2))"
    checks = [
        (field.name, "null", f"{field.name} IS NULL")
        for field in FIELDS
        if field.required
    ]
    max_lengths = {field.name: field.max_length for field in FIELDS if field.max_length}
    checks += [
        (column, "too_long", f"length({column}) > {max_length}")
        for column, max_length in max_lengths.items()
    ]
    checks += [
        (
            "billing_amount",
            "out_of_range",
            f"NOT isnan(billing_amount) AND coalesce(abs({amount}) >= 1e8, true)",
        )
    ]
    violations = ", ".join(
        f"CASE WHEN {check} THEN ['{column}', '{violation}'] END"
        for column, violation, check in checks
    )
    return f"""(
        SELECT * REPLACE (try_cast({amount} AS DECIMAL(10,2)) AS billing_amount),
               list_filter([{violations}], lambda reason: reason IS NOT NULL) AS broken
        FROM {nullify_missing_markers(source, TEXT_COLUMNS)})"""


def loadable_rows(source: str) -> str:
    return (
        f"(SELECT {ALL_COLUMNS} FROM {with_violations(source)} WHERE len(broken) = 0)"
    )


LATEST_UPDATES = f"""(
    SELECT * FROM admission_updates
    QUALIFY row_number() OVER (PARTITION BY {STAY_KEY_COLUMNS} ORDER BY recorded_at DESC, update_id DESC) = 1)"""
