"""Enforce the table schema on cleaned rows. Parquet enforces no constraints, so they are checked here."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from wardlight.functions.parsing import is_double, parse_day
from wardlight.operators.screening import (
    ValidationRule,
    ValidationResult,
    assert_valid_rows,
    validate_rows,
)
from wardlight.plans.cleaning import layout_rules, nullify_missing_markers
from wardlight.schema import BILL_TYPE, COLUMNS, FIELDS, STAY_KEY, Field

# The smallest absolute value that overflows BILL_TYPE when rounded to cents.
_BILL_OVERFLOW = 99_999_999.995


def with_declared_types(df: DataFrame) -> DataFrame:
    """Cast cleaned rows (string or typed) to their declared types, leaving bills unrounded.

    Missing-value markers and NaN become null. A malformed record or a value that cannot be cast fails the
    query. Use `enforce_schema` to reject such rows instead.
    """
    rules = [
        *layout_rules(df),
        *(rule for field in FIELDS for rule in _type_conversion_rules(df, field)),
    ]
    return assert_valid_rows(nullify_missing_markers(df), rules).withColumns(
        {field.name: _cast_to_declared_type(df, field) for field in FIELDS}
    )


def enforce_schema(df: DataFrame) -> ValidationResult:
    """Validate cleaned rows (string or typed) against the schema and split them into accepted and rejected.

    Accepted rows have the table's types and keep any extra columns. Bills are rounded to cents, half
    away from zero, from their shortest decimal representation: 1200.505 becomes 1200.51.
    """
    rules = [
        *layout_rules(df),
        *(rule for field in FIELDS for rule in _field_rules(df, field)),
    ]
    valid_df, rejected_df = validate_rows(nullify_missing_markers(df), rules)
    typed_columns = {
        field.name: _cast_to_declared_type(df, field).try_cast(field.type)
        for field in FIELDS
    }
    return ValidationResult(valid_df.withColumns(typed_columns), rejected_df)


def select_loadable_rows(df: DataFrame) -> DataFrame:
    """Return the rows that `enforce_schema` accepts, with only the table's columns."""
    return enforce_schema(df).accepted.select(*COLUMNS)


def explode_violations(rejected_df: DataFrame) -> DataFrame:
    """Return one row per rejected row and violated constraint."""
    return rejected_df.select("file_id", *STAY_KEY, F.inline("reasons"))


def _cast_to_declared_type(df: DataFrame, field: Field) -> Column:
    value = F.col(field.name)
    if field.type == BILL_TYPE:
        return F.nanvl(value.try_cast("double"), F.lit(None))
    if field.type == DateType() and _is_text(df, field):
        return parse_day(value)
    return value.try_cast(field.type)


def _field_rules(df: DataFrame, field: Field) -> list[ValidationRule]:
    value, rules = F.col(field.name), []
    if field.required:
        rules.append(ValidationRule(field.name, "null", value.isNull()))
    if field.max_length:
        rules.append(
            ValidationRule(field.name, "too_long", F.length(value) > field.max_length)
        )
    if field.type == BILL_TYPE:
        rules.append(
            ValidationRule(
                field.name,
                "out_of_range",
                F.abs(_cast_to_declared_type(df, field)) >= _BILL_OVERFLOW,
            )
        )
    return rules + _type_conversion_rules(df, field)


def _type_conversion_rules(df: DataFrame, field: Field) -> list[ValidationRule]:
    if field.type == StringType() or not _is_text(df, field):
        return []
    value = F.col(field.name)
    is_parseable = (
        is_double(value)
        if field.type == BILL_TYPE
        else value.isNull() | _cast_to_declared_type(df, field).isNotNull()
    )
    return [ValidationRule(field.name, "unreadable", ~is_parseable)]


def _is_text(df: DataFrame, field: Field) -> bool:
    return df.schema[field.name].dataType == StringType()
