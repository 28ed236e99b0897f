"""Parse, validate and deduplicate raw string records into clean, typed rows.

Step order matters. Deduplication runs after ages and bills are parsed as numbers, so that `30` equals
`30.0`, but before ages are truncated and bills are rounded, so that distinct values are not merged.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wardlight.functions.parsing import (
    null_if_missing,
    parse_day,
    parse_number,
    parse_whole_number,
)
from wardlight.operators.screening import (
    ValidationRule,
    ValidationResult,
    validate_rows,
)
from wardlight.schema import COLUMNS, DATE_COLUMNS, RAW_COLUMNS


def drop_columns(df: DataFrame, columns: Sequence[str] = ("room_number",)) -> DataFrame:
    """Drop `columns`. Unlike `DataFrame.drop`, raise if one is missing, since that indicates a schema mismatch."""
    missing_columns = [column for column in columns if column not in df.columns]
    if missing_columns:
        raise ValueError(f"The input has no column {', '.join(missing_columns)}.")
    return df.drop(*columns)


def nullify_missing_markers(df: DataFrame) -> DataFrame:
    """Replace missing-value markers with null in every string admission column. Values are not trimmed."""
    string_columns = [
        field.name
        for field in df.schema
        if field.name in RAW_COLUMNS and field.dataType == StringType()
    ]
    return df.withColumns(
        {column: null_if_missing(column) for column in string_columns}
    )


def cast_integer(
    df: DataFrame, columns: Sequence[str] = ("age",), strict: bool = False
) -> DataFrame:
    """Parse strings as integers, truncating toward zero.

    Missing and unparseable values become null. Unparseable text is preserved in a new `unreadable_<column>`
    column; with `strict` it fails the query instead.
    """
    return _cast_columns(df, columns, parse_whole_number, strict)


def cast_float(
    df: DataFrame, columns: Sequence[str] = ("billing_amount",), strict: bool = False
) -> DataFrame:
    """Parse strings as unrounded numbers, handling parse failures as `cast_integer` does."""
    return _cast_columns(df, columns, parse_number, strict)


def parse_dates(
    df: DataFrame, columns: Sequence[str] = DATE_COLUMNS, strict: bool = False
) -> DataFrame:
    """Parse strings as yyyy-MM-dd dates, handling parse failures as `cast_integer` does."""
    return _cast_columns(df, columns, parse_day, strict)


def normalize_dates(raw: DataFrame, pattern: str) -> DataFrame:
    """Reformat raw dates that match a Spark date `pattern`, such as MM/dd/yyyy, as yyyy-MM-dd."""
    normalized = {
        column: F.coalesce(F.try_to_date(column, pattern).cast("string"), column)
        for column in DATE_COLUMNS
    }
    return raw.withColumns(normalized)


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Select the 14 admission columns and deduplicate on them. Nulls compare as equal."""
    return df.select(*COLUMNS).distinct()


def layout_rules(df: DataFrame) -> list[ValidationRule]:
    """Return the rules that reject malformed records, if the records were read from CSV."""
    if "layout_fault" not in df.columns:
        return []
    return [
        ValidationRule(
            "record", F.col("layout_fault"), F.col("layout_fault").isNotNull()
        )
    ]


def parsing_rules() -> list[ValidationRule]:
    """Return the rules for raw strings: age is required, and non-null values must parse to their target types."""
    parsers = {
        "age": parse_whole_number,
        "admission_date": parse_day,
        "billing_amount": parse_number,
        "discharge_date": parse_day,
    }
    type_rules = [
        ValidationRule(
            column,
            "unreadable",
            F.col(column).isNotNull() & parser(F.col(column)).isNull(),
        )
        for column, parser in parsers.items()
    ]
    return [ValidationRule("age", "null", F.col("age").isNull()), *type_rules]


def parse_records(raw: DataFrame) -> ValidationResult:
    """Reject invalid raw records and cast the rest to the types used for deduplication."""
    valid_df, rejected_df = validate_rows(
        nullify_missing_markers(raw), [*layout_rules(raw), *parsing_rules()]
    )
    records = drop_columns(valid_df)
    return ValidationResult(
        parse_dates(cast_float(records, ("age", "billing_amount"))).select(
            *records.columns
        ),
        rejected_df,
    )


def truncate_ages(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.withColumn("age", F.col("age").try_cast("int"))


def clean_admissions(raw: DataFrame) -> ValidationResult:
    """Run the full cleaning pipeline. Accepted rows are typed and deduplicated, with the room number dropped."""
    parsed_df, rejected_df = parse_records(raw)
    return ValidationResult(truncate_ages(dedupe_rows(parsed_df)), rejected_df)


def cast_raw_fields(raw: DataFrame) -> DataFrame:
    """Cast each record's age, bill and dates, listing the columns that failed in `failed_columns`."""
    failures = F.concat_ws(
        ",", *(F.when(rule.broken, rule.column_name) for rule in parsing_rules())
    )
    checked_df = nullify_missing_markers(raw).withColumn(
        "failed_columns", F.nullif(failures, F.lit(""))
    )
    return parse_dates(cast_float(cast_integer(checked_df))).select(
        "row_id",
        "age",
        "admission_date",
        "billing_amount",
        "discharge_date",
        "failed_columns",
    )


def _cast_columns(
    df: DataFrame,
    columns: Sequence[str],
    parser: Callable[[Column], Column],
    strict: bool,
) -> DataFrame:
    converted = {}
    for column in columns:
        parsed_value = parser(F.col(column))
        raw_value = null_if_missing(column)
        if strict:
            # Omit the raw value from the error message because it is patient data.
            converted[column] = F.coalesce(
                parsed_value,
                F.when(raw_value.isNotNull(), F.raise_error(f"{column} is unreadable")),
            )
        else:
            converted |= {
                column: parsed_value,
                f"unreadable_{column}": F.when(parsed_value.isNull(), raw_value),
            }
    return df.withColumns(converted)
