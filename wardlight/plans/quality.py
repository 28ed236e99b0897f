"""Data quality reports for raw and loaded data."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.parsing import null_if_missing, parse_number
from wardlight.operators.joins import (
    join_lookup,
    prefilter_by_keys,
    prefilter_duplicate_keys,
)
from wardlight.plans.cleaning import (
    truncate_ages,
    dedupe_rows,
    nullify_missing_markers,
    parse_records,
)
from wardlight.plans.constraints import enforce_schema
from wardlight.schema import (
    COLUMNS,
    DOMAINS,
    OLDEST_PLAUSIBLE_AGE,
    RAW_COLUMNS,
    STAY_KEY,
)
from wardlight.scratch import materialize, store


def raw_column_profile(raw: DataFrame) -> DataFrame:
    """Return one profile row per raw column: missing and present counts, cardinality, length range and mode."""
    values = raw.unpivot([], list(RAW_COLUMNS), "column_name", "value").withColumn(
        "rows", F.lit(1)
    )
    # Add a zero-count placeholder per column so that empty input still produces a profile.
    placeholders = raw.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(RAW_COLUMNS))), F.lit(None).cast("string"), F.lit(0)
    )
    value_counts = (
        values.union(placeholders)
        .groupBy("column_name", null_if_missing("value").alias("value"))
        .agg(F.sum("rows").alias("rows"))
    )
    row_count = F.col("rows")
    is_present = F.col("value").isNotNull()
    return value_counts.groupBy("column_name").agg(
        F.sum(F.when(is_present, 0).otherwise(row_count)).alias("missing_rows"),
        F.sum(F.when(is_present, row_count).otherwise(0)).alias("present_rows"),
        F.count("value").alias("distinct_values"),
        F.min(F.length("value")).alias("min_length"),
        F.max(F.length("value")).alias("max_length"),
        F.min(F.when(is_present, F.struct(-row_count, "value")))["value"].alias(
            "top_value"
        ),
        F.max(F.when(is_present, row_count)).alias("top_rows"),
    )


def raw_duplicate_groups(raw: DataFrame) -> DataFrame:
    """Find groups of raw records that cleaning treats as duplicates, with their distinct file and room counts."""
    normalized_numbers = {
        column: F.coalesce(parse_number(F.col(column)).cast("string"), column)
        for column in ("age", "billing_amount")
    }
    return (
        prefilter_duplicate_keys(
            nullify_missing_markers(raw).withColumns(normalized_numbers), COLUMNS
        )
        .groupBy(*COLUMNS)
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.count("*").alias("copies"),
            F.count_distinct("file_id").alias("files"),
            F.count_distinct("room_number").alias("rooms"),
        )
        .filter(F.col("copies") > 1)
        .drop(*COLUMNS)
    )


def rejection_summary(raw: DataFrame) -> DataFrame:
    """Count the records that would be rejected per file, stage, column and violation, with the first row ID.

    Intended as feedback for the file's supplier. A record is counted once per rule it violates; records
    rejected during cleaning are not checked against the load constraints.
    """
    parsed, unparseable = parse_records(raw)
    rejected_by_stage = {
        "cleaning": unparseable,
        "loading": enforce_schema(truncate_ages(parsed)).rejected,
    }
    cleaning_violations, loading_violations = (
        rejected.select(
            "file_id", "row_id", F.lit(stage).alias("stage"), F.inline("reasons")
        )
        for stage, rejected in rejected_by_stage.items()
    )
    return (
        cleaning_violations.union(loading_violations)
        .groupBy("file_id", "stage", "column_name", "violation")
        .agg(F.count("*").alias("records"), F.min("row_id").alias("first_row_id"))
    )


def implausible_values(admissions: DataFrame) -> DataFrame:
    """Return one row per stored value that passes the constraints but fails a domain, range or date order check."""
    violations = {
        column: ~F.col(column).isin(*codes) for column, codes in DOMAINS.items()
    } | {
        "age": ~F.col("age").between(0, OLDEST_PLAUSIBLE_AGE),
        "discharge_date": F.col("discharge_date") < F.col("admission_date"),
    }
    flagged = [
        F.when(failed, F.col(column).cast("string")).alias(column)
        for column, failed in violations.items()
    ]
    return (
        admissions.filter(reduce(or_, violations.values()))
        .select(*STAY_KEY, *flagged)
        .unpivot(list(STAY_KEY), list(violations), "column_name", "found_value")
        .filter(F.col("found_value").isNotNull())
    )


def near_duplicate_admissions(admissions: DataFrame) -> DataFrame:
    """Find stays with conflicting stored versions and list the columns that differ."""

    def get_name_if_conflicting(column: str) -> Column:
        is_partly_null = F.count(column).between(1, F.count("*") - 1)
        return F.when((F.min(column) != F.max(column)) | is_partly_null, column)

    return (
        prefilter_duplicate_keys(admissions, STAY_KEY)
        .groupBy(*COLUMNS)
        .count()
        .groupBy(*STAY_KEY)
        .agg(
            F.sum("count").alias("stored_rows"),
            F.count("*").alias("versions"),
            F.concat_ws(
                ",", *map(get_name_if_conflicting, sorted(set(COLUMNS) - set(STAY_KEY)))
            ).alias("differing_columns"),
        )
        .filter(F.col("versions") > 1)
    )


def get_reconciliation_candidates(
    admissions: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Return a deduplicated superset of the stored rows whose stay key appears in `incoming`.

    Prefiltering avoids shuffling the full table when the incoming batch is small.
    """
    return dedupe_rows(prefilter_by_keys(admissions, incoming.select(*STAY_KEY)))


def load_reconciliation(cleaned: DataFrame, admissions: DataFrame) -> DataFrame:
    """Count the cleaned rows per `file_id` that are rejected, already stored, updates to a stored stay, or new."""
    accepted, rejected = enforce_schema(cleaned)
    incoming = materialize(accepted.select("file_id", *COLUMNS))
    stored = store(
        get_reconciliation_candidates(admissions, incoming).withColumn(
            "row_match", F.lit("already_stored")
        )
    )
    stored_stays = (
        stored.frame.select(*STAY_KEY)
        .distinct()
        .withColumn("stay_match", F.lit("changed_rows"))
    )
    matched = join_lookup(incoming, stored.derive(stored_stays), STAY_KEY, "left")
    matched = join_lookup(matched, stored, COLUMNS, "left")

    outcomes = matched.select(
        "file_id",
        F.coalesce("row_match", "stay_match", F.lit("new_rows")).alias("outcome"),
    )
    counts = [
        F.count_if(F.col("outcome") == outcome).alias(outcome)
        for outcome in ("rejected_rows", "already_stored", "changed_rows", "new_rows")
    ]
    return (
        outcomes.union(rejected.select("file_id", F.lit("rejected_rows")))
        .groupBy("file_id")
        .agg(*counts)
    )
