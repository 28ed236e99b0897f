"""Row-level validation that splits rows into accepted and rejected, recording every rejection reason."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ValidationRule(NamedTuple):
    """A rule that a row violates when `broken` is true. A null result is not a violation."""

    column_name: str
    violation: str | Column
    broken: Column


class ValidationResult(NamedTuple):
    """Rejected rows keep their values and gain `reasons`, an array of (column_name, violation)."""

    accepted: DataFrame
    rejected: DataFrame


def violates_any(rules: Sequence[ValidationRule]) -> Column:
    return reduce(or_, (rule.broken for rule in rules)).eqNullSafe(True)


def validate_rows(df: DataFrame, rules: Sequence[ValidationRule]) -> ValidationResult:
    """Apply `rules` to every row. Reasons are computed only for rejected rows."""
    reasons = [
        F.when(
            is_violated,
            F.struct(
                F.lit(column_name).alias("column_name"),
                F.lit(violation).alias("violation"),
            ),
        )
        for column_name, violation, is_violated in rules
    ]
    is_invalid = violates_any(rules)
    return ValidationResult(
        df.filter(~is_invalid),
        df.filter(is_invalid).withColumn("reasons", F.array_compact(F.array(*reasons))),
    )


def assert_valid_rows(df: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Return `df` with assertions that fail the query on any rule violation. The error names only the rule."""
    for column_name, violation, is_violated in rules:
        message = F.concat_ws(" ", F.lit(column_name), F.lit(violation))
        df = df.filter(F.assert_true(~is_violated.eqNullSafe(True), message).isNull())
    return df
