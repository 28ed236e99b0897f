"""Helpers for building small test inputs and comparing results. All patients and providers in the tests are fictional."""

import csv
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlight.schema import TABLE_SCHEMA, Field
from wardlight.session import HOT_KEY_ROWS
from wardlight.sources.dataset import SCHEMAS, table_path

BASE_DATE = date(2024, 1, 1)
BASE_TIMESTAMP = datetime(2026, 1, 1, tzinfo=timezone.utc)

# Exercise the large-scale code paths on small data: disable automatic broadcast joins and shuffle partition
# coalescing, and lower the hot-key threshold. The non-UTC time zone exposes any dependence on UTC.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.session.timeZone": "America/Los_Angeles",
    HOT_KEY_ROWS: "3",
}


def parametrize_query(query: str) -> pytest.MarkDecorator:
    """Parametrize a test so that its `result` fixture holds the output of `query`."""
    return pytest.mark.parametrize("query", [query])


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopping(owner: object, function: str, after_it: bool = False) -> Iterator[None]:
    """Simulate a crash just before `function` runs (or just after, if `after_it`) and assert that the block raises."""
    original = getattr(owner, function)

    def inject_failure(*args, **kwargs):
        if after_it:
            original(*args, **kwargs)
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(owner, function, inject_failure)
        yield


def make_admission(
    day: int = 0, stay: int | None = 2, bill: str | int | None = 100, **overrides
) -> dict:
    """Build a default admission record dated `day` days after BASE_DATE, with optional column overrides."""
    admission_date = overrides.pop("admission_date", BASE_DATE + timedelta(day))
    return {
        "name": "Pat One",
        "age": 30,
        "gender": "Female",
        "blood_type": "A+",
        "medical_condition": "Asthma",
        "admission_date": admission_date,
        "doctor": "Doctor 1",
        "hospital": "North",
        "insurance_provider": "Payer 1",
        "billing_amount": None if bill is None else Decimal(bill),
        "admission_type": "Elective",
        "discharge_date": (
            None
            if stay is None or admission_date is None
            else admission_date + timedelta(stay)
        ),
        "medication": "Drug 1",
        "test_results": "Normal",
    } | overrides


def make_clean_row(file_id: int = 1, bill: float | None = 100.0, **overrides) -> dict:
    return make_admission(**overrides) | {"file_id": file_id, "billing_amount": bill}


def make_raw_record(row_id: int = 1, file_id: int = 1, **overrides) -> dict:
    string_fields = {name: str(value) for name, value in make_admission().items()}
    return (
        string_fields
        | {"row_id": row_id, "file_id": file_id, "room_number": "101"}
        | overrides
    )


def update(update_id: int, change_type: str, hour: float = 0, **overrides) -> dict:
    """Build a change event recorded `hour` hours after BASE_TIMESTAMP."""
    timestamps = {
        "recorded_at": BASE_TIMESTAMP + timedelta(hours=hour),
        "received_at": BASE_TIMESTAMP + timedelta(days=update_id),
    }
    return (
        {"update_id": update_id, "change_type": change_type}
        | timestamps
        | make_admission(**overrides)
    )


def write_csv(path: Path, fields: Sequence[Field], rows: Iterable[dict]) -> str:
    """Write a CSV file with a header row and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        lines = [
            [field.header for field in fields],
            *([row[field.name] for field in fields] for row in rows),
        ]
        csv.writer(file).writerows(lines)
    return str(path.parent)


def make_arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(
    spark: SparkSession,
    rows: Iterable[dict | tuple],
    schema: StructType | str = TABLE_SCHEMA,
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def values(df: DataFrame, *columns: str) -> list:
    """Collect `df` without sorting. Return scalars if exactly one column is requested, otherwise tuples."""
    rows = (df.select(*columns) if columns else df).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run `sql` in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            if Path(table_path(data_dir, table)).exists():
                connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Only floats are compared with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type, actual.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _normalize_type(column_type: pa.DataType) -> str:
    """Return the type name, ignoring details that differ between engines: integer width and timestamp time zone."""
    if pa.types.is_integer(column_type):
        return "integer"
    if pa.types.is_list(column_type):
        return f"list of {_normalize_type(column_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(column_type) else str(column_type)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        doubles_last = sorted(zip(is_double, row), key=lambda cell: cell[0])
        return [
            (value is None, 0 if value is None else value) for _, value in doubles_last
        ]

    is_double = [
        pa.types.is_floating(column_type) for column_type in table.schema.types
    ]
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
