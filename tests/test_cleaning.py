"""Tests for reading, cleaning and validating input files. All corrupt records here are synthetic."""

from collections import Counter
from datetime import date
from decimal import Decimal as D
from itertools import product

import pytest

from tests.awkward import write_dataset
from tests.support import (
    make_clean_row,
    frame,
    make_raw_record,
    settings,
    values,
    write_csv,
)
from wardlight.cli import QUERIES
from wardlight.jobs.cleaning import clean_csv_files
from wardlight.plans import cleaning, constraints
from wardlight.schema import FIELDS, RAW_FIELDS
from wardlight.sources import csv_files
from wardlight.sources.dataset import SCHEMAS

HEADER = ",".join(field.header for field in RAW_FIELDS)


def get_rejection_reasons(rejected_df):
    return sorted(
        [f"{column}:{violation}" for column, violation in row]
        for row in values(rejected_df, "reasons")
    )


def test_deduplication_compares_numeric_values_before_truncation_and_rounding(spark):
    records = [
        make_raw_record(age="30", billing_amount="1200.505"),
        make_raw_record(age="30.0", billing_amount="1200.5050", room_number="102"),
        make_raw_record(age="30", billing_amount="1200.506"),
        make_raw_record(age="30.7", billing_amount="1200.505"),
        make_raw_record(age="-75.9", billing_amount="-15.005", insurance_provider="NA"),
        make_raw_record(age="-75.9", billing_amount="-15.005", insurance_provider=None),
    ]
    clean_df = cleaning.clean_admissions(
        frame(spark, records, SCHEMAS["raw_admissions"])
    ).accepted
    loadable_rows = values(
        constraints.select_loadable_rows(clean_df),
        "age",
        "billing_amount",
        "insurance_provider",
    )
    assert (
        sorted(loadable_rows)
        == [(-75, D("-15.01"), None)] + [(30, D("1200.51"), "Payer 1")] * 3
    )


def test_failed_casts_are_reported_by_column(spark):
    records = [
        make_raw_record(1, age=" +3e1 ", billing_amount="N/A", discharge_date=""),
        make_raw_record(
            2,
            age="NA",
            admission_date="2023-02-29",
            billing_amount="1,200",
            discharge_date="2024-1-1",
        ),
        make_raw_record(
            3, age="2147483648", billing_amount="1e999", discharge_date="2024-01-03\n"
        ),
    ]
    assert sorted(
        values(
            cleaning.cast_raw_fields(frame(spark, records, SCHEMAS["raw_admissions"]))
        )
    ) == [
        (1, 30, date(2024, 1, 1), None, None, None),
        (2, None, None, None, None, "age,admission_date,billing_amount,discharge_date"),
        (3, None, date(2024, 1, 1), None, None, "age,billing_amount,discharge_date"),
    ]


def test_only_exact_missing_value_markers_become_null(spark):
    markers = "#N/A,#N/A N/A,#NA,-1.#IND,-1.#QNAN,-NaN,-nan,1.#IND,1.#QNAN,<NA>,N/A,NA,NULL,NaN,None,n/a,nan,null,"
    non_markers = ["none", "na", " NA", "NA ", "Null", "NAN", "-", " "]
    records = [
        make_raw_record(medication=text) for text in [*markers.split(","), *non_markers]
    ]
    nullified_df = cleaning.nullify_missing_markers(
        frame(spark, records, SCHEMAS["raw_admissions"])
    )
    assert values(nullified_df, "medication") == [None] * 19 + non_markers


@pytest.mark.parametrize(
    ("cast", "column", "readable", "value", "unreadable"),
    [
        ("cast_integer", "age", "30.7", 30, "forty"),
        ("cast_float", "billing_amount", "1.2e3", 1200.0, "$1,200.50"),
        (
            "parse_dates",
            "admission_date",
            "2024-02-29",
            date(2024, 2, 29),
            "2023-02-29",
        ),
        ("parse_dates", "discharge_date", "2024-03-01", date(2024, 3, 1), "soon"),
    ],
)
def test_casts_distinguish_missing_from_invalid_and_raise_in_strict_mode(
    spark, tmp_path, cast, column, readable, value, unreadable
):
    records = [
        make_raw_record(row_id, **{column: text})
        for row_id, text in enumerate([readable, None, "NA", unreadable])
    ]
    result_df = QUERIES[cast](
        spark, write_dataset(tmp_path, {"raw_admissions": records})
    ).orderBy("row_id")
    expected = [(value, None), (None, None), (None, None), (None, unreadable)]
    assert values(result_df, column, f"unreadable_{column}") == expected

    def cast_strict(rows):
        return values(
            getattr(cleaning, cast)(
                frame(spark, rows, SCHEMAS["raw_admissions"]), strict=True
            ),
            column,
        )

    assert cast_strict(records[:3]) == [value, None, None]
    with pytest.raises(Exception, match=f"{column} is unreadable"):
        cast_strict(records)


def test_dropping_a_missing_column_raises(spark):
    with pytest.raises(ValueError, match="room_number"):
        cleaning.drop_columns(frame(spark, []))


def test_constraint_boundary_values(spark):
    rows = [
        make_clean_row(name="\U0001d49c" * 255, bill=99999999.994),
        make_clean_row(bill=float("nan"), medication="nan"),
        make_clean_row(name="x" * 256, blood_type="A+         ", bill=-99999999.995),
        make_clean_row(doctor="None", bill=float("inf")),
    ]
    valid_df, rejected_df = constraints.enforce_schema(
        frame(spark, rows, SCHEMAS["clean_extract"])
    )
    assert values(valid_df, "billing_amount", "medication") == [
        (D("99999999.99"), "Drug 1"),
        (None, None),
    ]
    assert get_rejection_reasons(rejected_df) == [
        ["doctor:null", "billing_amount:out_of_range"],
        ["name:too_long", "blood_type:too_long", "billing_amount:out_of_range"],
    ]


def test_clean_csv_cast_failures_are_reported_by_column(spark, tmp_path):
    rows = [
        make_clean_row(discharge_date="NA", bill="nan"),
        make_clean_row(age="old", discharge_date="2024-02", bill="free"),
    ]
    clean_df = csv_files.read_clean_csv(
        spark, write_csv(tmp_path / "a.csv", FIELDS, rows)
    )
    valid_df, rejected_df = constraints.enforce_schema(clean_df)
    assert values(valid_df, "discharge_date", "billing_amount") == [(None, None)]
    assert get_rejection_reasons(rejected_df) == [
        ["age:unreadable", "billing_amount:unreadable", "discharge_date:unreadable"]
    ]


def test_clean_csv_bills_must_be_plain_numbers(spark, tmp_path):
    bills = ["1.5E7", "NaN", "12d", "0x1p4", "Infinity", "-inf", "1e999"]
    clean_df = csv_files.read_clean_csv(
        spark,
        write_csv(tmp_path / "a.csv", FIELDS, [make_clean_row(bill=b) for b in bills]),
    )
    valid_df, rejected_df = constraints.enforce_schema(clean_df)
    assert values(valid_df, "billing_amount") == [15_000_000, None]
    assert (
        get_rejection_reasons(rejected_df)
        == [["billing_amount:out_of_range"]] * 3 + [["billing_amount:unreadable"]] * 2
    )


@pytest.mark.parametrize("multiline", [False, True])
def test_truncated_clean_csv_record_is_rejected(spark, tmp_path, multiline):
    csv_dir = write_csv(
        tmp_path / "a.csv", FIELDS, [make_clean_row(), make_clean_row()]
    )
    text = (tmp_path / "a.csv").read_text()
    (tmp_path / "a.csv").write_text(text[: text.rindex("Elective") + 4])
    clean_df = csv_files.read_clean_csv(spark, csv_dir, multiline)
    valid_df, rejected_df = constraints.enforce_schema(clean_df)
    assert values(valid_df, "admission_type") == ["Elective"] and get_rejection_reasons(
        rejected_df
    ) == [["record:too_few_fields"]]
    with pytest.raises(Exception, match="record too_few_fields"):
        constraints.with_declared_types(clean_df).select("name").collect()


@pytest.mark.parametrize("column", ["medication", "test_results"])
@pytest.mark.parametrize(
    ("read", "fields"),
    [(csv_files.read_raw_csv, RAW_FIELDS), (csv_files.read_clean_csv, FIELDS)],
)
def test_quoted_line_break_is_rejected_unless_multiline(
    spark, tmp_path, read, fields, column
):
    csv_dir = write_csv(
        tmp_path / "a.csv", fields, [make_raw_record(**{column: 'day "1"\nday 2'})]
    )
    valid_df, rejected_df = constraints.enforce_schema(read(spark, csv_dir))
    assert valid_df.isEmpty() and ["record:open_quote"] in get_rejection_reasons(
        rejected_df
    )
    assert values(
        constraints.select_loadable_rows(read(spark, csv_dir, multiline=True)), column
    ) == ['day "1"\nday 2']


@pytest.mark.parametrize(
    ("field", "column"), [({"age": "old"}, "age"), ({"bill": "free"}, "billing_amount")]
)
def test_with_declared_types_raises_on_cast_failure(spark, tmp_path, field, column):
    clean_df = csv_files.read_clean_csv(
        spark, write_csv(tmp_path / "a.csv", FIELDS, [make_clean_row(**field)])
    )
    with pytest.raises(Exception, match=f"{column} unreadable"):
        constraints.with_declared_types(clean_df).collect()


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize(
    ("read", "fields"),
    [(csv_files.read_raw_csv, RAW_FIELDS), (csv_files.read_clean_csv, FIELDS)],
)
def test_columns_are_matched_by_name_across_files_and_splits(
    spark, tmp_path, read, fields, multiline
):
    for file_index, field_order in enumerate(
        [fields, fields[::-1], fields[4:] + fields[:4]]
    ):
        csv_dir = write_csv(
            tmp_path / f"{file_index}.csv", field_order, [make_raw_record()] * 40
        )
    columns = [field.name for field in fields]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        row_counts = Counter(values(read(spark, csv_dir, multiline), *columns))
    assert row_counts == {tuple(make_raw_record()[column] for column in columns): 120}


def test_raw_csv_quoting_and_field_counts(spark, tmp_path):
    lines = [
        HEADER,
        '"North, ""Old"" Wing", 30 ,back\\slash',
        "",
        "  ",
        "full" + "," * 14,
        "over" + "," * 15,
    ]
    (tmp_path / "a.csv").write_text("\r\n".join(lines), encoding="utf-8-sig")
    raw_df = csv_files.read_raw_csv(spark, str(tmp_path))
    assert values(raw_df, "name", "age", "gender", "damaged_record") == [
        ('North, "Old" Wing', " 30 ", "back\\slash", None),
        ("full", None, None, None),
        ("over", None, None, lines[-1]),
    ]
    assert raw_df.filter("layout_fault IS NULL").count() == 2


def generate_all_strings(alphabet):
    return [
        "".join(chars)
        for length in range(1, 5)
        for chars in product(alphabet, repeat=length)
    ]


def test_raw_csv_reads_single_line_text_verbatim(spark, tmp_path):
    texts = generate_all_strings('a ",\\#\t\0')
    records = [
        make_raw_record(name=text, doctor=text, test_results=text) for text in texts
    ]
    raw_df = csv_files.read_raw_csv(
        spark, write_csv(tmp_path / "a.csv", RAW_FIELDS, records)
    )
    assert values(raw_df, "name", "doctor", "test_results", "layout_fault") == [
        (t, t, t, None) for t in texts
    ]


@pytest.mark.parametrize(
    ("alphabet", "multiline"), [('a ",\\#\t\0', False), ('a ",\\\r\n', True)]
)
def test_clean_csv_round_trips_special_characters(spark, tmp_path, alphabet, multiline):
    texts = generate_all_strings(alphabet)
    columns = ("name", "doctor", "test_results")
    rows = [make_clean_row(**dict.fromkeys(columns, text)) for text in texts]
    csv_files.write_clean_csv(
        frame(spark, rows, SCHEMAS["clean_extract"]), str(tmp_path)
    )
    actual = values(csv_files.read_clean_csv(spark, str(tmp_path), multiline), *columns)
    assert Counter(actual) == Counter((text, text, text) for text in texts)


def test_large_archived_file_is_restored_in_chunks(spark, tmp_path):
    lines = [
        (7, 1, HEADER),
        *((7, line_no, f"Patient {line_no}") for line_no in range(2, 13)),
        (8, 1, HEADER),
    ]
    csv_files.restore_archived_files(
        frame(spark, lines, SCHEMAS["raw_csv_lines"]), str(tmp_path / "raw"), 4
    )
    records = values(
        csv_files.read_raw_csv(spark, str(tmp_path / "raw")), "file_id", "name"
    )
    assert len(list(tmp_path.glob("raw/file_id=7/piece=*"))) == 3
    assert sorted(records) == sorted(
        (7, text) for _, line_no, text in lines if line_no > 1
    )


def test_cleaning_supports_multiline_and_custom_date_pattern(spark, tmp_path):
    records = [
        make_raw_record(admission_date=day, medication="day 1\nday 2")
        for day in ("01/31/2024", "2024-01-31")
    ]
    records += [
        make_raw_record(admission_date=day) for day in ("02/30/2024", "1/31/2024 noon")
    ]
    raw_dir = write_csv(tmp_path / "raw/a.csv", RAW_FIELDS, records)
    clean_dir = str(tmp_path / "clean")
    assert clean_csv_files(
        spark, raw_dir, clean_dir, multiline=True, date_pattern="MM/dd/yyyy"
    ) == (4, 2, 1, 1)
    clean_df = csv_files.read_clean_csv(spark, clean_dir, multiline=True)
    assert values(clean_df, "admission_date", "medication") == [
        ("2024-01-31", "day 1\nday 2")
    ]


@pytest.mark.parametrize(
    "records", [[make_raw_record()], []], ids=["with records", "header only"]
)
@pytest.mark.parametrize(
    "fields", [FIELDS, (*FIELDS, FIELDS[0])], ids=["no room number", "a column twice"]
)
def test_invalid_header_in_any_file_fails_the_job(spark, tmp_path, fields, records):
    raw_dir = write_csv(tmp_path / "raw/a.csv", RAW_FIELDS, [make_raw_record()])
    write_csv(tmp_path / "raw/b.csv", fields, records)
    with pytest.raises(Exception, match="CSV header"):
        clean_csv_files(spark, raw_dir, str(tmp_path / "clean"))
    assert not (tmp_path / "clean").exists()


def test_cleaning_refuses_to_overwrite_input_or_unrelated_data(spark, tmp_path):
    raw_dir = write_csv(tmp_path / "raw/a.csv", RAW_FIELDS, [make_raw_record()])
    for clean_dir in (raw_dir, f"file:{raw_dir}/", str(tmp_path)):
        with pytest.raises(ValueError, match="apart"):
            clean_csv_files(spark, raw_dir, clean_dir)
    unrelated_dir = write_csv(tmp_path / "other/precious.csv", FIELDS, [])
    with pytest.raises(ValueError, match="precious.csv"):
        clean_csv_files(spark, raw_dir, unrelated_dir)
