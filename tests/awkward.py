"""A small synthetic dataset of edge cases: hot keys, ties, duplicates, extreme values and corrupted text."""

import csv
import io
import math
import random
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_admission, make_arrow_table, update
from wardlight.schema import COLUMNS, MISSING_MARKERS, RAW_COLUMNS, RAW_FIELDS, STAY_KEY
from wardlight.sources.dataset import SCHEMAS, table_path

_PATIENT_NAMES = [
    "Pat One",
    "PAT ONE",
    " pat\tone ",
    "Pat Ones",
    "Pat Oned",
    "Pit Oned",
    "One Pat",
    "René Two",
    "René Two",
    "\U0001d49c Three",
    "Ａ Three",
    "#4 Four",
    'Al "Five", Jr\\',
    "",
    "x",
    "\U0001d49c" * 255,
]
_HOSPITALS = [
    "South",
    "south",
    'The "Old" Wing, East',
    "Care\\Rehab",
    '""',
    "West ",
    "Ås",
    "null",
]
_CONDITIONS = [
    "Asthma",
    "Asthma",
    "Cancer",
    "Cancer",
    "asthma",
    "Back Pain, Chronic",
    "Éczema",
]
_BILLING_AMOUNTS = [
    None,
    None,
    "0",
    "100",
    "100",
    "-100",
    "-40",
    "0.01",
    "499.99",
    "500",
    "-500",
    "99999999.99",
    "-99999999.99",
]
_RAW_AGES = [
    "30.0",
    "+30",
    " 30 ",
    "3e1",
    "30.7",
    "-0.5",
    "-0",
    "forty",
    "30d",
    "2147483647.9",
    "2147483648",
    "1e999",
]
_RAW_BILLING_AMOUNTS = [
    "1200.505",
    "1200.5050",
    "1200.506",
    "-15.005",
    "1.2e+04",
    ".5",
    "5.",
    "-0.0",
    "0",
    "$1,200.50",
    "Infinity",
    "0x10",
    "99999999.995",
    "99999999.994",
    "1e-9",
    "٣",
]
_RAW_DATES = [
    "2023-02-29",
    "2024-02-29",
    "2024-1-1",
    " 2024-01-01",
    "2024-01-01T00:00",
    "0000-01-01",
    "1500-03-01",
]
_RAW_TEXTS = [
    "none",
    " NA",
    "na",
    " ",
    "x" * 11,
    "x" * 256,
    'a "quoted", text',
    '"',
    "\\",
    '\\"',
    "#",
]
_CLEAN_BILLING_AMOUNTS = [
    math.nan,
    math.inf,
    -math.inf,
    1200.505,
    1200.506,
    -0.005,
    99999999.995,
    -99999999.994,
    1e300,
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    admissions = [_random_admission(rng) for _ in range(500)]
    admissions += rng.choices(admissions, k=40) + [admissions[0]] * 30
    admissions += [
        _random_admission(rng) | {key: row[key] for key in STAY_KEY}
        for row in rng.choices(admissions, k=60)
    ]
    raw_records = [
        _random_raw_record(rng, row) for row in rng.choices(admissions[:60], k=400)
    ]
    return {
        "admissions": admissions,
        "raw_admissions": [
            record | {"row_id": index, "file_id": rng.randrange(4)}
            for index, record in enumerate(raw_records)
        ],
        "raw_csv_lines": [
            line
            for file_id in range(3)
            for line in _generate_csv_lines(rng, file_id, raw_records[file_id::3])
        ],
        "clean_extract": [
            _random_clean_row(rng, row) for row in rng.choices(admissions, k=300)
        ],
        "admission_updates": _generate_updates(rng, admissions),
    }


def write_dataset(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table to `folder` as Parquet. Tables missing from `tables` are written empty."""
    for table, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(table, []), schema),
            table_path(str(folder), table),
        )
    return str(folder)


def _random_admission(rng: random.Random) -> dict:
    row = make_admission(
        day=rng.choice([0, 0, 1, rng.randrange(90), rng.randrange(-900, 600)]),
        stay=rng.choice([None, -3, 0, 0, 1, 7, 8, 15, 16, 25, 26, 30, 31, 400]),
        bill=rng.choice(
            [rng.choice(_BILLING_AMOUNTS), Decimal(rng.randrange(300_000)) / 100]
        ),
        name=rng.choice(
            [
                "Unknown Patient",
                rng.choice(_PATIENT_NAMES),
                f"Patient {rng.randrange(120)}",
            ]
        ),
        age=rng.choice([-1, 0, 17, 18, 34, 35, 54, 55, 74, 75, 120, 121, 2**31 - 1]),
        gender=rng.choice(["Female", "Female", "Female", "Male", "male "]),
        blood_type=rng.choice(["A+", "A+", "A+", "O-", "not tested"]),
        medical_condition=rng.choice(_CONDITIONS),
        doctor=rng.choice(
            ["Doctor 0", f"Doctor {rng.randrange(200)}", f"Doctor {rng.randrange(900)}"]
        ),
        hospital=rng.choice(
            ["North", rng.choice(_HOSPITALS), f"Clinic {rng.randrange(90)}"]
        ),
        insurance_provider=rng.choice([None, "Payer 1", "Payer 2", "NA"]),
        admission_type=rng.choice(
            ["Emergency", "Emergency", "Urgent", "Elective", "emergency"]
        ),
        medication=rng.choice(
            [
                None,
                "Drug 1",
                "Drug 1",
                "Drug 2",
                "",
                "day 1: Drug 1,\r\nday 2:\rrest\n" * 200,
            ]
        ),
        test_results=rng.choice(
            [
                None,
                "Normal",
                "Normal",
                "Abnormal",
                "Abnormal",
                "Inconclusive",
                " Normal",
            ]
        ),
    )
    return (
        row | {"admission_date": date(1901, 2, 28), "discharge_date": None}
        if rng.random() < 0.01
        else row
    )


def _random_raw_record(rng: random.Random, row: dict) -> dict:
    record = {
        name: None if row[name] is None else " ".join(str(row[name]).splitlines())
        for name in COLUMNS
    }
    record["room_number"] = rng.choice(["101", "101.0", "102", "NA"])
    dirty_values = {
        "age": _RAW_AGES,
        "billing_amount": _RAW_BILLING_AMOUNTS,
        "admission_date": _RAW_DATES,
        "discharge_date": _RAW_DATES,
    }
    for name in RAW_COLUMNS:
        if rng.random() < (0.12 if name in dirty_values else 0.02):
            record[name] = rng.choice(
                [*dirty_values.get(name, _RAW_TEXTS), None, rng.choice(MISSING_MARKERS)]
            )
    return record


def _generate_csv_lines(
    rng: random.Random, file_id: int, records: list[dict]
) -> list[dict]:
    rows = [[field.header for field in RAW_FIELDS]]
    for record in records:
        fields = [record[name] or "" for name in RAW_COLUMNS]
        malformed_rows = [
            fields[:1],
            fields[:9],
            [*fields, ""],
            [*fields, "", "extra"],
            rows[0],
            [],
        ]
        rows.append(rng.choice(malformed_rows) if rng.random() < 0.15 else fields)
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if file_id == 1 else csv.QUOTE_MINIMAL
    ).writerows(rows)
    lines = [*buffer.getvalue().splitlines(), " \t "]
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, 1)
    ][::-1]


def _random_clean_row(rng: random.Random, row: dict) -> dict:
    row = row | {
        "billing_amount": (
            None if row["billing_amount"] is None else float(row["billing_amount"])
        )
    }
    if rng.random() < 0.3:
        return row | {
            "file_id": rng.choice([7, 8]),
            "name": f"Newcomer {rng.randrange(9)}",
            "hospital": "North",
        }
    overrides = rng.choice(
        [
            {},
            {},
            {"billing_amount": rng.choice(_CLEAN_BILLING_AMOUNTS)},
            {
                rng.choice(
                    ["name", "blood_type", "insurance_provider", "medication"]
                ): rng.choice(["nan", *_RAW_TEXTS])
            },
            {"admission_date": None, "gender": None},
        ]
    )
    return row | overrides | {"file_id": rng.randrange(4)}


def _generate_updates(rng: random.Random, admissions: list[dict]) -> list[dict]:
    stays = admissions[:40] + [_random_admission(rng) for _ in range(80)]
    updates = []
    for update_id in range(400):
        stay = rng.choice([stays[0], rng.choice(stays), rng.choice(stays)])
        row = rng.choice(
            [stay, _random_admission(rng) | {key: stay[key] for key in STAY_KEY}]
        )
        change_type = rng.choice(
            ["admit", "admit", "amend", "discharge", "discharge", "void"]
        )
        updates.append(
            update(update_id, change_type, hour=rng.choice([0, 24, rng.randrange(300)]))
            | row
        )
    return updates + rng.choices(updates, k=40) + [updates[0]] * 20
