"""Admission record schemas for each pipeline stage: raw text, clean row, stored row and update."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


@dataclass(frozen=True)
class Field:
    """A column definition: its Spark name, its header in CSV files and databases, its type and its constraints."""

    name: str
    header: str
    type: DataType
    required: bool = False
    max_length: int | None = None


BILL_TYPE = DecimalType(10, 2)
TOTAL_TYPE = DecimalType(20, 2)

# The columns of a raw file, in file order. The room number is not stored.
RAW_FIELDS = (
    Field("name", "Name", StringType(), required=True, max_length=255),
    Field("age", "Age", IntegerType(), required=True),
    Field("gender", "Gender", StringType(), required=True, max_length=50),
    Field("blood_type", "Blood Type", StringType(), required=True, max_length=10),
    Field("medical_condition", "Medical Condition", StringType(), required=True),
    Field("admission_date", "Date of Admission", DateType(), required=True),
    Field("doctor", "Doctor", StringType(), required=True, max_length=255),
    Field("hospital", "Hospital", StringType(), required=True, max_length=255),
    Field("insurance_provider", "Insurance Provider", StringType(), max_length=255),
    Field("billing_amount", "Billing Amount", BILL_TYPE),
    Field("room_number", "Room Number", StringType()),
    Field(
        "admission_type", "Admission Type", StringType(), required=True, max_length=50
    ),
    Field("discharge_date", "Discharge Date", DateType()),
    Field("medication", "Medication", StringType()),
    Field("test_results", "Test Results", StringType()),
)
FIELDS = tuple(field for field in RAW_FIELDS if field.name != "room_number")

RAW_COLUMNS = tuple(field.name for field in RAW_FIELDS)
COLUMNS = tuple(field.name for field in FIELDS)
TEXT_COLUMNS = tuple(field.name for field in FIELDS if field.type == StringType())
DATE_COLUMNS = tuple(field.name for field in FIELDS if field.type == DateType())

# There is no patient or admission id, so these three columns form a stay's natural key.
STAY_KEY = ("name", "hospital", "admission_date")

# Null markers in source files. They are matched exactly, without trimming or case folding.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Documented values of the categorical columns. The table does not enforce them.
DOMAINS = {
    "gender": ("Female", "Male"),
    "blood_type": ("A+", "A-", "B+", "B-", "AB+", "AB-", "O+", "O-"),
    "admission_type": ("Emergency", "Urgent", "Elective"),
    "test_results": ("Normal", "Abnormal", "Inconclusive"),
}
OLDEST_PLAUSIBLE_AGE = 120

RAW_SCHEMA = StructType([StructField(name, StringType()) for name in RAW_COLUMNS])

# Clean rows have the table's types, except that billing amounts are not yet rounded to cents.
CLEAN_SCHEMA = StructType(
    [
        StructField(field.name, DoubleType() if field.type == BILL_TYPE else field.type)
        for field in FIELDS
    ]
)

TABLE_SCHEMA = StructType([StructField(field.name, field.type) for field in FIELDS])

UPDATE_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        StructField("change_type", StringType()),
        StructField("recorded_at", TimestampType()),
        StructField("received_at", TimestampType()),
        *TABLE_SCHEMA,
    ]
)
