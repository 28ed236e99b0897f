"""Readers for an admissions dataset directory, which contains one `<table>.parquet` per pipeline stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from wardlight.schema import CLEAN_SCHEMA, RAW_SCHEMA, TABLE_SCHEMA, UPDATE_SCHEMA

_FILE_ID_FIELD = StructField("file_id", LongType())

SCHEMAS = {
    # Raw CSV files, archived line by line. Line 1 of each file is its header.
    "raw_csv_lines": StructType(
        [
            _FILE_ID_FIELD,
            StructField("line_no", LongType()),
            StructField("line_text", StringType()),
        ]
    ),
    # Raw records, parsed into string columns.
    "raw_admissions": StructType(
        [StructField("row_id", LongType()), _FILE_ID_FIELD, *RAW_SCHEMA]
    ),
    # Clean files staged for loading.
    "clean_extract": StructType([_FILE_ID_FIELD, *CLEAN_SCHEMA]),
    # The loaded admissions table.
    "admissions": TABLE_SCHEMA,
    # The change data capture (CDC) feed of updates to stays.
    "admission_updates": UPDATE_SCHEMA,
}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "admissions")


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int = 64 << 30
) -> DataFrame:
    """Stream Parquet files as they arrive under `path`, in micro-batches of up to roughly `batch_bytes`."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    # File streams require a directory or a glob. The braces make the path a glob, so single-file tables work too.
    return stream_parquet(spark, table_path(data_dir, f"{{{table}}}"), SCHEMAS[table])
