"""CSV files with headers and RFC 4180 quoting. Whitespace is never trimmed, and backslashes are literal."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from wardlight import folders
from wardlight.functions.exact import truncating_divide
from wardlight.operators.joins import join_lookup
from wardlight.schema import FIELDS, RAW_FIELDS, Field
from wardlight.scratch import Stored, store

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # The default is NUL, which would strip NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# U+FFFE and U+FFFF are Unicode noncharacters, so these options read each line after the header as one field.
_WHOLE_LINE_OPTIONS = _CSV_OPTIONS | {"sep": "￿", "quote": "￾", "mode": "FAILFAST"}

_QUOTED_TEXT_PATTERN = r'"(?:[^"]++|"")*+'
_COMPLETE_FIELD_PATTERN = rf'(?:{_QUOTED_TEXT_PATTERN}"[^,]*+|[^",][^,]*+)?+,'

_RECORDS_PER_FILE = 500_000
_OUTPUT_FILE_PATTERN = re.compile(r"part-.*\.csv|\..*\.crc|_SUCCESS|_temporary")


def read_raw_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read the raw CSV files under `path` as 15 string columns.

    Each file's header must contain exactly the 15 declared columns, in any order. Blank lines are skipped and
    short records are padded with nulls. The following metadata columns are added:

    - `source_file` is the file path. `file_id` is N under a `file_id=N` directory, and otherwise a hash of the
      file's path, size and modification time, so a redelivery under the same name counts as a new file.
    - `layout_fault` is `too_many_fields` or `open_quote` for a malformed record, whose text is in `damaged_record`.

    `multiline` allows line breaks inside quoted fields, but limits parallelism to one task per file.
    """
    return _read_csv(spark, path, RAW_FIELDS, multiline)


def stream_raw_csv(
    spark: SparkSession, path: str, batch_bytes: int = 64 << 30
) -> DataFrame:
    """Read raw CSV files as a stream, with the same output columns as `read_raw_csv`.

    Columns must be in the declared order, and an unclosed quote in the last field is not detected.
    """
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, enforceSchema=False
    )
    return _add_source_metadata(
        _parse_with_reader(reader, path, RAW_FIELDS), RAW_FIELDS
    )


def read_clean_csv(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read 14-column clean files like `read_raw_csv`, but flag short records as malformed (`too_few_fields`).

    Fields remain strings until `constraints.enforce_schema` casts them to their declared types, so that it
    can report which field failed to cast.
    """
    return _read_csv(spark, path, FIELDS, multiline)


def write_clean_csv(clean_df: DataFrame, path: str) -> None:
    """Overwrite the directory `path` with clean CSV files that have the 14-column header.

    The directory must be new or contain only previous output, so that a mistyped path cannot delete other data.
    """
    unexpected_files = [
        name
        for name in folders.list_child_names(clean_df.sparkSession, path)
        if not _OUTPUT_FILE_PATTERN.fullmatch(name)
    ]
    if unexpected_files:
        raise ValueError(
            f"{path} holds {unexpected_files[0]}, which is no earlier clean output, so it is not replaced."
        )
    output_df = clean_df.select(
        *(F.col(field.name).alias(field.header) for field in FIELDS)
    )
    output_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE).csv(
        path, mode="overwrite"
    )


def restore_archived_files(
    lines: DataFrame, output_dir: str, records_per_file: int = _RECORDS_PER_FILE
) -> None:
    """Rebuild CSV files under `output_dir/file_id=N` from (file_id, line_no, line_text) rows.

    Large files are split into chunks, each starting with the header, so that they can be written in parallel.
    """
    is_header = F.col("line_no") == 1
    chunked_lines = lines.withColumn(
        "piece", truncating_divide(F.col("line_no") - 1, records_per_file)
    )
    headers = (
        chunked_lines.groupBy("file_id")
        .agg(F.max("piece").alias("last_piece"))
        .join(lines.filter(is_header), "file_id")
        .select(
            *lines.columns, F.explode(F.sequence(F.lit(0), "last_piece")).alias("piece")
        )
    )
    (
        chunked_lines.filter(~is_header)
        .unionByName(headers)
        .repartition("file_id", "piece")
        .sortWithinPartitions("file_id", "piece", "line_no")
        .drop("line_no")
        .write.partitionBy("file_id", "piece")
        .text(output_dir)
    )


def _read_csv(
    spark: SparkSession, path: str, fields: Sequence[Field], multiline: bool
) -> DataFrame:
    if multiline:
        records = _parse_with_reader(spark.read.option("multiLine", True), path, fields)
    else:
        records = _parse_lines(spark, path, fields)
    records = _add_source_metadata(records, fields)
    reordered_files = _find_reordered_files(spark, path, fields)
    if reordered_files is None:
        return records
    packed_order = F.col("order")
    field_values = F.array(*(field.name for field in fields))
    aligned_columns = {
        field.name: field_values[
            F.coalesce(F.shiftright(packed_order, 4 * index) % 16, F.lit(index)).cast(
                "int"
            )
        ]
        for index, field in enumerate(fields)
    }
    return (
        join_lookup(records, reordered_files, ["source_file"], "left")
        .withColumns(aligned_columns)
        .drop("order")
    )


def _build_string_schema(fields: Sequence[Field]) -> StructType:
    """Build an all-string schema. The corrupt record column, `misfit`, captures records with the wrong field count."""
    return StructType(
        [
            StructField(name, StringType())
            for name in [*(field.header for field in fields), "misfit"]
        ]
    )


def _parse_lines(spark: SparkSession, path: str, fields: Sequence[Field]) -> DataFrame:
    """Parse each line into fields, keeping the raw `line`, which is needed to detect an unclosed final quote."""
    lines = (
        spark.read.schema("line string")
        .options(**_WHOLE_LINE_OPTIONS)
        .csv(path, recursiveFileLookup=True)
    )
    parsed = F.from_csv(
        "line",
        _build_string_schema(fields).toDDL(),
        _CSV_OPTIONS | {"columnNameOfCorruptRecord": "misfit"},
    )
    # The generator blocks predicate pushdown. With a plain projection, each filter would parse the line again.
    return lines.select("_metadata", "line", F.inline(F.array(parsed)))


def _parse_with_reader(
    reader: DataFrameReader | DataStreamReader, path: str, fields: Sequence[Field]
) -> DataFrame:
    records = (
        reader.schema(_build_string_schema(fields))
        # Headers and field counts are only fully validated when column pruning is disabled.
        .options(
            **_CSV_OPTIONS, columnPruning=False, columnNameOfCorruptRecord="misfit"
        ).csv(path, recursiveFileLookup=True)
    )
    # Spark rejects queries that read only the corrupt record column, so reference the first field as well.
    line = F.when(
        F.length("misfit") >= F.coalesce(F.length(fields[0].header), F.lit(0)),
        F.col("misfit"),
    )
    return records.select("_metadata", "*").withColumns({"line": line, "misfit": line})


def _add_source_metadata(records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    source_file = F.col("_metadata.file_path")
    layout_error = _detect_layout_error(fields)
    path_file_id = F.regexp_extract(source_file, r".*/file_id=(-?\d+)/", 1).try_cast(
        "long"
    )
    hashed_file_id = F.xxhash64(
        source_file, "_metadata.file_size", "_metadata.file_modification_time"
    )
    return records.select(
        F.coalesce(path_file_id, hashed_file_id).alias("file_id"),
        *(F.col(field.header).alias(field.name) for field in fields),
        source_file.alias("source_file"),
        layout_error.alias("layout_fault"),
        F.when(layout_error.isNotNull(), F.col("line")).alias("damaged_record"),
    )


def _detect_layout_error(fields: Sequence[Field]) -> Column:
    line = F.col("line")
    corrupt_record = F.col("misfit")
    error = F.when(
        line.contains('"')
        & line.rlike(rf"\A(?:{_COMPLETE_FIELD_PATTERN})*+{_QUOTED_TEXT_PATTERN}\z"),
        "open_quote",
    )
    error = error.when(
        corrupt_record.rlike(rf"\A(?:{_COMPLETE_FIELD_PATTERN}){{{len(fields)}}}"),
        "too_many_fields",
    )
    return (
        error
        if fields == RAW_FIELDS
        else error.when(corrupt_record.isNotNull(), "too_few_fields")
    )


def _find_reordered_files(
    spark: SparkSession, path: str, fields: Sequence[Field]
) -> Stored | None:
    """Validate every file's header and return (source_file, order) for files with reordered columns, if any.

    `order` is bit-packed, with four bits per declared column giving its position in the file.
    """
    expected_header = ",".join(field.header for field in fields)
    unquoted_header_sql = "replace(value, '\"', '')"
    positions = [
        f"find_in_set('{field.header}', {unquoted_header_sql}) - 1L" for field in fields
    ]
    packed_order = F.expr(
        f"CASE WHEN value LIKE '%Date of Admission%' AND length({unquoted_header_sql}) = {len(expected_header)} "
        f"AND least({', '.join(positions)}) >= 0 "
        f"THEN {' + '.join(f'shiftleft({position}, {4 * index})' for index, position in enumerate(positions))} ELSE -1 END"
    )
    source_file = F.col("_metadata.file_path").alias("source_file")
    mismatched_files = (
        spark.read.text(path, recursiveFileLookup=True)
        .filter(
            (F.col("_metadata.file_block_start") == 0)
            & F.col("value").rlike(r"[^\x00-\x20]")
        )
        .select(
            source_file,
            packed_order.alias("order"),
            F.monotonically_increasing_id().alias("position"),
        )
        .groupBy("source_file")
        .agg(F.min_by("order", "position").alias("order"))
        .filter(
            F.col("order") != sum(index << 4 * index for index in range(len(fields)))
        )
    )
    first_mismatch = mismatched_files.agg(
        F.min(F.struct("order", "source_file"))
    ).collect()[0][0]
    if first_mismatch and first_mismatch.order < 0:
        raise ValueError(
            f"The CSV header of {first_mismatch.source_file} does not name exactly these columns: {expected_header}."
        )
    return first_mismatch and store(mismatched_files)
