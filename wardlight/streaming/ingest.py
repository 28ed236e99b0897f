"""Streaming ingestion that cleans and loads raw records as their files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wardlight.functions.text import fingerprint
from wardlight.plans.cleaning import truncate_ages, parse_records
from wardlight.plans.constraints import enforce_schema
from wardlight.schema import COLUMNS, TABLE_SCHEMA
from wardlight.streaming.base import StreamJob, write_parquet_stream, deduplicate_stream


class CleanAndLoad(StreamJob):
    """Append valid rows to `<folder>/admissions` and every rejected record to `<folder>/quarantine`.

    Applies the same rules as the batch jobs. Valid rows are deduplicated across all ingested files, using
    a record hash computed before the age is truncated and the billing amount is rounded.
    """

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        parsed, malformed = parse_records(source)
        valid, invalid = enforce_schema(
            truncate_ages(parsed.withColumn("digest", fingerprint(*COLUMNS)))
        )
        deduplicated = deduplicate_stream(
            valid.select("digest", *COLUMNS), ["digest"]
        ).drop("digest")
        invalid_as_text = invalid.drop("digest").withColumns(
            {name: invalid[name].cast("string") for name in COLUMNS}
        )
        rejected = malformed.unionByName(invalid_as_text, allowMissingColumns=True)
        return {
            "admissions": write_parquet_stream(
                deduplicated, f"{self.folder}/admissions"
            ),
            "quarantine": write_parquet_stream(rejected, f"{self.folder}/quarantine"),
        }

    def result(self) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMA).parquet(f"{self.folder}/admissions")

    def rejected(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/quarantine")
