"""Tables maintained incrementally from the update feed, including corrections and voids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wardlight.functions.exact import percent
from wardlight.functions.measures import count_type, month_start, total_billed
from wardlight.operators.joins import prefilter_by_keys
from wardlight.plans.updates import is_void, get_latest_updates
from wardlight.schema import COLUMNS, STAY_KEY, TABLE_SCHEMA
from wardlight.scratch import materialize, store
from wardlight.streaming.base import StreamJob, write_foreach_batch, deduplicate_stream
from wardlight.streaming.keyed_table import (
    INITIAL_BATCH_ID,
    KeyedTable,
    build_clustering_key,
)

_STAY_SCHEMA = "name string, hospital string, admission_date date"
_SECONDS_PER_DAY = 86_400


class CurrentStays(StreamJob):
    """Maintain the latest version of every stay that has not been voided.

    Voids are kept in state as tombstones, so a late-arriving older update cannot restore the stay.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.stays = KeyedTable(
            spark,
            f"{folder}/stays",
            f"update_id bigint, {TABLE_SCHEMA.toDDL()}",
            STAY_KEY,
        )

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        changes = get_latest_updates(source).select(
            "update_id", *COLUMNS, is_void().alias("deleted")
        )
        return {"stays": write_foreach_batch(changes, self.stays.merge)}

    def result(self) -> DataFrame:
        return self.stays.read()


class MonthlyRevenue(StreamJob):
    """Aggregate stays, emergencies and billing by month and insurer, using each stay's latest update.

    Each batch retracts the previous versions of its stays from the totals and adds the new ones. Spark's
    aggregation state does not expose previous values, so the aggregated versions are kept in a separate table.
    """

    _COUNTED = ("insurance_provider", "admission_type", "billing_amount")
    _GROUP = ("month_start", "insurance_provider")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.stays = KeyedTable(
            spark,
            f"{folder}/stays",
            f"{_STAY_SCHEMA}, recorded_at timestamp, update_id bigint, change_type string, "
            "insurance_provider string, admission_type string, billing_amount decimal(10,2)",
            STAY_KEY,
            build_clustering_key(STAY_KEY, period=F.unix_date("admission_date")),
        )
        self.totals = KeyedTable(
            spark,
            f"{folder}/totals",
            "month_start date, insurance_provider string, "
            "admissions bigint, emergency_admissions bigint, bills bigint, billed decimal(20,2)",
            self._GROUP,
        )

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        return {"totals": write_foreach_batch(source, self._count_batch)}

    def result(self) -> DataFrame:
        total_billing = F.when(F.col("bills") > 0, F.col("billed"))
        return (
            self.totals.read()
            .withColumn("total_billing", total_billing)
            .drop("bills", "billed")
        )

    def _count_batch(self, updates: DataFrame, batch_id: int) -> None:
        incoming = materialize(get_latest_updates(updates, self._COUNTED))
        previous = materialize(
            self.stays.read(before=batch_id, matching=incoming.select(*STAY_KEY))
        )
        current = get_latest_updates(previous.unionByName(incoming), self._COUNTED)
        self.stays.merge(current, batch_id)

        count_aggs = [
            F.sum(column).alias(column)
            for column in ("admissions", "emergency_admissions", "bills")
        ]
        subtotals = (
            self.totals.read(before=batch_id)
            .union(self._totals(previous, -1))
            .union(self._totals(current, 1))
        )
        totals = subtotals.groupBy(*self._GROUP).agg(
            *count_aggs, total_billed("billed").alias("billed")
        )
        self.totals.replace(totals.filter(F.col("admissions") > 0), batch_id)

    @staticmethod
    def _totals(stays: DataFrame, sign: int) -> DataFrame:
        measures = (
            F.count("*"),
            count_type("Emergency"),
            F.count("billing_amount"),
            total_billed(),
        )
        grouped = stays.filter(~is_void()).groupBy(month_start(), "insurance_provider")
        return grouped.agg(*(measure * sign for measure in measures))


class OpenStays(StreamJob):
    """Count the open stays per hospital, seeding the state with the open stays in `admissions`.

    A stored stay is open if none of its rows has a discharge date. `admissions` is read on the first start only.
    """

    def __init__(self, spark: SparkSession, folder: str, admissions: DataFrame):
        super().__init__(spark, folder)
        self.admissions = admissions
        self.stays = KeyedTable(
            spark,
            f"{folder}/stays",
            _STAY_SCHEMA,
            STAY_KEY,
            build_clustering_key(["hospital"]),
        )
        counts_schema = "hospital string, open_stays bigint, oldest_admission date, newest_admission date"
        self.counts = KeyedTable(spark, f"{folder}/counts", counts_schema, ["hospital"])

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        if not self.counts.is_started():
            self.stays.replace(self._stored_open_stays(), INITIAL_BATCH_ID)
            self.counts.replace(self._count(self.stays.read()), INITIAL_BATCH_ID)
        is_closed = is_void() | F.col("discharge_date").isNotNull()
        changes = get_latest_updates(source, ["discharge_date"]).select(
            *STAY_KEY, is_closed.alias("deleted")
        )
        return {"counts": write_foreach_batch(changes, self._apply_batch)}

    def result(self) -> DataFrame:
        return self.counts.read()

    def _stored_open_stays(self) -> DataFrame:
        undischarged_keys = self.admissions.filter(
            F.col("discharge_date").isNull()
        ).select(*STAY_KEY)
        return (
            prefilter_by_keys(self.admissions, undischarged_keys)
            .groupBy(*STAY_KEY)
            .agg(F.count("discharge_date").alias("discharges"))
            .filter(F.col("discharges") == 0)
            .select(*STAY_KEY)
        )

    def _apply_batch(self, changes: DataFrame, batch_id: int) -> None:
        """Merge `changes` and re-aggregate the affected hospitals, as a minimum date cannot be retracted like a sum."""
        stored_batch = store(changes)
        self.stays.merge(stored_batch, batch_id)
        hospitals = stored_batch.frame.select("hospital").distinct()
        counts = hospitals.join(
            self._count(self.stays.read(matching=hospitals)), "hospital", "left"
        )
        self.counts.merge(
            counts.withColumn("deleted", F.col("open_stays").isNull()), batch_id
        )

    @staticmethod
    def _count(stays: DataFrame) -> DataFrame:
        return stays.groupBy("hospital").agg(
            F.count("*").alias("open_stays"),
            F.min("admission_date").alias("oldest_admission"),
            F.max("admission_date").alias("newest_admission"),
        )


class EmergencyWindows(StreamJob):
    """Compute admissions and emergency share per condition over 7-day sliding windows starting each UTC midnight."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.windows = KeyedTable(
            spark,
            f"{folder}/windows",
            "window_start date, medical_condition string, "
            "admissions bigint, emergency_admissions bigint, emergency_pct decimal(4,1)",
            ["window_start", "medical_condition"],
        )

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        admits = source.filter(F.col("change_type") == "admit")
        admits = admits.select(
            "update_id", "recorded_at", "medical_condition", "admission_type"
        )
        # Derive the date from epoch seconds, because a cast to date would use the session time zone.
        utc_day = F.date_from_unix_date(
            F.floor(F.unix_seconds("window.start") / _SECONDS_PER_DAY).cast("int")
        )
        changes = (
            deduplicate_stream(admits, ["update_id"])
            .groupBy(F.window("recorded_at", "7 days", "1 day"), "medical_condition")
            .agg(
                F.count("*").alias("admissions"),
                count_type("Emergency").alias("emergency_admissions"),
            )
            .withColumn("window_start", utc_day)
            .withColumn(
                "emergency_pct",
                percent(F.col("emergency_admissions"), F.col("admissions")),
            )
            .drop("window")
        )
        return {"windows": write_foreach_batch(changes, self.windows.merge)}

    def result(self) -> DataFrame:
        return self.windows.read()
