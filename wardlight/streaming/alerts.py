"""Alerts raised from the update feed. Later corrections and voids never retract an alert."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wardlight.functions.scoring import DEFAULT_RISK_RULES, RiskRules, risk_score
from wardlight.operators.joins import join_lookup
from wardlight.plans.anomalies import PEER_GROUP_KEYS, peer_statistics, with_z_score
from wardlight.plans.readmissions import READMISSION_DAYS
from wardlight.plans.updates import UPDATE_ORDER, is_void
from wardlight.schema import STAY_KEY
from wardlight.scratch import materialize, store
from wardlight.sources import editions
from wardlight.streaming.base import (
    StreamJob,
    write_foreach_batch,
    write_parquet_stream,
    deduplicate_stream,
)
from wardlight.streaming.keyed_table import KeyedTable, build_clustering_key


class CriticalAlerts(StreamJob):
    """Emit one alert per stay that reaches the highest risk tier, referencing its earliest critical update.

    If an earlier critical update arrives late, it replaces the update referenced by the alert.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: RiskRules = DEFAULT_RISK_RULES
    ):
        super().__init__(spark, folder)
        self.rules = rules
        self.alerts = KeyedTable(
            spark,
            f"{folder}/alerts",
            "name string, hospital string, admission_date date, "
            "update_id bigint, recorded_at timestamp, total_risk_score int",
            STAY_KEY,
        )

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        first_critical = (
            source.withColumn("total_risk_score", risk_score(self.rules))
            .filter(
                ~is_void() & (F.col("total_risk_score") >= self.rules.critical_score)
            )
            .groupBy(*STAY_KEY)
            .agg(F.min(F.struct(*UPDATE_ORDER, "total_risk_score")).alias("first"))
            .select(*STAY_KEY, "first.*")
        )
        return {"alerts": write_foreach_batch(first_critical, self.alerts.merge)}

    def result(self) -> DataFrame:
        return self.alerts.read()


class BillingAlerts(StreamJob):
    """Emit one alert per update whose bill is more than `z` standard deviations above its peer group's mean.

    Peer statistics are computed from `admissions` on the first start and persisted, so a restart
    uses the same baseline even if the stored table has changed.
    """

    _SCHEMA = (
        "update_id bigint, name string, hospital string, medical_condition string, admission_type string, "
        "billing_amount decimal(10,2), z_score double"
    )

    def __init__(
        self, spark: SparkSession, folder: str, admissions: DataFrame, z: float = 2.0
    ):
        super().__init__(spark, folder)
        self.admissions = admissions
        self.z = z

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        baseline_path = f"{self.folder}/yardstick"
        if not editions.get_latest_version_path(self.spark, baseline_path):
            editions.publish_tables(
                self.spark,
                baseline_path,
                {"peers": lambda: peer_statistics(self.admissions, self.z)},
            )
        anomalies = (
            with_z_score(
                source.filter(~is_void()),
                editions.read_published(self.spark, baseline_path, "peers"),
            )
            .filter("is_anomaly")
            .select(
                "update_id",
                "name",
                "hospital",
                *PEER_GROUP_KEYS,
                "billing_amount",
                "z_score",
            )
        )
        return {
            "alerts": write_parquet_stream(
                deduplicate_stream(anomalies, ["update_id"]), f"{self.folder}/alerts"
            )
        }

    def result(self) -> DataFrame:
        return self.spark.read.schema(self._SCHEMA).parquet(f"{self.folder}/alerts")


class ReadmissionAlerts(StreamJob):
    """Emit one alert per `admit` 1 to 30 days after a `discharge` for the same name, regardless of arrival order.

    A stream-stream join would pair every admit for a name with each of its discharges. Instead, both
    are stored as dated events. Each batch reads only the events in its own and adjacent periods, and a
    running window over each name's distinct days finds the latest discharge before every admit.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        # Discharge events have a null `update_id`. `period` is the index of the event's 30-day bucket.
        self.events = KeyedTable(
            spark,
            f"{folder}/events",
            "name string, period bigint, day date, update_id bigint, hospital string",
            ["name", "period", "day", "update_id"],
            build_clustering_key(["name"], period=F.col("period")),
        )
        self.alerts = KeyedTable(
            spark,
            f"{folder}/alerts",
            "update_id bigint, name string, hospital string, admission_date date, "
            "previous_discharge date, gap_days int",
            ["update_id"],
        )

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        is_admit = F.col("change_type") == "admit"
        is_discharge = (F.col("change_type") == "discharge") & (
            F.col("discharge_date") >= F.col("admission_date")
        )
        event_date = F.when(is_admit, F.col("admission_date")).otherwise(
            F.col("discharge_date")
        )
        events = source.filter(is_admit | is_discharge).select(
            "name",
            F.floor(F.unix_date(event_date) / READMISSION_DAYS).alias("period"),
            event_date.alias("day"),
            *(
                F.when(is_admit, F.col(column)).alias(column)
                for column in ("update_id", "hospital")
            ),
        )
        return {"alerts": write_foreach_batch(events, self._match_batch)}

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _match_batch(self, events: DataFrame, batch_id: int) -> None:
        stored_batch = store(events.distinct())
        new_events = stored_batch.frame
        lookup_periods = F.explode(
            F.sequence(F.col("period") - 1, F.col("period") + 1)
        ).alias("period")
        prior_events = self.events.read(
            before=batch_id,
            matching=new_events.select("name", lookup_periods).distinct(),
        )
        combined_events = materialize(
            prior_events.withColumn("is_new", F.lit(False))
            .unionByName(new_events.withColumn("is_new", F.lit(True)))
            .groupBy(*new_events.columns)
            .agg(F.bool_or("is_new").alias("is_new"))
        )
        self.events.merge(stored_batch, batch_id)
        self.alerts.merge(_get_changed_alerts(combined_events), batch_id)


def _get_changed_alerts(events: DataFrame) -> DataFrame:
    """Return the alerts where either the admit or the latest preceding discharge is new."""
    is_admit = F.col("update_id").isNotNull()
    prior_days_window = (
        Window.partitionBy("name")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    discharge = F.when(
        F.col("new_discharge").isNotNull(), F.struct("day", "new_discharge")
    )
    days_after_discharge = (
        events.groupBy("name", "day")
        .agg(F.bool_or(F.when(~is_admit, F.col("is_new"))).alias("new_discharge"))
        .select(
            "name", "day", F.max(discharge).over(prior_days_window).alias("previous")
        )
        .withColumn("gap_days", F.datediff("day", "previous.day"))
        .filter(F.col("gap_days") <= READMISSION_DAYS)
    )
    return (
        join_lookup(events.filter(is_admit), days_after_discharge, ["name", "day"])
        .filter(F.col("is_new") | F.col("previous.new_discharge"))
        .select(
            "update_id",
            "name",
            "hospital",
            F.col("day").alias("admission_date"),
            F.col("previous.day").alias("previous_discharge"),
            "gap_days",
        )
    )
