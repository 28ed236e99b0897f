"""Change data capture (CDC) for stays. Each update contains the full row, and a `void` deletes the stay.

Updates are ordered by event time (when the hospital recorded them), then by id. Arrival time is ignored,
so late, out-of-order and duplicate deliveries all produce the same result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.exact import percent
from wardlight.operators.joins import join_lookup
from wardlight.operators.ordering import with_leads_and_running_counts
from wardlight.schema import COLUMNS, STAY_KEY

UPDATE_ORDER = ("recorded_at", "update_id")


def is_void() -> Column:
    return F.col("change_type") == "void"


def get_latest_updates(
    updates: DataFrame, columns: Sequence[str] = COLUMNS
) -> DataFrame:
    """Return the latest update per stay, including voids. Supports streaming DataFrames.

    The result contains the stay key, the ordering columns, the change type and `columns`.
    """
    non_key_columns = [column for column in columns if column not in STAY_KEY]
    latest = F.max(F.struct(*UPDATE_ORDER, "change_type", *non_key_columns))
    return (
        updates.groupBy(*STAY_KEY)
        .agg(latest.alias("latest"))
        .select(*STAY_KEY, "latest.*")
    )


def get_unapplied_updates(updates: DataFrame, applied_updates: DataFrame) -> DataFrame:
    """Return the latest update per stay, unless `applied_updates` shows that a newer one was already merged."""
    sort_key = F.struct(*UPDATE_ORDER)
    joined = get_latest_updates(updates).join(
        applied_updates.select(*STAY_KEY, sort_key.alias("applied")),
        list(STAY_KEY),
        "left",
    )
    return joined.filter(
        F.col("applied").isNull() | (sort_key >= F.col("applied"))
    ).drop("applied")


def apply_updates(admissions: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Upsert `latest_updates` (one per stay), replacing all rows of each updated stay and deleting voided stays."""
    unchanged = join_lookup(
        admissions, latest_updates.select(*STAY_KEY), STAY_KEY, "left_anti"
    )
    return unchanged.select(*COLUMNS).union(
        latest_updates.filter(~is_void()).select(*COLUMNS)
    )


def stay_versions(updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of stays. Each version is valid from its `recorded_at` until the next update's."""
    history = with_leads_and_running_counts(
        updates.select(*UPDATE_ORDER, "change_type", *COLUMNS),
        STAY_KEY,
        UPDATE_ORDER,
        leads={"valid_to": "recorded_at"},
        running_counts={"version": ~is_void()},
    )
    return history.filter(~is_void()).select(
        "update_id",
        F.col("version").cast("int"),
        F.col("recorded_at").alias("valid_from"),
        "valid_to",
        *COLUMNS
    )


def stays_as_of(versions: DataFrame, timestamp: Column) -> DataFrame:
    """Return a snapshot of stays as of `timestamp`, in the table's schema so that any report can be rerun."""
    is_effective = (F.col("valid_from") <= timestamp) & ~(
        F.col("valid_to") <= timestamp
    ).eqNullSafe(True)
    return versions.filter(is_effective).select(*COLUMNS)


def feed_delays(updates: DataFrame, late_after_hours: float = 1) -> DataFrame:
    """Count duplicate and late-arriving updates per hospital, to show how far live metrics can lag."""
    delay_hours = (F.unix_micros("received_at") - F.unix_micros("recorded_at")) / 3.6e9
    late_count = F.count_if(delay_hours > late_after_hours)
    return (
        updates.groupBy("update_id", "hospital", "recorded_at", "received_at")
        .count()
        .groupBy("hospital")
        .agg(
            F.count("*").alias("updates"),
            (F.sum("count") - F.count("*")).alias("repeated_deliveries"),
            late_count.alias("late_updates"),
            percent(late_count, F.count("*")).alias("late_pct"),
            F.max(delay_hours).alias("longest_delay_hours"),
        )
    )
