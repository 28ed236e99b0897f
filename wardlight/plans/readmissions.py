"""Readmissions and continuous episodes of care, derived from each patient's stays.

To avoid a self-join, admissions and discharges are exploded into one event timeline, and a running
window finds the previous or next event. A hot key, such as a placeholder name, is first reduced to its
distinct dates to limit skew, and the result is then joined back to its rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.exact import percent
from wardlight.functions.measures import stay_days, total_billed
from wardlight.operators.joins import join_lookup
from wardlight.operators.skew import apply_per_group
from wardlight.scratch import materialize

READMISSION_DAYS = 30

_STAY_PERIOD_COLUMNS = ("name", "admission_date", "discharge_date")


def readmission_rates(admissions: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Compute each hospital's readmission counts and rate over distinct discharges.

    A readmission is an admission with the same patient name 1 to `days` days after a discharge.
    """

    def flag_same_hospital(stays: DataFrame) -> DataFrame:
        return _flag_readmissions(
            stays.distinct(), ["name", "hospital"], days, "readmitted_here"
        )

    def flag_any_hospital(stays: DataFrame) -> DataFrame:
        return _flag_readmissions(stays, ["name"], days, "readmitted")

    def flag_any_hospital_for_hot_keys(stays: DataFrame) -> DataFrame:
        stays = materialize(stays.distinct())
        return join_lookup(
            stays,
            flag_any_hospital(stays.select(*_STAY_PERIOD_COLUMNS).distinct()),
            _STAY_PERIOD_COLUMNS,
        )

    discharges = apply_per_group(
        admissions.select(*_STAY_PERIOD_COLUMNS, "hospital"),
        ["name"],
        ordinary=lambda stays: flag_same_hospital(flag_any_hospital(stays)),
        hot=lambda stays: flag_same_hospital(flag_any_hospital_for_hot_keys(stays)),
    )
    return (
        discharges.filter(stay_days() >= 0)
        .groupBy("hospital")
        .agg(
            F.count("*").alias("discharges"),
            F.count_if("readmitted").alias("readmitted"),
            F.count_if("readmitted_here").alias("readmitted_here"),
            percent(F.count_if("readmitted"), F.count("*")).alias(
                "readmission_rate_pct"
            ),
        )
    )


def with_patient_history(
    admissions: DataFrame, days: int = READMISSION_DAYS
) -> DataFrame:
    """Add `previous_discharge` (the latest discharge for the same name before this admission) and `readmitted`."""

    def add_history(stays: DataFrame) -> DataFrame:
        lookback_window = (
            Window.partitionBy("name")
            .orderBy("_day", "_leaves")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        previous_discharge = F.max(F.when(F.col("_leaves"), F.col("_day"))).over(
            lookback_window
        )
        with_previous_discharge = _compute_over_stay_events(
            stays, "previous_discharge", previous_discharge, at_discharge=False
        )
        return _flag_readmissions(with_previous_discharge, ["name"], days, "readmitted")

    return apply_per_group(
        admissions,
        ["name"],
        ordinary=add_history,
        hot=lambda stays: join_lookup(
            stays,
            add_history(stays.select(*_STAY_PERIOD_COLUMNS).distinct()),
            _STAY_PERIOD_COLUMNS,
        ),
    )


def care_episodes(admissions: DataFrame) -> DataFrame:
    """Merge each patient's stays that overlap on at least one day, directly or transitively, into episodes.

    A stay with a missing or invalid discharge date covers only its admission date.
    """

    def add_episode_start(stays: DataFrame) -> DataFrame:
        patient_window = Window.partitionBy("name").orderBy("admission_date")
        max_previous_end = F.max("last_day").over(
            patient_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_episode = ~(F.col("admission_date") <= max_previous_end).eqNullSafe(True)
        with_starts = stays.withColumn(
            "episode_start", F.when(is_new_episode, F.col("admission_date"))
        )
        return with_starts.withColumn(
            "episode_start", F.max("episode_start").over(patient_window)
        )

    def add_episode_start_for_hot_keys(stays: DataFrame) -> DataFrame:
        patient_day_keys = ["name", "admission_date"]
        last_day = F.max("last_day").alias("last_day")
        sum_exprs = F.sum("rows").alias("rows"), total_billed().alias("billing_amount")
        stays = materialize(
            stays.groupBy(*patient_day_keys, "hospital").agg(last_day, *sum_exprs)
        )
        return join_lookup(
            stays,
            add_episode_start(stays.groupBy(*patient_day_keys).agg(last_day)).drop(
                "last_day"
            ),
            patient_day_keys,
        )

    def summarize_episodes(stays: DataFrame) -> DataFrame:
        return stays.groupBy("name", "episode_start").agg(
            F.max("last_day").alias("episode_end"),
            F.sum("rows").alias("admissions"),
            F.count_distinct("hospital").alias("hospitals"),
            total_billed().alias("total_billing"),
        )

    return apply_per_group(
        admissions.withColumns(
            {
                "last_day": F.greatest("admission_date", "discharge_date"),
                "rows": F.lit(1),
            }
        ),
        ["name"],
        ordinary=lambda stays: summarize_episodes(add_episode_start(stays)),
        hot=lambda stays: summarize_episodes(add_episode_start_for_hot_keys(stays)),
    )


def _flag_readmissions(
    stays: DataFrame, keys: Sequence[str], days: int, output_column: str
) -> DataFrame:
    """Flag each stay whose discharge is followed 1 to `days` days later by an admission with the same `keys`."""
    descending_window = Window.partitionBy(*keys).orderBy(
        F.desc("_day"), F.desc("_leaves")
    )
    lookahead_window = descending_window.rowsBetween(Window.unboundedPreceding, 0)
    next_admission = F.min(F.when(~F.col("_leaves"), F.col("_day"))).over(
        lookahead_window
    )
    return _compute_over_stay_events(
        stays,
        output_column,
        (F.datediff(next_admission, "_day") <= days).eqNullSafe(True),
        at_discharge=True,
    )


def _compute_over_stay_events(
    stays: DataFrame, output_column: str, expr: Column, at_discharge: bool
) -> DataFrame:
    """Explode each stay into admission and discharge events, evaluate `expr`, and keep one event per stay.

    `at_discharge` selects which event is kept. `expr` can reference `_leaves` (true for discharge events)
    and `_day` (the event date, null for a missing or invalid discharge date).
    """
    is_discharge = F.col("_leaves")
    event_date = F.when(~is_discharge, F.col("admission_date")).when(
        stay_days() >= 0, F.col("discharge_date")
    )
    return (
        stays.withColumn("_leaves", F.explode(F.lit([False, True])))
        .withColumn("_day", event_date)
        .withColumn(output_column, expr)
        .filter(is_discharge == at_discharge)
        .drop("_leaves", "_day")
    )
