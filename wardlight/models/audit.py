"""Anomaly scoring to prioritize admissions for audit."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.measures import stay_days
from wardlight.functions.scoring import age_band, first_match
from wardlight.operators.joins import join_lookup
from wardlight.schema import STAY_KEY
from wardlight.scratch import store


def train_anomaly_model(admissions: DataFrame) -> DataFrame:
    """Return the `surprise` score of every observed (facet, context, value) combination.

    The score is ln(count of the most frequent value / count of this value) within a facet and context.
    The model has one row per combination of codes and buckets, so it does not grow with the input table.
    """
    facets = [
        F.struct(
            F.lit(name).alias("facet"), context.alias("context"), value.alias("value")
        )
        for name, (context, value) in _facets().items()
    ]
    max_count = F.max(F.count("*")).over(Window.partitionBy("facet", "context"))
    return (
        admissions.select(F.inline(F.array(*facets)))
        .groupBy("facet", "context", "value")
        .agg(F.log(max_count / F.count("*")).alias("surprise"))
    )


def unusual_admission_scores(
    admissions: DataFrame, model: DataFrame | None = None
) -> DataFrame:
    """Score each admission by summing its facet scores, and report the top contributing facet as `main_reason`.

    A fully typical admission scores 0 and has a null reason. If no model is given, one is trained on
    `admissions`. Unseen values receive the model's maximum score plus 1.
    """
    model = store(
        train_anomaly_model(admissions) if model is None else model,
        greatest=F.max("surprise"),
    )
    unseen_score = F.lit((model.metrics["greatest"] or 0.0) + 1)
    facets = _facets()
    for name, (context, value) in facets.items():
        join_keys = {"facet": F.lit(name), "context": context, "value": value}
        admissions = (
            join_lookup(
                admissions.withColumns(join_keys), model, list(join_keys), "left"
            )
            .withColumn(f"{name}_surprise", F.coalesce("surprise", unseen_score))
            .drop(*join_keys, "surprise")
        )

    facet_scores = {name: F.col(f"{name}_surprise") for name in facets}
    max_score = F.greatest(*facet_scores.values())
    reason = first_match(
        ((score == max_score, name) for name, score in facet_scores.items()), ""
    )
    return admissions.select(
        *STAY_KEY,
        "age",
        "medical_condition",
        "medication",
        stay_days().alias("length_of_stay"),
        "billing_amount",
        sum(facet_scores.values()).alias("unusual_score"),
        F.when(max_score > 0, reason).alias("main_reason"),
    )


def _facets() -> dict[str, tuple[Column, Column]]:
    """Return the (context, value) columns for each facet. Bills are compared among stays of similar length,
    so that a long stay is not also counted as a billing anomaly."""
    condition = F.col("medical_condition")
    stay_bucket = _log_bucket(stay_days(), 1)
    return {
        "condition": (F.lit(""), condition),
        "age": (condition, F.floor(F.col("age") / 10).cast("string")),
        "medication": (condition, F.col("medication")),
        "stay": (F.concat_ws(" / ", condition, age_band()), stay_bucket),
        "bill": (
            F.concat_ws(" / ", condition, stay_bucket),
            _log_bucket(F.col("billing_amount"), 2),
        ),
    }


def _log_bucket(amount: Column, buckets_per_doubling: int) -> Column:
    """Bucket `amount` on a signed logarithmic scale, with a separate bucket for zero."""
    return (
        (F.signum(amount) * F.floor(buckets_per_doubling * F.log2(F.abs(amount) + 1)))
        .cast("int")
        .cast("string")
    )
