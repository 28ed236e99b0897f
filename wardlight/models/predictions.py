"""Four admission-level prediction models.

Each `train_` function fits a model on data known before `cutoff` and saves it. The matching `predict_`
function loads that model and scores the stays from `cutoff` on, which are held out from training.

Length of stay and billing amount are log-transformed because their effects are multiplicative and this limits
the influence of outliers. The prediction is therefore a typical value rather than an arithmetic mean.
"""

from collections.abc import Callable
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.measures import clamped_age, stay_days
from wardlight.models import linear
from wardlight.plans.readmissions import READMISSION_DAYS, with_patient_history
from wardlight.schema import DOMAINS, STAY_KEY
from wardlight.scratch import materialize

_TEST_RESULT_CLASSES = list(DOMAINS["test_results"])


def train_length_of_stay(admissions: DataFrame, cutoff: date, model_path: str) -> None:
    """Train the length-of-stay model on completed stays, using features known at admission."""
    completed_stays = admissions.filter(
        (F.col("admission_date") < cutoff) & (stay_days() >= 0)
    )
    linear.train_regression(
        completed_stays, _admission_features(), F.log1p(stay_days()), model_path
    )


def predict_length_of_stay(
    admissions: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    holdout = admissions.filter(F.col("admission_date") >= cutoff)
    return linear.with_prediction(holdout, _admission_features(), model_path).select(
        *STAY_KEY,
        stay_days().alias("actual_stay"),
        F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_stay"),
    )


def train_billing_amount(admissions: DataFrame, cutoff: date, model_path: str) -> None:
    """Train the billing model on completed stays with a positive billing amount."""
    billed_stays = admissions.filter(
        (F.col("admission_date") < cutoff)
        & (stay_days() >= 0)
        & (F.col("billing_amount") > 0)
    )
    linear.train_regression(
        billed_stays, _discharge_features(), F.log("billing_amount"), model_path
    )


def predict_billing_amount(
    admissions: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Predict the billing amount for each completed stay, including unbilled stays."""
    completed_stays = admissions.filter(
        (F.col("admission_date") >= cutoff) & (stay_days() >= 0)
    )
    return linear.with_prediction(
        completed_stays, _discharge_features(), model_path
    ).select(*STAY_KEY, "billing_amount", F.exp("prediction").alias("predicted_bill"))


def train_test_result(admissions: DataFrame, cutoff: date, model_path: str) -> None:
    """Train a classifier for the three documented test results on patient, condition and medication features."""
    labelled = admissions.filter(
        (F.col("admission_date") < cutoff)
        & F.col("test_results").isin(_TEST_RESULT_CLASSES)
    )
    label = F.array_position(F.lit(_TEST_RESULT_CLASSES), F.col("test_results")) - 1
    linear.train_classifier(
        labelled, _treatment_features(), label, len(_TEST_RESULT_CLASSES), model_path
    )


def predict_test_result(
    admissions: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    holdout = admissions.filter(F.col("admission_date") >= cutoff)
    probabilities = [
        F.col("chances")[index].alias(f"p_{result.lower()}")
        for index, result in enumerate(_TEST_RESULT_CLASSES)
    ]
    return linear.with_probabilities(holdout, _treatment_features(), model_path).select(
        *STAY_KEY, "test_results", *probabilities
    )


def readmission_inputs(admissions: DataFrame) -> DataFrame:
    """Materialize the readmission model's input columns, with each row's patient history and outcome."""
    projected = admissions.select(
        *STAY_KEY,
        "discharge_date",
        "age",
        "medical_condition",
        "admission_type",
        "test_results",
    )
    return materialize(with_patient_history(projected))


def train_readmission(histories: DataFrame, cutoff: date, model_path: str) -> None:
    """Train the 30-day readmission classifier on discharges whose follow-up window ended before `cutoff`.

    `histories` is the output of `readmission_inputs`, for both training and prediction.
    """
    follow_up_complete = F.col("discharge_date") < cutoff - timedelta(
        READMISSION_DAYS + 1
    )
    discharges = histories.filter(follow_up_complete & (stay_days() >= 0))
    linear.train_classifier(
        discharges, _history_features(), F.col("readmitted"), 2, model_path
    )


def predict_readmission(
    histories: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Return the outcome and predicted risk for each discharge. The prediction uses no post-discharge data."""
    discharges = histories.filter(
        (F.col("discharge_date") >= cutoff) & (stay_days() >= 0)
    )
    return linear.with_probabilities(
        discharges, _history_features(), model_path
    ).select(
        *STAY_KEY,
        "discharge_date",
        "readmitted",
        F.col("chances")[1].alias("readmission_risk"),
    )


class Predictor(NamedTuple):
    """A model's pipeline steps. `prepare` transforms admissions into the input of `train` and `predict`."""

    train: Callable[[DataFrame, date, str], None]
    predict: Callable[[DataFrame, date, str], DataFrame]
    prepare: Callable[[DataFrame], DataFrame] = lambda admissions: admissions


PREDICTORS = {
    "length-of-stay": Predictor(train_length_of_stay, predict_length_of_stay),
    "billing-amount": Predictor(train_billing_amount, predict_billing_amount),
    "test-result": Predictor(train_test_result, predict_test_result),
    "readmission": Predictor(
        train_readmission, predict_readmission, readmission_inputs
    ),
}


def _admission_features() -> dict[str, Column]:
    return {
        "condition": F.col("medical_condition"),
        "type": F.col("admission_type"),
        "decade": F.floor(clamped_age() / 10),
    }


def _treatment_features() -> dict[str, Column]:
    return _admission_features() | {"medication": F.col("medication")}


def _discharge_features() -> dict[str, Column]:
    return _admission_features() | {"stay": F.floor(4 * F.log2(stay_days() + 1))}


def _history_features() -> dict[str, Column]:
    days_since_discharge = F.datediff("admission_date", "previous_discharge")
    return _admission_features() | {
        "stay": F.floor(F.log2(stay_days() + 1)),
        "result": F.col("test_results"),
        "at_home": F.floor(F.log(6.0, days_since_discharge)),
    }
