"""Run the models on a dataset directory. Predictions are backtests: train before `cutoff`, score from then on."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardlight.models import audit, forecasts, segments
from wardlight.models.predictions import PREDICTORS
from wardlight.scratch import scratch_path
from wardlight.sources.dataset import read_admissions

CUTOFF = date(2025, 1, 1)


def predict_length_of_stay(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the actual and predicted length of stay for each admission on or after `cutoff`."""
    return _backtest(spark, data_dir, "length-of-stay", cutoff)


def predict_billing_amount(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the actual and predicted billing amount for each completed stay admitted on or after `cutoff`."""
    return _backtest(spark, data_dir, "billing-amount", cutoff)


def predict_test_result(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the actual test result and class probabilities for each admission on or after `cutoff`."""
    return _backtest(spark, data_dir, "test-result", cutoff)


def predict_readmission(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the readmission outcome and predicted risk for each discharge on or after `cutoff`."""
    return _backtest(spark, data_dir, "readmission", cutoff)


def forecast_monthly_admissions(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return actual and forecast admissions per condition for the eleven months starting at `cutoff`."""
    return forecasts.forecast_monthly_admissions(
        read_admissions(spark, data_dir), cutoff
    )


def patient_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's totals and cluster assignment."""
    return segments.patient_clusters(read_admissions(spark, data_dir))


def unusual_admission_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each admission's audit score and the main reason for it."""
    return audit.unusual_admission_scores(read_admissions(spark, data_dir))


def _backtest(
    spark: SparkSession, data_dir: str, model: str, cutoff: date
) -> DataFrame:
    train, predict, prepare = PREDICTORS[model]
    inputs = prepare(read_admissions(spark, data_dir))
    model_path = scratch_path(spark, "model")
    train(inputs, cutoff, model_path)
    return predict(inputs, cutoff, model_path)
