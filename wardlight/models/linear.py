"""Linear models over categorical features, fitted with MLlib on pre-aggregated rows.

Every feature is a code or a bucket, so admissions with identical features can be aggregated into one weighted
example without changing the fit. The table is scanned once, and the solver iterates over the few distinct
examples. Feature hashing avoids a vocabulary and includes every value, regardless of cardinality.
L2 regularization shrinks the coefficients of rare values toward zero; those of unseen values remain zero.
"""

import warnings
from collections.abc import Mapping

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.scratch import release, store

# Hash buckets allocated per distinct value. Each value is hashed twice, so it almost never collides in both buckets.
_HASH_BUCKETS_PER_VALUE = 256

# L2 penalties relative to the summed loss: equivalent to a few rows, regardless of table size.
_REGRESSION_PENALTY = 2.0
_CLASSIFIER_PENALTY = 10.0

_TOLERANCE = 1e-6
_MOST_ITERATIONS = 1000
_NEUTRAL_WEIGHT = 0.01


def train_regression(
    rows: DataFrame, features: Mapping[str, Column], target: Column, model_path: str
) -> None:
    """Fit `target` by least squares and save the model at `model_path`, which must not exist yet."""
    examples = rows.groupBy(_build_feature_tokens(features)).agg(
        F.avg(target).alias("label"), F.count("*").alias("count")
    )
    _fit(
        LinearRegression(solver="l-bfgs"),
        _REGRESSION_PENALTY,
        examples,
        [0],
        model_path,
    )


def train_classifier(
    rows: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    num_classes: int,
    model_path: str,
) -> None:
    """Fit a logistic regression on `label` (0 to `num_classes` - 1) and save the model at `model_path`."""
    examples = rows.groupBy(
        _build_feature_tokens(features), label.cast("double").alias("label")
    ).count()
    _fit(
        LogisticRegression(),
        _CLASSIFIER_PENALTY,
        examples,
        list(range(num_classes)),
        model_path,
    )


def with_prediction(
    rows: DataFrame, features: Mapping[str, Column], model_path: str
) -> DataFrame:
    """Add the column `prediction` from the saved model."""
    return PipelineModel.load(model_path).transform(
        _with_hash_keys(rows.select("*", _build_feature_tokens(features)))
    )


def with_probabilities(
    rows: DataFrame, features: Mapping[str, Column], model_path: str
) -> DataFrame:
    """Add the column `chances` from the saved classifier: one positive probability per class."""
    return with_prediction(rows, features, model_path).withColumn(
        "chances", vector_to_array(F.col("probability"))
    )


def _build_feature_tokens(features: Mapping[str, Column]) -> Column:
    tokens = (
        F.concat_ws("=", F.lit(name), value.cast("string"))
        for name, value in features.items()
    )
    return F.array(*tokens).alias("tokens")


def _with_hash_keys(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "hash_keys", F.concat("tokens", F.transform("tokens", F.reverse))
    )


def _fit(
    estimator: Estimator,
    penalty: float,
    examples: DataFrame,
    neutral_labels: list[int],
    model_path: str,
) -> None:
    """Fit and save the model. Low-weight neutral examples keep it defined for missing classes or empty input."""
    neutral_examples = examples.sparkSession.range(0, 1, 1, 1).select(
        F.array().cast("array<string>"),
        F.explode(F.lit(neutral_labels)),
        F.lit(_NEUTRAL_WEIGHT),
    )
    examples = store(examples.union(neutral_examples), weight=F.sum("count"))
    num_tokens = examples.frame.select(F.explode("tokens")).distinct().count()
    if not num_tokens:
        warnings.warn(
            "There are too few rows to train on, so the model predicts a constant.",
            stacklevel=3,
        )

    hashing_tf = HashingTF(
        inputCol="hash_keys",
        outputCol="features",
        numFeatures=max(num_tokens, 1) * _HASH_BUCKETS_PER_VALUE,
    )
    estimator.setParams(
        weightCol="count",
        regParam=penalty / examples.metrics["weight"],
        standardization=False,
        tol=_TOLERANCE,
        maxIter=_MOST_ITERATIONS,
    )
    model = Pipeline(stages=[hashing_tf, estimator]).fit(
        _with_hash_keys(examples.frame)
    )
    if model.stages[-1].summary.totalIterations >= _MOST_ITERATIONS:
        raise RuntimeError(
            f"The model did not settle within {_MOST_ITERATIONS} iterations."
        )
    model.save(model_path)
    release(examples)
