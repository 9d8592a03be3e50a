"""Predict next-day bearing failure probability using logistic regression on wear features."""

from datetime import date

from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwatch.models.features import (
    to_feature_vector,
    build_wear_features,
    add_prior_examples,
)
from rotorwatch.operators.incidents import with_next_day_failure
from rotorwatch.sources.workspace import cached


def train_risk_model(
    daily_features: DataFrame, failures: DataFrame, cutoff: date, path: str
) -> None:
    """Train on machine-days whose label was known before `cutoff` and save the model to `path`."""
    training_days = daily_features.filter(F.date_add("event_date", 1) < cutoff)
    examples = with_next_day_failure(training_days, failures).select(
        to_feature_vector(build_wear_features()),
        F.col("failed_next_day").cast("double").alias("label"),
    )
    regression = GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-2)
    with cached(
        add_prior_examples(examples, [{"label": 0.0}, {"label": 1.0}])
    ) as training_data:
        regression.fit(training_data).save(path)


def score_risk(daily_features: DataFrame, path: str) -> DataFrame:
    """Predict the failure `risk` for each machine-day using the model saved at `path`."""
    inputs = daily_features.select(
        "machine_id", "event_date", to_feature_vector(build_wear_features())
    )
    predictions = GeneralizedLinearRegressionModel.load(path).transform(inputs)
    return predictions.select(
        "machine_id", "event_date", F.col("prediction").alias("risk")
    )
