"""Forecast a machine's mean bearing temperature for its next active day."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotorwatch.functions.measures import RPM_PER_DEGREE
from rotorwatch.models.features import (
    HISTORY_DAYS,
    to_feature_vector,
    build_wear_features,
    add_prior_examples,
)
from rotorwatch.sources.workspace import materialise


def forecast_temperature(daily_features: DataFrame, cutoff: date) -> DataFrame:
    """Train on machine-days before `cutoff` and return one-step-ahead forecasts for the rest.

    Daily means are noisy, and overheating either subsides or ends in a repair. A ridge regression
    learns how far the next day's temperature reverts to the machine's own averages or keeps rising.
    """
    date_window = Window.partitionBy("machine_id").orderBy("event_date")
    trailing_window = date_window.rowsBetween(-HISTORY_DAYS, 0)
    forecast_origins = daily_features.filter(
        F.col("temperature").isNotNull()
    ).withColumns(
        {
            "next_date": F.lead("event_date").over(date_window),
            "actual": F.lead("temperature").over(date_window),
            "mean_speed": F.avg("speed").over(trailing_window),
            "mean_excess": F.avg("excess").over(trailing_window),
        }
    )
    is_consecutive_day = (F.datediff("next_date", "event_date") == 1).cast("int")
    feature_cols = [
        (F.col("mean_speed") - F.col("speed")) / RPM_PER_DEGREE,
        (F.col("rpm_baseline") - F.col("speed")) / RPM_PER_DEGREE,
        F.col("mean_excess") - F.col("excess"),
        F.col("excess"),
        F.col("lift"),
        *(feature * is_consecutive_day for feature in build_wear_features()),
    ]
    dataset = materialise(
        forecast_origins.filter(F.col("actual").isNotNull()).select(
            "machine_id",
            F.col("next_date").alias("event_date"),
            "actual",
            F.col("temperature").alias("previous"),
            to_feature_vector(feature_cols),
        )
    )
    temp_change = (F.col("actual") - F.col("previous")).alias("label")
    examples = dataset.filter(F.col("event_date") < cutoff).select(
        "features", temp_change
    )
    examples = add_prior_examples(examples, [{"label": -1.0}, {"label": 1.0}])
    model = LinearRegression(regParam=0.05, solver="normal").fit(examples)
    return model.transform(dataset.filter(F.col("event_date") >= cutoff)).select(
        "machine_id",
        "event_date",
        "actual",
        "previous",
        (F.col("previous") + F.col("prediction")).alias("forecast"),
    )
