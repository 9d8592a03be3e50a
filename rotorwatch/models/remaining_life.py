"""Estimate a bearing's remaining useful life in days with a piecewise exponential survival model.

Wear features are predictive for the next few days but not for next month, so each of the first days
has its own feature-dependent hazard rate, and all later time uses the fleet's baseline hazard.
The rates are fitted by Poisson regression on the exposure time in each period. This also includes
right-censored bearings that had not failed when the data ended; dropping them would bias the
estimates low.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotorwatch.functions.clock import (
    DAY,
    days_between,
    event_date,
    timestamp_ntz_literal,
)
from rotorwatch.models.features import (
    to_feature_vector,
    build_daily_features,
    build_wear_features,
    add_prior_examples,
)
from rotorwatch.sources.workspace import cached, materialise

QUANTILES = {"days_low": 0.1, "days_left": 0.5, "days_high": 0.9}
# Day offsets of the hazard periods. Each lasts one day, except the last, which is open-ended.
PERIODS = [0, 1, 2, 3]
# A larger gap between event time and processing time means the device's clock is wrong.
MAX_CLOCK_SKEW = 2 * DAY
# Ensures that a failure at exactly midnight still has a positive exposure time.
MIN_LIFE_DAYS = 0.01


def estimate_remaining_life(
    log: DataFrame, failures: DataFrame, machines: DataFrame, today: date | None = None
) -> DataFrame:
    """Estimate the median `days_left` and an 80% prediction interval for each registered machine.

    Only data dated before `today` is used, which defaults to the day after the last log write.
    Days are counted from `as_of`, the midnight after the machine's latest reading or failure.
    A bearing that failed on that date is treated as replaced, and one with no data as healthy.
    """
    event_time = F.col("event_time")
    processed_at = F.col("processed_at")
    has_clock_skew = F.abs(event_time - processed_at) > F.lit(MAX_CLOCK_SKEW)
    log = log.withColumn(
        "event_time", F.when(has_clock_skew, processed_at).otherwise(event_time)
    )
    date_bounds = (
        F.coalesce(agg_fn(processed_at), agg_fn(event_time)).cast("date")
        for agg_fn in (F.min, F.max)
    )
    log_start, log_end = log.agg(*date_bounds).first()
    today = today or (log_end + DAY if log_end else date.today())
    history = materialise(
        _with_next_failure(build_daily_features(log, machines), failures, today)
    )
    # Failures before the log started were not recorded, so that time must not count as exposure.
    model = _fit_hazard_rates(
        history.filter(F.col("as_of") >= timestamp_ntz_literal(log_start or today)),
        today,
    )

    latest = machines.select("machine_id").join(
        history.filter("is_latest"), "machine_id", "left"
    )
    predictions = model.transform(
        _explode_periods(latest).withColumn("log_days", F.lit(0.0))
    )
    hazard_rates = [
        F.max(F.when(F.col("period") == n, F.col("prediction"))) for n in PERIODS
    ]
    return predictions.groupBy(
        "machine_id",
        F.coalesce("as_of", timestamp_ntz_literal(today)).alias("as_of"),
        F.col("lift").alias("temperature_lift"),
    ).agg(
        *(
            _days_to_failure_quantile(quantile, hazard_rates).alias(name)
            for name, quantile in QUANTILES.items()
        )
    )


def _fit_hazard_rates(
    history: DataFrame, today: date
) -> GeneralizedLinearRegressionModel:
    as_of, period = F.col("as_of"), F.col("period")
    lifetime = days_between(
        as_of, F.coalesce("next_failure", timestamp_ntz_literal(today))
    )
    remaining_days = F.greatest(lifetime, F.lit(MIN_LIFE_DAYS)) - period
    ends_in_period = (remaining_days <= 1) | (period == PERIODS[-1])
    at_risk = _explode_periods(history).filter(
        (as_of < timestamp_ntz_literal(today)) & (remaining_days > 0)
    )
    examples = at_risk.select(
        "features",
        (ends_in_period & F.col("next_failure").isNotNull())
        .cast("double")
        .alias("label"),
        F.log(F.when(ends_in_period, remaining_days).otherwise(1)).alias("log_days"),
    )
    regression = GeneralizedLinearRegression(
        family="poisson", offsetCol="log_days", regParam=1e-3, tol=1e-2
    )
    with cached(
        add_prior_examples(examples, [{"label": 1.0, "log_days": math.log(50)}])
    ) as training_data:
        return regression.fit(training_data)


def _explode_periods(history: DataFrame) -> DataFrame:
    """Explode each row by `period`, putting wear features in that period's slice of `features`."""
    is_replaced = F.col("failed_at").isNotNull()
    base_features = [
        F.lit(1),
        is_replaced.cast("int"),
        *(F.when(~is_replaced, feature) for feature in build_wear_features()),
    ]
    feature_cols = [
        F.expr(f"if(period = {period}, signs[{i}], 0)")
        for period in PERIODS[:-1]
        for i in range(len(base_features))
    ]
    with_features = history.withColumn("signs", F.array(base_features))
    return with_features.withColumn("period", F.explode(F.lit(PERIODS))).select(
        "*", to_feature_vector(feature_cols)
    )


def _days_to_failure_quantile(
    quantile: float, hazard_rates: Sequence[Column]
) -> Column:
    """Return a quantile of days to failure from daily hazard rates; the last rate is open-ended."""
    days = F.lit(0.0)
    remaining_hazard = F.lit(-math.log(1 - quantile))
    for rate in hazard_rates[:-1]:
        days += F.least(F.greatest(remaining_hazard / rate, F.lit(0)), F.lit(1))
        remaining_hazard -= rate
    return days + F.greatest(remaining_hazard / hazard_rates[-1], F.lit(0))


def _with_next_failure(
    daily_features: DataFrame, failures: DataFrame, today: date
) -> DataFrame:
    """Return machine-days with readings or a failure, each with the first failure after that day."""
    daily_failures = failures.groupBy("machine_id", event_date("failed_at")).agg(
        F.min("failed_at").alias("failed_at")
    )
    date_desc_window = Window.partitionBy("machine_id").orderBy(F.desc("event_date"))
    future_window = date_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        daily_features.join(daily_failures, ["machine_id", "event_date"], "full")
        .filter(F.col("event_date") < today)
        .withColumns(
            {
                "as_of": F.date_add("event_date", 1).cast("timestamp_ntz"),
                "next_failure": F.min("failed_at").over(future_window),
                "is_latest": F.row_number().over(date_desc_window) == 1,
            }
        )
    )
