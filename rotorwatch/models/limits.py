"""Tune alert limits by backtesting them against historical failures."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.clock import event_date
from rotorwatch.functions.grading import FLEET_THRESHOLDS
from rotorwatch.functions.measures import TEMPERATURE_RANGE, in_sensor_range
from rotorwatch.operators.incidents import with_next_day_failure


def tune_temperature_limits(
    log: DataFrame,
    machines: DataFrame,
    failures: DataFrame,
    cutoff: date,
    fleet_limit: int = FLEET_THRESHOLDS.temp_critical,
) -> DataFrame:
    """Select the temperature limit with the best next-day failure F1 score for each machine type.

    The limit is tuned on days whose label was known before `cutoff`, with ties going to the highest
    limit. Both it and `fleet_limit` are then evaluated on days from `cutoff` onwards. A day raises
    an alert if its peak reaches the limit, so all candidates are scored on a small peak histogram.
    """
    grouped = log.filter(in_sensor_range()).groupBy("machine_id", event_date())
    daily_peaks = grouped.agg(F.max("bearing_temperature").alias("peak")).join(
        machines.select("machine_id", "machine_type").dropna(), "machine_id"
    )
    day = F.col("event_date")
    split = F.when(F.date_add(day, 1) < cutoff, "train").when(day >= cutoff, "test")
    histogram = with_next_day_failure(daily_peaks, failures).groupBy(
        "machine_type", split.alias("period"), "peak", "failed_next_day"
    )
    candidates = F.explode(F.sequence(*map(F.lit, TEMPERATURE_RANGE)))
    scores = (
        histogram.count()
        .withColumn("temperature_limit", candidates)
        .groupBy("machine_type", "temperature_limit")
        .agg(_f1_score("train"), _f1_score("test"))
    )
    fleet_f1 = F.when(F.col("temperature_limit") == fleet_limit, F.col("test_f1"))
    return (
        scores.groupBy("machine_type")
        .agg(
            F.max(F.struct("train_f1", "temperature_limit", "test_f1")).alias("best"),
            F.max(fleet_f1).alias("fleet_test_f1"),
        )
        .filter(F.col("best.train_f1") > 0)
        .select(
            "machine_type",
            "best.temperature_limit",
            "best.train_f1",
            "best.test_f1",
            "fleet_test_f1",
        )
    )


def _f1_score(split: str) -> Column:
    def count_days(condition: Column) -> Column:
        return F.sum(
            F.when((F.col("period") == split) & condition, F.col("count")).otherwise(0)
        )

    alerted = F.col("peak") >= F.col("temperature_limit")
    failed = F.col("failed_next_day")
    score = F.try_divide(
        2 * count_days(alerted & failed), count_days(alerted) + count_days(failed)
    )
    return score.alias(f"{split}_f1")
