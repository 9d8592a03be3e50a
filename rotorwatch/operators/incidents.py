"""Derive episodes, alarms and durations from severity levels; evaluate alerts against failures."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.clock import HOUR, MINUTE, elapsed_units, event_date
from rotorwatch.functions.grading import (
    CRITICAL,
    FLEET_THRESHOLDS,
    SEVERITY_LEVELS,
    NORMAL,
    WARNING,
    Limits,
    has_level,
    is_alert,
    classify_severity,
)
from rotorwatch.operators.lookback import aggregate_lookback_window
from rotorwatch.operators.series import (
    count,
    running_min,
    machine_series,
    nearest_non_null,
)


def find_alert_episodes(log: DataFrame, max_gap: timedelta = 10 * MINUTE) -> DataFrame:
    """Return one row per episode: a machine's consecutive alerts, at most `max_gap` apart."""
    event_time = F.col("event_time")
    previous = F.col("previous")
    continues_episode = previous["alert"] & (
        event_time - previous["event_time"] <= F.lit(max_gap)
    )
    starts_episode = ~F.coalesce(continues_episode, F.lit(False))
    alerts = (
        machine_series(log)
        .before(
            previous=nearest_non_null(F.struct(is_alert().alias("alert"), "event_time"))
        )
        .transform(lambda df: df.filter(is_alert()))
        .before(earlier_start=nearest_non_null(F.when(starts_episode, F.col("id"))))
        .rows
    )
    first_id = F.when(starts_episode, F.col("id")).otherwise(F.col("earlier_start"))
    return alerts.groupBy(first_id.alias("first_id"), "machine_id").agg(
        F.min(event_time).alias("started_at"),
        F.max(event_time).alias("ended_at"),
        F.count("*").alias("readings"),
        F.count_if(has_level(CRITICAL)).alias("critical_rows"),
        F.min(F.when(has_level(CRITICAL), event_time)).alias("first_critical_at"),
        F.max("rpm").alias("max_rpm"),
        F.max("bearing_temperature").alias("max_temperature"),
    )


def find_hysteresis_alarms(
    log: DataFrame, thresholds: Limits = FLEET_THRESHOLDS
) -> DataFrame:
    """Return one row per alarm, raised by a critical reading and cleared by a normal one.

    Warnings do not change the state, so an alarm is active if and only if the latest non-warning
    reading was critical.
    """
    is_critical = classify_severity(thresholds) == CRITICAL
    is_normal = classify_severity(thresholds) == NORMAL
    was_active = F.coalesce("was_on", F.lit(False))
    alarm_readings = (
        machine_series(log)
        .before(was_on=nearest_non_null(F.when(is_critical | is_normal, is_critical)))
        .transform(lambda df: df.filter(was_active | is_critical))
        .before(earlier_raise=nearest_non_null(F.when(~was_active, F.col("id"))))
        .rows
    )
    raised_id = F.when(was_active, F.col("earlier_raise")).otherwise(F.col("id"))
    return alarm_readings.groupBy(raised_id.alias("raised_id"), "machine_id").agg(
        F.min("event_time").alias("raised_at"),
        F.max(F.when(is_normal, F.col("id"))).alias("cleared_id"),
        F.max(F.when(is_normal, F.col("event_time"))).alias("cleared_at"),
        F.count_if(~is_normal).alias("readings"),
    )


def compute_time_per_level(
    log: DataFrame, max_duration_seconds: int = 120
) -> DataFrame:
    """Compute the seconds each machine spent at each severity level.

    A reading's duration is the time until the next reading, capped at `max_duration_seconds`.
    """
    with_next_time = (
        machine_series(log).after(next_time=nearest_non_null(F.col("event_time"))).rows
    )
    seconds_to_next = elapsed_units(
        F.col("event_time"), F.coalesce("next_time", "event_time")
    )
    level = F.when(has_level(*SEVERITY_LEVELS), F.col("anomaly_level")).otherwise(
        "OTHER"
    )
    level_totals = with_next_time.groupBy(
        "machine_id", level.alias("anomaly_level")
    ).agg(
        F.count("*").alias("readings"),
        F.sum(F.least(seconds_to_next, F.lit(max_duration_seconds))).alias(
            "total_seconds"
        ),
    )
    machine_totals = level_totals.groupBy("machine_id").agg(
        F.collect_list(F.struct("anomaly_level", "readings", "total_seconds")).alias(
            "levels"
        ),
        F.sum("total_seconds").alias("all_seconds"),
    )
    return (
        machine_totals.select("machine_id", F.inline("levels"), "all_seconds")
        .withColumn("time_share", F.try_divide("total_seconds", "all_seconds"))
        .drop("all_seconds")
    )


def compute_lead_times(
    failures: DataFrame, log: DataFrame, lookback: timedelta = 48 * HOUR
) -> DataFrame:
    """Compute reading counts, alert counts and lead time in each distinct failure's `lookback`."""
    anchors = (
        failures.select("machine_id", F.col("failed_at").alias("event_time"))
        .dropna()
        .distinct()
        .withColumn("id", F.lit(0).cast("long"))
    )
    aggregates = {
        "readings": count(),
        "warning_rows": count(has_level(WARNING)),
        "critical_rows": count(has_level(CRITICAL)),
        "first_alert_at": running_min(F.when(is_alert(), F.col("event_time"))),
    }
    return aggregate_lookback_window(anchors, log, lookback, "id", aggregates).select(
        "machine_id",
        F.col("event_time").alias("failed_at"),
        *aggregates,
        elapsed_units(F.col("first_alert_at"), F.col("event_time")).alias(
            "lead_seconds"
        ),
    )


def with_next_day_failure(daily_df: DataFrame, failures: DataFrame) -> DataFrame:
    """Add the `failed_next_day` label to rows keyed by `machine_id` and `event_date`."""
    failure_labels = failures.filter(F.col("failed_at").isNotNull()).select(
        "machine_id",
        F.date_sub(event_date("failed_at"), 1).alias("event_date"),
        F.lit(True).alias("failed_next_day"),
    )
    labelled = daily_df.join(
        failure_labels.distinct(), ["machine_id", "event_date"], "left"
    )
    return labelled.fillna(False, "failed_next_day")


def evaluate_alert_accuracy(log: DataFrame, failures: DataFrame) -> DataFrame:
    """Evaluate critical alerts, and alerts of any level, as predictors of next-day failure."""
    daily_alerts = log.groupBy("machine_id", event_date()).agg(
        F.bool_or(has_level(CRITICAL)).alias("critical"),
        F.bool_or(is_alert()).alias("any_alert"),
    )
    rule_metrics = F.array(
        _confusion_matrix("critical"), _confusion_matrix("any_alert")
    )
    return (
        with_next_day_failure(daily_alerts, failures)
        .agg(rule_metrics.alias("rules"))
        .select(F.inline("rules"))
    )


def _confusion_matrix(rule: str) -> Column:
    predicted = F.col(rule)
    actual = F.col("failed_next_day")
    true_positives = F.count_if(predicted & actual)
    return F.struct(
        F.lit(rule).alias("alert_rule"),
        true_positives.alias("true_positives"),
        F.count_if(predicted & ~actual).alias("false_positives"),
        F.count_if(~predicted & actual).alias("false_negatives"),
        F.count_if(~predicted & ~actual).alias("true_negatives"),
        F.try_divide(F.count_if(predicted == actual), F.count("*")).alias("accuracy"),
        F.try_divide(true_positives, F.count_if(predicted)).alias("precision_rate"),
        F.try_divide(true_positives, F.count_if(actual)).alias("recall_rate"),
    )
