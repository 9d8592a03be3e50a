"""Classify readings by severity, add alert messages and filter for alerts."""

from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotorwatch.functions.clock import timestamp_ntz_literal
from rotorwatch.functions.grading import (
    FLEET_THRESHOLDS,
    Limits,
    format_alert,
    is_alert,
    classify_severity,
)
from rotorwatch.operators.joins import lookup_join


def with_processed_at(df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Set `processed_at` to `now` or the current time, evaluated once per query or micro-batch."""
    return df.withColumn(
        "processed_at", timestamp_ntz_literal(now) if now else F.localtimestamp()
    )


def classify_readings(
    readings: DataFrame, thresholds: Limits = FLEET_THRESHOLDS
) -> DataFrame:
    """Add or replace `anomaly_level` and `alert_message`."""
    classified_df = readings.withColumn("anomaly_level", classify_severity(thresholds))
    return classified_df.withColumn("alert_message", format_alert())


def filter_alerts(classified_df: DataFrame) -> DataFrame:
    """Return the WARNING and CRITICAL rows."""
    return classified_df.filter(is_alert())


def filter_above(df: DataFrame, col_name: str, threshold: float) -> DataFrame:
    """Return rows where `col_name` is non-null and strictly greater than `threshold`."""
    return df.filter(F.col(col_name) > threshold)


def classify_by_rules(
    readings: DataFrame,
    machines: DataFrame,
    rules: DataFrame,
    fallback: Limits = FLEET_THRESHOLDS,
) -> DataFrame:
    """Add `rule_id` and `anomaly_level` from the machine type's rule in effect at `event_time`.

    Each rule is valid until the next one for its type, so a reading matches at most one rule and
    the join needs no deduplication. Ties on `valid_from` go to the highest `rule_id`.
    """
    rule_window = Window.partitionBy("machine_type").orderBy("valid_from", "rule_id")
    rule_periods = rules.withColumn(
        "valid_until", F.lead("valid_from").over(rule_window)
    )
    event_time = F.col("event_time")
    valid_until = F.col("valid_until")
    is_effective = (event_time >= F.col("valid_from")) & (
        valid_until.isNull() | (event_time < valid_until)
    )

    machine_types = machines.select("machine_id", "machine_type")
    readings_with_type = lookup_join(readings, machine_types, ["machine_id"], "seq")
    readings_with_rule = lookup_join(
        readings_with_type,
        rule_periods,
        ["machine_type"],
        "seq",
        condition=is_effective,
    )
    thresholds = Limits(
        **{
            name: F.coalesce(name, F.lit(default))
            for name, default in asdict(fallback).items()
        }
    )
    return readings_with_rule.select(
        *readings.columns,
        "rule_id",
        classify_severity(thresholds).alias("anomaly_level")
    )
