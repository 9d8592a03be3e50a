"""Estimate machine baselines and the effect of speed on bearing temperature from the log."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.clock import timestamp_ntz_literal
from rotorwatch.functions.measures import (
    RPM_PER_DEGREE,
    ticks_to_degrees,
    in_sensor_range,
    speed_adjusted_ticks,
)
from rotorwatch.operators.joins import lookup_join
from rotorwatch.sources.stores import VersionedTable
from rotorwatch.sources.workspace import materialise

# Slopes are expressed in °C per this many rpm.
FULL_LOAD_RPM = 3000


def recalibrate_baselines(
    log: DataFrame, registry: VersionedTable, min_readings: int = 30
) -> DataFrame:
    """Upsert the median speed and no-load temperature of each machine with enough valid readings.

    Returns the updated registry with each machine's count of valid `readings` and `merge_action`.
    """
    estimates = materialise(_compute_median_baselines(log))
    has_enough_readings = F.col("readings") >= min_readings
    version = registry.next_version()
    existing = registry.read(before=version)
    attributes = existing.drop("rpm_baseline", "temp_baseline")
    updates = estimates.filter(has_enough_readings).join(
        attributes, "machine_id", "left"
    )
    registry.upsert(updates, ["machine_id"], version)

    action = (
        F.when(F.col("known").isNull(), "inserted")
        .when(has_enough_readings, "updated")
        .otherwise("kept")
    )
    return (
        registry.read()
        .join(
            existing.select("machine_id", F.lit(True).alias("known")),
            "machine_id",
            "left",
        )
        .join(estimates.select("machine_id", "readings"), "machine_id", "left")
        .select(
            "machine_id",
            "machine_type",
            "rpm_baseline",
            "temp_baseline",
            F.coalesce("readings", F.lit(0)).alias("readings"),
            action.alias("merge_action"),
        )
    )


def fit_load_response(
    log: DataFrame, machines: DataFrame, cutoff: datetime
) -> DataFrame:
    """Fit a least-squares regression of temperature rise on load for each machine type.

    Rows from `cutoff` onwards form the test set. The test error of any linear fit can be derived
    from five moments of those rows, so fitting and evaluation share a single pass.
    """
    machine_types = machines.select(
        "machine_id", "machine_type", "temp_baseline"
    ).dropna()
    readings = lookup_join(
        log.filter(in_sensor_range()), machine_types, ["machine_id"], "id", "inner"
    )
    is_training = F.col("event_time") < timestamp_ntz_literal(cutoff)
    load = F.col("rpm") / FULL_LOAD_RPM
    temp_rise = F.col("bearing_temperature") - F.col("temp_baseline").cast("double")
    train_load = F.when(is_training, load)
    test_load = F.when(~is_training, load)
    test_temp_rise = F.when(~is_training, temp_rise)

    def compute_test_rmse(intercept: Column, slope: Column) -> Column:
        bias = F.avg(test_temp_rise) - intercept - slope * F.avg(test_load)
        variance = (
            F.var_pop(test_temp_rise)
            - 2 * slope * F.covar_pop(test_temp_rise, test_load)
            + slope * slope * F.var_pop(test_load)
        )
        return F.sqrt(F.abs(variance) + bias * bias)

    intercept = F.regr_intercept(temp_rise, train_load)
    slope = F.regr_slope(temp_rise, train_load)
    return (
        readings.groupBy("machine_type")
        .agg(
            F.count(train_load).alias("train_rows"),
            F.count(test_load).alias("test_rows"),
            intercept.alias("intercept"),
            slope.alias("slope"),
            compute_test_rmse(intercept, slope).alias("test_rmse"),
            compute_test_rmse(F.lit(0), F.lit(FULL_LOAD_RPM / RPM_PER_DEGREE)).alias(
                "builtin_rmse"
            ),
            (F.min(train_load) < F.max(train_load)).alias("fitted"),
        )
        .filter("fitted")
        .drop("fitted")
    )


def _compute_median_baselines(log: DataFrame) -> DataFrame:
    """Compute exact lower medians per machine.

    The aggregation keeps one count per distinct value, so the sensor ranges bound its memory use.
    """
    rounded_temp = F.floor(
        ticks_to_degrees(speed_adjusted_ticks() + RPM_PER_DEGREE // 2)
    )

    def lower_median(col_name: str) -> Column:
        return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {col_name})").cast(
            "int"
        )

    return (
        log.filter(in_sensor_range())
        .withColumn("unloaded", rounded_temp)
        .groupBy("machine_id")
        .agg(
            F.count("*").alias("readings"),
            lower_median("rpm").alias("rpm_baseline"),
            lower_median("unloaded").alias("temp_baseline"),
        )
    )
