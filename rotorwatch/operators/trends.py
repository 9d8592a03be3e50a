"""Detect wear below the alert thresholds: rolling outliers, drift, slopes and peer outliers.

All operators use only readings within the sensor range and compare with integer arithmetic, so
floating-point error never pushes a value that is exactly on a threshold over it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.clock import days_between, event_date
from rotorwatch.functions.measures import (
    RPM_PER_DEGREE,
    ticks_to_degrees,
    in_sensor_range,
    speed_adjusted_ticks,
)
from rotorwatch.operators.joins import lookup_join
from rotorwatch.operators.series import (
    ChunkedSeries,
    running_min,
    machine_series,
    total,
)
from rotorwatch.sources.workspace import materialise


def find_rolling_outliers(
    log: DataFrame, window_size: int = 30, z_threshold: int = 3
) -> DataFrame:
    """Return readings whose absolute temperature z-score exceeds `z_threshold`.

    The mean and standard deviation come from the machine's previous `window_size` readings.
    """
    temperature = F.col("bearing_temperature").cast("long")
    valid_readings = log.filter(in_sensor_range()).select(
        "id", "machine_id", "event_time", "bearing_temperature"
    )
    windowed = machine_series(valid_readings).over_previous(
        window_size,
        known=F.count(temperature),
        heat_sum=F.sum(temperature),
        square_sum=F.sum(temperature * temperature),
    )
    scaled_deviation = temperature * window_size - F.col("heat_sum")
    scaled_variance = F.col("square_sum") * window_size - F.col("heat_sum") * F.col(
        "heat_sum"
    )
    is_outlier = scaled_deviation * scaled_deviation * (
        window_size - 1
    ) > scaled_variance * (window_size * z_threshold**2)
    stddev = F.sqrt(scaled_variance / (window_size * (window_size - 1)))
    return windowed.rows.filter(
        (F.col("known") == window_size) & (scaled_variance > 0) & is_outlier
    ).select(
        *valid_readings.columns,
        (F.col("heat_sum") / window_size).alias("history_mean"),
        stddev.alias("history_sd"),
        (scaled_deviation / window_size / stddev).alias("z_score"),
    )


def compute_cusum_drift(
    log: DataFrame, machines: DataFrame, allowance: float = 1.5, threshold: float = 15.0
) -> DataFrame:
    """Compute each machine's CUSUM of the excess over its expected temperature, less `allowance`.

    A sum clamped at 0 after each step equals the plain running sum minus its running minimum, so
    the sequential recurrence can be computed in two parallel passes.
    """
    valid_readings = log.filter(in_sensor_range())
    baselines = machines.select("machine_id", "temp_baseline")
    reference_ticks = F.col("temp_baseline").cast(
        "long"
    ) * RPM_PER_DEGREE + _celsius_to_ticks(allowance)
    steps = lookup_join(
        valid_readings, baselines, ["machine_id"], "id", "inner"
    ).select(
        "machine_id",
        "event_time",
        "id",
        (speed_adjusted_ticks() - reference_ticks).alias("step"),
    )
    running_sum = F.col("earlier") + F.col("step")
    cumulative = (
        ChunkedSeries.of(
            steps, ["machine_id"], ["event_time", "id"], like=valid_readings
        )
        .before(earlier=total(F.col("step")))
        .before(trough=running_min(running_sum))
    )
    cusum = running_sum - F.least(running_sum, F.col("trough"), F.lit(0))
    is_drifting = cusum > _celsius_to_ticks(threshold)
    final_cusum = F.sum("step") - F.least(F.min(running_sum), F.lit(0))
    return cumulative.rows.groupBy("machine_id").agg(
        F.count("*").alias("readings"),
        F.count_if(is_drifting).alias("drifting_rows"),
        F.min(F.when(is_drifting, F.col("event_time"))).alias("first_drift_at"),
        ticks_to_degrees(F.max(cusum)).alias("peak_sum"),
        ticks_to_degrees(final_cusum).alias("final_sum"),
    )


def compute_weekly_wear(log: DataFrame) -> DataFrame:
    """Compute the mean and slope of the speed-adjusted temperature per machine and week.

    Weeks with fewer than two active days are excluded.
    """
    day = event_date()
    week_start = F.date_sub(day, F.weekday(day))
    days_into_week = days_between(week_start.cast("timestamp_ntz"), F.col("event_time"))
    weekday_bitmask = F.bit_or(F.call_function("shiftleft", F.lit(1), F.weekday(day)))
    return (
        log.filter(in_sensor_range())
        .groupBy("machine_id", week_start.alias("week_start"))
        .agg(
            F.count("*").alias("readings"),
            F.bit_count(weekday_bitmask).alias("active_days"),
            ticks_to_degrees(F.avg(speed_adjusted_ticks())).alias("mean_adjusted"),
            ticks_to_degrees(
                F.regr_slope(speed_adjusted_ticks(), days_into_week)
            ).alias("degrees_per_day"),
        )
        .filter(F.col("active_days") >= 2)
    )


def find_peer_outliers(
    log: DataFrame, machines: DataFrame, mad_threshold: int = 5
) -> DataFrame:
    """Flag machines whose median speed-adjusted temperature is an outlier for their type.

    Outliers are over `mad_threshold` median absolute deviations (MAD) from their type's median.
    An exact median keeps a count per distinct value, and the sensor ranges bound the number of
    distinct ticks, so memory use is bounded regardless of the rows per machine or type.
    """
    machine_types = machines.select("machine_id", "machine_type").dropna()
    valid_readings = log.filter(in_sensor_range())
    medians = valid_readings.groupBy("machine_id").agg(
        F.median(speed_adjusted_ticks()).alias("own")
    )
    medians_with_type = materialise(medians.join(machine_types, "machine_id"))

    counts = medians_with_type.groupBy("machine_type", "own").agg(
        F.count("*").alias("machines")
    )
    peer_medians = counts.groupBy("machine_type").agg(
        F.percentile("own", 0.5, F.col("machines")).alias("centre")
    )
    abs_deviation = F.abs(F.col("own") - F.col("centre"))
    peer_stats = (
        counts.join(peer_medians, "machine_type")
        .groupBy("machine_type", "centre")
        .agg(F.percentile(abs_deviation, 0.5, F.col("machines")).alias("spread"))
    )
    return lookup_join(
        medians_with_type, materialise(peer_stats), ["machine_type"], "machine_id"
    ).select(
        "machine_id",
        "machine_type",
        ticks_to_degrees(F.col("own")).alias("typical_temperature"),
        ticks_to_degrees(F.col("centre")).alias("peer_median"),
        ticks_to_degrees(F.col("spread")).alias("peer_spread"),
        (
            (F.col("spread") > 0) & (abs_deviation > F.col("spread") * mad_threshold)
        ).alias("is_outlier"),
    )


def _celsius_to_ticks(celsius: float) -> int:
    return round(celsius * RPM_PER_DEGREE)
