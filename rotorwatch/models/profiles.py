"""Fit per-machine speed and temperature profiles and score anomalies by Mahalanobis distance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotorwatch.functions.measures import in_sensor_range
from rotorwatch.operators.joins import lookup_join

# The 99.9th percentile of the chi-squared distribution with two degrees of freedom.
ANOMALY_SCORE_THRESHOLD = 13.816


def fit_profiles(log: DataFrame, min_readings: int = 30) -> DataFrame:
    """Compute the mean and sample covariance of each machine with non-collinear in-range readings.

    Readings are pre-aggregated by (rpm, temperature), so the sensor ranges bound the row count per
    machine. Each point's offset from the line through the two most frequent points is a small
    integer, which makes the collinearity check exact and keeps the determinant accurate even for
    nearly collinear data.
    """
    histogram = (
        log.filter(in_sensor_range())
        .groupBy("machine_id", "rpm", "bearing_temperature")
        .count()
    )
    frequency_window = (
        Window.partitionBy("machine_id")
        .orderBy(F.desc("count"), "rpm", "bearing_temperature")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    point = F.struct(F.col("rpm").alias("x"), F.col("bearing_temperature").alias("y"))
    histogram = histogram.withColumns(
        {f"anchor{n}": F.nth_value(point, n).over(frequency_window) for n in (1, 2)}
    )
    rpm_delta, temp_delta = (point[axis] - F.col("anchor1")[axis] for axis in "xy")
    dx, dy = (F.col("anchor2")[axis] - F.col("anchor1")[axis] for axis in "xy")
    rotated_x = rpm_delta * dx + temp_delta * dy
    rotated_y = temp_delta * dx - rpm_delta * dy
    num_readings = F.sum("count")

    def weighted_sum(value: Column) -> Column:
        return F.sum(value.cast("double") * F.col("count"))

    def covariance(x: Column, y: Column) -> Column:
        scatter = (
            weighted_sum(x.cast("long") * y)
            - weighted_sum(x) * weighted_sum(y) / num_readings
        )
        return F.try_divide(scatter, num_readings - 1)

    rotated_det = (
        covariance(rotated_x, rotated_x) * covariance(rotated_y, rotated_y)
        - covariance(rotated_x, rotated_y) ** 2
    )
    return (
        histogram.groupBy("machine_id")
        .agg(
            (weighted_sum(point.x) / num_readings).alias("mean_rpm"),
            (weighted_sum(point.y) / num_readings).alias("mean_temperature"),
            covariance(rpm_delta, rpm_delta).alias("rpm_variance"),
            covariance(temp_delta, temp_delta).alias("temperature_variance"),
            covariance(rpm_delta, temp_delta).alias("covariance"),
            (rotated_det / F.max(dx * dx + dy * dy) ** 2).alias("determinant"),
            ((num_readings >= min_readings) & F.bool_or(rotated_y != 0)).alias(
                "has_profile"
            ),
        )
        .filter("has_profile")
        .drop("has_profile")
    )


def score_readings(
    log: DataFrame, profiles: DataFrame, threshold: float = ANOMALY_SCORE_THRESHOLD
) -> DataFrame:
    """Compute the squared Mahalanobis distance for each log row whose machine has a profile."""
    rpm_delta = F.col("rpm") - F.col("mean_rpm")
    rpm_variance = F.col("rpm_variance")
    temp_delta = F.col("bearing_temperature") - F.col("mean_temperature")
    residual = temp_delta - rpm_delta * F.col("covariance") / rpm_variance
    score = rpm_delta**2 / rpm_variance + residual**2 * rpm_variance / F.col(
        "determinant"
    )
    return lookup_join(log, profiles, ["machine_id"], "id", "inner").select(
        "id",
        "machine_id",
        score.alias("score"),
        (score > threshold).alias("is_anomaly"),
    )
