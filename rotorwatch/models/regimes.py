"""Operating regimes: k-means over speed and temperature, from given starting centres."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.grading import (
    FLEET_THRESHOLDS,
    NORMAL,
    Limits,
    classify_severity,
)
from rotorwatch.functions.measures import in_sensor_range
from rotorwatch.sources.frames import create_small_df
from rotorwatch.sources.workspace import cached

# Idle, part load, full load and overload, as (rpm, °C).
INITIAL_CENTROIDS = ((1000, 60), (2000, 70), (3000, 85), (3500, 90))
# In a distance, one degree weighs as much as this many rpm.
TEMPERATURE_WEIGHT = 50

REGIME_SCHEMA = "regime INT, centre_rpm DOUBLE, centre_temperature DOUBLE, readings BIGINT, alert_rows BIGINT"


def find_regimes(
    log: DataFrame,
    start: Sequence[tuple[float, float]] = INITIAL_CENTROIDS,
    max_passes: int = 20,
    limits: Limits = FLEET_THRESHOLDS,
) -> DataFrame:
    """Cluster the plausible readings; per regime its centre, readings and alerting readings.

    The log is read once, into a histogram that the sensor ranges bound at 330,066 cells. Each pass
    aggregates those weighted cells and brings back one row per regime.
    """
    histogram = (
        log.filter(in_sensor_range()).groupBy("rpm", "bearing_temperature").count()
    )
    regimes = [
        {
            "regime": number,
            "centre_rpm": float(speed),
            "centre_temperature": float(heat),
        }
        for number, (speed, heat) in enumerate(start, 1)
    ]
    weight = F.col("count")
    figures = [
        (F.sum(weight * F.col("rpm")) / F.sum(weight)).alias("centre_rpm"),
        (F.sum(weight * F.col("bearing_temperature")) / F.sum(weight)).alias(
            "centre_temperature"
        ),
        F.sum(weight).alias("readings"),
        F.sum(F.when(classify_severity(limits) != NORMAL, weight).otherwise(0)).alias(
            "alert_rows"
        ),
    ]
    nearest = _nearest_regime(len(regimes))
    with cached(histogram) as cells:
        for _ in range(max_passes):
            centres = _get_centroids(regimes)
            moved = (
                cells.withColumn("centres", _centroids_to_column(centres))
                .groupBy(nearest)
                .agg(*figures)
            )
            found = {row.regime: row.asDict() for row in moved.collect()}
            unused = {"readings": 0, "alert_rows": 0}
            regimes = [
                found.get(regime["regime"], regime | unused) for regime in regimes
            ]
            if _get_centroids(regimes) == centres:
                break
    return create_small_df(log.sparkSession, regimes, REGIME_SCHEMA)


def _get_centroids(regimes: Sequence[dict]) -> list[list[float]]:
    return [[regime["centre_rpm"], regime["centre_temperature"]] for regime in regimes]


def _centroids_to_column(centres: list[list[float]]) -> Column:
    """The centres from a generator; as literals they would make each pass compile new code."""
    return F.explode(
        F.from_json(F.lit(json.dumps([centres])), "ARRAY<ARRAY<ARRAY<DOUBLE>>>")
    )


def _nearest_regime(regimes: int) -> Column:
    """The number of the nearest of the `centres`; of equally near ones, the lowest."""

    def distance(centre: Column) -> Column:
        speed = F.col("rpm") - centre[0]
        heat = TEMPERATURE_WEIGHT * (F.col("bearing_temperature") - centre[1])
        return speed * speed + heat * heat

    distances = F.array(
        *(distance(F.col("centres")[place]) for place in range(regimes))
    )
    return (
        F.array_position(distances, F.array_min(distances)).cast("int").alias("regime")
    )
