"""Resample irregular readings to a regular time grid."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotorwatch.functions.clock import DAY, MINUTE, ceil_time, elapsed_units


def resample_to_minutes(log: DataFrame, max_age_minutes: int = 5) -> DataFrame:
    """Return each machine's latest reading as of every minute, if under `max_age_minutes` old.

    The log is first reduced to the last reading per minute. Values are then forward-filled within
    each machine and date, so a window partition holds at most 1440 rows plus the few that carry
    over midnight.
    """
    if not 0 < max_age_minutes <= DAY // MINUTE:
        raise ValueError("max_age_minutes must lie between a minute and a day")
    minute = F.col("minute")
    grid_time = F.col("grid_time")
    last_fill_minute = minute + F.lit((max_age_minutes - 1) * MINUTE)
    latest_per_minute = (
        log.groupBy(
            "machine_id", ceil_time(F.col("event_time"), MINUTE).alias("minute")
        )
        .agg(
            F.max(F.struct("event_time", "id", "rpm", "bearing_temperature")).alias(
                "reading"
            )
        )
        .withColumn(
            "day",
            F.explode(F.sequence(minute.cast("date"), last_fill_minute.cast("date"))),
        )
    )
    next_reading_minute = F.lead(minute).over(
        Window.partitionBy("machine_id", "day").orderBy(minute)
    )
    fill_minutes = F.least(
        elapsed_units(minute, next_reading_minute, MINUTE), F.lit(max_age_minutes)
    )
    return (
        latest_per_minute.withColumn("lasts", fill_minutes)
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("lasts") - 1)))
        .withColumn("grid_time", minute + F.col("step") * F.lit(MINUTE))
        .filter(grid_time.cast("date") == F.col("day"))
        .select(
            "machine_id",
            grid_time,
            F.col("reading.id").alias("source_id"),
            "reading.rpm",
            "reading.bearing_temperature",
            elapsed_units(F.col("reading.event_time"), grid_time)
            .cast("int")
            .alias("age_seconds"),
        )
    )
