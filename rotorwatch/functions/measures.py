"""Sensor range checks and speed compensation for bearing temperature."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive sensor ranges, in revolutions per minute and °C.
RPM_RANGE = (0, 5000)
TEMPERATURE_RANGE = (55, 120)

# Load adds 10 °C per 3000 rpm.
RPM_PER_DEGREE = 300


def outside(value: Column, low: int | Column, high: int | Column) -> Column:
    """Return true if `value` violates a non-null bound, false if it is within both, else null."""
    return (value < low) | (value > high)


def in_sensor_range() -> Column:
    """Check that speed and temperature are in range; null if a null input leaves it undecided."""
    rpm = F.col("rpm")
    temperature = F.col("bearing_temperature")
    return rpm.between(*RPM_RANGE) & temperature.between(*TEMPERATURE_RANGE)


def digitise(value: Column, bounds: tuple[int, int]) -> Column:
    """Clamp a raw measurement to `bounds` and cast it to int. Null and NaN return null."""
    low, high = (F.lit(float(bound)) for bound in bounds)
    is_valid = value.isNotNull() & ~F.isnan(value)
    return F.when(is_valid, F.least(F.greatest(value, low), high).cast("int"))


def expected_temperature() -> Column:
    """Return the machine's `temp_baseline` plus the temperature rise expected at its speed."""
    return F.col("temp_baseline") + F.col("rpm") / RPM_PER_DEGREE


def speed_adjusted_ticks() -> Column:
    """Return the speed-adjusted temperature in ticks of 1/300 °C.

    Ticks are integers, so their sums, medians and comparisons are exact.
    """
    return F.col("bearing_temperature").cast("long") * RPM_PER_DEGREE - F.col("rpm")


def ticks_to_degrees(ticks: Column) -> Column:
    """Convert ticks to °C."""
    return ticks / RPM_PER_DEGREE
