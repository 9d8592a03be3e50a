"""Point-in-time machine features, computed as of the end of each day with readings."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotorwatch.functions.clock import event_date
from rotorwatch.functions.measures import (
    ticks_to_degrees,
    in_sensor_range,
    speed_adjusted_ticks,
)

# Quantile of recent active days used for `usual_excess`. Kept low to ignore temporary overheating.
BASELINE_QUANTILE = 0.35
HISTORY_DAYS = 14
# Knots, in degrees, for the piecewise linear encoding of `lift`.
LIFT_KNOTS = (0, 2, 4, 7, 11, 16)


def build_daily_features(log: DataFrame, machines: DataFrame) -> DataFrame:
    """Build one feature row per registered machine and date in the log, without look-ahead.

    `temperature`, `speed` and `hour` (time of day) are means over the in-range readings. `excess`
    is the bearing temperature minus its expected value, and `usual_excess` is the machine's
    baseline excess from earlier days. `lift` is the difference between the two, and `rise` is the
    change in excess since the previous active day.
    """

    def avg_in_range(value: Column) -> Column:
        return F.avg(F.when(in_sensor_range(), value))

    daily_means = log.groupBy("machine_id", event_date()).agg(
        avg_in_range(F.col("bearing_temperature")).alias("temperature"),
        avg_in_range(F.col("rpm")).alias("speed"),
        avg_in_range(F.hour("event_time")).alias("hour"),
        ticks_to_degrees(avg_in_range(speed_adjusted_ticks())).alias("unloaded"),
    )
    date_window = Window.partitionBy("machine_id").orderBy("event_date")
    trailing_window = date_window.rowsBetween(-HISTORY_DAYS, -1)
    excess = F.col("excess")
    baseline_excess = F.coalesce(
        F.percentile(excess, BASELINE_QUANTILE).over(trailing_window), F.lit(0)
    )
    return (
        daily_means.join(
            machines.select("machine_id", "rpm_baseline", "temp_baseline"), "machine_id"
        )
        .withColumn("excess", F.col("unloaded") - F.col("temp_baseline"))
        .withColumns(
            {
                "usual_excess": baseline_excess,
                "rise": excess - F.lag(excess).over(date_window),
            }
        )
        .withColumn("lift", excess - F.col("usual_excess"))
    )


def build_wear_features() -> list[Column]:
    """Build bounded features that indicate bearing overheating; null if readings are missing."""
    lift = F.col("lift")
    ramps = [
        _scale_and_clip(lift, low, high)
        for low, high in zip(LIFT_KNOTS, LIFT_KNOTS[1:])
    ]
    scaled_hour = F.col("hour") / 24 - 0.5
    scaled_rise = _scale_and_clip(F.col("rise"), -6, 6) - 0.5
    mild_lift, high_lift = ramps[0], ramps[3]
    return [*ramps, scaled_rise, mild_lift * scaled_hour, high_lift * scaled_hour]


def to_feature_vector(feature_cols: Sequence[Column]) -> Column:
    """Assemble the columns into a `features` vector, replacing nulls with 0."""
    zero = F.lit(0.0)
    vector = array_to_vector(
        F.array(*(F.coalesce(value, zero) for value in feature_cols))
    )
    return vector.alias(
        "features", metadata={"ml_attr": {"num_attrs": len(feature_cols)}}
    )


def add_prior_examples(
    examples: DataFrame, outcomes: Sequence[dict[str, float]]
) -> DataFrame:
    """Append one zero-vector example per outcome as a weak prior for fleets with no history."""
    num_features = examples.schema["features"].metadata["ml_attr"]["num_attrs"]
    structs = (
        F.struct(*(F.lit(v).alias(name) for name, v in row.items())) for row in outcomes
    )
    prior = examples.sparkSession.range(0, 1, numPartitions=1).select(
        to_feature_vector([F.lit(0)] * num_features), F.inline(F.array(*structs))
    )
    return examples.unionByName(prior)


def _scale_and_clip(value: Column, low: float, high: float) -> Column:
    """Scale `value` linearly from [`low`, `high`] to [0, 1], clipping values outside the range."""
    return (
        F.when(value <= low, 0)
        .when(value >= high, 1)
        .otherwise((value - low) / (high - low))
    )
