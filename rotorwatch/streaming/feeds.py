"""Union alerts from multiple topics into one stream, so they start, stop and resume together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.grading import FLEET_THRESHOLDS, Limits
from rotorwatch.functions.payloads import VEHICLE_FIELDS
from rotorwatch.operators.codec import decode
from rotorwatch.operators.grading import classify_readings, filter_above, filter_alerts
from rotorwatch.schemas import POSITION_COLUMNS


def topic_alerts(
    sensors_df: DataFrame,
    vehicles_df: DataFrame,
    thresholds: Limits = FLEET_THRESHOLDS,
    speed_limit: int = 120,
) -> DataFrame:
    """Return one row per sensor or vehicle message that triggers an alert, even if incomplete."""
    sensor_alerts_df = filter_alerts(
        classify_readings(decode(sensors_df), thresholds)
    ).select(
        F.lit("sensor_telemetry").alias("topic"),
        *POSITION_COLUMNS,
        F.col("machine_id").alias("sender_id"),
        "event_time",
        F.col("anomaly_level").alias("alert_kind"),
        "alert_message",
    )
    vehicle_alerts_df = filter_above(
        decode(vehicles_df, VEHICLE_FIELDS), "speed", speed_limit
    ).select(
        F.lit("vehicle_telemetry"),
        *POSITION_COLUMNS,
        "vehicle_id",
        "event_time",
        F.lit("SPEEDING"),
        F.lit(None),
    )
    return sensor_alerts_df.union(vehicle_alerts_df)
