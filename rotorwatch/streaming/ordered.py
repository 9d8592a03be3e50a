"""Stateful jobs that process each machine's readings in arrival order across batches and restarts.

Spark's keyed state functions send all of a machine's rows in a batch to a single task. These jobs
instead maintain a small state table and prepend its rows to each batch. This lets them reuse the
batch operators, which already split hot keys across tasks. Arrival order is defined by batch, then
by `seq` within a batch.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.functions.clock import MINUTE, elapsed_units
from rotorwatch.functions.grading import (
    FLEET_THRESHOLDS,
    NORMAL,
    Limits,
    classify_severity,
)
from rotorwatch.functions.measures import TEMPERATURE_RANGE
from rotorwatch.operators import throttle
from rotorwatch.operators.quality import flag_out_of_sequence
from rotorwatch.operators.smoothing import with_ewma
from rotorwatch.schemas import MIN_SEQ
from rotorwatch.sources.stores import AppendTable, VersionedTable
from rotorwatch.streaming.runner import Batch, StreamJob


def union_with_previous_state(
    batch_df: DataFrame, state_table: VersionedTable, batch: Batch
) -> DataFrame:
    """Union a batch with the state version that precedes it, so a replay reads the same state.

    State rows get the minimum `seq` so they sort first, and nulls for any missing columns.
    """
    state_df = state_table.read(before=batch.number).withColumn("seq", F.lit(MIN_SEQ))
    return batch_df.unionByName(state_df, allowMissingColumns=True)


class SequenceCheck(StreamJob):
    """Appends readings older than one already received from the same machine to `late`."""

    name = "sequence_check"

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(base_path)
        state_schema = "machine_id STRING, event_time TIMESTAMP_NTZ"
        output_schema = f"seq BIGINT, {state_schema}, newest_before TIMESTAMP_NTZ, seconds_behind BIGINT"
        self.newest = VersionedTable(spark, f"{base_path}/newest", state_schema)
        self.late = AppendTable(spark, f"{base_path}/late", output_schema)

    def relevant(self, arrivals_df: DataFrame) -> DataFrame:
        return arrivals_df.select("seq", "machine_id", "event_time").dropna()

    def handle(self, batch_df: DataFrame, batch: Batch) -> None:
        combined_df = union_with_previous_state(batch_df, self.newest, batch)
        late_df = flag_out_of_sequence(combined_df).filter("out_of_sequence")
        seconds_behind = elapsed_units(F.col("event_time"), F.col("newest_before"))
        self.late.write(
            late_df.withColumn("seconds_behind", seconds_behind), batch.load
        )
        latest_times_df = combined_df.groupBy("machine_id").agg(
            F.max("event_time").alias("event_time")
        )
        self.newest.write(latest_times_df, batch.number)


class TemperatureSmoother(StreamJob):
    """Appends each in-range temperature and its machine's EWMA to `smoothed`."""

    name = "temperature_smoother"

    def __init__(self, spark: SparkSession, base_path: str, weight: float = 0.2):
        super().__init__(base_path)
        self.weight = weight
        output_schema = "seq BIGINT, machine_id STRING, bearing_temperature INT, smoothed_temperature DOUBLE"
        self.levels = VersionedTable(
            spark, f"{base_path}/levels", "machine_id STRING, level DOUBLE"
        )
        self.smoothed = AppendTable(spark, f"{base_path}/smoothed", output_schema)

    def relevant(self, arrivals_df: DataFrame) -> DataFrame:
        in_range_df = arrivals_df.filter(
            F.col("bearing_temperature").between(*TEMPERATURE_RANGE)
        )
        return in_range_df.select("seq", "machine_id", "bearing_temperature").dropna()

    def handle(self, batch_df: DataFrame, batch: Batch) -> None:
        temperatures_df = batch_df.withColumn(
            "level", F.col("bearing_temperature").cast("double")
        )
        combined_df = union_with_previous_state(temperatures_df, self.levels, batch)
        smoothed_df = batch.hold(
            with_ewma(combined_df, "level", "smoothed_temperature", self.weight)
        )
        self.smoothed.write(
            smoothed_df.dropna(subset="bearing_temperature"), batch.load
        )
        latest_ewma = F.max_by("smoothed_temperature", "seq").alias("level")
        self.levels.write(
            smoothed_df.groupBy("machine_id").agg(latest_ewma), batch.number
        )


class AlertThrottle(StreamJob):
    """Appends alerts to `notifications`, suppressing repeats within the `cooldown` period."""

    name = "alert_throttle"

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        cooldown: timedelta = 15 * MINUTE,
        thresholds: Limits = FLEET_THRESHOLDS,
    ):
        super().__init__(base_path)
        self.quiet = cooldown
        self.limits = thresholds
        notification_schema = (
            "seq BIGINT, machine_id STRING, anomaly_level STRING, event_time TIMESTAMP_NTZ, "
            "held_before BIGINT"
        )
        self.last_sent = VersionedTable(
            spark, f"{base_path}/last_sent", throttle.STATE_SCHEMA
        )
        self.notifications = AppendTable(
            spark, f"{base_path}/notifications", notification_schema
        )

    def relevant(self, arrivals_df: DataFrame) -> DataFrame:
        return arrivals_df.drop("batch_id").filter(
            classify_severity(self.limits) != NORMAL
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        anomaly_level = classify_severity(self.limits).alias("anomaly_level")
        return stream_df.select(
            "seq", "machine_id", anomaly_level, "event_time"
        ).dropna()

    def handle(self, batch_df: DataFrame, batch: Batch) -> None:
        state_df = self.last_sent.read(before=batch.number)
        decisions_df = batch.hold(throttle.throttle(batch_df, state_df, self.quiet))
        self.notifications.write(decisions_df.filter("sent"), batch.load)
        latest_state_exprs = (
            F.max_by(col_name, "seq").alias(col_name)
            for col_name in ("event_time", "held")
        )
        self.last_sent.write(
            decisions_df.groupBy(*throttle.KEYS).agg(*latest_state_exprs), batch.number
        )
