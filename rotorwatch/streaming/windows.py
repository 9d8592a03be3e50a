"""Event-time aggregations that incorporate arbitrarily late readings.

A watermark would drop late readings, and one device with a clock a year ahead would advance it past
all others. Without one, Spark never evicts state, so only the dashboard's few windows use the state
store. For per-machine metrics, each batch appends partial aggregates that are merged on read.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rotorwatch.functions.clock import HOUR, MINUTE, SECOND, event_date, floor_time
from rotorwatch.functions.grading import (
    CRITICAL,
    FLEET_THRESHOLDS,
    NORMAL,
    WARNING,
    Limits,
    has_level,
    classify_severity,
)
from rotorwatch.functions.measures import TEMPERATURE_RANGE
from rotorwatch.operators.fleet import coalesce_unknown
from rotorwatch.operators.joins import lookup_join
from rotorwatch.operators.lookback import aggregate_lookback_window
from rotorwatch.operators.series import count, running_max, running_min
from rotorwatch.sources.compaction import CompactableTable
from rotorwatch.sources.history import HistoryTable
from rotorwatch.sources.stores import VersionedTable
from rotorwatch.streaming.runner import Batch, StreamJob


class LevelCounts(StreamJob):
    """Upserts counts and maxima into `windows` per tumbling window, machine type and level."""

    name = "level_counts"
    output_mode = "update"
    KEYS = ("window_start", "machine_type", "anomaly_level")

    def __init__(
        self,
        machines: DataFrame,
        folder: str,
        length: timedelta = 5 * MINUTE,
        limits: Limits = FLEET_THRESHOLDS,
    ):
        super().__init__(folder)
        self.types = machines.select("machine_id", "machine_type")
        self.length = length
        self.limits = limits
        schema = (
            "window_start TIMESTAMP_NTZ, machine_type STRING, anomaly_level STRING, "
            "readings BIGINT, max_rpm INT, max_temperature INT"
        )
        self.windows = VersionedTable(
            machines.sparkSession,
            f"{folder}/windows",
            schema,
            event_date("window_start"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            lookup_join(stream, self.types, ["machine_id"], "seq")
            .groupBy(
                F.window("event_time", _format_duration(self.length)),
                coalesce_unknown("machine_type"),
                classify_severity(self.limits).alias("anomaly_level"),
            )
            .agg(
                F.count("*").alias("readings"),
                F.max("rpm").alias("max_rpm"),
                F.max("bearing_temperature").alias("max_temperature"),
            )
            .withColumn("window_start", F.col("window.start"))
        )

    def handle(self, batch_df: DataFrame, batch: Batch) -> None:
        self.windows.upsert(batch_df, self.KEYS, batch.number)


class OverheatWatch(StreamJob):
    """Stores sums of in-range temperatures in `windows`, per machine and sliding window."""

    name = "overheat_watch"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: timedelta = 15 * MINUTE,
        slide: timedelta = 5 * MINUTE,
    ):
        super().__init__(folder)
        self.length = length
        self.slide = slide
        schema = (
            "machine_id STRING, window_start TIMESTAMP_NTZ, readings BIGINT, "
            "temperature_sum BIGINT, max_temperature INT"
        )
        self.windows = CompactableTable(
            spark, f"{folder}/sums", schema, "window_start", self._add_up
        )

    def relevant(self, readings_df: DataFrame) -> DataFrame:
        in_range_df = readings_df.filter(
            F.col("bearing_temperature").between(*TEMPERATURE_RANGE)
        )
        return in_range_df.select(
            "seq", "machine_id", "event_time", "bearing_temperature"
        ).dropna()

    def handle(self, batch_df: DataFrame, batch: Batch) -> None:
        window = F.window(
            "event_time", _format_duration(self.length), _format_duration(self.slide)
        )
        partials_df = batch_df.select(
            "machine_id",
            window["start"].alias("window_start"),
            F.lit(1).alias("readings"),
            F.col("bearing_temperature").alias("temperature_sum"),
            F.col("bearing_temperature").alias("max_temperature"),
        )
        batch.append(self._add_up(partials_df), self.windows)

    def overheated(
        self, threshold: int = FLEET_THRESHOLDS.temp_warning, min_readings: int = 3
    ) -> DataFrame:
        """Return the windows whose mean temperature so far is at least `threshold`."""
        reading_count = F.col("readings")
        temperature_sum = F.col("temperature_sum")
        return (
            self._add_up(self.windows.read())
            .filter(
                (reading_count >= min_readings)
                & (temperature_sum >= reading_count * threshold)
            )
            .select(
                "machine_id",
                "window_start",
                "readings",
                (temperature_sum / reading_count).alias("mean_temperature"),
                "max_temperature",
            )
        )

    @staticmethod
    def _add_up(partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy("machine_id", "window_start").agg(
            F.sum("readings").alias("readings"),
            F.sum("temperature_sum").alias("temperature_sum"),
            F.max("max_temperature").alias("max_temperature"),
        )


class RunTracker(StreamJob):
    """Sessionizes each machine's readings into runs, split at gaps longer than `max_gap`.

    Partial runs that start in the same time bucket of width `max_gap` always belong to the same
    run, so they are pre-aggregated per machine and bucket. Each batch stores its runs per date, and
    these are merged on read.
    """

    name = "run_tracker"

    # Aggregate function applied to each column when merging partial runs.
    MERGES = {
        "started_at": F.min,
        "ended_at": F.max,
        "readings": F.sum,
        "alert_rows": F.sum,
        "rpm_rows": F.sum,
        "rpm_sum": F.sum,
        "max_temperature": F.max,
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_gap: timedelta = 5 * MINUTE,
        limits: Limits = FLEET_THRESHOLDS,
    ):
        super().__init__(folder)
        self.max_gap = max_gap
        self.limits = limits
        schema = (
            "machine_id STRING, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, readings BIGINT, "
            "alert_rows BIGINT, rpm_rows BIGINT, rpm_sum BIGINT, max_temperature INT"
        )
        self.pieces = CompactableTable(
            spark, f"{folder}/pieces", schema, "started_at", self._daily_runs
        )

    def relevant(self, readings_df: DataFrame) -> DataFrame:
        return readings_df.drop("batch_id").dropna(subset=["machine_id", "event_time"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "machine_id",
            F.col("event_time").alias("started_at"),
            F.col("event_time").alias("ended_at"),
            F.lit(1).alias("readings"),
            (classify_severity(self.limits) != NORMAL).cast("int").alias("alert_rows"),
            F.col("rpm").isNotNull().cast("int").alias("rpm_rows"),
            F.col("rpm").alias("rpm_sum"),
            F.col("bearing_temperature").alias("max_temperature"),
        )

    def handle(self, batch_df: DataFrame, batch: Batch) -> None:
        batch.append(self._daily_runs(batch_df), self.pieces)

    def runs(self) -> DataFrame:
        """Return all runs based on the readings processed so far."""
        return self._join_up(self._daily_runs(self.pieces.read()), within=[]).select(
            "machine_id",
            "started_at",
            "ended_at",
            "readings",
            "alert_rows",
            F.try_divide("rpm_sum", "rpm_rows").alias("mean_rpm"),
            "max_temperature",
        )

    def _daily_runs(self, partials_df: DataFrame) -> DataFrame:
        day = event_date("started_at")
        bucketed_df = self._merge(
            partials_df, [day, floor_time(F.col("started_at"), self.max_gap)]
        )
        return self._join_up(bucketed_df, within=[day])

    def _join_up(self, partials_df: DataFrame, within: Sequence[Column]) -> DataFrame:
        window = Window.partitionBy("machine_id", *within).orderBy("started_at")
        prev_max_end = F.max("ended_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = partials_df.withColumn(
            "pause", F.col("started_at") - prev_max_end > F.lit(self.max_gap)
        )
        sessionized_df = flagged_df.withColumn("run", F.count_if("pause").over(window))
        return self._merge(sessionized_df, [*within, F.col("run")])

    def _merge(self, partials_df: DataFrame, group_cols: Sequence[Column]) -> DataFrame:
        agg_exprs = (
            agg_func(name).alias(name) for name, agg_func in self.MERGES.items()
        )
        return (
            partials_df.groupBy("machine_id", *group_cols)
            .agg(*agg_exprs)
            .select(*self.pieces.columns)
        )


class EscalationWatch(StreamJob):
    """Finds the critical readings that follow warnings within `span`.

    A stream-stream join would pair every critical reading with every earlier warning. Instead, all
    alerts are stored, and each batch recomputes counts only for critical readings it can affect.
    """

    name = "escalation_watch"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        span: timedelta = 10 * MINUTE,
        limits: Limits = FLEET_THRESHOLDS,
    ):
        if span > 6 * HOUR:
            raise ValueError("the span must not exceed six hours")
        super().__init__(folder)
        self.span = span
        self.limits = limits
        reading_schema = "seq BIGINT, machine_id STRING, event_time TIMESTAMP_NTZ"
        escalation_schema = (
            f"{reading_schema}, warnings BIGINT, first_warning_at TIMESTAMP_NTZ, "
            "last_warning_at TIMESTAMP_NTZ"
        )
        self.alerts = HistoryTable(
            spark, f"{folder}/alerts", f"{reading_schema}, anomaly_level STRING"
        )
        self.counts = CompactableTable(
            spark, f"{folder}/counts", escalation_schema, "event_time", self._fullest
        )

    def relevant(self, readings_df: DataFrame) -> DataFrame:
        return readings_df.drop("batch_id").filter(
            classify_severity(self.limits) != NORMAL
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        level = classify_severity(self.limits).alias("anomaly_level")
        return stream.select("seq", "machine_id", "event_time", level).dropna()

    def handle(self, batch_df: DataFrame, batch: Batch) -> None:
        batch.append(batch_df, self.alerts)
        event_time = F.col("event_time")
        max_offset = 2 * self.span
        offsets = [
            *(hours * HOUR - max_offset for hours in range(2 * max_offset // HOUR + 1)),
            max_offset,
        ]
        lookup_times = F.explode(
            F.array(*(event_time + F.lit(offset) for offset in offsets))
        )
        alerts_df = self.alerts.near(
            batch_df.select("machine_id", lookup_times.alias("event_time"))
        )
        critical_df = alerts_df.filter(has_level(CRITICAL)).select(
            "seq", "machine_id", "event_time"
        )
        warnings_df = alerts_df.filter(has_level(WARNING))
        aggregations = {
            "warnings": count(),
            "first_warning_at": running_min(event_time),
            "last_warning_at": running_max(event_time),
        }
        counts_df = aggregate_lookback_window(
            critical_df,
            warnings_df,
            self.span,
            "seq",
            aggregations,
            batch_df,
            batch.hold,
        )
        batch.append(counts_df.filter(F.col("warnings") > 0), self.counts)

    def escalations(self) -> DataFrame:
        """Return each escalated reading with a summary of the preceding warnings seen so far."""
        return self._fullest(self.counts.read())

    @staticmethod
    def _fullest(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("seq", "machine_id", "event_time").agg(
            F.max("warnings").alias("warnings"),
            F.min("first_warning_at").alias("first_warning_at"),
            F.max("last_warning_at").alias("last_warning_at"),
        )


def _format_duration(length: timedelta) -> str:
    return f"{length // SECOND} seconds"
