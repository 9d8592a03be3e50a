"""Streaming jobs that maintain per-machine summaries and tolerate out-of-order readings."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.functions.clock import HOUR, elapsed_units, timestamp_ntz_literal
from rotorwatch.functions.grading import FLEET_THRESHOLDS, Limits, classify_severity
from rotorwatch.schemas import READING_COLUMNS
from rotorwatch.sources.stores import VersionedTable
from rotorwatch.streaming.runner import Batch, StreamJob


class MachineStatus(StreamJob):
    """Upserts each machine's latest complete reading and reading count into `status`."""

    name = "machine_status"
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, base_path: str, thresholds: Limits = FLEET_THRESHOLDS
    ):
        super().__init__(base_path)
        self.limits = thresholds
        schema = (
            "machine_id STRING, seq BIGINT, event_time TIMESTAMP_NTZ, rpm INT, "
            "bearing_temperature INT, anomaly_level STRING, readings BIGINT"
        )
        self.status = VersionedTable(spark, f"{base_path}/status", schema)

    def relevant(self, arrivals_df: DataFrame) -> DataFrame:
        return arrivals_df.select("seq", *READING_COLUMNS).dropna()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        latest_reading = F.max(
            F.struct("event_time", "seq", "machine_id", "rpm", "bearing_temperature")
        )
        return (
            stream_df.groupBy("machine_id")
            .agg(latest_reading.alias("newest"), F.count("*").alias("readings"))
            .select("newest.*", "readings")
            .withColumn("anomaly_level", classify_severity(self.limits))
        )

    def handle(self, batch_df: DataFrame, batch: Batch) -> None:
        self.status.upsert(batch_df, ["machine_id"], batch.number)


class SilenceWatch(StreamJob):
    """Writes registered machines never seen, or inactive for longer than `timeout`, to `silent`.

    Inactivity is measured against `reference_time`, which defaults to each batch's timestamp.
    Later readings are ignored so that a device whose clock runs ahead does not appear active.
    The table is refreshed once per batch, so it goes stale if the whole stream stalls.
    """

    name = "silence_watch"
    output_mode = "complete"
    handles_empty_batches = True

    def __init__(
        self,
        machines: DataFrame,
        base_path: str,
        reference_time: datetime | None = None,
        timeout: timedelta = 12 * HOUR,
    ):
        super().__init__(base_path)
        self.machines = machines.select("machine_id", "site")
        self.now = (
            timestamp_ntz_literal(reference_time)
            if reference_time
            else F.localtimestamp()
        )
        self.patience = timeout
        schema = "machine_id STRING, site STRING, last_seen TIMESTAMP_NTZ, silent_seconds BIGINT"
        self.silent = VersionedTable(
            machines.sparkSession, f"{base_path}/silent", schema
        )

    def relevant(self, arrivals_df: DataFrame) -> DataFrame:
        return arrivals_df.select("seq", "machine_id", "event_time")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.filter(F.col("event_time") <= self.now)
        return valid_df.groupBy("machine_id").agg(
            F.max("event_time").alias("last_seen")
        )

    def handle(self, batch_df: DataFrame, batch: Batch) -> None:
        last_seen = F.col("last_seen")
        inactive_df = (
            self.machines.join(batch_df, "machine_id", "left")
            .filter(last_seen.isNull() | (self.now - last_seen > F.lit(self.patience)))
            .withColumn("silent_seconds", elapsed_units(last_seen, self.now))
        )
        self.silent.write(inactive_df, batch.number)


class FloodWatch(StreamJob):
    """Detects machines that send a large share of all rows, using a Misra-Gries summary.

    Each batch's exact counts are merged into the stored counters. The top `max_counters` are
    retained, each decremented by the largest evicted count. Counts are underestimated by at most
    total / (`max_counters` + 1); see Agarwal et al., "Mergeable summaries" (PODS 2012).
    """

    name = "flood_watch"

    def __init__(self, spark: SparkSession, base_path: str, max_counters: int = 1000):
        super().__init__(base_path)
        self.counters = max_counters
        schema = (
            "total_rows BIGINT, shortfall BIGINT, "
            "counters ARRAY<STRUCT<rows: BIGINT, machine_id: STRING>>"
        )
        self.summary = VersionedTable(spark, f"{base_path}/summary", schema)

    def relevant(self, arrivals_df: DataFrame) -> DataFrame:
        return arrivals_df.select("seq", "machine_id").dropna()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("machine_id")

    def handle(self, batch_df: DataFrame, batch: Batch) -> None:
        previous_summary_df = self.summary.read(before=batch.number)
        total_rows, max_undercount = previous_summary_df.select(
            "total_rows", "shortfall"
        ).first() or (0, 0)
        top_counts_df = (
            batch_df.withColumn("rows", F.lit(1))
            .unionByName(previous_summary_df.select(F.inline("counters")))
            .groupBy("machine_id")
            .agg(F.sum("rows").alias("rows"))
            .orderBy(F.desc("rows"), "machine_id")
            .limit(self.counters + 1)
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("rows", "machine_id")), False
                ).alias("top")
            )
        )
        decrement = F.coalesce(F.get("top", self.counters)["rows"], F.lit(0))
        decremented_counters = F.transform(
            "top", lambda entry: entry.withField("rows", entry["rows"] - decrement)
        )
        summary_df = top_counts_df.select(
            F.lit(total_rows + batch.size).cast("long").alias("total_rows"),
            (decrement + max_undercount).alias("shortfall"),
            F.filter(decremented_counters, lambda entry: entry["rows"] > 0).alias(
                "counters"
            ),
        )
        self.summary.write(summary_df, batch.number)

    def flooding(self, min_share: float = 0.01) -> DataFrame:
        """Return all machines with at least `min_share` of the rows.

        The result may include false positives just below the threshold.
        """
        if min_share * (self.counters + 1) <= 1:
            raise ValueError(
                f"{self.counters} counters are too few for a share of {min_share}"
            )
        upper_bound = F.col("rows") + F.col("shortfall")
        midpoint = F.col("rows") + F.shiftright("shortfall", 1)
        return (
            self.summary.read()
            .select("total_rows", "shortfall", F.inline("counters"))
            .filter(upper_bound / F.col("total_rows") >= min_share)
            .select("machine_id", midpoint.alias("estimated_rows"), "total_rows")
        )
