"""Measure a running ingest job against its latency and batch rate targets."""

import time
from collections import defaultdict
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from rotorwatch.functions.grading import FLEET_THRESHOLDS, Limits
from rotorwatch.sources.frames import create_small_df
from rotorwatch.sources.stores import AppendTable, generate_load_name
from rotorwatch.streaming.ingest import SinkWriteMetrics, Ingest
from rotorwatch.streaming.runner import supervise_queries
from rotorwatch.streaming.sinks import Sink

TARGET_LATENCY_MS = 5000
TARGET_BATCHES_PER_MINUTE = 60
# Spark retains progress for the last 100 batches, far more than can complete in this interval.
FLUSH_INTERVAL_SECONDS = 5

TIMING_SCHEMA = (
    "batch BIGINT, started_at STRING, messages BIGINT, logged BIGINT, quarantined BIGINT, "
    "source_ms BIGINT, planning_ms BIGINT, transform_ms BIGINT, load_ms BIGINT, "
    "progress_ms BIGINT, total_ms BIGINT, max_latency_ms BIGINT"
)


class TimedIngest:
    """Wraps an ingest job and writes one row per batch to `<base_path>/timings` while it runs."""

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        sinks: Sequence[Sink],
        thresholds: Limits = FLEET_THRESHOLDS,
    ):
        self.table = AppendTable(spark, f"{base_path}/timings", TIMING_SCHEMA)
        self.ingest = Ingest(base_path, sinks, thresholds, self._note)
        self._deliveries: dict[int, list[SinkWriteMetrics]] = defaultdict(list)
        self._recorded = -1
        self._next_write = 0.0

    def run(self, messages_df: DataFrame, follow: bool = False) -> None:
        """Run the ingest job until it terminates."""
        query = self.ingest.start(messages_df, follow)
        supervise_queries([query], follow, on_poll=lambda: self._record(query))

    def work_off(self, input_batches: Iterator[DataFrame]) -> None:
        """Run the ingest job until all input batches are processed."""
        self.ingest.work_off(input_batches, on_poll=self._record)

    def report(self) -> DataFrame:
        """Return batch timings with throughput derived from duration and a flag for each target.

        Latency is measured from the broker to storage, so even fast batches miss the latency target
        when processing an old backlog.
        """
        batches_per_minute = F.try_divide(F.lit(60_000), "total_ms")
        return self.table.read().withColumns(
            {
                "started_at": F.col("started_at").cast("timestamp_ntz"),
                "messages_per_second": F.try_divide(
                    F.col("messages") * 1000, "total_ms"
                ),
                "batches_per_minute": batches_per_minute,
                "meets_batch_time": F.col("total_ms") < TARGET_LATENCY_MS,
                "meets_latency": F.col("max_latency_ms") < TARGET_LATENCY_MS,
                "meets_rate": F.col("total_ms") * TARGET_BATCHES_PER_MINUTE <= 60_000,
            }
        )

    def _note(self, metrics: SinkWriteMetrics) -> None:
        self._deliveries[metrics.batch].append(metrics)

    def _record(self, query: StreamingQuery) -> None:
        if query.isActive and time.monotonic() < self._next_write:
            return
        new_progress = [
            progress
            for progress in query.recentProgress
            if progress.batchId > self._recorded and "addBatch" in progress.durationMs
        ]
        if new_progress:
            timings_df = create_small_df(
                self.table.spark, [self._timing(p) for p in new_progress], TIMING_SCHEMA
            )
            self.table.write(timings_df.coalesce(1), generate_load_name("timings"))
            self._recorded = new_progress[-1].batchId
        self._next_write = time.monotonic() + FLUSH_INTERVAL_SECONDS

    def _timing(self, progress: StreamingQueryProgress) -> dict:
        durations_ms = defaultdict(int, progress.durationMs)
        sink_metrics = self._deliveries.pop(progress.batchId, [])
        row_counts = defaultdict(
            int, {metrics.sink: metrics.rows for metrics in sink_metrics}
        )
        load_ms = int(
            1000 * max((metrics.seconds for metrics in sink_metrics), default=0)
        )
        max_latency_seconds = max(
            (metrics.latency_seconds for metrics in sink_metrics), default=0
        )
        return {
            "batch": progress.batchId,
            "started_at": progress.timestamp,
            "messages": progress.numInputRows,
            "logged": max(row_counts["log"], row_counts["database"]),
            "quarantined": row_counts["quarantine"],
            "source_ms": durations_ms["latestOffset"] + durations_ms["getBatch"],
            "planning_ms": durations_ms["queryPlanning"],
            "transform_ms": durations_ms["addBatch"] - load_ms,
            "load_ms": load_ms,
            "progress_ms": durations_ms["walCommit"] + durations_ms["commitOffsets"],
            "total_ms": durations_ms["triggerExecution"],
            "max_latency_ms": int(1000 * max_latency_seconds),
        }
