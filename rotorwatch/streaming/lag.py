"""Track per-message latency from the broker to storage."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.functions.clock import MICROSECOND, elapsed_units, timestamp_ntz_literal
from rotorwatch.functions.grading import FLEET_THRESHOLDS, Limits
from rotorwatch.operators.constraints import accepted
from rotorwatch.schemas import POSITION_SCHEMA
from rotorwatch.sources.compaction import CompactableTable
from rotorwatch.sources.frames import create_small_df
from rotorwatch.streaming.ingest import Ingest
from rotorwatch.streaming.runner import Batch
from rotorwatch.streaming.sinks import Sink
from rotorwatch.streaming.timings import TARGET_LATENCY_MS

logger = logging.getLogger(__name__)

MESSAGE_LAG_SCHEMA = (
    f"{POSITION_SCHEMA}, broker_time TIMESTAMP_NTZ, outcome STRING, batch_id BIGINT, "
    "stored_at TIMESTAMP_NTZ, latency_ms BIGINT, on_time BOOLEAN"
)
BATCH_LAG_SCHEMA = (
    "batch_id BIGINT, stored_at TIMESTAMP_NTZ, messages BIGINT, max_latency_ms BIGINT, "
    "on_time_share DOUBLE"
)


class LagMonitor(Ingest):
    """Ingest job that records latency in `messages` and `batches` and warns about late messages."""

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        sinks: Sequence[Sink],
        thresholds: Limits = FLEET_THRESHOLDS,
    ):
        super().__init__(base_path, sinks, thresholds)
        self.messages = CompactableTable(
            spark, f"{base_path}/message_lag", MESSAGE_LAG_SCHEMA, "broker_time"
        )
        self.batches = CompactableTable(
            spark, f"{base_path}/batch_lag", BATCH_LAG_SCHEMA, "stored_at"
        )
        self._stored_at = (
            self.batches.read().agg(F.max("stored_at")).first()[0] or datetime.min
        )

    def handle(self, batch_df: DataFrame, batch: Batch) -> None:
        super().handle(batch_df, batch)
        # Keep `stored_at` monotonic across batches even if the system clock moves backwards.
        self._stored_at = max(self._stored_at, datetime.now(UTC).replace(tzinfo=None))
        latency_us = elapsed_units(
            F.col("broker_time"), timestamp_ntz_literal(self._stored_at), MICROSECOND
        )
        latency_ms = F.call_function(
            "div", latency_us - F.pmod(latency_us, F.lit(1000)), F.lit(1000)
        )
        lag_df = batch_df.withColumns(
            {
                "outcome": F.when(accepted(), "logged").otherwise("quarantined"),
                "batch_id": F.lit(batch.number).cast("long"),
                "stored_at": timestamp_ntz_literal(self._stored_at),
                "latency_ms": latency_ms,
                "on_time": latency_ms < TARGET_LATENCY_MS,
            }
        )
        batch.append(lag_df, self.messages)
        max_latency_ms, late_count = lag_df.agg(
            F.max("latency_ms"), F.count_if(~F.col("on_time"))
        ).first()
        metrics = (
            batch.number,
            self._stored_at,
            batch.size,
            max_latency_ms,
            1 - late_count / batch.size,
        )
        summary_rows = [dict(zip(self.batches.columns, metrics))]
        batch.append(
            create_small_df(self.batches.spark, summary_rows, BATCH_LAG_SCHEMA),
            self.batches,
        )
        if late_count:
            logger.warning(
                "batch %d: %d messages late, by up to %d ms",
                batch.number,
                late_count,
                max_latency_ms,
            )
