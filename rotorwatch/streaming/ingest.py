"""Main ingest job: decode, validate, classify and label sensor messages, then write to sinks."""

import logging
import time
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.clock import to_micros
from rotorwatch.functions.grading import FLEET_THRESHOLDS, Limits
from rotorwatch.operators.loading import classify_messages
from rotorwatch.streaming.runner import Batch, StreamJob, supervise_queries
from rotorwatch.streaming.sinks import Sink

logger = logging.getLogger(__name__)

ROWS_PER_WRITER = 250_000


class SinkWriteMetrics(NamedTuple):
    """Row count and duration of one sink write, plus the micro-batch's maximum latency."""

    batch: int
    sink: str
    rows: int
    seconds: float
    latency_seconds: float


class Ingest(StreamJob):
    """Reads and classifies each micro-batch once, so all sinks share batches and `processed_at`.

    Sinks write concurrently. Invalid messages never fail the job. A sink failure does, after the
    other sinks have finished and before the batch is committed.
    """

    name = "ingest"

    def __init__(
        self,
        base_dir: str,
        sinks: Sequence[Sink],
        thresholds: Limits = FLEET_THRESHOLDS,
        on_delivery: Callable[[SinkWriteMetrics], None] = lambda metrics: None,
    ):
        if len({sink.name for sink in sinks}) < len(sinks):
            raise ValueError("every sink needs a name of its own")
        super().__init__(base_dir)
        self.name = "_".join([self.name, *(sink.name for sink in sinks)])
        self.sinks = sinks
        self.limits = thresholds
        self.on_delivery = on_delivery
        self._writers = ThreadPoolExecutor(thread_name_prefix="sink")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return classify_messages(stream_df, self.limits)

    def figures(self) -> dict[str, Column]:
        row_counts = {sink.name: F.count_if(sink.takes) for sink in self.sinks}
        return row_counts | {"oldest_micros": to_micros(F.min("broker_time"))}

    def handle(self, df: DataFrame, batch: Batch) -> None:
        futures = []
        for sink in self.sinks:
            if batch.figures[sink.name]:
                write_to_sink = inheritable_thread_target(df.sparkSession)(
                    self._deliver
                )
                futures.append(self._writers.submit(write_to_sink, sink, df, batch))
        for future in wait(futures).done:
            future.result()

    def _deliver(self, sink: Sink, df: DataFrame, batch: Batch) -> None:
        row_count = batch.figures[sink.name]
        start_time = time.perf_counter()
        sink.write(
            _repartition_for_write(df.filter(sink.takes), row_count, batch.size), batch
        )
        logger.info("batch %d: %d rows to %s", batch.number, row_count, sink.name)
        elapsed = time.perf_counter() - start_time
        latency = time.time() - batch.figures["oldest_micros"] / 1e6
        self.on_delivery(
            SinkWriteMetrics(batch.number, sink.name, row_count, elapsed, latency)
        )


def run_query_per_sink(
    messages_df: DataFrame,
    base_dir: str,
    sinks: Sequence[Sink],
    thresholds: Limits = FLEET_THRESHOLDS,
    follow: bool = False,
) -> None:
    """Run one streaming query per sink, so a slow sink does not block the others.

    All queries stop together. The trade-off is that the topic is read and decoded once per sink.
    """
    jobs = (
        Ingest(f"{base_dir}/queries/{sink.name}", [sink], thresholds) for sink in sinks
    )
    supervise_queries((job.start(messages_df, follow) for job in jobs), follow)


def _repartition_for_write(df: DataFrame, row_count: int, batch_size: int) -> DataFrame:
    """Repartition to avoid small files when `df` contains less than half of the batch.

    Using a shuffle keeps the upstream filter running in parallel across all tasks.
    """
    return (
        df.repartition(row_count // ROWS_PER_WRITER + 1)
        if 2 * row_count < batch_size
        else df
    )
