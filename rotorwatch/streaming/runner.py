"""Shared streaming job lifecycle: startup, micro-batch tracking, replay and shutdown."""

import logging
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from threading import Event
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rotorwatch.sources.compaction import CompactableTable
from rotorwatch.sources.replay import replay
from rotorwatch.sources.workspace import cached

logger = logging.getLogger(__name__)

POLL_INTERVAL_SECONDS = 0.05
TRIGGER_CONF_KEY = "spark.rotorwatch.triggerInterval"

# Recompact a date partition only after it grows by the threshold, to limit write amplification.
COMPACTION_INTERVAL_BATCHES = 100
COMPACTION_GROWTH_THRESHOLD = 0.25


@dataclass(frozen=True)
class Batch:
    """Micro-batch context. Replays reuse `number` and `load`; `load` is unique across streams."""

    number: int
    load: str
    size: int
    figures: dict[str, Any]
    _cleanup: ExitStack

    def hold(self, df: DataFrame) -> DataFrame:
        """Cache `df` until the batch ends."""
        return self._cleanup.enter_context(cached(df))

    def append(self, df: DataFrame, table: CompactableTable) -> None:
        """Append `df` to `table` under this batch's load ID, periodically compacting small files."""
        table.write(df, self.load)
        if (self.number + 1) % COMPACTION_INTERVAL_BATCHES == 0:
            table.compact(min_growth=COMPACTION_GROWTH_THRESHOLD)


class StreamJob(ABC):
    """Base class for micro-batch jobs that store their checkpoint and tables under `base_path`."""

    name: str
    output_mode = "append"
    handles_empty_batches = False

    def __init__(self, base_path: str):
        self.folder = base_path

    def relevant(self, arrivals_df: DataFrame) -> DataFrame:
        """Select the rows and columns the job needs. Must be idempotent."""
        return arrivals_df

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream_df

    def figures(self) -> dict[str, Column]:
        """Return the aggregates to compute for `Batch.figures` on the first pass over a batch."""
        return {}

    @abstractmethod
    def handle(self, batch_df: DataFrame, batch: Batch) -> None:
        """Write a prepared micro-batch. Spark may replay the last batch after a failure."""

    def start(
        self,
        stream_df: DataFrame,
        follow: bool = False,
        after_batch: Callable[[], None] = lambda: None,
    ) -> StreamingQuery:
        """Resume from the checkpoint and process available data; keep running if `follow` is set."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._on_batch(batch_df, batch_id)
            after_batch()

        writer = self.prepare(self.relevant(stream_df)).writeStream.outputMode(
            self.output_mode
        )
        return _start(
            writer.foreachBatch(process_batch), self.name, self.folder, follow
        )

    def run(self, stream_df: DataFrame, follow: bool = False) -> Self:
        """Start the job and block until it terminates."""
        supervise_queries([self.start(stream_df, follow)], follow)
        return self

    def replay(self, arrivals_df: DataFrame) -> Self:
        """Replay a stored table in `seq` order, restarting the job for each slice."""
        for stream_df in replay(self.relevant(arrivals_df), "seq"):
            self.run(stream_df)
        return self

    def work_off(
        self,
        input_batches: Iterator[DataFrame],
        on_poll: Callable[[StreamingQuery], None] = lambda query: None,
    ) -> Self:
        """Drain `input_batches` in a single query, advancing after each batch is written."""
        exhausted = Event()

        def request_next_batch() -> None:
            if next(input_batches, None) is None:
                exhausted.set()

        def stop_when_done() -> None:
            if exhausted.is_set() and query.isActive:
                query.processAllAvailable()
                query.stop()
            on_poll(query)

        query = self.start(
            next(input_batches), follow=True, after_batch=request_next_batch
        )
        supervise_queries([query], follow=True, on_poll=stop_when_done)
        return self

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        load_id = f"{query_id}-{batch_id}"
        try:
            with ExitStack() as cleanup:
                agg_exprs = (expr.alias(name) for name, expr in self.figures().items())
                metrics = (
                    cleanup.enter_context(cached(batch_df))
                    .agg(F.count("*"), *agg_exprs)
                    .collect()[0]
                )
                row_count = metrics[0]
                if row_count == 0 and not self.handles_empty_batches:
                    logger.info("%s: batch %d is empty, skipped", self.name, batch_id)
                    return
                self.handle(
                    batch_df,
                    Batch(batch_id, load_id, row_count, metrics.asDict(), cleanup),
                )
        except Exception as error:
            logger.error("%s: batch %d failed: %s", self.name, batch_id, error)
            raise
        logger.info("%s: batch %d done, %d rows", self.name, batch_id, row_count)


def append_to_table(
    stream_df: DataFrame, query_name: str, base_path: str, follow: bool = False
) -> DataFrame:
    """Write a stateless stream to `<base_path>/rows` with the file sink and return that table."""
    path = f"{base_path}/rows"
    writer = stream_df.writeStream.format("parquet").option("path", path)
    supervise_queries([_start(writer, query_name, base_path, follow)], follow)
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(path)


def supervise_queries(
    queries: Iterable[StreamingQuery],
    follow: bool = False,
    on_poll: Callable[[], None] = lambda: None,
) -> None:
    """Await a group of related queries and ensure all are stopped on exit.

    By default, wait for every query to finish. With `follow`, queries run indefinitely, so stopping
    one stops the rest. A failure or interrupt stops all queries and propagates to the caller.
    """
    with ExitStack() as cleanup:
        started = []
        for query in queries:
            cleanup.callback(query.stop)
            started.append(query)
        while True:
            terminated = [query for query in started if not query.isActive]
            on_poll()
            for query in terminated:
                query.awaitTermination()  # Raises if the query failed
            if len(terminated) == len(started) or (follow and terminated):
                return
            time.sleep(
                POLL_INTERVAL_SECONDS
            )  # Interrupting a JVM wait would break the Py4J connection


def _start(
    writer: DataStreamWriter, query_name: str, base_path: str, follow: bool
) -> StreamingQuery:
    suffix = uuid.uuid5(uuid.NAMESPACE_URL, base_path).hex[:8]
    writer = writer.queryName(f"{query_name}_{suffix}").option(
        "checkpointLocation", f"{base_path}/progress"
    )
    if follow:
        interval = SparkSession.active().conf.get(TRIGGER_CONF_KEY, "0 seconds")
        return writer.trigger(processingTime=interval).start()
    return writer.trigger(availableNow=True).start()
