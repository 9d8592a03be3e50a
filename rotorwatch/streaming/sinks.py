"""Sinks for micro-batches of classified messages."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from rotorwatch.functions.grading import is_alert
from rotorwatch.operators.constraints import accepted
from rotorwatch.operators.series import with_row_index
from rotorwatch.schemas import (
    ARRIVAL_SCHEMA,
    CLASSIFIED_MESSAGE_SCHEMA,
    INGESTED_LOG_SCHEMA,
    POSITION_COLUMNS,
    READING_COLUMNS,
    REJECTED_MESSAGE_SCHEMA,
)
from rotorwatch.sources import files
from rotorwatch.sources.database import DatabaseLog
from rotorwatch.sources.log_table import LogTable
from rotorwatch.sources.stores import AppendTable
from rotorwatch.streaming.runner import Batch

CONSOLE_ROWS = 100
SEQ_BITS_PER_BATCH = 32
LEVEL_COUNT_SCHEMA = "anomaly_level STRING, row_count BIGINT"
OFFSET_AUDIT_SCHEMA = (
    "batch BIGINT, topic_partition BIGINT, messages BIGINT, accepted BIGINT, "
    "first_offset BIGINT, last_offset BIGINT"
)


class Sink(ABC):
    """A named destination for messages that match `predicate`."""

    def __init__(self, name: str, predicate: Column | None = None):
        self.name = name
        self.takes = F.lit(True) if predicate is None else predicate

    @abstractmethod
    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        """Write the rows routed to this sink. `batch_df` is never empty."""


class ConsoleSink(Sink):
    """Prints the first rows of each batch without truncating values.

    Spark's built-in console sink collects the entire batch to the driver before printing.
    """

    def __init__(self, max_rows: int = CONSOLE_ROWS):
        super().__init__("console")
        self.max_rows = max_rows

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        print(f"Batch {batch.number}")
        display_df = batch_df.select(
            *READING_COLUMNS, "processed_at", "anomaly_level", "alert_message"
        )
        display_df.show(self.max_rows, truncate=False)


class TableSink(Sink):
    """Appends each batch to a table under its own load ID; a replay overwrites that load."""

    def __init__(self, name: str, table: AppendTable, predicate: Column | None = None):
        super().__init__(name, predicate)
        self.table = table

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        self.table.write(batch_df, batch.load)

    def level_counts(self) -> DataFrame:
        """Return the sink's row count per anomaly level."""
        return self._by_level().agg(F.count("*").alias("row_count"))

    def _by_level(self) -> GroupedData:
        return self.table.read().groupBy(
            F.lit(self.name).alias("sink"), "anomaly_level"
        )


class LogSink(TableSink):
    """Appends accepted readings of all anomaly levels to the log and periodically compacts it."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            "log", LogTable(spark, f"{folder}/log", INGESTED_LOG_SCHEMA), accepted()
        )

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        batch.append(batch_df, self.table)


class ArrivalSink(TableSink):
    """Stores every message as a decoded reading with its sequence number, for the stateful jobs.

    Batches already written are skipped on replay, since downstream streams would read rewritten
    files as new data.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            "arrivals", AppendTable(spark, f"{folder}/arrivals", ARRIVAL_SCHEMA)
        )

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        if not files.exists(self.table.spark, f"{self.table.path}/load={batch.load}"):
            batch_id = F.lit(batch.number).cast("long")
            seq = F.shiftleft(batch_id, SEQ_BITS_PER_BATCH) + F.col("turn")
            indexed_df = with_row_index(
                batch_df, ["broker_time", *POSITION_COLUMNS], "turn"
            )
            super().write(
                indexed_df.withColumns({"seq": seq, "batch_id": batch_id}), batch
            )


class LedgerSink(TableSink):
    """Records message counts and offset ranges per batch and topic partition."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            "ledger", AppendTable(spark, f"{folder}/ledger", OFFSET_AUDIT_SCHEMA)
        )

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        batch_id = F.lit(batch.number).cast("long").alias("batch")
        audit_df = batch_df.groupBy(batch_id, "topic_partition").agg(
            F.count("*").alias("messages"),
            F.count_if(accepted()).alias("accepted"),
            F.min("topic_offset").alias("first_offset"),
            F.max("topic_offset").alias("last_offset"),
        )
        super().write(audit_df, batch)

    def totals(self) -> DataFrame:
        """Aggregate the audit records by topic partition."""
        return (
            self.table.read()
            .groupBy("topic_partition")
            .agg(
                F.sum("messages").alias("messages"),
                F.sum("accepted").alias("accepted"),
                F.min("first_offset").alias("first_offset"),
                F.max("last_offset").alias("last_offset"),
                F.count("*").alias("batches"),
            )
        )


class CountingSink(TableSink):
    """Wraps a non-persistent sink and records its row counts per anomaly level."""

    def __init__(self, sink: Sink, spark: SparkSession, folder: str):
        super().__init__(
            sink.name,
            AppendTable(spark, f"{folder}/{sink.name}", LEVEL_COUNT_SCHEMA),
            sink.takes,
        )
        self.sink = sink

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        self.sink.write(batch_df, batch)
        super().write(
            batch_df.groupBy("anomaly_level").agg(F.count("*").alias("row_count")),
            batch,
        )

    def level_counts(self) -> DataFrame:
        return self._by_level().agg(F.sum("row_count").alias("row_count"))


class DatabaseSink(Sink):
    """Appends accepted readings to the database log table. Replaying a batch is idempotent."""

    def __init__(self, log: DatabaseLog):
        super().__init__("database", accepted())
        self.log = log
        log.create_if_absent(indexed=True)

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        self.log.append(batch_df, batch.load)


def quarantine_sink(spark: SparkSession, folder: str) -> TableSink:
    """Create a sink for rejected messages, including their raw bytes and rejection reasons."""
    table = AppendTable(spark, f"{folder}/quarantine", REJECTED_MESSAGE_SCHEMA)
    return TableSink("quarantine", table, ~accepted())


def alert_sink(spark: SparkSession, folder: str) -> TableSink:
    """Create a sink for WARNING and CRITICAL messages.

    Rejected messages are included because an overheating bearing matters even without a timestamp.
    """
    return TableSink(
        "alerts",
        AppendTable(spark, f"{folder}/alerts", CLASSIFIED_MESSAGE_SCHEMA),
        is_alert(),
    )


def create_feed_sink(spark: SparkSession, folder: str) -> TableSink:
    """Create a sink that stores every message as the console sink would display it."""
    return TableSink(
        "feed", AppendTable(spark, f"{folder}/feed", CLASSIFIED_MESSAGE_SCHEMA)
    )
