"""Parquet log table of classified readings, laid out so that lookups avoid a full scan."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.functions.clock import event_date, timestamp_ntz_literal
from rotorwatch.schemas import LOG_SCHEMA
from rotorwatch.sources.compaction import CompactableTable


class LogTable(CompactableTable):
    """A log table partitioned by event date, with bulk loads clustered by level, machine and time.

    Time filters prune partitions. Level and machine filters skip files and pages using Parquet
    statistics.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str = LOG_SCHEMA):
        super().__init__(spark, path, schema, dated_by="event_time")
        self.file_order = ["anomaly_level", "machine_id", "event_time", "id"]

    def bulk_load(self, df: DataFrame, load: str) -> None:
        """Write a large load as evenly sized, clustered files.

        Including `id` in the range partitioning key splits up skewed dates and machines.
        """
        cluster_cols = [event_date(), *self.file_order]
        clustered_df = df.select(*self.columns).repartitionByRange(*cluster_cols)
        self.write(clustered_df.sortWithinPartitions(*cluster_cols), load)

    def lookup(
        self,
        machine_id: str | None = None,
        since: datetime | None = None,
        until: datetime | None = None,
        levels: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return rows matching all given filters. `since` is inclusive and `until` is exclusive."""
        df = self.scan()
        date_col = F.col("event_date")
        time_col = F.col("event_time")
        if machine_id is not None:
            df = df.filter(F.col("machine_id") == machine_id)
        if since is not None:
            df = df.filter(
                (date_col >= since.date()) & (time_col >= timestamp_ntz_literal(since))
            )
        if until is not None:
            df = df.filter(
                (date_col <= until.date()) & (time_col < timestamp_ntz_literal(until))
            )
        if levels is not None:
            df = df.filter(F.col("anomaly_level").isin(list(levels)))
        return df.select(*self.columns)
