"""Streaming data quality jobs. Readings are ordered by batch, then by `seq` within a batch."""

from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.operators.constraints import validate
from rotorwatch.operators.quality import check, score
from rotorwatch.operators.series import ChunkedSeries, total
from rotorwatch.schemas import READING_SCHEMA, READING_COLUMNS, REJECTED_ARRIVAL_SCHEMA
from rotorwatch.sources.history import HistoryTable
from rotorwatch.sources.stores import AppendTable, VersionedTable
from rotorwatch.streaming.ordered import union_with_previous_state
from rotorwatch.streaming.runner import Batch, StreamJob


class Deduplicator(StreamJob):
    """Appends each reading's first occurrence to `firsts` and incomplete rows to `quarantine`.

    Duplicates can arrive arbitrarily late, so a watermark could never safely evict state. Batches
    are deduplicated against the stored table instead, reading only the hours and machine buckets
    present in the batch.
    """

    name = "deduplicator"

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(base_path)
        self.firsts = HistoryTable(
            spark, f"{base_path}/firsts", f"{READING_SCHEMA}, seq BIGINT"
        )
        self.quarantine = AppendTable(
            spark, f"{base_path}/quarantine", REJECTED_ARRIVAL_SCHEMA
        )

    def handle(self, batch_df: DataFrame, batch: Batch) -> None:
        is_incomplete = F.greatest(*map(F.isnull, READING_COLUMNS))
        self.quarantine.write(validate(batch_df.filter(is_incomplete)), batch.load)

        complete_df = batch_df.filter(~is_incomplete)
        deduplicated_df = complete_df.groupBy(*READING_COLUMNS).agg(
            F.min("seq").alias("seq")
        )
        existing_df = self.firsts.near(complete_df).filter(F.col("load") != batch.load)
        # Semi-join first so that a small batch can be matched without shuffling the stored table.
        duplicates_df = existing_df.join(deduplicated_df, READING_COLUMNS, "left_semi")
        batch.append(
            deduplicated_df.join(duplicates_df, READING_COLUMNS, "left_anti"),
            self.firsts,
        )


class QualityScore(StreamJob):
    """Maintains each ingest batch's record count, pass count and running score in `metrics`.

    A reading older than its machine's latest event time always fails, so duplicate detection only
    needs the readings at that latest time. Only those are retained as state, in `frontier`.
    Metrics are partitioned by batch ID range to avoid rewriting old metrics on every batch.
    """

    name = "quality_score"

    def __init__(
        self, spark: SparkSession, base_path: str, batches_per_page: int = 1_000_000
    ):
        super().__init__(base_path)
        metrics_schema = (
            "batch_id BIGINT, records BIGINT, passed BIGINT, total_records BIGINT, "
            "total_passed BIGINT, quality_score DOUBLE"
        )
        partition_expr = F.floor(F.col("batch_id") / batches_per_page)
        self.frontier = VersionedTable(spark, f"{base_path}/frontier", READING_SCHEMA)
        self.metrics = VersionedTable(
            spark, f"{base_path}/metrics", metrics_schema, partition_expr
        )

    def handle(self, batch_df: DataFrame, batch: Batch) -> None:
        combined_df = union_with_previous_state(batch_df, self.frontier, batch)
        checked_df = check(combined_df).filter(F.col("batch_id").isNotNull())
        outcomes_df = checked_df.select(
            "batch_id", F.lit(1).alias("records"), F.col("passed").cast("int")
        )
        existing_df = self._metrics_to_redo(batch_df, batch)
        counts_df = (
            outcomes_df.union(existing_df.select(*outcomes_df.columns))
            .groupBy("batch_id")
            .agg(F.sum("records").alias("records"), F.sum("passed").alias("passed"))
        )
        self.metrics.write(
            _with_running_score(batch.hold(counts_df), existing_df), batch.number
        )
        self.frontier.write(_get_latest_readings(combined_df), batch.number)

    def _metrics_to_redo(self, batch_df: DataFrame, batch: Batch) -> DataFrame:
        """Read partitions whose totals the batch changes, plus the preceding one as a baseline."""
        partitions = sorted(map(int, self.metrics.parts(before=batch.number)))
        if len(partitions) > 1:
            first_changed = batch_df.agg(F.min(self.metrics.part)).first()[0]
            partitions = partitions[
                max(bisect_left(partitions, first_changed) - 1, 0) :
            ]
        return self.metrics.read(
            batch.number, [str(partition) for partition in partitions]
        )


def _with_running_score(counts_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Add running totals and the quality score, seeded with the initial totals of `existing_df`."""
    records = F.col("records")
    passed = F.col("passed")
    baseline_exprs = F.min(F.col("total_records") - records), F.min(
        F.col("total_passed") - passed
    )
    baseline_records, baseline_passed = (
        value or 0 for value in existing_df.agg(*baseline_exprs).first()
    )
    prefix_sums = ChunkedSeries.of(counts_df, [], ["batch_id"]).before(
        earlier_records=total(records), earlier_passed=total(passed)
    )
    totals_df = prefix_sums.rows.withColumns(
        {
            "total_records": baseline_records + F.col("earlier_records") + records,
            "total_passed": baseline_passed + F.col("earlier_passed") + passed,
        }
    )
    return totals_df.select("*", score(F.col("total_passed"), F.col("total_records")))


def _get_latest_readings(readings_df: DataFrame) -> DataFrame:
    """Return the distinct readings at each machine's latest event time."""
    latest_times_df = readings_df.groupBy("machine_id").agg(
        F.max("event_time").alias("event_time")
    )
    distinct_df = readings_df.select(*READING_COLUMNS).distinct()
    return distinct_df.join(latest_times_df, ["machine_id", "event_time"], "left_semi")
