"""Log maintenance: deduplication, reclassification, compaction and incremental hourly rollups.

Jobs that rewrite log rows write to new tables and leave their input unmodified, so a failure at
any point loses no data. They are idempotent: rerunning one on its own output changes nothing.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.functions.clock import (
    HOUR,
    event_date,
    floor_time,
    timestamp_ntz_literal,
)
from rotorwatch.functions.grading import (
    FLEET_THRESHOLDS,
    NORMAL,
    Limits,
    has_level,
    is_alert,
)
from rotorwatch.operators.grading import classify_readings
from rotorwatch.operators.series import ChunkedSeries, running_min
from rotorwatch.schemas import LOG_SCHEMA, READING_COLUMNS
from rotorwatch.sources.log_table import LogTable
from rotorwatch.sources.stores import AppendTable, VersionedTable
from rotorwatch.sources.workspace import cached

REMOVED_DUPLICATE_SCHEMA = f"{LOG_SCHEMA}, kept_id BIGINT"
HOURLY_SUMMARY_SCHEMA = (
    "machine_id STRING, hour_start TIMESTAMP_NTZ, readings BIGINT, alert_rows BIGINT, "
    "rpm_min INT, rpm_max INT, rpm_sum BIGINT, "
    "temperature_min INT, temperature_max INT, temperature_sum BIGINT"
)

# Aggregate function used for each metric when merging summaries.
_MERGE_AGGREGATES = {
    "readings": F.sum,
    "alert_rows": F.sum,
    "rpm_min": F.min,
    "rpm_max": F.max,
    "rpm_sum": F.sum,
    "temperature_min": F.min,
    "temperature_max": F.max,
    "temperature_sum": F.sum,
}


def deduplicate_log(
    log: DataFrame, output_table: LogTable, duplicates_table: AppendTable
) -> None:
    """Keep the lowest id per reading; write the rest to `duplicates_table` with that `kept_id`."""
    series = ChunkedSeries.of(log, READING_COLUMNS, ["id"]).before(
        kept_id=running_min(F.col("id"))
    )
    with cached(series.rows) as rows:
        duplicates_table.write(rows.filter(F.col("kept_id").isNotNull()), "cleanup")
        output_table.bulk_load(rows.filter(F.col("kept_id").isNull()), "cleanup")


def regrade(
    log: DataFrame, output_table: LogTable, thresholds: Limits = FLEET_THRESHOLDS
) -> DataFrame:
    """Write the log reclassified with `thresholds` and return the rows whose level changed."""
    reclassified = classify_readings(
        log.withColumn("old_level", F.col("anomaly_level")), thresholds
    )
    output_table.bulk_load(reclassified, "regrade")
    changed = reclassified.filter(
        ~F.col("old_level").eqNullSafe(F.col("anomaly_level"))
    )
    return changed.select(
        "id", "machine_id", "old_level", "anomaly_level", "alert_message"
    )


def compact(
    log: DataFrame,
    cutoff: datetime,
    output_table: LogTable,
    summary_table: AppendTable,
    existing_summaries: DataFrame | None = None,
) -> None:
    """Replace the NORMAL rows before `cutoff` with hourly summaries, which are written first."""
    is_expired = has_level(NORMAL) & (
        F.col("event_time") < timestamp_ntz_literal(cutoff)
    )
    summary_rows = _to_summary_rows(log.filter(is_expired))
    if existing_summaries is not None:
        summary_rows = summary_rows.unionByName(existing_summaries)
    merged = _merge_summaries(summary_rows).select("*", event_date("hour_start"))
    summary_table.write(merged.hint("rebalance", "event_date"), "compaction")
    output_table.bulk_load(log.filter(~is_expired), "compaction")


def compute_retention_totals(
    compacted_log: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Compute daily totals of retained and summarised rows, which add up to the original log."""
    one, zero = F.lit(1), F.lit(0)
    log_rows = compacted_log.select(
        event_date(), one, zero, zero, "bearing_temperature"
    )
    summary_rows = summaries.select(
        event_date("hour_start"), zero, one, "readings", "temperature_sum"
    )
    metrics = ["rows_kept", "summaries", "rows_summarised", "temperature_sum"]
    combined = log_rows.union(summary_rows).toDF("event_date", *metrics)
    return combined.groupBy("event_date").agg(
        *(F.sum(name).alias(name) for name in metrics)
    )


class HourlyRollup:
    """An hourly summary per machine, updated from increments of log rows numbered from 0.

    It stores sums rather than means, so an increment can be merged into the affected date
    partitions without rereading older log rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{HOURLY_SUMMARY_SCHEMA}, first_increment INT, last_increment INT, last_id BIGINT"
        self.table = VersionedTable(spark, path, schema, event_date("hour_start"))

    def apply(self, log_rows: DataFrame, increment: int) -> None:
        """Merge `log_rows` into the rollup, unless this increment has already been applied."""
        expected = self.table.next_version()
        if increment > expected:
            raise ValueError(f"increment {expected} must be applied before {increment}")
        if increment < expected:
            return
        increment_col = F.lit(increment)
        summary_rows = _to_summary_rows(log_rows, last_id=F.col("id")).withColumns(
            {"first_increment": increment_col, "last_increment": increment_col}
        )

        def merge_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
            combined = existing.unionByName(updates)
            return _merge_summaries(
                combined, first_increment=F.min, last_increment=F.max, last_id=F.max
            )

        self.table.merge(summary_rows, increment, merge_updates)

    def read(self) -> DataFrame:
        """Return the rollup, with the latest increment's effect on each row as `merge_action`."""
        latest_increment = self.table.next_version() - 1
        action = (
            F.when(F.col("last_increment") < latest_increment, "kept")
            .when(F.col("first_increment") == latest_increment, "inserted")
            .otherwise("updated")
        )
        return self.table.read().select(
            "machine_id",
            "hour_start",
            "readings",
            "alert_rows",
            (F.col("rpm_sum") / F.col("readings")).alias("mean_rpm"),
            F.col("rpm_max").alias("max_rpm"),
            (F.col("temperature_sum") / F.col("readings")).alias("mean_temperature"),
            F.col("temperature_max").alias("max_temperature"),
            action.alias("merge_action"),
        )


def _to_summary_rows(log: DataFrame, **extra_metrics: Column) -> DataFrame:
    """Convert each log row to a single-reading summary row."""
    metrics = {
        "readings": F.lit(1),
        "alert_rows": is_alert().cast("int"),
        **extra_metrics,
    }
    for prefix, column in (("rpm", "rpm"), ("temperature", "bearing_temperature")):
        metrics |= {f"{prefix}_{stat}": F.col(column) for stat in ("min", "max", "sum")}
    hour = floor_time(F.col("event_time"), HOUR).alias("hour_start")
    return log.select(
        "machine_id", hour, *(value.alias(name) for name, value in metrics.items())
    )


def _merge_summaries(summaries: DataFrame, **extra_aggregates) -> DataFrame:
    aggregates = _MERGE_AGGREGATES | extra_aggregates
    return summaries.groupBy("machine_id", "hour_start").agg(
        *(agg_func(name).alias(name) for name, agg_func in aggregates.items())
    )
