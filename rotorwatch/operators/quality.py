"""The five data quality checks and the quality score derived from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.clock import event_date
from rotorwatch.functions.measures import in_sensor_range
from rotorwatch.operators.series import ChunkedSeries, count, running_max
from rotorwatch.schemas import READING_COLUMNS
from rotorwatch.sources.stores import write_version

CHECKS = ["null_time", "null_value", "out_of_range", "out_of_sequence", "duplicate"]


def flag_null_time(readings: DataFrame) -> DataFrame:
    """Add `null_time`, true when `event_time` is null."""
    return readings.withColumn("null_time", F.col("event_time").isNull())


def flag_null_value(readings: DataFrame) -> DataFrame:
    """Add `null_value`, true when `machine_id`, `rpm` or `bearing_temperature` is null."""
    has_null = (
        F.isnull("machine_id") | F.isnull("rpm") | F.isnull("bearing_temperature")
    )
    return readings.withColumn("null_value", has_null)


def flag_out_of_range(readings: DataFrame) -> DataFrame:
    """Add `out_of_range`, true when a value is outside its sensor's measurement range."""
    return readings.withColumn(
        "out_of_range", F.coalesce(~in_sensor_range(), F.lit(False))
    )


def flag_out_of_sequence(readings: DataFrame) -> DataFrame:
    """Add `newest_before` and `out_of_sequence` to flag late-arriving readings.

    A reading is out of sequence if it is older than `newest_before`, the machine's maximum event
    time among earlier arrivals. Readings with a null machine id or event time are never flagged.
    """
    event_time = F.when(F.col("machine_id").isNotNull(), F.col("event_time"))
    series = ChunkedSeries.of(readings, ["machine_id"], ["seq"]).before(
        newest_before=running_max(event_time)
    )
    is_late = F.coalesce(event_time < F.col("newest_before"), F.lit(False))
    return series.rows.withColumn("out_of_sequence", is_late)


def flag_duplicates(readings: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Add `duplicate`, true when an earlier arrival matches on `READING_COLUMNS` (null-safe)."""
    series = ChunkedSeries.of(readings, READING_COLUMNS, ["seq"], like).before(
        duplicate=count()
    )
    return series.rows.withColumn("duplicate", F.col("duplicate") > 0)


def check(readings: DataFrame) -> DataFrame:
    """Add a non-null flag for each of `CHECKS`, plus `passed`, true when no flag is set."""
    flagged = flag_duplicates(
        flag_out_of_sequence(readings).drop("newest_before"), like=readings
    )
    flagged = flag_out_of_range(flag_null_value(flag_null_time(flagged)))
    return flagged.withColumn("passed", ~F.greatest(*CHECKS))


def write_clean_and_review(flagged: DataFrame, path: str) -> DataFrame:
    """Write a version of `path` with `part=clean` and `part=review` partitions, and return both."""
    return write_version(
        flagged, path, F.when(F.col("passed"), "clean").otherwise("review")
    )


def score(passed_count: Column, record_count: Column) -> Column:
    """Return `quality_score`: the percentage of records that passed, or null for zero records."""
    return F.try_divide(passed_count * 100, record_count).alias("quality_score")


def overall_score() -> Column:
    """Return the aggregate `quality_score` expression for the output of `check`."""
    return score(F.count_if("passed"), F.count("*"))


def build_run_report(flagged: DataFrame) -> DataFrame:
    """Return a one-row summary: record count, failures per check, quality score and batch count."""
    return flagged.agg(
        F.count("*").alias("total_records"),
        *_failure_counts(),
        F.count_if(F.col("null_time") | F.col("null_value")).alias("null_records"),
        F.count_if("passed").alias("passed"),
        overall_score(),
        F.count_distinct("batch_id").alias("batches_processed"),
    )


def build_scorecard(flagged: DataFrame) -> DataFrame:
    """Return the record count, failures per check and quality score for each machine and date."""
    return flagged.groupBy("machine_id", event_date()).agg(
        F.count("*").alias("records"), *_failure_counts(), overall_score()
    )


def _failure_counts() -> list[Column]:
    return [F.count_if(name).alias(name) for name in CHECKS]
