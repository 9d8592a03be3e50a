"""Batch and streaming data quality jobs for decoded readings."""

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.operators import quality
from rotorwatch.plans import sql_parts as sql
from rotorwatch.sources.tables import read_table
from rotorwatch.sources.workspace import generate_scratch_path
from rotorwatch.streaming.ordered import SequenceCheck
from rotorwatch.streaming.quality import Deduplicator, QualityScore

_FAILURE_COUNTS_SQL = ", ".join(
    f"count(*) FILTER ({name}) AS {name}" for name in quality.CHECKS
)


def quality_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row report of totals, failures per check, quality score and batches processed.

    The report shows at a glance whether a delivery of readings is reliable.
    """
    return quality.build_run_report(
        quality.check(read_table(spark, data_dir, "sensor_readings"))
    )


QUALITY_RUN_REPORT_SQL = f"""
SELECT count(*) AS total_records, {_FAILURE_COUNTS_SQL},
    count(*) FILTER (null_time OR null_value) AS null_records, count(*) FILTER (passed) AS passed,
    avg(passed::INT) * 100 AS quality_score, count(DISTINCT batch_id) AS batches_processed
FROM ({sql.CHECKED_READINGS})
"""


def quality_row_flags(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write valid and flagged readings to separate tables, and return every reading's flags.

    Downstream analyses can use the clean table while the flagged readings are reviewed.
    """
    checked_readings = quality.check(read_table(spark, data_dir, "sensor_readings"))
    stored_readings = quality.write_clean_and_review(
        checked_readings, target or generate_scratch_path(spark, "checked")
    )
    return stored_readings.select("seq", *quality.CHECKS, "passed")


QUALITY_ROW_FLAGS_SQL = (
    f"SELECT seq, {', '.join(quality.CHECKS)}, passed FROM ({sql.CHECKED_READINGS})"
)


def machine_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute check failure counts and a quality score per machine and date.

    A good fleet-wide score can hide a few devices that send mostly invalid readings.
    """
    return quality.build_scorecard(
        quality.check(read_table(spark, data_dir, "sensor_readings"))
    )


MACHINE_QUALITY_SCORECARD_SQL = f"""
SELECT machine_id, event_time::DATE AS event_date, count(*) AS records, {_FAILURE_COUNTS_SQL},
    avg(passed::INT) * 100 AS quality_score
FROM ({sql.CHECKED_READINGS}) GROUP BY 1, 2
"""


def quality_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings, and return counts and the cumulative quality score per ingestion batch.

    A drop in quality is visible immediately rather than in the next day's report.
    """
    job = QualityScore(spark, generate_scratch_path(spark, "quality-score"))
    return job.replay(read_table(spark, data_dir, "sensor_readings")).metrics.read()


QUALITY_SCORE_STREAM_SQL = f"""
SELECT *, (sum(records) OVER so_far)::BIGINT AS total_records,
    (sum(passed) OVER so_far)::BIGINT AS total_passed,
    100 * total_passed / total_records AS quality_score
FROM (
    SELECT batch_id, count(*) AS records, count(*) FILTER (passed) AS passed
    FROM ({sql.CHECKED_READINGS}) GROUP BY batch_id
) WINDOW so_far AS (ORDER BY batch_id)
"""


def sequence_check_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings, and return those that arrive out of event-time order for their machine.

    Out-of-order readings suggest a buffering gateway or a clock that was set back.
    """
    job = SequenceCheck(spark, generate_scratch_path(spark, "sequence-check"))
    return job.replay(read_table(spark, data_dir, "sensor_readings")).late.read()


SEQUENCE_CHECK_STREAM_SQL = f"""
SELECT seq, machine_id, event_time,
    max(event_time) OVER (PARTITION BY machine_id ORDER BY seq {sql.PRECEDING_ROWS_FRAME}) AS newest_before,
    {sql.seconds("event_time", "newest_before")} AS seconds_behind
FROM sensor_readings WHERE machine_id IS NOT NULL QUALIFY event_time < newest_before
"""


def deduplicate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream, returning the first occurrence of each complete reading.

    Producers resend a reading when they miss the acknowledgement, sometimes a day later.
    """
    job = Deduplicator(spark, generate_scratch_path(spark, "deduplicate"))
    return job.replay(read_table(spark, data_dir, "sensor_readings")).firsts.read()


DEDUPLICATE_STREAM_SQL = f"""
SELECT {sql.READING}, min(seq) AS seq FROM sensor_readings WHERE {sql.IS_COMPLETE} GROUP BY ALL
"""
