"""Tests for log table maintenance jobs and their idempotency."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from rotorwatch.functions.grading import Limits
from rotorwatch.operators import loading, upkeep
from rotorwatch.plans import all_jobs
from rotorwatch.plans import sql_parts as sql
from rotorwatch.schemas import (
    LOG_SCHEMA,
    REJECTED_MESSAGE_SCHEMA,
    REJECTED_UPLOAD_SCHEMA,
)
from rotorwatch.sources.frames import create_empty_df
from rotorwatch.sources.log_table import LogTable
from rotorwatch.sources.stores import AppendTable
from rotorwatch.sources.tables import read_table
from tests.support import (
    assert_same_table,
    at,
    query_duckdb,
    table,
    collect_sorted_tuples,
)

VALID_UPLOADS_SQL = f"SELECT * FROM ({sql.PARSED_UPLOADS}) WHERE {sql.IS_ACCEPTED}"


@pytest.fixture
def log(spark, awkward_dir):
    return read_table(spark, awkward_dir, "maintenance_logs")


def test_backfill_is_idempotent(spark, awkward_dir, tmp_path):
    uploads = read_table(spark, awkward_dir, "gateway_uploads")
    log_table = LogTable(spark, str(tmp_path / "log"))
    quarantine = AppendTable(
        spark, str(tmp_path / "quarantine"), REJECTED_UPLOAD_SCHEMA
    )
    inserted_df = loading.backfill(uploads, log_table, quarantine)
    assert (
        quarantine.read().count()
        == uploads.count() - query_duckdb(awkward_dir, VALID_UPLOADS_SQL).num_rows
    )
    assert loading.backfill(uploads, log_table, quarantine).count() == 0
    assert_same_table(
        log_table.read().toArrow(), inserted_df.select(*log_table.columns).toArrow()
    )


def test_deduplication_accounts_for_all_rows_and_is_idempotent(spark, log, tmp_path):
    def deduplicate(df, run_name):
        deduplicated_table = LogTable(spark, str(tmp_path / run_name / "log"))
        duplicates_table = AppendTable(
            spark, str(tmp_path / run_name / "removed"), upkeep.REMOVED_DUPLICATE_SCHEMA
        )
        upkeep.deduplicate_log(df, deduplicated_table, duplicates_table)
        return deduplicated_table.read(), duplicates_table.read().drop("kept_id")

    deduplicated_df, duplicates_df = deduplicate(log, "first")
    assert_same_table(deduplicated_df.union(duplicates_df).toArrow(), log.toArrow())
    assert deduplicate(deduplicated_df, "second")[1].count() == 0


def test_reclassification_writes_all_rows_and_is_idempotent(
    spark, awkward_dir, log, tmp_path
):
    first, second = (
        LogTable(spark, str(tmp_path / run_name)) for run_name in ("first", "second")
    )
    upkeep.regrade(log, first)
    assert upkeep.regrade(first.read(), second).count() == 0
    expected_sql = f"SELECT id, {sql.READING}, processed_at, {sql.CLASSIFICATION_COLUMNS} FROM maintenance_logs"
    assert_same_table(second.read().toArrow(), query_duckdb(awkward_dir, expected_sql))


def test_compaction_is_idempotent_for_log_and_hourly_summary(spark, log, tmp_path):
    def compact(run_name, df, previous_summary_df=None):
        compacted_table = LogTable(spark, str(tmp_path / run_name / "log"))
        summary_table = AppendTable(
            spark,
            f"{tmp_path}/{run_name}/hours",
            upkeep.HOURLY_SUMMARY_SCHEMA,
            "hour_start",
        )
        upkeep.compact(
            df,
            datetime(2025, 3, 15),
            compacted_table,
            summary_table,
            previous_summary_df,
        )
        return compacted_table.read(), summary_table.read()

    first = compact("first", log)
    for before, after in zip(first, compact("second", *first)):
        assert_same_table(after.toArrow(), before.toArrow())


def test_rollup_applies_each_increment_once_and_rejects_gaps(spark, tmp_path):
    rollup = upkeep.HourlyRollup(spark, str(tmp_path))
    for increment in (0, 1, 1, 0):
        rollup.apply(
            table(spark, LOG_SCHEMA, [(increment, "A", 100 * increment, 60, at())]),
            increment,
        )
    assert collect_sorted_tuples(
        rollup.read(), "readings", "mean_rpm", "merge_action"
    ) == [(2, 50.0, "updated")]
    with pytest.raises(ValueError, match="increment 2 must be applied"):
        rollup.apply(create_empty_df(spark, LOG_SCHEMA), 3)


def test_rebuild_is_idempotent_and_can_overwrite_single_partition(
    spark, awkward_dir, tmp_path
):
    archive = read_table(spark, awkward_dir, "sensor_telemetry")
    log_table = LogTable(spark, str(tmp_path / "log"))
    quarantine = AppendTable(
        spark, str(tmp_path / "quarantine"), REJECTED_MESSAGE_SCHEMA
    )
    runs = []
    for _ in range(2):
        loading.rebuild(archive, log_table, quarantine)
        runs.append(
            (collect_sorted_tuples(log_table.read()), quarantine.read().count())
        )
    assert runs[0] == runs[1]

    original_files = set(Path(log_table.path).rglob("*.parquet"))
    loading.rebuild_dates(
        archive, log_table, [date(2025, 3, 12)], Limits(rpm_critical=-1)
    )
    changed_files = original_files ^ set(Path(log_table.path).rglob("*.parquet"))
    assert {file.parents[1].name for file in changed_files} == {"event_date=2025-03-12"}
    assert set(
        collect_sorted_tuples(log_table.scan([date(2025, 3, 12)]), "anomaly_level")
    ) == {("CRITICAL",)}
    assert log_table.read().count() == len(runs[0][0])


def test_reconciliation_fails_on_missing_message(spark):
    published = table(spark, LOG_SCHEMA, [(1, "A"), (2, "A")])
    reconciliation_df = loading.reconcile_delivery(
        published,
        published.filter("id = 1"),
        create_empty_df(spark, REJECTED_MESSAGE_SCHEMA),
    )
    with pytest.raises(SparkRuntimeException, match="lost or repeated for A"):
        reconciliation_df.collect()


@pytest.mark.parametrize(
    "name",
    [
        "machine_daily_health",
        "quality_row_flags",
        "alerting_machines_approx",
        "multivariate_anomaly_scores",
        "failure_risk_model",
    ],
)
def test_daily_job_is_idempotent(spark, awkward_dir, tmp_path, uncut, name):
    job = all_jobs()[name]
    first, second = (
        job(spark, awkward_dir, target=str(tmp_path)).toArrow() for _ in range(2)
    )
    assert first.num_rows > 0
    assert_same_table(second, first)
