"""Tests that every job with a reference SQL query returns exactly the same result as that query."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from rotorwatch.plans import all_jobs
from tests.support import assert_same_table, query_duckdb

JOBS = all_jobs()
SQL_BY_JOB = {
    name: sql
    for name, job in JOBS.items()
    if (sql := getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    """Return a future for each selected job. Jobs run concurrently, as small ones leave cores idle."""
    selected_tests = (
        item for item in request.session.items if "awkward_results" in item.fixturenames
    )
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda job: job(spark, awkward_dir).toArrow(), JOBS[name])
            for name in (item.callspec.params["name"] for item in selected_tests)
        }


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql_on_edge_cases(awkward_results, awkward_dir, name):
    expected = query_duckdb(awkward_dir, SQL_BY_JOB[name])
    assert expected.num_rows > 0
    assert_same_table(awkward_results[name].result(), expected)


@pytest.mark.parametrize(
    "name",
    [
        "current_alerts",
        "payload_schema_drift",
        "quality_run_report",
        "alert_episodes",
        "rolling_temperature_outliers",
        "grade_with_dated_thresholds",
    ],
)
def test_job_matches_reference_sql_on_sample_data_without_chunking(
    spark, small_dir, uncut, name
):
    assert_same_table(
        JOBS[name](spark, small_dir).toArrow(),
        query_duckdb(small_dir, SQL_BY_JOB[name]),
    )


@pytest.mark.parametrize(
    "name",
    [
        "grade_with_dated_thresholds",
        "failure_alert_lead_time",
        "spec_conformance_stream",
    ],
)
def test_job_matches_reference_sql_with_auto_broadcast_disabled(
    spark, awkward_dir, setting, name
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_same_table(
        JOBS[name](spark, awkward_dir).toArrow(),
        query_duckdb(awkward_dir, SQL_BY_JOB[name]),
    )


@pytest.mark.parametrize(
    "name",
    [
        "quality_run_report",
        "threshold_sweep",
        "alert_accuracy",
        "fleet_alert_rollup",
        "telemetry_quarantine",
        "deduplicate_stream",
    ],
)
def test_job_matches_reference_sql_on_empty_tables(spark, empty_dir, name):
    assert_same_table(
        JOBS[name](spark, empty_dir).toArrow(),
        query_duckdb(empty_dir, SQL_BY_JOB[name]),
    )
