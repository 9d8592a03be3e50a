"""Tests for the JDBC log table, using embedded Derby."""

from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from rotorwatch.operators.loading import load_database
from rotorwatch.plans import sql_parts as sql
from rotorwatch.plans.telemetry import telemetry_database_stream
from rotorwatch.schemas import ARRIVAL_SCHEMA, LOG_SCHEMA, REJECTED_ARRIVAL_SCHEMA
from rotorwatch.sources import database as database_module
from rotorwatch.sources.database import DatabaseLog, get_jdbc_log_table
from rotorwatch.sources.stores import AppendTable
from tests.support import (
    NOON,
    assert_same_table,
    query_duckdb,
    table,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def url(spark, tmp_path_factory):
    return get_jdbc_log_table(
        spark, (tmp_path_factory.mktemp("derby") / "log").as_uri()
    ).url


def make_log_df(spark, *machine_ids):
    return table(
        spark,
        LOG_SCHEMA,
        [
            (7, machine_id, 1, 2, NOON, NOON, "NORMAL", "ok")
            for machine_id in machine_ids
        ],
    )


def test_loads_separate_batches_with_same_seq(spark, url, tmp_path):
    log = DatabaseLog(spark, url, "delivered")
    quarantine = AppendTable(spark, str(tmp_path), REJECTED_ARRIVAL_SCHEMA)
    for machine_id in "AB":
        load_database(
            table(spark, ARRIVAL_SCHEMA, [(1, 0, machine_id, 1, 2, NOON)]),
            log,
            quarantine,
        )
    assert collect_sorted_tuples(log.read(), "id", "machine_id") == [(1, "A"), (2, "B")]


def test_independent_streams_share_table_with_sequential_int32_ids(
    spark, awkward_dir, url
):
    database = DatabaseLog(spark, url, "streamed")
    actual = telemetry_database_stream(spark, awkward_dir, database).toArrow()
    expected_sql = f"SELECT {sql.READING}, {sql.CLASSIFICATION_COLUMNS} FROM ({sql.DECODED_MESSAGES}) WHERE {sql.IS_ACCEPTED}"
    assert_same_table(
        actual.drop_columns(["id", "processed_at"]),
        query_duckdb(awkward_dir, expected_sql),
    )
    assert actual["id"].type == "int32"
    assert sorted(actual["id"].to_pylist()) == list(range(1, actual.num_rows + 1))


def test_append_is_idempotent_per_load_id(spark, url):
    credentials = {"user": "tester", "password": "none"}  # Dummy test credentials
    log = DatabaseLog(
        spark, url, "repeated", credentials, connections=2, time_column="timestamp"
    )
    for load_id in ("one-0", "one-0", "other-0"):
        log.create_if_absent(indexed=True)
        log.append(make_log_df(spark, "A", "A"), load_id)
    assert collect_sorted_tuples(log.read(), "id", "event_time") == [
        (n, NOON) for n in range(1, 5)
    ]
    assert log.count() == 4


def test_failed_load_writes_no_rows_and_can_be_retried(spark, url, caplog):
    log = DatabaseLog(spark, url, "guarded", attempts=2, first_wait=0)
    log.create_if_absent()
    with pytest.raises(Py4JJavaError, match="truncation"):
        log.append(make_log_df(spark, "A", "x" * 101), "load")
    assert "write 2 of 2 to guarded failed" in caplog.messages and log.count() == 0
    log.append(make_log_df(spark, "A"), "load")
    assert collect_sorted_tuples(log.read(), "machine_id") == [("A",)]


def test_failed_connection_retries_with_exponential_backoff(spark, url, monkeypatch):
    delays = []
    monkeypatch.setattr(database_module, "time", SimpleNamespace(sleep=delays.append))
    with pytest.raises(Py4JJavaError, match="not found"):
        DatabaseLog(spark, "jdbc:derby:memory:absent", attempts=4).create_if_absent()
    assert delays == [1, 2, 4]


def test_rejects_sql_injection_in_table_name(spark, url):
    # The table name is a synthetic SQL injection payload.
    with pytest.raises(ValueError, match="plain SQL name"):
        DatabaseLog(spark, url, "logs; DROP TABLE logs")
