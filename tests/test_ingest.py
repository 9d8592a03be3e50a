"""Tests for streaming ingestion: output, rate limiting and shutdown."""

import logging
import time
from datetime import UTC, datetime, timedelta
from random import Random

import pytest
from rotorwatch.plans import telemetry
from rotorwatch.plans import sql_parts as sql
from rotorwatch.sources.tables import stream_table
from rotorwatch.streaming import sinks
from rotorwatch.streaming.ingest import Ingest
from rotorwatch.streaming.runner import supervise_queries
from tests import awkward_data
from tests.support import (
    assert_same_table,
    at,
    query_duckdb,
    table,
    collect_sorted_tuples,
)

CLASSIFIED_MESSAGES_SQL = f"SELECT topic_partition, topic_offset, {sql.READING}, {sql.CLASSIFICATION_COLUMNS} FROM ({sql.DECODED_MESSAGES})"
VALID_PAYLOAD_TEMPLATE = (
    b'{"machine_id": "A", "rpm": 10, "bearing_temperature": 60, "timestamp": "%s"}'
)


def test_ingest_writes_accepted_messages_exactly_once_across_reruns(
    spark, awkward_dir, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "rotorwatch"):
        first = telemetry.telemetry_ingest_stream(
            spark, awkward_dir, str(tmp_path)
        ).toArrow()
    expected = query_duckdb(
        awkward_dir, f"{CLASSIFIED_MESSAGES_SQL} WHERE {sql.IS_ACCEPTED}"
    )
    assert_same_table(first.drop_columns(["id", "processed_at"]), expected)
    assert len(first["id"].drop_null().unique()) == first.num_rows
    assert len(first["processed_at"].drop_null().unique()) == 1
    assert f"batch 0: {first.num_rows} rows to log" in caplog.messages
    second = telemetry.telemetry_ingest_stream(
        spark, awkward_dir, str(tmp_path)
    ).toArrow()
    assert_same_table(second, first)


def test_console_feed_prints_100_untruncated_rows_and_returns_all_rows(
    spark, awkward_dir, capsys
):
    feed = telemetry.telemetry_console_feed(spark, awkward_dir).toArrow()
    assert_same_table(
        feed.drop_columns("processed_at"),
        query_duckdb(awkward_dir, CLASSIFIED_MESSAGES_SQL),
    )
    printed_lines = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    ]
    assert len(printed_lines) == 1 + 100 < feed.num_rows
    assert any("🔧" * 50 in line for line in printed_lines)


def test_offset_audit_covers_entire_backlog(spark, awkward_dir):
    totals = telemetry.telemetry_capped_catch_up(spark, awkward_dir).toArrow()
    expected_sql = f"""
        SELECT topic_partition, count(*) AS messages, count(*) FILTER ({sql.IS_ACCEPTED}) AS accepted,
            min(topic_offset) AS first_offset, max(topic_offset) AS last_offset
        FROM ({sql.DECODED_MESSAGES}) GROUP BY 1"""
    assert_same_table(
        totals.drop_columns("batches"), query_duckdb(awkward_dir, expected_sql)
    )
    assert min(totals["batches"].to_pylist()) > 1


@pytest.fixture
def shuffled_dir(tmp_path):
    """Write topic messages in random order, all with the same broker timestamp."""
    messages = [
        (*row[:2], at(), *row[3:])
        for row in awkward_data.generate_tables()["sensor_telemetry"]
    ]
    Random(1).shuffle(messages)
    return awkward_data.write_tables(tmp_path, {"sensor_telemetry": messages})


def test_backlog_is_processed_in_offset_order(spark, shuffled_dir, tmp_path):
    target = str(tmp_path / "target")
    telemetry.telemetry_capped_catch_up(spark, shuffled_dir, 50, target)
    audit_df = sinks.LedgerSink(spark, target).table.read()
    entries = collect_sorted_tuples(
        audit_df, "topic_partition", "batch", "first_offset", "last_offset"
    )
    offsets = [
        (partition, offset) for partition, _, *bounds in entries for offset in bounds
    ]
    assert len(entries) > 3 and offsets == sorted(offsets)
    assert (
        max(size for _, size in audit_df.groupBy("batch").sum("messages").collect())
        == 50
    )


def test_latency_is_measured_from_broker_time_to_batch_end(spark, awkward_dir, caplog):
    start_time = datetime.now(UTC).replace(tzinfo=None)
    latency_df = telemetry.ingest_lag_monitor_stream(spark, awkward_dir)
    outcomes = query_duckdb(awkward_dir, telemetry.TELEMETRY_INGEST_RESTART_SQL)
    expected = outcomes.drop_columns("anomaly_level")
    assert_same_table(latency_df.select(*expected.column_names).toArrow(), expected)
    batch_ids, write_times = zip(
        *collect_sorted_tuples(latency_df.select("batch_id", "stored_at").distinct())
    )
    assert (
        batch_ids == (0, 1, 2)
        and start_time < write_times[0] <= write_times[1] <= write_times[2]
    )
    for row in latency_df.collect():
        assert row.latency_ms == (row.stored_at - row.broker_time) // timedelta(
            milliseconds=1
        )
        assert not row.on_time
    assert caplog.text.count("messages late") == 3


def test_every_batch_is_timed_and_within_size_limit(spark, awkward_dir):
    batches = telemetry.ingest_batch_timings(
        spark, awkward_dir, max_per_batch=120
    ).collect()
    assert sorted(row.batch for row in batches) == list(range(len(batches)))
    assert (
        sum(row.messages for row in batches)
        == query_duckdb(awkward_dir, CLASSIFIED_MESSAGES_SQL).num_rows
    )
    for row in batches:
        assert row.logged + row.quarantined == row.messages <= 120
        phase_durations = [
            row.source_ms,
            row.planning_ms,
            row.transform_ms,
            row.load_ms,
            row.progress_ms,
        ]
        assert min(phase_durations) >= 0 and 0 < sum(phase_durations) <= row.total_ms
        assert row.meets_batch_time == (row.total_ms < 5000)
        assert row.max_latency_ms > 86_400_000 and not row.meets_latency


def test_catch_up_terminates_on_empty_backlog(spark, empty_dir):
    assert telemetry.telemetry_capped_catch_up(spark, empty_dir).count() == 0
    assert spark.streams.active == []


def test_interrupt_or_query_termination_stops_all_queries(spark, empty_dir, tmp_path):
    def start_queries(run_name):
        messages = stream_table(spark, empty_dir, "sensor_telemetry")
        jobs = [Ingest(str(tmp_path / run_name / name), []) for name in "ab"]
        return [job.start(messages, follow=True) for job in jobs]

    def interrupt():
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        supervise_queries(start_queries("interrupted"), follow=True, on_poll=interrupt)
    assert spark.streams.active == []
    queries = start_queries("stopped")
    supervise_queries(queries, follow=True, on_poll=queries[1].stop)
    assert spark.streams.active == []
