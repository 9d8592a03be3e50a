"""Tests for repairing quarantined messages. The malformed payloads here are synthetic."""

import json
from datetime import datetime

from rotorwatch.operators.repair import repair_messages
from rotorwatch.plans import sql_parts as sql
from rotorwatch.plans.telemetry import quarantine_repair
from rotorwatch.schemas import (
    POSITION_COLUMNS,
    READING_COLUMNS,
    REJECTED_MESSAGE_SCHEMA,
)
from tests.support import query_duckdb, table, collect_sorted_tuples

VALID_READING = {
    "machine_id": "A",
    "rpm": 899,
    "bearing_temperature": 84,
    "timestamp": "2025-03-25 00:04:13",
}


def repair_and_collect(spark, messages, *columns):
    rows = [
        (0, offset, json.dumps(message).encode())
        for offset, message in enumerate(messages)
    ]
    repaired_df = repair_messages(table(spark, REJECTED_MESSAGE_SCHEMA, rows))
    return [
        row[1:] for row in collect_sorted_tuples(repaired_df, "topic_offset", *columns)
    ]


def test_repair_normalizes_recoverable_payloads(spark):
    messages = [
        [VALID_READING],
        {key.upper(): value for key, value in VALID_READING.items()},
        VALID_READING | {"rpm": "899"},
        VALID_READING | {"rpm": 899.0, "bearing_temperature": 84.9},
        VALID_READING | {"timestamp": "2025-03-25T00:04:13"},
        VALID_READING | {"timestamp": "2025-03-25 00:04:13.950"},
        VALID_READING | {"timestamp": "25.03.2025 00:04:13"},
    ]
    expected = ("A", 899, 84, datetime(2025, 3, 25, 0, 4, 13), None)
    assert repair_and_collect(spark, messages, *READING_COLUMNS, "reasons") == [
        expected
    ] * len(messages)


def test_repair_reports_reasons_for_unrecoverable_payloads(spark):
    unrecoverable_cases = [
        (VALID_READING | {"rpm": "fast"}, "no_rpm"),
        (VALID_READING | {"rpm": 2**31}, "no_rpm"),
        (VALID_READING | {"machine_id": "x" * 51}, "long_machine_id"),
        (VALID_READING | {"timestamp": "2025-03-25 00:04:13+03:00"}, "no_event_time"),
        (VALID_READING | {"timestamp": 1742900658}, "no_event_time"),
        (VALID_READING | {"timestamp": "2025-03-25"}, "no_event_time"),
        (
            [VALID_READING, VALID_READING],
            "no_machine_id,no_rpm,no_temperature,no_event_time",
        ),
    ]
    messages, reasons = zip(*unrecoverable_cases)
    assert repair_and_collect(spark, messages, "reasons") == [
        (reason,) for reason in reasons
    ]


def test_repair_logs_only_rejected_messages_without_duplicates(spark, small_dir):
    rejected_sql = f"SELECT topic_partition, topic_offset FROM ({sql.DECODED_MESSAGES}) WHERE NOT {sql.IS_ACCEPTED}"
    rejected_positions = {
        tuple(row.values()) for row in query_duckdb(small_dir, rejected_sql).to_pylist()
    }
    logged_positions = collect_sorted_tuples(
        quarantine_repair(spark, small_dir), *POSITION_COLUMNS
    )
    assert (
        0 < len(logged_positions) == len(set(logged_positions))
        and set(logged_positions) < rejected_positions
    )
