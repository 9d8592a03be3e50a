"""Tests for severity classification, message formatting and log table constraints."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from rotorwatch.functions.grading import SEVERITY_LEVELS, Limits, format_status
from rotorwatch.operators import constraints
from rotorwatch.operators.grading import classify_readings
from rotorwatch.schemas import LOG_SCHEMA, POSITION_SCHEMA, READING_SCHEMA
from tests.support import NOON, table, collect_sorted_tuples


def levels(spark, pairs, thresholds=Limits()):
    classified_df = classify_readings(
        table(spark, READING_SCHEMA, [("A", *pair) for pair in pairs]), thresholds
    )
    return {
        (row.rpm, row.bearing_temperature): row.anomaly_level
        for row in classified_df.collect()
    }


def test_thresholds_are_inclusive_and_nulls_do_not_trigger_alerts(spark):
    cases = {
        (2999, 84): "NORMAL",
        (3000, 84): "WARNING",
        (2999, 85): "WARNING",
        (3499, 89): "WARNING",
        (3500, 55): "CRITICAL",
        (0, 90): "CRITICAL",
        (9999, 70): "CRITICAL",
        (-1, 54): "NORMAL",
        (None, 95): "CRITICAL",
        (3000, None): "WARNING",
        (None, None): "NORMAL",
    }
    assert levels(spark, cases) == cases


def test_severity_is_monotonic_in_rpm_and_temperature(spark):
    grid = [(rpm, temperature) for rpm in range(8) for temperature in range(8)]
    rank = {
        k: SEVERITY_LEVELS.index(v)
        for k, v in levels(spark, grid, Limits(2, 5, 3, 6)).items()
    }
    assert set(rank.values()) == {0, 1, 2}
    for rpm, temperature in grid:
        assert rank[rpm, temperature] <= rank.get((rpm + 1, temperature), 2)
        assert rank[rpm, temperature] <= rank.get((rpm, temperature + 1), 2)


def test_alert_messages_have_exact_code_points(spark):
    classified_df = classify_readings(
        table(spark, READING_SCHEMA, [("A", 0, 0), ("B", 3000, 0), (None, 3500, 0)])
    )
    assert [
        message
        for _, message in collect_sorted_tuples(classified_df, "rpm", "alert_message")
    ] == [
        "✅ NORMAL | A",
        "⚠️ UYARI: Bakım Yaklaşıyor | B",
        "\U0001f6a8 KRİTİK UYARI",
    ]


def test_format_status_pads_numbers_without_truncating(spark):
    rows = [(7, "A", -1, 9, NOON, None, "NORMAL"), (123456, "B", 65535, -400, NOON)]
    assert collect_sorted_tuples(
        table(spark, LOG_SCHEMA, rows).select(format_status(F.col("id")))
    ) == [
        ("✅ [00007] A | RPM:   -1 | Bearing:   9°C | Status: NORMAL",),
        ("❓ [123456] B | RPM: 65535 | Bearing: -400°C | Status: None",),
    ]


def test_validate_lists_all_violations_and_measures_length_in_characters(spark):
    rows = [
        (1, "🔧" * 50, 9999, -40, NOON),
        (2, "", 0, 0, NOON, None, "x" * 20),
        (3, "x" * 51, None, 0, NOON, None, "x" * 21),
        (4,),
    ]
    assert collect_sorted_tuples(
        constraints.validate(table(spark, LOG_SCHEMA, rows)), "id", "reasons"
    ) == [
        (1, None),
        (2, None),
        (3, "long_machine_id,no_rpm,long_level"),
        (4, "no_machine_id,no_rpm,no_temperature,no_event_time"),
    ]


def test_defaults_fill_omitted_columns_but_not_nulls(spark):
    optional_columns = ("processed_at", "anomaly_level", "alert_message")
    omitted_df = constraints.with_defaults(
        table(spark, READING_SCHEMA, [("A", 9999, 99, NOON)]), now=NOON
    )
    explicit_null_df = constraints.with_defaults(
        table(spark, LOG_SCHEMA, [(1, "A", 0, 0, NOON)]), now=NOON
    )
    assert collect_sorted_tuples(omitted_df, *optional_columns) == [
        (NOON, "NORMAL", None)
    ]
    assert collect_sorted_tuples(explicit_null_df, *optional_columns) == [
        (None, None, None)
    ]


def test_message_ids_are_unique_and_below_import_id_range(spark):
    boundary_values = [0, 1, 2**14 - 1, 2**32, 2**48 - 1]
    positions = table(
        spark,
        POSITION_SCHEMA,
        [(a, b) for a in boundary_values[:3] for b in boundary_values],
    )
    ids = {row.id for row in constraints.with_message_ids(positions).collect()}
    assert len(ids) == 3 * len(boundary_values)
    assert max(ids) < constraints.FIRST_IMPORT_ID


@pytest.mark.parametrize(
    "position", [(-1, 0), (2**14, 0), (0, -1), (0, 2**48), (0, 2**63 - 1)]
)
def test_out_of_range_partition_or_offset_raises(spark, position):
    with pytest.raises(SparkRuntimeException, match="no id for partition"):
        constraints.with_message_ids(
            table(spark, POSITION_SCHEMA, [position])
        ).collect()
