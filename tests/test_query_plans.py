"""Tests for physical plan properties that affect performance at scale."""

import pytest

from rotorwatch.operators.joins import lookup_join
from rotorwatch.plans import alerts, health, telemetry
from rotorwatch.sources.log_table import LogTable
from rotorwatch.sources.tables import read_table
from tests.support import at


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_current_alerts_parses_once_without_shuffle_or_python_udf(
    spark, small_dir, plan_of
):
    plan = plan_of(telemetry.current_alerts(spark, small_dir))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("from_json(") == 1
    assert "msg_key" not in plan


def test_log_lookup_prunes_partitions_and_pushes_down_filters(
    spark, awkward_dir, tmp_path, plan_of
):
    log_table = LogTable(spark, str(tmp_path))
    log_table.bulk_load(read_table(spark, awkward_dir, "maintenance_logs"), "all")
    plan = plan_of(log_table.lookup("Comp-2", at(), at(days=3), ["CRITICAL"]))
    filters = dict(
        line.split(": ", 1) for line in plan.splitlines() if "Filters: " in line
    )
    assert (
        "2025-03-10" in filters["PartitionFilters"]
        and "2025-03-13" in filters["PartitionFilters"]
    )
    assert (
        "machine_id,Comp-2" in filters["PushedFilters"]
        and "CRITICAL" in filters["PushedFilters"]
    )


def test_lookup_join_respects_broadcast_threshold(spark, awkward_dir, setting, plan_of):
    logs_df = read_table(spark, awkward_dir, "maintenance_logs")
    machines_df = read_table(spark, awkward_dir, "machines")
    assert "BroadcastHashJoin" in plan_of(
        lookup_join(logs_df, machines_df, ["machine_id"], "id")
    )
    setting("spark.sql.autoBroadcastJoinThreshold", "100b")
    plan = plan_of(lookup_join(logs_df, machines_df, ["machine_id"], "id"))
    assert "Broadcast" not in plan and "_salt" in plan


@pytest.mark.parametrize(
    "job",
    [
        alerts.alert_episodes,
        alerts.threshold_sweep,
        health.rolling_temperature_outliers,
    ],
)
def test_reports_avoid_cross_joins_and_prune_message_column(
    spark, awkward_dir, plan_of, job
):
    plan = plan_of(job(spark, awkward_dir))
    assert not any(
        term in plan for term in ("Cartesian", "NestedLoop", "alert_message")
    )


def test_daily_top_ten_applies_partial_limit_before_final_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(alerts.top_alerting_machines(spark, small_dir))
    assert "10, Partial" in plan and "In(anomaly_level" in plan
