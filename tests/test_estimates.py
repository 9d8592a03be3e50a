"""Tests that compare approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from rotorwatch.operators import sketches
from rotorwatch.plans import alerts, health, live
from rotorwatch.plans import sql_parts as sql
from rotorwatch.schemas import ARRIVAL_SCHEMA
from rotorwatch.streaming.monitors import FloodWatch
from tests.support import assert_same_table, query_duckdb, table


def test_approx_quantiles_are_within_rank_tolerance(spark, medium_dir):
    values_sql = f"""
        SELECT machine_id, list(rpm) AS rpm, list(bearing_temperature) AS bearing_temperature
        FROM maintenance_logs WHERE {sql.IS_IN_SENSOR_RANGE} GROUP BY 1"""
    values_by_machine = {
        row["machine_id"]: row
        for row in query_duckdb(medium_dir, values_sql).to_pylist()
    }
    estimates = health.sensor_quantiles_approx(spark, medium_dir).collect()
    assert len(estimates) == 2 * len(values_by_machine)
    for row in estimates:
        values = sorted(values_by_machine[row.machine_id][row.metric])
        tolerance = 0.002 * len(values) + 1
        assert row.readings == len(values)
        for name, quantile in sketches.QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_distinct_counts_are_exact_at_low_cardinality(spark, awkward_dir):
    expected_sql = f"""
        SELECT event_date, count(*) FILTER (own) AS readings,
            count(DISTINCT machine_id) FILTER (own) AS machines_day,
            count(DISTINCT machine_id) AS machines_week,
            count(DISTINCT machine_id) FILTER (own AND {sql.IS_STORED_ALERT}) AS alerting_day,
            count(DISTINCT machine_id) FILTER ({sql.IS_STORED_ALERT}) AS alerting_week
        FROM (
            SELECT *, event_time::DATE = event_date AS own
            FROM (SELECT DISTINCT event_time::DATE AS event_date FROM maintenance_logs)
            JOIN maintenance_logs ON event_time::DATE BETWEEN event_date - 6 AND event_date
        ) GROUP BY 1"""
    estimates = alerts.alerting_machines_approx(spark, awkward_dir)
    assert_same_table(estimates.toArrow(), query_duckdb(awkward_dir, expected_sql))


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    day = (F.col("id") % 8).cast("int")
    machine_index = F.floor(F.col("id") / 8)
    log = spark.range(8 * 30_000).select(
        (machine_index + 10_000 * day).cast("string").alias("machine_id"),
        F.date_add(F.lit("2025-03-01").cast("date"), day).alias("event_time"),
        F.lit("NORMAL").alias("anomaly_level"),
    )
    sketches_df = sketches.daily_sketches(log)
    assert sketches_df.agg(F.max(F.length("machines"))).first()[0] < 17_000
    for day_index, row in enumerate(
        sorted(sketches.estimate_distinct_machines(sketches_df).collect())
    ):
        assert row.machines_day == pytest.approx(30_000, rel=0.05)
        assert row.machines_week == pytest.approx(
            30_000 + 10_000 * min(day_index, 6), rel=0.05
        )
        assert row.alerting_day == row.alerting_week == 0


def test_heavy_hitter_counts_are_exact_at_low_cardinality(spark, small_dir):
    expected_sql = """
        SELECT machine_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
        FROM sensor_readings WHERE machine_id IS NOT NULL
        GROUP BY 1 QUALIFY 100 * estimated_rows >= total_rows"""
    heavy_hitters = live.flooding_machines_approx(spark, small_dir)
    assert_same_table(heavy_hitters.toArrow(), query_duckdb(small_dir, expected_sql))


def test_detects_heavy_hitters_with_more_machines_than_counters(spark, tmp_path):
    rng = Random(2)
    machine_ids = [f"M{rng.randrange(4000)}" for _ in range(18_000)] + ["steady"] * 200
    machine_ids += ["almost"] * 179
    rng.shuffle(machine_ids)
    machine_ids = ["early"] * 1421 + machine_ids + ["late"] * 200
    arrivals = table(
        spark,
        ARRIVAL_SCHEMA,
        [(seq, 0, machine_id) for seq, machine_id in enumerate(machine_ids)],
    )
    monitor = FloodWatch(spark, str(tmp_path)).replay(arrivals)
    heavy_hitters = monitor.flooding().collect()
    exact_counts = Counter(machine_ids)
    assert {row.machine_id for row in heavy_hitters} == {"early", "steady", "late"}
    for row in heavy_hitters:
        assert row.total_rows == len(machine_ids) == 20_000
        assert abs(row.estimated_rows - exact_counts[row.machine_id]) <= 20
    assert len(monitor.summary.read().first().counters) <= 1000
