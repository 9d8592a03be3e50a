"""Tests for connected components and grouping machines by co-occurring alarms."""

from random import Random

from rotorwatch.operators import co_alarms
from rotorwatch.operators.graph import connected_components
from rotorwatch.plans import alerts
from tests.awkward_data import write_tables
from tests.support import (
    assert_same_table,
    at,
    query_duckdb,
    table,
    collect_sorted_tuples,
)


def test_connected_components_merges_long_chain_and_separates_disjoint_graphs(spark):
    chain = [(n, n + 1) for n in range(40)]
    star = [(100, n) for n in range(101, 110)]
    edges = table(
        spark, "a LONG, b LONG", chain + star + [(201, 200), (200, 201), (300, 300)]
    )
    members = {}
    for node, component in connected_components(edges).collect():
        members.setdefault(component, []).append(node)
    assert sorted(map(sorted, members.values())) == [
        [*range(41)],
        [*range(100, 110)],
        [200, 201],
    ]


def test_links_are_exact_when_site_spans_multiple_bitmasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(co_alarms, "TILE_BLOCKS", 1)
    rng = Random(5)
    machine_ids = [f"M{n}" for n in range(200)]
    events = [(0, 0, machine_ids), (1, 0, machine_ids[::3]), (0, 1, machine_ids[1::3])]
    for minute in range(2, 40):
        co_alarming_ids = rng.sample(machine_ids, 3)
        days = rng.sample(range(4), rng.choice([1, 2]))
        events += [(day, minute, co_alarming_ids) for day in days]
    critical_alarms = [
        (machine_id, at(days=day, minutes=minute))
        for day, minute, group in events
        for machine_id in group
    ]
    tables = {
        "machines": [
            (machine_id, None, "b" if n > 180 else "a", 0, 0)
            for n, machine_id in enumerate(machine_ids)
        ],
        "maintenance_logs": [
            (n, machine_id, 0, 0, time, None, "CRITICAL")
            for n, (machine_id, time) in enumerate(critical_alarms)
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    expected = query_duckdb(data_dir, alerts.CO_ALARM_GROUPS_SQL)
    assert len(expected["group_id"].unique()) > 3
    assert_same_table(alerts.co_alarm_groups(spark, data_dir).toArrow(), expected)


def test_site_wide_alarm_is_counted_without_enumerating_machine_pairs(spark, uncut):
    num_machines = 100_000
    machines = spark.range(num_machines).selectExpr(
        "string(id + 1000000) AS machine_id", "'a' AS site"
    )
    unique_minute_expr = (
        "TIMESTAMP_NTZ '2025-03-10' + int(machine_id) * INTERVAL 1 MINUTE"
    )
    log = machines.selectExpr(
        "machine_id",
        "'CRITICAL' AS anomaly_level",
        f"explode(array(TIMESTAMP_NTZ '2025-03-01', TIMESTAMP_NTZ '2025-03-02', {unique_minute_expr}))",
    ).withColumnRenamed("col", "event_time")
    groups = co_alarms.find_alarm_groups(log, machines).groupBy(
        "group_id", "group_size", "links"
    )
    assert collect_sorted_tuples(groups.count()) == [
        ("1000000", num_machines, num_machines - 1, num_machines)
    ]
