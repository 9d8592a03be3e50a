"""Tests comparing operators that split hot keys with sequential reference implementations."""

from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from rotorwatch.operators import throttle
from rotorwatch.operators.series import (
    CHUNK,
    ChunkedSeries,
    count,
    running_max,
    running_min,
    nearest_non_null,
    total,
)
from rotorwatch.operators.skew import MIN_CHUNK_ROWS_SETTING
from rotorwatch.operators.smoothing import with_ewma
from rotorwatch.operators.trends import compute_cusum_drift
from rotorwatch.schemas import LOG_SCHEMA, MACHINE_SCHEMA
from tests.support import at, table, collect_sorted_tuples

ROW_SCHEMA = "machine_id STRING, seq BIGINT, value INT"


def generate_random_rows(num_rows):
    rng = Random(num_rows)
    machines = ["hot"] * 6 + [None] * 2 + ["a", "b"]
    return [
        (rng.choice(machines), seq, rng.choice([None, *range(9)]))
        for seq in range(num_rows)
    ]


def test_running_aggregates_span_chunk_boundaries(spark):
    rows = generate_random_rows(200)
    value_col = F.col("value")
    result = ChunkedSeries.of(
        table(spark, ROW_SCHEMA, rows), ["machine_id"], ["seq"]
    ).around(
        {
            "place": count(),
            "sum": total(value_col),
            "top": running_max(value_col),
            "lag": nearest_non_null(value_col),
        },
        {"low": running_min(value_col), "lead": nearest_non_null(value_col)},
    )
    expected = []
    for machine, seq, _ in rows:
        machine_rows = [(s, v) for m, s, v in rows if m == machine]
        preceding = [v for s, v in machine_rows if s < seq and v is not None]
        following = [v for s, v in machine_rows if s > seq and v is not None]
        preceding_aggs = (
            sum(preceding),
            max(preceding, default=None),
            next(reversed(preceding), None),
        )
        following_aggs = min(following, default=None), next(iter(following), None)
        expected.append(
            (
                seq,
                sum(s < seq for s, _ in machine_rows),
                *preceding_aggs,
                *following_aggs,
            )
        )
    assert (
        collect_sorted_tuples(
            result.rows, "seq", "place", "sum", "top", "lag", "low", "lead"
        )
        == expected
    )


def test_window_frame_can_exceed_chunk_size(spark):
    rows = generate_random_rows(150)
    series = ChunkedSeries.of(table(spark, ROW_SCHEMA, rows), ["machine_id"], ["seq"])
    result = series.over_previous(20, frame=F.collect_list("seq"))
    expected = [
        (seq, [s for m, s, _ in rows[:seq] if m == machine][-20:])
        for machine, seq, _ in rows
    ]
    assert collect_sorted_tuples(result.rows, "seq", "frame") == expected


def test_hot_key_with_identical_timestamps_is_chunked_evenly(spark):
    num_rows = 90_000
    machine_col = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000)
    skewed_df = spark.range(num_rows).select(
        "id", machine_col.alias("machine"), F.lit(0).alias("time")
    )
    chunk_sizes_df = (
        ChunkedSeries.of(skewed_df, ["machine"], ["time", "id"])
        .chunked.groupBy("machine", CHUNK)
        .count()
    )
    assert chunk_sizes_df.agg(F.max("count")).first()[0] < num_rows / 15


@pytest.mark.parametrize(
    ("weight", "chunk_rows"), [(0.2, 3), (0.9, 400), (0.2, 10_000)]
)
def test_ewma_matches_sequential_recurrence(spark, setting, weight, chunk_rows):
    setting(MIN_CHUNK_ROWS_SETTING, chunk_rows)
    num_rows = min(chunk_rows * 20, 6000)
    rows = [
        (machine or "c", seq, 55 + 8 * (value or 0))
        for machine, seq, value in generate_random_rows(num_rows)
    ]
    ewma_by_machine, expected = {}, []
    for machine, _, value in rows:
        ewma_by_machine[machine] = weight * value + (1 - weight) * ewma_by_machine.get(
            machine, value
        )
        expected.append(ewma_by_machine[machine])
    smoothed = collect_sorted_tuples(
        with_ewma(table(spark, ROW_SCHEMA, rows), "value", "level", weight),
        "seq",
        "level",
    )
    assert [level for _, level in smoothed] == pytest.approx(expected, 1e-12)


@pytest.mark.parametrize(
    "steps", [[0.1], [0, 1, 1, 2], [-20, -14, -1, 0, 1, 14, 15, 20, 45]]
)
def test_throttle_matches_sequential_reference(spark, steps):
    rng, minute, rows = Random(1), 0, []
    for seq in range(500):
        minute += rng.choice(steps)
        rows.append(
            (rng.choice(["hot"] * 9 + ["cold"]), "WARNING", seq, at(minutes=minute))
        )
    cooldown = timedelta(minutes=15)
    last_sent = {"hot": at(minutes=3)}
    suppressed_counts = Counter(hot=4)
    expected = []
    for machine, _, seq, event_time in rows:
        if machine not in last_sent or abs(event_time - last_sent[machine]) >= cooldown:
            expected.append((seq, event_time, suppressed_counts.pop(machine, 0)))
            last_sent[machine] = event_time
        else:
            suppressed_counts[machine] += 1

    state_df = table(
        spark, throttle.STATE_SCHEMA, [("hot", "WARNING", at(minutes=3), 4)]
    )
    alert_schema = (
        "machine_id STRING, anomaly_level STRING, seq BIGINT, event_time TIMESTAMP_NTZ"
    )
    throttled_df = throttle.throttle(
        table(spark, alert_schema, rows), state_df, cooldown
    )
    assert (
        collect_sorted_tuples(
            throttled_df.filter("sent"), "seq", "event_time", "held_before"
        )
        == expected
    )


def test_drift_matches_sequential_cusum_clamped_at_zero(spark):
    rng = Random(3)
    rows = [
        (
            n,
            "AAB"[n % 3],
            rng.choice([0, 150, 299]),
            70 + rng.randrange(-9, 13),
            at(n // 4),
        )
        for n in range(300)
    ]
    cusums = defaultdict(lambda: [Fraction(0)])
    for _, machine, rpm, temperature, _ in rows:
        increment = temperature - 70 - Fraction(rpm, 300) - Fraction(3, 2)
        cusums[machine].append(max(Fraction(0), cusums[machine][-1] + increment))
    machines_df = table(
        spark, MACHINE_SCHEMA, [(machine, None, None, 0, 70) for machine in "AB"]
    )
    drift_df = compute_cusum_drift(table(spark, LOG_SCHEMA, rows), machines_df)
    assert collect_sorted_tuples(
        drift_df, "machine_id", "drifting_rows", "peak_sum", "final_sum"
    ) == [
        (
            machine,
            sum(value > 15 for value in values),
            float(max(values)),
            float(values[-1]),
        )
        for machine, values in cusums.items()
    ]
