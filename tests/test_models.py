"""Tests for ML jobs, using brute-force references for exact results and held-out data otherwise."""

from datetime import date, datetime
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rotorwatch.models import profiles, sequences
from rotorwatch.models.regimes import INITIAL_CENTROIDS, find_regimes
from rotorwatch.models.remaining_life import estimate_remaining_life
from rotorwatch.plans import learning
from rotorwatch.plans import sql_parts as sql
from rotorwatch.schemas import ARRIVAL_SCHEMA, FAILURE_SCHEMA, LOG_SCHEMA
from rotorwatch.sources.tables import read_table
from rotorwatch.streaming.anomalies import SegmentAnomalyMonitor
from tests import awkward_data
from tests.support import (
    assert_same_table,
    at,
    query_duckdb,
    table,
    collect_sorted_tuples,
)


def compute_roc_auc(scores, labels):
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return (np.sign(scores[labels, None] - scores[None, ~labels]).mean() + 1) / 2


def test_regimes_match_reference_k_means(spark, awkward_dir):
    points_sql = f"SELECT rpm, bearing_temperature FROM maintenance_logs WHERE {sql.IS_IN_SENSOR_RANGE}"
    points = query_duckdb(awkward_dir, points_sql).to_pandas().to_numpy()
    centroids = np.array(INITIAL_CENTROIDS, float)
    for _ in range(20):
        assignments = (
            (((points[:, None] - centroids) * [1, 50]) ** 2).sum(axis=2).argmin(axis=1)
        )
        for regime in set(assignments):
            centroids[regime] = points[assignments == regime].mean(axis=0)
    is_alert = (points >= [3000, 85]).any(axis=1)
    expected = [
        (
            n + 1,
            *centroids[n],
            (assignments == n).sum(),
            is_alert[assignments == n].sum(),
        )
        for n in range(4)
    ]
    np.testing.assert_allclose(
        collect_sorted_tuples(learning.operating_regimes(spark, awkward_dir)), expected
    )


def test_tie_resolves_to_lower_regime_and_empty_cluster_keeps_centroid(spark):
    log = table(spark, LOG_SCHEMA, [(1, "A", 1500, 65, at())])
    assert collect_sorted_tuples(find_regimes(log))[:2] == [
        (1, 1500.0, 65.0, 1, 0),
        (2, 2000.0, 70.0, 0, 0),
    ]


def test_profile_requires_enough_non_collinear_points(spark):
    collinear = [(71 * n, 55 + n) for n in range(60)]
    points_by_machine = {
        "line": collinear,
        "bent": [*collinear, (72, 56)],
        "few": [*collinear[:28], (0, 99)],
        "one": collinear[:1],
    }
    rows = [
        (0, machine_id, *point, at())
        for machine_id, points in points_by_machine.items()
        for point in points
    ]
    assert collect_sorted_tuples(
        profiles.fit_profiles(table(spark, LOG_SCHEMA, rows)), "machine_id"
    ) == [("bent",)]


def test_failure_risk_ranks_held_out_failures_high(spark, medium_dir):
    predictions = learning.failure_risk_model(spark, medium_dir).toArrow()
    expected_sql = """
        SELECT machine_id, event_date, EXISTS (FROM bearing_failures AS f
            WHERE f.machine_id = days.machine_id AND failed_at::DATE = event_date + 1
        ) AS failed_next_day
        FROM (
            SELECT DISTINCT machine_id, event_time::DATE AS event_date
            FROM maintenance_logs JOIN machines USING (machine_id)
        ) AS days WHERE event_date BETWEEN '2025-03-15' AND '2025-03-20'"""
    assert_same_table(
        predictions.drop_columns("risk"), query_duckdb(medium_dir, expected_sql)
    )
    risks = np.asarray(predictions["risk"])
    labels = np.asarray(predictions["failed_next_day"])
    assert compute_roc_auc(risks, labels) > 0.8
    assert risks.mean() == pytest.approx(labels.mean(), abs=0.025)


def test_forecast_outperforms_persistence_baseline(spark, medium_dir):
    forecasts = learning.daily_temperature_forecast(spark, medium_dir).toArrow()
    expected_sql = f"""
        SELECT machine_id, event_time::DATE AS event_date, avg(bearing_temperature) AS actual,
            lag(actual) OVER (PARTITION BY machine_id ORDER BY event_date) AS previous
        FROM maintenance_logs JOIN machines USING (machine_id) WHERE {sql.IS_IN_SENSOR_RANGE}
        GROUP BY 1, 2 QUALIFY previous IS NOT NULL AND event_date >= '2025-03-15'"""
    assert_same_table(
        forecasts.drop_columns("forecast"), query_duckdb(medium_dir, expected_sql)
    )
    error = np.linalg.norm(np.subtract(forecasts["forecast"], forecasts["actual"]))
    assert error < 0.9 * np.linalg.norm(
        np.subtract(forecasts["previous"], forecasts["actual"])
    )


@pytest.mark.parametrize(
    ("job", "column", "unseen_from"),
    [
        (learning.failure_risk_model, "risk", datetime(2025, 3, 16)),
        (learning.daily_temperature_forecast, "forecast", datetime(2025, 3, 15)),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, job, column, unseen_from
):
    tables = awkward_data.generate_tables()
    tables["maintenance_logs"] = [
        (
            (*row[:3], 119, *row[4:])
            if row[4] >= unseen_from and 55 <= row[3] <= 120
            else row
        )
        for row in tables["maintenance_logs"]
    ]
    tables["bearing_failures"] = [
        row
        for row in tables["bearing_failures"]
        if row[2] and row[2] < datetime(2025, 3, 15)
    ]
    original, altered = (
        job(spark, data_dir)
        .where("event_date = '2025-03-15'")
        .select("machine_id", column)
        .toArrow()
        for data_dir in (awkward_dir, awkward_data.write_tables(tmp_path, tables))
    )
    assert original.num_rows > 0
    assert_same_table(altered, original)


def test_remaining_life_predicts_held_out_failures(spark, medium_dir):
    estimates = learning.remaining_life_estimate(
        spark, medium_dir, date(2025, 3, 12)
    ).collect()
    failures = collect_sorted_tuples(
        read_table(spark, medium_dir, "bearing_failures").dropna()
    )
    assert len(estimates) == read_table(spark, medium_dir, "machines").count()

    def get_days_to_failure(row):
        deltas = (
            time - row.as_of
            for _, machine_id, time in failures
            if machine_id == row.machine_id
        )
        return min(
            (delta.total_seconds() / 86400 for delta in deltas if delta.days >= 0),
            default=np.inf,
        )

    actual_days = np.array([get_days_to_failure(row) for row in estimates])
    lower, predicted_days, upper = np.array(
        [(r.days_low, r.days_left, r.days_high) for r in estimates]
    ).T
    assert ((0 < lower) & (lower < predicted_days) & (predicted_days < upper)).all()
    assert compute_roc_auc(-predicted_days, actual_days < 2) > 0.75
    assert (actual_days < lower).mean() == pytest.approx(0.1, abs=0.07)


def test_sequence_model_distinguishes_faults_from_held_out_normal_segments(
    spark, medium_dir, uncut
):
    log = read_table(spark, medium_dir, "maintenance_logs")
    is_train = F.dayofmonth("event_time") < 15
    model = sequences.SequenceModel.train(log.where(is_train))

    def score_segments(model, df):
        segmented_df = sequences.assign_segments(df, ["event_time", "id"])
        return model.rate(sequences.aggregate_segments(segmented_df, "id"))

    def evaluate(model):
        erratic_rate_expr = F.avg((F.col("verdict") == "erratic").cast("int"))
        return score_segments(
            model, log.where(~is_train & F.expr(sql.IS_IN_SENSOR_RANGE))
        ).agg(F.avg("score"), erratic_rate_expr)

    baseline = sequences.SequenceModel(
        model.weights, 0 * model.readout, model.erratic_score
    )
    (error, erratic_rate), (baseline_error, _) = (
        evaluate(model).first(),
        evaluate(baseline).first(),
    )
    assert error < 0.8 * baseline_error
    assert erratic_rate < 0.02

    noise = Random(4).gauss
    patterns = {
        "calm": lambda n: (int(noise(2000, 150)), int(noise(75, 2))),
        "hunting": lambda n: (2000 + 900 * (n // 2 % 2), 64 + 20 * (n // 3 % 2)),
        "stuck": lambda n: (2000, 75),
    }
    rows = [
        (n, name, *make_reading(n), at(n))
        for name, make_reading in patterns.items()
        for n in range(16)
    ]
    predictions = score_segments(
        model, table(spark, LOG_SCHEMA, [*rows, (0, "brief", 1, 60, at())])
    )
    assert dict(collect_sorted_tuples(predictions, "machine_id", "verdict")) == {
        "brief": "too_short",
        "calm": "normal",
        "hunting": "erratic",
        "stuck": "frozen",
    }


def test_streaming_segmentation_matches_batch_sql(spark, small_dir, uncut):
    expected_sql = f"""
        WITH steps AS (
            SELECT *, epoch_us(event_time) AS us,
                abs(us - lag(us) OVER (PARTITION BY machine_id ORDER BY seq)) > 300e6 AS paused
            FROM sensor_readings WHERE {sql.IS_COMPLETE}
        ),
        runs AS (
            SELECT *, count(*) FILTER (paused) OVER (PARTITION BY machine_id ORDER BY seq) AS run
            FROM steps
        )
        SELECT machine_id, min(seq) AS first_seq, max(seq) AS last_seq, count(*)::INT AS readings
        FROM (
            SELECT *,
                (row_number() OVER (PARTITION BY machine_id, run ORDER BY seq) - 1) // 16 AS stretch
            FROM runs
        ) GROUP BY machine_id, run, stretch"""
    predictions = learning.sequence_anomaly_model(spark, small_dir).toArrow()
    segments = predictions.select(["machine_id", "first_seq", "last_seq", "readings"])
    assert_same_table(segments, query_duckdb(small_dir, expected_sql))
    assert 0 < np.mean(predictions["is_unusual"]) < 0.25


def test_step_change_at_segment_boundary_is_scored_across_batches(
    spark, tmp_path, uncut
):
    model = sequences.SequenceModel(np.zeros((34, 32)), np.zeros((32, 2)), 1.0)
    rows = [(n, 0, "A", 2000, 70 if n < 16 else 76, at(n)) for n in range(40)]
    monitor = SegmentAnomalyMonitor(spark, str(tmp_path), model)
    for batch in (rows[:16], [(16, 0, "B", 1, 60, at())], rows[16:20], rows[20:]):
        table(spark, ARRIVAL_SCHEMA, batch).write.mode("append").parquet(
            str(tmp_path / "in")
        )
        monitor.run(
            spark.readStream.schema(ARRIVAL_SCHEMA).parquet(str(tmp_path / "in"))
        )
    scores = collect_sorted_tuples(
        monitor.verdicts().where("machine_id = 'A'"), "first_seq", "score"
    )
    assert scores == [(0, 0.0), (16, (6 / 3) ** 2 / 2 / 16), (32, 0.0)]


def test_remaining_life_uses_latest_readings_regardless_of_failure_dates(
    spark, medium_dir
):
    table_names = ("maintenance_logs", "bearing_failures", "machines")
    log, failures, machines = (
        read_table(spark, medium_dir, name) for name in table_names
    )
    early_failures = failures.where("failed_at < '2025-03-10'")
    misdated_failures = early_failures.union(
        table(spark, FAILURE_SCHEMA, [(0, "unregistered", datetime(2026, 3, 25))])
    )
    baseline, perturbed = (
        estimate_remaining_life(log, f, machines).toArrow()
        for f in (early_failures, misdated_failures)
    )
    assert_same_table(perturbed, baseline)
    assert max(baseline["as_of"].to_pylist()) >= datetime(2025, 3, 22)
    assert len(baseline["days_left"].unique()) > baseline.num_rows / 2


def test_fits_profile_with_single_non_collinear_reading_among_millions(spark):
    step = (F.col("id") % 2).cast("int")
    collinear_df = spark.range(6_000_000).select(
        F.explode(F.lit(["line", "thin"])), 4999 * step, 55 + 65 * step
    )
    schema = "machine_id STRING, rpm INT, bearing_temperature INT"
    log = table(spark, schema, [("thin", 846, 66), ("still", 5, 60)]).union(
        collinear_df
    )
    (profile,) = profiles.fit_profiles(log).collect()
    assert profile.machine_id == "thin"
    assert profile.determinant == pytest.approx(0.25 / 6_000_001, rel=1e-9)


def test_sequence_model_agrees_with_technician_labels(spark, medium_dir, uncut):
    model = sequences.SequenceModel.train(
        read_table(spark, medium_dir, "maintenance_logs")
    )
    audit_df = (
        spark.read.schema(ARRIVAL_SCHEMA)
        .parquet(f"{medium_dir}/audit_readings.parquet")
        .dropna()
    )
    predictions = model.rate(
        sequences.aggregate_segments(
            sequences.assign_segments(audit_df, ["seq"]), "seq"
        )
    )
    is_anomaly = F.col("verdict").isin("erratic", "frozen").cast("int").alias("unusual")
    readings = predictions.select(
        "machine_id", is_anomaly, F.explode("readings.event_time").alias("time")
    )
    reviews = (
        spark.read.parquet(f"{medium_dir}/stretch_reviews.parquet")
        .join(readings, "machine_id")
        .where("time BETWEEN started_at AND ended_at")
        .groupBy("review_id", "verdict")
        .agg((F.avg("unusual") >= 0.5).cast("int").alias("flagged"))
    )
    flag_rates = dict(reviews.groupBy("verdict").avg("flagged").collect())
    assert flag_rates["normal"] < 0.05, flag_rates
    assert flag_rates["frozen"] > 0.9 and flag_rates["hunting"] > 0.9, flag_rates
    assert (
        flag_rates["jumping"] > 0.5
    ), flag_rates  # A few small jumps are indistinguishable from noise
