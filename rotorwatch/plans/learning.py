"""Jobs that fit models to the log. Those with a `cutoff` train before it and score from it on."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.functions.clock import timestamp_ntz_literal
from rotorwatch.models import baselines, failure_risk, profiles
from rotorwatch.models.features import build_daily_features
from rotorwatch.models.forecast import forecast_temperature
from rotorwatch.models.limits import tune_temperature_limits
from rotorwatch.models.markov import estimate_critical_risk
from rotorwatch.models.regimes import find_regimes
from rotorwatch.models.remaining_life import estimate_remaining_life
from rotorwatch.models.sequences import SequenceModel
from rotorwatch.models.survival import (
    compute_bearing_lifetimes,
    compute_survival_curves,
)
from rotorwatch.operators.incidents import with_next_day_failure
from rotorwatch.plans import sql_parts as sql
from rotorwatch.schemas import MACHINE_SCHEMA
from rotorwatch.sources.stores import VersionedTable, generate_load_name, write_version
from rotorwatch.sources.tables import read_table
from rotorwatch.sources.workspace import materialise, generate_scratch_path
from rotorwatch.streaming.anomalies import SegmentAnomalyMonitor

DEFAULT_CUTOFF = datetime(2025, 3, 15)


def baseline_recalibration(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Re-estimate baselines from the log and upsert them into a copy of the machines table.

    Baselines go stale when a machine is rebuilt or its workload changes.
    """
    machines_table = VersionedTable(
        spark, target or generate_scratch_path(spark, "register"), MACHINE_SCHEMA
    )
    if not machines_table.versions():
        machines_table.write(read_table(spark, data_dir, "machines"), version=0)
    return baselines.recalibrate_baselines(
        read_table(spark, data_dir, "maintenance_logs"), machines_table
    )


BASELINE_RECALIBRATION_SQL = f"""
WITH estimates AS (
    SELECT machine_id, count(*) AS usable, list_sort(list(rpm))[(usable + 1) // 2] AS speed,
        list_sort(list(bearing_temperature - rpm / 300))[(usable + 1) // 2] AS heat
    FROM maintenance_logs WHERE {sql.IS_IN_SENSOR_RANGE} GROUP BY machine_id
)
SELECT machine_id, machine_type, if(usable >= 30, speed, m.rpm_baseline) AS rpm_baseline,
    if(usable >= 30, floor(heat + 0.5)::INT, m.temp_baseline) AS temp_baseline,
    coalesce(usable, 0) AS readings,
    CASE WHEN m.machine_id IS NULL THEN 'inserted' WHEN usable >= 30 THEN 'updated'
        ELSE 'kept' END AS merge_action
FROM machines AS m FULL JOIN estimates USING (machine_id)
WHERE m.machine_id IS NOT NULL OR usable >= 30
"""


def temperature_model_fit(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Regress temperature on speed per machine type and compare the fit with the built-in model.

    Several jobs assume 10 degrees Celsius per 3000 rpm; this shows where that does not hold.
    """
    logs = read_table(spark, data_dir, "maintenance_logs")
    return baselines.fit_load_response(
        logs, read_table(spark, data_dir, "machines"), cutoff
    )


TEMPERATURE_MODEL_FIT_SQL = f"""
WITH points AS (
    SELECT machine_type, rpm / 3000 AS x, bearing_temperature::DOUBLE - temp_baseline AS y,
        event_time < '2025-03-15' AS trains
    FROM maintenance_logs JOIN machines USING (machine_id)
    WHERE {sql.IS_IN_SENSOR_RANGE} AND machine_type IS NOT NULL
),
fits AS (
    SELECT machine_type, count(*) AS train_rows, regr_intercept(y, x) AS intercept,
        regr_slope(y, x) AS slope
    FROM points WHERE trains GROUP BY machine_type HAVING count(DISTINCT x) >= 2
)
SELECT machine_type, train_rows, count(x) AS test_rows, intercept, slope,
    sqrt(avg((y - intercept - slope * x) ^ 2)) AS test_rmse,
    sqrt(avg((y - 10 * x) ^ 2)) AS builtin_rmse
FROM fits LEFT JOIN (FROM points WHERE NOT trains) USING (machine_type)
GROUP BY machine_type, train_rows, intercept, slope
"""


def temperature_limit_tuning(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Find the temperature limit that best predicts next-day failures for each machine type.

    Each is compared with the fleet-wide limit and is a candidate for the effective-dated limits.
    """
    return tune_temperature_limits(
        read_table(spark, data_dir, "maintenance_logs"),
        read_table(spark, data_dir, "machines"),
        read_table(spark, data_dir, "bearing_failures"),
        cutoff.date(),
    )


TEMPERATURE_LIMIT_TUNING_SQL = f"""
WITH days AS (
    SELECT machine_id, machine_type, event_time::DATE AS day, max(bearing_temperature) AS peak
    FROM maintenance_logs JOIN machines USING (machine_id)
    WHERE {sql.IS_IN_SENSOR_RANGE} AND machine_type IS NOT NULL GROUP BY ALL
),
trials AS (
    SELECT *, (peak >= temperature_limit)::INT AS alerted, EXISTS (FROM bearing_failures AS f
        WHERE f.machine_id = d.machine_id AND failed_at::DATE = day + 1)::INT AS failed
    FROM (SELECT *, unnest(range(55, 121))::INT AS temperature_limit FROM days) AS d
),
scores AS (
    SELECT machine_type, temperature_limit,
        sum(2 * alerted * failed) FILTER (day < '2025-03-14')
            / nullif(sum(alerted + failed) FILTER (day < '2025-03-14'), 0) AS train_f1,
        sum(2 * alerted * failed) FILTER (day >= '2025-03-15')
            / nullif(sum(alerted + failed) FILTER (day >= '2025-03-15'), 0) AS test_f1
    FROM trials GROUP BY ALL
)
SELECT DISTINCT ON (machine_type) own.*, fleet.test_f1 AS fleet_test_f1
FROM scores AS own JOIN scores AS fleet USING (machine_type)
WHERE fleet.temperature_limit = 90 AND own.train_f1 > 0
ORDER BY machine_type, own.train_f1 DESC, own.temperature_limit DESC
"""


def multivariate_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    target: str | None = None,
) -> DataFrame:
    """Fit and save per-machine profiles, then score later readings by squared Mahalanobis distance.

    A high temperature at low speed can be anomalous even when each value is normal on its own.
    """
    logs = read_table(spark, data_dir, "maintenance_logs")
    is_before_cutoff = F.col("event_time") < timestamp_ntz_literal(cutoff)
    fitted_profiles = profiles.fit_profiles(logs.filter(is_before_cutoff))
    stored_profiles = write_version(
        fitted_profiles, target or generate_scratch_path(spark, "profiles")
    )
    return profiles.score_readings(logs.filter(~is_before_cutoff), stored_profiles)


MULTIVARIATE_ANOMALY_SCORES_SQL = f"""
WITH profiles AS (
    SELECT machine_id, avg(rpm) AS mean_x, avg(bearing_temperature) AS mean_y, stddev(rpm) AS sd_x,
        stddev(bearing_temperature) AS sd_y, corr(rpm, bearing_temperature) AS r
    FROM maintenance_logs WHERE {sql.IS_IN_SENSOR_RANGE} AND event_time < '2025-03-15'
    GROUP BY machine_id HAVING count(*) >= 30 AND sd_x > 0 AND sd_y > 0 AND abs(r) < 1 - 1e-13
)
SELECT id, machine_id, (x * x - 2 * r * x * y + y * y) / (1 - r * r) AS score,
    score > 13.816 AS is_anomaly
FROM (
    SELECT *, (rpm - mean_x) / sd_x AS x, (bearing_temperature - mean_y) / sd_y AS y
    FROM maintenance_logs JOIN profiles USING (machine_id) WHERE event_time >= '2025-03-15'
)
"""


def critical_risk_markov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each machine's probability of reaching CRITICAL within 30 readings.

    A Markov chain fitted to past level transitions shows whether warnings clear or escalate.
    """
    return estimate_critical_risk(read_table(spark, data_dir, "maintenance_logs"))


CRITICAL_RISK_MARKOV_SQL = f"""
WITH RECURSIVE shares AS MATERIALIZED (
    SELECT machine_id, from_level, count(*) AS transitions,
        avg((anomaly_level = 'NORMAL')::INT) AS to_normal,
        avg((anomaly_level = 'WARNING')::INT) AS to_warning,
        avg((anomaly_level = 'CRITICAL')::INT) AS to_critical
    FROM (
        SELECT *, lag(anomaly_level) OVER ({sql.MACHINE_WINDOW}) AS from_level
        FROM maintenance_logs WHERE anomaly_level IN ('NORMAL', 'WARNING', 'CRITICAL')
    ) WHERE from_level <> 'CRITICAL' GROUP BY 1, 2
),
risks AS (
    SELECT machine_id, from_level, 1 AS steps, to_critical AS risk FROM shares
    UNION ALL
    SELECT machine_id, s.from_level, steps + 1,
        to_critical + sum(risk * if(r.from_level = 'NORMAL', to_normal, to_warning))
    FROM shares AS s JOIN risks AS r USING (machine_id) WHERE steps < 30
    GROUP BY machine_id, s.from_level, steps, to_critical
)
SELECT shares.*, risk AS critical_within_30
FROM shares JOIN risks USING (machine_id, from_level) WHERE steps = 30
"""


def operating_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster readings into four speed and temperature regimes and compute their alert rates.

    Constant alerts in a common regime indicate badly set fleet-wide limits, not machine faults.
    """
    return find_regimes(read_table(spark, data_dir, "maintenance_logs"))


def failure_risk_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    days_scored: int = 6,
    target: str | None = None,
) -> DataFrame:
    """Train and save the next-day failure model, and return its risk scores with actual outcomes.

    Predicting a failure a day ahead allows planned maintenance instead of a breakdown.
    """
    daily_features = materialise(_load_daily_features(spark, data_dir))
    failures = read_table(spark, data_dir, "bearing_failures")
    model_name = generate_load_name(f"trained-{datetime.now(UTC):%Y%m%dT%H%M%S}")
    model_path = (
        f"{target or generate_scratch_path(spark, 'failure-risk')}/{model_name}"
    )
    cutoff_date = cutoff.date()
    failure_risk.train_risk_model(daily_features, failures, cutoff_date, model_path)
    test_features = daily_features.filter(
        F.col("event_date").between(
            cutoff_date, cutoff_date + timedelta(days_scored - 1)
        )
    )
    return with_next_day_failure(
        failure_risk.score_risk(test_features, model_path), failures
    )


def daily_temperature_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each machine's daily mean temperature one working day ahead.

    Planners see which bearings will run hot before they schedule the work.
    """
    return forecast_temperature(_load_daily_features(spark, data_dir), cutoff.date())


def remaining_life_estimate(
    spark: SparkSession, data_dir: str, as_of_date: date | None = None
) -> DataFrame:
    """Estimate each bearing's remaining useful life in days, with an uncertainty interval.

    This supports condition-based maintenance, with the most urgent bearings serviced first.
    """
    return estimate_remaining_life(
        read_table(spark, data_dir, "maintenance_logs"),
        read_table(spark, data_dir, "bearing_failures"),
        read_table(spark, data_dir, "machines"),
        as_of_date,
    )


def bearing_survival_curves(
    spark: SparkSession,
    data_dir: str,
    observation_start: datetime = datetime(2025, 3, 1),
    observation_end: datetime = datetime(2025, 3, 22),
) -> DataFrame:
    """Compute Kaplan-Meier bearing survival curves per machine type.

    Used to set replacement intervals. Bearings replaced early or still running are right-censored.
    """
    table_names = ("bearing_fittings", "bearing_failures", "machines")
    fittings, failures, machines = (
        read_table(spark, data_dir, name) for name in table_names
    )
    return compute_survival_curves(
        compute_bearing_lifetimes(
            fittings, failures, observation_start, observation_end
        ),
        machines,
    )


BEARING_SURVIVAL_CURVES_SQL = f"""
WITH fittings AS (SELECT DISTINCT machine_id, fitted_at FROM bearing_fittings),
lives AS (
    SELECT coalesce(machine_type, 'unknown') AS machine_type, fitted_at,
        (SELECT min(failed_at) FROM bearing_failures AS later
            WHERE later.machine_id = own.machine_id AND failed_at > own.fitted_at) AS failure,
        (SELECT min(later.fitted_at) FROM fittings AS later
            WHERE later.machine_id = own.machine_id AND later.fitted_at > own.fitted_at) AS refit
    FROM fittings AS own LEFT JOIN machines USING (machine_id) WHERE fitted_at < '2025-03-22'
),
ages AS (
    SELECT machine_type, least(failure, refit, TIMESTAMP '2025-03-22') AS ended_at,
        failure = ended_at AS failed, {sql.seconds("fitted_at", "ended_at")} // 86400 AS exit_age,
        {sql.seconds("fitted_at", "greatest(fitted_at, '2025-03-01')")} // 86400 AS entry_age
    FROM lives WHERE ended_at >= '2025-03-01'
)
SELECT machine_type, age_days, count(*) AS at_risk,
    count(*) FILTER (failed AND exit_age = age_days) AS failures,
    product(1 - failures / at_risk) OVER (PARTITION BY machine_type ORDER BY age_days) AS survival
FROM (SELECT DISTINCT machine_type, exit_age::INT AS age_days FROM ages WHERE failed)
JOIN ages USING (machine_type) WHERE age_days BETWEEN entry_age AND exit_age GROUP BY 1, 2
"""


def sequence_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the recurrent model on the log, save it, and score each segment of the stream.

    Some faults, such as an oscillating drive speed, are visible only in a sequence of readings.
    """
    output_dir = generate_scratch_path(spark, "sequence-model")
    logs = read_table(spark, data_dir, "maintenance_logs")
    SequenceModel.train(logs).save(spark, f"{output_dir}/model")
    monitor = SegmentAnomalyMonitor(
        spark, output_dir, SequenceModel.load(spark, f"{output_dir}/model")
    )
    return monitor.replay(read_table(spark, data_dir, "sensor_readings")).verdicts()


def _load_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = read_table(spark, data_dir, "maintenance_logs")
    return build_daily_features(logs, read_table(spark, data_dir, "machines"))
