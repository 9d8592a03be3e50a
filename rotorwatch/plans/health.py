"""Machine health jobs: daily metrics, baseline deviations, drift and bearing wear."""

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.operators import fleet, register, sketches, trends
from rotorwatch.operators.resample import resample_to_minutes
from rotorwatch.plans import sql_parts as sql
from rotorwatch.sources.stores import write_version
from rotorwatch.sources.tables import read_table
from rotorwatch.sources.workspace import generate_scratch_path


def readings_expected_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reading to its machine's baselines and compute deviations from expected values.

    Bearing temperature rises with speed, so only the excess over that rise indicates a fault.
    """
    readings = read_table(spark, data_dir, "sensor_readings").drop(
        "batch_id", "event_time"
    )
    machines = read_table(spark, data_dir, "machines")
    return register.with_deviations(register.with_baselines(readings, machines))


READINGS_EXPECTED_TEMPERATURE_SQL = """
SELECT seq, machine_id, rpm, bearing_temperature, rpm_baseline, temp_baseline,
    rpm::BIGINT - rpm_baseline AS rpm_deviation,
    temp_baseline + 10 * rpm::DOUBLE / 3000 AS expected_temperature,
    bearing_temperature - expected_temperature AS temperature_excess
FROM sensor_readings LEFT JOIN machines USING (machine_id)
"""


def machine_daily_health(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the daily health table, with one row per machine and date.

    Monitoring dashboards query this small aggregate instead of the full log.
    """
    daily_health = fleet.daily_health(read_table(spark, data_dir, "maintenance_logs"))
    path = target or generate_scratch_path(spark, "daily-health")
    return write_version(
        daily_health.hint("rebalance", "event_date"), path, daily_health["event_date"]
    )


MACHINE_DAILY_HEALTH_SQL = f"""
SELECT machine_id, event_time::DATE AS event_date, count(*) AS readings, {sql.ALERT_COUNTS},
    last(anomaly_level ORDER BY event_time, id) AS last_level,
    count(*) FILTER (ok) AS plausible_rows,
    avg(rpm) FILTER (ok) AS mean_rpm, max(rpm) FILTER (ok) AS max_rpm,
    avg(bearing_temperature) FILTER (ok) AS mean_temperature,
    max(bearing_temperature) FILTER (ok) AS max_temperature,
    stddev_samp(bearing_temperature) FILTER (ok) AS temperature_sd
FROM (SELECT *, {sql.IS_IN_SENSOR_RANGE} AS ok FROM maintenance_logs) GROUP BY 1, 2
"""


def rolling_temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature outliers using a rolling z-score over each machine's recent readings.

    A machine that normally runs cool can have a fault while well below the fixed limits.
    """
    return trends.find_rolling_outliers(read_table(spark, data_dir, "maintenance_logs"))


ROLLING_TEMPERATURE_OUTLIERS_SQL = f"""
SELECT id, machine_id, event_time, bearing_temperature,
    avg(bearing_temperature) OVER w AS history_mean,
    stddev_samp(bearing_temperature) OVER w AS history_sd,
    (bearing_temperature - history_mean) / history_sd AS z_score
FROM maintenance_logs WHERE {sql.IS_IN_SENSOR_RANGE}
WINDOW w AS ({sql.MACHINE_WINDOW} ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w = 30 AND history_sd > 1e-9 AND abs(z_score) > 3 + 1e-11
"""


def bearing_wear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the slope of each bearing's speed-adjusted temperature for each week.

    Wear appears as a gradual temperature increase, days before any limit is reached.
    """
    return trends.compute_weekly_wear(read_table(spark, data_dir, "maintenance_logs"))


BEARING_WEAR_TREND_SQL = f"""
SELECT machine_id, monday::DATE AS week_start, count(*) AS readings,
    count(DISTINCT event_time::DATE)::INT AS active_days, avg(adjusted) AS mean_adjusted,
    regr_slope(adjusted, (epoch_us(event_time) - epoch_us(monday)) / 86400e6) AS degrees_per_day
FROM (
    SELECT *, bearing_temperature - rpm / 300 AS adjusted, date_trunc('week', event_time) AS monday
    FROM maintenance_logs WHERE {sql.IS_IN_SENSOR_RANGE}
) GROUP BY 1, 2 HAVING active_days >= 2
"""


def peer_outlier_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag machines that run consistently hotter or colder than others of the same type.

    A bearing that has always run hot looks normal against its own history.
    """
    logs = read_table(spark, data_dir, "maintenance_logs")
    return trends.find_peer_outliers(logs, read_table(spark, data_dir, "machines"))


PEER_OUTLIER_MACHINES_SQL = f"""
WITH typical AS (
    SELECT machine_id, machine_type, median(300 * bearing_temperature - rpm) AS own,
        median(own) OVER (PARTITION BY machine_type) AS centre
    FROM maintenance_logs JOIN machines USING (machine_id)
    WHERE {sql.IS_IN_SENSOR_RANGE} AND machine_type IS NOT NULL GROUP BY 1, 2
)
SELECT machine_id, machine_type, own / 300 AS typical_temperature, centre / 300 AS peer_median,
    spread / 300 AS peer_spread, spread > 0 AND abs(own - centre) > 5 * spread AS is_outlier
FROM (SELECT *, median(abs(own - centre)) OVER (PARTITION BY machine_type) AS spread FROM typical)
"""


def minute_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the log to one-minute intervals, forward-filling for less than five minutes.

    Charts and models need regular intervals, but a stopped machine must not appear to be running.
    """
    return resample_to_minutes(read_table(spark, data_dir, "maintenance_logs"))


MINUTE_RESAMPLE_SQL = f"""
SELECT machine_id, grid_time, id AS source_id, rpm, bearing_temperature,
    {sql.seconds("event_time", "grid_time")}::INT AS age_seconds
FROM (
    SELECT *, date_trunc('minute', event_time) + to_minutes(unnest(range(6))) AS grid_time
    FROM maintenance_logs
) WHERE event_time <= grid_time AND grid_time < event_time + INTERVAL 5 MINUTES
QUALIFY row_number() OVER (PARTITION BY machine_id, grid_time ORDER BY event_time DESC, id DESC) = 1
"""


def temperature_drift_cusum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect small, sustained drift with a cumulative sum of each machine's excess temperature.

    A two-degree excess is within the noise of one reading, but is detectable over fifty.
    """
    logs = read_table(spark, data_dir, "maintenance_logs")
    return trends.compute_cusum_drift(logs, read_table(spark, data_dir, "machines"))


TEMPERATURE_DRIFT_CUSUM_SQL = f"""
WITH summed AS (
    SELECT *, sum(300 * (bearing_temperature::BIGINT - temp_baseline) - rpm - 450)
        OVER ({sql.MACHINE_WINDOW}) AS running
    FROM maintenance_logs JOIN machines USING (machine_id) WHERE {sql.IS_IN_SENSOR_RANGE}
)
SELECT machine_id, count(*) AS readings, count(*) FILTER (floored > 4500) AS drifting_rows,
    min(event_time) FILTER (floored > 4500) AS first_drift_at, max(floored) / 300 AS peak_sum,
    last(floored ORDER BY event_time, id) / 300 AS final_sum
FROM (SELECT *, running - least(min(running) OVER ({sql.MACHINE_WINDOW}), 0) AS floored FROM summed)
GROUP BY machine_id
"""


def sensor_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each machine's speed and temperature quantiles, as a basis for setting limits.

    A limit below a machine's 95th percentile would trigger alerts during normal operation.
    """
    return sketches.estimate_sensor_quantiles(
        read_table(spark, data_dir, "maintenance_logs")
    )
