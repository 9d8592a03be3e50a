"""Real-time fleet monitoring. Each job streams the readings and returns its output table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.operators.codec import decode
from rotorwatch.operators.grading import classify_readings, filter_alerts
from rotorwatch.operators.register import with_spec_flags
from rotorwatch.plans import sql_parts as sql
from rotorwatch.schemas import POSITION_COLUMNS, READING_COLUMNS
from rotorwatch.sources.tables import read_table, stream_table
from rotorwatch.sources.topics import Topic
from rotorwatch.sources.workspace import generate_scratch_path
from rotorwatch.streaming.monitors import FloodWatch, MachineStatus, SilenceWatch
from rotorwatch.streaming.ordered import AlertThrottle, TemperatureSmoother
from rotorwatch.streaming.runner import append_to_table
from rotorwatch.streaming.windows import (
    EscalationWatch,
    LevelCounts,
    OverheatWatch,
    RunTracker,
)

_CLASSIFIED_READINGS_SQL = f"""
SELECT *, {sql.ANOMALY_LEVEL} AS anomaly_level FROM sensor_readings
WHERE machine_id IS NOT NULL AND event_time IS NOT NULL
"""


def alert_feed_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    topic: Topic | None = None,
    follow: bool = False,
) -> DataFrame:
    """Stream warning and critical readings with their alert messages, from `topic` if given.

    On-call staff need only these readings, including any with missing fields.
    """
    if topic:
        readings = decode(topic.stream(spark)).select(
            *POSITION_COLUMNS, *READING_COLUMNS
        )
    else:
        readings = stream_table(spark, data_dir, "sensor_readings").drop("batch_id")
    alerts = filter_alerts(classify_readings(readings))
    return append_to_table(
        alerts, "alert_feed", target or generate_scratch_path(spark, "alerts"), follow
    )


ALERT_FEED_STREAM_SQL = f"""
SELECT seq, {sql.READING}, {sql.CLASSIFICATION_COLUMNS} FROM sensor_readings WHERE {sql.ANOMALY_LEVEL} <> 'NORMAL'
"""


def spec_conformance_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each reading is outside its machine's specified operating ranges.

    Unlike the fleet-wide limits, the manufacturer's ranges vary by machine.
    """
    readings = stream_table(spark, data_dir, "sensor_readings")
    flags = with_spec_flags(readings, read_table(spark, data_dir, "machines")).select(
        "seq", "machine_id", "machine_type", "rpm_outside", "temperature_outside"
    )
    return append_to_table(
        flags, "spec_conformance", generate_scratch_path(spark, "conformance")
    )


SPEC_CONFORMANCE_STREAM_SQL = """
SELECT seq, machine_id, machine_type, rpm NOT BETWEEN rpm_min AND rpm_max AS rpm_outside,
    bearing_temperature NOT BETWEEN temp_min AND temp_max AS temperature_outside
FROM sensor_readings LEFT JOIN machines USING (machine_id)
"""


def machine_status_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each machine's latest complete reading and anomaly level into the status table.

    A live dashboard reads this table, so a late reading must not overwrite a newer one.
    """
    job = MachineStatus(spark, generate_scratch_path(spark, "status"))
    return job.replay(read_table(spark, data_dir, "sensor_readings")).status.read()


MACHINE_STATUS_UPSERT_STREAM_SQL = f"""
SELECT machine_id, seq, event_time, rpm, bearing_temperature, {sql.ANOMALY_LEVEL} AS anomaly_level,
    count(*) OVER (PARTITION BY machine_id) AS readings
FROM sensor_readings WHERE {sql.IS_COMPLETE}
QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY event_time DESC, seq DESC) = 1
"""


def silent_machines_stream(
    spark: SparkSession, data_dir: str, as_of_time: datetime = datetime(2025, 3, 25)
) -> DataFrame:
    """Return registered machines with no readings in the twelve hours before `as_of_time`.

    A failed sensor sends no readings, so it would otherwise never trigger an alert.
    """
    job = SilenceWatch(
        read_table(spark, data_dir, "machines"),
        generate_scratch_path(spark, "silence"),
        as_of_time,
    )
    return job.replay(read_table(spark, data_dir, "sensor_readings")).silent.read()


SILENT_MACHINES_STREAM_SQL = f"""
SELECT machine_id, site, max(event_time) FILTER (event_time <= '2025-03-25') AS last_seen,
    {sql.seconds("last_seen", "TIMESTAMP '2025-03-25'")} AS silent_seconds
FROM machines LEFT JOIN sensor_readings USING (machine_id)
GROUP BY 1, 2 HAVING last_seen IS NULL OR last_seen < '2025-03-24 12:00:00'
"""


def flooding_machines_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find machines that send at least 1% of all rows, using a fixed-size heavy-hitter sketch.

    One misconfigured device can consume much of the ingestion capacity.
    """
    job = FloodWatch(spark, generate_scratch_path(spark, "flooding"))
    return job.replay(read_table(spark, data_dir, "sensor_readings")).flooding()


def window_level_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per machine type and anomaly level in five-minute tumbling windows.

    Late readings update their window, so the dashboard is eventually consistent with the log.
    """
    job = LevelCounts(
        read_table(spark, data_dir, "machines"),
        generate_scratch_path(spark, "level-counts"),
    )
    return job.replay(read_table(spark, data_dir, "sensor_readings")).windows.read()


WINDOW_LEVEL_COUNTS_STREAM_SQL = f"""
SELECT time_bucket(INTERVAL 5 MINUTES, event_time) AS window_start,
    coalesce(machine_type, 'unknown') AS machine_type, {sql.ANOMALY_LEVEL} AS anomaly_level,
    count(*) AS readings, max(rpm) AS max_rpm, max(bearing_temperature) AS max_temperature
FROM sensor_readings LEFT JOIN machines USING (machine_id)
WHERE event_time IS NOT NULL GROUP BY 1, 2, 3
"""


def sustained_overheat_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 15-minute sliding windows where a bearing's mean temperature indicates overheating.

    Sustained heat damages a bearing, whereas a single spike is often a sensor glitch.
    """
    job = OverheatWatch(spark, generate_scratch_path(spark, "overheat"))
    return job.replay(read_table(spark, data_dir, "sensor_readings")).overheated()


SUSTAINED_OVERHEAT_STREAM_SQL = f"""
SELECT machine_id, window_start, count(*) AS readings, avg(bearing_temperature) AS mean_temperature,
    max(bearing_temperature) AS max_temperature
FROM (
    SELECT *,
        time_bucket(INTERVAL 5 MINUTES, event_time) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM ({_CLASSIFIED_READINGS_SQL}) WHERE bearing_temperature BETWEEN 55 AND 120
) GROUP BY 1, 2 HAVING readings >= 3 AND mean_temperature >= 85
"""


def machine_run_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each machine's readings into runs, with start and end times and alert counts.

    A gap of over five minutes starts a new run. Total run time determines when service is due.
    """
    job = RunTracker(spark, generate_scratch_path(spark, "runs"))
    return job.replay(read_table(spark, data_dir, "sensor_readings")).runs()


MACHINE_RUN_SESSIONS_STREAM_SQL = f"""
WITH marked AS (
    SELECT *, event_time > INTERVAL 5 MINUTES
        + lag(event_time) OVER (PARTITION BY machine_id ORDER BY event_time) AS after_pause
    FROM ({_CLASSIFIED_READINGS_SQL})
)
SELECT machine_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS readings,
    count(*) FILTER (anomaly_level <> 'NORMAL') AS alert_rows, avg(rpm) AS mean_rpm,
    max(bearing_temperature) AS max_temperature
FROM (
    SELECT *,
        count(*) FILTER (after_pause) OVER (PARTITION BY machine_id ORDER BY event_time) AS run
    FROM marked
) GROUP BY machine_id, run
"""


def alert_throttle_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert notifications, suppressing repeats per machine and level for fifteen minutes.

    Notifying crews of every reading would cause alert fatigue.
    """
    job = AlertThrottle(spark, generate_scratch_path(spark, "throttle"))
    return job.replay(
        read_table(spark, data_dir, "sensor_readings")
    ).notifications.read()


ALERT_THROTTLE_STREAM_SQL = f"""
WITH RECURSIVE alerts AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY machine_id, anomaly_level ORDER BY seq) AS place
    FROM ({_CLASSIFIED_READINGS_SQL}) WHERE anomaly_level <> 'NORMAL'
),
sent AS (
    SELECT seq, machine_id, anomaly_level, event_time, 0::BIGINT AS held_before, place
    FROM alerts WHERE place = 1
    UNION ALL
    SELECT min(a.seq), machine_id, anomaly_level, arg_min(a.event_time, a.seq),
        min(a.place - sent.place) - 1, min(a.place)
    FROM sent JOIN alerts AS a USING (machine_id, anomaly_level)
    WHERE a.seq > sent.seq AND abs(epoch_us(a.event_time) - epoch_us(sent.event_time)) >= 900000000
    GROUP BY machine_id, anomaly_level
)
SELECT * EXCLUDE (place) FROM sent
"""


def warning_escalation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return critical readings that follow a warning on the same machine within ten minutes.

    A critical reading preceded by warnings is less likely to be a false positive.
    """
    job = EscalationWatch(spark, generate_scratch_path(spark, "escalation"))
    return job.replay(read_table(spark, data_dir, "sensor_readings")).escalations()


WARNING_ESCALATION_STREAM_SQL = f"""
WITH graded AS ({_CLASSIFIED_READINGS_SQL})
SELECT c.seq, machine_id, c.event_time, count(*) AS warnings, min(w.event_time) AS first_warning_at,
    max(w.event_time) AS last_warning_at
FROM graded AS c JOIN graded AS w USING (machine_id)
WHERE c.anomaly_level = 'CRITICAL' AND w.anomaly_level = 'WARNING'
    AND w.event_time < c.event_time AND w.event_time >= c.event_time - INTERVAL 10 MINUTES
GROUP BY ALL
"""


def smoothed_temperature_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each in-range temperature with its machine's exponential moving average.

    Smoothing prevents sensor noise alone from breaching a limit.
    """
    job = TemperatureSmoother(spark, generate_scratch_path(spark, "smoothing"))
    return job.replay(read_table(spark, data_dir, "sensor_readings")).smoothed.read()


SMOOTHED_TEMPERATURE_STREAM_SQL = """
SELECT unnest(seqs) AS seq, machine_id, unnest(temperatures) AS bearing_temperature,
    unnest(list_reduce(list_transform(temperatures, lambda t: [t::DOUBLE]),
        lambda done, t: done || [0.2 * t[1] + 0.8 * done[-1]])) AS smoothed_temperature
FROM (
    SELECT machine_id, list(seq ORDER BY seq) AS seqs,
        list(bearing_temperature ORDER BY seq) AS temperatures
    FROM sensor_readings WHERE machine_id IS NOT NULL AND bearing_temperature BETWEEN 55 AND 120
    GROUP BY machine_id
)
"""
