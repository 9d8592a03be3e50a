"""Pipeline diagnostics: message loss, schema drift, clock skew, latency and sensor faults."""

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.operators import diagnostics, register
from rotorwatch.operators.codec import decode
from rotorwatch.operators.repair import correct_clock_skew
from rotorwatch.plans import sql_parts as sql
from rotorwatch.sources.tables import read_table, read_topic

_CLOCK_SKEW_SQL = f"""
SELECT *, {sql.seconds("date_trunc('second', broker_time)", "event_time")} AS skew
FROM ({sql.DECODED_MESSAGES})
"""


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges in each topic partition.

    Ingestion must continue past lost messages, so the data loss is reported here.
    """
    return diagnostics.find_offset_gaps(read_table(spark, data_dir, "sensor_telemetry"))


TOPIC_OFFSET_GAPS_SQL = """
SELECT topic_partition, lag(topic_offset) OVER w + 1 AS first_missing,
    topic_offset - 1 AS last_missing, last_missing - first_missing + 1 AS missing,
    lag(broker_time) OVER w AS time_before, broker_time AS time_after
FROM sensor_telemetry WINDOW w AS (PARTITION BY topic_partition ORDER BY topic_offset)
QUALIFY missing > 0
"""


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and value types that producers actually send.

    Parsing drops unknown fields and nulls unexpected values, so a firmware change can go unnoticed.
    """
    return diagnostics.profile_payload_schemas(read_topic(spark, data_dir))


PAYLOAD_SCHEMA_DRIFT_SQL = f"""
SELECT field_name, json_type, count(*) AS messages, min(broker_time) AS first_seen,
    max(broker_time) AS last_seen,
    field_name IN ('machine_id', 'timestamp') AND json_type = 'string'
        OR field_name IN ('rpm', 'bearing_temperature') AND json_type = 'number' AS expected
FROM (
    SELECT broker_time, key AS field_name,
        CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type
    FROM ({sql.members("sensor_telemetry")})
    UNION ALL
    SELECT broker_time, '', 'unreadable'
    FROM ({sql.select_json_objects("sensor_telemetry")}) WHERE object IS NULL
) GROUP BY 1, 2
"""


def device_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each machine's clock skew relative to the broker.

    Timestamps have no time zone, so a wrong clock silently assigns readings to the wrong hour.
    """
    return diagnostics.summarise_clock_skew(decode(read_topic(spark, data_dir)))


DEVICE_CLOCK_SKEW_SQL = f"""
SELECT machine_id, count(*) AS messages, min(skew) AS min_skew,
    list(skew ORDER BY skew)[(count(*) + 1) // 2] AS median_skew, max(skew) AS max_skew,
    abs(median_skew) > 60 AS clock_wrong
FROM ({_CLOCK_SKEW_SQL}) WHERE machine_id IS NOT NULL AND event_time IS NOT NULL GROUP BY machine_id
"""


def clock_corrected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's reading with its timestamp corrected for clock skew.

    Readings from different machines can only be compared on a common clock.
    """
    readings = decode(read_topic(spark, data_dir)).drop("msg_key", "payload")
    return correct_clock_skew(readings).drop("broker_time")


CLOCK_CORRECTED_READINGS_SQL = f"""
SELECT topic_partition, topic_offset, {sql.READING},
    if(clock_wrong AND abs(skew - median_skew) < abs(skew), median_skew, 0) AS clock_offset,
    event_time - to_seconds(clock_offset) AS corrected_time
FROM ({_CLOCK_SKEW_SQL}) LEFT JOIN ({DEVICE_CLOCK_SKEW_SQL}) USING (machine_id)
"""


def ingest_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report batch counts and ingestion latency per hour.

    Shows when readings missed the five-second latency target.
    """
    return diagnostics.summarise_hourly_latency(
        read_table(spark, data_dir, "maintenance_logs")
    )


INGEST_LATENCY_REPORT_SQL = """
SELECT * EXCLUDE (delays), delays[(len(delays) + 1) // 2] AS p50_ms,
    delays[(99 * len(delays) + 99) // 100] AS p99_ms, delays[-1] AS max_ms
FROM (
    SELECT date_trunc('hour', processed_at) AS hour_start, count(*) AS readings,
        count(DISTINCT processed_at) AS batches, count(*) FILTER (micros < 0) AS clock_ahead,
        avg((micros < 5000000)::INT) FILTER (micros >= 0) AS on_time_share,
        list(micros // 1000 ORDER BY micros) FILTER (micros >= 0) AS delays
    FROM (SELECT *, epoch_us(processed_at) - epoch_us(event_time) AS micros FROM maintenance_logs)
    WHERE processed_at IS NOT NULL GROUP BY 1
)
"""


def machine_register_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each machine id in the log or register as active, silent, misspelt or unknown.

    Joins to the register need an exact key match, so a misspelt id drops out of the reports.
    """
    log = read_table(spark, data_dir, "maintenance_logs")
    return register.reconcile_machine_ids(log, read_table(spark, data_dir, "machines"))


MACHINE_REGISTER_RECONCILE_SQL = """
WITH ids AS (SELECT machine_id FROM maintenance_logs UNION SELECT machine_id FROM machines),
facts AS (
    SELECT machine_id, machine_id IN (SELECT machine_id FROM machines) AS registered,
        (SELECT min(m.machine_id) FROM machines AS m
            WHERE lower(trim(m.machine_id, ' ')) = lower(trim(ids.machine_id, ' '))) AS similar_id,
        (SELECT count(*) FROM maintenance_logs AS l
            WHERE l.machine_id = ids.machine_id) AS readings,
        (SELECT max(event_time) FROM maintenance_logs AS l
            WHERE l.machine_id = ids.machine_id) AS last_seen
    FROM ids
)
SELECT machine_id,
    CASE WHEN registered THEN if(readings > 0, 'active', 'silent')
        ELSE if(similar_id IS NULL, 'unknown', 'misspelt') END AS status,
    if(registered, machine_id, similar_id) AS registered_id, readings, last_seen
FROM facts
"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 24 hours between a machine's consecutive readings.

    No alerts can be raised during a gap, regardless of the machine's condition.
    """
    return diagnostics.find_reporting_gaps(
        read_table(spark, data_dir, "maintenance_logs")
    )


REPORTING_GAPS_SQL = f"""
SELECT machine_id, lag(event_time) OVER ({sql.MACHINE_WINDOW}) AS gap_start, event_time AS gap_end,
    {sql.seconds("gap_start", "gap_end")} AS gap_seconds
FROM maintenance_logs QUALIFY gap_end > gap_start + INTERVAL 24 HOURS
"""


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of identical sensor values, which the data quality checks do not detect.

    A stuck sensor can keep reporting healthy values and mask a failing bearing.
    """
    return diagnostics.find_stuck_runs(read_table(spark, data_dir, "maintenance_logs"))


STUCK_SENSOR_RUNS_SQL = f"""
SELECT first(id ORDER BY event_time, id) AS first_id, machine_id, rpm, bearing_temperature,
    min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS readings,
    count(DISTINCT event_time) AS distinct_times
FROM (
    SELECT *, row_number() OVER ({sql.MACHINE_WINDOW}) - row_number()
        OVER (PARTITION BY machine_id, rpm, bearing_temperature ORDER BY event_time, id) AS run
    FROM maintenance_logs
) GROUP BY machine_id, rpm, bearing_temperature, run HAVING distinct_times >= 5
"""
