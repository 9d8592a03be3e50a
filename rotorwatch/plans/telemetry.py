"""Telemetry pipelines: publishing samples to a topic, log ingestion and its variants."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.functions.clock import format_time, timestamp_ntz_literal
from rotorwatch.functions.grading import FLEET_THRESHOLDS, Limits
from rotorwatch.functions.payloads import VEHICLE_FIELDS, Field
from rotorwatch.operators import loading
from rotorwatch.operators.codec import decode, digitise_samples, encode
from rotorwatch.operators.constraints import accepted, with_message_ids
from rotorwatch.operators.grading import (
    classify_readings,
    filter_above,
    filter_alerts,
    with_processed_at,
)
from rotorwatch.operators.repair import repair_messages
from rotorwatch.plans import sql_parts as sql
from rotorwatch.schemas import (
    INGESTED_LOG_SCHEMA,
    POSITION_COLUMNS,
    READING_COLUMNS,
    REJECTED_MESSAGE_SCHEMA,
)
from rotorwatch.sources.database import DatabaseLog, get_jdbc_log_table
from rotorwatch.sources.log_table import LogTable
from rotorwatch.sources.replay import replay_batches
from rotorwatch.sources.stores import AppendTable
from rotorwatch.sources.tables import read_table, read_topic, stream_topic
from rotorwatch.sources.topics import (
    FolderTopic,
    Start,
    Topic,
    end_offsets,
    is_from,
    pinned_start,
    starting_at,
)
from rotorwatch.sources.workspace import generate_scratch_path
from rotorwatch.streaming import sinks
from rotorwatch.streaming.cutover import IngestCutover
from rotorwatch.streaming.drill import recovery_drill
from rotorwatch.streaming.feeds import topic_alerts
from rotorwatch.streaming.ingest import Ingest, run_query_per_sink
from rotorwatch.streaming.lag import LagMonitor
from rotorwatch.streaming.runner import append_to_table
from rotorwatch.streaming.timings import TimedIngest


def current_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's anomalous readings with their anomaly level and alert message.

    Operators can check alerts directly from the topic without persisting anything.
    """
    alerts = filter_alerts(classify_readings(decode(read_topic(spark, data_dir))))
    return alerts.select(
        *POSITION_COLUMNS, *READING_COLUMNS, "anomaly_level", "alert_message"
    )


CURRENT_ALERTS_SQL = f"""
SELECT topic_partition, topic_offset, {sql.READING}, {sql.CLASSIFICATION_COLUMNS}
FROM ({sql.DECODED_MESSAGES}) WHERE {sql.ANOMALY_LEVEL} <> 'NORMAL'
"""


def telemetry_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    start: Start = "earliest",
    thresholds: Limits = FLEET_THRESHOLDS,
) -> DataFrame:
    """Stream the topic into the log and quarantine tables under `target`, and return the log.

    This is the main job. Set `spark.rotorwatch.ingest` to `target` for reports to read its log.
    """
    target = target or generate_scratch_path(spark, "ingest")
    log = sinks.LogSink(spark, target)
    start = pinned_start(start, _read_archive(spark, data_dir), target)
    messages = starting_at(stream_topic(spark, data_dir), start)
    Ingest(target, [log, sinks.quarantine_sink(spark, target)], thresholds).run(
        messages
    )
    return log.table.read()


def telemetry_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic with a simulated stop and crash, and return each message's outcome.

    Run this against new storage to verify that each message is written exactly once.
    """
    base_path = generate_scratch_path(spark, "recovery")
    log = sinks.LogSink(spark, base_path)
    quarantine = sinks.quarantine_sink(spark, base_path)
    recovery_drill(_read_archive(spark, data_dir), base_path, [log, quarantine])
    return _get_message_outcomes(log, quarantine).drop("load")


TELEMETRY_INGEST_RESTART_SQL = f"""
SELECT topic_partition, topic_offset, if({sql.IS_ACCEPTED}, 'logged', 'quarantined') AS outcome,
    CASE WHEN {sql.IS_ACCEPTED} THEN {sql.ANOMALY_LEVEL} END AS anomaly_level
FROM ({sql.DECODED_MESSAGES})
"""


def telemetry_console_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print each micro-batch of classified messages, valid or not, and return the full feed.

    Operators can see what machines actually send, including messages the log would reject.
    """
    base_path = generate_scratch_path(spark, "console")
    feed_sink = sinks.create_feed_sink(spark, base_path)
    messages = stream_topic(spark, data_dir)
    Ingest(base_path, [sinks.ConsoleSink(), feed_sink]).run(messages)
    return feed_sink.table.read()


def telemetry_fan_out_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Fan out one stream to the console, log, alert and quarantine sinks.

    Return row counts by sink and anomaly level. The topic is decoded once, and all sinks
    receive the same micro-batches.
    """
    base_path = target or generate_scratch_path(spark, "fan-out")
    output_sinks = _build_sinks(spark, base_path)
    Ingest(base_path, output_sinks).run(stream_topic(spark, data_dir))
    return reduce(DataFrame.union, (sink.level_counts() for sink in output_sinks))


def independent_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a separate streaming query for each of the console, log, alert and quarantine sinks.

    Return row counts by sink and anomaly level. Separate queries prevent a slow sink from
    delaying alerts.
    """
    base_path = generate_scratch_path(spark, "fan-out")
    output_sinks = _build_sinks(spark, base_path)
    run_query_per_sink(stream_topic(spark, data_dir), base_path, output_sinks)
    return reduce(DataFrame.union, (sink.level_counts() for sink in output_sinks))


TELEMETRY_FAN_OUT_STREAM_SQL = INDEPENDENT_FAN_OUT_SQL = f"""
WITH graded AS (
    SELECT {sql.ANOMALY_LEVEL} AS anomaly_level, {sql.IS_ACCEPTED} AS accepted FROM ({sql.DECODED_MESSAGES})
)
SELECT sink, anomaly_level, count(*) AS row_count FROM (
    SELECT 'console' AS sink, anomaly_level FROM graded
    UNION ALL SELECT if(accepted, 'log', 'quarantine'), anomaly_level FROM graded
    UNION ALL SELECT 'alerts', anomaly_level FROM graded WHERE anomaly_level <> 'NORMAL'
) GROUP BY ALL
"""


def telemetry_capped_catch_up(
    spark: SparkSession,
    data_dir: str,
    max_per_batch: int | None = None,
    target: str | None = None,
) -> DataFrame:
    """Ingest the backlog at up to `max_per_batch` messages per batch and return the audit totals.

    After an outage, the limit keeps the backlog from overloading the cluster and the sinks.
    """
    base_path = target or generate_scratch_path(spark, "catch-up")
    audit_sink = sinks.LedgerSink(spark, base_path)
    output_sinks = [
        sinks.LogSink(spark, base_path),
        sinks.quarantine_sink(spark, base_path),
        audit_sink,
    ]
    Ingest(base_path, output_sinks).work_off(
        replay_batches(_read_archive(spark, data_dir), max_per_batch)
    )
    return audit_sink.totals()


def ingest_batch_timings(
    spark: SparkSession, data_dir: str, max_per_batch: int | None = None
) -> DataFrame:
    """Ingest the topic in size-limited micro-batches and return per-batch performance metrics.

    The report shows row counts, the duration of each phase, and whether the targets of under
    5 seconds per batch and 60 batches per minute are met.
    """
    base_path = generate_scratch_path(spark, "timings")
    output_sinks = [
        sinks.LogSink(spark, base_path),
        sinks.quarantine_sink(spark, base_path),
    ]
    timed_job = TimedIngest(spark, base_path, output_sinks)
    timed_job.work_off(replay_batches(_read_archive(spark, data_dir), max_per_batch))
    return timed_job.report()


def ingest_lag_monitor_stream(
    spark: SparkSession, data_dir: str, max_per_batch: int | None = None
) -> DataFrame:
    """Ingest the topic in micro-batches and return each message's broker-to-sink latency.

    Batches can be fast while ingestion lags by hours, so only this reveals a latency SLA breach.
    """
    base_path = generate_scratch_path(spark, "lag")
    output_sinks = [
        sinks.LogSink(spark, base_path),
        sinks.quarantine_sink(spark, base_path),
    ]
    monitor = LagMonitor(spark, base_path, output_sinks)
    return monitor.work_off(
        replay_batches(_read_archive(spark, data_dir), max_per_batch)
    ).messages.read()


def telemetry_live_cutover(
    spark: SparkSession, data_dir: str, cutover_time: datetime = datetime(2025, 3, 26)
) -> DataFrame:
    """Start live ingestion from the topic's end offsets as of `cutover_time`, then backfill.

    Return each message's route (live or backfill) and outcome. After a long outage, this keeps
    the backlog from delaying new readings.
    """
    base_path = generate_scratch_path(spark, "cutover")
    archive = _read_archive(spark, data_dir)
    is_after_cutover = is_from(
        end_offsets(
            archive.filter(F.col("broker_time") < timestamp_ntz_literal(cutover_time))
        )
    )
    topic = FolderTopic(f"{base_path}/topic")
    log = sinks.LogSink(spark, base_path)
    quarantine = sinks.quarantine_sink(spark, base_path)
    cutover = IngestCutover(spark, topic, base_path, [log, quarantine])
    for predicate in (~is_after_cutover, is_after_cutover):
        topic.add(read_topic(spark, data_dir).filter(predicate))
        live_stream = cutover.run_live()
    cutover.backfill()
    route = F.when(F.col("load").startswith(live_stream), "live").otherwise("backfill")
    return _get_message_outcomes(log, quarantine).select(
        *POSITION_COLUMNS, route.alias("route"), "outcome", "anomaly_level"
    )


TELEMETRY_LIVE_CUTOVER_SQL = f"""
SELECT topic_partition, topic_offset, if(topic_offset <= last_offset, 'backfill', 'live') AS route,
    outcome, anomaly_level
FROM ({TELEMETRY_INGEST_RESTART_SQL}) LEFT JOIN (
    SELECT topic_partition, max(topic_offset) AS last_offset FROM sensor_telemetry
    WHERE broker_time < '2025-03-26' GROUP BY 1
) USING (topic_partition)
"""


def telemetry_database_stream(
    spark: SparkSession,
    data_dir: str,
    database: DatabaseLog | None = None,
    topic: Topic | None = None,
    target: str | None = None,
    num_jobs: int = 2,
) -> DataFrame:
    """Stream the topic into a JDBC log table with `num_jobs` independent jobs, and return the log.

    Each job handles a subset of the partitions. The database assigns IDs, so they cannot collide.
    """
    base_path = target or generate_scratch_path(spark, "database-stream")
    database = database or get_jdbc_log_table(spark, f"{base_path}/database")
    database.create_if_absent(long_ids=False)
    output_sinks = [
        sinks.DatabaseSink(database),
        sinks.quarantine_sink(spark, base_path),
    ]
    messages = topic.stream(spark) if topic else stream_topic(spark, data_dir)
    for job_index in range(num_jobs):
        shard = messages.filter(F.pmod("topic_partition", F.lit(num_jobs)) == job_index)
        Ingest(f"{base_path}/delivery-{job_index}", output_sinks).run(shard)
    return database.read()


def live_topic_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    sensor_topic: Topic | None = None,
    vehicle_topic: Topic | None = None,
    thresholds: Limits = FLEET_THRESHOLDS,
    speed_limit: int = 120,
    target: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Stream alerts from the sensor and vehicle topics into one table, and return it.

    On-call engineers get a single table to monitor. With `follow`, the streams keep waiting
    for new messages.
    """
    alerts = topic_alerts(
        sensor_topic.stream(spark) if sensor_topic else stream_topic(spark, data_dir),
        (
            vehicle_topic.stream(spark)
            if vehicle_topic
            else stream_topic(spark, data_dir, "vehicle_telemetry")
        ),
        thresholds,
        speed_limit,
    )
    return append_to_table(
        alerts, "topic_alerts", target or generate_scratch_path(spark, "alerts"), follow
    )


LIVE_TOPIC_ALERTS_STREAM_SQL = f"""
SELECT 'sensor_telemetry' AS topic, topic_partition, topic_offset, machine_id AS sender_id,
    event_time, anomaly_level AS alert_kind, alert_message
FROM ({CURRENT_ALERTS_SQL})
UNION ALL
SELECT 'vehicle_telemetry', topic_partition, topic_offset, arac_id, event_time, 'SPEEDING', NULL
FROM ({sql.select_decoded_messages("vehicle_telemetry", "arac_id", "hiz", "motor_sicakligi")}) WHERE hiz > 120
"""


def telemetry_publish(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish deduplicated samples to the `target` directory and return the messages read back.

    Ingestion only accepts integer values and second-precision timestamps, so the producer
    converts the samples first.
    """
    topic = FolderTopic(target or generate_scratch_path(spark, "topic"))
    readings = digitise_samples(read_table(spark, data_dir, "analog_samples"))
    topic.publish(encode(readings, "sample_id"))
    return decode(topic.read(spark)).select(
        F.col("msg_key").cast("string").cast("long").alias("sample_id"),
        "machine_id",
        "rpm",
        "bearing_temperature",
        format_time(F.col("event_time")).alias("time_text"),
        F.col("payload").cast("string"),
    )


TELEMETRY_PUBLISH_SQL = f"""
SELECT sample_id, machine_id, rpm, bearing_temperature,
    strftime(event_time, '%Y-%m-%d %H:%M:%S') AS time_text,
    json_object('machine_id', machine_id, 'rpm', rpm, 'bearing_temperature', bearing_temperature,
        'timestamp', time_text)::VARCHAR AS payload
FROM ({sql.DIGITISED_SAMPLES})
"""


def telemetry_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and ingest the samples, then reconcile counts per machine to detect data loss.

    This verifies that the producer and consumer still use compatible message formats.
    """
    base_path = generate_scratch_path(spark, "end-to-end")
    topic = FolderTopic(f"{base_path}/topic")
    published = telemetry_publish(spark, data_dir, topic.path)
    log = sinks.LogSink(spark, base_path)
    quarantine = sinks.quarantine_sink(spark, base_path)
    Ingest(base_path, [log, quarantine]).run(topic.stream(spark))
    return loading.reconcile_delivery(
        published, log.table.read(), quarantine.table.read()
    )


TELEMETRY_END_TO_END_SQL = f"""
SELECT machine_id, count(*) AS published, count(*) FILTER ({sql.IS_ACCEPTED}) AS logged,
    count(*) FILTER (NOT {sql.IS_ACCEPTED}) AS quarantined,
    count(*) FILTER ({sql.IS_ACCEPTED} AND {sql.ANOMALY_LEVEL} = 'WARNING') AS warning_rows,
    count(*) FILTER ({sql.IS_ACCEPTED} AND {sql.ANOMALY_LEVEL} = 'CRITICAL') AS critical_rows
FROM ({sql.DIGITISED_SAMPLES}) GROUP BY machine_id
"""


def telemetry_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine invalid messages and return them with their payloads and all rejection reasons.

    The raw payload is kept so that a message can be repaired and replayed later.
    """
    quarantine = AppendTable(
        spark,
        target or generate_scratch_path(spark, "quarantine"),
        REJECTED_MESSAGE_SCHEMA,
    )
    loading.quarantine_messages(read_topic(spark, data_dir), quarantine)
    return quarantine.read().select(*POSITION_COLUMNS, "payload", "reasons")


TELEMETRY_QUARANTINE_SQL = f"""
SELECT topic_partition, topic_offset, payload, {sql.REJECTION_REASONS} AS reasons
FROM ({sql.DECODED_MESSAGES}) WHERE NOT {sql.IS_ACCEPTED}
"""


def quarantine_repair(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Repair quarantined messages that only have formatting errors and load them into the log.

    Return the resulting log rows. A producer's formatting error should not cause data loss.
    """
    repaired = repair_messages(telemetry_quarantine(spark, data_dir)).filter(accepted())
    log = LogTable(
        spark,
        target or generate_scratch_path(spark, "repaired-log"),
        INGESTED_LOG_SCHEMA,
    )
    log.bulk_load(
        with_message_ids(classify_readings(with_processed_at(repaired))), "repair"
    )
    return log.read()


def telemetry_archive_rebuild(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild a deduplicated log from the topic, reprocess its latest date, and return a summary.

    The archive is the last resort when the log is lost or a date partition is corrupted.
    """
    base_path = target or generate_scratch_path(spark, "rebuild")
    archive = read_topic(spark, data_dir)
    log = LogTable(spark, f"{base_path}/log")
    loading.rebuild(
        archive,
        log,
        AppendTable(spark, f"{base_path}/quarantine", REJECTED_MESSAGE_SCHEMA),
    )
    loading.rebuild_dates(archive, log, log.dates()[-1:])
    return (
        log.scan()
        .groupBy("event_date", "anomaly_level")
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct("machine_id").alias("machines"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )


TELEMETRY_ARCHIVE_REBUILD_SQL = f"""
SELECT event_time::DATE AS event_date, {sql.ANOMALY_LEVEL} AS anomaly_level, count(*) AS readings,
    count(DISTINCT machine_id) AS machines, min(event_time) AS first_time,
    max(event_time) AS last_time
FROM (SELECT DISTINCT {sql.READING} FROM ({sql.DECODED_MESSAGES}) WHERE {sql.IS_ACCEPTED}) GROUP BY ALL
"""


def vehicle_speeding_stream(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[Field] = VEHICLE_FIELDS,
    column: str = "speed",
    threshold: int = 120,
    topic: Topic | None = None,
    target: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Decode the vehicle stream using `fields` and keep records with `column` above `threshold`.

    The defaults detect speeding vehicles; any flat JSON topic can be monitored the same way.
    """
    messages = (
        topic.stream(spark)
        if topic
        else stream_topic(spark, data_dir, "vehicle_telemetry")
    )
    records = decode(messages, fields).select(
        *POSITION_COLUMNS, *(field.column for field in fields)
    )
    speeding = filter_above(records, column, threshold)
    return append_to_table(
        speeding, "speeding", target or generate_scratch_path(spark, "speeding"), follow
    )


VEHICLE_SPEEDING_STREAM_SQL = f"""
SELECT topic_partition, topic_offset, arac_id AS vehicle_id, hiz AS speed,
    motor_sicakligi AS engine_temperature, event_time
FROM ({sql.select_decoded_messages("vehicle_telemetry", "arac_id", "hiz", "motor_sicakligi")}) WHERE hiz > 120
"""


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_telemetry")


def _get_message_outcomes(
    log: sinks.TableSink, quarantine: sinks.TableSink
) -> DataFrame:
    """Return each stored message's position, `load`, `outcome` and, if logged, anomaly level."""
    common_cols = [*POSITION_COLUMNS, "load"]
    logged = log.table.scan().select(
        *common_cols, F.lit("logged").alias("outcome"), "anomaly_level"
    )
    return logged.union(
        quarantine.table.scan().select(*common_cols, F.lit("quarantined"), F.lit(None))
    )


def _build_sinks(spark: SparkSession, base_path: str) -> list[sinks.TableSink]:
    return [
        sinks.CountingSink(sinks.ConsoleSink(), spark, base_path),
        sinks.LogSink(spark, base_path),
        sinks.alert_sink(spark, base_path),
        sinks.quarantine_sink(spark, base_path),
    ]
