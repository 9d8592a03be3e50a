"""Individual publishing, ingestion and validation stages, each applied to a full table.

Use these to debug an unexpected job result by inspecting one stage's row-level output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.functions.clock import parse_time
from rotorwatch.functions.payloads import serialize_json, decode_payload
from rotorwatch.operators import codec, constraints, quality, register
from rotorwatch.operators.grading import classify_readings, with_processed_at
from rotorwatch.plans import sql_parts as sql
from rotorwatch.schemas import POSITION_COLUMNS, READING_COLUMNS
from rotorwatch.sources.replay import replay_batches
from rotorwatch.sources.tables import read_table, read_topic, stream_table
from rotorwatch.sources.workspace import generate_scratch_path
from rotorwatch.streaming.ingest import Ingest
from rotorwatch.streaming.runner import append_to_table
from rotorwatch.streaming.sinks import LedgerSink


def archived_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw topic messages into an archive table, from which the log can be rebuilt."""
    messages = stream_table(spark, data_dir, "sensor_telemetry")
    return append_to_table(messages, "archive", generate_scratch_path(spark, "archive"))


ARCHIVED_MESSAGES_SQL = "SELECT * FROM sensor_telemetry"


def payload_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each payload to a string, or null if it is not valid UTF-8."""
    messages = read_table(spark, data_dir, "sensor_telemetry")
    return messages.select(
        *POSITION_COLUMNS, decode_payload(F.col("payload")).alias("text")
    )


PAYLOAD_TEXTS_SQL = """
SELECT topic_partition, topic_offset, try(decode(payload)) AS text FROM sensor_telemetry
"""


def parsed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each payload is a JSON object and how many of its fields were parsed."""
    records = codec.parse_records(read_topic(spark, data_dir))
    record = F.col("record")
    fields_read = sum(record[name].isNotNull().cast("int") for name in READING_COLUMNS)
    return records.select(
        *POSITION_COLUMNS,
        record.isNotNull().alias("is_object"),
        fields_read.alias("fields_read"),
    )


PARSED_PAYLOADS_SQL = f"""
SELECT topic_partition, topic_offset, object IS NOT NULL AS is_object,
    (machine_id IS NOT NULL)::INT + (rpm IS NOT NULL)::INT + (bearing_temperature IS NOT NULL)::INT
        + (event_time IS NOT NULL)::INT AS fields_read
FROM ({sql.DECODED_MESSAGES}) JOIN ({sql.select_json_objects("sensor_telemetry")}) USING (topic_partition, topic_offset)
"""


def decoded_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the four reading fields from each message."""
    readings = codec.decode(read_topic(spark, data_dir))
    return readings.select(*POSITION_COLUMNS, *READING_COLUMNS)


DECODED_READINGS_SQL = (
    f"SELECT topic_partition, topic_offset, {sql.READING} FROM ({sql.DECODED_MESSAGES})"
)


def upload_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's raw timestamp string and its parsed event time."""
    uploads = read_table(spark, data_dir, "gateway_uploads")
    event_time = parse_time(F.col("time_text"))
    return uploads.select("upload_id", "time_text", event_time.alias("event_time"))


UPLOAD_TIMES_SQL = (
    f"SELECT upload_id, time_text, event_time FROM ({sql.PARSED_UPLOADS})"
)


def stamped_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add this run's processing timestamp to each reading."""
    return with_processed_at(read_table(spark, data_dir, "sensor_readings"))


def graded_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the anomaly level and alert message to each reading, including incomplete ones."""
    return classify_readings(
        read_table(spark, data_dir, "sensor_readings").drop("batch_id")
    )


GRADED_READINGS_SQL = (
    f"SELECT seq, {sql.READING}, {sql.CLASSIFICATION_COLUMNS} FROM sensor_readings"
)


def digitised_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the samples and convert their values to integers within the sensor ranges."""
    return codec.digitise_samples(read_table(spark, data_dir, "analog_samples"))


DIGITISED_SAMPLES_SQL = sql.DIGITISED_SAMPLES


def encoded_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each reading to the JSON payload that would be published."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return readings.select("seq", serialize_json().alias("payload"))


ENCODED_READINGS_SQL = """
SELECT seq, json_object('machine_id', machine_id, 'rpm', rpm,
    'bearing_temperature', bearing_temperature,
    'timestamp', strftime(event_time, '%Y-%m-%d %H:%M:%S'))::VARCHAR AS payload
FROM sensor_readings
"""


def validated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's rejection reasons, or null if it satisfies the log's constraints."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return constraints.validate(readings).select("seq", "reasons")


VALIDATED_READINGS_SQL = (
    f"SELECT seq, nullif({sql.REJECTION_REASONS}, '') AS reasons FROM sensor_readings"
)


def defaulted_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the columns missing from the readings with the log's default values."""
    return constraints.with_defaults(read_table(spark, data_dir, "sensor_readings"))


def message_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each message's log ID from its topic partition and offset."""
    positions = read_table(spark, data_dir, "sensor_telemetry").select(
        *POSITION_COLUMNS
    )
    return constraints.with_message_ids(positions)


MESSAGE_IDS_SQL = """
SELECT topic_partition, topic_offset, (topic_partition << 48) + topic_offset AS id
FROM sensor_telemetry
"""


def batch_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic in size-limited micro-batches and return the message counts per batch."""
    base_path = generate_scratch_path(spark, "ledger")
    audit_sink = LedgerSink(spark, base_path)
    Ingest(base_path, [audit_sink]).work_off(
        replay_batches(read_table(spark, data_dir, "sensor_telemetry"))
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("messages", "accepted"))
    return audit_sink.table.read().groupBy("batch").agg(*sum_exprs)


def stored_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the maintenance log table as stored."""
    return read_table(spark, data_dir, "maintenance_logs")


STORED_LOG_SQL = "SELECT * FROM maintenance_logs"


def readings_with_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reading to its machine's baselines."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return register.with_baselines(readings, read_table(spark, data_dir, "machines"))


READINGS_WITH_BASELINES_SQL = """
SELECT sensor_readings.*, rpm_baseline, temp_baseline
FROM sensor_readings LEFT JOIN machines USING (machine_id)
"""


def log_against_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag log rows whose RPM or temperature is outside the machine's specified range."""
    log = read_table(spark, data_dir, "maintenance_logs")
    flagged = register.with_spec_flags(
        log, read_table(spark, data_dir, "machines"), "id"
    )
    return flagged.select("id", "machine_id", "rpm_outside", "temperature_outside")


LOG_AGAINST_SPEC_SQL = """
SELECT id, machine_id, rpm NOT BETWEEN rpm_min AND rpm_max AS rpm_outside,
    bearing_temperature NOT BETWEEN temp_min AND temp_max AS temperature_outside
FROM maintenance_logs LEFT JOIN machines USING (machine_id)
"""


def null_time_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings with a null event time."""
    return _run_quality_check(spark, data_dir, quality.flag_null_time, "null_time")


NULL_TIME_FLAGS_SQL = f"SELECT seq, null_time FROM ({sql.CHECKED_READINGS})"


def null_value_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings with a null machine ID or sensor value."""
    return _run_quality_check(spark, data_dir, quality.flag_null_value, "null_value")


NULL_VALUE_FLAGS_SQL = f"SELECT seq, null_value FROM ({sql.CHECKED_READINGS})"


def range_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings with a value outside the sensor's range."""
    return _run_quality_check(
        spark, data_dir, quality.flag_out_of_range, "out_of_range"
    )


RANGE_FLAGS_SQL = f"SELECT seq, out_of_range FROM ({sql.CHECKED_READINGS})"


def sequence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag out-of-order readings, which arrived after a newer one from the same machine."""
    return _run_quality_check(
        spark, data_dir, quality.flag_out_of_sequence, "out_of_sequence"
    )


SEQUENCE_FLAGS_SQL = f"SELECT seq, out_of_sequence FROM ({sql.CHECKED_READINGS})"


def duplicate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings that duplicate one received earlier."""
    return _run_quality_check(spark, data_dir, quality.flag_duplicates, "duplicate")


DUPLICATE_FLAGS_SQL = f"SELECT seq, duplicate FROM ({sql.CHECKED_READINGS})"


def overall_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of readings that pass all five data quality checks."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return quality.check(readings).agg(quality.overall_score())


OVERALL_QUALITY_SQL = (
    f"SELECT avg(passed::INT) * 100 AS quality_score FROM ({sql.CHECKED_READINGS})"
)


def _run_quality_check(
    spark: SparkSession,
    data_dir: str,
    check_fn: Callable[[DataFrame], DataFrame],
    flag_col: str,
) -> DataFrame:
    return check_fn(read_table(spark, data_dir, "sensor_readings")).select(
        "seq", flag_col
    )
