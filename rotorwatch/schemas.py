"""Explicit table schemas. The library never uses schema inference."""

READING_COLUMNS = ["machine_id", "rpm", "bearing_temperature", "event_time"]
POSITION_COLUMNS = ["topic_partition", "topic_offset"]

# Sentinel `seq` for rows that represent earlier arrivals and must sort before all new rows.
MIN_SEQ = -(2**63)

READING_SCHEMA = (
    "machine_id STRING, rpm INT, bearing_temperature INT, event_time TIMESTAMP_NTZ"
)
POSITION_SCHEMA = "topic_partition BIGINT, topic_offset BIGINT"
CLASSIFICATION_SCHEMA = (
    "processed_at TIMESTAMP_NTZ, anomaly_level STRING, alert_message STRING"
)

MESSAGE_SCHEMA = (
    f"{POSITION_SCHEMA}, broker_time TIMESTAMP_NTZ, msg_key BINARY, payload BINARY"
)
ARRIVAL_SCHEMA = f"seq BIGINT, batch_id BIGINT, {READING_SCHEMA}"
LOG_SCHEMA = f"id BIGINT, {READING_SCHEMA}, {CLASSIFICATION_SCHEMA}"
UPLOAD_SCHEMA = "upload_id BIGINT, machine_id STRING, rpm INT, bearing_temperature INT, time_text STRING"
SAMPLE_SCHEMA = (
    "sample_id BIGINT, machine_id STRING, rpm DOUBLE, bearing_temperature DOUBLE, "
    "sampled_at TIMESTAMP_NTZ"
)
MACHINE_SCHEMA = (
    "machine_id STRING, machine_type STRING, site STRING, rpm_baseline INT, temp_baseline INT, "
    "rpm_min INT, rpm_max INT, temp_min INT, temp_max INT"
)
RULE_SCHEMA = (
    "rule_id BIGINT, machine_type STRING, valid_from TIMESTAMP_NTZ, "
    "rpm_warning INT, rpm_critical INT, temp_warning INT, temp_critical INT"
)
FAILURE_SCHEMA = "failure_id BIGINT, machine_id STRING, failed_at TIMESTAMP_NTZ"
FITTING_SCHEMA = (
    "fitting_id BIGINT, machine_id STRING, fitted_at TIMESTAMP_NTZ, reason STRING"
)

TABLE_SCHEMAS = {
    "sensor_telemetry": MESSAGE_SCHEMA,
    "vehicle_telemetry": MESSAGE_SCHEMA,
    "sensor_readings": ARRIVAL_SCHEMA,
    "maintenance_logs": LOG_SCHEMA,
    "gateway_uploads": UPLOAD_SCHEMA,
    "analog_samples": SAMPLE_SCHEMA,
    "machines": MACHINE_SCHEMA,
    "alert_thresholds": RULE_SCHEMA,
    "bearing_failures": FAILURE_SCHEMA,
    "bearing_fittings": FITTING_SCHEMA,
}

INGESTED_LOG_SCHEMA = (
    f"id BIGINT, {POSITION_SCHEMA}, {READING_SCHEMA}, {CLASSIFICATION_SCHEMA}"
)
CLASSIFIED_MESSAGE_SCHEMA = (
    f"{POSITION_SCHEMA}, {READING_SCHEMA}, {CLASSIFICATION_SCHEMA}"
)
REJECTED_MESSAGE_SCHEMA = (
    f"{POSITION_SCHEMA}, payload BINARY, reasons STRING, anomaly_level STRING"
)
REJECTED_ARRIVAL_SCHEMA = f"{ARRIVAL_SCHEMA}, reasons STRING"
REJECTED_UPLOAD_SCHEMA = f"{UPLOAD_SCHEMA}, reasons STRING"
