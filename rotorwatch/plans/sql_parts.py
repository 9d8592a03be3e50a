"""Pieces of DuckDB SQL that several cross-checks share.

They spell out limits and labels instead of importing them, so a slip in the library shows up.
"""

ANOMALY_LEVEL = """CASE WHEN rpm >= 3500 OR bearing_temperature >= 90 THEN 'CRITICAL'
    WHEN rpm >= 3000 OR bearing_temperature >= 85 THEN 'WARNING' ELSE 'NORMAL' END"""

ALERT_MESSAGE = f"""CASE {ANOMALY_LEVEL} WHEN 'CRITICAL' THEN '🚨 KRİTİK UYARI'
    WHEN 'WARNING' THEN '⚠️ UYARI: Bakım Yaklaşıyor' ELSE '✅ NORMAL' END
    || coalesce(' | ' || machine_id, '')"""

CLASSIFICATION_COLUMNS = (
    f"{ANOMALY_LEVEL} AS anomaly_level, {ALERT_MESSAGE} AS alert_message"
)

READING = "machine_id, rpm, bearing_temperature, event_time"

IS_COMPLETE = """(machine_id IS NOT NULL AND rpm IS NOT NULL
    AND bearing_temperature IS NOT NULL AND event_time IS NOT NULL)"""

IS_ACCEPTED = f"({IS_COMPLETE} AND length(machine_id) <= 50)"

REJECTION_REASONS = """concat_ws(',',
    CASE WHEN machine_id IS NULL THEN 'no_machine_id' END,
    CASE WHEN length(machine_id) > 50 THEN 'long_machine_id' END,
    CASE WHEN rpm IS NULL THEN 'no_rpm' END,
    CASE WHEN bearing_temperature IS NULL THEN 'no_temperature' END,
    CASE WHEN event_time IS NULL THEN 'no_event_time' END)"""

IS_IN_SENSOR_RANGE = (
    "(rpm BETWEEN 0 AND 5000 AND bearing_temperature BETWEEN 55 AND 120)"
)

IS_STORED_ALERT = "coalesce(anomaly_level IN ('WARNING', 'CRITICAL'), false)"

ALERT_COUNTS = """count(*) FILTER (anomaly_level = 'WARNING') AS warning_rows,
    count(*) FILTER (anomaly_level = 'CRITICAL') AS critical_rows"""

MACHINE_WINDOW = "PARTITION BY machine_id ORDER BY event_time, id"

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

DIGITISED_SAMPLES = """
SELECT DISTINCT sample_id, machine_id,
    CASE WHEN NOT isnan(rpm) THEN trunc(least(greatest(rpm, 0), 5000))::INT END AS rpm,
    CASE WHEN NOT isnan(bearing_temperature)
        THEN trunc(least(greatest(bearing_temperature, 55), 120))::INT END AS bearing_temperature,
    sampled_at AS event_time
FROM analog_samples
"""

CHECKED_READINGS = f"""
SELECT *, NOT (null_time OR null_value OR out_of_range OR out_of_sequence OR duplicate) AS passed
FROM (
    SELECT *, event_time IS NULL AS null_time,
        machine_id IS NULL OR rpm IS NULL OR bearing_temperature IS NULL AS null_value,
        coalesce(NOT {IS_IN_SENSOR_RANGE}, false) AS out_of_range,
        coalesce(machine_id IS NOT NULL AND event_time < max(event_time)
            OVER (PARTITION BY machine_id ORDER BY seq {PRECEDING_ROWS_FRAME}), false) AS out_of_sequence,
        row_number() OVER (PARTITION BY {READING} ORDER BY seq) > 1 AS duplicate
    FROM sensor_readings
)
"""


def seconds(start: str, end: str) -> str:
    """Whole seconds between two times."""
    return f"((epoch_us({end}) - epoch_us({start})) // 1000000)"


def parse_strict_timestamp(text: str) -> str:
    """The time in a text that is exactly in the wire format."""
    return rf"""CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
        AND {text} >= '0001' THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END"""


def members(topic: str) -> str:
    """The last value of each top-level key of each message that is a JSON object."""
    return f"""
    SELECT topic_partition, topic_offset, broker_time, member.key, member.value, member.type
    FROM ({select_json_objects(topic)}) AS message, json_each(message.object) AS member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY topic_partition, topic_offset, member.key)
    """


def select_json_objects(topic: str) -> str:
    """Every message, with its payload as `object` if that is a JSON object."""
    return f"""
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS object
    FROM (SELECT *, try(decode(payload)) AS text FROM {topic})
    """


def select_decoded_messages(
    topic: str, text_key: str, first_key: str, second_key: str
) -> str:
    """Every message of a topic with its text field, its two integer fields and its `event_time`."""
    text = "max(value ->> '$') FILTER (key = '{}')".format
    integer = (
        "max(try_cast(value::VARCHAR AS INT)) FILTER (key = '{}' AND type IN ('BIGINT', 'UBIGINT'))"
    ).format
    return f"""
    SELECT *, {parse_strict_timestamp("time_text")} AS event_time
    FROM {topic} LEFT JOIN (
        SELECT topic_partition, topic_offset, {text(text_key)} AS {text_key},
            {integer(first_key)} AS {first_key}, {integer(second_key)} AS {second_key},
            {text("timestamp")} AS time_text
        FROM ({members(topic)}) GROUP BY ALL
    ) USING (topic_partition, topic_offset)
    """


DECODED_MESSAGES = select_decoded_messages(
    "sensor_telemetry", "machine_id", "rpm", "bearing_temperature"
)

PARSED_UPLOADS = f"SELECT *, {parse_strict_timestamp('time_text')} AS event_time FROM gateway_uploads"
