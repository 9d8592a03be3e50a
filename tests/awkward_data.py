"""Small test tables dominated by edge cases.

All data is synthetic, including the malformed payloads. The data is skewed so that one machine has
over a third of the rows, and one reading is heavily duplicated. Time steps match the jobs' window
sizes and gap thresholds exactly, and some timestamps fall in the test session time zone's DST gap.
"""

import json
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rotorwatch.schemas import TABLE_SCHEMAS

HOT_MACHINE_ID = "Comp-00001"
MACHINES = [
    (HOT_MACHINE_ID, "compressor", "north", 2700, 70, 2000, 3100, 70, 88),
    ("Comp-2", "compressor", "north", 2700, 72, None, 3100, 70, None),
    ("Comp-3", "compressor", "north", 2600, 60, 2000, 3100, 70, 88),
    ("Öğütücü-4", "grinder", "north", 3100, 78, 2500, 3500, 75, 90),
    ("Fan-5", None, "south", 1500, 65, None, None, None, None),
    ("FAN-5", "unknown", None, 1500, 65, 1000, 2000, 55, 80),
    ("Idle-6", "fan", "south", 1500, 65, 1000, 2000, 55, 80),
]
SENDER_IDS = (
    [HOT_MACHINE_ID] * 7
    + ["Comp-2", "Comp-3", "Öğütücü-4"] * 2
    + ["Fan-5", " fan-5 ", "🔧" * 50, ""]
)
RPM_VALUES = [
    -1,
    0,
    1500,
    2400,
    2550,
    2700,
    2700,
    2999,
    3000,
    3499,
    3500,
    5000,
    5001,
    2**31 - 1,
]
TEMPERATURES = [-40, 54, 55, 84, 85, 89, 90, 120, 121] + [78, 79, 80, 81] * 5
TIME_STEPS_SECONDS = [
    0,
    0,
    0.000001,
    0.5,
    1,
    2,
    2,
    7,
    30,
    60,
    120,
    121,
    300,
    300.000001,
    600,
    900,
    -300,
    -900,
]
SHIFT_START_TIMES = [
    datetime(1969, 12, 31, 23, 50),
    datetime(2025, 3, 9, 1, 55),
    datetime(2025, 3, 12, 5, 50),
    datetime(2025, 3, 13, 5, 50),
    datetime(2025, 3, 14, 23, 40),
    datetime(2025, 3, 16, 23, 50),
    datetime(2025, 3, 24, 11, 40),
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"null",
    b"{}",
    b"17",
    b"link down",
    b"\xc3(\xfa",
    b'[{"machine_id": "Comp-2", "rpm": 3600}]',
    b'{"machine_id": "Comp-2", "rpm": 3600, "bearing_temp',
    b'{"machine_id": "Comp-2", "rpm": 3600} and more',
    b'{"machine_id": "Comp-\xff", "rpm": 3600}',
    b'{"machine_id": 47, "rpm": 1, "bearing_temperature": 95, "timestamp": "2025-03-09 02:30:00"}',
    b'{"MACHINE_ID": "Comp-2", "rpm": "3600", "bearing_temperature": 95.0, "timestamp": 174290065}',
    b'{"machine_id": true, "rpm": 3600, "rpm": "fast", "bearing_temperature": 3000000000}',
    b'{"rpm": [], "rpm": 3000, "": null, "old": {"rpm": 1, "rpm": 2},'
    b' "timestamp": "2025-02-30 00:00:00"}',
    b'\n{"machine_id": "a\\"b\\\\", "tags": ["x:"], "ok": false,'
    b' "timestamp": "2025-03-09 02:30:00.5"}\n',
]


def generate_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every table, keyed by table name."""
    rng = Random(seed)
    log_readings = _generate_readings(rng, 70)
    uploads = rng.sample(log_readings, 40) + _inject_nulls(
        rng, _generate_readings(rng, 8)
    )
    invalid_timestamps = [
        None,
        "",
        "2025-03-09T02:30:00",
        "2025-3-9 02:30:00",
        "2025-03-09 02:30:00\n",
    ]
    edge_case_floats = [None, nan, inf, -inf, 1e300, -0.9, 54.99, 2999.99, 89.9]
    samples = [
        (
            n,
            machine_id,
            rng.choice(edge_case_floats),
            rng.choice(edge_case_floats),
            timestamp,
        )
        for n, (machine_id, _, _, timestamp) in enumerate(
            _inject_nulls(rng, _generate_readings(rng, 8))
        )
    ]
    tables = {
        "maintenance_logs": [
            _make_log_row(rng, 3 * n - 5, reading)
            for n, reading in enumerate(log_readings)
        ],
        "sensor_readings": [
            (2**33 + 5 * n, n // 20 + rng.choice([0, 0, 3]), *reading)
            for n, reading in enumerate(_inject_nulls(rng, _generate_readings(rng, 70)))
        ],
        "sensor_telemetry": _generate_messages(
            rng, ["machine_id", "rpm", "bearing_temperature"]
        ),
        "vehicle_telemetry": _generate_messages(
            rng, ["arac_id", "motor_sicakligi", "hiz"]
        ),
        "gateway_uploads": [
            (
                rng.randrange(9),
                *values,
                (
                    _format_timestamp(timestamp)
                    if n % 9
                    else rng.choice(invalid_timestamps)
                ),
            )
            for n, (*values, timestamp) in enumerate(uploads + uploads[30:60])
        ],
        "analog_samples": samples
        + samples[:9]
        + [(999, 'say "hi" \\', 3500.0, 70.5, SHIFT_START_TIMES[1])],
        "machines": MACHINES,
        "alert_thresholds": [
            (1, "compressor", SHIFT_START_TIMES[1], 2700, 3000, 80, 85),
            (3, "compressor", SHIFT_START_TIMES[3], 2400, 2999, 79, 81),
            (2, "compressor", SHIFT_START_TIMES[3], 5000, 6000, 120, 130),
            (4, "grinder", datetime(2030, 1, 1), 0, 0, 0, 0),
        ],
    }
    failures = [
        (
            n,
            machine_id,
            None if n == 3 else timestamp + timedelta(hours=rng.choice([0, 24, 48])),
        )
        for n, (machine_id, _, _, timestamp) in enumerate(
            rng.choices(log_readings[::12], k=60)
        )
    ]
    fittings = [
        (
            n,
            machine_id,
            timestamp
            and timestamp - timedelta(hours=rng.choice([0, 5, 24, 100, 900, 2000])),
        )
        for n, (_, machine_id, timestamp) in enumerate(failures[:30] * 2)
    ]
    return tables | {"bearing_failures": failures, "bearing_fittings": fittings}


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to `output_dir` as Parquet; those missing from `tables` are empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _generate_readings(rng: Random, rows_per_shift: int) -> list[tuple]:
    readings = []
    for timestamp in SHIFT_START_TIMES:
        for machine_id in rng.sample(
            [HOT_MACHINE_ID, "Comp-2", "Comp-3", "Öğütücü-4"], 2
        ):
            readings.append((machine_id, 3600, 95, timestamp))
        for _ in range(rows_per_shift):
            machine_id = rng.choice(SENDER_IDS)
            readings.append(
                (
                    machine_id,
                    rng.choice(RPM_VALUES),
                    rng.choice(TEMPERATURES),
                    timestamp,
                )
            )
            timestamp += timedelta(seconds=rng.choice(TIME_STEPS_SECONDS))
        stuck_sensor_times = (
            timestamp + timedelta(hours=1, seconds=rng.randrange(8)) for _ in range(8)
        )
        readings += [
            (HOT_MACHINE_ID, 2700, 86, event_time) for event_time in stuck_sensor_times
        ]
    for duplicate in [readings[rows_per_shift + 15]] * (
        rows_per_shift // 2
    ) + rng.sample(readings, 12):
        readings.insert(rng.randrange(len(readings)), duplicate)
    return readings


def _inject_nulls(rng: Random, readings: list[tuple]) -> list[tuple]:
    with_nulls = [
        tuple(None if rng.random() < 0.04 else value for value in row)
        for row in readings
    ]
    return with_nulls + [(None,) * 4] * 2 + [("x" * 51, 3500, 80, SHIFT_START_TIMES[2])]


def _make_log_row(rng: Random, log_id: int, reading: tuple) -> tuple:
    delay = rng.choice([None, -0.0005, 0, 0.0005, 1, 1, 4.9999, 5, 3 * 86400])
    processed_at = None if delay is None else reading[3] + timedelta(seconds=delay)
    levels = ["NORMAL", "WARNING", "CRITICAL"] * 4 + [
        None,
        "warning",
        "CRITICAL ",
        "MUTED",
    ]
    level = "CRITICAL" if reading[1] == 3600 else rng.choice(levels)
    return log_id, *reading, processed_at, level, rng.choice([None, "ok"])


def _generate_messages(rng: Random, field_names: list[str]) -> list[tuple]:
    payloads = MALFORMED_PAYLOADS + [
        json.dumps(
            dict(zip(field_names, values), timestamp=_format_timestamp(timestamp)),
            ensure_ascii=n % 2,
        ).encode()
        for n, (*values, timestamp) in enumerate(
            _inject_nulls(rng, _generate_readings(rng, 16))
        )
    ]
    rng.shuffle(payloads)
    offsets, messages = {0: 0, 1: 40, 5: 2**32}, []
    for n, payload in enumerate(payloads):
        partition = rng.choice([0, 0, 0, 1, 5])
        offsets[partition] += rng.choice([1] * 8 + [2, 50])
        received_at = SHIFT_START_TIMES[1] + timedelta(seconds=7.25 * n)
        messages.append((partition, offsets[partition], received_at, None, payload))
    return messages


def _format_timestamp(timestamp: datetime | None) -> str | None:
    return timestamp and timestamp.isoformat(" ", "seconds")
