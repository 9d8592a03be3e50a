"""Tests for the wire format codec. All malformed payloads are synthetic."""

import json
from datetime import datetime
from math import inf, nan

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rotorwatch.operators.codec import decode, digitise_samples, encode
from rotorwatch.schemas import READING_SCHEMA, READING_COLUMNS, SAMPLE_SCHEMA
from tests.support import table, collect_sorted_tuples

NULL_READING = (None, None, None, None)
TIME = datetime(2026, 4, 2, 21, 11, 28)

integers = st.none() | st.integers(-(2**31), 2**31 - 1)
optional_timestamps = st.none() | st.datetimes().map(
    lambda time: time.replace(microsecond=0, fold=0)
)
readings = st.tuples(st.none() | st.text(), integers, integers, optional_timestamps)


def decode_by_payload(spark, payloads):
    messages = table(spark, "n INT, payload BINARY", enumerate(payloads))
    rows = decode(messages).orderBy("n").select(*READING_COLUMNS).toArrow().to_pylist()
    return dict(zip(payloads, (tuple(row.values()) for row in rows)))


def test_decode_nulls_only_invalid_fields(spark):
    cases = {
        b'{"machine_id": "A", "rpm": 5, "bearing_temperature": -7, "x": [1]}': (
            "A",
            5,
            -7,
            None,
        ),
        b'{"machine_id": 7, "rpm": 1.0, "bearing_temperature": 80}': (
            "7",
            None,
            80,
            None,
        ),
        b'{"machine_id": "A", "rpm": "1", "bearing_temperature": 1e2}': (
            "A",
            None,
            None,
            None,
        ),
        b'{"rpm": 2147483648, "bearing_temperature": 2147483647}': (
            None,
            None,
            2**31 - 1,
            None,
        ),
        b'{"Machine_Id": "A", "rpm": true, "bearing_temperature": 80}': (
            None,
            None,
            80,
            None,
        ),
        b'{"old": {"rpm": 9}, "machine_id": "", "fault": "x"}': ("", None, None, None),
        b'{"rpm": 1, "rpm": 2}': (None, 2, None, None),
        b'{"rpm": "x", "rpm": 2}': (None, 2, None, None),
        b'{"rpm": 1, "rpm": "x", "machine_id": "A", "machine_id": "B"}': (
            "B",
            None,
            None,
            None,
        ),
        b'{"rpm": {"a": 1, "a": 2}, "bearing_temperature": 95}': (None, None, 95, None),
        b'{"rpm": %s, "bearing_temperature": 95}'
        % (b"7" * 1100): (None, None, 95, None),
        b'{"machine_id": "%s", "rpm": -0}' % (b"7" * 1100): ("7" * 1100, 0, None, None),
        b'{"rp\\u006D" :\n[{"a": 1, "a": 2}], "machine_id": "A"}': (
            "A",
            None,
            None,
            None,
        ),
        b'{"machine_id": {"rpm":{}}}': ('{"rpm":{}}', None, None, None),
    }
    assert decode_by_payload(spark, list(cases)) == cases


def test_decode_returns_nulls_unless_payload_is_single_json_object(spark):
    payloads = [
        None,
        b"",
        b"null",
        b"plain text",
        b'[{"rpm": 1}]',
        b'{"rpm": 1, "machine_id": "cut',
        b'{"rpm": 1',
        b'{"rpm": 1,}',
        b"{'rpm': 1}",
        b'{"rpm": 1, "other": NaN}',
        b'{"rpm": 1} trailing',
        b'{"rpm": 1}{"rpm": 2}',
        b'{"rpm": 1}, {"rpm": 2}',
        b'{"rpm": 1}]}',
        b'{"rpm": 1},null]} junk',
        b'{"rpm": 1},null],"other":[1',
        b'],"items":[{"rpm": 1}',
        b'{"rpm": 1, "machine_id": "\xff"}',
    ]
    assert decode_by_payload(spark, payloads) == dict.fromkeys(payloads, NULL_READING)


def test_decode_requires_exact_timestamp_format(spark):
    invalid_timestamps = [
        "2026-04-02T21:11:28",
        "2026-04-02 21:11:28.123",
        "2026-04-02 21:11:28+03:00",
        " 2026-04-02 21:11:28",
        "2026-4-2 21:11:28",
        "2026-04-02",
        "2026-02-30 00:00:00",
        "2026-04-02 24:00:00",
        "0000-01-01 00:00:00",
    ]
    payloads = [
        json.dumps({"timestamp": text}).encode()
        for text in [str(TIME), *invalid_timestamps]
    ]
    assert [row[3] for row in decode_by_payload(spark, payloads).values()] == [TIME] + [
        None
    ] * len(invalid_timestamps)


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(readings, min_size=25, max_size=25))
def test_encode_decode_round_trip(spark, rows):
    original = table(
        spark, f"n INT, {READING_SCHEMA}", [(n, *row) for n, row in enumerate(rows)]
    )
    payloads = encode(original, "n").toArrow()["payload"].to_pylist()
    keys = {tuple(json.loads(payload)) for payload in payloads}
    assert keys == {("machine_id", "rpm", "bearing_temperature", "timestamp")}
    assert decode_by_payload(spark, payloads) == dict(zip(payloads, rows))


def test_digitise_samples_truncates_clamps_and_preserves_nulls(spark):
    raw = [(2999.9, 89.9), (-0.9, 54.9), (inf, -inf), (1e300, 121.0), (None, nan)]
    samples = table(
        spark, SAMPLE_SCHEMA, [(n, "A", *values) for n, values in enumerate(raw)] * 2
    )
    assert collect_sorted_tuples(
        digitise_samples(samples), "sample_id", "rpm", "bearing_temperature"
    ) == [
        (0, 2999, 89),
        (1, 0, 55),
        (2, 5000, 55),
        (3, 5000, 120),
        (4, None, None),
    ]
