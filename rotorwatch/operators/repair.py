"""Repair producer errors: payloads rejected at ingestion and timestamps affected by clock skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.clock import SECOND, parse_time
from rotorwatch.functions.payloads import (
    unwrap_json,
    parse_wrapped_json,
    decode_payload,
)
from rotorwatch.operators.codec import flatten
from rotorwatch.operators.constraints import validate
from rotorwatch.operators.diagnostics import summarise_clock_skew, message_clock_skew
from rotorwatch.operators.joins import lookup_join
from rotorwatch.sources.workspace import materialise

_ARRAY_WRAPPER_PATTERN = r"(?s)\A\s*\[(.*)\]\s*\z"
_INTEGER_PART_PATTERN = r"\A(-?\d+)(\.\d+)?\z"
# Regex replacements that convert other timezone-naive timestamp formats to the wire format.
_TIME_REWRITES = {
    r"\A(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d:\d\d)(\.\d+)?\z": "$1 $2",
    r"\A(\d\d)\.(\d\d)\.(\d{4}) ": "$3-$2-$1 ",
}


def repair_messages(rejected: DataFrame) -> DataFrame:
    """Parse payloads leniently, adding the reading columns and any remaining rejection `reasons`.

    Accepts keys in any case, a single object wrapped in an array, quoted or fractional numbers,
    and timestamps with a "T" separator, fractional seconds or a day-first date. Nothing is
    imputed: missing values, timestamps with a time zone and epoch timestamps all remain null.
    """
    json_text = F.regexp_replace(
        decode_payload(F.col("payload")), _ARRAY_WRAPPER_PATTERN, "$1"
    )
    time_text = _get_field_ignore_case("timestamp")
    for pattern, replacement in _TIME_REWRITES.items():
        time_text = F.regexp_replace(time_text, pattern, replacement)
    reading_fields = {
        "machine_id": _get_field_ignore_case("machine_id"),
        "rpm": _parse_integer_part(_get_field_ignore_case("rpm")),
        "bearing_temperature": _parse_integer_part(
            _get_field_ignore_case("bearing_temperature")
        ),
        "event_time": parse_time(time_text),
    }
    parsed = rejected.withColumn("_members", parse_wrapped_json(json_text))
    with_entries = parsed.withColumn(
        "_members", F.map_entries(unwrap_json(F.col("_members")))
    )
    record = F.struct(*(value.alias(name) for name, value in reading_fields.items()))
    return validate(flatten(with_entries.withColumn("record", record).drop("_members")))


def correct_clock_skew(readings: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """Add `corrected_time`: `event_time` minus the median skew, for machines with a skewed clock.

    Using the machine's median rather than each message's `broker_time` keeps late readings in
    order. If the correction would move a timestamp further from the broker time, the clock is
    assumed to have been correct when it was sent, and the timestamp is left unchanged.
    """
    readings = materialise(readings)
    skewed_machines = summarise_clock_skew(readings, tolerance_seconds).filter(
        "clock_wrong"
    )
    skew_lookup = materialise(skewed_machines.select("machine_id", "median_skew"))
    median_skew = F.col("median_skew")
    offset = F.when(
        F.abs(message_clock_skew() - median_skew) < F.abs(message_clock_skew()),
        median_skew,
    ).otherwise(0)
    return lookup_join(readings, skew_lookup, ["machine_id"], "topic_offset").select(
        *readings.columns,
        offset.alias("clock_offset"),
        (F.col("event_time") - offset * F.lit(SECOND)).alias("corrected_time"),
    )


def _get_field_ignore_case(key: str) -> Column:
    matching_entries = F.filter("_members", lambda entry: F.lower(entry["key"]) == key)
    return F.try_element_at(matching_entries, F.lit(-1))["value"]


def _parse_integer_part(text: Column) -> Column:
    return F.regexp_extract(text, _INTEGER_PART_PATTERN, 1).try_cast("int")
