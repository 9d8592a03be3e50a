"""JSON wire format: message schemas per topic, with parsing and serialization helpers."""

import secrets
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from rotorwatch.functions.clock import format_time


class FieldType(Enum):
    """The type a JSON field is parsed as."""

    TEXT = "any non-null value, as text"
    INTEGER = "a JSON integer of 32 bits"
    TIME = "a string holding yyyy-MM-dd HH:mm:ss"


@dataclass(frozen=True)
class Field:
    """Mapping from a JSON key to a DataFrame column."""

    key: str
    column: str
    kind: FieldType


# Message schemas for the machine and vehicle topics.
READING_FIELDS = (
    Field("machine_id", "machine_id", FieldType.TEXT),
    Field("rpm", "rpm", FieldType.INTEGER),
    Field("bearing_temperature", "bearing_temperature", FieldType.INTEGER),
    Field("timestamp", "event_time", FieldType.TIME),
)
VEHICLE_FIELDS = (
    Field("arac_id", "vehicle_id", FieldType.TEXT),
    Field("hiz", "speed", FieldType.INTEGER),
    Field("motor_sicakligi", "engine_temperature", FieldType.INTEGER),
    Field("timestamp", "event_time", FieldType.TIME),
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# Randomly generated so that producers cannot predict it or include it in a payload.
SENTINEL_KEY = f"seal{secrets.token_hex(6)}"
_NESTED_VALUE_MARKER = f'null,"{SENTINEL_KEY}_":'

# Matches a string literal (preserved) or a digit run long enough to fail the whole parse.
_STRING_OR_LONG_DIGITS = r'("(?:[^"\\]++|\\.)*+")|(\d{300})\d++'
_MAX_NUMBER_LENGTH = 1000


def decode_payload(payload: Column) -> Column:
    """Decode the payload bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(payload.cast("string"))


def parse_wrapped_json(
    text: Column, field_types: Mapping[str, str] | None = None
) -> Column:
    """Parse `text` as a single JSON object. Use `unwrap_json` to extract the result.

    The object is parsed as a struct if `field_types` is given, otherwise as a map of strings.
    `from_json` ignores anything after the first value, so the text is wrapped in an array ending
    with a sentinel element to detect trailing content. The wrapper and the sentinel both use
    `SENTINEL_KEY`, so a payload cannot spoof the wrapper with its own array.
    """
    fields_ddl = "".join(
        f"`{key}`: {dtype}, " for key, dtype in (field_types or {}).items()
    )
    value_type = (
        "MAP<STRING, STRING>"
        if field_types is None
        else f"STRUCT<{fields_ddl}{SENTINEL_KEY}: STRING>"
    )
    truncated = F.regexp_replace(text, _STRING_OR_LONG_DIGITS, "$1$2")
    text = F.when(F.octet_length(text) > _MAX_NUMBER_LENGTH, truncated).otherwise(text)
    wrapped = F.concat(
        F.lit(f'{{"{SENTINEL_KEY}":['), text, F.lit(f',{{"{SENTINEL_KEY}":""}}]}}')
    )
    return F.from_json(
        wrapped,
        f"{SENTINEL_KEY} ARRAY<{value_type}>, fault STRING",
        _STRICT_JSON_OPTIONS,
    )


def unwrap_json(parsed: Column) -> Column:
    """Extract the object from `parse_wrapped_json`; null for malformed or non-object JSON."""
    items = parsed[SENTINEL_KEY]
    is_valid = (
        parsed["fault"].isNull()
        & (F.size(items) == 2)
        & F.get(items, 1)[SENTINEL_KEY].isNotNull()
    )
    return F.when(is_valid, F.get(items, 0))


def mask_nested_values(text: Column, keys: Sequence[str]) -> Column:
    """Set any of `keys` holding an object or array to null and move its value to a marker key."""

    def build_char_pattern(char: str) -> str:
        code_units = char.encode("utf-16-be").hex(" ", 2).split()
        escaped = "".join(rf"\\u(?i:{unit})" for unit in code_units)
        return rf"(?:\\?\x{{{ord(char):x}}}|{escaped})"

    key_pattern = "|".join("".join(map(build_char_pattern, key)) for key in keys)
    masked = F.regexp_replace(
        text, rf'"(?:{key_pattern})"\s*+:\s*+(?=[\[{{])', f"$0{_NESTED_VALUE_MARKER}"
    )
    return F.when(F.locate("{", text, 2) > 0, masked).otherwise(text)


def unmask_nested_values(value: Column) -> Column:
    """Remove the markers that `mask_nested_values` inserted into a value."""
    return F.replace(value, F.lit(_NESTED_VALUE_MARKER))


def serialize_json(fields: Sequence[Field] = READING_FIELDS) -> Column:
    """Serialize the row as a JSON object with keys in `fields` order, including nulls."""
    values = []
    for field in fields:
        value = F.col(field.column)
        values.append(
            (format_time(value) if field.kind is FieldType.TIME else value).alias(
                field.key
            )
        )
    return F.to_json(F.struct(*values), {"ignoreNullFields": "false"})
