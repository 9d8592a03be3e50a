"""Encode measurements as messages and decode messages into columns.

Decoding needs no shuffle or Python UDF, and works on both batch and streaming input.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.clock import parse_time
from rotorwatch.functions.measures import RPM_RANGE, TEMPERATURE_RANGE, digitise
from rotorwatch.functions.payloads import (
    READING_FIELDS,
    Field,
    FieldType,
    unmask_nested_values,
    unwrap_json,
    serialize_json,
    parse_wrapped_json,
    decode_payload,
    mask_nested_values,
)


def digitise_samples(samples: DataFrame) -> DataFrame:
    """Convert samples to integer readings within the sensor ranges and drop duplicates."""
    return samples.select(
        "sample_id",
        "machine_id",
        digitise(F.col("rpm"), RPM_RANGE).alias("rpm"),
        digitise(F.col("bearing_temperature"), TEMPERATURE_RANGE).alias(
            "bearing_temperature"
        ),
        F.col("sampled_at").alias("event_time"),
    ).distinct()


def encode(
    df: DataFrame, key_col: str, fields: Sequence[Field] = READING_FIELDS
) -> DataFrame:
    """Encode each row as a message with a `msg_key` and a JSON `payload`.

    A unique `key_col` spreads a high-volume machine across all topic partitions and lets consumers
    detect duplicate messages.
    """
    return df.select(
        F.col(key_col).cast("string").cast("binary").alias("msg_key"),
        serialize_json(fields).cast("binary").alias("payload"),
    )


def decode(messages: DataFrame, fields: Sequence[Field] = READING_FIELDS) -> DataFrame:
    """Add one column per field. Missing or invalid fields are null; bad payloads never raise."""
    return flatten(parse_records(messages, fields))


def parse_records(
    messages: DataFrame, fields: Sequence[Field] = READING_FIELDS
) -> DataFrame:
    """Parse the payload into a `record` struct, or null if it is not a single JSON object.

    Integers are parsed as variants and validated afterwards. Nested values are masked because
    variant parsing may reject them. The parser therefore never fails on a field, so invalid fields
    can be distinguished from malformed messages, and a duplicate key takes its last value even if
    that value is invalid.
    """
    integer_keys = [field.key for field in fields if field.kind is FieldType.INTEGER]
    field_types = {
        field.key: "VARIANT" if field.key in integer_keys else "STRING"
        for field in fields
    }
    record = F.col("record")
    values = (
        _validate_field(record[field.key], field.kind).alias(field.column)
        for field in fields
    )
    return (
        messages.withColumn("record", decode_payload(F.col("payload")))
        .withColumn("record", mask_nested_values(record, integer_keys))
        .withColumn("record", parse_wrapped_json(record, field_types))
        .withColumn("record", unwrap_json(record))
        .withColumn("record", F.when(record.isNotNull(), F.struct(*values)))
    )


def flatten(records: DataFrame) -> DataFrame:
    """Expand the `record` struct into top-level columns.

    Using a generator blocks predicate pushdown on the fields, which would repeat the parsing.
    """
    return records.select("*", F.inline(F.array("record"))).drop("record")


def _validate_field(value: Column, field_type: FieldType) -> Column:
    if field_type is FieldType.INTEGER:
        return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("int"))
    return (
        parse_time(value)
        if field_type is FieldType.TIME
        else unmask_nested_values(value)
    )
