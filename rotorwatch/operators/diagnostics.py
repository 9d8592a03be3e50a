"""Pipeline diagnostics: message loss, schema drift, clock skew and sensor failures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotorwatch.functions.clock import (
    DAY,
    HOUR,
    MILLISECOND,
    SECOND,
    elapsed_units,
    event_date,
    floor_time,
)
from rotorwatch.functions.payloads import (
    READING_FIELDS,
    Field,
    FieldType,
    unwrap_json,
    parse_wrapped_json,
    decode_payload,
)
from rotorwatch.operators.quantiles import quantile, build_ranked_histogram
from rotorwatch.operators.series import ChunkedSeries, machine_series, nearest_non_null

# The regex captures a JSON string after its opening quote. Once every string is prefixed with "s",
# a value's first character identifies its type.
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
_TYPE_BY_OPENING = {
    "s": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive messages in each topic partition."""
    offset = F.col("topic_offset")
    previous_offset = F.col("previous.topic_offset")
    series = ChunkedSeries.of(messages, ["topic_partition"], ["topic_offset"]).before(
        previous=nearest_non_null(F.struct("topic_offset", "broker_time"))
    )
    return series.rows.filter(offset - 1 > previous_offset).select(
        "topic_partition",
        (previous_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - previous_offset - 1).alias("missing"),
        F.col("previous.broker_time").alias("time_before"),
        F.col("broker_time").alias("time_after"),
    )


def profile_payload_schemas(
    messages: DataFrame, fields: Sequence[Field] = READING_FIELDS
) -> DataFrame:
    """Return message counts and first and last seen times per top-level key and JSON type.

    "12" and 12 are identical when read as text, so all strings are prefixed before parsing.
    Messages are pre-aggregated by payload shape, which usually has low cardinality.
    """
    prefixed_json = F.regexp_replace(
        decode_payload(F.col("payload")), _JSON_STRING, '"s$1'
    )
    first_chars = F.transform(
        F.map_values("members"), lambda value: F.substring(value, 1, 1)
    )
    shape_counts = (
        messages.withColumn("members", prefixed_json)
        .withColumn("members", parse_wrapped_json(F.col("members")))
        .withColumn("members", unwrap_json(F.col("members")))
        .groupBy(F.map_keys("members").alias("key"), first_chars.alias("opening"))
        .agg(
            F.count("*").alias("messages"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
    )
    unreadable_field = F.struct(
        F.lit("").alias("field_name"), F.lit("unreadable").alias("json_type")
    )
    expected_fields = [
        f"{'number' if field.kind is FieldType.INTEGER else 'string'} {field.key}"
        for field in fields
    ]
    return (
        shape_counts.select(
            "*", F.inline(F.coalesce(_typed_fields(), F.array(unreadable_field)))
        )
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn(
            "expected",
            F.concat_ws(" ", "json_type", "field_name").isin(expected_fields),
        )
    )


def message_clock_skew() -> Column:
    """Return how far a message's `event_time` is ahead of its `broker_time`, in whole seconds."""
    return elapsed_units(floor_time(F.col("broker_time"), SECOND), F.col("event_time"))


def summarise_clock_skew(readings: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """Summarise clock skew (`event_time` minus `broker_time`, in seconds) per machine."""
    skews = readings.select("machine_id", message_clock_skew().alias("skew")).dropna()
    return (
        build_ranked_histogram(skews, ["machine_id"], "skew")
        .groupBy("machine_id")
        .agg(
            F.sum("frequency").alias("messages"),
            F.min("skew").alias("min_skew"),
            quantile("skew", 50).alias("median_skew"),
            F.max("skew").alias("max_skew"),
        )
        .withColumn("clock_wrong", F.abs("median_skew") > tolerance_seconds)
    )


def summarise_hourly_latency(log: DataFrame, target_ms: int = 5000) -> DataFrame:
    """Summarise reading counts, batch counts and sensor-to-log latency per processing hour."""
    event_time = F.col("event_time")
    processed_at = F.col("processed_at")
    processed_df = log.filter(processed_at.isNotNull()).withColumn(
        "hour_start", floor_time(processed_at, HOUR)
    )
    volume_stats = processed_df.groupBy("hour_start").agg(
        F.count("*").alias("readings"),
        F.count_distinct(processed_at).alias("batches"),
        F.count_if(processed_at < event_time).alias("clock_ahead"),
    )
    latency_ms = elapsed_units(event_time, processed_at, MILLISECOND)
    latencies = processed_df.filter(processed_at >= event_time).withColumn(
        "ms", latency_ms
    )
    on_time_count = F.sum(
        F.when(F.col("ms") < target_ms, F.col("frequency")).otherwise(0)
    )
    latency_stats = (
        build_ranked_histogram(latencies, ["hour_start"], "ms")
        .groupBy("hour_start")
        .agg(
            (on_time_count / F.sum("frequency")).alias("on_time_share"),
            quantile("ms", 50).alias("p50_ms"),
            quantile("ms", 99).alias("p99_ms"),
            F.max("ms").alias("max_ms"),
        )
    )
    return volume_stats.join(latency_stats, "hour_start", "left")


def find_reporting_gaps(log: DataFrame) -> DataFrame:
    """Find gaps of more than 24 hours between a machine's consecutive readings.

    Such gaps always span dates, so only the first and last timestamp of each date need sorting.
    """
    daily_bounds = log.groupBy("machine_id", event_date()).agg(
        F.min("event_time").alias("gap_end"), F.max("event_time").alias("last_time")
    )
    date_window = Window.partitionBy("machine_id").orderBy("event_date")
    start, end = F.col("gap_start"), F.col("gap_end")
    return (
        daily_bounds.select(
            "machine_id", F.lag("last_time").over(date_window).alias("gap_start"), end
        )
        .filter(end - start > F.lit(DAY))
        .withColumn("gap_seconds", elapsed_units(start, end))
    )


def find_stuck_runs(log: DataFrame, min_timestamps: int = 5) -> DataFrame:
    """Find runs of constant speed and temperature over at least `min_timestamps` distinct times."""
    if min_timestamps < 2:
        raise ValueError("a run needs at least two distinct times")
    event_time = F.col("event_time")
    previous = F.col("previous")
    run_start = F.col("first")
    value_cols = ["rpm", "bearing_temperature"]
    is_repeat = F.least(
        *(F.col(name).eqNullSafe(previous[name]) for name in value_cols)
    )
    repeated_df = (
        machine_series(log)
        .before(previous=nearest_non_null(F.struct(*value_cols, event_time)))
        .before(first=nearest_non_null(F.when(~is_repeat, F.struct("id", event_time))))
        .rows.filter(is_repeat)
    )
    return (
        repeated_df.groupBy(
            run_start["id"].alias("first_id"), "machine_id", *value_cols
        )
        .agg(
            F.min(run_start["event_time"]).alias("started_at"),
            F.max(event_time).alias("ended_at"),
            (F.count("*") + 1).alias("readings"),
            (F.count_if(event_time != previous["event_time"]) + 1).alias(
                "distinct_times"
            ),
        )
        .filter(F.col("distinct_times") >= min_timestamps)
    )


def _typed_fields() -> Column:
    """Return the field names and JSON types of a payload shape.

    The parser retains duplicate keys, so only the last occurrence of each is used.
    """

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice("key", index + 2, F.size("key")), entry["key"])

    def to_typed_field(entry: Column) -> Column:
        json_type = F.when(entry["opening"].isNull(), "null")
        for first_char, type_name in _TYPE_BY_OPENING.items():
            json_type = json_type.when(entry["opening"] == first_char, type_name)
        field_name = F.substr(entry["key"], F.lit(2)).alias("field_name")
        return F.struct(field_name, json_type.otherwise("number").alias("json_type"))

    return F.transform(
        F.filter(F.arrays_zip("key", "opening"), is_last_occurrence), to_typed_field
    )
