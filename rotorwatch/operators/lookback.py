"""Aggregate a machine's events in a lookback window before each anchor row, without a range join.

Time is divided into buckets of the window's length, so an anchor's window covers the start of its
own bucket and the end of the previous one. Each event emits two markers: one when it occurs, and
one a window length later when it expires. Within the anchor's bucket, the events in its window are
those that occurred before it plus those that expire after it. This takes two running aggregates
and is linear in the number of rows.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.clock import floor_time
from rotorwatch.operators.joins import lookup_join
from rotorwatch.operators.series import RunningAggregate, ChunkedSeries
from rotorwatch.sources.workspace import materialise


def aggregate_lookback_window(
    anchors: DataFrame,
    events: DataFrame,
    lookback: timedelta,
    row_id_col: str,
    aggregates: dict[str, RunningAggregate],
    new_rows: DataFrame | None = None,
    materialise_fn: Callable[[DataFrame], DataFrame] = materialise,
) -> DataFrame:
    """Add to each anchor row the `aggregates` of events in `[event_time - lookback, event_time)`.

    Both inputs need `machine_id`, a non-null `event_time`, and a `row_id_col` that breaks ties on
    those two columns. The aggregates must be order-independent. If `new_rows` is given, only
    anchors in the buckets those rows can affect are returned. `materialise_fn` persists an
    intermediate DataFrame that is read more than once.
    """
    event_time = F.col("event_time")
    bucket = floor_time(F.col("_at"), lookback).alias("_slot")
    bucket_keys = ["machine_id", "_slot"]
    values = F.struct(*(agg.value.alias(name) for name, agg in aggregates.items()))
    marker_times = F.posexplode(
        F.array(event_time, event_time + F.lit(lookback))
    ).alias("_expiry", "_at")
    event_markers = events.select(
        "machine_id", row_id_col, values.alias("_values"), marker_times
    )
    anchor_markers = anchors.withColumn("_at", event_time)
    target_markers = (
        anchor_markers
        if new_rows is None
        else new_rows.select("machine_id", marker_times)
    )
    timeline = anchor_markers.unionByName(
        event_markers, allowMissingColumns=True
    ).select("*", bucket, F.col("_expiry").isNotNull().alias("_is_event"))
    target_buckets = target_markers.select("machine_id", bucket).distinct()
    timeline = materialise_fn(
        lookup_join(timeline, target_buckets, bucket_keys, row_id_col, "inner")
    )

    def build_marker_aggregates(
        prefix: str, expiry_flag: int
    ) -> dict[str, RunningAggregate]:
        marker_values = F.when(F.col("_expiry") == expiry_flag, F.col("_values"))
        return {
            prefix + name: replace(agg, value=marker_values[name])
            for name, agg in aggregates.items()
        }

    series = ChunkedSeries.of(
        timeline, bucket_keys, ["_at", "_is_event", row_id_col]
    ).around(
        before=build_marker_aggregates("_happened_", 0),
        after=build_marker_aggregates("_expiring_", 1),
    )
    result_cols = (
        agg.combine(F.col(f"_happened_{name}"), F.col(f"_expiring_{name}")).alias(name)
        for name, agg in aggregates.items()
    )
    return series.rows.filter(~F.col("_is_event")).select(
        *anchors.columns, *result_cols
    )
