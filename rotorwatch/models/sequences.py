"""Recurrent model of normal speed and temperature changes between consecutive readings.

The model is an echo state network (Jaeger, 2001): a fixed random recurrent layer encodes recent
deltas, and a linear readout predicts the next one. The readout is a ridge regression whose
sufficient statistics are additive across partitions, so it is fitted to the whole log in one
distributed pass. Inputs are deltas, not absolute values, so it can also score unseen machines.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.functions.clock import to_micros
from rotorwatch.functions.measures import RPM_RANGE, TEMPERATURE_RANGE, in_sensor_range
from rotorwatch.operators.series import (
    ChunkedSeries,
    count,
    running_max,
    nearest_non_null,
)
from rotorwatch.session import register_module_by_value
from rotorwatch.sources.frames import create_small_df
from rotorwatch.sources.workspace import cached

register_module_by_value(__name__)

SEGMENT_LENGTH = 16
HIDDEN_UNITS = 32
# Typical delta between consecutive readings, in rpm and °C.
STEP_SCALE = (250.0, 3.0)
# A longer gap starts a new run, because the machine may restart at any speed.
MAX_GAP_MICROS = 300e6
MIN_SCORED_STEPS = 4
# Errors are clipped to this multiple of STEP_SCALE, so a sustained fault outweighs a single spike.
OUTLIER_ERROR_THRESHOLD = 4
# Window size and tighter error cap for a segment's peak: the max rolling MSE of either signal.
PEAK_STEPS = 10
PEAK_ERROR = 3
# A segment is erratic above this quantile of the training peaks, and frozen if this many
# consecutive deltas are zero.
ERRATIC_QUANTILE = 0.97
FROZEN_STEPS = 5

_MODEL_SCHEMA = (
    "weights ARRAY<ARRAY<DOUBLE>>, readout ARRAY<ARRAY<DOUBLE>>, erratic_score DOUBLE"
)


def assign_segments(
    readings: DataFrame, order_by: Sequence[str], is_due: Column | None = None
) -> DataFrame:
    """Split each machine's runs into segments of up to `SEGMENT_LENGTH` readings.

    Adds `stretch` (segment id) and `place` (index within the segment). The first row of a segment
    carries the previous reading as `lead_in`, so the delta across the boundary is not lost. Rows
    that fail `is_due` are only used as lead-ins.
    """
    position = F.col("position")
    index_in_segment = F.col("place")
    previous = nearest_non_null(F.struct("event_time", "rpm", "bearing_temperature"))
    gap_micros = F.abs(
        to_micros(F.col("event_time")) - to_micros(F.col("lead_in.event_time"))
    )
    run_start = F.when(gap_micros > MAX_GAP_MICROS, position)
    series = ChunkedSeries.of(readings, ["machine_id"], order_by)
    df = (
        series.before(position=count(is_due), lead_in=previous)
        .before(run=running_max(run_start))
        .rows
    )
    index_in_run = position - F.coalesce(run_start, "run", F.lit(0))
    df = df.withColumn("place", index_in_run % SEGMENT_LENGTH).withColumns(
        {
            "stretch": position - index_in_segment,
            "lead_in": F.when(index_in_segment == 0, F.col("lead_in")),
        }
    )
    return (df if is_due is None else df.filter(is_due)).drop("position", "run")


def aggregate_segments(segmented_df: DataFrame, id_col: str) -> DataFrame:
    """Return one row per segment, with its `lead_in` and sorted `readings`."""
    reading = F.struct("place", id_col, "event_time", "rpm", "bearing_temperature")
    return segmented_df.groupBy("machine_id", "stretch").agg(
        F.max("lead_in").alias("lead_in"),
        F.sort_array(F.collect_list(reading)).alias("readings"),
    )


@dataclass(frozen=True)
class SequenceModel:
    """Echo state network with fixed `weights`, a learned `readout` and a peak error threshold."""

    weights: np.ndarray
    readout: np.ndarray
    erratic_score: float

    @classmethod
    def train(cls, log: DataFrame, seed: int = 0, reg_param: float = 1.0) -> Self:
        """Fit the readout to all log readings within the sensor ranges."""
        weights = _init_recurrent_weights(seed)
        segmented_df = assign_segments(
            log.filter(in_sensor_range()), ["event_time", "id"]
        )
        segments = aggregate_segments(segmented_df, "id")
        with cached(segments.select(_flatten_signals().alias("signals"))) as signals:
            moments_df = (
                signals.mapInArrow(
                    lambda batches: _compute_partition_moments(batches, weights),
                    "cell LONG, value DOUBLE",
                )
                .groupBy("cell")
                .sum("value")
            )
            moments = np.zeros((HIDDEN_UNITS + 2, HIDDEN_UNITS + 2))
            for index, value in moments_df.collect():
                moments.flat[index] = value
            gram = moments[:HIDDEN_UNITS, :HIDDEN_UNITS]
            cross = moments[:HIDDEN_UNITS, HIDDEN_UNITS:]
            model = cls(
                weights,
                np.linalg.solve(gram + reg_param * np.eye(HIDDEN_UNITS), cross),
                np.inf,
            )
            errors = signals.select(model._errors(F.col("signals")).alias("errors"))
            peak = F.when(F.col("errors.steps") >= PEAK_STEPS, F.col("errors.peak"))
            threshold = errors.agg(F.percentile_approx(peak, ERRATIC_QUANTILE)).first()[
                0
            ]
        return model if threshold is None else replace(model, erratic_score=threshold)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        row = spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        return cls(np.array(row.weights), np.array(row.readout), row.erratic_score)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single-row Parquet table."""
        row = {
            "weights": self.weights.tolist(),
            "readout": self.readout.tolist(),
            "erratic_score": self.erratic_score,
        }
        create_small_df(spark, [row], _MODEL_SCHEMA).write.parquet(path)

    def rate(self, segments: DataFrame) -> DataFrame:
        """Add each segment's `score` (mean squared prediction error), `peak` and `verdict`."""
        verdict = (
            F.when(F.col("steps") < MIN_SCORED_STEPS, "too_short")
            .when(F.col("peak") > self.erratic_score, "erratic")
            .when(F.col("stands_still"), "frozen")
            .otherwise("normal")
        )
        scored_df = segments.withColumn(
            "errors", self._errors(_flatten_signals())
        ).select("*", "errors.*")
        return scored_df.withColumn("verdict", verdict).drop(
            "errors", "steps", "stands_still"
        )

    def _errors(self, signals: Column) -> Column:
        weights, readout = self.weights, self.readout

        @F.arrow_udf("score DOUBLE, peak DOUBLE, steps LONG, stands_still BOOLEAN")
        def score_batch(batch: pa.Array) -> pa.Array:
            states, deltas, is_valid = _unroll(batch, weights)
            errors = ((deltas - states @ readout) ** 2).clip(
                max=OUTLIER_ERROR_THRESHOLD**2
            ) * is_valid[..., None]
            step_counts = is_valid.sum(axis=1)
            is_unchanged = is_valid & ~deltas.any(axis=2)
            error_windows = sliding_window_view(
                errors.clip(max=PEAK_ERROR**2), PEAK_STEPS, 1
            )
            mse = errors.mean(axis=2).sum(axis=1) / step_counts.clip(1)
            metrics = {
                "score": pa.array(mse, mask=step_counts < MIN_SCORED_STEPS),
                "peak": error_windows.mean(axis=3).max(axis=(1, 2)),
                "steps": step_counts,
                "stands_still": sliding_window_view(is_unchanged, FROZEN_STEPS, 1)
                .all(axis=2)
                .any(axis=1),
            }
            return pa.record_batch(metrics).to_struct_array()

        return score_batch(signals)


def _flatten_signals() -> Column:
    """Flatten a segment's lead-in and readings into one array of speed, temperature and time.

    Missing readings become NaN, as do readings outside the sensor ranges, which are error codes.
    """

    def to_signal_array(reading: Column) -> Column:
        values = (
            reading["rpm"],
            reading["bearing_temperature"],
            to_micros(reading["event_time"]),
        )
        in_range = values[0].between(*RPM_RANGE) & values[1].between(*TEMPERATURE_RANGE)
        return F.array(*(F.when(in_range, value).otherwise(np.nan) for value in values))

    padding = F.array_repeat(F.lit(np.nan), 3 * (SEGMENT_LENGTH - F.size("readings")))
    return F.concat(
        to_signal_array(F.col("lead_in")),
        F.flatten(F.transform("readings", to_signal_array)),
        padding,
    )


def _init_recurrent_weights(seed: int) -> np.ndarray:
    """Return stacked recurrent and input weights, scaled so the effect of old inputs decays."""
    rng = np.random.default_rng(seed)
    recurrent = rng.normal(size=(HIDDEN_UNITS, HIDDEN_UNITS))
    recurrent *= 0.8 / np.abs(np.linalg.eigvals(recurrent)).max()
    return np.vstack([recurrent, rng.normal(scale=0.15, size=(2, HIDDEN_UNITS))])


def _unroll(
    signals: pa.Array, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the prior hidden state, scaled deltas and validity flag per segment and step."""
    raw_deltas = np.diff(
        signals.flatten().to_numpy().reshape(-1, SEGMENT_LENGTH + 1, 3), axis=1
    )
    is_valid = np.abs(raw_deltas[..., 2]) <= MAX_GAP_MICROS
    deltas = np.where(is_valid[..., None], raw_deltas[..., :2] / STEP_SCALE, 0)
    states = np.zeros((*is_valid.shape, HIDDEN_UNITS))
    for step in range(SEGMENT_LENGTH - 1):
        inputs = np.hstack([states[:, step], deltas[:, step]])
        states[:, step + 1] = np.tanh(inputs @ weights) * is_valid[:, step, None]
    return states, deltas, is_valid


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch], weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Sum the outer products of (hidden state, next delta) over a partition, excluding outliers."""
    moments = np.zeros((HIDDEN_UNITS + 2, HIDDEN_UNITS + 2))
    for batch in batches:
        states, deltas, is_valid = _unroll(batch["signals"], weights)
        is_inlier = is_valid & (np.abs(deltas).max(axis=2) <= OUTLIER_ERROR_THRESHOLD)
        examples = np.hstack([states[is_inlier], deltas[is_inlier]])
        moments += examples.T @ examples
    yield pa.record_batch({"cell": np.arange(moments.size), "value": moments.ravel()})
