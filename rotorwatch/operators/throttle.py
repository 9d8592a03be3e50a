"""Suppress alerts within a quiet period of the last one sent for the same machine and level.

Whether an alert is sent depends on the last one sent. Window functions cannot express that
recurrence, so it is evaluated per chunk with NumPy. To process the chunks of a hot key in parallel,
each chunk first computes its outcome for every alert that could be the first one it sends. These
candidate outcomes stay distributed. Each points to one outcome of a later chunk, and pointer
doubling resolves which of them actually occur.
"""

from collections.abc import Iterator
from datetime import timedelta
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.clock import from_micros, to_micros
from rotorwatch.operators.series import CHUNK, ChunkedSeries
from rotorwatch.schemas import MIN_SEQ
from rotorwatch.session import register_module_by_value
from rotorwatch.sources.frames import create_small_df
from rotorwatch.sources.workspace import materialise, scratch_folder

register_module_by_value(__name__)

KEYS = ["machine_id", "anomaly_level"]
STATE_SCHEMA = (
    "machine_id STRING, anomaly_level STRING, event_time TIMESTAMP_NTZ, held BIGINT"
)

_STEP_COLUMNS = [*KEYS, CHUNK, "seq", "micros", "held", "is_new"]
_STEP_SCHEMA = (
    f"machine_id STRING, anomaly_level STRING, {CHUNK} INT, seq BIGINT, micros BIGINT, "
    "held BIGINT, is_new BOOLEAN"
)
_OUTCOME_SCHEMA = "node LONG, chunk LONG, opens BOOLEAN, micros LONG, end_micros LONG, end_held LONG, target LONG"


def throttle(alerts: DataFrame, state: DataFrame, quiet_period: timedelta) -> DataFrame:
    """Throttle `alerts` in `seq` order per machine and level, resuming from `state`.

    Returns `seq` and the `STATE_SCHEMA` columns for every row of both inputs: `event_time` is the
    time of the last alert sent as of that row, and `held` counts the alerts suppressed since.
    `sent` flags the alerts to send now, and `held_before` counts those suppressed before each.
    The last row for each key is its next state.
    """
    span = quiet_period // timedelta(microseconds=1)
    if span <= 0:
        raise ValueError("the quiet period must be positive")
    new_alerts = alerts.select(*KEYS, "seq", "event_time", F.lit(0).alias("held"))
    rows = (
        state.withColumns({"seq": F.lit(MIN_SEQ), "is_new": F.lit(False)})
        .unionByName(new_alerts.withColumn("is_new", F.lit(True)))
        .withColumn("micros", to_micros(F.col("event_time")))
    )
    series = ChunkedSeries.of(rows, KEYS, ["seq"]).transform(
        lambda df: df.select(*_STEP_COLUMNS)
    )
    steps = series.chunked
    if series.hot is not None:
        steps = steps.unionByName(_compute_chunk_initial_states(series, span))
    return (
        steps.withColumn("opens", F.row_number().over(series.within_chunk) == 1)
        .sortWithinPartitions(CHUNK, *KEYS, "seq")
        .mapInPandas(
            lambda batches: _throttle_partition(batches, span),
            f"{_STEP_SCHEMA}, held_before BIGINT",
        )
        .where(F.col("is_new").isNotNull())
        .select(
            *KEYS,
            "seq",
            from_micros(F.col("micros")).alias("event_time"),
            "held",
            (F.col("is_new") & (F.col("held") == 0)).alias("sent"),
            "held_before",
        )
    )


def _compute_chunk_initial_states(series: ChunkedSeries, span: int) -> DataFrame:
    """Compute the initial state of each chunk of a hot key, except its first chunk.

    Each state row sorts first in its chunk and has a null `is_new`. The driver collects one summary
    and at most one outcome per chunk, so their number is bounded by the chunk split points.
    """
    chunks = series.hot_rows.groupBy(*KEYS, CHUNK)
    spark = series.chunked.sparkSession
    aggregated = chunks.agg(F.min("micros"), F.max("micros"), F.count("*"))
    chunk_stats = aggregated.toDF(*KEYS, CHUNK, "low", "high", "rows").toArrow()
    chunk_stats = chunk_stats.to_pandas().sort_values(CHUNK, ignore_index=True)
    with scratch_folder(spark) as scratch_dir:
        outcomes = chunks.applyInPandas(
            lambda chunk: _compute_candidate_outcomes(chunk, chunk_stats, span),
            _OUTCOME_SCHEMA,
        )
        end_states = _resolve_chunk_end_states(
            materialise(outcomes, f"{scratch_dir}/outcomes"), span, scratch_dir
        )

    states, state_by_key = [], {}
    for chunk_id, chunk in chunk_stats.to_dict("index").items():
        key = tuple(chunk[name] for name in KEYS)
        micros, suppressed_count = state_by_key.get(key, (None, 0))
        if micros is not None:
            states.append(
                chunk | {"seq": MIN_SEQ, "micros": micros, "held": suppressed_count}
            )
        state_by_key[key] = end_states.get(
            chunk_id, (micros, suppressed_count + chunk["rows"])
        )
    return create_small_df(spark, states, _STEP_SCHEMA)


def _resolve_chunk_end_states(
    outcomes: DataFrame, span: int, scratch_dir: str
) -> dict[int, tuple[int, int]]:
    """Map each chunk that sends an alert to its last sent time and the count suppressed since."""
    sources = outcomes.where("target IS NOT NULL")
    chunk_pairs = sources.select(
        F.col("chunk").alias("asker"), F.col("target").alias("chunk")
    ).distinct()
    candidates = outcomes.join(chunk_pairs, "chunk").select(
        "asker", "chunk", "node", "micros"
    )
    jumps = (
        sources.groupBy("chunk", "target")
        .cogroup(
            candidates.toDF("asker", "asked", "next", "time").groupBy("asker", "asked")
        )
        .applyInPandas(
            lambda left, right: _build_jump_pointers(left, right, span),
            "node LONG, next LONG",
        )
    )
    reached, prev_count = outcomes.where("opens").select("node"), 0
    for step in count():
        jumps = materialise(jumps, f"{scratch_dir}/jumps-{step}")
        successors = jumps.join(reached, "node", "left_semi").select("next")
        nodes = [{"node": node} for (node,) in reached.union(successors).collect()]
        reached = F.broadcast(
            create_small_df(outcomes.sparkSession, nodes, "node LONG")
        )
        if len(nodes) == prev_count or len(nodes) < 2 << step:
            break
        prev_count = len(nodes)
        jumps = jumps.join(jumps.toDF("next", "beyond"), "next").select(
            "node", "beyond"
        )
        jumps = jumps.withColumnRenamed("beyond", "next")
    end_states = outcomes.join(reached, "node", "left_semi").collect()
    return {row.chunk: (row.end_micros, row.end_held) for row in end_states}


def _throttle_partition(
    batches: Iterator[pd.DataFrame], span: int
) -> Iterator[pd.DataFrame]:
    carryover = []
    for batch in filter(len, batches):
        rows = pd.concat([*carryover, batch], ignore_index=True)
        times = rows["micros"].to_numpy()
        is_chunk_start = rows["opens"].to_numpy()
        size = len(rows)
        next_chunk_start = np.append(np.flatnonzero(is_chunk_start), size)[
            np.cumsum(is_chunk_start)
        ]
        jumps = np.append(
            np.minimum(_find_next_row_beyond_span(times, span), next_chunk_start), size
        )
        sent = np.arange(size + 1) == 0
        for _ in range(size.bit_length()):
            sent[jumps[sent]] = True
            jumps = jumps[jumps]

        last_sent = np.maximum.accumulate(np.arange(size) * sent[:-1])
        suppressed_counts = (
            rows["held"].to_numpy()[last_sent] + np.arange(size) - last_sent
        )
        rows = rows.assign(
            micros=times[last_sent],
            held=suppressed_counts,
            held_before=np.roll(suppressed_counts, 1) * ~is_chunk_start,
        )
        yield rows[len(carryover) :].drop(columns="opens")
        carryover = [rows.tail(1).assign(opens=True)]


def _compute_candidate_outcomes(
    chunk: pd.DataFrame, chunk_stats: pd.DataFrame, span: int
) -> pd.DataFrame:
    """Compute the end state and next sending chunk for each row that could be sent first.

    Such a row is the first that is not within `span` of the initial state's time. It must therefore
    widen the time range of the preceding rows, and that range must be less than `2 * span`.
    """
    chunk = chunk.sort_values("seq")
    times = chunk["micros"].to_numpy()
    size = len(chunk)
    next_sent = _find_next_row_beyond_span(times, span)
    last_sent = np.where(next_sent < size, next_sent, np.arange(size))
    for _ in range(size.bit_length()):
        last_sent = last_sent[last_sent]
    time_range = np.maximum.accumulate(times) - np.minimum.accumulate(times)
    prev_time_range = np.concatenate([[-1], time_range[:-1]])
    candidates = np.flatnonzero(
        (time_range > prev_time_range) & (prev_time_range < 2 * span)
    )

    key_chunks = chunk_stats[(chunk_stats[KEYS] == chunk[KEYS].iloc[0]).all(axis=1)]
    position = key_chunks[CHUNK].searchsorted(chunk[CHUNK].iloc[0])
    chunk_id = key_chunks.index[position]
    later_chunks = key_chunks[position + 1 :]
    end_indices = last_sent[candidates]
    targets = _find_first_range_beyond_span(
        later_chunks["low"].to_numpy(),
        later_chunks["high"].to_numpy(),
        times[end_indices],
        span,
    )
    return pd.DataFrame(
        {
            "node": (chunk_id << 32) + candidates,
            "chunk": chunk_id,
            "opens": (position == 0) & (candidates == 0),
            "micros": times[candidates],
            "end_micros": times[end_indices],
            "end_held": chunk["held"].to_numpy()[end_indices] + size - 1 - end_indices,
            "target": pd.array([*later_chunks.index, None], "Int64")[targets],
        }
    )


def _build_jump_pointers(
    sources: pd.DataFrame, candidates: pd.DataFrame, span: int
) -> pd.DataFrame:
    candidates = candidates.sort_values("next")
    times = candidates["time"].to_numpy()
    indices = _find_first_range_beyond_span(
        times, times, sources["end_micros"].to_numpy(), span
    )
    return pd.DataFrame(
        {"node": sources["node"], "next": candidates["next"].to_numpy()[indices]}
    )


def _find_first_range_beyond_span(
    lows: np.ndarray, highs: np.ndarray, times: np.ndarray, span: int
) -> np.ndarray:
    """For each time, find the first range extending at least `span` away; `len(lows)` if none."""
    first_ahead = np.searchsorted(np.maximum.accumulate(highs), times + span)
    return np.minimum(
        first_ahead, np.searchsorted(np.maximum.accumulate(-lows), span - times)
    )


def _find_next_row_beyond_span(times: np.ndarray, span: int) -> np.ndarray:
    """For each row, find the index of the next row at least `span` away; `len(times)` if none."""
    size = len(times)
    sparse_table = [
        (times, times)
    ]  # Min and max of the 1, 2, 4, ... rows starting at each row
    for level in range(size.bit_length() - 1):
        (low, high), shifted = sparse_table[-1], np.minimum(
            np.arange(size) + (1 << level), size - 1
        )
        sparse_table.append(
            (np.minimum(low, low[shifted]), np.maximum(high, high[shifted]))
        )
    next_indices = np.arange(1, size + 1)
    for level, (low, high) in reversed(list(enumerate(sparse_table))):
        idx = np.minimum(next_indices, size - 1)
        next_indices += ((high[idx] - times < span) & (times - low[idx] < span)) * (
            1 << level
        )
    return np.minimum(next_indices, size)
