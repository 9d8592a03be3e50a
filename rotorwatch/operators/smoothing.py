"""Exponentially weighted moving average (EWMA) per machine, computed with window sums.

With decay k = 1 - alpha, the smoothed value n rows after a known value s is

    k**n * (s + alpha * sum(x[j] / k**j for j in 1..n)).

To keep 1 / k**j from overflowing, the sum restarts in fixed-size blocks. A block's initial value
decays by a factor of 1e-100 by its end, far below double precision, so each block needs only the
previous block's local sum. Chunks of a hot key can be short, so their state is propagated exactly.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotorwatch.operators.series import CHUNK, ChunkedSeries

_MIN_DECAY_FACTOR = 1e-100


def with_ewma(
    df: DataFrame, input_col: str, output_col: str, alpha: float
) -> DataFrame:
    """Add `output_col`, the per-machine EWMA of `input_col` with smoothing factor `alpha`.

    Rows are ordered by `seq` and the first value seeds the average. `input_col` must not be null.
    """
    if not 0 < alpha < 1:
        raise ValueError("weight must lie strictly between 0 and 1")
    decay = F.lit(1 - alpha)
    block_size = math.ceil(math.log(_MIN_DECAY_FACTOR) / math.log(1 - alpha))

    series = ChunkedSeries.of(df, ["machine_id"], ["seq"])
    running_window = series.within_chunk.rowsBetween(Window.unboundedPreceding, 0)
    initial_value = F.first(F.col(input_col).cast("double")).over(running_window)
    if series.hot is not None:
        series = series.attach(
            _compute_chunk_initial_values(series, F.col(input_col), alpha)
        )
        initial_value = F.coalesce("_inherited", initial_value)

    # Sum deviations from the chunk's initial value so that it needs no decay term of its own.
    index = F.col("_index")
    block = F.floor(index / block_size)
    step = index % block_size + 1
    block_window = Window.partitionBy(CHUNK, "machine_id", block).orderBy("seq")
    scaled = (F.col(input_col) - F.col("_start")) * alpha / F.pow(decay, step)
    local_sum = F.pow(decay, step) * F.sum(scaled).over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    block_end = F.last(F.when(step == block_size, F.col("_own")), ignorenulls=True)
    prev_block_sum = block_end.over(
        series.within_chunk.rowsBetween(Window.unboundedPreceding, -1)
    )
    smoothed = (
        F.col("_start")
        + F.col("_own")
        + F.pow(decay, step) * F.coalesce(prev_block_sum, F.lit(0))
    )
    return (
        series.chunked.withColumns(
            {"_start": initial_value, "_index": F.count("*").over(running_window) - 1}
        )
        .withColumn("_own", local_sum)
        .select(*df.columns, smoothed.alias(output_col))
    )


def _compute_chunk_initial_values(
    series: ChunkedSeries, value: Column, alpha: float
) -> DataFrame:
    """Compute the initial EWMA value for each chunk of a hot key.

    Each chunk maps its initial value s to the final value `fade * s + gain`.
    """
    decay = F.lit(1 - alpha)
    age = (
        F.row_number().over(
            Window.partitionBy(CHUNK, "machine_id").orderBy(F.desc("seq"))
        )
        - 1
    )
    coefficients = (
        series.hot_rows.withColumn("_age", age)
        .groupBy("machine_id", CHUNK)
        .agg(
            F.min_by(value.cast("double"), "seq").alias("first"),
            F.pow(decay, F.count("*")).alias("fade"),
            F.sum(value * alpha * F.pow(decay, "_age")).alias("gain"),
        )
    )
    chunks = F.col("chunks")

    def append_final_value(acc: Column, chunk: Column) -> Column:
        return F.array_append(
            acc, chunk["fade"] * F.element_at(acc, -1) + chunk["gain"]
        )

    initial_values = F.aggregate(
        chunks, F.array(chunks[0]["first"]), append_final_value
    )
    return (
        coefficients.groupBy("machine_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct(CHUNK, "first", "fade", "gain"))
            ).alias("chunks")
        )
        .select(
            "machine_id", chunks[CHUNK].alias(CHUNK), initial_values.alias("_inherited")
        )
        .select("machine_id", F.inline(F.arrays_zip(CHUNK, "_inherited")))
        .dropna()
    )
