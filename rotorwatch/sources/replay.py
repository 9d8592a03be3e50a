"""Replay a stored table as a stream to backfill or test a streaming job.

Rows are staged in slices, which are published to a source directory one at a time. After each
slice, a stream over that directory is yielded; process it fully before advancing the iterator.
Each slice then forms one micro-batch regardless of its file count, and ordering does not depend
on file modification times.
"""

import json
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwatch.operators.series import with_row_index
from rotorwatch.sources import files
from rotorwatch.sources.workspace import generate_scratch_path

MIN_SLICES = 3
ROWS_PER_CORE_AND_SLICE = 5_000_000
SAMPLES_PER_SLICE = 200
MIN_MESSAGES_PER_FILE = 4000


def replay(
    df: DataFrame, order_col: str, min_slices: int = MIN_SLICES
) -> Iterator[DataFrame]:
    """Replay all rows in roughly equal slices, in ascending order of `order_col`."""
    return _deliver(
        df.withColumn(
            "slice",
            slice_index(order_col, compute_slice_boundaries(df, order_col, min_slices)),
        )
    )


def replay_batches(
    archive_df: DataFrame, max_per_batch: int | None = None
) -> Iterator[DataFrame]:
    """Replay archived messages from the earliest offsets, at most `max_per_batch` at a time.

    Each batch covers roughly the same fraction of every partition's offset range. By default, a
    small backlog is split into `MIN_SLICES` batches.
    """
    partition = F.col("topic_partition")
    offset = F.col("topic_offset")
    stats = (
        archive_df.groupBy(partition)
        .agg(F.count("*"), F.min(offset), F.max(offset))
        .collect()
    )
    row_count = sum(row[1] for row in stats)
    cores = archive_df.sparkSession.sparkContext.defaultParallelism
    batch_size = (
        max_per_batch
        or min(-(-row_count // MIN_SLICES), cores * ROWS_PER_CORE_AND_SLICE)
        or 1
    )

    bounds_json = F.lit(json.dumps({row[0]: row[2:] for row in stats}))
    bounds = F.from_json(bounds_json, "MAP<STRING, ARRAY<LONG>>")[
        partition.cast("string")
    ]
    progress_df = archive_df.withColumn(
        "share", (offset - bounds[0]) / (bounds[1] - bounds[0] + 1)
    )
    ranked_df = with_row_index(
        progress_df, ["share", "topic_partition", "topic_offset"], "turn"
    )
    sliced_df = ranked_df.select(
        *archive_df.columns, F.expr(f"turn DIV {batch_size}").alias("slice")
    )
    return _deliver(sliced_df, max(-(-batch_size // cores), MIN_MESSAGES_PER_FILE))


def compute_slice_boundaries(
    df: DataFrame, order_col: str, min_slices: int = MIN_SLICES
) -> list[Column]:
    """Estimate inclusive upper bounds on `order_col` that split `df` into roughly equal slices.

    `order_col` must be non-null. More than `min_slices` slices are used if each would otherwise
    be too large for one batch.
    """
    row_count = max(df.count(), 1)
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_slices = max(min_slices, row_count // (cores * ROWS_PER_CORE_AND_SLICE) + 1)
    sample_df = df.sample(min(SAMPLES_PER_SLICE * num_slices / row_count, 1.0), seed=0)
    sample = sample_df.agg(
        F.sort_array(F.collect_list(order_col)).cast("array<string>")
    ).first()[0]
    quantiles = (
        sample[len(sample) * i // num_slices] for i in range(1, num_slices) if sample
    )
    return [
        F.lit(value).cast(df.schema[order_col].dataType)
        for value in dict.fromkeys(quantiles)
    ]


def slice_index(order_col: str, boundaries: list[Column]) -> Column:
    """Return the zero-based slice index of each row."""
    cases = (
        F.when(F.col(order_col) <= boundary, i) for i, boundary in enumerate(boundaries)
    )
    return F.coalesce(*cases, F.lit(len(boundaries)))


def _deliver(sliced_df: DataFrame, rows_per_file: int = 0) -> Iterator[DataFrame]:
    spark = sliced_df.sparkSession
    df = sliced_df.drop("slice")
    path = generate_scratch_path(spark, "replay")
    sliced_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "slice"
    ).parquet(path)
    slice_dirs = (
        name for name in files.children(spark, path) if name.startswith("slice=")
    )
    slice_ids = sorted(int(name.removeprefix("slice=")) for name in slice_dirs)
    if not slice_ids:
        df.write.parquet(f"{path}/slice=0")
    for slice_id in slice_ids or [0]:
        files.rename(spark, f"{path}/slice={slice_id}", f"{path}/delivered-{slice_id}")
        yield spark.readStream.schema(df.schema).parquet(f"{path}/delivered-*")
