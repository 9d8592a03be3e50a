"""Exact deduplication by sorting on content.

The normalised bytes are range-partitioned. Spark's external sort then makes equal texts adjacent,
and each is compared in full with its neighbour. The range bounds (splitters) hold a text prefix,
with digest and id as tie-breakers, so they stay small and can spread even a huge duplicate group
over many partitions. Runs that cross partition boundaries are merged later, again on full texts.

The splitters come from rows sampled before normalisation: `repartitionByRange` would normalise
and hash the whole corpus a second time to choose them. They only affect load balancing.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotorwatch.llm.arrays import blocks, release_memory
from rotorwatch.llm.corpus import select_chosen_rows, stored, text_hash, select_texts

SPLITTER_BYTES = 64
RANGE_BYTES = 64 << 20

KeepPolicy = Literal["smallest", "largest"]

_LEAST_DRAWS = 10_000
_DRAWS_PER_PARTITION = 50
_LEAST_DRAWS_PER_RANGE = 16

_RANGED = "doc_id LONG, text_hash LONG, content BINARY, head BINARY, text_sha256 STRING, range INT"
_MARKED = "doc_id LONG, text_hash LONG, text_sha256 STRING, run LONG, leads BOOLEAN, edge BINARY"


def exact_duplicates(docs: DataFrame, keep: KeepPolicy = "smallest") -> DataFrame:
    """Group texts that are identical after ASCII lowercasing.

    For every row, returns `doc_id`, `keep_id` (the smallest or largest id in its group),
    `group_size`, `kept`, `text_sha256` of the normalised text, and `text_hash`. Null and empty
    texts form one group. Exactly one row per group is `kept`, even if that row is duplicated. A
    row with a null id is kept only if every id in its group is null.
    """
    id_order = {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}[keep](
        "doc_id"
    )
    splitters = _compute_range_bounds(docs, keep)
    marked_df = stored(
        _assign_ranges(docs, keep, splitters)
        .repartitionById(len(splitters) + 1, "range")
        .sortWithinPartitions("head", "text_sha256", "content", id_order, "text_hash")
        .mapInArrow(_mark_runs, _MARKED)
    )
    doc_rows = marked_df.filter("leads IS NOT NULL")
    first_run = F.min("run").over(Window.partitionBy("edge"))
    boundary_runs = marked_df.filter("leads IS NULL").select(
        "run", first_run.alias("first_run")
    )

    group_window = Window.partitionBy(F.coalesce("first_run", "run"))
    runs = (
        doc_rows.groupBy("run")
        .agg(F.count("*").alias("size"), F.max_by("doc_id", "leads").alias("leader"))
        .join(boundary_runs, "run", "left")
        .select(
            "run",
            F.min_by("leader", "run").over(group_window).alias("keep_id"),
            F.sum("size").over(group_window).alias("group_size"),
            (F.min("run").over(group_window) == F.col("run")).alias("opens_group"),
        )
    )
    is_kept = (F.col("leads") & F.col("opens_group")).alias("kept")
    return doc_rows.join(runs, "run").select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256", "text_hash"
    )


def drop_exact_duplicates(docs: DataFrame, keep: KeepPolicy = "smallest") -> DataFrame:
    """Deduplicate `docs` to one row per `exact_duplicates` group, preserving all columns."""
    return select_chosen_rows(docs, exact_duplicates(docs, keep).filter("kept"))


def _compute_range_bounds(docs: DataFrame, keep: KeepPolicy) -> list[tuple]:
    """Compute bounds for one range per shuffle partition, or more to fit `RANGE_BYTES`."""
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = max(_LEAST_DRAWS, _DRAWS_PER_PARTITION * num_partitions)
    fraction = sample_size / max(docs.count(), sample_size)
    sample = _assign_ranges(docs.sample(fraction, seed=1), keep, [])
    sample = (
        sample.withColumn("size", F.length("content"))
        .drop("content")
        .toArrow()
        .to_pydict()
    )
    keys = sorted(_sort_keys(sample, keep))
    num_ranges = max(
        num_partitions, int(sum(sample["size"]) / fraction) // RANGE_BYTES + 1
    )
    num_ranges = min(num_ranges, len(keys) // _LEAST_DRAWS_PER_RANGE + 1)
    return [keys[len(keys) * i // num_ranges] for i in range(1, num_ranges)]


def _assign_ranges(
    docs: DataFrame, keep: KeepPolicy, splitters: list[tuple]
) -> DataFrame:
    return select_texts(docs, text_hash()).mapInArrow(
        partial(_normalise, keep, splitters), _RANGED
    )


def _normalise(
    keep: KeepPolicy, splitters: list[tuple], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        content = pc.ascii_lower(block["text"]).cast(pa.binary())
        texts, id_columns = content.to_pylist(), block.select(["doc_id", "text_hash"])
        derived = {
            "head": [text[:SPLITTER_BYTES] for text in texts],
            "text_sha256": [sha256(text).hexdigest() for text in texts],
        }
        keys = _sort_keys(id_columns.to_pydict() | derived, keep)
        range_ids = pa.array([bisect_left(splitters, key) for key in keys], pa.int32())
        passthrough = dict(zip(id_columns.column_names, id_columns.columns))
        yield pa.record_batch(
            passthrough | {"content": content} | derived | {"range": range_ids}
        )


def _sort_keys(columns: dict[str, list], keep: KeepPolicy) -> Iterator[tuple]:
    """Build range-partitioning keys consistent with the sort order within partitions."""
    sign = 1 if keep == "smallest" else -1
    ranks = (
        float("inf") if doc_id is None else sign * doc_id
        for doc_id in columns["doc_id"]
    )
    return zip(columns["head"], columns["text_sha256"], ranks, columns["text_hash"])


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign ids to runs of equal texts in a sorted partition; add rows for its boundary runs."""
    run_id = TaskContext.get().partitionId() << 33
    boundary_texts, prev_text = {}, None
    for batch in filter(len, batches):
        content = batch["content"]
        differs = pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        is_run_start = np.concatenate([[content[0].as_py() != prev_text], differs])
        run_ids = run_id + np.cumsum(is_run_start)
        boundary_texts = boundary_texts or {int(run_ids[0]): content[0].as_py()}
        run_id, prev_text = int(run_ids[-1]), content[-1].as_py()
        run_columns = {
            "run": run_ids,
            "leads": is_run_start,
            "edge": pa.nulls(len(batch), pa.binary()),
        }
        passthrough = {
            name: batch[name] for name in ("doc_id", "text_hash", "text_sha256")
        }
        yield (marked_batch := pa.record_batch(passthrough | run_columns))
    if boundary_texts:
        boundary_rows = [
            {"run": run, "edge": text}
            for run, text in (boundary_texts | {run_id: prev_text}).items()
        ]
        yield pa.RecordBatch.from_pylist(boundary_rows, marked_batch.schema)
    release_memory()
