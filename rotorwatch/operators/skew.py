"""Detect hot keys that have too many rows for one task, and compute their split points.

Split points are derived from a sample. They affect only how work is distributed, never the results.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_CHUNK_ROWS_SETTING = "spark.rotorwatch.minChunkRows"
DEFAULT_MIN_CHUNK_ROWS = 10_000
CHUNKS_PER_PARTITION = 16
MAX_CHUNKS = 65_536
SAMPLES_PER_CHUNK = 32

SPLIT_POINT_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class SplitPoint(NamedTuple):
    """The start of a new chunk of a hot key; `place` holds the hash and order values as JSON."""

    key_hash: int
    rank: int
    place: str


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns. Collisions are harmless: colliding keys just share split points."""
    return F.expr(_hash_sql(keys)).alias("key_hash")


def find_split_points(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> list[SplitPoint]:
    """Return sorted split points that limit each chunk to a small fraction of a shuffle partition.

    Keys smaller than one chunk are not split. Regardless of the size of `df`, the sample has about
    `SAMPLES_PER_CHUNK` rows per chunk, and there are at most about `MAX_CHUNKS` split points.
    """
    conf = df.sparkSession.conf
    num_chunks = min(
        CHUNKS_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions")), MAX_CHUNKS
    )
    min_chunk_rows = int(conf.get(MIN_CHUNK_ROWS_SETTING, str(DEFAULT_MIN_CHUNK_ROWS)))
    row_count = df.count()
    if row_count <= min_chunk_rows:
        return []
    rows_per_chunk = max(row_count // num_chunks, min_chunk_rows)
    stride = min(SAMPLES_PER_CHUNK, rows_per_chunk)

    sample = df.select(key_hash(keys), *order_cols).sample(
        stride / rows_per_chunk, seed=0
    )
    rank = F.row_number().over(Window.partitionBy("key_hash").orderBy(*order_cols))
    split_rows = sample.withColumn("_rank", rank).filter(F.col("_rank") % stride == 0)
    sort_key_json = F.to_json(
        F.struct("key_hash", *order_cols), SPLIT_POINT_JSON_OPTIONS
    )
    return sorted(
        SplitPoint(*row)
        for row in split_rows.select("key_hash", "_rank", sort_key_json).collect()
    )


def is_hot_key(keys: Sequence[str], split_points: Sequence[SplitPoint]) -> Column:
    """Return a predicate that is true when the row's key has a split point.

    It is built as a SQL string so that thousands of hashes reach the JVM in a single call.
    """
    hashes = ", ".join(
        f"{hash_value}L"
        for hash_value in sorted({point.key_hash for point in split_points})
    )
    return F.expr(f"{_hash_sql(keys)} IN ({hashes})") if split_points else F.lit(False)


def _hash_sql(keys: Sequence[str]) -> str:
    columns = "".join(f", `{key}`" for key in keys)
    return f"xxhash64(0{columns})"  # The constant puts all rows in one group when `keys` is empty.
