"""Join a large DataFrame to a lookup table of any size, handling skewed join keys."""

import json
import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwatch.operators.skew import find_split_points, is_hot_key, key_hash

STREAM_SALTS = 8


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Add the non-key columns of `lookup` to `df` with a left or inner join on `join_keys`.

    The lookup is broadcast only if its measured size fits `spark.sql.autoBroadcastJoinThreshold`.
    Otherwise a shuffle join is used, with hot keys salted by a hash of the `salt_by` column.
    `condition` is an additional join predicate.
    """
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    if condition is not None:
        join_conditions.append(condition)

    if fits_broadcast(lookup):
        lookup = F.broadcast(lookup)
    else:
        num_salts = _salts_per_key(df, join_keys, salt_by)
        df = df.withColumn("_salt", F.pmod(F.hash(salt_by), num_salts))
        lookup = lookup.withColumn(
            "_lookup_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        join_conditions.append(F.col("_salt") == F.col("_lookup_salt"))
    joined = df.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how)
    return joined.drop("_salt", "_lookup_salt", *key_aliases.values())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame of scalar columns, uncompressed, fits the broadcast threshold."""
    threshold_bytes = _parse_byte_size(
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )
    if threshold_bytes < 0:
        return False
    variable_width_cols = [
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    fixed_bytes = F.lit(8 * (len(df.columns) + 1))
    row_bytes = sum(
        (F.coalesce(F.octet_length(name), F.lit(0)) for name in variable_width_cols),
        fixed_bytes,
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold_bytes


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def _salts_per_key(df: DataFrame, join_keys: Sequence[str], salt_by: str) -> Column:
    """Return the salt count per key. Streams cannot be sampled, so all their keys are salted."""
    if df.isStreaming:
        return F.lit(STREAM_SALTS)
    split_points = find_split_points(df, join_keys, [salt_by])
    split_counts_json = json.dumps(Counter(point.key_hash for point in split_points))
    split_counts = F.from_json(F.lit(split_counts_json), "MAP<STRING, INT>")
    return F.when(
        is_hot_key(join_keys, split_points),
        split_counts[key_hash(join_keys).cast("string")] + 1,
    ).otherwise(1)
