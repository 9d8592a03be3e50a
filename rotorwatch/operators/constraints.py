"""Log table constraints, enforced in Spark so that they apply to every storage backend."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.grading import NORMAL
from rotorwatch.operators.grading import with_processed_at

# Maximum string lengths in the log table, in characters.
MAX_ID_LENGTH = 50
MAX_LEVEL_LENGTH = 20

# Message ids bit-pack the partition and offset. Ids for imported rows start above that range.
OFFSET_BITS = 48
PARTITION_BITS = 14
FIRST_IMPORT_ID = 1 << (OFFSET_BITS + PARTITION_BITS)


def validate(df: DataFrame) -> DataFrame:
    """Add `reasons`: a comma-separated list of violated constraints, or null for a valid row."""
    violations = {
        "no_machine_id": F.col("machine_id").isNull(),
        "long_machine_id": F.char_length("machine_id") > MAX_ID_LENGTH,
        "no_rpm": F.col("rpm").isNull(),
        "no_temperature": F.col("bearing_temperature").isNull(),
        "no_event_time": F.col("event_time").isNull(),
    }
    if "anomaly_level" in df.columns:
        violations["long_level"] = F.char_length("anomaly_level") > MAX_LEVEL_LENGTH
    reasons = F.concat_ws(
        ",", *(F.when(condition, reason) for reason, condition in violations.items())
    )
    return df.withColumn("reasons", F.nullif(reasons, F.lit("")))


def accepted() -> Column:
    """Return a predicate matching rows that passed validation."""
    return F.col("reasons").isNull()


def with_defaults(df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add defaults for optional log columns missing from `df`. Existing nulls are preserved."""
    defaults = {
        "anomaly_level": F.lit(NORMAL),
        "alert_message": F.lit(None).cast("string"),
    }
    timestamped_df = df if "processed_at" in df.columns else with_processed_at(df, now)
    return timestamped_df.withColumns(
        {name: value for name, value in defaults.items() if name not in df.columns}
    )


def with_message_ids(messages: DataFrame) -> DataFrame:
    """Derive `id` from the topic partition and offset, so it is stable across replays and rebuilds.

    The query fails if either is too large to pack, since no fallback id is guaranteed to be unique.
    """
    partition = F.col("topic_partition")
    offset = F.col("topic_offset")
    in_range = (F.shiftright(partition, PARTITION_BITS) == 0) & (
        F.shiftright(offset, OFFSET_BITS) == 0
    )
    packed_id = F.shiftleft(partition, OFFSET_BITS).bitwiseOR(offset)
    error_message = F.format_string(
        "no id for partition %s, offset %s", partition, offset
    )
    return messages.withColumn(
        "id", F.when(in_range, packed_id).otherwise(F.raise_error(error_message))
    )


def with_fresh_ids(df: DataFrame, log: DataFrame) -> DataFrame:
    """Add an `id` that cannot collide with `log` or any future message. Ids may have gaps.

    The ids depend on row order within each task, so materialise the result before shuffling or
    reusing it.
    """
    max_id = log.agg(F.max("id")).first()[0] or 0
    first_id = max(max_id + 1, FIRST_IMPORT_ID)
    return df.withColumn("id", F.monotonically_increasing_id() + first_id)
