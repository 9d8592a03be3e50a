"""Historical readings, clustered so a batch can efficiently look them up by hour and machine."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.functions.clock import (
    EPOCH,
    HOUR,
    elapsed_units,
    event_date,
    floor_time,
    timestamp_ntz_literal,
)
from rotorwatch.sources.compaction import CompactableTable

MACHINE_BUCKETS = 64


class HistoryTable(CompactableTable):
    """A table clustered by `cell`, a key combining the `event_time` hour and `machine_id` bucket.

    Lookups filter on this key, so Parquet statistics can skip non-matching files and pages.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, f"{schema}, cell BIGINT", "event_time")
        self.file_order = ["cell"]

    def write(self, df: DataFrame, load: str) -> None:
        super().write(
            df.withColumn("cell", _cluster_key()).sortWithinPartitions(
                event_date(), "cell"
            ),
            load,
        )

    def read(self) -> DataFrame:
        return super().read().drop("cell")

    def near(self, lookup_df: DataFrame) -> DataFrame:
        """Return the `scan` rows that share a cluster key with `lookup_df`.

        The number of keys collected to the driver is bounded by the time span, not the row count.
        """
        keys = (
            lookup_df.select(event_date().cast("string"), _cluster_key())
            .distinct()
            .collect()
        )
        in_list = ", ".join(f"{key}L" for _, key in keys) or "NULL"
        return (
            self.scan({day for day, _ in keys})
            .filter(f"cell IN ({in_list})")
            .drop("cell")
        )


def _cluster_key() -> Column:
    hour = elapsed_units(
        timestamp_ntz_literal(EPOCH), floor_time(F.col("event_time"), HOUR), HOUR
    )
    return hour * MACHINE_BUCKETS + F.pmod(
        F.xxhash64("machine_id"), F.lit(MACHINE_BUCKETS)
    )
