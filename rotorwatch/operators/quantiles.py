"""Exact quantiles for high-cardinality values with no fixed range.

Spark's `percentile` keeps all distinct values of a group in one task's memory. That works for
low-cardinality sensor values; latencies and clock skews use a ranked histogram instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwatch.operators.series import ChunkedSeries, total
from rotorwatch.sources.workspace import materialise


def build_ranked_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return `frequency` and the row counts `below` and `above` each non-null value, per key."""
    histogram = materialise(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("frequency"))
    )
    cumulative_count = total(F.col("frequency"))
    return (
        ChunkedSeries.of(histogram, keys, [value_col])
        .around({"below": cumulative_count}, {"above": cumulative_count})
        .rows
    )


def quantile(value_col: str, percent: int) -> Column:
    """Aggregate a ranked histogram to the smallest value with `percent`% of rows at or below it."""
    cumulative_count = F.col("below") + F.col("frequency")
    return F.min(
        F.when(
            cumulative_count * 100 >= (cumulative_count + F.col("above")) * percent,
            F.col(value_col),
        )
    )
