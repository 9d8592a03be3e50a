"""Kaplan-Meier survival curves for bearings, including those that predate the failure records."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotorwatch.functions.clock import DAY, elapsed_units, timestamp_ntz_literal
from rotorwatch.operators.fleet import coalesce_unknown
from rotorwatch.operators.series import ChunkedSeries, running_min


def compute_bearing_lifetimes(
    installations: DataFrame,
    failures: DataFrame,
    period_start: datetime,
    period_end: datetime,
) -> DataFrame:
    """Return the entry and exit age in days and a `failed` flag for each bearing in the period.

    A lifetime ends at the machine's next installation or failure. A failure with the same
    timestamp as an installation is attributed to the old bearing.
    """
    event_time = F.col("at")
    is_installation = F.col("is_fitting")
    raw_events = installations.select("machine_id", "fitted_at", F.lit(True)).union(
        failures.select("machine_id", "failed_at", F.lit(False))
    )
    events = raw_events.toDF("machine_id", "at", "is_fitting").dropna().distinct()
    series = ChunkedSeries.of(events, ["machine_id"], ["at", "is_fitting"]).after(
        next_event=running_min(event_time),
        next_failure=running_min(F.when(~is_installation, event_time)),
    )
    start = timestamp_ntz_literal(period_start)
    end = F.least("next_event", timestamp_ntz_literal(period_end))
    return series.rows.filter(
        is_installation
        & (event_time < timestamp_ntz_literal(period_end))
        & (end >= start)
    ).select(
        "machine_id",
        elapsed_units(event_time, F.greatest(event_time, start), DAY).alias(
            "entry_age"
        ),
        elapsed_units(event_time, end, DAY).alias("exit_age"),
        end.eqNullSafe(F.col("next_failure")).alias("failed"),
    )


def compute_survival_curves(lifetimes: DataFrame, machines: DataFrame) -> DataFrame:
    """Compute `at_risk`, `failures` and `survival` per machine type and failure age.

    Lifetimes are first aggregated to entry and exit counts per age, so each window partition has
    at most one row per day of age.
    """
    lifetimes_with_type = lifetimes.join(
        machines.select("machine_id", "machine_type"), "machine_id", "left"
    )
    age_events = F.posexplode(F.array("entry_age", "exit_age")).alias(
        "exits", "age_days"
    )
    is_exit = F.col("exits") == 1
    age_window = Window.partitionBy("machine_type").orderBy("age_days")
    remaining_at_risk = F.sum(F.col("entered") - F.col("left")).over(age_window)
    return (
        lifetimes_with_type.select(
            coalesce_unknown("machine_type"), "failed", age_events
        )
        .groupBy("machine_type", F.col("age_days").cast("int").alias("age_days"))
        .agg(
            F.count_if(~is_exit).alias("entered"),
            F.count_if(is_exit).alias("left"),
            F.count_if(is_exit & F.col("failed")).alias("failures"),
        )
        .select(
            "machine_type",
            "age_days",
            (remaining_at_risk + F.col("left")).alias("at_risk"),
            "failures",
        )
        .filter("failures > 0")
        .withColumn(
            "survival",
            F.product(1 - F.col("failures") / F.col("at_risk")).over(age_window),
        )
    )
