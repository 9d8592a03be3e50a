"""Approximate quantiles and distinct counts using bounded-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.clock import event_date
from rotorwatch.functions.grading import is_alert
from rotorwatch.functions.measures import in_sensor_range

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14


def estimate_sensor_quantiles(log: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate `QUANTILES` of in-range readings for each machine and metric.

    The relative rank error is 1/`accuracy`.
    """

    def summarise_metric(metric: str) -> Column:
        estimates = F.percentile_approx(metric, list(QUANTILES.values()), accuracy)
        return F.struct(
            F.lit(metric).alias("metric"),
            F.count("*").alias("readings"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )

    metrics = F.array(
        summarise_metric("rpm"), summarise_metric("bearing_temperature")
    ).alias("metrics")
    per_machine = log.filter(in_sensor_range()).groupBy("machine_id").agg(metrics)
    return per_machine.select("machine_id", F.inline("metrics"))


def daily_sketches(log: DataFrame) -> DataFrame:
    """Build daily HyperLogLog sketches of reporting machines and of alerting machines."""
    machine_hash = F.xxhash64(
        "machine_id"
    )  # Hash the id because sketches ignore empty strings.
    return log.groupBy(event_date()).agg(
        F.count("*").alias("readings"),
        F.hll_sketch_agg(machine_hash, SKETCH_BITS).alias("machines"),
        F.hll_sketch_agg(F.when(is_alert(), machine_hash), SKETCH_BITS).alias(
            "alerting"
        ),
    )


def estimate_distinct_machines(sketches: DataFrame) -> DataFrame:
    """Estimate distinct machines per date and trailing week, using only the daily sketches."""
    is_same_day = F.col("days_later") == 0

    def estimate_counts(sketch_col: str) -> list[Column]:
        return [
            F.hll_sketch_estimate(
                F.hll_union_agg(F.when(is_same_day, F.col(sketch_col)))
            ).alias(f"{sketch_col}_day"),
            F.hll_sketch_estimate(F.hll_union_agg(sketch_col)).alias(
                f"{sketch_col}_week"
            ),
        ]

    return (
        sketches.withColumn("days_later", F.explode(F.lit(list(range(7)))))
        .groupBy(F.date_add("event_date", "days_later").alias("event_date"))
        .agg(
            F.sum(F.when(is_same_day, F.col("readings"))).alias("readings"),
            *estimate_counts("machines"),
            *estimate_counts("alerting"),
        )
        .filter(F.col("readings").isNotNull())
    )
