"""Fleet-wide reports. Each uses partial aggregation to reduce the log before shuffling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotorwatch.functions.clock import event_date
from rotorwatch.functions.grading import (
    CRITICAL,
    FLEET_THRESHOLDS,
    Limits,
    alert_counts,
    has_level,
    is_alert,
    reaches_threshold,
    classify_severity,
)
from rotorwatch.functions.measures import in_sensor_range
from rotorwatch.operators.register import with_spec_flags


def coalesce_unknown(col_name: str) -> Column:
    """Replace nulls in a machine register column with "unknown"."""
    return F.coalesce(col_name, F.lit("unknown")).alias(col_name)


def roll_up_alerts(log: DataFrame, machines: DataFrame) -> DataFrame:
    """Count readings, machines and alerts by site and type, by site, by type, and fleet-wide.

    Pre-aggregating to one row per machine avoids a distinct count at each grouping level.
    """
    machine_counts = log.groupBy("machine_id").agg(
        F.count("*").alias("readings"), *alert_counts()
    )
    enriched_df = machine_counts.join(machines, "machine_id", "left").withColumns(
        {name: coalesce_unknown(name) for name in ("site", "machine_type")}
    )
    alert_count = F.col("warning_rows") + F.col("critical_rows")
    scope = F.lit(["site_type", "site", "type", "fleet"])[F.grouping_id().cast("int")]
    totals = enriched_df.cube("site", "machine_type").agg(
        scope.alias("scope"),
        F.sum("readings").alias("readings"),
        F.count("*").alias("machines"),
        F.sum("warning_rows").alias("warning_rows"),
        F.sum("critical_rows").alias("critical_rows"),
        F.count_if(alert_count > 0).alias("alerting_machines"),
        (F.sum(alert_count) / F.sum("readings")).alias("alert_share"),
    )
    return totals.select("scope", *totals.drop("scope").columns)


def rank_top_alerting_machines(log: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` machines per date, ranked by critical count and then warning count."""
    daily_alerts = (
        log.filter(is_alert())
        .groupBy(event_date(), "machine_id")
        .agg(*alert_counts(), F.max("bearing_temperature").alias("max_temperature"))
    )
    rank_window = Window.partitionBy("event_date").orderBy(
        F.desc("critical_rows"), F.desc("warning_rows"), "machine_id"
    )
    return daily_alerts.select(
        "event_date",
        F.row_number().over(rank_window).alias("place"),
        "machine_id",
        "critical_rows",
        "warning_rows",
        "max_temperature",
    ).filter(F.col("place") <= top_n)


def summarise_alerts_by_spec(
    log: DataFrame, machines: DataFrame, thresholds: Limits = FLEET_THRESHOLDS
) -> DataFrame:
    """Count readings and machines by type, severity under `thresholds`, cause and spec state."""
    is_critical = has_level(CRITICAL)
    high_rpm = F.col("rpm") >= F.when(is_critical, thresholds.rpm_critical).otherwise(
        thresholds.rpm_warning
    )
    high_temp = F.col("bearing_temperature") >= (
        F.when(is_critical, thresholds.temp_critical).otherwise(thresholds.temp_warning)
    )
    cause = (
        F.when(high_rpm & high_temp, "both")
        .when(high_rpm, "rpm")
        .when(high_temp, "temperature")
        .otherwise("none")
    )
    out_of_spec = F.col("rpm_outside") | F.col("temperature_outside")
    spec_state = (
        F.when(out_of_spec, "outside").when(~out_of_spec, "inside").otherwise("unknown")
    )
    return (
        with_spec_flags(log, machines, "id")
        .withColumn("anomaly_level", classify_severity(thresholds))
        .groupBy(
            coalesce_unknown("machine_type"),
            "anomaly_level",
            cause.alias("cause"),
            spec_state.alias("spec_state"),
        )
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct("machine_id").alias("machines"),
        )
    )


def sweep_limits(
    log: DataFrame, rpm_limits: Sequence[int], temperature_limits: Sequence[int]
) -> DataFrame:
    """Count the rows and machines that would alert under each pair of candidate limits.

    Values are floored to the nearest candidate, which preserves every comparison and bounds the
    histogram by the grid size. A machine alerts if and only if its peak speed or peak temperature
    does, so each machine is counted once in the same histogram, at its peak values.
    """
    bucket_cols = [
        _floor_to_candidate("rpm", rpm_limits),
        _floor_to_candidate("bearing_temperature", temperature_limits),
    ]
    peaks = log.groupBy("machine_id").agg(
        F.max("rpm").alias("rpm"),
        F.max("bearing_temperature").alias("bearing_temperature"),
    )
    row_counts = log.groupBy(*bucket_cols).agg(F.count("*").alias("rows"))
    machine_counts = peaks.groupBy(*bucket_cols).agg(F.count("*").alias("machines"))
    # A zero-count bucket ensures that every pair is reported even if the log is empty.
    empty_bucket = log.sparkSession.range(0, 1, numPartitions=1).toDF("rows")
    histogram = row_counts.unionByName(machine_counts, allowMissingColumns=True)
    histogram = histogram.unionByName(empty_bucket, allowMissingColumns=True)
    is_alerting = reaches_threshold(F.col("rpm_limit"), F.col("temperature_limit"))

    def sum_alerting(count_col: str) -> Column:
        return F.coalesce(F.sum(F.when(is_alerting, F.col(count_col))), F.lit(0))

    return (
        histogram.withColumn("rpm_limit", F.explode(F.lit(sorted(set(rpm_limits)))))
        .withColumn(
            "temperature_limit", F.explode(F.lit(sorted(set(temperature_limits))))
        )
        .groupBy("rpm_limit", "temperature_limit")
        .agg(
            sum_alerting("rows").alias("alert_rows"),
            sum_alerting("machines").alias("alerting_machines"),
            F.try_divide(sum_alerting("rows"), F.sum("rows")).alias("alert_share"),
        )
    )


def daily_health(log: DataFrame) -> DataFrame:
    """Return alert counts, last severity and in-range reading statistics per machine and date."""
    valid_rpm = F.when(in_sensor_range(), F.col("rpm"))
    valid_temperature = F.when(in_sensor_range(), F.col("bearing_temperature"))
    return log.groupBy("machine_id", event_date()).agg(
        F.count("*").alias("readings"),
        *alert_counts(),
        F.max_by("anomaly_level", F.struct("event_time", "id")).alias("last_level"),
        F.count(valid_rpm).alias("plausible_rows"),
        F.avg(valid_rpm).alias("mean_rpm"),
        F.max(valid_rpm).alias("max_rpm"),
        F.avg(valid_temperature).alias("mean_temperature"),
        F.max(valid_temperature).alias("max_temperature"),
        F.stddev_samp(valid_temperature).alias("temperature_sd"),
    )


def _floor_to_candidate(col_name: str, candidates: Sequence[int]) -> Column:
    """Return the largest candidate at or below the column value, or null if there is none."""
    cases = (
        F.when(F.col(col_name) >= limit, limit)
        for limit in sorted(candidates, reverse=True)
    )
    return F.coalesce(*cases).alias(col_name)
