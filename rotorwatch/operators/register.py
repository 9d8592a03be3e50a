"""Compare readings with the machine register: baselines, spec ranges and registered ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.measures import expected_temperature, outside
from rotorwatch.operators.joins import lookup_join

SPEC_COLUMNS = ["rpm_min", "rpm_max", "temp_min", "temp_max"]


def with_baselines(
    readings: DataFrame, machines: DataFrame, row_id_col: str = "seq"
) -> DataFrame:
    """Add the machine's `rpm_baseline` and `temp_baseline`; null for an unknown machine."""
    baselines = machines.select("machine_id", "rpm_baseline", "temp_baseline")
    return lookup_join(readings, baselines, ["machine_id"], row_id_col)


def with_deviations(readings: DataFrame) -> DataFrame:
    """Add deviations from the expected RPM and temperature. Requires the baseline columns."""
    return readings.withColumns(
        {
            "rpm_deviation": F.col("rpm").cast("long") - F.col("rpm_baseline"),
            "expected_temperature": expected_temperature(),
            "temperature_excess": F.col("bearing_temperature") - expected_temperature(),
        }
    )


def with_spec_flags(
    readings: DataFrame, machines: DataFrame, row_id_col: str = "seq"
) -> DataFrame:
    """Add `machine_type`, `rpm_outside` and `temperature_outside`; null where unknown."""
    specs = machines.select("machine_id", "machine_type", *SPEC_COLUMNS)
    rpm_min, rpm_max, temp_min, temp_max = map(F.col, SPEC_COLUMNS)
    flags = {
        "rpm_outside": outside(F.col("rpm"), rpm_min, rpm_max),
        "temperature_outside": outside(
            F.col("bearing_temperature"), temp_min, temp_max
        ),
    }
    joined = lookup_join(readings, specs, ["machine_id"], row_id_col)
    return joined.withColumns(flags).drop(*SPEC_COLUMNS)


def reconcile_machine_ids(log: DataFrame, machines: DataFrame) -> DataFrame:
    """Classify every id in the log or the register as active, silent, misspelt or unknown.

    An id is misspelt if it differs from a registered id only by case or leading/trailing spaces.
    """
    machine_activity = log.groupBy("machine_id").agg(
        F.count("*").alias("readings"), F.max("event_time").alias("last_seen")
    )
    registered_ids = machines.select(
        "machine_id", F.col("machine_id").alias("exact_id")
    )
    normalised_id = F.lower(F.trim("machine_id")).alias("plain_id")
    normalised_lookup = machines.groupBy(normalised_id).agg(
        F.min("machine_id").alias("similar_id")
    )
    all_ids = machine_activity.join(registered_ids, "machine_id", "full").select(
        "*", normalised_id
    )
    status = (
        F.when(F.col("readings").isNull(), "silent")
        .when(F.col("exact_id").isNotNull(), "active")
        .when(F.col("similar_id").isNotNull(), "misspelt")
        .otherwise("unknown")
    )
    return all_ids.join(normalised_lookup, "plain_id", "left").select(
        "machine_id",
        status.alias("status"),
        F.coalesce("exact_id", "similar_id").alias("registered_id"),
        F.coalesce("readings", F.lit(0)).alias("readings"),
        "last_seen",
    )
