"""A Markov chain over alert levels for each machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.grading import (
    CRITICAL,
    SEVERITY_LEVELS,
    NORMAL,
    WARNING,
    has_level,
)
from rotorwatch.operators.series import machine_series, nearest_non_null

NON_CRITICAL_LEVELS = (NORMAL, WARNING)


def estimate_critical_risk(log: DataFrame, steps: int = 30) -> DataFrame:
    """Estimate transition probabilities for each machine and non-critical level.

    Also returns the probability of reaching CRITICAL within `steps` transitions.
    """
    level = F.col("anomaly_level")
    transitions = (
        machine_series(log.filter(has_level(*SEVERITY_LEVELS)))
        .before(origin=nearest_non_null(level))
        .rows
    )

    def aggregate_transitions(from_level: str) -> Column:
        is_from_level = F.col("origin") == from_level
        probs = (
            F.try_divide(
                F.count_if(is_from_level & (level == to_level)),
                F.count_if(is_from_level),
            ).alias(to_level)
            for to_level in SEVERITY_LEVELS
        )
        return F.struct(F.count_if(is_from_level).alias("transitions"), *probs).alias(
            from_level
        )

    def update_risk(risk: Column, _: Column) -> Column:
        def compute_level_risk(from_level: str) -> Column:
            probs = F.col(from_level)
            critical_prob = probs[CRITICAL] + sum(
                probs[to_level] * risk[to_level] for to_level in NON_CRITICAL_LEVELS
            )
            return F.coalesce(critical_prob, F.lit(0.0)).alias(from_level)

        return F.struct(*map(compute_level_risk, NON_CRITICAL_LEVELS))

    def build_output_row(from_level: str) -> Column:
        return F.struct(
            F.lit(from_level).alias("from_level"),
            F.col(from_level)["transitions"].alias("transitions"),
            *(
                F.col(from_level)[to_level].alias(f"to_{to_level.lower()}")
                for to_level in SEVERITY_LEVELS
            ),
            F.col("risk")[from_level].alias(f"critical_within_{steps}"),
        )

    initial_risk = F.struct(
        *(F.lit(0.0).alias(from_level) for from_level in NON_CRITICAL_LEVELS)
    )
    return (
        transitions.groupBy("machine_id")
        .agg(*map(aggregate_transitions, NON_CRITICAL_LEVELS))
        .withColumn(
            "risk",
            F.aggregate(F.array_repeat(F.lit(0), steps), initial_risk, update_risk),
        )
        .select(
            "machine_id", F.inline(F.array(*map(build_output_row, NON_CRITICAL_LEVELS)))
        )
        .filter(F.col("transitions") > 0)
    )
