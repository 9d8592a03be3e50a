"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration rehashes the nodes and merges every node into the one with the lowest hash among itself
and its neighbours. This removes a constant fraction of the nodes, so even a long chain converges in
a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwatch.sources.frames import create_empty_df
from rotorwatch.sources.workspace import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in the undirected edges `(a, b)` to a representative of its `component`.

    Node ids are longs. Self-loops are ignored.
    """
    mappings = []
    edges = _normalise_edges(edges)
    while not edges.isEmpty():
        mapping = materialise(_choose_merge_targets(edges, seed=len(mappings)))
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            targets = mapping.withColumnRenamed("node", endpoint)
            edges = (
                edges.join(targets, endpoint)
                .drop(endpoint)
                .withColumnRenamed("component", endpoint)
            )
        edges = _normalise_edges(edges)
    if not mappings:
        return create_empty_df(edges.sparkSession, "node LONG, component LONG")

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = mapping.join(
            components.toDF("component", "final"), "component", "left"
        ).select("node", F.coalesce("final", "component").alias("component"))
    return components


def _normalise_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialise(canonical_edges.filter(F.col("a") != F.col("b")).distinct())


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    a_has_min_hash = F.xxhash64(F.lit(seed), "a") <= F.xxhash64(F.lit(seed), "b")
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(a_has_min_hash, F.col("a")).otherwise(F.col("b")).alias("offer"),
    )
    merge_target = F.min_by("offer", F.xxhash64(F.lit(seed), "offer"))
    return candidates.groupBy("node").agg(merge_target.alias("component"))
