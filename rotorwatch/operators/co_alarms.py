"""Find groups of machines at a site that are repeatedly critical in the same minute.

Machine pairs are never enumerated. Machines with identical co-alarm minutes, as in a site-wide
trip, are first collapsed into one node. Nodes are numbered, and node sets are stored as 64-bit
masks, one per block of 64 ids. Neighbour sets are then merged with OR and counted by their set bits.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotorwatch.functions.clock import MINUTE, event_date, floor_time
from rotorwatch.functions.grading import CRITICAL
from rotorwatch.operators.graph import connected_components
from rotorwatch.operators.joins import lookup_join
from rotorwatch.operators.series import ChunkedSeries, count
from rotorwatch.sources.workspace import materialise

BLOCK_BITS = 6
BLOCK_SIZE = 1 << BLOCK_BITS
# The self-join is split into square tiles this many blocks wide, to spread skewed minutes over tasks.
TILE_BLOCKS = 64


def find_alarm_groups(log: DataFrame, machines: DataFrame) -> DataFrame:
    """Link machines that alarmed together on two or more dates and group by connected component."""
    minutes = materialise(_find_co_alarm_minutes(log, machines))
    patterns = materialise(_hash_alarm_patterns(minutes))
    distinct_patterns = patterns.groupBy("site", "pattern").agg(
        F.min("machine_id").alias("machine_id"), F.count("*").alias("machines")
    )
    nodes = materialise(
        ChunkedSeries.of(distinct_patterns, [], ["site", "pattern"], patterns)
        .before(node=count())
        .rows
    )
    neighbours = materialise(
        _find_recurring_neighbours(
            _find_daily_neighbours(_build_minute_bitmasks(minutes, nodes))
        )
    )

    linked_nodes = materialise(
        nodes.join(_count_neighbour_machines(neighbours, nodes), "node", "left")
        .join(connected_components(_edges(neighbours)), "node", "left")
        .withColumn("links", F.coalesce("partners", F.lit(0)) + F.col("machines") - 1)
        .withColumn("component", F.coalesce("component", "node"))
        .filter("links > 0")
    )
    groups = linked_nodes.groupBy("component").agg(
        F.min("machine_id").alias("group_id"), F.sum("machines").alias("group_size")
    )
    labels = lookup_join(linked_nodes.drop("machine_id"), groups, ["component"], "node")
    return lookup_join(
        patterns, labels, ["site", "pattern"], "machine_id", "inner"
    ).select("machine_id", "site", "group_id", "group_size", "links")


def _find_co_alarm_minutes(log: DataFrame, machines: DataFrame) -> DataFrame:
    """Return each machine's critical minutes shared with another machine at the same site."""
    minutes = materialise(
        log.filter(F.col("anomaly_level") == CRITICAL)
        .select("machine_id", floor_time(F.col("event_time"), MINUTE).alias("minute"))
        .distinct()
        .join(machines.select("machine_id", "site").dropna(), "machine_id")
    )
    shared_minutes = (
        minutes.groupBy("site", "minute").count().filter("count > 1").drop("count")
    )
    return lookup_join(
        minutes, shared_minutes, ["site", "minute"], "machine_id", "inner"
    )


def _hash_alarm_patterns(minutes: DataFrame) -> DataFrame:
    """Return machines with co-alarms on two or more dates, with a 128-bit hash of those minutes."""
    day = event_date("minute")
    hash_parts = (
        F.bit_xor(F.xxhash64(F.lit(n), "minute")).alias(f"half{n}") for n in range(2)
    )
    return (
        minutes.groupBy("site", "machine_id")
        .agg(
            F.concat_ws(" ", *hash_parts).alias("pattern"),
            (F.min(day) < F.max(day)).alias("recurs"),
        )
        .filter("recurs")
        .drop("recurs")
    )


def _count_neighbour_machines(neighbours: DataFrame, nodes: DataFrame) -> DataFrame:
    """Sum the machine counts of each node's neighbours."""
    bits = F.collect_list(F.struct(_node_bitmask().alias("bit"), "machines")).alias(
        "bits"
    )
    blocks = nodes.groupBy(_node_block_index().alias("block")).agg(bits)
    set_bits = F.filter("bits", lambda x: x.bit.bitwiseAND(F.col("mask")) != 0)
    machine_count = F.aggregate(
        set_bits, F.lit(0).cast("long"), lambda acc, x: acc + x.machines
    )
    return (
        neighbours.join(blocks, "block")
        .groupBy("node")
        .agg(F.sum(machine_count).alias("partners"))
    )


def _build_minute_bitmasks(minutes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build a bitmask of critical nodes per site, minute and block."""
    return (
        minutes.join(nodes.select("machine_id", "node"), "machine_id")
        .groupBy("site", "minute", _node_block_index().alias("block"))
        .agg(F.bit_or(_node_bitmask()).alias("mask"))
        .withColumn("tile", F.floor(F.col("block") / TILE_BLOCKS))
    )


def _find_daily_neighbours(masks: DataFrame) -> DataFrame:
    """Return a bitmask of the other nodes critical in the same minute, per node, date and block."""
    join_keys = ["site", "minute"]
    left_df = masks.withColumnsRenamed(
        {name: f"own_{name}" for name in ("block", "mask", "tile")}
    )
    left_tiled_df = left_df.join(masks.select(*join_keys, "tile").distinct(), join_keys)
    right_tiled_df = masks.join(
        left_df.select(*join_keys, "own_tile").distinct(), join_keys
    )
    is_self_only = (F.col("block") == F.col("own_block")) & (F.bit_count("mask") == 1)
    block_pairs = (
        left_tiled_df.join(
            right_tiled_df.hint("merge"), [*join_keys, "own_tile", "tile"]
        )
        .filter(~is_self_only)
        .select(event_date("minute"), "own_block", "own_mask", "block", "mask")
        .distinct()
    )
    self_bit = F.when(F.col("block") == _node_block_index(), _node_bitmask()).otherwise(
        0
    )
    return (
        block_pairs.withColumn(
            "node", F.explode(_bitmask_to_nodes("own_block", "own_mask"))
        )
        .groupBy("node", "block", "event_date")
        .agg(F.bit_or(F.col("mask").bitwiseXOR(self_bit)).alias("mask"))
    )


def _find_recurring_neighbours(daily_neighbours: DataFrame) -> DataFrame:
    """Return a bitmask of the neighbours seen on two or more dates, per node and block."""
    prior_dates_window = (
        Window.partitionBy("node", "block")
        .orderBy("event_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    recurring_mask = F.col("mask").bitwiseAND(F.bit_or("mask").over(prior_dates_window))
    return (
        daily_neighbours.withColumn("again", recurring_mask)
        .filter(F.col("again") != 0)
        .groupBy("node", "block")
        .agg(F.bit_or("again").alias("mask"))
    )


def _edges(neighbours: DataFrame) -> DataFrame:
    """Build a sparse edge list that preserves connectivity.

    Each node links to its first neighbour in a block, which links to the remaining ones.
    """
    neighbour_ids = _bitmask_to_nodes("block", "mask")
    first_neighbour_edges = neighbours.select(
        F.col("node").alias("a"), neighbour_ids[0].alias("b")
    )
    block_edges = (
        neighbours.select("block", "mask")
        .distinct()
        .select(neighbour_ids[0], F.explode(neighbour_ids))
    )
    return first_neighbour_edges.union(block_edges)


def _node_block_index() -> Column:
    return F.shiftright("node", BLOCK_BITS)


def _node_bitmask() -> Column:
    bit_position = (F.col("node") % BLOCK_SIZE).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)


def _bitmask_to_nodes(block: str, mask: str) -> Column:
    bit_positions = F.sequence(F.lit(0), F.lit(BLOCK_SIZE - 1))
    set_positions = F.filter(bit_positions, lambda pos: F.bit_get(mask, pos) == 1)
    return F.transform(set_positions, lambda pos: F.col(block) * BLOCK_SIZE + pos)
