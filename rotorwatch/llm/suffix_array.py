"""Build a generalised suffix array and longest common prefixes (LCP) using only DataFrames.

Uses prefix doubling (Manber and Myers, "Suffix arrays", 1993): given ranks over the first `h`
symbols, pairing each suffix's rank with the rank at offset `h` orders it by `2h` symbols. A rank is
the number of smaller suffixes, so ranks are refined in place and final ones skip later iterations.

A position is a `(doc_id, place)` pair, where `place` is consecutive within a sequence. A unique
symbol cannot be part of a repeat, so it terminates preceding suffixes and has no suffix of its own.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotorwatch.llm.corpus import stored
from rotorwatch.operators.series import RunningAggregate, total

POSITION_COLUMNS = ["doc_id", "place"]


@dataclass(frozen=True)
class SuffixArray:
    """Suffix ranks and LCP values.

    `suffixes` holds the `rank` of each position. `entries` has one row per distinct suffix, with
    its `rank`, occurrence count (`size`), `first` position, `length`, first symbol's rank (`head`)
    and `lcp` with the previous entry. `bucket_width` is the square root of the number of ranks,
    for use with `with_preceding_aggregate`.
    """

    suffixes: DataFrame
    entries: DataFrame
    bucket_width: int


def build_suffix_array(symbols: DataFrame, symbol_cols: list[str]) -> SuffixArray:
    """Build a suffix array from a materialised table of positions with hashes in `symbol_cols`."""
    repeated_symbols = stored(
        symbols.groupBy(*symbol_cols).agg(F.count("*").alias("size")).filter("size > 1")
    )
    bucket_width = math.isqrt(repeated_symbols.agg(F.sum("size")).first()[0] or 0) + 1
    leading_bits = F.shiftright(symbol_cols[0], 64 - bucket_width.bit_length())
    symbol_ranks = with_preceding_aggregate(
        repeated_symbols, [], leading_bits, symbol_cols, "rank", total(F.col("size"))
    )
    tied = stored(
        symbols.join(symbol_ranks, symbol_cols).select(
            *POSITION_COLUMNS,
            "rank",
            F.col("rank").alias("head"),
            F.lit(1).alias("length"),
            "size",
        )
    )
    levels, resolved, prefix_length = {}, [], 1
    while not tied.isEmpty():
        levels[prefix_length] = tied
        refined = _prefix_doubling_step(
            tied, reduce(DataFrame.union, resolved, tied), prefix_length, bucket_width
        )
        prefix_length *= 2
        is_tied = (F.col("size") > 1) & (F.col("length") == prefix_length)
        resolved.append(refined.filter(~is_tied))
        tied = refined.filter(is_tied)

    suffixes = reduce(DataFrame.union, resolved, tied)
    entries = stored(
        suffixes.groupBy("rank", "head", "length", "size").agg(
            F.min(F.struct(*POSITION_COLUMNS)).alias("first")
        )
    )
    lcp_df = stored(_compute_lcp(entries, levels))
    entries = entries.join(lcp_df, "rank", "left").fillna(0, "lcp")
    return SuffixArray(
        suffixes.select(*POSITION_COLUMNS, "rank"), entries, bucket_width
    )


def with_preceding_aggregate(
    df: DataFrame,
    keys: list[str],
    bucket: Column,
    order_cols: list[str],
    output_col: str,
    running_agg: RunningAggregate,
) -> DataFrame:
    """Add an aggregate over each key's preceding rows. `bucket` must ascend with `order_cols`.

    Uses one window within buckets and another across them, so no task gets all rows of a key.
    """
    df = df.withColumn("bucket", bucket)
    partition_cols = [*keys, "bucket"]
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    within_bucket = running_agg.aggregate(running_agg.value).over(
        preceding.partitionBy(*partition_cols).orderBy(*order_cols)
    )
    across_buckets = running_agg.aggregate(F.col("far")).over(
        preceding.partitionBy(*keys).orderBy("bucket")
    )
    bucket_aggs = df.groupBy(*partition_cols).agg(
        running_agg.aggregate(running_agg.value).alias("far")
    )
    joined = df.withColumn(output_col, within_bucket).join(
        bucket_aggs.withColumn("far", across_buckets), partition_cols
    )
    return joined.withColumn(
        output_col, running_agg.combine(F.col(output_col), F.col("far"))
    ).drop("bucket", "far")


def _prefix_doubling_step(
    tied: DataFrame, all_suffixes: DataFrame, prefix_length: int, bucket_width: int
) -> DataFrame:
    """Re-rank suffixes tied on their first `prefix_length` symbols using a prefix twice as long.

    A suffix's `length` stops increasing once its rank is unique.
    """
    next_ranks = all_suffixes.select(
        "doc_id",
        (F.col("place") - prefix_length).alias("place"),
        F.col("rank").alias("next"),
        F.col("length").alias("more"),
    )
    rank_pairs = stored(
        tied.drop("size")
        .join(next_ranks, POSITION_COLUMNS, "left")
        .fillna({"next": -1, "more": 0})
    )
    pair_counts = rank_pairs.groupBy("rank", "next").agg(F.count("*").alias("size"))
    bucket = F.floor(F.col("next") / bucket_width)
    rank_offsets = with_preceding_aggregate(
        pair_counts, ["rank"], bucket, ["next"], "ahead", total(F.col("size"))
    )
    return stored(
        rank_pairs.join(rank_offsets, ["rank", "next"]).select(
            *POSITION_COLUMNS,
            (F.col("rank") + F.col("ahead")).alias("rank"),
            "head",
            (F.col("length") + F.col("more")).alias("length"),
            "size",
        )
    )


def _compute_lcp(entries: DataFrame, levels: dict[int, DataFrame]) -> DataFrame:
    """Compute the `lcp` of adjacent entries with the same first symbol, using binary lifting."""
    previous_entries = entries.select(
        (F.col("rank") + F.col("size")).alias("rank"),
        "head",
        F.col("first").alias("other"),
    )
    pairs = entries.join(previous_entries, ["rank", "head"]).select(
        "rank", "first", "other", F.lit(0).alias("lcp")
    )
    for prefix_length, level in reversed(levels.items()):
        for side in ("first", "other"):
            ranks = level.select(*POSITION_COLUMNS, "rank").toDF(
                "at_doc", "at_place", f"{side}_rank"
            )
            pairs = pairs.join(ranks, _is_at_prefix_end(side), "left").drop(
                "at_doc", "at_place"
            )
        increment = F.when(
            F.col("first_rank") == F.col("other_rank"), prefix_length
        ).otherwise(0)
        pairs = pairs.select(
            "rank", "first", "other", (F.col("lcp") + increment).alias("lcp")
        )
    return pairs.select("rank", "lcp")


def _is_at_prefix_end(side: str) -> Column:
    same_document = F.col("at_doc") == F.col(f"{side}.doc_id")
    return same_document & (F.col("at_place") == F.col(f"{side}.place") + F.col("lcp"))
