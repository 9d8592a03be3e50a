"""Train a `KatzModel` by counting and storing a corpus's n-grams, one order at a time."""

import json
from collections.abc import Iterator
from dataclasses import asdict, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from rotorwatch.llm import ngram_tables as tables
from rotorwatch.llm.corpus import stored
from rotorwatch.llm.katz import KatzModel
from rotorwatch.llm.ngram_tables import SmallNgramTable, ShardLayout, Shard
from rotorwatch.llm.packets import PACKETS, map_shards, unpack_all
from rotorwatch.llm.vocabulary import (
    END_ID,
    EncodedCorpus,
    build_ngrams,
    iter_block_token_ids,
)
from rotorwatch.sources.frames import create_small_df
from rotorwatch.sources.workspace import generate_scratch_path, scratch_folder

# Each task emits packets for the next step, plus `value`s to be summed by `key`.
_STEP_SCHEMA = f"{PACKETS}, key LONG, value DOUBLE"
_SUMMARY_SCHEMA = "parts INT, tokens LONG, layouts STRING"


def train_katz(
    corpus: EncodedCorpus,
    order: int = 3,
    max_discounted_count: int = 5,
    path: str | None = None,
    shard_tokens: int = 1_000_000,
    parts: int = 2,
) -> KatzModel:
    """Count all n-grams up to `order` in the training rows and save the model to a new `path`.

    Counts up to `max_discounted_count` get Good-Turing discounts. A task holds one shard at a time,
    built from about `shard_tokens` tokens. Neither `shard_tokens` nor `parts` affects probabilities.
    """
    spark = corpus.blocks.sparkSession
    count_col = F.col("uses")
    totals = corpus.vocabulary.agg(
        F.sum(count_col), F.sum(F.when(F.col("id") == END_ID, count_col))
    ).first()
    num_tokens, num_docs = (total or 0 for total in totals)
    num_shards = num_tokens // shard_tokens + 1
    skew_threshold = shard_tokens // 4 + 1
    model = KatzModel(
        spark,
        path or generate_scratch_path(spark, "katz"),
        min(parts, num_shards),
        num_tokens,
        [],
    )

    for length in range(1, order + 1):
        context_counts = {
            (END_ID,) * (length - 1): num_docs if model.layouts else num_tokens
        }
        if model.layouts:
            frequent = model.layouts[-1].frequent
            context_counts = (
                dict(zip(map(tuple, frequent.grams), frequent.column(0)))
                | context_counts
            )
        contexts = sorted(context_counts)
        split_counts = [
            [int(context_counts[context]) // skew_threshold + 1] for context in contexts
        ]
        layout = ShardLayout(
            length, num_shards, SmallNgramTable(list(map(list, contexts)), split_counts)
        )
        model.layouts.append(
            _train_order(model, corpus, layout, max_discounted_count, skew_threshold)
        )

    stored(corpus.vocabulary, f"{model.path}/vocabulary")
    layouts_json = json.dumps([asdict(layout) for layout in model.layouts])
    summary = [{"parts": model.parts, "tokens": num_tokens, "layouts": layouts_json}]
    stored(create_small_df(spark, summary, _SUMMARY_SCHEMA), f"{model.path}/summary")
    return model


def _train_order(
    model: KatzModel,
    corpus: EncodedCorpus,
    layout: ShardLayout,
    max_discounted_count: int,
    crowd: int,
) -> ShardLayout:
    """Write the next order's table and return its final layout.

    Counts are aggregated in shards keyed by suffix, where the lower-order probabilities are looked
    up. The n-grams are then reshuffled by context to compute the backoff weights.
    """
    lower = model.layouts[-1] if model.layouts else None
    num_stats = tables.SEEN_ONCE + max_discounted_count + 1
    blocks = corpus.blocks.select("first_row", "training", "n_tokens", "ids")
    partial_counts = blocks.mapInArrow(
        partial(_count_block_ngrams, layout, lower), PACKETS
    )
    sharded_by_suffix = layout.route.gathered(
        partial_counts, model.table(lower.order) if lower else None
    )
    with scratch_folder(model.spark) as scratch_dir:
        merge = map_shards(
            partial(_merge_counts, layout, lower, max_discounted_count + 1)
        )
        counts_df = stored(
            sharded_by_suffix.mapInArrow(merge, _STEP_SCHEMA), scratch_dir
        )

        sums = np.zeros((1 + len(layout.split_contexts.grams), num_stats))
        for flat_index, total in (
            counts_df.where("key IS NOT NULL").groupBy("key").sum("value").collect()
        ):
            sums.flat[flat_index] = total
        discounts = tables.good_turing_discounts(sums[0, tables.SEEN_ONCE :])
        weights = zip(
            *(column.tolist() for column in tables.normalise(sums[1:], discounts))
        )
        split_weights = SmallNgramTable(
            layout.split_contexts.grams, list(map(list, weights))
        )
        layout = replace(layout, discounts=discounts, split_weights=split_weights)

        build = map_shards(partial(_build_shard, layout, lower, crowd))
        table = (
            layout.route.gathered(counts_df.where("key IS NULL"))
            .mapInArrow(build, f"{PACKETS}, frequent ARRAY<ARRAY<LONG>>")
            .withColumn("part", F.col("shard") % model.parts)
        )
        table = stored(table, f"{model.path}/{layout.order}-grams", ["part"])
    frequent_rows = sorted(
        row for (row,) in table.select(F.explode("frequent")).collect()
    )
    frequent = SmallNgramTable(
        [row[:-2] for row in frequent_rows], [row[-2:] for row in frequent_rows]
    )
    return replace(layout, frequent=frequent)


def _count_block_ngrams(
    layout: ShardLayout, lower: ShardLayout | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block, lengths, ids in iter_block_token_ids(batches):
        is_training = block["training"].values.to_numpy(zero_copy_only=False)
        ngrams, counts = _count_ngrams(
            ids[is_training.repeat(lengths)], lengths[is_training], layout.order
        )
        shard_ids = (
            lower.where_to_ask(ngrams[1:], ngrams[0]) if lower else layout.place(ngrams)
        )
        yield layout.route.deal(
            block["first_row"].as_py(), shard_ids, [*ngrams, counts]
        )


def _count_ngrams(
    ids: np.ndarray, lengths: np.ndarray, order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Count each distinct n-gram in texts of the given `lengths`, in `sum_ngram_counts` order.

    A block has few distinct words regardless of vocabulary size. Using their ranks, a short n-gram
    can be bit-packed into one integer, and integers are several times faster to count than rows.
    """
    if order == 1:
        words, counts = np.unique(ids, return_counts=True)
        return [words], counts
    ranks, words = pd.factorize(ids, sort=True, size_hint=len(ids) // 16 + 1)
    bits = len(words).bit_length()
    if bits * order > 63:
        return tables.sum_ngram_counts(
            build_ngrams(ids, lengths, order), np.ones_like(ids)
        )
    shifts = [bits * (-position % order) for position in range(order)]
    keys = np.zeros_like(ids)
    for column, shift in zip(
        build_ngrams(ranks, lengths, order, words.searchsorted(END_ID)), shifts
    ):
        keys |= np.left_shift(column, shift, out=column)
    keys, counts = np.unique(keys, return_counts=True)
    return [words.take(keys >> shift & (1 << bits) - 1) for shift in shifts], counts


def _merge_counts(
    layout: ShardLayout,
    lower: ShardLayout | None,
    highest_count: int,
    number: int,
    resident: bytes | None,
    packets: Iterator[bytes],
) -> Iterator[pa.RecordBatch]:
    """Emit merged counts as packets, and the overall and split-context `context_sums` as values."""
    *ngrams, counts = unpack_all(packets)
    ngrams, counts = tables.sum_ngram_counts(ngrams, counts)
    suffix_stats = []
    lower_probs = np.zeros(len(counts))
    if lower:
        suffix_stats = Shard(resident, lower).look_up(ngrams[1:])[:2]
        lower_probs = lower.probabilities(*suffix_stats)
    columns = [*ngrams, counts, *suffix_stats]
    yield _build_packet_batch(layout.route.deal(number, layout.place(ngrams), columns))

    rows, context_indices = layout.split_contexts.find(ngrams[:-1], len(counts))
    overall_sums = tables.overall_sums(counts, lower_probs, highest_count)
    split_sums = tables.context_sums(
        context_indices, counts[rows], lower_probs[rows], highest_count
    )
    sums = np.append(overall_sums, split_sums)
    yield _build_value_batch(np.flatnonzero(sums), sums[sums != 0])


def _build_shard(
    layout: ShardLayout,
    lower: ShardLayout | None,
    crowd: int,
    number: int,
    _,
    packets: Iterator[bytes],
) -> Iterator[pa.RecordBatch]:
    columns = unpack_all(packets)
    ngrams, (counts, *suffix_stats) = columns[: layout.order], columns[layout.order :]
    lower_probs = lower.probabilities(*suffix_stats) if lower else np.zeros(len(counts))
    packet, frequent = tables.build_shard(layout, ngrams, counts, lower_probs, crowd)
    frequent_array = pa.array([frequent], pa.list_(pa.list_(pa.int64())))
    yield pa.record_batch(
        {"shard": [number], "packet": [packet], "frequent": frequent_array}
    )


def _build_packet_batch(packets: pa.RecordBatch) -> pa.RecordBatch:
    null_columns = [
        pa.nulls(len(packets), dtype) for dtype in (pa.int64(), pa.float64())
    ]
    return pa.record_batch(
        [*packets.columns, *null_columns], ["shard", "packet", "key", "value"]
    )


def _build_value_batch(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    null_columns = [pa.nulls(len(keys), dtype) for dtype in (pa.int64(), pa.binary())]
    return pa.record_batch(
        [*null_columns, keys, values], ["shard", "packet", "key", "value"]
    )
