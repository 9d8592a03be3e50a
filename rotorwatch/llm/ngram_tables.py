"""Partitioning scheme and shard format for the table of one n-gram order.

N-grams are sharded by context and co-located with the context's backoff weight, so a single lookup
returns either the probability or the backoff weight. A frequent context is salted across several
shards by the following word, and its weight is replicated to each. N-grams are represented as lists
of id columns.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd

from rotorwatch.llm.arrays import (
    hash_rows,
    mix64,
    sizes_to_offsets,
    run_starts,
    radix_argsort,
)
from rotorwatch.llm.packets import ShardRouter, pack, assign_shards, unpack

Ngrams = Sequence[np.ndarray]

# Column indices of `context_sums`; from `SEEN_ONCE` on, the number of n-grams with count 1, 2, ...
TOTAL, LOWER_MASS, SEEN_ONCE = range(3)

_ID_BITS = 38
_SEARCH_BATCH_SIZE = 2048


class NgramIndex:
    """Trie-style index for exact lookups in sorted, distinct n-grams."""

    def __init__(self, ngrams: Ngrams, size: int):
        self._levels, self._size = [], size
        parents = 0
        for column in ngrams[:-1]:
            edges = parents | column
            starts = run_starts([edges], size)
            self._levels.append(edges.take(starts))
            parents = (np.arange(len(starts)) << _ID_BITS).repeat(
                np.diff(starts, append=size)
            )
        self._levels += [parents | column for column in ngrams[-1:]]

    def find(self, ngrams: Ngrams, size: int) -> np.ndarray:
        """Return the row index of each of `size` n-grams, or -1. Fastest on nearly sorted input."""
        nodes = np.full(size, 0 if self._size else -1)
        for edges, column in zip(self._levels, ngrams):
            nodes = _lookup_edges(edges, nodes, column)
        return nodes


@dataclass(frozen=True)
class SmallNgramTable:
    """Small sorted lookup table from n-grams to numeric values, sent to every task."""

    grams: list[list[int]] = field(default_factory=list)
    values: list[list[float]] = field(default_factory=list)

    def find(self, ngrams: Ngrams, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Look up `size` n-grams and return the input rows and table positions of the matches."""
        keys = np.array(self.grams, np.int64).reshape(len(self.grams), len(ngrams))
        # Frequent words have the lowest ids, so an upper-bound check prunes most n-grams.
        is_candidate = np.ones(size, bool)
        for column, max_id in zip(ngrams, keys.max(axis=0, initial=-1)):
            is_candidate &= column <= max_id
        rows = np.flatnonzero(is_candidate)
        indices = NgramIndex(keys.T, len(keys)).find(
            [ids[rows] for ids in ngrams], len(rows)
        )
        return rows[indices >= 0], indices[indices >= 0]

    def column(self, index: int) -> np.ndarray:
        """Return the value column at `index`, with one entry per n-gram."""
        return np.array([values[index] for values in self.values])


@dataclass(frozen=True)
class ShardLayout:
    """Metadata that tasks need to locate and read a table's shards.

    `split_contexts` holds the shard count of each frequent context, and `split_weights` its
    denominator and log10 backoff weight. `frequent` holds the count and denominator of hot n-grams,
    which are queried too often for one shard to serve. Each has at most a few entries per shard.
    """

    order: int
    shards: int
    split_contexts: SmallNgramTable
    discounts: list[float] = field(default_factory=list)
    split_weights: SmallNgramTable = field(default_factory=SmallNgramTable)
    frequent: SmallNgramTable = field(default_factory=SmallNgramTable)

    @property
    def route(self) -> ShardRouter:
        """The router for this table's shards."""
        return ShardRouter(self.shards)

    def place(self, ngrams: Ngrams) -> np.ndarray:
        """Return the id of the shard that stores each n-gram."""
        size = len(ngrams[-1])
        hashes = hash_rows(ngrams[:-1], size)
        rows, indices = self.split_contexts.find(ngrams[:-1], size)
        shard_counts = self.split_contexts.column(0).astype(np.uint64)
        hashes[rows] += mix64(ngrams[-1][rows]) % shard_counts[indices]
        return assign_shards(hashes, self.shards)

    def where_to_ask(self, ngrams: Ngrams, salts: np.ndarray) -> np.ndarray:
        """Return the shards to query: like `place`, but salt hot n-grams, which any shard serves."""
        shard_ids = self.place(ngrams)
        rows, indices = self.frequent.find(ngrams, len(shard_ids))
        shard_ids[rows] = assign_shards(
            hash_rows([indices, salts[rows]], len(rows)), self.shards
        )
        return shard_ids

    def probabilities(self, counts: np.ndarray, denominators: np.ndarray) -> np.ndarray:
        """Return the discounted relative frequencies for the given n-gram counts."""
        factors = np.array([0.0, *self.discounts, 1.0])
        return factors.take(counts, mode="clip") * counts / denominators


class Shard:
    """One decoded shard: its contexts, their backoff weights and their next-word counts."""

    def __init__(self, packet: bytes | None, layout: ShardLayout):
        columns = (
            unpack(packet) if packet else np.zeros((layout.order + 5, 0), np.int64)
        )
        *self.contexts, sizes, self.denominators, weight_codes, weights = columns[:-2]
        self.layout, (self.words, self.counts) = layout, columns[-2:]
        self.log_weights = weights.view(np.float64)[weight_codes]
        self.context_of = np.repeat(np.arange(len(sizes)), sizes)
        self._context_index = NgramIndex(self.contexts, len(sizes))
        self._edges = self.context_of << _ID_BITS | self.words

    def look_up(self, ngrams: Ngrams) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each n-gram's count (0 if unseen), context denominator and log10 weight."""
        size = len(ngrams[-1])
        frequent = self.layout.frequent
        split = self.layout.split_weights
        starts = run_starts(ngrams[:-1], size)
        contexts = self._context_index.find(
            [ids.take(starts) for ids in ngrams[:-1]], len(starts)
        )
        contexts = contexts.repeat(np.diff(starts, append=size))
        counts = np.append(self.counts, 0)[
            _lookup_edges(self._edges, contexts, ngrams[-1])
        ]
        denominators = np.append(self.denominators, 1)[contexts]
        log_weights = np.append(self.log_weights, 0.0)[contexts]

        rows, indices = frequent.find(ngrams, size)
        counts[rows], denominators[rows] = (
            frequent.column(0)[indices],
            frequent.column(1)[indices],
        )
        rows, indices = split.find(ngrams[:-1], size)
        log_weights[rows] = split.column(1)[indices]
        return counts, denominators, log_weights


def build_shard(
    layout: ShardLayout,
    ngrams: Ngrams,
    counts: np.ndarray,
    lower_probs: np.ndarray,
    crowd: int,
) -> tuple[bytes, list[list[int]]]:
    """Serialise n-grams into a `Shard` packet, given their lower-order probabilities.

    Also returns the ids, count and denominator of each n-gram that occurs more than `crowd` times.
    """
    order = radix_argsort(ngrams)
    *ngrams, counts, lower_probs = (
        column.take(order) for column in (*ngrams, counts, lower_probs)
    )
    starts = run_starts(ngrams[:-1], len(counts))
    sizes = np.diff(starts, append=len(counts))
    contexts = [col[starts] for col in ngrams[:-1]]

    context_ids = np.repeat(np.arange(len(sizes)), sizes)
    discount_mass = np.append(_discount_mass_per_ngram(layout.discounts), 0.0).take(
        counts - 1, mode="clip"
    )
    sums = (
        np.bincount(context_ids, values)
        for values in (counts, discount_mass, lower_probs)
    )
    denominators, log_weights = _backoff_weights(*sums)
    rows, indices = layout.split_weights.find(contexts, len(sizes))
    denominators[rows] = layout.split_weights.column(0)[indices]
    log_weights[rows] = layout.split_weights.column(1)[indices]
    weight_codes, weights = pd.factorize(log_weights)
    context_columns = [
        *contexts,
        sizes,
        denominators,
        weight_codes,
        weights.view(np.int64),
    ]

    rows = np.flatnonzero(counts > crowd)
    frequent = [
        *(column[rows] for column in ngrams),
        counts[rows],
        denominators[context_ids[rows]],
    ]
    return (
        pack([*context_columns, ngrams[-1], counts]),
        np.column_stack(frequent).tolist(),
    )


def sum_ngram_counts(
    ngrams: Ngrams, counts: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the distinct n-grams, sorted by suffix, and the total count of each."""
    order = radix_argsort([*ngrams[1:], ngrams[0]])
    *ngrams, counts = (column.take(order) for column in (*ngrams, counts))
    starts = run_starts(ngrams, len(order))
    sums = np.diff(sizes_to_offsets(counts).take(starts), append=counts.sum())
    return [column.take(starts) for column in ngrams], sums


def context_sums(
    contexts: np.ndarray, counts: np.ndarray, lower_probs: np.ndarray, max_count: int
) -> np.ndarray:
    """Aggregate the statistics for each context's backoff weight. Partial results are additive."""
    size = contexts.max(initial=-1) + 1
    sums = np.zeros((SEEN_ONCE + max_count + 1, size))
    sums[TOTAL], sums[LOWER_MASS] = np.bincount(contexts, counts), np.bincount(
        contexts, lower_probs
    )
    count_bins = SEEN_ONCE + np.minimum(counts - 1, max_count)
    np.add.at(sums.reshape(-1), count_bins * size + contexts, 1.0)
    return sums[:-1].T


def overall_sums(
    counts: np.ndarray, lower_probs: np.ndarray, max_count: int
) -> np.ndarray:
    """Return the `context_sums` statistics aggregated over all contexts."""
    count_of_counts = np.bincount(
        np.minimum(counts, max_count + 1), minlength=max_count + 2
    )
    return np.array([counts.sum(), lower_probs.sum(), *count_of_counts[1:-1]])


def good_turing_discounts(histogram: Sequence[float]) -> list[float]:
    """Compute Katz discount factors for counts 1 to k from the `histogram` of counts 1 to k + 1.

    If sparse data gives a factor outside (0, 1], that count is not discounted.
    """
    histogram, counts = np.asarray(histogram, np.float64), np.arange(1, len(histogram))
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = len(histogram) * histogram[-1] / histogram[0]
        factors = (
            (counts + 1) * histogram[1:] / (counts * histogram[:-1]) - correction
        ) / (1 - correction)
    return np.where((factors > 0) & (factors <= 1), factors, 1.0).tolist()


def normalise(
    sums: np.ndarray, discounts: Sequence[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's denominator and log10 backoff weight so its probabilities sum to one.

    A context whose counts are all too high to be discounted reserves one extra count, so that no
    following word has zero probability.
    """
    discount_mass = sums[
        :, SEEN_ONCE : SEEN_ONCE + len(discounts)
    ] @ _discount_mass_per_ngram(discounts)
    return _backoff_weights(sums[:, TOTAL], discount_mass, sums[:, LOWER_MASS])


def _discount_mass_per_ngram(discounts: Sequence[float]) -> np.ndarray:
    return np.arange(1, len(discounts) + 1) * (1 - np.array(discounts))


def _backoff_weights(
    totals: np.ndarray, discount_mass: np.ndarray, lower_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pseudocounts = discount_mass == 0
    denominators = totals + pseudocounts
    weights = (discount_mass + pseudocounts) / denominators / (1 - lower_mass)
    return denominators.astype(np.int64), np.log10(weights)


def _lookup_edges(
    edges: np.ndarray, nodes: np.ndarray, words: np.ndarray
) -> np.ndarray:
    """Return the index of each (node, word) pair in the sorted `edges`, or -1 if missing."""
    if not len(edges):
        return np.full(len(nodes), -1)
    keys = nodes << _ID_BITS | words
    indices = np.empty_like(keys)
    # With nearly sorted keys, each batch searches a narrow range of edges that stays in CPU cache.
    for start in range(0, len(keys), _SEARCH_BATCH_SIZE):
        batch = keys[start : start + _SEARCH_BATCH_SIZE]
        low, high = edges.searchsorted([batch.min(), batch.max()])
        np.add(
            edges[low:high].searchsorted(batch),
            low,
            out=indices[start : start + len(batch)],
        )
    return np.where(edges.take(indices, mode="clip") == keys, indices, -1)
