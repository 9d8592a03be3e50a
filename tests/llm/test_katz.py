"""Tests for the sharded Katz model against an in-memory reference implementation."""

import math
import tracemalloc
from collections import Counter, defaultdict
from functools import cache
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rotorwatch.llm import packets
from rotorwatch.llm.katz import KatzModel
from rotorwatch.llm.katz_training import _count_ngrams, train_katz
from rotorwatch.llm.ngram_tables import (
    SmallNgramTable,
    NgramIndex,
    ShardLayout,
    build_shard,
)
from rotorwatch.llm.vocabulary import END_ID, UNKNOWN_ID, encode_corpus
from tests.llm.samples import documents, sort_rows, make_edge_case_rows, words

END = b""


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END]


def trigrams(text: str | None) -> list[tuple]:
    padded = [END, END, *tokens(text)]
    return list(zip(padded, padded[1:], padded[2:]))


def fit_reference_katz(texts: list[str | None]):
    counts_by_context = defaultdict(Counter)
    for ngram in (ngram for text in texts for ngram in trigrams(text)):
        for offset in range(3):
            counts_by_context[ngram[offset:-1]][ngram[-1]] += 1
    count_of_counts = Counter(
        (len(c), count)
        for c, counts in counts_by_context.items()
        for count in counts.values()
    )

    def discount_count(length: int, count: int) -> float:
        if count > 5:
            return count
        cutoff_ratio = 6 * count_of_counts[length, 6] / count_of_counts[length, 1]
        good_turing = (
            (count + 1)
            * count_of_counts[length, count + 1]
            / count_of_counts[length, count]
        )
        factor = (good_turing / count - cutoff_ratio) / (1 - cutoff_ratio)
        return count * factor if 0 < factor <= 1 else count

    @cache
    def estimate_distribution(context: tuple) -> tuple[dict, float]:
        counts = counts_by_context[context]
        discounted = {
            word: discount_count(len(context), count) for word, count in counts.items()
        }
        total = counts.total() + (discounted == counts)
        lower_order_mass = (
            sum(probability((*context[1:], word)) for word in counts) if context else 0
        )
        probs = {word: count / total for word, count in discounted.items()}
        return probs, (1 - sum(probs.values())) / (1 - lower_order_mass)

    def probability(ngram: tuple) -> float:
        if not ngram:
            return 1.0
        probs, backoff_weight = estimate_distribution(ngram[:-1])
        return probs.get(ngram[-1]) or backoff_weight * probability(ngram[1:])

    return probability


@pytest.fixture(scope="module")
def rows():
    """Documents with skewed word transitions and one very frequent phrase, plus edge cases."""
    rng = Random(1)
    vocabulary, texts = words(rng, 3000), []
    for _ in range(200):
        index = 0
        text = ["OF the", "of the same"] * rng.randint(0, 8)
        for _ in range(60):
            index = (7 * index + int(rng.paretovariate(0.7))) % (
                3000 if rng.random() < 0.1 else 40
            )
            text.append(vocabulary[index])
        texts.append(" ".join(text))
    return [*enumerate(texts), *make_edge_case_rows(first_id=9000)]


@pytest.fixture(scope="module")
def corpus(spark, rows):
    return encode_corpus(documents(spark, rows), training=F.col("doc_id") % 5 != 0)


@pytest.fixture(scope="module")
def model(corpus):
    """A model with many small shards, trained with a low fan-out to force multi-stage routing."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(packets, "FAN_OUT", 8)
        return train_katz(corpus, shard_tokens=1000)


def test_scores_match_reference_model(rows, corpus, model):
    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id % 5]
    probability = fit_reference_katz(train_texts)
    counts = Counter(t for text in train_texts for t in tokens(text))
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        (
            doc_id,
            len(tokens(text)),
            sum(token in counts for token in tokens(text)),
            round(
                sum(math.log10((counts[t] + 1) / smoothed_total) for t in tokens(text)),
                4,
            ),
            sum(math.log10(probability(ngram)) for ngram in trigrams(text)),
        )
        for doc_id, text in rows
    ]
    columns = ["doc_id", "n_tokens", "n_known", F.round("unigram_score", 4), "score"]
    scored = model.score(corpus).select(*columns).collect()
    for actual_row, expected_row in zip(
        sort_rows(scored), sort_rows(expected), strict=True
    ):
        assert actual_row == (
            *expected_row[:-1],
            pytest.approx(expected_row[-1], rel=1e-9),
        )
    assert model.train_tokens == counts.total()
    assert all(
        layout.frequent.grams and min(layout.discounts) < 1 for layout in model.layouts
    )


def test_conditional_probabilities_sum_to_one(model):
    ngrams = [row for order in (1, 2, 3) for row in model.ngrams(order).collect()]
    stored_probs = {tuple(row.ids): row.probability for row in ngrams}
    backoff_weights = {tuple(row.ids[:-1]): row.backoff for row in ngrams}
    vocabulary = [UNKNOWN_ID, *(ngram[0] for ngram in stored_probs if len(ngram) == 1)]

    def probability(ngram: tuple) -> float:
        if not ngram or ngram in stored_probs:
            return stored_probs.get(ngram, 1.0)
        return backoff_weights.get(ngram[:-1], 1.0) * probability(ngram[1:])

    split_contexts = [
        tuple(ids) for layout in model.layouts for ids in layout.split_contexts.grams
    ]
    for context in [
        *split_contexts,
        *Random(2).sample(sorted(backoff_weights), 50),
        (UNKNOWN_ID, 5),
    ]:
        total = math.fsum(probability((*context, word)) for word in vocabulary)
        assert total == pytest.approx(1, 1e-12)


def test_reloaded_model_scores_held_out_text_above_shuffled_text(spark, rows, model):
    held_out = " ".join(text for _, text in rows[:200:5])
    shuffled = " ".join(Random(3).sample(held_out.split(), len(held_out.split())))
    reloaded = KatzModel.load(spark, model.path)
    docs = documents(spark, [(1, held_out), (2, shuffled)])
    scores = reloaded.score(encode_corpus(docs, vocabulary=reloaded.vocabulary))
    held_out_row, shuffled_row = scores.orderBy("doc_id").collect()
    assert reloaded == model and shuffled_row.score < 1.5 * held_out_row.score < 0
    assert held_out_row.score > held_out_row.unigram_score


@pytest.mark.parametrize("given", [[], [(1, "never seen")]])
def test_scores_are_zero_without_training_data(spark, given):
    corpus = encode_corpus(documents(spark, given), training=F.lit(False))
    scores = train_katz(corpus, order=2).score(corpus).collect()
    metrics = [(row.n_known, row.unigram_score, row.score) for row in scores]
    assert metrics == [(0, 0, 0)] * len(given)


@pytest.mark.parametrize("order", [1, 2, 3, 30])
@pytest.mark.parametrize("size", [0, 40])
def test_ngram_counts_are_exact_for_large_ids_and_orders(order, size):
    rng, ids = Random(4), [UNKNOWN_ID, 2, 3, 2**37]
    texts = [[*rng.choices(ids, k=rng.randint(0, 40)), END_ID] for _ in range(size)]
    expected = Counter(
        tuple([*[END_ID] * order, *text[: pos + 1]][-order:])
        for text in texts
        for pos in range(len(text))
    )
    flat_ids = np.array([token for text in texts for token in text], np.int64)
    ngrams, counts = _count_ngrams(
        flat_ids, np.array([len(text) for text in texts], np.int64), order
    )
    by_suffix = sorted(expected.items(), key=lambda entry: (entry[0][1:], entry[0]))
    assert list(zip(zip(*ngrams), counts)) == by_suffix


def test_index_lookup_handles_sorted_and_unsorted_queries():
    rng = np.random.default_rng(5)
    indexed_ngrams = np.unique(rng.integers(5, 90, (2, 4000)), axis=1)
    queries = rng.integers(0, 99, (2, 9000))
    row_by_ngram = {ngram: row for row, ngram in enumerate(zip(*indexed_ngrams))}
    for ngrams in (queries, queries[:, np.lexsort(queries[::-1])]):
        actual = NgramIndex(indexed_ngrams, len(row_by_ngram)).find(ngrams, 9000)
        assert actual.tolist() == [
            row_by_ngram.get(ngram, -1) for ngram in zip(*ngrams)
        ]


def test_build_shard_memory_does_not_scale_with_number_of_discounts():
    def measure_peak_bytes(discounts: list[float]) -> int:
        layout = ShardLayout(2, 1, SmallNgramTable(), discounts)
        ids = np.arange(20_000)
        tracemalloc.start()
        try:
            build_shard(layout, [ids, ids], ids % 7 + 1, np.zeros(len(ids)), crowd=100)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes([0.5] * 20) < 1.2 * measure_peak_bytes([0.5])
