"""Tests for compact windows and passage-level deduplication."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rotorwatch.llm import compact_windows as span_search
from rotorwatch.llm import recurring_spans, substring_dedup
from rotorwatch.llm.arrays import Words
from rotorwatch.llm.compact_windows import compact_windows, dense_ranges, similar_spans
from rotorwatch.llm.substring_dedup import PassageSearchConfig, remove_repeated_passages
from rotorwatch.operators.series import ChunkedSeries
from tests.llm.samples import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support import table, collect_sorted_tuples


def shingles(passage: list[str]) -> set[tuple]:
    return set(zip(*(passage[offset:] for offset in range(5))))


def jaccard(left: list[str], right: list[str]) -> float:
    return len(shingles(left) & shingles(right)) / len(shingles(left) | shingles(right))


def test_each_passage_has_one_window_per_hash_with_matching_minhash():
    rng = Random(1)
    texts = [words(rng, 90), [], words(rng, 11), ["a", "b"] * 40, words(rng, 12)]
    passages = [
        (n, pos) for n, text in enumerate(texts) for pos in range(len(text) - 11)
    ]

    def build_windows(texts):
        return compact_windows(Words.of(pa.array(map(" ".join, texts))), 3, 12, 4)

    per_text = build_windows(texts)
    per_passage = build_windows(texts[n][pos : pos + 12] for n, pos in passages)
    for passage_idx, (text_idx, pos) in enumerate(passages):
        start = sum(map(len, texts[:text_idx])) + pos
        covering = (
            (per_text.text == text_idx)
            & (per_text.first <= start)
            & (start <= per_text.last)
        )
        assert (
            per_text.signature[covering].tolist()
            == per_passage.signature[per_passage.text == passage_idx].tolist()
        )
    assert (
        (per_text.last - per_text.first + 1).sum()
        == 4 * len(passages)
        > 3 * len(per_text.text)
    )


def test_removes_near_duplicate_passages_and_preserves_other_text(spark):
    rng = Random(2)
    rows, expected_spans = [], {}
    for index in range(90):
        passage = words(rng, rng.choice([30, 49, 51, 60, 120, 200]))
        variant = list(passage)
        for pos in range(20, len(passage) - 10, rng.choice([8, 55, 1000])):
            variant[pos] = "changed"
        prefix_len = rng.choice([0, 3, 80])
        rows.append((index, " ".join([*words(rng, 40), *passage, *words(rng, 9)])))
        rows.append(
            (
                100 + index,
                " ".join([*words(rng, prefix_len), *variant, *words(rng, 30)]),
            )
        )
        if len(passage) >= 50 and jaccard(passage, variant) >= 0.8:
            expected_spans[100 + index] = (prefix_len, prefix_len + len(passage), index)

    docs = documents(spark, rows + make_edge_case_rows())
    result = remove_repeated_passages(
        docs, PassageSearchConfig(shard_bytes=100_000)
    ).collect()
    changed = {row.doc_id: row for row in result if row.passages}
    assert changed.keys() == expected_spans.keys() and len(expected_spans) > 30
    for doc_id, (start, end, source_id) in expected_spans.items():
        row, original = changed[doc_id], dict(rows)[doc_id].split()
        assert [passage[:3] for passage in row.passages] == [(start, end, source_id)]
        assert row.text.split() == original[:start] + original[end:]
        assert (row.n_words, row.removed_words) == (len(original), end - start)
    unchanged = [
        (doc_id, text or "")
        for doc_id, text in rows + make_edge_case_rows()
        if doc_id not in expected_spans
    ]
    assert sort_rows(row[:2] for row in result if not row.passages) == sort_rows(
        unchanged
    )


def test_frequent_passage_keeps_only_first_complete_occurrence(spark):
    rng = Random(3)
    common = words(rng, 55)
    rows = [(0, " ".join(common[:48])), (1, " ".join(common[7:]))]
    rows += [
        (n, f"{generate_text(rng, 20)} {n}\n{' '.join(common)}\n{n}")
        for n in range(2, 200)
    ]
    result = remove_repeated_passages(documents(spark, rows))
    assert collect_sorted_tuples(result, "doc_id", "removed_words") == [
        (n, 55 * (n > 2)) for n in range(200)
    ]


def test_detects_exact_duplicate_with_frequent_fragments(spark):
    rng = Random(4)
    passage = words(rng, 60)
    parts = [
        passage if n in (10, 20) else passage[:40] if n % 2 else passage[20:]
        for n in range(25)
    ]
    rows = [
        (n, " ".join(words(rng, 12) + part + words(rng, 12)))
        for n, part in enumerate(parts)
    ]
    result = remove_repeated_passages(
        documents(spark, rows), PassageSearchConfig(min_agreeing=8)
    )
    assert collect_sorted_tuples(
        result.filter("removed_words > 0"), "doc_id", "removed_words"
    ) == [(20, 60)]


def test_similar_spans_coverage_matches_brute_force():
    rng = Random(5)
    for _ in range(200):
        source, target = list(range(40)), []
        for token in source:
            target += rng.choices(
                [[token], [], [100 + token], [token, 200]], [18, 1, 2, 1]
            )[0]
        expected = set()
        for first, last in combinations(
            [n for n, token in enumerate(target) if token < 40], 2
        ):
            target_set = set(target[first : last + 1])
            source_set = set(range(target[first], target[last] + 1))
            if (
                last - first >= 11
                and len(target_set & source_set) / len(target_set | source_set) >= 0.8
            ):
                expected.update(range(first, last + 1))
        spans = similar_spans(np.array(target), np.array(source), 12, 0.8)
        assert {n for start, end, _ in spans for n in range(start, end)} == expected


def test_removes_similar_passages_when_document_similarity_is_below_threshold(spark):
    rng = Random(6)
    texts = [words(rng, 67), words(rng, 599)]
    texts += [
        [word if n % 30 else "changed" for n, word in enumerate(text, 1)]
        for text in texts
    ]
    result = remove_repeated_passages(
        documents(spark, list(enumerate(map(" ".join, texts))))
    )
    assert collect_sorted_tuples(result, "doc_id", "removed_words") == [
        (0, 0),
        (1, 0),
        (2, 59),
        (3, 599),
    ]


def test_detects_near_duplicate_with_frequent_fragments(spark):
    rng = Random(7)
    texts = []
    for _ in range(8):
        passage = words(rng, 50)
        variant = [*passage[:27], "changed", *passage[28:]]
        for text in (passage, variant):
            for fragment in (passage[:27], passage[28:]) * 6:
                texts.append(words(rng, 15) + fragment + words(rng, 15))
            texts.append(text)
    result = remove_repeated_passages(
        documents(spark, list(enumerate(map(" ".join, texts))))
    )
    changed = {row.doc_id: row.passages for row in result.collect() if row.passages}
    assert changed == {n: [(0, 50, n - 13, 41 / 51)] for n in range(25, len(texts), 26)}


def test_duplicates_within_document_keep_only_first_occurrence(spark):
    rng = Random(8)
    exact, near, tandem, filler_a, filler_b = (words(rng, 60) for _ in range(5))
    texts = [
        [*exact, *filler_a, *exact, *filler_b, *exact],
        [*near, "one", *near[:30], "changed", *near[31:]],
        [*tandem, *tandem, *tandem[:30]],
        ["a", "b"] * 40,
        ["c"] * 130,
    ]
    result = remove_repeated_passages(
        documents(spark, list(enumerate(map(" ".join, texts))))
    )
    expected = [
        [*exact, *filler_a, *filler_b],
        [*near, "one"],
        tandem,
        texts[3],
        ["c"] * 50,
    ]
    assert [
        text.split() for _, text in collect_sorted_tuples(result, "doc_id", "text")
    ] == expected


@pytest.fixture
def compared(spark, monkeypatch):
    """An accumulator counting the candidate pairs passed to `recurring_spans._compare`."""
    pair_count = spark.sparkContext.accumulator(0)
    original_compare = recurring_spans._compare

    def compare_spy(config, batches):
        for batch in batches:
            pair_count.add(len(batch))
            yield from original_compare(config, [batch])

    monkeypatch.setattr(recurring_spans, "_compare", compare_spy)
    return pair_count


def test_variants_of_one_text_avoid_all_pairs_comparison(spark, uncut, compared):
    original = words(Random(11), 110)
    texts = [original]
    for n in range(40):
        changed = {60 + n % 8, 70 + n // 8}
        texts.append(
            [
                f"{n}-{pos}" if pos in changed else word
                for pos, word in enumerate(original)
            ]
        )
        texts[-1][20] = f"{n}"
    remove_repeated_passages(
        documents(spark, list(enumerate(map(" ".join, texts))))
    ).collect()
    assert 0 < compared.value <= 2 * len(texts)


def test_repetitive_texts_with_shared_phrase_skip_pairwise_comparison(
    spark, uncut, compared
):
    rng = Random(9)
    phrase = words(rng, 16)
    texts = [" ".join((words(rng, 14) + phrase) * 6) for _ in range(30)]
    result = remove_repeated_passages(
        documents(spark, list(enumerate(texts)))
    ).collect()
    sources = {
        row.doc_id: {passage.source_id for passage in row.passages} for row in result
    }
    assert sources == {n: {n} for n in range(30)}
    assert compared.value == 0


def find_candidate_pairs(spark, keys: list[list[int]]):
    """Pair each text with the earlier texts that share one of its join keys."""
    texts = table(spark, "doc_id LONG, keys ARRAY<LONG>", list(enumerate(keys)))
    source_entry = F.struct(F.col("doc_id").alias("digest"), "keys")
    texts = texts.withColumns(
        {
            "text_hash": F.lit(0),
            "last_id": F.col("doc_id") - 1,
            "offers": F.array(source_entry),
        }
    )
    return recurring_spans._candidate_pairs(
        texts, recurring_spans._build_source_index(texts, texts)
    )


def test_texts_that_share_any_key_are_paired(spark):
    rng = Random(12)
    keys = [rng.sample(range(40), rng.randint(1, 4)) for _ in range(30)]
    keys += [
        list(range(start, start + rng.randint(1, 6))) for start in [*range(30)] * 2
    ]
    rng.shuffle(keys)
    expected = [
        (n, m) for n in range(len(keys)) for m in range(n) if {*keys[n]} & {*keys[m]}
    ]
    assert (
        collect_sorted_tuples(find_candidate_pairs(spark, keys), "doc_id", "source_id")
        == expected
    )


def test_shared_key_run_yields_one_join_row_per_pair(spark, monkeypatch):
    monkeypatch.setattr(type(spark.range(0)), "distinct", lambda df: df)
    assert (
        find_candidate_pairs(spark, [[-1 - n, *range(100)] for n in range(10)]).count()
        == 45
    )


def test_dense_ranges_returns_maximal_dense_spans():
    rng = Random(10)
    for _ in range(300):
        tokens = rng.choices(range(rng.choice([3, 9, 12])), k=30)
        expected = []
        for start in range(30):
            for end in range(30, start + 5, -1):
                distinct = set(tokens[start:end])
                is_dense = (
                    sum(token % 4 > 0 for token in distinct) / len(distinct) >= 0.8
                )
                is_maximal = not expected or end > expected[-1][1]
                if (
                    is_dense
                    and is_maximal
                    and tokens[start] % 4
                    and tokens[end - 1] % 4
                ):
                    expected.append((start, end))
        assert (
            list(dense_ranges(np.array(tokens), np.array(tokens) % 4 > 0, 6, 0.8))
            == expected
        )


def test_ordered_runs_fast_path_matches_set_based_search(monkeypatch):
    rng, cases = Random(13), []
    for _ in range(300):
        target, source = (
            np.array([n if rng.random() < 0.93 else n + id_offset for n in sampled])
            for id_offset in (100, 200)
            for sampled in [sorted(rng.sample(range(80), rng.randint(68, 80)))]
        )
        expected = list(span_search._spans_between_gaps(target, source, 12, 0.8))
        uncovered = np.ones(len(target), bool)
        for start, end, _ in expected:
            uncovered[start:end] = False
        if uncovered.any():
            expected += span_search._aligned_spans(target, source, 12, 0.8, uncovered)
        cases.append((target, source, expected))
    monkeypatch.delattr(span_search, "_spans_between_gaps")
    monkeypatch.delattr(span_search, "_aligned_spans")
    for target, source, expected in cases:
        assert list(similar_spans(target, source, 12, 0.8)) == expected


def test_only_skewed_minhashes_are_sorted_across_tasks(spark, setting, monkeypatch):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 11)
    rng = Random(14)
    sorted_ids = set()
    original_of = ChunkedSeries.of
    rare = generate_text(rng, 70)
    common = generate_text(rng, 55)

    def series_spy(df, *args):
        sorted_ids.update(row.doc_id for row in df.select("doc_id").collect())
        return original_of(df, *args)

    monkeypatch.setattr(ChunkedSeries, "of", series_spy)
    rows = [(n, common if n % 30 else rare) for n in range(88)]
    docs = documents(spark, rows).repartition(1).sortWithinPartitions("doc_id")
    result = remove_repeated_passages(docs).collect()
    expected = {
        n: [(0, 55, 1, 1.0) if n % 30 else (0, 70, 0, 1.0)] for n in range(2, 88)
    }
    assert {row.doc_id: row.passages for row in result if row.passages} == expected
    assert sorted_ids == {n for n in range(88) if n % 30}


def test_materialized_rows_scale_with_duplicate_count_not_word_count(
    spark, uncut, monkeypatch
):
    rng = Random(15)
    row_counts = []
    original_stored = substring_dedup.stored

    def stored_spy(*args):
        df = original_stored(*args)
        row_counts.append(df.count())
        return df

    for module in (substring_dedup, recurring_spans):
        monkeypatch.setattr(module, "stored", stored_spy)
    original = words(rng, 1200)
    variant = [
        "changed" if n in (1170, 1180, 1190) else word
        for n, word in enumerate(original)
    ]
    variant = [
        word if n % 40 or n > 1160 else "other" for n, word in enumerate(variant, 1)
    ]
    original_df, variant_df = (
        documents(spark, [row]) for row in enumerate(map(" ".join, [original, variant]))
    )
    result = remove_repeated_passages(original_df.union(variant_df))
    assert collect_sorted_tuples(result.filter("removed_words > 1100"), "doc_id") == [
        (1,)
    ]
    assert max(row_counts) < 100


def test_variants_join_once_per_family_without_losing_pairs(spark, monkeypatch):
    keys = [[key for key in range(200) if key % 20 != n] for n in range(12)] + [
        [500],
        [500, 7],
    ]
    texts = table(
        spark, "doc_id LONG, keys ARRAY<LONG>", list(enumerate(keys))
    ).selectExpr(
        "*",
        "0 text_hash",
        "doc_id - 1 last_id",
        "array(struct(doc_id AS digest, keys)) offers",
    )
    source_index = recurring_spans._build_source_index(texts, texts).localCheckpoint()
    families = recurring_spans._find_family_keys(source_index).localCheckpoint()
    related = [(n, m) for n in (*range(12), 13) for m in range(min(n, 12))]
    pairs = recurring_spans._candidate_pairs_by_family(texts, source_index, families)
    assert collect_sorted_tuples(pairs, "doc_id", "source_id") == [*related, (13, 12)]

    def deduplicate_unless_pairs(df):
        return df if df.columns == pairs.columns else df.dropDuplicates()

    monkeypatch.setattr(type(pairs), "distinct", deduplicate_unless_pairs)
    # The other eleven variants form a second family on the keys missing from the first variant.
    expected_matches = [*related, (13, 12), *combinations(range(1, 12), 2)]
    assert recurring_spans._candidate_pairs_by_family(
        texts, source_index, families
    ).count() == len(expected_matches)


def test_pruning_drops_only_sources_that_add_no_passages():
    rng = Random(16)
    config = PassageSearchConfig(passage_words=16)
    pruned_count = 0

    def make_variant(id_offset: int) -> np.ndarray:
        edits = (
            ([n], [], [id_offset + n], [n, id_offset], [79 - n]) for n in range(80)
        )
        return np.array(
            [
                n
                for options in edits
                for n in rng.choices(options, [400, 10, 30, 2, 1])[0]
            ]
        )

    for _ in range(200):
        target = make_variant(100)
        sources = [(n, (make_variant(200), [])) for n in range(5, 15)]
        known_source = rng.choice([0, 9]), rng.choice(sources)[1][0]
        known_passages = recurring_spans.find_additional_passages(
            config, [], 0, target, *known_source
        )
        retained = dict(
            recurring_spans._prune_sources(
                config, known_passages, target, iter(sources)
            )
        )
        for source_id, (source, _) in sources:
            if source_id not in retained:
                pruned_count += 1
                new_passages = recurring_spans.find_additional_passages(
                    config, known_passages, 0, target, source_id, source
                )
                assert not new_passages
    assert pruned_count > 200


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
