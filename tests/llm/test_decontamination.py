"""Tests for benchmark leak detection, checked against exact edit distances."""

from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rotorwatch.llm.cgk import find_closest_passage, embed
from rotorwatch.llm.corpus import TABLE_SCHEMAS
from rotorwatch.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
)
from tests.llm.samples import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support import table, collect_sorted_tuples


def edit_distance(pattern: list, text: list, match_substring: bool = False) -> int:
    row = [0 if match_substring else n for n in range(len(text) + 1)]
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row) if match_substring else row[-1]


def apply_random_edits(rng: Random, tokens: list[str], num_edits: int) -> list[str]:
    tokens = list(tokens)
    for _ in range(num_edits):
        pos, (num_deleted, num_inserted) = rng.randrange(len(tokens)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        tokens[pos : pos + num_deleted] = words(rng, num_inserted)
    return tokens


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=70),
    st.lists(st.integers(0, 3), max_size=90),
)
def test_closest_passage_has_minimum_edit_distance(pattern, text):
    distance, start, end = find_closest_passage(pattern, text)
    assert (
        distance
        == edit_distance(pattern, text, True)
        == edit_distance(pattern, text[start:end])
    )


def test_embedding_maps_shift_to_small_hamming_distance():
    rng = np.random.default_rng(1)
    original, unrelated = rng.integers(1, 1 << 32, (2, 200), np.uint32)
    random_bits = rng.integers(0, 1 << 32, (300, 101), np.uint32)
    embeddings = embed(
        np.array([original, np.roll(original, 1), unrelated]), random_bits
    )
    _, shifted_distance, unrelated_distance = np.median(
        (embeddings != embeddings[..., :1]).sum(axis=0), axis=0
    )
    assert shifted_distance < 20 and unrelated_distance == 300


def test_finds_leaks_only_within_max_edit_distance(spark):
    rng = Random(2)
    items = [words(rng, length) for length in (5, 9, 14, 23, 40, 59, 71, 150)]
    rows, expected = [], set()
    for doc_id in range(400):
        item_id = doc_id % len(items)
        max_edits = len(items[item_id]) // 5
        variant = apply_random_edits(
            rng,
            items[item_id],
            rng.choice([0, max_edits, max_edits, 2 * max_edits + 1]),
        )
        tokens = [
            *words(rng, rng.choice([0, 9])),
            *variant,
            *words(rng, rng.choice([0, 9])),
        ]
        rows.append((doc_id, " ".join(tokens)))
        if (distance := edit_distance(items[item_id], tokens, True)) <= max_edits:
            expected.add((doc_id, item_id, distance))
    benchmark_df = table(
        spark, TABLE_SCHEMAS["benchmark"], enumerate(map(" ".join, items))
    )
    leaks_df = find_leaks(
        documents(spark, rows), benchmark_df, LeakSearchConfig(block_chars=1500)
    )
    actual = set(collect_sorted_tuples(leaks_df, "doc_id", "item_id", "distance"))
    assert {leak for leak in expected if leak[2] == 0} <= actual <= expected
    assert len(actual) >= 0.99 * len(expected) and 280 < len(expected) < 350


def test_drops_leaks_despite_casing_punctuation_and_edge_case_rows(spark):
    rng = Random(3)
    item = "Wie groß ist die Straße, wirklich?"
    items = [
        (1, item),
        (1, item),
        (None, "这是一个测试问题"),
        (3, None),
        (4, ""),
        (5, "one"),
    ]
    contaminated_rows = [
        (1, f"{generate_text(rng, 20_000)} „{item.upper()}“"),
        (None, "wie  groß\nist die straße wirklich"),
        (9011, "前面这是一个测试问题后面"),
    ]
    partial_matches = [(2, "Wie groß ist"), (3, "die Straße, wirklich?")]
    docs_df = documents(
        spark, contaminated_rows + partial_matches + make_edge_case_rows()
    )
    clean_df = drop_contaminated(
        docs_df, table(spark, TABLE_SCHEMAS["benchmark"], items)
    )
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == sort_rows(
        partial_matches + make_edge_case_rows()
    )


def test_finds_no_leaks_when_either_table_is_empty(spark):
    rows = [(1, "a b c d e f")]
    assert (
        find_leaks(
            documents(spark, rows), table(spark, TABLE_SCHEMAS["benchmark"], [])
        ).count()
        == 0
    )
    assert (
        find_leaks(
            documents(spark, []), table(spark, TABLE_SCHEMAS["benchmark"], rows)
        ).count()
        == 0
    )
