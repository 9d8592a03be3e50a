"""Tests for tokenization, dominance reduction, best-fit decreasing and sequence packing."""

import os
import tracemalloc
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rotorwatch.llm import tokens
from rotorwatch.llm.bin_plan import best_fit_decreasing, reduce_by_dominance
from rotorwatch.llm.packing import TOKENIZER_FILE, assemble_sequences, pack_documents
from rotorwatch.llm.tokens import Encoder, id_bytes
from tests.llm.samples import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support import collect_sorted_tuples


def get_tokenizer_path(name: str = TOKENIZER_FILE) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    @cache
    def find_min_bins(remaining: tuple, free_spaces: tuple) -> int:
        if not remaining:
            return len(free_spaces)
        size, rest = remaining[-1], remaining[:-1]
        choices = [(*free_spaces, capacity - size)] + [
            (*free_spaces[:n], free_space - size, *free_spaces[n + 1 :])
            for n, free_space in enumerate(free_spaces)
            if free_space >= size
        ]
        return min(find_min_bins(rest, tuple(sorted(choice))) for choice in choices)

    return find_min_bins(tuple(sorted(sizes)), ())


def get_packed_sizes(patterns) -> list[int]:
    return [
        size
        for bins, items in patterns
        for size, copies in items
        for _ in range(bins * copies)
    ]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_cached_encoding_matches_full_text_tokenization(name):
    parts = "The the IT'S it's 's ' . .. ,! ? 12 x1 É é é J̌ Σ ΑΣ İ ß 漢 😀 <|endoftext|> <|"
    parts = [*parts.split(), *" \n\t\v  \x1c\x85", " ", " "]
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    rng = Random(1)
    encoder = Encoder(get_tokenizer_path(name).read_text("utf-8"))
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 8)))
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text.encode()) == id_bytes(expected), text


def test_word_cache_has_low_memory_overhead():
    encoder = Encoder(get_tokenizer_path().read_text("utf-8"))
    text = " ".join(set(words(Random(5), 60_000))).encode()
    encoder.encode(b"first")
    tracemalloc.start()
    try:
        baseline_bytes = pa.total_allocated_bytes()
        payload_bytes = len(text) + len(encoder.encode(text))
        retained_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - baseline_bytes
        )
    finally:
        tracemalloc.stop()
    assert retained_bytes < 2 * payload_bytes


def test_size_based_cache_eviction_bounds_memory_and_preserves_ids(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 50_000)
    monkeypatch.setattr(tokens, "_LOT_BYTES", 10_000)
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    rng = Random(6)
    encoder = Encoder(get_tokenizer_path().read_text("utf-8"))
    baseline_bytes = pa.total_allocated_bytes()
    for _ in range(60):
        texts = [
            generate_text(rng, 50).title() + "?!",
            "",
            "-".join(words(rng, 200)),
            " ",
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode_all(pa.array(texts)) == list(map(id_bytes, expected))
        assert pa.total_allocated_bytes() - baseline_bytes < 60_000


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, set_sizes = Random(2), set()
    for _ in range(400):
        sizes = [rng.randint(5, 24) for _ in range(rng.randint(1, 9))]
        fixed, remaining_counts = reduce_by_dominance(np.bincount(sizes, minlength=31))
        remaining = np.repeat(np.arange(31), remaining_counts).tolist()
        assert sorted(get_packed_sizes(fixed) + remaining) == sorted(sizes)
        assert sum(bins for bins, _ in fixed) + optimal_bin_count(
            remaining, 30
        ) == optimal_bin_count(sizes, 30)
        set_sizes |= {sum(copies for _, copies in items) for _, items in fixed}
    assert set_sizes == {1, 2, 3}


def test_histogram_best_fit_matches_per_item_best_fit():
    rng = Random(3)
    for _ in range(100):
        sizes, loads = rng.choices(rng.sample(range(1, 51), 6), k=80), []
        for size in sorted(sizes, reverse=True):
            best_load = max((load for load in loads if load + size <= 50), default=0)
            if best_load:
                loads.remove(best_load)
            loads.append(best_load + size)
        patterns = best_fit_decreasing(np.bincount(sizes, minlength=51))
        planned_loads = [
            sum(s * n for s, n in items)
            for bins, items in patterns
            for _ in range(bins)
        ]
        assert sorted(planned_loads) == sorted(loads)
        assert sorted(get_packed_sizes(patterns)) == sorted(sizes)


def test_packs_each_piece_once_into_contiguous_sequences(spark):
    rng, capacity = Random(4), 256
    rows = [
        (n, generate_text(rng, rng.randint(1, 90))) for n in range(150)
    ] + make_edge_case_rows()
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    len(piece_tokens),
                    zlib.crc32(id_bytes(piece_tokens)),
                )
            )

    packed_df = pack_documents(documents(spark, rows), capacity=capacity)
    assert collect_sorted_tuples(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sort_rows(expected)
    pieces_by_sequence = {}
    for piece in packed_df.orderBy("offset").collect():
        pieces_by_sequence.setdefault(piece.sequence_id, []).append(piece)
    for sequence in assemble_sequences(packed_df).collect():
        pieces = pieces_by_sequence[sequence.sequence_id]
        *offsets, size = accumulate((piece.length for piece in pieces), initial=0)
        assert sequence.offsets == offsets and size <= capacity
        assert sequence.ids == b"".join(piece.ids for piece in pieces)
    assert len(pieces_by_sequence) <= sum(piece[3] for piece in expected) / capacity + 3


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, [])).count() == 0
