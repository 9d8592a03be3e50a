"""Locality-sensitive hashing (LSH) for edit distance, with exact verification of candidates.

Based on Chakraborty, Goldenberg and Koucký, "Streaming algorithms for embedding and computing edit
distance in the low distance regime" (2016). At each step, a random walk emits the symbol at its
pointer and advances according to a random bit derived from the step and symbol. Two walks
misaligned by an edit drift until they realign and then stay aligned, so a small edit distance maps
to a small Hamming distance. Each hash table samples a few coordinates of one walk. Symbols are
non-zero 32-bit integers; zero is used to pad short rows.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

from rotorwatch.llm.arrays import mix64

WALKS_PER_ROUND = 8
TABLES_PER_WALK = 8
COORDINATES_PER_TABLE = 3

_TRIALS = 1000
_MAX_ROUNDS = 256


@dataclass(frozen=True)
class CgkHashes:
    """An LSH family with `rounds` independent sets of tables for windows of `length` symbols."""

    length: int
    rounds: int = 0

    @classmethod
    def for_recall(cls, length: int, edits: int, recall: float) -> Self:
        """Add rounds until the target `recall` is reached on random windows with `edits` edits."""
        rng = np.random.default_rng(length)
        originals = rng.integers(1, 1 << 32, (_TRIALS, length), np.uint32)
        edited = np.array(
            [_apply_random_edits(row, edits, rng) for row in originals], np.uint32
        )
        hasher = cls(length)
        matched = np.zeros(_TRIALS, bool)
        for round_index in range(_MAX_ROUNDS):
            keys = hasher.round_keys(originals, round_index)
            matched |= (
                (keys == hasher.round_keys(edited, round_index)) & (keys != 0)
            ).any(axis=0)
            if matched.mean() >= recall:
                return replace(hasher, rounds=round_index + 1)
        raise ValueError(
            f"recall {recall} is out of reach for {edits} edits in {length} words"
        )

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return the stacked `round_keys` of all rounds."""
        return np.vstack(
            [
                self.round_keys(windows, round_index)
                for round_index in range(self.rounds)
            ]
        )

    def round_keys(self, windows: np.ndarray, round_index: int) -> np.ndarray:
        """Return a hash key per table and window, or 0 if the table sampled past the window end."""
        rng = np.random.default_rng([self.length, round_index])
        steps = 2 * self.length
        shape = (COORDINATES_PER_TABLE, TABLES_PER_WALK, WALKS_PER_ROUND)
        coordinates = rng.integers(0, steps, shape)
        coordinates[
            :, 0
        ] //= 2  # No walk ends this early, so exact duplicates always get a key.
        salts = mix64(rng.integers(0, 1 << 62, (*shape, 1)))

        embeddings = embed(
            windows, rng.integers(0, 1 << 32, (steps, WALKS_PER_ROUND), np.uint32)
        )
        sampled = embeddings[coordinates, np.arange(WALKS_PER_ROUND)]
        keys = (sampled * salts).sum(axis=0) * sampled.all(axis=0)
        return keys.reshape(-1, len(windows))


def embed(windows: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return CGK embeddings of shape (steps, walks, rows), given `seeds` of shape (steps, walks)."""
    symbols = np.pad(windows, [(0, 0), (0, 1)]).ravel()
    pointers = np.tile(
        np.arange(len(windows)) * (windows.shape[1] + 1), (seeds.shape[1], 1)
    )
    embeddings = np.empty((*seeds.shape, len(windows)), np.uint32)
    for step_output, step_seeds in zip(embeddings, seeds | np.uint32(1)):
        step_output[:] = symbols[pointers]
        pointers += step_output * step_seeds[:, None] >> np.uint32(31)
    return embeddings


def find_closest_passage(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int, int]:
    """Return the edit distance, start and end of the substring of `text` closest to `pattern`."""
    distance, end = min(_distances_by_end(pattern, text))
    _, length = min(_distances_by_end(pattern[::-1], text[:end][::-1]))
    return distance, end - length, end


def _distances_by_end(
    pattern: Sequence[int], text: Sequence[int]
) -> Iterator[tuple[int, int]]:
    """Yield the best `(distance, end)` per end position, using Myers' bit-vector search (1999)."""
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    distance = len(pattern)
    last_bit = len(pattern) - 1
    mask = (1 << len(pattern)) - 1
    vert_pos, vert_neg = mask, 0
    yield distance, 0
    for end, symbol in enumerate(text, 1):
        match_or_neg = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (((match_or_neg & vert_pos) + vert_pos) ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_neg = horiz_pos << 1 & diag_zero & mask
        vert_pos = (horiz_neg << 1 | ~(horiz_pos << 1 | diag_zero)) & mask
        yield distance, end


def _apply_random_edits(
    original: np.ndarray, edits: int, rng: np.random.Generator
) -> list[int]:
    """Return a randomly edited copy, truncated or padded with random symbols to the same length."""
    symbols = original.tolist()
    random_symbols = rng.integers(1, 1 << 32, 2 * edits).tolist()
    for edit_type, fraction in zip(
        rng.integers(0, 3, edits).tolist(), rng.random(edits).tolist()
    ):
        position = int(fraction * len(symbols))
        symbols[position : position + (edit_type != 0)] = (
            [random_symbols.pop()] if edit_type != 1 else []
        )
    return (symbols + random_symbols)[: len(original)]
