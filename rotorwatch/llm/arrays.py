"""Vectorized NumPy and Arrow helpers for processing text blocks without per-word Python loops."""

import ctypes
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
NOT_WHITESPACE = bytes(byte for byte in range(256) if byte not in b" \t\n\v\f\r")

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def block_bounds(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield evenly sized slices of up to roughly `block_bytes`, without splitting any text."""
    if len(texts):
        cumulative_bytes = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
        targets = np.linspace(
            0, cumulative_bytes[-1], cumulative_bytes[-1] // block_bytes + 2
        )[1:-1]
        boundaries = sorted(
            {0, *np.searchsorted(cumulative_bytes, targets).tolist(), len(texts)}
        )
        yield from (slice(start, end) for start, end in pairwise(boundaries))


def blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their `text` column to limit task memory."""
    for batch in batches:
        yield from (
            batch[bounds] for bounds in block_bounds(batch["text"], block_bytes)
        )


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the operating system.

    Spark reuses Python workers across tasks, so each would otherwise retain its peak memory while
    later stages sort and join on the same executor.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = values.astype(np.uint64)
    values += _GOLDEN_GAMMA
    shifted = np.empty_like(values)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= np.right_shift(values, shift, out=shifted)
        values *= np.uint64(multiplier)
    values ^= np.right_shift(values, 31, out=shifted)
    return values


def hash_rows(columns: Iterable[np.ndarray], num_rows: int) -> np.ndarray:
    """Compute a 64-bit hash per row. With no columns, all rows get the same hash."""
    hashes = np.zeros(num_rows, np.uint64)
    for column in columns:
        hashes *= _GOLDEN_GAMMA
        hashes += column.view(np.uint64)
    return mix64(hashes)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def members(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand consecutive group sizes into each element's group id and position in its group."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - sizes_to_offsets(sizes)[group_ids]


def radix_argsort(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return a stable argsort of non-negative integer columns, most significant column first.

    Each radix sort pass packs a digit and the row index into one 64-bit word. Sorting these words
    directly is several times faster than an indirect sort, unless the keys are single bytes.
    """
    if len(columns) == 1 and columns[0].view(np.uint64).max(initial=0) < 256:
        return np.argsort(columns[0].astype(np.uint8), kind="stable")
    row_indices = np.arange(len(columns[0]), dtype=np.uint64)
    row_bits = len(row_indices).bit_length()
    digits = [np.zeros_like(row_indices)]
    used_bits = row_bits
    for column in reversed(columns):
        remaining = column.view(np.uint64)
        bits = int(column.max(initial=0)).bit_length()
        while used_bits + bits > 64:
            digits[-1] |= remaining << used_bits
            remaining = remaining >> 64 - used_bits
            bits = bits - (64 - used_bits)
            used_bits = row_bits
            digits.append(np.zeros_like(row_indices))
        digits[-1] |= remaining << used_bits
        used_bits += bits
    order = None
    for digit in digits:
        keys = digit if order is None else digit.take(order)
        keys |= row_indices
        keys.sort()
        permutation = keys.view(np.int64)
        permutation &= (1 << row_bits) - 1
        order = permutation if order is None else order.take(permutation)
    return order


def run_starts(columns: Sequence[np.ndarray], num_rows: int) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.zeros(num_rows, bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


@dataclass(frozen=True)
class Words:
    """A tokenized block of texts. `starts` and `ends` delimit words in the UTF-8 buffer `data`.

    Text `n` starts at byte `text_starts[n]` and contains words `offsets[n]` to `offsets[n + 1]`.
    """

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, alphabet: bytes = NOT_WHITESPACE) -> Self:
        """Tokenize texts into maximal runs of bytes from `alphabet`, which must exclude space."""
        text_starts = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1) + 1
        parts = pa.concat_arrays(
            [pa.array([b""]), texts.cast(pa.binary()), pa.array([b" " * 8])]
        )
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(parts)], parts), b" ")[
            0
        ].as_py()
        word_mask = np.frombuffer(
            joined.translate(bytes(n in alphabet for n in range(256))), bool
        )
        boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        offsets = np.searchsorted(starts, text_starts)
        return cls(
            np.frombuffer(joined, np.uint8),
            word_mask,
            starts,
            ends,
            text_starts,
            offsets,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each of the given words."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def spelled(self, with_ends: bool = False) -> pa.Array:
        """Return the words as strings. If `with_ends`, add an empty string after each text."""
        lengths = self.ends - self.starts
        if with_ends:
            lengths = np.insert(lengths, self.offsets[1:], 0)
        buffers = map(pa.py_buffer, (sizes_to_offsets(lengths), self.data[self.inside]))
        return pa.LargeStringArray.from_buffers(len(lengths), *buffers).cast(
            pa.string()
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in 8-byte chunks."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_words = np.flatnonzero(lengths > 8)
        group_ids, positions = members((lengths[long_words] - 1) // 8)
        word_indices = long_words[group_ids]
        offsets = 8 * (positions + 1)
        masks = _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        np.add.at(
            hashes,
            word_indices,
            mix64(chunks[self.starts[word_indices] + offsets] & masks ^ mix64(offsets)),
        )
        return hashes + lengths.view(np.uint64)
