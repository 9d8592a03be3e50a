"""Detect benchmark contamination in a corpus using approximate matching.

Items are grouped by length, and a sliding window of each group's length is applied to every text.
Windows that share too few bigrams with the group provably cannot match and are pruned. The rest
are embedded and hashed by `cgk`, and each item they collide with in a hash table is verified by
exact edit distance. The benchmark is the query set: it is broadcast in blocks, so the corpus is
not shuffled.
"""

import math
import string
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise, starmap

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwatch.llm.arrays import (
    Words,
    block_bounds,
    blocks,
    members,
    mix64,
    sizes_to_offsets,
    release_memory,
    run_starts,
)
from rotorwatch.llm.cgk import CgkHashes, find_closest_passage
from rotorwatch.llm.corpus import stored, select_texts, sanitise_text
from rotorwatch.operators.series import ChunkedSeries, total
from rotorwatch.sources.frames import create_empty_df

# Each item is hashed using the longest window that fits in it. Long items are split into pieces.
WINDOW_LENGTHS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 14, 17, 20, 24, 29, 35, 42, 50, 60)
MAX_PIECE_WORDS = 71

_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_OTHER_SEPARATOR = r"[^\pL\pM\pN\x00-\x7F]"
_UNSPACED_SCRIPT = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
_PAIR_BITS = 22
_WINDOW_BATCH_SIZE = 2048
_COLLISION_BATCH_SIZE = 1 << 20
_LEAK_COLUMNS = ["doc_id", "item_id", "distance", "start", "end"]
_LEAKS_SCHEMA = ", ".join(f"{name} LONG" for name in _LEAK_COLUMNS)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match thresholds and search settings for leak detection.

    A passage matches an item if their word-level edit distance is at most `max_edit_rate` times the
    item's word count. Matches with that many random edits are found with `target_recall`; exact
    matches are always found. Items under `min_item_words` words are skipped because they match by
    chance. The corpus is scanned once per `block_chars` characters of benchmark text.
    """

    max_edit_rate: float = 0.2
    target_recall: float = 0.99
    min_item_words: int = 5
    block_chars: int = 8_000_000

    def edits_in(self, num_words: int) -> int:
        """Return the maximum number of edits allowed for `num_words` words."""
        return int(num_words * self.max_edit_rate + 1e-9)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig | None = None
) -> DataFrame:
    """Return one row per matching pair of a `docs` row and a `benchmark` `(item_id, text)`.

    Each row has `doc_id`, `item_id`, and the `distance` and word range [`start`, `end`) of the
    closest passage, with ties going to the earliest. Words are case-folded runs of letters and
    digits, or single characters in scripts without spaces. Benchmark items are deduplicated.
    Null ids are passed through, and null or empty texts on either side never match.
    """
    leak_dfs = []
    for broadcast_index in _broadcast_item_indexes(
        benchmark, config or LeakSearchConfig()
    ):
        leak_dfs.append(
            stored(
                select_texts(docs).mapInArrow(
                    partial(_scan_for_leaks, broadcast_index), _LEAKS_SCHEMA
                )
            )
        )
        broadcast_index.destroy()
    return reduce(
        DataFrame.union, leak_dfs, create_empty_df(docs.sparkSession, _LEAKS_SCHEMA)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig | None = None
) -> DataFrame:
    """Return the rows for which `find_leaks` finds no match, preserving all columns."""
    for i, broadcast_index in enumerate(
        _broadcast_item_indexes(benchmark, config or LeakSearchConfig())
    ):
        # Materialise between blocks so that workers do not hold two block indexes at once.
        docs = (stored(docs) if i else docs).where(_is_uncontaminated(broadcast_index))
    return docs


def _broadcast_item_indexes(
    benchmark: DataFrame, config: LeakSearchConfig
) -> Iterator[Broadcast]:
    items = benchmark.select(
        F.col("item_id").cast("long").alias("item_id"), sanitise_text()
    )
    items = items.distinct().withColumn("draw", F.xxhash64("item_id", "text"))
    items = (
        ChunkedSeries.of(items, [], ["draw"])
        .before(chars=total(F.length("text") + 1))
        .rows
    )
    items = stored(
        items.withColumn("block", F.floor(F.col("chars") / config.block_chars))
    )
    for (block_id,) in items.select("block").distinct().collect():
        index = _ItemIndex(items.where(F.col("block") == block_id).toArrow(), config)
        yield benchmark.sparkSession.sparkContext.broadcast(cloudpickle.dumps(index))


class _Tokens:
    """Normalised, tokenised texts as word `hashes`, CGK `symbols` and hashed bigrams (`pairs`)."""

    def __init__(self, texts: pa.Array):
        normalised = [
            unicodedata.normalize("NFKC", text).casefold() for text in texts.to_pylist()
        ]
        delimited = pc.replace_substring_regex(
            pa.array(normalised, pa.string()), _OTHER_SEPARATOR, " "
        )
        delimited = pc.replace_substring_regex(delimited, _UNSPACED_SCRIPT, r" \0 ")
        self.words = Words.of(delimited, _WORD_BYTES)
        self.hashes = self.words.hashes()
        self.symbols = self.hashes.astype(np.uint32) | np.uint32(1)
        bigram_hashes = mix64(self.hashes[:-1]) + self.hashes[1:]
        self.pairs = (bigram_hashes >> np.uint64(64 - _PAIR_BITS)).view(np.int64)

    def windows(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return `length` symbols from each start position, zero-padded past the end of its text."""
        positions = starts[:, None] + np.arange(length)
        in_bounds = positions < self.end_of_text(starts)[:, None]
        return self.symbols.take(positions, mode="clip") * in_bounds

    def end_of_text(self, positions: np.ndarray) -> np.ndarray:
        """Return the exclusive end offset, in words, of the text containing each position."""
        return self.words.offsets[self.words.text_of(positions) + 1]


class _LengthGroup:
    """Hash tables for the item pieces that begin at `piece_starts` and share a window length."""

    def __init__(
        self,
        item_tokens: _Tokens,
        piece_starts: np.ndarray,
        length: int,
        max_edits: int,
        recall: float,
    ):
        self.length = length
        self.hashes = CgkHashes.for_recall(length, max_edits, recall)
        # Each edit changes at most two of a window's bigrams.
        self.min_pairs = length - 1 - 2 * max_edits
        chunks = _chunk_by_weight(
            piece_starts, np.ones_like(piece_starts), _WINDOW_BATCH_SIZE
        )
        keys = np.hstack([self._keys_of(item_tokens, chunk) for chunk in chunks])
        postings = np.broadcast_to(piece_starts, keys.shape)[keys != 0]
        keys = keys[keys != 0]
        self._owners = postings[np.argsort(keys)]
        keys, self._sizes = np.unique(keys, return_counts=True)
        self._keys, self._firsts = pd.Index(keys), sizes_to_offsets(self._sizes)

    def plausible_starts(self, tokens: _Tokens, bigram_mask: np.ndarray) -> np.ndarray:
        """Return the starts of windows that share enough bigrams with this group to match."""
        prefix_sums = sizes_to_offsets(np.pad(bigram_mask, (0, self.length)))
        num_tokens = len(tokens.symbols)
        starts = np.flatnonzero(
            prefix_sums[self.length - 1 :][:num_tokens] - prefix_sums[:num_tokens]
            >= self.min_pairs
        )
        last_positions = (
            np.minimum(starts + self.length, tokens.end_of_text(starts)) - 1
        )
        return starts[
            prefix_sums[last_positions] - prefix_sums[starts] >= self.min_pairs
        ]

    def collisions(self, tokens: _Tokens, starts: np.ndarray) -> Iterator[tuple]:
        """Yield the window starts and piece starts of hash collisions, in bounded batches."""
        for chunk in _chunk_by_weight(starts, np.ones_like(starts), _WINDOW_BATCH_SIZE):
            buckets = self._keys.get_indexer(self._keys_of(tokens, chunk).ravel())
            all_hits = np.flatnonzero(buckets >= 0)
            for hits in _chunk_by_weight(
                all_hits, self._sizes[buckets[all_hits]], _COLLISION_BATCH_SIZE
            ):
                hit_indices, positions = members(self._sizes[buckets[hits]])
                piece_starts = self._owners[
                    self._firsts[buckets[hits[hit_indices]]] + positions
                ]
                pairs = pd.unique(
                    piece_starts * len(chunk) + hits[hit_indices] % len(chunk)
                )
                yield chunk[pairs % len(chunk)], pairs // len(chunk)

    def _keys_of(self, tokens: _Tokens, starts: np.ndarray) -> np.ndarray:
        return self.hashes.keys(tokens.windows(starts, self.length))


class _ItemIndex:
    """Search index over one block of benchmark items."""

    def __init__(self, items: pa.Table, config: LeakSearchConfig):
        self.search = config
        self.item_ids = items["item_id"].to_pylist()
        self.items = _Tokens(items["text"])
        pieces_by_length = defaultdict(list)
        for start, end in pairwise(self.items.words.offsets.tolist()):
            if end - start >= max(config.min_item_words, 1):
                for piece in _split_item(start, end):
                    length = max(
                        length for length in WINDOW_LENGTHS if length <= len(piece)
                    )
                    pieces_by_length[length].append(piece)

        self.groups = []
        self.groups_of_pair = np.zeros(1 << _PAIR_BITS, np.uint32)
        for bit, (length, pieces) in enumerate(pieces_by_length.items()):
            piece_starts = np.array([piece.start for piece in pieces])
            max_edits = config.edits_in(max(map(len, pieces)))
            self.groups.append(
                _LengthGroup(
                    self.items, piece_starts, length, max_edits, config.target_recall
                )
            )
            for piece in pieces:
                self.groups_of_pair[self.items.pairs[piece.start : piece.stop - 1]] |= (
                    1 << bit
                )

    def leaks(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield `(row, item_id, distance, start, end)` for each item matched in each text."""
        tokens = _Tokens(texts)
        for (row, item), starts in sorted(self._candidates(tokens).items()):
            pattern = self.items.hashes[
                slice(*self.items.words.offsets[item : item + 2])
            ].tolist()
            words = tokens.hashes[slice(*tokens.words.offsets[row : row + 2])]
            max_edits = self.search.edits_in(len(pattern))
            matches = []
            for low, high in _merge_regions(
                sorted(starts), 2 * max_edits, len(pattern) + 2 * max_edits
            ):
                region = words[low:high].tolist()
                if len(set(pattern).difference(region)) <= max_edits:
                    distance, start, end = find_closest_passage(pattern, region)
                    matches.append((distance, low + start, low + end))
            if matches and min(matches)[0] <= max_edits:
                yield row, self.item_ids[item], *min(matches)

    def _candidates(self, tokens: _Tokens) -> dict[tuple[int, int], set[int]]:
        """Map each `(row, item)` to candidate start offsets in the text, from hash collisions."""
        candidates = defaultdict(set)
        group_masks = self.groups_of_pair[tokens.pairs]
        for bit, group in enumerate(self.groups):
            candidate_starts = group.plausible_starts(tokens, group_masks >> bit & 1)
            for starts, piece_starts in group.collisions(tokens, candidate_starts):
                rows = tokens.words.text_of(starts)
                items = self.items.words.text_of(piece_starts)
                starts -= (
                    tokens.words.offsets[rows]
                    + piece_starts
                    - self.items.words.offsets[items]
                )
                for row, item, start in zip(
                    rows.tolist(), items.tolist(), starts.tolist()
                ):
                    candidates[row, item].add(start)
        return candidates


def _split_item(start: int, end: int) -> Iterator[range]:
    """Split an item evenly. In any match, at least one piece has at most its share of the edits."""
    num_pieces = math.ceil((end - start) / MAX_PIECE_WORDS)
    return starmap(
        range,
        pairwise(
            start + (end - start) * n // num_pieces for n in range(num_pieces + 1)
        ),
    )


def _chunk_by_weight(
    values: np.ndarray, weights: np.ndarray, limit: int
) -> Iterator[np.ndarray]:
    return filter(
        len, np.split(values, run_starts([np.cumsum(weights) // limit], len(values)))
    )


def _merge_regions(starts: list[int], before: int, after: int) -> list[list[int]]:
    """Build an interval around each of the sorted `starts` and merge any overlaps."""
    regions = []
    for start in starts:
        low = max(start - before, 0)
        high = max(start + after, 0)
        if regions and low <= regions[-1][1]:
            regions[-1][1] = high
        else:
            regions.append([low, high])
    return regions


def _scan_for_leaks(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index = cloudpickle.loads(shared.value)
    for block in blocks(batches):
        if leaks := list(index.leaks(block["text"])):
            rows, *match_columns = (
                pa.array(column, pa.int64()) for column in zip(*leaks)
            )
            yield pa.record_batch(
                [block["doc_id"].take(rows), *match_columns], _LEAK_COLUMNS
            )


def _is_uncontaminated(shared: Broadcast) -> Column:
    def flag_clean_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = cloudpickle.loads(shared.value)
        for texts in batches:
            is_clean = np.ones(len(texts), bool)
            for bounds in block_bounds(texts):
                is_clean[bounds][
                    [row for row, *_ in index.leaks(texts[bounds])]
                ] = False
            yield pa.array(is_clean)
        release_memory()

    return F.arrow_udf(flag_clean_texts, "boolean")(sanitise_text())
