"""Compact windows: represent all passages of a text that share a min-hash as one interval.

Based on Peng, Wang and Deng, "Near-duplicate sequence search at scale for large language model
memorization evaluation" (2023). In the Cartesian tree of a text's token hashes, each node is the
minimum of its range, and therefore the min-hash of every passage in that range that contains it.
Only nodes whose range fits a full passage are built: about two per passage length. Tokens are word
shingles.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate, starmap
from typing import NamedTuple, Self

import numpy as np
import pandas as pd

from rotorwatch.llm.arrays import Words, hash_rows, members, mix64, run_starts

SLACK = 1e-6

_LOW_HALF = np.uint64(0xFFFFFFFF)
_SCRAMBLE = 0x9E3779B1
# Re-rank a short slice of a long text once its set bitmaps exceed this many slots per token.
_MAX_SPARSITY = 64


class Windows(NamedTuple):
    """Intervals in which passages of `text` starting at words `first` to `last` share a min-hash."""

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    signature: np.ndarray


class _TokenRuns(NamedTuple):
    """Run-length encoded tokens and each position's run index. Runs determine a span's token set."""

    tokens: list[int]
    numbers: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray) -> Self:
        is_run_start = np.append(True, tokens[1:] != tokens[:-1])
        return cls(tokens[is_run_start].tolist(), np.cumsum(is_run_start) - 1)


class _MatchChain(NamedTuple):
    """The common runs of two texts with no duplicate tokens and with matches in the same order.

    A span's set size then equals its length, so no sets need to be materialised.
    """

    starts: list[int]
    ends: list[int]
    lows: list[int]
    highs: list[int]
    common_before: list[int]

    @classmethod
    def of(cls, query_pos: np.ndarray, source_pos: np.ndarray) -> Self:
        """Build a chain from the increasing positions of the shared tokens in both texts."""
        pos_sums = query_pos + source_pos
        bounds = np.concatenate(
            [[0], (pos_sums[1:] - pos_sums[:-1] > 2).nonzero()[0] + 1, [len(pos_sums)]]
        )
        firsts, lasts = bounds[:-1], bounds[1:] - 1
        runs = (
            query_pos[firsts],
            query_pos[lasts] + 1,
            source_pos[firsts],
            source_pos[lasts] + 1,
        )
        return cls(*(column.tolist() for column in (*runs, bounds)))

    def span(self, first: int, last: int) -> tuple[int, int, float]:
        """Return `(start, end, jaccard)` for the span covering runs `first` to `last`."""
        start, end = self.starts[first], self.ends[last]
        common = self.common_before[last + 1] - self.common_before[first]
        return (
            start,
            end,
            common / (end - start + self.highs[last] - self.lows[first] - common),
        )

    def similar_spans(
        self,
        min_length: int,
        similarity: float,
        is_relevant: Callable[[int, int], bool],
    ) -> Iterator[tuple[int, int, float]]:
        """Yield spans split at the longest gaps, then each run's longest if it adds coverage."""
        longest = list(self._longest_spans(min_length, similarity))
        if not any(is_relevant(start, end) for start, end, _ in longest):
            return
        covered, max_end = bytearray(self.ends[-1]), 0
        for start, end, jaccard in self._spans_between_gaps(min_length, similarity):
            covered[start:end] = b"\1" * (end - start)
            yield start, end, jaccard
        for start, end, jaccard in longest:
            if covered.find(0, max(start, max_end), end) >= 0:
                max_end = end
                yield start, end, jaccard

    def _longest_spans(
        self, min_length: int, similarity: float
    ) -> Iterator[tuple[int, int, float]]:
        def prefix_score(common: int, query_pos: int, source_pos: int) -> float:
            return (1 + similarity) * common - similarity * (query_pos + source_pos)

        end_scores = list(
            map(prefix_score, self.common_before[1:], self.ends, self.highs)
        )
        suffix_max = list(accumulate(reversed(end_scores), max))
        for first, start_score in enumerate(
            map(prefix_score, self.common_before, self.starts, self.lows)
        ):
            stop = len(end_scores) - bisect_left(suffix_max, start_score - SLACK)
            for last in reversed(range(first, stop)):
                start, end, jaccard = self.span(first, last)
                if jaccard >= similarity:
                    if end - start >= min_length:
                        yield start, end, jaccard
                    break

    def _spans_between_gaps(
        self, min_length: int, similarity: float
    ) -> Iterator[tuple[int, int, float]]:
        query_gaps = [start - end for start, end in zip(self.starts[1:], self.ends)]
        source_gaps = [low - high for low, high in zip(self.lows[1:], self.highs)]
        stack = [(0, len(self.starts) - 1)]
        while stack:
            first, last = stack.pop()
            start, end, jaccard = self.span(first, last)
            if end - start < min_length:
                continue
            if jaccard >= similarity:
                yield start, end, jaccard
                continue
            gaps = max(query_gaps[first:last], source_gaps[first:last], key=max)
            split = first + gaps.index(max(gaps))
            stack += [(first, split), (split + 1, last)]


def shingle_hashes(word_hashes: np.ndarray, shingle_words: int) -> np.ndarray:
    """Hash every shingle of `shingle_words` consecutive words."""
    size = max(len(word_hashes) - shingle_words + 1, 0)
    return hash_rows(
        [word_hashes[offset : offset + size] for offset in range(shingle_words)], size
    )


def compact_windows(
    words: Words, shingle_words: int, passage_words: int, num_hashes: int
) -> Windows:
    """Compute the compact windows of a block of texts for each of `num_hashes` hash functions."""
    width = passage_words - shingle_words + 1
    shingles = shingle_hashes(words.hashes(), shingle_words)
    # Break ties by scrambled position so that periodic text does not produce a deeper tree.
    positions = members(words.counts)[1][: len(shingles)]
    tiebreakers = positions.view(np.uint64) * np.uint64(_SCRAMBLE) & _LOW_HALF
    mod_inverse = np.uint64(pow(_SCRAMBLE, -1, 1 << 32))

    windows = [Windows(*np.zeros((4, 0), np.int64))]
    keys = np.zeros(len(shingles) + 1, np.uint64)
    for multiplier in mix64(np.arange(num_hashes)) | np.uint64(1):
        hashed = np.multiply(shingles, multiplier, out=keys[:-1])
        hashed &= ~_LOW_HALF
        hashed |= tiebreakers
        text_ids = np.arange(len(words.counts))
        low = words.offsets[:-1]
        high = words.offsets[1:] - shingle_words + 1
        while (fits_passage := high - low >= width).any():
            text_ids = text_ids[fits_passage]
            low = low[fits_passage]
            high = high[fits_passage]
            min_keys = np.minimum.reduceat(
                keys[: high[-1] + 1], _interleave(low, high)
            )[::2]
            roots = words.offsets[text_ids] + (min_keys * mod_inverse & _LOW_HALF).view(
                np.int64
            )
            first = np.maximum(low, roots - width + 1)
            last = np.minimum(roots, high - width)
            windows.append(
                Windows(
                    text_ids,
                    first,
                    last,
                    mix64(shingles[roots] ^ multiplier).view(np.int64),
                )
            )
            text_ids = text_ids.repeat(2)
            low = _interleave(low, roots + 1)
            high = _interleave(roots, high)
    return Windows(*map(np.concatenate, zip(*windows)))


def similar_spans(
    query: np.ndarray,
    source: np.ndarray,
    min_length: int,
    similarity: float,
    is_relevant: Callable[[int, int], bool] = lambda start, end: True,
) -> Iterator[tuple[int, int, float]]:
    """Yield spans of `query` whose token set reaches Jaccard `similarity` with a span of `source`.

    Each span has at least `min_length` tokens and starts and ends on a shared token. If the full
    range is below the threshold, every span from one common run to another is also checked.
    The search is skipped unless at least one candidate range satisfies `is_relevant`.
    """
    if len(query) < min_length or not len(source):
        return
    if np.array_equal(query, source):
        yield 0, len(query), 1.0
        return
    ranks = _dense_rank_tokens(np.concatenate([query, source]))
    query, source = ranks[: len(query)], ranks[len(query) :]
    source_counts = np.bincount(source, minlength=len(ranks))
    uncovered = source_counts[query] > 0
    shared_pos = uncovered.nonzero()[0]
    if not len(shared_pos) or shared_pos[-1] - shared_pos[0] + 1 < min_length:
        return
    if not is_relevant(int(shared_pos[0]), int(shared_pos[-1]) + 1):
        return
    if np.count_nonzero(source_counts) + np.count_nonzero(np.bincount(query)) < len(
        ranks
    ):
        ranges = dense_ranges(query, uncovered, min_length, similarity)
    else:
        source_pos_by_token = np.empty_like(ranks)
        source_pos_by_token[source] = np.arange(len(source))
        source_pos = source_pos_by_token[query[shared_pos]]
        if not np.count_nonzero(source_pos[1:] < source_pos[:-1]):
            chain = _MatchChain.of(shared_pos, source_pos)
            yield from chain.similar_spans(min_length, similarity, is_relevant)
            return
        ranges = _candidate_ranges(shared_pos, source_pos, min_length, similarity)
    if not any(starmap(is_relevant, ranges)):
        return
    uncovered[shared_pos[0] : shared_pos[-1]] = True
    for start, end, jaccard in _spans_between_gaps(
        query, source, min_length, similarity
    ):
        uncovered[start:end] = False
        yield start, end, jaccard
    if uncovered.any():
        yield from _aligned_spans(query, source, min_length, similarity, uncovered)


def may_reach_similarity(
    query: np.ndarray,
    sources: list[np.ndarray],
    min_ends: np.ndarray,
    similarity: float,
) -> np.ndarray:
    """Flag the `sources` for which a similar span could extend to at least `min_ends[start]`.

    Sources that form a `_MatchChain` with `query` are checked in one pass; all others return True.
    """
    index = pd.Index(query)
    sizes = np.array([len(source) for source in sources])
    if not index.is_unique:
        return np.ones(len(sources), bool)
    is_candidate = np.array(
        [_count_duplicates(np.sort(source)) > 0 for source in sources]
    )
    query_pos = index.get_indexer(np.concatenate(sources))
    lows = (query_pos >= 0).nonzero()[0]
    text_ids = np.arange(len(sources)).repeat(sizes)[lows]
    query_pos = query_pos[lows]
    is_candidate[
        text_ids[1:][
            (text_ids[1:] == text_ids[:-1]) & (query_pos[1:] <= query_pos[:-1])
        ]
    ] = True

    firsts = run_starts(
        [text_ids, query_pos - lows, lows - np.arange(len(lows))], len(lows)
    )
    lengths = np.diff(firsts, append=len(lows))
    in_chain = ~is_candidate[text_ids[firsts]]
    firsts = firsts[in_chain]
    lengths = lengths[in_chain]
    text_ids = text_ids[firsts]
    starts = query_pos[firsts]
    lows = lows[firsts]
    # Offset each text's scores below the previous text's so they can share one running maximum.
    offset = 4.0 * (len(query) + sizes.max())
    start_scores = (
        (1 + similarity) * firsts - similarity * (starts + lows) - offset * text_ids
    )
    end_scores = np.append(start_scores + (1 - similarity) * lengths, -np.inf)
    suffix_max = np.maximum.accumulate(end_scores[::-1])[::-1]
    lasts = (text_ids << 32 | starts + lengths).searchsorted(
        text_ids << 32 | min_ends[starts]
    )
    is_candidate[text_ids[suffix_max[lasts] >= start_scores - SLACK * offset]] = True
    return is_candidate


def find_repeated_spans(
    tokens: np.ndarray, min_length: int, similarity: float, gap: int
) -> Iterator[tuple[int, int, float]]:
    """Yield spans of `tokens` that are similar to a span ending at least `gap` positions earlier."""
    if _count_duplicates(np.sort(tokens)) < similarity * min_length - SLACK:
        return
    previous = previous_occurrences(tokens)
    dense = in_dense_span(previous >= 0, min_length, similarity)
    if not dense.any():
        return
    tokens = _dense_rank_tokens(tokens)
    uncovered = dense.copy()
    breaks = np.flatnonzero(np.append(~dense, True))
    runs = np.vstack(
        [
            _common_run_starts(tokens, tokens, 1),
            _common_run_starts(tokens, tokens, -1) + 1,
        ]
    )
    runs = runs[:, (runs[0] - runs[1] >= min_length + gap) & dense[runs[0]]]
    runs = runs[:, np.lexsort((runs[1], runs[0]))]
    starts, _, ends, _ = runs[:, runs[2] - runs[0] >= min_length]
    is_maximal = ends > np.append(0, np.maximum.accumulate(ends))[:-1]
    for start, end in zip(starts[is_maximal].tolist(), ends[is_maximal].tolist()):
        if uncovered[start:end].any():
            uncovered[start:end] = False
            yield start, end, 1.0

    covered = dense & ~uncovered
    uncovered &= ~_fill_gaps(covered, gap)
    if not uncovered.any():
        return
    runs = runs[:, runs[0] <= uncovered.nonzero()[0][-1]]
    _, first_indices, token_ids = np.unique(
        tokens, return_index=True, return_inverse=True
    )
    first_seen = first_indices[token_ids]
    reverse_previous = previous_occurrences(tokens[::-1])
    viable_start = np.ones(len(tokens), bool)
    is_repeat = previous >= 0
    new_token_pos = np.flatnonzero(np.append(~is_repeat, True))
    rle, visited = _TokenRuns.of(tokens), set()
    # For each start, runs whose source begins at or after this position repeat earlier checks.
    redundant_from = np.full(len(tokens), len(tokens))
    for run_start, run_low, run_end, run_high in runs.T.tolist():
        offsets = viable_start[run_start:run_end].nonzero()[0]
        if not len(offsets):
            continue
        stop = breaks[breaks.searchsorted(run_start)]
        needs_check = (run_low + offsets < redundant_from[run_start + offsets]) | (
            run_high < run_start + offsets - gap
        )
        for offset in offsets[needs_check].tolist():
            start, low = run_start + offset, run_low + offset
            state = start, rle.numbers[low], rle.numbers[min(run_high, start - gap) - 1]
            if not viable_start[start] or state in visited:
                continue
            visited.add(state)
            if not uncovered[start:stop].any():
                viable_start[start:stop] = False
                break
            min_end = start + max(min_length, uncovered[start:stop].argmax() + 1)
            # If too many unseen tokens follow, prune every start up to the next unseen token.
            ends = min_end + np.flatnonzero(first_seen[min_end - 1 : stop] < start)
            size, common = _count_distinct(
                previous[:stop], is_repeat[:stop], start, ends
            )
            if not (common / size >= similarity).any():
                viable_start[
                    start : new_token_pos[np.searchsorted(new_token_pos, start)]
                ] = False
                continue
            _, lows, ends, highs = runs[:, (runs[2] >= min_end) & (runs[2] <= stop)]
            excess = (highs - (start - gap)).clip(0)
            is_clipped = run_high > start - gap or excess[lows < run_end - gap].any()
            in_bounds = (lows < start - gap) & (ends - excess >= min_end)
            if (
                run_high >= start - gap
                and (max_low := lows[in_bounds].max(initial=0)) <= low
            ):
                redundant_from[start] = max_low
            ends = (ends - excess)[in_bounds]
            lows = np.minimum(lows[in_bounds], low)
            highs = np.minimum(np.maximum(highs[in_bounds], run_high), start - gap)
            size, common = _count_distinct(
                previous[:stop], is_repeat[:stop], start, ends
            )
            source_size, _ = _count_distinct(
                previous[:start], dense[:start], low, highs
            )
            reverse_start = len(tokens) - min(run_high, start - gap)
            reverse_size, _ = _count_distinct(
                reverse_previous, dense, reverse_start, len(tokens) - lows
            )
            source_size = np.maximum(source_size, reverse_size)
            is_candidate = (
                np.minimum(common, source_size) / np.maximum(size, source_size)
                >= similarity
            )
            spans = np.column_stack([ends, lows, highs])[is_candidate]
            if best_span := _find_longest_similar_span(
                rle, rle, start, spans, similarity
            ):
                covered[start : best_span[1]] = True
                uncovered &= ~_fill_gaps(covered, gap)
                yield best_span
            # Starting mid-run only helps when the source would overlap the span.
            if not is_clipped:
                break


def _fill_gaps(covered: np.ndarray, max_gap: int) -> np.ndarray:
    """Fill gaps of up to `max_gap` positions, since adjacent shingles already cover their words."""
    positions = np.flatnonzero(covered)
    steps = np.diff(positions, append=len(covered) + max_gap + 1)
    return (
        coverage_depth(
            positions,
            positions + np.where(steps <= max_gap + 1, steps, 1),
            len(covered),
        )
        > 0
    )


def in_dense_span(mask: np.ndarray, min_length: int, min_density: float) -> np.ndarray:
    """Flag positions in any span that has marked endpoints and meets both minimums."""
    dense = np.zeros(len(mask), bool)
    for start, end in dense_spans(mask, min_length, min_density):
        dense[start:end] = True
    return dense


def dense_spans(
    mask: np.ndarray, min_length: int, min_density: float
) -> list[list[int]]:
    """Return the start and end of each run of positions flagged by `in_dense_span`."""
    if np.count_nonzero(mask) < min_density * min_length - SLACK:
        return []
    runs = find_marked_runs(mask).tolist()
    start_scores = []
    end_scores = []
    count = 0
    for start, end in runs:
        start_scores.append(count - min_density * start)
        count += end - start
        end_scores.append(count - min_density * end)
    suffix_max = list(accumulate(reversed(end_scores), max))
    spans = []
    for (start, _), start_score in zip(runs, start_scores):
        end = runs[-1 - bisect_left(suffix_max, start_score - SLACK)][1]
        if end - start < min_length:
            continue
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    return spans


def dense_ranges(
    tokens: np.ndarray, mask: np.ndarray, min_length: int, min_density: float
) -> Iterator[tuple[int, int]]:
    """Yield maximal spans of at least `min_length` with `min_density` of distinct tokens marked.

    Spans start and end on marked positions. Equal tokens must have the same `mask` value.
    """
    starts, ends = find_marked_runs(mask).T
    if not len(starts) or ends[-1] - starts[0] < min_length:
        return
    if len(starts) == 1:
        yield int(starts[0]), int(ends[0])
        return
    previous = previous_occurrences(tokens)
    max_end = 0
    # Prune on a density upper bound: all marked tokens against the shortest span's unmarked ones.
    unmarked = np.flatnonzero(~mask)
    counted_from = np.maximum(previous[unmarked], unmarked - min_length) + 1
    min_unmarked = coverage_depth(counted_from, unmarked + 1, len(mask))[starts]
    max_marked = np.count_nonzero(mask & (previous < 0))
    starts = starts[max_marked / (max_marked + min_unmarked) >= min_density]
    for start in starts.tolist():
        candidate_ends = ends[ends.searchsorted(max(start + min_length, max_end + 1)) :]
        if not len(candidate_ends):
            return
        size, common = _count_distinct(previous, mask, start, candidate_ends)
        if len(dense_ends := candidate_ends[common / size >= min_density]):
            max_end = int(dense_ends[-1])
            yield start, max_end


def find_marked_runs(mask: np.ndarray) -> np.ndarray:
    """Return one `(start, end)` row for each run of True values in `mask`."""
    padded = np.zeros(len(mask) + 2, bool)
    padded[1:-1] = mask
    return (padded[1:] != padded[:-1]).nonzero()[0].reshape(-1, 2)


def coverage_depth(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Count the intervals covering each of `size` positions."""
    opened, closed = (
        np.bincount(bounds, minlength=size + 1) for bounds in (starts, ends)
    )
    return np.cumsum(opened - closed)[:size]


def _candidate_ranges(
    query_pos: np.ndarray, source_pos: np.ndarray, min_length: int, similarity: float
) -> Iterator[tuple[int, int]]:
    """Given the shared tokens' positions, yield ranges such that each similar span lies in one."""
    # With no duplicates, the source range must extend at least from a span's first token to its last.
    scores = (1 + similarity) * np.arange(len(query_pos)) - similarity * (
        query_pos + source_pos
    )
    suffix_max = np.maximum.accumulate(scores[::-1])[::-1]
    ends = (
        query_pos[
            np.searchsorted(-suffix_max, 1 - similarity - scores + SLACK, "right") - 1
        ]
        + 1
    )
    ends[ends - query_pos < min_length] = 0
    is_maximal = ends > np.append(0, np.maximum.accumulate(ends)[:-1])
    yield from zip(query_pos[is_maximal].tolist(), ends[is_maximal].tolist())


def _aligned_spans(
    query: np.ndarray,
    source: np.ndarray,
    min_length: int,
    similarity: float,
    uncovered: np.ndarray,
) -> Iterator[tuple[int, int, float]]:
    """Yield the longest similar span from each common run if it adds an `uncovered` position."""
    sides = [
        (previous_occurrences(a), _is_in(a, b))
        for a, b in ((query, source), (source, query))
    ]
    uncovered = np.flatnonzero(uncovered)
    # Within a run of shared tokens, starting at the first gives the highest shared fraction.
    shared_runs = find_marked_runs(sides[0][1])
    viable_start = np.zeros(len(query), bool)
    for start, end in shared_runs[shared_runs[:, 0] <= uncovered[-1]].tolist():
        min_end = max(
            start + min_length, uncovered[np.searchsorted(uncovered, start)] + 1
        )
        size, common = _count_distinct(
            *sides[0], start, shared_runs[shared_runs[:, 1] >= min_end, 1]
        )
        viable_start[start:end] = (common / size >= similarity).any()
    if not viable_start.any():
        return

    starts, source_starts = _common_run_starts(query, source, 1)
    ends, source_ends = _common_run_starts(query, source, -1) + 1
    query_rle = _TokenRuns.of(query)
    source_rle = _TokenRuns.of(source)
    visited = set()
    order = np.argsort(starts, kind="stable")
    for run in order[viable_start[starts[order]]]:
        start, low = int(starts[run]), source_starts[run]
        state = (
            query_rle.numbers[start],
            source_rle.numbers[low],
            source_rle.numbers[source_ends[run] - 1],
        )
        if state in visited:
            continue
        visited.add(state)
        uncovered = uncovered[np.searchsorted(uncovered, start) :]
        if not len(uncovered):
            return
        end_runs = np.flatnonzero(ends >= max(start + min_length, uncovered[0] + 1))
        if not len(end_runs):
            continue
        lows = np.minimum(source_starts[end_runs], low)
        highs = np.maximum(source_ends[end_runs], source_ends[run])
        # Distinct counts give an upper bound on similarity, so few sets need to be materialised.
        size, common = _count_distinct(*sides[0], start, ends[end_runs])
        source_size, source_common = _count_distinct(*sides[1], low, highs)
        common = np.where(lows < low, common, np.minimum(common, source_common))
        is_candidate = (
            common / (size + np.maximum(source_size - common, 0)) >= similarity
        )
        spans = np.column_stack([ends[end_runs], lows, highs])[is_candidate]
        if best_span := _find_longest_similar_span(
            query_rle, source_rle, start, spans, similarity
        ):
            uncovered = uncovered[np.searchsorted(uncovered, best_span[1]) :]
            yield best_span


def _find_longest_similar_span(
    one: _TokenRuns, other: _TokenRuns, start: int, spans: np.ndarray, similarity: float
) -> tuple[int, int, float] | None:
    """Return the longest match among `spans`, each an end in `one` and a range in `other`."""
    ends, lows, highs = spans[np.argsort(spans[:, 0], kind="stable")].T
    bounds = (
        one.numbers[ends - 1] + 1,
        other.numbers[lows],
        other.numbers[highs - 1] + 1,
    )
    max_ends = dict(zip(zip(*(bound.tolist() for bound in bounds)), ends.tolist()))
    first, rejected = one.numbers[start], (0, 0, 0, 0)
    for (last, low, high), end in sorted(
        max_ends.items(), key=lambda item: (-item[1], item[0])
    ):
        # Shifting a bound by one token reduces the overlap deficit by at most one.
        if (
            abs(last - rejected[0]) + abs(low - rejected[1]) + abs(high - rejected[2])
            < rejected[3]
        ):
            continue
        query_set = set(one.tokens[first:last])
        source_set = set(other.tokens[low:high])
        common = len(query_set & source_set)
        union = len(query_set) + len(source_set) - common
        if common / union >= similarity:
            return start, end, common / union
        rejected = last, low, high, similarity * union - common - SLACK
    return None


def _common_run_starts(one: np.ndarray, other: np.ndarray, step: int) -> np.ndarray:
    """Return the start position of each common run in both arrays, ordered by diagonal.

    Tokens must come from `_dense_rank_tokens` and are scanned in direction `step`.
    """
    size = len(one)
    token_ids = np.concatenate([one[::step], other[::step]])
    # A run starts where two tokens match and their predecessors differ or are missing.
    predecessors = np.concatenate([[0], token_ids[:-1] + 2])
    predecessors[size] = 1
    # A token that always has the same predecessor therefore cannot start a run.
    predecessor_by_token = np.empty(token_ids.max() + 1, np.int64)
    predecessor_by_token[token_ids] = predecessors
    positions = _is_in(
        token_ids, token_ids[predecessor_by_token[token_ids] != predecessors]
    ).nonzero()[0]
    token_ids = token_ids[positions]
    split = positions.searchsorted(size)
    keys = token_ids << 32 | predecessors[positions]
    order = keys[split:].argsort() + split
    bounds = [
        token_ids[:split] << 32,
        keys[:split] + 1,
        keys[:split],
        token_ids[:split] + 1 << 32,
    ]
    lows, highs = keys[order].searchsorted(np.concatenate(bounds)).reshape(2, -1)
    range_ids, offsets = members(highs - lows)
    pairs = np.array(
        [
            positions[range_ids % split],
            positions[order[lows[range_ids] + offsets]] - size,
        ]
    )
    if step < 0:
        pairs = [[size - 1], [len(other) - 1]] - pairs
    return pairs[:, np.argsort((pairs[0] - pairs[1]) * size + pairs[0])]


def _dense_rank_tokens(tokens: np.ndarray) -> np.ndarray:
    """Map tokens to their dense ranks so that a token set fits in a small array."""
    order = tokens.argsort()
    sorted_tokens = tokens[order]
    ranks = np.zeros(len(tokens), np.int64)
    ranks[order[1:]] = (sorted_tokens[1:] != sorted_tokens[:-1]).cumsum()
    return ranks


def _is_in(tokens: np.ndarray, test_tokens: np.ndarray) -> np.ndarray:
    """Like `np.isin` for dense-ranked tokens, without the overhead that dominates short inputs."""
    return np.bincount(test_tokens, minlength=tokens.max() + 1)[tokens] > 0


def _count_duplicates(sorted_tokens: np.ndarray) -> int:
    return np.count_nonzero(sorted_tokens[1:] == sorted_tokens[:-1])


def previous_occurrences(tokens: np.ndarray) -> np.ndarray:
    """Return the index of each token's previous occurrence, or -1 if there is none."""
    previous = np.full(len(tokens), -1)
    if _count_duplicates(np.sort(tokens)):
        order = tokens.argsort(kind="stable")
        is_repeat = tokens[order[1:]] == tokens[order[:-1]]
        previous[order[1:][is_repeat]] = order[:-1][is_repeat]
    return previous


def _count_distinct(
    previous: np.ndarray, is_shared: np.ndarray, start: int, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count distinct tokens and distinct shared tokens from `start` to each of `ends`."""
    first_seen = (previous[start:] < start).nonzero()[0] + start
    return first_seen.searchsorted(ends), first_seen[
        is_shared[first_seen]
    ].searchsorted(ends)


def _spans_between_gaps(
    query: np.ndarray, source: np.ndarray, min_length: int, similarity: float
) -> Iterator[tuple[int, int, float]]:
    """Yield the full span if similar, else split at its longest gap and retry. Ignores token order."""
    stack = [(0, query, source, max(query.max(), source.max()) + 1)]
    while stack:
        start, query_part, source_part, vocab_size = stack.pop()
        if len(query_part) < min_length:
            continue
        if vocab_size > _MAX_SPARSITY * (len(query_part) + len(source_part)):
            ranks = _dense_rank_tokens(np.concatenate([query_part, source_part]))
            query_part, source_part, vocab_size = (
                ranks[: len(query_part)],
                ranks[len(query_part) :],
                len(ranks),
            )
        in_query = np.zeros(vocab_size, bool)
        in_source = np.zeros(vocab_size, bool)
        in_source[source_part] = True
        query_pos = in_source[query_part].nonzero()[0]
        if not len(query_pos) or query_pos[-1] - query_pos[0] + 1 < min_length:
            continue
        low = int(query_pos[0])
        high = int(query_pos[-1]) + 1
        in_query[query_part[low:high]] = True
        source_pos = in_query[source_part].nonzero()[0]
        union = in_query.copy()
        union[source_part[source_pos[0] : source_pos[-1] + 1]] = True
        if (
            jaccard := np.count_nonzero(in_query & in_source) / np.count_nonzero(union)
        ) >= similarity:
            yield start + low, start + high, float(jaccard)
            continue
        query_gap = _longest_gap(query_pos)
        source_gap = _longest_gap(source_pos)
        if len(query_gap) >= len(source_gap):
            stack.append(
                (start, query_part[: query_gap.start], source_part, vocab_size)
            )
            stack.append(
                (
                    start + query_gap.stop,
                    query_part[query_gap.stop :],
                    source_part,
                    vocab_size,
                )
            )
        else:
            stack.append(
                (start, query_part, source_part[: source_gap.start], vocab_size)
            )
            stack.append(
                (start, query_part, source_part[source_gap.stop :], vocab_size)
            )


def _longest_gap(positions: np.ndarray) -> range:
    if len(positions) < 2:
        return range(positions[0] + 1, positions[0] + 1)
    idx = (positions[1:] - positions[:-1]).argmax()
    return range(positions[idx] + 1, positions[idx + 1])


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    return np.column_stack([even, odd]).ravel()
