"""Find near-duplicate passages by shingle joins, without pairing all documents with a common line.

A shingle's level is the logarithm of its frequency. Given the rarest shingle that a passage shares
with its source, both consist mostly of shingles at that level or above. It is therefore enough to
join, on the shingles of each level, the spans that are dense in shingles of at least that level.
A common line within rarer text forms no such span, and spans already marked for removal are not
searched for.

Repetitive texts are dense at every level, so a document only queries ranges in which most
*distinct* shingles are frequent and which are not contained in a known passage. The earliest source
is compared first, and spans dominated by an earlier span are pruned. The remaining sources are
joined only at the start of each common run of keys, not on every key in the run.

Shingles with the same level and the same set of documents produce the same candidates. They share
one join key, so a duplicated passage adds a few rows to the joins instead of one per word.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import compress, islice
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rotorwatch.llm.arrays import (
    Words,
    block_bounds,
    blocks,
    members,
    mix64,
    run_starts,
)
from rotorwatch.llm.compact_windows import (
    SLACK,
    dense_ranges,
    dense_spans,
    may_reach_similarity,
    shingle_hashes,
    similar_spans,
)
from rotorwatch.llm.corpus import stored
from rotorwatch.llm.records import (
    GROUPS_SCHEMA,
    group_records,
    bucket_records,
    record_parent_indices,
    decode_records,
    build_records,
)
from rotorwatch.sources.workspace import scratch_folder

_ROW = ["doc_id", "text_hash"]
# Sized so that the shingle hash table for this much text fits in the CPU cache.
_LOOKUP_BYTES = 256 << 10
# Below these source counts, processing sources as a group costs more than it saves.
_MIN_FAMILY = 8
_MIN_SCREENED = 3
_SCREENED_AT_ONCE = 256
_HELD = np.dtype([("shingle", "i8"), ("doc_id", "i8"), ("uses", "i4"), ("asks", "?")])
_RATING = [("key", "i8"), ("level", "i1"), ("is_later", "?"), ("is_asked", "?")]
_RATED = np.dtype([("shingle", "i8"), ("doc_id", "i8"), *_RATING])
_SPAN = dict.fromkeys(["start", "end", "level"], pa.int64()) | {"is_open": pa.bool_()}
_KEYS = {"keys": pa.list_(pa.int64())}
_OFFER = dict.fromkeys(["span", "digest"], pa.int64()) | _KEYS
_WANT = dict.fromkeys(["start", "end", "last_id"], pa.int64()) | _KEYS
_PROFILES = pa.schema(
    dict.fromkeys(_ROW, pa.int64())
    | {
        "text": pa.string(),
        "levels": pa.binary(),
        "spans": pa.list_(pa.struct(_SPAN)),
        "offers": pa.list_(pa.struct(_OFFER)),
        "wants": pa.list_(pa.struct(_WANT)),
    }
)
_FOUND = pa.schema(
    dict.fromkeys([*_ROW, "start", "end", "source_id"], pa.int64())
    | {"similarity": pa.float64()}
)


class _PositionStats(NamedTuple):
    """Each position's shingle, its corpus statistics, and whether it occurs earlier in the text."""

    shingles: np.ndarray
    keys: np.ndarray
    levels: np.ndarray
    is_later: np.ndarray
    is_asked: np.ndarray
    again: np.ndarray
    has_uncut: np.ndarray

    def between(self, start: int, end: int) -> Self:
        return self._make(column[start:end] for column in self)


@dataclass
class _Span:
    """A dense span, with the shingle and frequency level at each of its positions."""

    start: int
    end: int
    level: int
    is_open: bool
    shingles: np.ndarray
    levels: np.ndarray

    @cached_property
    def of_level(self) -> set[int]:
        return set(self.shingles[self.levels == self.level].tolist())


def find_near_duplicate_passages(
    candidates: DataFrame, known: DataFrame, search, buckets: int, work_dir: str
) -> DataFrame:
    """Find near-duplicate passages that cover words beyond the `known` passages.

    `search` is a `PassageSearchConfig`. `candidates` holds texts with their `stretches`, the
    shingle ranges in which enough min-hashes recur. These shingles are partitioned into `buckets`
    buckets for counting. `asks` may be false only if the entire text is marked for removal.
    """
    profiles = _build_profiles(
        candidates, known, search, buckets, f"{work_dir}/profiles"
    )
    wants = profiles.select(*_ROW, F.inline("wants"))
    offers = stored(_build_source_index(profiles, wants), f"{work_dir}/offers")

    def compare_pairs(pairs: DataFrame, passages: DataFrame) -> DataFrame:
        joined = _with_profiles(_with_removal_ranges(pairs, passages), profiles)
        joined = joined.sortWithinPartitions(*_ROW, "source_id")
        return joined.mapInArrow(partial(_compare, search), from_arrow_schema(_FOUND))

    first_pairs = stored(
        _pair_with_earliest_source(wants, offers), f"{work_dir}/first-pairs"
    )
    first_matches = stored(compare_pairs(first_pairs, known), f"{work_dir}/first")
    pruned_index = offers.join(
        _find_dominated_spans(offers, profiles, search).hint("merge"), "digest", "anti"
    )
    pruned_index = stored(
        pruned_index.drop("text_hash", "size"), f"{work_dir}/distinctive"
    )
    families = stored(_find_family_keys(pruned_index), f"{work_dir}/families")
    pairs = _candidate_pairs_by_family(
        _filter_unresolved_queries(wants, first_matches), pruned_index, families
    )
    pairs = pairs.join(first_pairs.hint("merge"), pairs.columns, "anti")
    return first_matches.union(
        compare_pairs(stored(pairs, f"{work_dir}/pairs"), known.union(first_matches))
    )


def find_additional_passages(
    search,
    known: list,
    origin: int,
    target_shingles: np.ndarray,
    source_id: int,
    source_shingles: np.ndarray,
) -> list[tuple]:
    """Find passages in `target_shingles`, which start at word `origin`, that match the source.

    Ranges are skipped if every possible match would be contained in a `known` passage.
    """
    trailing_words = search.shingle_words - 1

    def should_search(start: int, end: int) -> bool:
        last_id = _last_useful_source(
            source_id, known, origin + start, origin + end + trailing_words
        )
        return last_id == source_id

    spans = similar_spans(
        target_shingles,
        source_shingles,
        search.passage_words - trailing_words,
        search.similarity,
        should_search,
    )
    return [
        (origin + start, origin + end + trailing_words, source_id, jaccard)
        for start, end, jaccard in spans
    ]


def _build_profiles(
    candidates: DataFrame, known: DataFrame, search, buckets: int, path: str
) -> DataFrame:
    """Compute each text's dense spans, source index keys (`offers`) and query keys (`wants`)."""
    with scratch_folder(candidates.sparkSession) as scratch_dir:
        shingle_stats = (
            candidates.select("doc_id", "text", "stretches", "asks")
            .mapInArrow(partial(_bucket_shingles, search, buckets), GROUPS_SCHEMA)
            .groupBy("key")
            .applyInArrow(lambda bucket: _rate(bucket, buckets), GROUPS_SCHEMA)
            .groupBy("key")
            .applyInArrow(
                lambda bucket: _rate_shingles_by_document(bucket), GROUPS_SCHEMA
            )
        )
        shingle_stats = stored(
            shingle_stats.toDF("doc_id", "ratings"), f"{scratch_dir}/ratings"
        ).hint("merge")
        joined = _with_removal_ranges(
            candidates.select(*_ROW, "text").join(shingle_stats, "doc_id"), known
        )
        profiles = joined.mapInArrow(
            partial(_profile_batches, search), from_arrow_schema(_PROFILES)
        )
        return stored(profiles, path)


def _build_source_index(profiles: DataFrame, wants: DataFrame) -> DataFrame:
    """Index source spans by queried key, deduplicating identical spans to the earliest document."""
    spans = profiles.select(*_ROW, F.inline("offers")).groupBy("digest", "keys")
    unique_spans = spans.agg(*(F.min_by(name, "doc_id").alias(name) for name in _ROW))
    offers = unique_spans.select(
        *_ROW, "digest", F.size("keys").alias("size"), _explode_keys_with_previous()
    )
    return _filter_queried_sources(offers, wants)


def _filter_queried_sources(offers: DataFrame, wants: DataFrame) -> DataFrame:
    max_source_ids = (
        wants.select("last_id", _explode_keys())
        .groupBy("key")
        .agg(F.max("last_id").alias("last"))
    )
    return (
        offers.join(max_source_ids.hint("merge"), "key")
        .where("doc_id <= last")
        .drop("last")
    )


def _pair_with_earliest_source(wants: DataFrame, offers: DataFrame) -> DataFrame:
    """Pair each document with the earliest source for each of its query keys."""
    sources = offers.groupBy("key").agg(F.min("doc_id").alias("source_id"))
    pairs = wants.select(*_ROW, "last_id", _explode_keys()).join(
        sources.hint("merge"), "key"
    )
    return pairs.where("source_id <= last_id").select(*_ROW, "source_id").distinct()


def _find_family_keys(offers: DataFrame) -> DataFrame:
    """Find keys present in at least half the spans of a `family`.

    A family is the set of spans that share keys with the same earliest span.
    """
    key_aggs = F.min_by("digest", "doc_id").alias("family"), F.count("*").alias(
        "holders"
    )
    keys = (
        offers.groupBy("key")
        .agg(*key_aggs)
        .where(F.col("holders") >= _MIN_FAMILY)
        .hint("merge")
    )
    span_count = F.count_distinct("digest").alias("spans")
    family_sizes = offers.join(keys, "key").groupBy("family").agg(span_count)
    return (
        keys.join(family_sizes, "family")
        .where("2 * holders >= spans")
        .select("key", "family")
    )


def _candidate_pairs_by_family(
    wants: DataFrame, offers: DataFrame, families: DataFrame
) -> DataFrame:
    """Return a superset of `_candidate_pairs` in which a family key matches the whole family.

    This adds the members that lack the key, at most half of the family. Variants of a text start a
    new common run after every edit, but are joined only once per family.
    """
    families = families.hint("merge")
    sources = offers.join(families, "key").select(
        "family", F.col("doc_id").alias("source_id")
    )
    family_pairs = (
        wants.select(*_ROW, "last_id", _explode_keys())
        .join(families, "key")
        .groupBy(*_ROW, "family")
        .agg(F.max("last_id").alias("last_id"))
        .join(sources.distinct().hint("merge"), "family")
        .where("source_id <= last_id")
        .select(*_ROW, "source_id")
    )
    return family_pairs.union(
        _candidate_pairs(wants, offers.join(families, "key", "anti"))
    ).distinct()


def _candidate_pairs(wants: DataFrame, offers: DataFrame) -> DataFrame:
    """Pair each document with every earlier source that has one of its query keys.

    Index entries whose previous key is the same as in the query already match through that previous
    key, so they are skipped as a group.
    """
    join_keys = ["key", "offered_after"]
    sources = offers.select("key", "before", "doc_id").toDF(*join_keys, "source_id")
    groups = sources.groupBy(*join_keys).agg(F.min("source_id").alias("first_id"))
    return (
        wants.select(*_ROW, "last_id", _explode_keys_with_previous())
        .join(groups.hint("merge"), "key")
        .where("first_id <= last_id AND (before = key OR before != offered_after)")
        .join(sources.hint("merge"), join_keys)
        .where("source_id <= last_id")
        .select(*_ROW, "source_id")
        .distinct()
    )


def _filter_unresolved_queries(wants: DataFrame, matches: DataFrame) -> DataFrame:
    """Keep the queries not resolved by `matches`, using the same rule as `_last_useful_source`."""
    passage = F.struct("start", "end", "source_id")
    start = F.col("start")
    end = F.col("end")
    matches = matches.groupBy(*_ROW).agg(F.collect_set(passage).alias("found"))
    enclosing = F.filter(
        "found", lambda match: (match.start <= start) & (end <= match.end)
    )
    is_strictly_contained = F.exists(
        enclosing, lambda match: match.end - match.start > end - start
    )
    return (
        wants.join(matches.hint("merge"), _ROW, "left")
        .where(~is_strictly_contained.eqNullSafe(True))
        .withColumn("last_id", F.least("last_id", F.array_min(enclosing["source_id"])))
    )


def _find_dominated_spans(offers: DataFrame, profiles: DataFrame, search) -> DataFrame:
    """Return digests of spans dominated by the source with the largest span sharing their keys."""
    by_size = offers.groupBy("key", "size").agg(F.min("doc_id").alias("doc_id"))
    largest_sources = by_size.groupBy("key").agg(
        F.max_by("doc_id", "size").alias("source_id")
    )
    pairs = offers.join(largest_sources.hint("merge"), "key").where(
        "source_id < doc_id"
    )
    key_counts = pairs.groupBy(*_ROW, "digest", "source_id").count()
    top_source = F.min_by("source_id", F.struct(-F.col("count"), "source_id"))
    pairs = key_counts.groupBy(*_ROW, "digest").agg(top_source)
    joined = _with_profiles(
        pairs.drop("digest").toDF(*_ROW, "source_id").distinct(), profiles
    )
    return joined.mapInArrow(partial(_dominated_span_digests, search), "digest LONG")


def _with_removal_ranges(df: DataFrame, passages: DataFrame) -> DataFrame:
    """Add a `cuts` column with the passages to remove from each text.

    Joining on `doc_id` alone avoids another shuffle when `df` was just joined on that key.
    """
    removal = F.struct(
        "text_hash", F.array("start", "end", "source_id").alias("passage")
    )
    removals = passages.groupBy("doc_id").agg(F.collect_set(removal).alias("cuts"))
    text_removals = F.filter(
        "cuts", lambda entry: entry.text_hash == F.col("text_hash")
    )["passage"]
    return df.join(removals.hint("merge"), "doc_id", "left").withColumn(
        "cuts", text_removals
    )


def _with_profiles(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    sources = profiles.select("doc_id", "text", "levels", "spans")
    sources = sources.toDF("source_id", "source_text", "source_levels", "source_spans")
    targets = profiles.select(
        *_ROW, "text", "levels", "spans", "offers.span", "offers.digest"
    )
    return pairs.join(sources.hint("merge"), "source_id").join(
        targets.hint("merge"), _ROW
    )


def _explode_keys() -> Column:
    return F.explode("keys").alias("key")


def _explode_keys_with_previous() -> Column:
    """Explode the distinct `keys` with the previous key as `before`; the first key uses itself."""
    previous_keys = F.concat(
        F.slice("keys", 1, 1), F.slice("keys", 1, F.size("keys") - 1)
    )
    return F.inline(F.arrays_zip("keys", previous_keys)).alias("key", "before")


def _bucket_shingles(
    search, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        buffer = b"".join(
            _distinct_shingles(search, chunk).data
            for chunk in blocks([block], _LOOKUP_BYTES)
        )
        yield from bucket_records(
            np.frombuffer(buffer, _HELD), "shingle", buckets
        ).to_batches()


def _distinct_shingles(search, block: pa.RecordBatch) -> np.ndarray:
    """Return the distinct shingles in each text's `stretches`, with their occurrence counts."""
    words = Words.of(pc.ascii_lower(block["text"]))
    shingles = shingle_hashes(words.hashes(), search.shingle_words).view(np.int64)
    starts, ends = (
        column.to_numpy() for column in block["stretches"].flatten().flatten()
    )
    range_indices, offsets = members(ends - starts)
    rows = pc.list_parent_indices(block["stretches"]).to_numpy()[range_indices]
    shingles = shingles[words.offsets[rows] + starts[range_indices] + offsets]
    codes = pd.factorize(shingles + rows)[0]
    first_indices = np.flatnonzero(~_is_repeat(codes))
    doc_ids, is_query = (
        np.asarray(block[name])[rows[first_indices]] for name in ("doc_id", "asks")
    )
    return build_records(
        _HELD, [shingles[first_indices], doc_ids, np.bincount(codes), is_query]
    )


def _is_repeat(codes: np.ndarray) -> np.ndarray:
    """Flag values that repeat an earlier one, given codes assigned in order of first appearance."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _rate(bucket: pa.Table, buckets: int) -> pa.Table:
    """Compute the join key and frequency level of each recurring shingle.

    Also flag whether it occurs in an earlier document, and whether in a later query document.
    """
    records = decode_records(bucket["records"], _HELD)
    shingles, doc_ids, counts, is_query = (records[name].copy() for name in _HELD.names)
    codes, unique_shingles = pd.factorize(shingles)
    levels = np.log2(np.bincount(codes, counts)).astype(np.int8)
    min_doc_ids = np.full(len(unique_shingles), doc_ids.max())
    max_query_ids = np.full(len(unique_shingles), doc_ids.min())
    is_recurring = (levels > 0)[codes]
    doc_ids = doc_ids[is_recurring]
    codes = codes[is_recurring]
    is_query = is_query[is_recurring]
    keys = levels.astype(np.int64)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    np.maximum.at(max_query_ids, codes[is_query], doc_ids[is_query])
    np.add.at(keys, codes, mix64(doc_ids).view(np.int64))
    stats = [
        keys[codes],
        levels[codes],
        min_doc_ids[codes] < doc_ids,
        doc_ids < max_query_ids[codes],
    ]
    return bucket_records(
        build_records(_RATED, [unique_shingles[codes], doc_ids, *stats]),
        "doc_id",
        buckets,
    )


def _rate_shingles_by_document(bucket: pa.Table) -> pa.Table:
    records = decode_records(bucket["records"], _RATED)
    return group_records(records["doc_id"].copy(), records)


def _shingles_by_text(search, texts: pa.Array) -> list[np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    shingles = shingle_hashes(words.hashes(), search.shingle_words).view(np.int64)
    ends = (words.offsets[1:] - search.shingle_words + 1).clip(0)
    return [shingles[start:end] for start, end in zip(words.offsets, ends)]


def _profile_batches(
    search, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, _LOOKUP_BYTES):
        words = Words.of(pc.ascii_lower(block["text"]))
        selected_rows = []
        profiles = []
        removals = [text_removals or [] for text_removals in block["cuts"].to_pylist()]
        stats = _compute_position_stats(search, words, block["ratings"], removals)
        offsets = words.offsets.tolist()
        for row, doc_id in enumerate(block["doc_id"].to_pylist()):
            text = stats.between(
                offsets[row], max(offsets[row + 1] - search.shingle_words + 1, 0)
            )
            spans, offers, wants = _profile_text(search, doc_id, removals[row], text)
            if offers or wants:
                selected_rows.append(row)
                profiles.append((text.levels.tobytes(), spans, offers, wants))
        if selected_rows:
            rows = block.select([*_ROW, "text"]).take(selected_rows)
            yield pa.record_batch([*rows.columns, *zip(*profiles)], schema=_PROFILES)


def _compute_position_stats(
    search, words: Words, shingle_stats: pa.Array, removals: list[list]
) -> _PositionStats:
    """Compute per-position stats for a block. Shingles missing from a text's stats get level 0."""
    shingles = shingle_hashes(words.hashes(), search.shingle_words).view(np.int64)
    records = decode_records(shingle_stats, _RATED)
    size = len(shingles)
    salted_shingles = (
        shingles + np.arange(len(shingle_stats)).repeat(words.counts)[:size]
    )
    codes = pd.factorize(
        np.append(
            salted_shingles,
            records["shingle"] + record_parent_indices(shingle_stats, _RATED),
        )
    )[0]
    stats_by_code = {name: np.zeros(len(codes), dtype) for name, dtype in _RATING}
    for name, column in stats_by_code.items():
        column[codes[size:]] = records[name]

    is_retained = np.ones(words.offsets[-1], bool)
    for origin, text_removals in zip(words.offsets.tolist(), removals):
        for start, end, _ in text_removals:
            is_retained[origin + start : origin + end] = False
    has_retained_word = np.any(
        [is_retained[shift : shift + size] for shift in range(search.shingle_words)],
        axis=0,
    )
    stats = (column.take(codes[:size]) for column in stats_by_code.values())
    return _PositionStats(shingles, *stats, _is_repeat(codes[:size]), has_retained_word)


def _profile_text(
    search, doc_id: int, removals: list, text: _PositionStats
) -> tuple[list, list, list]:
    """Return a text's dense spans at each level, its source index entries and its queries.

    A span is open if a match with an earlier text could cover a word not yet marked for removal.
    """
    width = search.passage_words - search.shingle_words + 1
    min_source_width = math.ceil(search.similarity * width - SLACK)
    num_retained = np.count_nonzero(text.has_uncut)
    if not num_retained and not np.count_nonzero(text.is_asked):
        return [], [], []
    spans, offers, candidate_spans = [], [], []
    for level in filter(None, np.bincount(text.levels).nonzero()[0].tolist()):
        is_frequent = text.levels >= level
        is_key = text.levels == level
        # Similarity is set-based, so repeated shingles within a text never count against a span.
        level_spans = dense_spans(
            is_frequent | text.again, min_source_width, search.similarity
        )
        if not level_spans:
            break
        is_duplicate = is_frequent & text.is_later | text.again
        is_queried_key = is_key & text.is_asked
        for start, end in level_spans:
            if not np.count_nonzero(is_key[start:end]):
                continue
            subspans = (
                dense_spans(is_duplicate[start:end], width, search.similarity)
                if num_retained
                else []
            )
            subspans = [(start + low, start + high, level) for low, high in subspans]
            is_open = any(
                np.count_nonzero(text.has_uncut[low:high]) for low, high, _ in subspans
            )
            if len(keys := text.keys[start:end][is_queried_key[start:end]]):
                offers.append(
                    (
                        len(spans),
                        _span_digest(text.shingles[start:end], keys),
                        _deduplicate_keys(keys),
                    )
                )
            spans.append((start, end, level, is_open))
            candidate_spans += subspans
    if not any(span[-1] for span in spans):
        return spans, offers, []
    return (
        spans,
        offers,
        list(_find_query_ranges(search, doc_id, removals, text, candidate_spans)),
    )


def _find_query_ranges(
    search, doc_id: int, removals: list, text: _PositionStats, candidate_spans: list
) -> Iterator[tuple]:
    """Yield the ranges in `candidate_spans` where most distinct shingles occur in earlier texts."""
    trailing_words = search.shingle_words - 1
    width = search.passage_words - trailing_words
    for low, high, level in candidate_spans:
        span = text.between(low, high)
        is_duplicate = span.is_later & (span.levels >= level)
        is_key = span.is_later & (span.levels == level)
        if (
            not is_key.any()
            or _last_useful_source(doc_id, removals, low, high + trailing_words) is None
        ):
            continue
        for start, end in dense_ranges(
            span.shingles, is_duplicate, width, search.similarity
        ):
            word_range = low + start, low + end + trailing_words
            last_id = _last_useful_source(doc_id - 1, removals, *word_range)
            if last_id is not None and len(
                keys := span.keys[start:end][is_key[start:end]]
            ):
                yield *word_range, last_id, _deduplicate_keys(keys)


def _deduplicate_keys(keys: np.ndarray) -> list[int]:
    return list(
        dict.fromkeys([int(keys[0]), *keys[1:][keys[1:] != keys[:-1]].tolist()])
    )


def _span_digest(shingles: np.ndarray, keys: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes() + keys.tobytes()) - (1 << 63)


def _last_useful_source(
    last_id: int, removals: list, start: int, end: int
) -> int | None:
    """Return the highest source id up to `last_id` that could yield a maximal passage in the range.

    Returns None if the word range is strictly contained in one of the `removals`.
    """
    for removal_start, removal_end, source_id, *_ in removals:
        if removal_start <= start and end <= removal_end:
            if removal_end - removal_start > end - start:
                return None
            last_id = min(last_id, source_id)
    return last_id


def _iter_pair_side(
    search, batch: pa.RecordBatch, prefix: str
) -> Iterator[tuple[np.ndarray, list[_Span]]]:
    """Yield each row's shingles and spans for the side of the pair with this column `prefix`."""
    texts, levels, spans = (
        batch[prefix + name] for name in ("text", "levels", "spans")
    )
    doc_ids = batch["source_id" if prefix else "doc_id"]
    for rows in block_bounds(texts):
        # Process each text once per block, even if it appears in many pairs.
        text_keys = zip(
            doc_ids[rows].to_pylist(),
            texts[rows].dictionary_encode().indices.to_pylist(),
        )
        first_row_by_key = {}
        first_rows = [
            first_row_by_key.setdefault(key, row)
            for row, key in enumerate(text_keys, rows.start)
        ]
        unique_rows = list(first_row_by_key.values())
        text_shingles = _shingles_by_text(search, texts.take(unique_rows))
        profiles_by_row = {
            row: (shingles, _build_spans(shingles, levels[row], span_tuples))
            for row, shingles, span_tuples in zip(
                unique_rows, text_shingles, _tuples_by_row(spans.take(unique_rows))
            )
        }
        yield from map(profiles_by_row.get, first_rows)


def _compare(search, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text with its sources by ascending id, so earlier matches prune later ones."""
    current_key = None
    for batch in batches:
        matches = []
        group_starts = run_starts([batch[name].to_numpy() for name in _ROW], len(batch))
        targets = batch.select([*_ROW, "text", "levels", "spans", "cuts"]).take(
            group_starts
        )
        target_rows = zip(*(targets[name].to_pylist() for name in (*_ROW, "cuts")))
        counts = np.diff(group_starts, append=len(batch))
        sources = zip(
            batch["source_id"].to_numpy().tolist(),
            _iter_pair_side(search, batch, "source_"),
        )
        for (*row_key, known), (target_shingles, spans), count in zip(
            target_rows, _iter_pair_side(search, targets, ""), counts
        ):
            if row_key != current_key:
                current_key, removals = row_key, known or []
            for source_id, (source_shingles, source_spans) in _prune_sources(
                search, removals, target_shingles, islice(sources, count)
            ):
                for start, end, source_start, source_end in _find_spans_sharing_shingle(
                    spans, source_spans
                ):
                    target = target_shingles[start:end]
                    source = source_shingles[source_start:source_end]
                    passages = find_additional_passages(
                        search, removals, start, target, source_id, source
                    )
                    removals += passages
                    matches += [
                        dict(zip(_FOUND.names, [*row_key, *passage]))
                        for passage in passages
                    ]
        yield pa.RecordBatch.from_pylist(matches, _FOUND)


def _prune_sources(
    search, removals: list, target_shingles: np.ndarray, sources: Iterator[tuple]
) -> Iterator[tuple]:
    """Skip sources whose similar spans provably all lie within `removals` (best effort)."""
    trailing_words = search.shingle_words - 1
    while chunk := list(islice(sources, _SCREENED_AT_ONCE)):
        if len(chunk) >= _MIN_SCREENED:
            min_ends = (
                np.arange(len(target_shingles)) + search.passage_words - trailing_words
            )
            min_source_id = min(source_id for source_id, _ in chunk)
            for start, end, source_id, *_ in removals:
                # A passage matched to a later source must still be checked against earlier ones.
                covered_ends = min_ends[
                    start + (source_id >= min_source_id) : end - trailing_words
                ]
                np.maximum(covered_ends, end - trailing_words + 1, out=covered_ends)
            source_shingles = [shingles for _, (shingles, _) in chunk]
            chunk = compress(
                chunk,
                may_reach_similarity(
                    target_shingles, source_shingles, min_ends, search.similarity
                ),
            )
        yield from chunk


def _dominated_span_digests(
    search, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offers = map(zip, batch["span"].to_pylist(), batch["digest"].to_pylist())
        sides = _iter_pair_side(search, batch, ""), _iter_pair_side(
            search, batch, "source_"
        )
        digests = [
            digest
            for entries, (_, spans), (_, source_spans) in zip(offers, *sides)
            for span_index, digest in entries
            if any(
                _is_dominated_by(spans[span_index], source) for source in source_spans
            )
        ]
        yield pa.record_batch({"digest": pa.array(digests, pa.int64())})


def _is_dominated_by(span: _Span, source: _Span) -> bool:
    """Check whether `source` has all frequent shingles of `span`, in order and no further apart.

    Only these shingles can be shared at the span's level, so every part of the span has a
    counterpart in `source` that overlaps any passage as much and has no more distinct shingles.
    """
    if span.level != source.level or not span.of_level <= source.of_level:
        return False
    positions = np.flatnonzero(span.levels >= span.level)
    unique_shingles, first_positions = np.unique(source.shingles, return_index=True)
    indices = np.searchsorted(unique_shingles, span.shingles[positions]) % len(
        unique_shingles
    )
    gaps = np.diff(first_positions[indices])
    return (
        np.array_equal(unique_shingles[indices], span.shingles[positions])
        and bool(np.all((gaps > 0) & (gaps <= np.diff(positions))))
        and bool(np.diff(np.sort(span.shingles)).all())
    )


def _build_spans(
    shingles: np.ndarray, levels: pa.BinaryScalar, spans: list[tuple]
) -> list[_Span]:
    levels = np.frombuffer(levels.as_py(), np.int8)
    return [
        _Span(start, end, level, is_open, shingles[start:end], levels[start:end])
        for start, end, level, is_open in spans
    ]


def _tuples_by_row(list_array: pa.ListArray) -> list[list[tuple]]:
    """Convert lists of structs to lists of tuples, by column since `to_pylist` is much slower."""
    entries = zip(
        *(np.asarray(field).tolist() for field in list_array.flatten().flatten())
    )
    return [
        list(islice(entries, size))
        for size in pc.list_value_length(list_array).to_numpy()
    ]


def _find_spans_sharing_shingle(
    spans: list[_Span], source_spans: list[_Span]
) -> set[tuple[int, int, int, int]]:
    """Return the bounds of open spans and matching source spans, deduplicated across levels."""
    return {
        (span.start, span.end, source.start, source.end)
        for span in spans
        if span.is_open
        for source in source_spans
        if span.level == source.level and not span.of_level.isdisjoint(source.of_level)
    }
