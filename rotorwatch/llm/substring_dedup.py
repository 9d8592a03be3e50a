"""Remove near-duplicate passages, both across documents and within a single document.

1. Split each text into compact windows using several hash functions.
2. Drop windows with a unique min-hash. Link each remaining window to the earliest and the previous
   window with that min-hash, which avoids an all-pairs join on very common passages.
3. For each linked document pair, use an interval join to find ranges where enough hashes match.
4. Verify these candidates against the texts using the exact Jaccard similarity of their shingles.
   Each text is also compared with itself.
5. Run exact matching on remaining passages whose min-hashes all recur, so no exact duplicate is
   missed. This is needed because a passage made of common fragments can be linked incorrectly.
6. Compare the remainder with all potentially similar earlier spans (`recurring_spans`).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from operator import lt

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rotorwatch.llm.arrays import (
    Words,
    block_bounds,
    blocks,
    hash_rows,
    mix64,
    sizes_to_offsets,
    run_starts,
    radix_argsort,
)
from rotorwatch.llm.compact_windows import (
    compact_windows,
    find_repeated_spans,
    shingle_hashes,
)
from rotorwatch.llm.corpus import stored, text_hash, select_texts
from rotorwatch.llm.packets import (
    PACKETS,
    ShardRouter,
    group_by_shard,
    assign_shards,
    unpack_all,
)
from rotorwatch.llm.records import (
    GROUPS_SCHEMA,
    encode_records,
    bucket_records,
    record_parent_indices,
    decode_records,
    build_records,
)
from rotorwatch.llm.recurring_spans import (
    find_additional_passages,
    find_near_duplicate_passages,
)
from rotorwatch.operators.series import ChunkedSeries, running_min, nearest_non_null
from rotorwatch.sources.workspace import scratch_folder

_BLOCK_BYTES = 4 << 20
_SWEPT_AT_ONCE = 256
_LOW_HALF = 0xFFFFFFFF
_ROW = ["doc_id", "text_hash"]
# A min-hash repeated in over this fraction of a block's windows is a hot key, too big for one task.
_CROWDED_SHARE = 1e-4
_HOLDER = {"doc_id": pa.int64(), "byte": pa.int32(), "bytes": pa.int32()}
_RANGE = {"first": pa.int32(), "starts": pa.int32()}
_SIDES = ["earliest", "previous"]
_SOURCES = {
    f"{side}_{name}": dtype for side in _SIDES for name, dtype in _HOLDER.items()
}
_LINK = np.dtype(
    [
        ("doc_id", "i8"),
        *((name, str(dtype)) for name, dtype in (_RANGE | _SOURCES).items()),
    ]
)
_CROWDED = {"crowded_signature": pa.int64()} | _HOLDER | _RANGE
_WINDOWS = pa.schema(_CROWDED | {"key": pa.int64(), "records": pa.binary()})
_CANDIDATE = {"source_id": pa.int64()} | dict.fromkeys(
    ["start", "end", "from", "size"], pa.int32()
)
_OVERLAPS = pa.schema(
    {"doc_id": pa.int64(), "overlaps": pa.list_(pa.struct(_CANDIDATE))}
    | dict.fromkeys(["enough_recur", "all_recur"], pa.list_(pa.struct(_RANGE)))
)
_PASSAGE = {
    "start": pa.int64(),
    "end": pa.int64(),
    "source_id": pa.int64(),
    "similarity": pa.float64(),
}
_COPIES = pa.schema(dict.fromkeys(_ROW, pa.int64()) | _PASSAGE)
_UNSETTLED = np.dtype([("digest", "i8"), ("start", "i4"), ("is_cut", "?")])
_PLACED = np.dtype(_UNSETTLED.descr + [(name, "i8") for name in _ROW])
_VERIFIED = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "passages": pa.list_(pa.struct(_PASSAGE)),
        "unsettled": pa.binary(),
        "stretches": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "text": pa.string(),
        "asks": pa.bool_(),
    }
)
_CLEANED = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_words": pa.int64(),
        "removed_words": pa.int64(),
        "passages": pa.list_(pa.struct(_PASSAGE)),
    }
)


@dataclass(frozen=True)
class PassageSearchConfig:
    """Match thresholds and search settings for passage deduplication.

    A passage has at least `passage_words` words and becomes a candidate if `min_agreeing` of
    `hashes` min-hashes match. With the defaults, the false negative rate of this test is 0.0013 at
    the minimum length and similarity. Each shard holds the windows for about `shard_bytes` of text.
    """

    passage_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 8
    min_agreeing: int = 3
    shard_bytes: int = 8 << 20


def remove_repeated_passages(
    docs: DataFrame, search: PassageSearchConfig | None = None
) -> DataFrame:
    """Remove passages detected as near-duplicates of a passage in a document with a lower id.

    Words are split on ASCII whitespace and ASCII-lowercased. Each output row has `doc_id`, the
    cleaned `text` (empty for null), `n_words`, `removed_words` and the verified `passages`. These
    may overlap, and hold word offsets `start` and `end` (exclusive), `source_id` and `similarity`.

    A passage is also removed if it duplicates an earlier, non-overlapping one in the same text, in
    which case `source_id` is the document's own id. Rows with the same id are not compared with
    each other. Rows with a null id are excluded from matching and passed through unchanged.
    """
    search = search or PassageSearchConfig()
    texts = select_texts(docs)
    texts_with_id = texts.where("doc_id IS NOT NULL")
    total_bytes = texts_with_id.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    route = ShardRouter(total_bytes // search.shard_bytes + 1)
    with scratch_folder(docs.sparkSession) as scratch_dir:
        verified = _verify_candidates(
            texts_with_id, search, route, f"{scratch_dir}/verified"
        )
        verified_matches = verified.select(*_ROW, F.inline("passages"))
        exact_matches = _find_remaining_exact_duplicates(verified, search, route.shards)
        known_matches = stored(
            verified_matches.union(exact_matches), f"{scratch_dir}/known"
        )
        candidate_docs = verified.where("text IS NOT NULL")
        passages_by_doc = stored(
            known_matches.union(
                find_near_duplicate_passages(
                    candidate_docs, known_matches, search, route.shards, scratch_dir
                )
            )
            .groupBy(*_ROW)
            .agg(F.collect_set(F.struct(*_PASSAGE)).alias("passages"))
        )
    # Force a sort-merge join: the passages grow with the corpus and must not be broadcast.
    annotated = texts.select("*", text_hash()).join(
        passages_by_doc.hint("merge"), _ROW, "left"
    )
    return annotated.mapInArrow(
        _remove_passages_from_batches, from_arrow_schema(_CLEANED)
    )


def _verify_candidates(
    texts: DataFrame, search: PassageSearchConfig, route: ShardRouter, path: str
) -> DataFrame:
    """Compare each text that has a shared min-hash with its linked sources and with itself.

    Both joins use the same columns of `texts` so that Spark can reuse the shuffle.
    """
    with scratch_folder(texts.sparkSession) as scratch_dir:
        overlaps = _find_overlaps(texts, search, route, f"{scratch_dir}/overlaps")
        candidates = overlaps.select("doc_id", F.inline("overlaps"))
        with_excerpts = _with_source_excerpts(candidates, texts)
        matched_texts = texts.join(overlaps.drop("overlaps").hint("merge"), "doc_id")
        candidate_docs = matched_texts.select("*", text_hash()).join(
            _collect_by_document(
                with_excerpts, "candidates", "start", "end", "source_id", "excerpt"
            ),
            "doc_id",
            "left",
        )
        verified = candidate_docs.mapInArrow(
            partial(_verify_batches, search), from_arrow_schema(_VERIFIED)
        )
        return stored(verified, path)


def _find_shared_windows(
    texts: DataFrame, search: PassageSearchConfig, route: ShardRouter
) -> DataFrame:
    packets = texts.select("doc_id", "text").mapInArrow(
        partial(_shard_windows, search, route), PACKETS
    )
    link_fn = partial(_link_shared_windows, route.shards)
    return route.gathered(packets).mapInArrow(link_fn, from_arrow_schema(_WINDOWS))


def _link_windows(windows: DataFrame, buckets: int) -> DataFrame:
    """Link each window to its min-hash's earliest and previous occurrence, or to itself if none."""
    occurrence = F.struct(*_HOLDER)
    source_cols = (
        F.coalesce(side, occurrence)[name] for side in _SIDES for name in _HOLDER
    )
    is_hot = F.isnotnull("crowded_signature")
    hot_windows = windows.where(is_hot).select(*_CROWDED)
    hot_links = (
        ChunkedSeries.of(hot_windows, ["crowded_signature"], ["doc_id", "first"])
        .before(earliest=running_min(occurrence), previous=nearest_non_null(occurrence))
        .rows.select("doc_id", *_RANGE, *source_cols)
        .toDF(*_LINK.names)
        .mapInArrow(partial(_bucket_links, buckets), GROUPS_SCHEMA)
    )
    return windows.where(~is_hot).select(*hot_links.columns).union(hot_links)


def _find_overlaps(
    texts: DataFrame, search: PassageSearchConfig, route: ShardRouter, path: str
) -> DataFrame:
    """Find the candidates and recurring-hash ranges of each document with a shared min-hash."""
    with scratch_folder(texts.sparkSession) as scratch_dir:
        windows = stored(
            _find_shared_windows(texts, search, route), f"{scratch_dir}/windows"
        )
        grouped_links = _link_windows(windows, route.shards).groupBy("key")
        overlaps = grouped_links.applyInArrow(
            lambda bucket: _sweep_bucket(search, bucket), from_arrow_schema(_OVERLAPS)
        )
        return stored(overlaps, path)


def _with_source_excerpts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each candidate's source excerpt, so later shuffles don't carry the full source text."""
    excerpt = F.substring(
        F.col("text").cast("binary"), F.col("from") + 1, F.col("size")
    )
    queries = candidates.withColumnRenamed("doc_id", "asking_id").hint("merge")
    return queries.join(texts, F.col("source_id") == F.col("doc_id")).select(
        F.col("asking_id").alias("doc_id"),
        "start",
        "end",
        "source_id",
        excerpt.alias("excerpt"),
    )


def _collect_by_document(df: DataFrame, output_col: str, *columns: str) -> DataFrame:
    return df.groupBy("doc_id").agg(
        F.collect_list(F.struct(*columns)).alias(output_col)
    )


def _find_remaining_exact_duplicates(
    verified: DataFrame, search: PassageSearchConfig, buckets: int
) -> DataFrame:
    """Find unresolved passages that have an exact match in an earlier document."""
    return (
        verified.select(*_ROW, "unsettled")
        .mapInArrow(partial(_bucket_unresolved_passages, buckets), GROUPS_SCHEMA)
        .groupBy("key")
        .applyInArrow(
            lambda bucket: _find_later_duplicates(search, bucket),
            from_arrow_schema(_COPIES),
        )
    )


def _bucket_unresolved_passages(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bucket unresolved passages by digest.

    A passage already marked for removal can only be a source, so it is emitted only for the
    earliest document that contains it in each block.
    """
    for block in (
        batch[row_slice]
        for batch in batches
        for row_slice in block_bounds(batch["unsettled"])
    ):
        unresolved = decode_records(block["unsettled"], _UNSETTLED)
        row_indices = record_parent_indices(block["unsettled"], _UNSETTLED)
        fields = [unresolved[name] for name in _UNSETTLED.names]
        occurrences = build_records(
            _PLACED, fields + [block[name].to_numpy()[row_indices] for name in _ROW]
        )
        keep_mask = ~occurrences["is_cut"] | (
            occurrences["doc_id"] == _earliest_doc_ids(occurrences)
        )
        yield from bucket_records(
            occurrences.compress(keep_mask), "digest", buckets
        ).to_batches()


def _find_later_duplicates(search: PassageSearchConfig, bucket: pa.Table) -> pa.Table:
    occurrences = decode_records(bucket["records"], _PLACED)
    source_ids = _earliest_doc_ids(occurrences)
    is_duplicate = ~occurrences["is_cut"] & (source_ids < occurrences["doc_id"])
    *row_keys, starts = (occurrences[name][is_duplicate] for name in (*_ROW, "start"))
    passages = [
        starts,
        starts + search.passage_words,
        source_ids[is_duplicate],
        np.ones(len(starts)),
    ]
    return pa.table(row_keys + passages, schema=_COPIES)


def _earliest_doc_ids(occurrences: np.ndarray) -> np.ndarray:
    codes, unique_digests = pd.factorize(occurrences["digest"].copy())
    earliest = np.full(len(unique_digests), np.iinfo(np.int64).max)
    np.minimum.at(earliest, codes, occurrences["doc_id"].copy())
    return earliest[codes]


def _shard_windows(
    search: PassageSearchConfig, route: ShardRouter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, _BLOCK_BYTES):
        words = Words.of(pc.ascii_lower(block["text"]))
        windows = compact_windows(
            words, search.shingle_words, search.passage_words, search.hashes
        )
        order = radix_argsort([windows.first])
        row_indices, first, last, signature = (column[order] for column in windows)
        start = words.starts[first]
        end = words.ends[last + search.passage_words - 1]
        # Salt hot min-hashes to avoid shard skew. Only the first occurrence in a block has to
        # reach the unsalted shard, since the others are already known to share the min-hash.
        codes = pd.factorize(signature)[0]
        is_hot = np.bincount(codes)[codes] > max(1, _CROWDED_SHARE * len(codes))
        is_repeat = np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
        salt = np.where(is_hot & is_repeat, first + 1, 0)
        yield route.deal(
            block["doc_id"][0].as_py(),
            assign_shards(mix64(signature + salt), route.shards),
            [
                signature,
                block["doc_id"].to_numpy()[row_indices],
                start - words.text_starts[row_indices],
                end - start,
                first - words.offsets[row_indices],
                last - first + 1,
                is_hot.astype(np.int64),
            ],
        )


def _link_shared_windows(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield windows with a recurring min-hash: hot keys as rows, the rest as bucketed links."""
    for _, _, packets in group_by_shard(batches):
        *columns, is_hot_in_block = unpack_all(packets)
        codes = pd.factorize(columns[0])[0]
        is_hot = (np.bincount(codes, is_hot_in_block) > 0)[codes]
        selected = np.flatnonzero(~is_hot & (np.bincount(codes) > 1)[codes])
        doc_ranks = pd.factorize(columns[1][selected], sort=True)[0]
        selected = selected[
            radix_argsort([codes[selected], doc_ranks, columns[4][selected]])
        ]
        signature, ids, byte_offsets, byte_lengths, first, start_counts = (
            column[selected] for column in columns
        )

        group_starts = run_starts([signature], len(selected))
        group_sizes = np.diff(group_starts, append=len(selected))
        earliest = group_starts.repeat(group_sizes)
        packed_spans = np.where(
            ids == ids[earliest],
            byte_offsets << 32 | byte_lengths,
            np.iinfo(np.int64).max,
        )
        earliest_span = np.minimum.reduceat(packed_spans, group_starts).repeat(
            group_sizes
        )
        previous = np.maximum(np.arange(len(selected)) - 1, earliest)
        source_cols = [ids[earliest], earliest_span >> 32, earliest_span & _LOW_HALF]
        source_cols += [ids[previous], byte_offsets[previous], byte_lengths[previous]]
        links = bucket_records(
            build_records(_LINK, [ids, first, start_counts, *source_cols]),
            "doc_id",
            buckets,
        )
        hot_windows = pa.table(
            [column[is_hot] for column in columns], schema=pa.schema(_CROWDED)
        )
        yield from pa.concat_tables(
            [hot_windows, links], promote_options="default"
        ).to_batches()


def _bucket_links(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = build_records(_LINK, [column.to_numpy() for column in batch.columns])
        yield from bucket_records(links, "doc_id", buckets).to_batches()


def _sweep_bucket(search: PassageSearchConfig, bucket: pa.Table) -> pa.Table:
    links = decode_records(bucket["records"], _LINK)
    row_indices = pd.factorize(links["doc_id"])[0]
    bounds = sizes_to_offsets(np.bincount(row_indices))[
        _SWEPT_AT_ONCE:-1:_SWEPT_AT_ONCE
    ]
    chunks = np.split(radix_argsort([row_indices]), bounds)
    return pa.Table.from_batches(
        _build_overlaps_batch(search, links.take(chunk)) for chunk in chunks
    )


def _build_overlaps_batch(
    search: PassageSearchConfig, records: np.ndarray
) -> pa.RecordBatch:
    links = {name: records[name].astype(np.int64) for name in _LINK.names}
    row_indices, ids = pd.factorize(links["doc_id"])
    opens = row_indices << 32 | links["first"]
    opens, closes = np.sort(opens), np.sort(opens + links["starts"])
    recurring_ranges = [
        _ranges_with_min_depth(opens, closes, min_depth, len(ids))
        for min_depth in (search.min_agreeing, search.hashes)
    ]
    overlaps = _find_candidate_ranges(search, links, row_indices, len(ids))
    return pa.record_batch([ids, overlaps, *recurring_ranges], schema=_OVERLAPS)


def _find_candidate_ranges(
    search: PassageSearchConfig,
    links: dict[str, np.ndarray],
    row_indices: np.ndarray,
    documents: int,
) -> pa.ListArray:
    """Merge overlapping windows per document and source, keeping ranges with enough matches.

    The windows of one hash function are disjoint, so overlap depth counts matching hashes.
    """
    ids, earliest, previous = (
        links[f"{side}doc_id"] for side in ("", "earliest_", "previous_")
    )
    source_ids, byte_offsets, byte_lengths = (
        np.append(*(links[f"{side}_{field}"] for side in _SIDES)) for field in _HOLDER
    )
    selected = np.flatnonzero(
        np.append(earliest < ids, (previous < ids) & (previous != earliest))
    )
    window_indices = selected % len(row_indices)
    pair_codes = pd.factorize(
        row_indices[window_indices] << 32 | pd.factorize(source_ids[selected])[0],
        sort=True,
    )[0]
    opens = pair_codes << 32 | links["first"][window_indices]
    order = opens.argsort()
    opens = opens[order]
    selected = selected[order]
    window_indices = window_indices[order]

    closes = np.sort(opens + links["starts"][window_indices] - 1)
    depth = np.arange(1, len(opens) + 1) - closes.searchsorted(opens)
    group_starts = np.flatnonzero(depth == 1)
    excerpt_starts = np.minimum.reduceat(byte_offsets[selected], group_starts)
    ranges = [
        source_ids[selected[group_starts]],
        opens[group_starts] & _LOW_HALF,
        (np.maximum.reduceat(closes, group_starts) & _LOW_HALF) + search.passage_words,
        excerpt_starts,
        np.maximum.reduceat(
            byte_offsets[selected] + byte_lengths[selected], group_starts
        )
        - excerpt_starts,
    ]
    is_candidate = np.maximum.reduceat(depth, group_starts) >= search.min_agreeing
    parent_indices = row_indices[window_indices[group_starts[is_candidate]]]
    return _build_list_array(
        _CANDIDATE,
        [column[is_candidate] for column in ranges],
        parent_indices,
        documents,
    )


def _ranges_with_min_depth(
    opens: np.ndarray, closes: np.ndarray, min_depth: int, documents: int
) -> pa.ListArray:
    """Return the ranges covered by at least `min_depth` windows in each document.

    `opens` and `closes` are the sorted window bounds, packed as `row << 32 | word`.
    """
    starts = opens[min_depth - 1 :]
    selected = np.flatnonzero(starts < closes[: len(starts)])
    starts, ends = starts[selected], closes[selected]
    is_new_range = starts > np.append(-1, ends)[:-1]
    starts = starts[is_new_range]
    ends = ends[np.roll(is_new_range, -1)]
    return _build_list_array(
        _RANGE, [starts & _LOW_HALF, ends - starts], starts >> 32, documents
    )


def _build_list_array(
    fields: dict, columns: list[np.ndarray], parent_indices: np.ndarray, size: int
) -> pa.ListArray:
    """Group records into `size` lists by `parent_indices`, which must be sorted ascending."""
    entries = pa.record_batch(columns, schema=pa.schema(fields)).to_struct_array()
    return pa.ListArray.from_arrays(
        parent_indices.searchsorted(np.arange(size + 1)), entries
    )


def _verify_batches(
    search: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify candidate passages and find repeats within each text.

    Only texts with recurring ranges are searched further, so `text` is null for all other rows.
    """
    for block in blocks(batches):
        lowercased = pc.ascii_lower(block["text"])
        words = Words.of(lowercased)
        shingles = shingle_hashes(words.hashes(), search.shingle_words)
        self_matches = list(
            _find_intra_document_repeats(search, words, shingles, block["doc_id"])
        )
        passages = _with_similar_passages(
            search, words, shingles, block["candidates"], self_matches
        )
        recurring_ranges = _recurring_shingle_ranges(
            search, words, _passage_start_mask(search, words, block["enough_recur"])
        )
        all_recur = _passage_start_mask(search, words, block["all_recur"])
        unresolved = _find_unresolved_passages(
            search, words, shingles, all_recur, passages
        )
        texts = pc.if_else(
            pc.greater(pc.list_value_length(recurring_ranges), 0), lowercased, None
        )
        has_remaining = list(map(_has_remaining_words, words.counts, passages))
        result_cols = [passages, unresolved, recurring_ranges, texts, has_remaining]
        yield pa.record_batch(
            [*block.select(_ROW).columns, *result_cols], schema=_VERIFIED
        )


def _has_remaining_words(size: int, passages: list[tuple]) -> bool:
    """Return whether any of `size` words is outside `passages` (from `_outermost_passages`)."""
    return any(
        map(
            lt,
            [0, *(passage[1] for passage in passages)],
            [*(passage[0] for passage in passages), size],
        )
    )


def _with_similar_passages(
    search: PassageSearchConfig,
    words: Words,
    shingles: np.ndarray,
    candidates: pa.ListArray,
    matches: list[list[tuple]],
) -> list[list[tuple]]:
    *fields, excerpts = candidates.flatten().flatten()
    excerpt_words = Words.of(
        pc.ascii_lower(excerpts.cast(pa.binary()).view(pa.string()))
    )
    excerpt_shingles = shingle_hashes(excerpt_words.hashes(), search.shingle_words)
    offsets = words.offsets.tolist()
    shingle_overlap = search.shingle_words - 1

    columns = (
        column.to_numpy().tolist()
        for column in (*fields, pc.list_parent_indices(candidates))
    )
    entries = zip(*columns, pairwise(excerpt_words.offsets.tolist()))
    # Process the longest candidates first, since their matches often cover the shorter ones.
    for start, end, source_id, row, (excerpt_start, excerpt_end) in sorted(
        entries, key=lambda entry: (entry[0] - entry[1], entry[2])
    ):
        doc_start, doc_end = offsets[row : row + 2]
        candidate_shingles = shingles[
            doc_start + start : max(min(doc_start + end, doc_end) - shingle_overlap, 0)
        ]
        source_shingles = excerpt_shingles[
            excerpt_start : max(excerpt_end - shingle_overlap, 0)
        ]
        matches[row] += find_additional_passages(
            search, matches[row], start, candidate_shingles, source_id, source_shingles
        )
    return list(map(_outermost_passages, matches))


def _find_intra_document_repeats(
    search: PassageSearchConfig, words: Words, shingles: np.ndarray, ids: pa.Array
) -> Iterator[list[tuple]]:
    shingle_overlap = search.shingle_words - 1
    for doc_id, (doc_start, doc_end) in zip(ids.to_pylist(), pairwise(words.offsets)):
        doc_shingles = shingles[doc_start : max(doc_end - shingle_overlap, 0)]
        spans = find_repeated_spans(
            doc_shingles,
            search.passage_words - shingle_overlap,
            search.similarity,
            shingle_overlap,
        )
        yield [
            (start, end + shingle_overlap, doc_id, jaccard)
            for start, end, jaccard in spans
        ]


def _passage_start_mask(
    search: PassageSearchConfig, words: Words, ranges: pa.ListArray
) -> np.ndarray:
    """Return a mask of the words within their text's `ranges` that start a full-length passage."""
    first, start_counts = (column.to_numpy() for column in ranges.flatten().flatten())
    row_indices = pc.list_parent_indices(ranges).to_numpy()
    limits = (words.counts[row_indices] - search.passage_words + 1).clip(0)
    bounds = [
        words.offsets[row_indices] + np.minimum(position, limits)
        for position in (first, first + start_counts)
    ]
    # The ranges are sorted and disjoint, so gaps and ranges alternate.
    run_lengths = np.diff(
        np.column_stack(bounds).ravel(), prepend=0, append=words.offsets[-1]
    )
    return (np.arange(len(run_lengths)) % 2 == 1).repeat(run_lengths)


def _recurring_shingle_ranges(
    search: PassageSearchConfig, words: Words, enough_recur: np.ndarray
) -> pa.ListArray:
    """Return each text's shingle ranges covered by passages with enough recurring min-hashes."""
    passage_shingles = search.passage_words - search.shingle_words + 1
    positions = np.flatnonzero(enough_recur)
    row_indices = words.text_of(positions)
    is_new_range = (np.diff(positions, prepend=0) > passage_shingles) | (
        np.diff(row_indices, prepend=-1) > 0
    )
    starts = positions[is_new_range]
    last_starts = positions[np.roll(is_new_range, -1)]
    doc_starts = words.offsets[row_indices[is_new_range]]
    ranges = [starts - doc_starts, last_starts + passage_shingles - doc_starts]
    entries = pa.StructArray.from_arrays(ranges, ["start", "end"])
    return pa.ListArray.from_arrays(np.searchsorted(starts, words.offsets), entries)


def _find_unresolved_passages(
    search: PassageSearchConfig,
    words: Words,
    shingles: np.ndarray,
    all_recur: np.ndarray,
    passages: list[list[tuple]],
) -> pa.Array:
    """Return each text's passages whose min-hashes all recur, excluding known exact duplicates."""
    is_unresolved = all_recur.copy()
    is_removed = np.zeros(len(all_recur), bool)
    for doc_start, doc_passages in zip(words.offsets, passages):
        for start, end, _, similarity in doc_passages:
            covered = slice(
                doc_start + start, doc_start + end - search.passage_words + 1
            )
            is_removed[covered] = True
            is_unresolved[covered] &= similarity < 1

    positions = np.flatnonzero(is_unresolved)
    last_offset = search.passage_words - search.shingle_words
    covering_shingles = (
        shingles[offset:][positions]
        for offset in (*range(0, last_offset, search.shingle_words), last_offset)
    )
    digests = hash_rows(covering_shingles, len(positions)).view(np.int64)
    relative_starts = positions - words.offsets[words.text_of(positions)]
    records = build_records(
        _UNSETTLED, [digests, relative_starts, is_removed[positions]]
    )
    return encode_records(records, np.searchsorted(positions, words.offsets))


def _remove_passages_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        words = Words.of(block["text"])
        texts = block["text"].cast(pa.binary()).to_pylist()
        passages = [
            _outermost_passages(
                [tuple(passage.values()) for passage in doc_passages or []]
            )
            for doc_passages in block["passages"].to_pylist()
        ]
        texts, removed_counts = zip(
            *map(
                partial(_remove_passages_from_text, words),
                range(len(block)),
                texts,
                passages,
            )
        )
        columns = [block["doc_id"], texts, words.counts, removed_counts, passages]
        yield pa.record_batch(columns, schema=_CLEANED)


def _outermost_passages(passages: list[tuple]) -> list[tuple]:
    """Sort passages and drop those nested in another, breaking ties by lowest source id."""
    outermost = []
    for passage in sorted(passages, key=lambda p: (p[0], -p[1], *p[2:])):
        if not outermost or passage[1] > outermost[-1][1]:
            outermost.append(passage)
    return outermost


def _remove_passages_from_text(
    words: Words, row: int, text: bytes, passages: list[tuple]
) -> tuple[bytes, int]:
    """Return the text minus `passages` (from `_outermost_passages`) and the removed word count."""
    text_start = words.text_starts[row]
    first_word = words.offsets[row]
    segments = []
    byte_offset = 0
    word_offset = 0
    removed_count = 0
    for start, end, *_ in passages:
        segments.append(
            text[byte_offset : words.starts[first_word + start] - text_start]
        )
        removed_count += end - max(start, word_offset)
        byte_offset = words.ends[first_word + end - 1] - text_start
        word_offset = end
    return b"".join([*segments, text[byte_offset:]]), removed_count
