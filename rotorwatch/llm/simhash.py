"""Near-duplicate detection with SimHash fingerprints and pivot-based filtering.

Every distinct fingerprint gets a vector of Hamming distances to fixed reference fingerprints, the
pivots. By the triangle inequality, two fingerprints within `r` bits differ by at most `r` in every
coordinate of that vector. Pairs that fail this test are pruned, and the rest are verified.

The distance table also provides blocking keys, which avoid a cross join. Pivots are grouped into
families: a random anchor plus neighbors that each differ from it in one bit, with no bit used by
two families. `r` differing bits affect at most `r` families, and within each other family all
coordinates shift by the same amount. Close fingerprints therefore share a cell (blocking key): a
combination of unaffected families with their coordinates relative to the anchors.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwatch.llm.arrays import hash_rows, mix64, release_memory, run_starts
from rotorwatch.llm.corpus import select_chosen_rows, stored, text_hash, select_texts
from rotorwatch.operators.graph import connected_components
from rotorwatch.operators.joins import lookup_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 15


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster documents into connected components of fingerprints within `max_distance` bits.

    For every input row, including duplicates, returns `doc_id`, `text_hash`, `fingerprint`, `group`
    (a representative fingerprint) and `component_id` (the group's smallest id). Texts without words
    have fingerprint 0 and are matched like any other. Rows with a null id still connect components
    but do not supply a `component_id`.
    """
    fingerprints = stored(
        select_texts(docs, text_hash()).select(
            "doc_id",
            "text_hash",
            fingerprint(F.col("text"), shingle_words).alias("fingerprint"),
        )
    )
    vertices = stored(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(find_spanning_edges(vertices, max_distance))
    grouped = stored(
        vertices.join(
            components.toDF("fingerprint", "group"), "fingerprint", "left"
        ).withColumn("group", F.coalesce("group", "fingerprint"))
    )
    component_ids = grouped.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    labels = stored(
        lookup_join(grouped.drop("first_id"), component_ids, ["group"], "fingerprint")
    )
    return lookup_join(fingerprints, labels, ["fingerprint"], "doc_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group, preserving all columns."""
    first_row = F.min(
        F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "text_hash")
    )
    groups = near_duplicates(docs, shingle_words, max_distance).groupBy("group")
    return select_chosen_rows(
        docs, groups.agg(first_row.alias("first")).select("first.*")
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash: the bits set in over half of the XXH64 hashes of a text's word shingles.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    `shingle_words` words forms a single shingle.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = (text.as_py() for text in texts.cast(pa.large_binary()))
        fingerprints = b"".join(_fingerprint(text, shingle_words) for text in encoded)
        release_memory()
        return pa.array(np.frombuffer(fingerprints, "<i8"))

    return F.arrow_udf(fingerprint_batch, "long")(F.coalesce(text, F.lit("")))


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    families_per_cell: int = 3,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return edges `(a, b)` over distinct `fingerprint`s that preserve the connected components.

    The components are the same as if all pairs within `max_distance` were linked. Increasing
    `families_per_cell` produces more but smaller cells. To handle skew, a large cell is split into
    bands of about `tile_rows` rows, and each pair of bands forms a tile that any task can process.
    """
    pivots = Pivots(max_distance + families_per_cell, families_per_cell)
    distance_table = stored(
        fingerprints.select("fingerprint").mapInArrow(
            partial(map, pivots.table),
            "fingerprint LONG, distances BINARY, cells ARRAY<LONG>",
        )
    )
    entries = distance_table.select(
        "fingerprint", "distances", F.explode("cells").alias("cell")
    )
    shared_cells = stored(entries.groupBy("cell").count().filter("count > 1"))

    num_bands = F.ceil(F.col("count") / tile_rows)
    band, other_band = F.col("band"), F.col("other")
    return (
        entries.join(shared_cells, "cell")
        .withColumn("band", F.pmod(F.xxhash64("fingerprint"), num_bands))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_bands - 1)))
        .select(
            F.xxhash64(
                "cell", F.least(band, other_band), F.greatest(band, other_band)
            ).alias("tile"),
            F.signum(band - other_band).cast("byte").alias("side"),
            "fingerprint",
            "distances",
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "side")
        .mapInArrow(
            lambda batches: map(
                partial(_link_tiles, max_distance), _rebatch_by_tile(batches)
            ),
            "a LONG, b LONG",
        )
    )


class Pivots:
    """Reference fingerprints: one anchor per family, then one single-bit neighbor for each bit."""

    def __init__(self, num_families: int, families_per_cell: int):
        self.families = num_families
        self.families_per_cell = families_per_cell
        anchors = mix64(np.arange(num_families))
        bits = np.arange(64, dtype=np.uint64)
        neighbors = anchors[bits % num_families] ^ np.uint64(1) << bits
        self.fingerprints = np.concatenate([anchors, neighbors])

    def table(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return each `fingerprint` with its `distances` (one byte per pivot) and its `cells`."""
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        size = len(batch)
        distances = np.bitwise_count(fingerprints[:, None] ^ self.fingerprints)
        anchor_dists, neighbor_dists = np.split(
            distances.T.astype(np.int64), [self.families]
        )
        family_hashes = [
            hash_rows(
                [np.full(size, n), *(neighbor_dists[n :: self.families] - anchor_dist)],
                size,
            )
            for n, anchor_dist in enumerate(anchor_dists)
        ]
        subsets = combinations(family_hashes, self.families_per_cell)
        cells = np.column_stack([hash_rows(subset, size) for subset in subsets]).view(
            np.int64
        )
        return pa.record_batch(
            {
                "fingerprint": batch["fingerprint"],
                "distances": pa.array(
                    [row.tobytes() for row in distances], pa.binary()
                ),
                "cells": pa.array(list(cells), pa.list_(pa.int64())),
            }
        )


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED))
    votes = np.zeros(64, np.int64)
    while len(chunk := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bits = np.unpackbits(chunk.view(np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(chunk)
    return np.packbits(votes > 0).tobytes()


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by tile so that no tile is split across batches."""
    pending = None
    for batch in filter(len, batches):
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        last_tile_start = run_starts([batch["tile"].to_numpy()], len(batch))[-1]
        pending = batch[last_tile_start:]
        if last_tile_start:
            yield batch[:last_tile_start]
    if pending is not None:
        yield pending
    release_memory()


def _link_tiles(max_distance: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Filter and verify each tile's candidate pairs and return a spanning forest of the matches."""
    tiles = batch["tile"].to_numpy()
    sides = batch["side"].to_numpy()
    fingerprints, nodes = np.unique(
        batch["fingerprint"].to_numpy(), return_inverse=True
    )
    distances = np.frombuffer(
        b"".join(batch["distances"].to_pylist()), np.int8
    ).reshape(len(batch), -1)
    roots = np.arange(len(fingerprints))

    # Compare each row with the later rows in its tile or, in a two-band tile, with the second band.
    tile_ends = np.searchsorted(tiles, tiles, "right")
    band_starts = np.append(run_starts([tiles, sides], len(batch)), len(batch))
    left_rows = np.flatnonzero(sides <= 0)
    right_rows = np.where(
        sides[left_rows],
        band_starts[np.searchsorted(band_starts, left_rows, "right")],
        left_rows + 1,
    )
    while (in_tile := right_rows < tile_ends[left_rows]).any():
        left_rows = left_rows[in_tile]
        right_rows = right_rows[in_tile]
        is_candidate = (
            np.abs(distances[left_rows] - distances[right_rows]).max(axis=1)
            <= max_distance
        )
        a = nodes[left_rows[is_candidate]]
        b = nodes[right_rows[is_candidate]]
        is_match = (
            np.bitwise_count((fingerprints[a] ^ fingerprints[b]).view(np.uint64))
            <= max_distance
        )
        _union_sets(roots, a[is_match], b[is_match])
        right_rows = right_rows + 1
    has_parent = roots != np.arange(len(fingerprints))
    return pa.record_batch(
        {"a": fingerprints[has_parent], "b": fingerprints[roots[has_parent]]}
    )


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of each `(a, b)` pair, compressing paths so every node points to its root."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
