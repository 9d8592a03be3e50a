"""Tests for SimHash fingerprints, pivot search and connected components against brute force."""

from itertools import combinations
from random import Random

import pytest
import xxhash

from rotorwatch.llm.simhash import (
    drop_near_duplicates,
    near_duplicates,
    find_spanning_edges,
)
from tests.llm.samples import documents, sort_rows, make_edge_case_rows, words
from tests.support import table


def reference_fingerprint(text: str | None) -> int:
    tokens = (text or "").encode().lower().split()
    shingles = [
        tokens[pos : pos + 3] for pos in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_close_pairs(
    fingerprints: set[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def find_connected_components(nodes: set[int], edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


@pytest.mark.parametrize("distance, tile_rows", [(3, 1024), (3, 8), (1, 16)])
def test_spanning_edges_yield_same_components_as_all_pairs(spark, distance, tile_rows):
    rng = Random(1)
    centres = [0] * 150 + [rng.getrandbits(64) for _ in range(150)] * 3
    bit_flips = (rng.sample(range(64), rng.randint(0, 4)) for _ in centres)
    fingerprints = {
        centre ^ sum(1 << bit for bit in bits)
        for centre, bits in zip(centres, bit_flips)
    }
    signed_df = table(
        spark, "fingerprint LONG", [((fp ^ 2**63) - 2**63,) for fp in fingerprints]
    )
    result = find_spanning_edges(signed_df, distance, tile_rows=tile_rows).collect()
    edges = [(a % 2**64, b % 2**64) for a, b in result]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


def test_assigns_fingerprint_and_min_doc_id_of_component(spark):
    rng = Random(2)
    texts = ["Two WORDS", "two\twords", "É", "é"]
    for _ in range(8):
        text = words(rng, 400)
        for _ in range(10):
            text[rng.randrange(400)] = "drift"
            texts.append(" ".join(text))
    rows = [*enumerate(rng.sample(texts, len(texts)), -5), *make_edge_case_rows()]
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct = {fp for _, fp in fingerprints}
    components = find_connected_components(distinct, find_close_pairs(distinct, 3))
    assert max(map(len, components.values())) > 3

    def get_min_doc_id(component: frozenset) -> int | None:
        return min(
            (n for n, fp in fingerprints if fp in component and n is not None),
            default=None,
        )

    docs = documents(spark, rows)
    result = near_duplicates(docs).collect()
    assert sort_rows(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result
    ) == (
        sort_rows(
            (doc_id, fp, get_min_doc_id(components[fp])) for doc_id, fp in fingerprints
        )
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = sort_rows(
        (get_min_doc_id(component),) for component in set(components.values())
    )
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == expected


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
