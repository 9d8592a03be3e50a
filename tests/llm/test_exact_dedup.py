"""Tests for exact deduplication, checked against a dict-based reference implementation."""

from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from rotorwatch.llm import exact_dedup
from rotorwatch.llm.corpus import text_hash
from rotorwatch.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.llm.samples import documents, sort_rows, make_edge_case_rows
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_groups_duplicates_across_partitions_and_batches(spark, setting, keep, choose):
    setting("spark.sql.shuffle.partitions", 9)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    rng, common_prefix = Random(1), "x" * 100
    texts = ["Hot", "hOT"] * 8 + [
        "É",
        "é",
        "a",
        "a ",
        *(f"{common_prefix}{n}" for n in range(12)),
    ]
    rows = [(n, rng.choice(texts)) for n in range(-20, 200)] + make_edge_case_rows()
    ids_by_digest = defaultdict(list)
    for doc_id, text in rows:
        ids_by_digest[sha256((text or "").encode().lower()).hexdigest()].append(doc_id)
    expected = []
    for digest, ids in ids_by_digest.items():
        canonical_id = choose((n for n in ids if n is not None), default=None)
        expected += [
            (n, canonical_id, len(ids), i == ids.index(canonical_id), digest)
            for i, n in enumerate(ids)
        ]

    docs_df = documents(spark, rows)
    assert collect_sorted_tuples(
        exact_duplicates(docs_df, keep).drop("text_hash")
    ) == sort_rows(expected)
    deduplicated_df = drop_exact_duplicates(docs_df, keep)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == sort_rows(
        row[:1] for row in expected if row[3]
    )


def test_computing_range_bounds_does_not_hash_corpus_twice(spark, monkeypatch):
    hash_count = spark.sparkContext.accumulator(0)

    @F.arrow_udf("long")
    def count_hashes(hashes):
        hash_count.add(len(hashes))
        return hashes

    monkeypatch.setattr(
        exact_dedup, "text_hash", lambda: count_hashes(text_hash()).alias("text_hash")
    )
    docs_df = spark.range(50_000).selectExpr(
        "id AS doc_id", "concat('Text ', id % 999) AS text"
    )
    assert collect_sorted_tuples(
        exact_duplicates(docs_df).filter("kept"), "doc_id"
    ) == [(n,) for n in range(999)]
    assert 50_000 <= hash_count.value < 75_000


def test_range_partitioning_scales_with_corpus_and_splits_group_evenly(
    spark, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "RANGE_BYTES", 10_000)
    docs_df = documents(spark, [(n, "x" * 100) for n in range(450)])
    with_ranges_df = exact_dedup._assign_ranges(
        docs_df, "largest", exact_dedup._compute_range_bounds(docs_df, "largest")
    )
    sizes = [size for _, size in with_ranges_df.groupBy("range").count().collect()]
    assert sizes == pytest.approx([90] * 5, abs=1)


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).count() == 0
