"""Tests for the word splitting, packet, sampling and row filtering helpers."""

import mmap
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rotorwatch.llm import packets
from rotorwatch.llm.arrays import Words, block_bounds, release_memory, radix_argsort
from rotorwatch.llm.corpus import (
    bounded_sample,
    select_chosen_rows,
    text_hash,
    select_texts,
)
from rotorwatch.llm.packets import (
    PACKETS,
    ShardRouter,
    group_by_shard,
    pack,
    unpack,
    unpack_all,
)
from tests.support import table, collect_sorted_tuples

fast_settings = settings(deadline=None, max_examples=60, database=None)


@fast_settings
@given(st.lists(st.text(" \n\vabcé\x00😀", max_size=40)))
def test_words_match_whitespace_split_and_hash_by_content(texts):
    expected = [word for text in texts for word in text.encode().split()]
    words = Words.of(pa.array(texts, pa.string()))
    assert [word.encode() for word in words.spelled().to_pylist()] == expected
    assert words.counts.tolist() == [len(text.encode().split()) for text in texts]
    assert (
        len(set(words.hashes()))
        == len(set(zip(expected, words.hashes())))
        == len(set(expected))
    )


@fast_settings
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1)), max_size=4), st.booleans())
def test_pack_unpack_round_trip(columns, sort_values):
    columns = [sorted(column) for column in columns] if sort_values else columns
    packet = pack([np.array(column, np.int64) for column in columns])
    assert [column.tolist() for column in unpack(packet)] == columns


def test_routes_records_to_shards_over_multiple_hops(spark, monkeypatch):
    monkeypatch.setattr(packets, "FAN_OUT", 3)
    router = ShardRouter(20)
    values_by_sender = np.arange(600).reshape(6, 100)
    batches = [
        router.deal(sender, values % 20, [values])
        for sender, values in enumerate(values_by_sender)
    ]
    assert router.spans == [9, 3, 1] and max(map(len, batches)) == 3
    routed = router.gathered(
        spark.createDataFrame(pa.Table.from_batches(batches), PACKETS)
    ).toArrow()
    actual = {
        shard: sorted(*unpack_all(shard_packets))
        for shard, _, shard_packets in group_by_shard(routed.to_batches())
    }
    assert actual == {shard: list(range(shard, 600, 20)) for shard in range(20)}


def test_sort_order_is_stable_and_lexicographic():
    columns = np.random.default_rng(1).integers(0, 4, (3, 500)) << 30
    assert radix_argsort(columns).tolist() == np.lexsort(columns[::-1]).tolist()


def test_blocks_cover_every_text_once():
    texts = pa.array(["x" * size for size in (0, 500, 3, 0, 90, 90, 0)])
    assert [
        text for block in block_bounds(texts, 100) for text in texts[block]
    ] == list(texts)


def test_release_memory_reclaims_fragmented_heap():
    def get_rss_bytes() -> int:
        return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

    live_arrays = [np.ones(8192) for _ in range(1000)][99::100]
    rss_before = get_rss_bytes()
    release_memory()
    assert rss_before - get_rss_bytes() > 40 << 20
    assert all(array.all() for array in live_arrays)


def test_bounded_sample_returns_rows_with_lowest_sample_keys(spark):
    df = spark.range(5000)
    sample_key = F.xxhash64("id")
    assert collect_sorted_tuples(
        bounded_sample(df, 20, sample_key)
    ) == collect_sorted_tuples(df.orderBy(sample_key).limit(20))


def test_select_chosen_rows_handles_null_and_duplicate_ids(spark):
    rows = [
        (1, "a", "y"),
        (1, "a", "x"),
        (1, "b", "x"),
        (None, "a", None),
        (None, "b", None),
    ]
    docs_df = table(spark, "doc_id LONG, text STRING, key STRING", rows)
    selected_keys_df = docs_df.filter("text = 'a'").select("doc_id", text_hash())
    assert collect_sorted_tuples(select_chosen_rows(docs_df, selected_keys_df)) == [
        (1, "a", "x"),
        (None, "a", None),
    ]


def test_invalid_utf8_is_replaced(spark):
    # The invalid UTF-8 byte is synthetic test data.
    docs_df = spark.sql("SELECT 1 AS doc_id, cast(X'61FF62' AS STRING) AS text")
    assert select_texts(docs_df).toArrow()["text"].to_pylist() == ["a�b"]
