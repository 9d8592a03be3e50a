"""Pack documents into training sequences of a fixed capacity, splitting only those that exceed it.

The whole corpus is treated as one bin-packing problem. Spark counts the pieces of each length,
`bin_plan` turns that histogram into packing patterns, and each piece is assigned a slot based on
its rank among pieces of the same length.
"""

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwatch.llm.arrays import blocks, release_memory
from rotorwatch.llm.bin_plan import Pattern, best_fit_decreasing, reduce_by_dominance
from rotorwatch.llm.corpus import stored, select_texts
from rotorwatch.llm.tokens import ID_BYTES, Encoder, id_bytes
from rotorwatch.operators.series import ChunkedSeries, count
from rotorwatch.sources.frames import create_small_df

CAPACITY = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"

_SLOTS_SCHEMA = (
    "length LONG, first_rank LONG, bins LONG, copies LONG, first_bin LONG, first_offset LONG, "
    "dominant BOOLEAN"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenise the documents and pack them into as few sequences of `capacity` tokens as possible.

    `end_id` is appended to each document, so a null or empty text yields one token. Documents
    longer than `capacity` are split into full pieces and a remainder. Every row is packed, including
    duplicates and rows with a null id. The tokenizer defaults to `TOKENIZER_FILE` in the directory
    set by the `TOKENIZER_DIR` environment variable.

    Returns one row per piece with `doc_id`, `piece`, `start`, `length`, `ids` (little-endian
    32-bit), their checksum `ids_crc32`, and the columns added by `place_pieces`.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": path.read_text("utf-8")}
    )
    tokenise_partition = partial(_tokenise_and_split, tokenizer_bc, capacity, end_id)
    pieces = (
        select_texts(docs)
        .mapInArrow(tokenise_partition, "doc_id LONG, piece INT, ids BINARY")
        .withColumn("start", F.col("piece").cast("long") * capacity)
        .withColumn("length", F.expr(f"octet_length(ids) DIV {ID_BYTES}"))
        .withColumn("ids_crc32", F.crc32("ids"))
    )
    return place_pieces(stored(pieces), ["doc_id", "piece", "ids_crc32"], capacity)


def place_pieces(
    pieces: DataFrame, key_columns: list[str], capacity: int = CAPACITY
) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with a `length` from 1 to `capacity`.

    `dominant` flags sequences fixed by dominance reduction; the rest come from best-fit decreasing.
    Pieces of equal length are assigned to slots in order of a hash of their `key_columns`.
    """
    counts = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    for length, num_pieces in pieces.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{num_pieces} pieces have no length from 1 to {capacity}")
        counts[length] = num_pieces
    dominant, remaining_counts = reduce_by_dominance(counts)
    plan = list(
        _generate_slots(dominant + best_fit_decreasing(remaining_counts), len(dominant))
    )
    # Safe to broadcast: a few patterns per length, each with at most sqrt(2 * capacity) lengths.
    slots = F.broadcast(
        create_small_df(pieces.sparkSession, plan, _SLOTS_SCHEMA).select(F.struct("*"))
    )

    hashed = pieces.withColumn("_draw", F.xxhash64(*key_columns))
    ranked = ChunkedSeries.of(hashed, ["length"], ["_draw"]).before(_rank=count()).rows
    slot = F.col("_slot")
    index = F.col("_rank") - F.col("_slot.first_rank")
    join_cond = (slot["length"] == F.col("length")) & index.between(
        0, slot.bins * slot.copies - 1
    )
    placement_columns = {
        "sequence_id": slot.first_bin + F.call_function("div", index, slot.copies),
        "offset": slot.first_offset + index % slot.copies * F.col("length"),
        "dominant": slot.dominant,
    }
    assigned = ranked.join(slots.toDF("_slot"), join_cond).withColumns(
        placement_columns
    )
    return assigned.drop("_draw", "_rank", "_slot")


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Concatenate `ids` per `sequence_id`, listing the pieces' `doc_ids` and `offsets` in order."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _generate_slots(patterns: list[Pattern], num_dominant: int) -> Iterator[dict]:
    """Yield one slot per pattern and length, mapping a range of ranks to bins and offsets."""
    next_rank, first_bin = {}, 0
    for index, (num_bins, items) in enumerate(patterns):
        offset = 0
        for length, copies in items:
            yield {
                "length": length,
                "first_rank": next_rank.setdefault(length, 0),
                "bins": num_bins,
                "copies": copies,
                "first_bin": first_bin,
                "first_offset": offset,
                "dominant": index < num_dominant,
            }
            next_rank[length] += num_bins * copies
            offset += length * copies
        first_bin += num_bins


def _tokenise_and_split(
    shared: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = Encoder(shared.value["definition"])
    encoder = shared.value["encoder"]
    eos = id_bytes([end_id])
    step = capacity * ID_BYTES
    for block in blocks(batches):
        encoded = (ids + eos for ids in encoder.encode_all(block["text"]))
        rows, piece_indices, pieces = zip(
            *(
                (row, start // step, ids[start : start + step])
                for row, ids in enumerate(encoded)
                for start in range(0, len(ids), step)
            )
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(pa.array(rows)),
                "piece": pa.array(piece_indices, pa.int32()),
                "ids": pa.array(pieces, pa.binary()),
            }
        )
    release_memory()
