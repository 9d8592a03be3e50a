"""Shuffle per-token records as compressed packets.

One Spark row per token would take several times the space of the source text. Instead, each task
packs its records for a shard into a single columnar binary value, and Spark shuffles rows of
`(shard, packet)`. A task writes to at most `FAN_OUT` shards, since its packets would otherwise
shrink to single records as the corpus grows. With more shards, records are routed in multiple hops.
"""

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, pairwise, starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwatch.llm.arrays import mix64, run_starts, radix_argsort

PACKETS = "shard LONG, packet BINARY"
FAN_OUT = 256

_RELAYED_AT_ONCE = 1_000_000

# Column header: length, base value, bytes per value, and whether the values are delta-encoded.
_HEADER = "<IqB?"


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Compress columns of 64-bit integers, encoding each byte plane separately."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    parts = []
    for column in columns:
        base = column.min() if len(column) else 0
        is_delta = bool((column[1:] >= column[:-1]).all())
        values = column - base
        if is_delta:
            np.subtract(column[1:], column[:-1], out=values[1:])
        values = values.view("<u8")
        width = (int(values.max(initial=0)).bit_length() + 7) // 8
        parts.append(
            compressor.compress(
                struct.pack(_HEADER, len(column), base, width, is_delta)
            )
        )
        for byte_index in range(width):
            if byte_index:
                values >>= 8
            parts.append(compressor.compress(values.astype(np.uint8)))
            parts.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, compressor.flush()])


def unpack(packet: bytes) -> list[np.ndarray]:
    """Decompress a packet created by `pack` into its original columns."""
    data = zstandard.ZstdDecompressor().decompressobj().decompress(packet)
    columns, offset = [], 0
    while offset < len(data):
        length, base, width, is_delta = struct.unpack_from(_HEADER, data, offset)
        offset += struct.calcsize(_HEADER)
        values = np.zeros(length, "<i8")
        for byte_index in range(width):
            values.view(np.uint8)[byte_index::8] = np.frombuffer(
                data, np.uint8, length, offset
            )
            offset += length
        if is_delta:
            values.cumsum(out=values)
        values += base
        columns.append(values)
    return columns


def unpack_all(packets: Iterable[bytes]) -> list[np.ndarray]:
    """Unpack all packets and concatenate their records."""
    return [np.concatenate(parts) for parts in zip(*map(unpack, packets))]


def unpack_in_chunks(
    packets: Iterable[bytes], chunk_size: int
) -> Iterator[list[np.ndarray]]:
    """Unpack packets and yield chunks of roughly `chunk_size` records."""
    chunk, num_records = [], 0
    for columns in map(unpack, packets):
        chunk.append(columns)
        num_records += len(columns[0])
        if num_records >= chunk_size:
            yield [np.concatenate(parts) for parts in zip(*chunk)]
            chunk, num_records = [], 0
    if chunk:
        yield [np.concatenate(parts) for parts in zip(*chunk)]


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Map unsigned hashes evenly to shard ids, modulo `num_shards`."""
    # NumPy division by a constant is much faster than modulo.
    multiples = hashes // np.uint64(num_shards)
    multiples *= np.uint64(num_shards)
    return np.subtract(hashes, multiples, out=multiples).view(np.int64)


@dataclass(frozen=True)
class ShardRouter:
    """Routes records to `shards` shards in one or more shuffle hops.

    Each hop moves a record into a narrower range of shards containing its destination. The sender
    determines which shard in that range receives it.
    """

    shards: int

    @property
    def spans(self) -> list[int]:
        """The width of the shard range that a record has reached after each hop."""
        spans = [1]
        while spans[0] * FAN_OUT < self.shards:
            spans.insert(0, spans[0] * FAN_OUT)
        return spans

    def deal(
        self, sender_id: int, shard_ids: np.ndarray, columns: Sequence[np.ndarray]
    ) -> pa.RecordBatch:
        """Partition records into first-hop packets. Retries must use the same `sender_id`."""
        return _partition_records(
            self.spans[0], int(mix64(np.array([sender_id]))[0]), shard_ids, columns
        )

    def gathered(
        self, packets: DataFrame, resident_df: DataFrame | None = None
    ) -> DataFrame:
        """Shuffle packets by shard, ordering each shard's one packet from `resident_df` first."""
        for span in self.spans[1:]:
            packets = self._together(packets).mapInArrow(
                partial(_forward_packets, span), PACKETS
            )
        return self._together(packets, resident_df)

    def _together(
        self, packets: DataFrame, resident_df: DataFrame | None = None
    ) -> DataFrame:
        df = packets.select("shard", "packet", F.lit(False).alias("resident"))
        if resident_df is not None:
            df = df.union(resident_df.select("shard", "packet", F.lit(True)))
        # Shards are few and large, so assign them round-robin; hash partitioning would cause skew.
        num_partitions = min(
            self.shards, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        partitioned = df.repartitionById(
            num_partitions, (F.col("shard") % num_partitions).cast("int")
        )
        return partitioned.sortWithinPartitions("shard", F.desc("resident"))


def group_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, bytes | None, Iterator[bytes]]]:
    """Stream `gathered` rows as (shard id, resident packet, incoming packets).

    Shards with no incoming packets are skipped.
    """
    rows = (
        (shard_id, is_resident, packet.as_py())
        for batch in batches
        for shard_id, is_resident, packet in zip(
            batch["shard"].to_pylist(), batch["resident"].to_pylist(), batch["packet"]
        )
    )
    for shard_id, shard_rows in groupby(rows, itemgetter(0)):
        resident_packet = None
        for is_resident, group in groupby(shard_rows, itemgetter(1)):
            if is_resident:
                resident_packet = next(group)[2]
            else:
                yield shard_id, resident_packet, map(itemgetter(2), group)


def map_shards(func: Callable[..., Iterator[pa.RecordBatch]]) -> Callable:
    """Return a partition function that applies `func` to one `group_by_shard` shard at a time."""
    return lambda batches: chain.from_iterable(starmap(func, group_by_shard(batches)))


def _partition_records(
    span: int, salt: int, shard_ids: np.ndarray, columns: Sequence[np.ndarray]
) -> pa.RecordBatch:
    next_hops = shard_ids
    if span > 1:
        next_hops, columns = shard_ids - shard_ids % span + salt % span, [
            shard_ids,
            *columns,
        ]
    order = radix_argsort([next_hops])
    starts = run_starts([next_hops.take(order)], len(order))
    groups = (order[start:end] for start, end in pairwise([*starts, len(order)]))
    packets = pa.array(
        [pack([col.take(rows) for col in columns]) for rows in groups], "binary"
    )
    return pa.record_batch({"shard": next_hops[order[starts]], "packet": packets})


def _forward_packets(
    span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for current_shard, _, packets in group_by_shard(batches):
        for shard_ids, *columns in unpack_in_chunks(packets, _RELAYED_AT_ONCE):
            yield _partition_records(span, current_shard, shard_ids, columns)
