"""Serialise each group of small records into one Spark row, as the bytes of a NumPy record array.

Spark converts, sorts and stores rows and array elements individually. With one record per word,
that overhead exceeds the cost of the actual processing. A binary value only needs to be copied.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from rotorwatch.llm.arrays import mix64, run_starts, radix_argsort

GROUPS_SCHEMA = "key LONG, records BINARY"


def build_records(dtype: np.dtype, columns: Sequence[np.ndarray]) -> np.ndarray:
    """Build a record array from columns given in the field order of `dtype`."""
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def encode_records(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each slice of records between consecutive ascending `offsets` as a binary value."""
    buffers = map(pa.py_buffer, (offsets * records.itemsize, records.view(np.uint8)))
    values = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *buffers]
    )
    return values.cast(pa.binary())


def decode_records(values: pa.Array, dtype: np.dtype) -> np.ndarray:
    """Decode binary `values` into a single concatenated record array."""
    return np.frombuffer(b"".join(value.as_buffer() for value in values), dtype)


def record_parent_indices(values: pa.Array, dtype: np.dtype) -> np.ndarray:
    """Return the index of the source binary value for each record from `decode_records`."""
    return np.arange(len(values)).repeat(
        pc.binary_length(values).to_numpy() // dtype.itemsize
    )


def group_records(keys: np.ndarray, records: np.ndarray) -> pa.Table:
    """Group records by key into a `GROUPS_SCHEMA` table, preserving order within each group."""
    order = radix_argsort([pd.factorize(keys, size_hint=1024)[0]])
    starts = run_starts([keys.take(order)], len(order))
    values = encode_records(records.take(order), np.append(starts, len(order)))
    return pa.table({"key": keys[order[starts]], "records": values})


def bucket_records(records: np.ndarray, field: str, num_buckets: int) -> pa.Table:
    """Hash-partition records by `field` into at most `num_buckets` groups."""
    return group_records(
        (mix64(records[field]) % np.uint64(num_buckets)).view(np.int64), records
    )
