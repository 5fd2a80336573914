"""Pack tables of small integers into compact rows for shuffling, one row per source and destination.

A corpus has about as many n-grams as words, so one Spark row per n-gram would take several times the space of the
text. A packed row (a "parcel") has a shuffle `key` and one varint-encoded byte string per column. Within a task, the
same table is represented as a matrix with one row per column.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SCHEMA = "key long, columns array<binary>"

# Approximate maximum number of packed bytes that a task unpacks at once.
_CHUNK_BYTES = 4 * 2**20
_CONTINUATION_BIT = 0x80

_PARQUET_OPTIONS = {
    "parquet.block.size": 4 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}


def _encode_varints(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode non-negative values as base-128 varints, with one byte string per pair of consecutive bounds."""
    max_value = int(values.max(initial=0))
    values, sizes = values.astype(np.min_scalar_type(max_value)), np.ones(
        len(values), np.uint8
    )
    for bits in range(7, max_value.bit_length(), 7):
        sizes += values >= 1 << bits
    offsets = np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values >= _CONTINUATION_BIT
        data[positions] = values.astype(np.uint8) | has_more * np.uint8(
            _CONTINUATION_BIT
        )
        remaining = np.flatnonzero(has_more)
        positions = positions[remaining] + 1
        values = values[remaining] >> 7
    buffers = [None, pa.py_buffer(offsets[bounds].astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _decode_varints(encoded: pa.Array) -> np.ndarray:
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(encoded)], encoded), b"")
    data = np.frombuffer(joined[0].as_buffer(), np.uint8)
    # Decode each value backwards from its last byte, which holds the most significant bits.
    positions = np.flatnonzero(data < _CONTINUATION_BIT)
    values = data[positions].astype(np.int64)
    positions -= 1
    rows = np.flatnonzero(data[positions] >= _CONTINUATION_BIT)
    positions = positions[rows]
    while len(rows):
        values[rows] = values[rows] << 7 | data[positions] ^ _CONTINUATION_BIT
        positions -= 1
        remaining = np.flatnonzero(data[positions] >= _CONTINUATION_BIT)
        rows = rows[remaining]
        positions = positions[remaining]
    return values


def pack(columns: Iterable[np.ndarray]) -> pa.Array:
    """Encode the columns as a single value of the `columns` field. The columns may differ in length."""
    encoded = pa.concat_arrays(
        [_encode_varints(column, np.array([0, len(column)])) for column in columns]
    )
    return pa.ListArray.from_arrays([0, len(encoded)], encoded)


def unpack(packed: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Decode one or more packed rows into columns, concatenated in row order."""
    packed = packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    return [
        _decode_varints(pc.list_element(packed, index))
        for index in range(len(packed[0]))
    ]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values. Values must be non-negative."""
    return np.flatnonzero(np.diff(values, prepend=-1))


def argsort_keys(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative keys. Narrow dtypes use radix sort, which is several times faster."""
    return np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )


def pack_by_key(keys: np.ndarray, table: np.ndarray) -> pa.RecordBatch:
    """Pack the table's entries into one row per distinct key, preserving their order within each key."""
    sort_indices = argsort_keys(keys)
    starts = run_starts(keys[sort_indices])
    encoded = pa.concat_arrays(
        [
            _encode_varints(column[sort_indices], np.append(starts, len(keys)))
            for column in table
        ]
    )
    encoded_by_key = encoded.take(
        np.arange(len(encoded)).reshape(len(table), len(starts)).T.ravel()
    )
    offsets = np.arange(len(starts) + 1, dtype=np.int32) * len(table)
    return pa.record_batch(
        {
            "key": keys[sort_indices[starts]],
            "columns": pa.ListArray.from_arrays(offsets, encoded_by_key),
        }
    )


def iter_chunks(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Unpack a batch of packed rows in chunks of bounded size."""
    if len(batch) > 1 and batch.nbytes > _CHUNK_BYTES:
        yield from iter_chunks(batch[: len(batch) // 2])
        yield from iter_chunks(batch[len(batch) // 2 :])
    elif len(batch):
        yield np.array(unpack(batch["columns"]))


def store(df: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Write to Parquet and read it back. Small row groups keep the files splittable even with multi-megabyte rows."""
    df.write.options(**_PARQUET_OPTIONS).partitionBy(*partition_by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
