"""Helpers for reading and building Arrow batches in chunks that keep task memory bounded."""

from collections.abc import Iterable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from triplake.llm.arrays import run_start_mask

Batches = Iterator[pa.RecordBatch]

_ROWS_PER_BATCH = 4096


def blocks(batches: Batches, column: str, block_bytes: int = 2 << 20) -> Batches:
    """Split batches at row boundaries into slices with about `block_bytes` of a text column."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            run_start_mask(np.cumsum(sizes, dtype=np.int64) // block_bytes)
        )
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row as a tuple of Python values."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            columns = batch.slice(start, _ROWS_PER_BATCH).columns
            yield from zip(*(column.to_pylist() for column in columns))


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema, size: int = _ROWS_PER_BATCH
) -> Batches:
    """Convert tuples to record batches of at most `size` rows with the given schema."""
    rows = iter(rows)
    while chunk := list(islice(rows, size)):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)


def texts_to_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts and their byte offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def buffer_to_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a buffer and offsets without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
