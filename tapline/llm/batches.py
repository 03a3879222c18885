"""Arrow batches cut into slices of bounded text size, and numpy results put back into Arrow columns."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 22


def slices(batches: Iterable[pa.RecordBatch], text: int = 1, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in slices of about ``most`` bytes of text; one row is never split."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False))
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(first, last - first)
            first = last


def list_column(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """A list per row: ``values[offsets[i]:offsets[i + 1]]`` is row i."""
    items = pa.array(values) if kind is None else pa.array(values, kind)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row's stretch of ``values``; 0 where it is empty."""
    out = np.zeros(len(offsets) - 1, dtype=values.dtype if values.dtype != bool else np.int64)
    full = np.flatnonzero(np.diff(offsets) > 0)
    if len(full):
        out[full] = np.add.reduceat(values, offsets[full], dtype=out.dtype)
    return out
