"""Vector columns as numpy matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def valid_rows(batch: pa.RecordBatch, column: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the rows whose vector has ``size`` numbers, all finite, and
    a matrix of those vectors in double precision."""
    vectors = batch.column(column)
    rows = np.flatnonzero(pc.equal(pc.list_value_length(vectors), size).fill_null(False).to_numpy(zero_copy_only=False))
    if not len(rows):
        return rows, np.zeros((0, size))
    flat = vectors.take(pa.array(rows)).flatten().cast(pa.float64())
    matrix = flat.to_numpy(zero_copy_only=False).reshape(-1, size)  # nulls become NaN
    finite = np.isfinite(matrix).all(axis=1)
    return rows[finite], matrix[finite]


def valid_rows_by_size(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each size that the vectors of a batch have, with ``valid_rows`` of it."""
    for size in sorted(pc.unique(pc.list_value_length(batch.column(column)).drop_null()).to_pylist()):
        if size:
            yield size, *valid_rows(batch, column, size)


def matrix_of(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(data, dtype=np.float64).reshape(-1, size)
