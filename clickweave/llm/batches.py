"""Arrow batches of a text table, cut into slices of bounded size.

The operators of this package map over Arrow batches. A batch holds a fixed
number of rows however long their texts are, so each is cut further by text
length before Python lists or numpy arrays are built from it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4_000_000


def text_slices(
    batches: Iterable[pa.RecordBatch], text_column: int | str, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Row slices of the batches, in order, with their texts as a list.

    A slice holds about ``max_bytes`` of text at most, or one row if that
    row alone is longer. No row is dropped or shortened.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        column = batch.column(text_column)
        sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start), column.slice(start, end - start).to_pylist()


def list_array(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column from all values in a row and each list's length."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))
