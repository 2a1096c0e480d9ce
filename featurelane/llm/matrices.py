"""Vectors of an array column as matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def matrices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and matrix of the vectors of each length.

    Null vectors and those that hold a null or a non-finite part are left out.
    """
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False)        # a null part becomes NaN
    bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
    starts = np.cumsum(sizes) - sizes
    good = column.is_valid().to_numpy(zero_copy_only=False) & (bad[starts + sizes] == bad[starts])
    for width in np.unique(sizes[good]):
        rows = np.flatnonzero(good & (sizes == width))
        yield rows, values[starts[rows][:, None] + np.arange(width)]


def lists(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as an Arrow column of lists."""
    bounds = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.ascontiguousarray(matrix).ravel()))
