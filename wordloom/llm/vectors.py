"""Array columns as numpy matrices inside Spark tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def longest(vectors: DataFrame, column: str) -> int:
    """The largest number of entries in an array column; 0 without rows."""
    return max(vectors.agg(F.max(F.size(column))).first()[0] or 0, 0)


def matrix_of(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The arrays of a column as rows of doubles, and which rows are whole.

    Shorter arrays read as if they ended in zeros. A row is not whole if its
    array is null or holds null, NaN or infinite entries.
    """
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(column), width))
    rows = np.repeat(np.arange(len(column)), lengths)
    matrix[rows, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return matrix, column.is_valid().to_numpy(zero_copy_only=False) & np.isfinite(matrix).all(axis=1)


def list_column(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an array column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(matrix).reshape(-1)))
