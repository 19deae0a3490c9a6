"""Column expressions over MLlib vectors.

MLlib stores a vector as ``struct<type, size, indices, values>``; ``unwrap_udt``
exposes that struct so vectors can be inspected with SQL expressions, without
a Python UDF and without expanding a 20,000-wide sparse vector to a dense array.
Dense vectors have null ``size`` and ``indices``; every helper handles both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _raw(vec: Column | str) -> Column:
    return F.unwrap_udt(F.col(vec) if isinstance(vec, str) else vec)


def vector_size(vec: Column | str) -> Column:
    """Dimension of the vector."""
    raw = _raw(vec)
    return F.coalesce(raw["size"], F.size(raw["values"]))


def vector_nonzeros(vec: Column | str) -> Column:
    """Number of stored entries that are not 0 (stored zeros do not count)."""
    return F.size(F.filter(_raw(vec)["values"], lambda v: v != 0))


def vector_norm(vec: Column | str) -> Column:
    """Euclidean (L2) norm."""
    return F.sqrt(F.aggregate(_raw(vec)["values"], F.lit(0.0), lambda acc, v: acc + v * v))


def vector_sparsity(vec: Column | str) -> Column:
    """Share of the dimensions that hold 0."""
    return F.lit(1.0) - vector_nonzeros(vec) / vector_size(vec)


def vector_entries(vec: Column | str) -> Column:
    """Array of ``struct<index int, value double>`` for the stored entries."""
    raw = _raw(vec)
    dense_idx = F.when(F.size(raw["values"]) > 0,
                       F.sequence(F.lit(0), F.size(raw["values"]) - 1)).otherwise(F.array().cast("array<int>"))
    idx = F.coalesce(raw["indices"], dense_idx)
    return F.arrays_zip(idx.alias("index"), raw["values"].alias("value"))


def to_postings(df: DataFrame, vec: str, key_cols, index_name: str = "feature",
                value_name: str = "weight") -> DataFrame:
    """One row per stored vector entry: the key columns, index and value.

    A narrow operation (``Generate``): the rows stay in the partition of
    their document, so no shuffle follows. Empty vectors give no rows.
    """
    keys = [key_cols] if isinstance(key_cols, str) else list(key_cols)
    return (df.select(*keys, F.explode(vector_entries(vec)).alias("_e"))
              .select(*keys,
                      F.col("_e.index").cast("int").alias(index_name),
                      F.col("_e.value").cast("double").alias(value_name)))
