"""Embedding vectors as whole numbers, so that sums and distances are the same in any order and on any machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LIMIT = 1 << 15  # components of at least this size count as infinite: squares and their sums then fit 64 bits


def whole_vectors(rows: DataFrame, scale: int, vector: str, **columns: Column) -> DataFrame:
    """Rows whose vector has only finite components, each turned into floor(scale * x).

    The result has the given columns and `vector` (array<int>). Rows with a NULL vector, or with a NULL, infinite or
    NaN component, are left out.
    """
    def usable(x: Column) -> Column:
        return F.coalesce(F.abs(x) < LIMIT, F.lit(False))
    return rows.select(*[column.alias(name) for name, column in columns.items()], F.col(vector).cast("array<double>").alias("vector")) \
        .where(F.forall("vector", usable)).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("int")))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """One row for each vector; those shorter than `width` end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values, sizes = vectors.flatten().to_numpy(zero_copy_only=False), vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out
