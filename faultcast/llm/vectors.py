"""Embeddings on an integer grid, and as numpy matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def grid_vectors(vectors: DataFrame, vec_id: str, embedding: str, scale: int, offset: int = 0) -> DataFrame:
    """(vec_id, x) with x = floor(scale * component) + offset, computed in doubles.

    Vectors that are null or hold a null or non-finite component are left out.  Components whose scaled value
    doesn't fit 64 bits are not supported.
    """
    v = F.col(f"`{embedding}`").cast("array<double>")
    fine = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    x = F.transform(v, lambda c: F.floor(c * F.lit(float(scale))) + F.lit(offset))
    return vectors.where(fine).select(F.col(f"`{vec_id}`").cast("long").alias("vec_id"), x.alias("x"))


def longest(vectors: DataFrame) -> int:
    """Components of the longest vector ``x``; 0 for an empty table."""
    return vectors.select(F.max(F.size("x"))).first()[0] or 0


def matrix(column: pa.Array | pa.ChunkedArray, width: int, fill: int = 0) -> np.ndarray:
    """A column of integer lists as a matrix of ``width`` columns; ``fill`` stands for components that a short vector lacks."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat, sizes = column.flatten().to_numpy(zero_copy_only=False), pc.list_value_length(column).to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return flat.reshape(len(column), width)
    out = np.full((len(column), width), fill, np.int64)
    out[np.arange(width) < sizes[:, None]] = flat
    return out
