"""Rules for columns of vectors that several operators share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F


def is_complete(vector: str) -> Column:
    """Whether a vector is there and holds only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def commonest_length(vectors: DataFrame, vector: str) -> tuple[int, int]:
    """The length that most vectors have, and how many have it; zeros for an empty table."""
    found = vectors.groupBy(F.size(vector).alias("length")).count().orderBy(F.col("count").desc(), "length").first()
    return (found["length"], found["count"]) if found else (0, 0)


def matrix(column, width: int) -> np.ndarray:
    """An Arrow column of vectors of one length as rows of a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
