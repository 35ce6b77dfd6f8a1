"""Helpers for tables of embedding vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> Column:
    """Whether a row's vector can be compared: not null or all zero, with finite components
    only, and as long as most vectors of the table."""
    lengths = vectors.where(F.size(column) > 0).groupBy(F.size(column).alias("n")).count()
    usual = lengths.orderBy(F.desc("count"), "n").first()
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(column) == (usual.n if usual else 0)) & finite
                      & F.exists(column, lambda x: x != 0), F.lit(False))


def matrix(column: pd.Series) -> np.ndarray:
    """A column of vectors as one double-precision matrix."""
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.zeros((0, 0))


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Each row divided by its length, also where squares would over- or underflow."""
    scaled = rows / np.abs(rows).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
