"""Shared steps of the vector operators: which vectors count, and batches of them as matrices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """True for a vector without null, NaN or infinite components; false for a null one."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    return vector.isNotNull() & ~F.coalesce(F.exists(vector, odd), F.lit(False))


def dimensions(df: DataFrame, vector: str) -> int:
    """Components of the longest vector; shorter ones count as if zeros followed."""
    return int(df.agg(F.max(F.size(vector))).first()[0] or 0)


def matrix(column: pd.Series, width: int, dtype=np.float64) -> np.ndarray:
    """The vectors of a column as the rows of a matrix ``width`` columns wide."""
    sizes = column.map(len).to_numpy()
    if len(column) and (sizes == width).all():
        return np.stack(column.to_numpy()).astype(dtype)
    out = np.zeros((len(column), width), dtype)
    for i, v in enumerate(column):
        out[i, : len(v)] = v
    return out
