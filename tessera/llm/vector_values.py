"""Vector columns as integer matrices, shared by the vector operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for vectors with components that are all finite numbers."""
    wrong = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~wrong, F.lit(False))


def only_size(vectors: DataFrame, vector: str) -> int | None:
    """The length that all vectors share, None without vectors; vectors of two lengths are an error."""
    least, most = vectors.agg(F.min(F.size(vector)), F.max(F.size(vector))).first()
    if least != most:
        raise ValueError(f"vectors of {least} and of {most} components can't be compared")
    return most


def integers(vectors: pa.Array, scale: int) -> np.ndarray:
    """One row of ``floor(scale * x)`` per vector; all vectors have one length.

    Components must be small enough for sums of squared differences to fit 64 bits.
    """
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    size = len(values) // max(len(vectors), 1)
    if len(values) and np.abs(values).max() >= np.sqrt(2.0 ** 61 / size):
        raise ValueError(f"a component is too large to be taken {scale} times")
    return values.astype(np.int64).reshape(len(vectors), size)


def pieces(rows: int, most: int) -> Iterator[slice]:
    """Consecutive slices of at most ``most`` rows."""
    return (slice(at, at + most) for at in range(0, rows, most))
