"""Row-selection helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def newest_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    A partial aggregation (``max_by``) rather than a window: the map side keeps
    one candidate per key, so a key holding a third of the rows costs no more
    than any other key after the first stage.
    """
    cols = df.columns
    ordering = F.struct(*[F.col(c) for c in order])
    return (df.groupBy(*key)
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), ordering).alias("__row"))
            .select(*[F.col("__row")[c].alias(c) for c in cols]))
