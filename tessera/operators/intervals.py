"""Interval overlap join without comparing every pair of a key.

Both sides are exploded into the fixed time buckets their closed intervals
cover and equi-joined on (key, bucket); a pair is kept only in the first
bucket both share, so each overlapping pair appears once.  Work per key grows
with the rows sharing a bucket, not with the product of the key's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _buckets(df: DataFrame, start: str, end: str, bucket_us: int) -> DataFrame:
    b0 = F.floor(F.unix_micros(start) / F.lit(bucket_us))
    b1 = F.floor(F.unix_micros(end) / F.lit(bucket_us))
    return df.withColumn("__b", F.explode(F.sequence(b0, b1)))


def overlap_join(left: DataFrame, right: DataFrame, key: str, lstart: str, lend: str,
                 rstart: str, rend: str, bucket_seconds: int = 3600) -> DataFrame:
    """Pairs of ``left`` and ``right`` rows with equal ``key`` whose closed intervals
    overlap (each starts no later than the other ends).  Column names of the two
    sides other than ``key`` must differ."""
    bucket_us = bucket_seconds * 1_000_000
    lb = _buckets(left, lstart, lend, bucket_us)
    rb = _buckets(right, rstart, rend, bucket_us)
    joined = lb.join(rb, [key, "__b"]).where(
        (F.col(lstart) <= F.col(rend)) & (F.col(rstart) <= F.col(lend)))
    first_shared = F.floor(F.unix_micros(F.greatest(lstart, rstart)) / F.lit(bucket_us))
    return joined.where(F.col("__b") == first_shared).drop("__b")
