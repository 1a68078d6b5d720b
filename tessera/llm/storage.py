"""Shared helpers: text keys and intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize


def text_key(text: Column) -> Column:
    """16 bytes that stand for a text in joins and groupings; null stays null."""
    return F.unhex(F.md5(text))


def stored(df: DataFrame, name: str) -> DataFrame:
    """An intermediate table, written to the shared folder and read back."""
    return materialize(df, name)


#: Bits of the filter that ``with_keys`` broadcasts: 4 MB, whatever the number of keys.
_FILTER_BITS = 1 << 25


def with_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``rows`` whose ``key`` occurs in ``keys``.

    A broadcast bitmap of fixed size drops most other rows before the exact join
    shuffles what is left, so a few wanted texts don't move a whole corpus.
    """
    bit = F.pmod(F.xxhash64("key"), F.lit(_FILTER_BITS))
    maps = (keys.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("_bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("_bits")))
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    likely = (rows.join(F.broadcast(maps), F.bitmap_bucket_number(bit) == F.col("_bucket"))
              .where(F.call_function("getbit", byte, (place % 8).cast("int")) == 1).select(*rows.columns))
    # An inner join: the optimizer would move a semi-join ahead of the bitmap.
    return likely.join(keys.distinct(), "key")
