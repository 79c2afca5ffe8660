"""Marks the rows whose key may be in a long list, without shuffling the rows or sending the list to every task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits for each key of the list: about one in so many other rows is marked by chance.
BITS = 64
#: Bits in a page, as Spark's bitmap functions make them.
PAGE_SHIFT = 15
PAGE_BITS = 1 << PAGE_SHIFT
#: At most so many pages, 32 MB, are broadcast. Longer lists mark more rows by chance.
MOST_PAGES = 8192


def mark_listed(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """``rows`` with ``_listed``: true wherever ``key`` is in ``keys``, and for a few other rows.

    ``key`` and the only column of ``keys`` are 64-bit hashes. ``keys`` is read twice.
    """
    pages = min(MOST_PAGES, 1 + keys.count() * BITS // PAGE_BITS)
    bit = F.pmod(F.col(f"`{keys.columns[0]}`"), F.lit(pages * PAGE_BITS))

    def word(i: Column) -> Column:
        return F.conv(F.hex(F.substring("_bits", i * 8 + 1, F.lit(8))), 16, -10).cast("long")

    # Pages become lists of 64-bit words here, so that looking a row up is one shift.
    bitmap = (keys.select(F.shiftright(bit, PAGE_SHIFT).alias("_page"), bit.bitwiseAND(F.lit(PAGE_BITS - 1)).alias("_bit"))
              .groupBy("_page").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
              .select("_page", F.transform(F.sequence(F.lit(0), F.lit(PAGE_BITS // 64 - 1)), word).alias("_words")))
    bit = F.pmod(key, F.lit(pages * PAGE_BITS))
    place = bit.bitwiseAND(F.lit(PAGE_BITS - 1)).cast("int")
    # The first byte of a word holds its highest bits.
    listed = F.getbit(F.col("_words")[F.shiftright(place, 6)], place.bitwiseAND(F.lit(63)).bitwiseXOR(F.lit(56))) == 1
    return (rows.join(F.broadcast(bitmap), F.shiftright(bit, PAGE_SHIFT) == F.col("_page"), "left")
            .withColumn("_listed", F.coalesce(listed, F.lit(False))).drop("_page", "_words"))
