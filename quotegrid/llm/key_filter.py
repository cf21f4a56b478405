"""A bitmap of bounded size that tells which rows may have a wanted key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits of the whole bitmap: 2 MB, whatever the number of keys.
SLOTS = 1 << 24


def with_match(rows: DataFrame, key: Column, wanted: DataFrame, wanted_key: str, name: str) -> DataFrame:
    """Add the boolean ``name``: false only where ``key`` is surely not among the wanted ones.

    Wide rows that can't match are then left out of a join's shuffle.  With
    very many keys the bitmap fills up, more rows pass, and the join alone
    decides.  A null key never matches.
    """

    def slot(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(SLOTS)) + 1

    bitmaps = wanted.filter(F.col(wanted_key).isNotNull()).select(slot(F.col(wanted_key)).alias("slot"))
    bitmaps = bitmaps.groupBy(F.bitmap_bucket_number("slot").alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("_bits")
    )
    rows = rows.withColumn("_slot", F.when(key.isNotNull(), slot(key))).withColumn("_part", F.bitmap_bucket_number("_slot"))
    at = F.bitmap_bit_position("_slot")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    return rows.join(F.broadcast(bitmaps), "_part", "left").withColumn(name, found).drop("_part", "_slot", "_bits")
