"""A filter of fixed size that spares rows the shuffle of a join they cannot match."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

BITS = 1 << 24


def possible_matches(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` may occur in the column ``key`` of ``ids``.

    Ids set bits in bitmaps of two megabytes in all, which are broadcast.
    Some rows without a match pass too, more the more ids there are, so a join
    must follow. Rows with a null key do not pass.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(BITS)) + 1
    bitmaps = (ids.where(F.col(key).isNotNull())
               .select(F.bitmap_bucket_number(bit).alias("_bucket"), F.bitmap_bit_position(bit).alias("_at"))
               .groupBy("_bucket").agg(F.bitmap_construct_agg("_at").alias("_bitmap")))
    at = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("_bitmap", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.pmod(F.floor(byte / F.pow(F.lit(2), F.pmod(at, F.lit(8)))), F.lit(2)) == 1
    found = rows.where(F.col(key).isNotNull()).join(F.broadcast(bitmaps), F.bitmap_bucket_number(bit) == F.col("_bucket"))
    return found.where(is_set).drop("_bucket", "_bitmap")
