"""Filter wide rows by many keys before a shuffle or a sort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def likely_rows(rows: DataFrame, keys: DataFrame, *key: str) -> DataFrame:
    """The ``rows`` whose ``key`` columns are in ``keys``, and about one in 16 others.

    Two bytes per key are broadcast, as bitmaps of hashed keys. A null equals a
    null. Key columns need the same types on both sides.
    """
    places = 16 * max(1, keys.count())
    place = F.pmod(F.xxhash64(*key), F.lit(places)) + 1
    bucket, bit = F.bitmap_bucket_number(place).alias("_bucket"), F.bitmap_bit_position(place)
    maps = keys.groupBy(bucket).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    octet = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("_bucket", bucket).join(F.broadcast(maps), "_bucket")
            .where(F.getbit(octet, (bit % 8).cast("int")) == 1).select(rows.columns))
