"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelwise.sources.tables import stored

__all__ = ["sifted", "small_or_exchanged", "stored"]

# Tables of up to so many array elements and rows are sent to every executor in
# a join: at most about 64 MB.
BROADCAST_ELEMENTS = 2_000_000
# Bits of a sieve for each key, which let through one other row in 16, and the most it has in all: 64 MB.
SIEVE_BITS, MOST_SIEVE_BITS = 16, 1 << 29
# Bits of one value of Spark's bitmap functions.
_BITMAP = 8 * 4096


def small_or_exchanged(df: DataFrame, name: str, array: str) -> DataFrame:
    """Store a table of a key and an array of small records, for a join with texts.

    Texts are large, so the table is broadcast beyond Spark's own limit, but
    only after its elements have been counted. A larger table is left to Spark,
    which exchanges both sides.
    """
    table = stored(df, name)
    elements = table.agg(F.coalesce(F.sum(F.size(array) + 1), F.lit(0))).first()[0]
    return F.broadcast(table) if elements <= BROADCAST_ELEMENTS else table


def sifted(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose 64-bit hash ``key`` is in ``keys``, and a few others.

    Before a join with a few keys, this keeps most large rows that have none from
    being exchanged. Every executor gets two bytes for each key, not the keys.
    ``keys`` is read twice, so it should read from storage.
    """
    size = min(MOST_SIEVE_BITS, -(-keys.count() * SIEVE_BITS // _BITMAP) * _BITMAP or _BITMAP)
    bit = F.pmod(F.col(key), F.lit(size))
    place = bit % _BITMAP
    sieve = keys.groupBy(F.floor(bit / _BITMAP).alias("_part")).agg(F.bitmap_construct_agg(place).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = (F.floor(bit / _BITMAP) == F.col("_part")) & (F.getbit(byte, (place % 8).cast("int")) == 1)
    return df.join(F.broadcast(sieve), found, "left_semi")
