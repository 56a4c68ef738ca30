"""Hashed bitmaps of the keys that a large table holds, to tell which new rows may repeat one of them.

Every key sets one bit of a long bitmap, which is kept in pieces of 32,768 bits. A row
whose bit is not set is new for sure. Only the others, a few in a hundred beside real repeats,
have to be compared with the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE_BITS = 32_768
BITS_PER_KEY = 16


def pieces_for(keys: int) -> int:
    """How many pieces a bitmap for so many keys has: a power of two, with room to grow fourfold."""
    return 1 << max(3, (4 * keys * BITS_PER_KEY // PIECE_BITS).bit_length())


def _place(keys: list[str], pieces: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(pieces * PIECE_BITS))


def key_bitmaps(rows: DataFrame, keys: list[str], pieces: int) -> DataFrame:
    """The bits of all keys of ``rows``, one row per piece with any. Combined before the shuffle."""
    at = _place(keys, pieces)
    placed = rows.select(F.floor(at / PIECE_BITS).alias("piece"), F.pmod(at, F.lit(PIECE_BITS)).alias("bit"))
    return placed.groupBy("piece").agg(F.bitmap_construct_agg("bit").alias("bits"))


def merged_bitmaps(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.groupBy("piece").agg(F.bitmap_or_agg("bits").alias("bits"))


def with_known(rows: DataFrame, keys: list[str], bitmaps: DataFrame, pieces: int) -> DataFrame:
    """The rows with ``known``: false if no row behind ``bitmaps`` (several per piece are fine) has their key."""
    at = _place(keys, pieces)
    bit = F.pmod(at, F.lit(PIECE_BITS))
    placed = rows.withColumns({"_piece": F.floor(at / PIECE_BITS), "_bit": bit})
    byte = F.conv(F.hex(F.substring(F.col("bits"), (F.floor(F.col("_bit") / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    known = F.coalesce(byte.bitwiseAND(F.pow(F.lit(2), F.pmod("_bit", F.lit(8))).cast("int")) != 0, F.lit(False))
    return placed.join(merged_bitmaps(bitmaps), F.col("_piece") == F.col("piece"), "left").select(*rows.columns, known.alias("known"))


def without_held(rows: DataFrame, keys: list[str], held: DataFrame) -> DataFrame:
    """Rows (with ``known``, see :func:`with_known`) whose key ``held`` does not have.

    Only the known ones are compared. They are the build side, so ``held`` is read but not
    shuffled for them; if there are none it is not even read.
    """
    fresh, known = rows.where("NOT known").drop("known"), rows.where("known").drop("known")
    if known.isEmpty():
        return fresh
    found = held.select(*keys).join(known.select(*keys), keys, "left_semi")
    return fresh.unionByName(known.join(found, keys, "left_anti"))
