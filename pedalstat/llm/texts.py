"""Expressions on text columns that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalstat.workspace import saved

#: Bits of the filter that tells rows apart by key; the filter never has more than a 64th as many rows.
FILTER_BITS = 1 << 24


def text_id(text: str) -> Column:
    """128-bit digest of a text, so that what follows from a text alone can be joined to it. Null counts as empty."""
    return F.md5(F.coalesce(text, F.lit("")))


def split_by_key(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose key may be in ``keys``, and those whose key is surely not.

    ``keys`` has one column, named and typed as in ``rows``. Each key sets one bit of a
    filter of bounded size, which is broadcast: where few rows match, only these and some
    others with the same bit have to be shuffled with their texts for an exact join.
    """
    (key,) = keys.columns
    place = lambda name: F.pmod(F.xxhash64(name), F.lit(FILTER_BITS))
    bit = lambda name: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place(name), F.lit(64)).cast("int"))
    word = lambda name: F.shiftright(place(name), 6)
    bits = saved(keys.groupBy(word(key).alias("_word")).agg(F.bit_or(bit(key)).alias("_bits")), "key_filter")
    match = (word(key) == F.col("_word")) & (F.col("_bits").bitwiseAND(bit(key)) != 0)
    return rows.join(F.broadcast(bits), match, "left_semi"), rows.join(F.broadcast(bits), match, "left_anti")
