"""Joins with a large set of keys that leave most rows of a larger table where they are.

A join with keys too many to broadcast shuffles the whole table, however few of its rows
match. Here the keys are first marked in a bitmap of fixed size, which is broadcast: a row
whose hash isn't marked has none of the keys. Only the others, the matches and a few more,
are shuffled for the exact join. As keys get very many, the bitmap tells fewer rows apart
and the join shuffles more, with the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_BITS = 15  # bitmap_construct_agg makes bitmaps of 2^15 bits
BITMAP_BITS = 27  # 16 MB in all


def _slot(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys).bitwiseAND(F.lit(2**BITMAP_BITS - 1))


def _marked(rows: DataFrame, keyset: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` with ``__marked``: false where a row has none of the keys for sure."""
    slot, in_row = _slot(keys), F.lit(2**ROW_BITS - 1)
    bitmaps = keyset.select(F.shiftright(slot, ROW_BITS).alias("__part"), slot.bitwiseAND(in_row).alias("__bit"))
    bitmaps = bitmaps.groupBy("__part").agg(F.bitmap_construct_agg("__bit").alias("__bits"))
    rows = rows.withColumn("__part", F.shiftright(slot, ROW_BITS)).join(F.broadcast(bitmaps), "__part", "left")
    bit = slot.bitwiseAND(in_row).cast("int")
    byte = F.ascii(F.decode(F.substring("__bits", F.shiftright(bit, 3) + 1, F.lit(1)), "ISO-8859-1"))
    marked = F.getbit(byte, bit.bitwiseAND(F.lit(7))) == 1
    return rows.withColumn("__marked", F.coalesce(marked, F.lit(False))).drop("__part", "__bits")


def candidates(rows: DataFrame, keyset: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All rows that have one of the keys, and a few others. Nothing is shuffled but the keys."""
    return _marked(rows, keyset, keys).where("__marked").select(*rows.columns)


def having(rows: DataFrame, keyset: DataFrame, keys: Sequence[str], many: bool = True) -> DataFrame:
    """The rows that have one of the keys (a left semi join). Without ``many`` keys no bitmap is made."""
    found = candidates(rows, keyset, keys) if many else rows
    return found.join(keyset, list(keys), "left_semi").select(*rows.columns)


def without(rows: DataFrame, keyset: DataFrame, keys: Sequence[str], many: bool = True) -> DataFrame:
    """The rows that have none of the keys (a left anti join). With ``many`` keys it reads ``rows`` twice."""
    if not many:
        return rows.join(keyset, list(keys), "left_anti").select(*rows.columns)
    marked = _marked(rows, keyset, keys)
    unsure = marked.where("__marked").join(keyset, list(keys), "left_anti")
    return marked.where("NOT __marked").select(*rows.columns).unionByName(unsure.select(*rows.columns))
