"""A filter of fixed size for "does this key occur in that table?".

Every key sets one bit of a bitmap. Rows whose bit is not set are certainly
absent; a set bit may be a coincidence, so callers must treat the rows that
pass as candidates. The bitmap has ``BITS`` bits whatever the tables hold,
which is what makes it safe to broadcast: long texts can be dropped before a
shuffle instead of after it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 2^26 bits are 8 MB. More bits let fewer absent keys pass, fewer bits let
#: more pass; the result of an exact step that follows is the same.
BITS = 1 << 26


def _position(keys: list[Column], bits: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(bits))


def bitmap(keys: DataFrame, *columns: str, bits: int = BITS) -> DataFrame:
    """Parts of the bitmap over the keys in ``columns``: (part, flags)."""
    at = keys.select(_position([F.col(c) for c in columns], bits).alias("at"))
    return at.groupBy(F.bitmap_bucket_number("at").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("flags")
    )


def flagged(rows: DataFrame, parts: DataFrame, *keys: Column, flag: str, bits: int = BITS) -> DataFrame:
    """``rows`` with a boolean column ``flag``: whether the row's key may be
    in the table that ``parts`` was made from."""
    at = _position(list(keys), bits)
    place = F.bitmap_bit_position(at)
    byte = F.conv(F.hex(F.expr("substring(_flags, cast(_place div 8 as int) + 1, 1)")), 16, 10).cast("long")
    parts = parts.select(F.col("part").alias("_part"), F.col("flags").alias("_flags"))
    found = F.getbit(byte, (F.col("_place") % 8).cast("int")) == 1
    return (
        rows.withColumn("_place", place)
        .join(F.broadcast(parts), F.bitmap_bucket_number(at) == F.col("_part"), "left")
        .select(*rows.columns, F.coalesce(found, F.lit(False)).alias(flag))
    )


def candidates(rows: DataFrame, parts: DataFrame, *keys: Column, bits: int = BITS) -> DataFrame:
    """The rows whose key may be in the table that ``parts`` was made from."""
    return flagged(rows, parts, *keys, flag="_found", bits=bits).where("_found").select(*rows.columns)


def with_plain_names(operator: Callable[[DataFrame], DataFrame], docs: DataFrame, *read: str) -> DataFrame:
    """``operator(docs)`` for one that returns the columns it got: all columns
    but those it reads have other names meanwhile, so none can clash with its own."""
    names = [c if c in read else f"carried{i}" for i, c in enumerate(docs.columns)]
    return operator(docs.toDF(*names)).select(*names).toDF(*docs.columns)
