"""Look up ids of large rows without a shuffle of all of these rows.

A bitmap of fixed size, broadcast as a table, tells rows whose id is certainly
not listed from those that a join has to look at.  When very many ids are
listed it lets more rows through, never fewer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the bitmap; its table has at most a 64th as many rows.
BITS = 1 << 24


def _place(value: Column) -> tuple[Column, Column]:
    slot = F.pmod(F.xxhash64(value), F.lit(BITS))
    return F.floor(slot / 64), F.call_function("shiftleft", F.lit(1).cast("bigint"), (slot % 64).cast("int"))


def _match(rows: DataFrame, id_col: str, listed: DataFrame, how: str) -> DataFrame:
    word, bit = _place(F.col("listed"))
    bitmap = listed.groupBy(word.alias("__word")).agg(F.bit_or(bit).alias("__bits"))
    word, bit = _place(rows[id_col].cast("bigint"))
    return rows.join(F.broadcast(bitmap), (word == bitmap["__word"]) & (bit.bitwiseAND(bitmap["__bits"]) != 0), how)


def possibly_listed(rows: DataFrame, id_col: str, listed: DataFrame) -> DataFrame:
    """All ``rows`` whose integer ``id_col`` is in the column ``listed``, and a few others."""
    return _match(rows, id_col, listed, "left_semi")


def not_listed(rows: DataFrame, id_col: str, listed: DataFrame) -> DataFrame:
    """The ``rows`` whose integer ``id_col`` is not in the column ``listed``; rows without an id stay.

    ``listed`` is a stored table; it is read twice, and so are ``rows``.
    """
    maybe = possibly_listed(rows, id_col, listed)
    rest = maybe.join(listed, maybe[id_col].cast("bigint") == listed["listed"], "left_anti")
    return _match(rows, id_col, listed, "left_anti").unionAll(rest)
