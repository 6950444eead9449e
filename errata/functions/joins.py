"""Key lookups that stay balanced when many rows share a null key.

A hash shuffle sends every null key to the same partition.  The row-id column
of the sentence-pair feed is sometimes null, and null never matches anything,
so before a lookup join null keys are replaced by distinct values that no
right-hand key can equal.  Non-null hot keys are left to adaptive skew-join
splitting, which can split the left side of inner, left outer, semi and anti
joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY = "__lookup_key"


def _left_key(df: DataFrame, key: str):
    # "=" prefixes real keys; "\x00" plus a row hash marks a null key.
    salt = F.xxhash64(*[F.col(c) for c in df.columns]).cast("string")
    return F.when(F.col(key).isNull(), F.concat(F.lit("\x00"), salt)).otherwise(
        F.concat(F.lit("="), F.col(key)))


def lookup(left: DataFrame, right: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join ``right`` to ``left`` on ``key`` with SQL equality (null never matches).

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.  All left
    columns are kept as they are; for ``left``/``inner`` the right columns other
    than ``key`` are appended.  ``right`` should hold at most one row per key
    when duplicates of left rows are not wanted.
    """
    lk = left.withColumn(_KEY, _left_key(left, key))
    rk = right.where(F.col(key).isNotNull()).withColumn(
        _KEY, F.concat(F.lit("="), F.col(key))).drop(key)
    return lk.join(rk, _KEY, how).drop(_KEY)
