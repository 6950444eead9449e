"""Consistent placement of rows on shards through a permutation-filled lookup table.

Every shard orders the slots of a prime-sized table by its own permutation.
The shards take turns, each claiming its first free slot, until the table is
full; so all shards own the same number of slots, give or take one, and a
change of the shard list moves few slots between the shards that stay.  A row
is placed by one hash and one lookup in the broadcast table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots of the lookup table: a prime, at least 100 times the number of shards for an even share.
TABLE_SIZE = 65_537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n ** 0.5) + 1))


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The shard (as an index into ``shards``) that owns each slot."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > size or not _is_prime(size):
        raise ValueError("shards must be distinct, at least one and at most size, a prime number")
    place, step = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        place.append(int.from_bytes(digest[:8], "big") % size)
        step.append(int.from_bytes(digest[8:16], "big") % (size - 1) + 1)
    table, free = [-1] * size, size
    while True:
        for i in range(len(shards)):
            while table[place[i]] >= 0:
                place[i] = (place[i] + step[i]) % size
            table[place[i]] = i
            free -= 1
            if not free:
                return table


def assign_shards(df: DataFrame, key: str, shards: Sequence[str], size: int = TABLE_SIZE,
                  shard_col: str = "shard") -> DataFrame:
    """``df`` with the name of each row's shard in ``shard_col``.

    Rows with equal keys share a shard, whatever their number: no row is
    shuffled, so a hot key costs nothing here.  Null keys are one key.  A
    column of ``df`` that is already called ``shard_col`` is replaced; an
    empty table stays empty.
    """
    spark = df.sparkSession
    owners = ",".join(map(str, lookup_table(shards, size)))
    names = F.split(F.lit("\x1f".join(shards)), "\x1f")
    table = spark.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner")) \
        .select("slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard_name"))
    slot = F.pmod(F.xxhash64(df[key].cast("string")), F.lit(size)).cast("int")
    # The table has a fixed number of slots, so its broadcast has a fixed size.
    placed = df.join(F.broadcast(table), slot == table["slot"])
    return placed.select(*[df[c] for c in df.columns if c != shard_col], table["shard_name"].alias(shard_col))
