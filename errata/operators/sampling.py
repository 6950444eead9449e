"""Random draws of a fixed number of rows, shared equally among labels, with weights.

Each row gets a random number from the seed, its contents and its place among equal rows, and
the smallest numbers of each label are drawn.  The draw therefore depends neither on how the rows are
stored nor on their order.  Numbers are first counted in bins, so that only the rows of the
last bin needed are ever ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Leading bits of a random number that name its bin.
BIN_BITS = 12
#: Copies of one row that are numbered in one go.
CHUNK = 4096


def shared_places(counts: DataFrame, n: int, label: str) -> DataFrame:
    """``(label, _rows, _places)``: ``n`` places shared equally among labels with ``_rows`` rows each.

    A label with fewer rows than its share gives them all, and the others share the rest; their
    places differ by one at most.
    """
    order = Window.orderBy("_rows", label)
    every = Window.partitionBy()
    before = F.sum("_rows").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_rows")
    left = F.count(F.lit(1)).over(every) - F.row_number().over(order) + 1
    full = counts.withColumn("_full", F.col("_rows") * left <= n - before)
    free = n - F.sum(F.when(F.col("_full"), F.col("_rows")).otherwise(0)).over(every)
    sharing = F.count_if(~F.col("_full")).over(every)
    place = F.row_number().over(Window.partitionBy("_full").orderBy("_rows", label))
    ranked = full.select(label, "_rows", "_full", free.alias("_free"), sharing.alias("_sharing"), place.alias("_i"))
    share = F.floor(F.col("_free") / F.col("_sharing")) + (F.col("_i") <= F.col("_free") % F.col("_sharing")).cast("int")
    return ranked.select(label, "_rows", F.when(F.col("_full"), F.col("_rows")).otherwise(share).alias("_places"))


def _numbered(df: DataFrame, seed: int) -> DataFrame:
    """Each row with its random number ``_random`` and its number ``_copy`` among equal rows."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    chunk = F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / CHUNK)))
    last = F.least(F.col("_n") - 1, F.col("_chunk") * CHUNK + (CHUNK - 1))
    rows = copies.withColumn("_chunk", chunk).withColumn(
        "_copy", F.explode(F.sequence(F.col("_chunk") * CHUNK, last))).drop("_n", "_chunk")
    # The hash passes over nulls, so which columns are null counts too.
    nulls = [F.col(c).isNull() for c in df.columns]
    return rows.withColumn("_random", F.xxhash64(F.lit(seed), *nulls, *df.columns, "_copy"))


def draw_by_label(df: DataFrame, n: int, seed: int = 0, label: str = "target_err") -> DataFrame:
    """``n`` rows of ``df`` without replacement (all, if it has no more), with their ``weight``.

    Labels get equal numbers of places (see :func:`shared_places`; null is a label of its own), and within a label every
    row is equally likely.  ``weight`` is the label's rows per drawn row: weighted sums estimate
    the totals of the whole table without bias.
    """
    places = shared_places(df.groupBy(label).agg(F.count(F.lit(1)).alias("_rows")), n, label)
    rows = _numbered(df, seed).withColumn("_bin", F.shiftrightunsigned("_random", 64 - BIN_BITS))
    bins = rows.groupBy(label, "_bin").agg(F.count(F.lit(1)).alias("_size"))
    by_bin = Window.partitionBy(label).orderBy("_bin")
    bins = bins.withColumn("_before", F.sum("_size").over(by_bin) - F.col("_size")).alias("b")
    wanted = bins.join(places.alias("p"), F.col(f"b.{label}").eqNullSafe(F.col(f"p.{label}"))).where(
        F.col("_before") < F.col("_places")).select(
        F.col(f"b.{label}").alias("_label"), F.col("_bin").alias("_wanted"), (F.col("_places") - F.col("_before")).alias("_room"),
        (F.col("_rows") / F.col("_places")).alias("weight"))
    near = rows.join(wanted, F.col(label).eqNullSafe(F.col("_label")) & (F.col("_bin") == F.col("_wanted")))
    rank = F.row_number().over(Window.partitionBy(label, "_bin").orderBy("_random", *df.columns, "_copy"))
    return near.withColumn("_rank", rank).where("_rank <= _room").select(*df.columns, "weight")
