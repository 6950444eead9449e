"""Connected components of a graph whose edges are rows.

Every round turns the edges towards the smallest neighbour, first among larger
and then among smaller neighbours (the large-star and small-star steps), until
each component is one star around its smallest id.  Both steps are joins with a
pre-aggregated minimum, so a hub with very many edges is never gathered in one
task, and each round is stored, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """(id, component) for every id on an edge (a, b); ``component`` is the smallest id it reaches.

    Loops, repeated edges and nulls in either column change nothing.  Rounds
    are stored under the new ``folder``.
    """
    spark = edges.sparkSession

    def stored(df: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        df.write.parquet(f"{folder}/{name}")
        saved = spark.read.parquet(f"{folder}/{name}")
        return saved, tuple(saved.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    stars, mark = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .distinct(), "round-0")
    step, before = 0, None
    while mark[0] and mark != before:
        step, before = step + 1, mark
        both = stars.unionAll(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        turned = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        stars, mark = stored(turned.select("e.a", "e.b").where("a != b").distinct(), f"round-{step}")
    found = stars.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return found.unionAll(stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
