"""Sentences with nearly the same words: an exact set-similarity join over word trigrams.

The inputs are tables ``(_sig, _sh)``, one row per distinct sentence signature with its set of
word trigrams.  Trigrams are ordered from rare to common; two sets with Jaccard >= t must share
one among the first ``n - ceil(t n) + 1`` of each, so only sets that meet under such a trigram
are compared.  A trigram that very many sets start with (template text) is a weak reason to
meet: sets then meet under that trigram together with the next one they share, which splits
the group without losing a pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A trigram in more sets than this is joined together with a second one.
COMMON = 200


def word_shingles(words: Column) -> Column:
    """Distinct word trigrams of a word array; under three words, the words as one shingle.

    ``words`` should be a column reference: the lambda reads it once per
    trigram, and an expression there would be evaluated again each time.
    """
    n = F.size(words)
    trigrams = F.transform(F.sequence(F.lit(0), n - 3),
                           lambda i: F.array_join(F.slice(words, i + 1, 3), " "))
    return F.array_distinct(F.when(n < 3, F.array(F.array_join(words, " "))).otherwise(trigrams))


def meeting_keys(sets: DataFrame, counted: DataFrame, num: int, den: int, common: int = COMMON) -> DataFrame:
    """``(_sig, _n, _key)``: the keys under which each set meets every set with Jaccard >= num/den.

    ``counted`` holds the sets whose trigrams are counted for the order; trigrams that none of
    them has give no key.
    """
    freq = counted.select(F.explode("_sh").alias("_tok")).groupBy("_tok").agg(F.count(F.lit(1)).alias("_freq"))
    ranked = (sets.select("_sig", F.explode("_sh").alias("_tok")).join(freq, "_tok", "left").groupBy("_sig")
              .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("_freq", F.lit(0)).alias("_freq"), "_tok")))
                   .alias("_ordered")))
    # ceil(n * num / den) in integers: the fewest trigrams a match shares with this set.
    ranked = ranked.withColumn("_n", F.size("_ordered")).withColumn(
        "_need", F.floor((F.col("_n") * num + (den - 1)) / den).cast("int"))
    first = ranked.select("_sig", "_n", "_need", "_ordered", F.posexplode(
        F.slice("_ordered", 1, F.col("_n") - F.col("_need") + 1)).alias("_i", "_p")).where(F.col("_p._freq") > 0)
    # Of two shared trigrams, the second is among the first n - need + 2.
    second = F.slice("_ordered", F.col("_i") + 2, F.greatest(F.col("_n") - F.col("_need") + 1 - F.col("_i"), F.lit(0)))
    alone = F.array(F.xxhash64("_p._tok"))
    paired = F.transform(second, lambda s: F.xxhash64(F.col("_p._tok"), s["_tok"]))
    keys = (F.when(F.col("_p._freq") <= common, alone)
            .when(F.col("_need") > 1, paired)
            .otherwise(F.concat(alone, paired)))
    return first.select("_sig", "_n", F.explode(keys).alias("_key"))


def _compare(pairs: DataFrame, left: DataFrame, right: DataFrame, num: int, den: int) -> DataFrame:
    """The ``(_l, _r)`` pairs whose full sets have Jaccard >= num/den, with it as ``similarity``."""
    scored = pairs.join(left.select(F.col("_sig").alias("_l"), F.col("_sh").alias("_lsh")), "_l").join(
        right.select(F.col("_sig").alias("_r"), F.col("_sh").alias("_rsh")), "_r")
    inter = F.size(F.array_intersect("_lsh", "_rsh"))
    union = F.size("_lsh") + F.size("_rsh") - inter
    return scored.where(inter * den >= union * num).select("_l", "_r", (inter / union).alias("similarity"))


def _meet(left: DataFrame, right: DataFrame, num: int, den: int) -> DataFrame:
    lk = left.select(F.col("_sig").alias("_l"), F.col("_n").alias("_ln"), "_key")
    rk = right.select(F.col("_sig").alias("_r"), F.col("_n").alias("_rn"), "_key")
    return lk.join(rk, "_key").where(
        (F.col("_ln") * num <= F.col("_rn") * den) & (F.col("_rn") * num <= F.col("_ln") * den)).select("_l", "_r")


def similar_pairs(left: DataFrame, right: DataFrame, num: int = 9, den: int = 10,
                  common: int = COMMON) -> DataFrame:
    """Pairs ``(_l, _r, similarity)`` of left and right sets with Jaccard >= num/den.

    ``right`` should be the smaller side: only its trigrams are counted, and left sets without
    any of them drop out early.
    """
    pairs = _meet(meeting_keys(left, right, num, den, common), meeting_keys(right, right, num, den, common), num, den)
    return _compare(pairs.distinct(), left, right, num, den)


def similar_pairs_within(sets: DataFrame, num: int = 9, den: int = 10, common: int = COMMON) -> DataFrame:
    """Each unordered pair of different sets with Jaccard >= num/den once, ``_l < _r``."""
    keys = meeting_keys(sets, sets, num, den, common)
    return _compare(_meet(keys, keys, num, den).where("_l < _r").distinct(), sets, sets, num, den)
