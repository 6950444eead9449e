"""Learn which words translate each other, and find source words that a changed translation no longer renders.

The chances are those of IBM Model 1: every target word comes from one of the
source words of its row or from an empty word, and expectation-maximisation
over all rows finds out from which.  Rows with the same words are one weighted
row, each round is two aggregations over word pairs, and every round is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from errata.functions.text import is_blank
from errata.plans.stages import StageStore

ROUNDS = 5
#: Least chance at which a word counts as a translation of another.
RENDERS = 0.3
#: Stands for target words that no source word gave.
EMPTY_WORD = ""


def words(text: str | Column) -> Column:
    """Runs of letters and decimal digits, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)


def learn_translations(pairs: DataFrame, store: StageStore, rounds: int = ROUNDS) -> DataFrame:
    """(source, target, chance) from correct ``pairs`` (src_en, mt_de): the chance that a source word gives a target word.

    Repeated pairs count as often as they come; those without a word on one side teach nothing.
    """
    rows = pairs.select(F.array_sort(words("src_en")).alias("s"), F.array_sort(words("mt_de")).alias("t")) \
        .where("size(s) > 0 AND size(t) > 0").groupBy("s", "t").agg(F.count("*").alias("rows"))
    rows = store.save("alignment_rows", rows.withColumn("row", F.monotonically_increasing_id()))
    sources = rows.select("row", "rows", F.explode(F.concat("s", F.array(F.lit(EMPTY_WORD)))).alias("source")) \
        .groupBy("row", "rows", "source").agg(F.count("*").alias("n_source"))
    targets = rows.select("row", F.explode("t").alias("target")).groupBy("row", "target").agg(F.count("*").alias("n_target"))
    linked = store.save("alignment_pairs", sources.join(targets, "row").select(
        "row", "source", "target", "n_source", (F.col("rows") * F.col("n_target")).alias("weight")))
    chances = None
    for step in range(rounds):
        known = linked.withColumn("chance", F.lit(1.0)) if chances is None else linked.join(chances, ["source", "target"])
        part = F.col("n_source") * F.col("chance")
        all_parts = known.groupBy("row", "target").agg(F.sum(part).alias("all_parts"))
        counts = known.join(all_parts, ["row", "target"]).groupBy("source", "target").agg(
            F.sum(F.col("weight") * part / F.col("all_parts")).alias("n"))
        counts = store.save(f"alignment_counts_{step}", counts)
        totals = counts.groupBy("source").agg(F.sum("n").alias("total"))
        chances = store.save(f"word_translations_{step}", counts.join(totals, "source").select(
            "source", "target", (F.col("n") / F.col("total")).alias("chance")))
    return chances


def untranslated_words(injected: DataFrame, chances: DataFrame, store: StageStore, least: float = RENDERS) -> DataFrame:
    """``injected`` rows with ``lost_words``: source words that ``mt_de`` renders and ``mt_de_injected`` doesn't.

    Rows without a source or translation, or with a blank injected text, are left out; repeated rows stay.
    """
    rows = injected.where(F.col("src_en").isNotNull() & F.col("mt_de").isNotNull() & ~is_blank("mt_de_injected"))
    rows = store.save("aligned_rows", rows.select(
        "*", F.monotonically_increasing_id().alias("row"), words("mt_de").alias("before"), words("mt_de_injected").alias("after")))
    # The chances of a source word add up to 1, so it has few translations.
    lexicon = chances.where((F.col("chance") >= least) & (F.col("source") != EMPTY_WORD)) \
        .groupBy("source").agg(F.collect_list("target").alias("targets"))
    said = rows.select("row", "before", "after", F.explode(F.array_distinct(words("src_en"))).alias("source"))
    lost = said.join(lexicon, "source").where(F.arrays_overlap("targets", "before") & ~F.arrays_overlap("targets", "after")) \
        .groupBy("row").agg(F.array_sort(F.collect_list("source")).alias("lost_words"))
    return rows.join(lost, "row", "left").select(
        *injected.columns, F.coalesce("lost_words", F.array().cast("array<string>")).alias("lost_words"))
