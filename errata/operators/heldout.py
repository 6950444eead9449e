"""Choice of a held-out set that training rows cannot leak into.

Rows that share an id or nearly the same source sentence form a group, and a group is held out
as a whole or not at all.  Which groups are held out is drawn at random many times over; the
draw whose label shares come closest to the wanted one is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from errata.functions.joins import lookup
from errata.functions.text import is_blank, split_ws, strip_ws
from errata.operators.components import connected_components
from errata.operators.similar_sentences import similar_pairs_within, word_shingles
from errata.plans.stages import StageStore
from errata.sources.tables import PAIR_COLUMNS

#: One group in so many is held out.
ONE_IN = 20
#: Share of a label's rows by which its held-out part may miss the wanted one.
TOLERANCE = 0.005
#: Draws tried in the first attempt, and at most in the last one.
DRAWS, MOST_DRAWS = 64, 4096


def group_rows(pairs: DataFrame, store: StageStore) -> DataFrame:
    """The pair columns with ``_group``, equal for rows that a chain of shared ids or similar sentences links.

    Sentences are similar from a word-trigram Jaccard of 0.9, whatever their case.  Blank
    sentences and null ids link nothing; a row with neither has a null ``_group`` and is alone.
    """
    words = F.array_join(split_ws(F.lower("src_en")), " ")
    rows = pairs.select(*PAIR_COLUMNS, F.when(~is_blank("src_en"), words).alias("_sig")).withColumn(
        "_text", F.concat(F.lit("text "), F.md5("_sig")))
    # Each id points to one of its texts, so that only ids with several texts give links.
    per_id = rows.where(F.col("rid").isNotNull()).groupBy("rid").agg(F.min("_text").alias("_first"))
    rows = store.save("heldout_rows_by_text", lookup(rows, per_id, "rid").withColumn(
        "_node", F.coalesce("_text", "_first", F.concat(F.lit("id "), F.col("rid")))))

    sets = store.save("heldout_trigrams", rows.where(F.col("_sig").isNotNull()).groupBy("_text").agg(
        F.first("_sig").alias("_sig")).select(F.col("_text").alias("_sig"), F.split("_sig", " ").alias("_words"))
        .select("_sig", word_shingles(F.col("_words")).alias("_sh")))
    links = similar_pairs_within(sets).select(F.col("_l").alias("a"), F.col("_r").alias("b")).unionAll(
        rows.where("_text != _first").select("_text", "_first").distinct())
    groups = connected_components(links, store.path("heldout_groups")).withColumnRenamed("id", "_node")
    return lookup(rows, groups, "_node").select(
        *PAIR_COLUMNS, F.coalesce("component", "_node").alias("_group"))


def _unlisted(rid: Column) -> Column:
    """Ids that a list with one id per line cannot hold."""
    return rid.isNull() | (rid == "") | (rid != strip_ws(rid)) | rid.rlike("[\r\n]")


def _drawn(group: str, draw: Column) -> Column:
    return F.pmod(F.xxhash64(F.col(group), draw), F.lit(ONE_IN)) == 0


def _best_draw(labels: DataFrame, least: float, first: int, last: int) -> tuple[int, float]:
    """The draw whose worst label is closest to its share, and how far off it is there."""
    draws = labels.select("_group", "target_err", "_n", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("_draw"))
    held = draws.groupBy("_draw", "target_err").agg(
        F.sum("_n").alias("_all"), F.sum(F.when(_drawn("_group", F.col("_draw")), F.col("_n")).otherwise(0)).alias("_held"))
    # Labels with fewer than ``least`` rows are measured against that number.
    miss = F.abs(F.col("_held") - F.col("_all") / ONE_IN) / F.greatest(F.col("_all"), F.lit(least))
    best = held.groupBy("_draw").agg(F.max(miss).alias("_miss")).orderBy("_miss", "_draw").first()
    return (best["_draw"], best["_miss"]) if best else (first, 0.0)


def select_heldout(pairs: DataFrame, store: StageStore) -> DataFrame:
    """Every row of ``pairs`` with ``group_size`` and whether it is ``heldout``.

    Groups with an id that an id list cannot hold, and groups of more than 0.02 % of all rows
    (at least 20), stay in training.  Of the others, about 5 % of each label's rows are held out.
    More draws are tried while a label misses that by over :data:`TOLERANCE`; large tables need
    few, as chance evens out there.
    """
    rows = store.save("heldout_grouped", group_rows(pairs, store))
    total = rows.count()
    largest = max(20.0, total / 5000)
    labels = rows.where(F.col("_group").isNotNull()).groupBy("_group", "target_err").agg(
        F.count(F.lit(1)).alias("_n"), F.bool_or(_unlisted(F.col("rid"))).alias("_bad"))
    sizes = labels.groupBy("_group").agg(F.sum("_n").alias("group_size"), F.bool_or("_bad").alias("_bad"))
    sizes = store.save("heldout_sizes", sizes.select(
        "_group", "group_size", (~F.col("_bad") & (F.col("group_size") <= largest)).alias("_eligible")))
    eligible = store.save("heldout_eligible", labels.drop("_bad").join(
        sizes.where("_eligible").select("_group"), "_group"))

    first, last = 0, DRAWS - 1
    draw, miss = _best_draw(eligible, 20 * largest, first, last)
    while miss > TOLERANCE and last + 1 < MOST_DRAWS:
        first, last = last + 1, 4 * (last + 1) - 1
        draw, miss = min((draw, miss), _best_draw(eligible, 20 * largest, first, last), key=lambda d: d[1])
    chosen = sizes.select("_group", "group_size", (F.col("_eligible") & _drawn("_group", F.lit(draw))).alias("heldout"))
    return lookup(rows, chosen, "_group").select(
        *PAIR_COLUMNS, F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.coalesce("heldout", F.lit(False)).alias("heldout"))
