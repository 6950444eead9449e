"""How often stored articles change, estimated from fetches at irregular times.

Two successive fetches of a page show only whether it changed in between, not how often.  With
changes at a constant rate r per day, an interval of t days shows a change with the chance
1 - exp(-r t).  The rate that makes the seen intervals likeliest is found per page by halving
a bracket that is known in closed form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Days within which a page without history changes with an even chance.
PRIOR_DAYS = 30
#: Halvings of the bracket; 50 reach the precision of a double.
STEPS = 50
DAY = 86_400_000_000


def fetch_intervals(fetches: DataFrame) -> DataFrame:
    """Per ``(site, url)`` the days between fetches: ``_changed`` lists them where the text changed.

    ``_same_days`` is the total of the others.  ``fetches`` has ``site, url, fetched_at, page_id, text``.
    Fetches at the same time as the one before give no interval.
    """
    history = Window.partitionBy("site", "url").orderBy("fetched_at", "page_id")
    # Only digests of the texts are shuffled.
    rows = fetches.select("site", "url", "page_id", "fetched_at", F.sha2("text", 256).alias("_text"))
    rows = rows.select(
        "site", "url", "fetched_at",
        ((F.unix_micros("fetched_at") - F.unix_micros(F.lag("fetched_at").over(history))) / DAY).alias("_days"),
        (F.col("_text") != F.lag("_text").over(history)).alias("_differs"))
    seen = F.col("_days") > 0
    return rows.groupBy("site", "url").agg(
        F.count_if(seen).alias("n_intervals"), F.count_if(seen & F.col("_differs")).alias("n_changed"),
        F.collect_list(F.when(seen & F.col("_differs"), F.col("_days"))).alias("_changed"),
        F.coalesce(F.sum(F.when(seen & ~F.col("_differs"), F.col("_days"))), F.lit(0.0)).alias("_same_days"),
        F.max("fetched_at").alias("_last"))


def change_rate(changed: Column, same_days: Column) -> Column:
    """The likeliest changes per day, with half a change in :data:`PRIOR_DAYS` as prior evidence."""
    still = same_days + PRIOR_DAYS / 2

    def slope(rate: Column) -> Column:
        seen = F.aggregate(changed, F.lit(0.0), lambda total, t: total + t / F.expm1(rate * t))
        return seen + PRIOR_DAYS / 2 / F.expm1(rate * PRIOR_DAYS) - still

    # Without changes the rate has a closed form; with them, t / (exp(r t) - 1) < 1 / r bounds it.
    least = F.log1p(PRIOR_DAYS / 2 / still) / PRIOR_DAYS
    bracket = F.struct(least.alias("low"), F.greatest(least, (F.size(changed) + 0.5) / still).alias("high"))

    def halve(b: Column, _: Column) -> Column:
        middle = (b["low"] + b["high"]) / 2
        rises = slope(middle) > 0
        return F.struct(F.when(rises, middle).otherwise(b["low"]).alias("low"),
                        F.when(rises, b["high"]).otherwise(middle).alias("high"))

    found = F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), bracket, halve, lambda b: (b["low"] + b["high"]) / 2)
    return F.when(F.size(changed) == 0, least).otherwise(found)


def plan_refetches(fetches: DataFrame, now: Column) -> DataFrame:
    """Per page its intervals, changes per day and the chance that its last fetch is outdated at ``now``."""
    rates = fetch_intervals(fetches).withColumn("changes_per_day", change_rate(F.col("_changed"), F.col("_same_days")))
    age = F.greatest((F.unix_micros(now) - F.unix_micros("_last")) / DAY, F.lit(0.0))
    return rates.select("site", "url", "n_intervals", "n_changed", "changes_per_day",
                        (-F.expm1(-F.col("changes_per_day") * age)).alias("p_outdated"))
