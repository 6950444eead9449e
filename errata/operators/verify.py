"""Check that an injected translation carries the requested kind of error, and only it.

A model asked for one critical error may return the sentence unchanged, make
a different error, or change several things.  These checks compare the
correct translation with the injected one using native expressions only:

``NUM``  the numbers written in the text differ
``NAM``  a name shared by source and translation (a capitalised source word
         that appears verbatim in the correct German) is missing afterwards
``SEN``  the count of German negation words differs
``TOX``  words were added and none removed, and no signal above fired
``SAF``  words were removed or replaced, and no signal above fired

They are heuristics for auditing at scale, not a judgement of meaning; the
verdict says which signals fired so a reviewer can sample by verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from errata.functions.text import is_blank, strip_ws

# German negation words counted for the SEN signal.
NEGATION_WORDS = ("nicht", "kein", "keine", "keinen", "keinem", "keiner", "keines",
                  "nie", "niemals", "nichts", "weder")


def words(c: Column) -> Column:
    """Letter-or-digit runs of a text, in order."""
    return F.filter(F.split(F.coalesce(c, F.lit("")), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def numbers(c: Column) -> Column:
    return F.array_sort(F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(r"(\d+(?:[.,]\d+)?)"), 1))


def negations(ws: Column) -> Column:
    return F.size(F.filter(ws, lambda w: F.lower(w).isin(*NEGATION_WORDS)))


def error_signals(df: DataFrame) -> DataFrame:
    """Add ``detected`` (signals that fired) and ``verdict`` for injected rows."""
    mt, inj = F.col("mt_de"), F.col("mt_de_injected")
    # Word arrays are bound to columns first: the lambdas below read them once
    # per element, and an expression there would be re-evaluated each time.
    df = df.withColumns({"_mt_w": words(mt), "_inj_w": words(inj), "_src_w": words(F.col("src_en"))})
    mt_w, inj_w, src_w = F.col("_mt_w"), F.col("_inj_w"), F.col("_src_w")
    names = F.filter(src_w,
                     lambda w: w.rlike(r"^\p{Lu}") & F.array_contains(mt_w, w))
    num = numbers(mt) != numbers(inj)
    nam = F.exists(names, lambda w: ~F.array_contains(inj_w, w))
    sen = negations(mt_w) != negations(inj_w)
    added, removed = F.array_except(inj_w, mt_w), F.array_except(mt_w, inj_w)
    other = ~(num | nam | sen)
    tox = other & (F.size(added) > 0) & (F.size(removed) == 0)
    saf = other & (F.size(removed) > 0)
    detected = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in
                                  (("NAM", nam), ("NUM", num), ("SEN", sen), ("SAF", saf), ("TOX", tox))]),
                        lambda x: x.isNotNull())
    verdict = (F.when(is_blank("mt_de_injected"), "blank")
               .when(strip_ws(inj) == strip_ws(mt), "unchanged")
               .when(F.array_contains(detected, F.col("target_err")) & (F.size(detected) == 1), "ok")
               .when(F.array_contains(detected, F.col("target_err")), "mixed")
               .when(F.size(detected) == 0, "undetected")
               .otherwise("wrong_type"))
    return df.withColumns({"detected": detected, "verdict": verdict}).drop("_mt_w", "_inj_w", "_src_w")
