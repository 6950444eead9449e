"""How closely a text repeats another one: the F-score of their character n-grams."""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from errata.functions.text import WHITESPACE

LONGEST = 6
#: How much more recall weighs than precision, squared.
RECALL_WEIGHT = 4
COUNTS = "matches array<bigint>, said array<bigint>, source array<bigint>"


def ngram_counts(said: Column, source: Column) -> Column:
    """Per length 1 to :data:`LONGEST`: common n-grams, and those of each text, without white space; null if a text has none."""
    gone = dict.fromkeys(map(ord, WHITESPACE))

    def count(a: str | None, b: str | None) -> dict | None:
        a, b = (a or "").translate(gone), (b or "").translate(gone)
        if not a or not b:
            return None
        grams = [[Counter(t[i:i + n] for i in range(len(t) - n + 1)) for t in (a, b)] for n in range(1, LONGEST + 1)]
        return {"matches": [(x & y).total() for x, y in grams], "said": [x.total() for x, _ in grams], "source": [y.total() for _, y in grams]}

    def counts(a: pd.Series, b: pd.Series) -> pd.DataFrame:
        found = [count(x, y) or dict.fromkeys(("matches", "said", "source")) for x, y in zip(a, b, strict=True)]
        return pd.DataFrame(found, columns=["matches", "said", "source"])

    return F.pandas_udf(counts, COUNTS)(said, source)


def f_score(matches: list[Column], said: list[Column], source: list[Column]) -> Column:
    """Mean precision and recall over the lengths that both texts have, as one score in 0..1; null without any."""
    both = [(a > 0) & (b > 0) for a, b in zip(said, source, strict=True)]
    lengths = sum(F.when(ok, 1).otherwise(0) for ok in both)
    mean = lambda whole: F.try_divide(
        sum(F.when(ok, m / n).otherwise(0.0) for ok, m, n in zip(both, matches, whole, strict=True)), lengths)
    precision, recall = mean(said), mean(source)
    score = F.when(precision + recall > 0, (1 + RECALL_WEIGHT) * precision * recall / (RECALL_WEIGHT * precision + recall)).otherwise(0.0)
    return F.when(both[0], score)
