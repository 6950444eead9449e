"""The character n-gram score against a plain version."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from errata.functions.text import WHITESPACE
from errata.operators.fidelity import LONGEST, f_score, ngram_counts
from errata.plans.calllog import annotations_from_log, backtranslation_fidelity


def plain_counts(said, source) -> list[tuple[int, int, int]]:
    texts = ["".join(c for c in t or "" if c not in WHITESPACE) for t in (said, source)]
    grams = [[Counter(t[i:i + n] for i in range(len(t) - n + 1)) for t in texts] for n in range(1, LONGEST + 1)]
    return [(sum((a & b).values()), sum(a.values()), sum(b.values())) for a, b in grams]


def plain_score(counts) -> float | None:
    counts = [c for c in counts if c[1] and c[2]]
    if not counts:
        return None
    p, r = (sum(c[0] / c[i] for c in counts) / len(counts) for i in (1, 2))
    return 5 * p * r / (4 * p + r) if p + r else 0.0


def test_scores_of_small_texts(spark):
    # Made-up texts: equal but for white space, partly equal, unrelated, short, blank and null.
    pairs = [("The cat sat.", "The cat sat. "), ("The cat sat", "A cat sits 😀"), ("abc", "xyz"), ("a", "aaaa"), (" ", "a"), (None, "a")]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, said string, source string")
    counts = rows.select("i", ngram_counts(F.col("said"), F.col("source")).alias("c")).select("i", "c.*")
    each = [[F.col(name)[n] for n in range(LONGEST)] for name in ("matches", "said", "source")]
    got = {r.i: r.score for r in counts.select("i", f_score(*each).alias("score")).collect()}
    assert got == {i: pytest.approx(plain_score(plain_counts(*p))) for i, p in enumerate(pairs)}
    assert got[0] == 1 and got[2] == 0 and got[4] is None and got[5] is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scores_of_stored_back_translations(spark, data_root, scale, caplog):
    data_dir = f"{data_root}/{scale}"
    with caplog.at_level("INFO"):
        got = backtranslation_fidelity(spark, data_dir).collect()
    key = lambda r: (r.rid or "", r.src_en or "", r.bt_en or "", r.label or "")
    rows = annotations_from_log(spark, data_dir).collect()
    want = {key(r): plain_counts(r.bt_en, r.src_en) for r in rows}
    assert sorted(map(key, got)) == sorted(map(key, rows))
    assert all(r.chrf == (None if (score := plain_score(want[key(r)])) is None else pytest.approx(score)) for r in got)
    scored = [want[key(r)] for r in rows if want[key(r)][0][1] and want[key(r)][0][2]]
    corpus = [tuple(sum(c[n][k] for c in scored) for k in range(3)) for n in range(LONGEST)]
    assert float(caplog.records[-1].message.split(": ")[1]) == pytest.approx(plain_score(corpus))
