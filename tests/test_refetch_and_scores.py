"""Change rates of fetched pages and the evaluation of error scores, against brute force."""

import math
import random
from datetime import datetime, timedelta, timezone

import pytest

from errata.operators.detector_scores import evaluate_scores
from errata.operators.refetch import plan_refetches as plan
from pyspark.sql import functions as F


def likelihood(rate, changed, same):
    return (sum(math.log(-math.expm1(-rate * t)) for t in changed) - rate * sum(same)
            + 0.5 * math.log(-math.expm1(-30 * rate)) - 15 * rate)


def test_planted_change_rates_are_recovered_and_likeliest(spark):
    start, dice = datetime(2025, 3, 1, tzinfo=timezone.utc), random.Random(4)
    rows, seen = [], {}
    for url, rate in (("slow", 0.02), ("fast", 0.5), ("never", 0.0), ("once", None)):
        at, version, changed, same = 0.0, 0, [], []
        rows.append(("s", url, 0, start, "v0"))
        for i in range(0 if rate is None else 400):
            days = dice.choice([0.0, 0.25, 1.0, 3.5, 9.0])
            at += days
            moved = dice.random() < -math.expm1(-rate * days)
            version += moved
            if days:
                (changed if moved else same).append(days)
            rows.append(("s", url, i + 1, start + timedelta(days=at), f"v{version}"))
        seen[url] = (rate, changed, same)
    table = spark.createDataFrame(rows, "site string, url string, page_id long, fetched_at timestamp, text string")
    got = {r.url: r for r in plan(table, F.lit("2025-03-31 00:00:00 UTC").cast("timestamp")).collect()}
    for url, (rate, changed, same) in seen.items():
        row = got[url]
        assert (row.n_intervals, row.n_changed) == (len(changed) + len(same), len(changed))
        best = likelihood(row.changes_per_day, changed, same)
        assert all(best >= likelihood(row.changes_per_day * f, changed, same) for f in (0.5, 0.999, 1.001, 2))
        if rate:
            assert row.changes_per_day == pytest.approx(rate, rel=0.35)
    assert got["once"].changes_per_day == pytest.approx(math.log(2) / 30)
    assert got["once"].p_outdated == pytest.approx(0.5)
    assert got["never"].p_outdated == 0


def test_scores_match_brute_force(spark):
    dice = random.Random(7)
    rows = [(dice.choice(["NOT", None, "NUM", "NUM", "SAF", "num"]), dice.choice([0.0, 0.0004, 0.0005, 0.3, 0.5, 0.9, 1.0]))
            for _ in range(400)]
    got = {r.target_err: r for r in evaluate_scores(spark.createDataFrame(rows, "target_err string, score double")).collect()}
    assert set(got) == {None, "NUM", "SAF", "num"}
    clean = [s for label, s in rows if label in (None, "NOT")]
    for label, row in got.items():
        errors = [s for t, s in rows if t not in (None, "NOT") and label in (None, t)]
        tp, fp = sum(s >= 0.5 for s in errors), sum(s >= 0.5 for s in clean)
        fn, tn = len(errors) - tp, len(clean) - fp
        assert (row.n_error, row.n_clean) == (len(errors), len(clean))
        want = (tp / (tp + fp), tp / (tp + fn), 2 * tp / (2 * tp + fp + fn),
                (tp * tn - fp * fn) / math.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)),
                sum((e > c) + (e == c) / 2 for e in errors for c in clean) / len(errors) / len(clean))
        assert tuple(row)[3:] == pytest.approx(want)


@pytest.mark.parametrize("rows", [[], [("NOT", 0.2)], [("NUM", 0.7)]])
def test_measures_without_a_base_are_null(spark, rows):
    got = {r.target_err: r for r in evaluate_scores(spark.createDataFrame(rows, "target_err string, score double")).collect()}
    assert None in got and got[None].auc is None and got[None].mcc is None
    assert got[None].n_error == sum(label == "NUM" for label, _ in rows)
