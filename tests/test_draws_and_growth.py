"""Draws under a budget, calls in flight and daily growth."""

import tempfile
from collections import Counter
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest

from errata.operators.concurrency import requests_in_flight
from errata.operators.sampling import draw_by_label
from errata.plans import calllog, training
from tests.oracle import assert_same, duck

PAIRS = "rid string, src_en string, mt_de string, target_err string"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_requests_in_flight_matches_sql(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    assert_same(calllog.requests_in_flight(spark, data_dir), duck(data_dir), calllog.REQUESTS_IN_FLIGHT_SQL)


def test_calls_that_touch_do_not_overlap_and_windows_change_nothing(spark):
    start = datetime(2025, 3, 1, tzinfo=timezone.utc)
    calls = [("a", 0, 1000), ("a", 1000, 500), ("a", 7_200_000, 3_600_000), ("a", 9_000_000, 1_800_000),
             ("b", 0, 0), ("b", 5, -3), ("c", 0, 90_000_000), ("c", 60_000_000, 1)]
    rows = [(i, run, start + timedelta(milliseconds=at), ms) for i, (run, at, ms) in enumerate(calls)]
    log = spark.createDataFrame([*rows, rows[0]], "call_id bigint, run_id string, requested_at timestamp, latency_ms int")
    for minutes in (1, 10, 100_000):
        got = {r.run_id: r for r in requests_in_flight(log, minutes).collect()}
        assert (got["a"].peak, got["a"].busy_seconds, got["a"].mean_in_flight) == (2, 3601.5, 5401.5 / 3601.5)
        assert got["a"].peak_at.timestamp() == start.timestamp() + 9000
        assert tuple(got["b"])[1:] == (0, None, 0.0, None)
        assert (got["c"].peak, got["c"].busy_seconds) == (2, 90_000.0)


def test_places_are_shared_and_weights_add_up(spark):
    sizes = {"NOT": 9000, "NUM": 300, "TOX": 301, "SAF": 7, None: 1}
    rows = [(str(i % 50), "same", None, label) for label, size in sizes.items() for i in range(size)]
    df = spark.createDataFrame(rows, PAIRS)
    for n, want in ((0, {}), (3, None), (500, {"NOT": 164, "NUM": 164, "TOX": 164, "SAF": 7, None: 1}),
                    (700, {"NOT": 391, "NUM": 300, "TOX": 301, "SAF": 7, None: 1}), (10**6, sizes)):
        drawn = draw_by_label(df, n, seed=5).collect()
        assert len(drawn) == min(n, len(rows))
        counts = Counter(r.target_err for r in drawn)
        if n == 700:
            assert counts["SAF"] == 7 and counts[None] == 1
            assert max(counts[k] for k in ("NOT", "NUM", "TOX")) - min(counts[k] for k in ("NOT", "NUM", "TOX")) <= 1
        elif want is not None:
            assert all(abs(counts[k] - v) <= 1 for k, v in want.items())
        for label in counts:
            if n > 3:
                assert sum(r.weight for r in drawn if r.target_err == label) == pytest.approx(sizes[label])


def test_draws_depend_on_seed_and_rows_alone(spark):
    df = spark.createDataFrame([(str(i), f"text {i % 400}", "x", "NOT") for i in range(1000)], PAIRS)
    first = sorted(draw_by_label(df, 100, seed=1).collect())
    assert first == sorted(draw_by_label(df.repartition(7, "src_en").orderBy("mt_de"), 100, seed=1).collect())
    assert first != sorted(draw_by_label(df, 100, seed=2).collect())
    hits = Counter(r.rid for seed in range(40) for r in draw_by_label(df, 100, seed).select("rid").collect())
    # 4,000 places for 1,000 rows: 4 each on average, and hardly any row above 14 or never drawn.
    assert len(hits) > 950 and max(hits.values()) < 15


def test_rows_to_rate_come_from_the_dataset(spark, sf001):
    drawn = training.choose_rows_to_rate(spark, sf001).toPandas()
    assert len(drawn) == 2000
    whole = duck(sf001).execute(training.ASSEMBLE_DATASET_SQL).df()
    have = Counter(map(tuple, whole.astype(object).where(whole.notna(), None).values))
    took = Counter(map(tuple, drawn.drop(columns="weight").astype(object).where(drawn.drop(columns="weight").notna(), None).values))
    assert not took - have


def check_growth(got, pairs):
    days = pairs.added_at.dt.date
    assert list(got.day) == sorted(set(days))
    for row in got.itertuples():
        before = pairs[days <= row.day]
        texts = before.src_en.dropna()
        assert (row.n_rows, row.total_rows) == ((days == row.day).sum(), len(before))
        assert abs(row.total_sentences - texts.nunique()) <= max(1, 0.05 * texts.nunique())
        lengths = texts.str.len()
        if len(lengths):
            assert (lengths < row.median_chars).mean() <= 0.52 and (lengths <= row.median_chars).mean() >= 0.48
        else:
            assert pd.isna(row.median_chars)
