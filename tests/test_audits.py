import re

import pandas as pd
import pytest

from errata.plans import audits as au
from errata.plans import training as tr
from tests.oracle import assert_same, duck

CASES = [
    ("label_distribution", au.label_distribution, au.LABEL_DISTRIBUTION_SQL),
    ("missing_counts", au.missing_counts, au.MISSING_COUNTS_SQL),
    ("table_shape", au.table_shape, au.TABLE_SHAPE_SQL),
    ("duplicate_rids", au.duplicate_rids, au.DUPLICATE_RIDS_SQL),
    ("rid_padding_conflicts", au.rid_padding_conflicts, au.RID_PADDING_CONFLICTS_SQL),
    ("validate_segments", au.validate_segments, au.VALIDATE_SEGMENTS_SQL),
    ("preview_rows", au.preview_rows, au.PREVIEW_ROWS_SQL),
    ("cap_rows", au.cap_rows, au.CAP_ROWS_SQL),
    ("frequent_sentences", au.frequent_sentences, au.FREQUENT_SENTENCES_SQL),
    ("source_page_concentration", au.source_page_concentration, au.SOURCE_PAGE_CONCENTRATION_SQL),
    ("sentence_length_profile", au.sentence_length_profile, au.SENTENCE_LENGTH_PROFILE_SQL),
]

WS = "".join(chr(i) for i in range(0x110000) if chr(i).isspace())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, scale, name, job, sql):
    data_dir = f"{data_root}/{scale}"
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_cap_rows_zero_keeps_everything(spark, sf001):
    assert au.cap_rows(spark, sf001, 0).count() == pd.read_parquet(f"{sf001}/segments.parquet").shape[0]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, data_root, scale):
    seg = pd.read_parquet(f"{data_root}/{scale}/segments.parquet")
    exact = {}
    for label, src in zip(seg.target_err, seg.src_en):
        key = label if isinstance(label, str) else None
        exact.setdefault(key, set())
        if isinstance(src, str):
            exact[key].add(src)
    for row in au.approx_distinct_sentences(spark, f"{data_root}/{scale}").collect():
        want = len(exact[row.target_err])
        assert abs(row.approx_distinct - want) <= 0.05 * want + 1e-9


def _within_rank(values: pd.Series, value, q) -> bool:
    n = len(values)
    lo, hi = (values < value).sum(), (values <= value).sum()
    return lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_length_quantiles_within_rank_bound(spark, sf001):
    seg = pd.read_parquet(f"{sf001}/segments.parquet").dropna(subset=["src_en", "mt_de"])
    for row in au.approx_length_quantiles(spark, sf001).collect():
        g = seg[seg.target_err == row.target_err] if row.target_err is not None else seg[seg.target_err.isna()]
        assert len(g) == row.n
        assert _within_rank(g.src_en.str.len(), row.p50_src, 0.5)
        assert _within_rank(g.src_en.str.len(), row.p99_src, 0.99)
        assert _within_rank(g.mt_de.str.len(), row.p50_mt, 0.5)
        assert _within_rank(g.mt_de.str.len(), row.p99_mt, 0.99)


def _shingles(text: str) -> frozenset:
    words = [w for w in re.split(f"[{re.escape(WS)}]+", text.lower()) if w]
    if len(words) < 3:
        return frozenset([" ".join(words)])
    return frozenset(" ".join(words[i:i + 3]) for i in range(len(words) - 2))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_near_duplicates_match_brute_force(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    b = tr.LogBuild(spark, data_dir)
    train = b.train.toPandas()
    held = b.heldout.toPandas()
    held_sets = {_shingles(s) for s in held.src_en.dropna()}
    got = au.near_duplicate_leakage(spark, data_dir).toPandas()
    train = train[train.src_en.notna()]
    assert len(got) == len(train)
    best = {}
    for s in set(train.src_en):
        a = _shingles(s)
        best[s] = max((len(a & h) / len(a | h) for h in held_sets), default=0.0)
    for row in got.itertuples():
        j = best[row.src_en]
        if j >= 0.9:
            assert row.near_dup, (row.src_en, j)
        elif j < 0.7:
            assert not row.near_dup, (row.src_en, j)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_near_duplicate_pairs_match_brute_force(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    b = tr.LogBuild(spark, data_dir)
    train = b.train.toPandas()
    held = b.heldout.toPandas()
    train, held = train[train.src_en.notna()], held[held.src_en.notna()]

    def sig(s):
        return " ".join(w for w in re.split(f"[{re.escape(WS)}]+", s.lower()) if w)

    tsig = train.src_en.map(sig).value_counts()
    hsig = held.src_en.map(sig).value_counts()
    want = set()
    for a, na in tsig.items():
        sa = _shingles(a)
        matches = []
        for h, nh in hsig.items():
            sh = _shingles(h)
            j = len(sa & sh) / len(sa | sh)
            if j >= 0.9:
                matches.append((j, h, nh))
        if matches:
            j, h, nh = max(matches, key=lambda m: (m[0], m[1].encode()))
            want.add((a, h, round(j, 9), na, nh, len(matches)))
    got = au.near_duplicate_pairs(spark, data_dir).toPandas()
    have = {(sig(r.train_src), sig(r.heldout_src), round(r.similarity, 9), r.train_rows, r.heldout_rows, r.n_matches)
            for r in got.itertuples()}
    assert have == want
    assert len(got) == len(want)


def test_ids_with_a_line_end_are_bad(spark):
    from errata.functions.text import ascii_digits
    rows = spark.createDataFrame([("123",), ("123\n",), ("12a",)], "rid string")
    assert [r[0] for r in rows.select(ascii_digits("rid")).collect()] == [True, False, False]
