"""The choice of a held-out set, and the similarity join under it, against brute force."""

import itertools

import pytest

from errata.operators.heldout import select_heldout
from errata.operators.similar_sentences import similar_pairs, similar_pairs_within
from errata.plans.stages import StageStore
from errata.plans.training import select_heldout_set
from errata.session import work_dir
from tests.test_audits import WS, _shingles

PAIRS = "rid string, src_en string, mt_de string, target_err string"


def brute_groups(rows):
    """Size of each row's group, by comparing all distinct sentences."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    sets = {}
    for i, row in enumerate(rows):
        if row.rid is not None:
            parent[find(("row", i))] = find(("rid", row.rid))
        if row.src_en is not None and row.src_en.strip(WS):
            shingles = _shingles(row.src_en)
            sets[shingles] = True
            parent[find(("row", i))] = find(shingles)
    by_size = sorted(sets, key=len)
    for i, a in enumerate(by_size):
        for b in itertools.takewhile(lambda s: 9 * len(s) <= 10 * len(a), by_size[i + 1:]):
            if find(a) != find(b) and 10 * len(a & b) >= 9 * len(a | b):
                parent[find(a)] = find(b)
    roots = [find(("row", i)) for i in range(len(rows))]
    return roots, {r: roots.count(r) for r in set(roots)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_held_out_rows_are_whole_groups_with_balanced_labels(spark, data_root, scale):
    rows = select_heldout_set(spark, f"{data_root}/{scale}").collect()
    assert len(rows) == spark.read.parquet(f"{data_root}/{scale}/segments.parquet").count()
    roots, sizes = brute_groups(rows)
    most = max(20, len(rows) / 5000)
    bad = {g for g, r in zip(roots, rows) if r.rid is None or r.rid == "" or r.rid != r.rid.strip(WS)}
    sides, labels = {}, {}
    for group, row in zip(roots, rows):
        assert row.group_size == sizes[group]
        assert sides.setdefault(group, row.heldout) == row.heldout
        if group in bad or sizes[group] > most:
            assert not row.heldout
        else:
            labels.setdefault(row.target_err, []).append(row.heldout)
    checked = [held for held in labels.values() if len(held) >= 20 * most]
    assert checked and all(0.04 <= sum(held) / len(held) <= 0.06 for held in checked)


def test_ids_and_sentences_link_rows(spark):
    long = " ".join(f"word{i}" for i in range(40))
    rows = spark.createDataFrame([
        ("1", long, "a", "NOT"), ("2", long.upper() + " end", "b", "NUM"), ("2", "Short one.", "c", None),
        ("3", None, "d", "NOT"), ("3", " ", "e", "NOT"), (None, None, "f", "NOT"), (None, "", "g", "NOT"),
        ("4", "Alone here.", "h", "NOT")], PAIRS)
    out = select_heldout(rows, StageStore(spark, work_dir(spark, "test"))).collect()
    assert {r.mt_de: r.group_size for r in out} == {"a": 3, "b": 3, "c": 3, "d": 2, "e": 2, "f": 1, "g": 1, "h": 1}
    empty = select_heldout(rows.limit(0), StageStore(spark, work_dir(spark, "test")))
    assert empty.count() == 0


@pytest.mark.parametrize("common", [0, 3, 200])
def test_similar_pairs_match_brute_force_whatever_counts_as_common(spark, common):
    base = [f"w{i}" for i in range(24)]
    texts = [base[:n] + [f"end{e}"] for n in (0, 1, 2, 3, 8, 21, 22, 23) for e in range(4)] + [base, base[1:], base[2:]]
    sets = {" ".join(t): _shingles(" ".join(t)) for t in texts}
    table = spark.createDataFrame([(s, sorted(sh)) for s, sh in sets.items()], "_sig string, _sh array<string>")
    for num in (5, 9):
        want = {(a, b) for a in sets for b in sets if 10 * len(sets[a] & sets[b]) >= num * len(sets[a] | sets[b])}
        got = similar_pairs(table, table, num, 10, common).select("_l", "_r").collect()
        assert {tuple(r) for r in got} == want and len(got) == len(want)
        within = similar_pairs_within(table, num, 10, common).select("_l", "_r").collect()
        assert sorted(map(tuple, within)) == sorted(p for p in want if p[0] < p[1])
