"""Near duplicates and repeated passages against brute force."""

import random
import re

import pytest

from errata.llm import id_filter, near_duplicates, repeated_passages
from errata.operators.components import connected_components
from errata.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from errata.llm.repeated_passages import PASSAGE, remove_repeats, repeated_places
from errata.session import work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def groups_by_brute_force(texts: dict, size: int, percent: int) -> dict:
    sets = {}
    for i, text in texts.items():
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[i] = {tuple(words[j:j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[b] > group[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[b], changed = group[a], True
    return {i: (len(sets[i]), group[i]) for i in sets}


def copies(n: int, edits: int) -> dict:
    """Texts of which most are copies of a few, with up to ``edits`` other words."""
    draw = random.Random(n)
    bases = [[f"w{draw.randrange(500)}" for _ in range(80)] for _ in range(4)]
    out = {}
    for i in range(n):
        words = list(bases[min(draw.randrange(8), 3)])
        for _ in range(draw.randrange(edits + 1)):
            words[draw.randrange(80)] = f"e{draw.randrange(10**6)}"
        out[i + 1] = " ".join(words)
    return out


def found(df) -> dict:
    rows = df.collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in rows}


@pytest.mark.parametrize("small_nodes", [False, True])
def test_groups_match_brute_force(spark, monkeypatch, small_nodes):
    if small_nodes:  # all nodes of copies are dense
        monkeypatch.setattr(near_duplicates, "NODE_DOCS", 8)
        monkeypatch.setattr(near_duplicates, "SHARED_DOCS", 2)
        monkeypatch.setattr(near_duplicates, "DEPTH", 2)
    texts = copies(90, 4)
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    assert found(near_duplicate_groups(docs, 3, 85)) == groups_by_brute_force(texts, 3, 85)


def test_close_copies_do_not_hide_a_farther_one(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_SHINGLES", 150)  # three texts are too many for one comparison
    draw = random.Random(8)
    texts = {}
    for i in range(0, 900, 3):
        words = [f"w{draw.randrange(10**6)}" for _ in range(82)]
        texts[i], texts[i + 1] = " ".join(words), " ".join([*words[:-1], "end"])
        texts[i + 2] = " ".join([*words[:-8], *[f"e{k}" for k in range(8)]])
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    assert {i: c for i, (_, c) in found(near_duplicate_groups(docs, 3, 80)).items()} == {i: i - i % 3 for i in texts}


def test_odd_documents(spark, odd):
    rows = near_duplicate_groups(odd, 3, 85).collect()
    assert len(rows) == odd.count()
    by_id = {r.doc_id: r for r in rows}
    first = 2**53 + 7
    assert by_id[first + 1].component_id == first and not by_id[first + 1].kept
    assert by_id[first - 5].n_shingles == 0 and by_id[first - 5].kept
    kept = drop_near_duplicates(odd, 3, 85)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == sorted({r.doc_id or 0 for r in rows if r.kept})
    assert near_duplicate_groups(odd.limit(0)).count() == 0


def test_listed_ids_are_dropped_whatever_the_bitmap_holds(spark, monkeypatch):
    rows = spark.createDataFrame([(i if i else None, "text", 0) for i in range(300)] * 2, "id int, text string, listed int")
    listed = spark.createDataFrame([(i,) for i in range(0, 400, 7)], "listed bigint")
    for bits in (64, 1 << 10, 1 << 24):
        monkeypatch.setattr(id_filter, "BITS", bits)
        left = sorted(r.id or 0 for r in id_filter.not_listed(rows, "id", listed).collect())
        assert left == sorted([i for i in range(300) if i % 7 or not i] * 2)


def test_components_of_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 150), (None, 3)]
    out = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"), work_dir(spark, "test"))
    got = {r.id: r.component for r in out.collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in [*range(100, 160), 200]}}


def without_repeats(texts: list) -> list:
    data = [(t or "").encode() for t in texts]
    starts = [(d, i) for d, b in enumerate(data) for i in range(len(b) - PASSAGE + 1)]
    count = {}
    for d, i in starts:
        count[data[d][i:i + PASSAGE]] = count.get(data[d][i:i + PASSAGE], 0) + 1
    gone = [set() for _ in data]
    for d, i in starts:
        if count[data[d][i:i + PASSAGE]] > 1:
            gone[d].update(range(i, i + PASSAGE))
    return [bytes(c for i, c in enumerate(b) if i not in gone[d]) for d, b in enumerate(data)]


def test_repeats_match_brute_force(spark, odd):
    draw = random.Random(3)
    prose = lambda n: "".join(draw.choice("abcdé \n") for _ in range(n))
    shared = [prose(k) for k in (180, 200, 230, 700)]
    texts = [prose(draw.randrange(300)) + draw.choice(shared) + prose(draw.randrange(300)) for _ in range(40)]
    texts += ["ab" * 150, "z" * 199, "y" * 201, "q" * 3000, *[r.text for r in odd.collect() if len(r.text or "") < 5000]]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, row int")
    got = {r.doc_id: r for r in remove_repeats(docs.repartition(5)).collect()}
    want = without_repeats(texts)
    assert [bytes(got[i].kept) for i in range(len(texts))] == want
    assert all(r.n_removed == r.n_bytes - len(r.kept) for r in got.values())
    assert remove_repeats(odd).count() == odd.count() and remove_repeats(odd.limit(0)).count() == 0


def test_a_common_footer_fills_no_shard_alone(spark):
    draw = random.Random(12)
    words = ["".join(draw.choices("abcdefghijklmnop", k=7)) for _ in range(3000)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    footer = prose(45)
    texts = [f"{prose(60)} {footer} {prose(20)}" for _ in range(3000)] + [f"{prose(30)} {footer}"] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "row bigint, text string")
    common = repeated_passages.common_keys(docs, len(texts))
    data = [t.encode() for t in texts]
    largest = []
    for keys in (repeated_passages.NO_KEYS, common):
        found = repeated_passages._cut_block(data, list(range(len(data))), 50, keys)
        size = found[found.shard >= 0].data.map(len).groupby(found.shard).sum()
        largest.append(size.max() / size.median())
    assert largest[0] > 2 > 1.3 > largest[1]
    rows = {r.doc_id: r.n_removed for r in remove_repeats(docs.withColumnRenamed("row", "doc_id")).collect()}
    assert min(rows.values()) >= len(footer) and rows[3000] == rows[3001] == len(texts[3000])


def test_arrays_of_one_shard_are_merged():
    draw = random.Random(5)
    contents = sorted({bytes(draw.choice(b"ab") for _ in range(draw.randrange(5))) + s + bytes([i])
                       for i in range(20) for s in [bytes([65 + i % 7]) * 3 + b"passage " * 40]})
    whole, parts = repeated_places(contents), repeated_places(contents, array_bytes=900)
    assert [p.tolist() for p in whole] == [p.tolist() for p in parts] and any(len(p) for p in whole)
