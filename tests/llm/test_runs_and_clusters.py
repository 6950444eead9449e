"""Periodic runs and vector clusters against brute force on small made-up rows."""

import hashlib
import random

import numpy as np

from errata.llm import centroids, periodic_runs, queries
from errata.llm.words import Words


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every stretch with a period that no neighbour continues, under its smallest period."""
    found = {}
    for q in range(1, len(words) // periodic_runs.MIN_REPEATS + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                length = i - start + q
                if i > start and length >= max(periodic_runs.MIN_WORDS, periodic_runs.MIN_REPEATS * q):
                    found.setdefault((start, length), q)
                start = i + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def random_text(draw: random.Random) -> str:
    words = []
    while len(words) < draw.randrange(90):
        piece = draw.choices("abcdef"[:draw.randrange(1, 7)], k=draw.randrange(1, 6))
        words += piece * (draw.randrange(1, 9) if draw.random() < 0.4 else 1)
    return " ".join(words)


def test_runs_are_those_of_brute_force():
    draw = random.Random(1)
    texts = [random_text(draw) for _ in range(2000)]
    assert periodic_runs.find_runs(Words(texts)) == [all_runs(t.split()) for t in texts]


def test_run_digests_state_the_longest_run(spark):
    draw = random.Random(2)
    texts = [random_text(draw) for _ in range(60)] + ["x y " * 4 + "- " + "a\tb\n" * 4, "", None, " \n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in queries.run_digests(docs).collect():
        words = (texts[row.doc_id] or "").split()
        runs = all_runs(words)
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None,) * 3
        repeated = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert tuple(row)[1:] == (
            len(runs), start, length, period, 1000 * length // period if runs else None,
            digest("".join(f"{s},{n},{q}\n" for s, n, q in runs)),
            digest(" ".join(w for i, w in enumerate(words) if i not in repeated)))


def test_odd_texts_collapse(spark, odd):
    found = periodic_runs.collapse_runs(odd)
    assert found.count() == odd.count() and found.where("runs IS NULL OR collapsed IS NULL").isEmpty()
    # Made-up text that repeats five words 3,000 times.
    assert found.where("collapsed = 'long text of many words'").count() == 1
    assert periodic_runs.collapse_runs(odd.limit(0)).isEmpty()


def test_clusters_are_those_of_plain_distances(spark):
    draw = np.random.RandomState(5)
    vectors = (draw.randn(300, 4) + 3 * draw.randint(0, 3, (300, 1))).round(2).tolist()
    unusable = [None, [1.0, 2.0], [1.0, None, 0.0, 0.0], [float("nan")] * 4, [float("inf")] * 4]
    rows = [(2**53 + i, v, "x", 7) for i, v in enumerate([*vectors, vectors[0], *unusable])] + [(None, vectors[1], "x", 7)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, id string, cluster int").repartition(5)
    found = centroids.cluster_vectors(df, clusters=5, rounds=4, dimensions=4, scale=100).collect()

    usable = [(r[0], np.floor(np.array(r[1]) * 100).astype(int)) for r in [*rows[:301], rows[-1]]]
    named = sorted(usable, key=lambda r: hashlib.sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest())
    centres, points = np.array([v for _, v in named[:5]]), np.array([v for _, v in usable])
    for step in range(5):
        away = ((points[:, None] - centres) ** 2).sum(axis=2)
        nearest = away.argmin(axis=1)
        if step < 4:
            centres = np.array([points[nearest == k].sum(axis=0) // (nearest == k).sum() if (nearest == k).any() else c
                                for k, c in enumerate(centres)])
    least = away.min(axis=1)
    want = {(i, k, d, least[nearest == k].sum(), least.sum(), tuple(centres[k]))
            for (i, _), k, d in zip(usable, nearest, least, strict=True)}
    assert len(found) == len(usable) and {(*r[:5], tuple(r.centroid)) for r in found} == want
    assert centroids.cluster_vectors(df.limit(0), dimensions=4).isEmpty()
    assert centroids.cluster_vectors(df.where("vec_id = 9007199254740992"), dimensions=4).first().distance == 0
