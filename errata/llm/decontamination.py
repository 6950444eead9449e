"""Benchmark decontamination: find test items in training texts, copied or edited.

Every word trigram of a test item is a seed, so any copy that keeps three words
in a row shares one.  Where a seed occurs in a text, the words around it bound
the score that an alignment could reach.  If that is enough, Smith-Waterman
alignment of the words scores how much of the item is there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from errata.llm.words import Words, blocks
from errata.session import ship_package, work_dir

SEED_WORDS = 3
MATCH, MISMATCH, GAP = 1.0, -0.5, -0.5
#: Least alignment score, as a share of a full match of the item.
MIN_SCORE = 0.5
#: Half of a short item is a common phrase: a copy needs so many words, or this share of an item that has few.
MIN_WORDS, SHORT_SCORE = 7, 0.8
#: Items searched for in one pass; further ones take further passes over the texts.
ITEMS_PER_PASS = 20_000
#: Item words that are compared with the words around seeds at once.
BOUND_WORDS = 1_000_000


@dataclass
class Items:
    """Word hashes of test items and the trigrams that lead to them, sorted."""

    ids: list
    words: list[np.ndarray]
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray


def _trigrams(items: list) -> Items:
    w = Words([r.text for r in items], lower=True)
    words = [w.hashes[a:b] for a, b in zip(w.bounds[:-1], w.bounds[1:], strict=True)]
    n = np.maximum(np.diff(w.bounds) - SEED_WORDS + 1, 0)
    item = np.repeat(np.arange(len(items)), n)
    place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    grams = w.grams(SEED_WORDS)[w.bounds[item] + place] if n.sum() else np.zeros(0, np.uint64)
    order = np.argsort(grams, kind="stable")
    return Items([r.item_id for r in items], words, grams[order], item[order], place[order])


def _hits(grams: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Positions of ``grams`` that are among the sorted ``wanted``."""
    small = np.zeros(1 << 20, bool)
    small[(wanted & np.uint64(0xFFFFF)).astype(np.int64)] = True
    maybe = np.flatnonzero(small[(grams & np.uint64(0xFFFFF)).astype(np.int64)])
    at = np.minimum(np.searchsorted(wanted, grams[maybe]), len(wanted) - 1)
    return maybe[wanted[at] == grams[maybe]]


def align(item: np.ndarray, passage: np.ndarray) -> float:
    """Best Smith-Waterman score of two word sequences, as a share of a full match of ``item``."""
    slope = -GAP * np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1), 0.0
    for word in item:
        new = np.zeros_like(row)
        np.maximum(row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP, out=new[1:])
        np.maximum(new, 0, out=new)
        # A gap along the passage costs the same per word, so a running maximum covers all of them.
        row = np.maximum.accumulate(new + slope) - slope
        best = max(best, float(row.max()))
    return best / (MATCH * len(item)) if len(item) else 0.0


def _may_align(hashes: np.ndarray, items: list[np.ndarray], item: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Whether an alignment through a seed can reach :data:`MIN_SCORE`; ``begin`` is where the item would begin.

    An alignment that strays ``d`` words from the seed's diagonal has ``d`` gaps
    or more, and matches only item words that occur within ``d`` words of their place.
    """
    sizes = np.array([len(w) for w in items])[item]
    possible = np.zeros(len(item), bool)
    chunk = np.cumsum(sizes) // BOUND_WORDS
    for own in np.split(np.arange(len(item)), np.flatnonzero(np.diff(chunk)) + 1) if len(item) else ():
        size = sizes[own]
        first = np.cumsum(size) - size
        wanted = np.concatenate([items[i] for i in item[own]])
        place = np.repeat(begin[own] - first, size) + np.arange(len(wanted))
        near = np.zeros(len(wanted), bool)
        for d in range(int(size.max()) + 1):
            for at in (place - d, place + d):
                near |= (hashes[np.clip(at, 0, len(hashes) - 1)] == wanted)
            possible[own] |= MATCH * np.add.reduceat(near, first, dtype=np.int64) + GAP * d >= MIN_SCORE * MATCH * size
    return possible


def _search(words: Words, items: Items) -> Iterator[tuple[int, int, float, int, int]]:
    """(text, item, score, first word, last word) of each text and item that align well enough."""
    grams = words.grams(SEED_WORDS)
    at = _hits(grams, items.seeds) if len(grams) and len(items.seeds) else np.zeros(0, np.int64)
    text = np.searchsorted(words.bounds, at, side="right") - 1
    inside = at + SEED_WORDS <= words.bounds[text + 1]
    at, text = at[inside], text[inside]
    low, high = (np.searchsorted(items.seeds, grams[at], side=s) for s in ("left", "right"))
    n = high - low
    seed = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
    # Where the item would begin if nothing before the seed were added or left out.
    found = pd.DataFrame({"text": np.repeat(text, n), "item": items.item[seed],
                          "begin": np.repeat(at, n) - items.place[seed]}).drop_duplicates()
    found = found[_may_align(words.hashes, items.words, found["item"].to_numpy(), found["begin"].to_numpy())]
    for (d, i), begins in found.sort_values(["text", "item", "begin"]).groupby(["text", "item"], sort=False)["begin"]:
        item, starts = items.words[i], begins.to_numpy()
        # With more gaps than the item has words, no alignment scores enough.
        slack = len(item)
        best = (0.0, 0, 0)
        for run in np.split(starts, np.flatnonzero(np.diff(starts) > slack) + 1):
            a = max(words.bounds[d], run[0] - slack)
            b = min(words.bounds[d + 1], run[-1] + len(item) + slack)
            best = max(best, (align(item, words.hashes[a:b]), int(a - words.bounds[d]), int(b - words.bounds[d])))
        if best[0] >= max(MIN_SCORE, min(SHORT_SCORE, MIN_WORDS / len(item))):
            yield int(d), int(i), *best


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per text and test item found in it: doc_id, item_id, score, first_word, last_word.

    ``score`` is 1 for a full copy; the words are those of the passage that was
    aligned.  Case does not count.  Null and empty texts match nothing, nor do
    items of fewer than :data:`SEED_WORDS` words.  Repeated rows are found as
    often as they come.  Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    listed = benchmark.select(benchmark[item_col].alias("item_id"), benchmark[item_text_col].alias("text"))
    item_type = listed.schema["item_id"].dataType.simpleString()
    items, found = listed.toLocalIterator(), None
    while (part := list(islice(items, ITEMS_PER_PASS))) or found is None:
        one = _find_some(rows, part, item_type)
        found = one if found is None else found.unionAll(one)
    return found


def _find_some(rows: DataFrame, part: list, item_type: str) -> DataFrame:
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast(_trigrams(part))

    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        items = shared.value
        for batch in batches:
            texts = batch.tolist()
            found: list[list[dict]] = [[] for _ in texts]
            for a, b in blocks(texts):
                for d, i, *rest in _search(Words(texts[a:b], lower=True), items):
                    found[a + d].append(dict(zip(("item_id", "score", "first_word", "last_word"),
                                                 (items.ids[i], *rest), strict=True)))
            yield pd.Series(found)

    hits = F.pandas_udf(search, f"array<struct<item_id:{item_type},score:double,first_word:bigint,last_word:bigint>>")
    return rows.select("doc_id", F.explode(hits("text")).alias("hit")).select("doc_id", "hit.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id is not that of a text with a test item.

    Null and empty texts stay, and so does every row without an id, whatever
    its text holds.  Of repeated rows all go or all stay.
    """
    folder = f"{work_dir(docs.sparkSession, 'decontamination')}/ids"
    # Stored first: a small table of ids is joined without a shuffle of the texts.
    find_benchmark_items(docs, benchmark, id_col, text_col).where("doc_id IS NOT NULL") \
        .select(F.col("doc_id").alias("listed")).distinct().write.parquet(folder)
    listed = docs.sparkSession.read.parquet(folder)
    return docs.join(listed, docs[id_col] == listed["listed"], "left_anti")
