"""Periodic runs of words: stretches of a text that repeat one sequence of words over and over.

Suffixes of the word sequence fall into classes that share a prefix.  Going
through the common prefixes of neighbours in the suffix array from the longest
to the shortest, union-find joins these classes, and each class keeps its
positions in order.  Two positions that become neighbours in their class while
their distance is no more than the common prefix start a run whose period is
that distance, and every run starts that way once.

Only words of five-word sequences that occur again in the same text can be part of a run of
the lengths looked for, so the suffix array covers just those.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from errata.llm.words import Words, blocks, combine, mix
from errata.session import ship_package

#: Least number of words of a run, and of repeats of its period.
MIN_WORDS, MIN_REPEATS = 6, 4
#: The common prefix of a run's first two repeats is its length less the period, so at least this.
SEED_WORDS = min(max(MIN_WORDS, MIN_REPEATS * q) - q for q in range(1, MIN_WORDS + 1))

Run = tuple[int, int, int]


def suffixes(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of their suffixes, and the common prefix of each suffix with the one before.

    ``letters`` ends with one that occurs nowhere else.  Prefix doubling ranks
    suffixes by 1, 2, 4 ... letters; the ranks of every step then give the
    common prefixes in as many steps.
    """
    n = len(letters)
    order = np.argsort(letters, kind="stable")
    new = np.concatenate(([True], letters[order[1:]] != letters[order[:-1]]))
    rank = np.empty(n + 1, np.int32)
    rank[n] = -1
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    ranks = [rank]
    unsorted = np.flatnonzero(~(new & np.append(new[1:], True)))
    while len(unsorted):
        rank, h = ranks[-1].copy(), 1 << len(ranks) - 1
        starts = order[unsorted]
        group, after = rank[starts].astype(np.int64), rank[np.minimum(starts + h, n)]
        again = np.argsort(group * (n + 1) + after)
        starts, group, after = starts[again], group[again], after[again]
        order[unsorted] = starts
        new = np.concatenate(([True], (group[1:] != group[:-1]) | (after[1:] != after[:-1])))
        rank[starts] = unsorted[new][np.cumsum(new) - 1]
        ranks.append(rank)
        unsorted = unsorted[~(new & np.append(new[1:], True))]
    common = np.zeros(n, np.int64)
    before, after = order[:-1].copy(), order[1:].copy()
    for step in reversed(range(len(ranks))):
        same = (ranks[step][before] == ranks[step][after]).astype(np.int64) << step
        common[1:] += same
        before += same
        after += same
    return order, common


def _seeds(letters: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(start, length, period) of every run of ``letters``."""
    order, common = suffixes(letters)
    places, words = order.tolist(), letters.tolist()
    links = np.flatnonzero(common >= SEED_WORDS)
    links = links[np.argsort(-common[links], kind="stable")]
    parent: dict[int, int] = {}
    members: dict[int, list[int]] = {}

    def root(place: int) -> int:
        while (above := parent.get(place, place)) != place:
            parent[place] = place = parent.get(above, above)
        return place

    def run(first: int, second: int, prefix: int) -> bool:
        period = second - first
        # A run that could begin one word earlier is found there.
        return (prefix + period >= max(MIN_WORDS, MIN_REPEATS * period)
                and (not first or words[first - 1] != words[second - 1]))

    for link, prefix in zip(links.tolist(), common[links].tolist(), strict=True):
        small, large = root(link - 1), root(link)
        a, b = members.pop(small, None) or [places[small]], members.pop(large, None) or [places[large]]
        if len(a) > len(b):
            small, large, a, b = large, small, b, a
        last = None
        for i, position in enumerate(a):
            at = bisect_left(b, position)
            if at and b[at - 1] != last and run(b[at - 1], position, prefix):
                yield b[at - 1], prefix + position - b[at - 1], position - b[at - 1]
            if at < len(b) and (i + 1 == len(a) or a[i + 1] > b[at]) and run(position, b[at], prefix):
                yield position, prefix + b[at] - position, b[at] - position
            b.insert(at, position)
            last = position
        parent[small] = large
        members[large] = b


def find_runs(words: Words) -> list[list[Run]]:
    """For each text, its runs (start, length, period) by start, then period; starts are word numbers."""
    texts = len(words.bounds) - 1
    found: list[list[Run]] = [[] for _ in range(texts)]
    if len(words.hashes) < MIN_WORDS:
        return found
    text = np.repeat(np.arange(texts), np.diff(words.bounds))
    # Equal words of two texts differ, so nothing matches across texts.
    own = mix(words.hashes ^ mix(text.astype(np.uint64) + np.uint64(1)))
    n = len(own) - SEED_WORDS + 1
    grams = combine([own[i:i + n] for i in range(SEED_WORDS)])
    slot = (grams >> np.uint64(43)).astype(np.int64)
    maybe = np.flatnonzero(np.bincount(slot, minlength=1 << 21)[slot] > 1)
    _, which, count = np.unique(grams[maybe], return_inverse=True, return_counts=True)
    again = maybe[count[which] > 1]
    if not len(again):
        return found
    inside = np.zeros(len(own), bool)
    for i in range(SEED_WORDS):
        inside[again + i] = True
    kept = np.flatnonzero(inside)
    # Each stretch of kept words ends with a letter of its own.
    ends = np.append(np.flatnonzero(np.diff(kept) > 1), len(kept) - 1)
    places = np.arange(len(kept))
    places[ends[0] + 1:] += np.repeat(np.arange(1, len(ends)), np.diff(ends))
    letters = np.empty(len(kept) + len(ends), np.int64)
    known, letters[places] = np.unique(own[kept], return_inverse=True)
    letters[places[ends] + 1] = len(known) + np.arange(len(ends))
    word = np.zeros(len(letters), np.int64)
    word[places] = kept
    for start, length, period in _seeds(letters):
        first = word[start]
        found[text[first]].append((int(first - words.bounds[text[first]]), length, period))
    for runs in found:
        runs.sort(key=lambda r: (r[0], r[2]))
    return found


def collapse(words: list[bytes], runs: list[Run]) -> bytes:
    """The words joined by spaces, without those that a run has after its first period."""
    if runs:
        drop = np.zeros(len(words), bool)
        for start, length, period in runs:
            drop[start + period:start + length] = True
        words = [words[i] for i in np.flatnonzero(~drop)]
    return b" ".join(words)


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (doc_id, runs, collapsed) per row of ``docs``.

    Words are separated by spaces, tabs and line ends.  A run is a stretch of
    at least :data:`MIN_WORDS` words and :data:`MIN_REPEATS` repeats of its
    smallest period that neighbouring words don't continue.  ``runs`` lists
    start, length and period in words; ``collapsed`` is the text with single
    spaces and one period of each run.  A null text or one without words has
    no runs and an empty ``collapsed``.  Rows are independent, so repeated
    rows and ids stay as they are, and other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, rows = batch.tolist(), []
            for a, b in blocks(texts):
                for text, runs in zip(texts[a:b], find_runs(Words(texts[a:b])), strict=True):
                    kept = collapse((text or "").encode("utf-8", "surrogatepass").split(), runs)
                    rows.append(([{"start": s, "length": n, "period": p} for s, n, p in runs], kept.decode("utf-8", "replace")))
            yield pd.DataFrame(rows, columns=["runs", "collapsed"])

    found = F.pandas_udf(search, "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string").asNondeterministic()
    return docs.select(docs[id_col].alias("doc_id"), found(docs[text_col]).alias("r")).select("doc_id", "r.*")
