"""Exact removal of passages that occur more than once, by sharded suffix arrays.

A passage of :data:`PASSAGE` bytes belongs to the shard of its smallest 16-byte
hash, so equal passages of all documents meet in one shard.  Hashes of strings
that very many documents share, such as those of a common footer, count as the
largest: a passage that has any other text goes by that, and the rest is the
same in all these documents.  Neighbouring
passages mostly share that hash and travel as one stretch of text.  Stretches
that are equal throughout are found at once, in a batch before the shuffle and
in the shard after it; the rest goes into suffix arrays, in which neighbours
with a common prefix of a passage's length are repeats.  A shard that is too
large for one suffix array has several, merged by binary search.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from errata.llm.suffix_array import byte_words, common_prefixes, find_strings, suffix_array
from errata.llm.words import blocks, mix
from errata.session import ship_package

PASSAGE = 200
KEY = 16
#: Passages that share one hash, at most, in one stretch; longer runs are cut.
STRETCH = 1024
#: Start of a stretch whose places are known repeats already.
KNOWN = -1
#: Documents in which common strings are looked for, and how many of these share a common one.
SAMPLE_DOCS, COMMON_DOCS = 5000, 10
#: Bytes of stretches per shard, and of text in one suffix array.
SHARD_BYTES, ARRAY_BYTES = 8_000_000, 3_000_000


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every window of ``width`` values."""
    n = len(values) - width + 1
    padded = np.concatenate((values, np.repeat(values[-1:], -len(values) % width))).reshape(-1, width)
    ahead = pick.accumulate(padded, axis=1).ravel()
    behind = pick.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(behind[:n], ahead[width - 1:width - 1 + n])


def _keys(buffer: np.ndarray) -> np.ndarray:
    """A 63-bit hash of the :data:`KEY` bytes from each position on."""
    words = byte_words(buffer)
    n = max(0, len(words) - KEY + 1)
    return mix(words[:n] ^ (words[8:8 + n] * np.uint64(0x9E3779B97F4A7C15))) >> np.uint64(1)


class CommonKeys:
    """Hashes that come after all others when the smallest of a passage is chosen."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.sort(keys)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.keys & np.uint64(0xFFFFF)).astype(np.int64)] = True

    def last(self, keys: np.ndarray) -> np.ndarray:
        if len(self.keys):
            at = np.flatnonzero(self.maybe[(keys & np.uint64(0xFFFFF)).astype(np.int64)])
            place = np.minimum(np.searchsorted(self.keys, keys[at]), len(self.keys) - 1)
            keys[at[self.keys[place] == keys[at]]] |= np.uint64(1 << 63)
        return keys


NO_KEYS = CommonKeys(np.zeros(0, np.uint64))


def common_keys(rows: DataFrame, number: int) -> CommonKeys:
    """Hashes that several of some :data:`SAMPLE_DOCS` among ``number`` rows share; they only decide where passages meet."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [np.unique(_keys(np.frombuffer((t or "").encode("utf-8", "surrogatepass"), np.uint8))) for t in batch.text]
            keys, n = np.unique(np.concatenate(own), return_counts=True) if own else (np.zeros(0, np.uint64),) * 2
            yield pd.DataFrame({"key": keys[n > 2].astype(np.int64), "n": n[n > 2]})

    sample = rows.where(F.pmod("row", F.lit(max(1, number // SAMPLE_DOCS))) == 0).select("text").limit(2 * SAMPLE_DOCS)
    found = sample.repartition(4).mapInPandas(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")) \
        .where(F.col("n") >= COMMON_DOCS).select("key").collect()
    return CommonKeys(np.array([r.key for r in found], np.int64).astype(np.uint64))


def stretches(texts: list[bytes], common: CommonKeys = NO_KEYS) -> tuple[np.ndarray, ...]:
    """Stretches of passages with one smallest hash: text, start, passages, hash, and whether it may repeat itself."""
    buffer = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    base = np.cumsum(sizes) - sizes
    if not len(buffer) or sizes.max() < PASSAGE:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    keys = common.last(_keys(buffer))
    width = PASSAGE - KEY + 1
    least = _slide(keys, width, np.minimum)
    n = np.maximum(sizes - PASSAGE + 1, 0)
    owner = np.repeat(np.arange(len(texts)), n)
    inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    value = least[base[owner] + inside]
    new = np.concatenate(([True], (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])))
    first = np.flatnonzero(new)
    run = np.diff(np.append(first, len(new)))
    pieces = -(-run // STRETCH)
    begin = np.repeat(first, pieces) + STRETCH * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    count = np.minimum(np.repeat(first + run, pieces) - begin, STRETCH)
    text, start, value = owner[begin], inside[begin], value[begin]
    # Only keys that are the smallest of some window can be a stretch's own.
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(_slide(np.concatenate((edge, least, edge)), width, np.maximum) == keys)
    low, high = (np.searchsorted(chosen, base[text] + start + more) for more in (0, count + width - 1))
    number = high - low
    each = np.repeat(np.arange(len(low)), number)
    at = np.repeat(low - np.cumsum(number) + number, number) + np.arange(number.sum())
    again = np.bincount(each, keys[chosen[at]] == value[each], len(low)) > 1
    return text, start, count, value, again


def _pack(contents: list[bytes], hashes: list, again: list, rows: list, starts: list) -> bytes:
    columns = [np.array(x, kind).tobytes() for x, kind in (
        ([len(c) for c in contents], "<u4"), (hashes, "<u4"), (again, "u1"), (rows, "<i8"), (starts, "<i4"))]
    head = np.array([len(contents)], "<u4").tobytes()
    return zstandard.ZstdCompressor(level=3).compress(head + b"".join(columns) + b"".join(contents))


def _unpack(blob: bytes) -> Iterator[tuple[bytes, int, bool, int, int]]:
    data = zstandard.ZstdDecompressor().decompress(blob)
    n, at = int(np.frombuffer(data, "<u4", 1)[0]), 4
    columns = []
    for kind in ("<u4", "<u4", "u1", "<i8", "<i4"):
        columns.append(np.frombuffer(data, kind, n, at).tolist())
        at += n * np.dtype(kind).itemsize
    for size, value, again, row, start in zip(*columns, strict=True):
        yield data[at:at + size], value, bool(again), row, start
        at += size


def repeated_places(contents: list[bytes], array_bytes: int = ARRAY_BYTES) -> list[np.ndarray]:
    """Per distinct content, the starts of its passages that occur again, in it or in another one."""
    parts, size = [[]], 0
    for i, content in enumerate(contents):
        if size and size + len(content) > array_bytes:
            parts.append([])
            size = 0
        parts[-1].append(i)
        size += len(content)
    found: list[np.ndarray] = [np.zeros(0, np.int64)] * len(contents)
    built = []
    for part in parts:
        data = np.frombuffer(b"".join(contents[i] for i in part), np.uint8)
        sizes = np.array([len(contents[i]) for i in part], np.int64)
        ends = np.cumsum(sizes)
        order, rank = suffix_array(data)
        # Suffixes with a common passage stand together; those that run over a content's end don't count.
        group = np.cumsum(common_prefixes(data, order, rank, PASSAGE) < PASSAGE) - 1
        whole = (np.repeat(ends, sizes) - np.arange(len(data)) >= PASSAGE)[order]
        number = np.bincount(group[whole], minlength=group[-1] + 1)
        order, group = order[whole], group[whole]
        heads = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
        words = byte_words(data)
        repeated = number > 1
        for other in built if len(parts) > 1 else ():
            place = find_strings(other[0], other[1], words, order[heads], PASSAGE)
            hit = place >= 0
            repeated[group[heads[hit]]] = True
            other[3][other[2][place[hit]]] = True
        built.append((words, order, group, repeated, part, ends, sizes))
    for _, order, group, repeated, part, ends, sizes in built:
        at = np.sort(order[repeated[group]])
        which = np.searchsorted(ends, at, side="right")
        cuts = np.searchsorted(which, np.arange(len(part) + 1))
        for k, i in enumerate(part):
            found[i] = at[cuts[k]:cuts[k + 1]] - (ends[k] - sizes[k])
    return found


def _spans(starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bytes that the passages at ``starts`` cover."""
    if len(starts):
        breaks = np.flatnonzero(np.diff(starts) > PASSAGE)
        yield from zip(starts[np.concatenate(([0], breaks + 1))].tolist(),
                       (starts[np.append(breaks, len(starts) - 1)] + PASSAGE).tolist(), strict=True)


def _search_shard(blobs: Iterator[bytes], array_bytes: int) -> Iterator[tuple[int, int, int]]:
    """(row, begin, end) of the repeated bytes of all stretches of a shard."""
    places: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
    same_hash: dict[int, set[bytes]] = defaultdict(set)
    own = set()
    for blob in blobs:
        for content, value, again, row, start in _unpack(blob):
            places[content].append((row, start))
            same_hash[value].add(content)
            if again:
                own.add(content)
    open_contents = []
    for contents in same_hash.values():
        if len(contents) > 1 or not own.isdisjoint(contents):
            open_contents += contents
    # Whatever the order of the batches, equal shards give equal suffix arrays.
    open_contents.sort()
    for content, starts in zip(open_contents, repeated_places(open_contents, array_bytes) if open_contents else [],
                               strict=True):
        if len(places[content]) == 1:
            (row, start), = places[content]
            if start >= 0:
                yield from ((row, start + a, start + b) for a, b in _spans(starts))
    for content, owners in places.items():
        if len(owners) > 1:
            yield from ((row, start, start + len(content)) for row, start in owners if start >= 0)


def find_repeats(rows: DataFrame, shards: int, array_bytes: int = ARRAY_BYTES, common: CommonKeys = NO_KEYS) -> DataFrame:
    """(row, begin, end): the repeated bytes of ``rows`` (row, text)."""
    shared = rows.sparkSession.sparkContext.broadcast(common)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, names = batch.text.tolist(), batch.row.tolist()
            for a, b in blocks(texts):
                yield _cut_block([(t or "").encode("utf-8", "surrogatepass") for t in texts[a:b]], names[a:b], shards,
                                 shared.value)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = (r for batch in batches for r in zip(batch.shard, batch.data, batch.row, batch.begin, batch.end, strict=True))
        for shard, part in groupby(parts, key=lambda r: r[0]):
            found = [r[2:] for r in part] if shard < 0 else _search_shard((r[1] for r in part), array_bytes)
            yield pd.DataFrame(found, columns=["row", "begin", "end"])

    return rows.mapInPandas(cut, "shard bigint, data binary, row bigint, begin bigint, end bigint") \
        .repartition("shard").sortWithinPartitions("shard").mapInPandas(search, "row bigint, begin bigint, end bigint")


def _cut_block(texts: list[bytes], names: list[int], shards: int, common: CommonKeys) -> pd.DataFrame:
    """Stretches by shard, each content once; those found twice here are known repeats and need no search."""
    seen: dict[bytes, list] = {}
    known = []
    for d, start, count, value, again in zip(*(x.tolist() for x in stretches(texts, common)), strict=True):
        content = texts[d][start:start + count + PASSAGE - 1]
        first = seen.setdefault(content, [value, again, names[d], None])
        if first[3] is None:
            first[3] = start
            continue
        if first[3] >= 0:
            known.append((first[2], first[3], first[3] + len(content)))
            first[3] = KNOWN
        known.append((names[d], start, start + len(content)))
    by_shard: dict[int, list] = defaultdict(list)
    for content, (value, again, row, start) in seen.items():
        by_shard[value % shards].append((content, value >> 32, again, row, start))
    # No nulls: they would turn the row keys into floating-point numbers.
    out = [(shard, _pack(*zip(*found, strict=True)), 0, 0, 0) for shard, found in by_shard.items()]
    out += [(-1 - row % shards, b"", row, begin, end) for row, begin, end in known]
    return pd.DataFrame(out, columns=["shard", "data", "row", "begin", "end"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans and ``kept``, the bytes that remain.

    Every byte within a string of :data:`PASSAGE` UTF-8 bytes that also starts
    anywhere else, in the same text or another, goes, the first occurrence
    included.  Strings never reach over a text's end and are judged on the
    input.  A null or empty text has no bytes; repeated rows repeat each
    other's text.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text")) \
        .withColumn("row", F.xxhash64("doc_id", "text"))
    number, size = docs.select(F.count("*"), F.coalesce(F.sum(F.octet_length(docs[text_col])), F.lit(0))).first()
    # Stretches overlap; together they have about three times the bytes of the texts.
    found = find_repeats(rows.select("row", "text"), max(1, 3 * size // SHARD_BYTES), common=common_keys(rows, number))
    spans = found.groupBy("row").agg(F.collect_list("begin").alias("begin"), F.collect_list("end").alias("end"))

    def remove(texts: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_without((t or "").encode("utf-8", "surrogatepass"), a, b)
                             for t, a, b in zip(texts, begins, ends, strict=True)],
                            columns=["n_bytes", "n_removed", "n_spans", "kept"])

    removed = F.pandas_udf(remove, "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    return rows.join(spans, "row", "left").select("doc_id", removed("text", "begin", "end").alias("r")) \
        .select("doc_id", "r.*")


def _without(text: bytes, begins: np.ndarray | None, ends: np.ndarray | None) -> tuple[int, int, int, bytes]:
    if begins is None:
        return len(text), 0, 0, text
    kept, at, n = [], 0, 0
    for begin, end in sorted(zip(begins, ends, strict=True)):
        if begin > at or not n:
            kept.append(text[at:begin])
            n += 1
        at = max(at, end)
    kept = b"".join(kept) + text[at:]
    return len(text), len(text) - len(kept), n, kept
