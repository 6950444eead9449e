"""Near-duplicate documents by a chosen-path similarity join over MinHash tokens.

A document is a set of word shingles, and its tokens are the smallest values of
:data:`TOKENS` hash functions over that set.  A tree branches all documents by
their values of a few chosen tokens; nodes with too many documents branch
again, by tokens chosen for that node.  Documents that share a small node are
compared exhaustively on their full sets.  Two documents at the threshold meet
in one tree with a chance of about 97 %, so a few independent trees leave out
practically none.

Texts with equal sets are one document to the search.  Copies of one text that
never part while branching make dense nodes: those are compared in blocks that
share some members, and what the blocks leave unconnected is then compared with
the whole node, so no link is lost and no group is gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from errata.llm.id_filter import not_listed, possibly_listed
from errata.llm.words import Words, blocks, mix
from errata.operators.components import connected_components
from errata.session import ship_package, work_dir

#: Hash functions, independent trees, branches of each node, and how often a node branches at most.
TOKENS, TREES, BRANCHES, DEPTH = 32, 4, 2, 5
#: Documents and shingles that one task compares exhaustively.
NODE_DOCS, NODE_SHINGLES = 2000, 2_000_000
#: Members of a dense node that all its blocks share.
SHARED_DOCS = 16

_RANDOM = np.random.RandomState(7)
_FACTORS = (_RANDOM.randint(1, 2**62, TOKENS).astype(np.uint64) << np.uint64(1)) | np.uint64(1)


def _shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    for a, b in blocks(texts):
        yield from Words(texts[a:b], lower=True).shingles(size)


def _signatures(rows: DataFrame, size: int) -> DataFrame:
    """Per text: id, number of shingles, two hashes of the whole set, and its tokens."""
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for s in _shingle_sets(batch.tolist(), size):
                if len(s):
                    tokens = [int((s * f).min() >> np.uint64(33)) for f in _FACTORS]
                    out.append((len(s), *(int(h.sum().astype(np.int64)) for h in (mix(s), mix(~s))), tokens))
                else:
                    out.append((0, 0, 0, None))
            yield pd.DataFrame(out, columns=["n", "set_a", "set_b", "tokens"])

    signed = F.pandas_udf(sign, "n bigint, set_a bigint, set_b bigint, tokens array<int>")
    return rows.select("id", signed("text").alias("s")).select("id", "s.*")


def linked_sets(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each sorted set the first one that it reaches over links.

    Sets link if 100 * intersection >= ``percent`` * union.  The search goes
    from linked set to linked set and compares each with those not reached yet.
    """
    sizes = np.array([len(s) for s in sets])
    reached = np.full(len(sets), -1)
    if len(sets) == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        return [0, 0 if 100 * common >= percent * (sizes.sum() - common) else 1]
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    indexed = len(sets)
    for first in range(len(sets)):
        if reached[first] >= 0:
            continue
        reached[first], queue = first, [first]
        while queue:
            one = queue.pop()
            open_sets = int((reached < 0).sum())
            if not open_sets:
                break
            if open_sets <= indexed // 2:
                keep = reached[owner] < 0
                values, owner, indexed = values[keep], owner[keep], open_sets
            low, high = (np.searchsorted(values, sets[one], side=s) for s in ("left", "right"))
            n = high - low
            at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            common = np.bincount(owner[at], minlength=len(sets))
            new = (reached < 0) & (100 * common >= percent * (sizes[one] + sizes - common))
            reached[new] = first
            queue += np.flatnonzero(new).tolist()
    return reached.tolist()


def _compare(groups: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the members (node, part, id) of each group, after a look at their full sets."""
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def members() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(zip(batch.node, batch.part, strict=True), batch.id,
                               _shingle_sets(batch.text.tolist(), size), strict=True)

        out: list[tuple[int, int]] = []
        for _, rows in groupby(members(), key=lambda r: r[0]):
            _, ids, sets = zip(*rows, strict=True)
            if len(ids) > 1:
                out += [(ids[i], ids[r]) for i, r in enumerate(linked_sets(list(sets), percent)) if r != i]
            if len(out) >= 10_000:
                yield pd.DataFrame(out, columns=["a", "b"])
                out = []
        yield pd.DataFrame(out, columns=["a", "b"])

    # Both sides grow with the documents, so neither is broadcast.
    wanted = possibly_listed(texts, "id", groups.select(F.col("id").alias("listed")))
    return groups.hint("merge").join(wanted, "id").select("node", "part", "id", "text").repartition("node", "part") \
        .sortWithinPartitions("node", "part", "id").mapInPandas(links, "a bigint, b bigint")


def _comparable(members: DataFrame, percent: int) -> DataFrame:
    """Members (node, part, id) with another one of a similar size; where sizes are too far apart to link, a node parts."""
    by_size = Window.partitionBy("node").orderBy("n", "id")
    near = lambda less, more: F.coalesce(100 * less >= percent * more, F.lit(False))
    sized = members.select("node", "id", "n", near(F.lag("n").over(by_size), F.col("n")).alias("follows"),
                           near(F.col("n"), F.lead("n").over(by_size)).alias("leads"))
    part = F.count_if(~F.col("follows")).over(by_size).cast("int")
    return sized.withColumn("part", part).where("follows OR leads").select("node", "part", "id")


def _dense_blocks(dense: DataFrame) -> DataFrame:
    """Members (node, part, id) of blocks of dense nodes; some documents of a node are in all its blocks."""
    parts = F.greatest(F.ceil(F.col("docs") / (NODE_DOCS // 2)), F.ceil(F.col("weight") / (NODE_SHINGLES // 2)))
    dense = dense.withColumn("parts", parts.cast("int"))
    rank = F.row_number().over(Window.partitionBy("node").orderBy(F.xxhash64("id"), "id"))
    shared = dense.withColumn("rank", rank).where(F.col("rank") <= SHARED_DOCS) \
        .select("node", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "id")
    return dense.select("node", _part("id", "parts").alias("part"), "id").unionAll(shared).distinct()


def _part(value: str, parts: str) -> F.Column:
    return F.pmod(F.xxhash64(value, F.lit(1)), F.col(parts)).cast("int")


def _rest_blocks(dense: DataFrame, components: DataFrame) -> DataFrame:
    """Blocks in which what is outside a dense node's largest component meets every other member."""
    named = dense.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    largest = named.groupBy("node", "component").count().groupBy("node") \
        .agg(F.max(F.struct("count", "component")).alias("top"))
    named = named.join(largest, "node").withColumn("rest", F.col("component") != F.col("top.component"))
    size = named.groupBy("node").agg(*[
        F.greatest(F.ceil(F.sum(F.when(c, 1)) / (NODE_DOCS // 2)), F.ceil(F.sum(F.when(c, F.col("n"))) / (NODE_SHINGLES // 2)))
        .cast("int").alias(name) for name, c in (("parts", F.lit(True)), ("rests", F.col("rest")))]).where("rests > 0")
    placed = named.select("node", "id", "rest").join(size, "node")
    every = placed.select("node", "id", (_part("id", "parts") * F.col("rests")).alias("at"), "rests") \
        .select("node", F.explode(F.sequence("at", F.col("at") + F.col("rests") - 1)).alias("part"), "id")
    rest = placed.where("rest").select("node", _part("id", "rests").alias("at"), "parts", "rests", "id") \
        .select("node", F.explode(F.sequence("at", F.col("at") + (F.col("parts") - 1) * F.col("rests"), F.col("rests")))
                .alias("part"), "id")
    return every.unionAll(rest).distinct()


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id and kept.

    Texts link if their sets of ``size``-word shingles, A-Z in lower case,
    have a similarity of ``percent`` or more.  ``component_id`` is the
    smallest id that a document reaches over links, itself included, and
    ``kept`` marks that document.  A shorter text has one shingle, all its
    words; null texts and texts without words link with nothing.  Ids are
    integers; rows that share one are one document.  A null id is never the
    smallest and connects nothing.  Other columns are ignored, and an empty
    table gives no row.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = work_dir(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(docs[id_col].cast("bigint").alias("id"), docs[text_col].alias("text"))
    signed = stored(_signatures(texts, size), "signatures")
    sets = stored(signed.where("n > 0 AND id IS NOT NULL").groupBy("set_a", "set_b").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("tokens").alias("tokens")), "sets")

    def token(number) -> F.Column:
        return F.element_at("tokens", number + 1)

    nodes = sets.select("id", "n", F.explode(F.array(*[
        F.xxhash64(F.lit(i), token(F.lit(i))) for i in range(TREES * BRANCHES)])).alias("node"))
    small, dense = None, None
    for depth in range(DEPTH):
        sizes = nodes.groupBy("node").agg(
            F.count("*").alias("docs"), F.sum("n").alias("weight"), F.bit_xor(F.xxhash64("id")).alias("x"),
            F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y")).where("docs > 1")
        fits = (F.col("docs") <= 2) | (F.col("docs") <= NODE_DOCS) & (F.col("weight") <= NODE_SHINGLES)
        # Nodes with the same members, from several trees, are compared once; those that branch again stay independent.
        branching = F.when(~fits, F.col("node")) if depth < DEPTH - 1 else F.lit(None)
        sizes = sizes.groupBy("docs", "weight", "x", "y", branching.alias("branching")).agg(F.min("node").alias("node")) \
            .drop("branching")
        level = stored(nodes.join(sizes, "node").select("node", "id", "n", "docs", "weight", fits.alias("fits")),
                       f"level-{depth}")
        found = _comparable(level.where("fits"), percent)
        small = found if small is None else small.unionAll(found)
        dense = level.where("NOT fits")
        if dense.isEmpty():
            dense = None
            break
        nodes = dense.join(sets.select("id", "tokens"), "id").select("id", "n", F.explode(F.array(*[
            F.xxhash64("node", F.lit(j), token(F.pmod(F.xxhash64("node", F.lit(j)), F.lit(TOKENS)).cast("int")))
            for j in range(BRANCHES)])).alias("node"))
    groups = small if dense is None else small.unionAll(_dense_blocks(dense))
    links = stored(_compare(stored(groups, "groups"), texts, size, percent), "links")
    components = connected_components(links, f"{folder}/components")
    if dense is not None:
        rest = stored(_rest_blocks(dense, components), "rest-groups")
        more = stored(_compare(rest, texts, size, percent), "more-links")
        components = connected_components(links.unionAll(more), f"{folder}/all-components")
    whole = sets.select("set_a", "set_b", "id").join(components, "id", "left") \
        .select("set_a", "set_b", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    # A text without words has no set, so only its own id.
    full = F.when(F.col("n") > 0, F.col("set_a")).alias("set_a")
    return signed.select("id", "n", full, "set_b").join(whole, ["set_a", "set_b"], "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that of the smallest id.

    Of rows that share an id one stays; rows without an id all stay.
    """
    spark = docs.sparkSession
    folder = f"{work_dir(spark, 'near-duplicates')}/ids"
    # Most ids occur once and stay; only the others are looked up.
    near_duplicate_groups(docs, size, percent, id_col, text_col).where("doc_id IS NOT NULL").groupBy("doc_id") \
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n")).where("NOT kept OR n > 1") \
        .select(F.col("doc_id").alias("listed"), "kept").write.parquet(folder)
    listed = spark.read.parquet(folder)
    repeated = listed.where("kept").select("listed")
    rest = not_listed(docs, id_col, listed.select("listed"))
    if repeated.isEmpty():
        return rest
    return rest.unionAll(docs.join(repeated, docs[id_col].cast("bigint") == repeated["listed"], "left_semi").dropDuplicates([id_col]))
