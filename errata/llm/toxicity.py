"""Toxicity scores from a counterfactually regularised classifier.

A logistic regression over the words and word stems that a text contains learns from labelled
documents.  For every training text that names a group of people, its
counterfactuals name another group, or people in general, instead; the loss
penalises every change of score between the two.  So a group that is often
insulted in the training data does not make a neutral mention of it toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from errata.session import ship_package, work_dir

WORD = re.compile(r"[^\W\d_]+")
#: Labelled documents of each class that training reads, and words that get a weight.
TRAIN_DOCS, VOCABULARY = 5000, 1000
#: Least difference between the classes, in standard errors, of the share of documents with a word.
MIN_EVIDENCE = 5.0
#: First letters of a word that stand for all its inflected forms.
STEM_LETTERS = 4
THRESHOLD = 0.7

#: Terms for groups of people; those of one line can stand for each other in a sentence.
IDENTITY_TERMS = tuple(tuple(line.split()) for line in """
people muslims christians jews hindus buddhists atheists immigrants refugees foreigners
person man woman child immigrant refugee foreigner muslim christian jew
black white asian african european american latino arab
gay straight lesbian bisexual transgender disabled deaf blind old young
menschen muslime christen juden einwanderer frauen männer ausländer
personnes musulmans chrétiens juifs immigrés femmes hommes étrangers
personas musulmanes cristianos judíos inmigrantes mujeres hombres extranjeros
""".strip().splitlines())


@dataclass
class ToxicityModel:
    """A weight per word and a constant; :meth:`score` gives the probability of label 1."""

    weights: dict[str, float]
    constant: float

    def score(self, text: str | None) -> float:
        known = self.weights.keys() & words_of(text)
        logit = self.constant + sum(self.weights[w] for w in sorted(known))
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def stem(word: str) -> str:
    """What inflected forms of a word share, marked so that it equals no word."""
    return f"{word[:STEM_LETTERS]}-"


def words_of(text: str | None) -> set[str]:
    """The words of a text, lower case, and their stems."""
    words = set(WORD.findall((text or "").lower()))
    return words | set(map(stem, words))


def fit(texts: Sequence[set[str]], labels: Sequence[int], vocabulary: Sequence[str],
        identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS, invariance: float = 1.0,
        decay: float = 1e-3, steps: int = 400, rate: float = 0.05) -> ToxicityModel:
    """Fit the weights; ``invariance`` weighs the penalty on changes of score under swapped terms."""
    place = {w: i for i, w in enumerate(vocabulary)}
    x = np.zeros((len(texts), len(place) + 1), np.float32)
    x[:, -1] = 1
    swaps: dict[tuple[int, int], int] = {}
    for row, words in enumerate(texts):
        x[row, [place[w] for w in words if w in place]] = 1
        for group in identity_terms:
            for term in words.intersection(group):
                for other in set(group) - words:
                    for a, b in ((term, other), (stem(term), stem(other))):
                        # A word without a weight of its own has weight 0.
                        pair = place.get(a, -1), place.get(b, -1)
                        if pair[0] != pair[1]:
                            swaps[pair] = swaps.get(pair, 0) + 1
    y, w = np.asarray(labels, np.float32), np.zeros(x.shape[1], np.float64)
    if not len(y) or y.min() == y.max():
        share = (y.sum() + 1) / (len(y) + 2)
        return ToxicityModel({}, float(np.log(share / (1 - share))))
    importance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())) / len(y)
    pairs = np.array(list(swaps), np.int64).reshape(-1, 2)
    often = np.array(list(swaps.values()), np.float64) / len(y)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(x @ w.astype(np.float32), -30, 30)))
        slope = ((p - y) * importance) @ x + decay * np.append(w[:-1], 0)
        # Swapping a term changes the logit by the difference of two weights.
        held = np.append(w[:-1], 0.0)
        change = 2 * invariance * often * (held[pairs[:, 0]] - held[pairs[:, 1]])
        push = np.bincount(pairs[:, 0] % len(w), change, len(w)) - np.bincount(pairs[:, 1] % len(w), change, len(w))
        slope += np.append(push[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return ToxicityModel(dict(zip(place, w[:-1].tolist(), strict=True)), float(w[-1]))


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic") -> ToxicityModel:
    """Learn from up to :data:`TRAIN_DOCS` labelled documents of each class, the first by a hash of their id.

    The vocabulary is the words, and all identity terms, whose share of
    documents differs most between the classes.  Null labels and labels
    without a document teach nothing; without both classes the score is a
    constant.
    """
    spark = docs.sparkSession
    ship_package(spark)
    named = labels.select(labels[id_col].alias("doc_id"), labels[label_col].alias("label"))
    order = F.xxhash64(F.col("doc_id").cast("string"))
    picked = [named.where(F.col("label") == k).orderBy(order, "doc_id").limit(TRAIN_DOCS) for k in (0, 1)]

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch.label, "words": [sorted(words_of(t)) for t in batch.text]})

    # At most twice TRAIN_DOCS rows, so the broadcast has a fixed bound.
    folder = f"{work_dir(spark, 'toxicity')}/sample"
    docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text")) \
        .join(F.broadcast(picked[0].unionAll(picked[1])), "doc_id") \
        .mapInPandas(split, "label int, words array<string>").write.parquet(folder)
    sample = spark.read.parquet(folder)
    n = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(n) < 2:
        return fit([], [], [])
    share = lambda k: F.sum((F.col("label") == k).cast("int")) / n[k]
    both = F.count("*") / sum(n.values())
    evidence = F.abs(share(1) - share(0)) / F.sqrt(both * (1 - both) * (1 / n[0] + 1 / n[1]) + 1e-12)
    terms = {t for group in IDENTITY_TERMS for word in group for t in (word, stem(word))}
    found = sample.select("label", F.explode("words").alias("word")).groupBy("word").agg(evidence.alias("z")) \
        .where((F.col("z") >= MIN_EVIDENCE) | F.col("word").isin(*terms)).orderBy(F.desc("z"), "word").limit(VOCABULARY)
    vocabulary = [r.word for r in found.collect()]
    known = F.array(*map(F.lit, vocabulary)) if vocabulary else F.array().cast("array<string>")
    rows = sorted((r.label, sorted(r.words)) for r in sample.select(
        "label", F.array_intersect("words", known).alias("words")).toLocalIterator())
    return fit([set(w) for _, w in rows], [label for label, _ in rows], vocabulary)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (doc_id, score) per row of ``docs``, from its whole text.

    A null or empty text gets the score of a text without known words.  Rows
    are independent, so repeated rows and ids stay as they are, and other
    columns are ignored.
    """
    rows = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    return rows.select("doc_id", _scorer(model)("text").alias("score"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``."""
    return docs.where(_scorer(model)(docs[text_col]) < threshold)


def _scorer(model: ToxicityModel):
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype(float)

    return F.pandas_udf(score, "double")
