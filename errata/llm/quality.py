"""Quality rules: counts over a document's words and lines, and a sequence model over its lines.

A linear-chain conditional random field labels every line as content or
boilerplate, and the share of characters in content lines decides whether the
document stays.  Line labels for training come from documents: all lines of a
good document count as content and all lines of a bad one as boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from errata.llm.words import Words, blocks
from errata.session import ship_package

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20
#: Share of a document's word characters that content lines must hold.
MIN_CONTENT = 0.5
#: Labelled documents of each class from which the line model learns, and the most lines of one.
TRAIN_DOCS, TRAIN_LINES = 2000, 100

#: Per line: upper bounds of the steps into which each measure is divided.
STEPS = {
    "words": (3, 8, 20),
    "symbols per word": (0.02, 0.1, 0.5),
    "upper case share": (0.05, 0.2, 0.6),
    "digit share": (0.02, 0.1, 0.3),
    "exclamation marks per word": (0.05, 0.3),
    "word length": (3.0, 7.0, 12.0),
    "repeated": (0.5,),
    "repeated words": (0.1, 0.5),
}
N_FEATURES = sum(len(s) + 1 for s in STEPS.values())


def _table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[np.frombuffer(characters, np.uint8)] = 1
    return table


_SYMBOL, _BANG = _table(SYMBOLS), _table(b"!")
_UPPER, _DIGIT = _table(bytes(range(65, 91))), _table(bytes(range(48, 58)))


@dataclass
class LineModel:
    """Weights of the random field; label 1 is content."""

    emission: np.ndarray
    transition: np.ndarray

    def label(self, features: np.ndarray) -> np.ndarray:
        """The best labels of one document's lines, by Viterbi decoding."""
        scores = self.emission[:, features].sum(axis=2).T
        (a00, a01), (a10, a11) = self.transition.tolist()
        back, (s0, s1) = [], scores[0].tolist()
        for e0, e1 in scores[1:].tolist():
            to0, to1 = s1 + a10 > s0 + a00, s1 + a11 > s0 + a01
            back.append((to0, to1))
            s0, s1 = (s1 + a10 if to0 else s0 + a00) + e0, (s1 + a11 if to1 else s0 + a01) + e1
        labels = [s1 > s0]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return np.array(labels[::-1], bool)


def measure(texts: list[str | None]) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Per text: its counts, the features of its lines that have words, and their word characters."""
    for first, last in blocks(texts):
        part = texts[first:last]
        words = Words(part)
        raw, grams = words.buffer, words.grams(WINDOW)
        ends = np.append(np.flatnonzero(raw == 10), len(raw))
        sums = {k: np.concatenate(([0], np.cumsum(t[raw]))) for k, t in
                (("symbol", _SYMBOL), ("bang", _BANG), ("upper", _UPPER), ("digit", _DIGIT))}
        points = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
        length = points[words.ends] - points[words.starts]
        chars = np.concatenate(([0], np.cumsum(length)))
        for d, text in enumerate(part):
            a, b = words.bounds[d], words.bounds[d + 1]
            start, stop = words.offsets[d], words.offsets[d + 1]
            repeated = _repeated(grams[a:b - WINDOW + 1], b - a) if b - a >= WINDOW else np.zeros(b - a, bool)
            line_ends = ends[np.searchsorted(ends, start):np.searchsorted(ends, stop)]
            line_starts = np.concatenate(([start], line_ends[:-1] + 1))
            w = np.searchsorted(words.starts, np.append(line_starts, stop))
            full = np.flatnonzero(np.diff(w))
            seen, again = set(), np.zeros(len(full), bool)
            lines = (text or "").split("\n")
            for i, k in enumerate(full.tolist()):
                again[i] = lines[k] in seen
                seen.add(lines[k])
            w0, w1, n = w[full], w[full + 1], np.diff(w)[full]
            per = {k: s[line_ends[full]] - s[line_starts[full]] for k, s in sums.items()}
            size = chars[w1] - chars[w0]
            covered = np.concatenate(([0], np.cumsum(repeated)))
            values = (n, per["symbol"] / n, per["upper"] / size, per["digit"] / size, per["bang"] / n, size / n,
                      again, (covered[w1 - a] - covered[w0 - a]) / n)
            yield {
                "n_words": int(b - a), "word_chars": int(chars[b] - chars[a]),
                "n_symbols": int(sums["symbol"][stop] - sums["symbol"][start]),
                "n_dup_lines": int(again.sum()), "n_repeat_words": int(repeated.sum()),
            }, _features(values), size


def _repeated(grams: np.ndarray, n_words: int) -> np.ndarray:
    """Which words lie in a window that occurs twice or more."""
    _, which, count = np.unique(grams, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(count[which] > 1)
    edge = np.zeros(n_words + 1, np.int64)
    edge[starts] += 1
    edge[starts + WINDOW] -= 1
    return np.cumsum(edge)[:-1] > 0


def _features(values: tuple) -> np.ndarray:
    """Lines by measures: the number of the step that holds each value, counted over all measures."""
    out, base = np.empty((len(values[0]), len(STEPS)), np.int64), 0
    for i, (value, steps) in enumerate(zip(values, STEPS.values(), strict=True)):
        out[:, i] = base + np.searchsorted(steps, value)
        base += len(steps) + 1
    return out


def fit_line_model(documents: list[tuple[np.ndarray, int]], steps: int = 150, rate: float = 0.1,
                   decay: float = 0.003) -> LineModel:
    """Maximise the likelihood of the labels of ``documents`` (line features, label of all lines)."""
    emission, transition = np.zeros((2, N_FEATURES)), np.zeros((2, 2))
    documents = [d for d in documents if len(d[0])]
    if not {0, 1} <= {label for _, label in documents}:
        emission[1] = 1.0  # nothing to learn from: every line is content
        return LineModel(emission, transition)
    n = np.array([len(f) for f, _ in documents])
    order = np.argsort(-n, kind="stable")
    n, y = n[order], np.array([documents[i][1] for i in order])
    x = np.zeros((n[0], len(n), len(STEPS)), np.int64)
    for k, i in enumerate(order):
        x[:n[k], k] = documents[i][0]
    live = [int((n > t).sum()) for t in range(n[0])]
    moments = [np.zeros(2 * N_FEATURES + 4) for _ in range(2)]
    for step in range(1, steps + 1):
        e = np.zeros((*x.shape[:2], 2))
        for t, m in enumerate(live):
            e[t, :m] = emission[:, x[t, :m]].sum(axis=2).T
        forward, backward = e.copy(), np.zeros_like(e)
        for t in range(1, n[0]):
            m = live[t]
            forward[t, :m] += np.logaddexp(*(forward[t - 1, :m, i, None] + transition[i] for i in (0, 1)))
        for t in range(n[0] - 2, -1, -1):
            m, after = live[t + 1], e[t + 1] + backward[t + 1]
            backward[t, :m] = np.logaddexp(*(after[:m, j, None] + transition[:, j] for j in (0, 1)))
        whole = np.logaddexp(backward[0, :, 0] + e[0, :, 0], backward[0, :, 1] + e[0, :, 1])
        slope_e, slope_t = np.zeros_like(emission), np.zeros_like(transition)
        for t in range(n[0]):
            m = live[t]
            miss = np.eye(2)[y[:m]] - np.exp(forward[t, :m] + backward[t, :m] - whole[:m, None])
            for j in (0, 1):
                slope_e[j] += np.bincount(x[t, :m].ravel(), np.repeat(miss[:, j], len(STEPS)), N_FEATURES)
            if t:
                pair = forward[t - 1, :m, :, None] + transition + (e[t, :m] + backward[t, :m])[:, None, :]
                slope_t -= np.exp(pair - whole[:m, None, None]).sum(axis=0)
                slope_t[[0, 1], [0, 1]] += np.bincount(y[:m], minlength=2)
        slope = np.concatenate((slope_e.ravel(), slope_t.ravel())) / n.sum()
        slope -= decay * np.concatenate((emission.ravel(), transition.ravel()))
        moments = [0.9 * moments[0] + 0.1 * slope, 0.999 * moments[1] + 0.001 * slope ** 2]
        move = rate * moments[0] / (1 - 0.9 ** step) / (np.sqrt(moments[1] / (1 - 0.999 ** step)) + 1e-8)
        emission = emission + move[:-4].reshape(emission.shape)
        transition = transition + move[-4:].reshape(2, 2)
    return LineModel(emission, transition)


def train_line_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     label_col: str = "quality") -> LineModel:
    """Learn from up to :data:`TRAIN_DOCS` labelled documents of each class, the first by a hash of their id.

    Documents of more than :data:`TRAIN_LINES` lines, null labels and labels
    without a document teach nothing.
    """
    ship_package(docs.sparkSession)
    named = labels.select(labels[id_col].alias("doc_id"), labels[label_col].alias("label"))
    order = F.xxhash64(F.col("doc_id").cast("string"))
    picked = [named.where(F.col("label") == k).orderBy(order, "doc_id").limit(TRAIN_DOCS) for k in (0, 1)]
    # At most twice TRAIN_DOCS rows, so the broadcast has a fixed bound.
    texts = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text")) \
        .join(F.broadcast(picked[0].unionAll(picked[1])), "doc_id")

    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = [(f.astype(np.uint8).tobytes(), label) for (_, f, _), label in
                    zip(measure(batch.text.tolist()), batch.label, strict=True) if len(f) <= TRAIN_LINES]
            yield pd.DataFrame(made, columns=["features", "label"])

    rows = texts.mapInPandas(lines, "features binary, label int").collect()
    rows.sort()  # the same model whatever the order of the tasks
    return fit_line_model([(np.frombuffer(r.features, np.uint8).reshape(-1, len(STEPS)).astype(np.int64), r.label)
                           for r in rows])


def judge_quality(docs: DataFrame, model: LineModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with its counts, ``base_failed``, ``content_share`` and ``kept``.

    A null or empty text has no words, fails the base rule and is not kept.
    Rows are independent, so repeated rows and ids stay as they are, and other
    columns are ignored.
    """
    ship_package(docs.sparkSession)

    def judge(texts: pd.Series) -> pd.DataFrame:
        out = []
        for counts, features, size in measure(texts.tolist()):
            share = float(size[model.label(features)].sum() / size.sum()) if len(size) else 0.0
            failed = counts["n_words"] < MIN_WORDS or \
                100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
            out.append({**counts, "base_failed": failed, "kept": not failed and share >= MIN_CONTENT,
                        "content_share": share})
        return pd.DataFrame(out)

    judged = F.pandas_udf(judge, "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
                                 "n_repeat_words bigint, base_failed boolean, kept boolean, content_share double")
    return docs.select(docs[id_col].alias("doc_id"), judged(docs[text_col]).alias("j")).select("doc_id", "j.*")
