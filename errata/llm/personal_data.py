"""Personal data in texts: fixed patterns, and what a skip-chain conditional random field adds to them.

The patterns find email and IP addresses, card and phone numbers in their usual
form.  The field labels every piece of text that has a digit or an at sign.
Neighbouring pieces share potentials, and so do repeated or similar ones
anywhere in the document; loopy message passing then lets a clear mention carry
over to a doubtful one.  It is trained on what the patterns find in the
documents themselves, in its own form and in others that the patterns miss.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from errata.session import ship_package

#: Kinds in the order in which spans with equal starts are listed; those that the field adds are "likely".
KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", *KINDS)
#: Documents whose spans are used for training, and how many of these spans.
TRAIN_DOCS, TRAIN_SPANS = 5000, 4000
#: Rounds of message passing, and the least probability of a label.
ROUNDS, CONFIDENCE = 10, 0.7
#: Digits that a span of a kind has at least.
LEAST_DIGITS = {"email": 0, "ip": 4, "card": 12, "phone": 7}

Span = tuple[str, int, int]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SIGN = re.compile(r"[0-9@]|[\[(]at[\])]")
_PIECE = _LOCAL + "@()[]/"
_REST = re.compile(r"[A-Za-z0-9._%+@()\[\]/-]*")
_GAP = re.compile(r"[ ().,-]{0,3}")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_byte(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) < 3 or len(digits) == 3 and digits <= "255"


def known_spans(text: str) -> list[Span]:
    """What the patterns find, by start, then kind; a match that breaks its kind's rule is passed over whole."""
    found, floor, at = [], 0, text.find("@")
    while at >= 0:
        before = text[floor:at]
        start, domain = len(before.rstrip(_LOCAL)) + floor, _DOMAIN.match(text, at + 1)
        if domain and start < at:
            found.append(("email", start, domain.end()))
            floor = domain.end()
        else:
            floor = at + 1
        at = text.find("@", floor)
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(_is_byte(p) for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def pieces(text: str) -> list[tuple[int, int]]:
    """The strings without white space that have a digit or an at sign."""
    found, floor = [], 0
    while sign := _SIGN.search(text, floor):
        start = floor + len(text[floor:sign.start()].rstrip(_PIECE))
        end = _REST.match(text, sign.start()).end()
        piece = text[start:end]
        left, right = len(piece) - len(piece.lstrip("._%-/[])")), len(piece.rstrip("._%-/[(+"))
        if piece[left] == "(" and ")" not in piece:
            left += 1
        if piece[right - 1] == ")" and "(" not in piece:
            right -= 1
        found.append((start + left, start + right))
        floor = end
    return found


@lru_cache(1 << 16)
def features(piece: str) -> tuple[str, ...]:
    """What the field sees of a piece: its form, not its value."""
    groups = re.findall("[0-9]+", piece)
    digits, letters = "".join(groups), len(re.findall("[A-Za-z]", piece))
    out = [f"digits {min(len(digits), 20)}", f"letters {min(letters, 3)}", "groups " + "-".join(str(min(len(g), 9)) for g in groups[:5]),
           f"dots {min(piece.count('.'), 4)}", f"dashes {min(piece.count('-'), 4)}"]
    out += [name for name, sign in (("at", "@"), ("at", "(at)"), ("at", "[at]"), ("plus", "+"), ("bracket", "(")) if sign in piece]
    if len(groups) == 4 and not letters and all(map(_is_byte, groups)):
        out.append("bytes")
    if len(digits) >= 12 and not letters and luhn(digits):
        out.append("checked")
    return tuple(out)


def links(text: str, found: Sequence[tuple[int, int]]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Pairs of neighbouring pieces, and of repeated or similar ones; each joins the last one like it."""
    near = [(i, i + 1) for i in range(len(found) - 1) if _GAP.fullmatch(text, found[i][1], found[i + 1][0])]
    last: dict[str, int] = {}
    alike = []
    for i, (start, end) in enumerate(found):
        piece = text[start:end].lower()
        digits = _digits(piece)
        # Numbers with the same last seven digits are one number, with and without its prefix.
        key = digits[-7:] if len(digits) >= 7 else piece
        if len(key) >= 5:
            if key in last:
                alike.append((last[key], i))
            last[key] = i
    return near, alike


@dataclass
class Field:
    """Weights of each feature for each label, and potentials of neighbouring and of similar pieces."""

    weights: dict[str, np.ndarray]
    near: np.ndarray
    alike: np.ndarray

    def unary(self, piece: str) -> np.ndarray:
        return sum((self.weights[f] for f in features(piece) if f in self.weights), self.weights[""])

    def probabilities(self, unary: np.ndarray, near: list[tuple[int, int]], alike: list[tuple[int, int]]) -> np.ndarray:
        """Probability of every label of every piece, after rounds of messages between linked ones."""
        kinds = [(np.array(pairs, np.int64).reshape(-1, 2), table) for pairs, table in ((near, self.near), (alike, self.alike))]
        sent = [(a, b, t) for pairs, table in kinds for a, b, t in ((*pairs.T, table), (*pairs.T[::-1], table.T))]
        messages = [np.zeros((len(a), len(LABELS))) for a, _, _ in sent]
        total = unary
        for _ in range(ROUNDS if near or alike else 0):
            new = []
            for k, (source, _, table) in enumerate(sent):
                # What the receiver said itself doesn't come back to it; its messages are next to these.
                held = total[source] - messages[k ^ 1]
                message = np.logaddexp.reduce([held[:, [y]] + table[y] for y in range(len(LABELS))])
                new.append((messages[k] + message - np.logaddexp.reduce(message, axis=1)[:, None]) / 2)
            messages = new
            total = unary + sum(np.stack([np.bincount(target, m[:, y], len(unary)) for y in range(len(LABELS))], axis=1)
                                for (_, target, _), m in zip(sent, messages, strict=True))
        return np.exp(total - np.logaddexp.reduce(total, axis=1)[:, None])

    def scan(self, text: str | None) -> list[Span]:
        """All spans by start, then kind: those of the patterns, and likely ones besides them."""
        if not text:
            return []
        known, found = known_spans(text), pieces(text)
        if not found:
            return known
        unary = np.stack([self.unary(text[a:b]) for a, b in found])
        covered = _labels(found, known)
        unary[covered > 0] = -20
        unary[covered > 0, covered[covered > 0]] = 0
        near, alike = links(text, found)
        chance = self.probabilities(unary, near, alike)
        label = np.where((covered == 0) & (chance.max(axis=1) >= CONFIDENCE), chance.argmax(axis=1), 0).tolist()
        joined, spans = {b for _, b in near}, []
        for i, (start, end) in enumerate(found):
            if label[i]:
                kind = LABELS[label[i]]
                if i in joined and label[i - 1] == label[i] and kind == "phone":
                    start = spans.pop()[1]
                spans.append((kind, start, end))
        likely = [(f"likely_{k}", a, b) for k, a, b in spans if len(_digits(text[a:b])) >= LEAST_DIGITS[k]]
        return sorted(known + likely, key=lambda s: (s[1], s[0] not in KINDS, s[0] if s[0] not in KINDS else KINDS.index(s[0])))


def _labels(found: Sequence[tuple[int, int]], spans: Sequence[Span]) -> np.ndarray:
    """Label of the span, sorted by start, that each piece shares characters with; 0 without one."""
    out, k = np.zeros(len(found), np.int64), 0
    for i, (start, end) in enumerate(found):
        while k < len(spans) and spans[k][2] <= start:
            k += 1
        if k < len(spans) and spans[k][1] < end:
            out[i] = LABELS.index(spans[k][0])
    return out


def _number(draw: random.Random, pattern: str) -> str:
    return "".join(draw.choice("0123456789") if c == "9" else draw.choice("0123456789abcdef") if c == "h" else c for c in pattern)


#: Forms of numbers that are not personal data: counts, dates, times, versions, prices, codes and time stamps.
PLAIN_NUMBERS = ("9", "99", "999", "9999", "99999", "999999", "9999999", "99999999", "9.9", "9.9.9", "99.99", "99.99.9999", "9999-99-99",
                 "99/99/9999", "99-99", "9999-9999", "A9", "b9b", "9th", "9999999999", "9999999999999", "hhhhhhhh", "h" * 32, "h" * 40)
#: Made-up personal data, for kinds that the documents have too little of.
EXAMPLES = {
    "email": ("user99@mail9.example.com", "first.last@example.org", "office@shop-9.example.net", "name_last9999@example.com", "x9@example.com"),
    "ip": ("19.17.9.99", "99.199.9.19", "10.9.99.199"), "card": ("9999999999999999", "9999 9999 9999 9999"),
    "phone": ("+9 (999) 999-9999", "+99 999 9999999", "+9-999-999-9999")}


def disguise(kind: str, value: str, draw: random.Random) -> str:
    """The same data in a form that its pattern misses."""
    if kind == "email":
        return value.replace("@", draw.choice(("(at)", "[at]")))
    if kind == "ip":
        return value.replace(".", draw.choice(("[.]", "-")))
    digits = _digits(value)
    if kind == "card":
        at = draw.randrange(len(digits))
        wrong = digits[:at] + str((int(digits[at]) + 1) % 10) + digits[at + 1:]
        return draw.choice((wrong, draw.choice(".-/").join(re.findall("..?.?.?", wrong))))
    a, b, c = digits[-10:-7], digits[-7:-4], digits[-4:]
    return draw.choice((f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"{a} {b} {c}", f"{a}/{b}-{c}"))


def training_text(spans: Sequence[tuple[str, str]], draw: random.Random) -> tuple[str, list[Span]]:
    """A text with the given (kind, value) pairs, plain numbers among them, and where the personal data is."""
    parts: list[tuple[str | None, str]] = []
    for kind, value in spans:
        form = value if draw.random() < 0.5 else disguise(kind, value, draw)
        parts.append((kind, form))
        if draw.random() < 0.4:
            short = kind in ("phone", "card") and draw.random() < 0.5
            parts.append((kind, _digits(value)[-7:] if short else draw.choice((form, value))))
        parts += [(None, _number(draw, draw.choice(PLAIN_NUMBERS))) for _ in range(draw.randrange(4))]
    draw.shuffle(parts)
    text, where = "", []
    for kind, value in parts:
        text += draw.choice(("and ", "of the ", "", "x, "))
        if kind:
            where.append((kind, len(text), len(text) + len(value)))
        text += value + " "
    return text, where


def fit(spans: Sequence[tuple[str, str]], seed: int = 1, texts: int = 3000, steps: int = 300, rate: float = 0.05,
        decay: float = 1e-3) -> Field:
    """Fit the field to texts made of the given (kind, value) pairs, by the likelihood of each label given its neighbours'."""
    draw = random.Random(seed)
    by_kind = {k: [v for kind, v in spans if kind == k] + [_number(draw, draw.choice(EXAMPLES[k])) for _ in range(200)] for k in KINDS}
    rows: list[tuple[str, ...]] = []
    label, sides = [], {"before": [], "after": [], "alike": []}
    for _ in range(texts):
        text, where = training_text([(k, draw.choice(by_kind[k])) for k in draw.choices(KINDS, k=draw.randrange(1, 4))], draw)
        found = pieces(text)
        near, alike = links(text, found)
        first = len(rows)
        rows += [features(text[a:b]) for a, b in found]
        label += _labels(found, where).tolist()
        sides["before"] += [(first + b, first + a) for a, b in near]
        sides["after"] += [(first + a, first + b) for a, b in near]
        sides["alike"] += [(first + x, first + y) for a, b in alike for x, y in ((a, b), (b, a))]
    names = ["", *sorted({f for row in rows for f in row})]
    place = {f: i for i, f in enumerate(names)}
    k, n = len(LABELS), len(rows)
    x = np.zeros((n, len(names) + 3 * k), np.float32)
    x[:, 0] = 1
    for i, row in enumerate(rows):
        x[i, [place[f] for f in row]] = 1
    y = np.array(label)
    for s, pairs in enumerate(sides.values()):
        target, other = np.array(pairs).reshape(-1, 2).T
        np.add.at(x, (target, len(names) + s * k + y[other]), 1)
    truth, w = np.eye(k, dtype=np.float32)[y], np.zeros((x.shape[1], k))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        logit = x @ w.astype(np.float32)
        p = np.exp(logit - np.logaddexp.reduce(logit, axis=1)[:, None])
        slope = x.T @ (p - truth) / n + decay * w
        # One table holds for both ends of a link.
        before, after, alike = (slope[len(names) + s * k:len(names) + (s + 1) * k] for s in range(3))
        before[:], after[:] = before + after.T, (before + after.T).T
        alike[:] = alike + alike.T
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return Field({f: w[i] for f, i in place.items()}, w[len(names):len(names) + k], w[len(names) + 2 * k:])


def train_field(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Field:
    """Learn from what the patterns find in up to :data:`TRAIN_DOCS` documents, the first by a hash of their id.

    Documents without personal data are fine: made-up examples of every kind are always among the training texts.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(docs[id_col].cast("string").alias("id"), docs[text_col].alias("text"))
    picked = rows.select("id").where("id IS NOT NULL").orderBy(F.xxhash64("id"), "id").limit(TRAIN_DOCS)

    @F.pandas_udf("array<struct<kind:string,value:string>>")
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"kind": k, "value": t[a:b]} for k, a, b in known_spans(t or "")])

    found = rows.join(F.broadcast(picked), "id").select(F.explode(spans("text")).alias("s")).select("s.*").distinct() \
        .orderBy(F.xxhash64("kind", "value"), "kind", "value").limit(TRAIN_SPANS)
    return fit([(r.kind, r.value) for r in found.collect()])


def find_personal_data(docs: DataFrame, field: Field, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (doc_id, found) per row of ``docs``: kind, start and end of all spans of its whole text.

    Starts and ends count code points, the end is exclusive.  A null or empty
    text has no spans.  Rows are independent, so repeated rows and ids stay
    as they are, and other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def scan(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"kind": k, "start": a, "end": b} for k, a, b in field.scan(t)])

    found = F.pandas_udf(scan, "array<struct<kind:string,start:bigint,end:bigint>>").asNondeterministic()
    return docs.select(docs[id_col].alias("doc_id"), found(docs[text_col]).alias("found"))
