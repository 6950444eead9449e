"""Secret scanning: fixed patterns, and strings that stay incompressible next to known code.

The patterns find assignments to password-like names, access keys and long
hexadecimal strings.  Other candidates are long tokens near a word such as
"credential", and those that follow each other closely from there, like the
lines of a private key.  For each, zstandard compresses the text around it with
and without the candidate, primed with a dictionary of common identifiers:
names and paths that follow from the surroundings add few bytes, random keys
add nearly as many as they have.
"""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, pairwise
from math import log2

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from errata.session import ship_package

ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Kinds in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "novel")
MIN_ASSIGNED = 12

#: Words that announce a secret, and how many characters on both sides count as their context.
SENSITIVE = re.compile(r"(?ai:passw|passphrase|secret|token|api.?key|credential|private.?key|bearer|auth_|signature|client_id)")
CONTEXT_CHARS = 80
#: Most characters between candidates that share their context: a line break with quotes and indentation.
CLOSE_CHARS = 20
MIN_CANDIDATE = 20
_BREAK = r"(?:\s|\\[nr]){1,8}"
#: The short last line of a key in PEM form belongs to the line before it.
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_CANDIDATE},}}(?:{_BREAK}[A-Za-z0-9+/=]{{1,{MIN_CANDIDATE - 1}}}(?={_BREAK}-----END))?")
#: Marginal compressed bytes per character from which a candidate counts as novel; random letters and digits add about 1.
#: Long ones teach the compressor their alphabet; they need this share of what a random string adds in their place.
NOVELTY = 0.8
ALPHABETS = (string.digits + "ABCDEF", string.digits + "abcdef", string.ascii_uppercase, string.ascii_lowercase, string.ascii_letters,
             string.digits + string.ascii_uppercase, string.digits + string.ascii_lowercase, string.digits + string.ascii_letters + "+/")

#: Identifiers and values that are common in code and configuration.
IDENTIFIERS = """
get_user_name_by_id get_user_by_name set_user_id user_id user_name first_name last_name
username password authentication authorization application configuration connection
environment development production staging localhost database repository organization
description implementation initialize constructor prototype undefined function return
response request content-type application/json utf-8 charset access_token refresh_token
client_secret client_id private_key public_key BEGIN PRIVATE KEY END certificate signature
https://www.example.com/api/v1/users http:// .com/ .org/ getElementById addEventListener
placeholder your_password_here your_api_key_here changeme xxxxxxxxxxxxxxxxxxxx
0123456789 1234567890 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ
"""


#: Common words of several languages, to tell words from random letters.
PROSE = """
the and that with this from have which their would there about other information because government international
people through between development responsibility management environment organization understanding something
der die und das nicht ein eine mit sich auf für werden aber auch nach wenn über durch zwischen gesellschaft versicherung
möglichkeit entwicklung zusammenarbeit rechtsschutz geschwindigkeit bundesregierung arbeitsplatz verantwortung
le la les des une est pas que dans pour qui sur avec plus comme mais tout cette être faire gouvernement développement
aujourd'hui responsabilité connaissance travailleurs environnement politique entreprise quelques
el los las una que por con para como más pero sus este cuando entre también hasta desde gobierno desarrollo trabajadores
conocimiento responsabilidad organización información importante diferentes nuestro
"""
#: Mean surprise in bits, from letter to letter, from which letters don't make words; random ones have about 6.
UNSPELLABLE = 5.0


def _pairs(text: str) -> Counter[str]:
    # Capitals within a word are rare, so they stay what they are there.
    return Counter(a + b for a, b in pairwise(re.sub(r"(?<![A-Za-z])[A-Z]+|(?<=[a-z])[A-Z](?=[a-z]{2})", lambda m: m[0].lower(), text))
                   if a.isalpha() and b.isalpha())


def surprise(candidate: str, around: str) -> float:
    """Mean bits that each letter of the candidate adds, given the one before and the words that are usual there."""
    known = _COMMON + _pairs(around)
    after: Counter[str] = Counter()
    for pair, n in known.items():
        after[pair[0]] += n
    found = _pairs(candidate)
    bits = [n * log2((after[pair[0]] + 52 * 0.2) / (known[pair] + 0.2)) for pair, n in found.items()]
    return sum(bits) / max(1, found.total())


_COMMON = _pairs(PROSE + IDENTIFIERS)


def _candidates(text: str) -> list[tuple[int, int]]:
    """Long tokens near a sensitive word, and those that are linked to them by small gaps."""
    words = [m.span() for m in SENSITIVE.finditer(text)]
    if not words:
        return []
    begins, ends = zip(*words, strict=True)
    tokens = []
    for m in CANDIDATE.finditer(text):
        # A sensitive word within a token parts the name from the value.
        i = bisect_right(ends, m.start())
        cut = [(m.start(), begins[i]), (ends[i], m.end())] if i < len(ends) and ends[i] <= m.end() else [m.span()]
        tokens += [(a, b) for a, b in cut if b - a >= MIN_CANDIDATE]
    near = []
    for a, b in tokens:
        before, after = bisect_right(ends, a), bisect_left(begins, b)
        near.append(before > 0 and a - ends[before - 1] <= CONTEXT_CHARS
                    or after < len(begins) and begins[after] - b <= CONTEXT_CHARS)
    close = [b[0] - a[1] <= CLOSE_CHARS for a, b in pairwise(tokens)]
    for i, linked in enumerate(close):
        near[i + 1] |= linked and near[i]
    for i in reversed(range(len(close))):
        near[i] |= close[i] and near[i + 1]
    return [t for t, n in zip(tokens, near, strict=True) if n]


class Scanner:
    """Finds (kind, start, end, value start) spans, code points, end exclusive."""

    def __init__(self, identifiers: str = IDENTIFIERS, novelty: float = NOVELTY):
        dictionary = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=False,
                                                   write_content_size=False)
        self.novelty = novelty

    def scan(self, text: str | None) -> list[tuple[str, int, int, int]]:
        """All spans by start, then kind; an empty or null text has none."""
        if not text:
            return []
        spans = [("assign", m.start(), m.end(), m.start(2)) for m in ASSIGN.finditer(text)
                 if m.end(2) - m.start(2) >= MIN_ASSIGNED]
        spans += [("access", m.start(), m.end(), m.start()) for m in ACCESS.finditer(text)]
        spans += [("hex", m.start(), m.end(), m.start()) for m in HEX.finditer(text)]
        spans += self._novel(text, spans)
        return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))

    def _novel(self, text: str, known: list[tuple[str, int, int, int]]) -> list[tuple[str, int, int, int]]:
        found = []
        spans = sorted((a, b) for _, a, b, _ in known)
        starts, reach = [a for a, _ in spans], [0, *accumulate((b for _, b in spans), max)]
        for start, end in _candidates(text):
            # None of the spans that begin before the candidate's end reaches over its start.
            if reach[bisect_left(starts, end)] <= start and self.is_novel(
                    text[max(0, start - 4 * CONTEXT_CHARS):start], text[start:end], text[end:end + 4 * CONTEXT_CHARS]):
                found.append(("novel", start, end, start))
        return found

    def is_novel(self, before: str, candidate: str, after: str) -> bool:
        """Whether the candidate adds many compressed bytes to its surroundings and is neither a number nor words."""
        if not re.search("[A-Za-z]", candidate):
            return False
        # Other candidates would make random strings that stand together look alike.
        around = CANDIDATE.sub("", after) + "\n" + CANDIDATE.sub("", before)
        size = len(self.compressor.compress(around.encode()))
        added = len(self.compressor.compress((around + candidate).encode())) - size
        # A long word compresses hardly better than random letters, but its letters follow each other as in words.
        if not re.search("[0-9]", candidate) and surprise(candidate, around) < UNSPELLABLE:
            return False
        if added >= self.novelty * len(candidate):
            return True
        alphabet = next((a for a in ALPHABETS if set(candidate) <= set(a)), ALPHABETS[-1])
        chance = "".join(random.Random(len(candidate)).choices(alphabet, k=len(candidate)))
        return added >= self.novelty * (len(self.compressor.compress((around + chance).encode())) - size)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (doc_id, secrets) per row of ``docs``: the spans of its whole text.

    A null or empty text has no spans.  Rows are independent, so repeated
    rows and ids stay as they are, and other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = Scanner()
        for batch in batches:
            yield batch.map(lambda t: [{"kind": k, "start": a, "end": b} for k, a, b, _ in scanner.scan(t)])

    found = F.pandas_udf(scan, "array<struct<kind:string,start:bigint,end:bigint>>").asNondeterministic()
    return docs.select(docs[id_col].alias("doc_id"), found(docs[text_col]).alias("secrets"))


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret value in ``text_col`` replaced by ``mark``; names before a value stay.

    Null and empty texts stay as they are, and so do all other columns; repeated rows are changed alike.
    """
    ship_package(docs.sparkSession)

    def redact(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = Scanner()
        for batch in batches:
            yield batch.map(lambda t: _without(t, scanner.scan(t), mark) if t else t)

    cleaned = F.pandas_udf(redact, "string")
    return docs.withColumn(text_col, cleaned(docs[text_col]))


def _without(text: str, spans: list[tuple[str, int, int, int]], mark: str) -> str:
    out, at = [], 0
    for _, _, end, value in sorted(spans, key=lambda s: s[3]):
        if end <= at:
            continue
        if value >= at:
            out += [text[at:value], mark]
        at = end
    return "".join(out) + text[at:]
