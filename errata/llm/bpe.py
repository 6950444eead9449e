"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from errata.llm.words import blocks
from errata.session import ship_package

#: Split pattern of the GPT-2 family; a rank file belongs to one pattern.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters of text given to the library at once.
PIECE_CHARS = 100_000

# A match never reaches from a printed ASCII character over the white space after it.
_BOUNDARY = re.compile(r"(?<=[!-~])(?=[ \n])")
# The library's pattern engine overflows its stack on white space of about a million characters.  These are the
# characters that the pattern's \s stands for; Python's own has four more.
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

_ENCODERS: dict[int, Encoder] = {}


class Encoder:
    """Encodes texts of any length and decodes ids to bytes."""

    def __init__(self, ranks: bytes, pattern: str = PATTERN):
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines() if line.strip())
        self.library = tiktoken.Encoding("local", pat_str=pattern, special_tokens={}, mergeable_ranks={
            base64.b64decode(token): int(rank) for token, rank in pairs})

    def encode(self, text: str) -> list[int]:
        if len(text) <= PIECE_CHARS:
            return self._encode_piece(text)
        ids, start = [], 0
        while start < len(text):
            cut = _BOUNDARY.search(text, start + PIECE_CHARS)
            end = cut.start() if cut else len(text)
            ids += self._encode_piece(text[start:end])
            start = end
        return ids

    def _encode_piece(self, text: str) -> list[int]:
        ids, start = [], 0
        for run in _LONG_SPACE.finditer(text) if len(text) >= 10_000 else ():
            # White space before anything else leaves its last character to the next match.
            end = run.end() - (run.end() < len(text))
            ids += self.library.encode_ordinary(text[start:run.start()])
            ids += self.library._encode_single_piece(text[run.start():end])
            start = end
        return ids + self.library.encode_ordinary(text[start:])

    def decode(self, ids: list[int]) -> bytes:
        return self.library.decode_bytes(ids)


def read_ranks(path: str) -> bytes:
    """The rank file at ``path``, read on the driver; its size is that of a vocabulary."""
    with open(path, "rb") as file:
        return file.read()


def worker_encoder(ranks: bytes) -> Encoder:
    """One encoder per Python worker and rank file."""
    key = hash(ranks)
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(ranks)
    return _ENCODERS[key]


def _id_lists(ids: list[np.ndarray]) -> pa.ListArray:
    """Token ids as 32-bit numbers; as Python objects they would take nine times the memory."""
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int32)))


def encode_documents(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text",
                     decoded: bool = False) -> DataFrame:
    """One row (doc_id, ids) per row of ``docs``: the token ids of its whole text.

    With ``decoded`` there is also the binary column of that name, the bytes
    that the ids stand for, from the same pass.  A null or empty text has no
    ids.  Rows are independent, so repeated rows and ids stay as they are, and
    other columns are ignored.
    """
    spark: SparkSession = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(ranks)
    rows = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in blocks(texts):
                ids = [np.array(encoder.encode(t or ""), np.int32) for t in texts[a:b]]
                columns = {"doc_id": batch.column(0).slice(a, b - a), "ids": _id_lists(ids)}
                if decoded:
                    columns["decoded"] = pa.array([encoder.decode(i.tolist()) for i in ids], pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {kind}, ids array<int>" + (", decoded binary" if decoded else ""))


def decode_documents(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``decoded``, the bytes that the ids stand for; null ids stay null."""
    ship_package(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        encoder = worker_encoder(shared.value)
        return ids.map(lambda x: None if x is None else encoder.decode(x.tolist()))

    return encoded.withColumn("decoded", decode("ids"))
