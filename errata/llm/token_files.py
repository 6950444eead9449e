"""Token-id files: documents in order, each compressed alone with a shared dictionary.

A folder holds ``dictionary`` (zstandard, trained on serialized id arrays),
binary files of compressed documents, and ``catalog``, a Parquet table that
names the files of the finished run with the number of ids before each.  A
file has, in this order: the magic string and the dictionary's SHA-256; one
zstandard frame per document; an index (an Arrow table of document id, frame
offset, frame length, ids before it in the file, number of ids); the offset of
that index as 8 bytes.  So one document is read by two short accesses.
"""

from __future__ import annotations

import hashlib
import io
import os
import re
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from errata.llm.words import blocks
from errata.session import ship_package

MAGIC = b"TOKENS01"
#: Documents from which the dictionary is trained, their longest text, and the dictionary's size.
SAMPLE_DOCS, SAMPLE_CHARS, DICTIONARY_BYTES = 1000, 20_000, 65_536
#: Distinct pieces whose ids a worker remembers, and bytes of text that it encodes at once.
REMEMBERED_PIECES, BLOCK_BYTES = 700_000, 8_000_000

# What a byte stands for: white space, a letter or digit, a sign, or part of a character beyond ASCII.
_SPACE, _WORD, _SIGN, _BEYOND = range(4)
_KIND = np.full(256, _BEYOND, np.uint8)
_KIND[:128] = [_SPACE if chr(b).isspace() and b not in range(28, 32) else _WORD if chr(b).isalnum() else _SIGN
               for b in range(128)]
# Bytes before the last one in the UTF-8 form of white space beyond ASCII.
_IN_WIDE_SPACE = np.isin(np.arange(256), [0xC2, 0x9A, 0x80, 0x81])
_TOKENIZERS: dict[str, PieceTokenizer] = {}


def piece_starts(data: np.ndarray) -> np.ndarray:
    """Marks bytes of UTF-8 ``data`` at which the split pattern of byte-level BPE always begins a match.

    These are white space behind anything else, and a sign behind a letter or
    digit.  Behind a character that may be white space beyond ASCII none is
    taken; pieces are then longer, with the same ids.
    """
    kind = _KIND[data]
    before, here = kind[:-1], kind[1:]
    wide = before == _BEYOND
    wide[1:] &= _IN_WIDE_SPACE[data[:-2]]
    starts = np.zeros(len(data), bool)
    starts[1:] = (here == _SPACE) & (before != _SPACE) & ~wide | (here == _SIGN) & (before == _WORD)
    return starts


class PieceTokenizer:
    """Ids of whole texts by the tokenizers library, which sees each distinct piece once."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        self.library.encode_special_tokens = True
        self.width = "<u2" if self.library.get_vocab_size() <= 65_536 else "<u4"
        self.ids: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of each text; special tokens are never added, and their names in a text are plain text."""
        for first, last in blocks(texts, BLOCK_BYTES):
            data = [text.encode() for text in texts[first:last]]
            ends = np.cumsum([0, *map(len, data)])
            buffer = np.frombuffer(b"".join(data), np.uint8)
            starts = np.append(piece_starts(buffer), True)
            starts[ends] = True
            cuts = np.flatnonzero(starts)
            pieces = pa.LargeStringArray.from_buffers(
                len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(buffer)).dictionary_encode()
            ids = self._piece_ids(pieces.dictionary.to_pylist())
            sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // np.dtype(self.width).itemsize
            # The ids of all pieces in order, picked from those of the distinct pieces.
            which = pieces.indices.to_numpy()
            size = sizes[which]
            until = np.cumsum(size)
            place = np.repeat((np.cumsum(sizes) - sizes)[which] - until + size, size) + np.arange(size.sum())
            tokens = np.frombuffer(b"".join(ids), self.width)[place]
            bounds = np.append(0, until)[np.searchsorted(cuts, ends)]
            yield from (tokens[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True))

    def _piece_ids(self, pieces: list[str]) -> list[bytes]:
        if len(self.ids) > REMEMBERED_PIECES:
            self.ids.clear()
        new = [piece for piece in pieces if piece not in self.ids]
        code = np.dtype(self.width).char
        made = self.library.encode_batch_fast(new, add_special_tokens=False)
        self.ids.update((p, array(code, e.ids).tobytes()) for p, e in zip(new, made, strict=True))
        return list(map(self.ids.__getitem__, pieces))


def _tokenizer(definition: str) -> PieceTokenizer:
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _TOKENIZERS:
        _TOKENIZERS[key] = PieceTokenizer(definition)
    return _TOKENIZERS[key]


def train_dictionary(docs: DataFrame, definition: str, end_id: int) -> bytes:
    """A dictionary from the ids of a bounded sample of ``docs``; empty if they are too few to train on."""
    size = F.length("text")
    sample = docs.select("text").where((size > 0) & (size <= SAMPLE_CHARS)).limit(SAMPLE_DOCS)
    tokenizer = _tokenizer(definition)
    ids = [np.append(x, end_id).astype(tokenizer.width).tobytes()
           for x in tokenizer.encode([r.text for r in sample.toLocalIterator()])]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, ids).as_bytes()
    except zstandard.ZstdError:
        return b""


def _files(folder: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("/") else re.sub("^file:/*", "/", folder))


def _dictionary(data: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(data)} if data else {}


def write_token_files(docs: DataFrame, folder: str, definition: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Write the ids of every row's whole text, with ``end_id`` behind it, to the new ``folder``.

    Documents go in ascending order of id, then text; null ids come first.  A
    null or empty text has the end id alone, repeated rows are written as
    often as they come, an empty table gives an empty catalog, and other
    columns are ignored.  ``folder`` must be on storage that all executors
    share.  Every task attempt writes a file of its own and the catalog names
    only those of attempts that counted.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    dictionary = train_dictionary(rows, definition, end_id)
    fs, root = _files(folder)
    fs.create_dir(root)
    with fs.open_output_stream(f"{root}/dictionary") as out:
        out.write(dictionary)
    shared = spark.sparkContext.broadcast((definition, dictionary))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, dictionary = shared.value
        tokenizer = _tokenizer(definition)
        compressor = zstandard.ZstdCompressor(level=1, **_dictionary(dictionary))
        batch = next(batches, None)
        if batch is None:
            return
        end = np.array(end_id, tokenizer.width).tobytes()
        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.tokens"
        fs, root = _files(folder)
        ids, offsets, sizes, starts, counts, total = [], [], [], [], [], 0
        with fs.open_output_stream(f"{root}/{name}") as raw:
            out = io.BufferedWriter(_Sink(raw), 4 << 20)
            at = out.write(MAGIC + hashlib.sha256(dictionary).digest())
            while batch is not None:
                ids.append(batch.column(0))
                for tokens in tokenizer.encode([t or "" for t in batch.column(1).to_pylist()]):
                    frame = compressor.compress(tokens.tobytes() + end)
                    out.write(frame)
                    for column, value in ((offsets, at), (sizes, len(frame)), (starts, total), (counts, len(tokens) + 1)):
                        column.append(value)
                    at += len(frame)
                    total += len(tokens) + 1
                batch = next(batches, None)
            index = pa.table({"doc_id": pa.chunked_array(ids), "offset": offsets, "size": sizes, "start": starts,
                              "n_tokens": counts})
            with pa.ipc.new_stream(held := io.BytesIO(), index.schema) as writer:
                writer.write_table(index)
            out.write(held.getvalue() + at.to_bytes(8, "little"))
            out.flush()
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([TaskContext.get().partitionId()], pa.int32()), "file": [name], "n_docs": [len(counts)],
            "n_tokens": [total], "width": [tokenizer.width]})

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, "part int, file string, n_docs bigint, n_tokens bigint, width string") \
        .write.parquet(f"{folder}/catalog")


class _Sink(io.RawIOBase):
    """Lets Python's buffering stand before an Arrow stream."""

    def __init__(self, stream: pa.NativeFile):
        self.stream = stream

    def writable(self) -> bool:
        return True

    def write(self, data) -> int:
        self.stream.write(bytes(data))
        return len(data)


def read_token_files(spark: SparkSession, folder: str, id_type: str = "bigint") -> DataFrame:
    """The documents of ``folder``: doc_id, start (ids of all documents before it), n_tokens and ids.

    ``ids`` is binary, unsigned 32-bit little-endian integers.
    """
    ship_package(spark)
    catalog = spark.read.parquet(f"{folder}/catalog")
    # One row per file: the running sum needs no more than the catalog in one task.
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = catalog.select("file", "width", F.coalesce(before, F.lit(0)).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _files(folder)
        with fs.open_input_file(f"{root}/dictionary") as file:
            dictionary = file.read()
        decompressor = zstandard.ZstdDecompressor(**_dictionary(dictionary))
        for row in (r for batch in batches for r in batch.to_pylist()):
            with fs.open_input_file(f"{root}/{row['file']}") as file:
                index = read_index(file, dictionary)
                for part in index.to_batches(max_chunksize=500):
                    ids = [read_ids(file, decompressor, d["offset"], d["size"], row["width"]).astype("<u4").tobytes()
                           for d in part.select(["offset", "size"]).to_pylist()]
                    yield pa.RecordBatch.from_arrays(
                        [part["doc_id"], pc.add(part["start"], row["base"]), part["n_tokens"], pa.array(ids, pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])

    return files.repartition(max(1, catalog.count())).mapInArrow(
        read, f"doc_id {id_type}, start bigint, n_tokens bigint, ids binary")


def read_index(file: pa.NativeFile, dictionary: bytes) -> pa.Table:
    """The index of an open file, after a check that ``dictionary`` is the one it was written with."""
    file.seek(0)
    if file.read(len(MAGIC) + 32) != MAGIC + hashlib.sha256(dictionary).digest():
        raise ValueError("not a token file of this dictionary")
    end = file.size() - 8
    file.seek(end)
    at = int.from_bytes(file.read(8), "little")
    file.seek(at)
    return pa.ipc.open_stream(file.read(end - at)).read_all()


def read_ids(file: pa.NativeFile, decompressor: zstandard.ZstdDecompressor, offset: int, size: int,
             width: str) -> np.ndarray:
    """The ids of one document by its index entry; ``decompressor`` has the folder's dictionary."""
    file.seek(offset)
    return np.frombuffer(decompressor.decompress(file.read(size)), width)
