"""Words, word hashes and shingles of many texts at once, in numpy.

Words are runs of characters other than space, tab, newline, vertical tab,
form feed and carriage return.  A batch of texts is one byte buffer, so the
work per text is vectorised; :func:`blocks` bounds the size of a buffer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes of text handled at once; numpy needs about 40 times as much memory.
BLOCK_BYTES = 2_000_000

_RANDOM = np.random.RandomState(20_250_301)
_BYTE_VALUE = _RANDOM.randint(1, 2**62, 256).astype(np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blocks(texts: list[str | None], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` of about ``limit`` characters; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= limit:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


class Words:
    """Word hashes of several texts: ``hashes[bounds[d]:bounds[d + 1]]`` are those of text ``d``."""

    def __init__(self, texts: list[str | None], lower: bool = False):
        data = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        self.buffer = np.frombuffer(b"\n".join(data) + b"\n", np.uint8)
        self.offsets = np.zeros(len(data) + 1, np.int64)
        np.cumsum([len(d) + 1 for d in data], out=self.offsets[1:])
        raw = _LOWER[self.buffer] if lower else self.buffer
        space = _SPACE[raw]
        edge = np.diff(np.concatenate(([1], space.view(np.int8))))
        self.starts, self.ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        if len(self.starts):
            length = self.ends - self.starts
            powers = np.full(int(length.max()) + 1, _STEP, np.uint64)
            powers[0] = 1
            powers = np.multiply.accumulate(powers)
            inside = np.flatnonzero(~space)
            place = inside - np.repeat(self.starts, length)
            value = _BYTE_VALUE[raw[inside]] * powers[place]
            first = np.concatenate(([0], np.cumsum(length)[:-1]))
            self.hashes = mix(np.add.reduceat(value, first) + length.astype(np.uint64))
        else:
            self.hashes = np.zeros(0, np.uint64)
        self.bounds = np.searchsorted(self.starts, self.offsets)

    def shingles(self, size: int) -> Iterator[np.ndarray]:
        """Per text, the sorted distinct hashes of its ``size``-word shingles.

        A text with fewer words has one shingle, all its words; one without words has none.
        """
        grams = self.grams(size)
        for a, b in zip(self.bounds[:-1], self.bounds[1:], strict=True):
            if b - a >= size:
                yield np.unique(grams[a:b - size + 1])
            elif b > a:
                yield mix(combine([self.hashes[i:i + 1] for i in range(a, b)]) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)

    def grams(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each word on; those that run over a text's end mean nothing."""
        n = len(self.hashes) - size + 1
        return mix(combine([self.hashes[i:i + n] for i in range(size)])) if n > 0 else np.zeros(0, np.uint64)


def combine(parts: list[np.ndarray]) -> np.ndarray:
    """One hash from several, in order."""
    out = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        out = (out ^ part) * _STEP + np.uint64(1)
        out ^= out >> np.uint64(29)
    return out
