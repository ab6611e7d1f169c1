"""Vectorised words, hashes and folds of document texts.

Texts reach Python as UTF-8 bytes. A group of texts is laid end to end with a
space between them, so that words and character n-grams of thousands of
documents are hashed by a few numpy passes instead of a Python loop per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Lower-case words without ASCII punctuation; bytes of other letters stay.
LETTERS = LOWER.copy()
LETTERS[[i for i in range(128) if not chr(i).isalnum()]] = 32

BASE = np.uint64(0x9E3779B97F4A7C15)
UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
MIX = np.uint64(0xD6E8FEB86659FD93)
CHUNK_BYTES = 1 << 20


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``; a missing id counts as an empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def as_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text, empty for a missing one."""
    return F.coalesce(text, F.lit("")).cast("binary")


def chunks(texts: Sequence[bytes], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts that hold about ``limit`` bytes, or one text if that is longer."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def lay_out(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes with spaces around each, and where each text begins (plus the end of the last)."""
    data = np.frombuffer(b" " + b" ".join(texts) + b"      ", np.uint8)
    starts = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return data, starts


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << bits
    up, down = np.full(size, BASE), np.full(size, UNBASE)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values with their bits spread, so that high and low bits both serve as hashes."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    values = (values ^ (values >> np.uint64(29))) * MIX
    return values ^ (values >> np.uint64(32))


def words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end positions of every run without white space."""
    white = WHITE[data]
    edges = np.flatnonzero(white[1:] != white[:-1]) + 1
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial over its bytes, taken from running sums."""
    up, down = _powers(max(21, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mixed((sums[end] - sums[first]) * down[first])


def total_by_text(values: np.ndarray, positions: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values``, each at a position of the layout, for every text."""
    sums = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
    return np.diff(sums[np.searchsorted(positions, starts)])
