"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed as a compressor does: each phrase is the shortest run of words not
seen as a phrase before, so phrases grow where a text repeats itself. Two texts
that would compress well together share many phrases. The fingerprint is a
minimum-hash signature of the phrase set: phrases are dealt into bins by their hash,
and each bin keeps a byte of its smallest. The share of equal bytes estimates the
share of phrases that two texts have in common, without looking at the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from apura.llm import text as tx

BINS = 128
# A dictionary of so many phrases is closed and a new one begun, which bounds the memory for very long texts.
DICTIONARY = 1 << 20
FACTOR, MASK = 0x9E3779B97F4A7C15, (1 << 64) - 1
# First UTF-8 bytes of letters from scripts without spaces, three bytes each: every such letter is a word.
IDEOGRAPHS = np.zeros(256, bool)
IDEOGRAPHS[0xE3:0xEA] = True


def symbols(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, text after text, and where each text's begin (plus the end)."""
    data, starts = tx.lay_out(texts)
    black, single = ~tx.WHITE[data], IDEOGRAPHS[data]
    edge = np.ones(len(data), bool)
    edge[1:] = (black[1:] != black[:-1]) | single[1:]
    edge[3:] |= single[:-3]
    places = np.flatnonzero(edge)
    words = black[places]
    first, end = places[words], np.append(places[1:], len(data))[words]
    return tx.word_hashes(data, first, end), np.searchsorted(first, starts)


def lowest(phrases: set[int]) -> np.ndarray:
    """The smallest phrase hash of each bin; the largest number where there is none."""
    out = np.full(BINS, MASK, np.uint64)
    values = np.sort(tx.mixed(np.fromiter(phrases, np.uint64, len(phrases))))
    bins, places = np.unique(values // np.uint64(2**64 // BINS), return_index=True)
    out[bins.astype(int)] = values[places]
    return out


def signature(words: list[int]) -> bytes:
    """One byte for each bin of a text's phrases, 0 for an empty bin."""
    least, seen, phrase = np.full(BINS, MASK, np.uint64), set(), 0
    for word in words:
        phrase = (phrase * FACTOR + word) & MASK
        if phrase not in seen:
            seen.add(phrase)
            phrase = 0
            if len(seen) == DICTIONARY:
                least, seen = np.minimum(least, lowest(seen)), set()
    least = np.minimum(least, lowest(seen))
    return np.where(least == MASK, 0, least % np.uint64(255) + np.uint64(1)).astype(np.uint8).tobytes()


def _fingerprints(texts: pa.Array) -> pa.Array:
    values, out = texts.to_pylist(), []
    for a, b in tx.chunks(values):
        words, bounds = symbols(values[a:b])
        words = words.tolist()
        out += [signature(words[i:j]) for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
    return pa.array(out, pa.binary())


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text, 128 bytes.

    Equal texts have equal fingerprints, and so have texts that differ in white
    space only. Missing and empty texts and those of white space have no phrases:
    all bytes are 0. Texts of any length are parsed whole.
    """
    return F.arrow_udf(_fingerprints, "binary")(tx.as_bytes(text))


def _alike(one: pa.Array, two: pa.Array) -> pa.Array:
    a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, BINS) for x in (one, two))
    filled = ((a > 0) | (b > 0)).sum(1)
    equal = np.where(filled > 0, ((a == b) & (a > 0)).sum(1) / np.maximum(filled, 1), 1.0)
    # One in 255 bytes of different phrases is equal by chance.
    return pa.array(np.clip((255 * equal - 1) / 254, 0, 1))


def likeness(one: Column, two: Column) -> Column:
    """The estimated share of phrases that two fingerprints have in common, from 0 to 1; two without phrases are alike.

    A missing fingerprint counts as one without phrases.
    """
    known = lambda f: F.coalesce(f, F.lit(bytes(BINS)))
    return F.arrow_udf(_alike, "double")(known(one), known(two))
