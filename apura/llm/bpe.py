"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Merging pairs in order of rank gives every prefix of a word exactly one last
token. So a word is encoded from left to right: at each position a suffix
automaton of the vocabulary yields the tokens that end there, and the one whose
pair with the last token before it is compatible is stored. Following the stored
tokens back from the end gives the ids, without ever merging.

Two tokens are compatible if merging the bytes of both would not join anything
across their border before each is complete. That is read off the merges that
built them: the right edge of the first and the left edge of the second.

The automaton is built once, on the driver, and travels as flat arrays. A task
encodes all new words of a batch side by side, letter by letter, so a step is a few
array operations for thousands of words. A single word costs about 0.1 ms a byte
that way, so one of a million letters takes minutes; ordinary ones share that cost.

The vocabulary file is a tokenizer description in JSON with an end-of-word
suffix. Texts are normalised and split as it says: canonical composition, lower
case, then contractions, letters, single digits and runs of other signs.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apura.llm.text import as_bytes
from apura.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d"
PIECES = regex.compile(rf"\p{{L}}+|\p{{N}}|{ENDINGS}|[^\s\p{{L}}\p{{N}}]+")
# Control signs at which splitting parts words, although they are no white space. While texts are split, code
# points that no text uses stand for them.
SEPARATORS = regex.compile("[\x1c-\x1f]")
HIDDEN = {0x1C + i: 0xFDD0 + i for i in range(4)}
SHOWN = {hidden: sign for sign, hidden in HIDDEN.items()}
# Runs of letters and signs whose ids a task remembers, and a power of two of tested pairs.
KNOWN_RUNS = 150_000
KNOWN_PAIRS = 18
BATCH_BYTES = 4 << 20
NEVER = 1 << 30


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 signs stand for themselves; the others follow from code point 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


# Letters and digits of Unicode 17 and later, as code points. The regex package knows them, the tokenizers library takes them for signs.
NEWER = """
558 58B-58C 88F C5C CDC 1C89 208F 209D-209F A7CB-A7CC A7CE-A7CF A7D2 A7D4 A7DA A7DC-A7DD A7E2 A7F1 AB6C-AB6D
107BB-107BF 10940-10959 10D50-10D65 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE
1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479
3D000-3FC3F
"""


@lru_cache(maxsize=1)
def known_pieces() -> regex.Pattern:
    """``PIECES`` without the newest letters and digits. It is slower, so it serves for other than ASCII signs only."""
    new = "".join("-".join(f"\\U{int(point, 16):08x}" for point in points.split("-")) for points in NEWER.split())
    letter, digit = rf"[\p{{L}}--[{new}]]", rf"[\p{{N}}--[{new}]]"
    return regex.compile(rf"{letter}+|{digit}|{ENDINGS}|(?:(?!{letter}|{digit})\S)+", regex.V1)


def pieces(run: str) -> list[str]:
    """The words of a run without white space: letters, single digits, contractions and other signs."""
    if run.isalpha():
        return [run]
    return (PIECES if run.isascii() else known_pieces()).findall(run.translate(SHOWN))


class SuffixAutomaton:
    """Finds, letter by letter, all words of a list that end at the current position of a text.

    States stand for sets of factors of the words with the same continuations.
    ``ends`` lists the words that end where a state is reached, longest first:
    its own and those of the states along its suffix links.
    """

    def __init__(self, words: dict[tuple[int, ...], int]):
        self.steps: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for word in words:
            last = 0
            for symbol in word:
                last = self._extend(last, symbol)
        own: dict[int, list[tuple[int, int]]] = {}
        for word, token in words.items():
            state = 0
            for symbol in word:
                state = self.steps[state][symbol]
            own.setdefault(state, []).append((len(word), token))
        self.ends: list[tuple[tuple[int, int], ...]] = [()] * len(self.steps)
        for state in sorted(range(1, len(self.steps)), key=self.length.__getitem__):
            above = self.ends[self.link[state]]
            self.ends[state] = (*sorted(own[state], reverse=True), *above) if state in own else above

    def _extend(self, last: int, symbol: int) -> int:
        known = self.steps[last].get(symbol)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, symbol, known)
        new = self._state(self.length[last] + 1, {}, 0)
        while last != -1 and symbol not in self.steps[last]:
            self.steps[last][symbol] = new
            last = self.link[last]
        if last != -1:
            old = self.steps[last][symbol]
            self.link[new] = old if self.length[old] == self.length[last] + 1 else self._split(last, symbol, old)
        return new

    def _split(self, last: int, symbol: int, old: int) -> int:
        """The part of state ``old`` that is reached from ``last``, as a state of its own."""
        part = self._state(self.length[last] + 1, dict(self.steps[old]), self.link[old])
        self.link[old] = part
        while last != -1 and self.steps[last].get(symbol) == old:
            self.steps[last][symbol] = part
            last = self.link[last]
        return part

    def _state(self, length: int, steps: dict[int, int], link: int) -> int:
        self.steps.append(steps)
        self.length.append(length)
        self.link.append(link)
        return len(self.steps) - 1


class Lookup:
    """A fixed table from whole numbers to whole numbers, as two sorted arrays."""

    def __init__(self, entries: dict[int, int]):
        self.keys = np.array([*sorted(entries), np.iinfo(np.int64).max], np.int64)
        self.values = np.array([*(entries[k] for k in self.keys[:-1].tolist()), 0], np.int32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each key, and whether there is one."""
        at = np.searchsorted(self.keys, keys)
        return self.values[at], self.keys[at] == keys


class Vocabulary:
    """Merges, tokens and their suffix automaton as arrays that are indexed by token id or state."""

    def __init__(self, description: dict):
        model = description["model"]
        suffix, vocab = model["end_of_word_suffix"], model["vocab"]
        self.special = {t["content"]: t["id"] for t in description["added_tokens"]}
        names = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        size = max(names) + 1
        self.names = pa.array([names.get(i) for i in range(size)], pa.string())
        code = {letter: byte for byte, letter in byte_letters().items()}
        # A word's last byte is a symbol of its own, 256 above the byte.
        symbols = {}
        for token, i in vocab.items():
            last = token.endswith(suffix)
            stem = [code[c] for c in (token[: -len(suffix)] if last else token)]
            if stem:
                symbols[i] = (*stem[:-1], stem[-1] + 256 * last)
        # The merge that makes each token first, -1 for single bytes, and the two tokens that it joins.
        self.rank, self.left, self.right = np.full(size, -1, np.int32), np.zeros(size, np.int32), np.zeros(size, np.int32)
        joined = {}
        for rank, pair in enumerate(model["merges"]):
            one, two = pair.split(" ") if isinstance(pair, str) else pair
            a, b, whole = vocab[one], vocab[two], vocab[one.removesuffix(suffix) + two]
            joined[a << 32 | b] = rank
            if self.rank[whole] < 0:
                self.rank[whole], self.left[whole], self.right[whole] = rank, a, b
        self.joined = Lookup(joined)
        # Tokens that merging their own bytes gives, and not others instead.
        merged = np.flatnonzero(self.rank >= 0)
        sound = np.ones(size, bool)
        sound[merged] = self.compatible(self.left[merged], self.right[merged], self.rank[merged])
        for token in merged[np.argsort(self.rank[merged])].tolist():
            sound[token] &= sound[self.left[token]] and sound[self.right[token]]
        self._flatten(SuffixAutomaton({s: i for i, s in symbols.items() if sound[i] and (len(s) == 1 or self.rank[i] >= 0)}), size)

    @cached_property
    def encoder(self) -> WordEncoder:
        """This process's encoder; it lives on from task to task with the vocabulary that it was sent."""
        return WordEncoder(self)

    def _flatten(self, automaton: SuffixAutomaton, size: int) -> None:
        self.steps = Lookup({state << 9 | symbol: following for state, steps in enumerate(automaton.steps) for symbol, following in steps.items()})
        self.link, self.length = np.array(automaton.link, np.int32), np.array(automaton.length, np.int32)
        # The longest token that ends at each state, the next shorter one after each token, and the tokens' lengths.
        self.longest = np.array([ends[0][1] if ends else 0 for ends in automaton.ends], np.int32)
        self.shorter, self.size = np.zeros(size, np.int32), np.zeros(size, np.int32)
        for ends in filter(None, set(automaton.ends)):
            for (length, token), (_, after) in zip(ends, [*ends[1:], (0, 0)], strict=True):
                self.size[token], self.shorter[token] = length, after

    def compatible(self, left: np.ndarray, right: np.ndarray, before: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether no merge of a rank below ``before`` would join bytes across the border of two neighbours.

        Going back in time from the finished tokens, the younger of the two
        neighbours at the border is undone first. A merge of both would have come
        first if it ranks before the merge that used up one of them; of equal
        merges the leftmost is done first.
        """
        fits, open_ = np.ones(len(left), bool), np.arange(len(left))
        before = np.broadcast_to(np.asarray(before, np.int32), left.shape)
        until_left = until_right = before
        while len(open_):
            rank, known = self.joined.find(left.astype(np.int64) << 32 | right)
            sooner = known & (rank < until_left) & np.where(until_right < before, rank <= until_right, rank < until_right)
            fits[open_[sooner]] = False
            born_left, born_right = self.rank[left], self.rank[right]
            on = ~sooner & ((born_left >= 0) | (born_right >= 0))
            undo = born_left >= born_right
            until_left, until_right = np.where(undo, born_left, until_left)[on], np.where(undo, until_right, born_right)[on]
            left, right = np.where(undo, self.right[left], left)[on], np.where(undo, right, self.left[right])[on]
            before, open_ = before[on], open_[on]
        return fits


class WordEncoder:
    """Packed little-endian 32-bit ids of texts. Runs without white space that were met before are remembered, up to a number."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}
        # Pairs tested before, each at a place that follows from its hash; a later one takes the place over.
        self.pairs, self.fitting = np.full(1 << KNOWN_PAIRS, -1, np.int64), np.zeros(1 << KNOWN_PAIRS, bool)
        special = vocabulary.special
        self.stand_ins = {name: chr(0xFDE0 + i) for i, name in enumerate(special)}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

    def fits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``compatible`` with a memory."""
        pairs = left.astype(np.int64) << 32 | right
        places = (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - KNOWN_PAIRS)).astype(np.int64)
        out, new = self.fitting[places], np.flatnonzero(self.pairs[places] != pairs)
        if len(new):
            out[new] = self.vocabulary.compatible(left[new], right[new])
            self.pairs[places[new]] = pairs[new]
            # Of several new pairs at one place the same one must be written to both arrays.
            won = new[self.pairs[places[new]] == pairs[new]]
            self.fitting[places[won]] = out[won]
        return out

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words side by side: the last token of each prefix, then back from the end."""
        if not words:
            return []
        v, data = self.vocabulary, [w.encode() for w in words]
        order = sorted(range(len(data)), key=lambda i: -len(data[i]))
        symbols = np.frombuffer(b"".join(data[i] for i in order), np.uint8).astype(np.int64)
        lengths = np.array([len(data[i]) for i in order])
        ends = np.cumsum(lengths)
        starts = ends - lengths
        symbols[ends - 1] += 256
        last = np.zeros(len(symbols), np.int32)
        state, size = np.zeros(len(data), np.int32), np.zeros(len(data), np.int32)
        for i in range(lengths[0]):
            # Words are sorted by length, so those that go on come first.
            n = int(np.searchsorted(-lengths, -i))
            self._step(state[:n], size[:n], symbols[starts[:n] + i])
            token, open_ = v.longest[state[:n]], np.arange(n)
            while len(open_):
                now = token[open_]
                length = v.size[now]
                good = length <= size[open_]
                inner = np.flatnonzero(good & (length <= i))
                good[inner] = self.fits(last[starts[open_[inner]] + i - length[inner]], now[inner])
                open_ = open_[~good]
                token[open_] = v.shorter[token[open_]]
            last[starts[:n] + i] = token
        chosen, at, alive = np.zeros(len(last), bool), ends - 1, np.arange(len(data))
        while len(alive):
            chosen[at[alive]] = True
            at[alive] -= v.size[last[at[alive]]]
            alive = alive[at[alive] >= starts[alive]]
        ids = last[chosen].astype("<u4").tobytes()
        bounds = [0, *(4 * np.cumsum(chosen)[ends - 1]).tolist()]
        out = [b""] * len(data)
        for i, a, b in zip(order, bounds[:-1], bounds[1:], strict=True):
            out[i] = ids[a:b]
        return out

    def _step(self, state: np.ndarray, size: np.ndarray, symbols: np.ndarray) -> None:
        """Move each state along its symbol, or along that of the longest suffix that has one."""
        v = self.vocabulary
        following, found = v.steps.find(state.astype(np.int64) << 9 | symbols)
        lost = np.flatnonzero(~found)
        while len(lost):
            state[lost] = v.link[state[lost]]
            size[lost] = v.length[state[lost]]
            following[lost], found = v.steps.find(state[lost].astype(np.int64) << 9 | symbols[lost])
            lost = lost[~found]
        state[:] = following
        size += 1

    def normalised(self, text: str) -> str:
        """The text as it is split into runs, with stand-ins for special tokens written out in it, which are runs of their own."""
        if self.marks and any(s in text for s in self.stand_ins):
            text = self.marks.sub(lambda m: f" {self.stand_ins[m[0]]} ", text)
        # Lower case letter by letter: a final sigma is a sigma like others.
        plain = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return plain.translate(HIDDEN) if SEPARATORS.search(plain) else plain

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text. Every word that is new to this process is encoded once."""
        split = pc.utf8_split_whitespace(pa.array([self.normalised(t) for t in texts], pa.large_string()))
        runs = split.flatten().dictionary_encode()
        distinct = runs.dictionary.to_pylist()
        new = [run for run in distinct if run not in self.known]
        if len(self.known) + len(new) > KNOWN_RUNS:
            self.known = {run: self.known[run] for run in distinct if run in self.known}
        parts = [pieces(run) for run in new]
        words = list({word for part in parts for word in part})
        ids = dict(zip(words, self.encode_words(words), strict=True)).__getitem__
        self.known.update((run, ids(part[0]) if len(part) == 1 else b"".join(map(ids, part))) for run, part in zip(new, parts, strict=True))
        self.known.update((mark, self.vocabulary.special[name].to_bytes(4, "little")) for name, mark in self.stand_ins.items())
        packed = pa.array([self.known[run] for run in distinct], pa.large_binary()).take(runs.indices)
        offsets = np.frombuffer(packed.buffers()[1] or bytes(8), "<i8")[split.offsets.to_numpy()].tolist()
        data = (packed.buffers()[2] or b"") if len(packed) else b""
        return [bytes(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]

    def decode(self, texts: list[bytes | None]) -> list[str]:
        """The tokens' own texts, end-of-word marks included, separated by spaces."""
        ids = np.frombuffer(b"".join(t or b"" for t in texts), "<u4")
        ends = np.cumsum([0, *(len(t or b"") // 4 for t in texts)])
        tokens = self.vocabulary.names.take(pa.array(ids))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens), " ").to_pylist()


def small_batches(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about 4 MB of one column, so that results of very long texts stay small too."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * BATCH_BYTES / max(1, batch.column(column).nbytes)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _mapped(df: DataFrame, source: str, target: str, kind: T.DataType, function: Callable[[list], list]) -> DataFrame:
    schema = T.StructType([f for f in df.schema.fields if f.name != target] + [T.StructField(target, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, source):
            values = pa.array(function(batch.column(source).to_pylist()), pa.binary() if isinstance(kind, T.BinaryType) else pa.string())
            kept = [c for c in batch.schema.names if c != target]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), values], [*kept, target])

    return df.mapInArrow(run, schema)


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer description; by default that in the folder which TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def _compiled(description: str) -> Vocabulary:
    return Vocabulary(json.loads(description))


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with a column of token ids, packed as little-endian 32-bit integers, as training shards store them.

    ``vocabulary`` is the tokenizer description itself; what is built from it
    travels with the job, so executors need no file. A missing text is encoded like an empty one,
    to no ids. A column that has the result's name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_compiled(vocabulary))
    return _mapped(docs.withColumn(text, F.coalesce(F.col(text), F.lit(""))), text, ids, T.BinaryType(), lambda texts: shared.value.encoder.encode(texts))


def decode_ids(docs: DataFrame, vocabulary: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text of their packed token ids: token texts separated by spaces."""
    shared = docs.sparkSession.sparkContext.broadcast(_compiled(vocabulary))
    return _mapped(docs, ids, text, T.StringType(), lambda texts: shared.value.encoder.decode(texts))


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the text they decode to.

    Missing and empty texts have no tokens; repeated rows and ids stay as they are.
    """
    encoded = encode_texts(docs.select("doc_id", "text"), vocabulary).select("doc_id", "ids")
    decoded = decode_ids(encoded, vocabulary)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(as_bytes(F.col("decoded")), 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of ``<folder>/documents.parquet``."""
    return token_digests(read_table(spark, folder, "documents"), read_vocabulary())
