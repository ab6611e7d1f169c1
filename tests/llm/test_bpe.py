"""Encoding by prefixes against the tokenizers library, id by id, on odd made-up texts and the small table."""

import hashlib
import os
import random

import numpy as np
from tokenizers import Tokenizer

from apura.llm import bpe

ODD = [None, "", " \t\n", "It'll be the WORLD's ΑΣ İ ß ﬁ", "<|endoftext|>a <|startoftext|>", "a\x1cb\x85c 3½ ²", "日本語 😀👍🏽 é é !!!'s", "a" * 5000, "ab" * 3000 + " x", "\0\x01"]


def library():
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    own.no_truncation()
    own.no_padding()
    return own


def test_ids_and_decoded_texts_equal_the_librarys(spark):
    rng = random.Random(2)
    texts = [*ODD, *("".join(rng.choices("abeinorst ' ", k=rng.randint(1, 60))) for _ in range(3000))]
    docs = spark.createDataFrame([(i % 50, t, b"x") for i, t in enumerate(texts)], "doc_id long, text string, ids binary")
    vocabulary, own = bpe.read_vocabulary(), library()
    encoded = bpe.decode_ids(bpe.encode_texts(docs.repartition(3), vocabulary), vocabulary)
    assert encoded.count() == len(texts)
    for row in encoded.collect():
        ids = own.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids, row.text
        assert row.decoded == own.decode(ids, skip_special_tokens=False)


def test_digests(spark):
    docs = spark.createDataFrame([(1, "Hello, world"), (None, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in bpe.token_digests(docs, bpe.read_vocabulary()).collect()}
    own = library()
    ids = own.encode("Hello, world", add_special_tokens=False).ids
    assert got[1].n_tokens == len(ids) == 3
    assert got[1].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
    assert got[1].decoded_sha256 == hashlib.sha256(own.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert (got[None].n_tokens, got[None].ids_sha256) == (0, hashlib.sha256(b"").hexdigest())
    assert bpe.token_digests(docs.limit(0), bpe.read_vocabulary()).count() == 0
