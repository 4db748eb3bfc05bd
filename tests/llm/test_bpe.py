"""Byte-level BPE against the tiktoken library."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import tiktoken

from linkgraph.llm.bpe import SPLIT_PATTERN, BytePairTokenizer, encode_texts, encoding_digest, read_ranks


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _odd_texts() -> list[str]:
    rnd = random.Random(2)
    signs = "ab cdeö ñ'sllt  \n\t\r\x0b\x1c\x85\xa0 　,.!?0123456789%$日本é́🙂🏳️‍<|endoftext|>"
    return ["", " ", "a", "abab" * 3000, "a" * 20_000, "it's we'll I'D", "\n\n  x  \n"] + [
        "".join(rnd.choice(signs) for _ in range(rnd.randrange(1, 300))) for _ in range(400)
    ]


def test_ids_equal_the_library(ranks, library):
    own = BytePairTokenizer(ranks)
    for text in _odd_texts():
        ids = own.encode(text)
        assert ids == library.encode_ordinary(text), text[:80]
        assert own.decode(ids) == text.encode()
        for match in own.matches(text):
            assert list(own.merged(match.encode())) == list(own.match_ids[match]) or match.encode() in ranks


def test_small_vocabularies_merge_like_the_library():
    for merges in ([], [b"ab"], [b"bc", b"ab", b"abc", b"aa", b"aaa", b"aabc", b"ca"]):
        ranks = {token: i for i, token in enumerate([*(bytes([b]) for b in range(256)), *merges])}
        library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        rnd, own = random.Random(3), BytePairTokenizer(ranks)
        for size in range(40):
            text = "".join(rnd.choice("abc") for _ in range(size))
            assert own.encode(text) == library.encode_ordinary(text)


def test_documents_keep_their_rows_and_columns(spark, ranks, library):
    texts = [None, "", "Über den Wolken", "same", "same", "x" * 50_000]
    docs = spark.createDataFrame([(i // 2, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = encode_texts(docs, ranks)
    assert encoded.columns == ["doc_id", "ids", "decoded"]
    got = sorted(tuple(r) for r in encoding_digest(encoded).collect())
    want = []
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        want.append((i // 2, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert got == sorted(want)
    assert encode_texts(docs.limit(0), ranks).collect() == []


def test_a_vocabulary_without_all_bytes_is_refused(spark):
    with pytest.raises(ValueError, match="single bytes"):
        encode_texts(spark.createDataFrame([("a",)], "text string"), {b"a": 0})
