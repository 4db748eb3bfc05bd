"""Repeated passages against a dictionary of all 50-byte strings."""

from __future__ import annotations

import random

import numpy as np

from linkgraph.llm.passages import DROPPED_BITS, _packed_hashes, _unpacked_hashes, without_repeated_passages

SCHEMA = "kept string, doc_id long, text string"


def _slow(texts: dict[int, bytes]) -> dict:
    first: dict[bytes, int] = {}
    for doc in sorted(texts):
        for i in range(len(texts[doc]) - 49):
            first.setdefault(texts[doc][i : i + 50], doc)
    out = {}
    for doc, text in texts.items():
        gone = [False] * len(text)
        for i in range(len(text) - 49):
            if first[text[i : i + 50]] < doc:
                gone[i : i + 50] = [True] * 50
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = (len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone, strict=True) if not g))
    return out


def test_removed_bytes_equal_a_search_for_every_string(spark):
    rnd = random.Random(7)
    pieces = ["".join(rnd.choice("abc é") for _ in range(rnd.choice([20, 49, 50, 51, 80, 300]))) for _ in range(40)]
    texts = {i * 3: "".join(rnd.choice(pieces)[rnd.randrange(15) :] for _ in range(rnd.randrange(8))) for i in range(150)}
    texts |= {1000: "a" * 500, 1001: "a" * 49, 1002: "a" * 60, 1003: "", 1004: None, 1005: "ab" * 20_000, 1006: "ab" * 100}
    docs = spark.createDataFrame([("x", d, t) for d, t in texts.items()], SCHEMA)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeated_passages(docs).collect()}
    want = _slow({d: (t or "").encode() for d, t in texts.items()})
    assert got == want and sum(w[1] for w in want.values()) > 10_000


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([("x", 1, "y" * 70)] * 2 + [("x", 2, "z" + "y" * 55)], SCHEMA)
    assert sorted((r.doc_id, r.n_removed) for r in without_repeated_passages(docs).collect()) == [(1, 0), (1, 0), (2, 55)]
    assert without_repeated_passages(docs.limit(0)).collect() == []


def test_hashes_take_less_than_half_their_size():
    hashes = np.unique(np.random.default_rng(3).integers(0, 2**64, 20_000, np.uint64) >> DROPPED_BITS)
    packed = _packed_hashes(hashes)
    assert len(packed) < 4 * len(hashes)
    assert (_unpacked_hashes(packed) == hashes).all()
    assert len(_unpacked_hashes(_packed_hashes(hashes[:0]))) == 0
