"""Piece counts against cutting every word greedily."""

from __future__ import annotations

import random
import unicodedata

import pytest

from linkgraph.llm.jobs import vocabulary_token_counts
from linkgraph.llm.token_counts import token_counts, word_piece_counts


def _slow(text: str | None, pieces: set[bytes]) -> tuple[int, int]:
    words, n = (text or "").encode().split(), 0
    for word in words:
        rest = b" " + word
        while rest:
            size = max(k for k in range(1, min(9, len(rest)) + 1) if rest[:k] in pieces)
            rest, n = rest[size:], n + 1
    return len(words), n


def test_counts_equal_greedy_cutting(spark):
    rnd = random.Random(3)
    pieces = {bytes([b]) for b in range(256)} | {b" " * (k % 2) + bytes(rnd.choice(b"abc") for _ in range(rnd.randrange(1, 9))) for k in range(150)}
    texts = [None, "", " \n", "é日本 🙂\x00 a", "a" * 30_000] + [
        "".join(rnd.choice("abcabcabc \t\n") for _ in range(rnd.randrange(400))) for _ in range(300)
    ]
    docs = spark.createDataFrame([("old", i // 2, t) for i, t in enumerate(texts)], "n_tokens string, doc_id long, text string")
    got = sorted(tuple(r) for r in token_counts(docs, list(pieces)).collect())
    assert got == sorted((i // 2, *_slow(t, pieces)) for i, t in enumerate(texts))
    assert token_counts(docs.limit(0), list(pieces)).collect() == []


def test_a_vocabulary_without_all_bytes_is_refused(spark):
    with pytest.raises(ValueError, match="single bytes"):
        token_counts(spark.createDataFrame([("a",)], "text string"), [b"a"])


def _slow_marked(text: str | None, pieces: list) -> tuple[int, int, int]:
    begin = {p for p in pieces if p and not p.startswith("##")}
    more = {p[2:] for p in pieces if p and p.startswith("##")} - {""}
    longest = max(map(len, begin | more))
    words, run = [], ""
    for c in (text or "").lower() + " ":
        if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd":
            run += c
            continue
        words += [run] * (run != "") + [c] * (not c.isspace())
        run = ""
    tokens = unknown = 0
    for word in words:
        n, known, rest = 0, begin, word
        while rest:
            size = next((k for k in range(min(longest, len(rest)), 0, -1) if rest[:k] in known), 0)
            if not size:
                n, unknown = 1, unknown + 1
                break
            n, known, rest = n + 1, more, rest[size:]
        tokens += n
    return len(words), tokens, unknown


def test_marked_pieces_equal_greedy_cutting(spark):
    rnd = random.Random(8)
    pieces = [None, "", "##", "#", "###", "a", "b", "##a", "##b", "é", "##\u0301", "日本", "##語"]
    pieces += ["##" * rnd.randrange(2) + "".join(rnd.choice("abc") for _ in range(rnd.randrange(1, 7))) for _ in range(60)]
    texts = [None, "", " \u3000\n", "É e\u0301 日本語 日本 🙂## ab-ab A\u00a0B ٣ ½", "ab" * 20_000, "ab" * 20_000 + "x"]
    texts += ["".join(rnd.choice("abcABC#ab \t") for _ in range(rnd.randrange(300))) for _ in range(300)]
    docs = spark.createDataFrame([("old", i // 2, t) for i, t in enumerate(texts)], "n_unknown string, doc_id long, text string")
    got = word_piece_counts(docs, pieces)
    assert got.columns == ["doc_id", "n_words", "n_tokens", "n_unknown"]
    want = sorted((i // 2, *_slow_marked(t, pieces)) for i, t in enumerate(texts))
    assert sorted(map(tuple, got.collect())) == want and 0 < sum(w[3] for w in want) < sum(w[1] for w in want) / 2
    assert sorted(map(tuple, word_piece_counts(docs, []).collect())) == sorted((w[0], w[1], w[1], w[1]) for w in want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_by_the_stored_vocabulary(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    pieces = [r.piece for r in spark.read.parquet(f"{root}/word_pieces.parquet").collect()]
    got = sorted(map(tuple, vocabulary_token_counts(spark, root).collect()))
    assert got == sorted((d.doc_id, *_slow_marked(d.text, pieces)) for d in docs)
