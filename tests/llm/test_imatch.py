"""I-Match fingerprints: edits by direct slicing, and likeness of edited and of other texts."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import functions as F

from linkgraph.llm import imatch
from linkgraph.llm.imatch import fingerprint_report, lexicon, with_fingerprint

SCHEMA = "n_chars string, doc_id long, text string"


def _check_edits(rows, texts: dict[int, str]) -> None:
    order = sorted(texts, reverse=True)
    for r in rows:
        text, after = texts[r.doc_id], texts[order[(order.index(r.doc_id) + 1) % len(order)]]
        third = len(text) // 3
        edited = text[: len(text) - third] + after[:third]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1


def test_edited_texts_are_nearer_than_other_texts(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    rows = fingerprint_report(docs).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(rows) == len(texts)
    _check_edits(rows, texts)
    long = [r for r in rows if r.n_chars > 300]
    assert sum(r.near_edited > r.near_next for r in long) > 0.85 * len(long)
    same: dict[str, set] = {}
    for r in rows:
        same.setdefault(texts[r.doc_id], set()).add(r.fingerprint)
    assert all(len(prints) == 1 for prints in same.values())


def test_odd_texts(spark):
    texts = {5: "", 7: "é🙂b", 9: "", -3: "word " * 50_000, 11: " \n"}
    docs = spark.createDataFrame([("x", d, t or None) for d, t in texts.items()], SCHEMA)
    _check_edits(fingerprint_report(docs).collect(), texts)
    one = fingerprint_report(docs.where("doc_id = 7")).collect()
    assert [(r.near_next, r.n_chars) for r in one] == [(1.0, 3)]
    assert fingerprint_report(docs.limit(0)).collect() == []


def test_terms_that_share_a_slot_are_all_in_the_lexicon(spark, monkeypatch):
    monkeypatch.setattr(imatch, "SLOTS", 4)
    docs = spark.createDataFrame([("x", i, f"w{i // 2} v{i // 2}") for i in range(60)], SCHEMA)
    words = lexicon(docs, (0.0, 0.5))
    # Each text lacks one of the terms, and only that tells them apart.
    terms = [f"{letter}{i}" for letter in "vw" for i in range(30)]
    texts = spark.createDataFrame([("x", i, " ".join(t for t in terms if t != gone)) for i, gone in enumerate(terms)], SCHEMA)
    prints = with_fingerprint(texts, words, "text", "own").select(F.col("own")[0].alias("whole")).collect()
    assert len({r.whole for r in prints}) == len(terms)
