"""Counts of texts and the removals of all filter orders against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np

from linkgraph.llm import filter_audit
from linkgraph.llm.filter_audit import _distinct, filter_interactions, text_counts


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall(r"[#$%&*|]", text))


def _texts(n):
    rnd = random.Random(5)
    pool = ["a", "B", "ab", "Ünï", "語", "x" * 40, "x" * 41, "12345678", "123456789", "a\u00a0b", "#", "WORD", "\x1f", "\x00", "a\x00"] + [f"w{i}" for i in range(90)]
    for _ in range(n):
        yield "".join(rnd.choice(pool) + rnd.choice([" ", " ", "\n", "\t\r", ""]) for _ in range(rnd.choice([0, 1, 5, 99, 130, 200])))


def test_counts_equal_those_of_strings(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "BYTES", 500)
    texts = [None, "", " ", "\n\n", "y" * 300_000, "A b " * 100_000, *_texts(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:6] for r in text_counts(docs).collect()}
    assert got == {i: _counts(t or "") for i, t in enumerate(texts)}
    assert text_counts(docs.limit(0)).collect() == []


def test_distinct_rows_with_equal_codes():
    rnd = np.random.default_rng(1)
    keys = [rnd.integers(0, 40, 5000), rnd.integers(0, 40, 5000).astype(np.uint64) << np.uint64(60)]
    rows = _distinct(keys)
    pairs = list(zip(*(k.tolist() for k in keys), strict=True))
    assert len(rows) == len(set(pairs)) == len({pairs[i] for i in rows})


def test_all_orders_equal_plain_removal(spark):
    rnd = random.Random(6)
    texts = list(_texts(40)) + [None, ""]
    ids = rnd.sample(range(1000), 130)
    rows = [(i, rnd.choice(texts), rnd.choice(["en", "de", None, ""]), "clash") for i in ids]
    rows += [(5000, "only here", "fr", "clash")]
    labels = [(i, rnd.choice([0, 1, None]), rnd.choice([0, 1, None])) for i in ids[::2]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, part string")
    got = filter_interactions(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    label = {i: (q, t) for i, q, t in labels}
    fails = {}
    for i, text, _, _ in rows:
        words, distinct, capitals, chars, symbols = _counts(text or "")
        copy = any(j < i and (other or "") == (text or "") for j, other, _, _ in rows)
        own = [words < 100, 100 * distinct < 80 * words, 100 * capitals > 10 * chars, symbols > 0, copy]
        fails[i] = {f for f, bad in zip("ABCDE", own, strict=True) if bad}
    want, shapley = {}, Counter()
    for part in {r[2] or "" for r in rows}:
        mine = [r[0] for r in rows if (r[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [i for i in left if f in fails[i]]
                redundant = sum(f in fails[i] for i in mine) - len(gone)
                left = [i for i in left if f not in fails[i]]
                lost = [sum(label.get(i, (0, 0))[k] == 1 for i in gone) for k in (0, 1)]
                want[part, order, step] = (len(left), len(gone), redundant, sum(fails[i] == {f} for i in mine), *lost)
                shapley[part, f] += len(gone)
    result = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got.collect()}
    assert result == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words", "en"), (1, "some words", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_interactions(docs.limit(0), labels).collect() == []
    rows = filter_interactions(docs, labels).where("filter_order = 'EABCD'").orderBy("step").collect()
    assert [(r.kept, r.removed) for r in rows] == [(1, 1), (0, 1), (0, 0), (0, 0), (0, 0)]
