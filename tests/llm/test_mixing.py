"""Source mixing: targets by direct redistribution, and words taken close to them."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from linkgraph.llm.mixing import mix, mixing_report, source_targets

SCHEMA = "target string, doc_id long, source string, text string"


def _slow_targets(size: dict, weights=(5, 2, 1), share=1.5, most=2.0) -> dict:
    order = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    left, free, target = share * sum(size.values()), set(order), {}
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level > most * size[s]}
        if not full:
            return target | {s: weight[s] * level for s in free}
        target |= {s: most * size[s] for s in full}
        left -= sum(most * size[s] for s in full)
        free -= full
    return target


def test_sources_come_near_their_targets(spark):
    rnd = random.Random(1)
    rows = [("x", i, rnd.choice(["b", "b", "b", "a", "é", "Z", None, "tiny" if i % 50 == 0 else "b"]), "w \t" * rnd.choice([0, 1, 5, 40, 90])) for i in range(6000)]
    rows += [("x", 10_000, "c", None), ("x", 10_001, "c", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mixing_report(docs).collect()
    assert len(got) == len(rows)
    size, taken, source = defaultdict(int), defaultdict(int), {r[1]: r[2] for r in rows}
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        size[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
    want = _slow_targets(size)
    for r in got:
        assert r.target == pytest.approx(want[source[r.doc_id]]) and r.source_size == size[source[r.doc_id]]
    assert all(abs(taken[s] - want[s]) <= 90 for s in size)
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing_report(docs.repartition(5)).collect()))
    mixed = mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in got)


def test_many_sources_of_similar_size_have_weighted_targets(spark):
    size = {f"s{i:02}": 1000 + 37 * i % 101 for i in range(20)}
    sources = spark.createDataFrame(list(size.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(sources, (5, 2, 1), 1.5, 2.0).collect()}
    assert got == pytest.approx(_slow_targets(size))
    assert sum(got.values()) == pytest.approx(1.5 * sum(size.values()))

    rows = [("x", i, f"s{i % 20:02}", "w " * (i % 7 + 1)) for i in range(4000)]
    report = mixing_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sum(r.taken for r in report) == pytest.approx(1.5 * sum(r.size for r in report), rel=0.01)


def test_one_document_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([("x", 1, None, "a b c")] * 2, SCHEMA)
    assert [r.taken for r in mixing_report(docs).collect()] in ([3, 3], [6, 6])
    assert mixing_report(docs.limit(0)).collect() == []
    assert mix(docs.limit(0)).collect() == []
    assert [r.taken for r in mixing_report(docs.withColumn("text", docs.target.substr(9, 1))).collect()] == [0, 0]
