"""Near-duplicate embeddings against the cosines of all pairs."""

from __future__ import annotations

import numpy as np

from linkgraph.llm import embeddings
from linkgraph.llm.embeddings import close_pairs, near_duplicate_embeddings

SCHEMA = "kept string, vec_id long, embedding array<float>, label int"


def _slow(rows) -> dict:
    out = {}
    use = [(i, np.array(v, np.float32).astype(float), lab) for _, i, v, lab in rows if lab is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    links = {r[1]: set() for r in rows}
    for i, a, x in use:
        for j, b, y in use:
            if i != j and x == y and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98:
                links[i].add(j)
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            for j in links[todo.pop()] - seen:
                seen.add(j)
                todo.append(j)
        out[i] = (len(links[i]), min(seen), min(seen) == i)
    return out


def _rows(n: int) -> list:
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 16))
    rows = []
    for i in range(n):
        v = centres[rng.integers(12)] * rng.choice([1, 3]) if rng.random() < 0.5 else rng.normal(size=16)
        noise = rng.choice([0, 0.02, 0.1, 0.14]) * np.linalg.norm(v) / 4
        rows.append(("x", i * 3 % 1009, [float(np.float32(c)) for c in v + noise * rng.normal(size=16)], int(rng.integers(3))))
    inf, nan = float("inf"), float("nan")
    odd = [None, [], [0.0] * 16, [None] * 16, [nan] * 16, [inf] * 16, [1.0] * 15, [2.0] * 15]
    return rows + [("x", 2000 + i, v, 1) for i, v in enumerate(odd)] + [("x", 2100 + i, rows[0][2], None) for i in range(2)]


def test_links_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL_POINTS", 60)
    rows = _rows(500)
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_embeddings(vectors).collect()}
    assert got == _slow(rows)
    assert near_duplicate_embeddings(vectors.limit(0)).collect() == []


def test_tight_groups_are_linked_at_once():
    rng = np.random.default_rng(1)
    x = np.concatenate([rng.normal(size=(1, 8)) + s * rng.normal(size=(200, 8)) for s in (0.001, 0.05, 0.3)])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    one = np.ones(len(x), np.int64)
    want = (x @ x.T >= 0.98).sum(axis=1)
    assert (close_pairs(x, one, [np.arange(600)], 0.98)[0] == want - 1).all()
    halves = [np.arange(0, 600, 2), np.arange(1, 600, 2)]
    within = sum((np.bincount(h, close_pairs(x[h], one[h], [np.arange(300)], 0.98)[0], 600) for h in halves), np.zeros(600))
    assert (close_pairs(x, one, halves, 0.98)[0] + within == want - 1).all()
