"""Communities, embeddings and the link-return model on built and test graphs."""

from __future__ import annotations

from collections import Counter
from linkgraph.sources.tables import read_link_tables


def _two_cliques(spark):
    a = [(i, j) for i in range(1, 9) for j in range(1, 9) if i != j]
    b = [(i, j) for i in range(11, 19) for j in range(11, 19) if i != j]
    return spark.createDataFrame(a + b + [(8, 11)], "source_id long, target_id long")


def test_link_prediction_ranks_and_flags(spark, sf01):
    from linkgraph import jobs

    rows = jobs.new_link_prediction(spark, sf01).collect()
    per_page = Counter(r["page_id"] for r in rows)
    assert max(per_page.values()) <= 10
    assert all(1 <= r["rank"] <= 10 for r in rows)
    assert any(r["inserted"] for r in rows)


def test_similar_outlink_pages_against_exact_jaccard(spark, sf01):
    from linkgraph import jobs
    from linkgraph.operators.link_reports import _G
    from support import duck_rows

    _, exact = duck_rows(sf01, _G + """,
        big AS (SELECT s FROM G GROUP BY s HAVING COUNT(*) >= 5),
        gb AS (SELECT * FROM G WHERE s IN (SELECT s FROM big)),
        n AS (SELECT s, COUNT(*) AS n FROM gb GROUP BY s),
        i AS (SELECT x.s AS a, y.s AS b, COUNT(*) AS i FROM gb x JOIN gb y ON x.t = y.t AND x.s < y.s GROUP BY 1, 2)
        SELECT a, b, i * 1.0 / (na.n + nb.n - i) FROM i JOIN n na ON na.s = a JOIN n nb ON nb.s = b""")
    truth = {(a, b): float(j) for a, b, j in exact}
    got = {(r[0], r[1]): r[2] for r in jobs.similar_outlink_pages(spark, sf01).collect()}
    must = [p for p, j in truth.items() if j >= 0.9]
    assert sum(p in got for p in must) >= 0.95 * len(must)
    assert all(truth.get(p, 0.0) >= 0.5 for p in got)
    assert all(abs(got[p] - truth[p]) <= 0.1 for p in got)


def _modularity(labels, edge_rows):
    edges = {(min(a, b), max(a, b)) for a, b in edge_rows if a != b}
    m = len(edges)
    deg, inside, dsum = Counter(), Counter(), Counter()
    for a, b in edges:
        deg[a] += 1
        deg[b] += 1
        if labels[a] == labels[b]:
            inside[labels[a]] += 1
    for v, d in deg.items():
        dsum[labels[v]] += d
    return sum(inside[c] / m - (dsum[c] / (2 * m)) ** 2 for c in dsum)
