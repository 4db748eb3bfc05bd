"""Graph measures compared with plain-Python implementations on the test tables."""

from __future__ import annotations

import os

import pytest

import graph_oracles as oracle
from linkgraph import jobs
from linkgraph.operators import graph
from linkgraph.operators.link_reports import _G
from linkgraph.operators.resolve import LINK_RELATIONS_SQL
from support import duck_rows

FOLDERS = ["sf0.01", "odd"]


def _rows(root, sql):
    return duck_rows(root, sql)[1]


def _mutual(root):
    return _rows(root, _G + "SELECT a, b FROM M")


def _resolved(root):
    return _rows(root, f"WITH {LINK_RELATIONS_SQL} SELECT DISTINCT s, t FROM EP WHERE s IS NOT NULL")


def _clean(root):
    return _rows(root, _G + "SELECT s, t FROM G")


@pytest.mark.parametrize("folder", FOLDERS)
def test_mutual_components(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    expected = oracle.components(_mutual(root))
    got = {r[0]: (r[1], r[2]) for r in jobs.mutual_components(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_strongly_connected_pages(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    expected = oracle.scc(_resolved(root))
    got = {r[0]: (r[1], r[2]) for r in jobs.strongly_connected_pages(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_link_distance_from_seed(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    edges = _resolved(root)
    seed = _rows(root, f"""WITH {LINK_RELATIONS_SQL}
        SELECT t FROM EP WHERE s IS NOT NULL GROUP BY t ORDER BY COUNT(DISTINCT s) DESC, t LIMIT 1""")[0][0]
    expected = oracle.bfs(edges, seed)
    got = {r[0]: r[1] for r in jobs.link_distance_from_seed(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_page_rank(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    edges = _clean(root)
    pages = [r[0] for r in _rows(root, "SELECT page_id FROM page")]
    verts = set(pages) | {v for e in edges for v in e}
    expected = oracle.pagerank(verts, edges)
    got = {r[0]: r[1] for r in jobs.page_rank(spark, root).collect()}
    assert set(got) == set(expected)
    assert all(abs(got[v] - expected[v]) <= 1e-4 * expected[v] for v in expected)


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_hits_scores(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    expected = oracle.hits(_clean(root))
    got = {r[0]: (r[1], r[2]) for r in jobs.hits_scores(spark, root).collect()}
    assert set(got) == set(expected)
    for v, (h, a) in expected.items():
        gh, ga = got[v]
        assert abs(gh - h) <= max(1e-3 * h, 1e-9)
        assert abs(ga - a) <= max(1e-3 * a, 1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_mutual_core_numbers(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    expected = oracle.core_numbers(_mutual(root))
    got = {r[0]: r[1] for r in jobs.mutual_core_numbers(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_mutual_triangles(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    expected = oracle.triangles(_mutual(root))
    got = {r[0]: r[1] for r in jobs.mutual_triangles(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_redirect_closure(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rpairs = _rows(root, f"WITH {LINK_RELATIONS_SQL} SELECT s, t FROM R")
    expected = oracle.redirect_closure(rpairs)
    got = {r[0]: (r[1], r[2], r[3]) for r in jobs.redirect_closure(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_redirect_cycles(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rpairs = _rows(root, f"WITH {LINK_RELATIONS_SQL} SELECT s, t FROM R")
    expected = oracle.simple_cycles(rpairs)
    got = {tuple(r) for r in jobs.redirect_cycles(spark, root).collect()}
    assert got == expected


def test_cycles_and_closure_on_a_built_graph(spark):
    # chain 1->2->3, loop 4<->5, self-loop 6, tail 7->4, ambiguous 8->{1,9}, 10->8
    r = [(1, 2), (2, 3), (4, 5), (5, 4), (6, 6), (7, 4), (8, 1), (8, 9), (10, 8)]
    df = spark.createDataFrame(r, "resolved_source_id long, resolved_target_id long")
    got = {row[0]: tuple(row[1:]) for row in graph.redirect_closure(df).collect()}
    assert got == {
        1: (3, 2, "ok"), 2: (3, 1, "ok"), 4: (None, 2, "loop"), 5: (None, 2, "loop"),
        6: (None, 1, "loop"), 7: (None, 3, "loop"), 8: (None, None, "ambiguous"),
        10: (None, None, "ambiguous"),
    }
    cyc = {tuple(row) for row in graph.simple_cycles(df, "resolved_source_id", "resolved_target_id").collect()}
    assert cyc == {(4, 4, 2), (5, 4, 2), (6, 6, 1)}


def test_components_on_a_long_path(spark):
    # A path is the slowest case for label propagation; the star rounds need few passes.
    pairs = [(i, i + 1) for i in range(1, 200)] + [(500, 501)]
    df = spark.createDataFrame(pairs, "page_a long, page_b long")
    got = {r[0]: r[1] for r in graph.connected_components(df).collect()}
    assert all(got[i] == 1 for i in range(1, 201))
    assert got[500] == got[501] == 500


def _cocited_sql(c):
    return _G + f"""
SELECT x.t AS page_a, y.t AS page_b, COUNT(*) AS cocitations
FROM G x JOIN G y ON x.s = y.s AND x.t < y.t GROUP BY 1, 2 HAVING COUNT(*) >= {c}"""


def test_cocited_pairs_of_one_heavy_group(spark):
    # pages 1..60 each link to both 100 and 101, and page 1000 links to 70 pages including both
    edges = [(s, 100) for s in range(1, 61)] + [(s, 101) for s in range(1, 61)]
    edges += [(1000, t) for t in range(100, 170)]
    df = spark.createDataFrame(edges, "source_id long, target_id long")
    got = {(r[0], r[1]): r[2] for r in graph.cocited_pairs(df, min_count=50, heavy_out_degree=10).collect()}
    assert got == {(100, 101): 61}


@pytest.mark.parametrize("folder", FOLDERS)
def test_redirect_chain_lengths(spark, data_dir, folder):
    from collections import Counter

    root = os.path.join(data_dir, folder)
    rpairs = _rows(root, f"WITH {LINK_RELATIONS_SQL} SELECT s, t FROM R")
    closure = oracle.redirect_closure(rpairs)
    ns = dict(_rows(root, "SELECT page_id, page_namespace FROM page"))
    expected = Counter((ns.get(s), status, hops) for s, (_, hops, status) in closure.items())
    got = {(r[0], r[1], r[2]): r[3] for r in jobs.redirect_chain_lengths(spark, root).collect()}
    assert got == dict(expected)


def test_strongly_connected_components_of_no_edges(spark):
    from linkgraph.operators.graph import strongly_connected

    assert strongly_connected(spark.createDataFrame([], "source_id long, target_id long")).collect() == []


STAR = [(0, i) for i in range(1, 12)] + [(i, i + 1) for i in range(1, 8)] + [(5, 0), (9, 2)]


def test_page_rank_with_links_of_a_page_in_several_lists(spark, monkeypatch):
    monkeypatch.setattr(graph, "LIST_LENGTH", 3)
    edges = spark.createDataFrame(STAR, "source_id long, target_id long")
    got = {r.page_id: r["rank"] for r in graph.page_rank(spark.range(14).withColumnRenamed("id", "page_id"), edges).collect()}
    want = oracle.pagerank(set(range(14)), STAR)
    assert set(got) == set(want) and all(abs(got[v] - want[v]) <= 1e-4 * want[v] for v in want)


def test_hits_with_links_of_a_page_in_several_lists(spark, monkeypatch):
    monkeypatch.setattr(graph, "LIST_LENGTH", 3)
    got = {r.page_id: (r.hub, r.authority) for r in graph.hits(spark.createDataFrame(STAR, "source_id long, target_id long")).collect()}
    want = oracle.hits(STAR)
    assert set(got) == set(want)
    assert all(abs(x - y) <= max(1e-3 * y, 1e-9) for v in want for x, y in zip(got[v], want[v], strict=True))
