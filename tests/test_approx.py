"""Approximate queries checked against exact values within their error bounds."""

from __future__ import annotations

import os

import pytest

from linkgraph import jobs
from support import duck_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_link_pairs_within_three_percent(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    _, exact = duck_rows(root, """
        SELECT COUNT(*),
          COUNT(DISTINCT CASE WHEN pl_from IS NOT NULL AND pl_target_id IS NOT NULL
                              THEN (pl_from, pl_target_id) END),
          COUNT(DISTINCT pl_from), COUNT(DISTINCT pl_target_id) FROM pagelinks""")
    n, pairs, sources, targets = exact[0]
    got = jobs.approx_distinct_link_pairs(spark, root).collect()[0]
    assert got["n_rows"] == n
    for est, true in [(got["approx_pairs"], pairs), (got["approx_sources"], sources),
                      (got["approx_targets"], targets)]:
        assert abs(est - true) <= 0.03 * true


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_linkers_error_bounds(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    _, exact = duck_rows(root, """
        SELECT pl_target_id, COUNT(DISTINCT pl_from) FROM pagelinks
        WHERE pl_target_id IS NOT NULL GROUP BY 1""")
    truth = dict(exact)
    got = {r["lt_id"]: r["approx_sources"] for r in jobs.approx_distinct_linkers(spark, root).collect()}
    assert set(got) == set(truth)
    close = sum(abs(got[k] - c) <= max(2, 0.05 * c) for k, c in truth.items())
    assert close >= 0.99 * len(truth)
    assert all(abs(got[k] - c) <= 0.15 * c + 2 for k, c in truth.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_indegree_quantile_ranks(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    degrees = sorted(r["in_degree"] for r in jobs.page_link_degrees(spark, root).collect())
    n = len(degrees)
    rows = {r["q"]: r["value"] for r in jobs.approx_indegree_quantiles(spark, root).collect()}
    assert set(rows) == {0.5, 0.9, 0.99, 0.999, 1.0}
    assert rows[1.0] == degrees[-1]
    for q, v in rows.items():
        lo = max(1, q * n - 0.001 * n)
        hi = min(n, q * n + 0.001 * n)
        ranks = [i + 1 for i, d in enumerate(degrees) if d == v]
        assert ranks and ranks[0] <= hi and ranks[-1] >= lo


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_link_targets_shares(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    _, exact = duck_rows(root, """
        SELECT pl_target_id, COUNT(*) * 1.0 / (SELECT COUNT(*) FROM pagelinks)
        FROM pagelinks WHERE pl_target_id IS NOT NULL GROUP BY 1""")
    share = {k: float(f) for k, f in exact}
    got = {r["lt_id"]: r["approx_share"] for r in jobs.approx_top_link_targets(spark, root).collect()}
    assert {k for k, f in share.items() if f >= 0.01} <= set(got)
    assert all(share[k] >= 0.005 for k in got)
    assert all(abs(got[k] - share[k]) <= 0.001 for k in got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_sampled_reciprocity_counts_are_consistent(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    row = jobs.sampled_reciprocity_estimate(spark, root).collect()[0]
    assert 0 < row["sampled_sources"] <= row["sampled_edges"]
    assert 0.0 <= row["share_estimate"] <= 1.0
