"""Largest groups of linked pages against growing every group by hand."""

from __future__ import annotations

import itertools
import os
import random

import pytest

from linkgraph import jobs
from linkgraph.operators.cliques import maximal_cliques
from linkgraph.operators.link_reports import _G
from support import duck_rows


def _slow(pairs) -> set:
    """All groups, by adding one page at a time to every smaller group."""
    near: dict = {}
    for a, b in pairs:
        if a != b and None not in (a, b):
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    groups, largest = {frozenset([v]) for v in near}, set()
    while groups:
        larger = set()
        for group in groups:
            more = set.intersection(*(near[v] for v in group))
            if not more and len(group) > 2:
                largest.add(tuple(sorted(group)))
            larger |= {group | {v} for v in more}
        groups = larger
    return largest


def _found(df) -> list:
    rows = [(tuple(r.page_ids), r.n_pages) for r in df.collect()]
    assert all(n == len(ids) for ids, n in rows)
    return sorted(ids for ids, _ in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_groups_of_the_mutual_graph(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    want = _slow(duck_rows(root, _G + "SELECT a, b FROM M")[1])
    got = jobs.mutual_cliques(spark, root)
    assert got.columns == ["page_ids", "n_pages"] and _found(got) == sorted(want)
    in_groups = {v for group in want for v in group}
    assert in_groups == {r.page_id for r in jobs.mutual_triangles(spark, root).collect()}


def test_dense_and_overlapping_groups(spark):
    rnd = random.Random(5)
    pairs = [(a, b) for a, b in itertools.combinations(range(40), 2) if rnd.random() < 0.4]
    # Four teams of three, linked to all but their own team: 81 groups of four.
    pairs += [(a, b) for a, b in itertools.combinations(range(100, 112), 2) if a // 3 != b // 3]
    pairs += [*itertools.combinations(range(200, 209), 2), *itertools.combinations(range(206, 213), 2)]
    pairs += [(500, v) for v in range(600, 900)] + [(b, a) for a, b in pairs[::3]] + [(7, 7), (None, 3), (3, None)]
    want = _slow(pairs)
    got = maximal_cliques(spark.createDataFrame(pairs, "page_a long, page_b long"))
    assert _found(got) == sorted(want) and len(want) > 150


def test_a_large_group_and_no_links(spark):
    pairs = spark.createDataFrame(list(itertools.combinations(range(150), 2)), "page_a long, page_b long")
    assert _found(maximal_cliques(pairs)) == [tuple(range(150))]
    assert _found(maximal_cliques(pairs.limit(0))) == []
