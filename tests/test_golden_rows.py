"""Hand-derived rows for every relation of the page-pair job on a small built graph.

The graph holds a direct mutual link (1, 2), a link that is mutual only through
a redirect (2 -> 3 -> 6 => 2), a redirect chain (8 -> 6 -> 2), a two-page loop
(12, 13), a self-redirect (11), a self-link (4), one title in two namespaces
(pages 1 and 5), a broken redirect (9), an unknown target id (999), unknown and
NULL sources, a NULL title, and repeated rows.
"""

from __future__ import annotations

from collections import Counter

import pytest

from linkgraph.operators import pairs as pair_ops
from linkgraph.operators import resolve
from linkgraph.plans import page_pairs
from linkgraph.sources.tables import LinkTables

PAGE = [(1, 0, "A"), (2, 0, "B"), (3, 0, "C"), (4, 0, "D"), (5, 1, "A"), (6, 0, "ToB"), (7, 0, "ToC"),
        (8, 0, "ToToB"), (9, 0, "Broken"), (10, 0, None), (11, 0, "Self"), (12, 0, "Ping"), (13, 0, "Pong")]
REDIRECT = [(6, 0, "B"), (6, 0, "B"), (7, 0, "C"), (8, 0, "ToB"), (9, 0, "Nowhere"), (11, 0, "Self"),
            (12, 0, "Pong"), (13, 0, "Ping")]
LINKTARGET = [(101, 0, "A"), (102, 0, "B"), (103, 0, "C"), (104, 0, "D"), (104, 0, "D"), (105, 1, "A"),
              (106, 0, "ToB"), (109, 0, "Nowhere"), (110, 0, None), (111, 0, "Self"), (112, 0, "Ping"),
              (113, 0, "Pong")]
PAGELINKS = [(1, 102), (1, 102), (2, 101), (2, 103), (3, 106), (1, 104), (4, 105), (4, 104), (1, 106), (1, 109),
             (1, 110), (1, 999), (6, 102), (8, 106), (9, 109), (11, 111), (12, 113), (13, 112), (99, 101),
             (None, 103)]


@pytest.fixture(scope="module")
def tables(spark):
    return LinkTables(
        page=spark.createDataFrame(PAGE, "page_id long, page_namespace int, page_title string"),
        redirect=spark.createDataFrame(REDIRECT, "rd_from long, rd_namespace int, rd_title string"),
        linktarget=spark.createDataFrame(LINKTARGET, "lt_id long, lt_namespace int, lt_title string"),
        pagelinks=spark.createDataFrame(PAGELINKS, "pl_from long, pl_target_id long"),
    )


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_redirect_map(tables):
    got = bag(resolve.redirect_map(tables.page, tables.redirect))
    assert got == Counter([(6, 2), (7, 3), (8, 6), (11, 11), (12, 13), (13, 12)])


def test_link_target_pages_keeps_repeats(tables):
    got = bag(resolve.link_target_pages(tables.linktarget, tables.page))
    assert got == Counter([(1, 101, 0), (2, 102, 0), (3, 103, 0), (4, 104, 0), (4, 104, 0), (5, 105, 1),
                           (6, 106, 0), (11, 111, 0), (12, 112, 0), (13, 113, 0)])


E = [(1, 2), (1, 4), (1, 6), (2, 1), (2, 3), (3, 6), (4, 4), (4, 5), (6, 2), (8, 6), (11, 11), (12, 13),
     (13, 12), (99, 1), (None, 3)]


def test_page_edges(tables):
    assert bag(resolve.page_edges(tables.pagelinks, tables.linktarget, tables.page)) == Counter(E)


def test_redirect_source_links(tables):
    got = bag(resolve.redirect_source_links(tables))
    assert got == Counter([(6, 2), (8, 6), (11, 11), (12, 13), (13, 12), (None, 3)])


def test_reverse_edge_match(tables, spark):
    edges = resolve.page_edges(tables.pagelinks, tables.linktarget, tables.page)
    got = {(r[0], r[1]): (r[2], r[3]) for r in pair_ops.reverse_edge_match(edges).collect()}
    with_reverse = {e for e, rev in got.items() if rev != (None, None)}
    assert len(got) == 15
    assert with_reverse == {(1, 2), (2, 1), (4, 4), (11, 11), (12, 13), (13, 12)}


def test_undirected_pairs(tables):
    edges = resolve.page_edges(tables.pagelinks, tables.linktarget, tables.page)
    got = bag(pair_ops.undirected_pairs(edges))
    assert got == Counter([(1, 2), (1, 4), (1, 6), (1, 99), (2, 3), (2, 6), (3, 6), (3, None), (4, 4), (4, 5),
                           (6, 8), (11, 11), (12, 13)])


def test_page_pairs_as_written(tables):
    got = bag(page_pairs.page_pairs_as_written(tables))
    assert got == Counter([(2, 6), (3, None), (6, 8), (11, 11), (12, 13)])


def test_resolved_edges(tables):
    got = bag(resolve.resolved_edges(tables))
    assert got == Counter([(1, 2), (1, 4), (2, 1), (2, 3), (3, 2), (4, 4), (4, 5), (6, 2), (8, 2), (11, 11),
                           (12, 12), (13, 13), (99, 1), (None, 3)])


def test_mutual_pairs_of_direct_edges(tables):
    edges = resolve.page_edges(tables.pagelinks, tables.linktarget, tables.page)
    assert bag(pair_ops.mutual_pairs(edges)) == Counter([(1, 2), (12, 13)])


def test_mutual_page_pairs(tables):
    assert bag(page_pairs.mutual_page_pairs(tables)) == Counter([(1, 2), (2, 3)])


def test_stage_counts(tables):
    got = {r[0]: r[1] for r in page_pairs.stage_counts(tables).collect()}
    assert got == {"R": 6, "L": 10, "E": 15, "F": 6, "P": 5}


def test_mutual_pairs_unchanged_by_reversal_and_repeats(tables, spark):
    edges = resolve.page_edges(tables.pagelinks, tables.linktarget, tables.page)
    reversed_ = edges.selectExpr("target_id AS source_id", "source_id AS target_id")
    assert bag(pair_ops.mutual_pairs(reversed_.unionByName(reversed_))) == bag(pair_ops.mutual_pairs(edges))


def test_titles_match_byte_for_byte(spark):
    composed, decomposed = "Caf\u00e9", "Cafe\u0301"
    page = spark.createDataFrame([(1, 0, "Case"), (2, 0, composed)], "page_id long, page_namespace int, page_title string")
    lt = spark.createDataFrame(
        [(10, 0, "Case"), (11, 0, "case"), (12, 0, "Case "), (13, 0, decomposed), (14, 0, composed)],
        "lt_id long, lt_namespace int, lt_title string",
    )
    got = bag(resolve.link_target_pages(lt, page))
    assert got == Counter([(1, 10, 0), (2, 14, 0)])


def test_pair_operators_on_string_ids(spark):
    edges = spark.createDataFrame(
        [("a", "b"), ("b", "a"), ("b", "c"), ("c", "c"), (None, "a")], "source_id string, target_id string"
    )
    assert bag(pair_ops.mutual_pairs(edges)) == Counter([("a", "b")])
    assert bag(pair_ops.undirected_pairs(edges)) == Counter([("a", "b"), ("b", "c"), ("c", "c"), ("a", None)])
    rev = {(r[0], r[1]): (r[2], r[3]) for r in pair_ops.reverse_edge_match(edges).collect()}
    assert rev[("a", "b")] == ("b", "a") and rev[("c", "c")] == ("c", "c") and rev[("b", "c")] == (None, None)
    assert rev[(None, "a")] == (None, None)
    rows = bag(pair_ops.canonical_pair_rows(edges.toDF("page_a", "page_b")))
    assert rows[("a", None)] == 1 and rows[("a", "b")] == 2


def test_actions_are_read_without_white_space_and_case(spark):
    from pyspark.sql import functions as F

    from linkgraph.operators.updates import normalised_action

    # made-up malformed actions
    given = ["insert", "Insert ", "insert\t", "\n delete\r\n", "in sert", "", None]
    rows = spark.createDataFrame([(i, a) for i, a in enumerate(given)], "i int, action string")
    got = [r[0] for r in rows.orderBy("i").select(normalised_action(F.col("action"))).collect()]
    assert got == ["insert", "insert", "insert", "delete", None, None, None]
