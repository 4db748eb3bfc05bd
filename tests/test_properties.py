"""Properties of the pair operators on random graphs, and behaviour on empty inputs."""

from __future__ import annotations

import contextlib
import io

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linkgraph.operators import pairs as pair_ops
from linkgraph.operators import resolve
from linkgraph.plans import page_pairs
from linkgraph.sources.tables import LinkTables

EDGE_SCHEMA = "source_id long, target_id long"
edge_lists = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(1, 12)), st.integers(1, 12)), min_size=0, max_size=40
)
quick = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, v or 0) for v in r))


@quick
@given(edges=edge_lists)
def test_mutual_pairs_ignore_order_repeats_and_reversal(spark, edges):
    df = spark.createDataFrame(edges, EDGE_SCHEMA)
    base = rows(pair_ops.mutual_pairs(df))
    shuffled = spark.createDataFrame(list(reversed(edges)) + edges, EDGE_SCHEMA)
    reversed_ = spark.createDataFrame([(t, s) for s, t in edges if s is not None], EDGE_SCHEMA)
    assert rows(pair_ops.mutual_pairs(shuffled)) == base
    assert rows(pair_ops.mutual_pairs(reversed_)) == base
    expected = sorted({(min(s, t), max(s, t)) for s, t in edges
                       if s is not None and s != t and (t, s) in set(edges)})
    assert base == expected
    undirected = set(rows(pair_ops.undirected_pairs(df)))
    assert set(base) <= undirected


@quick
@given(edges=edge_lists)
def test_undirected_pairs_ignore_order_repeats_and_reversal(spark, edges):
    df = spark.createDataFrame(edges, EDGE_SCHEMA)
    base = rows(pair_ops.undirected_pairs(df))
    doubled = spark.createDataFrame(edges + list(reversed(edges)), EDGE_SCHEMA)
    assert rows(pair_ops.undirected_pairs(doubled)) == base
    non_null = [(s, t) for s, t in edges if s is not None]
    a = rows(pair_ops.undirected_pairs(spark.createDataFrame(non_null, EDGE_SCHEMA)))
    b = rows(pair_ops.undirected_pairs(spark.createDataFrame([(t, s) for s, t in non_null], EDGE_SCHEMA)))
    assert a == b


def _tables(spark, page=(), redirect=(), linktarget=(), pagelinks=()):
    return LinkTables(
        page=spark.createDataFrame(list(page), "page_id long, page_namespace int, page_title string"),
        redirect=spark.createDataFrame(list(redirect), "rd_from long, rd_namespace int, rd_title string"),
        linktarget=spark.createDataFrame(list(linktarget), "lt_id long, lt_namespace int, lt_title string"),
        pagelinks=spark.createDataFrame(list(pagelinks), "pl_from long, pl_target_id long"),
    )


@quick
@given(links=st.lists(st.tuples(st.integers(1, 8), st.integers(1, 8)), max_size=30))
def test_without_redirects(spark, links):
    pages = [(i, 0, f"T{i}") for i in range(1, 9)]
    targets = [(100 + i, 0, f"T{i}") for i in range(1, 9)]
    t = _tables(spark, pages, (), targets, [(s, 100 + d) for s, d in links])
    assert page_pairs.page_pairs_as_written(t).count() == 0
    assert rows(resolve.resolved_edges(t)) == rows(resolve.page_edges(t.pagelinks, t.linktarget, t.page))


@pytest.mark.parametrize("empty", ["page", "redirect", "linktarget", "pagelinks"])
def test_each_input_empty(spark, empty):
    full = dict(
        page=[(1, 0, "A"), (2, 0, "B"), (3, 0, "C")],
        redirect=[(3, 0, "A")],
        linktarget=[(11, 0, "A"), (12, 0, "B"), (13, 0, "C")],
        pagelinks=[(1, 12), (2, 11), (2, 13), (3, 12)],
    )
    full[empty] = []
    t = _tables(spark, **full)
    mutual = rows(page_pairs.mutual_page_pairs(t))
    written = rows(page_pairs.page_pairs_as_written(t))
    if empty in ("page", "linktarget", "pagelinks"):
        assert mutual == []
    else:
        # without the redirect 3 -> A, the link 2 -> C stays on page 3, which links back
        assert mutual == [(1, 2), (2, 3)]
    if empty in ("page", "redirect"):
        assert written == []
    counts = {r[0]: r[1] for r in page_pairs.stage_counts(t).collect()}
    assert set(counts) == {"R", "L", "E", "F", "P"}


def _plan(df, mode="formatted"):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_flagship_plan_is_pruned_and_has_no_python_or_cartesian_steps(spark, sf01):
    from linkgraph import jobs

    plan = _plan(jobs.mutual_page_pairs(spark, sf01))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
    schemas = [line.split("ReadSchema: ")[1] for line in plan.splitlines() if "ReadSchema: " in line]
    assert "struct<pl_from:bigint,pl_target_id:bigint>" in schemas
    assert all("page_latest" not in s and "rd_fragment" not in s for s in schemas)


def test_mutual_pairs_adds_one_exchange_and_no_join(spark, tmp_out):
    path = f"{tmp_out}/edges"
    spark.createDataFrame([(1, 2), (2, 1), (3, 1)], EDGE_SCHEMA).write.parquet(path)
    plan = _plan(pair_ops.mutual_pairs(spark.read.parquet(path)), "simple")
    assert plan.count("Exchange") == 1
    assert "Join" not in plan
