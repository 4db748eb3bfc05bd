"""Title suggestions: names are dealt to tasks by their number, and a page with several names is suggested once."""

from __future__ import annotations

from linkgraph.operators import publishing
from linkgraph.sources.tables import LinkTables


def test_names_are_dealt_by_number_and_aliases_count_once(spark, monkeypatch):
    monkeypatch.setattr(publishing, "NAMES_IN_TASK", 2, raising=False)
    pages = [(i, 0, f"Ab{i}") for i in range(100, 180)] + [(1, 0, "Abbey"), (2, 0, "Abbeys"), (3, 0, "Abbot")]
    tables = LinkTables(
        page=spark.createDataFrame(pages, "page_id long, page_namespace int, page_title string"),
        redirect=spark.createDataFrame([(2, 0, "Abbey")], "rd_from long, rd_namespace int, rd_title string"),
        linktarget=spark.createDataFrame([(7, 0, "Abbey"), (8, 0, "Abbot")], "lt_id long, lt_namespace int, lt_title string"),
        pagelinks=spark.createDataFrame([(100, 7), (101, 7), (100, 8)], "pl_from long, pl_target_id long"),
    )
    found = publishing.title_suggestions(tables)
    rows = [(r["rank"], r.page_id, r.in_degree) for r in found.where("prefix = 'ab'").orderBy("rank").collect()]
    assert rows == [(1, 1, 2), (2, 3, 1)] + [(i - 97, i, 0) for i in range(100, 108)]
    # 83 pages, two names in a task
    assert "RepartitionByExpression [namespace" in (plan := found._jdf.queryExecution().analyzed().toString()) and ", 42" in plan
