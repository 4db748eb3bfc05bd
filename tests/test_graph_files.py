"""The link graph as text files."""

from __future__ import annotations

import glob

from linkgraph import jobs


def test_files_hold_one_line_per_vertex_in_order(spark, odd, tmp_out):
    for _ in range(2):
        graph = jobs.run_link_graph_export(spark, odd, tmp_out).orderBy("vertex").collect()
    lines = [line.rstrip("\n") for path in sorted(glob.glob(f"{tmp_out}/neighbours/part-*")) for line in open(path, encoding="utf-8")]
    assert lines == [" ".join(map(str, r.neighbours)) for r in graph] and "" in lines
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_out}/vertices").collect()} == {(r.vertex, r.page_id) for r in graph}
