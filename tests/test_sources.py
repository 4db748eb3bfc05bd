"""Reading link tables (checks, optional tables) and writing results."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

from linkgraph import jobs
from linkgraph.plans.page_pairs import run_mutual_page_pairs
from linkgraph.sources.tables import LinkTableError, scan_link_tables
from support import assert_matches_sql
from linkgraph.plans.page_pairs import MUTUAL_PAGE_PAIRS_SQL


def _write_tables(spark, root, drop=None, retype=None, articles=True):
    frames = {
        "page": spark.createDataFrame([(1, 0, "A"), (2, 0, "B")], "page_id long, page_namespace int, page_title string"),
        "redirect": spark.createDataFrame([(3, 0, "B")], "rd_from long, rd_namespace int, rd_title string"),
        "linktarget": spark.createDataFrame([(10, 0, "A"), (11, 0, "B")], "lt_id long, lt_namespace int, lt_title string"),
        "pagelinks": spark.createDataFrame([(1, 11, 0), (2, 10, 0)], "pl_from long, pl_target_id long, pl_from_namespace int"),
    }
    if articles:
        frames["articles"] = spark.createDataFrame([(1, "x")], "rev_id long, note string")
    for name, df in frames.items():
        if drop and drop[0] == name:
            df = df.drop(drop[1])
        if retype and retype[0] == name:
            df = df.withColumn(retype[1], df[retype[1]].cast("string"))
        df.write.parquet(os.path.join(root, name))


def test_scan_counts_rows_and_columns(spark, tmp_out):
    _write_tables(spark, tmp_out)
    got = {r[0]: (r[1], r[2]) for r in scan_link_tables(spark, tmp_out).collect()}
    assert got == {"page": (2, 3), "redirect": (1, 3), "linktarget": (2, 3), "pagelinks": (2, 3), "articles": (1, 2)}


def test_scan_tolerates_absent_articles(spark, tmp_out):
    _write_tables(spark, tmp_out, articles=False)
    assert {r[0] for r in scan_link_tables(spark, tmp_out).collect()} == {"page", "redirect", "linktarget", "pagelinks"}


def test_roots_with_a_scheme_are_read_by_spark(spark, tmp_out):
    _write_tables(spark, tmp_out, articles=False)
    for root in (f"file:{tmp_out}", f"file://{tmp_out}/"):
        assert {r[0] for r in scan_link_tables(spark, root).collect()} == {"page", "redirect", "linktarget", "pagelinks"}
    with pytest.raises(LinkTableError, match="page"):
        scan_link_tables(spark, f"file:{tmp_out}/absent")


def test_missing_column_is_a_named_error(spark, tmp_out):
    _write_tables(spark, tmp_out, drop=("redirect", "rd_title"))
    with pytest.raises(LinkTableError, match="rd_title"):
        scan_link_tables(spark, tmp_out)


def test_mistyped_column_is_a_named_error(spark, tmp_out):
    _write_tables(spark, tmp_out, retype=("pagelinks", "pl_from"))
    with pytest.raises(LinkTableError, match="pl_from"):
        jobs.mutual_page_pairs(spark, tmp_out)


def test_missing_table_is_a_named_error(spark, tmp_out):
    with pytest.raises(LinkTableError, match="page"):
        scan_link_tables(spark, tmp_out)


def test_job_writes_and_rerun_replaces(spark, sf001, tmp_out):
    out = os.path.join(tmp_out, "pairs")
    run_mutual_page_pairs(spark, sf001, out)
    run_mutual_page_pairs(spark, sf001, out)
    written = spark.read.parquet(out)
    assert_matches_sql(written.select("page_a", "page_b"), sf001, MUTUAL_PAGE_PAIRS_SQL)
    assert os.path.exists(os.path.join(out, "_SUCCESS"))


def test_command_line_lists_queries():
    out = subprocess.run([sys.executable, "-m", "linkgraph", "--list"], capture_output=True, text=True,
                         check=True, cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    assert "mutual_page_pairs:" in out.stdout


def test_validation_writes_quarantine_and_clean_rows(spark, odd, tmp_out):
    from support import duck_rows
    from linkgraph.operators.validation import VALIDATE_LINK_TABLES_SQL

    counts = jobs.run_validate_link_tables(spark, odd, f"{tmp_out}/q", f"{tmp_out}/c")
    assert_matches_sql(counts, odd, VALIDATE_LINK_TABLES_SQL)
    for name in ("page", "redirect", "linktarget", "pagelinks"):
        total = duck_rows(odd, f"SELECT COUNT(*) FROM {name}")[1][0][0]
        failed = spark.read.parquet(f"{tmp_out}/q/{name}")
        assert failed.where(failed.table_name != name).isEmpty()
        quarantined = failed.count()
        clean = spark.read.parquet(f"{tmp_out}/c/{name}")
        assert quarantined + clean.count() == total
        assert clean.count() == clean.distinct().count()
