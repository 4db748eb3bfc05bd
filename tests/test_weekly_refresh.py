"""The weekly job: releases that readers see whole, and reruns."""

from __future__ import annotations

from dataclasses import replace

import pytest

from linkgraph import cli
from linkgraph.plans import weekly_refresh
from linkgraph.plans.link_changes import MUTUAL_PAIRS_AFTER_UPDATES_SQL
from linkgraph.plans.weekly_refresh import DATASETS, WEEKLY_LINK_REFRESH_SQL, weekly_link_refresh
from linkgraph.sources.releases import current_release, read_release
from linkgraph.sources.tables import read_link_tables, read_table
from support import assert_matches_sql, duck_rows


def test_a_stopped_run_changes_nothing_and_the_next_leaves_one_copy(spark, odd, tmp_out, monkeypatch):
    tables, updates = read_link_tables(spark, odd), read_table(spark, odd, "link_updates")
    sizes = dict(duck_rows(odd, WEEKLY_LINK_REFRESH_SQL)[1])

    def stop(*_):
        raise RuntimeError("stopped")

    for release in (0, 1, 2):
        with monkeypatch.context() as broken:
            broken.setattr(weekly_refresh, "mutual_page_pairs", stop)
            with pytest.raises(RuntimeError, match="stopped"):
                weekly_link_refresh(spark, tables, updates, tmp_out)
        assert current_release(spark, tmp_out) == release
        if release:
            assert {n: read_release(spark, tmp_out, n).count() for n in DATASETS} == sizes
        else:
            with pytest.raises(ValueError, match="nothing is published"):
                read_release(spark, tmp_out, "links")
        assert {r.dataset: r.n_rows for r in weekly_link_refresh(spark, tables, updates, tmp_out).collect()} == sizes
    assert_matches_sql(read_release(spark, tmp_out, "mutual_pairs"), odd, MUTUAL_PAIRS_AFTER_UPDATES_SQL)


def test_the_same_messages_change_nothing_again(spark, odd, tmp_out):
    tables, updates = read_link_tables(spark, odd), read_table(spark, odd, "link_updates")
    first = {r.dataset: r.n_rows for r in weekly_link_refresh(spark, tables, updates, f"{tmp_out}/a").collect()}
    links = read_release(spark, f"{tmp_out}/a", "links")
    again = {r.dataset: r.n_rows for r in weekly_link_refresh(spark, replace(tables, pagelinks=links), updates, f"{tmp_out}/b").collect()}
    assert again == first | {"pairs_gained": 0, "pairs_lost": 0}
    assert not links.exceptAll(read_release(spark, f"{tmp_out}/b", "links")).count()


def test_submitted_with_folders_as_arguments(spark, odd, tmp_out):
    settings = ["--set", f"messages_dir={odd}/link_updates.parquet", "--set", f"results_dir={tmp_out}/results"]
    assert cli.main(["run_weekly_link_refresh", odd, f"{tmp_out}/sizes", *settings]) == 0
    assert_matches_sql(spark.read.parquet(f"{tmp_out}/sizes"), odd, WEEKLY_LINK_REFRESH_SQL)
    reasons = {r for row in read_release(spark, f"{tmp_out}/results", "rejected_messages").select("reasons").collect() for r in row.reasons}
    assert reasons <= {"duplicate", "bad_action", "no_target_id", "no_source"} and len(reasons) > 1
