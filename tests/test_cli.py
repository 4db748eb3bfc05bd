"""Jobs started from the command line, with folders as further arguments."""

from __future__ import annotations

import pytest

from linkgraph import cli
from linkgraph.operators.updates import VALIDATE_LINK_UPDATES_SQL
from support import assert_matches_sql


def test_set_aside_messages_are_written_with_reasons(spark, odd, tmp_out):
    folder = f"{tmp_out}/set-aside"
    assert cli.main(["run_validate_link_updates", odd, f"{tmp_out}/counts", "--set", f"quarantine_dir={folder}"]) == 0
    counts = spark.read.parquet(f"{tmp_out}/counts")
    assert_matches_sql(counts, odd, VALIDATE_LINK_UPDATES_SQL)
    written = {r["reason"]: r["count"] for r in spark.read.parquet(folder).groupBy("reason").count().collect()}
    assert written == {r[0]: r[1] for r in counts.collect()}


def test_merge_job_takes_a_store_and_a_bucket_count(spark, odd, tmp_out):
    out, store = f"{tmp_out}/links", f"{tmp_out}/store"
    cli.main(["run_apply_link_updates", odd, out, "--set", f"store_path={store}", "--set", "buckets=3"])
    assert spark.read.parquet(store).where("bucket > 2").isEmpty() and not spark.read.parquet(out).isEmpty()


@pytest.mark.parametrize("settings", [[], ["--set", "quarantine_dir=x", "--set", "other=y"]])
def test_missing_and_unknown_arguments_are_refused(odd, tmp_out, settings):
    with pytest.raises(SystemExit):
        cli.main(["run_validate_link_updates", odd, tmp_out, *settings])
