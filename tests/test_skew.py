"""A third of all link rows on one target: results stay exact and the hot partition is split."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from linkgraph import jobs
from linkgraph.operators import link_reports, quality, updates
from linkgraph.operators.resolve import join_links_to_targets
from linkgraph.plans import link_changes
from linkgraph.plans.page_pairs import MUTUAL_PAGE_PAIRS_SQL, PAGE_PAIRS_AS_WRITTEN_SQL
from support import assert_matches_sql

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture()
def skewed_root(spark, sf01, tmp_out):
    root = os.path.join(tmp_out, "skewed")
    for name in ("page", "redirect", "linktarget", "namespaces", "link_updates"):
        spark.read.parquet(os.path.join(sf01, f"{name}.parquet")).write.parquet(os.path.join(root, f"{name}.parquet"))
    pl = spark.read.parquet(os.path.join(sf01, "pagelinks.parquet"))
    hot = pl.groupBy("pl_target_id").count().orderBy(F.desc("count")).first()["pl_target_id"]
    moved = F.pmod(F.xxhash64("pl_from", "pl_target_id"), F.lit(3)) == 0
    skewed = pl.withColumn("pl_target_id", F.when(moved, F.lit(hot)).otherwise(F.col("pl_target_id")))
    # several files, so the shuffle has several map outputs to split the hot partition by
    skewed.repartition(8).write.parquet(os.path.join(root, "pagelinks.parquet"))
    return root


@pytest.fixture()
def skew_settings(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _final_plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    plan = buf.getvalue()
    assert "isFinalPlan=true" in plan
    return plan


def test_adaptive_execution_splits_the_hot_partition(spark, skewed_root, skew_settings):
    links = spark.read.parquet(os.path.join(skewed_root, "pagelinks.parquet"))
    top = links.groupBy("pl_target_id").count().orderBy(F.desc("count")).first()["count"]
    assert top >= links.count() / 3
    df = jobs.mutual_page_pairs(spark, skewed_root)
    assert_matches_sql(df, skewed_root, MUTUAL_PAGE_PAIRS_SQL)
    assert "skew=true" in _final_plan(df)


def test_rows_of_a_hot_target_are_joined_in_several_tasks(spark, skew_settings):
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1g")
    rows = [(i % 3000, 7) for i in range(4000)] + [(i, i) for i in range(20)] + [(None, 7), (None, 8)]
    links = spark.createDataFrame(rows, "pl_from long, pl_target_id long")
    targets = spark.createDataFrame([(7, 70), (7, 71), (8, 80), (99, 990)], "lt_id long, page_id long")
    joined = join_links_to_targets(links, targets, most=500)
    assert joined.columns == ["pl_from", "pl_target_id", "lt_id", "page_id"]
    pages = {7: (70, 71), 8: (80,)}
    want = [(s, t, t, p) for s, t in rows for p in pages.get(t, ())]
    assert sorted(map(tuple, joined.collect()), key=repr) == sorted(want, key=repr)
    tasks = joined.where("lt_id = 7").groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 3 and max(r["count"] for r in tasks) < 8000 / 2


@pytest.mark.parametrize("name,reference", [
    ("page_link_degrees", link_reports.PAGE_LINK_DEGREES_SQL),
    ("page_reciprocity", link_reports.PAGE_RECIPROCITY_SQL),
    ("dangling_link_rows", quality.DANGLING_LINK_ROWS_SQL),
    ("page_pairs_as_written", PAGE_PAIRS_AS_WRITTEN_SQL),
    ("apply_link_updates", updates.APPLY_LINK_UPDATES_SQL),
    ("mutual_pairs_changes", link_changes.MUTUAL_PAIRS_CHANGES_SQL),
])
def test_queries_exact_under_skew(spark, skewed_root, skew_settings, name, reference):
    assert_matches_sql(getattr(jobs, name)(spark, skewed_root), skewed_root, reference)
