"""Link store merges and streaming jobs on small built inputs."""

from __future__ import annotations

import datetime as dt
import glob
import os

from linkgraph.operators.updates import apply_link_updates
from linkgraph.session import scratch_path
from linkgraph.sources.tables import LINK_UPDATE_SCHEMA
from linkgraph.streaming import link_store, link_streams

T0 = dt.datetime(2026, 12, 1, 0, 0, 0)


def msg(uid, minutes, src, target, action, late_minutes=0, ns=0):
    ev = T0 + dt.timedelta(minutes=minutes)
    ing = ev + dt.timedelta(minutes=late_minutes, seconds=1)
    return (uid, ev, ing, src, ns, 0, "T", target, action, 1000 + uid)


def _links(spark):
    return spark.createDataFrame(
        [(1, 0, 10), (1, 0, 11), (2, 0, 10), (2, 0, 10), (None, 0, 12)],
        "pl_from long, pl_from_namespace int, pl_target_id long",
    )


def _files(path):
    return {f: os.path.getmtime(f) for f in glob.glob(os.path.join(path, "**", "*.parquet"), recursive=True)}


def test_merge_late_copy_and_rerun(spark):
    store = scratch_path(spark, "store")
    link_store.init_link_store(_links(spark), store, buckets=4)
    updates = spark.createDataFrame([
        msg(1, 10, 1, 10, "delete"),            # removes (1, 10)
        msg(2, 5, 1, 10, "insert", late_minutes=60),  # older than the delete: no effect
        msg(3, 20, 3, 30, " Insert "),          # new link, action needs trimming
        msg(4, 21, 3, 30, "insert"),
        msg(4, 21, 3, 30, "insert"),            # exact copy of message 4
        msg(5, 22, 2, 10, "bogus"),             # unusable
        msg(6, 23, 2, 11, "delete"),            # deleting an absent link is harmless
        (7, T0, T0, 2, 0, 0, "T", None, "insert", 1),  # no target id
    ], LINK_UPDATE_SCHEMA)
    changed = link_store.merge_link_updates(spark, store, updates, buckets=4)
    assert {tuple(r) for r in changed.collect()} == {(1, 10, True, False), (3, 30, False, True)}
    got = {tuple(r) for r in link_store.present_links(spark, store).collect()}
    batch = {tuple(r) for r in apply_link_updates(_links(spark), updates).collect()}
    assert got == batch == {(1, 11, 0), (2, 10, 0), (3, 30, 0)}
    before = _files(store)
    again = link_store.merge_link_updates(spark, store, updates, buckets=4)
    assert again.count() == 0
    assert _files(store) == before


def test_late_message_arriving_in_a_later_batch(spark):
    store = scratch_path(spark, "store")
    link_store.init_link_store(_links(spark), store, buckets=4)
    newer = spark.createDataFrame([msg(10, 30, 1, 11, "delete")], LINK_UPDATE_SCHEMA)
    older = spark.createDataFrame([msg(11, 10, 1, 11, "insert", late_minutes=600)], LINK_UPDATE_SCHEMA)
    link_store.merge_link_updates(spark, store, newer, buckets=4)
    link_store.merge_link_updates(spark, store, older, buckets=4)
    got = {tuple(r)[:2] for r in link_store.present_links(spark, store).collect()}
    assert got == {(1, 10), (2, 10)}


def test_stream_link_state_equals_batch_merge(spark):
    landing = scratch_path(spark, "landing")
    rows = [msg(i, i, i % 3, 10 + i % 4, "insert" if i % 4 else "delete") for i in range(1, 40)]
    for k in range(3):
        part = spark.createDataFrame(rows[k * 13:(k + 1) * 13], LINK_UPDATE_SCHEMA)
        part.coalesce(1).write.parquet(f"{landing}/slice={k}")
    store = scratch_path(spark, "store")
    link_store.init_link_store(_links(spark), store, buckets=4)
    link_streams.stream_link_state(
        spark, landing, store, scratch_path(spark, "ckpt"), scratch_path(spark, "quarantine"), buckets=4,
        files_per_batch=1,
    ).awaitTermination()
    got = {tuple(r)[:2] for r in link_store.present_links(spark, store).collect()}
    all_msgs = spark.createDataFrame(rows, LINK_UPDATE_SCHEMA)
    want = {tuple(r)[:2] for r in apply_link_updates(_links(spark), all_msgs).collect()}
    assert got == want


def test_windowed_counts_close_windows_once(spark):
    landing = scratch_path(spark, "landing")
    first = [msg(i, 10 * i, 1, 10, "insert") for i in range(1, 7)]
    # a far later message moves the watermark past the first hour
    second = [msg(100, 60 * 24 * 5, 1, 10, "delete")]
    spark.createDataFrame(first, LINK_UPDATE_SCHEMA).coalesce(1).write.parquet(f"{landing}/s=0")
    spark.createDataFrame(second, LINK_UPDATE_SCHEMA).coalesce(1).write.parquet(f"{landing}/s=1")
    spark.createDataFrame([msg(101, 60 * 24 * 9, 1, 10, "delete")], LINK_UPDATE_SCHEMA).coalesce(1).write.parquet(
        f"{landing}/s=2")
    out = scratch_path(spark, "windows")
    link_streams.windowed_link_change_counts(spark, landing, out, scratch_path(spark, "ckpt"), files_per_batch=1).awaitTermination()
    rows = {(r["window_start"].replace(tzinfo=None), r["action"], r["n_changes"])
            for r in spark.read.parquet(out).collect()}
    assert (dt.datetime(2026, 12, 1, 0, 0), "insert", 5) in rows
    assert (dt.datetime(2026, 12, 1, 1, 0), "insert", 1) in rows


def test_in_place_merge_job_matches_batch_and_is_idempotent(spark, odd):
    from linkgraph import jobs
    from linkgraph.operators.updates import APPLY_LINK_UPDATES_SQL
    from support import assert_matches_sql

    store = scratch_path(spark, "merge-job")
    first = jobs.run_apply_link_updates(spark, odd, store, buckets=8)
    assert_matches_sql(first, odd, APPLY_LINK_UPDATES_SQL)
    before = _files(store)
    jobs.run_apply_link_updates(spark, odd, store, buckets=8)
    assert _files(store) == before


def test_replayed_batch_repairs_a_stale_pair_table(spark):
    from linkgraph.operators.resolve import resolved_target_pages
    from linkgraph.sources.tables import LinkTables

    page = spark.createDataFrame([(1, 0, "A"), (2, 0, "B")], "page_id long, page_namespace int, page_title string")
    tables = LinkTables(
        page=page,
        redirect=spark.createDataFrame([], "rd_from long, rd_namespace int, rd_title string"),
        linktarget=spark.createDataFrame([(11, 0, "A"), (12, 0, "B")], "lt_id long, lt_namespace int, lt_title string"),
        pagelinks=spark.createDataFrame([(1, 0, 12)], "pl_from long, pl_from_namespace int, pl_target_id long"),
    )
    landing = scratch_path(spark, "landing")
    spark.createDataFrame([msg(1, 5, 2, 11, "insert")], LINK_UPDATE_SCHEMA).coalesce(1).write.parquet(
        f"{landing}/s=0")
    store, pairs = scratch_path(spark, "store"), scratch_path(spark, "pairs")
    link_store.init_link_store(tables.pagelinks, store, buckets=4)
    targets = resolved_target_pages(tables.linktarget, tables.page, tables.redirect)
    link_streams.init_pair_store(spark, store, targets, pairs, buckets=4)
    # a first attempt merged the links but stopped before updating the pairs
    link_store.merge_link_updates(spark, store, spark.read.parquet(landing).drop("s"), buckets=4)
    assert link_streams.read_pair_store(spark, pairs).count() == 0
    link_streams.stream_mutual_pairs(
        spark, tables, landing, store, pairs, scratch_path(spark, "ckpt"), buckets=4
    ).awaitTermination()
    assert {tuple(r) for r in link_streams.read_pair_store(spark, pairs).collect()} == {(1, 2)}
    assert [tuple(r) for r in link_streams.pair_events(spark, pairs).collect()] == [(1, 2, "added", 0)]


def test_merge_adds_files_and_a_stopped_merge_is_completed(spark):
    store = scratch_path(spark, "store")
    link_store.init_link_store(_links(spark), store, buckets=4)
    before = _files(store)
    updates = spark.createDataFrame(
        [msg(1, 1, 1, 10, "delete"), msg(2, 2, 3, 30, "insert\t"), msg(3, 3, 4, 30, "insert")], LINK_UPDATE_SCHEMA)
    # the first attempt stopped when only one message's decision had been written
    link_store.merge_link_updates(spark, store, updates.where("update_id = 2"), buckets=4)
    link_store.merge_link_updates(spark, store, updates, buckets=4)
    assert before.items() <= _files(store).items()
    got = {tuple(r)[:2] for r in link_store.present_links(spark, store).collect()}
    assert got == {(1, 11), (2, 10), (3, 30), (4, 30)}
    compact = scratch_path(spark, "compact")
    link_store.compact_link_store(spark, store, compact)
    assert {tuple(r)[:2] for r in link_store.present_links(spark, compact).collect()} == got
    assert spark.read.parquet(compact).count() == 5


def test_copies_in_later_batches_are_set_aside_as_duplicates(spark):
    landing, quarantine, store = (scratch_path(spark, n) for n in ("landing", "quarantine", "store"))
    bad, good = msg(1, 1, 1, 10, "bogus"), msg(2, 2, 3, 30, "insert")
    link_store.init_link_store(_links(spark), store, buckets=4)
    ckpt = scratch_path(spark, "ckpt")
    for k in range(2):  # the stream is stopped and started again between the two files
        spark.createDataFrame([bad, good], LINK_UPDATE_SCHEMA).coalesce(1).write.parquet(f"{landing}/s={k}")
        link_streams.stream_link_state(spark, landing, store, ckpt, quarantine, buckets=4).awaitTermination()
    rows = spark.read.parquet(quarantine).select("batch_id", "update_id", "reason").collect()
    assert sorted(tuple(r) for r in rows) == [(0, 1, "bad_action"), (1, 1, "duplicate"), (1, 2, "duplicate")]
