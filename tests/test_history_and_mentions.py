"""Link periods and title mentions on small made-up rows."""

from __future__ import annotations

import random
import re
from datetime import datetime, timedelta

import pytest

from linkgraph import jobs
from linkgraph.operators.history import link_history, links_as_of
from linkgraph.operators.mentions import mentioned_sequences
from linkgraph.operators.updates import LINK_KEY

START = datetime(2026, 1, 5)
MESSAGE = "update_id long, event_time timestamp, ingest_time timestamp, pl_from long, pl_from_namespace int, pl_target_id long, action string"


def test_links_at_any_moment_equal_a_replay(spark):
    rnd = random.Random(2)
    links = [(rnd.randrange(4), rnd.randrange(4)) for _ in range(8)] + [(None, 1)]
    messages = []
    for i in range(300):
        at = START + timedelta(minutes=rnd.randrange(60))
        messages.append((i, at, at + timedelta(minutes=rnd.randrange(99)), rnd.randrange(4), 0, rnd.choice([0, 1, 2, 3, None]), rnd.choice(["insert", " Delete", "delete", "INSERT", "x", None])))
    rnd.shuffle(messages)
    updates = spark.createDataFrame(messages + messages[:40], MESSAGE)
    history = link_history(spark.createDataFrame(links * 2, "pl_from long, pl_target_id long"), updates).cache()
    for minute in (-1, 0, 7, 30, 59, 70):
        now = START + timedelta(minutes=minute)
        present = {link for link in links if link[0] is not None}
        for _, at, _, a, _, b, action in sorted(messages, key=lambda m: (m[1], m[0])):
            if at <= now and b is not None and action and action.strip().lower() in ("insert", "delete"):
                (present.add if action.strip().lower() == "insert" else present.discard)((a, b))
        got = [tuple(r) for r in links_as_of(history, now).collect()]
        assert sorted(got) == sorted(present)
    rows = sorted(history.collect(), key=lambda r: (r.pl_from, r.pl_target_id, r.valid_from or START - timedelta(1)))
    for one, two in zip(rows, rows[1:], strict=False):
        assert one[:2] != two[:2] or one.valid_to < two.valid_from


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_open_periods_are_the_merged_links(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    still = jobs.link_history(spark, root).where("valid_to is null").select(*LINK_KEY)
    merged = jobs.apply_link_updates(spark, root).select(*LINK_KEY)
    assert still.exceptAll(merged).isEmpty() and merged.exceptAll(still).isEmpty()


@pytest.mark.parametrize("bits", [1 << 15, 1 << 20])
def test_nested_and_overlapping_sequences(spark, bits):
    rnd = random.Random(9)
    names = ["New", "York", "City", "of", "Straße", "é", "3"]
    titles = {" ".join(rnd.choice(names) for _ in range(rnd.choice([1, 2, 3, 6]))) for _ in range(25)}
    texts = [(i, " ".join(rnd.choice([*names, "x"]) for _ in range(rnd.choice([0, 1, 40])))) for i in range(60)] + [(99, None)]
    found = mentioned_sequences(spark.createDataFrame(texts, "page_id long, words string"), spark.createDataFrame([(t,) for t in titles], "words string"), bits)
    got = {(r.page_id, r.words): r.n for r in found.collect() if r.words in titles}
    want = {}
    for i, text in texts:
        for title in titles:
            if n := len(re.findall(f"(?=(?:^| ){title}(?: |$))", text or "")):
                want[i, title] = n
    assert got == want and len(want) > 50
