"""Repeated lines against a comparison of every line with all earlier ones."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from linkgraph.llm import lines
from linkgraph.llm.jobs import near_equal_line_removal
from linkgraph.llm.lines import characters_of, repeated_lines, without_repeated_lines
from linkgraph.session import stored

SCHEMA = "place string, doc_id long, text string"


def _slow(rows) -> set:
    seen, out = [], set()
    for _, doc, text in sorted((r for r in rows if r[2] is not None), key=lambda r: r[1]):
        for place, line in enumerate(text.split("\n")):
            words = line.split()
            if words:
                own = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
                if any(len(own & s) >= 0.8 * len(own | s) - 1e-12 for s in seen):
                    out.add((doc, place))
                seen.append(own)
    return out


def test_repeats_equal_a_comparison_of_all_lines(spark):
    rnd = random.Random(4)
    words = [f"w{i}" for i in range(60)]
    base = [[rnd.choice(words) for _ in range(rnd.choice([3, 5, 9, 30, 60]))] for _ in range(30)]
    rows = [("x", 900, None), ("x", 901, ""), ("x", 902, "\n\n"), ("x", 903, "a  b\tc d e\r\na b c d e")]
    for doc in range(120):
        lines = []
        for _ in range(rnd.randrange(6)):
            line = list(rnd.choice(base))
            for _ in range(rnd.choice([0, 1, 1, 2])):
                line[rnd.randrange(len(line))] = rnd.choice(words)
            lines.append(" ".join(line))
        rows.append(("x", doc, "\n".join(lines)))
    docs = spark.createDataFrame(rows, SCHEMA)
    want = _slow(rows)
    assert {tuple(r) for r in repeated_lines(docs).collect()} == want and len(want) > 50
    got = without_repeated_lines(docs)
    assert got.columns == [*docs.columns, "n_removed"]
    for r in got.collect():
        text = dict((d, t) for _, d, t in rows)[r.doc_id]
        kept = None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if (r.doc_id, i) not in want)
        assert r.text == kept and r.n_removed == sum(d == r.doc_id for d, _ in want)


def test_empty_table_and_a_very_long_line(spark):
    docs = spark.createDataFrame([("x", 1, "long line " * 50_000), ("x", 2, "long line " * 50_000)], SCHEMA)
    assert without_repeated_lines(docs.limit(0)).collect() == []
    assert [tuple(r) for r in repeated_lines(docs).collect()] == [(2, 0)]


def test_short_lines_and_lines_without_spaces_go_when_they_repeat(spark):
    unspaced = "这一行没有空格但是很长" * 5
    rows = [("x", 1, f"Read more\n\nHome\n{unspaced}"), ("x", 2, f"Read  more\n\nRead more now\nhome\n{unspaced}\nHome"), ("x", 3, "Home")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, repeated_lines(docs).collect())) == [(2, 0), (2, 4), (2, 5), (3, 0)]
    assert {r.doc_id: r.text for r in without_repeated_lines(docs).collect()} == {1: rows[0][2], 2: "\nRead more now\nhome", 3: ""}


def _without_near_equal(rows) -> dict:
    """By characters: every line with all earlier ones that share five characters with it."""
    sizes, lines_with, out = [], defaultdict(list), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        kept = []
        for line in (text or "").split("\n"):
            plain = " ".join(line.lower().split())
            own = {plain[i : i + 5] for i in range(len(plain) - 4)} if len(plain) >= 20 else set()
            shared = Counter(other for gram in own for other in lines_with[gram])
            if not any(9 * n >= 4 * (len(own) + sizes[other]) for other, n in shared.items()):
                kept.append(line)
            for gram in own:
                lines_with[gram].append(len(sizes))
            sizes.append(len(own))
        out[doc] = None if text is None else "\n".join(kept), (text or "").count("\n") + 1 - len(kept)
    return out


def test_lines_that_are_nearly_equal_by_characters(spark):
    rnd = random.Random(6)
    base = ["".join(rnd.choice("abcdé 日🙂") for _ in range(rnd.choice([18, 20, 22, 60, 200]))) for _ in range(25)]
    rows = [(900, None), (901, ""), (902, "Written on 3 May by A. Writer\n\nWRITTEN\u3000on  4 May by A. Writer \n"), (903, "x" * 19), (904, "x" * 19)]
    for doc in range(150):
        lines = []
        for _ in range(rnd.randrange(5)):
            line = list(rnd.choice(base))
            for _ in range(rnd.randrange(4)):
                line[rnd.randrange(len(line))] = rnd.choice("abcd \t")
            lines.append("".join(line).upper() if rnd.random() < 0.2 else "".join(line))
        rows.append((doc, "\n".join(lines)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_removed) for r in without_repeated_lines(docs, characters_of, shortest=20).collect()}
    assert got == _without_near_equal(rows) and sum(n for _, n in got.values()) > 100


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_near_equal_lines_of_stored_documents(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
    got = near_equal_line_removal(spark, root)
    assert got.columns == ["doc_id", "text", "n_removed"]
    assert {r.doc_id: (r.text, r.n_removed) for r in got.collect()} == _without_near_equal(rows)


def test_texts_of_lines_that_share_too_few_runs_are_not_compared(spark, monkeypatch):
    compared = []

    def noted(df, name):
        kept = stored(df, name)
        if name == "sets":
            compared.append(kept.count())
        return kept

    monkeypatch.setattr(lines, "stored", noted)
    parts = [" ".join(f"w{part}_{i}" for i in range(50)) for part in range(7)]
    # Any two of these lines have one part in common, a third of their words.
    triples = [(0, 1, 2), (0, 3, 4), (0, 5, 6), (1, 3, 5), (1, 4, 6), (2, 3, 6), (2, 4, 5)]
    rows = [("x", doc, " ".join(parts[p] for p in triple)) for doc, triple in enumerate(triples)]
    assert repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect() == []
    assert sum(compared) == 0
