"""Rearranged documents against string slices, and the way back."""

from __future__ import annotations

import hashlib

from linkgraph.llm.fill_in_middle import PieceTable, fill_in_middle, with_restored_texts


def _plainly(doc_id, text):
    h = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[8 * i : 8 * i + 8], 16) for i in range(4))
    n = len(text)
    a, b = sorted([h1 % (n + 1), h2 % (n + 1)])
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return "plain", text, None, None
    if h4 % 100 < 20:
        return "spm", f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}", a, b - a
    return "psm", f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", a, b - a


def test_outputs_and_round_trip(spark):
    texts = [None, "", "x", "ä😀" * 40, "holds <S> already", "<P", "<" * 50, "S><M<S", "a\u0301\r\n\x00b", "long 語 " * 60_000]
    rows = [(i, texts[i % len(texts)], "mine") for i in range(300)] + [(None, "no id", "mine"), (7, "again", "mine"), (7, "again", "mine")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    out = fill_in_middle(docs)
    assert out.columns == ["doc_id", "form", "n", "prefix_chars", "middle_chars", "output", "output_sha256"]
    want = sorted(((i, *_plainly(i, t or "")) for i, t, _ in rows), key=repr)
    got = out.collect()
    assert sorted(((r.doc_id, r.form, r.output, r.prefix_chars, r.middle_chars) for r in got), key=repr) == want
    assert all(hashlib.sha256(r.output.encode()).hexdigest() == r.output_sha256 for r in got)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    back = with_restored_texts(out)
    assert sorted(((r.doc_id, r.text) for r in back.collect()), key=repr) == sorted(((i, t or "") for i, t, _ in rows), key=repr)
    assert fill_in_middle(docs.limit(0)).collect() == []


def test_cuts_across_pieces():
    table = PieceTable.of("abc") + PieceTable.of("") + PieceTable.of("defg")
    for at in range(9):
        head, tail = table.cut(at)
        assert (b"".join(head.parts()), b"".join(tail.parts())) == (b"abcdefg"[:at], b"abcdefg"[at:])
