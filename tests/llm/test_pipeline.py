"""The corpus pipeline as a whole; the documents and their labels are made up for the test."""

from __future__ import annotations

import os
import random
from collections import Counter

import corpus_pipeline
from linkgraph.llm.bpe import read_ranks

WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra", "so", "ti") for b in ("ban", "den", "fil", "gor", "hum", "jas", "kel", "mip")]


def test_each_stage_takes_effect(spark, tmp_out):
    rnd = random.Random(1)

    def prose(n: int) -> str:
        return " ".join(rnd.choice(WORDS) for _ in range(n))

    docs, labels = [], []
    for i in range(300):
        toxic = i % 3 == 0
        text = f"{prose(30)}\n{prose(30)}"
        docs.append((i, text + " idiots morons" * 6 * toxic, "web", "mine", 0.1))
        labels.append((i, int(toxic)))
    line = prose(20)
    docs += [(1000, f"{line}\n{prose(40)}", "books", None, None), (1001, f"{prose(40)}\n{line}", "books", None, None), (1002, None, None, None, None)]
    copy = prose(60)
    docs += [(1003, copy, "books", None, None), (1004, copy.replace(" ", "  "), "books", None, None)]
    spark.createDataFrame(docs, "doc_id long, text string, source string, _row string, score double").write.parquet(f"{tmp_out}/documents")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_out}/labels")

    rows = corpus_pipeline.run(spark, tmp_out).collect()
    tokens = {rank: token for token, rank in read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")).items()}
    texts = {r.doc_id: b"".join(tokens[i] for i in r.ids).decode() for r in rows}
    assert all(r.n_tokens == len(r.ids) for r in rows)
    assert not any("idiots" in t for t in texts.values())
    clean = {i for i, toxic in labels if not toxic}
    assert len(clean & texts.keys()) > 0.9 * len(clean)
    assert all(texts[i] == docs[i][1] for i in clean & texts.keys())
    assert sum(line in t for t in texts.values()) <= 1 and not {1003, 1004} <= texts.keys()
    assert max(Counter(r.doc_id for r in rows).values()) == 2
    assert {(r._row, r.score) for r in rows if r.doc_id in clean} == {("mine", 0.1)}
