"""Toxicity scores on held-out documents."""

from __future__ import annotations

import os
import zlib

from linkgraph.llm.toxicity import held_out, toxicity_scores, train, train_on_labels, without_toxic


def test_held_out_documents_are_told_apart(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    model = train_on_labels(docs, labels)
    rows = toxicity_scores(docs.withColumn("score", docs.lang), model).where(held_out()).join(labels, "doc_id").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and 0 <= r.score <= 1 for r in rows)
    bad, good = [r.score for r in rows if r.toxic], [r.score for r in rows if r.toxic == 0]
    auc = sum((b > g) + (b == g) / 2 for b in bad for g in good) / len(bad) / len(good)
    assert auc > 0.9
    assert sum(b >= 0.5 for b in bad) > 0.6 * len(bad) and sum(g >= 0.5 for g in good) < 0.01 * len(good)


def test_odd_texts_and_missing_labels(spark):
    schema = "doc_id long, text string, score string"
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (2, "", "x"), (3, "word " * 100_000, "x")], schema)
    labels = spark.createDataFrame([(1, None), (9, 1), (None, 0)], "doc_id long, toxic int")
    model = train_on_labels(docs, labels)
    assert [r.score for r in toxicity_scores(docs, model).collect()] == [0.5] * 4
    assert without_toxic(docs.limit(0), labels).collect() == []
    assert train([b""], [b"", b"fine words"]).scores([b"", b"more"]).shape == (2,)
