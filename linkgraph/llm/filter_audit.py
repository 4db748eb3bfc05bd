"""How the quality filters of a corpus interact: what each removes, alone and after others.

Every text is read once, as UTF-8 bytes, by a transducer with a table of byte classes.  It counts words, capitals,
characters and symbols, and puts every word into a hash table that compares the words themselves, so that
distinct words are counted exactly.  Which filters a document fails follows from these counts, and one more
filter removes copies of earlier documents.  There are few combinations of failed filters; Spark counts the
documents of each, and all orders of the filters are worked out from these counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.bytes import flat_utf8

#: Failure conditions over the counts of a text.  The filter ``E`` fails copies of a text with a smaller id.
FILTERS = {
    "A": "n_words < 100",
    "B": "100 * n_distinct < 80 * n_words",
    "C": "100 * n_capitals > 10 * n_chars",
    "D": "n_symbols > 0",
}
COPIES = "E"
#: Bytes of text that are read at once; a longer text is read alone.
BYTES = 1 << 22
#: Words up to this many bytes are compared as numbers, longer ones as strings.
SHORT = 32
_SEPARATOR, _CAPITAL, _SYMBOL, _CONTINUATION = 1, 2, 4, 8
_CLASS = np.zeros(256, np.uint8)
_CLASS[[0x20, *range(0x09, 0x0E)]] = _SEPARATOR
_CLASS[ord("A") : ord("Z") + 1] = _CAPITAL
_CLASS[list(b"#$%&*|")] = _SYMBOL
_CLASS[0x80:0xC0] = _CONTINUATION
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _distinct(keys: list[np.ndarray]) -> np.ndarray:
    """One row of each group of rows that are equal in all ``keys``, by a hash table with open addresses.

    All rows take one step at a time.  Equal rows take the same steps, so they meet the row that
    holds their place together, and are compared with it.
    """
    n = len(keys[0])
    table = np.full(1 << max(1, (2 * n - 1).bit_length()), -1)
    code = np.zeros(n, np.uint64)
    for key in keys:
        code = (code ^ key.astype(np.uint64)) * _MIX
        code ^= code >> np.uint64(32)
    mask = np.uint64(len(table) - 1)
    at, step, rows = (code & mask).astype(np.int64), ((code >> np.uint64(40)) | np.uint64(1)).astype(np.int64), np.arange(n)
    while len(rows):
        free = table[at] < 0
        table[at[free]] = rows[free]
        held = table[at]
        differs = np.zeros(len(rows), bool)
        for key in keys:
            differs |= key[rows] != key[held]
        at, step, rows = at[differs], step[differs], rows[differs]
        at = (at + step) & int(mask)
    return table[table >= 0]


def count_texts(data: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Words, distinct words, capitals, characters and symbols of each text, the texts being ``data[ends[i]:ends[i + 1]]``."""
    texts = len(ends) - 1
    kinds = _CLASS[data]

    def count(places: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(places, ends))

    def of_kind(kind: int) -> np.ndarray:
        return count(np.flatnonzero(kinds == kind))

    inside = np.concatenate([[False], kinds != _SEPARATOR, [False]])
    before, after = inside[:-2].copy(), inside[2:].copy()
    edges = ends[(ends > 0) & (ends < len(data))]
    before[edges], after[edges - 1] = False, False
    starts, stops = np.flatnonzero(inside[1:-1] & ~before), np.flatnonzero(inside[1:-1] & ~after) + 1
    owner, size = np.searchsorted(ends, starts, "right") - 1, stops - starts

    short = np.flatnonzero(size <= SHORT)
    padded = np.concatenate([data, np.zeros(SHORT + 8, np.uint8)])
    eight = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    parts = [owner[short], size[short]]
    for i in range(0, SHORT, 8):
        part = np.zeros(len(short), np.uint64)
        longer = np.flatnonzero(size[short] > i)
        left = np.minimum(size[short[longer]] - i, 8)
        part[longer] = eight[starts[short[longer]] + i] & (np.uint64(2**64 - 1) >> (np.uint64(64) - left.astype(np.uint64) * np.uint64(8)))
        parts.append(part)
    distinct = np.bincount(owner[short[_distinct(parts)]], minlength=texts) if len(short) else np.zeros(texts, np.int64)
    long = np.flatnonzero(size > SHORT)
    words = {(owner[i], data[starts[i] : stops[i]].tobytes()) for i in long}
    distinct = distinct + np.bincount(np.fromiter((o for o, _ in words), np.int64, len(words)), minlength=texts)
    return [count(starts), distinct, of_kind(_CAPITAL), np.diff(ends) - of_kind(_CONTINUATION), of_kind(_SYMBOL)]


COUNTS = ("n_words", "n_distinct", "n_capitals", "n_chars", "n_symbols")


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with counts of each text, and its SHA-256 digest as ``text_sha256``, in place of ``text``.

    The counts are ``n_words`` (runs of anything but ASCII white space), ``n_distinct`` (different words, case counts), ``n_capitals`` (A to Z),
    ``n_chars`` (code points) and ``n_symbols`` (any of ``#$%&*|``).  Null counts as empty.  All rows and
    other columns stay; columns with the names of the new ones are replaced.
    """
    new = (*COUNTS, "text_sha256")
    rows = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in (*new, "text")], F.col("text").cast("binary").alias("_text"))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = flat_utf8(batch.column(batch.num_columns - 1))
            counts, digests, first = [], [], 0
            while first < len(batch):
                last = max(first + 1, int(np.searchsorted(ends, ends[first] + BYTES, "right")) - 1)
                counts.append(count_texts(data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]))
                digests += [hashlib.sha256(data[ends[i] : ends[i + 1]]).hexdigest() for i in range(first, last)]
                first = last
            if counts:
                columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*counts, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns, pa.array(digests)], [*batch.schema.names[:-1], *new])

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1]]
    return rows.mapInArrow(of_batches, ", ".join([*schema, *(f"{c} long" for c in COUNTS), "text_sha256 string"]))


def filter_interactions(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """What each filter removes from ``docs (doc_id, text)`` at each place of each order, for every value of ``part``.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; several rows of one id count as 1 where any is 1.  A null part counts as the empty
    string.  Of equal texts the one with the smallest id is no copy, one row of them if the id repeats; rows without an id come last.

    Columns: ``part``, ``filter_order``, ``step`` (from 1), and the numbers of documents ``kept`` after the step, ``removed``
    by it, ``redundant`` (the filter fails them too, but an earlier one took them), ``unique_fails`` (no other
    filter fails them), ``good_lost`` and ``toxic_lost`` (removed here with that label), and ``shapley``, what the
    filter removes in all orders together.
    """
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("_good"), F.max(F.col("toxic") == 1).alias("_toxic"))
    failed = F.concat(*[F.when(F.expr(condition), F.lit(name)).otherwise("") for name, condition in FILTERS.items()])
    counted = text_counts(docs.select("doc_id", F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"), "text"))
    rows = counted.select("doc_id", "part", "text_sha256", failed.alias("failed")).join(known, "doc_id", "left")
    about = ["part", "failed", "good", "toxic"]
    rows = rows.select(
        "doc_id", "text_sha256", "part", "failed",
        F.coalesce("_good", F.lit(False)).cast("long").alias("good"), F.coalesce("_toxic", F.lit(False)).cast("long").alias("toxic"),
    )
    # Per text: how often each kind of document has it, and which row is the first of all.
    kinds = rows.groupBy("text_sha256", *about).agg(F.count("text_sha256").alias("n"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id")).alias("at"))
    firsts = kinds.groupBy("text_sha256").agg(F.min(F.struct("at", *about)).alias("first")).select("first.*")
    copies = kinds.select(*about, "n").withColumn("failed", F.concat("failed", F.lit(COPIES)))
    originals = firsts.select(*about, F.lit(1).alias("n"))
    no_copies = originals.select("part", F.concat("failed", F.lit(COPIES)).alias("failed"), "good", "toxic", F.lit(-1).alias("n"))
    groups = copies.union(originals).union(no_copies).groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )

    names = "".join([*FILTERS, COPIES])
    orders = [" ".join(p) for p in permutations(names)]
    steps = groups.select("*", F.explode(F.split(F.lit(",".join(orders)), ",")).alias("order"))
    steps = steps.select("*", F.posexplode(F.split("order", " ")).alias("place", "filter"))
    steps = steps.withColumn("filter_order", F.replace("order", F.lit(" "), F.lit("")))
    there = F.col("failed") == F.expr("translate(failed, substr(filter_order, 1, place), '')")
    fails = F.contains("failed", "filter")

    def total(value: Column, where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, value)), F.lit(0)).cast("long")

    n = F.col("n")
    return steps.groupBy("part", "filter_order", (F.col("place") + 1).alias("step")).agg(
        total(n, there & ~fails).alias("kept"),
        total(n, there & fails).alias("removed"),
        total(n, ~there & fails).alias("redundant"),
        total(n, F.col("failed") == F.col("filter")).alias("unique_fails"),
        total(F.col("good"), there & fails).alias("good_lost"),
        total(F.col("toxic"), there & fails).alias("toxic_lost"),
        total(n * len(orders) / F.length("failed"), fails).alias("shapley"),
    )
