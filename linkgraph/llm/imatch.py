"""Document fingerprints by I-Match with several random lexicons.

A term counts if the share of documents that have it lies within a band: very common terms say nothing about
a text, and rare ones are often slips.  The terms in the band are the lexicon.  A fingerprint has
one part for each of ``PARTS`` random sub-lexicons, a hash of the sorted terms that the text has in it.  An edit
changes only the parts whose sub-lexicons have a term that came or went, so the share of equal
parts tells how alike two texts are.  Sub-lexicons differ in size, from the whole lexicon down, to suit
short and long texts.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Shares of documents between which a term is in the lexicon.
BAND = (0.001, 0.1)
#: Slots by which terms are looked up in the lexicon, a power of two.
SLOTS = 1 << 16
#: Parts of a fingerprint.  The first has the whole lexicon, the others a term in 4, 16, 64 and 256 by turns.
PARTS = 29
_SPACES = "\t\n\x0b\x0c\r"


def _once(value: Column) -> Column:
    """``value``, computed once for each row however often later columns use it."""
    return F.explode(F.array(value))


def _terms(text: str) -> Column:
    """Hashes of the distinct words of a text in lower case."""
    words = F.array_remove(F.split(F.lower(F.translate(text, _SPACES, " " * len(_SPACES))), " "), "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def lexicon(docs: DataFrame, band: tuple[float, float] = BAND) -> Column:
    """All terms within the band as a constant array of slots; each has the terms whose hashes name it.

    All documents are counted.  The band's lower end bounds the lexicon: with s terms in a document on
    average, no more than ``s / band[0]`` terms can reach it.
    """
    n = docs.count()
    counts = docs.select(F.explode(_terms("text")).alias("term")).groupBy("term").count()
    inside = counts.where(F.col("count").between(max(2, band[0] * n), band[1] * n))
    slots: list[list[int]] = [[] for _ in range(SLOTS)]
    for row in inside.select("term").toLocalIterator():
        slots[row["term"] & (SLOTS - 1)].append(row["term"])
    return F.from_json(F.lit(json.dumps(slots)), "array<array<bigint>>")


def _sub_lexicon(terms: str, i: int) -> Column:
    if i == 0:
        return F.col(terms)
    return F.filter(terms, lambda t: F.xxhash64(t, F.lit(i)).bitwiseAND(4 ** ((i - 1) % 4 + 1) - 1) == 0)


def with_fingerprint(texts: DataFrame, words: Column, text: str, name: str) -> DataFrame:
    """Add the fingerprint of ``text``, an array of ``PARTS`` numbers; a part without terms is null.

    A text without any term of the lexicon is described by all of its terms.
    """
    known = F.filter("_terms", lambda t: F.array_contains(F.get(words, t.bitwiseAND(SLOTS - 1).cast("int")), t))
    parts = [_sub_lexicon("_known", i) for i in range(PARTS)]
    found = texts.select("*", _once(_terms(text)).alias("_terms")).select("*", _once(F.sort_array(known)).alias("_known"))
    found = found.withColumn("_known", F.when(F.size("_known") > 0, F.col("_known")).otherwise(F.sort_array("_terms")))
    found = found.select(*texts.columns, _once(F.col("_known")).alias("_known"))
    hashes = F.transform(F.array(*parts), lambda p: F.when(F.size(p) > 0, F.xxhash64(p).bitwiseAND(0xFFFF)))
    return found.select(*texts.columns, _once(hashes).alias(name))


def likeness(a: str, b: str) -> Column:
    """Share of equal parts among those in which either text has terms; 1 if neither has any."""
    both = F.arrays_zip(F.col(a).alias("a"), F.col(b).alias("b"))
    used = F.size(F.filter(both, lambda p: p["a"].isNotNull() | p["b"].isNotNull()))
    same = F.size(F.filter(both, lambda p: p["a"] == p["b"]))
    return F.when(used == 0, 1.0).otherwise(same / used)


def as_text(fingerprint: str) -> Column:
    """A fingerprint in four hexadecimal digits for each part, or four dashes."""
    return F.array_join(F.transform(fingerprint, lambda p: F.coalesce(F.lpad(F.lower(F.hex(p)), 4, "0"), F.lit("----"))), "")


def with_next_document(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Add ``next``, all columns of the document with the next smaller id; after the smallest comes the largest.

    Documents are dealt to ranges of ids.  The first of each range is also sent to the range before, so
    that every range can be looked through by itself.  ``ids`` has the ``doc_id`` of all ``docs``.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = ids.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [0.5], 10_000)).first()[0]
    edges = F.split(F.lit(",".join(str(c) for c in sorted(set(cuts or [0])))), ",").cast("array<bigint>")
    place = F.size(F.filter(edges, lambda e: e >= F.col("doc_id")))
    dealt = docs.withColumn("_range", place)
    tops = ids.withColumn("_range", place).groupBy("_range").agg(F.max("doc_id").alias("top")).orderBy("_range").collect()  # a row for each range
    before = {row["top"]: tops[i - 1]["_range"] for i, row in enumerate(tops)}
    guest_of = F.lit(None).cast("int")
    if before:
        pairs = F.from_json(F.lit("{" + ",".join(f'"{k}":{v}' for k, v in before.items()) + "}"), "map<string,int>")
        tops_only = F.split(F.lit(",".join(map(str, before))), ",").cast("array<bigint>")
        guest_of = F.when(F.array_contains(tops_only, F.col("doc_id")), F.element_at(pairs, F.col("doc_id").cast("string")))
    places = F.filter(F.array(F.struct(F.lit(0).alias("guest"), F.col("_range").alias("range")), F.struct(F.lit(1).alias("guest"), guest_of.alias("range"))), lambda p: p["range"].isNotNull())
    placed = dealt.select(*docs.columns, F.explode(places).alias("_at"))
    in_order = Window.partitionBy("_at.range").orderBy("_at.guest", F.col("doc_id").desc(), "text")
    return placed.withColumn("next", F.lead(F.struct(*docs.columns)).over(in_order)).where("_at.guest = 0").drop("_at")


def fingerprint_report(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents, and how they stand up to an edit.

    The edited text has its last third replaced with the beginning of the next document.  ``near_edited``
    is the likeness of a text to its edited form and ``near_next`` that to the next document.  Null
    texts are empty.  Every row is kept; columns other than ``doc_id`` and ``text`` are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = lexicon(texts)
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - third), F.substring("next.text", F.lit(1), third))
    rows = with_next_document(with_fingerprint(texts, words, "text", "own"), texts.select("doc_id")).select(
        "doc_id", n.cast("long").alias("n_chars"), "own", F.col("next.own").alias("next"), _once(edited).alias("edited")
    )
    rows = with_fingerprint(rows, words, "edited", "changed").withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256))
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", as_text("own").alias("fingerprint"), as_text("changed").alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"), likeness("own", "next").alias("near_next"),
    )
