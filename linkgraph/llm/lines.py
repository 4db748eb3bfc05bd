"""Removing repeated lines across documents by an exact set-similarity join.

A line is the set of its shingles, runs of five words or, as the caller chooses, of five characters; one of
fewer words is a single shingle.  A line goes when an
earlier line, in the order of document ids and places, is the same or has a Jaccard similarity of 0.8 or
more with it.

The join follows the prefix principle: with the shingles of every line in one order, rarest first, two similar
lines share a shingle within the first ``n - ceil(0.8 * n) + 1`` of their n shingles.  Only lines that
share such a shingle meet, those whose lengths or number of shared shingles rule out the
similarity are passed over, and the rest are compared in full.  Rarity comes from counts of all
shingles in a fixed number of slots, so the order is small enough to be sent to every task.

Where many lines differ from one line in a word each, they all share shingles.  They are first
compared with the most frequent and the earliest line of their shingle, and only those that match
neither are compared with the others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.session import stored

SHINGLE_WORDS = 5
#: Slots of the table of shingle counts, a power of two.
SLOTS = 1 << 14
#: Bits of a shingle's hash that tell it from others of its slot.
_HASH_BITS = 48
#: Numbers of 64 bits in the table that tells which documents to read again.
_FLAGS = 1 << 16
_SEPARATORS = "\t\x0b\x0c\r"


def _once(value: Column) -> Column:
    """``value``, computed once for each row however often later columns use it."""
    return F.explode(F.array(value))


def _spaced(text: str) -> Column:
    """A text with spaces for the other separators of words."""
    spaced = F.col(text)
    for separator in _SEPARATORS:
        spaced = F.replace(spaced, F.lit(separator), F.lit(" "))
    return spaced


def words_of(line: str) -> Column:
    """The words of a line, between ASCII white space."""
    return F.array_remove(F.split(line, " "), "")


def characters_of(line: str) -> Column:
    """The characters of a line in lower case, with one space for each run of white space and none outside."""
    spaced = F.regexp_replace(F.lower(line), r"\p{IsWhite_Space}+", " ")
    return F.array_remove(F.split(F.trim(spaced), ""), "")


def _lines(docs: DataFrame, words_in: Callable[[str], Column], shortest: int) -> DataFrame:
    """(``doc_id``, ``place``, ``line``, ``words``, ``line_id``) of all lines that have ``shortest`` words or more.

    ``line_id`` is a hash of the words.
    """
    rows = docs.select("doc_id", F.posexplode(F.split(_spaced("text"), "\n")).alias("place", "line"))
    rows = rows.select("*", _once(words_in("line")).alias("words"))
    return rows.where(F.size("words") >= shortest).withColumn("line_id", F.xxhash64("words"))


def _places(words: str) -> Column:
    """Where the shingles of ``words`` start."""
    return F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS)


def _shingle(words: str, place: Column) -> Column:
    return F.xxhash64(*[F.get(words, place + k) for k in range(SHINGLE_WORDS)])


def _with_shingles(lines: DataFrame) -> DataFrame:
    """Put ``shingles``, hashes of the distinct runs of ``SHINGLE_WORDS`` words, in place of ``words``.

    Lines of fewer words have none.
    """
    rest = [c for c in lines.columns if c != "words"]
    hashes = F.transform(_places("words"), lambda i: _shingle("words", i))
    hashes = F.when(F.size("words") >= SHINGLE_WORDS, hashes).otherwise(F.array().cast("array<bigint>"))
    runs = lines.select(*rest, _once(hashes).alias("runs"))
    return runs.select(*rest, _once(F.array_distinct("runs")).alias("shingles"))


def _slot(shingle: Column) -> Column:
    return shingle.bitwiseAND(SLOTS - 1).cast("int")


def _ranks(lines: DataFrame) -> Column:
    """An array with the place of each slot in the order of shingles, the least used first, as the upper bits of a number."""
    each = lines.select("words", F.explode(_places("words")).alias("i")).select(_slot(_shingle("words", F.col("i"))).alias("slot"))
    ranks = [0] * SLOTS  # the driver holds a number for each slot, whatever the size of the table
    for rank, row in enumerate(each.groupBy("slot").count().orderBy("count", "slot").collect()):
        ranks[row["slot"]] = rank << _HASH_BITS
    return F.split(F.lit(",".join(map(str, ranks))), ",").cast("array<bigint>")


def _ranked(ranks: Column) -> Column:
    """The column ``shingles`` as numbers that sort alike for all lines: by the rank of a shingle's slot, then by hash."""
    low = (1 << _HASH_BITS) - 1
    # Spark sorts arrays several times faster if no item can be null.
    return F.transform("shingles", lambda s: F.coalesce(F.get(ranks, _slot(s)), F.lit(0)).bitwiseOR(s.bitwiseAND(low)))


def _needed(n: Column, m: Column) -> Column:
    """Shingles that lines of n and m shingles must share for a similarity of 0.8."""
    return F.ceil((n + m) * 4 / F.lit(9.0) - 1e-9)


def _after_prefix(n: Column) -> Column:
    """Shingles of a line of n that are not in its prefix."""
    return F.ceil(n * 0.8 - 1e-9).cast("int") - 1


def _may_match(pairs: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Those of ``pairs (line_id, earlier)`` that may be similar, judged by the shingles that their prefixes share.

    The prefix that ends first in the order of shingles has no other shingle of the other line, so all
    further ones that the two share come after it.
    """
    a = prefixes.select("line_id", F.struct("n", "last", "keys").alias("a"))
    b = prefixes.select(F.col("line_id").alias("earlier"), F.struct("n", "last", "keys").alias("b"))
    both = pairs.distinct().join(a, "line_id").join(b, "earlier")
    after = F.when(F.col("a.last") <= F.col("b.last"), _after_prefix(F.col("a.n"))).otherwise(_after_prefix(F.col("b.n")))
    most = F.size(F.array_intersect("a.keys", "b.keys")) + after
    return both.where(most >= _needed(F.col("a.n"), F.col("b.n"))).select("line_id", "earlier")


def _likely_in(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` without most of those whose ``doc_id`` is not in ``wanted``, so that few texts travel to a join of the two.

    Every id sets one bit of a table of fixed size, which each task gets.
    """
    place = F.xxhash64("doc_id").bitwiseAND(_FLAGS - 1).cast("int")
    bit = F.expr("shiftleft(1L, cast(shiftrightunsigned(xxhash64(doc_id), 32) & 63 as int))")
    flags = [0] * _FLAGS
    for row in wanted.groupBy(place.alias("place")).agg(F.bit_or(bit).alias("bits")).collect():
        flags[row["place"]] = row["bits"]
    table = F.split(F.lit(",".join(map(str, flags))), ",").cast("array<bigint>")
    return docs.where(F.get(table, place).bitwiseAND(bit) != 0)


def _similar(pairs: DataFrame, prefixes: DataFrame, docs: DataFrame, words_in: Callable[[str], Column]) -> DataFrame:
    """The ``line_id`` of all ``pairs (line_id, earlier)`` that have a similarity of 0.8 or more.

    Only texts with lines that may match are read for it.
    """
    pairs = stored(_may_match(pairs, prefixes), "pairs")
    wanted = pairs.select(F.explode(F.array("line_id", "earlier")).alias("line_id")).distinct()
    wanted = prefixes.select("line_id", "at.doc_id", "at.place").join(wanted, "line_id", "left_semi")
    wanted = stored(wanted.groupBy("doc_id").agg(F.collect_list(F.struct("line_id", "place")).alias("wanted")), "wanted")
    texts = _likely_in(docs.select("doc_id", "text"), wanted).join(wanted, "doc_id").select("wanted", _once(F.split(_spaced("text"), "\n")).alias("lines"))
    texts = texts.select("lines", F.explode("wanted").alias("one")).select("one.line_id", F.get("lines", F.col("one.place")).alias("line"))
    texts = texts.select("line_id", _once(words_in("line")).alias("words")).where(F.xxhash64("words") == F.col("line_id"))
    sets = stored(_with_shingles(texts.dropDuplicates(["line_id"])), "sets")
    a = sets.select("line_id", F.col("shingles").alias("own"))
    b = sets.select(F.col("line_id").alias("earlier"), F.col("shingles").alias("other"))
    both = pairs.join(a, "line_id").join(b, "earlier")
    enough = F.size(F.array_intersect("own", "other")) >= _needed(F.size("own"), F.size("other"))
    return both.where(enough).select("line_id").distinct()


def _first_places(lines: DataFrame) -> DataFrame:
    """Each ``line_id`` with its first place and how often it occurs."""
    first = F.min(F.struct("doc_id", "place")).alias("at")
    return lines.groupBy("line_id").agg(first, F.count("place").alias("times"), F.max("n").alias("n"), F.max("last").alias("last"))


def repeated_lines(docs: DataFrame, words_in: Callable[[str], Column] = words_of, shortest: int = 1) -> DataFrame:
    """(``doc_id``, ``place``) of every line that repeats an earlier one; places count from 0.

    Lines of one to four words repeat only equal lines, and so does a line without spaces, whatever its length.
    Lines without words are never repeats.  Lines that differ in white space only are the same.  Null texts
    have no lines.

    With ``characters_of`` for ``words_in``, all this holds for characters in place of words.  Lines of fewer than
    ``shortest`` of them are compared with nothing.
    """
    every = _lines(docs, words_in, shortest)
    ranks = _ranks(every.where(F.size("words") >= SHINGLE_WORDS))  # a single shingle has no similar ones to look for
    ranked = _with_shingles(every.select("doc_id", "place", "line_id", "words"))
    ranked = ranked.select("doc_id", "place", "line_id", _once(F.sort_array(_ranked(ranks))).alias("ranked"))
    n = F.size("ranked")
    ranked = ranked.select("doc_id", "place", "line_id", n.alias("n"), F.slice("ranked", F.lit(1), n - _after_prefix(n)).alias("keys"))
    lines = stored(ranked.withColumn("last", F.get("keys", F.size("keys") - 1)), "lines")

    # Lines that have a key in common.  Most keys belong to one line, so they travel with nothing but its id.
    keys = lines.select(F.explode("keys").alias("key"), "line_id").repartition("key")
    shared = keys.groupBy("key").agg(F.min("line_id").alias("low"), F.max("line_id").alias("high")).where("low < high")
    met = stored(keys.join(shared.select("key").hint("shuffle_hash"), "key").distinct(), "met")
    prefixes = met.groupBy("line_id").agg(F.collect_list("key").alias("keys"))
    prefixes = stored(_first_places(lines.where("n > 0")).join(prefixes, "line_id"), "prefixes")

    # They are compared with the earliest and the most frequent line of each key first.
    own = F.struct("at", "line_id", "n")
    of_key = Window.partitionBy("key")
    met = met.join(prefixes.drop("keys", "last"), "line_id").select(
        "*", F.count("key").over(of_key).alias("lines"), F.min(own).over(of_key).alias("first"),
        F.max_by(own, F.struct("times", "line_id")).over(of_key).alias("usual"),
    )
    met = stored(met, "meetings").alias("a")
    can_match = (F.col("b.at") < F.col("a.at")) & (F.col("a.n") * 5 >= F.col("b.n") * 4) & (F.col("b.n") * 5 >= F.col("a.n") * 4)
    pair = [F.col("a.line_id"), F.col("b.line_id").alias("earlier")]
    near = met.select("at", "n", "line_id", F.explode(F.array("first", "usual")).alias("b")).alias("a").where(can_match)
    found = stored(_similar(near.select(*pair), prefixes, docs, words_in), "similar")
    rest = met.where("lines > 2").join(found, "line_id", "left_anti").alias("a")
    more = rest.join(met.select("key", "at", "line_id", "n").alias("b"), (F.col("a.key") == F.col("b.key")) & can_match)
    similar = found.union(_similar(more.select(*pair), prefixes, docs, words_in)).withColumn("similar", F.lit(True))

    firsts = lines.groupBy("line_id").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("place").alias("times"))
    repeats = stored(firsts.join(similar, "line_id", "left").where("times > 1 or similar").drop("times"), "repeats")
    places = lines.select("line_id", F.struct("doc_id", "place").alias("at"))
    return places.join(repeats, "line_id").where("similar or at != first").select("at.doc_id", "at.place")


def without_repeated_lines(docs: DataFrame, words_in: Callable[[str], Column] = words_of, shortest: int = 1) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``n_removed``, how many those were.

    All rows and columns stay; a column named ``n_removed`` is replaced.  A text that loses all its lines
    is empty, and a null text stays null.  Documents with equal ids are taken for one: what goes from
    one of them goes from all.  ``words_in`` and ``shortest`` are those of ``repeated_lines``.
    """
    gone = repeated_lines(docs, words_in, shortest).groupBy("doc_id").agg(F.collect_set("place").alias("gone"))
    gone = stored(gone, "gone")  # its size is then known, and the texts need not travel if it is small
    rest = [c for c in docs.columns if c != "n_removed"]
    rows = docs.select("doc_id", F.struct(*[F.col(f"`{c}`") for c in rest]).alias("row")).join(gone, "doc_id", "left")
    rows = rows.select("row", "gone", _once(F.when(F.col("gone").isNotNull(), F.split("row.text", "\n"))).alias("lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n"))
    removed = F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long")
    return rows.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in rest], removed.alias("n_removed"))
