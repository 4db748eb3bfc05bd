"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the number of times that the mix should hold it.  Among all rates that
give each source its target of words, the mix takes those that stay closest to 1 in relative
entropy, counted by the word so that neither short nor long documents are favoured.  By convex
duality these rates are ``exp(tilt)`` with one tilt for each source, and the tilts minimise
``sum(size * exp(tilt)) - sum(target * tilt)``.  Newton steps find them; each sums over the table
with Spark.

Copies are whole.  A document is held ``floor(rate)`` times, and once more if its place in a fixed
random order of its source comes before the point where the source's target is reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.llm.columns import free_name
from linkgraph.session import stored

#: Slices of a source's random order; each is added up on its own.
SLICES = 1024
#: Newton steps end when every source's words are this close to its target, relatively.
CLOSE = 1e-9


def n_words(text: str | Column) -> Column:
    """Words of a text, split at ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _place(doc_id: str) -> Column:
    """A document's place between 0 and 1 in the fixed random order."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("place"), doc_id), 11) / F.lit(float(1 << 53))


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to ``sources (source, source_size)``.

    Sources in code point order, null last, have the ``weights`` in turn, over and over, and share
    ``share`` times all words by them.  No target exceeds ``most`` times its source's words; what a
    source can't take goes to the others by weight.  That makes each target
    ``least(most * source_size, weight * level)`` with one level for all.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    rows = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")).cast("double"))
    full_first = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = full_first.rowsBetween(Window.unboundedPreceding, -1), full_first.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (
        share * F.sum("source_size").over(everything) - F.coalesce(most * F.sum("source_size").over(before), F.lit(0.0))
    ) / F.sum("weight").over(after)
    rows = rows.withColumn("level", level)
    reached = F.when(most * F.col("source_size") >= F.col("level") * F.col("weight") * (1 - 1e-12), F.col("level"))
    # The first source that isn't full has the level of all; from there on, each level counts it as full and falls.
    rows = rows.withColumn("level", F.coalesce(F.max(reached).over(everything), F.lit(float("inf"))))
    return rows.select(
        "source", "source_size", F.least(most * F.col("source_size"), F.col("weight") * F.col("level")).alias("target")
    )


def balanced_tilts(sources: DataFrame) -> DataFrame:
    """Add ``tilt`` to ``sources (source, source_size, target)`` by Newton steps on the dual."""
    rows = stored(sources.withColumn("tilt", F.lit(0.0)), "tilts")
    held = F.col("source_size") * F.exp("tilt")
    while True:
        gap = rows.where("target > 0").agg(F.max(F.abs(held / F.col("target") - 1))).first()[0]
        if gap is None or gap <= CLOSE:
            return rows
        # The gradient is held - target and the curvature is held, separately for each source.
        step = F.when(F.col("target") > 0, F.col("target") / held - 1).otherwise(0.0)
        rows = stored(rows.withColumn("tilt", F.col("tilt") + step), "tilts")


def mixing_plan(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How to mix ``sizes (doc_id, source, size)``: one row for each source.

    ``copies`` is what every document of the source gets, and those whose place is at most
    ``last_place`` get one more.
    """
    places = sizes.withColumn("place", _place("doc_id")).withColumn("slice", F.floor(F.col("place") * SLICES))
    slices = stored(places.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")), "slices")
    tilts = balanced_tilts(source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, share, most))
    rate = F.when(F.col("source_size") > 0, F.exp("tilt")).otherwise(F.lit(1.0))
    plan = tilts.withColumn("copies", F.floor(F.least(rate, F.lit(most)) + CLOSE * 10)).withColumn(
        "rest", F.greatest(F.col("target") - F.col("copies") * F.col("source_size"), F.lit(0.0))
    )
    in_turn = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    s, p = slices.withColumn("before", F.coalesce(F.sum("slice_size").over(in_turn), F.lit(0))).alias("s"), plan.alias("p")
    cut = (
        s.join(p, F.col("s.source").eqNullSafe(F.col("p.source")))
        .where("before <= rest and before + slice_size > rest")
        .select("s.source", "slice", "before", "rest")
    )
    within = Window.partitionBy("d.source", "d.slice").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    last = (
        places.alias("d")
        .join(cut.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")) & (F.col("d.slice") == F.col("c.slice")))
        .withColumn("middle", F.col("before") + F.sum("size").over(within) - F.col("size") / 2)
        .groupBy("d.source", "d.slice")
        .agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("place"))).alias("place"))
        .select("source", F.coalesce("place", F.col("slice") / SLICES - 1e-15).alias("last_place"))
    )
    whole = F.when(F.col("rest") > 0, F.lit(1.0)).otherwise(F.lit(-1.0))
    joined = p.join(last.alias("l"), F.col("p.source").eqNullSafe(F.col("l.source")), "left")
    return stored(
        joined.select(
            "p.source", "source_size", "target", "copies", F.when(F.col("rest") > 0, F.coalesce("last_place", whole)).otherwise(-1.0).alias("last_place")
        ),
        "plan",
    )


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``, how often the mix holds each document."""
    mixed = docs.alias("d").join(plan.alias("m"), F.col("d.source").eqNullSafe(F.col("m.source")))
    copies = F.col("m.copies") + (_place("d.doc_id") <= F.col("m.last_place")).cast("long")
    return mixed.select("d.*", "m.source_size", "m.target", copies.alias("copies"))


def mixing_report(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """What the mix takes of each document: (``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies``).

    Null and empty texts have size 0.  Rows with equal ids are all held equally often.  A null source
    is a source of its own.  An empty table gives no rows, and columns other than ``doc_id``,
    ``text`` and ``source`` are ignored.
    """
    sizes = stored(docs.select("doc_id", "source", n_words("text").alias("size")), "sizes")
    mixed = with_copies(sizes, mixing_plan(sizes, weights, share, most))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as the mix holds it, with the same columns."""
    sizes = stored(docs.select("doc_id", "source", n_words("text").alias("size")), "sizes")
    plan = mixing_plan(sizes, weights, share, most).select("source", F.col("copies").alias("n"), "last_place")
    times = F.col("m.n") + (_place("d.doc_id") <= F.col("m.last_place")).cast("long")
    mixed = docs.alias("d").join(plan.alias("m"), F.col("d.source").eqNullSafe(F.col("m.source")))
    copy = free_name(docs, "_copy")
    return mixed.select("d.*", F.explode(F.array_repeat(F.lit(1), times.cast("int"))).alias(copy)).drop(copy)
