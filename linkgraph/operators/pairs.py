"""Operators on directed edge lists: reciprocity, undirected and mutual pairs.

All of them take any DataFrame with orderable source and target columns
(``source_id``/``target_id`` by default).  None needs a self-join: an edge and
its reverse share the unordered key (smaller id, larger id), so one
hash-partitioning on that key brings them together.  Each such group holds at
most two distinct edges, so no group can become hot, whatever the degree of
its pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.functions.pairs import canonical_pair, pair_key


def mutual_pairs(edges: DataFrame, src: str = "source_id", dst: str = "target_id") -> DataFrame:
    """One row (``page_a`` < ``page_b``) per pair linked in both directions.

    Self-edges and NULL ends are dropped first.  One aggregate per unordered
    pair records whether the pair occurs with its smaller end first, with its
    larger end first, or both; only "both" survives.  Repeated edges are
    harmless, so callers need not de-duplicate; the partial aggregate removes
    them before the shuffle.
    """
    s, t = F.col(src), F.col(dst)
    forward = (s < t).cast("int")
    lo, hi = pair_key(s, t)
    return (
        edges.where(s.isNotNull() & t.isNotNull() & (s != t))
        .select(lo.alias("page_a"), hi.alias("page_b"), forward.alias("_fwd"))
        .groupBy("page_a", "page_b")
        .agg(F.min("_fwd").alias("_lo"), F.max("_fwd").alias("_hi"))
        .where(F.col("_lo") != F.col("_hi"))
        .select("page_a", "page_b")
    )


def undirected_pairs(edges: DataFrame, src: str = "source_id", dst: str = "target_id") -> DataFrame:
    """One row per pair linked in either direction, ordered by :func:`canonical_pair`.

    Self-pairs stay as ``(x, x)`` and a NULL end goes second.
    """
    a, b = canonical_pair(src, dst)
    return edges.select(a.alias("page_a"), b.alias("page_b")).distinct()


def canonical_pair_rows(pairs: DataFrame, a: str = "page_a", b: str = "page_b") -> DataFrame:
    """Apply :func:`canonical_pair` to every row, keeping all rows (no de-duplication)."""
    first, second = canonical_pair(a, b)
    return pairs.select(first.alias("page_a"), second.alias("page_b"))


def reverse_edge_match(edges: DataFrame, src: str = "source_id", dst: str = "target_id") -> DataFrame:
    """Each distinct edge with its reverse: ``reverse_src``/``reverse_dst`` or NULLs.

    A self-edge is its own reverse; an edge with a NULL end has none.  The
    reverse is found with a window over the unordered pair key (at most two
    distinct edges per key) instead of a self-join, which would shuffle the
    edge list twice.
    """
    s, t = F.col(src), F.col(dst)
    distinct = edges.select(s.alias("src"), t.alias("dst")).distinct()
    k1, k2 = canonical_pair("src", "dst")
    w = Window.partitionBy(k1, k2)
    fwd = (F.col("src") < F.col("dst")).cast("int")
    both = F.min(fwd).over(w) != F.max(fwd).over(w)
    has_reverse = (
        F.col("src").isNotNull()
        & F.col("dst").isNotNull()
        & ((F.col("src") == F.col("dst")) | both)
    )
    return distinct.select(
        "src",
        "dst",
        F.when(has_reverse, F.col("dst")).alias("reverse_src"),
        F.when(has_reverse, F.col("src")).alias("reverse_dst"),
    )


def reciprocity_flags(edges: DataFrame, src: str = "source_id", dst: str = "target_id") -> DataFrame:
    """Distinct non-self, non-NULL edges with ``returned`` = the reverse edge exists.

    One aggregate per unordered pair finds the directions it is linked in, so
    repeats go before the shuffle and the edge list crosses the network once.
    A page with a huge out-degree does not make a hot partition, because its
    edges have as many different pair keys.
    """
    s, t = F.col(src), F.col(dst)
    lo, hi = pair_key(s, t)
    pairs = (
        edges.where(s.isNotNull() & t.isNotNull() & (s != t))
        .select(lo.alias("_lo"), hi.alias("_hi"), (s < t).alias("_fwd"))
        .groupBy("_lo", "_hi")
        .agg(F.min("_fwd").alias("_any"), F.max("_fwd").alias("_other"))
    )
    returned = F.col("_any") != F.col("_other")
    each = pairs.select("_lo", "_hi", returned.alias("returned"), F.explode(F.array_distinct(F.array("_any", "_other"))).alias("_fwd"))
    return each.select(
        F.when(F.col("_fwd"), F.col("_lo")).otherwise(F.col("_hi")).alias("source_id"),
        F.when(F.col("_fwd"), F.col("_hi")).otherwise(F.col("_lo")).alias("target_id"),
        "returned",
    )
