"""Per-page and per-namespace reports over the link graph.

"Resolved edges" are ``E'`` without NULL ends or self-edges (see
:func:`linkgraph.operators.resolve.clean_resolved_edges`).  Degree-style
counts are computed with partial (map-side) aggregation, so a page that
receives a large share of all links collapses to one row per task before any
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.operators.pairs import mutual_pairs, reciprocity_flags
from linkgraph.operators.resolve import (
    LINK_RELATIONS_SQL,
    clean_resolved_edges,
    link_edges,
    raw_edges,
)
from linkgraph.sources.tables import LinkTables


def _content_pages(page: DataFrame) -> DataFrame:
    return page.where((F.col("page_namespace") == 0) & ~F.col("page_is_redirect"))


def degrees(edges: DataFrame) -> DataFrame:
    """(``page_id``, ``out_degree``, ``in_degree``) for every id on an edge, in one aggregate."""
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("source_id").alias("page_id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                F.struct(F.col("target_id").alias("page_id"), F.lit(0).alias("o"), F.lit(1).alias("i")),
            )
        ).alias("e")
    ).select("e.*")
    return ends.groupBy("page_id").agg(
        F.sum("o").cast("long").alias("out_degree"), F.sum("i").cast("long").alias("in_degree")
    )


def page_link_degrees(tables: LinkTables) -> DataFrame:
    """In- and out-degree in the resolved graph for every page of ``page`` (0 when none)."""
    deg = degrees(clean_resolved_edges(tables))
    pages = tables.page.select("page_id")
    return pages.join(deg, "page_id", "left").select(
        "page_id",
        F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree"),
        F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree"),
    )


def rank_top(scored: DataFrame, value: str, k: int) -> DataFrame:
    """Rows whose competition rank by ``value`` (descending) is at most ``k``, with ``rank``.

    rank = 1 + number of rows with a strictly larger value.  The k-th largest
    value is found with a distributed top-k; every row at or above it is kept
    (ties included), and the ranks come from the at most ``k`` distinct values
    among them, a table small enough to broadcast by construction.
    """
    kth = scored.select(value).orderBy(F.desc(value)).limit(k).agg(F.min(value))
    top = scored.where(F.col(value) >= kth.scalar())
    by_value = top.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_value.select(
        value, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias("rank")
    )
    return top.join(F.broadcast(ranks), value, "inner")


def most_linked_pages(tables: LinkTables, k: int = 100) -> DataFrame:
    """Pages ranked by distinct in-linking pages, every page of rank at most ``k``."""
    indeg = (
        clean_resolved_edges(tables)
        .groupBy(F.col("target_id").alias("page_id"))
        .agg(F.count(F.lit(1)).alias("in_degree"))
    )
    return rank_top(indeg, "in_degree", k).select("page_id", "in_degree", "rank")


def orphaned_pages(tables: LinkTables) -> DataFrame:
    """Content pages that no other page links to, after one-hop redirect resolution."""
    linked = (
        raw_edges(tables)
        .where(F.col("source_id").isNotNull() & (F.col("source_id") != F.col("final_id")))
        .select(F.col("final_id").alias("page_id"))
        .distinct()
    )
    return _content_pages(tables.page).join(linked, "page_id", "left_anti").select(
        "page_id", "page_title"
    )


def dead_end_pages(tables: LinkTables) -> DataFrame:
    """Content pages with no edge to another existing page, with their raw link-row count."""
    has_out = (
        link_edges(tables)
        .where(F.col("source_id") != F.col("target_id"))
        .select(F.col("source_id").alias("page_id"))
        .distinct()
    )
    dead = _content_pages(tables.page).join(has_out, "page_id", "left_anti").select(
        "page_id", "page_title"
    )
    rows = (
        tables.pagelinks.select(F.col("pl_from").alias("page_id"))
        .join(dead.select("page_id"), "page_id", "left_semi")
        .groupBy("page_id")
        .agg(F.count(F.lit(1)).alias("n_link_rows"))
    )
    return dead.join(rows, "page_id", "left").select(
        "page_id", "page_title", F.coalesce("n_link_rows", F.lit(0)).cast("long").alias("n_link_rows")
    )


def page_reciprocity(tables: LinkTables) -> DataFrame:
    """Per linking page: out-degree, returned links and their share."""
    flags = reciprocity_flags(raw_edges(tables), dst="final_id")
    return flags.groupBy(F.col("source_id").alias("page_id")).agg(
        F.count(F.lit(1)).alias("out_degree"),
        F.sum(F.col("returned").cast("long")).alias("mutual_degree"),
    ).select(
        "page_id",
        "out_degree",
        "mutual_degree",
        (F.col("mutual_degree") / F.col("out_degree")).cast("double").alias("reciprocity"),
    )


def reciprocity_by_namespace(tables: LinkTables) -> DataFrame:
    """Share of returned links per namespace of the linking page.

    Edges are first summed per source page (partial aggregation), so the join
    with ``page`` sees one row per source rather than one per edge.
    """
    flags = reciprocity_flags(raw_edges(tables), dst="final_id")
    per_source = flags.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("returned").cast("long")).alias("r")
    )
    pages = tables.page.select(F.col("page_id").alias("source_id"), F.col("page_namespace"))
    joined = per_source.join(pages, "source_id", "inner")
    return joined.groupBy(F.col("page_namespace").alias("namespace")).agg(
        F.sum("n").cast("long").alias("n_edges"), F.sum("r").cast("long").alias("n_returned")
    ).select(
        "namespace", "n_edges", "n_returned",
        (F.col("n_returned") / F.col("n_edges")).cast("double").alias("share"),
    )


def namespace_link_matrix(tables: LinkTables) -> DataFrame:
    """Distinct page edges counted per (source namespace, target namespace).

    The target's namespace comes with the title match; edges are counted per
    (source, target namespace) before the join with ``page``, so that join
    handles at most one row per source and namespace.
    """
    edges = link_edges(tables).select("source_id", "target_id", "target_namespace").distinct()
    per_source = edges.groupBy("source_id", "target_namespace").agg(
        F.count(F.lit(1)).alias("n")
    )
    pages = tables.page.select(F.col("page_id").alias("source_id"), F.col("page_namespace"))
    joined = per_source.join(pages, "source_id", "inner")
    return joined.groupBy(
        F.col("page_namespace").alias("from_namespace"),
        F.col("target_namespace").alias("to_namespace"),
    ).agg(F.sum("n").cast("long").alias("n_edges"))


def mutual_page_ends(pairs: DataFrame) -> DataFrame:
    """Both ends of every pair as rows of ``page_id``."""
    return pairs.select(F.explode(F.array("page_a", "page_b")).alias("page_id"))


def mutual_degree_histogram(pairs: DataFrame) -> DataFrame:
    """How many pages have exactly k mutual partners."""
    per_page = mutual_page_ends(pairs).groupBy("page_id").agg(F.count(F.lit(1)).alias("k"))
    return per_page.groupBy(F.col("k").alias("mutual_degree")).agg(
        F.count(F.lit(1)).alias("n_pages")
    )


def mutual_pairs_by_namespace(pairs: DataFrame, page: DataFrame) -> DataFrame:
    """Mutual pairs counted per (lower, higher) namespace of their two pages."""
    pa = page.select(F.col("page_id").alias("page_a"), F.col("page_namespace").alias("ns_a"))
    pb = page.select(F.col("page_id").alias("page_b"), F.col("page_namespace").alias("ns_b"))
    joined = pairs.join(pa, "page_a", "inner").join(pb, "page_b", "inner")
    return joined.groupBy(
        F.least("ns_a", "ns_b").alias("ns_low"), F.greatest("ns_a", "ns_b").alias("ns_high")
    ).agg(F.count(F.lit(1)).alias("n_pairs"))


def self_linking_pages(tables: LinkTables) -> DataFrame:
    """Pages linking to themselves directly, or only through a redirect to themselves.

    Only the few link rows that loop back are kept before grouping.
    """
    e = raw_edges(tables).where(F.col("source_id").isNotNull())
    loops = e.where(
        (F.col("source_id") == F.col("target_id")) | (F.col("source_id") == F.col("final_id"))
    )
    agg = loops.groupBy(F.col("source_id").alias("page_id")).agg(
        F.max(F.col("source_id") == F.col("target_id")).alias("direct"),
        F.max(F.col("source_id") == F.col("final_id")).alias("_resolved"),
    )
    return agg.select(
        "page_id", "direct", (F.col("_resolved") & ~F.col("direct")).alias("via_redirect")
    )


def display_title(ns_name: F.Column, title: F.Column) -> F.Column:
    """Human-readable title: underscores to spaces, ``Namespace:`` prefix outside the main namespace."""
    text = F.regexp_replace(title, "_", " ")
    return F.when(ns_name.isNull() | title.isNull(), F.lit(None).cast("string")).when(
        ns_name == "", text
    ).otherwise(F.concat(ns_name, F.lit(":"), text))


def mutual_pairs_with_titles(pairs: DataFrame, page: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Mutual pairs with both pages' display titles (NULL where the page or namespace is unknown).

    ``namespaces`` is a fixed list of a few dozen rows, so it is broadcast.
    """
    ns = F.broadcast(namespaces.select("ns_id", "ns_name"))
    titled = page.select("page_id", "page_namespace", "page_title").join(
        ns, F.col("page_namespace") == F.col("ns_id"), "left"
    ).select("page_id", display_title(F.col("ns_name"), F.col("page_title")).alias("title"))
    ta = titled.select(F.col("page_id").alias("page_a"), F.col("title").alias("title_a"))
    tb = titled.select(F.col("page_id").alias("page_b"), F.col("title").alias("title_b"))
    return pairs.join(ta, "page_a", "left").join(tb, "page_b", "left").select(
        "page_a", "page_b", "title_a", "title_b"
    )


def mutual_pairs_from(tables: LinkTables) -> DataFrame:
    """The mutual page pairs (same plan as the page-pair job)."""
    return mutual_pairs(raw_edges(tables), "source_id", "final_id")


# Reference SQL (DuckDB) for the reports above.
_G = f"""WITH {LINK_RELATIONS_SQL},
G AS (SELECT DISTINCT s, t FROM EP WHERE s IS NOT NULL AND s <> t),
M AS (SELECT x.s AS a, x.t AS b FROM G x JOIN G y ON x.s = y.t AND x.t = y.s WHERE x.s < x.t)
"""

PAGE_LINK_DEGREES_SQL = _G + """
SELECT p.page_id, COALESCE(o.n, 0) AS out_degree, COALESCE(i.n, 0) AS in_degree
FROM page p
LEFT JOIN (SELECT s, COUNT(*) AS n FROM G GROUP BY s) o ON p.page_id = o.s
LEFT JOIN (SELECT t, COUNT(*) AS n FROM G GROUP BY t) i ON p.page_id = i.t"""

MOST_LINKED_PAGES_SQL = _G + """
SELECT page_id, in_degree, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT t AS page_id, COUNT(*) AS in_degree, RANK() OVER (ORDER BY COUNT(*) DESC) AS rnk
  FROM G GROUP BY t) WHERE rnk <= 100"""

ORPHANED_PAGES_SQL = _G + """
SELECT p.page_id, p.page_title FROM page p
WHERE p.page_namespace = 0 AND NOT p.page_is_redirect
  AND NOT EXISTS (SELECT 1 FROM EP WHERE EP.t = p.page_id AND EP.s IS NOT NULL AND EP.s <> p.page_id)"""

DEAD_END_PAGES_SQL = _G + """
SELECT p.page_id, p.page_title,
  (SELECT COUNT(*) FROM pagelinks pl WHERE pl.pl_from = p.page_id) AS n_link_rows
FROM page p
WHERE p.page_namespace = 0 AND NOT p.page_is_redirect
  AND NOT EXISTS (SELECT 1 FROM E WHERE E.s = p.page_id AND E.t <> p.page_id)"""

PAGE_RECIPROCITY_SQL = _G + """
SELECT x.s AS page_id, COUNT(*) AS out_degree, COUNT(y.s) AS mutual_degree,
  CAST(COUNT(y.s) AS DOUBLE) / COUNT(*) AS reciprocity
FROM G x LEFT JOIN G y ON x.s = y.t AND x.t = y.s GROUP BY x.s"""

RECIPROCITY_BY_NAMESPACE_SQL = _G + """
SELECT p.page_namespace AS namespace, COUNT(*) AS n_edges, COUNT(y.s) AS n_returned,
  CAST(COUNT(y.s) AS DOUBLE) / COUNT(*) AS share
FROM G x JOIN page p ON p.page_id = x.s LEFT JOIN G y ON x.s = y.t AND x.t = y.s
GROUP BY p.page_namespace"""

NAMESPACE_LINK_MATRIX_SQL = _G + """
SELECT ps.page_namespace AS from_namespace, pt.page_namespace AS to_namespace, COUNT(*) AS n_edges
FROM E JOIN page ps ON ps.page_id = E.s JOIN page pt ON pt.page_id = E.t
GROUP BY 1, 2"""

MUTUAL_DEGREE_HISTOGRAM_SQL = _G + """
SELECT k AS mutual_degree, COUNT(*) AS n_pages FROM (
  SELECT id, COUNT(*) AS k FROM (SELECT a AS id FROM M UNION ALL SELECT b FROM M) GROUP BY id)
GROUP BY k"""

MUTUAL_PAIRS_BY_NAMESPACE_SQL = _G + """
SELECT LEAST(pa.page_namespace, pb.page_namespace) AS ns_low,
  GREATEST(pa.page_namespace, pb.page_namespace) AS ns_high, COUNT(*) AS n_pairs
FROM M JOIN page pa ON pa.page_id = M.a JOIN page pb ON pb.page_id = M.b
GROUP BY 1, 2"""

SELF_LINKING_PAGES_SQL = _G + """
SELECT COALESCE(d.s, v.s) AS page_id, d.s IS NOT NULL AS direct,
  (v.s IS NOT NULL AND d.s IS NULL) AS via_redirect
FROM (SELECT DISTINCT s FROM E WHERE s = t) d
FULL OUTER JOIN (SELECT DISTINCT s FROM EP WHERE s = t) v ON d.s = v.s"""

MUTUAL_PAIRS_WITH_TITLES_SQL = _G + """
, T AS (
  SELECT p.page_id,
    CASE WHEN n.ns_name IS NULL OR p.page_title IS NULL THEN NULL
         WHEN n.ns_name = '' THEN replace(p.page_title, '_', ' ')
         ELSE n.ns_name || ':' || replace(p.page_title, '_', ' ') END AS title
  FROM page p LEFT JOIN namespaces n ON n.ns_id = p.page_namespace)
SELECT M.a AS page_a, M.b AS page_b, ta.title AS title_a, tb.title AS title_b
FROM M LEFT JOIN T ta ON ta.page_id = M.a LEFT JOIN T tb ON tb.page_id = M.b"""
