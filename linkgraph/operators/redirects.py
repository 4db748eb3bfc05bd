"""Redirect maintenance reports: broken, double, aliased and mis-flagged redirects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.operators.resolve import LINK_RELATIONS_SQL, redirect_map, target_pages
from linkgraph.sources.tables import LinkTables


def broken_redirects(page: DataFrame, redirect: DataFrame) -> DataFrame:
    """Distinct redirect rows whose destination names no page (NULL titles included)."""
    rd = redirect.select("rd_from", "rd_namespace", "rd_title")
    pages = page.select("page_namespace", "page_title")
    missing = rd.join(
        pages,
        (rd["rd_namespace"] == pages["page_namespace"]) & (rd["rd_title"] == pages["page_title"]),
        "left_anti",
    )
    return missing.distinct()


def double_redirects(page: DataFrame, redirect: DataFrame) -> DataFrame:
    """(redirect, middle, final) where a redirect's destination is itself a redirect."""
    r = redirect_map(page, redirect)
    first = r.where(
        F.col("resolved_source_id").isNotNull()
        & (F.col("resolved_source_id") != F.col("resolved_target_id"))
    ).select(F.col("resolved_source_id").alias("redirect_id"), F.col("resolved_target_id").alias("middle_id"))
    second = r.select(F.col("resolved_source_id").alias("middle_id"), F.col("resolved_target_id").alias("final_id"))
    return first.join(second, "middle_id", "inner").select(
        "redirect_id", "middle_id", "final_id"
    ).distinct()


def page_alias_counts(page: DataFrame, redirect: DataFrame) -> DataFrame:
    """Per target page: distinct redirects pointing at it and the smallest alias title."""
    r = redirect_map(page, redirect).where(
        F.col("resolved_source_id") != F.col("resolved_target_id")
    )
    titles = page.select(F.col("page_id").alias("resolved_source_id"), "page_title")
    joined = r.join(titles, "resolved_source_id", "left")
    return joined.groupBy(F.col("resolved_target_id").alias("page_id")).agg(
        F.countDistinct("resolved_source_id").alias("n_aliases"),
        F.min("page_title").alias("first_alias"),
    )


def redirect_flag_mismatch(page: DataFrame, redirect: DataFrame) -> DataFrame:
    """Pages whose ``page_is_redirect`` disagrees with having a redirect row."""
    has = redirect.select(F.col("rd_from").alias("page_id")).distinct().withColumn(
        "has_redirect_row", F.lit(True)
    )
    joined = page.select("page_id", "page_is_redirect").join(has, "page_id", "left")
    flagged = joined.select(
        "page_id", "page_is_redirect",
        F.coalesce("has_redirect_row", F.lit(False)).alias("has_redirect_row"),
    )
    return flagged.where(F.col("page_is_redirect") != F.col("has_redirect_row"))


def links_via_redirects(tables: LinkTables) -> DataFrame:
    """Per redirect page that is linked: distinct other pages linking to it, and its destination.

    Link targets are narrowed to those naming a redirect source before
    ``pagelinks`` is touched, so the big table only meets a small key set.
    """
    r = redirect_map(tables.page, tables.redirect)
    dest = r.groupBy(F.col("resolved_source_id").alias("redirect_id")).agg(
        F.min("resolved_target_id").alias("destination_id")
    )
    tp = target_pages(tables.linktarget, tables.page).select(
        "lt_id", F.col("page_id").alias("redirect_id")
    ).join(dest.select("redirect_id"), "redirect_id", "left_semi")
    pl = tables.pagelinks.select("pl_from", "pl_target_id")
    edges = pl.join(tp, pl["pl_target_id"] == tp["lt_id"], "inner").select(
        F.col("pl_from").alias("source_id"), "redirect_id"
    )
    counted = edges.groupBy("redirect_id").agg(
        F.countDistinct(
            F.when(F.col("source_id") != F.col("redirect_id"), F.col("source_id"))
        ).alias("n_linking_pages")
    )
    return counted.join(dest, "redirect_id", "inner").select(
        "redirect_id", "n_linking_pages", "destination_id"
    )


# Reference SQL (DuckDB).
BROKEN_REDIRECTS_SQL = """
SELECT DISTINCT rd_from, rd_namespace, rd_title FROM redirect r
WHERE NOT EXISTS (SELECT 1 FROM page p
                  WHERE p.page_namespace = r.rd_namespace AND p.page_title = r.rd_title)"""

DOUBLE_REDIRECTS_SQL = f"""WITH {LINK_RELATIONS_SQL}
SELECT DISTINCT a.s AS redirect_id, a.t AS middle_id, b.t AS final_id
FROM R a JOIN R b ON a.t = b.s WHERE a.s IS NOT NULL AND a.s <> a.t"""

PAGE_ALIAS_COUNTS_SQL = f"""WITH {LINK_RELATIONS_SQL}
SELECT r.t AS page_id, COUNT(DISTINCT r.s) AS n_aliases, MIN(p.page_title) AS first_alias
FROM R r LEFT JOIN page p ON p.page_id = r.s WHERE r.s <> r.t GROUP BY r.t"""

REDIRECT_FLAG_MISMATCH_SQL = """
SELECT * FROM (
  SELECT p.page_id, p.page_is_redirect,
    EXISTS (SELECT 1 FROM redirect r WHERE r.rd_from = p.page_id) AS has_redirect_row
  FROM page p) WHERE page_is_redirect <> has_redirect_row"""

LINKS_VIA_REDIRECTS_SQL = f"""WITH {LINK_RELATIONS_SQL}
SELECT e.t AS redirect_id,
  COUNT(DISTINCT CASE WHEN e.s <> e.t THEN e.s END) AS n_linking_pages,
  d.u AS destination_id
FROM E e JOIN (SELECT s, MIN(t) AS u FROM R GROUP BY s) d ON e.t = d.s
GROUP BY e.t, d.u"""
