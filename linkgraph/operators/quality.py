"""Data-quality and inventory reports over the link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.sources.tables import LinkTables


def duplicate_page_titles(page: DataFrame) -> DataFrame:
    """(namespace, title) pairs claimed by more than one page id, with the sorted ids.

    Groups are counted first; ids are only gathered for the groups that are
    actually duplicated.
    """
    keyed = page.where(F.col("page_title").isNotNull()).select(
        "page_namespace", "page_title", "page_id"
    ).distinct()
    dup_keys = keyed.groupBy("page_namespace", "page_title").agg(
        F.count(F.lit(1)).alias("n_pages")
    ).where(F.col("n_pages") >= 2)
    ids = keyed.join(dup_keys, ["page_namespace", "page_title"], "left_semi")
    return ids.groupBy("page_namespace", "page_title").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.array_sort(F.collect_list("page_id")).alias("page_ids"),
    )


def _target_status(linktarget: DataFrame, page: DataFrame) -> DataFrame:
    """(``lt_id``, ``lt_namespace``, ``resolved``): whether any row of the id names a page."""
    lt = linktarget.select("lt_id", "lt_namespace", "lt_title")
    pages = page.select("page_namespace", "page_title").distinct().withColumn("_hit", F.lit(True))
    joined = lt.join(
        pages,
        (lt["lt_namespace"] == pages["page_namespace"]) & (lt["lt_title"] == pages["page_title"]),
        "left",
    )
    return joined.groupBy("lt_id", "lt_namespace").agg(
        F.max(F.coalesce("_hit", F.lit(False))).alias("resolved")
    )


def dangling_link_rows(tables: LinkTables) -> DataFrame:
    """Link rows counted by kind: NULL or unknown source, unknown or red target.

    Link rows are first counted per source id and per target id (partial
    aggregation), and only those per-id counts are joined with ``page`` and
    ``linktarget``.
    """
    pl = tables.pagelinks
    per_source = pl.groupBy("pl_from").agg(F.count(F.lit(1)).alias("n"))
    pages = tables.page.select(F.col("page_id").alias("pl_from")).distinct().withColumn(
        "_known", F.lit(True)
    )
    src_kind = per_source.join(pages, "pl_from", "left").select(
        F.when(F.col("pl_from").isNull(), F.lit("null_source"))
        .when(F.col("_known").isNull(), F.lit("unknown_source"))
        .alias("kind"),
        "n",
    )
    per_target = pl.groupBy("pl_target_id").agg(F.count(F.lit(1)).alias("n"))
    status = _target_status(tables.linktarget, tables.page).groupBy(
        F.col("lt_id").alias("pl_target_id")
    ).agg(F.max("resolved").alias("resolved"))
    tgt_kind = per_target.join(status, "pl_target_id", "left").select(
        F.when(F.col("resolved").isNull(), F.lit("unknown_target"))
        .when(~F.col("resolved"), F.lit("red_target"))
        .alias("kind"),
        "n",
    )
    kinds = src_kind.unionByName(tgt_kind).where(F.col("kind").isNotNull())
    return kinds.groupBy("kind").agg(F.sum("n").cast("long").alias("n_rows"))


def wanted_pages(tables: LinkTables) -> DataFrame:
    """Red-link titles with the number of distinct pages linking to them (all of them)."""
    lt = tables.linktarget.where(F.col("lt_title").isNotNull()).select(
        "lt_id", "lt_namespace", "lt_title"
    )
    pages = tables.page.select("page_namespace", "page_title")
    red = lt.join(
        pages,
        (lt["lt_namespace"] == pages["page_namespace"]) & (lt["lt_title"] == pages["page_title"]),
        "left_anti",
    ).distinct()
    pl = tables.pagelinks.select("pl_from", "pl_target_id")
    joined = pl.join(red, pl["pl_target_id"] == red["lt_id"], "inner")
    counted = joined.groupBy(
        F.col("lt_namespace").alias("namespace"), F.col("lt_title").alias("title")
    ).agg(F.countDistinct("pl_from").alias("n_linking_pages"))
    return counted.where(F.col("n_linking_pages") >= 1)


def link_target_resolution(tables: LinkTables) -> DataFrame:
    """Per target namespace: link targets and link rows, and how many resolve to a page."""
    status = _target_status(tables.linktarget, tables.page)
    per_target = tables.pagelinks.groupBy(F.col("pl_target_id").alias("lt_id")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    joined = status.join(per_target, "lt_id", "left").withColumn(
        "rows", F.coalesce("rows", F.lit(0))
    )
    return joined.groupBy(F.col("lt_namespace").alias("namespace")).agg(
        F.count(F.lit(1)).alias("n_targets"),
        F.sum(F.col("resolved").cast("long")).alias("n_resolved"),
        F.sum("rows").cast("long").alias("n_link_rows"),
        F.sum(F.when(F.col("resolved"), F.col("rows")).otherwise(0)).cast("long").alias(
            "n_link_rows_resolved"
        ),
    )


def namespace_page_summary(page: DataFrame, pagelinks: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Per namespace: pages, redirects, outgoing link rows and total page length."""
    pages = page.groupBy(F.col("page_namespace").alias("namespace")).agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.sum(F.col("page_is_redirect").cast("long")).alias("n_redirects"),
        F.sum("page_len").cast("long").alias("total_len"),
    )
    per_source = pagelinks.groupBy(F.col("pl_from").alias("page_id")).agg(
        F.count(F.lit(1)).alias("n")
    )
    links = per_source.join(
        page.select("page_id", F.col("page_namespace").alias("namespace")), "page_id", "inner"
    ).groupBy("namespace").agg(F.sum("n").cast("long").alias("n_link_rows"))
    ns = namespaces.select(F.col("ns_id").alias("namespace"), "ns_name")
    out = pages.join(ns, "namespace", "full").join(links, "namespace", "left")
    return out.select(
        "namespace",
        "ns_name",
        F.coalesce("n_pages", F.lit(0)).cast("long").alias("n_pages"),
        F.coalesce("n_redirects", F.lit(0)).cast("long").alias("n_redirects"),
        F.coalesce("n_link_rows", F.lit(0)).cast("long").alias("n_link_rows"),
        F.coalesce("total_len", F.lit(0)).cast("long").alias("total_len"),
    )


def nearest_rank_percentiles(
    values: DataFrame, group: str, value: str, quantiles: dict[str, tuple[int, int]]
) -> DataFrame:
    """Exact nearest-rank percentiles per group, without sorting any group's raw rows.

    ``quantiles`` maps an output name to a fraction ``num/den``; the percentile
    is the value at 1-based position ceil(num * n / den), computed in integers.
    Values are first counted per (group, value); the running count per group
    then runs over distinct values only, so a group holding most rows stays a
    small sort.
    """
    counts = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    wall = Window.partitionBy(group)
    cum = counts.select(
        group, value,
        F.sum("_c").over(w).alias("_cum"),
        F.sum("_c").over(wall).alias("_n"),
    )
    aggs = [F.first("_n").alias("n_pages")]
    for name, (num, den) in quantiles.items():
        pos = F.floor((F.col("_n") * num + (den - 1)) / den)
        aggs.append(F.min(F.when(F.col("_cum") >= pos, F.col(value))).alias(name))
    aggs.append(F.max(value).alias("max_" + value.split("_")[-1]))
    return cum.groupBy(group).agg(*aggs)


def page_length_percentiles(page: DataFrame) -> DataFrame:
    """p50/p90/p99 and maximum ``page_len`` per namespace, over non-redirect pages."""
    values = page.where(~F.col("page_is_redirect")).select(
        F.col("page_namespace").alias("namespace"), "page_len"
    )
    out = nearest_rank_percentiles(
        values, "namespace", "page_len", {"p50": (1, 2), "p90": (9, 10), "p99": (99, 100)}
    )
    return out.select(
        "namespace",
        F.col("n_pages").cast("long").alias("n_pages"),
        F.col("p50").cast("int").alias("p50"),
        F.col("p90").cast("int").alias("p90"),
        F.col("p99").cast("int").alias("p99"),
        F.col("max_len").cast("int").alias("max_len"),
    )


# Reference SQL (DuckDB).
DUPLICATE_PAGE_TITLES_SQL = """
SELECT page_namespace, page_title, COUNT(DISTINCT page_id) AS n_pages,
  list_sort(list_distinct(list(page_id))) AS page_ids
FROM page WHERE page_title IS NOT NULL
GROUP BY page_namespace, page_title HAVING COUNT(DISTINCT page_id) >= 2"""

DANGLING_LINK_ROWS_SQL = """
WITH lt_ok AS (
  SELECT l.lt_id, bool_or(p.page_id IS NOT NULL) AS resolved
  FROM linktarget l LEFT JOIN page p
    ON l.lt_namespace = p.page_namespace AND l.lt_title = p.page_title
  GROUP BY l.lt_id),
k AS (
  SELECT CASE WHEN pl.pl_from IS NULL THEN 'null_source'
              WHEN NOT EXISTS (SELECT 1 FROM page p WHERE p.page_id = pl.pl_from) THEN 'unknown_source'
         END AS kind FROM pagelinks pl
  UNION ALL
  SELECT CASE WHEN o.lt_id IS NULL THEN 'unknown_target'
              WHEN NOT o.resolved THEN 'red_target' END
  FROM pagelinks pl LEFT JOIN lt_ok o ON o.lt_id = pl.pl_target_id)
SELECT kind, COUNT(*) AS n_rows FROM k WHERE kind IS NOT NULL GROUP BY kind"""

WANTED_PAGES_SQL = """
WITH red AS (
  SELECT DISTINCT lt_id, lt_namespace, lt_title FROM linktarget l
  WHERE lt_title IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM page p WHERE p.page_namespace = l.lt_namespace AND p.page_title = l.lt_title))
SELECT red.lt_namespace AS namespace, red.lt_title AS title, COUNT(DISTINCT pl.pl_from) AS n_linking_pages
FROM red JOIN pagelinks pl ON pl.pl_target_id = red.lt_id
GROUP BY 1, 2 HAVING COUNT(DISTINCT pl.pl_from) >= 1"""

LINK_TARGET_RESOLUTION_SQL = """
WITH st AS (
  SELECT l.lt_id, l.lt_namespace, bool_or(p.page_id IS NOT NULL) AS resolved
  FROM linktarget l LEFT JOIN page p
    ON l.lt_namespace = p.page_namespace AND l.lt_title = p.page_title
  GROUP BY l.lt_id, l.lt_namespace),
rows AS (SELECT pl_target_id, COUNT(*) AS n FROM pagelinks GROUP BY pl_target_id)
SELECT st.lt_namespace AS namespace, COUNT(*) AS n_targets,
  SUM(CASE WHEN resolved THEN 1 ELSE 0 END) AS n_resolved,
  SUM(COALESCE(rows.n, 0)) AS n_link_rows,
  SUM(CASE WHEN resolved THEN COALESCE(rows.n, 0) ELSE 0 END) AS n_link_rows_resolved
FROM st LEFT JOIN rows ON rows.pl_target_id = st.lt_id
GROUP BY st.lt_namespace"""

NAMESPACE_PAGE_SUMMARY_SQL = """
WITH ids AS (SELECT page_namespace AS ns FROM page UNION SELECT ns_id FROM namespaces),
ps AS (SELECT page_namespace AS ns, COUNT(*) AS n_pages,
         SUM(CASE WHEN page_is_redirect THEN 1 ELSE 0 END) AS n_redirects,
         SUM(page_len) AS total_len FROM page GROUP BY 1),
lk AS (SELECT p.page_namespace AS ns, COUNT(*) AS n FROM pagelinks pl
       JOIN page p ON p.page_id = pl.pl_from GROUP BY 1)
SELECT ids.ns AS namespace, n.ns_name, COALESCE(ps.n_pages, 0) AS n_pages,
  COALESCE(ps.n_redirects, 0) AS n_redirects, COALESCE(lk.n, 0) AS n_link_rows,
  COALESCE(ps.total_len, 0) AS total_len
FROM ids LEFT JOIN namespaces n ON n.ns_id = ids.ns
LEFT JOIN ps ON ps.ns = ids.ns LEFT JOIN lk ON lk.ns = ids.ns"""

PAGE_LENGTH_PERCENTILES_SQL = """
WITH v AS (
  SELECT page_namespace AS ns, page_len,
    ROW_NUMBER() OVER (PARTITION BY page_namespace ORDER BY page_len) AS pos,
    COUNT(*) OVER (PARTITION BY page_namespace) AS n
  FROM page WHERE NOT page_is_redirect)
SELECT ns AS namespace, MAX(n) AS n_pages,
  MAX(CASE WHEN pos = (n + 1) // 2 THEN page_len END) AS p50,
  MAX(CASE WHEN pos = (9 * n + 9) // 10 THEN page_len END) AS p90,
  MAX(CASE WHEN pos = (99 * n + 99) // 100 THEN page_len END) AS p99,
  MAX(page_len) AS max_len
FROM v GROUP BY ns"""
