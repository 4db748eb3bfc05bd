"""Turning titles into page ids and links into page-to-page edges.

A *title match* is equality of namespace and title, byte for byte: no trimming,
case folding or Unicode normalisation, and NULL matches nothing (plain SQL
equality gives exactly this).

Relations built here (names used throughout the package):

* ``R`` - :func:`redirect_map`: redirect page id -> page its destination names.
* ``L`` - :func:`link_target_pages`: every (link target, page) title match.
* ``E`` - :func:`page_edges`: distinct (linking page, linked page) pairs.
* ``E'`` - :func:`resolve_edge_targets`: ``E`` with targets that are redirects
  moved one hop to the redirect's destination.

Plan shape.  ``pagelinks`` is by far the largest input and is heavily skewed on
its target id, so every composite here joins it exactly once, through one
equi-join on the target id (:func:`join_links_to_targets`), which deals the
rows of hot targets to several tasks.  Everything else (title matching, redirect
resolution, de-duplication of link-target copies) happens on the link-target
side, which is an order of magnitude smaller, before that join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.sources.tables import LinkTables

#: Link rows of one target that are joined in one task.
HOT_LINKS = 250_000


def _title_join(refs: DataFrame, ns: str, title: str, page: DataFrame) -> DataFrame:
    """Inner join of a table of title references with ``page`` on (namespace, title)."""
    pages = page.select("page_id", "page_namespace", "page_title")
    return refs.join(
        pages,
        (refs[ns] == pages["page_namespace"]) & (refs[title] == pages["page_title"]),
        "inner",
    )


def redirect_map(page: DataFrame, redirect: DataFrame) -> DataFrame:
    """``R``: distinct (``resolved_source_id`` = rd_from, ``resolved_target_id`` = page_id).

    One hop: a destination naming a redirect page yields that page's id.
    ``rd_from`` is not checked against ``page``.  Since ``page_id`` is unique in
    ``page``, a (rd_from, page_id) pair fixes the title, so de-duplicating on
    the title columns plus the ids is the same as on the ids alone - and it
    reuses the join's partitioning instead of adding an exchange.
    """
    rd = redirect.select("rd_from", "rd_namespace", "rd_title")
    joined = _title_join(rd, "rd_namespace", "rd_title", page)
    return (
        joined.select("rd_namespace", "rd_title", "rd_from", "page_id")
        .distinct()
        .select(
            F.col("rd_from").alias("resolved_source_id"),
            F.col("page_id").alias("resolved_target_id"),
        )
    )


def link_target_pages(linktarget: DataFrame, page: DataFrame) -> DataFrame:
    """``L``: one row per matching (link target row, page row), as a bag.

    Repeated link-target rows and pages sharing a title multiply rows; targets
    that name no page ("red links") drop out.
    """
    lt = linktarget.select("lt_id", "lt_namespace", "lt_title")
    joined = _title_join(lt, "lt_namespace", "lt_title", page)
    return joined.select(
        "page_id",
        F.col("lt_id").alias("linktarget_id"),
        "page_namespace",
    )


def target_pages(linktarget: DataFrame, page: DataFrame) -> DataFrame:
    """Distinct (``lt_id``, ``page_id``, ``page_namespace``) title matches.

    Grouping by the join's own keys plus the ids removes link-target copies
    without a further shuffle (as in :func:`redirect_map`).
    """
    lt = linktarget.select("lt_id", "lt_namespace", "lt_title")
    joined = _title_join(lt, "lt_namespace", "lt_title", page)
    return (
        joined.select("lt_namespace", "lt_title", "lt_id", "page_id")
        .distinct()
        .select("lt_id", "page_id", F.col("lt_namespace").alias("page_namespace"))
    )


def resolved_target_pages(
    linktarget: DataFrame, page: DataFrame, redirect: DataFrame
) -> DataFrame:
    """(``lt_id``, ``page_id``, ``final_id``): each matched link target with its page
    and that page's one-hop redirect destination(s), or the page itself.

    Resolving redirects here, on the link-target side, means ``pagelinks`` is
    joined once for ``E`` and ``E'`` alike instead of joining the edge list with
    ``R`` afterwards.
    """
    tp = target_pages(linktarget, page)
    rmap = redirect_map(page, redirect)
    joined = tp.join(rmap, tp["page_id"] == rmap["resolved_source_id"], "left")
    return joined.select(
        "lt_id",
        "page_id",
        F.coalesce(F.col("resolved_target_id"), F.col("page_id")).alias("final_id"),
    )


def link_rows(pagelinks: DataFrame) -> DataFrame:
    """The two link columns of ``pagelinks`` (rows with a NULL target cannot match)."""
    return pagelinks.select("pl_from", "pl_target_id")


def hot_targets(pagelinks: DataFrame, most: int) -> DataFrame:
    """(``hot_id``, ``parts``): link targets with over ``most`` rows, and how many parts of ``most`` rows they fill.

    There are at most as many of them as ``most`` goes into the number of link rows, so they are broadcast.
    """
    counts = pagelinks.groupBy(F.col("pl_target_id").alias("hot_id")).agg(F.count(F.lit(1)).alias("n"))
    hot = counts.where(F.col("n") > most).select("hot_id", F.ceil(F.col("n") / most).cast("int").alias("parts"))
    return F.broadcast(hot)


def join_links_to_targets(
    pagelinks: DataFrame,
    targets: DataFrame,
    keep: tuple[str, ...] = (),
    counted: DataFrame | None = None,
    most: int = HOT_LINKS,
) -> DataFrame:
    """``pagelinks`` rows joined with ``targets`` (keyed by ``lt_id``).

    One link target can hold a tenth or more of all link rows.  Rows of targets with over ``most`` of them are
    dealt to parts by linking page, and those targets are repeated for each part, so that no task has to
    hold all rows of one target.  Columns named in ``keep`` are carried along with the
    two link columns.  ``counted`` is a link table with about the same counts, for when ``pagelinks`` is dear to compute twice.
    """
    hot = hot_targets(pagelinks if counted is None else counted, most)
    parts = F.coalesce("parts", F.lit(1))
    pl = pagelinks.select("pl_from", "pl_target_id", *keep)
    pl = pl.join(hot, pl["pl_target_id"] == hot["hot_id"], "left").select(
        "pl_from", "pl_target_id", *keep, F.pmod(F.xxhash64("pl_from"), parts).cast("int").alias("_part")
    )
    copies = targets.join(hot, targets["lt_id"] == hot["hot_id"], "left").select(
        *targets.columns, F.explode(F.sequence(F.lit(0), parts - 1)).alias("_copy")
    )
    return pl.join(copies, (F.col("pl_target_id") == F.col("lt_id")) & (F.col("_part") == F.col("_copy"))).drop("_part", "_copy")


def raw_edges(tables: LinkTables) -> DataFrame:
    """``pagelinks`` joined once with resolved link targets, not de-duplicated.

    Columns ``source_id``, ``target_id`` (the linked page: an edge of ``E``) and
    ``final_id`` (its redirect destination: an edge of ``E'``).  Repeats remain,
    so consumers that only test existence or count distinct pairs can fold the
    de-duplication into their own aggregate.
    """
    rt = resolved_target_pages(tables.linktarget, tables.page, tables.redirect)
    joined = join_links_to_targets(tables.pagelinks, rt)
    return joined.select(
        F.col("pl_from").alias("source_id"),
        F.col("page_id").alias("target_id"),
        F.col("final_id"),
    )


def link_edges(tables: LinkTables) -> DataFrame:
    """``E`` rows before de-duplication: (``source_id``, ``target_id``, ``target_namespace``).

    One row per ``pagelinks`` row whose target matches a page, so repeats and
    their counts are still visible.
    """
    tp = target_pages(tables.linktarget, tables.page)
    joined = join_links_to_targets(tables.pagelinks, tp)
    return joined.select(
        F.col("pl_from").alias("source_id"),
        F.col("page_id").alias("target_id"),
        F.col("page_namespace").alias("target_namespace"),
    )


def page_edges(pagelinks: DataFrame, linktarget: DataFrame, page: DataFrame) -> DataFrame:
    """``E``: distinct (``source_id`` = pl_from, ``target_id`` = page_id).

    Unknown target ids and red links drop out; NULL and unknown sources,
    self-links and cross-namespace links stay; ``pl_from_namespace`` is ignored.
    """
    tp = target_pages(linktarget, page)
    joined = join_links_to_targets(pagelinks, tp)
    return joined.select(
        F.col("pl_from").alias("source_id"), F.col("page_id").alias("target_id")
    ).distinct()


def resolve_edge_targets(edges: DataFrame, rmap: DataFrame) -> DataFrame:
    """``E'`` from any edge list: targets that are redirect sources move one hop.

    ``edges`` has ``source_id``/``target_id``; ``rmap`` is ``R``.  An edge into
    a redirect with several destinations yields one edge per destination.
    """
    joined = edges.join(rmap, edges["target_id"] == rmap["resolved_source_id"], "left")
    return joined.select(
        "source_id",
        F.coalesce(F.col("resolved_target_id"), F.col("target_id")).alias("target_id"),
    ).distinct()


def resolved_edges(tables: LinkTables) -> DataFrame:
    """``E'`` straight from the tables, with ``pagelinks`` joined only once."""
    return raw_edges(tables).select(
        "source_id", F.col("final_id").alias("target_id")
    ).distinct()


def clean_resolved_edges(tables: LinkTables) -> DataFrame:
    """``E'`` without NULL ends or self-edges: the resolved directed link graph."""
    return (
        raw_edges(tables)
        .where(F.col("source_id").isNotNull() & (F.col("source_id") != F.col("final_id")))
        .select("source_id", F.col("final_id").alias("target_id"))
        .distinct()
    )


def edge_sources(tables: LinkTables, candidates: DataFrame, key: str) -> DataFrame:
    """Rows of ``candidates`` whose ``key`` is the source of at least one ``E`` edge.

    ``pagelinks`` is first reduced to rows whose source is a candidate (a
    semi-join against the small candidate set), and only those rows are tested
    against the matched link targets.
    """
    tp = target_pages(tables.linktarget, tables.page).select("lt_id")
    pl = link_rows(tables.pagelinks)
    cand = candidates.select(F.col(key).alias("_cand")).where(F.col("_cand").isNotNull())
    reduced = pl.join(cand, pl["pl_from"] == cand["_cand"], "left_semi")
    has_edge = reduced.join(tp, reduced["pl_target_id"] == tp["lt_id"], "left_semi")
    return has_edge.select(F.col("pl_from").alias(key)).distinct()


def redirect_source_links(tables: LinkTables) -> DataFrame:
    """``F``: the legacy left join of ``R`` against link sources.

    For each (s, t) of ``R``: (s, t) when s is the source of some ``E`` edge,
    else (NULL, t); distinct.  Link targets of ``E`` never appear.
    """
    rmap = redirect_map(tables.page, tables.redirect)
    sources = edge_sources(tables, rmap.select("resolved_source_id").distinct(),
                           "resolved_source_id").withColumnRenamed(
        "resolved_source_id", "_src")
    joined = rmap.join(sources, rmap["resolved_source_id"] == sources["_src"], "left")
    return joined.select(
        F.col("_src").alias("page_a"), F.col("resolved_target_id").alias("page_b")
    ).distinct()


# Reference SQL (ANSI, runs on DuckDB) stating each relation over the raw
# tables; the tests compare the DataFrame plans above with it.
LINK_RELATIONS_SQL = """
R AS (
  SELECT DISTINCT r.rd_from AS s, p.page_id AS t
  FROM redirect r JOIN page p
    ON r.rd_namespace = p.page_namespace AND r.rd_title = p.page_title
),
L AS (
  SELECT p.page_id, l.lt_id AS linktarget_id, p.page_namespace
  FROM linktarget l JOIN page p
    ON l.lt_namespace = p.page_namespace AND l.lt_title = p.page_title
),
E AS (
  SELECT DISTINCT pl.pl_from AS s, l.page_id AS t
  FROM pagelinks pl JOIN L l ON pl.pl_target_id = l.linktarget_id
),
EP AS (
  SELECT DISTINCT e.s, COALESCE(r.t, e.t) AS t
  FROM E e LEFT JOIN R r ON e.t = r.s
),
F AS (
  SELECT DISTINCT
    CASE WHEN r.s IN (SELECT s FROM E WHERE s IS NOT NULL) THEN r.s END AS page_a,
    r.t AS page_b
  FROM R r
)
"""

REDIRECT_MAP_SQL = f"""WITH {LINK_RELATIONS_SQL}
SELECT s AS resolved_source_id, t AS resolved_target_id FROM R"""

LINK_TARGET_PAGES_SQL = f"""WITH {LINK_RELATIONS_SQL}
SELECT page_id, linktarget_id, page_namespace FROM L"""

PAGE_EDGES_SQL = f"""WITH {LINK_RELATIONS_SQL}
SELECT s AS source_id, t AS target_id FROM E"""

RESOLVE_EDGE_TARGETS_SQL = f"""WITH {LINK_RELATIONS_SQL}
SELECT s AS source_id, t AS target_id FROM EP"""

REDIRECT_SOURCE_LINKS_SQL = f"""WITH {LINK_RELATIONS_SQL}
SELECT page_a, page_b FROM F"""
