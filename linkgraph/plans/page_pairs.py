"""The page-pair jobs end to end.

Two results are built from the same inputs and kept apart on purpose:

* :func:`mutual_page_pairs` - the documented job: every pair of pages that
  link to each other, directly or through one redirect.
* :func:`page_pairs_as_written` - the legacy pair output: redirect pairs,
  ordered by the two-branch rule, with NULLs kept and no reciprocity test.
  Kept so that new results can be compared with pair tables written in that
  form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.operators.pairs import mutual_pairs, undirected_pairs
from linkgraph.operators.resolve import (
    link_target_pages,
    page_edges,
    raw_edges,
    redirect_map,
    LINK_RELATIONS_SQL,
    redirect_source_links,
)
from linkgraph.sources.sinks import write_parquet
from linkgraph.sources.tables import LinkTables, read_link_tables


def mutual_page_pairs(tables: LinkTables) -> DataFrame:
    """Pairs (``page_a`` < ``page_b``) linked both ways in ``E'``.

    Physical plan: title matching and one-hop redirect resolution happen on
    the link-target side; ``pagelinks`` is then joined once on its target id
    (the hot target is split by adaptive skew handling) and the resulting
    edges go straight into one aggregate per unordered pair.  The big table
    is therefore shuffled twice in total, and no edge list is materialised.
    ``articles`` is accepted but plays no part.
    """
    edges = raw_edges(tables)
    return mutual_pairs(edges, "source_id", "final_id")


def page_pairs_as_written(tables: LinkTables) -> DataFrame:
    """Distinct two-branch-ordered rows of ``F``: ``(t, NULL)`` for redirects
    whose source has no outgoing edge, ``(min, max)``-like order otherwise."""
    f = redirect_source_links(tables)
    return undirected_pairs(f, "page_a", "page_b")


def stage_counts(tables: LinkTables) -> DataFrame:
    """Row counts of the legacy pair output's relations ``R``, ``L``, ``E``, ``F`` and ``P``.

    Each count is a one-row aggregate; their union runs as a single job, and
    the shared scans and title-join exchanges are reused across branches.
    """
    rels = {
        "R": redirect_map(tables.page, tables.redirect),
        "L": link_target_pages(tables.linktarget, tables.page),
        "E": page_edges(tables.pagelinks, tables.linktarget, tables.page),
        "F": redirect_source_links(tables),
        "P": page_pairs_as_written(tables),
    }
    out = None
    for stage, rel in rels.items():
        row = rel.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(stage).alias("stage"), "n_rows"
        )
        out = row if out is None else out.unionByName(row)
    return out


def edge_preview(tables: LinkTables, n: int = 20) -> DataFrame:
    """The first ``n`` edges of ``E`` by (source_id NULLs first, target_id).

    Runs as a distributed top-n: each partition keeps its own first ``n`` and
    only those reach the final merge.
    """
    edges = page_edges(tables.pagelinks, tables.linktarget, tables.page)
    return edges.orderBy(F.asc_nulls_first("source_id"), F.asc("target_id")).limit(n)


def run_mutual_page_pairs(spark: SparkSession, input_root: str, output_path: str) -> None:
    """Submitted job: read the tables under ``input_root``, write the pairs to ``output_path``."""
    tables = read_link_tables(spark, input_root)
    write_parquet(mutual_page_pairs(tables), output_path)


def run_page_pairs_as_written(spark: SparkSession, input_root: str, output_path: str) -> None:
    """Submitted job writing the legacy pair output."""
    tables = read_link_tables(spark, input_root)
    write_parquet(page_pairs_as_written(tables), output_path)


# Reference SQL (runs on DuckDB) for the composite results.  Mutual pairs are
# stated as a self-join, independently of the aggregate the plan uses.
MUTUAL_PAGE_PAIRS_SQL = f"""WITH {LINK_RELATIONS_SQL}
SELECT x.s AS page_a, x.t AS page_b
FROM EP x JOIN EP y ON x.s = y.t AND x.t = y.s
WHERE x.s < x.t"""

MUTUAL_PAIRS_SQL = f"""WITH {LINK_RELATIONS_SQL}
SELECT x.s AS page_a, x.t AS page_b
FROM E x JOIN E y ON x.s = y.t AND x.t = y.s
WHERE x.s < x.t"""

PAGE_PAIRS_AS_WRITTEN_SQL = f"""WITH {LINK_RELATIONS_SQL}
SELECT DISTINCT
  CASE WHEN page_a < page_b THEN page_a ELSE page_b END AS page_a,
  CASE WHEN page_a < page_b THEN page_b ELSE page_a END AS page_b
FROM F"""

CANONICAL_PAIR_ROWS_SQL = f"""WITH {LINK_RELATIONS_SQL}
SELECT
  CASE WHEN page_a < page_b THEN page_a ELSE page_b END AS page_a,
  CASE WHEN page_a < page_b THEN page_b ELSE page_a END AS page_b
FROM F"""

UNDIRECTED_PAIRS_SQL = f"""WITH {LINK_RELATIONS_SQL}
SELECT DISTINCT
  CASE WHEN s < t THEN s ELSE t END AS page_a,
  CASE WHEN s < t THEN t ELSE s END AS page_b
FROM E"""

REVERSE_EDGE_MATCH_SQL = f"""WITH {LINK_RELATIONS_SQL}
SELECT x.s AS src, x.t AS dst, y.s AS reverse_src, y.t AS reverse_dst
FROM E x LEFT JOIN E y ON x.s = y.t AND x.t = y.s"""

STAGE_COUNTS_SQL = f"""WITH {LINK_RELATIONS_SQL},
P AS (
  SELECT DISTINCT
    CASE WHEN page_a < page_b THEN page_a ELSE page_b END AS page_a,
    CASE WHEN page_a < page_b THEN page_b ELSE page_a END AS page_b
  FROM F
)
SELECT 'R' AS stage, COUNT(*) AS n_rows FROM R
UNION ALL SELECT 'L', COUNT(*) FROM L
UNION ALL SELECT 'E', COUNT(*) FROM E
UNION ALL SELECT 'F', COUNT(*) FROM F
UNION ALL SELECT 'P', COUNT(*) FROM P"""

EDGE_PREVIEW_SQL = f"""WITH {LINK_RELATIONS_SQL}
SELECT s AS source_id, t AS target_id FROM E
ORDER BY s ASC NULLS FIRST, t ASC LIMIT 20"""

DISTINCT_PAGELINKS_SQL = """SELECT DISTINCT pl_from, pl_from_namespace, pl_target_id FROM pagelinks"""

PERSISTED_STAGE_SQL = f"""WITH {LINK_RELATIONS_SQL}
SELECT 'E' AS relation, COUNT(*) AS n_rows FROM E
UNION ALL
SELECT 'mutual_pairs', COUNT(*) FROM E x JOIN E y ON x.s = y.t AND x.t = y.s WHERE x.s < x.t"""
