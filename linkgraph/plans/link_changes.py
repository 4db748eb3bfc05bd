"""Mutual pairs before and after a batch of link changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.functions.pairs import pair_key
from linkgraph.operators.resolve import (
    LINK_RELATIONS_SQL,
    join_links_to_targets,
    resolved_target_pages,
)
from linkgraph.operators.updates import _APPLIED, apply_link_updates
from linkgraph.sources.tables import LinkTables


def mutual_pairs_after_updates(tables: LinkTables, updates: DataFrame) -> DataFrame:
    """Mutual page pairs over the link set that results from merging ``updates``."""
    from linkgraph.plans.page_pairs import mutual_page_pairs

    applied = apply_link_updates(tables.pagelinks, updates)
    return mutual_page_pairs(
        LinkTables(page=tables.page, redirect=tables.redirect, linktarget=tables.linktarget,
                   pagelinks=applied)
    )


def mutual_pairs_changes(tables: LinkTables, updates: DataFrame) -> DataFrame:
    """Pairs that became mutual (``gained``) or stopped being mutual (``lost``) by ``updates``."""
    return changed_mutual_pairs(tables, apply_link_updates(tables.pagelinks, updates))


def changed_mutual_pairs(tables: LinkTables, links_after: DataFrame) -> DataFrame:
    """Pairs that are mutual in only one of the given link table (``lost``) and ``links_after`` (``gained``).

    The links before and after the changes are tagged and joined with the
    resolved link targets together, then one aggregate per unordered pair
    records which directions exist in each version.  The link table is thus
    joined once, not once per version.
    """
    rt = resolved_target_pages(tables.linktarget, tables.page, tables.redirect)
    before = tables.pagelinks.select("pl_from", "pl_target_id", F.lit(0).alias("v"))
    after = links_after.select("pl_from", "pl_target_id", F.lit(1).alias("v"))
    joined = join_links_to_targets(before.unionByName(after), rt, keep=("v",), counted=tables.pagelinks)
    edges = joined.select(
        F.col("pl_from").alias("s"), F.col("final_id").alias("t"), "v"
    ).where(F.col("s").isNotNull() & (F.col("s") != F.col("t")))
    lo, hi = pair_key("s", "t")
    # bit 0/1: forward/backward before; bit 2/3: forward/backward after
    fwd = F.col("s") < F.col("t")
    bit = F.when(F.col("v") == 0, F.when(fwd, 1).otherwise(2)).otherwise(F.when(fwd, 4).otherwise(8))
    flags = edges.select(lo.alias("page_a"), hi.alias("page_b"), bit.alias("b")).groupBy(
        "page_a", "page_b"
    ).agg(F.bit_or("b").alias("bits"))
    was = F.col("bits").bitwiseAND(3) == 3
    now = F.col("bits").bitwiseAND(12) == 12
    return flags.where(was != now).select(
        "page_a", "page_b", F.when(now, F.lit("gained")).otherwise(F.lit("lost")).alias("change")
    )


def _mutual_sql(links_cte: str) -> str:
    rel = LINK_RELATIONS_SQL.replace("FROM pagelinks pl", f"FROM {links_cte} pl")
    return f"""(WITH {rel}
  SELECT x.s AS page_a, x.t AS page_b FROM EP x JOIN EP y ON x.s = y.t AND x.t = y.s
  WHERE x.s < x.t)"""


# Reference SQL (DuckDB).
MUTUAL_PAIRS_AFTER_UPDATES_SQL = _APPLIED + f"""
SELECT page_a, page_b FROM {_mutual_sql('applied')} m"""

MUTUAL_PAIRS_CHANGES_SQL = _APPLIED + f"""
SELECT COALESCE(a.page_a, b.page_a) AS page_a, COALESCE(a.page_b, b.page_b) AS page_b,
  CASE WHEN b.page_a IS NULL THEN 'gained' ELSE 'lost' END AS change
FROM {_mutual_sql('pagelinks')} b
FULL OUTER JOIN {_mutual_sql('applied')} a ON a.page_a = b.page_a AND a.page_b = b.page_b
WHERE a.page_a IS NULL OR b.page_a IS NULL"""
