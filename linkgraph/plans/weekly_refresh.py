"""The weekly job: merge link changes, find the mutual pairs anew, publish all results together."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.operators.updates import _APPLIED, apply_link_updates, rejected_messages
from linkgraph.plans.link_changes import _mutual_sql, changed_mutual_pairs
from linkgraph.plans.page_pairs import mutual_page_pairs
from linkgraph.sources.releases import publish, read_release
from linkgraph.sources.tables import LinkTables

#: Result tables of a release.
DATASETS = ("links", "mutual_pairs", "pairs_gained", "pairs_lost", "rejected_messages")


def weekly_link_refresh(spark: SparkSession, tables: LinkTables, updates: DataFrame, output: str) -> DataFrame:
    """Publish a release with the tables ``DATASETS`` to ``output`` and return their sizes (``dataset``, ``n_rows``).

    Each step reads what the one before wrote: pairs come from the merged links, gained and lost pairs
    from one comparison of both link tables.  Rejected messages have their ``reasons``.
    """

    def gained_and_lost(written) -> DataFrame:
        return changed_mutual_pairs(tables, written("links"))

    publish(spark, output, {
        "links": lambda written: apply_link_updates(tables.pagelinks, updates),
        "mutual_pairs": lambda written: mutual_page_pairs(replace(tables, pagelinks=written("links"))),
        "pair_changes": gained_and_lost,
        "pairs_gained": lambda written: written("pair_changes").where("change = 'gained'").drop("change"),
        "pairs_lost": lambda written: written("pair_changes").where("change = 'lost'").drop("change"),
        "rejected_messages": lambda written: rejected_messages(updates),
    })
    sizes = None
    for name in DATASETS:
        size = read_release(spark, output, name).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("dataset"), "n_rows")
        sizes = size if sizes is None else sizes.union(size)
    return sizes


# Reference SQL (DuckDB).
WEEKLY_LINK_REFRESH_SQL = _APPLIED + f""",
before AS (SELECT * FROM {_mutual_sql('pagelinks')} b),
after AS (SELECT * FROM {_mutual_sql('applied')} a),
good AS (SELECT COUNT(*) AS n FROM usable)
SELECT 'links' AS dataset, COUNT(*) AS n_rows FROM applied
UNION ALL SELECT 'mutual_pairs', COUNT(*) FROM after
UNION ALL SELECT 'pairs_gained', COUNT(*) FROM (SELECT * FROM after EXCEPT SELECT * FROM before)
UNION ALL SELECT 'pairs_lost', COUNT(*) FROM (SELECT * FROM before EXCEPT SELECT * FROM after)
UNION ALL SELECT 'rejected_messages', COUNT(*) - MAX(good.n) FROM link_updates, good"""
