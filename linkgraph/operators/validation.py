"""Row-level checks of the four link tables, with quarantine and clean outputs.

Rules (each applied to every row of a table that has the columns involved):

* ``null_id`` - an id column is NULL (``page_id``, ``rd_from``, ``lt_id``,
  ``pl_from`` or ``pl_target_id``);
* ``null_title`` - the title column is NULL;
* ``unknown_namespace`` - a namespace column holds a value that is not an
  ``ns_id`` of the namespace list;
* ``repeated_row`` - the row equals an earlier row of its table in every
  column (every copy after the first fails once);
* ``edge_whitespace`` - the title starts or ends with white space.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.session import checkpointed
from linkgraph.sources.tables import LinkTables

RULES = ("null_id", "null_title", "unknown_namespace", "repeated_row", "edge_whitespace")

#: Columns each rule looks at, per table.
TABLE_COLUMNS = {
    "page": {"ids": ["page_id"], "title": "page_title", "ns": ["page_namespace"]},
    "redirect": {"ids": ["rd_from"], "title": "rd_title", "ns": ["rd_namespace"]},
    "linktarget": {"ids": ["lt_id"], "title": "lt_title", "ns": ["lt_namespace"]},
    "pagelinks": {"ids": ["pl_from", "pl_target_id"], "title": None, "ns": ["pl_from_namespace"]},
}


def flag_rows(name: str, df: DataFrame, namespaces: DataFrame) -> DataFrame:
    """``df`` with ``failed_rules``: the array of rules the row fails (empty when it passes).

    The namespace list is a fixed table of a few dozen rows and is broadcast.
    Repeats are found with a window over all columns; a group holds only the
    copies of one row.
    """
    spec = TABLE_COLUMNS[name]
    cols = df.columns
    ids = [c for c in spec["ids"] if c in cols]
    title = spec["title"] if spec["title"] in cols else None
    ns_cols = [c for c in spec["ns"] if c in cols]
    known = F.broadcast(namespaces.select("ns_id").distinct())
    flagged = df
    checks = []
    if ids:
        any_null = reduce(lambda x, y: x | y, [F.col(c).isNull() for c in ids])
        checks.append(F.when(any_null, F.lit("null_id")))
    if title:
        checks.append(F.when(F.col(title).isNull(), F.lit("null_title")))
        checks.append(F.when(F.col(title).rlike(r"^\s|\s$"), F.lit("edge_whitespace")))
    for i, c in enumerate(ns_cols):
        flag = f"_ns_ok_{i}"
        flagged = flagged.join(
            known.select(F.col("ns_id").alias(c), F.lit(True).alias(flag)), c, "left"
        )
        checks.append(F.when(F.col(c).isNotNull() & F.col(flag).isNull(), F.lit("unknown_namespace")))
    copy_no = F.row_number().over(Window.partitionBy(*[F.col(c) for c in cols]).orderBy(F.lit(1)))
    checks.append(F.when(copy_no > 1, F.lit("repeated_row")))
    rules = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return flagged.select(*cols, rules.alias("failed_rules"))


def validate_link_tables(tables: LinkTables, namespaces: DataFrame) -> dict[str, DataFrame]:
    """Flagged rows of each link table (see :func:`flag_rows`)."""
    return {name: flag_rows(name, getattr(tables, name), namespaces) for name in TABLE_COLUMNS}


def failure_counts(flagged: dict[str, DataFrame]) -> DataFrame:
    """(``table_name``, ``rule``, ``n_rows``) for every rule with at least one failing row."""
    parts = [
        df.select(F.lit(name).alias("table_name"), F.explode("failed_rules").alias("rule"))
        for name, df in flagged.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("n_rows"))


def write_validated(flagged: dict[str, DataFrame], quarantine_dir: str, clean_dir: str) -> None:
    """Failing rows with their rules and ``table_name`` to ``quarantine_dir/<table>``, passing rows to ``clean_dir/<table>``."""
    for name, df in flagged.items():
        df = checkpointed(df)
        failed = df.where(F.size("failed_rules") > 0).withColumn("table_name", F.lit(name))
        failed.write.mode("overwrite").parquet(f"{quarantine_dir}/{name}")
        df.where(F.size("failed_rules") == 0).drop("failed_rules").write.mode("overwrite").parquet(
            f"{clean_dir}/{name}"
        )


# Reference SQL (DuckDB).
VALIDATE_LINK_TABLES_SQL = """
WITH ns AS (SELECT ns_id FROM namespaces),
f AS (
  SELECT 'page' AS table_name, 'null_id' AS rule, COUNT(*) AS n FROM page WHERE page_id IS NULL
  UNION ALL SELECT 'page', 'null_title', COUNT(*) FROM page WHERE page_title IS NULL
  UNION ALL SELECT 'page', 'unknown_namespace', COUNT(*) FROM page
    WHERE page_namespace IS NOT NULL AND page_namespace NOT IN (SELECT ns_id FROM ns)
  UNION ALL SELECT 'page', 'edge_whitespace', COUNT(*) FROM page WHERE regexp_matches(page_title, '^\\s|\\s$')
  UNION ALL SELECT 'page', 'repeated_row', (SELECT COUNT(*) FROM page) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM page))
  UNION ALL SELECT 'redirect', 'null_id', COUNT(*) FROM redirect WHERE rd_from IS NULL
  UNION ALL SELECT 'redirect', 'null_title', COUNT(*) FROM redirect WHERE rd_title IS NULL
  UNION ALL SELECT 'redirect', 'unknown_namespace', COUNT(*) FROM redirect
    WHERE rd_namespace IS NOT NULL AND rd_namespace NOT IN (SELECT ns_id FROM ns)
  UNION ALL SELECT 'redirect', 'edge_whitespace', COUNT(*) FROM redirect WHERE regexp_matches(rd_title, '^\\s|\\s$')
  UNION ALL SELECT 'redirect', 'repeated_row', (SELECT COUNT(*) FROM redirect) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM redirect))
  UNION ALL SELECT 'linktarget', 'null_id', COUNT(*) FROM linktarget WHERE lt_id IS NULL
  UNION ALL SELECT 'linktarget', 'null_title', COUNT(*) FROM linktarget WHERE lt_title IS NULL
  UNION ALL SELECT 'linktarget', 'unknown_namespace', COUNT(*) FROM linktarget
    WHERE lt_namespace IS NOT NULL AND lt_namespace NOT IN (SELECT ns_id FROM ns)
  UNION ALL SELECT 'linktarget', 'edge_whitespace', COUNT(*) FROM linktarget WHERE regexp_matches(lt_title, '^\\s|\\s$')
  UNION ALL SELECT 'linktarget', 'repeated_row', (SELECT COUNT(*) FROM linktarget) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM linktarget))
  UNION ALL SELECT 'pagelinks', 'null_id', COUNT(*) FROM pagelinks WHERE pl_from IS NULL OR pl_target_id IS NULL
  UNION ALL SELECT 'pagelinks', 'unknown_namespace', COUNT(*) FROM pagelinks
    WHERE pl_from_namespace IS NOT NULL AND pl_from_namespace NOT IN (SELECT ns_id FROM ns)
  UNION ALL SELECT 'pagelinks', 'repeated_row', (SELECT COUNT(*) FROM pagelinks) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM pagelinks))
)
SELECT table_name, rule, n AS n_rows FROM f WHERE n > 0"""
