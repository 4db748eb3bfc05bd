"""Working with named and reused intermediate relations."""

from __future__ import annotations

from contextlib import contextmanager
from collections.abc import Iterator

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def named_views(frames: dict[str, DataFrame]) -> None:
    """Register each frame as a temporary view under its key (an existing view is replaced)."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


@contextmanager
def persisted_stage(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Keep ``df`` cached (memory, spilling to disk) for the actions inside the block.

    Worth it only when several actions reuse the stage; the cache is released
    when the block ends, even on error.
    """
    cached = df.persist(level)
    try:
        yield cached
    finally:
        cached.unpersist()


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select the columns named in ``mapping`` under their new names; rows (and repeats) unchanged."""
    return df.select(*[F.col(old).alias(new) for old, new in mapping.items()])


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """At most ``n`` rows; with ``order_by`` the first ``n`` in that order (NULLs first).

    Ordered previews run as a distributed top-n.
    """
    if order_by:
        df = df.orderBy(*[F.asc_nulls_first(c) for c in order_by])
    return df.limit(n)


def redirect_map_by_sql(spark: SparkSession, page: DataFrame, redirect: DataFrame) -> DataFrame:
    """``R`` computed by Spark SQL over the inputs registered as views ``page`` and ``redirect``."""
    named_views({"page": page, "redirect": redirect})
    return spark.sql(
        """
        SELECT DISTINCT r.rd_from AS resolved_source_id, p.page_id AS resolved_target_id
        FROM redirect r JOIN page p
          ON p.page_namespace = r.rd_namespace AND p.page_title = r.rd_title
        """
    )


# Reference SQL (DuckDB).
PROJECT_RENAME_SQL = """
SELECT rd_from AS redirect_page_id, rd_namespace AS target_namespace, rd_title AS target_title FROM redirect"""
