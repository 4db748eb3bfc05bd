"""Reports over the article revision export.

Revision rows may be exported more than once (exact copies share ``rev_id``).
Calendar fields are computed from the instant itself, in UTC, whatever the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    hour = 3_600_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour) * hour)


def latest_revisions(articles: DataFrame) -> DataFrame:
    """The revision with the largest ``rev_id`` per page.

    ``max`` over a struct led by ``rev_id`` is an ordinary partial aggregate,
    so a page with many revisions never gathers them in one place.
    """
    best = articles.groupBy("page_id").agg(
        F.max(
            F.struct("rev_id", "page_namespace", "page_title", "rev_timestamp", "text_bytes", "wikitext")
        ).alias("r")
    )
    return best.select(
        "page_id",
        F.col("r.rev_id").alias("rev_id"),
        F.col("r.page_namespace").alias("page_namespace"),
        F.col("r.page_title").alias("page_title"),
        F.col("r.rev_timestamp").alias("rev_timestamp"),
        F.col("r.text_bytes").alias("text_bytes"),
        F.col("r.wikitext").alias("wikitext"),
    )


def latest_article_revisions(articles: DataFrame) -> DataFrame:
    """Current revision per page: ``page_id, rev_id, page_title, rev_timestamp, text_bytes``."""
    slim = articles.select("page_id", "rev_id", "page_namespace", "page_title", "rev_timestamp",
                           "text_bytes", F.lit(None).cast("string").alias("wikitext"))
    return latest_revisions(slim).select(
        "page_id", "rev_id", "page_title", "rev_timestamp", "text_bytes"
    )


def article_title_mismatch(articles: DataFrame, page: DataFrame) -> DataFrame:
    """Current revisions whose page is missing or whose namespace/title differs from ``page``."""
    slim = articles.select("page_id", "rev_id", "page_namespace", "page_title", "rev_timestamp",
                           "text_bytes", F.lit(None).cast("string").alias("wikitext"))
    cur = latest_revisions(slim).select(
        "page_id",
        F.col("page_namespace").alias("a_ns"),
        F.col("page_title").alias("article_title"),
    )
    pages = page.select(
        "page_id", F.col("page_namespace").alias("p_ns"), "page_title", F.lit(True).alias("_has")
    )
    joined = cur.join(pages, "page_id", "left")
    reason = (
        F.when(F.col("_has").isNull(), F.lit("no_page"))
        .when(
            ~F.col("a_ns").eqNullSafe(F.col("p_ns"))
            | ~F.col("article_title").eqNullSafe(F.col("page_title")),
            F.lit("title_differs"),
        )
    )
    return joined.select("page_id", "article_title", "page_title", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def _distinct_revisions(articles: DataFrame) -> DataFrame:
    return articles.select(
        "rev_id", "page_id", "contributor", "rev_minor", "rev_timestamp", "text_bytes"
    ).distinct()


def contributor_edit_counts(articles: DataFrame) -> DataFrame:
    """Per named contributor: revisions, pages, minor edits, first and last edit."""
    revs = _distinct_revisions(articles).where(F.col("contributor").isNotNull())
    return revs.groupBy("contributor").agg(
        F.countDistinct("rev_id").alias("n_revisions"),
        F.countDistinct("page_id").alias("n_pages"),
        F.countDistinct(F.when(F.col("rev_minor"), F.col("rev_id"))).alias("n_minor"),
        F.min("rev_timestamp").alias("first_edit"),
        F.max("rev_timestamp").alias("last_edit"),
    )


def revision_activity_by_month(articles: DataFrame) -> DataFrame:
    """Per UTC calendar month: revisions, pages, contributors, anonymous edits, bytes."""
    revs = _distinct_revisions(articles).withColumn(
        "month", F.trunc(utc_date(F.col("rev_timestamp")), "month")
    )
    return revs.groupBy("month").agg(
        F.countDistinct("rev_id").alias("n_revisions"),
        F.countDistinct("page_id").alias("n_pages"),
        F.countDistinct("contributor").alias("n_contributors"),
        F.count(F.when(F.col("contributor").isNull(), F.lit(1))).alias("n_anonymous"),
        F.sum("text_bytes").cast("long").alias("bytes_added"),
    )


def page_latest_consistency(articles: DataFrame, page: DataFrame) -> DataFrame:
    """Each exported page's newest ``rev_id`` against ``page.page_latest``."""
    mx = articles.groupBy("page_id").agg(F.max("rev_id").alias("max_rev"))
    pages = page.select("page_id", "page_latest", F.lit(True).alias("_has"))
    joined = mx.join(pages, "page_id", "left")
    status = (
        F.when(F.col("_has").isNull(), F.lit("no_page"))
        .when(F.col("page_latest") == F.col("max_rev"), F.lit("match"))
        .when(F.col("page_latest") < F.col("max_rev"), F.lit("page_behind"))
        .when(F.col("page_latest") > F.col("max_rev"), F.lit("page_ahead"))
    )
    return joined.select("page_id", "max_rev", "page_latest", status.alias("status"))


# Reference SQL (DuckDB; the session time zone is UTC).
_CURRENT = """
WITH a AS (SELECT DISTINCT * FROM articles),
cur AS (SELECT * FROM a WHERE rev_id = (SELECT MAX(rev_id) FROM a b WHERE b.page_id = a.page_id))
"""

LATEST_ARTICLE_REVISIONS_SQL = _CURRENT + """
SELECT page_id, rev_id, page_title, rev_timestamp, text_bytes FROM cur"""

ARTICLE_TITLE_MISMATCH_SQL = _CURRENT + """
SELECT cur.page_id, cur.page_title AS article_title, p.page_title,
  CASE WHEN p.page_id IS NULL THEN 'no_page' ELSE 'title_differs' END AS reason
FROM cur LEFT JOIN page p ON p.page_id = cur.page_id
WHERE p.page_id IS NULL OR cur.page_namespace IS DISTINCT FROM p.page_namespace
   OR cur.page_title IS DISTINCT FROM p.page_title"""

CONTRIBUTOR_EDIT_COUNTS_SQL = """
WITH a AS (SELECT DISTINCT * FROM articles WHERE contributor IS NOT NULL)
SELECT contributor, COUNT(DISTINCT rev_id) AS n_revisions, COUNT(DISTINCT page_id) AS n_pages,
  COUNT(DISTINCT CASE WHEN rev_minor THEN rev_id END) AS n_minor,
  MIN(rev_timestamp) AS first_edit, MAX(rev_timestamp) AS last_edit
FROM a GROUP BY contributor"""

REVISION_ACTIVITY_BY_MONTH_SQL = """
WITH a AS (SELECT DISTINCT * FROM articles)
SELECT CAST(date_trunc('month', rev_timestamp) AS DATE) AS month,
  COUNT(DISTINCT rev_id) AS n_revisions, COUNT(DISTINCT page_id) AS n_pages,
  COUNT(DISTINCT contributor) AS n_contributors,
  COUNT(*) FILTER (WHERE contributor IS NULL) AS n_anonymous,
  SUM(text_bytes) AS bytes_added
FROM a GROUP BY 1"""

PAGE_LATEST_CONSISTENCY_SQL = """
SELECT m.page_id, m.max_rev, p.page_latest,
  CASE WHEN p.page_id IS NULL THEN 'no_page'
       WHEN p.page_latest = m.max_rev THEN 'match'
       WHEN p.page_latest < m.max_rev THEN 'page_behind'
       ELSE 'page_ahead' END AS status
FROM (SELECT page_id, MAX(rev_id) AS max_rev FROM articles GROUP BY page_id) m
LEFT JOIN page p ON p.page_id = m.page_id"""
