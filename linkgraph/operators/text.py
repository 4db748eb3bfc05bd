"""Links written in article text, and titles that almost match a page.

Link extraction runs in the JVM (``regexp_extract_all`` over the whole text of
every current revision).  Unicode NFC normalisation has no Spark built-in, so
it runs in an Arrow-batched pandas UDF - and only for titles that contain
non-ASCII characters, since NFC leaves ASCII unchanged; every other title is
normalised with built-in string functions.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from linkgraph.operators.revisions import latest_revisions

#: A written link: "[[", one or more characters other than brackets, "]]".
WIKILINK_PATTERN = r"\[\[([^\[\]]+)\]\]"


def _upper_first(c: Column) -> Column:
    return F.concat(F.upper(F.substring(c, 1, 1)), F.substring(c, 2, 1 << 30))


def link_title(c: Column) -> Column:
    """Spaces to underscores, outer underscores removed, first character upper-cased."""
    t = F.regexp_replace(F.regexp_replace(c, " ", "_"), r"^_+|_+$", "")
    return _upper_first(t)


def parsed_links(texts: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Every link written in ``texts (wikitext, ...)``, one row each, with the other columns of its text.

    New columns: ``inner`` (all between the brackets), ``target`` (what precedes the first ``|`` and then the first
    ``#``), ``target_namespace`` and ``target_title``.  The title is empty where the link names none.  Links are found in
    the scan, so texts are never shuffled.  ``namespaces`` is a fixed list of a few dozen rows and is broadcast.
    """
    keys = [c for c in texts.columns if c != "wikitext"]
    inner = texts.select(*keys, F.explode(F.regexp_extract_all("wikitext", F.lit(WIKILINK_PATTERN), 1)).alias("inner"))
    target = F.substring_index(F.substring_index(F.col("inner"), "|", 1), "#", 1)
    parsed = inner.select(
        *keys,
        "inner",
        target.alias("target"),
        F.when(F.instr(target, ":") > 0, F.substring_index(target, ":", 1)).alias("prefix"),
    ).withColumn(
        "prefix_key", F.lower(F.regexp_replace("prefix", "_", " "))
    )
    ns = F.broadcast(
        namespaces.select("ns_id", F.lower(F.regexp_replace("ns_name", "_", " ")).alias("prefix_key"))
    )
    resolved = parsed.join(ns, "prefix_key", "left")
    rest = F.expr("substr(target, instr(target, ':') + 1)")
    title_src = F.when(F.col("ns_id").isNotNull(), rest).otherwise(F.col("target"))
    return resolved.select(
        *keys,
        "inner",
        "target",
        F.coalesce(F.col("ns_id"), F.lit(0)).cast("int").alias("target_namespace"),
        link_title(title_src).alias("target_title"),
    )


def wikitext_links(articles: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Written links of each page's current revision, counted per (page, namespace, title)."""
    links = parsed_links(latest_revisions(articles).select("page_id", "wikitext"), namespaces)
    return links.where(F.length("target_title") > 0).groupBy("page_id", "target_namespace", "target_title").agg(
        F.count(F.lit(1)).alias("n_occurrences")
    )


def wikitext_links_missing_from_pagelinks(
    written: DataFrame, linktarget: DataFrame, pagelinks: DataFrame
) -> DataFrame:
    """Written links with no link target of that title, or with one the link table lacks.

    ``pagelinks`` is narrowed to the pages that have written links before it
    is joined.
    """
    w = written.select("page_id", "target_namespace", "target_title")
    lt = linktarget.select(
        F.col("lt_namespace").alias("target_namespace"), F.col("lt_title").alias("target_title"), "lt_id"
    ).distinct()
    with_ids = w.join(lt, ["target_namespace", "target_title"], "left")
    pl = (
        pagelinks.select(F.col("pl_from").alias("page_id"), F.col("pl_target_id").alias("lt_id"))
        .join(w.select("page_id").distinct(), "page_id", "left_semi")
        .distinct()
        .withColumn("_pl", F.lit(True))
    )
    flagged = with_ids.join(pl, ["page_id", "lt_id"], "left")
    agg = flagged.groupBy("page_id", "target_namespace", "target_title").agg(
        F.max(F.col("lt_id").isNotNull()).alias("has_lt"),
        F.max(F.coalesce("_pl", F.lit(False))).alias("has_pl"),
    )
    reason = F.when(~F.col("has_lt"), F.lit("no_linktarget")).when(~F.col("has_pl"), F.lit("no_pagelink"))
    return agg.select("page_id", "target_namespace", "target_title", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


_EDGE = re.compile(r"^[\s_]+|[\s_]+$")


def normalise_title_text(title: str) -> str:
    """NFC, spaces to underscores, outer underscores and white space removed, first letter upper."""
    t = unicodedata.normalize("NFC", title).replace(" ", "_")
    t = _EDGE.sub("", t)
    return t[:1].upper() + t[1:]


@pandas_udf(T.StringType())
def _normalise_titles(titles: pd.Series) -> pd.Series:
    return titles.map(lambda t: None if t is None else normalise_title_text(t))


def normalised_title(df: DataFrame, col: str, out: str) -> DataFrame:
    """``df`` with ``out`` = the normalised form of ``col`` (see :func:`normalise_title_text`).

    ASCII titles are normalised with built-in functions; only the rest pass
    through Python.
    """
    ascii_only = F.col(col).rlike(r"^[\x00-\x7F]*$")
    plain = df.where(ascii_only)
    other = df.where(~ascii_only)
    t = F.regexp_replace(F.regexp_replace(F.col(col), " ", "_"), r"^[\s\x1c-\x1f_]+|[\s\x1c-\x1f_]+$", "")
    return plain.withColumn(out, _upper_first(t)).unionByName(
        other.withColumn(out, _normalise_titles(F.col(col)))
    )


def near_miss_titles(page: DataFrame, linktarget: DataFrame, redirect: DataFrame) -> DataFrame:
    """Link-target and redirect titles matching no page exactly but one after normalisation."""
    pages = page.where(F.col("page_title").isNotNull()).select(
        F.col("page_namespace").alias("namespace"), "page_title", "page_id"
    )
    refs = linktarget.select(
        F.lit("linktarget").alias("source"), F.col("lt_namespace").alias("namespace"), F.col("lt_title").alias("title")
    ).unionByName(
        redirect.select(
            F.lit("redirect").alias("source"), F.col("rd_namespace").alias("namespace"), F.col("rd_title").alias("title")
        )
    ).where(F.col("title").isNotNull()).distinct()
    missing = refs.join(
        pages.select("namespace", F.col("page_title").alias("title")), ["namespace", "title"], "left_anti"
    )
    norm_refs = normalised_title(missing, "title", "norm")
    norm_pages = normalised_title(pages, "page_title", "norm").select("namespace", "norm", "page_id")
    return norm_refs.join(norm_pages, ["namespace", "norm"], "inner").select(
        "source", "namespace", "title", "page_id"
    ).distinct()


# Reference SQL (DuckDB).
def parsed_links_sql(texts: str, key: str) -> str:
    """Table expressions that end in ``W (key, inner_text, target, target_namespace, target_title)``, from ``texts``."""
    return f"""
raw AS (SELECT {key}, unnest(regexp_extract_all(wikitext, '\\[\\[([^\\[\\]]+)\\]\\]', 1)) AS inner_text FROM {texts}),
tgt AS (SELECT *, split_part(split_part(inner_text, '|', 1), '#', 1) AS target FROM raw),
ns AS (SELECT ns_id, lower(replace(ns_name, '_', ' ')) AS k FROM namespaces),
res AS (
  SELECT t.*, n.ns_id,
    CASE WHEN n.ns_id IS NOT NULL THEN substr(t.target, strpos(t.target, ':') + 1) ELSE t.target END AS title_src
  FROM tgt t LEFT JOIN ns n
    ON strpos(t.target, ':') > 0 AND lower(replace(split_part(t.target, ':', 1), '_', ' ')) = n.k),
cln AS (SELECT *, regexp_replace(replace(title_src, ' ', '_'), '^_+|_+$', '', 'g') AS t FROM res),
W AS (
  SELECT {key}, inner_text, target, COALESCE(ns_id, 0) AS target_namespace,
    upper(substr(t, 1, 1)) || substr(t, 2) AS target_title
  FROM cln)
"""


CURRENT_TEXTS_SQL = """
a AS (SELECT DISTINCT * FROM articles),
cur AS (SELECT * FROM a WHERE rev_id = (SELECT MAX(rev_id) FROM a b WHERE b.page_id = a.page_id))"""

_CURRENT_TEXT = f"""
WITH {CURRENT_TEXTS_SQL}, {parsed_links_sql("cur", "page_id")}
"""

WIKITEXT_LINKS_SQL = _CURRENT_TEXT + """
SELECT page_id, target_namespace, target_title, COUNT(*) AS n_occurrences
FROM W WHERE length(target_title) > 0 GROUP BY 1, 2, 3"""

WIKITEXT_LINKS_MISSING_FROM_PAGELINKS_SQL = _CURRENT_TEXT + """
SELECT DISTINCT w.page_id, w.target_namespace, w.target_title,
  CASE WHEN NOT EXISTS (SELECT 1 FROM linktarget l WHERE l.lt_namespace = w.target_namespace
                        AND l.lt_title = w.target_title) THEN 'no_linktarget'
       ELSE 'no_pagelink' END AS reason
FROM W w
WHERE length(w.target_title) > 0 AND NOT EXISTS (
  SELECT 1 FROM linktarget l JOIN pagelinks pl ON pl.pl_target_id = l.lt_id
  WHERE l.lt_namespace = w.target_namespace AND l.lt_title = w.target_title
    AND pl.pl_from = w.page_id)"""

NEAR_MISS_TITLES_SQL = """
WITH refs AS (
  SELECT DISTINCT 'linktarget' AS source, lt_namespace AS namespace, lt_title AS title
  FROM linktarget WHERE lt_title IS NOT NULL
  UNION SELECT DISTINCT 'redirect', rd_namespace, rd_title FROM redirect WHERE rd_title IS NOT NULL),
missing AS (
  SELECT * FROM refs r WHERE NOT EXISTS (
    SELECT 1 FROM page p WHERE p.page_namespace = r.namespace AND p.page_title = r.title)),
n1 AS (SELECT *, regexp_replace(replace(nfc_normalize(title), ' ', '_'), '^[\\s_]+|[\\s_]+$', '', 'g') AS t
       FROM missing),
n2 AS (SELECT page_id, page_namespace,
         regexp_replace(replace(nfc_normalize(page_title), ' ', '_'), '^[\\s_]+|[\\s_]+$', '', 'g') AS t
       FROM page WHERE page_title IS NOT NULL)
SELECT DISTINCT n1.source, n1.namespace, n1.title, n2.page_id
FROM n1 JOIN n2 ON n2.page_namespace = n1.namespace
  AND upper(substr(n1.t, 1, 1)) || substr(n1.t, 2) = upper(substr(n2.t, 1, 1)) || substr(n2.t, 2)"""
