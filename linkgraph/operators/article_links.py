"""What links written in article texts tell: who added them, where they lead, and what they are called."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.operators.resolve import LINK_RELATIONS_SQL, redirect_map
from linkgraph.operators.revisions import latest_revisions
from linkgraph.operators.text import CURRENT_TEXTS_SQL, parsed_links, parsed_links_sql


def revision_link_changes(articles: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Links that each revision added to its page or removed from it, with editor and time.

    A revision is compared with the one before it on its page, in order of ``rev_id``; the first one with an empty
    text.  Every link of a revision is noted for the revision itself and for the next one.  A revision that has
    a link only by the first note added it, one that has it only by the second removed it.  So texts are
    read once and only links are shuffled, spread by revision and link whatever a page's number of revisions.
    """
    about = ["page_id", "contributor", "rev_timestamp"]
    revisions = articles.select("rev_id", *about).distinct()
    following = F.lead(F.struct("rev_id", *about)).over(Window.partitionBy("page_id").orderBy("rev_id"))
    pairs = revisions.select(F.struct("rev_id", *about).alias("own"), following.alias("next"))
    pairs = pairs.select(F.col("own.rev_id").alias("rev_id"), "own", "next")
    links = parsed_links(articles.select("rev_id", "wikitext"), namespaces).where(F.length("target_title") > 0)
    links = links.select("rev_id", "target_namespace", "target_title").distinct().join(pairs, "rev_id")
    notes = links.select(
        "target_namespace", "target_title",
        F.explode(F.array(F.struct(F.col("own").alias("rev"), F.lit(True).alias("has")),
                          F.struct(F.col("next").alias("rev"), F.lit(False).alias("has")))).alias("n"),
    ).where(F.col("n.rev").isNotNull())
    changes = notes.groupBy("n.rev", "target_namespace", "target_title").agg(
        F.bool_or("n.has").alias("has"), F.bool_or(~F.col("n.has")).alias("had")
    ).where(F.col("has") != F.col("had"))
    return changes.select(
        "rev.rev_id", *[f"rev.{c}" for c in about], "target_namespace", "target_title",
        F.when(F.col("has"), "added").otherwise("removed").alias("change"),
    )


def destinations(page: DataFrame, redirect: DataFrame) -> DataFrame:
    """(``target_namespace``, ``target_title``, ``target_id``): the pages each title leads to, redirects followed one hop."""
    rmap = redirect_map(page, redirect)
    titled = page.where(F.col("page_title").isNotNull())
    return titled.join(rmap, titled["page_id"] == rmap["resolved_source_id"], "left").select(
        F.col("page_namespace").alias("target_namespace"),
        F.col("page_title").alias("target_title"),
        F.coalesce("resolved_target_id", "page_id").alias("target_id"),
    ).distinct()


def _section(name: Column) -> Column:
    return F.trim(F.translate(name, "_", " "))


def article_sections(texts: DataFrame) -> DataFrame:
    """Distinct (``target_id``, ``section``) of the headings in ``texts (page_id, wikitext)``."""
    line = F.rtrim("line")
    return (
        texts.select("page_id", F.explode(F.split("wikitext", "\n")).alias("line"))
        .where(line.startswith("=") & line.endswith("="))
        .select(F.col("page_id").alias("target_id"), _section(F.regexp_replace(line, "^=+|=+$", "")).alias("section"))
        .distinct()
    )


def broken_section_links(articles: DataFrame, namespaces: DataFrame, page: DataFrame, redirect: DataFrame) -> DataFrame:
    """Links and redirects to a section that the current text of the target article doesn't have.

    A link with nothing before its ``#`` points into its own article.  Targets without a text are not judged.
    """
    texts = latest_revisions(articles).select("page_id", "wikitext")
    before_label = F.substring_index("inner", "|", 1)
    links = parsed_links(texts, namespaces).where(F.instr(before_label, "#") > 0).select(
        F.col("page_id").alias("source_id"), "target", "target_namespace", "target_title",
        _section(F.expr("substr(substring_index(inner, '|', 1), instr(inner, '#') + 1)")).alias("section"),
    ).where("section != ''").distinct()
    own = links.where("target = ''").withColumn("target_id", F.col("source_id"))
    other = links.where("target != ''").join(destinations(page, redirect), ["target_namespace", "target_title"])
    rmap = redirect_map(page, redirect)
    named = redirect.select(F.col("rd_from").alias("source_id"), _section(F.col("rd_fragment")).alias("section")).where("section != ''")
    redirects = named.join(rmap, named["source_id"] == rmap["resolved_source_id"])
    columns = ["source_id", "target_id", "section"]
    references = own.select(F.lit("link").alias("kind"), *columns).union(other.select(F.lit("link"), *columns)).union(
        redirects.select(F.lit("redirect"), "source_id", "resolved_target_id", "section")
    ).distinct()
    known = articles.select(F.col("page_id").alias("target_id")).distinct()
    return references.join(known, "target_id", "left_semi").join(
        article_sections(texts), ["target_id", "section"], "left_anti"
    ).select("kind", *columns)


def link_label_dictionary(articles: DataFrame, namespaces: DataFrame, page: DataFrame, redirect: DataFrame) -> DataFrame:
    """For each label of links in current texts, the pages it leads to and how often.

    Links are counted per article, label and title before they meet the pages, so a label that a third of all
    links have is a few rows per article by then.
    """
    links = parsed_links(latest_revisions(articles).select("page_id", "wikitext"), namespaces)
    label = F.when(F.instr("inner", "|") > 0, F.expr("substr(inner, instr(inner, '|') + 1)")).otherwise(F.col("inner"))
    counted = links.where((F.length("target_title") > 0) & (label != "")).groupBy(
        "page_id", label.alias("label"), "target_namespace", "target_title"
    ).agg(F.count("page_id").alias("n"))
    led = counted.join(destinations(page, redirect), ["target_namespace", "target_title"])
    per_article = led.groupBy("label", "target_id", "page_id").agg(F.sum("n").alias("n"))
    found = per_article.groupBy("label", F.col("target_id").alias("page_id")).agg(
        F.sum("n").alias("n_links"), F.count("n").alias("n_articles")
    )
    return found.withColumn("share", F.col("n_links") / F.sum("n_links").over(Window.partitionBy("label")))


# Reference SQL (DuckDB).
REVISION_LINK_CHANGES_SQL = f"""
WITH revs AS (SELECT DISTINCT * FROM articles), {parsed_links_sql("revs", "rev_id")},
links AS (SELECT DISTINCT rev_id, target_namespace, target_title FROM W WHERE length(target_title) > 0),
ordered AS (SELECT rev_id, page_id, contributor, rev_timestamp,
              LAG(rev_id) OVER (PARTITION BY page_id ORDER BY rev_id) AS before FROM revs)
SELECT o.rev_id, o.page_id, o.contributor, o.rev_timestamp, l.target_namespace, l.target_title, 'added' AS change
FROM ordered o JOIN links l ON l.rev_id = o.rev_id
WHERE NOT EXISTS (SELECT 1 FROM links b WHERE b.rev_id = o.before
                  AND b.target_namespace = l.target_namespace AND b.target_title = l.target_title)
UNION ALL
SELECT o.rev_id, o.page_id, o.contributor, o.rev_timestamp, l.target_namespace, l.target_title, 'removed'
FROM ordered o JOIN links l ON l.rev_id = o.before
WHERE NOT EXISTS (SELECT 1 FROM links b WHERE b.rev_id = o.rev_id
                  AND b.target_namespace = l.target_namespace AND b.target_title = l.target_title)"""

_LED = """
led AS (SELECT DISTINCT w.*, COALESCE(r.t, p.page_id) AS target_id
        FROM (SELECT ROW_NUMBER() OVER () AS link, * FROM W) w
        JOIN page p ON p.page_namespace = w.target_namespace AND p.page_title = w.target_title
        LEFT JOIN R r ON r.s = p.page_id)"""

BROKEN_SECTION_LINKS_SQL = f"""
WITH {LINK_RELATIONS_SQL}, {CURRENT_TEXTS_SQL}, {parsed_links_sql("cur", "page_id")}, {_LED},
heads AS (
  SELECT page_id, trim(replace(regexp_replace(rtrim(line, ' '), '^=+|=+$', '', 'g'), '_', ' '), ' ') AS section
  FROM (SELECT page_id, unnest(string_split(wikitext, chr(10))) AS line FROM cur)
  WHERE rtrim(line, ' ') LIKE '=%' AND rtrim(line, ' ') LIKE '%='),
links AS (SELECT page_id, target_id, inner_text FROM led WHERE target <> ''
          UNION ALL SELECT page_id, page_id, inner_text FROM W WHERE target = ''),
refs AS (
  SELECT 'link' AS kind, page_id AS source_id, target_id,
    trim(replace(substr(split_part(inner_text, '|', 1), strpos(inner_text, '#') + 1), '_', ' '), ' ') AS section
  FROM links WHERE strpos(split_part(inner_text, '|', 1), '#') > 0
  UNION SELECT 'redirect', rd_from, r.t, trim(replace(rd_fragment, '_', ' '), ' ')
  FROM redirect JOIN R r ON r.s = rd_from)
SELECT DISTINCT kind, source_id, target_id, section FROM refs f
WHERE section <> '' AND EXISTS (SELECT 1 FROM cur WHERE cur.page_id = f.target_id)
  AND NOT EXISTS (SELECT 1 FROM heads h WHERE h.page_id = f.target_id AND h.section = f.section)"""

LINK_LABEL_DICTIONARY_SQL = f"""
WITH {LINK_RELATIONS_SQL}, {CURRENT_TEXTS_SQL}, {parsed_links_sql("cur", "page_id")}, {_LED},
named AS (SELECT page_id, target_id, CASE WHEN strpos(inner_text, '|') > 0
            THEN substr(inner_text, strpos(inner_text, '|') + 1) ELSE inner_text END AS label FROM led)
SELECT label, target_id AS page_id, COUNT(*) AS n_links, COUNT(DISTINCT page_id) AS n_articles,
  COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY label) AS share
FROM named WHERE label <> '' GROUP BY label, target_id"""
