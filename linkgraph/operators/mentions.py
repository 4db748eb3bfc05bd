"""Finding page titles in running text.

Titles and texts are sequences of words.  A text is walked once.  At each word the walk goes on as long as
some title begins with the words read since, which a bit table of all beginnings of titles tells.  The table has
a fixed size.  Where two beginnings share a bit the walk goes too far or a sequence is reported in vain; it never
misses one.  The reported sequences are then joined with the titles, which makes the result exact.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.operators.resolve import LINK_RELATIONS_SQL, redirect_map, resolved_edges
from linkgraph.operators.revisions import latest_revisions
from linkgraph.operators.text import CURRENT_TEXTS_SQL
from linkgraph.sources.tables import LinkTables

#: Bits of each table of beginnings: 8 MB, good for some 30 million beginnings.
BITS = 1 << 26
#: Bits of one row of a bitmap aggregate in Spark.
_ROW_BITS = 1 << 15
_LABELLED_LINK = r"\[\[(?:[^\[\]|]*\|([^\[\]]*)|([^\[\]|]+))\]\]"


def visible_text(wikitext: Column) -> Column:
    """Text with every link replaced by its label."""
    return F.regexp_replace(wikitext, _LABELLED_LINK, "$1$2")


def words(text: Column) -> Column:
    """The words of a text (letters, combining marks and decimal digits), joined by single spaces."""
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{M}\p{Nd}]+", " "))


def _bit_table(sequences: DataFrame, bits: int) -> bytes:
    """``bits`` bits, those set at the checksums of the column ``words``; bit 0 is the lowest of the first byte."""
    at = F.crc32(F.col("words").cast("binary")) % bits
    rows = sequences.groupBy(F.floor(at / _ROW_BITS).alias("row")).agg(F.bitmap_construct_agg(at % _ROW_BITS).alias("bits"))
    table = bytearray(bits // 8)
    for row in rows.toLocalIterator():
        start = row["row"] * (_ROW_BITS // 8)
        table[start : start + len(row["bits"])] = row["bits"]
    return bytes(table[: bits // 8])


def found_sequences(text: str, beginnings: bytes, wholes: bytes) -> Counter[str]:
    """How often each run of words of ``text`` that may be a title occurs, overlapping ones included."""
    found: Counter[str] = Counter()
    parts = text.encode().split(b" ") if text else []
    bits, crc = 8 * len(beginnings), zlib.crc32
    firsts = [crc(p) for p in parts]
    for start, code in enumerate(firsts):
        end = start + 1
        while True:
            at = code % bits
            if not beginnings[at >> 3] >> (at & 7) & 1:
                break
            if wholes[at >> 3] >> (at & 7) & 1:
                found[b" ".join(parts[start:end]).decode()] += 1
            if end == len(parts):
                break
            code = crc(parts[end], crc(b" ", code))
            end += 1
    return found


def mentioned_sequences(texts: DataFrame, titles: DataFrame, bits: int = BITS) -> DataFrame:
    """(``page_id``, ``words``, ``n``): sequences in ``texts (page_id, words)`` that may be one of ``titles (words)``."""
    parts = F.split("words", " ")
    beginnings = titles.select(F.explode(F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), " "))).alias("words"))
    tables = texts.sparkSession.sparkContext.broadcast((_bit_table(beginnings, bits), _bit_table(titles, bits)))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found = found_sequences(text or "", *tables.value)
                columns = [pa.array([page_id] * len(found), pa.int64()), pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "words", "n"])

    return texts.select(F.col("page_id").cast("long"), "words").mapInArrow(of_batches, "page_id long, words string, n long")


def title_mentions(articles: DataFrame, tables: LinkTables, bits: int = BITS) -> DataFrame:
    """Pages whose titles each article's visible text mentions: ``page_id, target_id, n_mentions, is_linked``.

    Titles of the main namespace are found wherever all their words follow each other in the text.  A redirect
    stands for the pages it leads to.  ``n_mentions`` counts places: two titles of the same words that lead to one
    page are one mention.  ``is_linked`` tells whether the article links to the page, redirects followed.
    """
    rmap = redirect_map(tables.page, tables.redirect)
    titled = tables.page.where("page_namespace = 0").select("page_id", words(F.col("page_title")).alias("words")).where("words != ''")
    titles = titled.join(rmap, titled["page_id"] == rmap["resolved_source_id"], "left").select(
        "words", F.coalesce("resolved_target_id", "page_id").alias("target_id")
    ).distinct()
    texts = latest_revisions(articles).select("page_id", words(visible_text(F.col("wikitext"))).alias("words"))
    places = mentioned_sequences(texts, titled, bits).join(titles, "words").where("page_id != target_id")
    mentions = places.groupBy("page_id", "target_id").agg(F.sum("n").alias("n_mentions"))
    sources = articles.select(F.col("page_id").alias("pl_from")).distinct()
    written = LinkTables(tables.page, tables.redirect, tables.linktarget, tables.pagelinks.join(sources, "pl_from", "left_semi"))
    links = resolved_edges(written).select(F.col("source_id").alias("page_id"), "target_id", F.lit(True).alias("is_linked"))
    return mentions.join(links, ["page_id", "target_id"], "left").select(
        "page_id", "target_id", "n_mentions", F.coalesce("is_linked", F.lit(False)).alias("is_linked")
    )


# Reference SQL (DuckDB): all runs of words as long as some title, compared with all titles.
TITLE_MENTIONS_SQL = f"""
WITH {LINK_RELATIONS_SQL}, {CURRENT_TEXTS_SQL},
titled AS (SELECT page_id, regexp_extract_all(page_title, '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+') AS w FROM page
           WHERE page_namespace = 0 AND page_title IS NOT NULL),
titles AS (SELECT DISTINCT w, COALESCE(r.t, page_id) AS target_id FROM titled LEFT JOIN R r ON r.s = page_id WHERE len(w) > 0),
texts AS (SELECT page_id, regexp_extract_all(
            regexp_replace(wikitext, '\\[\\[(?:[^\\[\\]|]*\\|([^\\[\\]]*)|([^\\[\\]|]+))\\]\\]', '\\1\\2', 'g'),
            '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+') AS w FROM cur),
runs AS (SELECT page_id, w[i:i + n - 1] AS w
         FROM (SELECT page_id, w, n, unnest(range(1, len(w) - n + 2)) AS i
               FROM texts, (SELECT DISTINCT len(w) AS n FROM titles)))
SELECT page_id, target_id, COUNT(*) AS n_mentions,
  EXISTS (SELECT 1 FROM EP WHERE EP.s = page_id AND EP.t = target_id) AS is_linked
FROM runs JOIN titles USING (w) WHERE page_id <> target_id GROUP BY page_id, target_id"""
