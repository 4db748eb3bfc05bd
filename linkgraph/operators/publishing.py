"""Tables built from the link graph for use outside of it: search suggestions, repair lists, graph files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.operators.link_reports import _G, page_link_degrees
from linkgraph.operators.resolve import clean_resolved_edges, redirect_map
from linkgraph.session import stored
from linkgraph.sources.tables import LinkTables

DISAMBIGUATION = "_(disambiguation)"
#: Names whose beginnings are listed in one task, about.
NAMES_IN_TASK = 20_000


def title_suggestions(tables: LinkTables, most: int = 10) -> DataFrame:
    """For every beginning of a page title or alias, the ``most`` most linked pages it may lead to.

    Titles are compared in lower case, with spaces for underscores; a redirect's title leads to the pages that the redirect
    leads to.  Each task keeps its own ``most`` pages of a beginning before they are shuffled, so a single
    letter that a large share of all titles begins with is no burden.
    """
    rmap = redirect_map(tables.page, tables.redirect)
    titled = tables.page.select("page_id", F.col("page_namespace").alias("namespace"), F.lower(F.translate("page_title", "_", " ")).alias("name"))
    names = titled.where("name != ''").join(rmap, titled["page_id"] == rmap["resolved_source_id"], "left").select(
        "namespace", "name", F.coalesce("resolved_target_id", "page_id").alias("page_id")
    )
    ranked = names.distinct().join(page_link_degrees(tables).select("page_id", "in_degree"), "page_id")
    # A name has as many beginnings as characters, so names are dealt to tasks by their number, not by their size.
    tasks = max(int(names.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-tables.page.count() // NAMES_IN_TASK))
    ends = F.explode(F.sequence(F.lit(1), F.length("name"))).alias("end")
    prefixes = ranked.repartition(tasks, "namespace", "name").select("namespace", "page_id", "in_degree", "name", ends)
    prefixes = prefixes.select("namespace", F.col("name").substr(F.lit(1), F.col("end")).alias("prefix"), "page_id", "in_degree")
    order = Window.partitionBy("namespace", "prefix").orderBy(F.desc("in_degree"), "page_id")
    # A page that several names lead to has one dense rank, so its copies can go after the ranking.
    return prefixes.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= most).select(
        "namespace", "prefix", "rank", "page_id", "in_degree"
    ).distinct()


def shared_targets(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """``pairs (a, b)`` that link to some page both, with ``n``, to how many.

    Only the links of the page with fewer of them are listed, and each is looked up among those of the other.
    """
    degree = edges.groupBy("source_id").agg(F.count("target_id").alias("deg"))
    known = pairs.join(degree.select(F.col("source_id").alias("a"), F.col("deg").alias("deg_a")), "a").join(
        degree.select(F.col("source_id").alias("b"), F.col("deg").alias("deg_b")), "b"
    )
    a_first = F.col("deg_a") <= F.col("deg_b")
    few, many = F.when(a_first, F.col("a")).otherwise(F.col("b")), F.when(a_first, F.col("b")).otherwise(F.col("a"))
    listed = known.select("a", "b", few.alias("source_id"), many.alias("other")).join(edges, "source_id").drop("source_id")
    return listed.join(edges.withColumnRenamed("source_id", "other"), ["other", "target_id"]).groupBy("a", "b").agg(F.count("other").alias("n"))


def disambiguation_link_repairs(tables: LinkTables) -> DataFrame:
    """Links that end on a disambiguation page, each with the page that was probably meant.

    That is the page named there which has most linked pages in common with the linking page, the smallest id of
    several; NULL if none has any.
    """
    edges = stored(clean_resolved_edges(tables), "edges")
    unclear = tables.page.where(F.col("page_title").endswith(DISAMBIGUATION)).select(F.col("page_id").alias("d")).distinct()
    redirects = redirect_map(tables.page, tables.redirect).select("resolved_source_id").distinct()
    links = edges.select(F.col("source_id").alias("s"), F.col("target_id").alias("d")).join(unclear, "d", "left_semi")
    links = links.join(unclear.withColumnRenamed("d", "s"), "s", "left_anti").join(redirects.withColumnRenamed("resolved_source_id", "s"), "s", "left_anti")
    named = edges.select(F.col("source_id").alias("d"), F.col("target_id").alias("c")).join(unclear, "d", "left_semi")
    named = named.join(unclear.withColumnRenamed("d", "c"), "c", "left_anti")
    triples = links.join(named, "d").where("s != c")
    shared = shared_targets(triples.select(F.col("s").alias("a"), F.col("c").alias("b")).distinct(), edges)
    # The disambiguation page itself is no sign of a common topic.
    back = edges.select(F.col("source_id").alias("c"), F.col("target_id").alias("d"), F.lit(1).alias("back"))
    scored = triples.join(shared.select(F.col("a").alias("s"), F.col("b").alias("c"), "n"), ["s", "c"]).join(back, ["c", "d"], "left")
    scored = scored.withColumn("n", F.col("n") - F.coalesce("back", F.lit(0))).where("n > 0")
    best = scored.groupBy("s", "d").agg(F.max(F.struct("n", -F.col("c"))).alias("best"), F.max_by("c", F.struct("n", -F.col("c"))).alias("c"))
    return links.join(best, ["s", "d"], "left").select(
        F.col("s").alias("page_id"), F.col("d").alias("disambiguation_id"), F.col("c").alias("suggested_id"),
        F.coalesce("best.n", F.lit(0)).cast("long").alias("n_shared"),
    )


def _running(rows: DataFrame, order: str, size: str, out: str) -> DataFrame:
    """``rows`` with ``out``, the sum of ``size`` over all rows with a smaller ``order`` (unique), as a new table.

    Rows are dealt to tasks by ranges of ``order``.  Each task sums its own; one number per range is summed up over
    the ranges.
    """
    ranges = stored(rows.repartitionByRange(order).withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("_range").agg(F.sum(size).alias("_sum")).select("_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    summed = ranges.withColumn(out, F.coalesce(F.sum(size).over(within), F.lit(0))).join(F.broadcast(starts), "_range")
    return summed.withColumn(out, (F.col(out) + F.col("_start")).cast("long")).drop("_range", "_start")


def link_graph_export(tables: LinkTables) -> DataFrame:
    """The resolved link graph with vertices numbered 0, 1, 2, ... by page id: ``vertex, page_id, neighbours, first_edge``.

    ``neighbours`` are the numbers of the linked vertices, ascending; ``first_edge`` is where they start when all
    lists are put one after another.
    """
    edges = stored(clean_resolved_edges(tables), "edges")
    ids = tables.page.select("page_id").where("page_id is not null").union(edges.select(F.explode(F.array("source_id", "target_id")))).distinct()
    numbers = stored(_running(ids.withColumn("one", F.lit(1)), "page_id", "one", "vertex").drop("one"), "numbers")
    linked = edges.join(numbers.select(F.col("page_id").alias("target_id"), F.col("vertex").alias("to")), "target_id")
    lists = linked.groupBy(F.col("source_id").alias("page_id")).agg(F.sort_array(F.collect_list("to")).alias("neighbours"))
    rows = numbers.join(lists, "page_id", "left").withColumn("neighbours", F.coalesce("neighbours", F.array().cast("array<bigint>")))
    placed = _running(rows.withColumn("length", F.size("neighbours")), "vertex", "length", "first_edge")
    return placed.select("vertex", "page_id", "neighbours", "first_edge")


def write_graph_files(graph: DataFrame, folder: str) -> None:
    """Write ``graph`` as text files that hold, in order of file name, one line of neighbours per vertex, and the page ids beside them."""
    lines = graph.orderBy("vertex").select(F.array_join(F.col("neighbours").cast("array<string>"), " ").alias("value"))
    lines.write.mode("overwrite").text(f"{folder.rstrip('/')}/neighbours")
    graph.select("vertex", "page_id").write.mode("overwrite").parquet(f"{folder.rstrip('/')}/vertices")


# Reference SQL (DuckDB).
TITLE_SUGGESTIONS_SQL = _G + """,
degree AS (SELECT p.page_id, COUNT(g.t) AS in_degree FROM page p LEFT JOIN G g ON g.t = p.page_id GROUP BY p.page_id),
names AS (SELECT DISTINCT page_namespace AS namespace, lower(replace(page_title, '_', ' ')) AS name, COALESCE(r.t, page_id) AS page_id
          FROM page LEFT JOIN R r ON r.s = page_id WHERE page_title <> ''),
led AS (SELECT DISTINCT namespace, left(name, n) AS prefix, page_id
        FROM (SELECT *, unnest(range(1, length(name) + 1)) AS n FROM names))
SELECT namespace, prefix, CAST(rnk AS INTEGER) AS rank, page_id, in_degree FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY namespace, prefix ORDER BY in_degree DESC, page_id) AS rnk
  FROM led JOIN degree USING (page_id)) WHERE rnk <= 10"""

DISAMBIGUATION_LINK_REPAIRS_SQL = _G + """,
D AS (SELECT page_id AS d FROM page WHERE page_title LIKE '%\\_(disambiguation)' ESCAPE '\\'),
links AS (SELECT s, t AS d FROM G WHERE t IN (SELECT d FROM D) AND s NOT IN (SELECT d FROM D)
          AND NOT EXISTS (SELECT 1 FROM R WHERE R.s = G.s)),
scored AS (
  SELECT l.s, l.d, c.t AS c, COUNT(*) AS n
  FROM links l JOIN G c ON c.s = l.d AND c.t <> l.s AND c.t NOT IN (SELECT d FROM D)
  JOIN G x ON x.s = l.s AND x.t <> l.d JOIN G y ON y.s = c.t AND y.t = x.t GROUP BY ALL),
best AS (SELECT * FROM scored QUALIFY ROW_NUMBER() OVER (PARTITION BY s, d ORDER BY n DESC, c) = 1)
SELECT l.s AS page_id, l.d AS disambiguation_id, b.c AS suggested_id, COALESCE(b.n, 0) AS n_shared
FROM links l LEFT JOIN best b ON b.s = l.s AND b.d = l.d"""

LINK_GRAPH_EXPORT_SQL = _G + """,
V AS (SELECT ROW_NUMBER() OVER (ORDER BY id) - 1 AS vertex, id
      FROM (SELECT page_id AS id FROM page UNION SELECT s FROM G UNION SELECT t FROM G)),
lists AS (SELECT a.vertex, a.id AS page_id, COALESCE(list(b.vertex ORDER BY b.vertex) FILTER (WHERE b.vertex IS NOT NULL), []) AS neighbours
          FROM V a LEFT JOIN G ON G.s = a.id LEFT JOIN V b ON b.id = G.t GROUP BY ALL)
SELECT vertex, page_id, neighbours, CAST(SUM(len(neighbours)) OVER (ORDER BY vertex) - len(neighbours) AS BIGINT) AS first_edge
FROM lists"""
