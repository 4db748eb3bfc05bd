"""Judging web pages by their addresses: rules first, then how their hosts are linked.

A rule allows or blocks a host with all its subdomains, or the part of it whose paths begin alike.  Of the rules that
fit an address the longest decides.  Addresses without a rule are judged by their host.  A host is
trusted as far as rules allow its pages and distrusted as far as rules block them.  Trust flows along links
to the hosts that trusted ones link to; distrust flows against them, to the hosts that link to
distrusted ones (personalised PageRank on the host graph and on its reverse).  A host whose distrust exceeds its
trust by ``BLOCK_FROM`` is blocked.

Everything is Spark expressions, joins and aggregates.  Scores are per host, not shares of a whole, so a threshold
means the same for a table of any size: an unlinked host with half of its pages blocked has a
distrust of 0.5.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.session import scratch_path, stored

#: Distrust less trust from which a host is blocked.
BLOCK_FROM = 0.5
#: Share of trust or distrust that is passed on.
DAMPING = 0.85
#: Rounds end when this share of all trust and distrust is still on its way.
TOLERANCE = 1e-4
#: Parts that the addresses of one host are dealt to, where they meet its verdict.
PARTS = 16
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINKED_HOST = r"""(?i)<a\s[^<>]*?\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""


def _lower(value: Column) -> Column:
    return F.translate(value, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A to Z in lower case; empty without ``://`` and for null."""
    return F.coalesce(_lower(F.regexp_extract(url, _ADDRESS, 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """The path, without query and fragment; empty without ``://`` and for null."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def ruled_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls (host, path, ...)`` with ``rule`` and ``rule_verdict`` of the longest rule that fits, or null.

    ``urls`` has each (host, path) once.  ``rules`` has ``rule`` (``host/path``, the path may be empty) and
    ``verdict``.  Of rules of equal length the one with the longer host counts, then ``block``.

    Each address is looked up by equality, once for every pair of lengths that rules have: labels of the host and
    characters of the path.  These pairs are all that the driver holds of the rules.
    """
    own = F.substring_index("rule", "/", 1)
    rest = F.expr("substr(rule, length(substring_index(rule, '/', 1)) + 1)")
    parsed = rules.where(own != "").select("rule", "verdict", own.alias("rule_host"), rest.alias("rule_path"))
    shape = F.struct(F.size(F.split("rule_host", r"\.")).alias("labels"), F.length("rule_path").alias("chars"))
    shapes = [(r.labels, r.chars) for r in parsed.select(shape.alias("s")).distinct().select("s.*").orderBy("labels", "chars").collect()]
    if not shapes:
        return urls.withColumns({"rule": F.lit(None).cast("string"), "rule_verdict": F.lit(None).cast("string")})
    keys = [
        F.struct(F.substring_index("host", ".", -labels).alias("rule_host"), F.substring("path", 1, chars).alias("rule_path"))
        for labels, chars in shapes
    ]
    looked_up = urls.select("host", "path", F.explode(F.array_distinct(F.array(*keys))).alias("key")).select("host", "path", "key.*")
    best = F.max(F.struct(F.length("rule"), F.length("rule_host"), F.col("verdict"), F.col("rule"))).alias("best")
    found = looked_up.join(parsed, ["rule_host", "rule_path"]).groupBy("host", "path").agg(best)
    found = found.select("host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("rule_verdict"))
    return urls.join(found, ["host", "path"], "left")


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct (``source``, ``target``) of hosts whose pages link to another host, from ``pages (url, html)``."""
    linked = F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(_LINKED_HOST), 1)))
    links = pages.select(host_of(F.col("url")).alias("source"), linked.alias("target")).withColumn("target", _lower(F.col("target")))
    return links.where((F.col("source") != "") & (F.col("source") != F.col("target"))).distinct()


def host_trust(hosts: DataFrame, links: DataFrame) -> DataFrame:
    """(``host``, ``trust``, ``distrust``) of all hosts that any of it reaches, from ``hosts (host, trust, distrust)``.

    Every round passes on what the last one brought, split among the links of a host, and is written
    as new files; so a lost executor costs one round.  What is left shrinks by ``DAMPING`` a round at least.
    """
    spark = hosts.sparkSession
    both = links.select(F.lit("trust").alias("kind"), F.col("source").alias("a"), F.col("target").alias("b")).union(
        links.select(F.lit("distrust"), "target", "source")
    )
    degree = both.groupBy("kind", "a").agg((DAMPING / F.count("b")).alias("share"))
    edges = stored(both.join(degree, ["kind", "a"]), "host-edges")
    seeds = hosts.select("host", F.explode(F.create_map(F.lit("trust"), F.col("trust"), F.lit("distrust"), F.col("distrust"))).alias("kind", "value"))
    path, rounds, first = scratch_path(spark, "host-trust"), 0, None
    new = seeds.where("value > 0")
    while True:
        new.select("kind", "host", "value").write.parquet(f"{path}/round={rounds}")
        new = spark.read.schema("kind string, host string, value double").parquet(f"{path}/round={rounds}")
        left = new.agg(F.sum("value")).first()[0] or 0.0
        first = left if first is None else first
        if left <= TOLERANCE * first:
            break
        sent = edges.join(new.withColumnRenamed("host", "a"), ["kind", "a"])
        new = sent.groupBy("kind", F.col("b").alias("host")).agg(F.sum(F.col("value") * F.col("share")).alias("value"))
        rounds += 1
    every = spark.read.schema("kind string, host string, value double, round int").parquet(path)

    def total(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("value"))), F.lit(0.0)).alias(kind)

    return every.groupBy("host").agg(total("trust"), total("distrust"))


def judged_pages(pages: DataFrame, rules: DataFrame, block_from: float = BLOCK_FROM) -> DataFrame:
    """``pages (url, html, ...)`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    ``verdict`` is that of the rule, else that of the host; a host that neither trust nor distrust reaches is allowed,
    and so is a page without a host.  All rows stay, repeated ones too.  The column ``html`` goes; columns with the
    names of the new ones are replaced.
    """
    new = ("host", "path", "rule", "verdict")
    rest = [F.col(f"`{c}`") for c in pages.columns if c not in (*new, "html")]
    placed = pages.select(*rest, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = placed.where("host != ''").groupBy("host", "path").agg(F.count("host").alias("pages"))
    ruled = stored(ruled_urls(urls, rules), "ruled-urls")

    def share(verdict: str) -> Column:
        return F.sum(F.when(F.col("rule_verdict") == verdict, F.col("pages")).otherwise(0)) / F.sum("pages")

    seeds = ruled.groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    blocked = host_trust(seeds, host_links(pages)).where(F.col("distrust") - F.col("trust") >= block_from)
    blocked = blocked.select("host", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"), F.lit("block").alias("by_host"))
    part = F.pmod(F.xxhash64("path"), F.lit(PARTS)).cast("int")
    judged = ruled.withColumn("part", part).join(blocked, ["host", "part"], "left")
    verdict = F.coalesce("rule_verdict", "by_host", F.lit("allow"))
    # Pages without a host have no row in ``judged``; keys of their own spread them over all tasks.
    judged = judged.select(F.concat("host", "path").alias("_key"), "rule", verdict.alias("verdict"))
    key = F.when(F.col("host") != "", F.concat("host", "path")).otherwise(F.concat(F.lit("/"), F.monotonically_increasing_id()))
    joined = placed.withColumn("_key", key).join(judged, "_key", "left")
    return joined.select(*rest, "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))
