"""URL rules and host scores against plain Python; the hosts and pages are made up for the test."""

from __future__ import annotations

import random
import tempfile

from linkgraph.llm.jobs import page_url_verdicts
from linkgraph.llm.url_filter import DAMPING, host_links, host_trust, judged_pages

RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/de/", "block"), ("bad.net", "block")]


def _rules(spark):
    return spark.createDataFrame(RULES, "rule string, verdict string")


def _place(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1].split("#")[0].split("?")[0]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if c.isascii() else c for c in host), slash + path


def _rule(host, path):
    fits = []
    for rule, verdict in RULES:
        own, slash, start = rule.partition("/")
        if (host == own or host.endswith("." + own)) and path.startswith(slash + start):
            fits.append((len(rule), rule, verdict))
    return max(fits)[1:] if fits else (None, None)


def test_longest_rule_decides_and_all_rows_stay(spark):
    rnd = random.Random(3)
    urls = [None, "", "no scheme", "http://", "x://y://z/p", "HTTP://A.Example.ORG?q=/es/", "http://org/", "http://a\n.org/\nb", "http://" + "a." * 5000 + "org/" + "x" * 100_000]
    for _ in range(400):
        host = rnd.choice(["", "www.", "a.B.", "my"]) + rnd.choice(["example.org", "org", "x.com", "Example.com", "bad.net", "ok.net"])
        urls.append("http://" + host + rnd.choice(["", "/", "/es/", "/es", "/en/12", "/en/2", "/de/4", "/fr/1"]) + rnd.choice(["", "?a/es/", "#/de/", "?x#y"]))
    rows = [(i // 2, u, None, "mine") for i, u in enumerate(urls)]
    got = judged_pages(spark.createDataFrame(rows, "page_id long, url string, html string, verdict string"), _rules(spark))
    assert got.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    hosts = {"bad.net", "www.bad.net", "a.b.bad.net"}
    want = []
    for i, u in enumerate(urls):
        host, path = _place(u)
        rule, verdict = _rule(host, path)
        want.append((i // 2, u, host, path, rule, verdict or "allow"))
    assert not any(w[2] in hosts and w[5] == "allow" for w in want)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_verdict_is_that_of_the_longest_rule_of_the_job(spark):
    want = {
        "http://a.org/en/1": ("org/", "allow"),
        "http://example.org/en/2": ("org/", "allow"),
        "http://example.org/es/1": ("example.org/es/", "block"),
        "http://www.example.org/en/12": ("example.org/en/1", "block"),
        "http://example.com/fr/1": ("com/fr/", "allow"),
        "http://example.com/de/1": ("com/de/", "block"),
    }
    root = tempfile.mkdtemp(prefix="linkgraph-test-pages-")
    rows = [(i, url, "<p>made up for the test</p>") for i, url in enumerate(want)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{root}/pages.parquet")
    got = {r.page_id: (r.rule, r.verdict) for r in page_url_verdicts(spark, root).collect()}
    assert got == dict(enumerate(want.values()))


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.net/", "<a href=http://b.net>")], "page_id long, url string, html string")
    assert judged_pages(pages.limit(0), _rules(spark)).collect() == []
    assert [r.verdict for r in judged_pages(pages, _rules(spark).limit(0)).collect()] == ["allow"]


def test_scores_equal_a_plain_computation(spark):
    rnd = random.Random(8)
    names = [f"h{i}" for i in range(30)]
    links = sorted({(rnd.choice(names), rnd.choice(names)) for _ in range(90)} | {("h0", n) for n in names[1:]})
    links = [(a, b) for a, b in links if a != b]
    seeds = {n: (float(i % 3 == 0), float(i % 5 == 1)) for i, n in enumerate(names[:12])}
    hosts = spark.createDataFrame([(n, *s) for n, s in seeds.items()], "host string, trust double, distrust double")
    got = {r.host: (r.trust, r.distrust) for r in host_trust(hosts, spark.createDataFrame(links, "source string, target string")).collect()}
    for kind, edges in enumerate([links, [(b, a) for a, b in links]]):
        score = dict.fromkeys(names, 0.0)
        for _ in range(200):
            score = {
                n: seeds.get(n, (0, 0))[kind] + DAMPING * sum(score[a] / sum(x == a for x, _ in edges) for a, b in edges if b == n)
                for n in names
            }
        assert all(abs(got.get(n, (0.0, 0.0))[kind] - s) < 0.01 for n, s in score.items())


def test_hosts_that_link_to_blocked_ones_are_blocked(spark):
    farm = '<p><A class=x HREF="http://WWW.bad.net/x">a</A><a href=\'//b.bad.net\'>b</a> <a href="/own"> <link href="http://c.net/">'
    good = '<a href = https://wiki.org/w?x>w</a> <a href="https://fine.net/">'
    pages = [("http://farm.net/1", farm), ("http://www.bad.net/", None), ("http://b.bad.net/", ""), ("http://wiki.org/", good), ("http://fine.net/2", ""), ("http://far.net/", "<a href")]
    pages = spark.createDataFrame(pages, "url string, html string")
    links = {tuple(r) for r in host_links(pages).collect()}
    assert links == {("farm.net", "www.bad.net"), ("farm.net", "b.bad.net"), ("wiki.org", "fine.net")}
    verdicts = {r.host: (r.rule, r.verdict) for r in judged_pages(pages, _rules(spark)).collect()}
    assert verdicts["farm.net"] == (None, "block")
    assert verdicts["fine.net"] == verdicts["far.net"] == (None, "allow")
