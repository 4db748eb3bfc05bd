"""Main text of pages: held-out invented pages, and odd markup."""

from __future__ import annotations

import html
import re

from linkgraph.llm.html_text import _Tree, main_texts, train
from linkgraph.llm.labelled_pages import invented_pages


def _marked_text(page: str) -> str:
    """Text of the blocks that carry the mark and hold no other block."""
    blocks = re.findall(r"<(?:p|h\d|li|td|figcaption|div) data-main>((?:[^<]|</?a[^>]*>)*)<", page)
    return " ".join(" ".join(re.sub(r"<[^>]+>", "", b).split()) for b in blocks if b.strip())


def test_held_out_pages(spark):
    pages = invented_pages(300, seed=77)
    rows = [(i, "old", p.replace(" data-main", "")) for i, p in enumerate(pages)]
    got = main_texts(spark.createDataFrame(rows, "page_id long, text string, html string"))
    assert got.columns == ["page_id", "text"]
    right = sum(r.text == _marked_text(pages[r.page_id]) for r in got.collect())
    assert right > 0.94 * len(pages)


def test_markup_and_odd_pages(spark):
    model = train(invented_pages(200), steps=120)
    body = "<p>One&amp;two &eacute;\n\n <b>three</b><br>four<script>var t='</p>';</script><p>" + "five " * 40 + "<!-- no --><style>p{}</style>"
    page = f"<body><nav><ul><li><a href=/>Home</a></ul></nav><article><h1>Title</h1>{body}</article><footer>&copy; us</footer>"
    assert model.texts([page]) == ["Title One&two é three four " + " ".join(["five"] * 40)]
    odd = spark.createDataFrame([(None,), ("",), ("<<<>>>&#xZZ;</p></div>",), ("<div>" * 3000,), ("",)], "html string")
    assert len(main_texts(odd, model).collect()) == 5
    assert main_texts(odd.limit(0), model).collect() == []


def test_pages_without_the_end_tag_of_their_head():
    model = train(invented_pages(200), steps=120)
    text = " ".join(["five"] * 40)
    head = "<html><head><meta charset=utf-8><title>Not this</title><noscript><img src=x>nor this</noscript><style>p{}</style>"
    rest = f"<article><h1>Title</h1><p>{text}</p></article></html>"
    closed = model.texts([f"{head}</head><body>{rest}"])
    assert closed == [f"Title {text}"]
    pages = [f"{head}<body>{rest}", f"{head}\n{rest}", f"{head}<noscript><body>{rest}", f"{head}<title>open</head><body>{rest}"]
    assert model.texts(pages) == closed * len(pages)
    assert "".join(t for _, run in _Tree(f"{head}Bare words").runs for t in run) == "Bare words"


def _article_text(page: str) -> str:
    """Text of the article of a page that has one and in it only headings, paragraphs, bold text and line breaks."""
    article = re.search(r"(?s)<article>(.*)</article>", page)[1]
    return " ".join(html.unescape(re.sub(r"</?b>", "", re.sub(r"</?(?:p|h1|br)>", " ", article))).split())


def test_pages_of_a_table_keep_their_articles(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.1/pages.parquet")
    got = {r.page_id: r.text for r in main_texts(pages.select("page_id", "html")).collect()}
    want = {r.page_id: _article_text(r.html) for r in pages.collect()}
    assert all(got.values()) and sum(got[i] == text for i, text in want.items()) > 0.99 * len(want)


def test_articles_of_many_short_blocks():
    model = train(invented_pages(200), steps=120)
    for n in (1, 10, 50, 2000):
        page = "<nav><ul><li><a href=/>Home</a></ul></nav><article><h1>Title</h1>" + "<p>A short one.</p>" * n + "</article>"
        assert model.texts([page]) == ["Title" + " A short one." * n]


def test_hidden_elements_without_an_end_tag():
    def shown(page: str) -> str:
        return " ".join("".join(t for _, run in _Tree(page).runs for t in run).split())

    for tag in ("video", "svg", "button", "iframe", "object"):
        assert shown(f"<div><{tag} src=x></div><p>Seen</p>") == "Seen"
        assert shown(f"<div><{tag}><div>not <b>this</b></div> or this</{tag}> Seen</div>") == "Seen"
    assert shown("<a href=x><svg><path></a> Seen <select><option>a<option>b</select>too") == "Seen too"
    assert shown("<button><button>x</button>y</button></i>Seen") == "Seen"
