"""Invented web pages whose main text is marked, for training and testing the extraction of main text.

The pages vary in layout, in the elements and class names that sites use for each part, and in how
much text each part has.  Elements of the main text carry the attribute ``data-main``.
"""

from __future__ import annotations

import random

#: Names that sites give to the parts of a page, in classes and ids.
MAIN_NAMES = "content main article post entry story body text page-content post-body entry-content article-body main-content story-body".split()
SIDE_NAMES = {
    "menu": "nav menu navbar navigation topnav breadcrumbs breadcrumb tabs toc site-nav main-menu".split(),
    "header": "header masthead banner top site-header logo branding page-header".split(),
    "footer": "footer bottom copyright site-footer legal colophon page-footer".split(),
    "sidebar": "sidebar aside rail widget related recommended popular trending side-bar right-column more-stories tags".split(),
    "notice": "cookie notice consent gdpr alert cookie-notice cookie-banner popup modal paywall message announcement".split(),
    "advert": "ad ads advert advertisement sponsor sponsored promo promotion ad-slot ad-container adsense".split(),
    "form": "form search newsletter subscribe signup login search-form newsletter-signup contact-form".split(),
    "comments": "comments comment comment-list replies reply discussion respond disqus user-comments reader-comments".split(),
    "share": "share social sharing follow share-buttons social-links byline-tools print".split(),
}
SIDE_TAGS = {"menu": "nav", "header": "header", "footer": "footer", "sidebar": "aside", "form": "form", "comments": "section"}
_WORDS = "the of and to in is that for it as was with be by on not he his but at are this have from or had an they which one".split()


class _Writer:
    def __init__(self, seed: int):
        self.rnd = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        text = " ".join(self.rnd.choice(_WORDS) for _ in range(self.rnd.randint(low, high)))
        return text.capitalize() + self.rnd.choice([".", ".", ".", "", "!", "?"])

    def name(self, names: list[str]) -> str:
        return self.rnd.choice([' class="{}"', ' id="{}"', ' class="x {}"', ' class="{} clearfix"']).format(self.rnd.choice(names))

    def main_block(self) -> str:
        kind, mark = self.rnd.random(), " data-main"
        if kind < 0.62:
            link = f' <a href="#">{self.words(1, 3)}</a> ' if self.rnd.random() < 0.3 else " "
            return f"<p{mark}>{self.words(1, 80)}{link}{self.words(1, 30)}</p>"
        if kind < 0.75:
            tag = self.rnd.choice(["h2", "h3", "h4"])
            return f"<{tag}{mark}>{self.words(1, 8)}</{tag}>"
        if kind < 0.85:
            tag = self.rnd.choice(["ul", "ol"])
            return f"<{tag}{mark}>" + "".join(f"<li{mark}>{self.words(2, 20)}</li>" for _ in range(self.rnd.randint(2, 5))) + f"</{tag}>"
        if kind < 0.9:
            return f"<blockquote{mark}><p{mark}>{self.words(5, 40)}</p></blockquote>"
        if kind < 0.93:
            return f"<table{mark}><tr{mark}><td{mark}>{self.words(1, 5)}</td><td{mark}>{self.words(1, 5)}</td></tr></table>"
        if kind < 0.96:
            return f"<figure{mark}><img src=x><figcaption{mark}>{self.words(2, 15)}</figcaption></figure>"
        return f"<div{mark}>{self.words(1, 60)}</div>"

    def short_blocks(self) -> list[str]:
        """Up to several hundred blocks of a few words, as in transcripts, poems and lists of facts."""
        tag, most = self.rnd.choice(["p", "p", "p", "div", "h4"]), self.rnd.choice([1, 3, 8])
        return [f"<{tag} data-main>{self.words(1, most)}</{tag}>" for _ in range(int(10 ** self.rnd.uniform(1, 2.6)))]

    def side_part(self, kind: str) -> str:
        rnd = self.rnd
        plain = kind not in SIDE_TAGS or rnd.random() < 0.5
        tag = "div" if plain else SIDE_TAGS[kind]
        name = self.name(SIDE_NAMES[kind]) if plain or rnd.random() < 0.5 else ""
        if kind in ("menu", "share") or (kind in ("sidebar", "footer", "header") and rnd.random() < 0.5):
            inner = "<ul>" + "".join(f'<li><a href="/">{self.words(1, 3)}</a></li>' for _ in range(rnd.randint(2, 8))) + "</ul>"
        elif kind == "comments":
            inner = "<h3>Comments</h3>" + "".join(f'<div class="comment"><p>{self.words(2, 50)}</p></div>' for _ in range(rnd.randint(1, 4)))
        elif kind == "form":
            inner = f"<label>{self.words(1, 4)}</label><input><button>{self.words(1, 2)}</button>"
        else:
            inner = rnd.choice(["{}", "<p>{}</p>", "<h3>More</h3><p>{}</p>", "<div><p>{}</p></div>"]).format(self.words(2, 40))
        return f"<{tag}{name}>{inner}</{tag}>"

    def page(self) -> str:
        rnd = self.rnd
        tag = rnd.choice(["article", "article", "main", "div", "section"])
        name = self.name(MAIN_NAMES) if tag in ("div", "section") or rnd.random() < 0.3 else ""
        blocks = [f"<h1 data-main>{self.words(2, 12)}</h1>"] * (rnd.random() < 0.8) + [self.main_block() for _ in range(rnd.randint(1, 12))]
        if rnd.random() < 0.2:
            at = rnd.randint(1, len(blocks))
            blocks[at:at] = self.short_blocks()
        for kind in ("advert", "share", "sidebar", "form", "comments"):
            if rnd.random() < 0.15:
                blocks.insert(rnd.randint(1, len(blocks)), self.side_part(kind))
        parts = [f"<{tag}{name} data-main>{''.join(blocks)}</{tag}>"]
        for kind in ("notice", "advert", "sidebar", "menu", "header"):
            if rnd.random() < 0.6:
                parts.insert(0, self.side_part(kind))
        for kind in ("comments", "sidebar", "advert", "form", "share", "footer"):
            if rnd.random() < 0.5:
                parts.append(self.side_part(kind))
        body = "".join(parts)
        for _ in range(rnd.choice([0, 0, 1, 2])):
            body = f'<div class="{rnd.choice(["wrapper", "container", "row", "site", "page", "inner"])}">{body}</div>'
        return f"<!DOCTYPE html><html><head><title>{self.words(1, 8)}</title></head><body>{body}</body></html>"


def invented_pages(n: int, seed: int = 1) -> list[str]:
    """``n`` pages with marked main text, the same for the same seed."""
    writer = _Writer(seed)
    return [writer.page() for _ in range(n)]
