"""Labelled web pages for training: invented pages in many layouts whose main text is known.

Each page is put together at random from the parts that sites have: menus,
headers, adverts, notices, an article, forms, comments, sidebars and footers,
under the element and class names in common use. The words themselves mean
nothing, as no feature looks at them.
"""

from __future__ import annotations

import html
import random

#: Names of classes and ids that sites give to the element around their main text.
MAIN = ("article", "article-body", "content", "main-content", "post", "post-content", "entry", "entry-content", "story",
        "story-body", "text", "body-text", "page-content", "blog-post")
#: Names of the parts around it, with the elements that they stand in and what they hold.
AROUND = {
    "menu": (("nav", "div", "ul"), ("menu", "nav", "navbar", "navigation", "main-menu", "breadcrumb", "breadcrumbs",
                                    "top-bar", "tabs", "toc", "pagination"), "links"),
    "header": (("header", "div"), ("header", "site-header", "masthead", "banner", "logo", "branding"), "mixed"),
    "footer": (("footer", "div"), ("footer", "site-footer", "copyright", "legal", "colophon", "bottom"), "mixed"),
    "sidebar": (("aside", "div", "section"), ("sidebar", "side", "related", "recommended", "widget", "popular", "trending",
                                              "tags", "author-box", "more-stories", "teaser"), "mixed"),
    "notice": (("div", "section", "aside"), ("notice", "cookie", "cookie-banner", "consent", "gdpr", "alert", "popup", "modal",
                                             "overlay", "paywall", "disclaimer"), "sentences"),
    "advert": (("div", "aside", "section"), ("ad", "ads", "advert", "advertisement", "ad-slot", "sponsored", "promo",
                                             "promotion", "sponsor"), "sentences"),
    "form": (("form", "div"), ("form", "newsletter", "subscribe", "signup", "login", "search", "contact"), "form"),
    "comments": (("section", "div", "ol"), ("comments", "comment-list", "comment", "reply", "replies", "discussion",
                                            "respond", "disqus", "reader-comments"), "sentences"),
    "share": (("div", "ul"), ("share", "social", "social-links", "sharing", "follow"), "links"),
}


class _Page:
    def __init__(self, pick: random.Random):
        self.pick, self.html, self.blocks = pick, [], []

    def words(self, low: int, high: int) -> str:
        n = int(low * (high / low) ** self.pick.random())
        return " ".join("".join(self.pick.choices("aeinorst", k=self.pick.randint(2, 9))) for _ in range(n))

    def sentences(self) -> str:
        return ". ".join(self.words(3, 25).capitalize() for _ in range(self.pick.choice((1, 1, 2, 4, 8)))) + "."

    def block(self, tag: str, text: str, is_main: bool, inside: str = "%s") -> None:
        self.html.append(f"<{tag}>{inside % html.escape(text)}" + ("" if tag in ("p", "li") and self.pick.random() < .2
                                                                   else f"</{tag}>"))
        self.blocks.append((text, is_main))

    def around(self, kind: str) -> None:
        """One part that is no main text."""
        tags, names, holds = AROUND[kind]
        tag = self.pick.choice(tags)
        named = self.pick.random() < .85 or tag in ("div", "section", "ul", "ol")
        name = self.pick.choice(names)
        self.html.append(f"<{tag}{self.pick.choice((' class', ' id')) + f'={chr(34)}{name}{chr(34)}' if named else ''}>")
        holds = self.pick.choice(("links", "sentences")) if holds == "mixed" else holds
        for _ in range(self.pick.choice((1, 1, 2, 3, 6))):
            item = "li" if tag in ("ul", "ol") else self.pick.choice(("p", "div", "h3", "li"))
            if holds == "links":
                self.block(item, self.words(1, 5), False, '<a href="#">%s</a>')
            elif holds == "form":
                self.block(item, self.words(1, 12), False, '%s<input name="q">')
            else:
                self.block(item, self.sentences(), False)
        self.html.append(f"</{tag}>")

    def main(self) -> None:
        """The article, at times with other parts among its paragraphs."""
        tag = self.pick.choice(("article", "article", "main", "div", "section", "td"))
        named = tag in ("div", "section", "td") or self.pick.random() < .5
        table = tag == "td"
        self.html.append(("<table><tr>" if table else "")
                         + f"<{tag}" + (f' class="{self.pick.choice(MAIN)}"' if named else "") + ">")
        if self.pick.random() < .8:
            self.block(self.pick.choice(("h1", "h1", "h2")), self.words(2, 14).capitalize(), True)
        for _ in range(self.pick.choice((1, 2, 4, 8, 16))):
            kind = self.pick.random()
            if kind < .08:
                self.around(self.pick.choice(("advert", "sidebar", "share", "form", "notice")))
            elif kind < .2:
                self.html.append(f"<{(outer := self.pick.choice(('ul', 'ol', 'blockquote')))}>")
                short = self.pick.random() < .5
                for _ in range(self.pick.randint(1, 4)):
                    self.block("li" if outer != "blockquote" else "p",
                               self.words(1, 6) + self.pick.choice(("", ".")) if short else self.sentences(), True)
                self.html.append(f"</{outer}>")
            elif kind < .27:
                self.block(self.pick.choice(("h2", "h3", "h4")), self.words(1, 9).capitalize(), True)
            else:
                self.block(self.pick.choice(("p", "p", "p", "div", "pre")), self.sentences(), True,
                           self.pick.choice(("%s", "%s", "<b>%s</b>", '%s<a href="#"></a>', "<span>%s</span>")))
        if self.pick.random() < .25:
            self.around("comments")
        self.html.append(f"</{tag}>" + ("</tr></table>" if table else ""))


def labelled_page(seed: int) -> tuple[str, list[tuple[str, bool]]]:
    """An invented page, and its blocks as (text, whether it is main text)."""
    pick = random.Random(seed)
    page = _Page(pick)
    page.html.append(f"<!DOCTYPE html><html><head><title>{page.words(1, 9)}</title></head><body>")
    wrapped = pick.random() < .4
    if wrapped:
        page.html.append(f'<div id="{pick.choice(("page", "wrapper", "container", "site", "layout"))}">')
    for kind, chance in (("header", .5), ("menu", .8), ("notice", .3), ("advert", .4), ("share", .1), ("sidebar", .2)):
        if pick.random() < chance:
            page.around(kind)
    if pick.random() < .97:
        page.main()
    for kind, chance in (("share", .2), ("comments", .4), ("form", .3), ("sidebar", .4), ("advert", .3), ("menu", .2),
                         ("footer", .8), ("notice", .15)):
        if pick.random() < chance:
            page.around(kind)
    page.html.append(("</div>" if wrapped else "") + ("</body></html>" if pick.random() < .9 else ""))
    return "".join(page.html), page.blocks
