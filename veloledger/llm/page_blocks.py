"""Web pages as sequences of text blocks with the features that tell main text from the rest.

A block is the text between two borders of block-level elements; inline markup
and line breaks don't end it. Character references are decoded, and white space
inside a block becomes one space.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

#: Elements whose text is part of the block around them.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rb rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split())
#: Elements without content, which nothing closes.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content no reader sees as text.
UNSEEN = frozenset("script style title template noscript svg math object iframe select textarea".split())
#: An element that starts closes open ones of these kinds, up to the nearest element of the second set.
CLOSED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "body": ({"head"}, set()),
}
#: Elements that name a part of a page by themselves; others do so by their class, id or role.
PARTS = frozenset("article aside footer form header main nav".split())
_WORDS = re.compile(r"[a-z]+|[A-Z][a-z]*")


def _names(tag: str, attrs: list[tuple[str, str | None]]) -> tuple[str, ...]:
    """Features of one element: its tag and the words of its class, id and role."""
    words = {w.lower() for key, value in attrs if key in ("class", "id", "role") and value
             for w in _WORDS.findall(value)}
    return (f"<{tag}", *(f".{w}" for w in sorted(words)))


class _Blocks(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.unseen = self.links = self.linked = 0
        self.parts: list[str] = []
        self.found: list[tuple[str, list[str]]] = []

    def end_block(self) -> None:
        if not self.parts:
            return
        text = " ".join("".join(self.parts).split())
        if text:
            above = dict.fromkeys(name for _, names in self.open for name in names)
            parent = next((tag for tag, _ in reversed(self.open)), "")
            part = next((names for tag, names in reversed(self.open) if len(names) > 1 or tag in PARTS), ())
            self.found.append((text, [*above, f">{parent}", *(f"in{name}" for name in part),
                                      *_text_features(text, self.linked)]))
        self.parts, self.linked = [], 0

    def close(self) -> None:
        super().close()
        self.end_block()

    def _pop(self, at: int) -> None:
        self.end_block()
        self.unseen -= sum(tag in UNSEEN for tag, _ in self.open[at:])
        del self.open[at:]

    def handle_starttag(self, tag, attrs):
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.parts.append(" ")
            return
        self.end_block()
        if tag in VOID:
            return
        self.links = 0
        closes, until = CLOSED_BY.get(tag, ({"p"}, set()))
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in until:
                break
            if self.open[at][0] in closes:
                self._pop(at)
                break
        self.unseen += tag in UNSEEN
        self.open.append((tag, _names(tag, attrs)))

    def handle_startendtag(self, tag, attrs):
        # A slash doesn't close an element of HTML, but one that stands in an image does.
        self.handle_starttag(tag, attrs)
        if self.unseen and tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in INLINE:
            self.links -= tag == "a" and self.links > 0
            return
        self.end_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self._pop(at)
                break

    def handle_data(self, data):
        if not self.unseen:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def _text_features(text: str, linked: int) -> list[str]:
    words = text.count(" ") + 1
    return [f"words{min(words.bit_length(), 7)}", f"linked{min(4 * linked // len(text), 4)}",
            "ends" if text[-1] in ".!?:;\"'”’»…。" else "open", *(["rights"] if "©" in text else [])]


def page_blocks(html: str | None) -> list[tuple[str, list[str]]]:
    """The blocks of a page in its order: text and features. Null and empty pages have none."""
    if not html:
        return []
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    return parser.found
