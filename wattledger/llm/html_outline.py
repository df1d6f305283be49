"""Parse HTML into text blocks and their enclosing element subtrees, tolerating malformed markup."""

import re
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML elements that end a block of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# HTML elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes. Paragraphs are closed by any block element.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("tr", "td", "th"),
}
# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog footer "
    "gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies share sharing sidebar social sponsor sponsored subscribe toolbar".split()
)

_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
      | (script|style|title|textarea|noscript|iframe)(?![\w-]).*?(?:</\1\s*>|\Z)
      | (/?[a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
      | [!?/][^>]*+>?
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class Subtree(NamedTuple):
    """An element containing text, with its block range `first:end`, classification and hash."""

    first: int
    end: int
    purpose: str | None
    digest: int


@dataclass(slots=True)
class _OpenElement:
    tag: str
    purpose: str | None
    first: int
    content: list[str] = field(default_factory=list)


class Outline:
    """A page's visible `blocks` in order, their link text lengths (`linked`), and its `subtrees`.

    A subtree's hash covers the tag names and text of its block elements but not their attributes,
    so a menu hashes the same whichever entry is highlighted. Subtrees are listed in post-order.
    """

    def __init__(self, html: str):
        self.blocks: list[str] = []
        self.linked: list[int] = []
        self.subtrees: list[Subtree] = []
        self._open = [_OpenElement("", None, 0)]
        self._open_counts = dict.fromkeys(_BLOCK_TAGS, 0)
        self._text: list[str] = []
        self._linked, self._in_link = 0, False
        self._muted: list[str] = []
        self._muted_depth = 0

        parts = _MARKUP.split(html.removeprefix("﻿"))
        self._add_text(parts[0])
        for tag, attributes, text in zip(parts[2::4], parts[3::4], parts[4::4]):
            if tag and tag[0] == "/":
                self._end(tag[1:].lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()
        while len(self._open) > 1:
            self._close()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if tag not in _VOID_TAGS:
                while self._open[-1].tag == "p" or self._open[
                    -1
                ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                    self._close()
                self._open.append(
                    _OpenElement(
                        tag, _classify_element(tag, attributes), len(self.blocks)
                    )
                )
                self._open_counts[tag] += 1
        elif tag not in _VOID_TAGS:
            self._in_link |= tag == "a"
            is_boilerplate = _classify_element(tag, attributes) == "clutter"
            suppress_text = tag == self._muted[0] if self._muted else is_boilerplate
            if suppress_text and not attributes.endswith("/"):
                self._muted_depth = (
                    self._muted_depth if self._muted else len(self._open)
                )
                self._muted.append(tag)

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            open_count = self._open_counts[tag]
            while open_count and self._open_counts[tag] == open_count:
                self._close()
        else:
            self._in_link &= tag != "a"
            if self._muted and tag == self._muted[0]:
                self._muted.pop()

    def _add_text(self, text: str) -> None:
        if not self._muted:
            self._text.append(unescape(text))
            if self._in_link:
                self._linked += len(text.strip())

    def _end_block(self) -> None:
        if self._text:
            if block := " ".join("".join(self._text).split()):
                self.blocks.append(block)
                self.linked.append(self._linked)
                self._open[-1].content.append(block)
            self._text, self._linked = [], 0

    def _close(self) -> None:
        """Close the innermost block element and any unclosed inline elements inside it."""
        if self._muted and len(self._open) == self._muted_depth:
            self._muted.clear()
        element, self._in_link = self._open.pop(), False
        self._open_counts[element.tag] -= 1
        if element.content:
            digest = (
                xxh3_64_intdigest("\n".join((element.tag, *element.content)).encode())
                >> 1
            )
            self._open[-1].content.append(f"\t{digest}")
            self.subtrees.append(
                Subtree(element.first, len(self.blocks), element.purpose, digest)
            )


@lru_cache(maxsize=1 << 12)
def _classify_element(tag: str, attributes: str) -> str | None:
    """Classify a start tag as "clutter" (boilerplate), "main", "article", "header", "h1" or None."""
    attr_values = {
        name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)
    }
    identifiers = " ".join(
        attr_values.get(name, "") for name in ("class", "id", "role")
    )
    words = (
        set()
        if tag in ("html", "body")
        else set(map(str.lower, _NAME_WORD.findall(identifiers)))
    )
    is_hidden = "hidden" in attr_values or _INVISIBLE_STYLE.search(
        attr_values.get("style", "")
    )
    if is_hidden or tag in _BOILERPLATE_TAGS:
        return "clutter"
    if tag == "main" or "main" in attr_values.get("role", ""):
        return "main"
    if tag == "article" and not words & {"comment", "related", "sponsored"}:
        return "article"
    if words & _BOILERPLATE_WORDS and not words & {"has", "no", "with"}:
        return "clutter"
    if tag == "h1":
        return tag
    return "header" if tag == "header" or "header" in words else None
