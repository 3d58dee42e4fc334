"""Parse a web page into text blocks annotated with their markup context. Malformed HTML is tolerated."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from html import unescape
from typing import NamedTuple

from candlewick.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Page zones inferred from the markup, from least to most likely to be main text. FURNITURE marks boilerplate.
FURNITURE, PLAIN, MAIN, ARTICLE = range(4)

# HTML element names by role.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset(
    "article aside body dialog div fieldset footer form header html main menu nav section td".split()
)
_PARAGRAPH_TAGS = frozenset(
    "address blockquote caption center dd details dl dt figcaption figure hgroup hr legend li ol p pre summary "
    "table tbody tfoot th thead tr ul".split()
)
_BLOCK_TAGS = _HEADING_TAGS | _CONTAINER_TAGS | _PARAGRAPH_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog fieldset footer label menu nav object select svg template video".split()
)
# Elements with optional end tags, mapped to the start tags that close them. Any block-level tag closes a paragraph.
_IMPLICIT_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
}
_IMPLICIT_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})
# Words in class names, ids and roles that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus footer gdpr "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies "
    "reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z)) | !\[CDATA\[.*?(?:]]>|\Z)
           | (/?)([a-zA-Z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) (?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class names such as "has-sidebar" or "tag-cookies" describe the page and not the element.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:^|[-_])(?:has|with|without|no|tag|category)[-_]"
)
_LONG_CHARREF_PATTERN = re.compile(r"&#(\d{8,})")


class Block(NamedTuple):
    """Text between block-level tags. ``container`` and ``region`` identify enclosing elements by source offset."""

    text: str
    link_density: float
    tag: str
    zone: int
    container: int
    region: int


class Container(NamedTuple):
    """A container element. Those with equal ``parent``, ``name`` and ``style`` (class or id) form one logical unit."""

    parent: int
    name: str
    style: str


class _OpenElement(NamedTuple):
    """An element on the parser stack, with the context that applies to its text."""

    name: str = ""
    tag: str = ""
    zone: int = PLAIN
    container: int = -1
    region: int = -1
    in_link: bool = False
    in_header: bool = False
    silent: bool = False


def parse_blocks(
    html: str, wrappers: Collection[int] = ()
) -> tuple[list[Block], dict[int, Container]]:
    """Return a page's non-empty blocks and its containers in order, with entities decoded and whitespace collapsed.

    ``wrappers`` holds the source offsets of containers that are exempt from the keyword and form boilerplate rules.
    """
    parser, position = _PageParser(wrappers), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        parser.add_text(html[position : markup.start()])
        position = markup.end()
        closing, name, raw_attrs = markup.groups("")
        name = name.lower()
        if closing:
            parser.close(name)
        elif name in _NON_TEXT_TAGS and not raw_attrs.endswith("/"):
            end_tag = re.compile(rf"</{name}\b", re.IGNORECASE).search(html, position)
            position = end_tag.start() if end_tag else len(html)
        elif name:
            parser.open(name, raw_attrs, position)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks, parser.containers


class _PageParser:
    def __init__(self, wrappers: Collection[int]):
        self._wrappers = wrappers
        self.blocks: list[Block] = []
        self.containers: dict[int, Container] = {}
        self._stack = [_OpenElement()]
        self._n_open = Counter()
        self._parts, self._link_chars = [], 0

    def add_text(self, text: str) -> None:
        if text and not self._stack[-1].silent:
            # Truncate long numeric character references, because Python rejects integers with thousands of digits.
            # Eight significant digits already exceed the Unicode range.
            text = unescape(
                _LONG_CHARREF_PATTERN.sub(
                    lambda match: "&#0" + match[1].lstrip("0")[:8], text
                )
            )
            self._parts.append(text)
            if self._stack[-1].in_link:
                self._link_chars += len(" ".join(text.split()))

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            top = self._stack[-1]
            zone = (
                FURNITURE
                if top.in_header and top.tag not in _HEADING_TAGS
                else top.zone
            )
            self.blocks.append(
                Block(
                    text,
                    self._link_chars / len(text),
                    top.tag,
                    zone,
                    top.container,
                    top.region,
                )
            )
        self._parts, self._link_chars = [], 0

    def open(self, name: str, raw_attrs: str, position: int) -> None:
        if name in _BLOCK_TAGS:
            self.end_block()
            while (tag := self._stack[-1].tag) == "p" or name in _IMPLICIT_END_TAGS.get(
                tag, ()
            ):
                self.close(tag)
        elif name == "br":
            self._parts.append(" ")
        elif name == "a":
            self.close(name)
        if name not in _VOID_TAGS and not (
            raw_attrs == "/" or raw_attrs.endswith((" /", '"/', "'/"))
        ):
            attrs = {
                key.lower(): value.strip("\"'")
                for key, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
            }
            if name in _CONTAINER_TAGS:
                style = attrs.get("class") or (
                    "" if name == "section" else attrs.get("id", "")
                )
                self.containers[position] = Container(
                    self._stack[-1].container, name, style
                )
            self._stack.append(
                _create_open_element(
                    self._stack[-1], name, attrs, position, position in self._wrappers
                )
            )
            self._n_open[name] += 1

    def close(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self.end_block()
        remaining = self._n_open[name] - 1
        while self._n_open[name] > remaining >= 0:
            if self._stack[-1].name in _BLOCK_TAGS:
                self.end_block()
            self._n_open[self._stack.pop().name] -= 1


def _create_open_element(
    parent: _OpenElement,
    name: str,
    attrs: dict[str, str],
    position: int,
    is_wrapper: bool,
) -> _OpenElement:
    # Ignore heading ids, which repeat the heading text, and classes in code listings, which are syntax highlighting.
    hint_attrs = (
        ()
        if parent.tag == "pre"
        else ("class", "role") if name in _HEADING_TAGS else ("class", "id", "role")
    )
    hints = (hint for key in hint_attrs for hint in attrs.get(key, "").split())
    words = {
        part.lower()
        for hint in hints
        if not _MODIFIER_CLASS_PATTERN.search(hint)
        for part in _NAME_PART_PATTERN.findall(hint)
    }
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    has_boilerplate_hint = name not in (
        "html",
        "body",
        "main",
    ) and not words.isdisjoint(_BOILERPLATE_WORDS)
    is_boilerplate = bool(
        is_hidden
        or name in _BOILERPLATE_TAGS
        or ((has_boilerplate_hint or name == "form") and not is_wrapper)
    )
    if name not in _BLOCK_TAGS:
        in_link = parent.in_link or (name == "a" and "href" in attrs)
        return parent._replace(
            name=name, in_link=in_link, silent=parent.silent or is_boilerplate
        )

    zone = parent.zone
    region = parent.region
    is_header = name == "header" or "header" in words
    # A nested article is treated as a user comment. Headings in an article's header are retained.
    if (
        is_boilerplate
        or (name == "article" and zone == ARTICLE)
        or (is_header and zone < MAIN and name != "body")
    ):
        zone = FURNITURE
    elif (name == "main" or attrs.get("role") == "main") and zone < MAIN:
        zone, region = MAIN, position
    elif (name == "article" or attrs.get("itemprop") == "articleBody") and zone in (
        PLAIN,
        MAIN,
    ):
        zone, region = ARTICLE, position
    container = position if name in _CONTAINER_TAGS else parent.container
    in_header = (parent.in_header or is_header) and zone >= MAIN and region != position
    return _OpenElement(
        name, name, zone, container, region, parent.in_link, in_header, parent.silent
    )
