"""Extract visible text from HTML, one line per block element, with a lenient single-pass parser."""

from __future__ import annotations

import re
from collections import Counter
from enum import IntEnum
from html import unescape
from typing import NamedTuple

# Block-level elements, which begin and end a line of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
# Void elements, and elements implicitly closed by a sibling with the same tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SIBLING_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())
# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav select".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe widget".split()
)
# Modifier classes such as "has-sidebar" describe a layout or topic, not the element itself.
_MODIFIER_CLASS = re.compile(r"(?<![a-z])(?:category|has|no|tag|with)[-_]\S*")

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    r"|(?P<raw>iframe|noscript|script|style|svg|template|textarea|title)(?=[\s>])"
    rf"{_ATTRIBUTES}(?<!/)>(?P<content>.*?)(?:</(?P=raw)\b[^>]*+>?|\Z)"
    rf"|(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NUMERIC_CHAR_REF = re.compile(r"&#0*+(\d{1,8})\d*+")


class Zone(IntEnum):
    """A line's page region, inferred from markup, from least to most likely to be main content."""

    FURNITURE = 0
    PLAIN = 1
    MAIN = 2
    ARTICLE = 3


class Line(NamedTuple):
    """A line of visible text.

    ``heading`` is the heading level (1 to 6), or 0 for other text. ``depth`` counts the ancestor
    blocks shared with the previous line.
    """

    text: str
    zone: Zone
    heading: int
    depth: int


class _Element(NamedTuple):
    tag: str
    zone: Zone
    heading: int
    depth: int


def _unescape_html(text: str) -> str:
    """Decode HTML entities, truncating numeric ones first to avoid Python's integer digit limit."""
    return unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


class Page:
    """A page's ``title``, ``links`` and ``lines``, with entities decoded and whitespace collapsed.

    Scripts, styles and comments are skipped. One ``<br>`` becomes a space; two in a row end a line.
    """

    def __init__(self, html: str) -> None:
        self.title = ""
        self.links: list[str] = []
        self.lines: list[Line] = []
        self._open = [_Element("", Zone.PLAIN, 0, 0)]
        self._open_tags: Counter[str] = Counter()
        self._texts: dict[Zone, list[str]] = {}
        self._linked = self._shallowest = 0
        self._after_break = False

        position = 0
        for match in _MARKUP.finditer(html):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = match.end()
            raw_tag, content, closing, tag, raw_attributes = match.groups()
            if closing:
                self._close(tag.lower())
            elif tag:
                self._start(tag.lower(), raw_attributes)
            elif raw_tag and raw_tag.lower() == "title" and not self.title:
                self.title = " ".join(_unescape_html(content).split())
        self._add_text(html[position:])
        self._end_line()

    def _add_text(self, raw_text: str) -> None:
        text = _unescape_html(raw_text).replace("\ufeff", "")
        self._texts.setdefault(self._open[-1].zone, []).append(text)
        self._after_break = self._after_break and text.isspace()
        if self._open_tags["a"]:
            self._linked += len(text.strip())

    def _end_line(self) -> None:
        """Flush buffered text. Outside an article, lines with high link density are boilerplate."""
        for zone, fragments in self._texts.items():
            if text := " ".join("".join(fragments).split()):
                is_menu = zone != Zone.ARTICLE and 3 * self._linked >= 2 * len(text)
                zone = Zone.FURNITURE if is_menu else zone
                parent = self._open[-1]
                self.lines.append(Line(text, zone, parent.heading, self._shallowest))
                self._shallowest = parent.depth
        self._texts, self._linked = {}, 0

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._close("p")
        if tag in _SIBLING_CLOSED_TAGS and self._open[-1].tag == tag:
            self._close(tag)
        if tag == "br":
            if self._after_break:
                self._end_line()
            self._add_text(" ")
            self._after_break = True
        if tag in _VOID_TAGS or raw_attributes.endswith(("/", "/ ")) and tag != "a":
            return
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        if tag == "a" and "href" in attributes:
            self.links.append(_unescape_html(attributes["href"]).strip())
        parent = self._open[-1]
        # An article is treated as a single unit, so its nested blocks do not increase the depth.
        depth = parent.depth + (tag in _BLOCK_TAGS and parent.zone != Zone.ARTICLE)
        heading = _HEADING_LEVELS.get(tag, parent.heading)
        self._open.append(
            _Element(tag, _classify_zone(tag, attributes, parent.zone), heading, depth)
        )
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and any unclosed descendants."""
        if tag in _BLOCK_TAGS and self._texts:
            self._end_line()
        closed_tag = None if self._open_tags[tag] else tag
        while closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
        self._shallowest = min(self._shallowest, self._open[-1].depth)


def _classify_zone(tag: str, attributes: dict[str, str], parent_zone: Zone) -> Zone:
    if tag == "main" or attributes.get("role") == "main":
        return max(parent_zone, Zone.MAIN)
    if parent_zone == Zone.FURNITURE or tag in ("html", "body"):
        return parent_zone
    tokens = set()
    if attributes:
        attribute_text = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role")
        ).lower()
        tokens = set(re.findall("[a-z0-9]+", _MODIFIER_CLASS.sub("", attribute_text)))
    style = attributes.get("style", "").replace(" ", "")
    is_hidden = "hidden" in attributes or "display:none" in style
    in_article = parent_zone == Zone.ARTICLE or tokens & {"article", "entry", "post"}
    is_page_header = (tag == "header" or "header" in tokens) and not in_article
    if (
        tag in _BOILERPLATE_TAGS
        or tokens & _BOILERPLATE_KEYWORDS
        or is_hidden
        or is_page_header
    ):
        return Zone.FURNITURE
    return Zone.ARTICLE if tag == "article" else parent_zone
