"""Parse an HTML page into an outline: a tree of block elements and the text blocks they contain."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# Tag categories: text containers, grouping elements, line breaks, void elements (no end tag), and boilerplate elements
# that are never part of an article.
_TEXT_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 legend li ol p pre summary ul".split()
)
_GROUP_TAGS = frozenset(
    "article center details div fieldset header hgroup main section table tbody td tfoot th thead tr".split()
)
_BREAK_TAGS = frozenset(("br", "hr"))
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NOISE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Class, id and role keywords that identify adverts (including inline ones) and boilerplate blocks around an article.
_ADVERT_WORDS = frozenset(
    "ad ads advert advertisement advertising promo sponsor sponsored".split()
)
_NOISE_WORDS = _ADVERT_WORDS.union(
    """alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright
    dialog footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    recommended related replies reply respond share sharing sidebar signup social subscribe toolbar topbar
    widget""".split()
)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
    |[!?][^>]*+>?
    |(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Node:
    """A single element, or a merged group of sibling text elements of the same kind, such as an article's paragraphs.

    ``style`` is the tag followed by the words in its class, id and role. ``nth`` distinguishes sibling grouping
    elements with the same style.
    """

    parent: int
    tag: str
    style: str
    nth: int = 0
    marked_noise: bool = False
    n_chars: int = 0
    n_link_chars: int = 0

    @property
    def holds_text(self) -> bool:
        return self.tag in _TEXT_TAGS


@dataclass
class Outline:
    """A parsed page: ``nodes`` (root first, parents before children) and (node, text) ``blocks`` in document order."""

    nodes: list[Node] = field(default_factory=lambda: [Node(-1, "body", "body")])
    blocks: list[tuple[int, str]] = field(default_factory=list)


def parse_outline(page: str) -> Outline:
    """Parse any string as HTML in linear time, tolerating missing or unmatched end tags as browsers do."""
    parser = _OutlineParser()
    parts = _MARKUP_RE.split(page)
    parser.text(parts[0])
    for closing_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing_slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.text(text)
    parser.end_block()
    return parser.outline


class _OutlineParser:
    def __init__(self):
        self.outline = Outline()
        self._current = 0
        self._open = Counter()
        self._siblings: dict[tuple[int, str], int] = {}
        self._pieces: list[str] = []
        self._in_link = False

    def text(self, raw: str) -> None:
        self._pieces.append(html.unescape(raw))
        if self._in_link:
            self.outline.nodes[self._current].n_link_chars += len(
                self._pieces[-1].strip()
            )

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.outline.blocks.append((self._current, text))
            self.outline.nodes[self._current].n_chars += len(text)
        self._pieces.clear()

    def start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in ("html", "body"):
            if tag in _BREAK_TAGS:
                self.end_block()
            return
        words, is_hidden = _parse_attributes(attributes) if attributes else ([], False)
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        is_block = tag in _TEXT_TAGS or tag in _GROUP_TAGS or tag in _NOISE_TAGS
        is_hidden = is_hidden or not _ADVERT_WORDS.isdisjoint(words)
        if not (is_block or is_hidden) or (attributes.endswith("/") and tag == "svg"):
            return
        self.end_block()
        nodes = self.outline.nodes
        while is_block and nodes[self._current].tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._close()

        style = " ".join([tag, *words])
        node_index = self._siblings.get((self._current, style))
        if (
            node_index is None
            or is_hidden
            or tag not in _TEXT_TAGS
            or nodes[node_index].marked_noise
        ):
            is_page_header = (tag == "header" or "header" in words) and not (
                self._open["article"] or self._open["main"]
            )
            is_noise = (
                is_hidden
                or is_page_header
                or tag in _NOISE_TAGS
                or not _NOISE_WORDS.isdisjoint(words)
            )
            nodes.append(
                Node(
                    self._current,
                    tag,
                    style,
                    0 if node_index is None else nodes[node_index].nth + 1,
                    is_noise,
                )
            )
            node_index = self._siblings[self._current, style] = len(nodes) - 1
        self._current = node_index
        self._open[tag] += 1

    def end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if self._open[tag]:
            self.end_block()
            self._in_link = False
            while self._close() != tag:
                pass

    def _close(self) -> str:
        node = self.outline.nodes[self._current]
        self._open[node.tag] -= 1
        self._current = node.parent
        return node.tag


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return the words in an element's class, id and role, and whether the element is hidden.

    Digits are dropped because they vary between pages.
    """
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_RE.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_RE.search(values.get("style", ""))
    )
    return [word.lower() for word in _NAME_WORD_RE.findall(names)], is_hidden
