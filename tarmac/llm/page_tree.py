"""Parse a web page into a tree of block elements with text blocks as leaves.

Tags are matched with a single regex in linear time. The standard library's parser takes quadratic
time on some malformed pages, which would stall a task.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

from tarmac.sources.text import BYTE_ORDER_MARK

TEXT_TAG = "#text"

# Block-level elements, void elements (no end tag), and elements whose content is not prose.
BLOCK_TAGS = tuple(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr label legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """audio canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("iframe", "script", "style", "textarea", "title")
}
_PAGE_TAGS = frozenset({"html", "head", "body"})

# Elements whose end tag may be omitted, and the start tags that implicitly close them.
_HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
_BLOCK_TAG_SET = frozenset(BLOCK_TAGS)
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAG_SET - {"button", "label"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
} | dict.fromkeys(_HEADINGS, _HEADINGS)

# Keywords commonly used in classes, ids and roles to identify page sections.
HINT_WORDS = {
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar",
    "header": "header masthead topbar banner",
    "footer": "footer foot contentinfo copyright legal",
    "sidebar": "sidebar side aside complementary widget related recommended popular trending rail",
    "notice": "notice cookie cookies consent gdpr alert popup modal dialog disclaimer",
    "advert": "ad ads adv advert adverts advertisement advertising sponsor sponsored promo",
    "form": "form search newsletter subscribe signup login",
    "comments": "comment comments reply replies respond discussion",
    "sharing": "share sharing social",
    "article": "article content main post entry story text",
    "hidden": "hidden",
}
_HINT_BY_WORD = {
    word: hint for hint, words in HINT_WORDS.items() for word in words.split()
}
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_IGNORED_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|no|with|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Matches a comment, declaration or tag (groups: slash, name, attributes), even if unterminated.
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
      | <(/?) ([a-zA-Z][^\s/>]*) ((?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | = )*) >?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_OVERLONG_CHARREF_PATTERN = re.compile("&#[0-9]{100,};?")


@dataclass
class Node:
    """An element, or a text block if `tag` is `TEXT_TAG`. `parent` indexes the page's node list."""

    parent: int
    depth: int
    tag: str
    hints: frozenset[str] = frozenset()
    text: str = ""
    link_chars: int = 0


def parse_page(html: str) -> list[Node]:
    """Return the nodes in document order, root first. Tolerates missing and unmatched end tags."""
    html = html.removeprefix(BYTE_ORDER_MARK)
    builder = _TreeBuilder()
    pos = 0
    while match := _MARKUP_PATTERN.search(html, pos):
        builder.add_text(html[pos : match.start()])
        (slash, name, attributes), pos = match.groups(), match.end()
        if not name:
            continue
        tag = name.lower()
        if not slash:
            builder.start_tag(tag, attributes)
        if slash or tag in _IGNORED_TAGS and attributes.endswith("/"):
            builder.end_tag(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
    builder.add_text(html[pos:])
    builder.end_block()
    return builder.nodes


def _extract_hints(attributes: str) -> frozenset[str]:
    hints = set()
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            words = _WORD_PATTERN.findall(
                _IGNORED_CLASS_PATTERN.sub("", value.strip("\"'"))
            )
            hints.update(_HINT_BY_WORD.get(word.lower()) for word in words)
        elif (
            name == "hidden" or name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            hints.add("hidden")
    return frozenset(hints - {None})


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node(-1, 0, "html")]
        self._open, self._open_tags = [0], Counter()
        self._parts: list[str] = []
        self._link_chars, self._in_link = 0, False
        self._unread, self._unread_depth = "", 0

    def start_tag(self, tag: str, attributes: str) -> None:
        if self._unread_depth:
            self._unread_depth += tag == self._unread
        elif tag in _IGNORED_TAGS:
            self._unread, self._unread_depth = tag, 1
        elif tag in _VOID_TAGS:
            self._parts.append(" " if tag in ("br", "hr") else "")
        elif tag not in _PAGE_TAGS:
            hints = _extract_hints(attributes) if attributes else frozenset()
            # Inline elements stay in the enclosing block unless they have a non-article hint.
            if tag in _BLOCK_TAG_SET or hints - {"article"}:
                self._start_element(tag, hints)
            self._in_link |= tag == "a"

    def end_tag(self, tag: str) -> None:
        if self._unread_depth:
            self._unread_depth -= tag == self._unread
            return
        if tag in _BLOCK_TAG_SET or self._open_tags[tag]:
            self.end_block()
        if self._open_tags[tag]:
            while self._close_element() != tag:
                pass
        self._in_link &= tag != "a" and tag not in ("li", "p", "td", "div", "nav")

    def add_text(self, text: str) -> None:
        if text and not self._unread_depth:
            if "&" in text:
                text = unescape(
                    _OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
                )
            self._parts.append(text)
            self._link_chars += len(text) * self._in_link

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            block = Node(self._open[-1], len(self._open), TEXT_TAG, text=text)
            block.link_chars = min(self._link_chars, len(text))
            self.nodes.append(block)
        self._parts, self._link_chars = [], 0

    def _start_element(self, tag: str, hints: frozenset[str]) -> None:
        self.end_block()
        while tag in _IMPLICITLY_CLOSED_BY.get(self.nodes[self._open[-1]].tag, ()):
            self._close_element()
        self.nodes.append(Node(self._open[-1], len(self._open), tag, hints))
        self._open.append(len(self.nodes) - 1)
        self._open_tags[tag] += 1

    def _close_element(self) -> str:
        tag = self.nodes[self._open.pop()].tag
        self._open_tags[tag] -= 1
        return tag
