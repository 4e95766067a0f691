"""Parse HTML into the text lines a browser would render, using ``html.parser`` events."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that contain prose, as opposed to layout containers.
PROSE_TAGS = HEADING_TAGS | set(
    "p pre blockquote ul ol li dl dt dd caption figcaption summary".split()
)

# Elements that start a new line.
_BLOCK_TAGS = PROSE_TAGS | set(
    "address article aside body br center details dialog div fieldset figure footer form header "
    "hgroup hr html main menu nav section table tbody td tfoot th thead tr".split()
)

# Elements with no content or end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements whose content is not rendered as page text.
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Boilerplate markers: tag names, ARIA roles, and keywords in a class or id.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search toolbar".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies copyright disclaimer footer gdpr header masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)

# Class names such as "has-sidebar" or "tag-social" are modifiers and do not indicate boilerplate.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# A character reference with too many digits for Python to parse. Like "&#0", it decodes to U+FFFD.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,}")


@dataclass(eq=False, slots=True)
class Block:
    """A block-level element spanning the lines from ``first`` to ``last`` (exclusive)."""

    tag: str
    style: str
    parent: "Block | None"
    is_furniture: bool
    first: int
    last: int = 0


@dataclass(slots=True)
class Line:
    """The text between two line breaks, with the number of tags since the previous line."""

    text: str
    n_tags: int
    n_link_chars: int
    block: Block


def parse_html_lines(html: str) -> tuple[list[Line], list[Block]]:
    """Parse a page into its non-empty lines and its blocks, with parents before their children.

    Tolerates missing or unmatched end tags and input truncated at any point.
    """
    parser = _LineParser()
    # Browsers treat marked sections as comments, whereas the parser rejects unknown ones.
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("&#0", html).replace("<![", "<!-["))
    parser.finish()
    return parser.lines, parser.blocks


def split_identifier(name: str) -> set[str]:
    """Split a class name or id into a set of lowercase words."""
    return {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}


@dataclass(slots=True)
class _OpenElement:
    """An element that has not been closed yet, with the state inherited from its ancestors."""

    tag: str
    block: Block
    is_unseen: bool = False
    is_link: bool = False


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks = [Block("", "", None, False, 0)]
        self._open = [_OpenElement("", self.blocks[0])]
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._n_tags = self._n_link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            tags_to_close = (
                () if tag == "br" else {"p", *_IMPLIED_END_TAGS.get(tag, ())}
            )
            while self._open[-1].block.tag in tags_to_close:
                self._close(self._open[-1].block.tag)
        self._n_tags += 1
        if tag in _VOID_TAGS:
            return
        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        block = parent.block
        is_boilerplate = _is_boilerplate(tag, attributes)
        is_hidden = parent.is_unseen or tag in _IGNORED_TAGS or _is_hidden(attributes)
        if tag in _BLOCK_TAGS or is_boilerplate and block.tag not in PROSE_TAGS:
            self._end_line()
            block = Block(
                tag, attributes.get("class", ""), block, is_boilerplate, len(self.lines)
            )
            self.blocks.append(block)
        is_link = parent.is_link or tag == "a" and "href" in attributes
        self._open.append(_OpenElement(tag, block, is_hidden, is_link))
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._n_open[tag]:
            self._close(tag)
        elif tag in ("br", "p"):
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._parts.append(data)
            if self._open[-1].is_link:
                self._n_link_chars += len(" ".join(data.split()))

    def finish(self) -> None:
        """Flush buffered text and close all elements, discarding any truncated tag or comment."""
        if not self.rawdata.startswith("<"):
            self.handle_data(unescape(self.rawdata))
        self._close("")

    def _close(self, tag: str) -> None:
        """Close the innermost ``tag`` and any elements still open inside it."""
        while True:
            element = self._open[-1]
            if len(self._open) == 1 or element.block is not self._open[-2].block:
                self._end_line()
                element.block.last = len(self.lines)
            self._n_open[self._open.pop().tag] -= 1
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                Line(text, self._n_tags, self._n_link_chars, self._open[-1].block)
            )
            self._n_tags = 0
        self._parts, self._n_link_chars = [], 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _is_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    if (
        tag in _BOILERPLATE_TAGS
        or attributes.get("role", "").lower() in _BOILERPLATE_ROLES
    ):
        return True
    if tag in ("html", "body", "main"):
        return False
    # Ignore heading ids, which are usually generated from the heading text.
    names = f"{attributes.get('class', '')} {'' if tag in HEADING_TAGS else attributes.get('id', '')}"
    for name in names.split():
        words = split_identifier(name)
        if words & _BOILERPLATE_WORDS and not words & _MODIFIER_WORDS:
            return True
    return False
