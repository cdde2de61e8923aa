"""Parse a web page into elements, text blocks and the tokens used to compare pages from the same host.

A token is a hash of a start tag, an end tag or a block's text, combined with its path from the root. Including the
path distinguishes occurrences of the same text or tag in different parts of a page.
"""

import html
import re
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|[!?][^>]*>?"
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?)""",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s="']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_WORD_PATTERN = re.compile(r"\b(?:has|no|with)[-_]\S*|([A-Z]?[a-z]+|[A-Z]+)")

# Inline HTML elements, and void elements (which have no content).
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr picture q s samp"
    " select small source span strike strong sub sup svg time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# The open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

# Tags, and words in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form iframe menu nav noscript object select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination"
    " popup promo related replies search share sidebar social sponsor sponsored subscribe".split()
)


class Element(NamedTuple):
    """A block-level element. ``role`` is the token of its start tag.

    The flags indicate whether this element or an ancestor is boilerplate (``furniture``), a header, an article or
    the main element.
    """

    tag: str
    role: int
    parent: int
    furniture: bool
    header: bool
    article: bool
    main: bool


class Block(NamedTuple):
    element: int
    token: int
    text: str
    linked: int


class Page(NamedTuple):
    """A parsed page. In ``elements``, parents precede their children.

    Unlike ``tokens``, ``blocks`` excludes boilerplate and all header content other than headings.
    """

    elements: list[Element]
    blocks: list[Block]
    tokens: list[int]


def _hash_token(path_hash: int, label: str) -> int:
    return xxh3_64_intdigest(label.encode(errors="replace"), path_hash) >> 2 << 1


def is_text_token(token: int) -> bool:
    """Check for a text token, which is positive and odd. Start tag tokens are even and end tag tokens are negative."""
    return token > 0 and token % 2 == 1


def _classify_element(tag: str, raw_attributes: str) -> tuple[str, bool, bool]:
    """Return an element's name with numeric IDs removed, whether it is boilerplate, and whether it is a header."""
    if not raw_attributes:
        return tag, tag in _BOILERPLATE_TAGS, tag == "header"
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    }
    # Ignore the classes of top-level elements, which describe the whole layout, including any sidebar.
    name_attributes = () if tag in ("html", "body", "main") else ("class", "id", "role")
    identifiers = " ".join(attributes.get(key, "") for key in name_attributes)
    words = [word.lower() for word in _NAME_WORD_PATTERN.findall(identifiers) if word]
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or is_hidden
        or not _BOILERPLATE_WORDS.isdisjoint(words)
    )
    name = re.sub(r"\d{2,}|(?<=[-_])\d", "", next(iter(identifiers.split()), ""))
    return (
        f"{tag}.{name}".rstrip("."),
        is_boilerplate,
        tag == "header" or "header" in words,
    )


class _PageParser:
    """Builds a page using a stack of open elements: (tag, innermost block element index, is boilerplate, is in a link).

    Stack depths are also indexed by tag, so matching an end tag needs no scan and elements can nest to any depth.
    """

    def __init__(self):
        self.page = Page([Element("", 0, 0, False, False, False, False)], [], [0])
        self._open = [("", 0, False, False)]
        self._depths = {"": [0]}
        self._pieces, self._linked = [], 0

    def text(self, raw_text: str) -> None:
        _, element_index, is_boilerplate, in_link = self._open[-1]
        if not is_boilerplate or self.page.elements[element_index].furniture:
            self._pieces.append(html.unescape(raw_text))
            self._linked += len(self._pieces[-1].strip()) if in_link else 0

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag not in _INLINE_TAGS:
            self._end_block()
            tags_to_close = ("p", "head", *_IMPLIED_END_TAGS.get(tag, ()))
            while (
                tag not in _VOID_TAGS
                and (innermost := self.page.elements[self._open[-1][1]].tag)
                in tags_to_close
            ):
                self.end(innermost)
        if (
            tag in _VOID_TAGS
            or raw_attributes.endswith((" /", '"/', "'/"))
            or raw_attributes == "/"
        ):
            return
        _, element_index, in_boilerplate, in_link = self._open[-1]
        name, is_boilerplate, is_header = _classify_element(tag, raw_attributes)
        is_boilerplate = is_boilerplate or (in_boilerplate and tag != "main")
        if tag not in _INLINE_TAGS:
            parent = self.page.elements[element_index]
            landmark_flags = (
                is_header or parent.header,
                tag == "article" or parent.article,
                tag == "main" or parent.main,
            )
            self.page.elements.append(
                Element(
                    tag,
                    _hash_token(parent.role, name),
                    element_index,
                    is_boilerplate,
                    *landmark_flags,
                )
            )
            self.page.tokens.append(self.page.elements[-1].role)
            element_index = len(self.page.elements) - 1
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append((tag, element_index, is_boilerplate, in_link or tag == "a"))

    def end(self, tag: str) -> None:
        """Close the innermost element with this tag and its descendants. Inline end tags never close block elements."""
        if tag not in _INLINE_TAGS:
            self._end_block()
        depths = self._depths.get(tag)
        if not depths or (
            tag in _INLINE_TAGS and self._open[depths[-1]][1] != self._open[-1][1]
        ):
            return
        for _ in range(len(self._open) - depths[-1]):
            closed_tag, element_index, _, _ = self._open.pop()
            self._depths[closed_tag].pop()
            if closed_tag not in _INLINE_TAGS:
                self.page.tokens.append(~self.page.elements[element_index].role)

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            element_index = self._open[-1][1]
            element = self.page.elements[element_index]
            self.page.tokens.append(_hash_token(element.role, text) + 1)
            if not element.furniture and (
                element.tag in HEADING_TAGS or not element.header
            ):
                self.page.blocks.append(
                    Block(
                        element_index,
                        self.page.tokens[-1],
                        text,
                        min(self._linked, len(text)),
                    )
                )
        self._pieces, self._linked = [], 0


def parse_page(source: str) -> Page:
    """Parse any string as HTML. Missing end tags are inferred and unmatched end tags are ignored."""
    parser, position = _PageParser(), 0
    for match in _MARKUP_PATTERN.finditer(source):
        if match.start() > position:
            parser.text(source[position : match.start()])
        position = match.end()
        _, is_end_tag, tag, raw_attributes = match.groups()
        if is_end_tag:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), raw_attributes)
    parser.text(source[position:])
    parser.end("")
    return parser.page
