"""Parse HTML into text blocks, each associated with its containing element."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose content is never rendered as body text.
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Modifier classes such as `has-sidebar` or `tag-cookies` describe an element but do not identify its role.
_QUALIFIER = re.compile(r"(?<![a-z])(?:category|has|no|tag|with|without)[-_]\S*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Element:
    """A block-level element. `names` holds the tokens of its class, id and role; element 0 is the document root."""

    parent: int
    tag: str
    classes: str = ""
    names: frozenset[str] = frozenset()


@dataclass
class Block:
    """The text between two block boundaries, with the number of characters inside links."""

    element: int
    text: str
    link_chars: int


def _tokenize_attributes(attributes: dict[str, str]) -> frozenset[str]:
    attr_text = " ".join(
        value for name, value in attributes.items() if name in ("class", "id", "role")
    )
    return frozenset(
        map(str.lower, _NAME_PART.findall(_QUALIFIER.sub("", attr_text)))
        if attr_text
        else ()
    )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element(0, "body")]
        self.blocks: list[Block] = []
        # Stack of open tags: (tag name, nearest block element index, whether to skip text, whether inside a link).
        self._open = [("body", 0, False, False)]
        self._open_counts: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "hr" or tag == "br" and self._after_break:
            self.end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        if tag in VOID_TAGS or tag in _DOCUMENT_TAGS:
            return
        if tag in BLOCK_TAGS:
            self.end_block()
            while (
                open_tag := self.elements[self._open[-1][1]].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        attributes = {name: value or "" for name, value in attrs}
        _, element_index, skip_text, in_link = self._open[-1]
        if tag in BLOCK_TAGS:
            self.elements.append(
                Element(
                    element_index,
                    tag,
                    attributes.get("class", ""),
                    _tokenize_attributes(attributes),
                )
            )
            element_index = len(self.elements) - 1
        is_hidden = (
            "hidden" in attributes
            or "style" in attributes
            and bool(_HIDDEN_STYLE.search(attributes["style"]))
        )
        self._open.append(
            (
                tag,
                element_index,
                skip_text or is_hidden or tag in NON_CONTENT_TAGS,
                in_link or "href" in attributes,
            )
        )
        self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_counts[tag]:
            return
        if (
            tag not in BLOCK_TAGS
            and tag not in NON_CONTENT_TAGS
            and self._open[-1][0] in BLOCK_TAGS
        ):
            return
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1][0] in BLOCK_TAGS:
                self.end_block()
            closed_tag = self._open.pop()[0]
            self._open_counts[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        _, _, skip_text, in_link = self._open[-1]
        if not skip_text:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if in_link else 0
            self._after_break = self._after_break and data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat `<![...>` as a comment, as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                Block(self._open[-1][1], text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars, self._after_break = [], 0, False


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return a page's block elements, parents first, and its visible text blocks in document order.

    Character references are decoded and whitespace is collapsed. A single `<br>` becomes a space; two in a row end
    the block. Missing and unmatched end tags are tolerated.
    """
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks
