"""Extract the visible text lines of a web page, each with its enclosing block element."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Tag categories, based on the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template"
    " textarea title video".split()
)
_PROSE_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
_CONTAINER_TAGS = frozenset(
    "address article aside body center details dialog div fieldset footer form header hgroup html"
    " main menu nav section summary table tbody td tfoot th thead tr".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass
class Block:
    """A block element. Blocks are indexed in document order, so its descendants come next."""

    tag: str
    parent: int
    # Lowercase tokens from the class, id, role and itemprop attributes.
    names: frozenset[str] = frozenset()

    @property
    def is_prose(self) -> bool:
        return self.tag in _PROSE_TAGS


@dataclass
class Line:
    text: str
    block: int
    # Whether most of the text is inside links.
    is_links: bool


@dataclass
class Page:
    title: str = ""
    blocks: list[Block] = field(default_factory=lambda: [Block("html", 0)])
    lines: list[Line] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse HTML, tolerating malformed input. Lines are split at block tags and line breaks."""
    parser = _Parser()
    parser.feed(html)
    parser.close()
    parser.end_line()
    return parser.page


@dataclass
class _OpenElement:
    tag: str
    block: int
    is_block: bool
    hidden: bool
    in_link: bool


class _Parser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.page = Page()
        self._stack = [_OpenElement("", 0, True, False, False)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not self._stack[-1].hidden:
                self.end_line()
            return
        is_block = tag in _PROSE_TAGS or tag in _CONTAINER_TAGS or "-" in tag
        if is_block and not any(
            self._open_tags[name] for name in ("noscript", "template", "svg")
        ):
            tags_to_close = _IMPLIED_END_TAGS.get(tag, set()) | {"p"}
            while (
                innermost_tag := self.page.blocks[self._stack[-1].block].tag
            ) in tags_to_close:
                self.handle_endtag(innermost_tag)

        parent = self._stack[-1]
        attr_map = {name: value or "" for name, value in attrs}
        hidden = (
            parent.hidden
            or tag in _INVISIBLE_TAGS
            or (bool(attr_map) and _is_hidden(attr_map))
        )
        block_index = parent.block
        if is_block:
            if not parent.hidden:
                self.end_line()
            block_index = len(self.page.blocks)
            self.page.blocks.append(
                Block(tag, parent.block, _attribute_tokens(attr_map))
            )
        in_link = parent.in_link or (tag == "a" and "href" in attr_map)
        self._stack.append(_OpenElement(tag, block_index, is_block, hidden, in_link))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if (
            tag in ("p", "br")
            and not self._open_tags[tag]
            and not self._stack[-1].hidden
        ):
            self.end_line()
        while self._open_tags[tag]:
            if self._stack[-1].is_block and not self._stack[-1].hidden:
                self.end_line()
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if not element.hidden:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if element.in_link else 0
        elif element.tag == "title" and not self._open_tags["svg"]:
            self.page.title += data

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        # Treat `<![...>` as a comment, as browsers do. Some HTMLParser versions raise an error.
        return self.parse_bogus_comment(start, report)

    def end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            is_mostly_links = 2 * self._link_chars > len(text)
            self.page.lines.append(Line(text, self._stack[-1].block, is_mostly_links))
        self._parts, self._link_chars = [], 0


def _is_hidden(attr_map: dict[str, str]) -> bool:
    return "hidden" in attr_map or bool(_HIDING_STYLE.search(attr_map.get("style", "")))


def _attribute_tokens(attr_map: dict[str, str]) -> frozenset[str]:
    attr_text = " ".join(
        attr_map.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    return frozenset(token.lower() for token in _NAME_PART.findall(attr_text))
