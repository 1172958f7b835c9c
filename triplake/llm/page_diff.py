"""Extract a page's article by diffing it against a neighbouring page from the same site.

Lines that appear in both pages in the same order are treated as the site template and removed.
Markup heuristics handle what the diff cannot: they remove boilerplate that varies between pages,
such as adverts and comments, and retain article paragraphs that also appear in the neighbour.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from triplake.llm.html_lines import Block, Line, Page

# HTML tags and class, id and role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alertdialog banner breadcrumb"
    " breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog footer"
    " gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo"
    " related replies share sharing sidebar social sponsor sponsored subscribe".split()
)
# Qualifiers showing that a keyword does not describe the block itself: "has-sidebar", "tag-social".
_QUALIFIERS = frozenset("category has no tag with without".split())
_CONTENT_NAMES = frozenset("article entry post story".split())


def common_lines(left: Sequence[str], right: Sequence[str]) -> set[int]:
    """Return the indices in `left` of a longest common subsequence (LCS) of two lists of lines."""
    line_ids = {line: line_id for line_id, line in enumerate(set(left) & set(right))}
    left_indices = [idx for idx, line in enumerate(left) if line in line_ids]
    a = np.array([line_ids[left[idx]] for idx in left_indices])
    b = np.array([line_ids[line] for line in right if line in line_ids])
    return {left_indices[idx] for idx in _align(a, b, 0)}


def _align(a: np.ndarray, b: np.ndarray, offset: int) -> Iterator[int]:
    """Yield the LCS indices in `a`, plus `offset`, using Hirschberg's linear-space algorithm."""
    if np.array_equal(a, b[: len(a)]):
        yield from range(offset, offset + len(a))
    elif len(a) == 1:
        yield from [offset] * (a[0] in b)
    elif len(b):
        mid = len(a) // 2
        lengths = _lcs_lengths(a[:mid], b) + _lcs_lengths(a[mid:][::-1], b[::-1])[::-1]
        yield from _align(a[:mid], b[: lengths.argmax()], offset)
        yield from _align(a[mid:], b[lengths.argmax() :], offset + mid)


def _lcs_lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the length of the longest common subsequence of `a` and each prefix of `b`."""
    row = np.zeros(len(b) + 1, np.int32)
    for line_id in a:
        row[1:] = np.maximum.accumulate(np.where(b == line_id, row[:-1] + 1, row[1:]))
    return row


def _is_article(block: Block) -> bool:
    return block.tag == "article" or {"article", "body"} <= block.names


class Layout:
    """A page's non-boilerplate lines and article blocks, as identified by its markup."""

    def __init__(self, page: Page) -> None:
        self._blocks = page.blocks
        self.titles = [
            page.title,
            *(line.text for line in page.lines if self._tag(line) == "h1"),
        ]
        # The descendants of block i are blocks i + 1 through _last[i], inclusive.
        self._last = list(range(len(page.blocks)))
        for block_idx in reversed(range(len(page.blocks))):
            parent = page.blocks[block_idx].parent
            self._last[parent] = max(self._last[parent], self._last[block_idx])

        # Each block's nearest ancestor (or itself) that is not a paragraph, heading or list.
        self._containers: list[int] = []
        for block_idx, block in enumerate(page.blocks):
            self._containers.append(
                self._containers[block.parent] if block.is_prose else block_idx
            )

        self._mains = [
            idx for idx, block in enumerate(page.blocks) if block.tag == "main"
        ]
        is_boilerplate = self._find_furniture(page.lines)
        self._articles = [
            idx
            for idx, block in enumerate(page.blocks)
            if _is_article(block) and not is_boilerplate[idx]
        ]
        self.lines = [line for line in page.lines if not is_boilerplate[line.block]]

    def shared_with(self, other: "Layout") -> set[int] | None:
        """Return the indices of lines shared with `other`, or None if it is a duplicate page.

        A duplicate has identical lines, or has the same titles and shares this page's longest line.
        It cannot be used to identify the site template.
        """
        shared = common_lines(
            *([line.text for line in page.lines] for page in (self, other))
        )
        indices = range(len(self.lines))
        longest_idx = max(
            indices, key=lambda idx: len(self.lines[idx].text), default=None
        )
        is_identical = len(shared) == len(self.lines) == len(other.lines)
        is_duplicate = is_identical or (
            self.titles == other.titles and longest_idx in shared
        )
        return None if is_duplicate else shared

    def article(self, shared: set[int]) -> list[str]:
        """Extract the article's lines, given the indices of lines shared with a neighbour."""
        candidates = {
            idx: line
            for idx, line in enumerate(self.lines)
            if idx not in shared and not line.is_links
        }
        region = self._region(candidates.values())
        region_lines = {
            idx: line
            for idx, line in candidates.items()
            if self._holds(region, line.block)
        }
        char_counts: Counter[int] = Counter()
        for line in region_lines.values():
            char_counts[self._containers[line.block]] += len(line.text)
        body = max(char_counts, key=char_counts.__getitem__, default=region)
        body_indices = [
            idx
            for idx, line in region_lines.items()
            if self._containers[line.block] == body
        ]
        first, last = min(body_indices, default=0), max(body_indices, default=0)
        if region in self._articles:
            first, last = -1, len(self.lines)
        in_widget = self._widgets(shared, body)
        headline_idx = None
        if not any(self._tag(line) == "h1" for line in region_lines.values()):
            headline_idx = next(
                (idx for idx in candidates if self._tag(candidates[idx]) == "h1"), None
            )

        def is_article_line(idx: int, line: Line) -> bool:
            if idx in region_lines:
                return not in_widget[line.block] or self._tag(line) == "h1"
            block = self._blocks[line.block]
            is_plain_prose = block.is_prose and not block.names and not line.is_links
            in_body_span = (
                self._containers[line.block] in (body, region) and first < idx < last
            )
            return idx == headline_idx or (is_plain_prose and in_body_span)

        return [
            line.text
            for idx, line in enumerate(self.lines)
            if is_article_line(idx, line)
        ]

    def _tag(self, line: Line) -> str:
        return self._blocks[line.block].tag

    def _holds(self, outer: int, inner: int) -> bool:
        return outer <= inner <= self._last[outer]

    def _text_within(self, lines: Iterable[Line]) -> list[int]:
        """Count the characters of `lines` in each block, including its descendants."""
        char_counts = [0] * len(self._blocks)
        for line in lines:
            char_counts[line.block] += len(line.text)
        for block_idx in range(len(char_counts) - 1, 0, -1):
            char_counts[self._blocks[block_idx].parent] += char_counts[block_idx]
        return char_counts

    def _find_furniture(self, lines: list[Line]) -> list[bool]:
        """Flag blocks within boilerplate markup, ignoring markers on the article's wrappers."""
        char_counts = self._text_within(lines)
        headline_chars = self._text_within(
            line for line in lines if self._tag(line) == "h1"
        )
        is_boilerplate, in_content = [False], [False]
        for block_idx, block in enumerate(self._blocks[1:], 1):
            has_boilerplate_name = (
                block.names & _BOILERPLATE_NAMES and not block.names & _QUALIFIERS
            )
            is_header = (
                "header" in block.names | {block.tag} and not in_content[block.parent]
            )
            is_wrapper = (
                block.tag in ("html", "body")
                or any(self._holds(block_idx, main) for main in self._mains[:1])
                or (
                    headline_chars[block_idx]
                    and 2 * char_counts[block_idx] > char_counts[0]
                )
            )
            has_marker = (
                block.tag in _BOILERPLATE_TAGS or has_boilerplate_name or is_header
            )
            is_boilerplate.append(
                is_boilerplate[block.parent] or bool(has_marker and not is_wrapper)
            )
            is_content = (
                block.tag == "main"
                or _is_article(block)
                or block.names & _CONTENT_NAMES
            )
            in_content.append(in_content[block.parent] or bool(is_content))
        return is_boilerplate

    def _region(self, candidates: Iterable[Line]) -> int:
        """Return the index of the main content block.

        Prefers the article or main block with the most candidate text, and falls back to the
        innermost container holding most of that text.
        """
        char_counts = self._text_within(candidates)
        for content_blocks in (self._articles, self._mains):
            largest = max(content_blocks, key=char_counts.__getitem__, default=None)
            if largest is not None and 4 * char_counts[largest] >= char_counts[0]:
                return largest
        majority_blocks = (
            idx
            for idx, count in enumerate(char_counts)
            if 3 * count > 2 * char_counts[0]
        )
        region = self._containers[max(majority_blocks, default=0)]
        # An article may be split across several blocks with identical markup.
        non_empty = [block for block, count in zip(self._blocks, char_counts) if count]
        return (
            self._blocks[region].parent
            if non_empty.count(self._blocks[region]) > 1
            else region
        )

    def _widgets(self, shared: set[int], body: int) -> list[bool]:
        """Flag blocks within a container that starts with a shared line and excludes the body.

        Headings such as "Comments" or "Advertisement" repeat on every page even when the rest of
        the widget varies.
        """
        first_line = [len(self.lines)] * len(self._blocks)
        for line_idx, line in enumerate(self.lines):
            first_line[line.block] = min(first_line[line.block], line_idx)
        for block_idx in range(len(self._blocks) - 1, 0, -1):
            parent = self._blocks[block_idx].parent
            first_line[parent] = min(first_line[parent], first_line[block_idx])
        in_widget = [False]
        for block_idx, block in enumerate(self._blocks[1:], 1):
            is_candidate = block.tag in ("div", "section") and not self._holds(
                block_idx, body
            )
            in_widget.append(
                in_widget[block.parent]
                or (is_candidate and first_line[block_idx] in shared)
            )
        return in_widget
