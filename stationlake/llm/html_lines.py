"""Parse HTML pages into text lines and classify each line from its markup."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

PROSE = "prose"
FURNITURE = "furniture"
UNMARKED = "unmarked"

# Standard HTML tags and ARIA roles, grouped by how they affect text extraction.
_PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd td th figcaption".split()
)
_BOILERPLATE_TAGS = frozenset("nav aside footer form menu dialog".split())
_BLOCK_TAGS = _PROSE_TAGS.union(
    _BOILERPLATE_TAGS,
    "html body main article section header div ul ol dl table tr caption figure address".split(),
    "details summary fieldset center br hr".split(),
)
_INVISIBLE_TAGS = frozenset(
    "title script style noscript template svg iframe object button select textarea".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CLOSED_BY_SIBLING = frozenset("li dt dd td th".split())
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search dialog".split()
)

# Class and ID names that commonly identify boilerplate around an article.
_BOILERPLATE_NAME = re.compile(
    r"(?:^|\s)(?:(?:site|page|main|top|left|right|user|reader)[-_])?"
    r"(?:ad|advert|advertisement|banner|breadcrumb|comment|consent|cookie|footer|menu|nav|navbar"
    r"|navigation|newsletter|notice|popup|promo|related|share|sidebar|social|sponsored)"
    r"s?(?:$|[\s_-])",
    re.IGNORECASE,
)
_CONTROL_WHITESPACE = re.compile(r"[\t\n\x0b\f\r]")
_SPACES = re.compile("  +")
# Python rejects integers with thousands of digits, and no valid code point is that long.
_OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{99,};?")


def page_lines(html: Column | str, trust_markup: bool = True) -> Column:
    """Extract a page's visible blocks in document order, as structs of ``text`` and ``zone``.

    Character references are decoded, whitespace is collapsed and empty blocks are dropped. Null
    HTML yields an empty array.

    The zone is ``PROSE`` for paragraphs, headings and list items inside an element marked as the
    article, ``FURNITURE`` for text marked as boilerplate or outside a marked article, and
    ``UNMARKED`` otherwise. If ``trust_markup`` is false, every line is ``UNMARKED``.
    """

    def parse_batch(pages: pa.Array) -> pa.Array:
        lines_type = pa.list_(pa.struct({"text": pa.string(), "zone": pa.string()}))
        parsed_pages = (
            parse_page_lines(page.as_py() or "", trust_markup) for page in pages
        )
        return pa.array(parsed_pages, lines_type, size=len(pages))

    return arrow_udf(parse_batch, "array<struct<text: string, zone: string>>")(html)


def parse_page_lines(html: str, trust_markup: bool = True) -> list[tuple[str, str]]:
    """Parse a single page into ``(text, zone)`` tuples. See ``page_lines`` for details."""
    parser = _LineParser()
    # Flush with a trailing space, since close() would emit an unterminated comment or tag as text.
    parser.feed(_OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html) + " ")
    parser.end_line()
    has_article = any(
        element.article and not element.furniture for _, element in parser.lines
    )

    def classify_zone(element: _OpenElement) -> str:
        if element.furniture or (has_article and not element.article):
            return FURNITURE
        return PROSE if element.article and element.block in _PROSE_TAGS else UNMARKED

    return [
        (text, classify_zone(element) if trust_markup else UNMARKED)
        for text, element in parser.lines
    ]


class _OpenElement(NamedTuple):
    """An open element's tag, nearest block-level tag, and flags set by it or its ancestors."""

    tag: str = ""
    block: str = ""
    article: bool = False
    furniture: bool = False
    unseen: bool = False


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines: list[tuple[str, _OpenElement]] = []
        self._open = [_OpenElement()]
        self._open_counts: Counter[str] = Counter()
        self._pending: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and self._open[-1].tag not in _INVISIBLE_TAGS:
            self.end_line()
            block = self._open[-1].block
            if (block == "p" and tag != "br") or {block, tag} <= _CLOSED_BY_SIBLING:
                self.handle_endtag(block)
        if tag not in _VOID_TAGS:
            self._open.append(self._enter(tag, dict(attrs)))
            self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_counts[tag]:
            closed_tag = self._open[-1].tag
            if closed_tag in _BLOCK_TAGS and not self._open[-1].unseen:
                self.end_line()
            self._open.pop()
            self._open_counts[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pending.append(data)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def _enter(self, tag: str, attrs: dict[str, str | None]) -> _OpenElement:
        parent, role = self._open[-1], attrs.get("role")
        is_boilerplate = tag in _BOILERPLATE_TAGS or (
            tag == "header" and not parent.article
        )
        if role or (
            ("class" in attrs or "id" in attrs) and tag not in ("html", "body", "main")
        ):
            class_and_id = f"{attrs.get('class') or ''} {attrs.get('id') or ''}"
            is_boilerplate |= role in _BOILERPLATE_ROLES or bool(
                _BOILERPLATE_NAME.search(class_and_id)
            )
        is_block = tag in _BLOCK_TAGS
        is_hidden = (
            tag in _INVISIBLE_TAGS
            or "hidden" in attrs
            or (is_boilerplate and not is_block)
        )
        return _OpenElement(
            tag,
            tag if is_block else parent.block,
            parent.article or tag in ("article", "main") or role == "main",
            parent.furniture or is_boilerplate,
            parent.unseen or is_hidden,
        )

    def end_line(self) -> None:
        if self._pending:
            text = _SPACES.sub(
                " ", _CONTROL_WHITESPACE.sub(" ", "".join(self._pending))
            ).strip()
            self._pending.clear()
            if text:
                self.lines.append((text, self._open[-1]))
