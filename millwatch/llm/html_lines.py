"""Convert HTML to lines: one per text block, with blank lines in place of layout markup and boilerplate."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Tags grouped by layout role. Containers and other block elements end a line; all other elements are inline.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CONTAINER_TAGS = {
    "article",
    "aside",
    "body",
    "center",
    "div",
    "footer",
    "form",
    "header",
    "main",
    "nav",
    "td",
}
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | {
        "address",
        "blockquote",
        "caption",
        "dd",
        "details",
        "dialog",
        "dl",
        "dt",
        "fieldset",
    }
)
BLOCK_TAGS |= {
    "figcaption",
    "figure",
    "hgroup",
    "hr",
    "li",
    "menu",
    "ol",
    "p",
    "pre",
    "section",
    "summary",
    "table",
}
BLOCK_TAGS |= {"th", "tr", "ul"}
VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
SIBLING_CLOSED_TAGS = {"dd", "dt", "li", "td", "th"}

# Boilerplate is detected by tag name, ARIA role, or a keyword in the class or id.
BOILERPLATE_TAGS = {
    "aside",
    "audio",
    "button",
    "canvas",
    "dialog",
    "footer",
    "form",
    "iframe",
    "menu",
    "nav",
    "noscript",
}
BOILERPLATE_TAGS |= {"object", "select", "svg", "template", "video"}
BOILERPLATE_ROLES = {
    "alert",
    "alertdialog",
    "banner",
    "complementary",
    "contentinfo",
    "dialog",
    "navigation",
    "search",
}
BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(ad|advert[a-z]*|banner|breadcrumb|comment|consent|cookie|copyright|disclaimer|foot|footer|gdpr"
    r"|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|replies|reply|share"
    r"|sharing|side|sidebar|signup|social|sponsor|sponsored|subscribe|toolbar|topbar|widget)s?(?![a-z])"
)

# Class names such as `has-sidebar` or `tag-cookies` describe an element's content and do not indicate boilerplate.
DESCRIPTIVE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(category|has|no|tag|with|without)[-_]\S*"
)

# A higher priority is a stronger signal that the element holds the main content.
CONTENT_TAG_PRIORITY = {"main": 1, "article": 2}

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(script|style|textarea|title)(?=[\s>])(?![^>]*+(?<=/)>).*?(?:</\1[^>]*+>?|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_CAMEL_CASE_BOUNDARY_PATTERN = re.compile(r"(?<=[a-z])(?=[A-Z])")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


class Line(NamedTuple):
    """A line of extracted text.

    `length` is the text length, or 0 for a link-heavy line. `mark` is the highest `CONTENT_TAG_PRIORITY` among the
    enclosing elements.
    """

    text: str
    length: int
    mark: int


BLANK_LINE = Line("", 0, 0)


@dataclass(slots=True)
class _Element:
    name: str
    is_furniture: bool = False
    is_link: bool = False
    mark: int = 0
    has_blocks: bool = False


def strip_markup(page: str, gap_lines: int, exempt_tags: set[str]) -> list[Line]:
    """Strip the markup from a page and return its lines in order.

    Outside an article, a container of blocks is padded with `gap_lines` blank lines on each side. Elements in
    `exempt_tags` are never treated as boilerplate, regardless of nesting. Unclosed elements end with their parent, and
    unmatched end tags are ignored. Runs in linear time on any input.
    """
    stripper = _MarkupStripper(gap_lines, exempt_tags)
    position = 0
    for markup in _MARKUP_PATTERN.finditer(page):
        stripper.add_text(page[position : markup.start()])
        position, (_, closing, name, attributes) = markup.end(), markup.groups()
        if closing:
            stripper.close(name.lower())
        elif name:
            stripper.open(name.lower(), attributes)
    stripper.add_text(page[position:])
    stripper.end_line()
    return stripper.lines


class _MarkupStripper:
    def __init__(self, gap_lines: int, exempt_tags: set[str]):
        self.lines: list[Line] = []
        self._gap = [BLANK_LINE] * gap_lines
        self._spared = exempt_tags
        self._open = [_Element("")]
        self._blocks = self._open.copy()
        self._open_counts = Counter()
        self._pieces = []
        self._link_chars = 0
        self._after_heading = False

    def add_text(self, text: str) -> None:
        if text and not self._open[-1].is_furniture:
            self._pieces.append(
                html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub("�", text))
                if "&" in text
                else text
            )
            if self._open[-1].is_link:
                self._link_chars += len(self._pieces[-1].strip())

    def open(self, name: str, attributes: str) -> None:
        if name in BLOCK_TAGS:
            self.close("p")
            if (
                name in SIBLING_CLOSED_TAGS
                and self._blocks[-1].name in SIBLING_CLOSED_TAGS
            ):
                self.close(self._blocks[-1].name)
            if not self._blocks[-1].has_blocks:
                self._blocks[-1].has_blocks = True
                self._add_gap(self._blocks[-1])
        if name == "br":
            self.add_text(" ")
        if name in VOID_TAGS or (attributes.endswith("/") and name != "a"):
            return
        parent = self._open[-1]
        is_boilerplate = parent.is_furniture or _is_boilerplate(
            name, attributes, parent.mark
        )
        is_link = parent.is_link or name == "a"
        priority = max(parent.mark, CONTENT_TAG_PRIORITY.get(name, 0))
        self._open.append(
            _Element(
                name, is_boilerplate and name not in self._spared, is_link, priority
            )
        )
        self._open_counts[name] += 1
        if name in BLOCK_TAGS:
            self._blocks.append(self._open[-1])

    def close(self, name: str) -> None:
        if name in BLOCK_TAGS:
            self.end_line()
        remaining = self._open_counts[name] - 1
        while self._open_counts[name] > remaining >= 0:
            element = self._open.pop()
            self._open_counts[element.name] -= 1
            if element is self._blocks[-1]:
                self.end_line()
                self._add_gap(self._blocks.pop())

    def end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            block = self._blocks[-1]
            self._after_heading = block.name in HEADING_TAGS
            is_menu = (
                2 * self._link_chars > len(text)
                and not self._after_heading
                and block.mark < CONTENT_TAG_PRIORITY["article"]
            )
            self.lines.append(Line(text, 0 if is_menu else len(text), block.mark))
        self._pieces, self._link_chars = [], 0

    def _add_gap(self, block: _Element) -> None:
        """Add blank lines at a container boundary, unless that would split an article or detach a heading."""
        if (
            block.name in CONTAINER_TAGS
            and block.mark < CONTENT_TAG_PRIORITY["article"]
            and not self._after_heading
        ):
            self.lines += (
                [BLANK_LINE]
                if block.is_furniture
                else self._gap if block.has_blocks else []
            )


def _is_boilerplate(name: str, attributes: str, parent_priority: int) -> bool:
    """Return whether an element is boilerplate. Headers in the main content are kept because they hold the title."""
    if name in BOILERPLATE_TAGS or (name == "header" and not parent_priority):
        return True
    if not attributes or name in ("html", "body"):
        return False
    parsed_attrs = {
        key.lower(): "".join(value)
        for key, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if "hidden" in parsed_attrs or "display:none" in parsed_attrs.get(
        "style", ""
    ).replace(" ", ""):
        return True
    element_id = "" if name in HEADING_TAGS else parsed_attrs.get("id", "")
    names = DESCRIPTIVE_NAME_PATTERN.sub(
        "",
        _CAMEL_CASE_BOUNDARY_PATTERN.sub(
            "-", f"{parsed_attrs.get('class', '')} {element_id}"
        ).lower(),
    )
    is_page_header = "header" in names and not parent_priority
    return (
        is_page_header
        or parsed_attrs.get("role") in BOILERPLATE_ROLES
        or bool(BOILERPLATE_NAME_PATTERN.search(names))
    )
