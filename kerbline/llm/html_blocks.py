"""Parse an HTML page into blocks of visible text, each with its position in the element tree."""

import re
from dataclasses import dataclass
from html.parser import HTMLParser

# Tags grouped by how they affect text flow.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist iframe noembed noframes noscript object script select style svg template textarea title "
    "video".split()
)

# Maps a start tag to the tags it implicitly closes and the scope boundaries that stop the search for them.
IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """A node in the element tree. `holder` is the index of its nearest block-level ancestor-or-self."""

    number: int
    tag: str
    names: str = ""
    parent: int = 0
    holder: int = 0
    depth: int = 0
    unseen: bool = False
    linked: bool = False


@dataclass(frozen=True, slots=True)
class Block:
    """A run of text between block-level tags or line breaks, with the index of its enclosing element."""

    text: str
    link_share: float
    ends_with_link: bool
    element: int


class Page(HTMLParser):
    """A parsed page's `title`, `elements` and `blocks`, in document order. Malformed HTML is repaired, never rejected."""

    def __init__(self, html: str):
        super().__init__()
        self.title = ""
        self.elements = [Element(0, "html")]
        self.blocks: list[Block] = []
        self._open = [self.elements[0]]
        self._open_by_tag: dict[str, list[int]] = {}
        self._parts: list[tuple[str, Element]] = []
        self.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff")))
        self.close()
        self._end_block()

    def holders(self) -> list[Element]:
        """Return the enclosing block-level element of each block."""
        return [
            self.elements[self.elements[block.element].holder] for block in self.blocks
        ]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in BLOCK_TAGS
        if tag in IMPLIED_END_TAGS:
            self._close(*IMPLIED_END_TAGS[tag])
        if is_block and self.elements[self._open[-1].holder].tag == "p":
            self._close(
                ("p",), tuple(NON_RENDERED_TAGS) if self._open[-1].unseen else ()
            )
        parent = self._open[-1]
        if (is_block or tag in ("br", "hr")) and not parent.unseen:
            self._end_block()
        if tag in VOID_TAGS or tag in ("html", "head"):
            return

        attributes = dict(attrs)
        index = len(self.elements)
        is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
        is_hidden |= bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
        element = Element(
            index,
            tag,
            names=" ".join(
                attributes[key]
                for key in ("id", "class", "role", "itemprop")
                if attributes.get(key)
            ),
            parent=parent.number,
            holder=index if is_block else parent.holder,
            depth=parent.depth + 1,
            unseen=parent.unseen or is_hidden or tag in NON_RENDERED_TAGS,
            linked=parent.linked or (tag == "a" and "href" in attributes),
        )
        self.elements.append(element)
        self._open_by_tag.setdefault(tag, []).append(len(self._open))
        self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        in_current_block = (
            self._innermost((tag,)) > self.elements[self._open[-1].holder].depth
        )
        if in_current_block or tag in BLOCK_TAGS or tag in NON_RENDERED_TAGS:
            self._close((tag,))
        # Browsers insert a line break at `</p>` and `</br>` even without a matching start tag.
        if tag in ("p", "br") and not self._open[-1].unseen:
            self._end_block()

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.tag == "title":
            self.title = self.title or " ".join(data.split())
        elif not element.unseen:
            self._parts.append((data, element))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` like a comment, as browsers do; some versions of the parser raise an error instead."""
        return self.parse_bogus_comment(i, report)

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            (depths[-1] for tag in tags if (depths := self._open_by_tag.get(tag))),
            default=0,
        )

    def _close(
        self, tags: tuple[str, ...], boundary_tags: tuple[str, ...] = ()
    ) -> None:
        """Close the innermost open element matching `tags` and its descendants, without crossing `boundary_tags`."""
        depth = self._innermost(tags)
        if depth > self._innermost(boundary_tags):
            while len(self._open) > depth:
                element = self._open.pop()
                self._open_by_tag[element.tag].pop()
                if element.tag in BLOCK_TAGS and not element.unseen:
                    self._end_block()

    def _end_block(self) -> None:
        parts, self._parts = self._parts, []
        if text := " ".join("".join(data for data, _ in parts).split()):
            sizes = [
                (size, element)
                for data, element in parts
                if (size := len(data.strip()))
            ]
            link_chars = sum(size for size, element in sizes if element.linked)
            first = sizes[0][1]
            container_index = (
                first.number
                if all(element is first for _, element in sizes)
                else first.holder
            )
            self.blocks.append(
                Block(
                    text,
                    link_chars / sum(size for size, _ in sizes),
                    sizes[-1][1].linked,
                    container_index,
                )
            )
