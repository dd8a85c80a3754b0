"""A DOM tree built with the standard library's HTML parser. Avoids recursion to support any nesting depth."""

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

TEXT_TAG = "#text"

# Element categories from the HTML standard.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCK_TAGS = HEADING_TAGS | set(
    "p pre blockquote address li dt dd caption figcaption summary td th".split()
)
GROUP_TAGS = set("ul ol dl table thead tbody tfoot tr figure hgroup details".split())
CONTAINER_TAGS = set(
    "body div main article section header footer nav aside form fieldset center menu dialog".split()
)
BLOCK_TAGS = TEXT_BLOCK_TAGS | GROUP_TAGS | CONTAINER_TAGS | {"hr"}

# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_UNCLOSED_MARKUP_PATTERN = re.compile(r"<!--|<[a-zA-Z/!?][^>]*\Z")


@dataclass(slots=True, eq=False)
class Node:
    """An element or text node, with aggregate statistics for its subtree."""

    tag: str
    parent: "Node | None" = None
    attributes: dict = field(default_factory=dict)
    text: str = ""
    children: list["Node"] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    is_doubted: bool = False
    weight: float = 1.0
    density: float = 0.0
    density_sum: float = 0.0

    def walk(
        self, predicate: Callable[["Node"], bool] | None = None
    ) -> Iterator["Node"]:
        """Yield this node and its descendants in document order, skipping subtrees rejected by ``predicate``."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(filter(predicate, reversed(node.children)))

    def path(self) -> Iterator["Node"]:
        """Yield this node and its ancestors up to the body."""
        node: Node | None = self
        while node:
            yield node
            node = node.parent


def parse(html: str) -> Node:
    """Parse an HTML page and return its body node.

    Character references are decoded, omitted end tags are inferred and unmatched end tags are ignored.
    As in browsers, an unterminated tag or comment consumes the rest of the page.
    """
    builder = _TreeBuilder()
    builder.feed(html)
    # close() would emit unterminated markup as text and rescan the remaining input from every "<".
    if not _UNCLOSED_MARKUP_PATTERN.match(builder.rawdata):
        builder.close()
    return builder.body


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.body = self._current = Node("body")
        self._open: Counter[str] = Counter()
        self._open_blocks = ["body"]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag == "a":
            self.handle_endtag("a")
        while tag in BLOCK_TAGS and self._open_blocks[-1] in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self.handle_endtag(self._open_blocks[-1])
        node = Node(tag, self._current, dict(attrs))
        self._current.children.append(node)
        if tag not in VOID_TAGS:
            self._current = node
            self._open[tag] += 1
            if tag in BLOCK_TAGS:
                self._open_blocks.append(tag)

    def handle_endtag(self, tag: str) -> None:
        while self._open.get(tag):
            closed_tag, self._current = self._current.tag, self._current.parent
            self._open[closed_tag] -= 1
            if closed_tag in BLOCK_TAGS:
                self._open_blocks.pop()
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if self._current.tag not in ("script", "style"):
            self._current.children.append(Node(TEXT_TAG, self._current, text=data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...]>`` as a comment, as browsers do. The base class raises an error on unknown keywords."""
        return self.parse_bogus_comment(i, report)
