"""Main text extraction from web pages using composite text density (Sun, Song and Liao, 2011).

1. Compute each node's density as characters per tag, penalized for links and weighted by markup hints.
2. Find the *peak*: the node in the body with the highest sum of child densities.
3. Use the minimum density on the path from the peak to the body as the threshold for sibling subtrees.
4. Within the selected subtrees, drop link lists and suspected boilerplate less dense than the main content.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from dealmill.llm.batches import map_texts
from dealmill.llm.dom import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    TEXT_TAG,
    TEXT_BLOCK_TAGS,
    Node,
    parse,
)
from dealmill.llm.markup_hints import apply_markup_weights

# Elements whose content a browser doesn't render as body text.
_NON_TEXT_TAGS = set(
    "title script style noscript noembed noframes template svg canvas iframe object audio video "
    "button select datalist textarea label".split()
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Fraction of the peak's density sum required to include a subtree otherwise unrelated to the main content.
_COMPETING_DENSITY_RATIO = 0.6


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add each page's main ``text``, extracted from its full ``html``, and the text length ``n_chars``.

    Blocks stay in document order, and whitespace is collapsed to single spaces. Null or empty pages, and
    pages with only links and notices, produce an empty string. Malformed HTML is parsed leniently.
    Ties for the density peak go to the earlier subtree. Duplicate rows are preserved, empty input returns
    no rows, and existing columns with the output names are overwritten. No shuffle is required.
    """
    text = map_texts(
        pages.sparkSession,
        lambda batch: [html_to_main_text(page.as_py()) for page in batch],
        "string",
        "html",
    )
    return pages.withColumn("text", text).withColumn(
        "n_chars", length("text").cast("long")
    )


def html_to_main_text(html: str) -> str:
    body = parse(html)
    for node in body.walk(lambda node: node.children):
        node.children = [
            child
            for child in node.children
            if child.tag == TEXT_TAG or _is_shown(child)
        ]
    preferred_nodes = compute_densities(body)
    peak, threshold = find_density_peak(body)

    content_root = _find_content_root(peak)
    selected = {
        content_root,
        *_find_related_subtrees(
            content_root,
            preferred_nodes.union(peak.walk()),
            threshold,
            _COMPETING_DENSITY_RATIO * peak.density_sum,
        ),
    }
    parts = [
        node
        for node in body.walk(lambda node: node.parent not in selected)
        if node in selected
    ]
    boilerplate = _find_embedded_boilerplate(
        parts, set(peak.path()), _composite_density(content_root, body)
    )
    return " ".join(
        " ".join(_extract_subtree_text(part, boilerplate) for part in parts).split()
    )


def compute_densities(body: Node) -> set[Node]:
    """Set each node's counts, density and sum of child densities. Return the nodes preferred by markup hints."""
    nodes = _count_chars_and_tags(body)
    preferred_nodes = apply_markup_weights(nodes)
    for node in (node for node in reversed(nodes) if node.chars):
        if node.children:
            node.weight = (
                sum(child.weight * child.chars for child in node.children) / node.chars
            )
            node.density_sum = sum(child.density for child in node.children)
        node.density = node.weight * _composite_density(node, body)
    return preferred_nodes


def find_density_peak(body: Node) -> tuple[Node, float]:
    """Return the first node with the highest density sum, and the minimum density on its path to the body."""
    peak = max(body.walk(), key=lambda node: node.density_sum)
    return peak, min(node.density for node in peak.path())


def _is_shown(node: Node) -> bool:
    """Return whether an element is visible, including collapsed sections that expand when opened or searched."""
    is_hidden = (
        node.tag in _NON_TEXT_TAGS
        or node.attributes.get("hidden", "until-found") != "until-found"
    )
    return not is_hidden and not _HIDDEN_STYLE_PATTERN.search(
        node.attributes.get("style") or ""
    )


def _count_chars_and_tags(body: Node) -> list[Node]:
    """Aggregate character and tag counts bottom-up. Inline formatting tags don't affect layout and aren't counted."""
    nodes, link_nodes = list(body.walk()), set()
    for node in nodes:
        if node.parent in link_nodes or (node.tag == "a" and "href" in node.attributes):
            link_nodes.add(node)
    for node in reversed(nodes):
        node.chars = len(node.text.strip())
        node.link_chars, node.tags, node.link_tags = (
            node.chars * (node in link_nodes),
            0,
            0,
        )
        for child in node.children:
            node.chars += child.chars
            node.link_chars += child.link_chars
            node.tags += child.tags + (child.tag in BLOCK_TAGS or child.tag == "a")
            node.link_tags += child.link_tags + (child.tag == "a")
    return nodes


def _composite_density(node: Node, body: Node) -> float:
    if not node.chars:
        return 0.0
    chars = node.chars
    tags = max(node.tags, 1)
    link_chars = max(node.link_chars, 1)
    expected_link_chars = body.link_chars / body.chars * chars
    base = math.log(
        chars / max(chars - node.link_chars, 1) * link_chars
        + expected_link_chars
        + math.e
    )
    return (
        chars
        / tags
        * math.log(chars / link_chars * tags / max(node.link_tags, 1), base)
    )


def _find_content_root(peak: Node) -> Node:
    """Return the root of the main content for a density peak.

    A wrapper resolves to the container that contributes most of its density sum. A paragraph, list or
    section resolves to its enclosing article, falling back to the nearest container.
    """
    while not any(child.tag in TEXT_BLOCK_TAGS for child in peak.children):
        densest = max(peak.children, key=lambda child: child.density, default=None)
        if (
            densest is None
            or densest.is_doubted
            or not _is_container(densest)
            or 2 * densest.density <= peak.density_sum
        ):
            break
        peak = densest
    containers = [
        node
        for node in peak.path()
        if _is_container(node) or _is_single_block_passage(node) or not node.parent
    ]
    return next((node for node in peak.path() if node.tag == "article"), containers[0])


def _find_related_subtrees(
    content_root: Node,
    preferred_nodes: set[Node],
    threshold: float,
    min_density_sum: float,
) -> Iterator[Node]:
    """Yield siblings of the content root and of its ancestors that continue the content or hold its title."""
    lacks_title = all(node.tag != "h1" for node in content_root.walk())

    def is_continuation(node: Node) -> bool:
        subtree = list(node.walk())
        max_density_sum = max(descendant.density_sum for descendant in subtree)
        if content_root.tag != "article":
            if node.parent is content_root.parent and _has_similar_markup(
                node, content_root
            ):
                return True
            # Inside the peak, a title container or a landmark, only divs must pass the prose check.
            is_prose = max(node.density, max_density_sum) >= threshold and not any(
                map(_count_bare_links, subtree)
            )
            if node.parent in preferred_nodes and (node.tag != "div" or is_prose):
                return True
        return node.density >= threshold and max_density_sum >= min_density_sum

    def is_content_title(node: Node) -> bool:
        title_tags = HEADING_TAGS if node.parent is content_root.parent else ("h1",)
        can_wrap_title = node.parent.parent or node.tag == "article"
        is_title = node.tag in title_tags or (
            can_wrap_title and any(child.tag == "h1" for child in node.children)
        )
        return lacks_title and is_title and 2 * node.link_chars < node.chars

    for path_node in (node for node in content_root.path() if node.parent):
        siblings = [
            node
            for node in path_node.parent.children
            if node is path_node or not node.is_doubted
        ]
        yield from filter(is_content_title, siblings[: siblings.index(path_node)])
        yield from (
            node for node in siblings if node is not path_node and is_continuation(node)
        )


def _find_embedded_boilerplate(
    parts: list[Node], peak_path: set[Node], content_density: float
) -> set[Node]:
    """Return low-density or link-only elements in ``parts`` that are suspected boilerplate or link lists.

    A link list has at least two bare links, and at least as many bare links as paragraphs.
    """
    boilerplate = set()
    bare_link_counts = Counter()
    paragraph_counts = Counter()
    for node in reversed(
        [node for part in parts for node in part.walk(lambda node: node.children)]
    ):
        if own_link_count := _count_bare_links(node):
            bare_link_counts[node] += own_link_count
        elif node.tag not in HEADING_TAGS and any(
            child.chars for child in _inline_children(node)
        ):
            paragraph_counts[node] += 1

        is_container = node.tag in CONTAINER_TAGS or node.tag in ("ul", "ol")
        is_link_list = is_container and bare_link_counts[node] >= max(
            2, paragraph_counts[node]
        )
        is_sparse = node.density < content_density and node not in peak_path
        if (is_link_list or node.is_doubted) and (
            is_sparse or node.link_chars == node.chars
        ):
            boilerplate.add(node)
        else:
            bare_link_counts[node.parent] += bare_link_counts[node]
            paragraph_counts[node.parent] += paragraph_counts[node]
    return boilerplate


def _inline_children(node: Node) -> list[Node]:
    """Return a block's inline children, or an empty list if the node isn't a block."""
    return (
        [child for child in node.children if child.tag not in BLOCK_TAGS]
        if node.tag in BLOCK_TAGS
        else []
    )


def _count_bare_links(node: Node) -> int:
    """Count a block's inline links if they make up most of its inline text, otherwise return 0."""
    inline_nodes = _inline_children(node)
    is_mostly_links = 2 * sum(child.link_chars for child in inline_nodes) > sum(
        child.chars for child in inline_nodes
    )
    return (
        sum(child.link_tags + (child.tag == "a") for child in inline_nodes)
        if is_mostly_links
        else 0
    )


def _extract_subtree_text(root: Node, boilerplate: set[Node]) -> str:
    fragments = []
    separator = Node(TEXT_TAG, text=" ")
    stack = [root]
    while stack:
        node = stack.pop()
        fragments.append(node.text)
        if node.tag in BLOCK_TAGS or node.tag == "br":
            fragments.append(" ")
            stack.append(separator)
        if node not in boilerplate:
            stack.extend(reversed(node.children))
    return "".join(fragments)


def _is_container(node: Node) -> bool:
    """Return whether an element groups blocks. A text-only element is treated as a paragraph."""
    return (
        node.tag in CONTAINER_TAGS or node.tag == "td"
    ) and node.tags > node.link_tags


def _is_single_block_passage(node: Node) -> bool:
    """Return whether an element holds a whole passage as plain text with line breaks."""
    return (node.tag in CONTAINER_TAGS or node.tag == "td") and any(
        child.tag == "br" for child in node.children
    )


def _has_similar_markup(left: Node, right: Node) -> bool:
    css_class = left.attributes.get("class")
    return (
        left.tag == right.tag
        and css_class == right.attributes.get("class")
        and (bool(css_class) or left.tag == "section")
    )
