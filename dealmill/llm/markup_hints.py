"""Text density weights derived from HTML markup hints. Hints only adjust weights and never remove text."""

import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import takewhile

from dealmill.llm.dom import CONTAINER_TAGS, HEADING_TAGS, TEXT_TAG, Node

# Weights for text in suspected boilerplate, and for text outside the page's landmarks (articles and
# main regions), outside its title containers, and outside landmarks that contain a title.
BOILERPLATE_WEIGHT = 0.01
OUTSIDE_LANDMARKS = 1 / 2
OUTSIDE_TITLE_BOXES = 1 / 4
OUTSIDE_TITLED_LANDMARKS = 1 / 8

# Tags, ARIA roles and words in class names and ids that indicate boilerplate.
_BOILERPLATE_TAGS = set("nav menu aside footer dialog".split())
_BOILERPLATE_ROLES = set(
    "navigation menu menubar banner contentinfo complementary search dialog alertdialog".split()
)
_BOILERPLATE_WORDS = set(
    "nav navbar navigation menu skip breadcrumb breadcrumbs pagination pager toolbar topbar masthead footer foot "
    "sidebar side aside widget related recommended share sharing social ad ads adbox adslot adunit advert adverts "
    "advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr notice copyright popup "
    "modal newsletter subscribe signup login comment comments commentlist replies reply respond responses".split()
)
# Words that only describe position or structure. Any unlisted word makes a name topical, as in "side-effects".
_LAYOUT_WORDS = set(
    "top bottom left right inner outer inline main primary secondary site page global mobile sticky js "
    "area bar block box column container panel section slot unit wrap wrapper form list thread item items "
    "link links button buttons icons post posts article articles story stories category reader user "
    "content text body label tools".split()
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


def apply_markup_weights(nodes: list[Node]) -> set[Node]:
    """Set ``is_doubted`` and ``weight`` on nodes, which must be in document order with their counts populated.

    Return the nodes inside a landmark or title container.
    """
    landmarks = {node for node in nodes if _is_landmark(node)}
    in_landmark = _with_descendants(nodes, landmarks)
    title_ancestors = _with_ancestors(node for node in nodes if node.tag == "h1")
    main_ancestors = _with_ancestors(
        node for node in landmarks if node.tag == "main" or node in title_ancestors
    )
    content_ancestors = title_ancestors & _with_ancestors(
        node for node in nodes if node.tag == "p"
    )
    paragraph_parents = {
        node.parent for node in nodes if node.tag == "p" and node.parent.parent
    }
    in_titled_article = _with_descendants(
        nodes, {node for node in title_ancestors if node.tag == "article"}
    )

    def is_likely_boilerplate(node: Node) -> bool:
        role = (node.attributes.get("role") or "").lower()
        if node.tag in _BOILERPLATE_TAGS or _BOILERPLATE_ROLES.intersection(
            role.split()
        ):
            return True
        # Treat a nested article as a comment on the outer article, following the HTML standard.
        if node.tag == "article" and node.parent in in_titled_article:
            return True
        if _is_header(node):
            return node not in in_landmark and node.parent not in paragraph_parents
        is_form_or_hidden = (
            node.tag == "form" or node.attributes.get("aria-hidden") == "true"
        )
        return (
            is_form_or_hidden or _has_boilerplate_name(node)
        ) and node not in content_ancestors

    for node in nodes[1:]:
        node.is_doubted = (
            node.tag != TEXT_TAG
            and node not in main_ancestors
            and is_likely_boilerplate(node)
        )
        node.weight = node.parent.weight * (
            BOILERPLATE_WEIGHT if node.is_doubted else 1
        )

    landmarks = {node for node in landmarks if node.weight == 1}
    title_containers = _find_title_containers(
        node for node in nodes[1:] if node in title_ancestors
    )
    regions = (landmarks, title_containers, landmarks & title_ancestors)
    for region, weight in zip(
        regions, (OUTSIDE_LANDMARKS, OUTSIDE_TITLE_BOXES, OUTSIDE_TITLED_LANDMARKS)
    ):
        for node in set(nodes) - _with_descendants(nodes, region) if region else ():
            node.weight *= weight
    return _with_descendants(nodes, landmarks | title_containers)


def _find_title_containers(title_ancestors: Iterable[Node]) -> set[Node]:
    """Return each non-boilerplate title's nearest ancestor that is a landmark or contains additional text."""
    containers: dict[Node, Node] = {}
    for node in title_ancestors:
        parent_is_container = node.parent.chars > node.chars or _is_landmark(
            node.parent
        )
        containers[node] = (
            node.parent
            if parent_is_container
            else containers.get(node.parent, node.parent)
        )
    return {
        container
        for node, container in containers.items()
        if node.tag == "h1" and node.weight == 1
    }


def _is_landmark(node: Node) -> bool:
    return node.tag in ("article", "main") or node.attributes.get("role") in (
        "article",
        "main",
    )


def _is_header(node: Node) -> bool:
    """Return whether an element is a header, excluding those named as article, entry or post headers."""
    names = _names(node)
    is_header = node.tag == "header" or any(
        tokens - _LAYOUT_WORDS == {"header"} for tokens in names
    )
    return is_header and not any(
        tokens & {"article", "entry", "post"} for tokens in names
    )


def _has_boilerplate_name(node: Node) -> bool:
    """Return whether any of an element's names indicates boilerplate.

    Headings and highlighted code are exempt because their names reflect their text or syntax.
    """
    if node.tag in HEADING_TAGS or node.parent.tag in ("code", "pre"):
        return False
    return any(
        set() < tokens - _LAYOUT_WORDS <= _BOILERPLATE_WORDS for tokens in _names(node)
    )


def _names(node: Node) -> tuple[frozenset[str], ...]:
    """Return a token set for each class, id and itemprop name, and for a container's ARIA label."""
    if not (attributes := node.attributes):
        return ()
    label = (
        "-".join((attributes.get("aria-label") or "").split())
        if node.tag in CONTAINER_TAGS
        else None
    )
    return _tokenize_names(
        " ".join(
            filter(
                None,
                (
                    attributes.get("class"),
                    attributes.get("id"),
                    attributes.get("itemprop"),
                    label,
                ),
            )
        )
    )


@lru_cache(maxsize=4096)
def _tokenize_names(names: str) -> tuple[frozenset[str], ...]:
    return tuple(
        frozenset(word.lower() for word in _NAME_TOKEN_PATTERN.findall(name))
        for name in names.split()
    )


def _with_descendants(nodes: list[Node], roots: set[Node]) -> set[Node]:
    """Return the roots and all their descendants."""
    visited = set(roots)
    for node in nodes if roots else ():
        if node.parent in visited:
            visited.add(node)
    return visited


def _with_ancestors(nodes: Iterable[Node]) -> set[Node]:
    """Return the nodes and all their ancestors."""
    visited: set[Node] = set()
    for node in nodes:
        visited.update(
            list(takewhile(lambda ancestor: ancestor not in visited, node.path()))
        )
    return visited
