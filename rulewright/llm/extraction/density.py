"""Composite text density (Sun, Song and Liao, SIGIR 2011) for each element of a page.

An element's density is its characters per tag, penalized by the proportion of link text and link tags.
Boilerplate (see `roles`) and comment threads are counted entirely as links.
"""

from dataclasses import dataclass, field
from math import e, log

from rulewright.llm.extraction.dom import HEADINGS, Element
from rulewright.llm.extraction.roles import Role, get_role

# Elements that can contain an article, and the prose blocks that make up its content.
CONTAINERS = frozenset("body main article section div td center form".split())
PROSE = HEADINGS | frozenset("p blockquote pre ul ol dl table figure".split())

# Avoids a logarithm with base 1 on pages without links.
_MIN_LINK_RATIO = 0.05
_BYLINE_CHARS = 60


def composite_density(
    chars: int, link_chars: int, tags: int, link_tags: int, page_link_ratio: float
) -> float:
    if not chars:
        return 0.0
    tags = max(tags, 1)
    base = log(
        chars / max(chars - link_chars, 1) * link_chars + page_link_ratio * chars + e
    )
    return (
        chars / tags * log(chars / max(link_chars, 1) * tags / max(link_tags, 1), base)
    )


@dataclass(slots=True, eq=False)
class Node:
    """An element with counts aggregated over its subtree. `parts` holds its non-boilerplate children with text."""

    tag: str
    attribute_text: str
    role: Role
    children: list["Node | str"]
    parent: "Node | None" = None
    parts: list["Node"] = field(default_factory=list)
    own_chars: int = 0
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    headline_chars: int = 0
    holds_declared_content: bool = False
    density: float = 0.0
    density_sum: float = 0.0

    @property
    def link_share(self) -> float:
        return self.link_chars / max(self.chars, 1)


def measure(elements: list[Element]) -> Node:
    """Compute densities for a parsed page and return the root. `density_sum` totals a node's child densities."""
    nodes: dict[Element, Node] = {}
    page_chars = sum(
        len(text.strip())
        for element in elements
        for text in element.children
        if isinstance(text, str)
    )
    for element in reversed(elements):
        children = [
            child if isinstance(child, str) else nodes[child]
            for child in element.children
        ]
        role = get_role(element.tag, element.attribute_text)
        node = nodes[element] = Node(
            element.tag, element.attribute_text, role, children, tags=element.marks
        )
        _accumulate_counts(node)
        _resolve_role(node, page_chars)

    body = nodes[elements[0]]
    link_ratio = max(body.link_share, _MIN_LINK_RATIO)
    for node in nodes.values():
        node.density = composite_density(
            node.chars, node.link_chars, node.tags, node.link_tags, link_ratio
        )
        # Treat an element's direct text as an additional child.
        node.density_sum += composite_density(node.own_chars, 0, 1, 0, link_ratio)
        if node.parent and node.role is not Role.HEADER:
            node.parent.density_sum += node.density
    return body


def _accumulate_counts(node: Node) -> None:
    for child in node.children:
        if isinstance(child, str):
            node.own_chars += len(child.strip())
            continue
        child.parent = node
        node.chars += child.chars
        node.link_chars += child.link_chars
        node.tags += child.tags + 1
        node.link_tags += child.link_tags + (
            child.role is Role.FURNITURE or child.tag == "a"
        )
        if child.chars and child.role is not Role.FURNITURE:
            node.parts.append(child)
            node.headline_chars += child.headline_chars
            node.holds_declared_content |= child.holds_declared_content
    node.chars += node.own_chars
    if node.tag == "h1":
        node.headline_chars = node.chars
    node.holds_declared_content |= node.role is Role.MAIN or (
        node.tag == "article" and node.headline_chars > 0
    )


def _resolve_role(node: Node, page_chars: int) -> None:
    wraps_page = node.holds_declared_content or (
        node.headline_chars > 0 and 2 * node.chars > page_chars
    )
    if node.role is Role.SUSPECT:
        node.role = Role.PLAIN if wraps_page else Role.FURNITURE
    elif (
        len(node.parts) > 1
        and not node.headline_chars
        and node.tag != "body"
        and _is_comment_thread(node)
    ):
        node.role = Role.FURNITURE
    if node.role is Role.FURNITURE or node.tag == "a":
        node.link_chars, node.link_tags = node.chars, node.tags


def _is_comment_thread(node: Node) -> bool:
    """Return whether the node, ignoring headings, consists of three or more posts that start with a short byline."""

    def is_post(candidate: Node) -> bool:
        if candidate.tag not in ("div", "li", "article") or len(candidate.parts) < 2:
            return False
        byline = candidate.parts[0]
        return byline.chars <= _BYLINE_CHARS and all(
            part.tag not in PROSE for part in [byline, *byline.parts]
        )

    candidates = [part for part in node.parts if part.tag not in HEADINGS]
    return len(candidates) > 2 and not node.own_chars and all(map(is_post, candidates))
