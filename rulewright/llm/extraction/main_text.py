"""Extract the main text of web pages using composite text density (see `density`).

The main content is the element with the highest sum of child densities. The minimum density on the path
from that element to the body is the threshold for filtering its siblings and descendants. Elements that
are marked up as the article, or contain its headline, get a higher weight because density alone cannot
distinguish a short article from a long notice.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from rulewright.llm.common.texts import Results, TextBlock, annotate, sanitize_utf8
from rulewright.llm.extraction.density import CONTAINERS, PROSE, Node, measure
from rulewright.llm.extraction.dom import BLOCKS, HEADINGS, parse
from rulewright.llm.extraction.roles import Role

_DECLARED_WEIGHT, _HEADLINE_WEIGHT = 4, 4
_LISTINGS = CONTAINERS | {"ul", "ol", "dl", "table"}
_LINK_LIST_RATIO = 0.5
# A sibling without matching attributes continues the article if it is prose with at least this fraction of
# the article's density.
_CONTINUATION_DENSITY = 0.5


def extract_main_text(pages: DataFrame, *, html_col: str = "html") -> DataFrame:
    """Add a `text` column with each page's main text: one block per line, in document order, whitespace collapsed.

    Character references are decoded and malformed markup is repaired. Rows are processed independently,
    without a shuffle. Null or boilerplate-only pages produce an empty string.
    """

    def extract(block: TextBlock) -> Results:
        return {"text": [main_text(html.decode()) for html in block.to_list()]}

    return annotate(pages, sanitize_utf8(html_col), "text string", extract)


def main_text(html: str) -> str:
    best, article = _find_densest_container(measure(parse(html.removeprefix("\ufeff"))))
    threshold = min(node.density for node in _path_to_body(best))
    content = [article] if article else _with_continuations(best, threshold)
    lines = "".join(_iter_text_fragments(content, threshold)).split("\n")
    return "\n".join(filter(None, (" ".join(line.split()) for line in lines)))


def _find_densest_container(body: Node) -> tuple[Node, Node | None]:
    """Return the container with the highest weighted density sum and its enclosing article element, if any."""
    candidates = []
    stack = [(body, None, False, False)]
    while stack:
        node, article, in_declared_content, follows_headline = stack.pop()
        article = article or (node if node.role is Role.ARTICLE else None)
        in_declared_content |= node.role in (Role.ARTICLE, Role.MAIN)
        headline_flags = [*map(_is_headline, node.parts)]
        if node.tag in CONTAINERS:
            weight = _DECLARED_WEIGHT**in_declared_content * _HEADLINE_WEIGHT ** (
                follows_headline or any(headline_flags)
            )
            # An article element containing the page's headline takes priority, regardless of its length.
            has_priority = article is not None and article.headline_chars > 0
            candidates.append(
                ((has_priority, weight * node.density_sum), node, article)
            )
        for part, part_follows_headline in zip(node.parts, [False, *headline_flags]):
            if part.role is not Role.HEADER and (part.parts or part.tag in CONTAINERS):
                stack.append(
                    (part, article, in_declared_content, part_follows_headline)
                )
    return max(candidates, key=lambda candidate: candidate[0])[1:]


def _path_to_body(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent


def _is_page_header(node: Node) -> bool:
    return (
        node.role is Role.HEADER
        and node.parent.parent is None
        and node.tag not in HEADINGS
    )


def _is_headline(node: Node) -> bool:
    """Return whether the node is an `h1`, or a header or thin wrapper around one, excluding the site header."""
    is_headline_block = (
        node.role is Role.HEADER or node.chars < 1.5 * node.headline_chars
    )
    return node.headline_chars > 0 and is_headline_block and not _is_page_header(node)


def _with_continuations(best: Node, threshold: float) -> list[Node]:
    """Return the best node, its headline, and any siblings that meet the threshold and continue the article."""
    content_node = best
    while best.parent and not best.parent.own_chars and best.parent.parts == [best]:
        best = best.parent
    if best.parent is None:
        return [content_node]
    siblings = best.parent.parts
    best_index = siblings.index(best)
    headline_indices = (
        []
        if best.headline_chars
        else [i for i in range(best_index) if _is_headline(siblings[i])]
    )

    def is_continuation(index: int, sibling: Node) -> bool:
        if headline_indices and index <= headline_indices[-1]:
            return index == headline_indices[-1]
        if sibling.tag in PROSE:
            return bool(headline_indices)
        if sibling.tag != best.tag or sibling.density < threshold:
            return False
        if sibling.tag == "section" or (
            best.attribute_text and sibling.attribute_text == best.attribute_text
        ):
            return True
        tags = [part.tag for part in sibling.parts]
        is_dense = sibling.density >= _CONTINUATION_DENSITY * best.density
        return (
            is_dense
            and tags.count("p") > 1
            and PROSE.issuperset(tags)
            and (index > best_index or not best.headline_chars)
        )

    selected = [
        sibling
        for i, sibling in enumerate(siblings)
        if i == best_index or is_continuation(i, sibling)
    ]
    return [content_node if node is best else node for node in selected]


def _iter_text_fragments(content: list[Node], threshold: float) -> Iterator[str]:
    """Yield the content's text fragments, with newlines only at block boundaries and `br` tags."""
    in_article = content[0].role is Role.ARTICLE
    stack: list[Node | str] = content[::-1]
    while stack:
        if isinstance(item := stack.pop(), str):
            yield item
            continue
        separator = ["\n"] if item.tag in BLOCKS or item.tag == "br" else []
        # Treat a nested article as a user comment unless it makes up at least half of the outer article.
        is_nested = in_article and item.tag == "article" and not item.headline_chars
        children = (
            []
            if is_nested and 2 * item.chars < content[0].chars
            else _content_children(item, threshold)[::-1]
        )
        stack += [
            *separator,
            *(
                child.replace("\n", " ") if isinstance(child, str) else child
                for child in children
            ),
            *separator,
        ]


def _content_children(node: Node, threshold: float) -> list[Node | str]:
    """Return the children of a content node that belong to the main text."""
    if node.role is Role.FURNITURE or _is_page_header(node):
        return []
    if node.role is Role.HEADER and node.tag not in HEADINGS:
        return list(_iter_headings(node))
    if node.tag in _LISTINGS and node.density <= threshold and _is_link_list(node):
        return []
    return node.children


def _is_link_list(node: Node) -> bool:
    """Return whether the node is mostly links and has no prose block among its children."""
    blocks = [
        part for part in node.parts if part.tag in BLOCKS and part.tag not in HEADINGS
    ]
    link_chars = sum(part.link_chars for part in node.parts)
    is_mostly_links = link_chars > _LINK_LIST_RATIO * (
        node.own_chars + sum(part.chars for part in node.parts)
    )
    return is_mostly_links and all(
        block.link_share > _LINK_LIST_RATIO for block in blocks
    )


def _iter_headings(node: Node) -> Iterator[Node]:
    stack = [node]
    while stack:
        if (node := stack.pop()).tag in HEADINGS:
            yield node
        else:
            stack += node.parts[::-1]
