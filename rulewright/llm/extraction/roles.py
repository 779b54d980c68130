"""Classify HTML elements by tag, ARIA role, class, id and visibility."""

import re
from enum import Enum, auto
from functools import lru_cache

from rulewright.llm.extraction.dom import parse_attributes


class Role(Enum):
    PLAIN = auto()
    # Explicitly marked up as the article or the page's main content area.
    ARTICLE = auto()
    MAIN = auto()
    # Boilerplate, except for a headline inside an article.
    HEADER = auto()
    # Boilerplate, unless it wraps the page's content, as forms and layout containers sometimes do.
    SUSPECT = auto()
    FURNITURE = auto()


_BOILERPLATE_TAGS = frozenset(
    "nav aside footer menu dialog button select label template svg canvas audio video object".split()
)
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search form menu menubar toolbar dialog alert alertdialog".split()
)
# Keywords in class names and ids that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar masthead
    footer copyright sidebar aside widget related recommended share sharing social
    notice cookie cookies consent gdpr popup modal newsletter subscribe signup login
    ad ads advert adverts advertisement advertising banner promo sponsor sponsored
    comment comments reply replies discussion""".split()
)
_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z][A-Z0-9]*")
# Names such as `has-sidebar` or `tag-social` describe a state or a topic, not the element.
_DESCRIPTIVE_NAME = re.compile(
    r"(?:\b|_)(?:has|with|without|no|is|tag|category)[-_]\S*"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MAX_CACHED_ATTRIBUTE_CHARS = 200


def get_role(tag: str, attribute_text: str) -> Role:
    return (
        _cached_role
        if len(attribute_text) <= _MAX_CACHED_ATTRIBUTE_CHARS
        else _infer_role
    )(tag, attribute_text)


def _infer_role(tag: str, attribute_text: str) -> Role:
    attributes = parse_attributes(attribute_text)
    aria_role = attributes.get("role", "").lower()
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    if (
        tag in _BOILERPLATE_TAGS
        or aria_role in _BOILERPLATE_ROLES
        or is_hidden
        or _HIDDEN_STYLE.search(attributes.get("style", ""))
    ):
        return Role.FURNITURE
    names = _DESCRIPTIVE_NAME.sub(
        "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    words = {word.lower() for word in _WORD.findall(names)}
    if tag == "main" or aria_role == "main":
        return Role.MAIN
    if tag == "form" or words & _BOILERPLATE_WORDS:
        return Role.SUSPECT
    if tag == "header" or "header" in words:
        return Role.HEADER
    if (
        tag == "article"
        or aria_role == "article"
        or attributes.get("itemprop") == "articleBody"
    ):
        return Role.ARTICLE
    return Role.PLAIN


_cached_role = lru_cache(maxsize=10_000)(_infer_role)
