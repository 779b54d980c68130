"""A lenient HTML parser that builds an element tree in linear time, without recursion."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements, which delimit blocks of text.
BLOCKS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr legend li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is neither parsed as markup nor rendered as text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE)
    for tag in "script style title textarea iframe noembed noframes noscript".split()
}
# These are often unclosed or misnested, so they are counted as tags but not added to the tree.
_FORMATTING_TAGS = frozenset(
    "b big em font i mark s small strike strong sub sup tt u".split()
)
_IMPLICIT_TAGS = frozenset({"html", "head", "body"})
# The open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS | {"p"}, HEADINGS),
}

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*) ((?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | = )*+) >?
           | !--(?: -?> | .*?(?:--!?>|\Z) )
           | [!?/][^>]*>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Truncate numeric character references: Python rejects integer strings with thousands of digits, and eight
# digits already exceed the Unicode range.
_LONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. `children` holds elements and decoded text; `marks` counts its direct formatting tags."""

    tag: str
    attribute_text: str = ""
    parent: "Element | None" = None
    children: list["Element | str"] = field(default_factory=list)
    marks: int = 0


def parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): "".join(values)
        for name, *values in reversed(_ATTRIBUTE.findall(text))
    }


def parse(html: str) -> list[Element]:
    """Return all elements in document order. The first is always the body, even if the page has no body tag."""
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, position):
        builder.add_text(html[position : markup.start()])
        position = markup.end()
        closing, tag, attribute_text = markup.groups("")
        tag = tag.lower()
        if not tag or tag in _IMPLICIT_TAGS:
            continue
        if closing:
            builder.close(tag)
        elif tag not in _RAW_TEXT_END_PATTERNS:
            builder.open(tag, attribute_text)
        elif not attribute_text.endswith("/"):
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
            position = end_match.start() if end_match else len(html)
    builder.add_text(html[position:])
    return builder.elements


class _TreeBuilder:
    def __init__(self):
        self.elements = [Element("body")]
        self._current = self.elements[0]
        self._open_blocks = ["body"]
        self._open = Counter()

    def add_text(self, text: str) -> None:
        if text:
            self._current.children.append(
                unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
            )

    def open(self, tag: str, attribute_text: str) -> None:
        if tag in _FORMATTING_TAGS:
            self._current.marks += 1
            return
        if tag in BLOCKS:
            while (
                innermost := self._open_blocks[-1]
            ) == "p" or innermost in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(innermost)
        elif tag == "a":
            self.close("a")
        element = Element(tag, attribute_text, self._current)
        self._current.children.append(element)
        self.elements.append(element)
        if tag not in _VOID_TAGS and not (
            tag in ("svg", "math") and attribute_text.endswith("/")
        ):
            self._current = element
            self._open[tag] += 1
            if tag in BLOCKS:
                self._open_blocks.append(tag)

    def close(self, tag: str) -> None:
        """Close the innermost open `tag` and any elements still open inside it."""
        if not self._open[tag]:
            if tag in ("p", "br"):
                self.open("br", "")
            return
        while True:
            closed_tag, self._current = self._current.tag, self._current.parent
            self._open[closed_tag] -= 1
            if closed_tag in BLOCKS:
                self._open_blocks.pop()
            if closed_tag == tag:
                return
