"""Build a DOM tree of a page's visible elements using the standard library's lenient HTML tokenizer."""

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Paragraph tags contain running text; container tags contain other blocks.
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr legend li ol p pre summary "
    "table tbody tfoot th thead tr ul".split()
)
CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header main menu nav section td".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | CONTAINER_TAGS

_FORMATTING_TAGS = frozenset(
    "b big code em font i s small span strike strong tt u".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Character references with thousands of digits exceed Python's integer string conversion limit.
_OVERLONG_CHARREF_PATTERN = re.compile("&#[0-9]{100,}")
# Maps each start tag to the open blocks it implicitly closes. Any block also closes a paragraph or heading.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}


@dataclass(eq=False)
class Element:
    """A DOM element. ``place`` is its index in document order, and ``names`` holds its class, id and role."""

    tag: str
    names: str
    parent: "Element | None"
    place: int
    unseen: bool = False
    children: "list[Element | str]" = field(default_factory=list)


def parse_page(html: str) -> list[Element]:
    """Return the visible elements in document order, starting with a root body element."""
    builder = _TreeBuilder()
    # Browsers treat marked sections ("<![") as comments, but the tokenizer fails on those it does not recognize.
    builder.feed(_OVERLONG_CHARREF_PATTERN.sub("&#65533", html.replace("<![", "<! [")))
    # Any remaining buffered input is either text or markup truncated at the end of the page.
    if not re.match("<[a-zA-Z/!?]", builder.rawdata):
        builder.close()
    return builder.elements


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("body", "", None, 0)]
        self._current = self.elements[0]
        self._open_blocks = ["body"]
        # Maps each tag to the block nesting depths of its open elements.
        self._open_tags: dict[str, list[int]] = {}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS and not self._open_tags.keys() & _NON_CONTENT_TAGS:
            while (
                (block := self._open_blocks[-1]) == "p"
                or block in HEADING_TAGS
                or block in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close(block)
        elif tag == "a" == self._current.tag:
            self._close(tag)

        element = Element(
            tag,
            "",
            self._current,
            len(self.elements),
            self._current.unseen or tag in _NON_CONTENT_TAGS,
        )
        if attrs:
            attributes = dict(attrs)
            element.names = " ".join(
                filter(None, map(attributes.get, ("class", "id", "role")))
            )
            element.unseen |= "hidden" in attributes or bool(
                _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
            )
        if not element.unseen:
            self.elements.append(element)
            self._current.children.append(element)
        if tag not in _VOID_TAGS:
            self._current = element
            self._open_tags.setdefault(tag, []).append(len(self._open_blocks))
            if tag in BLOCK_TAGS:
                self._open_blocks.append(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in self._open_tags:
            # A formatting tag opened outside the current block must not close that block.
            if tag not in _FORMATTING_TAGS or self._open_tags[tag][-1] == len(
                self._open_blocks
            ):
                self._close(tag)
        elif tag == "p":
            self.handle_startendtag(tag, [])

    def handle_data(self, data: str) -> None:
        self._current.children.append(data)

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and any open descendants."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag, self._current = self._current.tag, self._current.parent
            self._open_tags[closed_tag].pop()
            if not self._open_tags[closed_tag]:
                del self._open_tags[closed_tag]
            if closed_tag in BLOCK_TAGS:
                self._open_blocks.pop()
