"""Extract the main text of web pages using composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). An element's density is its
characters per tag, penalized by its link ratio. The element with the largest sum of child densities is the core
of the article, and the lowest density on the path from the core to the body is the threshold for all other
elements. Density cannot distinguish a user comment or a long notice from an article, so anything the markup
identifies as boilerplate counts as link text and is never selected. Likewise, if the markup identifies an
article with a title, the search for the core is restricted to that article.
"""

import math
import re
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrisk.llm.dom import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Element,
    parse_page,
)
from tallyrisk.llm.expressions import text_or_empty

_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disqus foot "
    "footer gdpr login masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup "
    "promo recommended related replies reply respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
_ARTICLE_NAMES = frozenset("article content entry post story".split())
_MAIN_CONTENT_TAGS = frozenset({"article", "main"})
_LANDMARKS = _MAIN_CONTENT_TAGS | {"h1"}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace ``html_col`` with a ``text`` column holding its ``main_text``, and add ``n_chars``. Does not shuffle.

    Null, empty and boilerplate-only pages yield an empty string. Malformed markup is parsed on a best-effort basis,
    at any nesting depth. Duplicate rows are kept, and output columns overwrite input columns with the same names.
    """

    @F.arrow_udf("string")
    def main_text_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html.as_py().decode(errors="replace")) for html in batch],
            pa.string(),
        )

    extracted = pages.withColumn(
        "text", main_text_udf(text_or_empty(html_col).cast("binary"))
    )
    return extracted.drop(*{html_col} - {"text"}).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def main_text(html: str) -> str:
    """Return a page's article blocks in order, separated by blank lines, with whitespace collapsed within each."""
    page = _PageMetrics(parse_page(html.removeprefix("\N{BYTE ORDER MARK}")))
    return "\n\n".join(
        block for part in page.article_parts() for block in page.blocks(part)
    )


@dataclass
class SubtreeCounts:
    """A subtree's character and tag counts, both in total and for links, and the ``_LANDMARKS`` it contains."""

    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    landmarks: frozenset[str] = frozenset()

    def density(self, page_link_ratio: float) -> float:
        """Compute the composite text density. Zero counts are treated as one to avoid division by zero."""
        if not self.chars:
            return 0.0
        chars = self.chars
        link_chars = self.link_chars or 1
        tags = self.tags or 1
        link_penalty = (
            chars / (chars - self.link_chars or 1) * link_chars
            + page_link_ratio * chars
        )
        inverse_link_ratio = chars / link_chars * tags / (self.link_tags or 1)
        return (
            chars / tags * math.log(inverse_link_ratio, math.log(link_penalty + math.e))
        )


class _PageMetrics:
    """Per-element metrics, stored in lists indexed by ``Element.place``. All traversals are iterative."""

    def __init__(self, elements: list[Element]):
        self._counts = [SubtreeCounts() for _ in elements]
        self._is_furniture = [False] * len(elements)
        direct_chars = [
            sum(len(c.strip()) for c in element.children if isinstance(c, str))
            for element in elements
        ]
        self._count_upwards(elements, direct_chars)
        for element in elements[1:]:
            self._is_furniture[element.place] |= self._is_furniture[
                element.parent.place
            ]

        link_ratio = self._counts[0].link_chars / (self._counts[0].chars or 1)
        self._density = [counts.density(link_ratio) for counts in self._counts]
        # An element's direct text counts as one additional child.
        self._density_sum = [
            SubtreeCounts(chars).density(link_ratio) for chars in direct_chars
        ]
        content = [
            element for element in elements if not self._is_furniture[element.place]
        ]
        for element in content[1:]:
            self._density_sum[element.parent.place] += self._density[element.place]

        articles = (
            element
            for element in content
            if element.tag in _MAIN_CONTENT_TAGS and self._has_title(element)
        )
        scope = next(articles, elements[0])
        candidates = (
            element
            for element in content
            if element.tag in CONTAINER_TAGS and self._holds(scope, element)
        )
        self._path = [
            max(
                candidates,
                key=lambda element: (self._density_sum[element.place], element.place),
            )
        ]
        while self._path[-1].parent:
            self._path.append(self._path[-1].parent)
        self._threshold = min(self._density[element.place] for element in self._path)

    def article_parts(self) -> list[Element]:
        """Return the core's closest article or main element, or else the core and the elements that continue it."""
        if article := next(
            (element for element in self._path if element.tag in _MAIN_CONTENT_TAGS),
            None,
        ):
            return [article]
        parts = [self._path[0]]
        for node, parent in pairwise(self._path):
            siblings = (
                child
                for child in parent.children
                if isinstance(child, Element) and child is not node
            )
            parts += [sibling for sibling in siblings if self._continues(sibling, node)]
        return sorted(parts, key=lambda element: element.place)

    def blocks(self, root: Element) -> list[str]:
        """Return the text of each block in ``root``, excluding boilerplate and link lists."""
        block_fragments = [[]]
        stack = [root]
        after_break = False
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                block_fragments[-1].append(node)
                after_break = after_break and node.isspace()
            elif node is None or (node.tag == "br" and after_break):
                block_fragments.append([])
            elif node.tag == "br":
                block_fragments[-1].append(" ")
                after_break = True
            else:
                is_dropped = self._is_furniture[node.place] or self._is_link_list(node)
                children = [] if is_dropped else node.children[::-1]
                stack += [None, *children, None] if node.tag in BLOCK_TAGS else children
        return [
            text
            for block in block_fragments
            if (text := " ".join("".join(block).split()))
        ]

    def _count_upwards(self, elements: list[Element], direct_chars: list[int]) -> None:
        page_chars = sum(direct_chars)
        in_article = [False] * len(elements)
        for element in elements[1:]:
            in_article[element.place] = (
                element.tag in _MAIN_CONTENT_TAGS or in_article[element.parent.place]
            )
        for element in reversed(elements):
            counts = self._counts[element.place]
            counts.chars += direct_chars[element.place]
            if element.tag in _LANDMARKS:
                counts.landmarks |= {element.tag}
            is_boilerplate = _is_furniture(
                element, in_article[element.place], counts, page_chars
            )
            self._is_furniture[element.place] = is_boilerplate
            if is_boilerplate or element.tag == "a":
                counts.link_chars = counts.chars
            if element.parent:
                parent_counts = self._counts[element.parent.place]
                parent_counts.chars += counts.chars
                parent_counts.link_chars += counts.link_chars
                parent_counts.tags += counts.tags + 1
                parent_counts.link_tags += counts.link_tags + (element.tag == "a")
                if not is_boilerplate:
                    parent_counts.landmarks |= counts.landmarks

    def _continues(self, sibling: Element, node: Element) -> bool:
        """Return whether a sibling of a node on the core-to-body path holds the article's title or more of its text."""
        is_similar = (sibling.tag, sibling.names) == (node.tag, node.names) and (
            node.names or node.tag == "section"
        )
        is_dense = self._density[sibling.place] >= self._threshold
        if self._has_title(node):
            return bool(is_similar and is_dense and sibling.place > node.place)
        is_title = sibling.place < node.place and self._has_title(sibling)
        is_paragraph = (
            sibling.tag in PARAGRAPH_TAGS - {"tr"} and node.parent.tag != "body"
        )
        has_high_density_sum = (
            2 * self._density_sum[sibling.place]
            >= self._density_sum[self._path[0].place]
        )
        return bool(
            is_title
            or is_similar
            or is_paragraph
            or (is_dense and has_high_density_sum)
        )

    def _has_title(self, element: Element) -> bool:
        return "h1" in self._counts[element.place].landmarks

    def _holds(self, root: Element, element: Element) -> bool:
        return root.place <= element.place <= root.place + self._counts[root.place].tags

    def _is_link_list(self, element: Element) -> bool:
        counts = self._counts[element.place]
        if (
            counts.link_tags < 2
            or element.tag not in BLOCK_TAGS
            or element.tag == "p"
            or element.tag in HEADING_TAGS
        ):
            return False
        if self._holds(element, self._path[0]):
            return counts.link_chars == counts.chars
        is_sparse = self._density[element.place] < self._threshold
        return (
            "h1" not in counts.landmarks
            and is_sparse
            and 2 * counts.link_chars > counts.chars
        )


def _is_furniture(
    element: Element, in_article: bool, counts: SubtreeCounts, page_chars: int
) -> bool:
    if element.tag in _BOILERPLATE_TAGS:
        return True
    if element.tag == "h1" or not (element.names or element.tag in ("form", "header")):
        return False
    # In syntax-highlighted code, a class such as "comment" marks content rather than boilerplate.
    if element.parent.tag in ("code", "pre"):
        return False
    words = {word.lower() for word in _NAME_WORD_PATTERN.findall(element.names)}
    is_page_header = (element.tag == "header" or "header" in words) and not (
        in_article or words & _ARTICLE_NAMES
    )
    # A form or a class such as "has-sidebar" may also wrap the whole page.
    contains_body = (
        "article" in counts.landmarks
        or 2 * (counts.chars - counts.link_chars) > page_chars
    )
    contains_article = "main" in counts.landmarks or (
        "h1" in counts.landmarks and contains_body
    )
    return (
        bool(is_page_header or element.tag == "form" or words & _BOILERPLATE_NAMES)
        and not contains_article
    )
