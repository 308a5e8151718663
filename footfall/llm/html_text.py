"""Extract the main content of a web page by scoring its element tree.

Each paragraph is scored by length and comma count, and its score propagates to its ancestors with
decreasing weight. A container's score is discounted by its link density. The top-scoring container
is kept, along with any siblings that appear to belong to the same article.
"""

import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice, takewhile

from pyspark.sql import DataFrame

from footfall.llm.frames import per_text, text_bytes, with_struct_fields
from footfall.llm.markup import END, START, tokenize_html

# HTML tags grouped by role.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "address caption dd dt figcaption li p pre summary".split()
)
GROUPING_TAGS = set("blockquote details dl figure hgroup ol ul".split())
TABLE_TAGS = set("table tbody td tfoot th thead tr".split())
BOILERPLATE_TAGS = set("aside dialog fieldset footer form header menu nav".split())
BLOCK_TAGS = (
    PARAGRAPH_TAGS
    | GROUPING_TAGS
    | TABLE_TAGS
    | BOILERPLATE_TAGS
    | set("article center div hr main section".split())
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
NON_TEXT_TAGS = set(
    "audio button canvas iframe label noscript object script select style svg template textarea"
    " title video".split()
)
# Maps each start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"td", "th", "tr"},
}
IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}

# Keywords in a class, id or role that identify an element as boilerplate or as a content container.
BOILERPLATE_PATTERN = re.compile(
    r"\b(ads?|advert\w*|adsbygoogle|alert\w*|banner|breadcrumbs?|comment(?!ar)\w*|complementary"
    r"|consent|contentinfo|cookie\w*|dialog|discussion|disqus|(site|page)?(foot(er)?|header)|gdpr"
    r"|masthead|(main|top|sub)?(menu\w*|nav(bar|igation)?)|modal|newsletter|notices?|pager"
    r"|pagination|popup|promo\w*|recommend\w*|related\w*|repl(y|ies)|responses|share|sharing"
    r"|side(bar)?|social|sponsor\w*|subscribe|toolbar|widget)\b"
)
ARTICLE_PATTERN = re.compile(r"\b(article\w*|entry|post|story)\b")
CONTAINER_PATTERN = re.compile(
    rf"{ARTICLE_PATTERN.pattern}|\b(body|content|main|text)\b"
)
# Headings that introduce a boilerplate section, such as "3 comments".
BOILERPLATE_HEADING_PATTERN = re.compile(
    r"[\W\d]*+((readers?'? )?(comments?|replies)|leave a (comment|reply)|advertisement|sponsored"
    r"|(related|more) (articles|posts|stories))[\W\d]*+",
    re.IGNORECASE,
)
# Class names such as "has-sidebar" that describe the layout or topic rather than the element.
MODIFIER_CLASS_PATTERN = re.compile(r"\b(has|no|with|without|category|tag)[-_]\S+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Fraction of a paragraph's points added to its container and to each successive ancestor.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
FULL_PARAGRAPH_CHARS = 25
MAX_LINK_DENSITY = 0.5


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column by applying ``main_text`` to each page's ``html`` in a single scan.

    Rows are processed independently. Null or empty pages, and pages without an article, yield an
    empty string. Malformed HTML is parsed on a best-effort basis, and there is no limit on page
    length or nesting depth.
    """

    def extract(documents):
        return [[main_text(html.decode(errors="replace")) for html in documents]]

    return with_struct_fields(
        pages, per_text(extract, "text string")(text_bytes("html"))
    )


def main_text(html: str) -> str:
    """Return the article's blocks in document order, one per line, separated by blank lines."""
    page = _ParsedPage(html)
    _mark_boilerplate(page)
    content_blocks = [block for block in page.blocks if not block[0].apart]
    _score_elements(page.elements, content_blocks)
    best = _find_best_container(page.elements)
    if best is None:
        return ""
    for element in page.elements:
        if element.parent is best.parent:
            element.kept = element is best or _is_article_continuation(element, best)
        elif element.parent and element.parent.kept:
            element.kept = (
                element.tag in PARAGRAPH_TAGS
                or element.link_density <= MAX_LINK_DENSITY
            )
    return "\n\n".join(text for node, text, _ in content_blocks if node.kept)


class _Element:
    """A block-level element with statistics for the text in its subtree."""

    def __init__(self, tag: str, names: str, parent: "_Element | None"):
        self.tag = tag
        self.names = names
        self.parent = parent
        self.apart = tag in BOILERPLATE_TAGS or bool(BOILERPLATE_PATTERN.search(names))
        self.in_main = tag == "main" or bool(parent and parent.in_main)
        self.kept = self.titled = False
        self.points = self.blocks = self.chars = self.link_chars = 0

    @property
    def is_text(self) -> bool:
        """Whether the element is part of the body text and so cannot be the content container."""
        return self.tag in PARAGRAPH_TAGS or self.tag in GROUPING_TAGS

    @property
    def stands_for_paragraph(self) -> bool:
        return self.tag == "div" and self.blocks == 1 and not self.names

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def score(self) -> float:
        """The element's points, boosted for content containers and discounted by link density."""
        is_container = CONTAINER_PATTERN.search(f"{self.tag} {self.names}")
        weight = 3 if self.tag == "article" else 1.5 if is_container else 1
        return self.points * weight * (1 - self.link_density)

    def upwards(self) -> Iterator["_Element"]:
        element = self
        while element:
            yield element
            element = element.parent


class _ParsedPage:
    """A page's block-level ``elements`` and its ``blocks`` as (element, text, link char count)."""

    def __init__(self, html: str):
        self.elements = [_Element("root", "", None)]
        self.blocks = []
        # Stack of open tags as (tag, nearest block-level element, whether its text is hidden).
        self._open = [("", self.elements[0], False)]
        self._open_tags = Counter()
        self._text = []
        self._link_chars = 0
        self._after_break = False
        for token_type, value, attributes in tokenize_html(html):
            if token_type == START:
                self._start_tag(value, attributes)
            elif token_type == END:
                self._end_tag(value)
            elif not self._open[-1][2]:
                self._add_text(value)
        self._end_block()

    def _start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            while (
                inner := self._open[-1][1].tag
            ) == "p" or inner in IMPLIED_END_TAGS.get(tag, ()):
                self._end_tag(inner)
        elif tag == "br":
            # A single <br> counts as whitespace; two in a row end the paragraph.
            if self._after_break:
                self._end_block()
            self._text.append(" ")
            self._after_break = True
        elif tag == "a":
            self._end_tag("a")
        is_named_anchor = (
            tag == "a" and "name" in attributes and "href" not in attributes
        )
        if is_named_anchor or tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        _, element, skip_text = self._open[-1]
        names, is_hidden = (
            _inspect_attributes(attributes) if attributes else ("", False)
        )
        if tag in BLOCK_TAGS:
            self.elements.append(element := _Element(tag, names, element))
        elif (
            tag in NON_TEXT_TAGS
            or BOILERPLATE_PATTERN.search(names)
            and not self._open_tags["pre"]
        ):
            skip_text = True
        self._open.append((tag, element, skip_text or is_hidden))
        self._open_tags[tag] += 1

    def _end_tag(self, tag: str) -> None:
        while self._open_tags[tag]:
            top_tag = self._open[-1][0]
            if top_tag in BLOCK_TAGS:
                if tag not in BLOCK_TAGS and tag != "a" and not self._open[-1][2]:
                    return
                self._end_block()
            self._open.pop()
            self._open_tags[top_tag] -= 1
            if top_tag == tag:
                return

    def _add_text(self, text: str) -> None:
        self._text.append(text)
        if visible_chars := len(text.strip()):
            self._after_break = False
            self._link_chars += visible_chars if self._open_tags["a"] else 0

    def _end_block(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            self.blocks.append(
                (self._open[-1][1], text, min(self._link_chars, len(text)))
            )
        self._text, self._link_chars = [], 0


def _inspect_attributes(attributes: dict[str, str]) -> tuple[str, bool]:
    """Return an element's class, id, role and itemprop keywords, and whether it is hidden."""
    names = " ".join(
        filter(None, map(attributes.get, ("class", "id", "role", "itemprop")))
    )
    if names:
        names = re.sub(
            r"(?<=[a-z])(?=[A-Z])|[\W\d_]+", " ", MODIFIER_CLASS_PATTERN.sub("", names)
        ).lower()
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return names, is_hidden or bool(
        HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _mark_boilerplate(page: _ParsedPage) -> None:
    """Flag boilerplate subtrees, except for elements that wrap the article or hold its title."""
    root, *elements = page.elements
    wrappers = set()
    prose_chars = Counter()
    visited = {root}
    for node, text, link_chars in page.blocks:
        prose_chars[node] += 0 if node.tag in HEADING_TAGS else len(text) - link_chars
        node.titled = node.tag == "h1"
        starts_section = (
            node.tag in HEADING_TAGS and not node.titled and node.parent not in visited
        )
        if starts_section and BOILERPLATE_HEADING_PATTERN.fullmatch(text):
            node.parent.apart = True
        visited.update(
            list(takewhile(lambda element: element not in visited, node.upwards()))
        )

    # Some sites wrap the whole page in a form, or in an element named after its sidebar.
    for element in reversed(elements):
        element.parent.titled |= element.titled
        if not element.apart or element.titled or element.tag == "form":
            prose_chars[element.parent] += prose_chars[element]
        is_titled_article = element.tag == "article" and element.titled
        if element.tag == "main" or element in wrappers or is_titled_article:
            wrappers.update((element, element.parent))
    for element in elements:
        parent = element.parent
        if element.apart:
            may_wrap = element.titled if root.titled else element.tag == "form"
            has_most_prose = (
                not wrappers and 2 * prose_chars[element] > prose_chars[root]
            )
            is_wrapper = may_wrap and has_most_prose and element.tag != "header"
            in_article = parent.tag == "main" or ARTICLE_PATTERN.search(
                f"{parent.tag} {parent.names}"
            )
            element.apart = not (
                element in wrappers or is_wrapper or element.titled and in_article
            )
        element.apart |= parent.apart


def _score_elements(elements: list[_Element], blocks: list[tuple]) -> None:
    for node, text, link_chars in blocks:
        node.blocks += 1
        node.chars += len(text)
        node.link_chars += link_chars
    for element in reversed(elements[1:]):
        element.parent.blocks += element.blocks
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
    for node, text, link_chars in blocks:
        if link_chars > MAX_LINK_DENSITY * len(text):
            continue
        length_points = min(len(text) / FULL_PARAGRAPH_CHARS, 1) + min(
            len(text) // 100, 3
        )
        points = length_points + text.count(",")
        ancestors = islice(node.upwards(), 4 * len(ANCESTOR_WEIGHTS))
        containers = (
            e for e in ancestors if not e.is_text and not e.stands_for_paragraph
        )
        for container, weight in zip(containers, ANCESTOR_WEIGHTS):
            container.points += weight * points


def _find_best_container(elements: list[_Element]) -> _Element | None:
    """Return the top-scoring element, expanded to its article or to wrappers that add no text.

    An ``article`` with a title, or content inside ``main``, takes priority regardless of score.
    """
    best = max(
        (element for element in reversed(elements) if element.points and element.score),
        key=lambda e: (e.tag == "article" and e.titled, e.in_main, e.score),
        default=None,
    )
    if best is None:
        return None
    if article := next(
        (element for element in best.upwards() if element.tag == "article"), None
    ):
        return article
    while best.tag != "main" and best.parent and best.parent.chars == best.chars:
        best.parent.points = max(best.parent.points, best.points)
        best = best.parent
    return best


def _is_article_continuation(sibling: _Element, best: _Element) -> bool:
    """Return whether a sibling of the best container belongs to the same article."""
    if sibling.link_density > MAX_LINK_DENSITY / 2:
        return False
    adds_title = sibling.titled and not best.titled
    has_same_markup = (sibling.tag, sibling.names) == (best.tag, best.names)
    has_high_score = sibling.score >= max(10, best.score / 5)
    if best.tag in ("article", "main"):
        return adds_title and sibling.tag == "h1" or has_same_markup and has_high_score
    is_sibling_section = has_same_markup and bool(best.names or best.tag == "section")
    return adds_title or has_high_score or sibling.is_text or is_sibling_section
