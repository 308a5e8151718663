"""A linear-time tokenizer for crawled HTML that tolerates malformed markup.

The standard library's parser raises on some malformed pages and takes quadratic time on others,
and one such page would fail the whole job. As in a browser, unclosed markup extends to the end of
the page.
"""

import html
import re
from collections.abc import Iterator

START, END, TEXT = "start", "end", "text"

_MARKUP_PATTERN = re.compile(
    r"""
    <(?P<closes>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <!--(?:-?>|.*?(?:--!?>|\Z))
    | <[!?/][^>]*+>?
    """,
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_SELF_CLOSING_PATTERN = re.compile(r"""(^|[\s"'])/\Z""")
# End-tag patterns for elements whose content is never parsed as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
# Truncate references to eight digits, which is already outside the Unicode range, because Python
# raises when converting thousands of digits to an int.
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def tokenize_html(page: str) -> Iterator[tuple[str, str, dict[str, str]]]:
    """Yield each token's type, its lowercase tag name or decoded text, and its attributes."""
    pos = 0
    while match := _MARKUP_PATTERN.search(page, pos):
        if pos < match.start():
            yield TEXT, _decode_entities(page[pos : match.start()]), {}
        pos = match.end()
        if not match["tag"]:
            continue
        tag = match["tag"].lower()
        attributes = match["attributes"]
        if not match["closes"]:
            pairs = _ATTRIBUTE_PATTERN.findall(attributes)
            yield START, tag, {
                name.lower(): value.strip("\"'") for name, value in pairs
            }
        if match["closes"] or _SELF_CLOSING_PATTERN.search(attributes[-2:]):
            yield END, tag, {}
        elif tag in _RAW_TEXT_END_PATTERNS:
            pos = _RAW_TEXT_END_PATTERNS[tag].search(page, pos).start()
    yield TEXT, _decode_entities(page[pos:]), {}


def _decode_entities(text: str) -> str:
    return (
        html.unescape(_DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )
