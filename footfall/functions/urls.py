"""SQL expressions for parsing referer URLs.

Browsers send referers with spaces, unescaped percent signs and other characters that ``parse_url``
rejects, so these expressions split the URL on its delimiters instead.
"""

from footfall.functions.columns import literal

_HOST_PATTERN = r"://([^/?#]*)"
_QUERY_STRING_PATTERN = r"\A[^?#]*+\?([^#]*)"
_SEARCH_PARAMETER_PATTERN = r"(?:\A|&)q=([^&]*)"
_INVALID_ESCAPE_PATTERN = r"%(?![0-9A-Fa-f]{2})"

# Decoders emit U+FFFD for invalid UTF-8. The pattern matches its percent-encoded and literal forms.
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
_REPLACEMENT_CHAR_PATTERN = f"(?i)%EF%BF%BD|{_REPLACEMENT_CHAR}"


def extract_host(url: str) -> str:
    """Extract the lowercased text between the first ``://`` and the path; null without ``://``."""
    return f"if(contains({url}, '://'), lower(regexp_extract({url}, {literal(_HOST_PATTERN)})), NULL)"


def extract_search_parameter(url: str) -> str:
    """Extract the first ``q`` query parameter without decoding it, or an empty string if absent."""
    query = f"regexp_extract({url}, {literal(_QUERY_STRING_PATTERN)})"
    return f"regexp_extract({query}, {literal(_SEARCH_PARAMETER_PATTERN)})"


def decode_form_value(value: str) -> str:
    """Decode a form-encoded UTF-8 value. If any escape is invalid, only convert ``+`` to spaces."""
    masked = f"regexp_replace({value}, {literal(_REPLACEMENT_CHAR_PATTERN)}, '_')"
    is_invalid = (
        f"{value} RLIKE {literal(_INVALID_ESCAPE_PATTERN)}"
        f" OR contains(try_url_decode({masked}), {literal(_REPLACEMENT_CHAR)})"
    )
    return f"if({is_invalid}, replace({value}, '+', ' '), try_url_decode({value}))"
