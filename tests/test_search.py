"""Tests for parsing hosts and search keywords from referrer URLs."""

from footfall.reports.search import organic_keywords
from tests.support import write_shop_tables

# Synthetic URLs, including some with deliberately malformed percent-encoding.
REFERERS = {
    "https://Find.Example:80/s?aq=no&q=+Red+Kite%21+&q=2": (
        "find.example:80",
        "red kite!",
    ),
    "https://a.example?q=%C3%89t%c3%a9%2B1#q=no": ("a.example", "été+1"),
    "https://a.example#top?q=no": ("a.example", None),
    "https://a.example/?q=%20&q=second": ("a.example", None),
    "https://a.example/?x=1?q=no": ("a.example", None),
    "a.example/?q=100%+wool%21": (None, "100% wool%21"),
    "://?q=caf%E9%21": ("", "caf%e9%21"),
    "?q=%-0": (None, "%-0"),
    "?q=%EF%BF%BD%21\ufffd": (None, "\ufffd!\ufffd"),
    "?q=%2541=b?": (None, "%41=b?"),
    "": (None, None),
}


def test_parses_hosts_and_keywords(spark, tmp_path):
    sessions = [
        {"website_session_id": n, "http_referer": url} for n, url in enumerate(REFERERS)
    ]
    paid_session = {
        "website_session_id": -1,
        "utm_source": "gsearch",
        "http_referer": "?q=paid",
    }
    pageviews = [(n, None, n, url) for n, url in enumerate(REFERERS)]
    shop = write_shop_tables(
        tmp_path,
        website_sessions=[*sessions * 2, paid_session],
        website_pageviews=pageviews,
    )
    rows = organic_keywords(spark, shop).collect()
    assert {
        row.landing_url: (row.referer_host, row.keyword) for row in rows
    } == REFERERS
    assert {row.sessions for row in rows} == {1}
