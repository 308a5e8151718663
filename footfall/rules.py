"""Business rules used by all labels and reports, configurable per shop."""

import json
import re
from dataclasses import asdict, dataclass
from datetime import date

OTHER = "other"


@dataclass(frozen=True)
class SourceRule:
    """Rule that labels sessions by ``utm_source``; None matches sessions without one.

    ``has_campaign`` and ``has_referer`` are additional conditions, ignored when None.
    """

    label: str
    utm_source: str | None
    has_campaign: bool | None = None
    has_referer: bool | None = None


@dataclass(frozen=True)
class PageRule:
    """Rule that labels URLs by a substring (default), ``exact`` or ``prefix`` match on ``text``.

    Matching is case-sensitive.
    """

    label: str
    text: str
    exact: bool = False
    prefix: bool = False


@dataclass(frozen=True)
class Rules:
    """Business rules for one shop. Rule lists use the first match and default to ``other``."""

    # Traffic channels, and the subset that counts as paid search.
    sources: tuple[SourceRule, ...] = (
        SourceRule("paid_gsearch", "gsearch", has_campaign=True),
        SourceRule("paid_bsearch", "bsearch", has_campaign=True),
        SourceRule("paid_social", "socialbook"),
        SourceRule("organic_search", None, has_referer=True),
        SourceRule("direct", None, has_referer=False),
    )
    paid_search: tuple[str, ...] = ("paid_gsearch", "paid_bsearch")

    # Page types and the URL text that identifies each.
    pages: tuple[PageRule, ...] = (
        PageRule("home", "/home", exact=True),
        PageRule("lander", "lander"),
        PageRule("product", "products"),
        PageRule("cart", "cart"),
        PageRule("shipping", "shipping"),
        PageRule("billing", "billing"),
        PageRule("thank_you", "thank-you"),
    )

    # Funnel stages between entry and order, as (page type, stage name).
    funnel: tuple[tuple[str, str], ...] = (
        ("product", "Product Page"),
        ("cart", "Cart"),
        ("shipping", "Shipping"),
        ("billing", "Billing"),
    )

    # Page types for the cart, payment and order confirmation.
    cart_page: str = "cart"
    billing_page: str = "billing"
    confirmation_page: str = "thank_you"

    # A session is engaged once it reaches the pageview threshold or the optional duration
    # threshold. A session that has pageviews but is not engaged is a bounce.
    engaged_from_pageviews: int = 2
    engaged_from_seconds: int | None = None

    # Entry pages as (URL, label). The first is the control that the others are tested against.
    entry_pages: tuple[tuple[str, str], ...] = (
        ("/home", "Home"),
        *((f"/lander-{number}", f"Lander {number}") for number in range(1, 6)),
    )

    # Dayparts as (start hour, label), and session types as (repeat flag, label).
    hour_periods: tuple[tuple[int, str], ...] = (
        (0, "Night"),
        (6, "Morning"),
        (12, "Afternoon"),
        (18, "Evening"),
    )
    session_types: tuple[tuple[int, str], ...] = (
        (0, "New Session"),
        (1, "Repeat Session"),
    )

    # First and last day of the date dimension.
    calendar_start: date = date(2012, 1, 1)
    calendar_end: date = date(2016, 12, 31)

    @classmethod
    def from_json(cls, text: str) -> "Rules":
        """Parse rules from a JSON object, using the defaults for omitted fields.

        Source and page rules are objects, pairs are arrays, and dates use the yyyy-MM-dd format.
        """
        parsers = {
            "sources": lambda rules: tuple(SourceRule(**rule) for rule in rules),
            "pages": lambda rules: tuple(PageRule(**rule) for rule in rules),
            "calendar_start": date.fromisoformat,
            "calendar_end": date.fromisoformat,
        }
        overrides = json.loads(text)
        return cls(
            **{
                name: parsers.get(name, _lists_to_tuples)(value)
                for name, value in overrides.items()
            }
        )

    def to_json(self) -> str:
        """Serialize all fields to the format that ``from_json`` accepts."""
        return json.dumps(asdict(self), default=date.isoformat)

    @property
    def source_types(self) -> list[str]:
        """All possible traffic source labels, sorted."""
        return sorted({OTHER, *(rule.label for rule in self.sources)})

    @property
    def page_types(self) -> list[str]:
        """All possible page type labels, sorted."""
        return sorted({OTHER, *(rule.label for rule in self.pages)})

    @property
    def funnel_pages(self) -> list[str]:
        """The funnel page types, in order."""
        return [page for page, _ in self.funnel]

    @property
    def funnel_columns(self) -> list[str]:
        """The funnel page types, sanitized for use in column names such as ``reached_cart``."""
        return [re.sub(r"\W", "_", page, flags=re.ASCII) for page in self.funnel_pages]

    @property
    def stages(self) -> list[str]:
        """The names of all funnel stages, in order."""
        return ["Entry", *(stage for _, stage in self.funnel), "Converted"]


def _lists_to_tuples(value: object) -> object:
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value


DEFAULT_RULES = Rules()
