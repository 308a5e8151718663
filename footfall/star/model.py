"""A single interface to the star schema, whether materialized, derived from raw data or filtered."""

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from footfall.functions.columns import is_in_null_safe
from footfall.rules import DEFAULT_RULES, Rules
from footfall.sources import schemas
from footfall.sources.layer import Layer
from footfall.sources.schemas import RawTable
from footfall.sources.tables import RawTables
from footfall.star import dimensions, facts

DIM_DATE = "dim_date"
DIM_PRODUCT = "dim_product"
FACT_SESSIONS = "fact_website_sessions"
FACT_PAGEVIEWS = "fact_pageviews"
FACT_ORDERS = "fact_orders"
FACT_ITEMS = "fact_order_items"
FACT_REFUNDS = "fact_refunds"

# The raw source of each star table. Rows map one-to-one.
RAW_SOURCE_BY_TABLE = {
    FACT_PAGEVIEWS: schemas.PAGEVIEWS,
    FACT_SESSIONS: schemas.SESSIONS,
    FACT_ORDERS: schemas.ORDERS,
    FACT_ITEMS: schemas.ITEMS,
    FACT_REFUNDS: schemas.REFUNDS,
    DIM_PRODUCT: schemas.PRODUCTS,
}
STAR_TABLES = (*RAW_SOURCE_BY_TABLE, DIM_DATE)

# The report model's table with one row per session.
SESSION_TABLE = "session_rollup"


class Star:
    """The seven star schema tables, loaded lazily. They may contain duplicate rows.

    ``rollup`` is a materialized session-grain aggregate of these facts. When it is set, reports
    read pageviews and orders only for metrics it lacks. ``location`` and ``release`` let
    ``open_star`` reload the same tables; both are None for a modified or manually built star.
    ``distinct_views`` declares that pageviews are unique, so reports can skip deduplication.
    """

    def __init__(
        self,
        load_table: Callable[[str], DataFrame],
        rules: Rules = DEFAULT_RULES,
        rollup: DataFrame | None = None,
        distinct_views: bool = False,
    ):
        self.table = cache(load_table)
        self.rules = rules
        self.rollup = rollup
        self.distinct_views = distinct_views
        self.location: str | None = None
        self.release: int | None = None

    @classmethod
    def from_raw(
        cls,
        spark: SparkSession,
        raw: RawTables | Mapping[RawTable, DataFrame],
        rules: Rules = DEFAULT_RULES,
    ) -> "Star":
        """Build the star as projections of raw tables, so Spark reads only what a report needs."""
        builders = {
            DIM_DATE: lambda: dimensions.build_date_dimension(spark, rules),
            DIM_PRODUCT: lambda: dimensions.build_product_dimension(
                raw[schemas.PRODUCTS]
            ),
            FACT_SESSIONS: lambda: facts.build_session_facts(
                raw[schemas.SESSIONS], rules
            ),
            FACT_PAGEVIEWS: lambda: facts.build_pageview_facts(
                raw[schemas.PAGEVIEWS], rules
            ),
            FACT_ORDERS: lambda: facts.build_order_facts(raw[schemas.ORDERS]),
            FACT_ITEMS: lambda: facts.build_item_facts(raw[schemas.ITEMS]),
            FACT_REFUNDS: lambda: facts.refund_facts(raw[schemas.REFUNDS]),
        }
        return cls(lambda name: builders[name](), rules)

    def has(self, name: str) -> bool:
        """Return whether a table exists. An extract may omit some tables."""
        try:
            return self.table(name) is not None
        except (KeyError, AnalysisException):
            return False

    def with_tables(self, overrides: Mapping[str, DataFrame]) -> "Star":
        """Return a copy with the given tables replaced. ``SESSION_TABLE`` overrides the rollup."""
        return Star(
            lambda name: overrides[name] if name in overrides else self.table(name),
            self.rules,
            overrides.get(SESSION_TABLE, self.rollup),
            self.distinct_views and FACT_PAGEVIEWS not in overrides,
        )

    def with_sessions(self, transform: Callable[[DataFrame], DataFrame]) -> "Star":
        """Return a copy with ``transform`` applied to the session fact table and the rollup."""
        return Star(
            lambda name: (
                transform(self.sessions) if name == FACT_SESSIONS else self.table(name)
            ),
            self.rules,
            None if self.rollup is None else transform(self.rollup),
            self.distinct_views,
        )

    @property
    def dates(self) -> DataFrame:
        """The date dimension."""
        return self.table(DIM_DATE)

    @property
    def products(self) -> DataFrame:
        """The product dimension."""
        return self.table(DIM_PRODUCT)

    @property
    def sessions(self) -> DataFrame:
        """The session fact table."""
        return self.table(FACT_SESSIONS)

    @property
    def pageviews(self) -> DataFrame:
        """The pageview fact table. It includes ``page_order`` only when materialized."""
        return self.table(FACT_PAGEVIEWS)

    @property
    def orders(self) -> DataFrame:
        """The order fact table."""
        return self.table(FACT_ORDERS)

    @property
    def items(self) -> DataFrame:
        """The order item fact table."""
        return self.table(FACT_ITEMS)

    @property
    def refunds(self) -> DataFrame:
        """The refund fact table."""
        return self.table(FACT_REFUNDS)

    def numbered_pageviews(self, session_ids: list[int] | None = None) -> DataFrame:
        """Return pageview facts with ``page_order``, optionally filtered by session ID."""
        pageviews_df = self.pageviews
        if session_ids is not None:
            pageviews_df = pageviews_df.filter(
                is_in_null_safe(facts.SESSION_ID, session_ids)
            )
        return (
            pageviews_df
            if "page_order" in pageviews_df.columns
            else facts.number_pageviews(pageviews_df)
        )


StarSource = Star | str


def read_rules(layer: Layer) -> Rules:
    """Return the rules used to build a layer's tables, or the defaults if none are recorded."""
    return Rules.from_json(layer.notes.get("rules", "{}"))


def open_star(
    spark: SparkSession,
    source: StarSource,
    rules: Rules | None = None,
    release: int | None = None,
) -> Star:
    """Load a star from a location's latest or given release. A ``Star`` is returned unchanged.

    The location may hold raw tables, a materialized star, or a report model (fastest to query).
    Stars and models store their own rules, and a model is pinned to the release it was built from.
    """
    if isinstance(source, Star):
        return source
    raw = RawTables(spark, source, release)
    layer = raw.layer
    rules = rules or read_rules(layer)
    if SESSION_TABLE in layer.tables:
        star = Star(layer.read, rules)
        if upstream_location := layer.notes.get("source"):
            star = open_star(
                spark, upstream_location, rules, layer.notes.get("source_release")
            )
        star.rollup = layer.read(SESSION_TABLE)
        return star
    is_materialized = not set(layer.tables).isdisjoint(STAR_TABLES)
    star = (
        Star(layer.read, rules) if is_materialized else Star.from_raw(spark, raw, rules)
    )
    star.location, star.release = layer.uri, layer.release
    return star
