"""Explicit schemas for the six raw tables and the landing table. No schema inference is used."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()
USD = DecimalType(10, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class RawTable:
    """Definition of a source table exported by the shop. The first column is the primary key.

    Exports use CRLF line endings and no quoting by default. If ``quoted`` is set, they use LF
    line endings and fields may be enclosed in double quotes.
    """

    name: str
    file_name: str
    schema: StructType
    quoted: bool = False

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]


# Column names and types of the shop's exports, in file order.
SESSIONS = RawTable(
    "website_sessions",
    "website_sessions.csv",
    _build_schema(
        website_session_id=ID,
        created_at=TIME,
        user_id=ID,
        is_repeat_session=INT,
        utm_source=TEXT,
        utm_campaign=TEXT,
        utm_content=TEXT,
        device_type=TEXT,
        http_referer=TEXT,
    ),
)
PAGEVIEWS = RawTable(
    "website_pageviews",
    "website_pageviews.csv",
    _build_schema(
        website_pageview_id=ID,
        created_at=TIME,
        website_session_id=ID,
        pageview_url=TEXT,
    ),
    quoted=True,
)
ORDERS = RawTable(
    "shop_orders",
    "orders.csv",
    _build_schema(
        order_id=ID,
        created_at=TIME,
        website_session_id=ID,
        user_id=ID,
        primary_product_id=ID,
        items_purchased=INT,
        price_usd=USD,
        cogs_usd=USD,
    ),
)
ITEMS = RawTable(
    "order_items",
    "order_items.csv",
    _build_schema(
        order_item_id=ID,
        created_at=TIME,
        order_id=ID,
        product_id=ID,
        is_primary_item=INT,
        price_usd=USD,
        cogs_usd=USD,
    ),
)
REFUNDS = RawTable(
    "order_item_refunds",
    "order_item_refunds.csv",
    _build_schema(
        order_item_refund_id=ID,
        created_at=TIME,
        order_item_id=ID,
        order_id=ID,
        refund_amount_usd=USD,
    ),
)
PRODUCTS = RawTable(
    "products",
    "products.csv",
    _build_schema(product_id=ID, created_at=TIME, product_name=TEXT),
)

RAW_TABLES = (SESSIONS, PAGEVIEWS, ORDERS, ITEMS, REFUNDS, PRODUCTS)

# Foreign keys as (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    (PAGEVIEWS, "website_session_id", SESSIONS, "website_session_id"),
    (ORDERS, "website_session_id", SESSIONS, "website_session_id"),
    (ORDERS, "user_id", SESSIONS, "user_id"),
    (ORDERS, "primary_product_id", PRODUCTS, "product_id"),
    (ITEMS, "order_id", ORDERS, "order_id"),
    (ITEMS, "product_id", PRODUCTS, "product_id"),
    (REFUNDS, "order_id", ORDERS, "order_id"),
    (REFUNDS, "order_item_id", ITEMS, "order_item_id"),
)

# One row per line of an uploaded file. Line 1 is the header; line_id increases in upload order.
LANDING = "landing_lines"
LANDING_SCHEMA = _build_schema(
    line_id=ID, upload_id=ID, file_name=TEXT, line_no=ID, line_text=TEXT
)
