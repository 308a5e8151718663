"""Generate a small, fully synthetic shop dataset covering the edge cases the schemas allow.

Keys are skewed: one session, user, order and item each account for a third of the referencing rows,
and one duplicate group makes up a third of each table. Timestamps include ties, daylight-saving
gaps and extreme dates. Ids include the minimum and maximum of their type. The uploaded lines are
deliberately corrupted.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from footfall.sources import schemas
from footfall.sources.schemas import RAW_TABLES, RawTable
from tests.support import at, build_landing_rows

URLS = [
    *["/home", "/products", "/cart", "/shipping", "/billing", "/thank-you"] * 4,
    *(f"/lander-{number}" for number in range(1, 7)),
    *[
        "/Home",
        "/home ",
        "/CART",
        "/cart?back=/products",
        "/lander-products",
        "",
        "/凧",
        '/a,"b"',
    ],
]
UTM_SOURCES = ["gsearch", "gsearch", "bsearch", "socialbook", "GSearch", "", None, None]
EDGE_CASE_TIMESTAMPS = [
    at(text)
    for text in (
        "2011-12-31 23:59:59.999999",
        "2013-02-01 00:00:00",
        "2013-03-10 02:00:00",
        "2013-12-31 23:59:59",
        "2014-02-07 02:30:00",
        "2014-03-09 01:59:59",
        "2014-03-09 02:30:00",
        "2014-11-02 01:30:00",
        "2014-12-31 23:59:59.5",
        "2015-01-01 00:00:00",
        "2015-03-30 12:00:00",
        "2015-04-02 18:00:00",
    )
]
EXTREME_TIMESTAMPS = [
    at("0001-03-01"),
    at("1582-10-10 12:00"),
    at("9999-12-31 23:59:59.999999"),
]
TIME_STEPS_SECONDS = [
    0,
    0,
    0,
    0.000001,
    0.5,
    1,
    60,
    61,
    3_600,
    14_400,
    86_400,
    7 * 86_400,
]
AMOUNTS = [
    Decimal(text) for text in "0.00 0.01 5.00 10.00 19.99 -3.50 99999999.99".split()
]

FIELD_TEXTS = {
    schemas.ID: ["007", "-0", "+1", "1.0", "1e3", "９", str(2**63), str(-(2**63))],
    schemas.INT: ["2147483647", "2147483648", "one", "1\t", "- 1", "-"],
    schemas.USD: [
        "1.005",
        "-1.005",
        "1.00499",
        "7",
        "7.",
        ".5",
        "99999999.994",
        "99999999.995",
    ],
    schemas.TIME: [
        "2015-02-29 00:00:00",
        "2016-02-29 00:00:00",
        "2015-01-01 24:00:00",
        "2015-01-01 23:59:60",
        "2015-1-1 00:00:00",
        "2015-01-01T00:00:00",
        "2015-01-01",
        "2015-01-01 00:00:00.5",
        "0000-01-01 00:00:00",
    ],
    schemas.TEXT: [
        *["Null", "n/a"],
        *['"', '""', '"""', '"a"b', 'a"b', '" NULL "', '"a,b"'],
        *["a\\", "\tx", "é\r"],
    ],
}


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all seven input tables."""
    rng = _RandomDataGenerator(seed)
    session_ids = rng.ids(240)
    pageview_ids = rng.ids(1_200)
    order_ids = rng.ids(150)
    item_ids = rng.ids(240)
    product_ids = rng.ids(6)
    user_ids = rng.ids(50)
    rows_by_table = {
        schemas.SESSIONS: [
            (
                key,
                rng.moment(),
                rng.parent(user_ids),
                rng.maybe([0, 0, 1, 2]),
                rng.maybe(UTM_SOURCES),
                rng.maybe(["brand", "Brand", "", "frühling", "\U0001fa81", "～", None]),
                rng.maybe(["a", "b"]),
                rng.maybe(
                    ["desktop", "DESKTOP", "mobile", "Mobile", "mobile ", "TÄBLET", ""]
                ),
                rng.maybe(["https://search.example", "", None]),
            )
            for key in session_ids
        ],
        schemas.PAGEVIEWS: [
            (key, rng.moment(), rng.parent(session_ids), rng.maybe(URLS))
            for key in pageview_ids
        ],
        schemas.ORDERS: [
            (
                key,
                rng.moment(),
                rng.parent(session_ids),
                rng.parent(user_ids),
                rng.parent(product_ids),
                rng.maybe([1, 1, 2, -1]),
                rng.maybe(AMOUNTS),
                rng.maybe(AMOUNTS),
            )
            for key in order_ids
        ],
        schemas.ITEMS: [
            (
                key,
                rng.moment(),
                rng.parent(order_ids),
                rng.parent(product_ids),
                rng.maybe([0, 0, 1, 1, 7]),
                rng.maybe(AMOUNTS),
                rng.maybe(AMOUNTS),
            )
            for key in item_ids
        ],
        schemas.REFUNDS: [
            (
                key,
                rng.moment(),
                rng.parent(item_ids),
                rng.parent(order_ids),
                rng.maybe(AMOUNTS),
            )
            for key in rng.ids(90)
        ],
        schemas.PRODUCTS: [
            (key, rng.moment(), rng.maybe(["Kite", "Kite", ' 12" top ', "こま"]))
            for key in product_ids
        ],
    }
    files = [
        (
            upload_id,
            table.file_name,
            rng.export(table, rows_by_table[table], faults=upload_id % 2 == 0),
        )
        for upload_id in range(1, 5)
        for table in RAW_TABLES
    ]
    files += [(5, "orders.csv", ["order_id"]), (5, "Orders.csv", ["order_id", "1"])]
    tables = {
        table.name: rng.with_copies(table_rows)
        for table, table_rows in rows_by_table.items()
    }
    return tables | {schemas.LANDING: build_landing_rows(*files)}


class _RandomDataGenerator(random.Random):
    def ids(self, count: int) -> list[int]:
        return [*self.sample(range(-100, 10 * count), count - 2), -(2**63), 2**63 - 1]

    def maybe(self, values: list):
        return None if self.random() < 0.08 else self.choice(values)

    def parent(self, ids: list[int]) -> int | None:
        return (
            ids[0] if self.random() < 1 / 3 else self.maybe([*ids, 10**12, 10**12 + 1])
        )

    def moment(self) -> datetime | None:
        if self.random() < 0.01:
            return self.choice(EXTREME_TIMESTAMPS)
        return self.maybe(
            [
                self.choice(EDGE_CASE_TIMESTAMPS)
                + timedelta(seconds=self.choice(TIME_STEPS_SECONDS))
            ]
        )

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = (
            rows
            + self.choices(rows, k=len(rows) // 10)
            + [self.choice(rows)] * (len(rows) // 2)
        )
        self.shuffle(rows)
        return rows

    def export(self, table: RawTable, rows: list[tuple], faults: bool) -> list[str]:
        """Return CSV lines with duplicate, updated and new rows, corrupting some if ``faults``."""
        header = [
            self.choice([c, c, c.upper(), f' "{c}" ', "x"]) for c in table.columns
        ]
        lines = [
            self.choice(["", "\N{BYTE ORDER MARK}"])
            + ",".join(self._miscounted(header))
        ]
        for row in self.choices(rows[:40], k=60):
            other_key = self.choice(rows)[0]
            new_key = self.randrange(10**6, 10**6 + 9)
            key = self.choice([row[0], row[0], other_key, new_key, None])
            values = zip((key, *row[1:]), table.schema.fields, strict=True)
            fields = [
                self._field(value, field.dataType, table, faults)
                for value, field in values
            ]
            lines.append(",".join(self._miscounted(fields) if faults else fields))
        return (
            lines
            if table.quoted
            else [line + self.choice(["\r", "\r", ""]) for line in lines]
        )

    def _field(
        self, value: object, data_type: object, table: RawTable, faults: bool
    ) -> str:
        if faults and self.random() < 0.15:
            return self.choice(FIELD_TEXTS[data_type])
        text = str(value)[:19] if data_type == schemas.TIME else str(value)
        if value is None:
            text = self.choice(["NULL", "null", "N/A", "NaN", ""])
        if table.quoted and ("," in text or self.random() < 0.5):
            text = '"' + text.replace('"', '""') + '"'
        return self.choice(["", "", "  "]) + text + self.choice(["", "", " "])

    def _miscounted(self, fields: list[str]) -> list[str]:
        return self.choice([fields] * 15 + [fields[:-1], [*fields, ""], [""]])
