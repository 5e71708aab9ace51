"""Generated exports for tests. All IDs, texts and data quality issues are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from doorstep.schema import ORDER_UPDATE_SCHEMA, PAYMENTS, TABLES

SCHEMAS = {
    **{spec.raw_name: to_arrow_schema(spec.raw_schema) for spec in (*TABLES, PAYMENTS)},
    "order_updates": to_arrow_schema(ORDER_UPDATE_SCHEMA),
    "order_csv_lines": pa.schema({"line_no": pa.int64(), "csv_text": pa.string()}),
    "zip_points": pa.schema(
        {"zip_code_prefix": pa.string(), "lat": pa.float64(), "lng": pa.float64()}
    ),
}

Exports = Mapping[str, Sequence[tuple]]

EDGE_CASE_TEXTS = (
    "",
    " padded ",
    "NA",
    "None",
    'said "fine", then left',
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "ends in \\",
    '\\"',
    "ótimo 😀",
    "a\N{LINE SEPARATOR}b",
    "long " * 3_000,
)


def write(exports: Exports, output_dir: Path) -> str:
    """Write all exports as Parquet. Rows are assigned `line_no` in order, then shuffled."""
    for name, schema in SCHEMAS.items():
        rows = list(exports.get(name, ()))
        if "line_no" in schema.names:
            rows = [(3 * index + 1, *row) for index, row in enumerate(rows)]
        random.Random(0).shuffle(rows)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def messy(seed: int = 7, orders: int = 600) -> Exports:
    """Generate exports with nulls, duplicates, orphans, boundary values, ties and hot keys."""
    return _DirtyExportGenerator(random.Random(seed), orders).build()


class _DirtyExportGenerator:
    # Timestamps use 12-hour steps to produce many ties. The range spans a DST transition.
    START = datetime(2021, 1, 10, 2, 30)
    STATES = ("AA", "AA", "AA", "BB", "CC", "DD", "EE", "FF", "GG", "HH", "II", "JJ")
    ODD_STATES = (None, "", "aa", "A ", "NA", "😀😀", "\N{FULLWIDTH TILDE}", "AAA")

    def __init__(self, rng: random.Random, orders: int):
        self.random = rng
        self.sizes = {"c": orders, "o": orders, "r": orders, "s": 14, "p": 80}

    def build(self) -> Exports:
        orders = self.table("o", self.order)
        return {
            "raw_customers": self.table("c", lambda: (self.person(), *self.address())),
            "raw_sellers": self.table("s", self.address),
            "raw_products": self.table("p", self.product),
            "raw_orders": orders,
            "raw_order_items": [self.item() for _ in range(4 * len(orders))],
            "raw_order_reviews": self.table("r", self.review),
            "raw_order_payments": [self.payment() for _ in range(2 * len(orders))],
            "order_updates": self.updates(),
            "order_csv_lines": [(self.csv_line(order),) for order in orders],
            "zip_points": [self.point() for _ in range(150)],
        }

    def mostly(self, default, *edge_cases, share: float = 0.1):
        return (
            self.random.choice(edge_cases) if self.random.random() < share else default
        )

    def key(self, prefix: str, index: int | None = None) -> str | None:
        """Generate an ID. With no `index`, pick a skewed foreign key that may have no parent."""
        if index is None:
            index = self.mostly(
                self.random.randrange(self.sizes[prefix] * 21 // 20), 1, share=0.04
            )
        default = f"{prefix}{index}"
        edge_cases = (None, "", default.upper(), f"{default} ", "😀" * 50, "x" * 51)
        return self.mostly(default, *edge_cases, share=0.04)

    def table(self, prefix: str, make_values) -> list[tuple]:
        count = self.sizes[prefix]
        indices = [*range(count), *self.random.choices(range(count), k=count // 5)]
        self.random.shuffle(indices)
        rows = [(self.key(prefix, index), *make_values()) for index in indices]
        return rows + self.random.sample(rows, count // 10)

    def amount(self, *edge_cases: str) -> Decimal | None:
        default = Decimal(self.random.randrange(1, 20_000)) / 100
        return self.mostly(
            default, None, *map(Decimal, ("0", "-0.01", *edge_cases)), share=0.06
        )

    def time(
        self, start: datetime = START, min_steps: int = 0, max_steps: int = 400
    ) -> datetime:
        return start + timedelta(hours=12 * self.random.randint(min_steps, max_steps))

    def person(self) -> str | None:
        return self.mostly(
            f"u{self.random.randrange(self.sizes['c'])}", None, "", "u1", "u1", "u1"
        )

    def zip_code(self) -> str | None:
        return self.mostly(
            f"0{self.random.randrange(25)}", None, "", "1", "0123456789", "0" * 11
        )

    def address(self) -> tuple:
        city = self.mostly("town", None, *EDGE_CASE_TEXTS[:8], "é" * 100, "é" * 101)
        state = self.mostly(
            self.random.choice(self.STATES), *self.ODD_STATES, share=0.2
        )
        return self.zip_code(), city, state

    def product(self) -> tuple:
        edge_cases = (
            None,
            "",
            " \t",
            " Móveis  Decoração\N{NO-BREAK SPACE}",
            "GÜÉ\tÁ",
            "y" * 101,
        )
        category = self.mostly(
            f"kind {self.random.randrange(22)}", *edge_cases, share=0.3
        )
        counts = (self.mostly(self.random.randrange(60), None) for _ in range(3))
        dimensions = (self.amount("999999.99", "-1000000") for _ in range(3))
        return category, *counts, self.amount("99999999.99", "100000000"), *dimensions

    def order(self, default_status: str = "delivered") -> tuple:
        statuses = (
            "created",
            "shipped",
            "canceled",
            "unavailable",
            "Delivered",
            "delivered ",
        )
        status = self.mostly(
            default_status, *statuses, None, "z" * 30, "z" * 31, share=0.2
        )
        ordered = self.time()
        eta = self.time(ordered, -1, 50)
        epsilon = timedelta(microseconds=1)
        delivered = self.mostly(
            self.time(ordered, -2, 30),
            eta,
            eta + epsilon,
            ordered - epsilon,
            self.time(ordered),
        )
        if status in ("created", "shipped"):
            delivered = self.mostly(None, delivered)
        timestamps = (
            ordered,
            self.time(ordered, 0, 1),
            self.time(ordered, -1, 6),
            delivered,
            eta,
        )
        return (
            self.key("c"),
            status,
            *(self.mostly(ts, None, share=0.04) for ts in timestamps),
        )

    def item(self) -> tuple:
        sequence = self.mostly(
            self.random.randint(1, 5), None, 0, -1, self.random.randrange(999)
        )
        amounts = (self.amount("99999999.99", "100000000") for _ in range(2))
        shipping_limit = self.mostly(self.time(), None)
        return (
            self.key("o"),
            sequence,
            self.key("p"),
            self.key("s"),
            shipping_limit,
            *amounts,
        )

    def review(self) -> tuple:
        score = self.mostly(self.random.randint(1, 5), None, 0, 6)
        texts = (self.mostly(None, *EDGE_CASE_TEXTS, share=0.5) for _ in range(2))
        return self.key("o"), score, *texts, self.time(), self.mostly(self.time(), None)

    def payment(self) -> tuple:
        payment_type = self.mostly(
            "card", None, "CARD", "slip", "None", "unknown", "", share=0.5
        )
        installments = self.mostly(self.random.randint(1, 9), None, 0, -1, share=0.3)
        return self.key("o"), payment_type, installments, self.amount("9999999999.99")

    def updates(self) -> list[tuple]:
        statuses = self.random.choices(
            ("created", "shipped", "delivered"), k=self.sizes["o"]
        )
        rows = [
            (update_id, self.time(), self.key("o") or "o1", *self.order(status))
            for update_id, status in enumerate(statuses)
        ]
        return rows + self.random.sample(rows, len(rows) // 5)

    def csv_line(self, order: tuple) -> str | None:
        edge_cases = (
            *(
                "NA",
                '"NULL"',
                '""',
                '"a,""b"""',
                '"open',
                'in"side',
                "x,y",
                " 2021-03-14",
            ),
            *(
                "2021-03-14",
                "2021-03-14T02:30:00",
                "0001-01-01",
                "0000-01-01",
                "2021-02-29",
            ),
            *(
                "2021-03-14 24:00:00",
                "2021-03-14 23:59:60",
                "14/03/2021",
                "2021-03-14\n",
            ),
        )
        line = ",".join(
            self.mostly(str(value or ""), *edge_cases, share=0.08) for value in order
        )
        return self.mostly(
            line, None, "", "order_id,customer_id", line[:40], f"{line},"
        )

    def point(self) -> tuple:
        edge_cases = (None, float("nan"), float("inf"), 90.0, -90.5, 180.0, -10.0)
        coords = (
            self.mostly(self.random.uniform(-30, 0), *edge_cases, share=0.2)
            for _ in range(2)
        )
        return self.zip_code(), *coords
