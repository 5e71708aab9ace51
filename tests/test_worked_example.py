"""End-to-end tests on a synthetic craft marketplace with hand-calculated documents and reports.

Order A spans a leap day and has two payments. B has two items and two reviews, and is seven hours
late. C has a duplicate key, D has no review or payment, E is in transit, F has no items, and G
references an unknown customer.
"""

from datetime import datetime
from decimal import Decimal

import pytest

from doorstep.etl.lines import delivered_lines, order_lines
from doorstep.etl.sales import Sales
from doorstep.jobs.documents import build_documents
from doorstep.jobs.load import load_all
from doorstep.ml.features import flatten_features, label_encode
from doorstep.ml.split import compute_balanced_weights, count_class_sizes
from doorstep.quality import audits, integrity
from doorstep.reports import deliveries, exploration, lines, orders
from doorstep.schema import TABLES
from doorstep.sources.parquet import create_parquet_source
from doorstep.sources.warehouse import Warehouse
from tests import datasets
from tests.support import assert_same_rows

# Customer ID, unique customer ID and state.
CUSTOMERS = [
    ("ana-1", "ana", "NW"),
    ("ana-2", "ana", "NW"),
    ("bo-1", "bo", "SE"),
    ("cy-1", "cy", "SE"),
    ("di-1", "di", "EA"),
    ("bo-1", "bo", "XX"),
]
SELLER_STATES = {"kiln": "NW", "loom": "SE", "forge": "EA"}
# Category, weight, length, height and width.
PRODUCTS = {
    "mug": ("Cerámica ", 400, 10, 10, 12),
    "rug": ("home textiles", 2_600, 120, 15, 15),
    "knife": ("cutlery", 250, 30, 2, 5),
    "kite": (None, None, 50, 4, None),
}
# Order ID, customer ID, status, purchase time, delivery time and estimated delivery date.
ORDERS = [
    ("A", "ana-1", "delivered", "02-26 18:00", "03-02 09:00", "03-05"),
    ("B", "bo-1", "delivered", "04-01 08:00", "04-11 07:00", "04-11"),
    ("C", "cy-1", "delivered", "05-10 12:00", "06-04 12:00", "05-24"),
    ("C", "cy-1", "canceled", "05-10 12:00", None, "05-24"),
    ("D", "ana-2", "delivered", "07-01 23:30", "07-17 00:10", "07-20"),
    ("E", "di-1", "shipped", "08-15 10:00", None, "08-30"),
    ("F", "di-1", "delivered", "09-01 10:00", "09-03 10:00", "09-10"),
    ("G", "nobody", "delivered", "09-05 10:00", "09-25 10:00", "09-10"),
    ("H", "cy-1", "delivered", "10-01 06:00", "10-04 05:59", "10-06"),
]
# Order ID, item number, product ID, seller ID and price.
ITEMS = [
    ("A", 1, "mug", "kiln", "14.00"),
    ("A", 2, "mug", "kiln", "14.00"),
    ("B", 2, "knife", "forge", "55.50"),
    ("B", 1, "rug", "loom", "210.00"),
    ("B", 1, "rug", "loom", "1.00"),
    ("C", 1, "rug", "loom", "199.00"),
    ("D", 1, "kite", "loom", "31.25"),
    ("E", 1, "knife", "forge", "60.00"),
    ("G", 1, "mug", "kiln", "14.00"),
    ("H", 1, "knife", "forge", "48.00"),
]
# Review ID, order ID and score.
REVIEWS = [
    ("v1", "A", 4),
    ("v3", "B", 5),
    ("v2", "B", 2),
    ("v4", "C", 1),
    ("v5", "F", 3),
    ("v6", "H", 5),
]
# Order ID, payment type, installments and value.
PAYMENTS = [
    ("A", "voucher", 1, "10.00"),
    ("A", "card", 3, "26.00"),
    ("B", None, 0, "273.50"),
    ("C", "transfer", 2, "203.00"),
    ("H", "card", 1, "52.00"),
]


def parse_timestamp(value):
    return value and datetime.fromisoformat(f"2024-{value}")


def collect_ordered_rows(report_df):
    """Collect report rows sorted by position, converting decimals to strings."""
    rows = report_df.orderBy("position").drop("position").collect()
    return [tuple(str(v) if isinstance(v, Decimal) else v for v in row) for row in rows]


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    return Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))


@pytest.fixture(scope="module")
def sales(spark, warehouse, tmp_path_factory):
    raw_tables = {
        "raw_customers": [
            (key, unique_id, "1", "town", state) for key, unique_id, state in CUSTOMERS
        ],
        "raw_sellers": [
            (seller, "2", "port", state) for seller, state in SELLER_STATES.items()
        ],
        "raw_products": [
            (key, category, 1, 1, 1, *sizes)
            for key, (category, *sizes) in PRODUCTS.items()
        ],
        "raw_orders": [
            (
                *order,
                parse_timestamp(purchased_at),
                None,
                None,
                parse_timestamp(delivered_at),
                parse_timestamp(due_date),
            )
            for *order, purchased_at, delivered_at, due_date in ORDERS
        ],
        "raw_order_items": [(*item, None, Decimal(price), 4) for *item, price in ITEMS],
        "raw_order_reviews": [(*review, None, None, None, None) for review in REVIEWS],
        "raw_order_payments": [
            (*payment, Decimal(value)) for *payment, value in PAYMENTS
        ],
    }
    source = create_parquet_source(
        spark, datasets.write(raw_tables, tmp_path_factory.mktemp("exports"))
    )
    load_all(warehouse, source)
    return Sales(warehouse.read, source)


@pytest.fixture(scope="module")
def documents(sales, warehouse):
    return build_documents(sales, warehouse.documents)


def test_loads_valid_rows_and_quarantines_rejects(sales, warehouse):
    assert [n for _, n in integrity.count_table_rows(sales.tables).collect()] == [
        5,
        8,
        6,
        7,
        4,
        3,
    ]
    rejected = {
        (spec.name, row[1], row.reason)
        for spec in TABLES
        for row in warehouse.quarantine(spec.name).read().collect()
    }
    assert rejected == {
        ("customers", "bo-1", "repeated_key"),
        ("orders", "C", "repeated_key"),
        ("orders", "G", "missing_parent"),
        ("order_items", "B", "repeated_key"),
        ("order_items", "G", "missing_parent"),
    }


def test_order_line_metrics_and_quality_checks(sales):
    assert (order_lines(sales).count(), delivered_lines(sales).count()) == (10, 9)
    count_checks = [("orders", 7, 1_000), ("deliveries", 6, 500), ("model_rows", 5, 50)]
    assert_same_rows(
        integrity.check_minimum_row_counts(sales),
        [(*check, False) for check in count_checks],
    )
    assert_same_rows(audits.audit_cleaning(sales), [(9, 1, 3, 4)])
    late_rates = [("lines", 9, 5, 500 / 9), ("documents", 5, 2, 40.0)]
    assert_same_rows(lines.late_summary(sales), late_rates)


def test_documents(documents):
    assert_same_rows(
        documents.select(
            "order_id", "seller.id", "payment.*", "delivery.*", "review.score"
        ),
        [
            ("A", "kiln", "voucher", 36.0, 3, 7, 4, False, 4),
            ("B", "loom", "unknown", 273.5, 1, 9, 9, True, 2),
            ("C", "loom", "transfer", 203.0, 2, 13, 25, True, 1),
            ("D", "loom", "unknown", 0.0, 1, 18, 15, False, 0),
            ("H", "forge", "card", 52.0, 1, 4, 2, False, 5),
        ],
    )
    assert documents.filter("order_id = 'D'").first().asDict(recursive=True) == {
        "order_id": "D",
        "status": "delivered",
        "purchased_at": "2024-07-01 23:30:00",
        "customer": {"id": "ana", "city": "town", "state": "NW"},
        "seller": {"id": "loom", "city": "port", "state": "SE"},
        "product": {
            "id": "kite",
            "category": "sin_categoria",
            "weight_g": 0,
            "volume_cm3": 0,
        },
        "payment": {"type": "unknown", "value": 0, "installments": 1},
        "delivery": {"promised_days": 18, "actual_days": 15, "late": False},
        "review": {"score": 0, "title": "sin_reseña", "text": ""},
    }
    product = documents.filter("order_id = 'B'").first().product
    assert product == ("rug", "home_textiles", 2_600, 27_000)


def test_order_reports(sales):
    assert collect_ordered_rows(orders.late_by_status(sales.orders)) == [
        ("delivered", 6, 6, 2, "33.33"),
        ("shipped", 1, 0, 0, None),
    ]
    assert collect_ordered_rows(orders.category_review_scores(sales)) == [
        ("home textiles", 3, "2.67"),
        ("Cerámica ", 2, "4.00"),
        ("cutlery", 3, "4.00"),
        (None, 0, None),
    ]
    avg_price_by_state = collect_ordered_rows(orders.state_ticket(sales))
    assert avg_price_by_state == [
        ("SE", 3, "128.13"),
        ("NW", 2, "19.75"),
        ("EA", 1, "60.00"),
    ]
    scores_by_status = collect_ordered_rows(orders.status_review_scores(sales))
    assert scores_by_status == [("delivered", 5, "3.50"), ("shipped", 1, None)]


def test_document_reports(documents):
    split = collect_ordered_rows(deliveries.delivery_split(documents))
    assert split == [(False, "A tiempo", 3, 7.0), (True, "Tardío", 2, 17.0)]
    assert collect_ordered_rows(deliveries.top_late_states(documents)) == [
        ("SE", 2, 6.0)
    ]
    worst_categories = collect_ordered_rows(deliveries.worst_categories(documents, k=2))
    assert worst_categories == [("home_textiles", 2, 1.5), ("ceramica", 1, 4.0)]
    assert [
        row[0] for row in collect_ordered_rows(deliveries.problem_orders(documents))
    ] == ["B", "C"]
    assert deliveries.document_totals(documents).first() == (5, 2, 2)
    weekly_buckets = collect_ordered_rows(deliveries.delivery_day_buckets(documents))
    assert weekly_buckets == [("0", 2), ("7", 1), ("14", 1), ("21", 1)]
    five_day_buckets_df = deliveries.delivery_day_buckets(
        documents, deliveries.FIVE_DAY_BOUNDS
    )
    assert collect_ordered_rows(five_day_buckets_df) == [
        ("0", 2),
        ("5", 1),
        ("15", 1),
        ("20", 1),
    ]
    assert collect_ordered_rows(exploration.state_late_rate(documents)) == [
        ("SE", 3, 2 / 3),
        ("NW", 2, 0.0),
    ]


def test_seller_reports_apply_min_orders_threshold(documents):
    assert collect_ordered_rows(deliveries.late_sellers_by_count(documents)) == []
    sellers_by_rate = collect_ordered_rows(
        deliveries.late_sellers_by_rate(documents, min_orders=3)
    )
    assert sellers_by_rate == [("loom", 3, 2, 2 / 3)]
    assert collect_ordered_rows(
        deliveries.late_sellers_by_count(documents, min_orders=1)
    ) == [
        ("loom", "loom...", "SE", 3, 2, 66.7),
        ("forge", "forge...", "EA", 1, 0, 0.0),
        ("kiln", "kiln...", "NW", 1, 0, 0.0),
    ]


def test_label_encoding_and_class_weights(documents):
    features_df = flatten_features(documents)
    codes = label_encode(features_df, ["category"]).orderBy("code").collect()
    assert [(row.code, row.value) for row in codes] == list(
        enumerate(["ceramica", "cutlery", "home_textiles", "sin_categoria"])
    )
    weights_df = features_df.select(
        "late", compute_balanced_weights(count_class_sizes(features_df))
    ).distinct()
    assert_same_rows(weights_df, [(0, 5 / 6), (1, 5 / 4)])
