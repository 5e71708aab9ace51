"""Integrity checks on the loaded tables: row counts, orphan records and minimum data volume."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from doorstep.etl.lines import is_delivered, item_counts
from doorstep.etl.sales import Sales
from doorstep.operators.frames import union_all
from doorstep.operators.joins import find_orphans
from doorstep.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    TABLES,
    TableSource,
)

MIN_ORDERS = 1_000
"""Minimum number of stored orders. A lower count is treated as a missing or failed load."""

MIN_DELIVERIES = 500
"""Minimum number of orders with a delivery timestamp required to build documents."""

MIN_MODEL_ROWS = 50
"""Minimum number of documents required to split the data and train a model."""


def count_table_rows(tables: TableSource) -> DataFrame:
    """Return the row count of each of the six tables."""
    return union_all(
        tables(spec).agg(
            lit(spec.name).alias("table_name"), count("*").alias("row_count")
        )
        for spec in sorted(TABLES, key=lambda spec: spec.name)
    )


def orphan_orders(tables: TableSource) -> DataFrame:
    """Return the keys of orders with no matching customer."""
    return find_orphans(tables(ORDERS), tables(CUSTOMERS), "customer_id").select(
        *ORDERS.key
    )


def orphan_items(tables: TableSource) -> DataFrame:
    """Return the keys of order items with no matching product."""
    return find_orphans(tables(ORDER_ITEMS), tables(PRODUCTS), "product_id").select(
        *ORDER_ITEMS.key
    )


def check_minimum_row_counts(sales: Sales) -> DataFrame:
    """Check order, delivery and document counts against the minimums for downstream stages."""
    checks = (
        ("orders", count("*"), MIN_ORDERS),
        ("deliveries", count("customer_delivery_timestamp"), MIN_DELIVERIES),
        (
            "model_rows",
            count_if(is_delivered() & col("items").isNotNull()),
            MIN_MODEL_ROWS,
        ),
    )
    result_structs = [
        struct(
            lit(check_name).alias("gate"),
            observed.alias("observed"),
            lit(minimum).cast("long").alias("minimum"),
            (observed >= minimum).alias("passed"),
        )
        for check_name, observed, minimum in checks
    ]
    return (
        sales.orders.join(item_counts(sales.items), "order_id", "left")
        .agg(array(*result_structs).alias("gates"))
        .select(inline("gates"))
    )
