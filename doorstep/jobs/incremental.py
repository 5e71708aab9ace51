"""Incremental jobs that apply the change feed to orders and documents, writing only changes.

The warehouse keeps a state table with the latest update per order. Each job first merges its
updates into that table and then syncs the affected orders with it. The jobs are thus idempotent:
the feed may arrive in batches, out of order or with duplicates, and interrupted jobs can be rerun.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from doorstep.etl.conform import add_rejection_reason, rename_select, screen
from doorstep.etl.documents import order_documents
from doorstep.etl.sales import FeedSales, RawSales
from doorstep.etl.updates import as_orders, latest_version_per_order
from doorstep.operators.joins import broadcast_if_small, filter_by_changed_keys
from doorstep.schema import (
    CUSTOMERS,
    LINE_NO_COL,
    ORDER_ITEMS,
    ORDER_REVIEWS,
    ORDERS,
    TableSource,
    TableSpec,
)
from doorstep.session import concurrently, materialize
from doorstep.sources.warehouse import Warehouse

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def upsert_orders(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Upsert the latest valid update per order into the orders table and quarantine invalid ones.

    Returns the merged table with the `action` taken on each row. Only inserted and updated rows
    are written.
    """
    changes = _merge_orders(
        warehouse, _record_updates(warehouse, warehouse.read(CUSTOMERS), updates)
    )
    actions = broadcast_if_small(changes.select("order_id", "action"), changes.count())
    return (
        warehouse.read(ORDERS)
        .join(actions, "order_id", "left")
        .fillna({"action": UNCHANGED})
    )


def refresh_documents(
    warehouse: Warehouse, sales: RawSales, updates: DataFrame
) -> DataFrame:
    """Rebuild the documents for the orders in the feed and return the updated collection.

    Items and reviews are read from the exports, so those that arrived before their order are now
    included. If an order no longer qualifies, its document is deleted.
    """
    orders = _record_updates(warehouse, sales.tables(CUSTOMERS), updates)
    _merge_documents(warehouse, FeedSales(sales, orders, orders.count()))
    return warehouse.documents.read()


def update_tables(
    warehouse: Warehouse, exports: TableSource, updates: DataFrame
) -> FeedSales:
    """Merge the feed into the orders, load their items and reviews, and return the affected sales.

    Rows quarantined for a missing order are released once that order arrives.
    """
    orders = _record_updates(warehouse, warehouse.read(CUSTOMERS), updates)
    _merge_orders(warehouse, orders)
    changed_sales = FeedSales(RawSales(exports, warehouse.read), orders, orders.count())
    children = {
        ORDER_ITEMS: changed_sales.raw_items,
        ORDER_REVIEWS: changed_sales.raw_reviews,
    }
    concurrently(
        warehouse.spark,
        (partial(_reload, warehouse, *pair) for pair in children.items()),
    )
    return changed_sales


def apply_feed(warehouse: Warehouse, exports: TableSource, updates: DataFrame) -> None:
    """Incrementally update the tables and documents to match the result of a full rebuild."""
    _merge_documents(warehouse, update_tables(warehouse, exports, updates))


def _record_updates(
    warehouse: Warehouse, customers: DataFrame, updates: DataFrame
) -> DataFrame:
    """Validate and record the updates, and return the latest state of each affected order."""
    customers = filter_by_changed_keys(
        customers, updates, "customer_id", updates.count()
    )
    validated = materialize(add_rejection_reason(ORDERS, updates, lambda _: customers))
    valid_updates = as_orders(validated.filter("reason IS NULL"))
    state_table = warehouse.latest_updates
    if state_table.exists():
        valid_updates = valid_updates.unionByName(
            state_table.matching(valid_updates, validated.count())
        )
    latest_versions = materialize(latest_version_per_order(valid_updates))
    writes = (
        partial(state_table.merge, latest_versions),
        partial(warehouse.revise_quarantine, "order_updates", validated, "update_id"),
    )
    concurrently(warehouse.spark, writes)
    return latest_versions.select(*ORDERS.columns)


def _merge_orders(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Upsert only new and changed orders, and return them with their `action`."""
    table = warehouse.table(ORDERS)
    row_struct = struct(*ORDERS.columns)
    existing = table.matching(orders, orders.count()).select(
        "order_id", row_struct.alias("before")
    )
    action = when(col("before").isNull(), INSERTED).when(
        col("before") != row_struct, UPDATED
    )
    changes = materialize(
        orders.join(existing, "order_id", "left")
        .select(*ORDERS.columns, action.alias("action"))
        .filter("action IS NOT NULL")
    )
    table.merge(changes)
    return changes


def _reload(warehouse: Warehouse, spec: TableSpec, raw: DataFrame) -> None:
    """Revalidate `raw` against the current parent tables and update the table and its quarantine.

    `raw` must contain all records for each key being reloaded.
    """
    row_count = raw.count()
    validated = screen(
        spec, raw, lambda parent: warehouse.table(parent).matching(raw, row_count)
    )
    warehouse.table(spec).merge(rename_select(spec, validated.filter("reason IS NULL")))
    warehouse.revise_quarantine(spec.name, validated, LINE_NO_COL)


def _merge_documents(warehouse: Warehouse, changed_sales: FeedSales) -> None:
    changes = changed_sales.orders.select("order_id").join(
        order_documents(changed_sales), "order_id", "left"
    )
    warehouse.documents.merge(changes, delete_when="delivery IS NULL")
