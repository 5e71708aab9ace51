"""Seller late rates, updated incrementally from deliveries, corrections and cancellations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, try_divide

from doorstep.etl.lines import is_delivered, is_late
from doorstep.etl.sales import RawSales
from doorstep.etl.updates import latest_orders, filter_valid_updates
from doorstep.reports.deliveries import MIN_SELLER_ORDERS
from doorstep.schema import CUSTOMERS
from doorstep.session import materialize
from doorstep.sources.buckets import BucketedTable, lookup_table
from doorstep.streaming.core import StreamJob
from doorstep.streaming.totals import StoredTotals


class LateSellers(StreamJob):
    """Initializes seller totals from the loaded orders, then applies each update as a delta.

    For every order with items, `contributions` stores its seller, its current contribution to the
    totals, and the update version it came from. A newer update retracts exactly that contribution.
    """

    CONTRIBUTIONS = """
        order_id string, seller_id string, orders int, late_orders int,
        version struct<changed_at: timestamp_ntz, update_id: bigint>
    """

    def __init__(
        self,
        updates: DataFrame,
        sales: RawSales,
        location: str,
        min_orders: int = MIN_SELLER_ORDERS,
    ):
        super().__init__(updates.sparkSession, location)
        self.updates = updates
        self.sales = sales
        self.min_orders = min_orders
        self.customers = lookup_table(
            sales.tables(CUSTOMERS).select("customer_id"), "customer_id"
        )
        self.contributions = BucketedTable(
            self.spark,
            f"{self.location}/contributions",
            self.CONTRIBUTIONS,
            ["order_id"],
        )
        self.totals = StoredTotals(
            self.spark,
            f"{self.location}/sellers",
            "seller_id string",
            ["orders", "late_orders"],
        )
        if not self.totals.table.exists():
            self._start_from_loaded_orders()

    def changes(self) -> DataFrame:
        return self.updates

    def apply(self, changes: DataFrame, row_count: int, batch_id: int) -> None:
        customers = self.customers.matching(changes, row_count)
        latest = _with_seller_contributions(
            latest_orders(filter_valid_updates(changes, customers))
        )
        previous = self.contributions.matching(changes, row_count).selectExpr(
            "order_id", "seller_id", "struct(orders, late_orders, version) AS before"
        )
        updated = materialize(
            latest.withColumn("version", struct("changed_at", "update_id"))
            .select("order_id", "orders", "late_orders", "version")
            .join(previous, "order_id")
            .filter("before.version IS NULL OR before.version < version")
        )
        deltas = updated.selectExpr(
            "seller_id",
            "orders - before.orders AS orders",
            "late_orders - before.late_orders AS late_orders",
        )
        # Update the totals first: the deltas can't be recomputed once the contributions are merged.
        self.totals.add(deltas, row_count, batch_id)
        self.contributions.merge(updated)

    def result(self) -> DataFrame:
        sellers = self.totals.read().filter(col("orders") >= self.min_orders)
        return sellers.withColumn("late_rate", try_divide("late_orders", "orders"))

    def _start_from_loaded_orders(self) -> None:
        initial = _with_seller_contributions(self.sales.orders).select(
            "order_id", "orders", "late_orders"
        )
        self.contributions.replace(
            self.sales.first_items.join(initial, "order_id", "left")
            .fillna(0, ["orders", "late_orders"])
            .withColumn("version", lit(None))
        )
        self.totals.start_from(self.contributions.read())


def _with_seller_contributions(orders: DataFrame) -> DataFrame:
    """Add 0/1 columns for each order's contribution to its seller's totals."""
    flags = {"orders": is_delivered(), "late_orders": is_delivered() & is_late()}
    return orders.withColumns({name: flag.cast("int") for name, flag in flags.items()})
