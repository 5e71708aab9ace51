"""The loaded data as four DataFrames joinable on `order_id`: orders, items, reviews and payments."""

from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from doorstep.etl.conform import DuplicateKeyFilter, conformed, first_valid_rows
from doorstep.functions.numbers import package_volume
from doorstep.operators.dedup import dedup_keep_first
from doorstep.operators.joins import skew_safe_join, filter_by_changed_keys
from doorstep.operators.sieves import build_membership_filter
from doorstep.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDER_REVIEWS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
    TableSource,
    TableSpec,
)
from doorstep.session import concurrently, materialize
from doorstep.sources.tables import scratch_table


class Sales:
    """Sales data read from the loaded `tables`, with payments read from the raw `exports`."""

    def __init__(self, tables: TableSource, exports: TableSource | None = None):
        self.tables = tables
        self.exports = exports

    @cached_property
    def orders(self) -> DataFrame:
        """Orders enriched with the customer's unique id and address."""
        return with_customer(self.tables(ORDERS), self.tables(CUSTOMERS))

    @cached_property
    def items(self) -> DataFrame:
        """Items enriched with product category, weight and volume, and the seller's address."""
        return with_catalogue(
            self.tables(ORDER_ITEMS), self.tables(PRODUCTS), self.tables(SELLERS)
        )

    @cached_property
    def first_items(self) -> DataFrame:
        """The row of `items` with the lowest `item_seq` per order, used to represent the order."""
        # Loaded items have valid foreign keys, so it is safe to deduplicate before joining.
        first_items = _first_item_per_order(self.tables(ORDER_ITEMS))
        return with_catalogue(first_items, self.tables(PRODUCTS), self.tables(SELLERS))

    @cached_property
    def reviews(self) -> DataFrame:
        return self.tables(ORDER_REVIEWS)

    @cached_property
    def payments(self) -> DataFrame:
        if self.exports is None:
            raise ValueError("Payments are never loaded, so they need the exports.")
        return self.exports(PAYMENTS)

    def order_ids(self, spec: TableSpec) -> DataFrame:
        """Return the `order_id` of every item or review without joining; may include extra rows."""
        return self.tables(spec).select("order_id")


class MaterializedSales(Sales):
    """Sales with the `orders` and `items` joins materialized once for reuse across reports."""

    def __init__(self, sales: Sales):
        super().__init__(sales.tables, sales.exports)
        tasks = [partial(scratch_table, df) for df in (sales.orders, sales.items)]
        self.orders, self.items = concurrently(sales.orders.sparkSession, tasks)


class FilteredSales(Sales):
    """Sales for the orders that match `condition`, intended for highly selective conditions.

    An approximate membership filter drops most items and payments of other orders before any
    shuffle. Its few false positives are removed by the join to orders.
    """

    def __init__(self, sales: Sales, condition: Column):
        super().__init__(sales.tables, sales.exports)
        self.orders = materialize(sales.orders.filter(condition))
        key_filter = build_membership_filter(
            self.orders, ["order_id"], self.orders.count()
        )
        self.items = sales.items.filter(key_filter)
        self.first_items = sales.first_items.filter(key_filter)
        self.reviews = sales.reviews.filter(key_filter)
        self.payments = sales.payments.filter(key_filter)


class RawSales(Sales):
    """Sales conformed on the fly, scanning each export once.

    A single join to each parent table handles both foreign key validation and enrichment. As a
    result, `items` and `reviews` still contain rows whose order is not loaded. These are dropped by
    the join to orders, or included once the order arrives in the change feed.

    Customers, products and sellers come from `tables` if they are already loaded. When full rows
    are needed, the duplicate key filter `repeats` lets most skip the shuffle but costs extra scans.
    """

    def __init__(
        self,
        exports: TableSource,
        tables: TableSource | None = None,
        repeats: DuplicateKeyFilter | None = None,
    ):
        super().__init__(tables or conformed(exports, repeats), exports)
        self._repeats = repeats

    def order_ids(self, spec: TableSpec) -> DataFrame:
        return self.exports(spec).select("order_id")

    @cached_property
    def orders(self) -> DataFrame:
        orders = first_valid_rows(ORDERS, self.exports(ORDERS), repeats=self._repeats)
        return with_customer(orders, self.tables(CUSTOMERS))

    @cached_property
    def items(self) -> DataFrame:
        parents = self.tables(PRODUCTS), self.tables(SELLERS)
        return _valid_items(self.exports(ORDER_ITEMS), *parents, self._repeats)

    @cached_property
    def first_items(self) -> DataFrame:
        return _first_item_per_order(self.items)

    @cached_property
    def reviews(self) -> DataFrame:
        return first_valid_rows(
            ORDER_REVIEWS, self.exports(ORDER_REVIEWS), repeats=self._repeats
        )


class FeedSales(RawSales):
    """Sales for the orders in a change feed, given as at most `max_orders` conformed rows.

    All other inputs are filtered to these orders at scan time, so only matching rows are shuffled.
    `orders` is read several times and should be stored or materialized.
    """

    def __init__(self, sales: RawSales, orders: DataFrame, max_orders: int):
        super().__init__(sales.exports, sales.tables)
        self._changed = orders
        self._count = max_orders

    @cached_property
    def orders(self) -> DataFrame:
        customers = filter_by_changed_keys(
            self.tables(CUSTOMERS), self._changed, "customer_id", self._count
        )
        return with_customer(self._changed, customers)

    @cached_property
    def raw_items(self) -> DataFrame:
        """All raw item records for the changed orders."""
        return materialize(self._named(ORDER_ITEMS))

    @cached_property
    def raw_reviews(self) -> DataFrame:
        """All raw records that share a `review_id` with a review of a changed order.

        Deduplication keeps the first record, which may belong to a different order.
        """
        review_ids = materialize(self._named(ORDER_REVIEWS).select("review_id"))
        return materialize(
            filter_by_changed_keys(
                self.exports(ORDER_REVIEWS), review_ids, "review_id", review_ids.count()
            )
        )

    @cached_property
    def items(self) -> DataFrame:
        raw = self.raw_items
        row_count = self.raw_items.count()
        products = filter_by_changed_keys(
            self.tables(PRODUCTS), raw, "product_id", row_count
        )
        return _valid_items(
            raw,
            products,
            filter_by_changed_keys(self.tables(SELLERS), raw, "seller_id", row_count),
        )

    @cached_property
    def reviews(self) -> DataFrame:
        return first_valid_rows(ORDER_REVIEWS, self.raw_reviews)

    @cached_property
    def payments(self) -> DataFrame:
        return self._named(PAYMENTS)

    def _named(self, spec: TableSpec) -> DataFrame:
        return filter_by_changed_keys(
            self.exports(spec), self._changed, "order_id", self._count
        )


def with_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner join orders to customers, adding the unique customer id and delivery address."""
    customer_dim = customers.selectExpr(
        "customer_id",
        "customer_unique_id",
        "zip_code AS customer_zip",
        "city AS customer_city",
        "state AS customer_state",
    )
    return skew_safe_join(orders, customer_dim, "customer_id")


def with_catalogue(
    items: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Inner join items to products and sellers, adding product attributes and seller address."""
    volume = package_volume(col("length_cm"), col("height_cm"), col("width_cm"))
    product_dim = products.select(
        "product_id", "category_name", "weight_g", volume.alias("volume_cm3")
    )
    seller_dim = sellers.selectExpr(
        "seller_id",
        "zip_code AS seller_zip",
        "city AS seller_city",
        "state AS seller_state",
    )
    return skew_safe_join(
        skew_safe_join(items, product_dim, "product_id"), seller_dim, "seller_id"
    )


def _first_item_per_order(items: DataFrame) -> DataFrame:
    return dedup_keep_first(items, ["order_id"], ["item_seq"])


def _valid_items(
    raw: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    repeats: DuplicateKeyFilter | None = None,
) -> DataFrame:
    joined = with_catalogue(raw, products, sellers)
    added_columns = [name for name in joined.columns if name not in raw.columns]
    return first_valid_rows(ORDER_ITEMS, joined, keep=added_columns, repeats=repeats)
