"""Full order documents that, unlike the standard ones, retain every item, payment and review."""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
)

from doorstep.etl.sales import Sales
from doorstep.operators.joins import fk_filter, skew_safe_join
from doorstep.operators.ordering import running_totals
from doorstep.operators.sieves import build_frequent_key_filter
from doorstep.schema import LINE_NO_COL, ORDER_ITEMS, ORDER_REVIEWS
from doorstep.session import concurrently


class _ArrayFieldSpec(NamedTuple):
    """A document's array field: its name, source rows, sort column and element fields."""

    name: str
    rows: DataFrame
    order_by: str
    fields: tuple[str, ...]

    def as_lists(self, *keys: str) -> DataFrame:
        entry = struct(self.order_by, struct(*self.fields).alias("member"))
        sorted_array = sort_array(collect_list(entry))["member"]
        return self.rows.groupBy(*keys).agg(sorted_array.alias(self.name))


def full_order_documents(sales: Sales) -> DataFrame:
    """Return one row per order of any status, with `order_items`, `payments` and `reviews` arrays.

    Each array is aggregated separately to avoid join fan-out. Every order must fit in a single
    row; use `paged_order_documents` if some may be too large.
    """
    specs = _array_field_specs(sales)
    documents = _select_order_headers(sales)
    for spec in specs:
        # Drop orphans first so a placeholder id with no matching order cannot build a huge array.
        filtered_spec = spec._replace(
            rows=fk_filter(spec.rows, sales.orders, "order_id")
        )
        documents = documents.join(
            filtered_spec.as_lists("order_id"), "order_id", "left"
        )
    return _fill_null_arrays(documents, specs)


def paged_order_documents(sales: Sales, page_size: int = 100) -> DataFrame:
    """Split full documents into zero-indexed pages with at most `page_size` elements per array.

    No task holds more than one page of an order at a time, and each page fits a document store's
    size limit. Concatenating an order's pages in sequence reconstructs its full document.
    """

    def paginate(
        spec: _ArrayFieldSpec, order_ids: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return first-page and later-page arrays, ranking only orders that may exceed a page."""
        df = spec.rows.select("order_id", *sorted({spec.order_by, *spec.fields}))
        may_overflow = build_frequent_key_filter(
            order_ids, ["order_id"], more_than=page_size
        )
        ranked = running_totals(
            df.filter(may_overflow), [spec.order_by], {"rank": lit(1)}, ["order_id"]
        )
        paged = ranked.withColumn("page", expr(f"(rank - 1) div {page_size:d}"))
        first_page = df.filter(~may_overflow).union(
            paged.filter("page = 0").select(*df.columns)
        )
        return (
            spec._replace(rows=first_page.repartition("order_id")).as_lists("order_id"),
            spec._replace(rows=paged.filter("page > 0")).as_lists("order_id", "page"),
        )

    specs = _array_field_specs(sales)
    headers = _select_order_headers(sales)
    order_ids = (
        sales.order_ids(ORDER_ITEMS),
        sales.payments,
        sales.order_ids(ORDER_REVIEWS),
    )
    tasks = (partial(paginate, *pair) for pair in zip(specs, order_ids, strict=True))
    first_arrays, later_arrays = zip(
        *concurrently(headers.sparkSession, tasks), strict=True
    )
    first_pages = reduce(
        lambda acc, df: acc.join(df, "order_id", "left"),
        first_arrays,
        headers.selectExpr("order_id", "0L AS page", "* EXCEPT (order_id)"),
    )
    later_pages = reduce(
        lambda acc, df: acc.join(df, ["order_id", "page"], "full"), later_arrays
    )
    documents = first_pages.unionByName(
        skew_safe_join(headers, later_pages, "order_id")
    )
    return _fill_null_arrays(documents, specs)


def _select_order_headers(sales: Sales) -> DataFrame:
    return sales.orders.selectExpr(
        "order_id", "order_status AS status", "customer_unique_id"
    )


def _array_field_specs(sales: Sales) -> list[_ArrayFieldSpec]:
    item_fields = ("item_seq", "product_id", "seller_id", "price", "freight_value")
    payment_fields = ("payment_type", "payment_installments", "payment_value")
    review_fields = ("review_id", "review_score", "comment_message")
    return [
        _ArrayFieldSpec("order_items", sales.items, "item_seq", item_fields),
        _ArrayFieldSpec("payments", sales.payments, LINE_NO_COL, payment_fields),
        _ArrayFieldSpec("reviews", sales.reviews, "review_id", review_fields),
    ]


def _fill_null_arrays(documents: DataFrame, specs: list[_ArrayFieldSpec]) -> DataFrame:
    return documents.withColumns(
        {spec.name: coalesce(spec.name, array()) for spec in specs}
    )
