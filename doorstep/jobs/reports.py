"""Job that publishes the standard delivery reports."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from doorstep.operators.frames import union_all
from doorstep.reports import deliveries
from doorstep.sources.tables import StoredTable, publish_all


class Report(NamedTuple):
    """A report builder and the SQL expressions that map its output to the combined summary."""

    build: Callable[[DataFrame], DataFrame]
    item: str
    orders: str
    metric: str


STANDARD_REPORTS = (
    Report(deliveries.delivery_split, "label", "orders", "mean_days"),
    Report(
        deliveries.top_late_states, "customer_state", "late_orders", "mean_extra_days"
    ),
    Report(deliveries.worst_categories, "category", "orders", "mean_score"),
    Report(deliveries.problem_orders, "order_id", "1", "review.score"),
    Report(deliveries.delivery_day_buckets, "bucket", "orders", "NULL"),
    Report(deliveries.late_sellers_by_count, "seller_id", "orders", "late_pct"),
)


def run_reports(collection: StoredTable, output: str) -> DataFrame:
    """Write each standard report and the collection's `totals` under `output`.

    Returns a combined summary with one row per report row, read back from storage.
    """
    documents = collection.read()
    reports = {report.build.__name__: report for report in STANDARD_REPORTS}
    builders = {
        name: partial(report.build, documents) for name, report in reports.items()
    }
    builders["totals"] = partial(deliveries.document_totals, documents)
    published = publish_all(collection.spark, builders, output)
    return union_all(
        published[name].selectExpr(
            f"'{name}' AS report",
            "position",
            f"{report.item} AS item",
            f"bigint({report.orders}) AS orders",
            f"double({report.metric}) AS metric",
        )
        for name, report in reports.items()
    )
