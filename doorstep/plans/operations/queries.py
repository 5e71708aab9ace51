"""Trial runs of routine operations, using the real exports and a scratch warehouse.

Each query runs the production code path and reports the results as read back from storage.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from doorstep.etl.sales import Sales
from doorstep.jobs import documents, incremental, load
from doorstep.jobs.backfill import MonthlyHistory, list_months
from doorstep.operators.frames import create_dataframe
from doorstep.plans import inputs
from doorstep.quality.integrity import count_table_rows
from doorstep.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, TABLES, TableSource
from doorstep.session import concurrently, new_scratch_path
from doorstep.sources.parquet import create_parquet_source, read_order_updates
from doorstep.sources.tables import publish
from doorstep.sources.warehouse import Warehouse


def reset_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, reset and reload a warehouse, reporting row counts after each step."""
    warehouse = inputs.create_empty_warehouse(spark)
    exports = create_parquet_source(spark, data_dir)
    targets = {spec.name: warehouse.table(spec) for spec in TABLES}
    targets["order_documents"] = warehouse.documents
    count_rows = partial(
        concurrently, spark, [target.count for target in targets.values()]
    )

    _fill(warehouse, exports)
    rows_before = count_rows()
    load.reset(warehouse)
    rows_after_reset = count_rows()
    exists_after_reset = [target.exists() for target in targets.values()]
    _fill(warehouse, exports)
    counts = zip(
        targets,
        rows_before,
        rows_after_reset,
        exists_after_reset,
        count_rows(),
        strict=True,
    )
    schema = """
        target string, rows_before bigint, rows_after_reset bigint, exists_after_reset boolean,
        rows_after_reload bigint
    """
    return publish(
        create_dataframe(spark, counts, schema), f"{warehouse.location}/reset_counts"
    )


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the orders table, upsert the change feed and report the outcome for each order."""
    warehouse = inputs.create_warehouse_with_tables(
        spark, data_dir, (CUSTOMERS, ORDERS)
    )
    return incremental.upsert_orders(warehouse, read_order_updates(spark, data_dir))


def refresh_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents, then rebuild only those for orders in the change feed."""
    warehouse = inputs.create_empty_warehouse(spark)
    sales = inputs.sales(spark, data_dir)
    documents.build_documents(sales, warehouse.documents)
    return incremental.refresh_documents(
        warehouse, sales, read_order_updates(spark, data_dir)
    )


def reconcile_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse, apply the change feed to its tables only, and audit the stale documents."""
    warehouse = inputs.create_empty_warehouse(spark)
    exports = create_parquet_source(spark, data_dir)
    _fill(warehouse, exports)
    incremental.update_tables(warehouse, exports, read_order_updates(spark, data_dir))
    sales = Sales(warehouse.read, exports)
    output_path = f"{warehouse.location}/reconciliation"
    return documents.reconcile_documents(sales, warehouse.documents, output_path)


def apply_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse, apply the change feed to its tables and documents, and count their rows."""
    warehouse = inputs.create_empty_warehouse(spark)
    exports = create_parquet_source(spark, data_dir)
    _fill(warehouse, exports)
    incremental.apply_feed(warehouse, exports, read_order_updates(spark, data_dir))
    document_count_df = warehouse.documents.read().selectExpr(
        "'order_documents'", "count(*)"
    )
    return count_table_rows(warehouse.read).union(document_count_df)


def backfill_documents_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill half of the months, resume to finish the rest, then overwrite the first month."""
    documents_df = inputs.create_document_table(spark, data_dir).read()
    history = MonthlyHistory(spark, new_scratch_path(spark))
    months = list_months(documents_df)
    history.backfill(documents_df, max_months=len(months) // 2)
    history.backfill(documents_df)
    if months:
        history.backfill(documents_df, first=months[0], last=months[0], replace=True)
    return history.summary()


def _fill(warehouse: Warehouse, exports: TableSource) -> None:
    load.load_all(warehouse, exports)
    documents.build_documents(Sales(warehouse.read, exports), warehouse.documents)
