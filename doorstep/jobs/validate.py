"""Post-load data validation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count, lit

from doorstep.etl.lines import order_lines
from doorstep.etl.sales import MaterializedSales, Sales
from doorstep.operators.frames import union_all
from doorstep.quality.integrity import orphan_items, orphan_orders, count_table_rows
from doorstep.reports.orders import category_review_scores, late_by_status, state_ticket
from doorstep.schema import ORDERS
from doorstep.sources.tables import publish_all
from doorstep.sources.warehouse import Warehouse


def validate_tables(warehouse: Warehouse) -> DataFrame:
    """Write orphan keys, the denormalized order lines and three reports under `validation`.

    Returns the row count of each table and output. Only the orphan checks can fail.
    """
    tables = warehouse.read
    sales = MaterializedSales(Sales(tables))
    # Tie-breaker keys prevent partition skew when purchase timestamps are equal or null.
    sort_keys = [
        asc_nulls_last("purchase_timestamp"),
        "order_id",
        "item_seq",
        "review_id",
    ]
    orphan_checks = {
        "orphan_orders": lambda: orphan_orders(tables),
        "orphan_items": lambda: orphan_items(tables),
    }
    builders = orphan_checks | {
        "order_lines": lambda: order_lines(sales).orderBy(*sort_keys),
        "late_by_status": lambda: late_by_status(tables(ORDERS)),
        "category_review_scores": lambda: category_review_scores(sales),
        "state_ticket": lambda: state_ticket(sales),
    }
    published = publish_all(
        warehouse.spark, builders, f"{warehouse.location}/validation"
    )
    output_counts = [
        df.agg(lit(name).alias("check_name"), count("*").alias("row_count"))
        for name, df in published.items()
    ]
    failed = col("check_name").isin(*orphan_checks) & (col("row_count") > 0)
    table_counts = count_table_rows(tables).withColumnRenamed(
        "table_name", "check_name"
    )
    return union_all([table_counts, *output_counts]).withColumn("passed", ~failed)
