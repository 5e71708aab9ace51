"""Queries that load the raw exports into tables and track rejected rows."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from doorstep.etl import conform
from doorstep.jobs import load, validate
from doorstep.plans import inputs
from doorstep.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDER_REVIEWS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    TableSpec,
)
from doorstep.session import materialize, new_scratch_path
from doorstep.sources.parquet import create_parquet_source, read_order_csv_lines
from doorstep.sources.tables import publish


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first record per customer, if valid, and quarantine the rest."""
    return _load_table(spark, data_dir, CUSTOMERS)


def load_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first record per seller, if valid, and quarantine the rest."""
    return _load_table(spark, data_dir, SELLERS)


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first record per product, if valid, with corrected column names."""
    return _load_table(spark, data_dir, PRODUCTS)


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first record per order if it is valid and references a loaded customer."""
    return _load_table(spark, data_dir, ORDERS)


def load_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each item's first record referencing a loaded order, product and seller, if valid."""
    return _load_table(spark, data_dir, ORDER_ITEMS)


def load_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first record per review if it is valid and references a loaded order."""
    return _load_table(spark, data_dir, ORDER_REVIEWS)


def reject_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rejected rows with their reasons. The stored ledger also keeps the original values."""
    ledger = conform.reject_ledger(create_parquet_source(spark, data_dir))
    return publish(ledger, new_scratch_path(spark)).drop("original")


def parse_order_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw order CSV lines, assign each a validation status and quarantine invalid ones."""
    lines = read_order_csv_lines(spark, data_dir)
    return load.parse_order_lines(inputs.create_empty_warehouse(spark), lines)


def validate_loaded_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all six tables, then count rows, check for orphans and write the initial reports."""
    warehouse = inputs.create_empty_warehouse(spark)
    load.load_all(warehouse, create_parquet_source(spark, data_dir))
    return validate.validate_tables(warehouse)


def publish_sql_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six tables into a new SQL namespace and describe them via the catalog."""
    warehouse = inputs.create_empty_warehouse(spark)
    exports = create_parquet_source(spark, data_dir)
    return load.publish_tables(warehouse, exports, f"doorstep_{uuid.uuid4().hex}")


def _load_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    warehouse = inputs.create_empty_warehouse(spark)
    exports = create_parquet_source(spark, data_dir)
    load.load_table(warehouse, spec, exports(spec), parents=conform.conformed(exports))
    return warehouse.read(spec)
