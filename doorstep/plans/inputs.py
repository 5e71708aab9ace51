"""Shared inputs for the predefined queries."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from doorstep.etl.conform import conformed, build_duplicate_key_filter
from doorstep.etl.documents import order_documents, order_records
from doorstep.etl.sales import RawSales
from doorstep.jobs.documents import build_documents
from doorstep.schema import TABLES, TableSource, TableSpec
from doorstep.session import concurrently, new_scratch_path
from doorstep.sources.parquet import create_parquet_source
from doorstep.sources.tables import StoredTable
from doorstep.sources.warehouse import Warehouse


def tables(spark: SparkSession, data_dir: str) -> TableSource:
    """Return the six conformed tables as views over the raw exports."""
    return conformed(create_parquet_source(spark, data_dir))


def sales(spark: SparkSession, data_dir: str) -> RawSales:
    """Read orders with their items, reviews and payments."""
    return RawSales(create_parquet_source(spark, data_dir))


def read_wide_sales(spark: SparkSession, data_dir: str) -> RawSales:
    """Read the same data as `sales`, tuned for queries that keep most item and review columns."""
    exports = create_parquet_source(spark, data_dir)
    duplicate_key_filter = build_duplicate_key_filter(exports)
    concurrently(spark, (partial(duplicate_key_filter, spec) for spec in TABLES))
    return RawSales(exports, repeats=duplicate_key_filter)


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flat, cleaned record per delivered order."""
    return order_records(sales(spark, data_dir))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order documents as a view, so Spark can prune unused fields."""
    return order_documents(sales(spark, data_dir))


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create a warehouse at a new path in the shared scratch directory."""
    return Warehouse(spark, new_scratch_path(spark))


def create_warehouse_with_tables(
    spark: SparkSession, data_dir: str, specs: Iterable[TableSpec]
) -> Warehouse:
    """Create a warehouse containing only the conformed rows of the given tables."""
    warehouse = create_empty_warehouse(spark)
    conformed_source = tables(spark, data_dir)
    concurrently(
        spark,
        (
            partial(warehouse.table(spec).replace, conformed_source(spec))
            for spec in specs
        ),
    )
    return warehouse


def create_document_table(spark: SparkSession, data_dir: str) -> StoredTable:
    """Write the order documents to a scratch table and return it."""
    document_table = create_empty_warehouse(spark).documents
    build_documents(sales(spark, data_dir), document_table)
    return document_table
