"""Data quality checks on the raw exports, and audits of loading and cleaning."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.plans import inputs
from doorstep.quality import audits, constraints, integrity
from doorstep.sources.parquet import create_parquet_source


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the exports for null and duplicate primary keys, and whether duplicates conflict."""
    return constraints.check_primary_keys(create_parquet_source(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the exports for rows referencing a missing customer, order, product or seller."""
    return constraints.check_foreign_keys(create_parquet_source(spark, data_dir))


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each required column."""
    return constraints.check_required_columns(create_parquet_source(spark, data_dir))


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for negative prices and freight values, and review scores outside 1 to 5."""
    return constraints.check_value_ranges(create_parquet_source(spark, data_dir))


def check_declared_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for raw strings and numbers that exceed their declared length or precision."""
    return constraints.check_declared_types(create_parquet_source(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a load would write to each of the six tables."""
    return integrity.count_table_rows(inputs.tables(spark, data_dir))


def volume_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the minimum row counts required to accept a load, build documents and train."""
    return integrity.check_minimum_row_counts(inputs.sales(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and remaining nulls for each column of the cleaned lines."""
    return audits.profile_cleaned_nulls(inputs.sales(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the review scores imputed and category spellings merged during cleaning."""
    return audits.audit_cleaning(inputs.sales(spark, data_dir))


def order_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why loaded orders have no document, and count the omitted items and reviews."""
    return audits.audit_order_attrition(inputs.sales(spark, data_dir))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overpaid and underpaid orders, and payments with no matching order."""
    return audits.reconcile_payments(inputs.sales(spark, data_dir))


def late_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the timestamp-based and whole-day late flags disagree."""
    return audits.compare_late_rules(inputs.documents(spark, data_dir))
