"""Reconcile stored documents against documents rebuilt from the current tables."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, isnull, lit, struct, when
from pyspark.sql.types import DataType, DoubleType, StructType

from doorstep.functions.numbers import plain_decimal

MISSING = "missing"
SURPLUS = "surplus"
DIFFERS = "differs"


def diff_documents(stored_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Return one row per document missing from either side and one per mismatched leaf field.

    `field` is the dotted path of the leaf field. Both values are returned as strings.
    """
    joined_df = stored_df.select("order_id", struct("*").alias("stored")).join(
        expected_df.select("order_id", struct("*").alias("expected")),
        "order_id",
        "full",
    )
    field_comparisons = [
        struct(
            lit(path).alias("field"),
            _cast_to_string(col(f"stored.{path}"), data_type).alias("stored_value"),
            _cast_to_string(col(f"expected.{path}"), data_type).alias("expected_value"),
            expr(f"stored.{path} <=> expected.{path}").alias("agrees"),
        )
        for path, data_type in _iter_leaf_fields(stored_df.schema)
    ]
    diff_type = (
        when(isnull("stored"), MISSING)
        .when(isnull("expected"), SURPLUS)
        .otherwise(DIFFERS)
    )
    return (
        joined_df.filter("NOT stored <=> expected")
        .select(
            "order_id", diff_type.alias("finding"), inline(array(*field_comparisons))
        )
        .filter(f"NOT agrees AND (finding = '{DIFFERS}' OR field = 'order_id')")
        .select("order_id", "field", "finding", "stored_value", "expected_value")
    )


def _iter_leaf_fields(
    schema: StructType, prefix: str = ""
) -> Iterator[tuple[str, DataType]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_fields(field.dataType, f"{prefix}{field.name}.")
        else:
            yield prefix + field.name, field.dataType


def _cast_to_string(value: Column, data_type: DataType) -> Column:
    return (
        plain_decimal(value)
        if isinstance(data_type, DoubleType)
        else value.cast("string")
    )
