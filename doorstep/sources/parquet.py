"""Read raw exports stored as Parquet, with one `<name>.parquet` file or folder per export."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from doorstep.schema import (
    ORDER_UPDATE_SCHEMA,
    ZIP_POINT_SCHEMA,
    TableSource,
    TableSpec,
)


def create_parquet_source(spark: SparkSession, folder: str) -> TableSource:
    """Create a `TableSource` that lazily reads exports such as `raw_orders.parquet`."""

    @cache
    def read(spec: TableSpec) -> DataFrame:
        return spark.read.schema(spec.raw_schema).parquet(
            f"{folder}/{spec.raw_name}.parquet"
        )

    return read


def read_order_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Read the order change feed."""
    return spark.read.schema(ORDER_UPDATE_SCHEMA).parquet(
        f"{folder}/order_updates.parquet"
    )


def read_order_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw CSV lines of an order export with their line numbers."""
    schema = "line_no bigint, csv_text string"
    return spark.read.schema(schema).parquet(f"{folder}/order_csv_lines.parquet")


def read_zip_points(spark: SparkSession, folder: str) -> DataFrame:
    """Read address coordinates, with multiple rows per zip code."""
    return spark.read.schema(ZIP_POINT_SCHEMA).parquet(f"{folder}/zip_points.parquet")
