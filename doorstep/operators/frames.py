"""DataFrame helpers for unions, small literal tables and zero-filled aggregations."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a small list of tuples, using Arrow to avoid Python workers."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def sum_over_grid(df: DataFrame, grid: DataFrame) -> DataFrame:
    """Group `df` by the `grid` columns and sum the rest, zero-filling groups found only in `grid`."""
    measures = [name for name in df.columns if name not in grid.columns]
    zeros_df = grid.withColumns({name: lit(0) for name in measures})
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    return df.unionByName(zeros_df).groupBy(*grid.columns).agg(*sum_exprs)
