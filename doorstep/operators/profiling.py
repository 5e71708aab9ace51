"""Distributions and summary statistics.

Where supported, `weight` names a frequency column: each row counts as that many identical rows.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    inline,
    isnull,
    least,
    lit,
    percentile,
    posexplode,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from doorstep.operators.frames import create_dataframe
from doorstep.operators.joins import skew_safe_join
from doorstep.operators.ordering import add_row_numbers, running_totals
from doorstep.session import materialize


def count_by_bucket(
    df: DataFrame, column: str, boundaries: Sequence[int], default: str
) -> DataFrame:
    """Count rows per bucket `[low, high)`, labelled by `low`.

    Nulls and out-of-range values go to the `default` bucket. Returns `bucket`, `row_count` and
    `position` for non-empty buckets.
    """
    value = col(column)
    bucket_names = [*map(str, boundaries[:-1]), default]
    conditions = [(value >= low) & (value < high) for low, high in pairwise(boundaries)]
    bucket = coalesce(*map(when, conditions, bucket_names), lit(default))
    counts = [
        struct(
            lit(name).alias("bucket"), count_if(col("name") == name).alias("row_count")
        )
        for name in bucket_names
    ]
    return (
        df.select(bucket.alias("name"))
        .agg(array(*counts).alias("buckets"))
        .select(posexplode(F.filter("buckets", lambda entry: entry["row_count"] > 0)))
        .select("col.*", (col("pos") + 1).alias("position"))
    )


def compute_class_histogram(
    df: DataFrame, column: str, by: str, bins: int = 20
) -> DataFrame:
    """Compute an equal-width histogram of an integer column over each class's own range.

    The last bin includes its upper edge, empty bins have a count of 0, and a class with a single
    value gets a range of width 1 around it. Binning uses integer arithmetic to avoid rounding
    errors at the edges. Returns `by`, `bin`, `bin_start`, `bin_end` and `row_count`.
    """
    value = col("value")
    low = col("low")
    high = col("high")
    counts = materialize(
        df.select(by, col(column).cast("long").alias("value"))
        .dropna()
        .groupBy(by, "value")
        .agg(count("*").alias("row_count"))
    )
    ranges = counts.groupBy(by).agg(
        F.min(value).alias("low"), F.max(value).alias("high")
    )
    bin_index = call_function("div", (value - low) * bins, high - low)
    binned_df = skew_safe_join(counts, ranges, by).withColumn(
        "bin",
        when(high > low, least(bin_index, lit(bins - 1)))
        .otherwise(bins // 2)
        .cast("int"),
    )
    all_bins = ranges.withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
    margin = when(high == low, 0.5).otherwise(0.0)

    def get_bin_edge(index: Column) -> Column:
        return low - margin + index * (high - low + 2 * margin) / bins

    return (
        binned_df.unionByName(
            all_bins.withColumn("row_count", lit(0)), allowMissingColumns=True
        )
        .withColumns(
            {
                "bin_start": get_bin_edge(col("bin")),
                "bin_end": get_bin_edge(col("bin") + 1),
            }
        )
        .groupBy(by, "bin", "bin_start", "bin_end")
        .agg(F.sum("row_count").alias("row_count"))
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Count each non-null value of several columns in one pass, casting the values to strings.

    Returns `column_name`, `value`, `row_count`, its `share` of the column's non-null values, and
    its `position` ordered by descending count, then by value.
    """
    string_cols = [col(name).cast("string") for name in columns]
    counts = materialize(
        df.select(*string_cols, _weight(weight).alias("_weight"))
        .unpivot("_weight", list(columns), "column_name", "value")
        .filter(col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.sum("_weight").alias("row_count"))
    )
    column_totals = counts.groupBy("column_name").agg(F.sum("row_count").alias("total"))
    return (
        add_row_numbers(
            counts, [desc("row_count"), "value"], partition_by=["column_name"]
        )
        .join(broadcast(column_totals), "column_name")
        .withColumn("share", col("row_count") / col("total"))
        .select("column_name", "value", "row_count", "share", "position")
    )


def describe_numeric(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and exact quartiles of integer columns.

    Nulls are ignored. The quartiles keep one counter per distinct value, which suits columns of
    bounded range such as day counts; see `compute_grouped_median` for continuous values.
    """
    frequency = _weight(weight)

    def build_aggregates(name: str) -> Column:
        decimal_value = col(name).cast("decimal(10,0)")
        return struct(
            lit(name).alias("measure"),
            coalesce(F.sum(when(decimal_value.isNotNull(), frequency)), lit(0)).alias(
                "n"
            ),
            F.sum(decimal_value * frequency).alias("total"),
            F.sum(decimal_value * decimal_value * frequency).alias("squares"),
            percentile(name, [0.0, 0.25, 0.5, 0.75, 1.0], frequency).alias("cuts"),
        )

    n = col("n")
    total = col("total")
    sum_of_squares = col("squares")
    variance = try_divide(
        (n * sum_of_squares - total * total).cast("double"), n * (n - 1.0)
    )
    quantile_names = ["min", "p25", "p50", "p75", "max"]
    return (
        df.agg(array(*map(build_aggregates, columns)).alias("measures"))
        .select(inline("measures"))
        .select(
            "measure",
            n.alias("value_count"),
            try_divide(total.cast("double"), n).alias("mean"),
            sqrt(variance).alias("std"),
            *(
                get("cuts", index).alias(name)
                for index, name in enumerate(quantile_names)
            ),
        )
    )


def compute_grouped_median(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Compute the exact `median` per non-null key.

    Supports groups with too many rows or distinct values for a single task.
    """
    counts = materialize(
        df.select(*keys, column).dropna().groupBy(*keys, column).count()
    )
    group_sizes = counts.groupBy(*keys).agg(F.sum("count").alias("size"))
    cumulative_counts = running_totals(
        counts, [column], {"up_to": col("count")}, partition_by=keys
    )
    # The one or two middle values are those with at most half of the rows on either side.
    middle_values = skew_safe_join(cumulative_counts, group_sizes, keys).filter(
        "2 * up_to >= size AND 2 * (up_to - count) <= size"
    )
    return middle_values.groupBy(*keys).agg(avg(column).alias("median"))


def profile_nulls(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Return each column's `data_type`, `row_count` and `null_count` in one pass."""
    dtypes = [(name, data_type) for name, data_type in df.dtypes if name != weight]
    frequency = f"`{weight}`" if weight else "1"
    counts = df.selectExpr(
        f"coalesce(sum({frequency}), 0) AS _row_count",
        *(
            f"coalesce(sum({frequency}) FILTER (WHERE `{n}` IS NULL), 0) AS `{n}`"
            for n, _ in dtypes
        ),
    ).unpivot("_row_count", None, "column_name", "null_count")
    dtypes_df = create_dataframe(
        df.sparkSession, dtypes, "column_name string, data_type string"
    )
    return counts.join(dtypes_df, "column_name").select(
        "column_name", "data_type", col("_row_count").alias("row_count"), "null_count"
    )


def _weight(name: str | None) -> Column:
    return col(name) if name else lit(1)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, and row, null and distinct counts in one scan."""
    column_profiles = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("position"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            count_distinct(name).alias("distinct_count"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(array(*column_profiles).alias("columns")).select(inline("columns"))
