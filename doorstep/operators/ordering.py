"""Ranks and running aggregates that never sort a whole table, or a whole group, in one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    least,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from doorstep.session import materialize

Ordering = Sequence[Column | str]

_RANGE_COL = "_range"
_GROUP_COL = "_group"


def top_k(
    rows: DataFrame, order_by: Ordering, k: int, number_by: Ordering | None = None
) -> DataFrame:
    """Return the first `k` rows with a 1-based `position`, numbered by `number_by` if given."""
    position = row_number().over(Window.orderBy(*(number_by or order_by)))
    return rows.orderBy(*order_by).limit(k).withColumn("position", position)


def add_row_numbers(
    rows: DataFrame, order_by: Ordering, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based `position` within its group, for groups of any size."""
    numbered = running_totals(rows, order_by, {"position": lit(1)}, partition_by)
    return numbered.withColumn("position", col("position").cast("int"))


def running_totals(
    rows: DataFrame,
    order_by: Ordering,
    values: Mapping[str, Column],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group running sum for each entry in `values`, including the current row."""
    return _compute_running_aggregate(
        rows, order_by, values, partition_by, F.sum, _add_skipping_nulls
    )


def running_minima(
    rows: DataFrame,
    order_by: Ordering,
    values: Mapping[str, Column],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group running minimum for each entry in `values`, including the current row."""
    return _compute_running_aggregate(
        rows, order_by, values, partition_by, F.min, least
    )


def _add_skipping_nulls(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


def _compute_running_aggregate(
    rows: DataFrame,
    order_by: Ordering,
    values: Mapping[str, Column],
    partition_by: Sequence[str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute running aggregates per range partition, then merge in those of earlier partitions."""
    # Range bounds are sampled, so materialize to give both consumers the same partitioning.
    partitioned_df = materialize(
        rows.repartitionByRange(*partition_by, *order_by).withColumns(
            {
                **values,
                _RANGE_COL: spark_partition_id(),
                _GROUP_COL: struct(lit(0), *partition_by),
            }
        )
    )
    preceding_window = (
        Window.partitionBy(_GROUP_COL)
        .orderBy(_RANGE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # At most one row per partition, as only its first group can continue from an earlier partition.
    prefix_aggregates = (
        partitioned_df.groupBy(_RANGE_COL, _GROUP_COL)
        .agg(*(aggregate(name).alias(name) for name in values))
        .select(
            _RANGE_COL,
            _GROUP_COL,
            count("*").over(preceding_window).alias("_earlier_ranges"),
            struct(
                *(aggregate(name).over(preceding_window).alias(name) for name in values)
            ).alias("_in"),
        )
        .filter("_earlier_ranges > 0")
    )
    running_window = (
        Window.partitionBy(_RANGE_COL, _GROUP_COL)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned_df.withColumns(
            {name: aggregate(name).over(running_window) for name in values}
        )
        .join(broadcast(prefix_aggregates), [_RANGE_COL, _GROUP_COL], "left")
        .withColumns({name: combine(col(name), col("_in")[name]) for name in values})
        .drop(_RANGE_COL, _GROUP_COL, "_earlier_ranges", "_in")
    )
