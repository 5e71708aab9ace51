"""Train/test splitting and class balancing for labelled orders."""

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from doorstep.functions.numbers import safe_percent
from doorstep.operators.sampling import build_exact_sample_filter

SEED = 42
TEST_FRACTION = Fraction(1, 5)
TRAIN, TEST = "train", "test"


class ClassSizes(NamedTuple):
    """Row counts per class, indexable by label (0 or 1)."""

    on_time: int
    late: int

    @property
    def total(self) -> int:
        return self.on_time + self.late

    def held_out(self, test_fraction: Fraction = TEST_FRACTION) -> "ClassSizes":
        """Return test set class sizes, rounding the total up and the late count to the nearest."""
        total = math.ceil(self.total * test_fraction)
        late = (2 * total * self.late + self.total) // (2 * self.total) if total else 0
        return ClassSizes(total - late, late)


def count_class_sizes(df: DataFrame) -> ClassSizes:
    """Count the rows of each class."""
    return ClassSizes(
        *df.selectExpr("count_if(late = 0)", "count_if(late = 1)").first()
    )


def build_class_sample_filter(
    df: DataFrame, class_sizes: ClassSizes, sample_sizes: ClassSizes, seed: int
) -> Column:
    """Build a predicate that samples exactly `sample_sizes` rows per class by `order_id`."""
    on_time_filter, late_filter = (
        build_exact_sample_filter(
            df.filter(f"late = {label}"),
            class_sizes[label],
            sample_sizes[label],
            "order_id",
            seed,
        )
        for label in (0, 1)
    )
    return when(col("late") == 1, late_filter).otherwise(on_time_filter)


def stratified_split(
    df: DataFrame,
    class_sizes: ClassSizes | None = None,
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a `split` column with exact train and test sizes, stratified by `late`.

    The split is deterministic across clusters. `df` is scanned several times, so it should be
    stored or materialized. Pass `class_sizes` if already known to avoid recounting.
    """
    class_sizes = class_sizes or count_class_sizes(df)
    is_test = build_class_sample_filter(
        df, class_sizes, class_sizes.held_out(test_fraction), seed
    )
    return df.withColumn("split", when(is_test, TEST).otherwise(TRAIN))


def compute_balanced_weights(class_sizes: ClassSizes) -> Column:
    """Return row weights with a mean of 1 that give both classes the same total weight."""
    class_size = when(col("late") == 1, class_sizes.late).otherwise(class_sizes.on_time)
    return class_sizes.total / (2.0 * class_size)


def undersample(df: DataFrame, class_sizes: ClassSizes, seed: int = SEED) -> DataFrame:
    """Undersample the majority class to the minority class size, independently of the split."""
    minority_size = min(class_sizes)
    return df.filter(
        build_class_sample_filter(
            df, class_sizes, ClassSizes(minority_size, minority_size), seed + 1
        )
    )


def summarize_split(split_df: DataFrame) -> DataFrame:
    """Return each class's count and percentage per split, and its balanced training weight."""
    split_window = Window.partitionBy("split")
    orders = col("orders")
    split_total = F.sum("orders").over(split_window)
    weight = split_total / (count("*").over(split_window) * orders)
    return (
        split_df.groupBy("split", "late")
        .agg(count("*").alias("orders"))
        .withColumns(
            {
                "share_pct": safe_percent(orders, split_total),
                "class_weight": when(col("split") == TRAIN, weight),
            }
        )
    )
