"""Exact evaluation metrics for `scored` orders, with a `late` label and predicted `probability`."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    expr,
    greatest,
    inline,
    least,
    lit,
    rint,
    row_number,
    struct,
    try_divide,
    when,
)

from doorstep.functions.numbers import ratio_or_zero
from doorstep.operators.frames import create_dataframe, sum_over_grid
from doorstep.operators.ordering import running_totals
from doorstep.schema import LATE_LABEL, ON_TIME_LABEL

THRESHOLD = 0.5


def predicted_class(threshold: float = THRESHOLD) -> Column:
    """Return 1 where the probability exceeds the threshold, otherwise 0."""
    return (col("probability") > threshold).cast("int")


def confusion_matrix(scored: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Count orders by actual and predicted class, including empty cells."""
    cells = scored.select(
        "late", predicted_class(threshold).alias("predicted"), lit(1).alias("orders")
    )
    grid = create_dataframe(
        scored.sparkSession, product((0, 1), repeat=2), "late int, predicted int"
    )
    return sum_over_grid(cells, grid)


def classification_report(scored: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Report per-class precision, recall, F1 and support, accuracy and macro/weighted averages."""
    actual = col("late")
    predicted = predicted_class(threshold)
    counts = scored.agg(
        *(
            struct(
                count_if((actual == label) & (predicted == label)).alias("right"),
                count_if(predicted == label).alias("claimed"),
                count_if(actual == label).alias("support"),
            ).alias(name)
            for label, name in enumerate(("on_time", "late"))
        )
    )

    def compute_metrics(class_counts: Column) -> list[Column]:
        n_correct = class_counts["right"]
        n_predicted = class_counts["claimed"]
        support = class_counts["support"]
        ratios = (
            (n_correct, n_predicted),
            (n_correct, support),
            (2 * n_correct, n_predicted + support),
        )
        return [ratio_or_zero(*ratio) for ratio in ratios]

    def build_row(label: str, values: Sequence[Column], support: Column) -> Column:
        metric_cols = [
            v.alias(n)
            for v, n in zip(values, ("precision", "recall", "f1"), strict=True)
        ]
        return struct(lit(label).alias("label"), *metric_cols, support.alias("support"))

    on_time, late = col("on_time"), col("late")
    n_on_time = on_time["support"]
    n_late = late["support"]
    total = n_on_time + n_late
    metric_pairs = list(
        zip(compute_metrics(on_time), compute_metrics(late), strict=True)
    )
    accuracy = ratio_or_zero(on_time["right"] + late["right"], total)
    weighted_avgs = [
        ratio_or_zero(a * n_on_time + b * n_late, total) for a, b in metric_pairs
    ]
    report_rows = array(
        build_row(ON_TIME_LABEL, [a for a, _ in metric_pairs], n_on_time),
        build_row(LATE_LABEL, [b for _, b in metric_pairs], n_late),
        build_row("accuracy", [accuracy] * 3, total),
        build_row("macro avg", [(a + b) / 2 for a, b in metric_pairs], total),
        build_row("weighted avg", weighted_avgs, total),
    )
    return counts.select(inline(report_rows))


def roc_curve(scored: DataFrame, drop_intermediate: bool = True) -> DataFrame:
    """Compute the ROC curve at every distinct probability, starting from the origin.

    With `drop_intermediate`, omit points whose incoming and outgoing steps are equal.
    """
    points = _roc_points(scored)
    totals = points.agg(F.sum("negatives"), F.sum("positives")).first()
    if drop_intermediate:
        step = struct("negatives", "positives")
        next_steps = points.select(
            (col("rank") - 1).alias("rank"), step.alias("next_step")
        )
        points = points.join(next_steps, "rank", "left").filter(
            (col("rank") == 1) | ~step.eqNullSafe(col("next_step"))
        )
    curve = points.selectExpr(
        "probability AS threshold", "false_positives", "true_positives"
    )
    origin = create_dataframe(
        scored.sparkSession, [(None, 0, 0)], curve.schema.toNullable()
    )
    negatives, positives = (lit(total or 0) for total in totals)
    return origin.unionByName(curve).withColumns(
        {
            "fpr": try_divide("false_positives", negatives),
            "tpr": try_divide("true_positives", positives),
        }
    )


def roc_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ROC AUC per group: the probability that a late order outscores an on-time one.

    Ties count as half. The AUC is null unless both classes are present.
    """
    # Use decimal because the pair count overflows a long at a few billion orders.
    negatives = col("negatives").cast("decimal(18,0)")
    twice_u_statistic = F.sum(negatives * expr("2 * true_positives - positives")).cast(
        "double"
    )
    return (
        _roc_points(scored, by)
        .groupBy(*by)
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            try_divide(
                twice_u_statistic, 2.0 * F.sum("positives") * F.sum("negatives")
            ).alias("auc"),
        )
        .fillna(0, ["positives", "negatives"])
    )


def threshold_sweep(scored: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 at each whole-percent threshold; `best` marks the top F1."""
    probability = col("probability")
    nearest_pct = rint(probability * 100).cast("int")
    highest_exceeded_pct = when(probability > nearest_pct / 100, nearest_pct).otherwise(
        nearest_pct - 1
    )
    binned_df = scored.select(
        greatest(least(highest_exceeded_pct, lit(100)), lit(-1)).alias("threshold_pct"),
        col("late").alias("positives"),
        (1 - col("late")).alias("negatives"),
    )
    # Bin -1 holds orders that exceed no threshold. The windows below run over only these 102 rows.
    grid = create_dataframe(
        scored.sparkSession, zip(range(-1, 101)), "threshold_pct int"
    )
    cumulative_window = Window.orderBy(desc("threshold_pct"))
    tp = F.sum("positives").over(cumulative_window)
    fp = F.sum("negatives").over(cumulative_window)
    total_positives = F.sum("positives").over(Window.partitionBy())
    return (
        sum_over_grid(binned_df, grid)
        .select(
            "threshold_pct",
            tp.alias("true_positives"),
            fp.alias("false_positives"),
            ratio_or_zero(tp, tp + fp).alias("precision"),
            ratio_or_zero(tp, total_positives).alias("recall"),
            ratio_or_zero(2 * tp, tp + fp + total_positives).alias("f1"),
        )
        .filter("threshold_pct >= 0")
        .withColumn(
            "best", row_number().over(Window.orderBy(desc("f1"), "threshold_pct")) == 1
        )
    )


def _roc_points(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count orders per class at each distinct probability, and cumulatively at or above it."""
    counts = scored.groupBy(*by, "probability").agg(
        count_if(col("late") == 0).alias("negatives"),
        count_if(col("late") == 1).alias("positives"),
    )
    totals = {
        "rank": lit(1),
        "false_positives": col("negatives"),
        "true_positives": col("positives"),
    }
    return running_totals(counts, [desc("probability")], totals, partition_by=by)
