"""Experiments that compare several small forests without producing a final model."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from doorstep.etl.documents import to_order_documents
from doorstep.ml.examples import Examples
from doorstep.ml.features import (
    PURCHASE_TIME_FEATURES,
    apply_codes,
    purchase_time_rows,
    materialize_codes,
)
from doorstep.ml.metrics import roc_auc
from doorstep.ml.models import Forest, LateModel, Learner, fit
from doorstep.ml.split import ClassSizes, undersample
from doorstep.operators.frames import union_all
from doorstep.operators.ordering import running_totals
from doorstep.quality.integrity import MIN_MODEL_ROWS
from doorstep.session import concurrently, materialize

SMALL_FOREST = Forest(trees=40, depth=7, parts=1)


def compare_imbalance_handling(
    examples: Examples, learner: Learner = SMALL_FOREST
) -> DataFrame:
    """Compare `plain`, `weighted` and `undersampled` training on the same test set."""
    sizes = examples.train_sizes
    undersampled_sizes = ClassSizes(min(sizes), min(sizes))
    methods = {
        "plain": (examples.train, sizes, False),
        "weighted": (examples.train, sizes, True),
        "undersampled": (undersample(examples.train, sizes), undersampled_sizes, False),
    }

    def fit_and_score(method: str) -> DataFrame:
        train, train_sizes, balanced = methods[method]
        model = fit(learner, train, train_sizes, PURCHASE_TIME_FEATURES, balanced)
        return _score_test_set(model, examples.test).withColumns(
            {"method": lit(method), "train_rows": lit(train_sizes.total).cast("long")}
        )

    trials = [partial(fit_and_score, method) for method in methods]
    scored = union_all(concurrently(examples.rows.sparkSession, trials))
    prediction_counts = scored.groupBy("method", "train_rows").agg(
        count("*").alias("test_rows"),
        F.sum("late").alias("test_late"),
        expr("sum(predicted * late) AS true_positives"),
        expr("sum(predicted * (1 - late)) AS false_positives"),
    )
    return prediction_counts.join(
        roc_auc(scored, by=["method"]).select("method", "auc"), "method"
    )


def quarterly_retrain_backtest(
    records: DataFrame, learner: Learner = SMALL_FOREST
) -> DataFrame:
    """Score each quarter's purchases with a model trained only on orders delivered before it.

    Unlike a random split, this walk-forward backtest shows how quarterly retraining would have done.
    `auc` is null for quarters with insufficient training data or a missing class.
    """
    with_quarters = records.filter("purchase_timestamp IS NOT NULL").selectExpr(
        "*",
        "trunc(date(purchase_timestamp), 'quarter') AS bought_in",
        "trunc(date(greatest(purchase_timestamp, customer_delivery_timestamp)), 'quarter') "
        "AS settled_in",
    )
    quarter_cols = ["bought_in", "settled_in"]
    features_df = materialize(
        purchase_time_rows(
            to_order_documents(with_quarters, keep=quarter_cols), keep=quarter_cols
        )
    )
    encoded = apply_codes(features_df, materialize_codes(features_df))
    quarters = materialize(_quarter_sizes(features_df))

    def fit_and_score(start: date, sizes: ClassSizes) -> DataFrame:
        model = fit(
            learner,
            encoded.filter(col("settled_in") < start),
            sizes,
            PURCHASE_TIME_FEATURES,
        )
        scores = _score_test_set(model, encoded.filter(col("bought_in") == start))
        return scores.withColumn("quarter_start", lit(start))

    eligible = quarters.filter(
        f"train_rows >= {MIN_MODEL_ROWS} "
        "AND train_late NOT IN (0, train_rows) AND test_late NOT IN (0, test_rows)"
    ).selectExpr("quarter_start", "train_rows - train_late", "train_late")
    trials = [
        partial(fit_and_score, start, ClassSizes(*sizes))
        for start, *sizes in eligible.collect()
    ]
    if not trials:
        return quarters.withColumn("auc", lit(None).cast("double"))
    scored = union_all(concurrently(encoded.sparkSession, trials))
    auc_by_quarter = roc_auc(scored, by=["quarter_start"]).select(
        "quarter_start", "auc"
    )
    return quarters.join(auc_by_quarter, "quarter_start", "left")


def _quarter_sizes(features_df: DataFrame) -> DataFrame:
    """For each quarter with purchases, count prior deliveries (train) and its purchases (test)."""
    quarterly_counts = (
        features_df.selectExpr(
            "late",
            "stack(2, bought_in, 1, 0, settled_in, 0, 1) AS (quarter_start, bought, settled)",
        )
        .groupBy("quarter_start")
        .agg(
            expr("sum(bought) AS test_rows"),
            expr("sum(bought * late) AS test_late"),
            expr("sum(settled) AS settled"),
            expr("sum(settled * late) AS settled_late"),
        )
    )
    totals = {"known": col("settled"), "known_late": col("settled_late")}
    return (
        running_totals(quarterly_counts, ["quarter_start"], totals)
        .filter("test_rows > 0")
        .selectExpr(
            "quarter_start",
            "known - settled AS train_rows",
            "known_late - settled_late AS train_late",
            "test_rows",
            "test_late",
        )
    )


def _score_test_set(model: LateModel, test: DataFrame) -> DataFrame:
    return materialize(model.predict(test).select("late", "probability", "predicted"))
