"""An interpretable logistic regression baseline on the numeric features."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, stddev_pop, struct

from doorstep.ml.examples import NotEnoughData
from doorstep.ml.models import assemble_features
from doorstep.ml.split import compute_balanced_weights, count_class_sizes
from doorstep.operators.frames import create_dataframe
from doorstep.quality.integrity import MIN_MODEL_ROWS
from doorstep.session import materialize

FEATURES = (
    "promised_days",
    "weight_g",
    "volume_cm3",
    "payment_value",
    "payment_installments",
)

PENALTY = 0.005
"""L2 regularization strength: the weight of the squared coefficients relative to the mean loss."""

SCHEMA = "term string, odds_ratio double"


def fit_logistic_baseline(
    features_df: DataFrame, features: Sequence[str] = FEATURES, penalty: float = PENALTY
) -> DataFrame:
    """Fit the baseline and return each feature's late-delivery odds ratio per standard deviation.

    Trains to convergence on all rows, with balanced class weights.
    """
    train_df = materialize(features_df.select("late", *features))
    class_sizes = count_class_sizes(train_df)
    if class_sizes.total < MIN_MODEL_ROWS or not all(class_sizes):
        raise NotEnoughData(f"{class_sizes} are too few to fit on.")

    feature_stats = train_df.agg(
        *(
            struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
            for name in features
        )
    ).first()
    standardized = {
        name: (col(name) - mean) / stddev if has_variance else lit(0.0)
        for name, (mean, stddev, has_variance) in zip(
            features, feature_stats, strict=True
        )
    }
    weighted_df = train_df.withColumns(
        {**standardized, "weight": compute_balanced_weights(class_sizes)}
    )
    model = LogisticRegression(
        labelCol="late",
        weightCol="weight",
        regParam=2 * penalty,
        standardization=False,
        maxIter=500,
        tol=1e-13,
    ).fit(assemble_features(weighted_df, features))

    terms = [
        *zip(features, model.coefficients, strict=True),
        ("intercept", model.intercept),
    ]
    return create_dataframe(
        features_df.sparkSession,
        [(name, math.exp(coef)) for name, coef in terms],
        SCHEMA,
    )
