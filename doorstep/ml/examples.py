"""Prepare labelled orders for training: size validation, category encoding and train/test split."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from doorstep.ml.features import apply_codes, materialize_codes
from doorstep.ml.split import (
    TEST,
    TRAIN,
    ClassSizes,
    count_class_sizes,
    stratified_split,
)
from doorstep.quality.integrity import MIN_MODEL_ROWS
from doorstep.session import concurrently, materialize


class NotEnoughData(ValueError):
    """Raised when there are too few orders, overall or in one class, to train a model."""


@dataclass(frozen=True)
class Examples:
    """Encoded feature rows with a `split` column, and the category codes used to encode them."""

    rows: DataFrame
    codes: DataFrame
    train_sizes: ClassSizes

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(col("split") == TRAIN)

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(col("split") == TEST)


def require_trainable(sizes: ClassSizes) -> ClassSizes:
    """Check that there is enough data to train on and return the training split's class sizes."""
    if sizes.total < MIN_MODEL_ROWS:
        raise NotEnoughData(
            f"{sizes.total} documents are fewer than the {MIN_MODEL_ROWS} needed."
        )
    test_sizes = sizes.held_out()
    train_sizes = ClassSizes(
        sizes.on_time - test_sizes.on_time, sizes.late - test_sizes.late
    )
    if not all(train_sizes):
        raise NotEnoughData(
            f"Training needs both classes but would have {train_sizes}."
        )
    return train_sizes


def prepare_examples(features_df: DataFrame) -> Examples:
    """Encode categories over all rows and split into train/test, or raise `NotEnoughData`."""
    features_df = materialize(features_df)
    sizes = count_class_sizes(features_df)
    train_sizes = require_trainable(sizes)
    codes, split_df = concurrently(
        features_df.sparkSession,
        [
            lambda: materialize_codes(features_df),
            lambda: stratified_split(features_df, sizes),
        ],
    )
    return Examples(apply_codes(split_df, codes), codes, train_sizes)
