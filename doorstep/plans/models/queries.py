"""Features, splits and models. A query that finds too little to train on returns no rows."""

import logging
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from doorstep.etl.documents import order_documents
from doorstep.jobs import training
from doorstep.ml import experiments, features, logistic, split
from doorstep.ml.examples import NotEnoughData, prepare_examples
from doorstep.ml.models import fit
from doorstep.ml.state_models import SHARED_MODEL
from doorstep.operators.frames import create_dataframe
from doorstep.plans import inputs
from doorstep.plans.catalogue import Query
from doorstep.session import materialize, new_scratch_path
from doorstep.sources.parquet import read_zip_points

logger = logging.getLogger(__name__)

_PREDICTION_SCHEMA = "split string, late int, probability double, predicted int"
_SCORES_SCHEMA = f"order_id string, {_PREDICTION_SCHEMA}"


def empty_if_untrainable(schema: str) -> Callable[[Query], Query]:
    """Make a query answer `NotEnoughData` with a warning and an empty result of this schema."""

    def decorate(query: Query) -> Query:
        @wraps(query)
        def guarded(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir)
            except NotEnoughData as refusal:
                logger.warning("%s fitted nothing: %s", query.__name__, refusal)
                return create_dataframe(spark, [], schema)

        return guarded

    return decorate


def flatten_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents as the flat table that training starts from."""
    return features.flatten_features(inputs.documents(spark, data_dir))


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The integer code of each category, customer state, seller state and payment type."""
    return features.label_encode(flatten_features(spark, data_dir))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label and the ten numeric features of each document."""
    flat = materialize(flatten_features(spark, data_dir))
    return features.feature_matrix(
        features.apply_codes(flat, features.materialize_codes(flat))
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """An exact, repeatable 80/20 split of the documents with equal shares of late orders."""
    labels = flatten_features(spark, data_dir).select("order_id", "late")
    return split.stratified_split(materialize(labels))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size and class shares of both sides of the split, and the class weights for training."""
    return split.summarize_split(stratified_split(spark, data_dir))


def monitor_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's purchase-time features and late share are from all earlier months'."""
    return training.monitor_drift(
        inputs.create_document_table(spark, data_dir), new_scratch_path(spark)
    )


@empty_if_untrainable(_SCORES_SCHEMA)
def train_late_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explore the documents, fit the forest on all ten features, evaluate it and score them all."""
    collection = inputs.create_document_table(spark, data_dir)
    return training.train_late_model(collection, new_scratch_path(spark))


@empty_if_untrainable("feature string, importance double, position int")
def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten features ranked by how much the forest relies on them."""
    examples = prepare_examples(flatten_features(spark, data_dir))
    model = fit(
        training.FOREST, examples.train, examples.train_sizes, features.ALL_FEATURES
    )
    return model.feature_importance(spark)


@empty_if_untrainable(_SCORES_SCHEMA)
def train_purchase_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the forest without the review score, which is unknown at purchase."""
    documents = inputs.documents(spark, data_dir)
    return training.train_purchase_time_model(documents, new_scratch_path(spark))


@empty_if_untrainable(_SCORES_SCHEMA)
def train_boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Challenge the purchase-time forest with gradient-boosted trees."""
    documents = inputs.documents(spark, data_dir)
    return training.train_purchase_time_model(
        documents, new_scratch_path(spark), training.BOOSTING
    )


@empty_if_untrainable(_SCORES_SCHEMA)
def train_enriched_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give the purchase-time forest the calendar, the distance and the seller's history too."""
    records = inputs.records(spark, data_dir)
    zip_points = read_zip_points(spark, data_dir)
    return training.train_enriched_model(records, zip_points, new_scratch_path(spark))


@empty_if_untrainable(
    f"order_id string, customer_state string, own_model boolean, {_PREDICTION_SCHEMA}"
)
def train_state_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each large customer state with a model of its own and the rest with a shared one."""
    scores = training.train_state_models(
        inputs.documents(spark, data_dir), new_scratch_path(spark)
    )
    own_model = (col("model") != SHARED_MODEL).alias("own_model")
    return scores.select(
        *(own_model if name == "model" else name for name in scores.columns)
    )


@empty_if_untrainable(
    "method string, train_rows bigint, test_rows bigint, test_late bigint, "
    "true_positives bigint, false_positives bigint, auc double"
)
def compare_imbalance_handling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare no correction, class weights and undersampling on the same test rows."""
    examples = prepare_examples(
        features.purchase_time_rows(inputs.documents(spark, data_dir))
    )
    return experiments.compare_imbalance_handling(examples)


def quarterly_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each quarter's orders with a forest that knew only earlier deliveries."""
    return experiments.quarterly_retrain_backtest(inputs.records(spark, data_dir))


@empty_if_untrainable(
    "order_id string, order_status string, promised_days int, probability double, predicted int"
)
def score_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the purchase-time forest, then load it to score the orders still under way."""
    folder = new_scratch_path(spark)
    sales = inputs.sales(spark, data_dir)
    training.save_purchase_time_model(order_documents(sales), f"{folder}/model")
    return training.score_open_orders(
        sales, f"{folder}/model", f"{folder}/open_order_scores"
    )


@empty_if_untrainable(logistic.SCHEMA)
def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The odds ratios of a logistic regression on the five numeric purchase-time features."""
    return logistic.fit_logistic_baseline(flatten_features(spark, data_dir))
