"""Jobs that train, evaluate and apply the late-delivery models.

Each training job writes under its `output` folder and returns its scores for all documents. With
fewer than 50 documents, or a class missing from the training set, it raises `NotEnoughData`
and leaves any existing model and scores in place.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from doorstep.etl.documents import order_documents
from doorstep.etl.lines import is_open
from doorstep.etl.sales import FilteredSales, Sales
from doorstep.ml import metrics, state_models
from doorstep.ml.drift import feature_drift
from doorstep.ml.enrichment import ENRICHED_FEATURES, enriched_features
from doorstep.ml.examples import Examples, prepare_examples, require_trainable
from doorstep.ml.features import (
    ALL_FEATURES,
    PURCHASE_TIME_FEATURES,
    flatten_features,
    purchase_time_rows,
)
from doorstep.ml.models import GBTLearner, Forest, LateModel, Learner, Scorer, fit
from doorstep.ml.split import TEST, TRAIN, count_class_sizes, stratified_split
from doorstep.reports import exploration
from doorstep.session import concurrently, materialize
from doorstep.sources.tables import StoredTable, publish, publish_all, scratch_table

Analysis = Callable[[DataFrame], DataFrame]

FOREST = Forest()
BOOSTING = GBTLearner()

EXPLORATION = (
    exploration.class_balance,
    exploration.promised_days_histogram,
    exploration.score_crosstab,
    exploration.state_late_rate,
)
HEADLINE_METRICS = (metrics.classification_report, metrics.roc_auc)
ALL_METRICS = (*HEADLINE_METRICS, metrics.confusion_matrix, metrics.roc_curve)


def train_late_model(
    collection: StoredTable, output: str, learner: Learner = FOREST
) -> DataFrame:
    """Publish exploratory reports, train on all ten features, and compute all metrics."""
    documents = collection.read()

    def publish_exploration() -> None:
        publish_all(collection.spark, _named(EXPLORATION, documents), output)

    def train_and_evaluate() -> DataFrame:
        examples = prepare_examples(flatten_features(documents))
        model = fit(learner, examples.train, examples.train_sizes, ALL_FEATURES)
        return _evaluate(model, examples, output, ALL_METRICS)

    _, scores = concurrently(
        collection.spark, [publish_exploration, train_and_evaluate]
    )
    return scores


def train_purchase_time_model(
    documents: DataFrame, output: str, learner: Learner = FOREST
) -> DataFrame:
    """Train on purchase-time features, evaluate, and save the model to `<output>/model`."""
    examples = prepare_examples(purchase_time_rows(documents))
    scorer = _fit_purchase_time_scorer(examples, learner)
    _, scores = concurrently(
        documents.sparkSession,
        [
            partial(scorer.save, f"{output}/model"),
            partial(_evaluate, scorer.model, examples, output, HEADLINE_METRICS),
        ],
    )
    return scores


def save_purchase_time_model(
    documents: DataFrame, path: str, learner: Learner = FOREST
) -> None:
    """Train the `train_purchase_time_model` model and save it to `path` without evaluating it."""
    _fit_purchase_time_scorer(
        prepare_examples(purchase_time_rows(documents)), learner
    ).save(path)


def train_enriched_model(
    records: DataFrame, zip_points: DataFrame, output: str, learner: Learner = FOREST
) -> DataFrame:
    """Train on purchase-time features plus calendar, distance and seller history features."""
    examples = prepare_examples(enriched_features(records, zip_points))
    model = fit(learner, examples.train, examples.train_sizes, ENRICHED_FEATURES)
    return _evaluate(model, examples, output, HEADLINE_METRICS)


def train_state_models(documents: DataFrame, output: str) -> DataFrame:
    """Train a scorecard per large customer state plus a shared one, and write their ROC AUCs."""
    features = materialize(purchase_time_rows(documents))
    class_sizes = count_class_sizes(features)
    require_trainable(class_sizes)
    dataset = stratified_split(features, class_sizes)
    train = dataset.filter(col("split") == TRAIN)
    models = scratch_table(state_models.count_training_rows_per_model(train))
    scorecards = publish(
        state_models.fit_scorecards(train, models), f"{output}/scorecards"
    )
    predictions = state_models.apply_scorecards(dataset, models, scorecards).select(
        "order_id",
        "customer_state",
        "model",
        "split",
        "late",
        "probability",
        "predicted",
    )
    scores = publish(predictions, f"{output}/scores")
    auc_by_model = metrics.roc_auc(scores.filter(col("split") == TEST), by=["model"])
    publish(models.join(auc_by_model, "model", "left"), f"{output}/models")
    return scores


def score_open_orders(sales: Sales, model_path: str, output: str) -> DataFrame:
    """Score open orders with the saved model, overwriting the scores at `output`."""
    scorer = Scorer.load(sales.orders.sparkSession, model_path)
    open_sales = FilteredSales(sales, is_open())
    documents = order_documents(open_sales, open_sales.orders)
    predictions = scorer.score(
        purchase_time_rows(documents, keep=["status AS order_status"])
    )
    columns = ("order_id", "order_status", "promised_days", "probability", "predicted")
    return publish(predictions.select(*columns), output)


def monitor_drift(collection: StoredTable, output: str) -> DataFrame:
    """Publish the feature drift of each month's stored documents against all earlier months."""
    return publish(feature_drift(collection.read()), output)


def _fit_purchase_time_scorer(examples: Examples, learner: Learner) -> Scorer:
    model = fit(learner, examples.train, examples.train_sizes, PURCHASE_TIME_FEATURES)
    return Scorer(model, examples.codes)


def _evaluate(
    model: LateModel, examples: Examples, output: str, measures: Sequence[Analysis]
) -> DataFrame:
    """Publish scores, test metrics and feature importances, and return the scores.

    Scores are written first so that inference runs once rather than once per metric.
    """
    spark = examples.rows.sparkSession
    predictions = model.predict(examples.rows)
    scores = publish(
        predictions.select("order_id", "split", "late", "probability", "predicted"),
        f"{output}/scores",
    )
    builders = _named(measures, scores.filter(col("split") == TEST))
    builders["feature_importance"] = partial(model.feature_importance, spark)
    publish_all(spark, builders, output)
    return scores


def _named(
    analyses: Sequence[Analysis], rows: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    return {analysis.__name__: partial(analysis, rows) for analysis in analyses}
