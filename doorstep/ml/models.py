"""Tree ensembles that predict the probability of late delivery."""

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from doorstep.ml.block_forest import (
    MAX_BINS,
    MAX_DEPTH,
    BlockForest,
    ForestParams,
    fit_block_forest,
)
from doorstep.ml.features import apply_codes
from doorstep.ml.metrics import predicted_class
from doorstep.ml.split import SEED, ClassSizes, compute_balanced_weights
from doorstep.operators.frames import create_dataframe
from doorstep.session import concurrently, materialize
from doorstep.sources.versions import VersionedFolder

TreeEnsemble = RandomForestClassificationModel | GBTClassificationModel

ROWS_PER_TASK = 250_000

_ESTIMATOR_COLUMN_PARAMS = {
    "featuresCol": "features",
    "labelCol": "late",
    "weightCol": "weight",
}


class Learner(Protocol):
    def estimators(self, feature_count: int, row_count: int) -> list[Estimator]:
        """Return the estimators whose fitted models are averaged to form the classifier."""


@dataclass(frozen=True)
class Forest:
    """A random forest.

    MLlib trains all trees one level at a time, so on small datasets the cluster is mostly idle
    between levels. To use that idle time, the trees are trained as several concurrent sub-forests
    (`parts`). On larger datasets, MLlib's row-by-row traversal of every tree dominates the runtime,
    so the same kind of forest is trained on blocks of rows instead. Forests that exceed the block
    implementation's depth or bin limit fall back to a single MLlib estimator.

    `bins` exceeds the number of categories, so that a split can fall between any two codes.
    """

    trees: int = 200
    depth: int = 12
    min_leaf: int = 5
    seed: int = SEED
    parts: int = 8
    bins: int = 128

    def grows_in_blocks(self, row_count: int) -> bool:
        return (
            row_count > ROWS_PER_TASK
            and self.depth <= MAX_DEPTH
            and self.bins <= MAX_BINS
        )

    def estimators(self, feature_count: int, row_count: int) -> list[Estimator]:
        rng = random.Random(self.seed)
        num_parts = min(self.parts, self.trees) if row_count <= ROWS_PER_TASK else 1
        return [
            RandomForestClassifier(
                **_ESTIMATOR_COLUMN_PARAMS,
                numTrees=len(range(part_index, self.trees, num_parts)),
                maxBins=self.bins,
                maxDepth=self.depth,
                minInstancesPerNode=self.min_leaf,
                featureSubsetStrategy=str(math.isqrt(feature_count)),
                seed=rng.getrandbits(31),
                cacheNodeIds=True,
                checkpointInterval=-1,
            )
            for part_index in range(num_parts)
        ]


@dataclass(frozen=True)
class GBTLearner:
    """Gradient-boosted trees, kept few and shallow as each takes several passes over the data."""

    trees: int = 25
    depth: int = 3
    step: float = 0.2
    min_leaf: int = 5
    seed: int = SEED

    def estimators(self, feature_count: int, row_count: int) -> list[Estimator]:
        return [
            GBTClassifier(
                **_ESTIMATOR_COLUMN_PARAMS,
                maxIter=self.trees,
                maxDepth=self.depth,
                stepSize=self.step,
                minInstancesPerNode=self.min_leaf,
                seed=self.seed,
            )
        ]


@dataclass(frozen=True)
class LateModel:
    """A fitted classifier and its numeric feature columns."""

    features: tuple[str, ...]
    parts: tuple[TreeEnsemble, ...] | tuple[BlockForest]

    @property
    def in_blocks(self) -> bool:
        return isinstance(self.parts[0], BlockForest)

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        """Add each order's `probability` of being late and its `predicted` class."""
        if self.in_blocks:
            scored = encoded_df.withColumn(
                "probability", self.parts[0].probability(self.features)
            )
            return scored.withColumn("predicted", predicted_class())
        df = assemble_features(encoded_df, self.features)
        weighted_probs = []
        for index, part in enumerate(self.parts):
            disabled_outputs = {part.predictionCol: "", part.rawPredictionCol: ""}
            df = part.transform(
                df, {part.probabilityCol: f"_part_{index}", **disabled_outputs}
            )
            weighted_probs.append(
                vector_to_array(col(f"_part_{index}"))[1] * part.getNumTrees
            )
        probability = sum(weighted_probs) / sum(part.getNumTrees for part in self.parts)
        scored = df.select(*encoded_df.columns, probability.alias("probability"))
        return scored.withColumn("predicted", predicted_class())

    def feature_importance(self, spark: SparkSession) -> DataFrame:
        """Return normalized impurity-based feature importances, all 0 if no tree has a split."""
        if self.in_blocks:
            gains = self.parts[0].importances
        else:
            gains = sum(
                part.featureImportances.toArray() * part.getNumTrees
                for part in self.parts
            )
        importances = (gains / (gains.sum() or 1)).tolist()
        ranked = sorted(
            zip(self.features, importances, strict=True), key=lambda f: (-f[1], f[0])
        )
        rows = [
            (*feature, position) for position, feature in enumerate(ranked, start=1)
        ]
        return create_dataframe(
            spark, rows, "feature string, importance double, position int"
        )


@dataclass(frozen=True)
class Scorer:
    """A model bundled with the category codes it was trained on, for scoring new orders."""

    model: LateModel
    codes: DataFrame

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add `probability` and `predicted` to flattened features, allowing unseen categories."""
        return self.model.predict(apply_codes(features_df, self.codes))

    def save(self, path: str) -> None:
        """Publish the model and its codes together, replacing the previous version at `path`."""
        spark, model = self.codes.sparkSession, self.model
        metadata_df = create_dataframe(
            spark,
            [(list(model.features), len(model.parts), model.in_blocks)],
            "features array<string>, parts int, in_blocks boolean",
        )
        with VersionedFolder(spark, path).publishing("model") as version:
            write_tasks = [
                partial(metadata_df.write.parquet, f"{version.path}/layout"),
                partial(self.codes.write.parquet, f"{version.path}/codes"),
                *(
                    partial(p.save, f"{version.path}/part-{i}")
                    for i, p in enumerate(model.parts)
                ),
            ]
            concurrently(spark, write_tasks)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scorer":
        """Load the latest version saved at `path`."""
        version_path = VersionedFolder(spark, path).latest().path
        metadata = spark.read.parquet(f"{version_path}/layout").first().asDict()
        in_blocks = metadata.get("in_blocks", False)
        load_part = (
            BlockForest.load if in_blocks else DefaultParamsReader.loadParamsInstance
        )
        load_tasks = (
            partial(load_part, f"{version_path}/part-{index}", spark)
            for index in range(metadata["parts"])
        )
        model = LateModel(
            tuple(metadata["features"]), tuple(concurrently(spark, load_tasks))
        )
        return cls(model, spark.read.parquet(f"{version_path}/codes"))


def assemble_features(encoded_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the `features` vector, treating category codes as ordinal values."""
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        encoded_df
    )


def fit(
    learner: Learner,
    train_df: DataFrame,
    class_sizes: ClassSizes,
    features: Sequence[str],
    balanced: bool = True,
) -> LateModel:
    """Fit a model on `train_df`, deriving class weights from its `class_sizes` if `balanced`."""
    if isinstance(learner, Forest) and learner.grows_in_blocks(class_sizes.total):
        class_weights = tuple(
            class_sizes.total / (2 * size) if balanced and size else 1.0
            for size in class_sizes
        )
        hyperparams = (
            learner.trees,
            learner.depth,
            learner.min_leaf,
            learner.seed,
            learner.bins,
        )
        forest = fit_block_forest(
            train_df, features, ForestParams(*hyperparams, len(features), class_weights)
        )
        return LateModel(tuple(features), (forest,))
    weight = compute_balanced_weights(class_sizes) if balanced else lit(1.0)
    # MLlib's bootstrap sampling depends on partitioning and row order. Fixing both makes the model
    # deterministic for the same rows, regardless of the cluster or task retries.
    prepared_df = materialize(
        assemble_features(train_df, features)
        .repartition(_get_training_partition_count(class_sizes.total), "order_id")
        .sortWithinPartitions("order_id")
        .select("features", "late", weight.alias("weight"))
    )
    estimators = learner.estimators(len(features), class_sizes.total)
    fit_tasks = (partial(estimator.fit, prepared_df) for estimator in estimators)
    return LateModel(
        tuple(features), tuple(concurrently(train_df.sparkSession, fit_tasks))
    )


def _get_training_partition_count(rows: int) -> int:
    """Use large partitions, as each task sends one histogram per tree node regardless of size."""
    return max(math.ceil(rows / ROWS_PER_TASK), min(math.ceil(rows / 15_000), 8))
