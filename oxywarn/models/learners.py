"""Boosted-tree, logistic and random forest learners that fit MLlib models on all training rows."""

import math
import random
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import product

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oxywarn.config import SEED
from oxywarn.models import bagging, boosting, logistic
from oxywarn.models.training_set import TrainingSet
from oxywarn.models.tree_arrays import TreeArrays, as_arrays, mean_probability
from oxywarn.runtime import (
    limit_batches_by_rows,
    ensure_checkpoint_folder,
    run_concurrently,
    get_setting,
)

# Adds a column of the given name with a fitted model's probability of an upcoming drop.
Scorer = Callable[[DataFrame, str], DataFrame]

# Maximum number of rows cached per core across all concurrent fits.
_CACHED_ROWS_PER_CORE = 4_000_000

# Models that can score feature columns directly, which avoids assembling a vector per row.
_PROBABILITY_FUNCTIONS = {
    GBTClassificationModel: boosting.probability,
    LogisticRegressionModel: logistic.probability,
}


class Learner(ABC):
    """Base class for a classification algorithm and its hyperparameters."""

    # Whether model size grows with the number of training rows.
    grows_with_rows = False

    # Whether recomputing scores is cheaper than materialising them.
    scores_cheaply = False

    def fit(self, training_set: TrainingSet) -> PipelineModel:
        """Fit a pipeline that records its feature order and can be saved."""
        # MLlib truncates the lineage of a long fit only if a checkpoint directory is set.
        ensure_checkpoint_folder(training_set.rows.sparkSession)
        limit_batches_by_rows(training_set.rows.sparkSession)
        return Pipeline(stages=self._stages(training_set)).fit(self._rows(training_set))

    def scorers(
        self, spark: SparkSession, training_sets: Sequence[TrainingSet]
    ) -> list[Scorer]:
        """Fit a scorer per training set. Each fit is a series of short jobs, so they run concurrently."""
        concurrent_sets = [
            replace(training_set, n_fits=len(training_sets))
            for training_set in training_sets
        ]
        return [
            partial(_score_with_model, model)
            for model in run_concurrently(spark, self.fit, concurrent_sets)
        ]

    def _rows(self, training_set: TrainingSet) -> DataFrame:
        return training_set.weighted()

    @abstractmethod
    def _stages(self, training_set: TrainingSet) -> list: ...


@dataclass(frozen=True)
class GBTLearner(Learner):
    """Gradient-boosted trees with log loss, without class weights or subsampling."""

    n_trees: int = 100
    depth: int = 3
    learning_rate: float = 0.1
    n_bins: int = 32
    seed: int = SEED

    def _stages(self, training_set: TrainingSet) -> list:
        classifier = GBTClassifier(
            labelCol="y",
            maxIter=self.n_trees,
            maxDepth=self.depth,
            maxBins=self.n_bins,
            stepSize=self.learning_rate,
            seed=self.seed,
        )
        return [
            *_build_float32_stages(training_set.features),
            boosting.fit(training_set, classifier),
        ]


@dataclass(frozen=True)
class LogisticLearner(Learner):
    """Class-balanced logistic regression on standardised features.

    Minimises the weighted sum of log losses plus half the sum of squared coefficients. MLlib caches
    and fits inputs of up to ``spark.oxywarn.cachedFitRows`` rows; larger ones use ``logistic.fit``.
    """

    max_iterations: int = 2000
    tolerance: float = 1e-8

    scores_cheaply = True

    def scorers(
        self, spark: SparkSession, training_sets: Sequence[TrainingSet]
    ) -> list[Scorer]:
        """Fit the scorers, limiting concurrency because each fit may cache a copy of its rows."""
        max_cached_rows = _CACHED_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
        concurrency = max(
            1,
            max_cached_rows
            // max((training_set.n_rows for training_set in training_sets), default=1),
        )
        scorers = []
        for start in range(0, len(training_sets), concurrency):
            scorers += super().scorers(
                spark, training_sets[start : start + concurrency]
            )
        return scorers

    def _rows(self, training_set: TrainingSet) -> DataFrame:
        return training_set.weighted_in_place()

    def _stages(self, training_set: TrainingSet) -> list:
        scaled_exprs = {
            name: f"({name} - {center!r}D) / {scale!r}D"
            for name, (center, scale) in training_set.scaling.items()
        }
        if training_set.n_rows > get_setting(
            training_set.rows.sparkSession, "cachedFitRows"
        ):
            return [
                *_build_feature_stages(scaled_exprs),
                logistic.fit(training_set, self.max_iterations, self.tolerance),
            ]
        classifier = LogisticRegression(
            labelCol="y",
            weightCol="weight",
            # MLlib averages the losses, so the penalty is divided by the total weight as well.
            regParam=1 / training_set.n_rows,
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        )
        return [*_build_feature_stages(scaled_exprs), classifier]


@dataclass(frozen=True)
class Forest(Learner):
    """A class-balanced random forest that considers sqrt(n_features) features at each split.

    Every tree draws its bootstrap sample from the full training set, regardless of size. Deep trees
    grow with the data, so ``scorers`` keeps them in memory only up to
    ``spark.oxywarn.heldForestRows`` rows: MLlib fits them in sub-forests (*groves*), each stored as
    compact arrays. Larger inputs use ``bagging.scored``, which follows the same algorithm with
    different random draws.

    Attributes:
        max_grove_trees: Maximum number of trees that one MLlib fit keeps in memory.
    """

    n_trees: int = 300
    depth: int = 30
    min_leaf_rows: int = 2
    seed: int = SEED
    max_grove_trees: int = 40

    grows_with_rows = True

    def groves(self) -> list["Forest"]:
        """Split this forest into sub-forests, each with its own seed."""
        n_subforests = math.ceil(self.n_trees / self.max_grove_trees)
        seeds = random.Random(self.seed).sample(range(2**31), n_subforests)
        return [
            replace(self, n_trees=(self.n_trees + index) // n_subforests, seed=seed)
            for index, seed in enumerate(seeds)
        ]

    def scorers(
        self, spark: SparkSession, training_sets: Sequence[TrainingSet]
    ) -> list[Scorer]:
        def fit_subforest(job: tuple[Forest, TrainingSet]) -> TreeArrays:
            subforest, training_set = job
            return as_arrays(spark, subforest.fit(training_set).stages[-1])

        max_rows = get_setting(spark, "heldForestRows")
        small_sets = [
            training_set
            for training_set in training_sets
            if training_set.n_rows <= max_rows
        ]
        fitted_subforests = run_concurrently(
            spark, fit_subforest, product(self.groves(), small_sets)
        )
        subforests_per_set = (
            fitted_subforests[index :: len(small_sets)]
            for index in range(len(small_sets))
        )
        return [
            (
                partial(
                    _score_with_trees, next(subforests_per_set), training_set.features
                )
                if training_set.n_rows <= max_rows
                else partial(self._scored_by_branches, training_set)
            )
            for training_set in training_sets
        ]

    def _scored_by_branches(
        self, training_set: TrainingSet, rows: DataFrame, name: str
    ) -> DataFrame:
        forest_params = {
            "n_trees": self.n_trees,
            "depth": self.depth,
            "min_leaf_rows": self.min_leaf_rows,
        }
        return bagging.scored(training_set, rows, name, seed=self.seed, **forest_params)

    def _stages(self, training_set: TrainingSet) -> list:
        classifier = RandomForestClassifier(
            labelCol="y",
            weightCol="weight",
            numTrees=self.n_trees,
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy=str(math.isqrt(len(training_set.features))),
            seed=self.seed,
            cacheNodeIds=True,
        )
        return [*_build_float32_stages(training_set.features), classifier]


@dataclass(frozen=True)
class Learners:
    """The classifiers that the studies use."""

    logistic: Learner = LogisticLearner()
    forest: Learner = Forest()
    boosted: Learner = GBTLearner()


def with_score(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Add a ``score`` column with the predicted probability of an upcoming drop."""
    return _score_with_model(model, rows, "score")


def empty_scores(rows: DataFrame, features: Sequence[str], *names: str) -> DataFrame:
    """Return an empty DataFrame with scores in place of features, for when no model can be fitted."""
    score_columns = dict.fromkeys(names or ["score"], F.lit(None).cast("double"))
    return rows.drop(*features).withColumns(score_columns).filter(F.lit(False))


def _score_with_model(model: PipelineModel, rows: DataFrame, name: str) -> DataFrame:
    *preprocessing, assembler, classifier = model.stages
    if probability_fn := _PROBABILITY_FUNCTIONS.get(type(classifier)):
        score = probability_fn(classifier, list(map(F.col, assembler.getInputCols())))
        return (
            PipelineModel(preprocessing)
            .transform(rows)
            .select(*rows.columns, score.alias(name))
        )
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(rows).select(*rows.columns, probability.alias(name))


def _score_with_trees(
    groves: Sequence[TreeArrays], features: Sequence[str], rows: DataFrame, name: str
) -> DataFrame:
    inputs = [F.col(feature).cast("float") for feature in features]
    return rows.withColumn(name, mean_probability(groves, inputs))


def _input_names(features: Iterable[str]) -> list[str]:
    return [f"{name}_input" for name in features]


def _build_feature_stages(expressions: Mapping[str, str]) -> list:
    """Build the stages that assemble MLlib's feature vector from one SQL expression per feature."""
    input_cols = _input_names(expressions)
    select_list = ", ".join(
        f"{sql} AS {name}" for sql, name in zip(expressions.values(), input_cols)
    )
    return [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=input_cols, outputCol="features"),
    ]


def _build_float32_stages(features: Sequence[str]) -> list:
    """Build stages that cast features to float32, so that trees do not split on rounding errors."""
    return _build_feature_stages({name: f"CAST({name} AS FLOAT)" for name in features})
