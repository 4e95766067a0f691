"""Uncached training and SQL scoring of MLlib's ``LogisticRegression`` model.

MLlib makes dozens of passes over the data, so it caches an uncompressed copy. Newton's method
needs few enough passes that each one can rescan the stored table.
"""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices, Vectors
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from oxywarn.models import newton
from oxywarn.models.training_set import TrainingSet
from oxywarn.operators.cleaning import SAMPLE_KEY

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(newton)

# Approximate sample size for the warm start, which affects the number of passes but not the optimum.
_GUESS_ROWS = 200_000


def fit(
    training_set: TrainingSet, max_steps: int, tolerance: float
) -> LogisticRegressionModel:
    """Fit a model on the standardised features. Each Newton step aggregates over all rows."""
    state = newton.Search(
        _fit_initial_coefficients(training_set), np.zeros(0), np.inf, False
    )
    for _ in range(max_steps):
        state = state.advance(
            *_aggregate_loss_terms(training_set, state.coefficients), tolerance
        )
        if state.done:
            break
    return _to_mllib_model(training_set.rows.sparkSession, state.coefficients)


def probability(model: LogisticRegressionModel, features: Sequence[Column]) -> Column:
    """Return the predicted probability of label 1, matching MLlib's floating-point rounding."""
    terms = (
        x * weight for x, weight in zip(features, model.coefficients.toArray().tolist())
    )
    return 1 - 1 / (1 + F.exp(sum(terms) + model.intercept))


def _fit_initial_coefficients(training_set: TrainingSet) -> np.ndarray:
    stride = math.ceil(training_set.n_rows / _GUESS_ROWS)
    sampled_rows = training_set.rows.filter(F.xxhash64(*SAMPLE_KEY) % stride == 0)
    table = (
        sampled_rows.select(*training_set.features, "y")
        .limit(2 * _GUESS_ROWS)
        .toArrow()
    )
    y = table["y"].to_numpy()
    if not 0 < y.sum() < len(y):
        return np.zeros(len(training_set.features) + 1)
    return newton.fit(newton.build_design_matrix(table, training_set.scaling), y)


def _aggregate_loss_terms(
    training_set: TrainingSet, coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Sum the loss, gradient and Hessian from ``newton.compute_loss_terms`` over all rows."""
    scaling = training_set.scaling
    n_coefs = len(coefficients)

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        terms = np.zeros(1 + n_coefs + n_coefs**2)
        for batch in batches:
            y = batch["y"].to_numpy()
            weights = batch["weight"].to_numpy()
            batch_terms = newton.compute_loss_terms(
                newton.build_design_matrix(batch, scaling), y, weights, coefficients
            )
            terms += np.concatenate(batch_terms, axis=None)
        yield pa.record_batch([np.arange(len(terms)), terms], names=["term", "value"])

    partial_sums = training_set.weighted_in_place().mapInArrow(
        compute_partial_sums, "term long, value double"
    )
    totals = partial_sums.groupBy("term").agg(F.sum("value").alias("value")).toArrow()
    terms = totals.sort_by("term")["value"].to_numpy()
    if not np.isfinite(terms).all():
        raise ValueError("a logistic model needs finite features")
    return (
        terms[0],
        terms[1 : 1 + n_coefs],
        terms[1 + n_coefs :].reshape(n_coefs, n_coefs),
    )


def _to_mllib_model(
    spark: SparkSession, coefficients: np.ndarray
) -> LogisticRegressionModel:
    """Run a dummy fit with bounds fixed at ``coefficients``, as MLlib creates models only by fitting."""
    slopes = Matrices.dense(1, len(coefficients) - 1, coefficients[:-1])
    intercept = Vectors.dense(coefficients[-1:])
    estimator = LogisticRegression(
        labelCol="y",
        maxIter=0,
        lowerBoundsOnCoefficients=slopes,
        upperBoundsOnCoefficients=slopes,
        lowerBoundsOnIntercepts=intercept,
        upperBoundsOnIntercepts=intercept,
    )
    # The values -1, 0 and 1 have unit standard deviation, so MLlib's scaling adds no rounding error.
    feature_vector = array_to_vector(
        F.array_repeat(F.col("id").cast("double"), slopes.numCols)
    )
    dummy_rows = (
        spark.range(-1, 2, numPartitions=1)
        .select(feature_vector, F.abs("id"))
        .toDF("features", "y")
    )
    return estimator.fit(dummy_rows)
