"""Approximate statistics with error bounds, using mergeable quantile sketches to avoid a full sort."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oxywarn.config import ALL_FEATURES, DEFAULT_TASK, TARGET_RECALL, Task
from oxywarn.operators.cleaning import get_sample_times
from oxywarn.operators.curves import pr_curve
from oxywarn.operators.ordered import apply_per_case
from oxywarn.operators.series import with_steps
from oxywarn.operators.skew import attach
from oxywarn.operators.thresholds import most_precise
from oxywarn.runtime import materialize

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def approximate_cadences(
    samples: DataFrame, rank_error: float = 0.01, task: Task = DEFAULT_TASK
) -> DataFrame:
    """Estimate each case's median positive time step within ``rank_error`` and flag dense cases."""
    steps = apply_per_case(get_sample_times(samples), with_steps).filter(
        F.col("step_ms") > 0
    )
    median = F.percentile_approx("step_ms", 0.5, _sketch_accuracy(rank_error))
    cases = steps.groupBy("case_id").agg(
        F.count("*").alias("n_steps"), median.alias("dt_ms")
    )
    return cases.withColumn("dense", F.col("dt_ms") < task.dense_below_ms)


def feature_quantiles(
    df: DataFrame,
    features: Sequence[str] = ALL_FEATURES,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.005,
) -> DataFrame:
    """Estimate percentiles per feature and label, to within ``rank_error``."""
    levels = [percentile / 100 for percentile in percentiles]
    sketches = (
        df.unpivot("y", list(features), "feature", "value")
        .groupBy("feature", "y")
        .agg(
            F.count("*").alias("n_values"),
            F.lit(list(percentiles)).alias("percent"),
            F.percentile_approx("value", levels, _sketch_accuracy(rank_error)).alias(
                "quantile"
            ),
        )
    )
    points = F.inline(F.arrays_zip("percent", "quantile"))
    exploded = sketches.select("feature", "y", "n_values", points)
    return exploded.select("feature", "y", "percent", "n_values", "quantile")


def approximate_roc_auc(
    df: DataFrame, keys: Sequence[str], max_error: float = 0.005
) -> DataFrame:
    """Estimate each group's ROC AUC to within ``max_error`` in a single aggregation.

    Each label's scores are reduced to ``k`` evenly spaced quantiles, and the AUC is computed
    exactly between the two sets. Each reduction shifts a CDF, and therefore the AUC, by at most
    ``1 / 2k`` plus the sketch's rank error. Each term is limited to a quarter of ``max_error``.
    """
    k = math.ceil(2 / max_error)
    levels = F.expr(
        f"array({', '.join(f'{(step + 0.5) / k!r}D' for step in range(k))})"
    )

    def sketch_scores(label: int) -> Column:
        scores = F.when(F.col("y") == label, F.col("score"))
        return F.percentile_approx(scores, levels, _sketch_accuracy(max_error / 4))

    def tag_quantiles(quantiles_col: str, tag: int) -> Column:
        return F.transform(
            quantiles_col, lambda x: F.struct(x.alias("score"), F.lit(tag).alias("tag"))
        )

    sketches = df.groupBy(*keys).agg(
        F.count_if(F.col("y") == 1).alias("n_pos"),
        F.count_if(F.col("y") == 0).alias("n_neg"),
        sketch_scores(1).alias("pos"),
        sketch_scores(0).alias("neg"),
    )
    # Rank each negative both before and after tied positives, so that a tie counts as 0.5.
    ranking = F.sort_array(
        F.concat(
            tag_quantiles("neg", 0), tag_quantiles("pos", 1), tag_quantiles("neg", 2)
        )
    )
    positive_ranks = F.transform(
        ranking, lambda entry, rank: F.when(entry.tag == 1, rank).otherwise(0)
    )
    rank_sum = F.aggregate(positive_ranks, F.lit(0.0), lambda acc, rank: acc + rank)
    auc = (rank_sum - k * (k - 1) / 2) / (2 * k * k)
    return sketches.select(*keys, "n_pos", "n_neg", auc.alias("roc_auc"))


def approximate_recall_threshold(
    train: DataFrame,
    keys: Sequence[str],
    target_recall: float = TARGET_RECALL,
    precision_loss: float = 0.01,
) -> DataFrame:
    """Find a threshold guaranteed to reach ``target_recall``, within ``precision_loss`` of optimal.

    Candidates are quantiles of the positive scores, spaced so that few positives fall between them,
    plus every score in the narrow band where recall crosses the target. Rounding each score down
    to the nearest candidate reduces the curve to those points while keeping their counts exact.
    """
    spacing = precision_loss * target_recall / 2
    band = [
        max(1 - target_recall - spacing / 2, 0.0),
        min(1 - target_recall + spacing / 2, 1.0),
    ]
    levels = [step * spacing for step in range(math.ceil(band[0] / spacing))] + band
    edge_cols = [f"edge{i}" for i in range(len(levels))]
    sketch = F.percentile_approx("score", levels, _sketch_accuracy(spacing / 4))
    sketches = train.filter(F.col("y") == 1).groupBy(*keys).agg(sketch.alias("edges"))
    edges = sketches.select(
        *keys, *[F.col("edges")[i].alias(name) for i, name in enumerate(edge_cols)]
    )

    score = F.col("score")
    *coarse_edges, band_start, band_end = map(F.col, edge_cols)
    binned_score = F.when(score >= band_start, F.least(score, band_end))
    for edge in reversed(coarse_edges):
        binned_score = binned_score.when(score >= edge, edge)
    candidates = attach(train, materialize(edges, "edges"), keys).withColumn(
        "score", binned_score
    )
    best_points = (
        pr_curve(candidates, keys, census=train)
        .groupBy(*keys, (F.col("n_pos") + F.col("n_neg")).alias("n_train"), "n_pos")
        .agg(most_precise(target_recall).alias("point"))
    )
    return best_points.select(*keys, "n_train", "n_pos", "point.*").drop("f1")


def _sketch_accuracy(rank_error: float) -> int:
    """Return the sketch accuracy for half of ``rank_error``, leaving room for rank rounding."""
    return math.ceil(2 / rank_error)
