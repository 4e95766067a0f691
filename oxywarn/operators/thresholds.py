"""Alert threshold selection from scored rows.

Selection rules are aggregate expressions over the points of ``pr_curve`` or ``grid_sweep``, so one
curve can be reused for multiple rules and targets. Each returns a struct of the selected
``threshold`` and its ``precision``, ``recall`` and ``f1``, or null if no point qualifies.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oxywarn.config import (
    CASCADE_FINAL_RECALL,
    DEFAULT_THRESHOLD,
    GRID_RECALL,
    TARGET_RECALL,
)
from oxywarn.functions.numbers import integer_divide, safe_ratio
from oxywarn.functions.reshape import alias_columns
from oxywarn.operators.curves import pr_curve
from oxywarn.operators.metrics import RATIOS, AlertRule, meets_threshold, rule_metrics
from oxywarn.operators.skew import attach, find_heavy_groups
from oxywarn.runtime import materialize, run_concurrently

# Fixed thresholds for a grid sweep: 0.05 to 0.95.
THRESHOLD_GRID = tuple(0.05 + step * 0.05 for step in range(19))

# Number of score bands (histogram bins) per heavy group. A power of two avoids rounding error.
_BANDS = 2**14


class RecallTarget(NamedTuple):
    """The target recall for alerts on a score column."""

    recall: float
    score: str = "score"


def most_precise(target_recall: float) -> Column:
    """Select the highest-precision point that meets the target, breaking ties by higher recall."""
    return _best_point(
        _meets_recall_target(target_recall), F.col("precision"), F.col("recall")
    )


def lowest_qualifying_threshold(target_recall: float) -> Column:
    """Select the point with the lowest threshold that meets the recall target."""
    return _best_point(_meets_recall_target(target_recall))


def best_f1() -> Column:
    """Select the point with the highest F1."""
    return _best_point(F.lit(True), F.col("f1"))


def threshold_or_default(threshold: Column) -> Column:
    """Return ``threshold``, falling back to ``DEFAULT_THRESHOLD`` when it is null."""
    return F.coalesce(threshold, F.lit(DEFAULT_THRESHOLD))


def filter_candidate_points(curve: DataFrame, min_recall: float = 0.0) -> DataFrame:
    """Filter ``pr_curve`` to the points that could maximize precision or F1.

    A point that adds no positives is dominated by the next higher threshold. The lowest point is
    always kept so that no group is dropped.
    """
    is_candidate = (F.col("pos") > 0) & (F.col("recall") >= min_recall)
    return curve.filter(is_candidate | (F.col("position") == 0))


def tune_thresholds(
    train: DataFrame, keys: Sequence[str], **targets: RecallTarget
) -> DataFrame:
    """Return one row per group, with a ``most_precise`` threshold column for each named target."""

    def tune_for_score(score: str) -> DataFrame:
        recalls = {
            name: target.recall
            for name, target in targets.items()
            if target.score == score
        }
        agg_exprs = {
            name: threshold_or_default(most_precise(x).threshold)
            for name, x in recalls.items()
        }
        coarsened = _coarsen_scores(train, keys, score, list(recalls.values()))
        points = filter_candidate_points(
            pr_curve(coarsened, keys, score, train), min(recalls.values())
        )
        return points.groupBy(*keys).agg(*alias_columns(agg_exprs))

    score_cols = dict.fromkeys(target.score for target in targets.values())
    threshold_dfs = run_concurrently(train.sparkSession, tune_for_score, score_cols)
    return reduce(lambda left, right: left.join(right, list(keys)), threshold_dfs)


def tune_cascade(
    train: DataFrame,
    keys: Sequence[str],
    first_recall: float = TARGET_RECALL,
    final_recall: float = CASCADE_FINAL_RECALL,
    max_checks: int | None = None,
) -> DataFrame:
    """Tune thresholds for a two-stage cascade in which ``score2`` confirms alerts from ``score``.

    ``t1`` and ``t2_alone`` are tuned independently for each model. ``t2`` is the highest-precision
    second-stage threshold that meets ``final_recall`` over all positives, including those missed
    by the first stage. With ``max_checks``, only about that many evenly spaced candidates are
    evaluated (``n_checked``).
    """
    standalone = tune_thresholds(
        train,
        keys,
        t1=RecallTarget(first_recall),
        t2_alone=RecallTarget(first_recall, "score2"),
    )
    standalone = materialize(standalone, "thresholds")
    gated_scores = attach(train, standalone, keys).withColumn(
        "gated", F.when(meets_threshold("t1"), F.col("score2"))
    )
    if max_checks:
        stride = F.greatest(integer_divide(F.col("n_points"), max_checks), F.lit(1))
        candidates = gated_scores
        is_checked = F.pmod(F.col("position"), stride) == 0
    else:
        candidates = _coarsen_scores(gated_scores, keys, "gated", [final_recall])
        is_checked = F.lit(True)
    second_stage = (
        pr_curve(candidates, keys, "gated", census=train)
        .groupBy(*keys)
        .agg(
            _best_point(
                is_checked & _meets_recall_target(final_recall), F.col("precision")
            ).alias("point"),
            F.count_if(is_checked).alias("n_checked"),
        )
    )
    stages = standalone.join(second_stage, list(keys), "left")
    if candidates is not gated_scores:
        # Also count the scores pruned by coarsening. Spark skips this unless the count is read.
        counts = gated_scores.groupBy(*keys).agg(
            F.count_distinct("gated").alias("n_checked")
        )
        stages = stages.drop("n_checked").join(counts, list(keys), "left")
    return stages.select(
        *keys,
        "t1",
        threshold_or_default(F.col("point.threshold")).alias("t2"),
        "t2_alone",
        F.zeroifnull("n_checked").alias("n_checked"),
        "point.precision",
        "point.recall",
    )


def grid_sweep(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's metrics at every threshold in ``THRESHOLD_GRID``."""
    rules = (
        AlertRule(meets_threshold(value), step=step, threshold=value)
        for step, value in enumerate(THRESHOLD_GRID)
    )
    return rule_metrics(rows, keys, rules)


def top_grid_points(
    rows: DataFrame,
    keys: Sequence[str],
    target_recall: float = GRID_RECALL,
    top: int = 10,
) -> DataFrame:
    """Return each group's ``top`` grid thresholds that meet the target, by precision then F1."""
    rank_window = Window.partitionBy(*keys).orderBy(
        F.desc("precision"), F.desc("f1"), "step"
    )
    rank = F.row_number().over(rank_window).alias("point_rank")
    qualifying = grid_sweep(rows, keys).filter(_meets_recall_target(target_recall))
    ranked = qualifying.select(*keys, rank, "step", "threshold", *RATIOS)
    return ranked.filter(F.col("point_rank") <= top)


def _coarsen_scores(
    train: DataFrame, keys: Sequence[str], score: str, recalls: Sequence[float]
) -> DataFrame:
    """Reduce score cardinality without dropping rows or changing the ``most_precise`` points.

    Counting all of a score band's positives and none of its negatives gives an upper bound on its
    precision. If that bound is below the best known precision, or the band misses the recall
    target, its scores are rounded down to its lower edge. They are then partially aggregated
    before the shuffle, so only the candidate bands need sorting.
    """
    heavy_groups = find_heavy_groups(train, keys)
    if heavy_groups is None:
        return train
    raw_score = F.col(score)
    band = (
        F.when(raw_score < 0, -1)
        .when(raw_score > 1, _BANDS + 1)
        .otherwise(F.floor(raw_score * _BANDS))
    )
    label_counts = {
        "pos": F.count_if(F.col("y") == 1),
        "neg": F.count_if(F.col("y") == 0),
    }
    histogram = (
        heavy_groups.select(train)
        .groupBy(*keys, band.alias("band"))
        .agg(*alias_columns(label_counts))
    )

    group_window = Window.partitionBy(*keys)
    tp = F.col("tp")
    fp = F.col("fp")
    desc_window = group_window.orderBy(F.desc("band"))
    running_totals = {
        "tp": F.sum("pos").over(desc_window),
        "fp": F.sum("neg").over(desc_window),
    }
    band_edges = histogram.withColumns(
        running_totals | {"n_pos": F.sum("pos").over(group_window)}
    )
    precision_upper_bound = safe_ratio(tp, tp + fp - F.col("neg"))

    def is_candidate_band(recall: float) -> Column:
        # Rows with a null score count toward total positives but never meet a threshold.
        meets_target = _meets_recall_target(recall) & F.col("band").isNotNull()
        best_precision = F.max(F.when(meets_target, safe_ratio(tp, tp + fp))).over(
            group_window
        )
        return meets_target & (precision_upper_bound >= best_precision)

    candidate_cols = {
        f"band{i}": F.when(is_candidate_band(x), F.col("band"))
        for i, x in enumerate(recalls)
    }
    flagged_bands = band_edges.withColumn(
        "recall", safe_ratio(tp, F.col("n_pos"))
    ).withColumns(candidate_cols)
    range_exprs = {
        f"_{name}": F.array(F.min(name), F.max(name)) for name in candidate_cols
    }
    candidate_ranges = materialize(
        flagged_bands.groupBy(*keys).agg(*alias_columns(range_exprs)), "bands"
    )

    range_checks = [
        band.between(F.col(name)[0], F.col(name)[1]) for name in range_exprs
    ]
    keep_exact = F.greatest(
        F.col("_heavy").isNull(), ~raw_score.between(0, 1), *range_checks
    )
    joined = heavy_groups.join(
        train, candidate_ranges.withColumn("_heavy", F.lit(True)), "left"
    )
    return joined.select(
        *keys, "y", F.when(keep_exact, raw_score).otherwise(band / _BANDS).alias(score)
    )


def _meets_recall_target(target_recall: float) -> Column:
    return (F.col("n_pos") > 0) & (F.col("recall") >= target_recall)


def _best_point(condition: Column, *sort_keys: Column) -> Column:
    """Select the qualifying point that maximizes ``sort_keys``, breaking ties by lowest threshold."""
    ordering = F.when(condition, F.struct(*sort_keys, -F.col("threshold")))
    return F.max_by(F.struct("threshold", *RATIOS), ordering)
