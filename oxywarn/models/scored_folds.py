"""Compute tuned alerts and per-case metrics from cross-validation scores.

Works with both newly computed scores and scores logged by earlier studies.
Thresholds are tuned only on a fold's training rows, and metrics use only its held-out rows.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oxywarn.config import DEFAULT_THRESHOLD, GRID_RECALL, Vote
from oxywarn.functions.numbers import to_flag
from oxywarn.functions.reshape import stack_records
from oxywarn.operators import thresholds
from oxywarn.operators.curves import pr_curve, roc_auc
from oxywarn.operators.episodes import count_alarm_onsets
from oxywarn.operators.folds import has_both_labels
from oxywarn.operators.metrics import (
    METRICS,
    AlertRule,
    meets_threshold,
    rule_metrics,
    null_unless_ok,
)
from oxywarn.operators.ordered import TIME_ORDER, Calculation, Windows, apply_per_group
from oxywarn.operators.skew import attach
from oxywarn.operators.thresholds import RecallTarget, threshold_or_default
from oxywarn.operators.votes import with_votes
from oxywarn.runtime import materialize

CASCADE_THRESHOLDS = ("t1", "t2", "t2_alone")


class ScoredFolds:
    """Scored samples, each marked ``train`` or ``test`` in the fold identified by ``fold_keys``."""

    def __init__(self, scores: DataFrame, fold_keys: Sequence[str]) -> None:
        self.scores = scores
        self.fold_keys = list(fold_keys)
        self.case_keys = list(dict.fromkeys([*fold_keys, "case_id"]))
        self.train = scores.filter(F.col("split") == "train")
        self.test = scores.filter(F.col("split") == "test")

    def with_both_scores(self) -> "ScoredFolds":
        """Filter to samples with a ``score2`` so both models are evaluated on the same rows."""
        return ScoredFolds(
            self.scores.filter(F.col("score2").isNotNull()), self.fold_keys
        )

    def operating_points(self, targets: Sequence[float]) -> DataFrame:
        """Return the highest-precision training point per fold and recall target (null if none)."""
        points = F.array(*map(thresholds.most_precise, targets)).alias("points")
        curves = thresholds.filter_candidate_points(
            pr_curve(self.train, self.fold_keys), min(targets)
        )
        fold_points = curves.groupBy(*self.fold_keys).agg(points)
        by_target = stack_records(
            {"target_recall": float(target), "point": F.col("points")[i]}
            for i, target in enumerate(targets)
        )
        target_points = self._for_every_fold(fold_points).select(
            *self.fold_keys, by_target
        )
        return target_points.select(*self.fold_keys, "target_recall", "point.*").drop(
            "f1"
        )

    def cascade_thresholds(self, **options: float | None) -> DataFrame:
        """Run ``tune_cascade`` for every fold, using defaults for folds without training rows."""
        stages = thresholds.tune_cascade(self.train, self.fold_keys, **options)
        defaults = dict.fromkeys(CASCADE_THRESHOLDS, DEFAULT_THRESHOLD) | {
            "n_checked": 0
        }
        return self._for_every_fold(stages).fillna(defaults)

    def test_with(self, fold_thresholds: DataFrame) -> DataFrame:
        """Join per-fold thresholds onto the held-out rows, using the default where missing."""
        threshold_cols = [
            name for name in fold_thresholds.columns if name not in self.fold_keys
        ]
        materialized = materialize(fold_thresholds, "thresholds")
        joined = attach(self.test, materialized, self.fold_keys, "left")
        return joined.withColumns(
            {name: threshold_or_default(F.col(name)) for name in threshold_cols}
        )

    def tuned_test(self, **targets: RecallTarget) -> DataFrame:
        """Return the held-out rows with a tuned threshold column for each named target."""
        return self.test_with(
            thresholds.tune_thresholds(self.train, self.fold_keys, **targets)
        )

    def along_timelines(
        self, target_recall: float, calculate: Calculation
    ) -> DataFrame:
        """Run ``calculate`` over each held-out case in time order, with its tuned ``threshold``."""
        tuned = self.tuned_test(threshold=RecallTarget(target_recall))
        return apply_per_group(
            tuned, self.case_keys, TIME_ORDER, calculate, census=self.test
        )

    def timelines(self, target_recall: float) -> DataFrame:
        """Return the held-out rows with row index ``idx``, ``threshold`` and tuned ``alert``."""
        numbered = self.along_timelines(
            target_recall, lambda df, windows: windows.numbered(df)
        )
        return numbered.withColumn("alert", to_flag(meets_threshold("threshold")))

    def voted_alerts(self, target_recall: float, votes: Sequence[Vote]) -> DataFrame:
        """Return held-out rows with ``threshold``, tuned ``alert`` and a column per voting rule."""
        alert = meets_threshold("threshold")
        voted = self.along_timelines(
            target_recall, partial(with_votes, alert=alert, votes=votes)
        )
        return voted.withColumn("alert", to_flag(alert))

    def alarms_by_vote(self, target_recall: float, votes: Sequence[Vote]) -> DataFrame:
        """Count alarm onsets per held-out case for the ``tuned`` rule and each voting rule."""
        variants = {"tuned": "alert"} | {vote.name: vote.name for vote in votes}
        alert = meets_threshold("threshold")

        def count_onsets(df: DataFrame, windows: Windows) -> DataFrame:
            voted = with_votes(df, windows, alert, votes).withColumn(
                "alert", to_flag(alert)
            )
            return count_alarm_onsets(windows.settled(voted), windows, variants)

        return self.along_timelines(target_recall, count_onsets)

    def with_roc_auc(self, results: DataFrame) -> DataFrame:
        """Join each held-out case's ROC AUC onto its results."""
        case_auc = roc_auc(self.test, self.case_keys).select(*self.case_keys, "roc_auc")
        return results.join(case_auc, self.case_keys)

    def results_by_target(self, targets: Sequence[float]) -> DataFrame:
        """Compute metrics per held-out case and ``target_recall`` at the tuned ``threshold``."""
        named_targets = {
            f"threshold{i}": RecallTarget(float(recall))
            for i, recall in enumerate(targets)
        }
        rules = [
            AlertRule(
                meets_threshold(name),
                target_recall=target.recall,
                threshold=F.col(name),
            )
            for name, target in named_targets.items()
        ]
        results = rule_metrics(
            self.tuned_test(**named_targets), [*self.case_keys, *named_targets], rules
        )
        return self.with_roc_auc(results.drop(*named_targets))

    def case_results(self, target_recall: float) -> DataFrame:
        """Return each held-out case's ``status`` and metrics (null unless it has both labels)."""
        status = F.when(has_both_labels(), "ok").otherwise("one_class_test")
        results = self.results_by_target([target_recall]).withColumn("status", status)
        metric_cols = null_unless_ok("target_recall", "threshold", "roc_auc", *METRICS)
        return results.select(*self.case_keys, "status", *metric_cols)

    def results_by_variant(self, **targets: float) -> DataFrame:
        """Compute metrics per held-out case and ``variant``: ``base`` and each recall target."""
        rules = [
            AlertRule(meets_threshold(), variant="base", threshold=DEFAULT_THRESHOLD)
        ]
        rules += [
            AlertRule(meets_threshold(name), variant=name, threshold=F.col(name))
            for name in targets
        ]
        tuned = self.tuned_test(
            **{name: RecallTarget(recall) for name, recall in targets.items()}
        )
        results = rule_metrics(tuned, [*self.case_keys, *targets], rules)
        return self.with_roc_auc(results.drop(*targets))

    def results_by_vote(self, target_recall: float, votes: Sequence[Vote]) -> DataFrame:
        """Evaluate ``base``, ``tuned`` and each voting rule on tuned alerts, per held-out case."""
        rules = [
            AlertRule(meets_threshold(), variant="base"),
            AlertRule(meets_threshold("threshold"), variant="tuned"),
        ]
        rules += [AlertRule(F.col(vote.name) == 1, variant=vote.name) for vote in votes]
        voted = self.voted_alerts(target_recall, votes)
        results = rule_metrics(voted, [*self.case_keys, "threshold"], rules)
        return results.withColumnRenamed("threshold", "tuned_threshold")

    def cascade_results(self, stages: DataFrame) -> DataFrame:
        """Compute metrics per held-out case for each model (``s1``, ``s2``) and both (``two``).

        ``stages`` holds each fold's ``t1``, ``t2`` and ``t2_alone`` thresholds.
        """
        rules = [
            AlertRule(meets_threshold("t1"), variant="s1"),
            AlertRule(meets_threshold("t2_alone", "score2"), variant="s2"),
            AlertRule(
                meets_threshold("t1") & meets_threshold("t2", "score2"), variant="two"
            ),
        ]
        tuned = self.test_with(stages.select(*self.fold_keys, *CASCADE_THRESHOLDS))
        return rule_metrics(tuned, [*self.case_keys, *CASCADE_THRESHOLDS], rules)

    def compare_threshold_rules(self, target_recall: float = GRID_RECALL) -> DataFrame:
        """Evaluate five threshold selection rules on each fold's pooled held-out rows."""
        keys = self.fold_keys
        curve_thresholds = (
            pr_curve(self.train, keys)
            .groupBy(*keys)
            .agg(
                thresholds.lowest_qualifying_threshold(target_recall).threshold.alias(
                    "lowest"
                ),
                thresholds.most_precise(target_recall).threshold.alias("precise"),
                thresholds.best_f1().threshold.alias("best_f1"),
                F.lit(DEFAULT_THRESHOLD).alias("default"),
            )
        )
        best_grid_points = thresholds.top_grid_points(
            self.train, keys, target_recall, top=1
        )
        grid_thresholds = best_grid_points.select(
            *keys, F.col("threshold").alias("grid")
        )
        fold_thresholds = curve_thresholds.join(grid_thresholds, keys, "left")
        rule_names = fold_thresholds.columns[len(keys) :]
        rules = [
            AlertRule(meets_threshold(name), rule=name, threshold=F.col(name))
            for name in rule_names
        ]
        results = rule_metrics(
            self.test_with(fold_thresholds), [*keys, *rule_names], rules
        )
        return results.select(*keys, "rule", "threshold", *METRICS)

    def _for_every_fold(self, fold_results: DataFrame) -> DataFrame:
        return (
            self.scores.select(*self.fold_keys)
            .distinct()
            .join(fold_results, self.fold_keys, "left")
        )
