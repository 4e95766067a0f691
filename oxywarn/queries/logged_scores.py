"""Queries that tune and evaluate alerts from the scores logged in ``fold_scores``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oxywarn.config import (
    DEFAULT_TASK,
    HIGH_RECALL,
    OPERATING_RECALLS,
    RECALL_SWEEP,
    TARGET_RECALL,
    VOTES,
)
from oxywarn.functions.reshape import alias_columns, stack_records
from oxywarn.models.scored_folds import ScoredFolds
from oxywarn.operators import approximate, curves, episodes, metrics, thresholds
from oxywarn.operators.folds import has_both_labels
from oxywarn.operators.metrics import ERROR_METRICS, METRICS, meets_threshold
from oxywarn.operators.thresholds import RecallTarget
from oxywarn.runtime import new_scratch_path
from oxywarn.sources.sinks import write_json
from oxywarn.sources.tables import read_table

FOLD_KEYS = ("study_id", "fold")
SPLIT_KEYS = (*FOLD_KEYS, "split")
CASE_KEYS = (*FOLD_KEYS, "case_id")


def default_alert_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for each held-out case at the default threshold of 0.5."""
    return metrics.alert_metrics(
        _read_scored_folds(spark, data_dir).test, CASE_KEYS, meets_threshold()
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fold's held-out precision, recall and F1 by class, with averages and accuracy."""
    return metrics.classification_report(
        _read_scored_folds(spark, data_dir).test, FOLD_KEYS, meets_threshold()
    )


def roc_auc_by_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each held-out case."""
    return curves.roc_auc(_read_scored_folds(spark, data_dir).test, CASE_KEYS)


def roc_auc_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fold's exact train and test ROC AUC. A large gap indicates overfitting."""
    metric_exprs = {"n_{}": F.col("n_pos") + F.col("n_neg"), "{}_auc": F.col("roc_auc")}
    agg_exprs = [
        F.max(F.when(F.col("split") == split, expr)).alias(name_template.format(split))
        for name_template, expr in metric_exprs.items()
        for split in ("train", "test")
    ]
    auc_by_split = curves.roc_auc(
        _read_scored_folds(spark, data_dir).scores, SPLIT_KEYS
    )
    return (
        auc_by_split.groupBy(*FOLD_KEYS)
        .agg(*agg_exprs)
        .fillna(0, ["n_train", "n_test"])
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC AUC for each fold and split to within 0.005."""
    return approximate.approximate_roc_auc(
        _read_scored_folds(spark, data_dir).scores, SPLIT_KEYS
    )


def pr_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full precision-recall curve for each fold and split."""
    points = curves.pr_curve(_read_scored_folds(spark, data_dir).scores, SPLIT_KEYS)
    return points.select(*SPLIT_KEYS, "threshold", "tp", "fp", "precision", "recall")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for each fold and split at 19 fixed thresholds."""
    sweep = thresholds.grid_sweep(
        _read_scored_folds(spark, data_dir).scores, SPLIT_KEYS
    )
    return sweep.select(*SPLIT_KEYS, "step", "threshold", *METRICS)


def recall_target_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each fold's highest-precision threshold with training recall >= 0.80, else 0.5."""
    threshold = F.col("threshold")
    points = (
        _read_scored_folds(spark, data_dir)
        .operating_points([TARGET_RECALL])
        .drop("target_recall")
    )
    threshold_cols = {
        "threshold": thresholds.threshold_or_default(threshold),
        "fallback": threshold.isNull(),
    }
    return points.withColumns(threshold_cols)


def approx_recall_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a threshold per fold with training recall >= 0.80 and near-optimal precision."""
    return approximate.approximate_recall_threshold(
        _read_scored_folds(spark, data_dir).train, FOLD_KEYS
    )


def operating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fold's best threshold and its training metrics for three recall targets."""
    return _read_scored_folds(spark, data_dir).operating_points(OPERATING_RECALLS)


def top_operating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fold's top ten grid thresholds with training recall >= 0.70."""
    return thresholds.top_grid_points(
        _read_scored_folds(spark, data_dir).train, FOLD_KEYS
    )


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the threshold that maximizes training F1 for each fold."""
    points = thresholds.filter_candidate_points(
        curves.pr_curve(_read_scored_folds(spark, data_dir).train, FOLD_KEYS)
    )
    return (
        points.groupBy(*FOLD_KEYS)
        .agg(thresholds.best_f1().alias("best"))
        .select(*FOLD_KEYS, "best.*")
    )


def stage2_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the thresholds of each fold's two-model cascade."""
    return (
        _read_scored_folds(spark, data_dir)
        .with_both_scores()
        .cascade_thresholds()
        .drop("n_checked")
    )


def stage2_threshold_strided(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each fold's cascade thresholds, evaluating about 50 second-stage candidates."""
    stages = (
        _read_scored_folds(spark, data_dir)
        .with_both_scores()
        .cascade_thresholds(max_checks=50)
    )
    return stages.withColumn("n_checked", F.col("n_checked").cast("int")).drop(
        "t2_alone"
    )


def threshold_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five threshold selection rules on each fold's held-out rows."""
    return _read_scored_folds(spark, data_dir).compare_threshold_rules()


def tuned_case_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each held-out case at its fold's tuned threshold and write the results to JSON."""
    results = _read_scored_folds(spark, data_dir).case_results(TARGET_RECALL)
    return write_json(results, new_scratch_path(spark, "tuned"), "case_results")


def study_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each study's metrics over its valid held-out cases and write them to JSON."""
    results = _read_scored_folds(spark, data_dir).case_results(TARGET_RECALL)
    summary = metrics.summarize_valid(results, ["study_id"], TARGET_RECALL)
    return write_json(summary, new_scratch_path(spark, "tuned"), "summary")


def vote_filter_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each held-out sample's tuned alert and the results of three sliding-window votes."""
    voted_alerts = _read_scored_folds(spark, data_dir).voted_alerts(HIGH_RECALL, VOTES)
    return voted_alerts.select(
        *CASE_KEYS, "seq", "alert", *[vote.name for vote in VOTES]
    )


def decision_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each valid held-out case's metrics by rule: default, tuned and five-of-seven vote."""
    vote = VOTES[0]
    results = (
        _read_scored_folds(spark, data_dir)
        .results_by_vote(HIGH_RECALL, [vote])
        .filter(has_both_labels())
    )
    prefixes = {"base": "base", "tuned": "tuned", vote.name: "tunedf"}
    return metrics.pivot_variants(results, [*CASE_KEYS, "tuned_threshold"], prefixes)


def decision_rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each study's mean metrics for the default, tuned and three voting rules."""
    results = (
        _read_scored_folds(spark, data_dir)
        .results_by_vote(HIGH_RECALL, VOTES)
        .filter(has_both_labels())
    )
    return metrics.summarize(results, ["study_id", "variant"], ERROR_METRICS)


def cascade_case_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both standalone models and their cascade on each valid held-out case."""
    scored = _read_scored_folds(spark, data_dir).with_both_scores()
    output = new_scratch_path(spark, "cascade")
    valid_results = scored.cascade_results(scored.cascade_thresholds()).filter(
        has_both_labels()
    )
    results = write_json(
        valid_results.select(*CASE_KEYS, "variant", *METRICS), output, "results"
    )
    summary = metrics.summarize(results, ["study_id", "variant"], ERROR_METRICS)
    write_json(summary, output, "summary")
    return results


def alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts added and removed per held-out case by switching to the second model."""
    targets = {
        "first": RecallTarget(TARGET_RECALL),
        "second": RecallTarget(TARGET_RECALL, "score2"),
    }
    test_rows = (
        _read_scored_folds(spark, data_dir).with_both_scores().tuned_test(**targets)
    )
    agg_exprs = metrics.alert_change_aggregates(
        meets_threshold("first"), meets_threshold("second", "score2")
    )
    return test_rows.groupBy(*CASE_KEYS).agg(
        F.count("*").alias("n_rows"), *alias_columns(agg_exprs)
    )


def model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each study's two models by mean ROC AUC on held-out cases."""
    score_cols = {"first": "score", "second": "score2"}
    unpivot_expr = stack_records(
        {"model": model, "score": F.col(name)} for model, name in score_cols.items()
    )
    scores = (
        _read_scored_folds(spark, data_dir)
        .with_both_scores()
        .scores.select(*CASE_KEYS, "split", "y", unpivot_expr)
    )
    results = ScoredFolds(scores, [*FOLD_KEYS, "model"]).results_by_target(
        [HIGH_RECALL]
    )
    summary = metrics.summarize(
        results.filter(has_both_labels()), ["study_id", "model"]
    )
    return metrics.rank_models(summary, ["study_id"])


def recall_cost_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each study's four recall targets by the cost of false negatives and false positives."""
    results = (
        _read_scored_folds(spark, data_dir)
        .results_by_target(RECALL_SWEEP)
        .filter(has_both_labels())
    )
    return metrics.rank_targets_by_cost(results, ["study_id"])


def recall_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how far held-out recall falls below the training target for each study."""
    results = (
        _read_scored_folds(spark, data_dir)
        .results_by_target(RECALL_SWEEP)
        .filter(has_both_labels())
    )
    return metrics.recall_shortfall(results, ["study_id"])


def event_alert_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return markers for upcoming desaturation events and alerts on each held-out timeline."""
    timelines = _read_scored_folds(spark, data_dir).timelines(TARGET_RECALL)
    markers = F.array(
        F.when(F.col("y") == 1, "event"), F.when(F.col("alert") == 1, "alert")
    )
    marker = F.explode(F.array_compact(markers)).alias("marker")
    return timelines.select(*CASE_KEYS, "seq", marker, "idx", "t_ms", "spo2")


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive alerts into alarm episodes and flag the false alarms."""
    find_alarms = partial(episodes.alarms, alert=meets_threshold("threshold"))
    return _read_scored_folds(spark, data_dir).along_timelines(
        TARGET_RECALL, find_alarms
    )


def alarms_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alarm episodes per study for the tuned rule and each voting rule."""
    case_counts = _read_scored_folds(spark, data_dir).alarms_by_vote(HIGH_RECALL, VOTES)
    totals = {name: F.sum(name) for name in ("n_alarms", "n_false_starts")}
    return case_counts.groupBy("study_id", "variant").agg(
        F.count("*").alias("n_cases"), *alias_columns(totals)
    )


def alert_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prior warning count and lead time for each desaturation in a held-out case."""
    compute_lead_times = partial(
        episodes.lead_times, alert=meets_threshold("threshold"), task=DEFAULT_TASK
    )
    return _read_scored_folds(spark, data_dir).along_timelines(
        TARGET_RECALL, compute_lead_times
    )


def warnings_by_drop_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each study's warning rate and mean lead time for short, medium and long SpO2 drops."""
    flag_warned_drops = partial(
        episodes.warned_drops, alert=meets_threshold("threshold"), task=DEFAULT_TASK
    )
    drops = _read_scored_folds(spark, data_dir).along_timelines(
        TARGET_RECALL, flag_warned_drops
    )
    return episodes.summarize_warnings_by_duration(drops, ["study_id"])


def early_warning_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fold metrics by phase: SpO2 already low (detection) or not yet low (warning)."""
    is_low = F.col("spo2") < DEFAULT_TASK.event_threshold
    test_rows = _read_scored_folds(spark, data_dir).tuned_test(
        threshold=RecallTarget(TARGET_RECALL)
    )
    with_phase = test_rows.withColumn(
        "phase", F.when(is_low, "already_low").otherwise("not_yet_low")
    )
    return metrics.alert_metrics(
        with_phase, [*FOLD_KEYS, "phase", "threshold"], meets_threshold("threshold")
    )


def _read_scored_folds(spark: SparkSession, data_dir: str) -> ScoredFolds:
    return ScoredFolds(read_table(spark, data_dir, "fold_scores"), FOLD_KEYS)
