"""The two main jobs: evaluate the model on held-out cases and build their alert timelines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oxywarn.config import DEFAULT_TASK, TARGET_RECALL, Task
from oxywarn.models.cross_case import Cohort, Experiment, folds_by_remainder
from oxywarn.models.learners import GBTLearner, Learner
from oxywarn.operators.folds import has_both_labels
from oxywarn.operators.metrics import METRICS, summarize_valid, null_unless_ok
from oxywarn.sources import filesystem
from oxywarn.sources.case_files import CaseFiles, case_ids, with_absent_cases
from oxywarn.sources.keyed_table import KeyedTable
from oxywarn.sources.sinks import write_json, write_reports


def evaluate(
    files: CaseFiles,
    output: str,
    target_recall: float = TARGET_RECALL,
    fold: Column | None = None,
    task: Task = DEFAULT_TASK,
    learner: Learner = GBTLearner(),
) -> DataFrame:
    """Run cross-validation, evaluating each case with a model trained and tuned on other cases.

    Writes ``case_results`` (also returned), ``summary`` and ``skipped`` as JSON under ``output``.
    A missing or invalid file fails only its own case.

    Args:
        fold: Fold assignment from ``folds_by_remainder`` (the default) or, for small cohorts,
            ``fold_per_case``.
    """
    experiment = _build_experiment(files, task, fold)
    case_metrics = experiment.scored(learner).results_by_target([target_recall])
    case_metrics = case_metrics.withColumnRenamed("n_rows", "n_test").drop("fold")
    cases = experiment.cases.select("case_id", "fold", "status").join(
        case_metrics, "case_id", "left"
    )
    metric_cols = null_unless_ok(
        "n_test", "n_pos", "target_recall", "threshold", "roc_auc", *METRICS
    )
    case_results = cases.select("case_id", "fold", "status", *metric_cols)
    results = write_json(case_results, output, "case_results")
    summary = summarize_valid(results, [], target_recall)
    write_reports({"summary": summary, "skipped": experiment.skipped()}, output)
    return results


def build_timelines(
    files: CaseFiles,
    output: str,
    selected_ids: Sequence[int] | None = None,
    target_recall: float = TARGET_RECALL,
    fold: Column | None = None,
    task: Task = DEFAULT_TASK,
    learner: Learner = GBTLearner(),
) -> DataFrame:
    """Build timelines of SpO2, ground-truth labels and alerts for the cases in ``selected_ids``.

    Any case in ``files`` can be used for training, but only the selected cases' folds are fitted.
    Replaces those cases' rows in the keyed table ``output/timelines``, and writes the reason for
    each missing timeline to ``output/no_timeline``.
    """
    is_selected = (
        F.lit(True)
        if selected_ids is None
        else F.col("case_id").isin(list(selected_ids))
    )
    experiment = _build_experiment(
        files, task, fold, tested=is_selected & (F.col("n_rows") > 0)
    )
    alerts = experiment.scored(learner).timelines(target_recall)
    timelines = alerts.select(
        "case_id",
        "seq",
        "idx",
        "t_ms",
        "spo2",
        F.lit(float(task.event_threshold)).alias("event_threshold"),
        "y",
        "score",
        "threshold",
        "alert",
    )
    skip_reason = F.when(F.col("n_rows") == 0, F.col("reason")).when(
        ~F.col("tested"), "no other fold has a case to train on"
    )
    cases = experiment.cases.filter(is_selected).select(
        "case_id", skip_reason.alias("problem")
    )
    if selected_ids is not None:
        cases = with_absent_cases(cases, case_ids(files.spark, selected_ids))
    write_json(cases.dropna(subset="problem"), output, "no_timeline")

    table = KeyedTable(files.spark, filesystem.join(output, "timelines"), ["case_id"])
    table.replace(timelines, scope=cases.select("case_id"))
    return table.read(cases.select("case_id"))


def _build_experiment(
    files: CaseFiles, task: Task, fold: Column | None, tested: Column | None = None
) -> Experiment:
    """Build an experiment with the full feature set.

    Only cases with both labels are used for training, since a single-class recording has no onset.
    """
    fold = folds_by_remainder() if fold is None else fold
    cohort = Cohort(files.readings, task, roster=files.roster(), fold=fold)
    return Experiment(cohort, "full", trains=has_both_labels(), tested=tested)
