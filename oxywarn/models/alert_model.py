"""A classifier bundled with its tuned threshold for scoring a live stream."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oxywarn.config import ALL_FEATURES, DEFAULT_TASK, TARGET_RECALL, Task
from oxywarn.functions.numbers import to_flag
from oxywarn.models.learners import GBTLearner, Learner, with_score
from oxywarn.models.training_set import TrainingSet
from oxywarn.operators.features import build_model_rows
from oxywarn.operators.folds import has_both_labels, label_counts
from oxywarn.operators.metrics import meets_threshold
from oxywarn.operators.skew import attach
from oxywarn.operators.thresholds import RecallTarget, tune_thresholds
from oxywarn.runtime import materialize
from oxywarn.sources import filesystem
from oxywarn.sources.saved_task import ensure_task_matches, load_task, save_task
from oxywarn.sources.sinks import write_json

_SAVED_MARKER = "_SAVED"


@dataclass(frozen=True)
class AlertModel:
    """Alerts on a sample when its ``classifier`` score is at or above ``threshold``.

    Features must be computed for the same ``task``, so the task is saved with the model.
    """

    classifier: PipelineModel
    threshold: float
    task: Task

    @classmethod
    def train(
        cls,
        samples: DataFrame,
        target_recall: float = TARGET_RECALL,
        task: Task = DEFAULT_TASK,
        learner: Learner = GBTLearner(),
    ) -> "AlertModel | None":
        """Fit and tune on all cases that have both labels. Return ``None`` if there are none."""
        model_rows = materialize(build_model_rows(samples, task), "model-rows")
        eligible_cases = (
            label_counts(model_rows, ALL_FEATURES)
            .filter(has_both_labels())
            .select("case_id")
        )
        train_rows = attach(
            model_rows, materialize(eligible_cases, "cases"), ["case_id"], "left_semi"
        )
        training_set = TrainingSet.of(train_rows, ALL_FEATURES)
        if not training_set.has_both_labels:
            return None
        classifier = learner.fit(training_set)
        scores = with_score(train_rows, classifier).select(
            F.lit(0).alias("pool"), "y", "score"
        )
        threshold_df = tune_thresholds(
            materialize(scores, "scores"),
            ["pool"],
            threshold=RecallTarget(target_recall),
        )
        return cls(classifier, threshold_df.first().threshold, task)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "AlertModel | None":
        """Load the model from ``folder``, or return ``None`` if it has no completed save."""
        if not filesystem.exists(spark, filesystem.join(folder, _SAVED_MARKER)):
            return None
        threshold_df = spark.read.json(
            filesystem.join(folder, "threshold"), "threshold double"
        )
        classifier = PipelineModel.load(filesystem.join(folder, "classifier"))
        return cls(classifier, threshold_df.first().threshold, load_task(spark, folder))

    @classmethod
    def load_or_train(
        cls, samples: DataFrame, folder: str, task: Task = DEFAULT_TASK, **train_kwargs
    ) -> "AlertModel | None":
        """Load the model from ``folder``, or train and save one so that a restart can reuse it.

        Raises ``TaskMismatchError`` if the model was saved for a different ``task``.
        """
        if model := cls.load(samples.sparkSession, folder):
            ensure_task_matches(samples.sparkSession, folder, task)
        elif model := cls.train(samples, task=task, **train_kwargs):
            model.save(samples.sparkSession, folder)
        return model

    def save(self, spark: SparkSession, folder: str) -> None:
        self.classifier.write().overwrite().save(filesystem.join(folder, "classifier"))
        threshold_df = spark.range(1, numPartitions=1).select(
            F.lit(self.threshold).alias("threshold")
        )
        write_json(threshold_df, folder, "threshold")
        save_task(spark, folder, self.task)
        filesystem.touch(spark, filesystem.join(folder, _SAVED_MARKER))

    def alerts(self, rows: DataFrame) -> DataFrame:
        """Add ``score``, ``threshold`` and ``alert`` columns. Rows must have all features."""
        alert_columns = {
            "threshold": F.lit(self.threshold),
            "alert": to_flag(meets_threshold(self.threshold)),
        }
        return with_score(rows, self.classifier).withColumns(alert_columns)
