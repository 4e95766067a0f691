"""Persist the ``Task`` used to build a table or model, to avoid mixing outputs across tasks."""

import json
from dataclasses import asdict

from pyspark.sql import SparkSession

from oxywarn.config import Task
from oxywarn.sources import filesystem

_TASK_FILE = "task.json"


class TaskMismatchError(ValueError):
    """Raised when a job tries to reuse results produced for a different task."""


def save_task(spark: SparkSession, folder: str, task: Task) -> None:
    """Write ``task`` as JSON metadata for the outputs in ``folder``."""
    filesystem.write_text(
        spark, filesystem.join(folder, _TASK_FILE), json.dumps(asdict(task))
    )


def load_task(spark: SparkSession, folder: str) -> Task | None:
    """Load the task saved in ``folder``, or return ``None`` if there is none."""
    text = filesystem.read_text(spark, filesystem.join(folder, _TASK_FILE))
    return Task(**json.loads(text)) if text else None


def ensure_task_matches(spark: SparkSession, folder: str, task: Task) -> None:
    """Save ``task`` if ``folder`` has none; raise ``TaskMismatchError`` if it has another."""
    saved_task = load_task(spark, folder)
    if saved_task is None:
        save_task(spark, folder, task)
    elif saved_task != task:
        mismatched_fields = dict(asdict(saved_task).items() - asdict(task).items())
        raise TaskMismatchError(
            f"{folder} was made with {mismatched_fields}; use that or a new folder"
        )
