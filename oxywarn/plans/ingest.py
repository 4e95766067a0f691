"""Jobs that ingest raw case files into tables and update those tables incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oxywarn.config import DEFAULT_TASK, Task
from oxywarn.functions.numbers import integer_divide
from oxywarn.operators import profiling
from oxywarn.operators.cleaning import SAMPLE_KEY, get_timed_samples
from oxywarn.operators.features import build_model_rows
from oxywarn.operators.file_checks import check_well_formedness
from oxywarn.operators.revisions import apply_revisions, with_empty_revision_columns
from oxywarn.operators.series import prepare_series
from oxywarn.operators.skew import attach
from oxywarn.runtime import materialize, run_concurrently, estimate_num_partitions
from oxywarn.sources import filesystem
from oxywarn.sources.case_files import (
    FILE_NOT_FOUND,
    SCAN_COLUMNS,
    CaseFiles,
    is_overlong,
)
from oxywarn.sources.keyed_table import KeyedTable
from oxywarn.sources.saved_task import ensure_task_matches, save_task
from oxywarn.sources.sinks import write_json, write_parquet

# Samples are replaced in segments of this many sequence numbers, so correcting one reading does
# not rewrite an entire multi-year recording.
SEGMENT_LENGTH = 65_536


class SampleStore:
    """The samples table in ``folder/samples``. All writes are atomic and idempotent."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(
            spark, filesystem.join(folder, "samples"), ["case_id", "segment"]
        )

    def load(self, samples: DataFrame, cases: DataFrame | None = None) -> None:
        """Replace all rows for ``cases``, which defaults to the cases in ``samples``."""
        scope = (
            samples.select("case_id").distinct()
            if cases is None
            else cases.select("case_id")
        )
        if n_partitions := estimate_num_partitions(self.table.spark, samples.count()):
            samples = samples.repartitionByRange(n_partitions, *SAMPLE_KEY)
        sorted_samples = samples.sortWithinPartitions(*SAMPLE_KEY)
        self.table.replace(
            _with_segment(with_empty_revision_columns(sorted_samples)), scope
        )

    def revise(self, revisions: DataFrame) -> None:
        """Upsert revisions, reading and writing only the affected segments."""
        affected_segments = _with_segment(revisions).select(self.table.keys).distinct()
        self.table.replace(
            _with_segment(
                apply_revisions(self.table.read(affected_segments), revisions)
            )
        )

    def read(self, cases: DataFrame | None = None) -> DataFrame:
        """Read the samples and their revision metadata for ``cases`` (all cases by default)."""
        return self.table.read(cases).drop("segment")


class ModelTableStore:
    """The table of model rows in ``folder/model_table``, refreshed incrementally by case.

    The task config is saved with the table. An incremental update with a different task raises
    ``TaskMismatchError``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, task: Task = DEFAULT_TASK
    ) -> None:
        self.table = KeyedTable(
            spark, filesystem.join(folder, "model_table"), ["case_id"]
        )
        self.task = task

    def check_task(self) -> None:
        """Raise an error unless the table is new or was built with this task."""
        ensure_task_matches(self.table.spark, self.table.path, self.task)

    def build(self, samples: DataFrame) -> None:
        """Overwrite the table with model rows built from ``samples``."""
        self.table.overwrite(
            build_model_rows(samples, self.task).withColumn("refreshed", F.lit(False))
        )
        save_task(self.table.spark, self.table.path, self.task)

    def add(self, samples: DataFrame, cases: DataFrame, tag: str | None = None) -> None:
        """Replace all rows for ``cases`` with model rows built from ``samples``."""
        self.check_task()
        model_rows = build_model_rows(samples, self.task).withColumn(
            "refreshed", F.lit(False)
        )
        self.table.replace(model_rows, cases.select("case_id"), tag)

    def refresh(self, store: SampleStore, cases: DataFrame) -> None:
        """Fully rebuild ``cases``, since a single revision can change a case's cadence."""
        self.check_task()
        cases = cases.select("case_id").distinct()
        model_rows = build_model_rows(
            materialize(store.read(cases), "samples"), self.task
        )
        self.table.replace(model_rows.withColumn("refreshed", F.lit(True)), scope=cases)

    def read(self, cases: DataFrame | None = None) -> DataFrame:
        """Read the model rows for ``cases`` (all by default). ``refreshed`` flags rebuilt rows."""
        return self.table.read(cases)


def ingest_files(files: CaseFiles, output: str) -> DataFrame:
    """Load timestamped samples from valid files and report invalid files in ``failed_files``.

    Each file replaces all existing rows for its case, even if the file is invalid.
    """
    store = SampleStore(files.spark, output)
    store.load(
        get_timed_samples(files.readings), files.headers.dropna(subset="case_id")
    )
    write_json(files.roster().dropna(subset="problem"), output, "failed_files")
    return store.read()


def revise_and_refresh(
    revisions: DataFrame, folder: str, task: Task = DEFAULT_TASK
) -> DataFrame:
    """Upsert revisions into the samples in ``folder`` and rebuild the affected cases' model rows.

    If the job fails between the two steps, rerunning it completes the update.
    """
    sample_store = SampleStore(revisions.sparkSession, folder)
    model_store = ModelTableStore(revisions.sparkSession, folder, task)
    model_store.check_task()
    sample_store.revise(revisions)
    model_store.refresh(sample_store, revisions)
    return model_store.read()


def load_with_quarantine(files: CaseFiles, output: str) -> DataFrame:
    """Write lines with extra fields to ``quarantine`` (returned) and the rest to ``accepted``."""
    records = files.records()
    write_parquet(
        records.filter(~is_overlong()).select(*SCAN_COLUMNS), output, "accepted"
    )
    quarantined = records.filter(is_overlong()).select(
        "case_id", F.col("seq").alias("line_no"), "n_expected", "n_fields", "line_text"
    )
    return write_parquet(quarantined, output, "quarantine")


def load_strict(files: CaseFiles, output: str) -> DataFrame:
    """Write ``rows`` from well-formed files only, and return every file's ``file_status``."""
    records = materialize(files.records(usable_only=False).drop("line_text"), "records")
    file_status = write_parquet(
        check_well_formedness(files, records), output, "file_status"
    )
    valid_cases = file_status.filter(F.col("status") == "ok").select("case_id")
    valid_rows = attach(
        records.select(*SCAN_COLUMNS), valid_cases, ["case_id"], "left_semi"
    )
    write_parquet(valid_rows, output, "rows")
    return file_status


def case_report(
    files: CaseFiles, model_rows: DataFrame, task: Task = DEFAULT_TASK
) -> DataFrame:
    """Report the status of each case in ``files``, with counts from its stored ``model_rows``."""
    aggregated = model_rows.groupBy("case_id").agg(
        F.count("*").alias("n_model"), F.sum("y").alias("n_pos")
    )
    counts = materialize(aggregated, "cases")
    # Only cases without model rows can lack a cadence, so recompute it only for those.
    unmatched_readings = attach(
        files.readings, counts.select("case_id"), ["case_id"], "left_anti"
    )
    cases = (
        files.roster()
        .join(profiling.row_counts(files.readings), "case_id", "left")
        .join(counts, "case_id", "left")
        .join(
            prepare_series(unmatched_readings, task).groupBy("case_id").count(),
            "case_id",
            "left",
        )
        .fillna(0)
    )
    problem = F.col("problem")
    status = (
        F.when(problem == FILE_NOT_FOUND, "missing_file")
        .when(problem.isNotNull(), "missing_columns")
        .when(F.col("n_timed") < task.min_rows, "too_few_rows")
        .when(F.col("n_model") + F.col("count") == 0, "no_cadence")
        .otherwise("ok")
    )
    return cases.select(
        "case_id", status.alias("status"), "n_timed", "n_model", "n_pos", problem
    )


def write_model_table(
    files: CaseFiles, output: str, task: Task = DEFAULT_TASK
) -> DataFrame:
    """Overwrite ``model_table`` with model rows from ``files`` and report ``unusable_cases``."""
    store = ModelTableStore(files.spark, output, task)
    store.build(files.readings)
    model_rows = store.read().drop("refreshed")
    unusable_cases = case_report(files, model_rows, task).filter(
        F.col("status") != "ok"
    )
    write_json(unusable_cases, output, "unusable_cases")
    return model_rows


def profile_files(files: CaseFiles, output: str) -> DataFrame:
    """Write ``profile`` (also returned), ``histograms``, ``trends`` and ``failed_files``."""
    write_json(files.roster().dropna(subset="problem"), output, "failed_files")
    readings = files.readings
    profilers = {
        "profile": profiling.signal_profile,
        "histograms": profiling.histograms,
        "trends": profiling.smoothed_trend,
    }
    profile, *_ = run_concurrently(
        files.spark,
        lambda name: write_parquet(profilers[name](readings), output, name),
        profilers,
    )
    return profile


def _with_segment(rows: DataFrame) -> DataFrame:
    return rows.withColumn("segment", integer_divide(F.col("seq"), SEGMENT_LENGTH))
