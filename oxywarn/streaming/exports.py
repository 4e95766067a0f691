"""Streaming ingestion of exported case files into the model table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from oxywarn.config import DEFAULT_TASK, Task
from oxywarn.plans.ingest import ModelTableStore, case_report
from oxywarn.sources import filesystem
from oxywarn.sources.case_files import DEFAULT_LAYOUT, CaseFiles, FileLayout, read_lines
from oxywarn.sources.keyed_table import KeyedTable
from oxywarn.streaming.job import StreamJob, batch_tag

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def from_lines(
    lines: DataFrame,
    folder: str,
    task: Task = DEFAULT_TASK,
    layout: FileLayout = DEFAULT_LAYOUT,
) -> StreamJob:
    """Build a job that ingests a stream of lines. Each file must arrive in a single micro-batch."""
    return _build_model_table_job(
        lines, lambda batch_df: CaseFiles(batch_df, layout=layout), folder, task
    )


def from_folder(
    spark: SparkSession,
    export_folder: str,
    folder: str,
    task: Task = DEFAULT_TASK,
    layout: FileLayout = DEFAULT_LAYOUT,
    files_per_batch: int = 10_000,
) -> StreamJob:
    """Build a job that ingests fully written files as they are moved into ``export_folder``.

    The stream contains only the paths of new files, at most ``files_per_batch`` per micro-batch.
    Their contents are then read in splits, like any other text file.
    """
    path_stream = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_LISTING_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .load(filesystem.join(export_folder, layout.wildcard()))
        .select("path")
    )

    def read_case_files(batch_df: DataFrame) -> CaseFiles:
        paths = [row.path for row in batch_df.collect()]
        return CaseFiles(read_lines(spark, paths, layout), layout=layout)

    return _build_model_table_job(path_stream, read_case_files, folder, task)


def _build_model_table_job(
    stream: DataFrame,
    read_case_files: Callable[[DataFrame], CaseFiles],
    folder: str,
    task: Task,
) -> StreamJob:
    """Build a job to update ``model_table`` and ``case_status``.

    A redelivered file replaces the existing rows for its case.
    """
    model_table = ModelTableStore(stream.sparkSession, folder, task)
    status_table = KeyedTable(
        stream.sparkSession, filesystem.join(folder, "case_status"), ["case_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        files = read_case_files(batch_df)
        tag = batch_tag(batch_id)
        cases = files.roster().select("case_id")
        model_table.add(files.readings, cases, tag)
        status_table.replace(case_report(files, model_table.read(cases), task), tag=tag)

    return StreamJob(stream, folder, process_batch, status_table.read)
