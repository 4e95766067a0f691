"""The command line: one sub-command per job."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import get_args

from pyspark.sql import Column, DataFrame, SparkSession

from oxywarn import config
from oxywarn.config import StudySettings, Task, Vote
from oxywarn.models.alert_model import AlertModel
from oxywarn.models.cross_case import fold_per_case, folds_by_remainder
from oxywarn.operators import file_checks
from oxywarn.plans import evaluation, full_run, ingest, studies
from oxywarn.runtime import build_session, scratch_scope
from oxywarn.sources import filesystem
from oxywarn.sources.case_files import (
    DEFAULT_LAYOUT,
    CaseFiles,
    FileLayout,
    OverlongPolicy,
)
from oxywarn.sources.sinks import write_json
from oxywarn.sources.tables import read_table, stream_table
from oxywarn.streaming import exports, monitors
from oxywarn.streaming.job import StreamJob

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame]


def evaluate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Test the warning on cases the model never saw; write the results and their summary."""
    files = _load_case_files(spark, args)
    return evaluation.evaluate(
        files,
        args.output,
        args.target_recall,
        _build_fold_column(args),
        _build_task(args),
    )


def timeline(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write each case's oxygen, true coming drops and held-out alerts."""
    return evaluation.build_timelines(
        _load_case_files(spark, args),
        args.output,
        args.show,
        args.target_recall,
        _build_fold_column(args),
        _build_task(args),
    )


def study(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the cross-case studies; a rerun resumes from the fits already stored."""
    settings = StudySettings(
        args.target_recall,
        args.high_recall,
        args.final_recall,
        tuple(args.recall_sweep),
        tuple(args.votes),
        args.max_checks,
    )
    files = _load_case_files(spark, args)
    task = _build_task(args, config.STUDY_TASK)
    return full_run.run_studies(
        files, args.output, args.only, _build_fold_column(args), task, settings=settings
    )


def personal(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train a model on the start of each recording and test it on the rest."""
    task = _build_task(args, config.NATIVE_RATE_TASK)
    results = studies.within_case_holdout(
        _load_case_files(spark, args).readings, task, args.target_recall
    )
    return write_json(results, args.output, "personal_results")


def diagnose(spark: SparkSession, args: Arguments) -> DataFrame:
    """Tell how far each case's file gets through loading."""
    return write_json(
        file_checks.diagnose_case_loading(_load_case_files(spark, args)),
        args.output,
        "diagnostics",
    )


def explore(spark: SparkSession, args: Arguments) -> DataFrame:
    """Profile the signals, and write their histograms and smoothed trends."""
    return ingest.profile_files(_load_case_files(spark, args), args.output)


def load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Store the files' numeric samples; loading a case again replaces it."""
    return ingest.ingest_files(_load_case_files(spark, args), args.output)


def features(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the model table of the files."""
    return ingest.write_model_table(
        _load_case_files(spark, args), args.output, _build_task(args)
    )


def revise(spark: SparkSession, args: Arguments) -> DataFrame:
    """Apply sample_revisions to the samples and the model table in the output folder."""
    revisions = read_table(spark, args.tables, "sample_revisions")
    return ingest.revise_and_refresh(revisions, args.output, _build_task(args))


def watch_files(spark: SparkSession, args: Arguments) -> DataFrame:
    """Add newly exported case files to the model table."""
    task = _build_task(args)
    layout = FileLayout(args.file_pattern)
    if args.exports:
        return _run_job(
            exports.from_folder(spark, args.exports, args.output, task, layout), args
        )
    lines = stream_table(spark, args.tables, "trend_lines")
    return _run_job(exports.from_lines(lines, args.output, task, layout), args)


def watch_monitors(spark: SparkSession, args: Arguments) -> DataFrame:
    """Alert on monitor_feed with a model trained once on vital_samples."""
    task = _build_task(args)
    saved = filesystem.join(args.output, "model")
    samples = read_table(spark, args.tables, "vital_samples")
    model = AlertModel.load_or_train(
        samples, saved, target_recall=args.target_recall, task=task
    )
    if model is None:
        raise SystemExit(
            "no stored case has both labels, so there is nothing to train on"
        )
    feed = stream_table(spark, args.tables, "monitor_feed")
    cases = read_table(spark, args.tables, "case_list")
    return _run_job(monitors.alerts(feed, cases, model, args.output), args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="oxywarn", description="Early warning of oxygen drops."
    )
    jobs = parser.add_subparsers(required=True, metavar="JOB")

    def add(command: Command, *option_groups: Callable) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        job = jobs.add_parser(name, help=command.__doc__, description=command.__doc__)
        job.set_defaults(command=command)
        job.add_argument("--output", required=True, help="folder for the job's tables")
        for add_options in option_groups:
            add_options(job)
        return job

    from_files = (_source_options, _case_options)
    add(evaluate, *from_files, _task_options, _fold_options, _recall_option)
    add(
        timeline, *from_files, _task_options, _fold_options, _recall_option
    ).add_argument(
        "--show", type=int, nargs="+", metavar="ID", help="cases to show (default: all)"
    )
    add(
        study, *from_files, _task_options, _fold_options, _recall_option, _study_options
    )
    add(personal, *from_files, _task_options, _recall_option).set_defaults(
        target_recall=config.HIGH_RECALL
    )
    add(diagnose, *from_files)
    add(explore, *from_files)
    add(load, *from_files)
    add(features, *from_files, _task_options)
    add(revise, _table_option, _task_options)
    add(watch_files, _source_options, _task_options, _trigger_option)
    add(watch_monitors, _table_option, _task_options, _recall_option, _trigger_option)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its main table."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"oxywarn {args.command.__name__}"
    )
    with scratch_scope(spark):
        args.command(spark, args).show(truncate=False)


def _source_options(job: argparse.ArgumentParser) -> None:
    source = job.add_mutually_exclusive_group(required=True)
    source.add_argument("--exports", help="folder of raw case files")
    source.add_argument("--tables", help="folder that holds trend_lines.parquet")
    job.add_argument(
        "--file-pattern",
        default=DEFAULT_LAYOUT.pattern,
        help="path of a case's file (default: %(default)s)",
    )


def _case_options(job: argparse.ArgumentParser) -> None:
    job.add_argument(
        "--cases", type=int, nargs="+", metavar="ID", help="(default: all)"
    )
    job.add_argument(
        "--on-overlong",
        choices=get_args(OverlongPolicy),
        default="truncate",
        help="what to do with a line that has more fields than its header (default: %(default)s)",
    )


def _table_option(job: argparse.ArgumentParser) -> None:
    job.add_argument("--tables", required=True, help="folder of the input tables")


def _task_options(job: argparse.ArgumentParser) -> None:
    defaults = config.DEFAULT_TASK
    job.add_argument("--event-threshold", type=float, default=defaults.event_threshold)
    job.add_argument("--horizon-sec", type=int, default=defaults.horizon_sec)
    job.add_argument("--window-sec", type=int, default=defaults.window_sec)
    job.add_argument("--mask-implausible", action="store_true")


def _fold_options(job: argparse.ArgumentParser) -> None:
    folds = job.add_mutually_exclusive_group()
    folds.add_argument("--folds", type=int, default=config.N_FOLDS)
    folds.add_argument(
        "--fold-per-case", action="store_true", help="hold out each of --cases"
    )


def _recall_option(job: argparse.ArgumentParser) -> None:
    job.add_argument("--target-recall", type=float, default=config.TARGET_RECALL)


def _study_options(job: argparse.ArgumentParser) -> None:
    def vote(text: str) -> Vote:
        needed, window = text.split("/")
        return Vote(int(needed), int(window))

    defaults = StudySettings()
    job.add_argument(
        "--only", nargs="+", choices=full_run.STUDIES, default=full_run.STUDIES
    )
    job.add_argument("--high-recall", type=float, default=defaults.high_recall)
    job.add_argument("--final-recall", type=float, default=defaults.final_recall)
    job.add_argument(
        "--recall-sweep", type=float, nargs="+", default=defaults.recall_sweep
    )
    job.add_argument(
        "--votes", type=vote, nargs="+", default=defaults.votes, metavar="K/N"
    )
    job.add_argument(
        "--max-checks", type=int, help="second-stage thresholds to try (default: all)"
    )


def _trigger_option(job: argparse.ArgumentParser) -> None:
    job.add_argument(
        "--every", help='keep running, e.g. "30 seconds" (default: catch up and stop)'
    )


def _load_case_files(spark: SparkSession, args: Arguments) -> CaseFiles:
    options = (args.cases, FileLayout(args.file_pattern), args.on_overlong)
    if args.exports:
        return CaseFiles.from_folder(spark, args.exports, *options)
    return CaseFiles(read_table(spark, args.tables, "trend_lines"), *options)


def _build_task(args: Arguments, base: Task = config.DEFAULT_TASK) -> Task:
    names = ("event_threshold", "horizon_sec", "window_sec", "mask_implausible")
    return replace(base, **{name: getattr(args, name) for name in names})


def _build_fold_column(args: Arguments) -> Column:
    if not args.fold_per_case:
        return folds_by_remainder(args.folds)
    if not args.cases:
        raise SystemExit("--fold-per-case needs --cases")
    return fold_per_case(args.cases)


def _run_job(job: StreamJob, args: Arguments) -> DataFrame:
    if not args.every:
        return job.drain()
    job.follow(args.every).awaitTermination()
    return job.result()
