"""Tests that streams match batch results across arrival orders, batch boundaries and restarts."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from oxywarn.config import ALL_FEATURES, Task
from oxywarn.operators.features import build_feature_table
from oxywarn.queries.logged_scores import CASE_KEYS, SPLIT_KEYS
from oxywarn.sources import filesystem
from oxywarn.sources.keyed_table import KeyedTable
from oxywarn.sources.saved_task import TaskMismatchError
from oxywarn.sources.tables import read_table, stream_table
from oxywarn.streaming import exports, monitors, scores
from oxywarn.streaming.incremental import NEAR_SLOTS, SlotLog
from tests import odd_tables
from tests.compare import assert_same_rows, run_sql

FEED_JOBS = {
    "stream_feed_ingest": lambda feed_df, _, folder: monitors.ingest(feed_df, folder),
    "stream_resample_seconds": lambda feed_df, _, folder: monitors.resample(
        feed_df, folder
    ),
    "stream_signal_quality": lambda feed_df, _, folder: monitors.signal_quality(
        feed_df, folder
    ),
    "stream_rolling_features": monitors.features,
    "stream_delayed_labels": monitors.labels,
}
SCORE_JOBS = {
    "stream_alert_metrics": lambda df, folder: scores.running_metrics(
        df, SPLIT_KEYS, folder
    ),
    "stream_vote_filter": lambda df, folder: scores.alarms(
        df.filter("split = 'test'"), CASE_KEYS, folder
    ),
}


@pytest.fixture
def inbox(tmp_path: Path, odd_dir: str) -> Path:
    (tmp_path / "in").mkdir()
    shutil.copy(Path(odd_dir, "case_list.parquet"), tmp_path / "in")
    return tmp_path / "in"


def write_input_batch(input_dir: Path, table_name: str, rows: list[tuple]) -> None:
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    file_idx = len(list(table_dir.iterdir()))
    pq.write_table(
        odd_tables.as_arrow(table_name, rows), table_dir / f"{file_idx}.parquet"
    )


def run_with_crash(
    monkeypatch, input_dir: Path, table_name: str, rows: list[tuple], make_job
):
    """Process shuffled rows in three runs, failing the second just before its final commit."""
    random.Random(5).shuffle(rows)
    write_input_batch(input_dir, table_name, rows[:200])
    make_job().drain()
    write_input_batch(input_dir, table_name, rows[200:-4])
    original_touch = filesystem.touch

    def touch_or_fail(spark, path: str) -> None:
        if "/history/" not in path and "/samples/" not in path:
            raise OSError("the storage went away")
        original_touch(spark, path)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(filesystem, "touch", touch_or_fail)
        make_job().drain()
    write_input_batch(input_dir, table_name, rows[-4:])
    return make_job().drain()


@pytest.mark.parametrize("name", FEED_JOBS)
def test_feed_jobs_handle_out_of_order_rows_and_crash(
    spark, inbox, tmp_path, monkeypatch, name
):
    def make_job():
        feed_df = stream_table(spark, inbox, "monitor_feed")
        return FEED_JOBS[name](
            feed_df, read_table(spark, inbox, "case_list"), tmp_path / "out"
        )

    rows = odd_tables.monitor_feed()
    result = run_with_crash(monkeypatch, inbox, "monitor_feed", rows, make_job)
    assert_same_rows(result, run_sql(name, inbox))


@pytest.mark.parametrize("name", SCORE_JOBS)
def test_score_jobs_handle_out_of_order_rows_and_crash(
    spark, inbox, tmp_path, monkeypatch, name
):
    def make_job():
        return SCORE_JOBS[name](
            stream_table(spark, inbox, "fold_scores"), tmp_path / "out"
        )

    result = run_with_crash(
        monkeypatch, inbox, "fold_scores", odd_tables.fold_scores(), make_job
    )
    assert_same_rows(result, run_sql(name, inbox))


def test_late_row_rewrites_only_affected_slots(spark, inbox, tmp_path):
    def run_feature_job():
        feed_df = stream_table(spark, inbox, "monitor_feed")
        cases_df = read_table(spark, inbox, "case_list")
        return monitors.features(feed_df, cases_df, tmp_path / "out").drain()

    messages = odd_tables.make_on_time_messages(
        odd_tables.make_recording(41, odd_tables.regular_timestamps(5000, 1200))
    )
    late_message = messages.pop(595)
    write_input_batch(inbox, "monitor_feed", messages)
    run_feature_job()
    write_input_batch(inbox, "monitor_feed", [late_message, *messages[:100]])
    run_feature_job()
    write_input_batch(inbox, "monitor_feed", [late_message])

    assert_same_rows(run_feature_job(), run_sql("stream_rolling_features", inbox))
    output_table = KeyedTable(
        spark, tmp_path / "out" / "output", ["case_id", "dt_ms", "slot"]
    )
    assert [output_table.changed_by(f"batch-{n}").count() for n in range(3)] == [
        20,
        2,
        0,
    ]


def test_batch_reads_old_index_entries_only_for_series_that_need_them(spark, tmp_path):
    log = SlotLog(spark, tmp_path, ["case_id"])
    continuous_df = spark.range(1000).selectExpr(
        "1L AS case_id", "id AS seq", "id div 10 AS slot"
    )
    paused_df = spark.range(30).selectExpr(
        "2L AS case_id", "id AS seq", "id div 10 AS slot"
    )
    log.add(continuous_df.union(paused_df), 0)
    log.add(
        spark.range(1, 3).selectExpr("id AS case_id", "1000L AS seq", "100L AS slot"), 1
    )
    index_df = log._index_within_reach(log.table.changed_by("batch-1"), 1, F.lit(60))
    assert dict(index_df.groupBy("case_id").count().collect()) == {
        1: NEAR_SLOTS + 1,
        2: 4,
    }


def test_unchanged_alarm_transition_is_written_once(spark, inbox, tmp_path):
    rows = [(1, 0, "test", 1, n, 1000.0 * n, 99, 0, 0.9, None) for n in range(30)]
    for offset in (0, 10, 20):
        write_input_batch(inbox, "fold_scores", rows[offset : offset + 10])
    scores_df = stream_table(spark, inbox, "fold_scores", files_per_batch=1)
    assert scores.alarms(scores_df, CASE_KEYS, tmp_path / "out").drain().count() == 1
    assert len(list((tmp_path / "out" / "output" / "rows").iterdir())) == 3
    assert spark.read.parquet(str(tmp_path / "out" / "output" / "rows")).count() == 1


def test_streaming_features_match_batch_masking_and_reject_task_mismatch(
    spark, inbox, tmp_path
):
    task = Task(mask_implausible=True)
    samples = odd_tables.make_recording(41, odd_tables.regular_timestamps(5000, 60))
    samples[30] = (*samples[30][:4], 0.0)
    write_input_batch(inbox, "monitor_feed", odd_tables.make_on_time_messages(samples))
    inputs = stream_table(spark, inbox, "monitor_feed"), read_table(
        spark, inbox, "case_list"
    )
    streamed_df = (
        monitors.features(*inputs, tmp_path / "out", task).drain().drop("t_ms")
    )
    samples_df = spark.createDataFrame(odd_tables.as_arrow("vital_samples", samples))
    assert_same_rows(
        streamed_df,
        build_feature_table(samples_df, ALL_FEATURES, task).select(streamed_df.columns),
    )
    with pytest.raises(TaskMismatchError):
        monitors.features(*inputs, tmp_path / "out")


def test_streams_with_empty_input_keep_schema_and_can_resume(
    spark, inbox, odd_dir, tmp_path
):
    tables = ("monitor_feed", "fold_scores", "trend_lines")
    for table in tables:
        (inbox / f"{table}.parquet").mkdir()
    feed_df, scores_df, lines_df = (
        stream_table(spark, inbox, table) for table in tables
    )
    jobs = {
        "stream_resample_seconds": monitors.resample(feed_df, tmp_path / "a"),
        "stream_feed_ingest": monitors.ingest(feed_df, tmp_path / "b"),
        "stream_alert_metrics": scores.running_metrics(
            scores_df, SPLIT_KEYS, tmp_path / "c"
        ),
        "stream_case_files": exports.from_lines(lines_df, tmp_path / "d"),
    }
    for name, job in jobs.items():
        assert_same_rows(job.drain().drop("problem"), run_sql(name, odd_dir)[:0])
    write_input_batch(inbox, "monitor_feed", odd_tables.monitor_feed())
    resampled_df = jobs["stream_resample_seconds"].drain()
    assert_same_rows(resampled_df, run_sql("stream_resample_seconds", odd_dir))


def test_streams_export_files_from_directory(spark, odd_dir, tmp_path):
    odd_tables.write_files(tmp_path / "ward 3", odd_tables.trend_lines())
    job = exports.from_folder(
        spark, tmp_path / "ward 3", tmp_path / "out", files_per_batch=7
    )
    assert_same_rows(job.drain().drop("problem"), run_sql("stream_case_files", odd_dir))


def test_resample_rejects_bins_that_cross_slot_boundaries(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="does not divide"):
        monitors.resample(
            stream_table(spark, odd_dir, "monitor_feed"), tmp_path, bin_ms=7000
        )
