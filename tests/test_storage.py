"""Tests for keyed tables, reports and scratch space."""

import json
from pathlib import Path

import pytest

from oxywarn.config import Task
from oxywarn.plans.ingest import ModelTableStore, SampleStore, revise_and_refresh
from oxywarn.runtime import (
    ensure_checkpoint_folder,
    materialize,
    once,
    run_concurrently,
    scratch_scope,
)
from oxywarn.sources import filesystem, keyed_table
from oxywarn.sources.keyed_table import KeyedTable
from oxywarn.sources.saved_task import TaskMismatchError
from oxywarn.sources.sinks import write_json
from oxywarn.sources.tables import read_table
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def rows(spark):
    def build_df(*pairs: tuple[int, str]):
        values = ", ".join(f"({case_id}L, '{note}')" for case_id, note in pairs)
        return spark.sql(f"SELECT * FROM VALUES {values} AS rows(case_id, note)")

    return build_df


@pytest.fixture
def table(spark, rows, tmp_path) -> KeyedTable:
    table = KeyedTable(spark, tmp_path / "table", ["case_id"])
    table.replace(rows((1, "a"), (1, "b"), (2, "c"), (3, "d")))
    return table


def read_notes(table: KeyedTable, scope=None) -> str:
    return "".join(sorted(row.note for row in table.read(scope).collect()))


def test_replace_upserts_or_deletes_only_given_keys(table, rows):
    table.replace(rows((1, "x"), (4, "y")), scope=rows((2, "")).select("case_id"))
    assert read_notes(table) == "dxy"
    assert read_notes(table, rows((1, ""), (2, ""), (9, "")).select("case_id")) == "x"
    assert read_notes(table, rows((9, "")).select("case_id")) == ""


def test_uncommitted_write_is_not_visible_and_can_be_retried(table, rows, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(filesystem, "touch", lambda *_: None)
        table.replace(rows((1, "x"), (5, "z")))
    assert read_notes(table) == "abcd"
    table.replace(rows((1, "x")))
    assert read_notes(table) == "cdx"


def test_tagged_write_is_idempotent(table, rows):
    table.replace(rows((1, "x")), tag="batch-1")
    table.replace(rows((1, "y")), tag="batch-1")
    assert read_notes(table) == "cdx"


def test_compaction_preserves_rows_and_removes_index_join(table, rows):
    table.replace(rows((3, "x")))
    table.compact()
    assert read_notes(table) == "abcx"
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "version=2"
    }


def test_long_history_is_compacted_into_few_versions(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "FAN_IN", 2)
    KeyedTable(spark, tmp_path, ["case_id"]).replace(rows((1, "a"), (2, "b"), (3, "c")))
    KeyedTable.open(spark, tmp_path).replace(
        rows((4, "d")), scope=rows((2, "")).select("case_id")
    )
    table = KeyedTable.open(spark, tmp_path)
    for i, note in enumerate("efghij"):
        table.replace(rows((5 + i % 4, note)))
    table.replace(rows((9, "k")), scope=rows((3, "")).select("case_id"), tag="eighth")
    table.replace(rows((4, "l")))

    reopened = KeyedTable.open(spark, table.path)
    assert read_notes(reopened) == "aghijkl"
    assert {Path(file).parent.name for file in reopened.index().inputFiles()} == {
        "0",
        "8",
        "9",
    }
    assert {row.case_id for row in reopened.changed_by("eighth").collect()} == {3, 9}
    # Version 1 is also superseded, but it is retained because another run wrote it.
    assert sorted(folder.name[-1] for folder in (tmp_path / "rows").iterdir()) == list(
        "0189"
    )
    reopened.overwrite(rows((9, "z")))
    assert read_notes(table) == "z"


def test_active_version_count_stays_small():
    for version in (7, 8, 511, 4000, 8**7 - 1):
        assert len(keyed_table._Commit(version, 0, "change").versions) <= 50


def test_revise_and_refresh_raises_on_task_mismatch(spark, ward, odd_dir, tmp_path):
    SampleStore(spark, tmp_path).load(ward)
    ModelTableStore(spark, tmp_path, Task(window_sec=30)).build(ward)
    with pytest.raises(TaskMismatchError, match="'window_sec': 30"):
        revise_and_refresh(read_table(spark, odd_dir, "sample_revisions"), tmp_path)
    assert SampleStore(spark, tmp_path).read().dropna(subset="revision_id").isEmpty()


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        KeyedTable(spark, tmp_path, ["case_id"]).read()


def test_store_handles_duplicate_and_out_of_order_revisions(spark, odd_dir, tmp_path):
    store = SampleStore(spark, tmp_path)
    store.load(read_table(spark, odd_dir, "vital_samples"))
    revisions_df = read_table(spark, odd_dir, "sample_revisions")
    for batch_filter in ("revision_id = 3", "revision_id > 3", "revision_id IN (2, 9)"):
        store.revise(revisions_df.filter(batch_filter))
    assert_same_rows(
        store.read().drop("revised_at"), run_sql("sample_revision_merge", odd_dir)
    )


def test_write_json_keeps_null_fields_and_overwrites_on_rerun(spark, tmp_path):
    write_json(spark.range(5), tmp_path, "report")
    write_json(
        spark.sql("SELECT 'müde' AS note, double(NULL) AS roc_auc"), tmp_path, "report"
    )
    text = "".join(
        file.read_text("utf-8") for file in (tmp_path / "report").glob("*.json")
    )
    assert json.loads(text) == {"note": "müde", "roc_auc": None}


def test_scratch_scope_removes_only_its_own_tables(spark):
    checkpoint_dir = Path(ensure_checkpoint_folder(spark))
    assert checkpoint_dir == Path(spark.conf.get("spark.checkpoint.dir"))
    outer_scope_df = materialize(spark.range(3), "kept")
    with scratch_scope(spark):
        run_concurrently(
            spark, lambda n: materialize(spark.range(n), "passing"), [1, 2]
        )
        assert len(list(checkpoint_dir.glob("*/passing-*"))) == 2
    assert not list(checkpoint_dir.glob("*/passing-*"))
    assert outer_scope_df.count() == 3


def test_once_memoizes_results_across_concurrent_callers(spark):
    class Job:
        runs = 0

        @once
        def count(self, n_rows: int) -> int:
            self.runs += 1
            return spark.range(n_rows).count()

    job = Job()
    assert run_concurrently(spark, job.count, [3, 5, 3, 3]) == [3, 5, 3, 3]
    assert job.runs == 2
