"""Test the CLI end to end, from a directory of CSV files to the output tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from oxywarn import cli
from oxywarn.models.alert_model import AlertModel
from oxywarn.models.learners import GBTLearner
from oxywarn.sources.keyed_table import KeyedTable
from tests import odd_tables
from tests.compare import read_report


@pytest.fixture(scope="module")
def exports(spark, ward_dir, tmp_path_factory) -> Path:
    exports_dir = tmp_path_factory.mktemp("exports")
    lines = pq.read_table(Path(ward_dir, "trend_lines.parquet")).to_pylist()
    odd_tables.write_files(exports_dir, [tuple(line.values()) for line in lines])
    return exports_dir


def run(*args) -> None:
    cli.main([str(arg) for arg in args])


def test_diagnose_reports_each_requested_case(exports, tmp_path, capsys):
    run("diagnose", "--exports", exports, "--cases", 1, 8, 9, 10, "--output", tmp_path)
    steps = read_report(tmp_path, "diagnostics").set_index("case_id").step.to_dict()
    assert steps == {1: "ok_read", 8: "dt_ms", 9: "read_csv", 10: "read_csv"}
    assert "file not found" in capsys.readouterr().out


def test_evaluate_forwards_options(exports, tmp_path):
    options = [
        "--cases",
        1,
        2,
        "--fold-per-case",
        "--target-recall",
        0.7,
        "--event-threshold",
        -1,
    ]
    run("evaluate", "--exports", exports, "--output", tmp_path, *options)
    results = read_report(tmp_path, "case_results").sort_values("case_id")
    assert list(zip(results.fold, results.status)) == [
        (0, "one_class_test"),
        (1, "one_class_test"),
    ]
    assert list(read_report(tmp_path, "summary").target_recall) == [0.7]


def test_watch_monitors_reuses_saved_model(spark, ward, ward_dir, tmp_path):
    saved_model = AlertModel.load_or_train(
        ward, tmp_path / "model", learner=GBTLearner(n_trees=1)
    )
    run("watch-monitors", "--tables", ward_dir, "--output", tmp_path)
    alerts = KeyedTable.open(spark, tmp_path / "output").read().toPandas()
    assert set(alerts.threshold) == {saved_model.threshold}
    assert set(alerts.alert) == {0, 1}


def test_fold_per_case_requires_cases_option(exports, tmp_path):
    with pytest.raises(SystemExit, match="needs --cases"):
        run("evaluate", "--exports", exports, "--fold-per-case", "--output", tmp_path)
