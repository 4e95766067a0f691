"""Tests that each query with a SQL equivalent returns the same rows as its reference SQL."""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from oxywarn.operators.folds import leave_one_out_scaling
from oxywarn.queries import logged_scores, recordings, sql, streams
from tests.compare import assert_same_rows, run_sql
from tests.conftest import override_settings

QUERIES = {
    name: query
    for module in (recordings, logged_scores, streams)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and name in sql.names()
}

# Together, these queries cover every ordered window operation and every join to group aggregates.
SPLIT_QUERIES = [
    "case_cadence",
    "case_gates",
    "time_step_profile",
    "signal_histograms",
    "smoothed_trend",
    "desaturation_episodes",
    "desaturation_labels",
    "label_definition_grid",
    "model_table",
    "chronological_split",
    "pr_curve_points",
    "stage2_threshold_strided",
    "tuned_case_results",
    "vote_filter_alerts",
    "alert_episodes",
    "alert_lead_times",
    "alarms_by_rule",
    "warnings_by_drop_length",
    "event_alert_markers",
    "stream_delayed_labels",
    "stream_vote_filter",
]


def submit_queries(request, spark, data_dir) -> dict[str, Future]:
    """Run the queries for the selected tests that use the requesting fixture.

    Queries run concurrently because a single small query leaves cores idle.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in tests]

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.fixture(scope="module")
def results(request, spark, odd_dir):
    return submit_queries(request, spark, odd_dir)


@pytest.fixture(scope="module")
def results_as_if_huge(request, spark, odd_dir):
    """Run the queries with a low skew threshold and a zero broadcast limit to mimic large data."""
    with override_settings(spark, heavyGroupRows=150, pieceRows=40, broadcastValues=0):
        return submit_queries(request, spark, odd_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_edge_case_tables(results, odd_dir, name):
    expected = run_sql(name, odd_dir)
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)


@pytest.mark.parametrize("name", SPLIT_QUERIES)
def test_matches_sql_when_skewed_groups_are_split(results_as_if_huge, odd_dir, name):
    assert_same_rows(results_as_if_huge[name].result(), run_sql(name, odd_dir))


def test_scaler_stats_match_sql_when_cases_span_multiple_tasks(spark, odd_dir):
    model_df = spark.createDataFrame(run_sql("model_table", odd_dir))
    with override_settings(spark, heavyGroupRows=5, pieceRows=3):
        assert_same_rows(
            leave_one_out_scaling(model_df), run_sql("fold_scaler_stats", odd_dir)
        )


@pytest.mark.parametrize(
    "name",
    [
        "model_table_refresh",
        "cascade_case_metrics",
        "study_summary",
        "stream_rolling_features",
    ],
)
def test_matches_sql_on_generated_tables(spark, small_dir, name):
    assert_same_rows(QUERIES[name](spark, small_dir), run_sql(name, small_dir))
