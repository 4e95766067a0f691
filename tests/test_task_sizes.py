"""Tests that partition sizes also stay bounded in the steps before and after windowing."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oxywarn.operators.folds import chronological_split
from oxywarn.operators.revisions import apply_revisions, with_empty_revision_columns
from oxywarn.plans.ingest import SampleStore
from oxywarn.runtime import materialize
from tests.compare import assert_same_rows
from tests.conftest import override_settings

TASK_ROWS = 1000


@pytest.fixture(scope="module")
def samples(spark) -> DataFrame:
    """Return 200 synthetic recordings of 100 seconds each, stored in a single file."""
    df = spark.range(20_000, numPartitions=1).selectExpr(
        "id div 100 AS case_id",
        "id % 100 AS seq",
        "id % 100 * 1000D AS t_ms",
        "70D + id % 7 AS hr",
        "96D + id % 4 AS spo2",
    )
    return materialize(df, "samples")


def max_partition_rows(df: DataFrame) -> int:
    return max(df.rdd.glom().map(len).collect())


def test_chronological_split_bounds_partition_size(spark, samples):
    expected_df = chronological_split(samples, features=["hr_min"])
    with override_settings(spark, taskRows=TASK_ROWS):
        split_df = chronological_split(samples, features=["hr_min"])
    assert 0 < max_partition_rows(split_df) <= 2 * TASK_ROWS
    assert_same_rows(split_df, expected_df)


def test_store_load_splits_large_file_across_tasks(spark, samples, tmp_path):
    store = SampleStore(spark, str(tmp_path))
    with override_settings(spark, taskRows=TASK_ROWS):
        store.load(samples)
    rows_per_file_df = store.read().groupBy(F.input_file_name()).count()
    assert rows_per_file_df.agg(F.max("count")).first()[0] <= 2 * TASK_ROWS
    assert_same_rows(store.read().select(samples.columns), samples)


def test_apply_revisions_bounds_partition_size(spark, samples):
    updates = {
        "hr": F.lit(50.0),
        "revision_id": F.lit(1),
        "revised_at": F.timestamp_seconds("seq"),
    }
    revisions_df = samples.filter("seq = 3").withColumns(updates)
    with override_settings(spark, taskRows=TASK_ROWS):
        revised_df = apply_revisions(
            with_empty_revision_columns(samples), revisions_df.union(revisions_df)
        )
    assert max_partition_rows(revised_df) <= 2 * TASK_ROWS
    expected_df = samples.withColumn("hr", F.expr("IF(seq = 3, 50D, hr)"))
    assert_same_rows(revised_df.select(samples.columns), expected_df)
