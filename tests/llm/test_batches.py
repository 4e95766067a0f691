"""Tests for size limits on text batches sent to Python workers."""

import pyarrow as pa
from pyspark.sql import functions as F

from oxywarn.llm.batches import (
    SLICE_BYTES,
    limit_batch_size,
    apply_text_udf,
    iter_text_slices,
)
from oxywarn.operators.features import build_feature_table
from oxywarn.sources.tables import read_table


def test_slices_cover_all_texts_without_splitting_long_texts():
    texts = pa.array(["", "a" * 3 * SLICE_BYTES, *["b" * (SLICE_BYTES // 3)] * 7, ""])
    chunks = [texts[text_slice] for text_slice in iter_text_slices(texts)]
    assert pa.concat_arrays(chunks) == texts
    assert all(len("".join(chunk[1:].to_pylist())) <= SLICE_BYTES for chunk in chunks)


def test_text_udf_receives_size_limited_batches(spark):
    def get_batch_bytes(texts):
        return pa.array([texts.get_total_buffer_size()] * len(texts))

    df = spark.range(3000, numPartitions=1).select(
        F.lpad("id", 10_000, "x").alias("text")
    )
    sizes_df = df.select(apply_text_udf("text", get_batch_bytes, pa.int64()).alias("n"))
    assert sizes_df.agg(F.max("n")).first()[0] < 6 * SLICE_BYTES


def test_feature_table_disables_batch_byte_limit_unless_text_limit_is_set(
    spark, ward_dir
):
    session = spark.newSession()
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    try:
        samples_df = read_table(session, ward_dir, "vital_samples")
        build_feature_table(samples_df, ["y"])
        assert session.conf.get(conf_key) == f"{2**31 - 1}b"
        limit_batch_size(session)
        build_feature_table(samples_df, ["y"])
        assert session.conf.get(conf_key) == str(4 * SLICE_BYTES)
    finally:
        # Creating a DataFrame restores the shared session as the active session.
        spark.createDataFrame([], "id long")
