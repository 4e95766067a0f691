"""Upsert revisions into stored samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oxywarn.functions.numbers import finite_or_null
from oxywarn.operators.cleaning import (
    MEASURES,
    SAMPLE_COLUMNS,
    SAMPLE_KEY,
    normalize_samples,
    require_columns,
)
from oxywarn.runtime import repartition_if_needed, estimate_num_partitions

REVISION_COLUMNS = ("revision_id", "revised_at")


def with_empty_revision_columns(samples: DataFrame) -> DataFrame:
    """Normalize samples and add the null revision columns that ``apply_revisions`` expects."""
    null_cols = {
        "revision_id": F.lit(None).cast("bigint"),
        "revised_at": F.lit(None).cast("timestamp"),
    }
    return normalize_samples(samples).withColumns(null_cols)


def apply_revisions(stored_samples: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert ``revisions`` and return the latest version of each sample, replacing all its values.

    Each sample records its source revision, so the upsert is idempotent and independent of order
    and batching. Revisions are deduplicated first to avoid skew from frequently revised samples.
    """
    columns = [*SAMPLE_COLUMNS, *REVISION_COLUMNS]
    require_columns(revisions, columns)
    cleaned_revisions = revisions.withColumns(
        {name: finite_or_null(F.col(name)) for name in MEASURES}
    )
    versions = stored_samples.select(columns).unionByName(
        _latest(cleaned_revisions.select(columns))
    )
    n_partitions = estimate_num_partitions(
        stored_samples.sparkSession, stored_samples.count() + revisions.count()
    )
    return _latest(repartition_if_needed(versions, n_partitions, *SAMPLE_KEY))


def _latest(versions: DataFrame) -> DataFrame:
    rank_window = Window.partitionBy(*SAMPLE_KEY).orderBy(
        F.desc_nulls_last("revised_at"), F.desc_nulls_last("revision_id")
    )
    ranked_df = versions.withColumn("rank", F.row_number().over(rank_window))
    return ranked_df.filter(F.col("rank") == 1).drop("rank")
