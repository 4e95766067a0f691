"""Schemas and readers for input tables, each a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from oxywarn.operators.cleaning import require_columns
from oxywarn.sources import filesystem

SCHEMAS = {
    "case_list": "case_id bigint, origin string, period_ms int",
    "trend_lines": "path string, line_no bigint, line_text string",
    "vital_samples": "case_id bigint, seq bigint, t_ms double, hr double, spo2 double",
    "sample_revisions": (
        "revision_id bigint, case_id bigint, seq bigint, t_ms double, hr double, spo2 double, "
        "revised_at timestamp"
    ),
    "monitor_feed": (
        "case_id bigint, seq bigint, measured_at timestamp, received_at timestamp, "
        "hr double, spo2 double"
    ),
    "fold_scores": (
        "study_id bigint, fold int, split string, case_id bigint, seq bigint, t_ms double, "
        "spo2 double, y int, score double, score2 double"
    ),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from ``folder``, failing fast if a required column is missing."""
    df = spark.read.parquet(filesystem.join(folder, f"{name}.parquet"))
    require_columns(df, StructType.fromDDL(SCHEMAS[name]).names)
    return df


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table from ``folder`` as a file stream, using its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = filesystem.join(folder, f"{name}.parquet")
    if filesystem.is_file(spark, path):
        # The file stream source requires a folder or a glob, so pass a single file as a glob.
        path = filesystem.join(folder, f"{{{name}.parquet}}")
    return reader.parquet(path)
