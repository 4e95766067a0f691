"""Writers that overwrite their output on each run and read it back as a DataFrame."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from oxywarn.runtime import PARQUET_OPTIONS, run_concurrently
from oxywarn.sources import filesystem


def write_parquet(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a large table to ``folder/name`` as Parquet."""
    path = filesystem.join(folder, name)
    df.write.mode("overwrite").options(**PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_json(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a report to ``folder/name`` as UTF-8 JSON Lines, including null fields."""
    path = filesystem.join(folder, name)
    df.write.mode("overwrite").json(path, encoding="UTF-8", ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(path, mode="FAILFAST")


def write_reports(
    reports: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write reports concurrently as JSON, each to ``folder/<report name>``."""
    spark = next(iter(reports.values())).sparkSession
    written_dfs = run_concurrently(
        spark, lambda name: write_json(reports[name], folder, name), reports
    )
    return dict(zip(reports, written_dfs))
