"""Helpers for reshaping rows without a join or a shuffle."""

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Any]) -> list[Column]:
    """Convert a name-to-expression mapping to a select list; plain values become literals."""
    return [F.lit(column).alias(name) for name, column in columns.items()]


def stack_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Build a generator that emits one row per record. All records must have the same fields."""
    return F.inline(F.array(*[F.struct(*alias_columns(record)) for record in records]))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
