"""Corpus table loading, row keys and bounded sampling."""

import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oxywarn.llm.batches import sanitize_text
from oxywarn.operators.cleaning import require_columns
from oxywarn.operators.skew import attach
from oxywarn.runtime import materialize
from oxywarn.sources import filesystem

REQUIRED_COLUMNS = {
    "documents": ["doc_id", "text", "lang", "source"],
    "labels": ["doc_id", "quality", "toxic"],
    "benchmark": ["item_id", "text"],
    "pages": ["page_id", "url", "html"],
}

# The sample size is capped because the sampled ids are broadcast.
MAX_SAMPLE_ROWS = 1_000_000


def read_corpus(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from ``folder``, failing fast if it lacks any ``REQUIRED_COLUMNS``."""
    df = spark.read.parquet(filesystem.join(folder, f"{table_name}.parquet"))
    require_columns(df, REQUIRED_COLUMNS[table_name])
    return df


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout split; null ids are always held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def row_key() -> Column:
    """Build a composite key that distinguishes documents even with null or duplicate ids.

    The key sorts by id with nulls last. Rows with the same id and text share a key.
    """
    doc_id = F.col("doc_id").cast("long")
    text_hash = F.xxhash64("text").alias("text_hash")
    return F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), text_hash)


def filter_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep rows whose ``row_key`` matches a ``key`` in the materialized ``keys`` table.

    Small key sets do not require a shuffle.
    """
    return _join_on_row_key(docs, keys, "left_semi")


def exclude_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop rows whose ``row_key`` is in ``keys``; the complement of ``filter_by_keys``."""
    return _join_on_row_key(docs, keys, "left_anti")


def sampling_hash(salt: str) -> Column:
    """Return a salted hash of ``doc_id`` that is deterministic across runs and partitionings."""
    return F.xxhash64(F.lit(salt), F.col("doc_id").cast("long"))


def sample_texts(docs: DataFrame, candidates: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows from ``candidates`` and join each to its document's ``text``.

    ``candidates`` must have one row per ``doc_id``. It is sampled before any text is read, so only
    the sampled texts are shuffled. If an id has multiple texts, the lexicographic maximum is used.
    """
    if max_rows > MAX_SAMPLE_ROWS:
        raise ValueError(f"a sample holds at most {MAX_SAMPLE_ROWS} rows")
    sampled = (
        candidates.dropna(subset="doc_id")
        .orderBy(sampling_hash("sample"), "doc_id")
        .limit(max_rows)
    )
    joined = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    return materialize(
        joined.groupBy(sampled.columns).agg(F.max("text").alias("text")), "sample"
    )


def resolve_labels(labels: DataFrame, names: Sequence[str]) -> DataFrame:
    """Deduplicate to one row per document with a valid 0/1 label; conflicting labels become null."""
    valid_labels = [
        F.when(F.col(x).cast("int").isin(0, 1), F.col(x).cast("int")) for x in names
    ]
    resolved_labels = [
        F.when(F.min(x) == F.max(x), F.min(x)).alias(name)
        for x, name in zip(valid_labels, names)
    ]
    return (
        labels.groupBy("doc_id")
        .agg(*resolved_labels)
        .dropna(how="all", subset=list(names))
    )


def collect_sample(sample: DataFrame, max_bytes: int) -> pa.Table:
    """Collect random rows of a ``sample_texts`` result, up to ``max_bytes`` of untruncated text."""
    with_sizes = sample.withColumns(
        {"draw": sampling_hash("fetch"), "size": F.octet_length("text")}
    )
    eligible = with_sizes.filter(F.col("size") <= max_bytes)
    sizes = eligible.select("draw", "size").toArrow().sort_by("draw")
    selected_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= max_bytes
    ]
    is_selected = (
        F.col("draw") <= int(selected_hashes[-1])
        if len(selected_hashes)
        else F.lit(False)
    )
    return eligible.filter(is_selected).toArrow().sort_by("draw").select(sample.columns)


def _join_on_row_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    join_key = f"key_{uuid.uuid4().hex}"
    keyed_docs = docs.withColumn(join_key, row_key())
    return attach(
        keyed_docs, keys.select(F.col("key").alias(join_key)), [join_key], how
    ).drop(join_key)
