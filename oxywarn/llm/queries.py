"""Queries that run each corpus operator on a data directory with its production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oxywarn.llm import curation
from oxywarn.llm.corpus import is_held_out, read_corpus
from oxywarn.llm.decontamination import compute_benchmark_overlap
from oxywarn.llm.html_text import extract_main_text
from oxywarn.llm.language import fit_language_identifier
from oxywarn.llm.licenses import scan_notices
from oxywarn.llm.near_duplicates import find_near_duplicate_groups
from oxywarn.llm.quality import fit_quality_model
from oxywarn.llm.token_store import write_token_store
from oxywarn.llm.tokenizing import TextEncoder
from oxywarn.runtime import new_scratch_path

END_TOKEN_ID = 2
MIN_QUALITY = 0.3

# License phrases for which exact match counts and positions are reported.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group (five-word shingles, similarity >= 0.75)."""
    return find_near_duplicate_groups(read_corpus(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each chunk's position."""
    return curation.pack_sequences(spark, read_corpus(spark, data_dir), data_dir)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a token store, then read it back to get each document's token range and checksum."""
    store_path = new_scratch_path(spark, "token-store")
    store = write_token_store(
        read_corpus(spark, data_dir), store_path, TextEncoder(), END_TOKEN_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return store.read(spark).select("doc_id", "start", "n_tokens", checksum)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's high-quality probability, excluding held-out labels from training."""
    docs = read_corpus(spark, data_dir)
    model = fit_quality_model(
        docs, read_corpus(spark, data_dir, "labels").filter(~is_held_out())
    )
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, excluding held-out labels from training."""
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    classifier_chain = curation.fit_toxicity(docs, labels.filter(~is_held_out()))
    return docs.select("doc_id", classifier_chain.predict().alias("chances")).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("chances.spam").alias("spam_score"),
        F.col("chances.toxic").alias("score"),
        (F.col("chances.toxic") >= curation.MIN_TOXICITY).alias("toxic"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding held-out documents from training."""
    docs = read_corpus(spark, data_dir)
    identifier = fit_language_identifier(docs.filter(~is_held_out()))
    return identifier.identify(docs).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("verdict.lang").alias("lang_pred"),
        "verdict.score",
        "verdict.bits",
        "verdict.rejected",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matched items."""
    docs = read_corpus(spark, data_dir)
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return compute_benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", extract_main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document, with the matching spans.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe exact matches of
    ``BASE_PHRASES``. ``score`` is the best match's normalized edit similarity, or 0 if none match.
    """
    scans = read_corpus(spark, data_dir).select("doc_id", scan_notices().alias("scan"))
    matches = F.col("scan.matches")
    base_matches = F.filter(
        matches, lambda match: match.phrase.isin(*BASE_PHRASES) & (match.edits == 0)
    )
    similarities = F.transform(
        matches, lambda match: 1 - match.edits / F.length(match.phrase)
    )
    return scans.select(
        "doc_id",
        "scan.n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["word"]).alias("first_word"),
        F.array_max(base_matches["word"]).alias("last_word"),
        _join_sorted_distinct(base_matches["label"]).alias("base_labels"),
        _join_sorted_distinct(matches["label"]).alias("labels"),
        F.coalesce(F.array_max(similarities), F.lit(0.0)).alias("score"),
        matches,
    )


def _join_sorted_distinct(names: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(names)), ",")
