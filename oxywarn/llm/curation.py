"""Curation stages that turn raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the directory of the other tables,
and evaluates only the documents passed to it. All stages but the last are filters that preserve
every input column, regardless of its name. Every stage handles nulls, duplicate rows and empty
input; see the underlying operators for how each is treated.

Some stages need JVM memory and others Python memory, so each stage after the first starts by
releasing unused JVM heap.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oxywarn.llm.corpus import read_corpus
from oxywarn.llm.decontamination import drop_contaminated
from oxywarn.llm.language import fit_language_identifier
from oxywarn.llm.near_duplicates import drop_near_duplicates, select_with_cluster
from oxywarn.llm.packing import pack_documents
from oxywarn.llm.tokenizing import TextEncoder
from oxywarn.llm.toxicity import ClassifierChain, fit_chain
from oxywarn.runtime import release_heap

# Documents at or above this probability are classified as toxic.
MIN_TOXICITY = 0.5


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ClassifierChain:
    """Fit a classifier chain on ``labels``: first ``spam`` (low quality), then ``toxic``."""
    return fit_chain(
        docs, labels.withColumn("spam", 1 - F.col("quality")), ["spam", "toxic"]
    )


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain fitted on the labelled ``docs``.

    Documents with no words are kept.
    """
    chain = fit_toxicity(docs, read_corpus(spark, data_dir, "labels"))
    return docs.filter(chain.predict("text")["toxic"] < MIN_TOXICITY)


def remove_unknown_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no language in ``docs``."""
    release_heap(spark)
    return fit_language_identifier(docs).drop_rejected(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact or near duplicates. Documents with no words are all kept."""
    release_heap(spark)
    return drop_near_duplicates(docs)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents where at least 5% of the text overlaps the ``benchmark`` table.

    Documents with no words are kept.
    """
    release_heap(spark)
    return drop_contaminated(docs, read_corpus(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into sequences with ``pack_documents``, separating near duplicates and sources.

    Each document's length is its token count plus one end-of-text token.
    """
    release_heap(spark)
    n_tokens = (TextEncoder().count("text") + 1).alias("n_tokens")
    return pack_documents(select_with_cluster(docs, ["doc_id", "source", n_tokens]))
