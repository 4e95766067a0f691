"""Pipeline from raw documents to packed training sequences. Part of ``oxywarn.llm``."""

from pyspark.sql import DataFrame, SparkSession

from oxywarn.llm import curation
from oxywarn.llm.corpus import read_corpus
from oxywarn.runtime import new_scratch_path, scratch_scope

STAGES = [
    ("toxicity", curation.remove_toxic),
    ("language", curation.remove_unknown_languages),
    ("near_duplicates", curation.remove_near_duplicates),
    ("decontamination", curation.remove_contaminated),
    ("packing", curation.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` in order to the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir`` and read back by
    the next, so losing an executor only recomputes tasks of the current stage. A stage's
    intermediate tables are deleted as soon as it finishes.
    """
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
