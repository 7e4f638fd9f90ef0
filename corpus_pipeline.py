"""From raw documents to packed training sequences.

Each stage takes the documents that the one before has kept.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm import (
    compression_toxicity,
    fm_decontamination,
    guess_cost,
    odd_sketch_dedup,
    vector_packing,
)
from cartlake.llm.storage import corpus_table, prepare, store


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents below the toxic score, by a model trained on the labelled ones."""
    model = compression_toxicity.fit_on_labels(docs, corpus_table(spark, folder, "labels"))
    return compression_toxicity.score_toxicity(docs, model).where(
        F.col("toxicity") < compression_toxicity.TOXIC_SCORE).drop("toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose five-word shingles agree by 80 percent."""
    prepare(spark)
    return odd_sketch_dedup.drop_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that benchmark items don't contaminate."""
    return fm_decontamination.drop_contaminated(docs, corpus_table(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets masked in the text."""
    prepare(spark)
    return guess_cost.mask_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in sequences for training."""
    prepare(spark)
    return vector_packing.pack_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each stage's result is stored."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
