"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before it kept.  ``run`` writes what a stage
returns before the next one starts, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syllabus.llm import mixing, near_duplicates, packing, quality, queries, repeats
from syllabus.llm.staging import Staging, limit_batches


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality model, trained on the labelled ones, rejects."""
    limit_batches(spark)
    score = quality.scorer(queries.quality_model(docs, queries.read(spark, folder, "labels")))
    return docs.filter(score("text") >= queries.QUALITY_THRESHOLD)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates.

    Texts without an id, and different texts with the same id, are documents of their own.
    """
    shared = Staging(spark, "shared-ids").save(
        docs.groupBy("doc_id").count().filter("count > 1 or doc_id is null").select(
            F.col("doc_id").alias("_id"), F.lit(True).alias("_shared")))
    # Their keys are hashes above all usual ids, so a document with an id of its own is preferred.
    own = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2).bitwiseOR(F.lit(1 << 62))
    keyed = docs.join(shared, F.col("doc_id").eqNullSafe(F.col("_id")), "left").withColumn(
        "_key", F.when(F.col("_shared"), own).otherwise(F.col("doc_id")))
    groups = near_duplicates.near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"))
    kept = groups.filter("doc_id = group_id").select(F.col("doc_id").alias("_key"))
    return keyed.join(kept, "_key").dropDuplicates(["_key"]).select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages that occur more than once; documents with nothing left go."""
    cut = repeats.remove_repeats(docs).filter("n_removed = 0 or n_removed < n_words")
    return cut.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Selects documents to the target weights, each once at most."""
    tree = docs.withColumn("domain", queries.source_domain(F.col("source")))
    return mixing.mix_sources(tree, queries.mixture_weights(), share=0.8, max_epochs=1).select(
        docs.columns)


def packed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents' tokens into sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", without_repeats),
    ("mixture", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the documents in ``folder``."""
    staging, docs = Staging(spark, "corpus"), queries.read(spark, folder, "documents")
    for _, stage in STAGES:
        docs = staging.save(stage(spark, docs, folder))
    return docs
