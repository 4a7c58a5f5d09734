"""Ready-made jobs ``(spark, folder) -> DataFrame`` over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syllabus.llm import (alignment, languages, loops, mixing, near_duplicates, packing, quality,
                          repeats, sharding)
from syllabus.llm.embedding_duplicates import embedding_groups
from syllabus.llm.neighbours import nearest_neighbours
from syllabus.llm.staging import Staging

QUALITY_THRESHOLD = 0.3


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def held_out() -> Column:
    """A fifth of all documents, by id, whose labels no model may see; none without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.AdditiveModel:
    return quality.train(docs, labels.filter(~held_out()).select(
        "doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    docs = read(spark, folder, "documents")
    score = quality.scorer(quality_model(docs, read(spark, folder, "labels")))
    return (docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word counts and a digest of its text once repeated passages are cut."""
    cut = repeats.remove_repeats(read(spark, folder, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t\n\x0B\f\r]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    groups = near_duplicates.near_duplicates(read(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("group_id"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into as few sequences of 2048 tokens as can be."""
    return packing.pack(read(spark, folder, "documents"))


DOMAINS = ("web", "forums", "books", "reference")


def source_domain(source: Column) -> Column:
    """The domain of a numbered source: five sources to a domain, any others on the web."""
    number = F.regexp_extract(source, r"^src(\d{1,6})$", 1).try_cast("int")
    return F.coalesce(F.get(F.array(*map(F.lit, DOMAINS)), F.floor(number / 5).cast("int")),
                      F.lit("web"))


def mixture_weights() -> dict[str, Column]:
    """Target weights of domains, of languages in a domain and of sources in a language."""
    domain = F.col("domain")
    return {
        "domain": F.when(domain == "web", 0.35).when(domain == "books", 0.3)
        .when(domain == "forums", 0.15).otherwise(0.2),
        "lang": F.when(F.col("lang") == "en", 0.6).when(F.col("lang") == "", 0.05).otherwise(0.15),
        "source": F.lit(1.0)}


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents, with their epochs, that give domains, languages and sources their weights."""
    docs = read(spark, folder, "documents").withColumn("domain", source_domain(F.col("source")))
    return mixing.mix_sources(docs, mixture_weights()).select(
        "doc_id", "domain", "lang", "source", "epoch")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of equal numbers of rows, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = Staging(spark, "documents").save(read(spark, folder, "documents").select(
        F.col("doc_id").alias("id"), (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"), F.unhex(F.md5(text)).alias("digest")))
    first = docs.groupBy("digest").agg(F.min("id").alias("b"), F.count("*").alias("n")).filter("n > 1")
    links = docs.join(first, "digest").select(F.col("id").alias("a"), "b")
    return sharding.balanced_shards(docs.drop("digest"), links, shards=8).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        F.col("slot").cast("bigint"), F.lit(None).cast("int").alias("grown_shard"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's near duplicates: how many, their group, and whether it is the one to keep."""
    groups = embedding_groups(read(spark, folder, "embeddings"), cosine=0.9)
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by 50."""
    return nearest_neighbours(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def loop_digests(docs: DataFrame) -> DataFrame:
    """Each document's loops: how many, the one of most rounds, and digests of loops and text.

    Rounds are length over period; of equal ones the first loop counts.
    """
    found = loops.collapse_loops(docs.select("doc_id", "text"))
    # Lengths and periods are far below 2**26, so different quotients differ as doubles too.
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("rounds"), (-r["start"]).alias("before"),
        (-r["period"]).alias("shorter"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(
        ",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    length, period = F.col("most.length"), -F.col("most.shorter")
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("most.before")).alias("start"), length.alias("length"), period.alias("period"),
        F.floor(length * 1000 / period).cast("bigint").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("collapsed_sha256"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens of every document align, and how common its links are."""
    found = alignment.align_tokens(read(spark, folder, "documents").select("doc_id", "text"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.link_support(found.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", digest.alias("groups_sha256"), "links")
    ).drop("links")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    apart = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read(spark, folder, "documents").withColumn(
        "held_out", F.coalesce(apart, F.lit(False)))
    net = languages.train(docs.filter(~F.col("held_out")))
    return languages.detect_language(docs.select("doc_id", "held_out", "text"), net).drop("text")
