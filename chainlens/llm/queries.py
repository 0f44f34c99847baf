"""The operators applied to whole tables, with their production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm.decontaminate import leaked_items
from chainlens.llm.jaccard import jaccard_groups
from chainlens.llm.language_id import language_of, train_language_model
from chainlens.llm.language_model import score_texts
from chainlens.llm.line_dedup import dedup_lines
from chainlens.llm.mixing import mix_sources
from chainlens.llm.quality import score_quality, train_quality_model
from chainlens.llm.ranked_search import rank_documents
from chainlens.llm.resampling import resample
from chainlens.llm.simhash import near_duplicate_groups
from chainlens.llm.substring_dedup import dedup_substrings
from chainlens.llm.text import read_table
from chainlens.llm.top_k import quantised, top_k


def held_out(parts: int) -> Column:
    """One of ``parts`` equal parts of the documents, which no model learns from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts == 0


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its lines go because many documents share them, and a digest of
    the text that stays."""
    return (dedup_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
            .select("row.doc_id", "n_lines", "n_dropped",
                    F.sha2("row.text", 256).alias("kept_sha256")))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words go because they lie in a passage of 35 words or more
    that occurs again, and a digest of the words that stay."""
    return (dedup_substrings(read_table(spark, folder, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its fingerprint and the group of near-duplicates it belongs to."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents hold, with the passages that give them away."""
    return leaked_items(read_table(spark, folder, "documents"),
                        read_table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words a training mix takes from it, and the target of its source."""
    return (mix_sources(read_table(spark, folder, "documents"))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"))


def vector_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the highest inner product."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantised(F.col("embedding")).alias("vector"))
    return top_k(vectors, F.col("vec_id") % 20 == 0)


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its language as a model tells it that has not seen a fifth of them."""
    docs = read_table(spark, folder, "documents")
    model = train_language_model(docs.where(~held_out(5)))
    return (docs.select("doc_id", held_out(5).alias("held_out"),
                        language_of(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the probability of good quality and the decision at 0.3, from a model that has
    not seen the labels of a fifth of them."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out(5))
    return (score_quality(docs, train_quality_model(docs, labels))
            .select("doc_id", held_out(5).alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted")))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its log probability under a model of nine tenths of the documents, beside that
    of its single words."""
    docs = read_table(spark, folder, "documents")
    return (score_texts(docs.select("doc_id", "text", (~held_out(10)).alias("learn")))
            .select("doc_id", held_out(10).alias("held_out"), "n_tokens", "n_known",
                    "train_tokens", "base_score", "score"))


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much its words are like those of the benchmark, and its place in a random
    draw of a quarter of the documents that prefers such ones."""
    return (resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
            .select("doc_id", "n_features", "weight", "score", "rank"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """For every benchmark item, the 20 documents that match its words best."""
    return rank_documents(read_table(spark, folder, "documents"),
                          read_table(spark, folder, "benchmark"))


def shingle_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its number of distinct three-word shingles and the group of documents that have
    nine tenths of them in common."""
    return jaccard_groups(read_table(spark, folder, "documents"))
