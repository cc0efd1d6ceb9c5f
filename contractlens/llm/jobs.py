"""Text-preparation jobs: each reads tables below one folder and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contractlens.llm import (decontamination, exact_dedup, language, language_model, minhash, packing, quality,
                              ranked_search, set_join, sharding, substring_dedup, toxicity)
from contractlens.llm.samples import fold, labelled_sample

SEQUENCE_TOKENS = 4096


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def run_exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The copy that stays (largest id) for every document."""
    return exact_dedup.mark_copies(_documents(spark, root), keep="largest")


def run_sharding(spark: SparkSession, root: str) -> DataFrame:
    """24 shards whose row counts differ by one at most, with equal texts together."""
    return sharding.shard_documents(_documents(spark, root), shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def vocabulary_file(folder: str | None = None) -> str:
    """The lower-casing word vocabulary in ``folder``, by default ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def run_packing(spark: SparkSession, root: str) -> DataFrame:
    """All documents tokenised and packed into sequences of 4096 tokens."""
    pieces = packing.token_pieces(_documents(spark, root), vocabulary_file(), SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS)


def run_substring_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 20 words or more that occur earlier."""
    return substring_dedup.remove_repeats(_documents(spark, root), window=20).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes: at least 90 percent of all 3-word shingles in common."""
    return set_join.near_duplicates(_documents(spark, root), shingle=3, least=90)


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.Model:
    """A quality model learned from labelled documents outside the held-out fold."""
    return quality.train(labelled_sample(docs, labels.where(fold(4) != 2), "quality", quality.EXAMPLES))


def run_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document."""
    docs = _documents(spark, root)
    model = quality_model(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return _scored(docs, fold(4) == 2, quality.score(model))


def run_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = _documents(spark, root)
    labels = spark.read.parquet(f"{root}/labels.parquet").where(fold(3) != 1)
    model = toxicity.train(labelled_sample(docs, labels, "toxic", toxicity.EXAMPLES))
    return _scored(docs, fold(3) == 1, toxicity.score(model))


def _scored(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def run_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document."""
    docs = _documents(spark, root)
    model = language.Model(labelled_sample(docs, docs.where(fold(3) != 1), "lang", language.EXAMPLES))
    return docs.select("doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"),
                       language.identify(model).alias("found")).select("doc_id", "held_out", "found.*")


def run_decontamination(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item."""
    return decontamination.find_leaks(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def run_language_model(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a language model of four fifths of them."""
    docs = _documents(spark, root)
    held_out = F.coalesce(fold(5) == 1, F.lit(False))
    scores = language_model.score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def run_ranked_search(spark: SparkSession, root: str) -> DataFrame:
    """The 50 best-matching documents for every benchmark item."""
    return ranked_search.best_documents(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def run_minhash(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes by MinHash: at least 80 percent of all 4-word shingles in common."""
    classes = minhash.near_duplicates(_documents(spark, root), shingle=4, least=80)
    return classes.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
