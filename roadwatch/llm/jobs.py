"""The text operators over a folder of tables: each job reads whole tables
(``documents``, and ``benchmark`` or ``labels`` where needed, or
``embeddings``) and returns one row per document, phrase or component."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch.llm import (
    byte_bpe, collocations, decontamination, mixing, repeated_passages, ngram_model, personal_data, quality, sharding,
    simhash, token_counts, toxicity, whitening)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data per document: counts, spans and their scores."""
    return personal_data.personal_data_report(table(spark, tables_dir, "documents"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty shards of near-equal bytes that keep similar metadata together."""
    return sharding.shard_report(table(spark, tables_dir, "documents"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition counts, divergence from the language and the verdict."""
    return quality.quality_rules(table(spark, tables_dir, "documents"))


def remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document that repeat an earlier passage."""
    return repeated_passages.repeat_report(table(spark, tables_dir, "documents"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_report(table(spark, tables_dir, "documents"))


def score_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under an n-gram model."""
    return ngram_model.language_report(table(spark, tables_dir, "documents"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, disguised words restored."""
    return toxicity.toxicity_report(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def count_tokens(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Unigram tokens per document.  The vocabulary defaults to the one in the
    folder that TOKENIZER_DIR names."""
    return token_counts.count_tokens(table(spark, tables_dir, "documents"),
                                     model_file or token_counts.default_model_file())


def find_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages found in every document."""
    return decontamination.contamination_report(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix with target weights takes from every document."""
    return mixing.mix_report(table(spark, tables_dir, "documents"))


def encode_bytes(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Byte-level BPE tokens of every document and the bytes they decode to.
    The vocabulary defaults to the one in the folder that TOKENIZER_DIR names."""
    return byte_bpe.token_report(table(spark, tables_dir, "documents"), rank_file or byte_bpe.default_rank_file())


def mine_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of every language whose words occur together most."""
    return collocations.mine_phrases(table(spark, tables_dir, "documents"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first principal components of every embedding, at unit variance."""
    return whitening.whitening_report(table(spark, tables_dir, "embeddings"))
