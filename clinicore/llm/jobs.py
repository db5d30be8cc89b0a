"""Corpus jobs: each takes (spark, source_dir) and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinicore.llm.class_model import language_model_scores
from clinicore.llm.decontamination import benchmark_overlap
from clinicore.llm.divergence import source_divergence
from clinicore.llm.exact_dedup import exact_duplicates
from clinicore.llm.language import fit_profiles, predict_language, training_rows
from clinicore.llm.mixing import mix_decisions
from clinicore.llm.near_duplicates import near_duplicates
from clinicore.llm.repeated_passages import repeated_passages
from clinicore.llm.sharding import shard_documents
from clinicore.llm.token_alignment import default_paths, token_alignment
from clinicore.llm.token_counts import context_limits, default_rank_path, length_histogram
from clinicore.llm.toxicity import fit_lexicon, score_toxicity


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def exact_text_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return exact_duplicates(read(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return mix_decisions(read(spark, source_dir, "documents"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    return benchmark_overlap(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))


def document_language(spark: SparkSession, source_dir: str) -> DataFrame:
    docs = read(spark, source_dir, "documents")
    return predict_language(docs, fit_profiles(training_rows(docs)))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    docs = read(spark, source_dir, "documents")
    return score_toxicity(docs, fit_lexicon(docs, read(spark, source_dir, "labels")))


def token_length_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return context_limits(length_histogram(read(spark, source_dir, "documents"), default_rank_path()))


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    return near_duplicates(read(spark, source_dir, "documents"))


def document_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    return language_model_scores(read(spark, source_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeated_passages(read(spark, source_dir, "documents"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    return shard_documents(read(spark, source_dir, "documents"))


def source_word_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_divergence(read(spark, source_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    return token_alignment(read(spark, source_dir, "documents"), *default_paths())
