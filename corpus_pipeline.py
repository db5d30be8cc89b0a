"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, source_dir) and returns a DataFrame, which ``run`` stores as
Parquet and reads again as the next stage's documents. The first four filter and keep every
column; the last repeats documents to bring sources to their target weights. Rows are told
apart by a hash of id and text, so null and repeated ids need no special care. Null texts
leave at the first stage, which finds no language in them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicore.llm.decontamination import benchmark_overlap
from clinicore.llm.exact_dedup import distinct_documents
from clinicore.llm.language import UNDETERMINED, fit_profiles, language_of, training_rows
from clinicore.llm.mixing import mixed_documents
from clinicore.llm.near_duplicates import near_duplicates
from clinicore.operators.lineage import store
from clinicore.session import work_root


def row_hash() -> Column:
    """Tells rows apart, whatever their ids."""
    return F.xxhash64("doc_id", "text")


def numbered(docs: DataFrame) -> DataFrame:
    """The texts under their row hash instead of their id."""
    return docs.select(row_hash().alias("doc_id"), "text")


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose row hash is not among the ``doc_id`` of ``dropped``."""
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), row_hash().alias("doc_id"))
    return whole.join(store(dropped.select("doc_id")), "doc_id", "left_anti").select("row.*")


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; when no language can be learned, those without a letter."""
    profiles = fit_profiles(training_rows(docs))
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_of(profiles)(F.col("text"))["lang_pred"] != UNDETERMINED)


def exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the longest of each group of texts that differ in white space at most."""
    return distinct_documents(docs)


def near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return without(docs, near_duplicates(numbered(docs)).where("doc_id <> class_id"))


def benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    items = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    return without(docs, benchmark_overlap(numbered(docs), items).where("contaminated"))


def source_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixed_documents(docs)


STAGES = [
    ("language", known_language),
    ("exact duplicates", exact_copies),
    ("near duplicates", near_copies),
    ("decontamination", benchmark_passages),
    ("mixing", source_weights),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the mix."""
    folder = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
