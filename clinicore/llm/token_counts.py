"""Exact token counts of a corpus for every context limit, from one length histogram.

Documents are encoded whole and aggregated by their number of tokens. Running sums over
the lengths then answer, for any context limit, how many tokens the corpus holds, how
many are left when documents are truncated there, and which share of documents fits.

Null and empty texts have length 0, special tokens' strings are ordinary text, every row
counts (repeated ones too), an empty table gives an empty histogram, and columns other
than ``text`` are ignored.
"""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicore.operators.lineage import checkpoint

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The encoder's own splitter runs out of stack on white space of about a million characters.
LONG_GAP = regex.compile(r"\s{10000}")
LENGTHS_PER_BLOCK = 1024


@lru_cache(maxsize=1)
def encoder(rank_file: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def encoded_length(text: str | None, encoding: tiktoken.Encoding) -> int:
    if not text:
        return 0
    if len(text) >= 10_000 and LONG_GAP.search(text):
        return sum(len(encoding._encode_single_piece(piece)) for piece in regex.findall(SPLIT, text))
    return len(encoding.encode_ordinary(text))


def length_histogram(docs: DataFrame, rank_path: str) -> DataFrame:
    """(n_tokens, n_docs) over all rows; the rank file is read once and travels with the tasks."""
    with open(rank_path, "rb") as f:
        held = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, seen = encoder(held.value), Counter()
        for batch in batches:
            seen.update(encoded_length(text, encoding) for text in batch["text"].to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.int64()), pa.array(list(seen.values()), pa.int64())], ["n_tokens", "n_docs"])

    counted = docs.select("text").mapInArrow(count, "n_tokens long, n_docs long")
    return counted.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """One row per occurring length, taken as a context limit.

    Columns: n_tokens, n_docs, docs_within and tokens_within (documents that fit, and
    their tokens), docs_over, tokens_total, tokens_truncated (what is left when longer
    documents are cut at the limit), share_within (the length's quantile).
    """
    blocks = checkpoint(histogram.withColumn("block", F.expr(f"n_tokens div {LENGTHS_PER_BLOCK}")))
    sums = [F.sum("n_docs").alias("docs"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("tokens")]
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.groupBy("block").agg(*sums).select(
        "block",
        F.coalesce(F.sum("docs").over(before), F.lit(0)).alias("docs_before"),
        F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("tokens_before"),
        F.sum("docs").over(Window.partitionBy()).alias("docs_total"),
        F.sum("tokens").over(Window.partitionBy()).alias("tokens_total"),
    )
    so_far = Window.partitionBy("block").orderBy("n_tokens")
    rows = (
        blocks.join(offsets, "block")
        .withColumn("docs_within", F.col("docs_before") + F.sum("n_docs").over(so_far))
        .withColumn("tokens_within", F.col("tokens_before") + F.sum(F.col("n_docs") * F.col("n_tokens")).over(so_far))
        .withColumn("docs_over", F.col("docs_total") - F.col("docs_within"))
    )
    return rows.select(
        "n_tokens",
        "n_docs",
        "docs_within",
        "tokens_within",
        "docs_over",
        "tokens_total",
        (F.col("tokens_within") + F.col("n_tokens") * F.col("docs_over")).alias("tokens_truncated"),
        (F.col("docs_within") / F.col("docs_total")).alias("share_within"),
    )


def truncated_total(limits: DataFrame, limit: int) -> int:
    """Tokens left when every document is cut at any ``limit``, from the rows of ``context_limits``."""
    at = limits.where(F.col("n_tokens") <= limit).agg(F.max(F.struct("n_tokens", "tokens_within", "docs_over"))).first()[0]
    if at is None:
        return limit * (limits.agg(F.sum("n_docs")).first()[0] or 0)
    return at["tokens_within"] + limit * at["docs_over"]


def default_rank_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
