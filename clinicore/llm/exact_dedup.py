"""Exact duplicate texts, found through an extendible-hash index on shared files.

Two texts are equal when they are identical after deleting ASCII white space.
Of each group of equal texts the row with the most code points in its original
text stays, then the one with the smallest ``doc_id``.

1. Every row becomes a narrow index record: 64-bit hash key, SHA-256 digest, length.
2. The directory starts with one bucket and doubles: a bucket with more than ``bucket_keys``
   distinct keys splits on the next hash bit, down to ``max_depth`` bits.
3. Each record goes to the bucket that the directory names. Texts with the same key form a
   chain there, in which their bytes are compared. Copies are counted before they travel, so a
   text shared by a third of all rows is one entry; texts whose key occurs once are not
   compared at all.
4. Owner tasks write the buckets, as ranges of keys, to files in the shared folder.
5. Rows find their entry through the directory, by bucket, key and digest.

Everything is built from Spark's own functions. Null texts count as empty, null
ids sort last, repeated rows count as often as they occur, an empty table gives an
empty result, and columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicore.operators.lineage import checkpoint, store
from clinicore.session import work_root

WHITE_SPACE = " \t\n\x0b\f\r"
ID_SPAN = Decimal(10) ** 20
LARGEST_ID = Decimal(2**63 - 1)


def without_white_space(text: Column) -> Column:
    for ch in WHITE_SPACE:
        text = F.replace(text, F.lit(ch), F.lit(""))
    return text


def index_records(docs: DataFrame, *keep: str, keep_text: bool = False) -> DataFrame:
    """(doc_id, slot, text_sha256, rank) and the columns to keep: one record per row; the largest rank of a group stays.

    The rank packs the length in code points and the id into one decimal, which the
    hash aggregate can keep in place.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    plain = docs.select(*keep, F.col("doc_id").cast("long").alias("doc_id"), F.length(text).alias("n"), without_white_space(text).alias("plain"))
    id_part = F.coalesce(F.lit(LARGEST_ID) - F.col("doc_id").cast("decimal(19,0)") + F.lit(Decimal(1)), F.lit(Decimal(0)))
    return plain.select(
        *keep,
        "doc_id",
        F.xxhash64("plain").alias("slot"),
        F.col("plain") if keep_text else F.sha2("plain", 256).alias("text_sha256"),
        (F.col("n").cast("decimal(10,0)") * F.lit(ID_SPAN) + id_part).cast("decimal(38,0)").alias("rank"),
    )


def bucket_directory(keys: DataFrame, bucket_keys: int, max_depth: int) -> DataFrame:
    """(prefix, bucket): for each ``max_depth``-bit prefix of the distinct hash keys, the first prefix of its bucket.

    At most ``2 ** max_depth`` rows, whatever the input.
    """
    counts = keys.groupBy(F.shiftrightunsigned("slot", 64 - max_depth).alias("prefix")).count()
    levels = counts.select("prefix", "count", F.explode(F.sequence(F.lit(0), F.lit(max_depth))).alias("depth"))
    start = F.expr(f"shiftleft(shiftright(prefix, {max_depth} - depth), {max_depth} - depth)").alias("bucket")
    levels = levels.select("prefix", "depth", "count", start)
    fits = (
        levels.groupBy("depth", "bucket")
        .agg(F.sum("count").alias("n"))
        .where((F.col("n") <= bucket_keys) | (F.col("depth") == max_depth))
    )
    return levels.join(fits, ["depth", "bucket"]).groupBy("prefix").agg(F.min_by("bucket", "depth").alias("bucket"))


@dataclass(frozen=True)
class TextIndex:
    """The stored buckets, with one entry per distinct text, and the directory that leads to them."""

    entries: DataFrame  # bucket, slot, text_sha256, group_size, top
    directory: DataFrame
    max_depth: int

    def look_up(self, records: DataFrame) -> DataFrame:
        """The records with the entry of their text."""
        return routed(records, self.directory, self.max_depth).join(self.entries, ["bucket", "slot", "text_sha256"])


def routed(rows: DataFrame, directory: DataFrame, max_depth: int) -> DataFrame:
    """The rows with the ``bucket`` of their hash key."""
    prefix = F.shiftrightunsigned("slot", 64 - max_depth)
    # The directory is bounded by its depth, so every task may hold a copy.
    return rows.withColumn("prefix", prefix).join(F.broadcast(directory), "prefix").drop("prefix")


def write_buckets(entries: DataFrame) -> DataFrame:
    """Store the entries bucket by bucket, in key order, in the shared folder, and read them back."""
    path = f"{work_root(entries.sparkSession)}/text-index-{uuid.uuid4().hex}"
    entries.repartitionByRange("bucket", "slot").sortWithinPartitions("bucket", "slot", "text_sha256").write.parquet(path)
    return entries.sparkSession.read.parquet(path)


def text_index(docs: DataFrame, records: DataFrame, bucket_keys: int, max_depth: int) -> TextIndex:
    """Build the index over the records; an entry holds the size of its group and the rank that stays.

    Texts whose hash key occurs once are entries as they are. The others meet in the chain of
    their key, inside its bucket, where their bytes are compared.
    """
    keys = store(records.groupBy("slot").count())
    directory = checkpoint(bucket_directory(keys, bucket_keys, max_depth))
    chained = store(keys.where("count > 1").select("slot"))
    texts = index_records(docs.select("doc_id", "text"), keep_text=True).join(chained, "slot", "left_semi")
    chains = routed(texts, directory, max_depth).groupBy("bucket", "slot", "plain").agg(F.count(F.lit(1)).alias("group_size"), F.max("rank").alias("top"))
    single = routed(records.join(chained, "slot", "left_anti"), directory, max_depth)
    entries = chains.select("bucket", "slot", F.sha2("plain", 256).alias("text_sha256"), "group_size", "top").unionByName(
        single.select("bucket", "slot", "text_sha256", F.lit(1).cast("long").alias("group_size"), F.col("rank").alias("top"))
    )
    return TextIndex(write_buckets(checkpoint(entries)), directory, max_depth)


def distinct_documents(docs: DataFrame, bucket_keys: int = 1_000_000, max_depth: int = 12) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: exactly one of each group, repeated rows included."""
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "text")
    index = text_index(docs, checkpoint(index_records(docs)), bucket_keys, max_depth)
    found = index.look_up(index_records(whole, "row")).where("rank = top")
    return found.dropDuplicates(["slot", "text_sha256"]).select("row.*")


def exact_duplicates(docs: DataFrame, bucket_keys: int = 1_000_000, max_depth: int = 12) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Repeated rows of the one that stays (same id and length) are all marked as kept.
    """
    records = checkpoint(index_records(docs))
    found = text_index(docs, records, bucket_keys, max_depth).look_up(records)
    id_part = F.col("top") % F.lit(ID_SPAN)
    keep_id = F.when(id_part > 0, (F.lit(LARGEST_ID) + F.lit(Decimal(1)) - id_part).cast("long"))
    return found.select(
        "doc_id",
        keep_id.alias("keep_id"),
        "group_size",
        (F.col("rank") == F.col("top")).alias("kept"),
        "text_sha256",
    )
